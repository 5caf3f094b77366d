"""Language identification by nearest centroid.

A text is a normalised TF-IDF vector of hashed byte trigrams.  Every language
has several centroids, found by clustering, so that prose, lists and headings
of one language needn't share one.  The nearest centroid by cosine names the
language; a text far from what its centroid was built from is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import quote
from cohortlab.llm.tables import read_table, tidy

FEATURES = 4096
#: Lengths in characters at which short texts are judged, each by what training texts cut to it are like.
LENGTHS = 2 ** np.arange(8)
UNKNOWN = "und"


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed trigram of UTF-8 bytes occurs in the lower-cased text, its ends padded."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    code = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    return np.bincount((code * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)


def vectors(texts: Iterable[str], idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors; the square root damps repeated trigrams."""
    rows = np.array([np.sqrt(trigram_counts(t)) for t in texts], np.float32).reshape(-1, FEATURES) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and the number of texts, over all rows of column text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(FEATURES + 1, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                total[:-1] += trigram_counts(text.as_py() or "") > 0
            rows += batch.num_rows
        total[-1] = rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(total)], names=["feature", "n"])
    found = texts.select("text").mapInArrow(tidy(count), "feature long, n long").groupBy("feature").agg(F.sum("n")).collect()
    out = np.zeros(FEATURES + 1, np.int64)
    for feature, n in found:  # one row per feature, however many texts there are
        out[feature] = n
    return out[:-1], int(out[-1])


def cluster(points: np.ndarray, clusters: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from far-apart starts: unit centroids, and each one's least similarity to its members."""
    starts, near = [0], points @ points[0]
    for _ in range(min(clusters, len(points)) - 1):
        starts.append(int(near.argmin()))
        near = np.maximum(near, points @ points[starts[-1]])
    centres = points[starts]
    for _ in range(rounds):
        owner = (points @ centres.T).argmax(1)
        sums = np.stack([points[owner == k].sum(0) if (owner == k).any() else centres[k] for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    similarity = points @ centres.T
    owner = similarity.argmax(1)
    reach = np.array([similarity[owner == k, k].min() if (owner == k).any() else 1.0 for k in range(len(centres))])
    return centres, reach


def short_reach(texts: list[str], centres: np.ndarray, idf: np.ndarray, share: float = 0.01) -> np.ndarray:
    """Per entry of LENGTHS, the similarity to the nearest centroid that all but ``share`` of the texts' middles of that length exceed."""
    out = np.zeros(len(LENGTHS))
    for i, n in enumerate(LENGTHS.tolist()):
        middles = [t[(len(t) - n) // 2:][:n] for t in texts if len(t) >= n]
        middles = [m for m in middles if has_letter(m)]
        near = [vectors(middles[at:at + 256], idf) @ centres.T for at in range(0, len(middles), 256)]
        out[i] = np.quantile(np.concatenate(near).max(1), share) if near else 0
    return out


def fit_centroids(train: DataFrame, sample_per_language: int = 2000, clusters: int = 4,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, object]:
    """Learn idf from all labelled texts and ``clusters`` centroids per language.

    Only the clustering uses a sample: about ``sample_per_language`` texts of
    each language, chosen by a hash of the id.
    """
    train = train.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                         F.col(lang_col).cast("string").alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    frequency, total = document_frequencies(train)
    idf = np.log((1 + total) / (1 + frequency)).astype(np.float32) + np.float32(1)
    sizes = train.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    share = F.lit(float(sample_per_language)) / F.col("n")
    sample = (train.join(F.broadcast(sizes), "lang")  # one row per language
                   .where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003))

    schema = pa.schema([("lang", pa.string()), ("centre", pa.list_(pa.float32())), ("reach", pa.float64()),
                        ("short", pa.list_(pa.float64()))])

    def fit(rows: pa.Table) -> pa.Table:
        texts = [t for t in rows.sort_by("id")["text"].to_pylist() if has_letter(t)]
        centres, reach = cluster(vectors(texts, idf), clusters) if texts else ([], [])
        short = [short_reach(texts, centres, idf)] * len(centres) if texts else []
        return pa.table([[rows["lang"][0].as_py()] * len(centres), list(centres), reach, short], schema=schema)
    found = sorted(sample.groupBy("lang").applyInArrow(fit, "lang string, centre array<float>, reach double, short array<double>").collect())
    return {"idf": idf, "langs": [r[0] for r in found], "reach": np.array([[*r[3], r[2]] for r in found]).reshape(-1, len(LENGTHS) + 1),
            "centres": np.array([r[1] for r in found], np.float32).reshape(-1, FEATURES)}


def identify_languages(docs: DataFrame, model: dict[str, object], reject_at: float = 0.5, text_col: str = "text") -> DataFrame:
    """Add lang_pred, score (cosine to the nearest centroid, 0 to 1) and rejected to every row.

    A text that is null or has no letter is ``und`` with score 0 and rejected.
    Another is rejected when its cosine is below ``reject_at`` times the least
    that its centroid has to its own training texts.  Short texts are less like
    any centroid, so those under 256 characters are held against training texts
    cut to the same length, or up to half as long; a word of a few letters can pass for any language.  Ties go to the language first in the alphabet.  A model without languages names ``und`` and rejects
    only texts without letters.  Columns of the new ones' names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def named(texts: pa.Array) -> pa.Array:
        m = shared.value
        langs, scores, rejected = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        known = [i for i, t in enumerate(texts) if has_letter(t.as_py())]
        rejected[known] = False
        for at in range(0, len(known) if m["langs"] else 0, 256):
            rows = known[at:at + 256]
            similarity = vectors((texts[i].as_py() for i in rows), m["idf"]) @ m["centres"].T
            best = similarity.argmax(1)
            scores[rows] = similarity[np.arange(len(rows)), best].astype(float).clip(0, 1)
            length = np.searchsorted(np.append(LENGTHS, 2 * LENGTHS[-1]), [len(texts[i].as_py()) for i in rows], "right") - 1
            rejected[rows] = scores[rows] < reject_at * m["reach"][best, length]
            for i, k in zip(rows, best):
                langs[i] = m["langs"][k]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores), pa.array(rejected)],
                                          names=["lang_pred", "score", "rejected"])
    # The row's own columns travel as one, so that none can clash with those added here.
    own = F.struct(*[quote(c) for c in docs.columns if c not in ("lang_pred", "score", "rejected")])
    return docs.select(own.alias("_row"), named(F.col(text_col).cast("string")).alias("_named")).select("_row.*", "_named.*")


def id_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a split that stays the same everywhere."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False))
    model = fit_centroids(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected")
