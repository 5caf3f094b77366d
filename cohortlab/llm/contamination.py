"""Benchmark passages in documents, also after small edits.

Edit distance is hard to index, Hamming distance is not.  A random walk (CGK
embedding) turns a string into a longer one, repeating characters at random;
two strings a few edits apart fall back into step and agree in most places.
Samples of those places are hash keys: windows of a document as long as an item
that share a key with the item are candidates, and their edit distance decides.
Windows are taken where the document has short pieces in common with an item,
lined up with it.  Edits before the first or after the last piece shift a
window's ends, so the ends of a window just over the limit are sought again.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.tables import read_table, tidy

GRAM = 8
#: Common pieces line up if their window starts are about this many bytes apart.
BAND = 32
#: A window needs one common piece for so many bytes of the item; a fifth of all bytes edited leaves one for every six.
PIECE_SHARE = 20
#: How far a window's ends are sought again, in bytes.
MARGIN = 16
_MIX = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(data: bytes) -> np.ndarray:
    """A hash of the 8 bytes at every position."""
    n = len(data) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(n, np.uint64)
    for k in range(min(GRAM, n)):
        out[k::GRAM] = np.frombuffer(data, "<u8", count=(len(data) - k) // GRAM, offset=k)
    out *= _MIX
    out ^= out >> np.uint64(32)
    out *= _MIX
    return out


def _last_row(wanted: np.ndarray, text: np.ndarray, anywhere: bool) -> np.ndarray:
    """The edit distance of ``wanted`` to what ends at each place of ``text`` and begins at its start, or anywhere."""
    line = np.arange(len(text) + 1)
    row = np.zeros_like(line) if anywhere else line
    for i, char in enumerate(wanted, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (text != char)))
        row = np.minimum.accumulate(row - line) + line
    return row


def closest_part(wanted: str, text: str) -> tuple[int, int, int]:
    """(distance, start, end) of the part of ``text`` with the least edit distance to ``wanted``."""
    wanted, text = (np.frombuffer(x.encode("utf-32-le", "replace"), "<u4") for x in (wanted, text))
    ends = _last_row(wanted, text, True)
    end = int(ends.argmin())
    return int(ends[end]), end - int(_last_row(wanted[::-1], text[:end][::-1], False).argmin()), end


class Embedding:
    """CGK walks over byte strings of up to ``longest`` bytes, seen only at sampled steps."""

    def __init__(self, longest: int, walks: int = 8, keys: int = 24, sample: int = 3, seed: int = 20) -> None:
        rng = np.random.default_rng(seed)
        self.longest = longest
        self.moves = rng.integers(0, 2, (walks, 2 * longest, 256), np.uint8)
        # a walk takes about two steps a byte, so all of these lie within the string
        self.seen = rng.random((walks, keys, sample)) * 2

    def hashes(self, strings: list[bytes], shift: int = 0) -> np.ndarray:
        """One row of hash keys per string, one key for each group of sampled steps.

        Strings of about the same length are sampled at the same steps.
        ``shift`` takes the steps of the next longer or shorter lengths.
        """
        size = max(1, 30_000_000 // (2 * self.longest))
        return np.concatenate([self._hashes(strings[i:i + size], shift) for i in range(0, len(strings), size)])

    def _hashes(self, strings: list[bytes], shift: int) -> np.ndarray:
        width, line = self.longest + 1, np.arange(len(strings))
        data = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), np.uint8)
        lengths, out = np.array([len(s) for s in strings]), []
        kind = np.log(lengths.clip(min=1)) // np.log(1.25) + shift
        span = np.minimum(1.25 ** kind, self.longest)
        steps = np.empty((2 * self.longest, len(strings)), np.uint8)
        for moves, seen in zip(self.moves, self.seen):
            at, last = line * width, line * width + lengths
            for step, move in enumerate(moves):
                steps[step] = byte = data[at]
                at = np.minimum(at + move[byte], last)
            for key in seen:
                total = (len(out) * 1000 + kind + 1).astype(np.uint64)
                for share in key:
                    total = (total ^ steps[(share * span).astype(int), line]) * _MIX
                    total ^= total >> np.uint64(31)
                out.append(total)
        return np.stack(out, 1)


class ItemIndex:
    """The items of one block: where their pieces occur, and their embedding's keys."""

    def __init__(self, items: list[tuple[int, bytes]]) -> None:
        self.items = items
        hashes = [gram_hashes(data) for _, data in items]
        every = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.lengths = np.array([len(data) for _, data in items], int)
        self.item = np.repeat(np.arange(len(items)), [len(h) for h in hashes])[order]
        self.place = np.concatenate([np.arange(len(h)) for h in hashes] or [np.zeros(0, int)])[order]
        self.present = np.zeros(1 << 24, bool)
        self.present[self.hashes >> np.uint64(40)] = True
        if items:
            self.embedding = Embedding(max(len(data) for _, data in items))
            self.keys = [self.embedding.hashes([data for _, data in items], shift) for shift in (-1, 0, 1)]

    def windows(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, end, item number) of the windows of ``data`` that line up with an item at several common pieces."""
        hashes = gram_hashes(data)
        at = np.flatnonzero(self.present[hashes >> np.uint64(40)])
        left, right = np.searchsorted(self.hashes, hashes[at]), np.searchsorted(self.hashes, hashes[at], "right")
        times = right - left
        if not times.any():
            return []
        rows = np.repeat(left - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, place = self.item[rows], self.place[rows]
        start = np.repeat(at, times) - place
        # common words give single pieces; a match gives many that line up within a few edits
        lane = item * (1 << 40) + (start + (1 << 20)) // BAND
        order = np.lexsort((place, lane))
        lanes, first, counts = np.unique(lane[order], return_index=True, return_counts=True)
        padded = np.append(counts, 0)
        spot = [np.searchsorted(lanes, lanes + d).clip(max=len(lanes) - 1) for d in (-1, 0, 1)]
        near = sum(padded[np.where(lanes[i] == lanes + d, i, len(lanes))] for i, d in zip(spot, (-1, 0, 1)))
        # the first piece says where the window starts, the last one where it ends
        begin, last = start[order[first]], start[order[first + counts - 1]]
        items = item[order[first]]
        lengths = self.lengths[items]
        found = np.stack([begin.clip(min=0), (last + lengths).clip(max=len(data)), items], 1)[near * PIECE_SHARE >= lengths]
        return sorted(set(map(tuple, found.tolist())))

    def candidates(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """(text number, start, end, item number) of windows that share a key with the item they line up with."""
        places = [(n, *window) for n, data in enumerate(texts) for window in self.windows(data)]
        for at in range(0, len(places), 10_000):
            part = places[at:at + 10_000]
            keys = self.embedding.hashes([texts[n][start:end][:self.embedding.longest] for n, start, end, _ in part])
            items = [item for *_, item in part]
            alike = np.logical_or.reduce([(own[items] == keys).any(1) for own in self.keys])
            yield from (part[i] for i in np.flatnonzero(alike))


def find_contamination(docs: DataFrame, benchmark: DataFrame, edits: float = 0.2, shortest: int = 40, block_bytes: int = 4_000_000,
                       id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """Return (id, item, distance, start, end) for every document and benchmark item that it contains.

    A match is a part of the document within ``edits`` times the item's length
    in edit distance, lower-cased; start and end count the bytes of the
    lower-cased document.  Items of fewer than
    ``shortest`` bytes prove no leak and are left out, as are null ones.  Null
    and empty documents match nothing.  The items are sent to the tasks in
    blocks of about ``block_bytes``, so a large benchmark takes several passes.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).cast("string").alias("text")).where(
        F.octet_length("text") >= max(shortest, GRAM)).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    blocks = max(1, ceil(total / block_bytes))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    arrow = pa.schema([("id", pa.int64()), ("item", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                       ("before", pa.string()), ("part", pa.string()), ("after", pa.string()), ("wanted", pa.string())])

    def passes(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        shared = spark.sparkContext.broadcast([(r.id, r.text.lower().encode("utf-8", "replace")) for r in rows])

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value)
            for batch in (b.slice(i, 2000) for b in batches for i in range(0, b.num_rows, 2000)):
                ids = batch.column(0).to_pylist()
                data = [(t.as_py() or "").lower().encode("utf-8", "replace") for t in batch.column(1)]
                found = [(ids[n], index.items[i][0], start, end, data[n][max(0, start - MARGIN):start].decode("utf-8", "ignore"),
                          data[n][start:end].decode("utf-8", "replace"), data[n][end:end + MARGIN].decode("utf-8", "ignore"), index.items[i][1].decode("utf-8", "replace")) for n, start, end, i in index.candidates(data)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), arrow.types)], schema=arrow)
        return texts.mapInArrow(tidy(match), "id long, item long, start long, end long, before string, part string, after string, wanted string")
    found = passes(0)
    for block in range(1, blocks):
        found = found.union(passes(block))

    def settle(distance: pd.Series, start: pd.Series, end: pd.Series, before: pd.Series, part: pd.Series, after: pd.Series,
               wanted: pd.Series) -> pd.DataFrame:
        out = []
        for far, a, z, left, middle, right, item in zip(distance, start, end, before, part, after, wanted):
            if far > int(edits * len(item)):
                text = left + middle + right
                far, first, last = closest_part(item, text)
                a += len(text[:first].encode()) - len(left.encode())
                z = a + len(text[first:last].encode())
            out.append((far if far <= int(edits * len(item)) else -1, a, z))
        return pd.DataFrame(out, columns=["distance", "start", "end"])
    settled = F.pandas_udf(settle, "distance int, start long, end long")
    # shifted ends cost an edit for each byte at most
    distance = F.expr(f"levenshtein(part, wanted, CAST({edits} * length(wanted) AS INT) + {MARGIN})")
    best = (found.withColumn("distance", distance).where("distance >= 0")
                 .select("id", "item", settled("distance", "start", "end", "before", "part", "after", "wanted").alias("match"))
                 .where("match.distance >= 0").groupBy("id", "item").agg(F.min("match").alias("best")))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.*")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its distance and its place in bytes."""
    return find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
