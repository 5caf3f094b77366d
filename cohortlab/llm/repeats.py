"""Removal of long strings that occurred before, by suffix sorting.

Every string of ``window`` bytes that also starts earlier is removed.  Two equal
windows hold the same least hash of a short piece, so windows are dealt to
tasks by that hash and equal ones always meet.  Neighbouring windows with the
same least hash travel as one run of text.

Most runs are new or whole copies, which their hash tells.  The rest, where a
repeated passage begins or ends within the run, are suffix-sorted by difference
cover: the suffixes at two of three positions are sorted by triples, recursing
on the triples' names, the remaining ones by their first byte and the rank that
follows, and both are merged.  Windows with equal bytes are then neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import quote
from cohortlab.llm.tables import read_table, release_shuffles, task_count, tidy
from cohortlab.session import reliable_checkpoint

PIECE = 32
GROUP_BYTES = 4_000_000
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(9).integers(1, 1 << 63, 256, np.uint64)
_powers: dict[str, np.ndarray] = {}
#: A run of windows: its shared hash, its text's hash, document, first byte, number of windows,
#: and whether it may hold one window twice, as "ab ab ab" does.
RUN = np.dtype([("key", "<u4"), ("text", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("count", "<u4"), ("loops", "u1")])


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) <= size:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(max(size, 1 << 20) + 1, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


def runs(docs: list[tuple[int, bytes]], window: int) -> np.ndarray:
    """The runs of all windows of the documents, in order."""
    data = np.frombuffer(b"".join(d for _, d in docs), np.uint8)
    if len(data) < window:
        return np.zeros(0, RUN)
    up, down = _power_table(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:len(data)], dtype=np.uint64, out=total[1:])
    pieces = _mixed((total[PIECE:] - total[:-PIECE]) * down[:len(data) - PIECE + 1])
    least, wide, width = pieces, 1, window - PIECE + 1
    while wide < width:
        step = min(wide, width - wide)
        least = np.minimum(least[:-step], least[step:])
        wide += step
    # pieces that are the least of some window, where the next such piece is equal and no window lies between them
    most, wide = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)]), 1
    while wide < width:
        step = min(wide, width - wide)
        most = np.maximum(most[:-step], most[step:])
        wide += step
    chosen = np.flatnonzero(pieces == most)
    equal = np.flatnonzero((pieces[chosen[1:]] == pieces[chosen[:-1]]) & (np.diff(chosen) <= width))
    sizes = np.array([len(d) for _, d in docs])
    ends = np.cumsum(sizes)
    number = np.repeat(np.arange(len(docs)), sizes)[:len(least)]
    valid = np.arange(len(least)) + window <= ends[number]
    begins = valid.copy()
    begins[1:] &= (least[1:] != least[:-1]) | (number[1:] != number[:-1])
    first = np.flatnonzero(begins)
    count = np.diff(np.append(np.cumsum(valid)[first] - 1, valid.sum()))
    out = np.zeros(len(first), RUN)
    out["key"], out["count"] = least[first] >> np.uint64(32), count
    out["text"] = _mixed((total[first + count + window - 1] - total[first]) * down[first]) ^ count.astype(np.uint64)
    out["doc"] = np.array([i for i, _ in docs], np.int64)[number[first]]
    out["start"] = first - (ends - sizes)[number[first]]
    out["loops"] = (np.searchsorted(chosen[equal + 1], first + count + width - 1) > np.searchsorted(chosen[equal], first))
    return out


def _groups(*columns: np.ndarray) -> np.ndarray:
    """True where a sorted row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def suffix_ranks(text: np.ndarray, depth: int, known: int = 1) -> np.ndarray:
    """The rank of every suffix; those equal in their first ``depth`` bytes may share or order their ranks freely.

    Difference cover modulo 3.  ``text`` holds whole numbers from 1 on, each
    standing for ``known`` bytes.
    """
    n = len(text)
    s = np.concatenate([text.astype(np.int64), np.zeros(4, np.int64)])
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    width = int(s.max()) + 2
    pair = s[sample] * width + s[sample + 1]
    if width < 1 << 20:
        triple = pair * width + s[sample + 2]
    else:
        triple = np.unique(pair, return_inverse=True)[1] * width + s[sample + 2]
    distinct, names = np.unique(triple, return_inverse=True)
    if len(distinct) < len(sample) and known * 3 < depth:
        names = suffix_ranks(names + 1, depth, known * 3)
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = names + 1
    rest, size = np.arange(0, n, 3), int(rank.max()) + 2
    first, second = sample[sample % 3 == 1], sample[sample % 3 == 2]
    one = lambda i: s[i] * size + rank[i + 1]
    heads = np.unique(np.concatenate([s[rest] * width + s[rest + 1], s[second] * width + s[second + 1]]))
    two = lambda i: np.searchsorted(heads, s[i] * width + s[i + 1]) * size + rank[i + 2]
    rest = rest[np.argsort(one(rest), kind="stable")]
    before = (np.searchsorted(np.sort(one(first)), one(rest)) + np.searchsorted(np.sort(two(second)), two(rest)))
    place = np.arange(len(rest)) + np.maximum.accumulate(before) if len(rest) else before
    out, free = np.zeros(n + 1, np.int64), np.ones(len(rest) + len(sample), bool)
    out[rest], free[place] = place, False
    out[sample[np.argsort(rank[sample], kind="stable")]] = np.flatnonzero(free)
    return out[:n]


def _window_hashes(text: np.ndarray, window: int) -> np.ndarray:
    up, down = _power_table(len(text))
    total = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_CODES[text] * up[:len(text)], dtype=np.uint64, out=total[1:])
    return (total[window:] - total[:-window]) * down[:len(text) - window + 1]


def repeated_windows(texts: list[bytes], docs: np.ndarray, starts: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """(document, start) of the windows of the runs that also start earlier, in that order.

    A run with c windows is c + ``window`` - 1 bytes of text.  Windows whose
    hash no other window has are set aside before sorting.
    """
    text = np.frombuffer(b"".join(texts), np.uint8)
    base = np.cumsum([0, *map(len, texts)])[:-1]
    run = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = base[run] + nth
    hashes = _window_hashes(text, window)[place]
    order = np.argsort(hashes, kind="stable")
    alone = _groups(hashes[order])
    del hashes
    shared = np.zeros(len(place), bool)
    shared[order] = ~(alone & np.append(alone[1:], True))
    run, nth, place = run[shared], nth[shared], place[shared]
    doc, start = docs[run], starts[run] + nth
    del order, alone, shared, run, nth
    if not len(place):
        return np.zeros((0, 2), np.int64)
    # keep only the text that these windows cover
    covered = np.zeros(len(text) + 1, np.int64)
    np.add.at(covered, place, 1)
    np.add.at(covered, place + window, -1)
    covered = np.cumsum(covered[:-1]) > 0
    place, text = (np.cumsum(covered) - 1)[place], np.append(text[covered], np.zeros(window, np.uint8))
    order = np.argsort(suffix_ranks(text.astype(np.int64) + 1, window)[place], kind="stable")
    doc, start, place = doc[order], start[order], place[order]
    same = np.ones(len(place) - 1, bool)
    for at in range(window):
        left = np.flatnonzero(same)
        same[left] = text[place[left] + at] == text[place[left + 1] + at]
    return _later(np.cumsum(np.append(True, ~same)), doc, start)


def _later(group: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """(document, start) of all members of each group but the earliest."""
    order = np.lexsort((start, doc, group))
    group, doc, start = group[order], doc[order], start[order]
    first = np.maximum.accumulate(np.where(_groups(group), np.arange(len(group)), 0))
    later = (doc != doc[first]) | (start != start[first])
    return np.stack([doc[later], start[later]], 1).astype(np.int64)


_FOUND = pa.schema([("doc", pa.int64()), ("key", pa.int64()), ("kind", pa.int32()), ("span", pa.int64())])
REPEATED, MIXED, CROWDED = 0, 1, 2


def _compare_runs(table: pa.Table, crowd: int) -> pa.Table:
    """Tell whole repeats from runs that share their hash with different ones."""
    rows = np.frombuffer(b"".join(table["data"].to_pylist()), RUN)
    rows = rows[np.lexsort((rows["start"], rows["doc"], rows["text"], rows["key"]))]
    new = _groups(rows["key"], rows["text"])
    first = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
    again = (rows["doc"] != rows["doc"][first]) | (rows["start"] != rows["start"][first])
    number = np.cumsum(_groups(rows["key"])) - 1
    kinds = np.bincount(number, new).astype(int)[number]
    kind = np.where(again, REPEATED, np.where(kinds > crowd, CROWDED, MIXED))
    keep = again | (new & ((kinds > 1) | (rows["loops"] > 0)))
    span = rows["start"].astype(np.int64) << 32 | rows["count"].astype(np.int64)
    return pa.table([pa.array(x[keep].astype(t)) for x, t in (
        (rows["doc"], np.int64), (rows["key"], np.int64), (kind, np.int32), (span, np.int64))], schema=_FOUND)


def _covered(spans: list[int], window: int, size: int) -> list[tuple[int, int]]:
    """The bytes that runs of windows cover, as maximal (begin, end) spans."""
    out: list[tuple[int, int]] = []
    for span in sorted(spans):
        begin, end = span >> 32, min(size, (span >> 32) + (span & 0xFFFFFFFF) + window - 1)
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        elif begin < end:
            out.append((begin, end))
    return out


def find_repeats(docs: DataFrame, window: int = 100, crowd: int = 20_000) -> DataFrame:
    """(id, spans) of the documents (id, text) with repeated windows; a span is start << 32 | number of windows.

    If more than ``crowd`` different runs share one hash, as where very many
    documents continue with one passage, their windows are dealt one by one.
    """
    release_shuffles(docs.sparkSession)
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).head()[0]
    parts = max(5 * task_count(docs), -(-size // GROUP_BYTES))  # a task holds one group at a time

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, part, size = [], [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                part.append((key, text.as_py()))
                size += len(part[-1][1])
                if size > 400_000:
                    found.append(runs(part, window))
                    part, size = [], 0
            rows = np.concatenate([*found, runs(part, window)]) if part or found else np.zeros(0, RUN)
            bucket = rows["key"] % parts
            rows = rows[np.argsort(bucket, kind="stable")]
            ends = np.cumsum(np.bincount(bucket, minlength=parts))
            used = np.flatnonzero(np.diff(ends, prepend=0))
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(
                [rows[ends[b - 1] if b else 0:ends[b]].tobytes() for b in used], pa.binary())], names=["bucket", "data"])
    binary = docs.select("id", F.col("text").cast("binary").alias("text"))
    compared = (binary.mapInArrow(tidy(scan), "bucket int, data binary").groupBy("bucket")
                      .applyInArrow(lambda t: _compare_runs(t, crowd), "doc long, key long, kind int, span long"))
    pick = lambda *kinds: F.collect_list(F.when(F.col("kind").isin(*kinds), F.col("span")))
    found = reliable_checkpoint(compared.groupBy("doc").agg(
        pick(REPEATED).alias("spans"), F.collect_list(F.when(F.col("kind") != REPEATED, F.struct("key", "kind", "span"))).alias("open")))
    release_shuffles(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, runs_ in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                text = text.as_py()
                for run in runs_.as_py():
                    start, count = run["span"] >> 32, run["span"] & 0xFFFFFFFF
                    if run["kind"] == MIXED:
                        out.append((run["key"] % parts, doc, start, text[start:start + count + window - 1]))
                    else:
                        pieces = ((i, text[i:i + window]) for i in range(start, start + count))
                        out += [(int.from_bytes(hashlib.blake2b(p, digest_size=4).digest()) % parts, doc, i, p) for i, p in pieces]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*out), (pa.int32(), pa.int64(), pa.int64(), pa.binary()))], names=["bucket", "doc", "start", "text"])

    def sort(table: pa.Table) -> pa.Table:
        texts = table["text"].to_pylist()
        found = repeated_windows(texts, table["doc"].to_numpy(), table["start"].to_numpy(),
                                 np.array([len(t) - window + 1 for t in texts]), window)
        found = np.unique(found, axis=0)
        doc, start = found[:, 0], found[:, 1]
        first = np.flatnonzero(_groups(doc, start - np.arange(len(start))))
        count = np.diff(np.append(first, len(start)))
        return pa.table({"doc": doc[first], "span": start[first] << 32 | count})
    unsure = found.where(F.size("open") > 0).select(F.col("doc").alias("id"), "open")
    sorted_ = (binary.join(unsure, "id").select("id", "text", "open")
                     .mapInArrow(tidy(cut), "bucket int, doc long, start long, text binary")
                     .groupBy("bucket").applyInArrow(sort, "doc long, span long"))
    return (found.select("doc", F.explode("spans").alias("span")).union(sorted_)
                 .groupBy(F.col("doc").alias("id")).agg(F.collect_list("span").alias("spans")))


def _to_characters(data: bytes, cuts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The cuts of UTF-8 text, widened where they begin or end within a character."""
    inside = lambda at: at < len(data) and data[at] & 0xC0 == 0x80
    out: list[tuple[int, int]] = []
    for begin, end in cuts:
        while inside(begin):
            begin -= 1
        while inside(end):
            end += 1
        if out and begin <= out[-1][1]:
            begin = out.pop()[0]
        out.append((begin, end))
    return out


def remove_repeats(docs: DataFrame, window: int = 100, whole_characters: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add kept, the bytes left, and removed, the maximal (begin, end) spans taken out, to every row.

    A byte goes if it lies in a string of ``window`` bytes that also starts
    earlier, in a smaller id or further up in the same text, overlaps included.
    All strings are judged on the input.  A null text is empty; texts shorter
    than ``window`` stay whole.  Rows with equal ids count as one document, so
    copies of a row all keep the same bytes; a null id comes before all others.
    With ``whole_characters``, a character that a cut goes through goes too, so
    that the bytes left are text.  Columns named kept or removed are replaced.
    """
    key = F.coalesce(docs[id_col].cast("long"), F.lit(-(1 << 63)))
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    spans = find_repeats(docs.select(key.alias("id"), text.alias("text")), window).select(F.col("id").alias("_id"), "spans")

    span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])

    @F.arrow_udf("kept binary, removed array<struct<begin: long, end: long>>")
    def stripped(texts: pa.Array, found: pa.Array) -> pa.Array:
        kept, removed = [], []
        for text, spans in zip(texts, found):
            data = text.as_py()
            cuts = _covered(spans.as_py() or [], window, len(data))
            cuts = _to_characters(data, cuts) if whole_characters else cuts
            edges = [0, *(e for cut in cuts for e in cut), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])) if cuts else data)
            removed.append([{"begin": a, "end": b} for a, b in cuts])
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.list_(span))], names=["kept", "removed"])
    # The row's own columns travel as one, so that none can clash with those added here, and the text only once.
    own = F.struct(*[quote(c) for c in docs.columns if c not in ("kept", "removed")])
    joined = docs.select(own.alias("_row"), key.alias("_id")).join(spans, "_id", "left")
    data = F.coalesce(joined[f"_row.{text_col}"].cast("string"), F.lit("")).cast("binary")
    return joined.withColumn("_left", stripped(data, "spans")).select("_row.*", "_left.kept", "_left.removed")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats 100 bytes that came before, and a digest of what is left."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
    return remove_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", (F.octet_length("kept") + size).cast("long").alias("n_bytes"), size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
