"""Packing of tokenised documents into fixed-length training sequences.

Documents are tokenised and cut where they exceed a sequence.  Only the
histogram of piece lengths is planned centrally: lengths are placed longest
first, each into the emptiest sequence pattern that still has room, updating
how often every pattern occurs.  Pieces then find their place by their rank
among the pieces of equal length, so no piece passes through the driver.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.tables import read_table, tidy
from cohortlab.session import reliable_checkpoint

CACHED_WORDS = 300_000
#: How byte-level BPE cuts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACES = re.compile(r" (?:\s|$)")


class CachedEncoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes, for a byte-level BPE file.

    Such a tokeniser never joins a space that precedes a visible character to
    what stands before it, so texts are cut there and frequent words are looked
    up in a cache of bounded size.  Texts with special tokens, and files whose
    merges don't follow their ids, go through the tokeniser itself.
    """

    def __init__(self, tokenizer_file: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            parts = json.load(f)
        model, split = parts["model"], parts.get("pre_tokenizer") or {}
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        letters = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        byte_of = {chr(b): b for b in letters} | {
            chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in letters)}
        merged = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in model.get("merges", [])]
        ranks = {bytes(map(byte_of.get, t)): i for t, i in model["vocab"].items() if t not in self.special}
        self.fast = None
        if (split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and not parts.get("normalizer")
                and [model["vocab"][m] for m in merged] == list(range(256, 256 + len(merged)))):
            self.fast = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.words: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return array("I", self.fast.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        if self.fast is None or any(s in text for s in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if _SPACES.search(text):
            return self._ids(text)
        first, *words = text.split(" ")
        known = self.words
        if len(known) > CACHED_WORDS:
            known.clear()
        out = [self._ids(first)]
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = self._ids(" " + word)
                if len(word) < 40:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> CachedEncoder:
    """The worker process's encoder, kept from task to task."""
    return CachedEncoder(tokenizer_file)


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """(count, lengths) of sequence patterns that hold every length as often as the histogram says.

    Shortest-pack-first: lengths go longest first into the pattern with the
    most room; a new pattern starts only where none has room.
    """
    room: dict[int, list[tuple[int, list[int]]]] = {capacity: []}
    heap: list[int] = []

    def put(count: int, pattern: list[int], left: int) -> None:
        if count:
            if not room.get(left):
                room[left] = []
                heapq.heappush(heap, -left)
            room[left].append((count, pattern))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            while heap and not room[-heap[0]]:
                heapq.heappop(heap)
            if heap and -heap[0] >= length:
                space = -heap[0]
                count, pattern = room[space].pop()
                used = min(count, left)
                put(count - used, pattern, space)
                put(used, [*pattern, length], space - length)
                left -= used
            else:
                fit = capacity // length
                if left >= fit:
                    put(left // fit, [length] * fit, capacity - fit * length)
                    left %= fit
                else:
                    put(1, [length] * left, capacity - left * length)
                    left = 0
    return [p for patterns in room.values() for p in patterns]


def _places(patterns: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, first sequence, offset) for each place of each pattern."""
    out, taken, sequence = [], {}, 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rank = taken.get(length, 0)
            out.append((length, rank, rank + count, sequence, offset))
            taken[length] = rank + count
            offset += length
        sequence += count
    return out


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, keep_ids: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every text, append ``end_id``, cut into pieces of at most ``capacity`` ids.

    ``part`` and ``nth`` number the pieces of one length inside each task.
    """
    fields = [("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
              ("doc_tokens", pa.int64()), ("part", pa.int64()), ("nth", pa.int64())]
    schema = pa.schema([*fields, *([("ids", pa.list_(pa.int32()))] if keep_ids else [])])
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, part, seen = encoder(tokenizer_file), TaskContext.get().partitionId(), {}
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = shared.encode(text.as_py() or "") + end
                total = len(data) // 4
                for start in range(0, total, capacity):
                    piece = data[4 * start:4 * (start + capacity)]
                    length = len(piece) // 4
                    nth = seen.get(length, 0)
                    seen[length] = nth + 1
                    row = (key, start, length, zlib.crc32(piece), total, part, nth)
                    rows.append((*row, memoryview(piece).cast("I").tolist()) if keep_ids else row)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
        shared.words.clear()  # the process goes on to other work

    types = "id long, start long, length long, ids_crc32 long, doc_tokens long, part long, nth long"
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        tidy(cut), types + (", ids array<int>" if keep_ids else ""))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1, keep_ids: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return one row per piece: id, start, length, ids_crc32, doc_tokens, sequence_id, offset (and ids).

    A null or empty text is one piece that holds only ``end_id``.  Repeated
    rows are packed once each.  An empty table gives an empty result.  The plan
    depends on at most ``capacity`` counts, and its size on nothing else.
    """
    pieces = reliable_checkpoint(token_pieces(docs, tokenizer_file, capacity, end_id, keep_ids, id_col, text_col))
    parts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    places = docs.sparkSession.createDataFrame(
        _places(plan_sequences(histogram, capacity)),
        "_length long, _from long, _to long, _sequence long, offset long")
    ranked = pieces.join(parts, ["length", "part"]).withColumn("_rank", F.col("nth") + F.col("_before"))
    packed = ranked.join(F.broadcast(places), (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from"))
                         & (F.col("_rank") < F.col("_to")))
    return packed.select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
                         (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset",
                         *(["ids"] if keep_ids else []))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens.

    ``tokenizer_dir`` (by default the environment's TOKENIZER_DIR) holds byte_bpe_50k.json.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
