"""Byte-level BPE: texts to token ids and back, from a file of ranked tokens.

A text is split into words by a pattern.  A word that is a token itself is found
by a minimal perfect hash of the vocabulary.  Any other word starts as single
bytes, linked in a list, and a heap yields the pair of neighbours with the
lowest rank until no pair is a token.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.tables import read_table, tidy

# How the rank files' vocabularies split a text: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

TEXTS_AT_ONCE = 500
REMEMBERED_WORDS = 250_000  # per task


def _hashes(keys: Sequence[str]) -> np.ndarray:
    import xxhash
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


class PerfectHash:
    """Sends n known strings to the places 0 to n - 1, each to its own.

    Strings share a bucket by their hash.  Beginning with the largest bucket,
    each gets the first shift that sends all of its strings to free places.
    Any other string lands on some place too, so the caller compares.
    """

    def __init__(self, keys: Sequence[str], per_bucket: int = 4) -> None:
        self.size = len(keys)
        self.shifts = np.zeros(max(1, len(keys) // per_bucket), np.uint64)
        hashes = _hashes(keys)
        if len(np.unique(hashes)) < len(keys):
            raise ValueError("keys repeat, or two of them have the same hash")
        bucket = hashes % np.uint64(len(self.shifts))
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(keys) else []
        taken = np.zeros(self.size, bool)
        for rows in sorted(groups, key=len, reverse=True):
            first, tries = 0, 16
            while True:
                shift = np.arange(first, first + tries, dtype=np.uint64)
                places = np.sort(self._place(hashes[rows][None, :], shift[:, None]), axis=1)
                fits = ~taken[places].any(1) & (np.diff(places, axis=1) > 0).all(1)
                if fits.any():
                    break
                first, tries = first + tries, min(2 * tries, 65_536)
            found = int(fits.argmax())
            self.shifts[bucket[rows[0]]] = shift[found]
            taken[places[found]] = True

    def _place(self, hashes: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ (shifts * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed >> np.uint64(32)) % np.uint64(self.size)

    def places(self, keys: Sequence[str]) -> np.ndarray:
        hashes = _hashes(keys)
        return self._place(hashes, self.shifts[hashes % np.uint64(len(self.shifts))]).astype(np.int64)


class BytePairs:
    """Encodes and decodes by the given ranks of tokens, which must hold every single byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"the ranks lack {len(missing)} single bytes, such as {missing[0]}")
        self.ranks, self.pattern = ranks, pattern
        self.lengths = np.full(max(ranks.values()) + 1, -1)
        self.lengths[list(ranks.values())] = list(map(len, ranks))
        self.starts = np.cumsum(np.maximum(self.lengths, 0)) - self.lengths
        self.bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)
        whole = {}
        for token, i in ranks.items():
            try:
                whole[token.decode("utf-8")] = i
            except UnicodeDecodeError:  # part of a character, so never a whole word
                continue
        self.hash = PerfectHash(list(whole))
        places = self.hash.places(list(whole))
        self.words = [""] * len(whole)
        self.word_ids = np.zeros(len(whole), np.int32)
        for place, (word, i) in zip(places.tolist(), whole.items()):
            self.words[place], self.word_ids[place] = word, i
    @classmethod
    def from_file(cls, path: str) -> "BytePairs":
        """Read lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merge(self, word: str) -> list[int]:
        """The ids of a word that is no token: join the pair of lowest rank, the leftmost of equals, until none is a token."""
        data, rank = word.encode("utf-8"), self.ranks.get
        n = len(data)
        ends = list(range(1, n + 1))       # where the piece that starts here ends; 0 once it was joined to an earlier one
        before = list(range(-1, n))        # where the piece before this one starts
        pairs = [(r, i, i + 2) for i in range(n - 1) if (r := rank(data[i:i + 2])) is not None]
        heapq.heapify(pairs)
        while pairs:
            _, start, end = heapq.heappop(pairs)
            middle = ends[start]
            if not middle or middle >= n or ends[middle] != end:
                continue  # one of the two pieces has changed since
            ends[start], ends[middle], before[end] = end, 0, start
            if end < n and (r := rank(data[start:ends[end]])) is not None:
                heapq.heappush(pairs, (r, start, ends[end]))
            if start and (r := rank(data[before[start]:end])) is not None:
                heapq.heappush(pairs, (r, before[start], end))
        return [self.ranks[data[i:end]] for i, end in enumerate(ends) if end]

    def encode(self, texts: Iterable[str], merge: Callable[[str], list[int]] | None = None) -> list[np.ndarray]:
        """Each text's token ids; no string in a text counts as a special token.

        A word that occurs more than once in the texts is looked up once.
        ``merge`` may stand in for the method, to remember its results.
        """
        import regex
        merge, split, number = merge or self.merge, regex.compile(self.pattern).findall, {}
        numbered = [np.array([number.setdefault(w, len(number)) for w in split(text)], np.int32) for text in texts]
        places = self.hash.places(list(number))
        found = [(i,) if self.words[place] == word else merge(word)
                 for word, place, i in zip(number, places.tolist(), self.word_ids[places].tolist())]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int32, lengths.sum())
        return [_gather(ids, np.cumsum(lengths) - lengths, lengths, words) for words in numbered]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the tokens; an unknown id is an error."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self.lengths) or self.lengths[ids].min() < 0):
            raise ValueError("no token has one of these ids")
        return _gather(self.bytes, self.starts, self.lengths, ids).tobytes()


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """The values of all ``pieces`` one after the other, where piece p has ``lengths[p]`` of them from ``starts[p]``."""
    n = lengths[pieces]
    return values[np.repeat(starts[pieces] - np.cumsum(n) + n, n) + np.arange(n.sum())]


def encode_documents(docs: DataFrame, coder: BytePairs, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, ids) per row, ids an array<int>.

    A null text counts as empty and has no ids.  Repeated rows and null ids
    stay; other columns are left out.  An empty table gives an empty result.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merge = lru_cache(REMEMBERED_WORDS)(coder.merge)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                found = coder.encode(((t.as_py() or b"").decode("utf-8", "replace") for t in part.column(1)), merge)
                ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["id", "ids"])
    read = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return read.mapInArrow(tidy(encode), "id long, ids array<int>").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, coder: BytePairs, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for; null ids give null."""
    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        return pa.array([coder.decode(np.asarray(i.values)) if i.is_valid else None for i in ids], pa.binary())
    return encoded.withColumn("decoded", decoded(F.col(ids_col)))


def encoded_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and checksum of each document's token ids, and the checksum of the text decoded from them."""
    coder = BytePairs.from_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = decode_documents(encode_documents(read_table(spark, base_dir, "documents"), coder), coder)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
