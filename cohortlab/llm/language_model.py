"""Log-probabilities of texts under an n-gram model learned from the corpus.

A word's own probability is its discounted share of all training words; the
discounts together are the probability of a new word, which counts as one kind.
Word pairs refine it, all of them: neighbouring words are dealt to tasks by the
first one, and every task builds a compact trie of its pairs' smoothed
probabilities and looks its share of the texts up there.

No task has all words or pairs.  Only the most frequent words' counts are sent to
all tasks; those of the others are joined to the tasks that meet them.  Pairs whose
first word alone would fill a task are dealt by both words, and a pair that would
do so is dealt evenly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.language import id_remainder
from cohortlab.llm.tables import read_table, release_shuffles, task_count, tidy
from cohortlab.llm.trie import Trie, fit_pairs
from cohortlab.session import reliable_checkpoint

END = b""  # no word is empty, so it stands for the end of a text, and for what precedes the first word
#: Words without a place among the most frequent ones are numbered from here on, by a hash.
RARE = 1 << 62
GROUP_WORDS = 2_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Two neighbouring words, and twice the text's place in its block, plus one if the text is learned from.
PAIR = np.dtype([("before", "<i8"), ("word", "<i8"), ("text", "<u4")])
#: What a task adds to a text: known words, base score and score.
PART = np.dtype([("text", "<u4"), ("known", "<u4"), ("base", "<f8"), ("full", "<f8")])


_BLOCK = pa.schema([("block", pa.int64()), ("size", pa.int64()), ("data", pa.binary()), ("ids", pa.list_(pa.int64())),
                    ("sizes", pa.list_(pa.int64()))])


def _packed(columns: list[np.ndarray], kind: np.dtype) -> bytes:
    """The columns one after the other, compressed."""
    return pa.compress(b"".join(c.astype(kind[i]).tobytes() for i, c in enumerate(columns)), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int, kind: np.dtype) -> list[np.ndarray]:
    data = pa.decompress(data, size * kind.itemsize, "zstd", asbytes=True)
    return [np.frombuffer(data, kind[i], size, size * sum(kind[k].itemsize for k in range(i))) for i in range(len(kind))]


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text and its end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n, uses) for every word of docs (text, learn): n counts it in the texts to learn from, uses in all."""
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64()), ("uses", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter[bytes], Counter[bytes]] = Counter(), Counter()

        def flush() -> Iterator[pa.RecordBatch]:
            for learn, counts in enumerate(found):
                uses = pa.array(counts.values(), pa.int64())
                n = uses if learn else pa.array(np.zeros(len(uses), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), n, uses], schema=schema)
                counts.clear()
        for batch in batches:
            for text, learn in zip(batch.column(0), batch.column(1).to_pylist()):
                found[learn].update(words(text.as_py()))
            if sum(map(len, found)) > 500_000:
                yield from flush()
        yield from flush()
    return docs.select("text", "learn").mapInArrow(tidy(count), "word binary, n long, uses long").groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def least_count(counted: DataFrame, most: int) -> int:
    """The least number of uses for which at most ``most`` rows have that many or more."""
    kept, least = 0, 1 << 62
    for n, rows in counted.groupBy("uses").count().orderBy(F.desc("uses")).limit(most + 1).collect():
        kept += rows
        if kept > most:
            break
        least = n
    return least


def blocks(batches: Iterator[pa.RecordBatch], most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batches, cut where the texts (first column) reach about ``most`` bytes."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // most
        edges = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if a < b)


def rare_number(word: bytes) -> int:
    """The number of a rare word; ``RARE_NUMBER`` is the same in SQL."""
    return RARE | xxhash.xxh64_intdigest(word, 42) >> 2


RARE_NUMBER = f"{RARE} | shiftrightunsigned(xxhash64(word), 2)"


def number_words(docs: DataFrame, names: object) -> DataFrame:
    """The texts of docs (text, learn, id, row) in blocks, their words as numbers: splitting texts is slow, so it is done once.

    A word's number is its place among the frequent ``names``.  Rare words are numbered -1, -2 and so on within their block, which
    lists their hashes.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {w: i for i, w in enumerate(names.value)}
        for batch in blocks(batches):
            split = [words(t) for t in batch.column(0).to_pylist()]
            found = list(chain.from_iterable(split))
            numbers = np.fromiter(map(places.get, found, repeat(-1)), np.int32, len(found))
            at = np.flatnonzero(numbers < 0)
            odd = [found[i] for i in at.tolist()]
            rare = {w: -1 - i for i, w in enumerate(dict.fromkeys(odd))}
            numbers[at] = np.fromiter(map(rare.get, odd), np.int32, len(odd))
            yield pa.RecordBatch.from_arrays([
                pa.array([batch.column(3)[0].as_py()]), pa.array([batch.column(1).to_pylist()], pa.list_(pa.bool_())),
                pa.array([batch.column(2).to_pylist()], pa.list_(pa.int64())), pa.array([[len(s) for s in split]], pa.list_(pa.int64())),
                pa.array([pa.compress(numbers.tobytes(), "zstd", asbytes=True)], pa.binary()), pa.array([list(map(rare_number, rare))], pa.list_(pa.int64()))],
                names=["block", "learn", "ids", "sizes", "numbers", "rare"])
    return docs.select("text", "learn", "id", "row").mapInArrow(
        tidy(number), "block long, learn array<boolean>, ids array<long>, sizes array<long>, numbers binary, rare array<long>")


class Block:
    """One row of ``number_words``: the numbers of all its words, rare ones by a hash from RARE on."""

    def __init__(self, row: dict[str, object]) -> None:
        self.block, self.ids, self.learn = row["block"], row["ids"], np.array(row["learn"], bool)
        self.sizes = np.array(row["sizes"], np.int64)
        size = int(self.sizes.sum())
        numbers = np.frombuffer(pa.decompress(row["numbers"], size * 4, "zstd", asbytes=True), np.int32)
        self.hashes = np.array(row["rare"], np.int64)
        self.is_rare = np.flatnonzero(numbers < 0)
        self.places = -1 - numbers[self.is_rare]
        self.numbers = numbers.astype(np.int64)
        self.numbers[self.is_rare] = self.hashes[self.places]


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield Block(batch.slice(i, 1).to_pylist()[0])


def preceding(numbers: np.ndarray, end: int) -> np.ndarray:
    """The number of the word before each; every text ends with END, so it also precedes the next one's first word."""
    return np.append(end, numbers[:-1])


def context_counts(numbered: DataFrame, end: int, heavy: int, crowd: float) -> list[tuple[int, int, int, list[tuple[int, int]]]]:
    """For the first ``heavy`` words: number, how often one follows it, how many kinds do, and (word, n) of those used over ``crowd`` times."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            before = preceding(block.numbers, end)
            at = np.flatnonzero(before < heavy)
            before, numbers, learn = before[at], block.numbers[at], np.repeat(block.learn, block.sizes)[at]
            order = np.lexsort((numbers, before))
            if len(order):
                b, w = before[order], numbers[order]
                first = np.flatnonzero(np.append(True, (b[1:] != b[:-1]) | (w[1:] != w[:-1])))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (b[first], w[first], np.add.reduceat(
                    learn[order].astype(np.int64), first), np.diff(np.append(first, len(order))))], names=["before", "word", "n", "uses"])
    pairs = numbered.mapInArrow(tidy(count), "before long, word long, n long, uses long").groupBy("before", "word").agg(
        F.sum("n").alias("n"), F.sum("uses").alias("uses"))
    return pairs.groupBy("before").agg(F.sum("n"), F.count_if(F.col("n") > 0), F.collect_list(
        F.when(F.col("uses") > crowd, F.struct("word", "n")))).collect() if heavy else []


def pair_logs(before: np.ndarray, word: np.ndarray, n: np.ndarray, seen: np.ndarray, kinds: np.ndarray, single: np.ndarray,
              discount: float = 0.75) -> np.ndarray:
    """Log10 probabilities of different pairs, from a trie of those with n > 0.

    ``seen`` and ``kinds`` say how often a word follows the pair's first one and how many
    different ones do; ``single`` is the second word's own probability.
    """
    numbers, local = np.unique(np.concatenate([before, word]), return_inverse=True)
    context, follows = local[:len(before)], local[len(before):]
    total, spare, alone = np.ones(len(numbers)), np.ones(len(numbers)), np.ones(len(numbers))
    total[context], alone[follows] = np.maximum(seen, 1), single
    spare[context] = np.where(seen > 0, discount * kinds / np.maximum(seen, 1), 1)
    stored, bits = n > 0, max(1, len(numbers).bit_length())
    if not stored.any():
        return np.log10(spare[context] * single)
    trie = Trie(fit_pairs((context << bits | follows)[stored], n[stored], total, alone, bits, discount, spare))
    known, logs = trie.pair_logs(context, follows)
    return logs / np.log(10) + np.where(known, 0, np.log10(single))


def score_texts(docs: DataFrame, learn: str, frequent: int = 200_000, discount: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, n_tokens, n_known, train_tokens, base_score, score) per row.

    ``learn`` is SQL over the input's columns that picks the texts to learn
    from.  A text's tokens are its words and one end; null and empty texts have
    the end alone.  base_score adds one to every count and to the number of
    kinds; score is the model's, from all words and all pairs.  Counts of the
    ``frequent`` most frequent words are sent to all tasks, which changes the
    work but not the result.  Repeated rows count and are returned as often
    as they occur.  Without texts to learn from, all words are equally new.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.coalesce(F.expr(learn), F.lit(False)).alias("learn"),
                       F.col(id_col).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"))
    vocabulary = reliable_checkpoint(count_words(rows))
    tokens, all_kinds, uses = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.coalesce(F.sum("uses"), F.lit(0))).head()
    parts = max(task_count(docs), -(-uses // GROUP_WORDS))  # a task holds one group of pairs at a time
    new = max(discount * all_kinds, 1.0)  # the discounts' sum, which is what a new word gets
    top = vocabulary.where((F.col("uses") >= least_count(vocabulary, frequent)) | (F.col("word") == END)).toArrow().sort_by(
        [("uses", "descending"), ("word", "ascending")])
    names, crowd = top["word"].to_pylist(), uses / parts
    end, heavy = names.index(END) if END in names else -1, int((top["uses"].to_numpy() > crowd).sum())
    shared = spark.sparkContext.broadcast(names)
    contexts = np.zeros((2, heavy), np.int64)
    crowded = {}
    numbered = reliable_checkpoint(number_words(rows, shared))
    release_shuffles(spark)
    for before, n, different, pairs in context_counts(numbered, end, heavy, crowd):
        contexts[:, before] = n, different
        crowded |= {before << 32 | word: n for word, n in pairs}
    release_shuffles(spark)
    codes = np.array(sorted(crowded), np.int64)
    counts = spark.sparkContext.broadcast((top["n"].to_numpy(), contexts, codes, np.array([crowded[c] for c in codes.tolist()], np.int64)))

    def is_crowded(before: np.ndarray, word: np.ndarray) -> np.ndarray:
        return (before < heavy) & (word < RARE) & np.isin(before << 32 | word & 0xFFFFFFFF, codes)

    def deal(before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """A hash for each pair; its high bits choose the task."""
        mixed = before.astype(np.uint64) * _MIX
        mixed ^= np.where(before < heavy, word, 0).astype(np.uint64) * _MIX >> np.uint64(7)
        mixed = (mixed ^ mixed >> np.uint64(31)) * _MIX
        even = np.flatnonzero(is_crowded(before, word))
        mixed[even] = even.astype(np.uint64) * _MIX
        return mixed

    task = lambda mixed: ((mixed >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            at = block.is_rare
            tasks = task(deal(preceding(block.numbers, end)[at], block.numbers[at])).astype(np.int64)
            place, tasks = np.divmod(np.unique(block.places * np.int64(parts) + tasks), parts)
            yield pa.RecordBatch.from_arrays([pa.array(block.hashes[place]), pa.array(tasks.astype(np.int32))], names=["number", "task"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            before = preceding(block.numbers, end)
            mixed = deal(before, block.numbers)
            order = np.argsort(mixed)
            text = np.repeat(np.arange(len(block.sizes)) * 2 + block.learn, block.sizes)
            edges = np.searchsorted(task(mixed[order]), np.arange(parts + 1))
            used = np.flatnonzero(np.diff(edges))
            data = [_packed([x[order[edges[k]:edges[k + 1]]] for x in (before, block.numbers, text)], PAIR) for k in used]
            # the texts' ids and sizes travel along, so that they are read together with the words
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(used, block.block % parts).astype(np.int32)), pa.array([block.block] * (len(used) + 1)),
                pa.array(np.append(np.diff(edges)[used], 0)), pa.array([*data, b""], pa.binary()),
                pa.array([None] * len(used) + [block.ids], pa.list_(pa.int64())),
                pa.array([None] * len(used) + [block.sizes.tolist()], pa.list_(pa.int64()))], names=["task", *_BLOCK.names])

    def score(pairs: pa.Table, rare: pa.Table) -> pa.Table:
        heads = pairs.filter(pc.equal(pairs["size"], 0)).select(_BLOCK.names)
        pairs = pairs.filter(pc.greater(pairs["size"], 0))
        if not pairs.num_rows:
            return heads.cast(_BLOCK)
        seen_top, contexts, codes, crowded = counts.value
        sizes = pairs["size"].to_numpy()
        before, word, text = (np.concatenate(x) for x in zip(*(_unpacked(d.as_py(), n, PAIR) for d, n in zip(pairs["data"], sizes.tolist()))))
        key = before.astype(np.uint64) * _MIX
        key = (key ^ key >> np.uint64(31)) * _MIX + word.astype(np.uint64)
        order = np.argsort(key)
        begins, pair = np.append(True, np.diff(key[order]) != 0), np.empty(len(key), np.int64)
        first, pair[order] = order[begins], np.cumsum(begins) - 1
        del key, order, begins
        n, b, w = np.bincount(pair, text & 1).astype(np.int64), before[first], word[first]
        even = np.flatnonzero(is_crowded(b, w))
        n[even] = crowded[np.searchsorted(codes, b[even] << 32 | w[even])]
        _, context = np.unique(b, return_inverse=True)
        seen, kinds = np.bincount(context, n)[context], np.bincount(context, n > 0)[context]
        wide = np.flatnonzero(b < heavy)
        seen[wide], kinds[wide] = contexts[:, b[wide]]
        count, is_rare = np.zeros(len(w), np.int64), w >= RARE
        count[~is_rare] = seen_top[w[~is_rare]]
        if is_rare.any():
            numbers = rare["number"].to_numpy()
            order = np.argsort(numbers)
            count[is_rare] = rare["n"].to_numpy()[order[np.searchsorted(numbers, w[is_rare], sorter=order)]]
        full = pair_logs(b, w, n, seen, kinds, np.where(count > 0, count - discount, new) / max(tokens, 1.0))
        base = np.log10((count + 1) / (tokens + all_kinds + 1.0))
        place = np.repeat(np.arange(len(sizes)), sizes) << 32 | text >> 1
        places, at = np.unique(place, return_inverse=True)
        sums = [places & 0xFFFFFFFF, *(np.bincount(at, x[pair]) for x in (count > 0, base, full))]
        edges = np.searchsorted(places >> 32, np.arange(len(sizes) + 1))
        data = [_packed([x[a:z] for x in sums], PART) for a, z in zip(edges, edges[1:])]
        none = pa.nulls(len(data), pa.list_(pa.int64()))
        return pa.concat_tables([heads.cast(_BLOCK), pa.table([pairs["block"], pa.array(np.diff(edges)), pa.array(data, pa.binary()), none, none], schema=_BLOCK)])

    def total(table: pa.Table) -> pa.Table:
        head = table.filter(pc.equal(table["size"], 0))
        ids, sizes = (head[c].combine_chunks().flatten() for c in ("ids", "sizes"))
        sums = np.zeros((3, len(ids)))
        for data, size in zip(table["data"], table["size"].to_pylist()):
            if size:
                text, *found = _unpacked(data.as_py(), size, PART)
                sums[:, text] += found
        return pa.table({"id": ids, "n_tokens": sizes, "n_known": sums[0].astype(np.int64), "train_tokens": np.full(len(ids), tokens),
                         "base_score": sums[1], "score": sums[2]})
    # one shuffle serves both the distinct rows and the join; a rare word has few of them
    met = (numbered.mapInArrow(tidy(rare_words), "number long, task int").repartition("number").distinct()
                   .join(vocabulary.select(F.expr(RARE_NUMBER).alias("number"), "n"), "number").select("task", "number", "n"))
    kind = "block long, size long, data binary, ids array<long>, sizes array<long>"
    scored = numbered.mapInArrow(tidy(pack), f"task int, {kind}").groupBy("task").cogroup(met.groupBy("task")).applyInArrow(score, kind)
    return scored.groupBy("block").applyInArrow(total, "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
                                                ).withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from six sevenths of them."""
    held_out = F.coalesce(id_remainder("doc_id", 7) == 2, F.lit(False))
    docs = read_table(spark, base_dir, "documents").withColumn("held_out", held_out)
    return score_texts(docs, "NOT held_out").select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                                    "base_score", "score")
