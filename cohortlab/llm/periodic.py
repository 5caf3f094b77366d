"""Runs of repeated words, and texts with each run cut to its first period.

A run is a longest stretch of words in which every word equals the one a period
before it, such as a line that a page holds a hundred times.  Every run consists
of copies of a Lyndon word, which under some order of the words is the longest
one at its place.  So the longest Lyndon word at every place is found under one
order and under its reverse, by the grouping phase of Baier's suffix sorter.
Equal neighbours among them are the roots of runs, which are then extended to
both sides as far as the words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.tables import tidy


def lyndon_groups(words: list[int], kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """The group of each place and its length: places of one group start with the same longest Lyndon word.

    ``words`` holds numbers below ``kinds``, which also give the order.  Places
    start out grouped by their word.  From the highest group down, the nearest
    place before each member that is in a lower group has its own word
    lengthened by the member's, and moves to a new group just above its old one.
    """
    group, length = list(words), [1] * kinds
    members: list[list[int]] = [[] for _ in range(kinds)]
    for place, word in enumerate(words):
        members[word].append(place)
    size = list(map(len, members))
    below, above = list(range(-1, kinds - 1)), list(range(1, kinds + 1))
    # The places still in lower groups, as a list linked both ways; -1, its last entry, stands for neither end.
    left, right = list(range(-1, len(words))), list(range(1, len(words) + 2))

    def lengthen(old: int, places: list[int], more: int) -> None:
        if len(places) == size[old]:
            length[old] += more
            return
        new = len(length)
        length.append(length[old] + more)
        size[old] -= len(places)
        size.append(len(places))
        members.append(places)
        for place in places:
            group[place] = new
        below.append(old)
        above.append(above[old])
        below[above[old]] = above[old] = new

    top = kinds - 1
    while top >= 0:
        if size[top] == 1:  # most groups, so without the counting below
            place = next(p for p in members[top] if group[p] == top)
            before, after = left[place], right[place]
            right[before], left[after] = after, before
            if before >= 0:
                lengthen(group[before], [before], length[top])
            top = below[top]
            continue
        copies: dict[int, int] = {}
        for place in members[top]:
            if group[place] == top:
                before, after = left[place], right[place]
                right[before], left[after] = after, before
                copies[before] = copies.get(before, 0) + 1
        copies.pop(-1, None)
        moved: dict[tuple[int, int], list[int]] = {}
        for before, times in copies.items():
            moved.setdefault((times, group[before]), []).append(before)
        for times, old in sorted(moved, reverse=True):
            lengthen(old, moved[times, old], times * length[top])
        top = below[top]
    groups = np.array(group, np.int64)
    return groups, np.array(length, np.int64)[groups]


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading entries of a and b are equal."""
    most, at, step = min(len(a), len(b)), 0, 16
    while at < most:
        differs = a[at:min(at + step, most)] != b[at:min(at + step, most)]
        if differs.any():
            return at + int(differs.argmax())
        at, step = at + step, step * 2
    return most


def find_runs(words: list[int], kinds: int, min_length: int = 6, min_repeats: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``min_length`` words and ``min_repeats`` periods, in this order.

    The period is the run's smallest.  ``min_repeats`` is 2 or more.
    """
    found = set()
    text = np.array(words, np.int64)
    for numbers in (words, [kinds - 1 - w for w in words]):
        group, period = lyndon_groups(numbers, kinds)
        place = np.arange(len(text))
        # The first of at least min_repeats - 1 whole copies side by side, as every such run holds them.
        root = (place < period) | (group[place - period] != group)
        for copy in range(1, min_repeats - 1):
            at = place + copy * period
            root &= (at < len(text)) & (group[np.minimum(at, len(text) - 1)] == group)
        for i in np.flatnonzero(root):
            p = int(period[i])
            start = i - _agreeing(text[:i][::-1], text[:i + p][::-1])
            length = int(i + p + _agreeing(text[i:], text[i + p:]) - start)
            if length >= max(min_length, min_repeats * p):
                found.add((int(start), length, p))
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, without those that a run holds after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)] if runs else words)


def collapse_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Return (id, runs, collapsed) per row: the runs as (start, length, period), and the text without their repeats.

    Words are what ASCII white space separates, numbered from 0, and
    ``collapsed`` joins the remaining ones by single spaces.  A null text, an
    empty one and one of white space have no words, no runs and an empty
    ``collapsed``.  Repeated rows and null ids stay; other columns are left out.
    An empty table gives an empty result.
    """
    out = pa.schema([("id", pa.int64()), ("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                     ("collapsed", pa.binary())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                number: dict[bytes, int] = {}
                numbers = [number.setdefault(w, len(number)) for w in words]
                found = find_runs(numbers, len(number), min_length, min_repeats) if words else []
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                collapsed.append(without_repeats(words, found))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, out.field(1).type), pa.array(collapsed, pa.binary())],
                                             schema=out)
    read = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return (read.mapInArrow(tidy(collapse), "id long, runs array<struct<start:long,length:long,period:long>>, collapsed binary")
                .select(F.col("id").alias(id_col), "runs", F.col("collapsed").cast("string").alias("collapsed")))


def run_report(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``collapse_runs``: its number of runs, the most repeated one and checksums of runs and text.

    The most repeated run has the greatest length per period, ties to the
    smallest start, then period; it is null without runs.
    """
    # Lengths per period compare as fractions, so by cross products.
    more = lambda a, b: ((a["length"] * b["period"]) > (b["length"] * a["period"]))
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda kept, run: F.when(more(run, kept), run).otherwise(kept))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return collapsed.withColumn("_best", best).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "_best.start", "_best.length", "_best.period",
        F.floor(F.lit(1000) * F.col("_best.length") / F.col("_best.period")).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
