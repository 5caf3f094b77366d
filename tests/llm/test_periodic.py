"""Runs of repeated words against brute force.  All texts are made up for the test."""

import random

import pytest

from cohortlab.llm.periodic import collapse_runs, find_runs, run_report


def all_runs(words, min_length, min_repeats):
    """Try every period at every place."""
    out = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_length, min_repeats * period):
                out.setdefault((start, length), period)  # a multiple of the smallest period comes later
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in out.items())


@pytest.mark.parametrize("min_repeats", [2, 3, 4])
def test_runs_equal_brute_force(min_repeats):
    rng = random.Random(min_repeats)
    found = 0
    for _ in range(3000):
        words = rng.choices("abcd"[:rng.randrange(1, 5)], k=rng.randrange(1, 50))
        at, period = rng.randrange(len(words)), rng.randrange(1, 7)
        if rng.random() < 0.6:
            words = words[:at] + [words[at:][(i - at) % min(period, len(words) - at)] for i in range(at, len(words))] + words[:rng.randrange(4)]
        number = {}
        numbers = [number.setdefault(w, len(number)) for w in words]
        want = all_runs(words, 6, min_repeats)
        assert find_runs(numbers, len(number), 6, min_repeats) == want, words
        found += len(want)
    assert found > 1000


ROWS = [(1, "x a b a b a b a b a y", 0), (2, None, 0), (3, "", 0), (4, " \n\t", 0), (5, "one two", 0), (None, "z " * 9, 0),
        (6, "line one\r\n" * 5000 + "end", 0), (5, "one two", 0), (7, "k k k k k k m m m m m m", 0), (8, "a a a a a", 0)]


def test_documents_with_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert {i: [tuple(run) for run in r.runs] for i, r in got.items() if r.runs} == {
        1: [(1, 9, 2)], None: [(0, 9, 1)], 6: [(0, 10_000, 2)], 7: [(0, 6, 1), (6, 6, 1)]}
    assert {i: r.collapsed for i, r in got.items()} == {
        1: "x a b y", 2: "", 3: "", 4: "", 5: "one two", None: "z", 6: "line one end", 7: "k m", 8: "a a a a a"}
    report = {r.doc_id: r for r in run_report(collapse_runs(docs)).collect()}
    assert tuple(report[1])[1:6] == (1, 1, 9, 2, 4500) and tuple(report[7])[1:6] == (2, 0, 6, 1, 6000)
    assert tuple(report[2])[1:6] == (0, None, None, None, None) and report[2].runs_sha256 == report[3].collapsed_sha256
    assert collapse_runs(docs).count() == len(ROWS) and run_report(collapse_runs(docs.limit(0))).count() == 0
