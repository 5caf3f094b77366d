"""Every stage of the corpus pipeline on texts made up for the test."""


import random

import pytest

import corpus_pipeline as p

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, kept string, _id int, rejected int"
ENGLISH = "the river and a small house near old trees where people walk every morning with their children".split()
GERMAN = "der Fluss und ein kleines Haus bei alten Bäumen wo die Leute jeden Morgen mit ihren Kindern gehen".split()


def text(seed, words=ENGLISH, n=120):
    return " ".join(random.Random(seed).choices(words, k=n))


def row(i, body, lang="en"):
    return (i, body, lang, "s", None if body is None else len(body), 0.5, "k", 7, 1)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [row(i, text(i)) for i in range(40)] + [row(100 + i, text(i, GERMAN), "de") for i in range(40)]
    rows += [row(200, None), row(201, ""), row(202, "12 34 !?"), row(203, text(0)), row(203, text(0)), row(204, text(7000, n=9000))]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def texts(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_language_stage_drops_what_has_no_language(spark, docs):
    kept = p.keep_known_languages(spark, docs, "")
    assert kept.schema == docs.schema and texts(kept) == {i: t for i, t in texts(docs).items() if i not in (200, 201, 202)}
    assert kept.count() == docs.count() - 3 and {r.score for r in kept.collect()} == {0.5}


def test_near_duplicate_stage_keeps_one_of_each_group(spark, docs):
    kept = p.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and set(texts(docs)) - set(texts(kept)) == {201, 203}


def test_repeat_stage_cuts_what_occurred_before(spark, docs):
    passage = " ä�".join(random.Random(5).sample(GERMAN * 3, 40))  # genuine replacement characters stay
    # é and ĩ end with the same byte, so the repeated bytes begin within a character
    more = docs.where("doc_id < 30").unionByName(spark.createDataFrame(
        [row(300, "one é" + passage + " two"), row(301, "x ĩ" + passage + "! three"), row(302, passage[1:])], COLUMNS))
    kept = p.cut_repeated_strings(spark, more, "")
    got = texts(kept)
    assert kept.columns == docs.columns and {i: got.pop(i) for i in range(30)} == {i: t for i, t in texts(docs).items() if i < 30}
    assert got == {300: "one é" + passage + " two", 301: "x ! three"}
    assert {r.n_chars == len(r.text) for r in kept.collect()} == {True}


def test_leak_and_packing_stages(spark, docs, tmp_path):
    item = text(999, n=40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    more = docs.unionByName(spark.createDataFrame([row(400, text(1, n=50) + " " + item + " " + text(2, n=50))], COLUMNS))
    kept = p.drop_benchmark_leaks(spark, more, str(tmp_path))
    assert kept.columns == docs.columns and kept.count() == docs.count() and 400 not in texts(kept)
    packed = p.pack_into_sequences(spark, kept, "").toPandas()
    assert set(packed["doc_id"]) == set(texts(kept)) and packed.groupby("sequence_id")["length"].sum().max() <= 2048


def test_whole_run_and_empty_tables(spark, docs, tmp_path):
    spark.createDataFrame([(1, text(999, n=40))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert set(p.run(spark, str(tmp_path)).toPandas()["doc_id"]) == {*range(40), *range(100, 140), 204}
    for _, stage in p.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0

