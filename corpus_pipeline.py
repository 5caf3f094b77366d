"""From raw documents to packed training sequences.

Five stages, each written as Parquet and read again by the next: documents
whose language can't be told are dropped, near-duplicates are reduced to one
document, strings that occurred before are cut out, documents that hold a
benchmark item are dropped, and the rest is tokenised and packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.contamination import find_contamination
from cohortlab.llm.language import fit_centroids, identify_languages
from cohortlab.llm.packing import pack_documents
from cohortlab.llm.repeats import remove_repeats
from cohortlab.llm.simhash import simhash_groups
from cohortlab.llm.tables import read_table
from cohortlab.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike every language that the labelled ones teach."""
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return identify_languages(rows, fit_centroids(docs), text_col="row.text").where("NOT rejected").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near-duplicates; rows without an id stay."""
    others = simhash_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out strings of 100 bytes that occurred before; a document of which nothing is left goes.

    A character that a cut goes through is left out whole.  Untouched rows stay as they are.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    cut = remove_repeats(rows, whole_characters=True, id_col="row.doc_id", text_col="row.text").select(
        "row", F.when(F.size("removed") > 0, F.col("kept").cast("string")).alias("cut"))
    changed = {"text": F.coalesce("cut", "row.text"), "n_chars": F.coalesce(F.length("cut"), "row.n_chars") if "n_chars" in docs.columns else None}
    return cut.where("cut IS NULL OR cut <> ''").select(*[
        changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or with a few edits."""
    leaks = find_contamination(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise with the file in TOKENIZER_DIR and pack into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated string removal", cut_repeated_strings),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces.

    Stage results go to new folders below the session's shared checkpoint folder.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
