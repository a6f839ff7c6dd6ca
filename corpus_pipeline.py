"""The corpus pipeline: from raw documents to a training mix.

Each stage takes the documents that the stage before it kept, and all but the
last return them with unchanged columns. ``run`` applies them in order and
writes each result below the session's checkpoint folder, so a lost executor
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import decontaminate, jobs, line_windows, mixing, quality, simhash
from cabflow.llm.columns import has_word, semi_join
from cabflow.session import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return semi_join(docs, quality.judge_quality(docs).where("kept").select("doc_id"))


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus; those that were nothing else leave."""
    cut = line_windows.cut_repeated_lines(docs)
    cut = cut.where((F.col("n_lines_cut") == 0) | has_word(F.col("text")))
    columns = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return cut.withColumns(columns).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Of documents without an id, one stays per fingerprint that no document with an id has.
    """
    grouped = simhash.near_duplicates(docs)
    named = semi_join(docs, grouped.where("doc_id = component_id").select("doc_id")).dropDuplicates(["doc_id"])
    nameless = docs.where("doc_id is null")
    if nameless.isEmpty():
        return named
    alone = grouped.where("component_id is null").select(F.col("fingerprint").alias("_fingerprint"))
    printed = nameless.withColumn("_fingerprint", simhash.hex_digits(simhash.simhash_of(F.col("text"))))
    kept = printed.join(alone, "_fingerprint", "left_semi").dropDuplicates(["_fingerprint"]).select(*docs.columns)
    return named.unionByName(kept)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontaminate.without_leaks(docs, jobs.table(spark, sf_dir, "benchmark"))


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, rate and copies of the documents to train on.

    A rate between two whole numbers gives the lower or the higher one, by a hash
    of the document, such that the copies of many documents add up to their rates.
    """
    rates = mixing.mix(docs, jobs.labelled_texts(spark, sf_dir), jobs.MIX, "clean")
    # From 0 to below 1. The word count sets documents without an id apart.
    chance = F.pmod(F.xxhash64("doc_id", "n_words"), F.lit(1 << 30)) / float(1 << 30)
    return rates.withColumn("copies", F.floor(F.col("rate") + chance).cast("int")).where("copies > 0")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("training mix", training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the documents in ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
