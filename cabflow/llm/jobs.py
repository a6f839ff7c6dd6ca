"""The text operators applied to a folder of tables, each as a job of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import (
    byte_repeats,
    decontaminate,
    html_text,
    licenses,
    line_windows,
    mixing,
    phrases,
    quality,
    secret_scan,
    simhash,
    url_filter,
    whitening,
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with passages of three or more lines cut that stand earlier in the corpus."""
    return line_windows.cut_repeated_lines(table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge_quality(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that every document holds passages of."""
    return decontaminate.benchmark_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


#: Share of each domain in the training mix.
MIX = {"clean": 0.95, "rough": 0.05, "toxic": 0.0}


def labelled_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """text and domain of the labelled documents that the domain classifier learns from."""
    domain = (
        F.when(F.col("toxic") == 1, "toxic")
        .when(F.col("quality") == 0, "rough")
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), "clean")
    )
    return mixing.training_rows(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), domain)


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to take every document so that the domains reach their shares of the mix."""
    return mixing.mix(table(spark, tables_dir, "documents"), labelled_texts(spark, tables_dir), MIX, "clean")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per known form, a digest of the known spans, and all spans."""
    found = secret_scan.find_secrets(table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secret_scan.span_text(F.col("known")), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("found")).alias("spans"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return licenses.find_licenses(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        F.array_join("named", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


#: Address rules of the crawl: verdict, host with its subdomains, beginning of the path.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Words in a host name that put it on the block list.
BLOCKED_WORDS = ("adult", "bets", "betting", "casino", "gambling", "poker", "porn", "sex", "slots", "xxx")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page may be used, by rules and by a block list of the hosts whose names hold a blocked word."""
    pages = table(spark, tables_dir, "pages")
    hosts = pages.select(url_filter.host(F.col("url")).alias("host")).distinct()
    listed = hosts.where(F.col("host").rlike(rf"(^|[.-])({'|'.join(BLOCKED_WORDS)})([.-]|$)"))
    return url_filter.judge_urls(pages, listed, URL_RULES)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words without passages of thirteen or more that stand in an earlier document."""
    cut = phrases.cut_repeated_passages(table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


#: Steps to one unit, and offset, of the grid that embeddings are compared on.
GRID = 64
GRID_OFFSET = 1_000_000


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest whitened components of every embedding, one row per component."""
    vector = whitening.on_grid(F.col("embedding"), GRID, GRID_OFFSET)
    rows = whitening.whiten(table(spark, tables_dir, "embeddings"), "vec_id", vector)
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return rows.select("vec_id", "n", "deviation", parts, "identity_error").select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )


def run_digests(found: DataFrame) -> DataFrame:
    """Number of runs, the one that repeats its phrase most often, and digests of all runs and of the collapsed text."""
    # Lengths times periods are compared, which is exact.
    often = lambda a, b: b["length"] * a["period"] - a["length"] * b["period"]
    order = lambda a, b: F.when(often(a, b) != 0, F.signum(often(a, b))).when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["period"] - b["period"]))
    best = F.get(F.array_sort("runs", lambda a, b: order(a, b).cast("int")), F.lit(0))
    line = lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n"))
    rows = found.select("*", best.alias("best"))
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's bytes without strings of two hundred or more that stand anywhere else, first copies included."""
    cut = byte_repeats.cut_repeated_bytes(table(spark, tables_dir, "documents"), keep_first=False)
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
