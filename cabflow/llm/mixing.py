"""Mixing documents to target weights per domain.

A classifier trained on labelled documents gives each document a probability
of belonging to each domain, so a document counts towards several domains in
part. Projected-gradient least squares then fits a rate of zero or more per
document such that the expected words per domain match their targets. Rates
start at one and stay there where the targets allow it.

Each step of the fit needs one sum per domain over all documents; only these
sums reach the Spark driver.

Defined results: null texts have no words and get a rate like others of their
posterior; labels without a text or a domain are left out of the training; with
no labelled rows all domains are equally likely; repeated rows get equal rates;
an empty table gives no rows; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.columns import let, words
from cabflow.session import ensure_checkpoint_dir

#: Labelled documents that the classifier is fitted on, at most.
TRAINING_ROWS = 20_000
FEATURES = 1 << 15
STEPS = 60
#: The fit ends when no domain's relative error moves by more than this in a step.
SETTLED = 1e-4
#: Pull of each rate towards one, against the weight of the targets.
STAY = 0.001
#: Steps between two writes of the rates.
STEPS_KEPT = 15


def _features(docs: DataFrame, *others: str) -> DataFrame:
    tokens = docs.select(*others, words(F.lower("text")).alias("tokens"))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="tokens", outputCol="features").transform(tokens)


def training_rows(docs: DataFrame, labels: DataFrame, domain: Column, rows: int = TRAINING_ROWS) -> DataFrame:
    """text and domain of at most ``rows`` labelled documents, chosen by a hash of their id."""
    named = labels.select("doc_id", domain.alias("domain")).where("doc_id is not null and domain is not null")
    chosen = named.orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(rows)
    # No larger than ``rows``, so every task can hold it and the texts stay where they are.
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").drop("doc_id")


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """doc_id, n_words and posterior (one probability per domain, in order)."""
    numbers = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    train = _features(labelled, "domain").select("features", numbers.cast("double").alias("label")).where("label >= 0")
    train = train.checkpoint()
    rows = _features(docs, "doc_id")
    known = train.select("label").distinct().count()
    if known == 0:
        even = F.array(*(F.lit(1.0 / len(domains)) for _ in domains))
        return rows.select("doc_id", F.size("tokens").cast("long").alias("n_words"), even.alias("posterior"))
    model = LogisticRegression(family="multinomial", maxIter=50, regParam=0.002, standardization=False).fit(train)
    given = vector_to_array("probability")
    # Bound once: within a lambda, the model would score the text again for every domain.
    padded = let(given, lambda p: F.array(*(F.coalesce(F.get(p, F.lit(i)), F.lit(0.0)) for i in range(len(domains)))))
    return model.transform(rows).select(
        "doc_id", F.size("tokens").cast("long").alias("n_words"), padded.alias("posterior")
    )


def fit_rates(profiles: DataFrame, targets: Mapping[str, float], full: str) -> DataFrame:
    """``profiles`` (doc_id, n_words, posterior) with ``rate``.

    ``targets`` holds the weight of each domain in the mix, in the order of the
    posteriors; the mix is as large as the domain ``full`` allows without
    repeating its documents.
    """
    weight = np.array(list(targets.values()), float)
    weight /= weight.sum()
    rows = profiles.withColumn("rate", F.lit(1.0)).checkpoint()

    def totals(rate: Column) -> np.ndarray:
        sums = [F.sum(F.col("n_words") * F.get("posterior", F.lit(k)) * rate) for k in range(len(weight))]
        return np.array([x or 0.0 for x in rows.agg(*sums).first()], float)

    share = totals(F.lit(1.0))
    if not share.sum():
        return rows
    at = list(targets).index(full)
    target = weight * share[at] / weight[at]
    present = np.maximum(share, 1e-9 * share.sum())
    rate, last = F.col("rate"), None
    for step in range(1, STEPS + 1):
        error = (totals(rate) - target) / present
        if last is not None and np.abs(error - last).max() < SETTLED:
            break
        last = error
        slope = sum((F.get("posterior", F.lit(k)) * float(e) for k, e in enumerate(error)), F.lit(0.0))
        # The gradient is slope + STAY * (rate - 1), the step 1 / (1 + STAY); ``rate`` stands here once only.
        rate = F.greatest(F.lit(0.0), (rate - slope + STAY) / (1 + STAY))
        if step % STEPS_KEPT == 0:
            rows = rows.withColumn("rate", rate).checkpoint()
            rate = F.col("rate")
    return rows.withColumn("rate", rate)


def mix(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], full: str) -> DataFrame:
    """doc_id, n_words, posterior and rate, one row per document."""
    ensure_checkpoint_dir(docs.sparkSession)
    return fit_rates(domain_posteriors(docs, labelled, list(targets)), targets, full)
