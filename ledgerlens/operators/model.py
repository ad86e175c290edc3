"""Learning address kinds from outside tags and activity features.

Features are per-address activity counters computed with one aggregation
over the legs of the transfers; labels are the tag consensus kinds.  A
Spark ML pipeline (feature assembly, label indexing, random forest) is
fitted on the tagged addresses and applied to every untagged one, so both
training and scoring run as distributed Spark jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import (
    CASINO_PREFIXES,
    REWARD_MAX_SATOSHIS,
    REWARD_MIN_SATOSHIS,
    SMALL_MAX_SATOSHIS,
)
from ledgerlens.functions.predicates import has_prefix, is_coinbase_payer
from ledgerlens.operators.addresses import legs

FEATURES = ("log_payments", "log_receipts", "small_pay_share", "small_recv_share",
            "log_rewards", "log_paid", "log_received", "active_days", "self_share",
            "casino_prefix", "pay_share")


def address_activity_features(t: DataFrame) -> DataFrame:
    """Per non-NULL address, numeric activity features (see ``FEATURES``)."""
    rows = legs(t, satoshis=F.col("satoshis"), date=F.col("date"),
                coinbase=is_coinbase_payer("pay_address"),
                own=F.col("pay_address") == F.col("receipt_address")).where(
        F.col("address").isNotNull())
    pay = F.col("side") == "pay"
    recv = ~pay
    small = F.col("satoshis") <= F.lit(SMALL_MAX_SATOSHIS)
    reward = recv & F.col("coinbase") & F.col("satoshis").between(REWARD_MIN_SATOSHIS,
                                                                  REWARD_MAX_SATOSHIS)
    agg = rows.groupBy("address").agg(
        F.count_if(pay).alias("payments"), F.count_if(recv).alias("receipts"),
        F.count_if(pay & small).alias("small_payments"),
        F.count_if(recv & small).alias("small_receipts"),
        F.count_if(reward).alias("rewards"),
        F.sum(F.when(pay, F.col("satoshis"))).alias("paid"),
        F.sum(F.when(recv, F.col("satoshis"))).alias("received"),
        F.min("date").alias("first"), F.max("date").alias("last"),
        F.count_if(F.coalesce(F.col("own"), F.lit(False))).alias("own_legs"))
    total = F.col("payments") + F.col("receipts")
    return agg.select(
        "address",
        log1p("payments").alias("log_payments"), log1p("receipts").alias("log_receipts"),
        (F.col("small_payments") / F.greatest(F.col("payments"), F.lit(1))).alias("small_pay_share"),
        (F.col("small_receipts") / F.greatest(F.col("receipts"), F.lit(1))).alias("small_recv_share"),
        log1p("rewards").alias("log_rewards"), log1p("paid").alias("log_paid"),
        log1p("received").alias("log_received"),
        F.coalesce(F.date_diff("last", "first") + 1, F.lit(0)).cast("double").alias("active_days"),
        (F.col("own_legs") / total).alias("self_share"),
        has_prefix("address", CASINO_PREFIXES).cast("double").alias("casino_prefix"),
        (F.col("payments") / total).alias("pay_share"))


def log1p(c: str):
    """log(1 + x) of a non-negative count or amount; NULL and negatives count as 0."""
    return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))


def fit_kind_model(labelled: DataFrame, seed: int = 7, trees: int = 40) -> PipelineModel:
    """Fit the pipeline on rows with the ``FEATURES`` columns and a ``kind`` label."""
    indexer = StringIndexer(inputCol="kind", outputCol="label", handleInvalid="skip")
    label_index = indexer.fit(labelled)
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep"),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees,
                               maxDepth=8, seed=seed),
        IndexToString(inputCol="prediction", outputCol="predicted_kind",
                      labels=label_index.labels),
    ]
    return Pipeline(stages=stages).fit(label_index.transform(labelled))


def predict_kinds(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``(address, kind, probability)``: the predicted kind and its class probability."""
    scored = model.transform(features)
    return scored.select("address", F.col("predicted_kind").alias("kind"),
                         F.array_max(vector_to_array("probability")).alias("probability"))


def address_kind_model(t: DataFrame, consensus: DataFrame, seed: int = 7) -> DataFrame:
    """Predict a kind for every untagged address from a model fitted on the tagged ones."""
    features = address_activity_features(t)
    labelled = features.join(consensus.select("address", "kind"), "address")
    model = fit_kind_model(labelled, seed=seed)
    untagged = features.join(consensus.select("address"), "address", "left_anti")
    return predict_kinds(model, untagged)
