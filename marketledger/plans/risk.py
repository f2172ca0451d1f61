"""Refund risk of newly approved purchases.

The model predicts, at the moment a purchase is approved, whether it will end
reversed. Every purchase with an approved version enters with the features
it had at its first approval, so training rows look exactly like the rows
scored later and no feature carries the outcome (a refund adds versions and
ages the current version; neither reaches the features).

Training data: approved purchases whose outcome is known from their current
state - reversed (current status ``REEMBOLSADA`` or ``CHARGEBACK``, label 1)
or still approved with the approval older than the refund window before the
log's newest instant (label 0). Scored: purchases currently approved whose
approval is within that window, so a reversal may still come.

Features, all joins and aggregations over the three logs cut at each
purchase's approval instant: order value and line count (item lines as of
approval), subsidiary (as of approval), days from order to approval, the
number of versions up to approval, the buyer's number of purchases and the
producer's smoothed reversal rate (leave-one-out for training rows, so a row
never sees its own label). A logistic regression from Spark ML fits them
with distributed gradient aggregation, so neither training nor scoring
collects data on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketledger.functions.columns import APPROVED, REVERSED_STATUSES, status_is
from marketledger.operators.versions import latest_per_key
from marketledger.session import materialize
from marketledger.sources.logs import SalesTables

FEATURES = [
    "log_value",
    "n_lines",
    "is_domestic",
    "log_buyer_purchases",
    "approval_age_days",
    "n_versions",
    "producer_reversal_rate",
]
# Pseudo-count pulling a producer's reversal rate towards the overall rate.
PRIOR_WEIGHT = 20.0
# Days after approval during which a refund or chargeback is still expected.
REFUND_WINDOW_DAYS = 60


def _as_of_approval(log: DataFrame, approval: DataFrame) -> DataFrame:
    """Rows of ``log`` recorded at or before their purchase's first approval.

    ``approval`` holds one row per purchase, so the join never multiplies
    rows; a purchase with many rows only skews the probe side, which
    adaptive execution splits."""
    return log.join(approval, "purchase_id").where(F.col("transaction_datetime") <= F.col("_approved_at"))


def purchase_features(
    purchase: DataFrame, product_item: DataFrame, extra: DataFrame, window_days: int = REFUND_WINDOW_DAYS
) -> DataFrame:
    """One row per purchase that was ever approved: label (NULL when the
    outcome is unknown), whether it is newly approved, and raw features as
    of its first approval."""
    newest = purchase.agg(F.max("transaction_datetime").alias("_as_of"))
    approval = (
        purchase.where(status_is(APPROVED))
        .groupBy("purchase_id")
        .agg(F.min("transaction_datetime").alias("_approved_at"))
    )
    current = latest_per_key(purchase, "purchase_id").select(
        "purchase_id", F.col("purchase_status").alias("_current_status")
    )
    before = _as_of_approval(purchase, approval)
    at_approval = latest_per_key(before.drop("_approved_at"), "purchase_id").select(
        "purchase_id", "producer_id", "buyer_id", "transaction_date", "order_date"
    )
    versions = before.groupBy("purchase_id", "_approved_at").agg(F.count(F.lit(1)).alias("n_versions"))
    lines = (
        latest_per_key(_as_of_approval(product_item, approval).drop("_approved_at"), "prod_item_id")
        .groupBy("purchase_id")
        .agg(F.sum("purchase_value").alias("order_value"), F.count(F.lit(1)).alias("n_lines"))
    )
    subsidiary = latest_per_key(_as_of_approval(extra, approval).drop("_approved_at"), "purchase_id").select(
        "purchase_id", (F.col("subsidiary") == F.lit("nacional")).cast("double").alias("is_domestic")
    )
    # The buyer's purchases of earlier days, and this one. Days are counted before
    # they are added up, so a busy buyer has at most one row per day in the window.
    first_days = (
        purchase.where(F.col("buyer_id").isNotNull())
        .groupBy("buyer_id", "purchase_id")
        .agg(F.to_date(F.min("transaction_datetime")).alias("_day"))
    )
    earlier = Window.partitionBy("buyer_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = first_days.groupBy("buyer_id", "_day").agg(F.count(F.lit(1)).alias("_n"))
    by_day = by_day.select("buyer_id", "_day", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1).alias("buyer_purchases"))
    buyers = first_days.join(by_day, ["buyer_id", "_day"]).drop("_day")
    status = F.col("_current_status")
    recent = F.col("_approved_at") >= F.col("_as_of") - F.expr(f"INTERVAL {int(window_days)} DAYS")
    label = (
        F.when(status.isin(*REVERSED_STATUSES), F.lit(1.0))
        .when((status == F.lit(APPROVED)) & ~recent, F.lit(0.0))
    )
    return (
        at_approval.join(versions, "purchase_id")
        .join(current, "purchase_id")
        .withColumn("_as_of", newest.select("_as_of").scalar())
        .join(lines, "purchase_id", "left")
        .join(subsidiary, "purchase_id", "left")
        .join(buyers, ["buyer_id", "purchase_id"], "left")
        .select(
            "purchase_id",
            "producer_id",
            ((status == F.lit(APPROVED)) & recent).alias("newly_approved"),
            label.alias("label"),
            F.log1p(F.greatest(F.coalesce(F.col("order_value").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_value"),
            F.coalesce(F.col("n_lines"), F.lit(0)).cast("double").alias("n_lines"),
            F.coalesce(F.col("is_domestic"), F.lit(0.5)).alias("is_domestic"),
            F.log1p(F.coalesce(F.col("buyer_purchases"), F.lit(1)).cast("double")).alias("log_buyer_purchases"),
            F.coalesce(F.datediff("transaction_date", "order_date"), F.lit(0)).cast("double").alias("approval_age_days"),
            F.col("n_versions").cast("double").alias("n_versions"),
        )
    )


def with_producer_rate(features: DataFrame, known: DataFrame, rows_in_known: bool = True) -> DataFrame:
    """Add the producer's reversal rate among ``known`` outcomes, smoothed
    towards the overall rate. With ``rows_in_known`` the labelled rows of
    ``features`` are the rows of ``known`` and each leaves its own outcome
    out, so training never sees its label through this feature; rows held
    out of ``known`` (an evaluation set) get the plain rate. The overall rate
    is a one-row aggregate, attached as a scalar subquery."""
    overall = known.agg(F.avg("label").alias("_prior"))
    per_producer = known.groupBy("producer_id").agg(
        F.sum("label").alias("_rev"), F.count(F.lit(1)).alias("_n")
    )
    own = F.col("label").isNotNull() & F.lit(rows_in_known)
    rev = F.coalesce(F.col("_rev"), F.lit(0.0)) - F.when(own, F.col("label")).otherwise(F.lit(0.0))
    n = F.coalesce(F.col("_n"), F.lit(0)) - F.when(own, F.lit(1)).otherwise(F.lit(0))
    rate = (rev + F.lit(PRIOR_WEIGHT) * F.col("_prior")) / (n + F.lit(PRIOR_WEIGHT))
    return (
        features.withColumn("_prior", overall.select("_prior").scalar())
        .join(per_producer, features["producer_id"].eqNullSafe(per_producer["producer_id"]), "left")
        .drop(per_producer["producer_id"])
        .withColumn("producer_reversal_rate", rate.cast("double"))
        .drop("_prior", "_rev", "_n")
    )


def reversal_probability(model: PipelineModel) -> Column:
    """The fitted model as arithmetic over the feature columns.

    The scores are returned as an open plan. One that calls the model's own functions
    would carry the model with its training summary to every task, which can't always
    be serialised."""
    _, scaler, regression = model.stages
    margin = F.lit(float(regression.intercept))
    for name, weight, spread in zip(FEATURES, regression.coefficients, scaler.std):
        if spread > 0:
            margin = margin + F.col(name) * F.lit(float(weight / spread))
    return 1 / (1 + F.exp(-margin))


def train_and_score(features: DataFrame):
    """Fit on known outcomes; return (model, scored newly approved purchases)."""
    known = features.where(F.col("label").isNotNull())
    # Fitting passes over the rows several times (scaler, optimiser) and
    # scoring once more; the features come from aggregations over all three
    # logs, so they are computed once.
    enriched = materialize(with_producer_rate(features, known), "risk-features")
    train = enriched.where(F.col("label").isNotNull())
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    fresh = enriched.where(F.col("newly_approved"))
    scored = fresh.select("purchase_id", "producer_id", reversal_probability(model).alias("refund_probability"))
    return model, scored


def holdout_auc(features: DataFrame, fraction: float = 0.2) -> float:
    """Area under the ROC curve on known outcomes held out of training.

    Purchases are assigned to the held-out set by a hash of their id, so the
    split is stable across runs and needs no shuffle; the model and the
    producer rates are fitted without the held-out rows."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    buckets = 1000
    held = (F.abs(F.xxhash64("purchase_id")) % buckets) < F.lit(int(fraction * buckets))
    train = features.where(~held | F.col("label").isNull())
    model, _ = train_and_score(train)
    known_train = train.where(F.col("label").isNotNull())
    test = with_producer_rate(features.where(held & F.col("label").isNotNull()), known_train, rows_in_known=False)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return evaluator.evaluate(model.transform(test))


def refund_risk_score(purchase: DataFrame, product_item: DataFrame, extra: DataFrame) -> DataFrame:
    """(purchase_id, producer_id, refund_probability) for newly approved purchases."""
    return train_and_score(purchase_features(purchase, product_item, extra))[1]


def refund_risk_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund risk of every newly approved purchase."""
    t = SalesTables(spark, tables_dir)
    return refund_risk_score(t.purchase, t.product_item, t.purchase_extra_info)
