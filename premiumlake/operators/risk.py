"""Late-payment risk: a logistic model that scores each instalment's chance of being paid late.

Records of one instalment (customer, policy and due date) are first merged into one row, so a
record that arrives again neither counts twice nor tells the model its own outcome.  Features
are known before the due date: product type, term, region and segment (one-hot), the premium,
and how often the customer's instalments of earlier due dates were late.  That history is built
per (customer, due date), so a very active customer adds one row per date to the window, not
one per payment.  The model learns from paid instalments of the earlier batch days, is evaluated
on those of the later ones (area under the ROC curve), and scores unpaid instalments too.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from premiumlake.functions.dates import days_between
from premiumlake.session import new_run_dir

CATEGORIES = ["policy_type", "policy_term", "region", "customer_segment"]
INSTALMENT = ["customer_id", "policy_id", "next_premium_dt"]


def instalment_features(staged: DataFrame) -> DataFrame:
    """One row per instalment with prior-behaviour features and a label, NULL while unpaid."""
    known = F.struct(
        "detected_day", *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORIES],
        F.log1p(F.greatest(F.coalesce(F.col("premium_amt").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_premium"))
    rows = staged.dropna(subset=INSTALMENT).groupBy(*INSTALMENT).agg(
        F.min("arrival_seq").alias("first_seq"), F.min_by(known, "arrival_seq").alias("known"),
        F.max_by("actual_premium_paid_dt", "arrival_seq").alias("paid"))
    rows = rows.select(*INSTALMENT, F.col("first_seq").alias("arrival_seq"), "known.*",
                       (days_between("next_premium_dt", "paid") > 0).cast("double").alias("label"))
    earlier = Window.partitionBy("customer_id").orderBy("next_premium_dt").rowsBetween(Window.unboundedPreceding, -1)
    history = rows.groupBy("customer_id", "next_premium_dt").agg(
        F.count("label").alias("n"), F.sum("label").alias("late")).select(
        "customer_id", "next_premium_dt",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast("double").alias("prior_payments"),
        F.coalesce(F.sum("late").over(earlier), F.lit(0.0)).alias("prior_late"))
    rate = F.when(F.col("prior_payments") > 0, F.col("prior_late") / F.col("prior_payments")).otherwise(0.5)
    return rows.join(history, ["customer_id", "next_premium_dt"]).withColumn("prior_late_rate", rate).drop("prior_late")


def risk_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORIES]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORIES], outputCols=[f"{c}_oh" for c in CATEGORIES],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORIES] + ["log_premium", "prior_payments", "prior_late_rate"],
        outputCol="features",
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def train_and_score(staged: DataFrame, holdout_from_day: int | None = None):
    """Fit on days before ``holdout_from_day`` (default: the last fifth of days), score every instalment.

    Returns (scores, auc).  scores has one row per instalment: its first arrival_seq and batch
    day, risk_score, and paid_late (NULL while unpaid); auc is measured on the held-out days.
    """
    stored_model = new_run_dir(staged.sparkSession, "risk-model")
    feats = instalment_features(staged).checkpoint(eager=True)
    if holdout_from_day is None:
        days = feats.agg(F.min("detected_day"), F.max("detected_day")).collect()[0]
        holdout_from_day = int(days[0] + (days[1] - days[0]) * 0.8)
    paid = feats.where(F.col("label").isNotNull())
    # A fitted model holds its training summary and so the session, which tasks cannot always be sent; a loaded one does not.
    risk_pipeline().fit(paid.where(F.col("detected_day") < holdout_from_day)).write().save(stored_model)
    model = PipelineModel.load(stored_model)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(paid.where(F.col("detected_day") >= holdout_from_day))
    )
    scored = model.transform(feats).withColumn("risk_score", vector_to_array("probability")[1])
    out = scored.select("arrival_seq", "customer_id", "policy_id", "next_premium_dt", "detected_day",
                        "risk_score", F.col("label").cast("int").alias("paid_late"))
    return out, auc
