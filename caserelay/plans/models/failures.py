"""Predict delivery failures so that at-risk deliveries can be deferred."""

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.functions.attempts import is_accepted, is_finished
from caserelay.functions.times import period_number, timestamp_literal
from caserelay.operators.skew import lookup_join
from caserelay.operators.timeline import Timeline, count_before, last_before
from caserelay.plans.models.fitting import Fit, fit_afresh, make_persistent_fitter
from caserelay.sources.scratch import materialize
from caserelay.sync.attempt_log import deduplicate_attempts
from caserelay.workspace import Workspace

TRAINING_END = datetime(2024, 1, 15)

# Endpoint health is measured over a trailing window of complete time slots before each attempt.
HEALTH_SLOT = timedelta(minutes=5)
HEALTH_SLOTS = 9
REGULARISATION = 0.001


def delivery_failure_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    training_end: datetime = TRAINING_END,
    retrain: bool = True,
) -> DataFrame:
    """Train on attempts before ``training_end`` and predict failure probability for later ones."""
    workspace = Workspace(spark, data_dir, work_dir)
    fit = (
        make_persistent_fitter(workspace.store, "delivery_failure", retrain)
        if work_dir
        else fit_afresh
    )
    return predict_failures(workspace.table("delivery_attempts"), training_end, fit)


def predict_failures(
    attempts: DataFrame, training_end: datetime, fit: Fit = fit_afresh
) -> DataFrame:
    """Score attempts by logistic regression on hour of day, case history and endpoint health."""
    hour_indicators = [F.col("hour") == hour for hour in range(24)]
    features = [
        *hour_indicators,
        *map(F.col, ("first_try", "last_failed", "case_risk", "endpoint_risk")),
    ]
    examples = materialize(build_point_in_time_features(attempts)).withColumns(
        {
            "features": array_to_vector(
                F.array(*(feature.cast("double") for feature in features))
            ),
            "label": F.col("failed").cast("double"),
        }
    )
    cutoff = timestamp_literal(training_end)
    training = examples.filter(F.col("finished_at") < cutoff)
    holdout = examples.filter(F.col("started_at") >= cutoff)

    (failure_rate,) = training.agg(F.avg("label")).first()
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARISATION, tol=1e-3
    )
    # Skip fitting when the training set contains only one class.
    usable_training = training.limit(0) if failure_rate in (0.0, 1.0) else training
    model = fit(Pipeline(stages=[estimator]), usable_training)
    if model is None:
        baseline = 0.5 if failure_rate is None else failure_rate
        scored = holdout.withColumn("prediction", F.lit(baseline))
    else:
        scored = model.transform(holdout)
    return scored.select(
        "attempt_id", "failed", F.col("prediction").alias("failure_chance")
    )


def build_point_in_time_features(attempts: DataFrame) -> DataFrame:
    """Build features for each finished attempt, using only attempts that ended before it began."""
    finished_attempts = materialize(
        deduplicate_attempts(
            attempts.filter(is_finished()),
            "voc_master_id",
            "started_at",
            # Prevent clock skew from leaking an attempt's own label into its features.
            F.greatest("started_at", "finished_at").alias("finished_at"),
            (~is_accepted()).alias("failed"),
        )
    )
    slot = period_number(F.col("started_at"), HEALTH_SLOT).alias("slot")
    features = lookup_join(
        _with_case_history(finished_attempts).withColumn("slot", slot),
        _compute_endpoint_risk(finished_attempts),
        ["slot"],
        keys_like=finished_attempts.select(slot),
    )
    return features.drop("slot").fillna(0.0, ["endpoint_risk"])


def _with_case_history(attempts: DataFrame) -> DataFrame:
    """Add case history features, ordering events so each start sees only earlier outcomes."""
    is_end, failed = F.col("is_end"), F.col("failed")
    events = attempts.withColumn("is_end", F.explode(F.lit([False, True]))).withColumn(
        "at", F.when(is_end, F.col("finished_at")).otherwise(F.col("started_at"))
    )
    with_history = Timeline(
        events, "voc_master_id", ["at", "is_end", "attempt_id"]
    ).scan(
        events,
        last_failed=last_before(F.when(is_end, failed)),
        ends=count_before(is_end),
        failures=count_before(is_end & failed),
    )
    return with_history.filter(~is_end).select(
        "attempt_id",
        "started_at",
        "finished_at",
        "failed",
        F.hour("started_at").alias("hour"),
        F.isnull("last_failed").alias("first_try"),
        F.col("last_failed").eqNullSafe(True).alias("last_failed"),
        _smoothed_risk(F.col("failures"), F.col("ends")).alias("case_risk"),
    )


def _compute_endpoint_risk(attempts: DataFrame) -> DataFrame:
    slot_counts = attempts.groupBy(
        period_number(F.col("finished_at"), HEALTH_SLOT).alias("ended")
    ).agg(F.count("*").alias("ends"), F.count_if("failed").alias("failures"))
    following_slots = F.explode(
        F.sequence(F.col("ended") + 1, F.col("ended") + HEALTH_SLOTS)
    )
    risk = _smoothed_risk(F.sum("failures"), F.sum("ends")).alias("endpoint_risk")
    return slot_counts.withColumn("slot", following_slots).groupBy("slot").agg(risk)


def _smoothed_risk(failure_count: Column, attempt_count: Column) -> Column:
    """Return the Laplace-smoothed failure rate minus 0.5, so small samples shrink towards 0."""
    return (failure_count + 1) / (attempt_count + 2) - 0.5
