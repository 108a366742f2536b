"""Per-complaint models: topic classification and resolution time prediction."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.functions.cases import CATEGORY_LEVELS
from caserelay.functions.times import days_between
from caserelay.operators.picking import first_per_key
from caserelay.plans.models.fitting import Fit, fit_afresh, make_persistent_fitter
from caserelay.sources.scratch import materialize
from caserelay.workspace import Workspace

# Feature hashing keeps the model size fixed regardless of the number of words or categories.
WORD_BUCKETS = 2**16
CATEGORY_BUCKETS = 2**13
WORD_SMOOTHING = 0.01
DURATION_REGULARISATION = 0.05
DURATION_ITERATIONS = 15
# Added before the log transform so that a zero-duration case has a finite label.
DURATION_OFFSET_DAYS = 0.05

# Thai vowel and tone signs are Unicode marks, not letters.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def is_holdout() -> Column:
    """Return whether a case is held out from training for evaluation."""
    return F.substring("id", 1, 1).isin("0", "1", "2")


def topic_suggestion_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    retrain: bool = True
) -> DataFrame:
    """Suggest a topic from the complaint text for unlabelled and holdout cases."""
    workspace = Workspace(spark, data_dir, work_dir)
    fit = (
        make_persistent_fitter(workspace.store, "topic", retrain)
        if work_dir
        else fit_afresh
    )
    return predict_topics(
        workspace.table("voc_master"), workspace.table("voc_detail"), fit
    )


def predict_topics(
    cases: DataFrame, details: DataFrame, fit: Fit = fit_afresh
) -> DataFrame:
    """Predict topics with multinomial naive Bayes on each case's first non-empty complaint."""
    texts = _get_first_detail(details.filter(F.col("details") != ""), "details")
    words = F.regexp_extract_all(F.lower("details"), F.lit(WORD_PATTERN), 0).alias(
        "words"
    )
    examples = materialize(cases.join(texts, "id").select("id", "topic", words))
    needs_prediction = is_holdout() | F.isnull("topic")
    training_df = examples.filter(~needs_prediction)
    scoring_df = examples.filter(needs_prediction)

    stages = [
        StringIndexer(inputCol="topic", outputCol="label"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=WORD_BUCKETS,
            binary=True,
        ),
        NaiveBayes(smoothing=WORD_SMOOTHING),
    ]
    model = fit(Pipeline(stages=stages), training_df)
    if model is None:
        topic = F.lit(None).cast("string")
        confidence = F.lit(0.0)
    else:
        scoring_df = model.transform(scoring_df)
        topic = F.get(F.lit(model.stages[0].labels), F.col("prediction").cast("int"))
        confidence = F.least(
            F.array_max(vector_to_array(F.col("probability"))), F.lit(1.0)
        )
    return scoring_df.select(
        "id", "topic", topic.alias("suggested_topic"), confidence.alias("confidence")
    )


def resolution_time_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    retrain: bool = True
) -> DataFrame:
    """Predict days to resolution for open and holdout cases, i.e. how long they need syncing."""
    workspace = Workspace(spark, data_dir, work_dir)
    fit = (
        make_persistent_fitter(workspace.store, "resolution_time", retrain)
        if work_dir
        else fit_afresh
    )
    return predict_durations(
        workspace.table("voc_master"), workspace.table("voc_detail"), fit
    )


def predict_durations(
    cases: DataFrame, details: DataFrame, fit: Fit = fit_afresh
) -> DataFrame:
    """Predict durations by ridge regression of log duration on categories, severity and weekday.

    Durations are skewed and the effects are multiplicative. Inverting the log transform
    approximates the median, which minimises absolute error.
    """
    days = days_between(F.col("created_at"), F.col("completed_date"))
    features = {name: F.col(name) for name in (*CATEGORY_LEVELS, "severity_level")}
    features["weekday"] = F.weekday(F.col("created_at").cast("date"))
    examples = materialize(
        cases.join(
            _get_first_detail(details, "severity_level", "completed_date"), "id"
        ).select(
            "id",
            F.when(days >= 0, days).alias("actual_days"),
            F.array(
                *(F.concat_ws("=", F.lit(k), v) for k, v in features.items())
            ).alias("traits"),
        )
    )
    needs_prediction = is_holdout() | F.isnull("actual_days")
    # Least squares needs only the mean label and count per feature combination, so pre-aggregate
    # to scan the cases just once.
    training_df = materialize(
        examples.filter(~needs_prediction)
        .groupBy("traits")
        .agg(
            F.avg(F.log(F.col("actual_days") + DURATION_OFFSET_DAYS)).alias("label"),
            F.count("*").alias("weight"),
        )
    )
    scoring_df = examples.filter(needs_prediction)
    stages = [
        HashingTF(
            inputCol="traits", outputCol="features", numFeatures=CATEGORY_BUCKETS
        ),
        LinearRegression(
            weightCol="weight",
            regParam=DURATION_REGULARISATION,
            maxIter=DURATION_ITERATIONS,
        ),
    ]
    model = fit(Pipeline(stages=stages), training_df)
    if model is None:
        predicted_days = F.lit(0.0)
    else:
        scoring_df = model.transform(scoring_df)
        predicted_days = F.greatest(
            F.exp("prediction") - DURATION_OFFSET_DAYS, F.lit(0.0)
        )
    return scoring_df.select(
        "id", "actual_days", predicted_days.alias("predicted_days")
    )


def _get_first_detail(details: DataFrame, *value_cols: str) -> DataFrame:
    records = details.select("voc_master_id", "created_at", "id", *value_cols)
    first_details = first_per_key(records, ["voc_master_id"], ["created_at", "id"])
    return first_details.select(F.col("voc_master_id").alias("id"), *value_cols)
