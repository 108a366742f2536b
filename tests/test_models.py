"""Test holdout accuracy on the sample tables and check the models for data leakage."""

from datetime import timedelta

import pytest

from caserelay.plans.models.complaints import (
    resolution_time_model,
    topic_suggestion_model,
)
from caserelay.plans.models.failures import (
    delivery_failure_model,
    build_point_in_time_features,
)
from caserelay.plans.models.intake import FORECAST_START, case_intake_forecast
from caserelay.workspace import Workspace
from tests.comparing import run_sql
from tests.rows import at, attempt, case, detail, values, write_tables


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.1")


def query_scalar(sql: str, data_dir: str):
    return run_sql(sql, data_dir)[0][0].as_py()


def test_failure_model_meets_auc_threshold(spark, sample):
    scored_pdf = delivery_failure_model(spark, sample).toPandas()
    n_failed = scored_pdf.failed.sum()
    u_statistic = (
        scored_pdf.failure_chance.rank()[scored_pdf.failed].sum()
        - n_failed * (n_failed + 1) / 2
    )
    assert scored_pdf.failure_chance.between(0, 1).all()
    assert u_statistic / n_failed / (len(scored_pdf) - n_failed) >= 0.75


def test_point_in_time_features_use_only_previously_finished_attempts(spark, tables):
    attempts = [
        attempt(1, 1, 0, http_status=500),
        attempt(2, 1, 5),
        attempt(3, 1, 10),
        attempt(4, 1, 11),
        attempt(5, 2, 9000, finished_at=at(8000), http_status=500),
    ]
    workspace = Workspace(spark, tables(delivery_attempts=attempts))
    features_df = build_point_in_time_features(workspace.table("delivery_attempts"))
    assert values(features_df.where("first_try"), "attempt_id") == [1, 2, 3, 5]
    assert values(features_df.where("last_failed"), "attempt_id") == [4]
    assert values(features_df, "endpoint_risk") == [0.0] * 5


def test_topic_model_beats_majority_class_baseline(spark, sample):
    holdout_pdf = (
        topic_suggestion_model(spark, sample).where("topic IS NOT NULL").toPandas()
    )
    majority_topic = query_scalar(
        "SELECT mode(topic) FROM voc_master WHERE id >= '3'", sample
    )
    accuracy = (holdout_pdf.topic == holdout_pdf.suggested_topic).mean()
    assert holdout_pdf.confidence.between(0, 1).all()
    assert accuracy >= (holdout_pdf.topic == majority_topic).mean() + 0.5


def test_topic_model_uses_first_non_empty_text(spark, tables):
    texts = [
        (1, "ไฟดับ again"),
        (2, "bill too high"),
        (3, ""),
        (3, "BILL!"),
        (3, "ไฟดับ"),
    ]
    texts += [(4, "ไฟดับ"), (5, None)]
    data_dir = tables(
        voc_master=[
            case(1, topic="power"),
            case(2, topic="billing"),
            case(3),
            case(4),
            case(5),
        ],
        voc_detail=[
            detail(n, case_id, details=text) for n, (case_id, text) in enumerate(texts)
        ],
    )
    suggestions = values(
        topic_suggestion_model(spark, data_dir), "id", "suggested_topic"
    )
    assert [topic for _, topic in suggestions] == ["billing", "power"]


def test_resolution_time_model_beats_median_baseline(spark, sample):
    predictions_pdf = resolution_time_model(spark, sample).toPandas()
    holdout_pdf = predictions_pdf.dropna(subset="actual_days")
    mae = (holdout_pdf.actual_days - holdout_pdf.predicted_days).abs().mean()
    assert (predictions_pdf.predicted_days >= 0).all()
    assert (
        mae
        <= 0.8
        * (holdout_pdf.actual_days - holdout_pdf.actual_days.median()).abs().mean()
    )


def test_models_predict_from_a_single_training_case(spark, tables):
    data_dir = tables(
        voc_master=[case(1, topic="power"), case(2)],
        voc_detail=[
            detail(1, 1, details="dark", completed_date=at(2 * 86_400)),
            detail(2, 2, details="?", completed_date=at(-1)),
        ],
    )
    assert values(
        resolution_time_model(spark, data_dir), "predicted_days"
    ) == pytest.approx([2])
    assert values(topic_suggestion_model(spark, data_dir), "suggested_topic") == [
        "power"
    ]


def test_saved_models_score_new_cases_without_retraining(
    spark, tables, tmp_path, work_dir
):
    training_dir = tables(
        voc_master=[case(1, topic="power")],
        voc_detail=[detail(1, 1, details="dark", completed_date=at(2 * 86_400))],
    )
    scoring_dir = write_tables(
        tmp_path / "later",
        voc_master=[case(2)],
        voc_detail=[detail(2, 2, details="dark")],
    )
    for job, column, expected in (
        (topic_suggestion_model, "suggested_topic", "power"),
        (resolution_time_model, "predicted_days", pytest.approx(2)),
    ):
        job(spark, training_dir, work_dir)
        assert values(job(spark, scoring_dir, work_dir, retrain=False), column) == [
            expected
        ]


def test_forecast_beats_mean_baseline(spark, sample):
    forecast_pdf = case_intake_forecast(spark, sample).toPandas()
    mae = (forecast_pdf.actual_cases - forecast_pdf.forecast_cases).abs().mean()
    assert len(forecast_pdf) == 168
    assert (
        mae
        <= 0.6
        * (forecast_pdf.actual_cases - forecast_pdf.actual_cases.mean()).abs().mean()
    )


def test_forecast_ignores_single_spike_and_future_data(spark, tables):
    days = [*range(-28, 0), *[-3] * 50, *[1] * 30]
    creation_times = [FORECAST_START + timedelta(days=day, hours=9) for day in days]
    data_dir = tables(
        voc_master=[case(n, created_at=ts) for n, ts in enumerate(creation_times)]
    )
    rows = values(case_intake_forecast(spark, data_dir))
    assert [forecast for _, _, forecast in rows] == [
        float(hour % 24 == 9) for hour in range(168)
    ]
    assert rows[33][:2] == (FORECAST_START + timedelta(hours=33), 30)
