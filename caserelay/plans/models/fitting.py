"""Fit and persist models so that new rows can be scored without retraining."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from caserelay.sources.store import Store

Fit = Callable[[Pipeline, DataFrame], PipelineModel | None]


def fit_afresh(learner: Pipeline, training: DataFrame) -> PipelineModel | None:
    """Fit a new model, or return None if the training set is empty."""
    return None if training.isEmpty() else learner.fit(training)


def make_persistent_fitter(store: Store, name: str, retrain: bool) -> Fit:
    """Return a fitter that saves new models, reusing the latest saved one unless ``retrain``."""
    latest_model_key = f"{name}.model"

    def fit(learner: Pipeline, training: DataFrame) -> PipelineModel | None:
        if not retrain and store.mark(latest_model_key):
            return PipelineModel.load(f"{store.root}/{store.mark(latest_model_key)}")
        model = fit_afresh(learner, training)
        if model is not None:
            with store.transaction() as txn:
                model_dir = f"_models/{name}-{uuid4().hex}"
                model.save(f"{store.root}/{model_dir}")
                txn.mark(latest_model_key, model_dir)
        return model

    return fit
