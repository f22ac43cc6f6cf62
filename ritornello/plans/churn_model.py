"""Churn model jobs: holdout evaluation, tree depth tuning, campaign scoring and forecasting."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from threading import Lock

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, min_by, struct

from ritornello.functions.metrics import accuracy
from ritornello.functions.numbers import integer_divide
from ritornello.ml.evaluation import (
    area_under_roc,
    classification_metrics,
    confusion_matrix,
)
from ritornello.ml.features import build_churn_features, build_forecast_examples
from ritornello.ml.forest import (
    prune_to_depth,
    feature_importances,
    predict_churn,
    train_churn_model,
)
from ritornello.ml.splitting import TEST, TRAIN, assign_fold, stratified_split
from ritornello.operators.ordering import assign_ids
from ritornello.operators.terms import is_current
from ritornello.params import ForestSettings
from ritornello.plans.concurrency import run_concurrently
from ritornello.sources.files import materialize
from ritornello.sources.tables import Tables

_LABEL, _KEY = "churn", "subscription_id"


@dataclass(frozen=True)
class HoldoutResult:
    """A trained model and the full dataset, with a `split` column marking the train and test rows."""

    model: PipelineModel
    examples: DataFrame

    def predictions(self) -> DataFrame:
        return predict_churn(self.model, self.examples)

    def report(self) -> DataFrame:
        """Return classification metrics for the test split."""
        return classification_metrics(
            self.predictions().where(col("split") == TEST), _LABEL
        )

    def importances(self) -> DataFrame:
        return feature_importances(self.examples.sparkSession, self.model)


def train_with_holdout(
    tables: Tables, as_of: date, settings: ForestSettings = ForestSettings()
) -> HoldoutResult:
    """Train on a stratified random sample of 80% of subscriptions, holding out the rest."""
    examples_df = stratified_split(
        materialize(build_churn_features(tables, as_of)),
        _LABEL,
        _KEY,
        seed=settings.seed,
    )
    return HoldoutResult(
        train_churn_model(
            examples_df.where(col("split") == TRAIN), _LABEL, _KEY, settings
        ),
        examples_df,
    )


def train_and_save(
    examples_df: DataFrame, models_dir: str, settings: ForestSettings = ForestSettings()
) -> str:
    """Train on all rows from `build_churn_features`, save the model to a timestamped directory, and return its path."""
    model_dir = f"{models_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    train_churn_model(examples_df, _LABEL, _KEY, settings).save(model_dir)
    return model_dir


def score_campaign(
    examples_df: DataFrame, subscriptions: DataFrame, model_dir: str, as_of: date
) -> DataFrame:
    """Score current subscriptions with a saved model and rank them into deciles, where 1 is the highest churn risk."""
    current_df = examples_df.join(
        subscriptions.where(is_current(as_of)), _KEY, "left_semi"
    )
    scores_df = predict_churn(PipelineModel.load(model_dir), current_df).select(
        _KEY, "customer_id", "probability"
    )
    ranked_df = assign_ids(scores_df, "position", [desc("probability"), _KEY], start=0)
    decile = (
        integer_divide(col("position") * 10, ranked_df.agg(count("*")).scalar()) + 1
    )
    return ranked_df.withColumn("decile", decile.cast("int")).drop("position")


def cross_validate_depths(
    tables: Tables,
    as_of: date,
    depths: Sequence[int] = (4, 6, 8),
    folds: int = 3,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Cross-validate random forests at several maximum depths and flag the best by ROC AUC.

    Folds are grouped by customer to prevent data leakage. A customer's subscriptions share most features, so splitting
    them across training and validation would reward memorizing the customer.

    Within a fold, the forests share their upper levels, so only the deepest is trained and then pruned. Folds are
    trained sequentially because training caches its rows in executor memory with a sample weight for every tree.
    """
    examples_df = materialize(
        build_churn_features(tables, as_of).withColumn(
            "fold", assign_fold("customer_id", folds, settings.seed)
        )
    )
    spark = examples_df.sparkSession
    max_depth_settings = replace(settings, max_depth=max(depths, default=0))
    training_lock = Lock()

    def evaluate_fold(fold: int) -> list[tuple]:
        is_validation = col("fold") == fold
        with training_lock:
            unpruned_model = train_churn_model(
                examples_df.where(~is_validation), _LABEL, _KEY, max_depth_settings
            )

        def evaluate_depth(depth: int) -> tuple:
            scored_df = predict_churn(
                prune_to_depth(spark, unpruned_model, depth),
                examples_df.where(is_validation),
            )
            predictions_df = materialize(
                scored_df.select(_LABEL, "probability", "prediction")
            )
            return (
                depth,
                area_under_roc(predictions_df, _LABEL),
                *confusion_matrix(predictions_df, _LABEL).first(),
            )

        return run_concurrently(spark, evaluate_depth, depths)

    trials = [
        trial
        for fold_trials in run_concurrently(spark, evaluate_fold, range(folds))
        for trial in fold_trials
    ]
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    results_df = (
        spark.createDataFrame(
            trials,
            "max_depth int, auc double, tp bigint, fp bigint, fn bigint, tn bigint",
        )
        .groupBy("max_depth")
        .agg(
            F.sum(tp + fp + fn + tn).alias("examples"),
            F.sum(tp + fn).alias("churned"),
            avg("auc").alias("mean_auc"),
            avg(accuracy(tp, fp, fn, tn)).alias("mean_accuracy"),
        )
    )
    best_depth = results_df.agg(
        min_by("max_depth", struct(-col("mean_auc"), "max_depth"))
    ).scalar()
    return results_df.withColumn("best", col("max_depth") == best_depth).orderBy(
        "max_depth"
    )


def forecast_churn(
    tables: Tables,
    train_at: date,
    predict_at: date,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a 30-day churn model as of `train_at` and predict churn probability for subscribers as of `predict_at`."""
    model = train_churn_model(
        materialize(build_forecast_examples(tables, train_at)),
        "churned",
        "customer_id",
        settings,
    )
    return predict_churn(model, build_forecast_examples(tables, predict_at))
