"""Random forest churn models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ritornello.ml import features, splitting
from ritornello.operators.segments import segment_subscriptions
from ritornello.params import ForestSettings
from ritornello.plans import churn_model
from ritornello.queries.defaults import (
    CUTOFF,
    MONTH_BEFORE_CUTOFF,
    QUARTER_BEFORE_CUTOFF,
    resolve_output_dir,
)
from ritornello.sources.files import materialize
from ritornello.sources.files import materialize
from ritornello.sources.store import StoredTable
from ritornello.sources.tables import load_tables


def churn_features(
    spark: SparkSession, data_dir: str, *, as_of: date = CUTOFF
) -> DataFrame:
    """Return the churn model's five features and label for each subscription."""
    return features.build_churn_features(load_tables(spark, data_dir), as_of)


def stratified_split(
    spark: SparkSession, data_dir: str, *, seed: int = 42
) -> DataFrame:
    """Assign examples to training and holdout sets using exact stratification on the churn label."""
    labelled_df = segment_subscriptions(load_tables(spark, data_dir)).select(
        "subscription_id", features.churn_label()
    )
    return splitting.stratified_split(
        materialize(labelled_df), "churn", "subscription_id", seed=seed
    )


def churn_model_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = CUTOFF,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train the churn model, store its feature importances, and return evaluation metrics on the holdout set."""
    holdout = churn_model.train_with_holdout(
        load_tables(spark, data_dir), as_of, settings
    )
    StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/churn_feature_importances"
    ).replace(holdout.importances())
    return holdout.report()


def churn_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = CUTOFF,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each subscription's predicted class and probability, with holdout rows flagged."""
    predictions_df = churn_model.train_with_holdout(
        load_tables(spark, data_dir), as_of, settings
    ).predictions()
    return predictions_df.drop(*features.FEATURES)


def churn_feature_importances(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = CUTOFF,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train the churn model and return its feature importances."""
    return churn_model.train_with_holdout(
        load_tables(spark, data_dir), as_of, settings
    ).importances()


def churn_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    as_of: date = CUTOFF,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Rank current subscriptions for a retention campaign, first training and saving a model if none is given."""
    tables = load_tables(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    examples_df = materialize(features.build_churn_features(tables, as_of))
    model_dir = model_dir or churn_model.train_and_save(
        examples_df, f"{out_dir}/churn_models", settings
    )
    scores_table = StoredTable(spark, f"{out_dir}/churn_scores")
    scores_table.replace(
        churn_model.score_campaign(examples_df, tables.subscriptions, model_dir, as_of)
    )
    return scores_table.read()


def churn_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = CUTOFF,
    folds: int = 3,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compare tree depths using grouped cross-validation, keeping each customer's subscriptions in the same fold."""
    return churn_model.cross_validate_depths(
        load_tables(spark, data_dir), as_of, folds=folds, settings=settings
    )


def churn_forecast_examples(
    spark: SparkSession, data_dir: str, *, as_of: date = MONTH_BEFORE_CUTOFF
) -> DataFrame:
    """Return each subscriber's point-in-time features at a past cutoff, labelled with churn status 30 days later."""
    return features.build_forecast_examples(load_tables(spark, data_dir), as_of)


def churn_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    train_at: date = QUARTER_BEFORE_CUTOFF,
    as_of: date = MONTH_BEFORE_CUTOFF,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Predict each subscriber's 30-day churn probability using a model trained at an earlier cutoff."""
    forecast_df = churn_model.forecast_churn(
        load_tables(spark, data_dir), train_at, as_of, settings
    )
    return forecast_df.drop("age", "market_id", "prediction")
