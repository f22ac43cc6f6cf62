"""Test splits and metrics against exact values, and random forests by their performance on held-out data."""

from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod

from ritornello import ForestSettings, load_tables
from ritornello.ml import evaluation, forest, splitting
from ritornello.ml.features import FEATURES
from ritornello.plans import churn_model
from ritornello.queries import models, models_sql
from ritornello.queries.defaults import CUTOFF
from ritornello.sources.store import StoredTable
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)

SMALL_FOREST_SETTINGS = ForestSettings(trees=10)


def compute_pairwise_auc(rows: list[tuple[int, float]]) -> float:
    """Compute ROC AUC from (label, probability) rows by comparing every positive-negative pair."""
    negative, positive = (
        np.array([prob for label, prob in rows if label == value]) for value in (0, 1)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 50, 1: 50}, {0: 10, 1: 10}),
        ({0: 7, 1: 7}, {0: 2, 1: 1}),
        ({0: 3, 1: 8}, {0: 1, 1: 2}),
        ({0: 1, 1: 4}, {0: 0, 1: 1}),
        ({1: 15}, {1: 3}),
        ({}, {}),
    ],
)
def test_class_quotas_use_largest_remainder_method(sizes, quotas):
    assert splitting.allocate_class_quotas(sizes, Fraction(1, 5)) == quotas


def test_stratified_split_is_exact_deterministic_and_uniform(spark, as_if_large):
    examples = spark.range(5003).withColumn("label", (col("id") % 3 == 0).cast("int"))

    def get_test_rows(df, seed=42):
        return set(
            collect_rows(
                splitting.stratified_split(df, "label", "id", seed=seed).where(
                    "split = 'test'"
                )
            )
        )

    test_rows = get_test_rows(examples)
    assert Counter(label for _, label, _ in test_rows) == {0: 667, 1: 334}
    assert all(
        150 < count < 250
        for count in Counter(key // 1001 for key, _, _ in test_rows).values()
    )
    assert get_test_rows(examples.orderBy(desc("id")).repartition(3)) == test_rows
    assert len(get_test_rows(examples, seed=1) & test_rows) < 300


def test_stratified_split_covers_subscriptions_of_known_customers(spark, awkward_dir):
    examples = models.stratified_split(spark, awkward_dir).drop("split")
    assert_matches_sql(
        examples,
        f"SELECT subscription_id, churn FROM ({models_sql.CHURN_FEATURES})",
        awkward_dir,
    )


def test_classification_metrics_match_expected_values(spark):
    rows = [(1, 1)] * 3 + [(1, 0)] * 1 + [(0, 1)] * 2 + [(0, 0)] * 4
    report = evaluation.classification_metrics(
        spark.createDataFrame(rows, "churn int, prediction int"), "churn"
    )
    assert_same_rows(
        report.collect(),
        [
            ("Retenido (0)", 4 / 5, 4 / 6, 8 / 11, 6, 0.7),
            ("Fugado (1)", 3 / 5, 3 / 4, 6 / 9, 4, 0.7),
            ("macro avg", 0.7, 17 / 24, 23 / 33, 10, 0.7),
            ("weighted avg", 0.72, 0.7, 116 / 165, 10, 0.7),
        ],
    )


def test_metrics_are_zero_for_never_predicted_class(spark):
    predictions = spark.createDataFrame([(0, 0), (1, 0)], "churn int, prediction int")
    assert collect_rows(evaluation.classification_metrics(predictions, "churn"))[1] == (
        "Fugado (1)",
        0,
        0,
        0,
        1,
        0.5,
    )


def test_roc_auc_counts_ties_as_half(spark):
    rows = [(n % 3 % 2, (n * 7 % 11 + n % 3 % 2 * 3) / 14) for n in range(200)]
    predictions = spark.createDataFrame(rows, "churn int, probability double")
    assert evaluation.area_under_roc(predictions, "churn") == pytest.approx(
        compute_pairwise_auc(rows)
    )


def test_forest_learns_synthetic_signal_regardless_of_input_order(spark):
    noise = spark.range(3000).withColumns(
        {name: pmod(F.hash("id", lit(name)), lit(100)) for name in FEATURES}
    )
    examples = noise.withColumn("churn", (col("avg_minutes") < 30).cast("int"))
    train_df = examples.where("id < 2000")
    test_df = examples.where("id >= 2000")
    model = forest.train_churn_model(train_df, "churn", "id", SMALL_FOREST_SETTINGS)
    predictions = forest.predict_churn(model, test_df)
    assert (
        evaluation.classification_metrics(predictions, "churn").first().accuracy > 0.95
    )
    importances = dict(collect_rows(forest.feature_importances(spark, model)))
    assert importances["avg_minutes"] > 0.8 and sum(
        importances.values()
    ) == pytest.approx(1)
    retrained = forest.train_churn_model(
        train_df.orderBy("age").repartition(5), "churn", "id", SMALL_FOREST_SETTINGS
    )
    assert_same_rows(
        forest.predict_churn(retrained, test_df).collect(), predictions.collect()
    )


def test_forest_trained_on_single_class_predicts_that_class(spark):
    examples = spark.range(20).withColumns(
        {**{name: col("id") for name in FEATURES}, "churn": lit(0)}
    )
    model = forest.train_churn_model(examples, "churn", "id", SMALL_FOREST_SETTINGS)
    assert set(
        collect_rows(forest.predict_churn(model, examples), "probability", "prediction")
    ) == {(0.0, 0)}
    assert set(
        collect_rows(forest.feature_importances(spark, model), "importance")
    ) == {(0.0,)}


def test_forecast_raises_when_training_cutoff_precedes_first_subscription(
    spark, awkward_dir
):
    with pytest.raises(ValueError, match="no examples"):
        models.churn_forecast(spark, awkward_dir, train_at=date(1999, 1, 1))


def test_training_excludes_holdout_rows(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(
        churn_model,
        "train_churn_model",
        lambda examples, *_: set(collect_rows(examples, "split")),
    )
    assert churn_model.train_with_holdout(
        load_tables(spark, awkward_dir), CUTOFF
    ).model == {("train",)}


def test_predictions_are_independent_of_shuffle_partition_count(spark, awkward_dir):
    def collect_predictions(num_partitions: int) -> list[tuple]:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        return collect_rows(
            models.churn_predictions(
                session, awkward_dir, settings=SMALL_FOREST_SETTINGS
            )
        )

    assert sorted(collect_predictions(4)) == sorted(collect_predictions(16))


def test_model_beats_majority_class_baseline(spark, data_root, tmp_path):
    report = models.churn_model_report(
        spark, f"{data_root}/sf0.1", out_dir=str(tmp_path)
    )
    retained, churned, _, weighted = report.collect()
    assert weighted.accuracy == pytest.approx(weighted.recall)
    assert weighted.accuracy > max(retained.support, churned.support) / weighted.support
    importances = dict(
        collect_rows(StoredTable(spark, f"{tmp_path}/churn_feature_importances").read())
    )
    assert importances["avg_minutes"] > max(
        importances["age"], importances["market_id"]
    )


def test_importances_are_normalized_and_in_feature_order(spark, awkward_dir):
    names, importances = zip(
        *models.churn_feature_importances(
            spark, awkward_dir, settings=SMALL_FOREST_SETTINGS
        ).collect()
    )
    assert (
        names == FEATURES
        and min(importances) >= 0
        and sum(importances) == pytest.approx(1)
    )


def test_predictions_meet_minimum_auc_on_holdout(spark, sample_dir):
    predictions = models.churn_predictions(spark, sample_dir)
    labels_sql = (
        f"SELECT subscription_id, customer_id, churn FROM ({models_sql.CHURN_FEATURES})"
    )
    assert_matches_sql(
        predictions.select("subscription_id", "customer_id", "churn"),
        labels_sql,
        sample_dir,
    )
    assert all(
        prediction == (prob > 0.5)
        for prob, prediction in collect_rows(predictions, "probability", "prediction")
    )
    assert (
        compute_pairwise_auc(
            collect_rows(predictions.where("split = 'test'"), "churn", "probability")
        )
        >= 0.62
    )


def test_batch_scoring_ranks_active_subscriptions_and_reuses_saved_model(
    spark, awkward_dir, tmp_path, monkeypatch
):
    scores = models.churn_batch_scoring(
        spark, awkward_dir, out_dir=str(tmp_path), settings=SMALL_FOREST_SETTINGS
    ).collect()
    active_sql = f"""FROM subscriptions SEMI JOIN customers USING (customer_id)
                  WHERE status = 'active' AND coalesce(end_date >= '{CUTOFF}', true)"""
    assert_same_rows(
        [row[:2] for row in scores],
        [row[:2] for row in fetch_sql_rows(active_sql, awkward_dir)],
    )
    ranked = sorted(scores, key=lambda row: (-row.probability, row.subscription_id))
    assert [row.decile for row in ranked] == [
        1 + 10 * position // len(ranked) for position in range(len(ranked))
    ]

    (model_dir,) = Path(tmp_path, "churn_models").iterdir()
    monkeypatch.delattr(churn_model, "train_churn_model")
    assert_same_rows(
        models.churn_batch_scoring(
            spark, awkward_dir, model_dir=str(model_dir)
        ).collect(),
        scores,
    )


def test_folds_are_balanced_and_keep_groups_together(spark):
    df = spark.range(6000).withColumn("holder", col("id") % 3000)
    fold_groups = defaultdict(set)
    for group_id, fold in df.select(
        "holder", splitting.assign_fold("holder", 3)
    ).collect():
        fold_groups[fold].add(group_id)
    assert sum(map(len, fold_groups.values())) == 3000 and all(
        900 < len(fold_groups[fold]) < 1100 for fold in range(3)
    )


def test_cross_validation_predicts_every_example_once(spark, sample_dir):
    rows = models.churn_cross_validation(spark, sample_dir).collect()
    (counts,) = fetch_sql_rows(
        f"SELECT count(*), sum(churn) FROM ({models_sql.CHURN_FEATURES})", sample_dir
    )
    assert [row[:3] for row in rows] == [(depth, *counts) for depth in (4, 6, 8)]
    assert all(row.mean_auc >= 0.62 and 0.5 < row.mean_accuracy <= 1 for row in rows)
    assert [row for row in rows if row.best] == [
        max(rows, key=lambda row: row.mean_auc)
    ]


def test_pruned_forest_matches_forest_trained_to_same_depth(spark):
    noise = spark.range(2000).withColumns(
        {name: pmod(F.hash("id", lit(name)), lit(100)) for name in FEATURES}
    )
    examples = noise.withColumn(
        "churn", expr("CAST(avg_minutes + age < pmod(hash(id), 200) AS int)")
    )
    unpruned = forest.train_churn_model(
        examples, "churn", "id", ForestSettings(trees=10, max_depth=8)
    )
    for depth in (4, 6):
        pruned = forest.prune_to_depth(spark, unpruned, depth)
        trained = forest.train_churn_model(
            examples, "churn", "id", ForestSettings(trees=10, max_depth=depth)
        )
        assert (
            pruned.stages[-1].toDebugString.splitlines()[1:]
            == trained.stages[-1].toDebugString.splitlines()[1:]
        )
        assert collect_rows(forest.predict_churn(pruned, examples)) == collect_rows(
            forest.predict_churn(trained, examples)
        )
        with pytest.raises(ValueError, match="depth"):
            forest.prune_to_depth(spark, pruned, depth + 1)


def test_cross_validation_trains_once_per_fold(spark, awkward_dir, monkeypatch):
    trained_depths = []

    def train_spy(examples, label, key, settings):
        trained_depths.append(settings.max_depth)
        return forest.train_churn_model(examples, label, key, settings)

    monkeypatch.setattr(churn_model, "train_churn_model", train_spy)
    cv_results = churn_model.cross_validate_depths(
        load_tables(spark, awkward_dir), CUTOFF, (3, 2), 2, SMALL_FOREST_SETTINGS
    )
    assert collect_rows(cv_results, "max_depth") == [(2,), (3,)] and trained_depths == [
        3,
        3,
    ]


def test_forecast_generalizes_to_later_cutoff(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    forecast = models.churn_forecast(spark, data_dir)
    examples_sql = (
        f"SELECT * EXCLUDE (age, market_id) FROM ({models_sql.CHURN_FORECAST_EXAMPLES})"
    )
    assert_matches_sql(forecast.drop("probability"), examples_sql, data_dir)
    assert (
        compute_pairwise_auc(collect_rows(forecast, "churned", "probability")) >= 0.75
    )
