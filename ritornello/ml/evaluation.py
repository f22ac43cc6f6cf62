"""Evaluation metrics for churn predictions."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from ritornello.functions.metrics import accuracy, precision_recall_f1, confusion_counts
from ritornello.functions.numbers import ratio_or_zero

# Row labels for the classification report.
RETAINED = "Retenido (0)"
CHURNED = "Fugado (1)"
MACRO = "macro avg"
WEIGHTED = "weighted avg"


def confusion_matrix(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return the confusion matrix for the `prediction` column as one row of `tp`, `fp`, `fn` and `tn`."""
    return predictions.agg(
        *confusion_counts(col("prediction") == 1, col(label_col) == 1)
    )


def classification_metrics(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return per-class precision, recall, F1 and support, with macro and weighted averages and overall accuracy."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    retained = precision_recall_f1(tn, fn, fp)
    churned = precision_recall_f1(tp, fp, fn)
    n_retained, n_churned = tn + fp, tp + fn
    total = n_retained + n_churned

    def build_row(name: str, scores: dict[str, Column], support: Column) -> Column:
        score_cols = [score.alias(metric) for metric, score in scores.items()]
        return struct(lit(name).alias("label"), *score_cols, support.alias("support"))

    rows = array(
        build_row(RETAINED, retained, n_retained),
        build_row(CHURNED, churned, n_churned),
        build_row(MACRO, {m: (retained[m] + churned[m]) / 2 for m in churned}, total),
        build_row(
            WEIGHTED,
            {
                m: ratio_or_zero(
                    retained[m] * n_retained + churned[m] * n_churned, total
                )
                for m in churned
            },
            total,
        ),
    )
    return confusion_matrix(predictions, label_col).select(
        inline(rows), accuracy(tp, fp, fn, tn).alias("accuracy")
    )


def area_under_roc(predictions: DataFrame, label_col: str) -> float:
    """Return the ROC AUC: the chance that a churned example has a higher `probability` than a retained one."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=label_col, numBins=0
    )
    return evaluator.evaluate(predictions)
