"""Binary classification metrics computed from confusion matrix counts. Undefined metrics evaluate to 0."""

from pyspark.sql import Column
from pyspark.sql.functions import count_if

from ritornello.functions.numbers import ratio_or_zero


def confusion_counts(predicted: Column, actual: Column) -> list[Column]:
    """Return the `tp`, `fp`, `fn` and `tn` aggregates for the predicted and actual labels."""
    conditions = {
        "tp": predicted & actual,
        "fp": predicted & ~actual,
        "fn": ~predicted & actual,
        "tn": ~predicted & ~actual,
    }
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Return `precision`, `recall` and `f1` for the positive class."""
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def accuracy(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    return ratio_or_zero(tp + tn, tp + fp + fn + tn)
