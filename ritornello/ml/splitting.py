"""Deterministic random splits based on a hash of each row's key, independent of input order and partitioning."""

import math
from collections import defaultdict
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, shiftright, when, xxhash64

TRAIN, TEST = "train", "test"

_BUCKET_BITS = 12


def stratified_split(
    examples: DataFrame,
    label_col: str,
    key_col: str,
    test_fraction: Fraction = Fraction(1, 5),
    seed: int = 42,
) -> DataFrame:
    """Add a `split` column that holds out exactly `test_fraction` of the rows, rounded up, stratified by class.

    `sampleBy` and `randomSplit` only approximate their fractions, and a per-class window would run one task per class.
    Instead, the rows with the lowest hashes in each class are held out. Counts by class and hash prefix locate the
    bucket containing each cutoff, and only that bucket is ranked. The input is evaluated three times, so persist it
    first.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError("the test share lies between 0 and 1")
    key_hash = xxhash64(lit(seed), key_col)
    bucket = shiftright(key_hash, 64 - _BUCKET_BITS)
    bucket_sizes = defaultdict(dict)
    for label, bucket_id, size in sorted(
        examples.groupBy(label_col, bucket).count().collect()
    ):
        bucket_sizes[label][bucket_id] = size

    in_cutoff_bucket = lit(False)
    cutoff_rank = lit(None)
    quotas = allocate_class_quotas(
        {label: sum(sizes.values()) for label, sizes in bucket_sizes.items()},
        test_fraction,
    )
    for label, remaining in quotas.items():
        for bucket_id, size in bucket_sizes[label].items():
            if 0 < remaining <= size:
                in_cutoff_bucket |= (col(label_col) == label) & (bucket == bucket_id)
                cutoff_rank = when(col(label_col) == label, remaining).otherwise(
                    cutoff_rank
                )
            remaining -= size
    rank = row_number().over(Window.partitionBy(label_col).orderBy(key_hash, key_col))
    ranked = examples.where(in_cutoff_bucket).select(
        label_col, key_hash, key_col, (rank == cutoff_rank).alias("_is_cut")
    )

    is_test = lit(False)
    for label, cutoff_hash, cutoff_key, _ in ranked.where("_is_cut").collect():
        is_test |= (col(label_col) == label) & (
            (key_hash < cutoff_hash)
            | (key_hash == cutoff_hash) & (col(key_col) <= cutoff_key)
        )
    return examples.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def allocate_class_quotas(
    class_sizes: Mapping[int, int], fraction: Fraction
) -> dict[int, int]:
    """Allocate `fraction` of all rows, rounded up, across classes by largest remainder. Ties go to the lower label."""
    total = sum(class_sizes.values())
    sample_size = math.ceil(total * fraction)
    quotas = {label: sample_size * size // total for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(sample_size * class_sizes[label] % total), label),
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def assign_fold(group_col: str, n_folds: int, seed: int = 42) -> Column:
    """Return a zero-based fold index shared by all rows in a group."""
    return pmod(xxhash64(lit(seed), group_col), lit(n_folds))
