"""Approximate aggregates that use fixed memory regardless of group size."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def distinct_sketch(value: Column | str) -> Column:
    """Build a mergeable HyperLogLog sketch of the distinct values."""
    return hll_sketch_agg(value, _REGISTER_BITS)


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Merge a group's sketches and estimate the distinct count. Return 0 if the group has only nulls."""
    return hll_sketch_estimate(hll_union_agg(sketch, allowDifferentLgConfigK=True))


def approx_quantiles(value: Column | str, percentiles: Sequence[int]) -> list[Column]:
    """Return approximate percentile columns such as `p50` from one shared sketch. Each is a value from the group."""
    estimates = percentile_approx(
        value, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return [
        estimates[i].alias(f"p{percentile}") for i, percentile in enumerate(percentiles)
    ]
