"""Skew-aware joins for tables in which one key accounts for a large share of the rows.

Skew here comes from shared accounts, companies and carrier addresses. Adaptive query execution only splits a skewed
partition if both join sides come directly from a shuffle. An aggregated side doesn't, so hot keys are detected and
salted explicitly.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from ritornello.operators.sizing import (
    fits_broadcast,
    estimate_input_bytes,
    create_literal_df,
    get_shuffle_partitions,
)
from ritornello.sources.files import materialize

HOT_KEY_ROWS_CONF = "spark.ritornello.hotKeyRows"
"""Session config: approximate row count at which a key is considered hot and distributed across multiple tasks."""

SALT_BUCKETS_COLUMN = "_lanes"

_DEFAULT_HOT_KEY_ROWS = 50_000
_SAMPLED_ROWS_PER_HOT_KEY = 100

# Salt buckets are hash-partitioned, so several small buckets per partition balance better than one large bucket.
_SALT_BUCKETS_PER_PARTITION = 16

# The hot key list is broadcast, so its size must be capped. Scaling the cap with the partition count retains every
# significant key: a key outside the top 16 per partition has less than a sixteenth of an average task's rows.
_HOT_KEYS_PER_PARTITION = 16
_HOT_KEYS_AT_LEAST = 100_000

# The Bloom filter is a broadcast table of 64-bit words, where each key sets four bits in one word. At six keys per word
# the false positive rate is 2%. Above 30 keys per word at the maximum filter size, most non-matching keys would pass.
_BLOOM_BITS = 4
_BLOOM_KEYS_PER_WORD = 6
_BLOOM_KEYS_PER_FULL_WORD = 30
_MOST_BLOOM_WORDS = 1 << 22

_HOT_KEY_CACHE: WeakKeyDictionary[DataFrame, dict[tuple, "HotKeys | None"]] = (
    WeakKeyDictionary()
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


@dataclass(frozen=True)
class HotKeys:
    """The frequent values of a set of key columns, with the number of salt buckets for each.

    These only affect how work is distributed. Missed or falsely detected hot keys don't change the result.
    """

    keys: Sequence[str]
    lanes_by_hash: DataFrame
    total_lanes: int

    @classmethod
    def sampled_from(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys | None":
        """Detect hot keys by sampling, or return None if none are found. Cached per DataFrame and key columns."""
        spark = rows.sparkSession
        hot_threshold = int(
            spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS))
        )
        cache_key = (tuple(keys), hot_threshold, get_shuffle_partitions(spark))
        cache = _HOT_KEY_CACHE.setdefault(rows, {})
        if cache_key not in cache:
            cache[cache_key] = cls._sample(rows, *cache_key)
        return cache[cache_key]

    @classmethod
    def _sample(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        hot_threshold: int,
        num_partitions: int,
    ) -> "HotKeys | None":
        if estimate_input_bytes(rows) < hot_threshold:
            return None
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_threshold)
        sample = rows.select(xxhash64(*keys).alias("hash")).sample(fraction, seed=0)
        key_sizes = sample.groupBy("hash").agg(
            (count("*") / fraction / hot_threshold).alias("heat")
        )
        top_keys = (
            key_sizes.where(col("heat") >= 1)
            .orderBy(desc("heat"))
            .select(
                "hash",
                ceil(least("heat", lit(num_partitions)) * _SALT_BUCKETS_PER_PARTITION),
            )
            .take(max(_HOT_KEYS_AT_LEAST, _HOT_KEYS_PER_PARTITION * num_partitions))
        )
        if not top_keys:
            return None
        buckets_df = create_literal_df(
            rows.sparkSession, top_keys, f"_hot_hash bigint, {SALT_BUCKETS_COLUMN} int"
        )
        return cls(
            keys, broadcast(buckets_df), sum(num_buckets for _, num_buckets in top_keys)
        )

    def with_lanes(self, rows: DataFrame) -> DataFrame:
        """Add `SALT_BUCKETS_COLUMN`, the number of salt buckets for each row's key (1 unless the key is hot)."""
        joined = rows.join(self.lanes_by_hash, self._is_listed(), "left").drop(
            "_hot_hash"
        )
        return joined.withColumn(
            SALT_BUCKETS_COLUMN, coalesce(SALT_BUCKETS_COLUMN, lit(1))
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the input into (rows with hot keys, all other rows)."""
        hot_rows, other_rows = (
            rows.join(self.lanes_by_hash, self._is_listed(), how)
            for how in ("left_semi", "left_anti")
        )
        return hot_rows, other_rows

    def _is_listed(self) -> Column:
        return xxhash64(*self.keys) == col("_hot_hash")


def salt_buckets_from_counts(counts: DataFrame, key: str, count_col: str) -> dict:
    """Map the hottest key values to salt bucket counts, as in `HotKeys`, using the row counts in `count_col`."""
    spark = counts.sparkSession
    hot_threshold = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))
    num_partitions = get_shuffle_partitions(spark)
    top_keys = (
        counts.where(col(count_col) >= hot_threshold)
        .orderBy(desc(count_col))
        .take(_HOT_KEYS_PER_PARTITION * num_partitions)
    )
    return {
        row[key]: row[count_col] * _SALT_BUCKETS_PER_PARTITION // hot_threshold
        for row in top_keys
    }


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    where: Column | None = None,
    sample_from: DataFrame | None = None,
    hot_on: Sequence[str] | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join potentially skewed rows to a lookup that has few rows per key and is no larger than its input.

    A small lookup is broadcast. Otherwise, rows with hot keys are salted with a hash of `spread_by`, usually the row
    id, and only those keys' lookup rows are replicated to each salt bucket. Unlike a random salt, the hash is
    deterministic across task retries.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. `where` is an additional join condition on non-key columns.
    `sample_from` is a DataFrame with the same keys as `rows` that is cheaper to sample. `hot_on` is the subset of join
    keys used to detect skew, if that DataFrame lacks the others. `match_nulls` enables null-safe key equality.
    """
    key_types = dict(rows.dtypes)
    lookup = lookup.withColumns({key: col(key).cast(key_types[key]) for key in on})
    join_keys = list(on)
    if fits_broadcast(lookup):
        lookup = broadcast(lookup)
    elif hot_keys := HotKeys.sampled_from(
        rows if sample_from is None else sample_from, hot_on or on
    ):
        num_buckets = col(SALT_BUCKETS_COLUMN)
        rows = (
            hot_keys.with_lanes(rows)
            .withColumn("_lane", pmod(xxhash64(*spread_by), num_buckets).cast("int"))
            .drop(SALT_BUCKETS_COLUMN)
        )
        lookup = (
            hot_keys.with_lanes(lookup)
            .withColumn("_lane", explode(sequence(lit(0), num_buckets - 1)))
            .drop(SALT_BUCKETS_COLUMN)
        )
        join_keys.append("_lane")

    aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [
        equal_null(key, alias) if match_nulls else col(key) == col(alias)
        for key, alias in aliases.items()
    ]
    conditions += [] if where is None else [where]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        "_lane", *aliases.values()
    )


def selective_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    where: Column | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run `lookup_join` against a materialized lookup that few rows are expected to match.

    If the lookup is too large to broadcast, a Bloom filter of its keys keeps most non-matching rows out of the shuffle.
    """
    sample_from = rows if sample_from is None else sample_from
    if (
        fits_broadcast(lookup)
        or (bloom_split := _split_by_bloom_filter(rows, lookup, on)) is None
    ):
        return lookup_join(
            rows,
            lookup,
            on,
            how,
            spread_by=spread_by,
            where=where,
            sample_from=sample_from,
        )
    candidates, unmatched = bloom_split
    joined = lookup_join(
        candidates,
        lookup,
        on,
        how,
        spread_by=spread_by,
        where=where,
        sample_from=sample_from,
    )
    return joined if how in ("inner", "left_semi") else union_all([joined, unmatched])


def mark_unmatched(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    flag_col: str,
    *,
    spread_by: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left join to a lookup that most rows match, adding only `flag_col`: true for non-null keys with no match.

    If the lookup is too large to broadcast, it is joined to the distinct keys instead of the full rows. Rows with
    exactly one match are unaffected, so only rows with zero or multiple matches need the join. `keys_from` is a
    DataFrame with the same keys as `rows` that is cheaper to read.
    """
    keys_from = rows if keys_from is None else keys_from
    lookup_keys = lookup.select(
        col(key).cast(rows.schema[key].dataType), lit(False).alias(flag_col)
    )
    if fits_broadcast(lookup):
        joined = lookup_join(rows, lookup_keys, [key], "left", spread_by=spread_by)
        return joined.withColumn(flag_col, coalesce(flag_col, col(key).isNotNull()))
    missing_or_duplicate_keys = materialize(
        keys_from.select(key)
        .where(col(key).isNotNull())
        .distinct()
        .join(lookup_keys, key, "left")
        .withColumn("_matches", count(flag_col).over(Window.partitionBy(key)))
        .where(col("_matches") != 1)
        .select(key, isnull(flag_col).alias(flag_col))
    )
    joined = selective_join(
        rows,
        missing_or_duplicate_keys,
        [key],
        "left",
        spread_by=spread_by,
        sample_from=keys_from,
    )
    return joined.fillna(False, flag_col)


def prefilter_by_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter rows by a materialized lookup's keys without shuffling them. Some non-matching rows may remain."""
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup.select(*on)), list(on), "left_semi")
    bloom_split = _split_by_bloom_filter(rows, lookup, on)
    return rows if bloom_split is None else bloom_split[0]


def _split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame] | None:
    """Split rows into (candidates, unmatched) with a Bloom filter, or return None if the lookup has too many keys."""
    if (num_keys := lookup.count()) > _MOST_BLOOM_WORDS * _BLOOM_KEYS_PER_FULL_WORD:
        return None
    key_hash = xxhash64(*on)
    key_types = dict(rows.dtypes)
    word_index = shiftrightunsigned(key_hash, 6 * _BLOOM_BITS) % min(
        num_keys // _BLOOM_KEYS_PER_WORD + 1, _MOST_BLOOM_WORDS
    )
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_BITS)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("bigint"), pos)
            for pos in bit_positions
        ),
    )
    bloom_filter = (
        lookup.select(*(col(key).cast(key_types[key]) for key in on))
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bitmask).alias("_bits"))
    )
    may_match = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    candidates, unmatched = (
        rows.join(broadcast(bloom_filter), may_match, how)
        for how in ("left_semi", "left_anti")
    )
    return candidates, unmatched
