"""Post-load integrity audit, and detail queries for the rows that fail its checks."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from ritornello.functions.numbers import coalesce_zero, integer_divide
from ritornello.operators.joins import lookup_join, union_all
from ritornello.operators.sizing import broadcast_catalog, repartition_small_input
from ritornello.operators.terms import effective_end, merge_terms_into_spells
from ritornello.schema import BASE_TABLES
from ritornello.sources.tables import Tables


def table_counts(tables: Tables) -> DataFrame:
    """Return the row count of each base table."""
    return union_all(
        tables[spec.name].agg(
            lit(spec.name).alias("table_name"), count("*").alias("row_count")
        )
        for spec in BASE_TABLES
    )


def find_overlapping_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return pairs of a customer's terms where each starts strictly before the other ends, lower id first.

    Terms that only share a boundary day don't overlap. The cost scales with the number of overlaps, not with the number
    of term pairs per customer.
    """
    terms = subscriptions.select(
        "customer_id",
        "subscription_id",
        "start_date",
        "end_date",
        _end_date_or_max().alias("until"),
    )
    earlier, later = col("earlier"), col("later")
    in_id_order = earlier["subscription_id"] < later["subscription_id"]
    # Drop self-matches and deduplicate pairs with the same start date, which match in both directions.
    pairs = _join_overlapping_terms(terms, terms).where(
        (earlier["start_date"] < later["start_date"]) | in_id_order
    )
    a = when(in_id_order, earlier).otherwise(later)
    b = when(in_id_order, later).otherwise(earlier)
    return pairs.select(
        "customer_id",
        a["subscription_id"].alias("subscription_a"),
        b["subscription_id"].alias("subscription_b"),
        a["start_date"].alias("start_a"),
        a["end_date"].alias("end_a"),
        b["start_date"].alias("start_b"),
    )


def count_overlaps(subscriptions: DataFrame) -> DataFrame:
    """Count the overlapping term `pairs` for each customer who has any, without materializing the pairs.

    A sweep line over each customer's dates pairs the terms starting on a date with each other and with ongoing terms.
    """
    terms = subscriptions.select(
        "customer_id", "start_date", _end_date_or_max().alias("until")
    )
    has_duration = col("start_date") < col("until")
    is_start = col("day") == col("start_date")
    daily_events = (
        terms.where(has_duration)
        .withColumn("day", explode(array("start_date", "until")))
        .groupBy("customer_id", "day")
        .agg(count_if(is_start).alias("starting"), count_if(~is_start).alias("ending"))
    )
    n_new = col("starting")
    n_ongoing = (
        F.sum(n_new - col("ending")).over(
            Window.partitionBy("customer_id").orderBy("day")
        )
        - n_new
    )
    sweep_counts = daily_events.select(
        "customer_id",
        (n_new * n_ongoing + integer_divide(n_new * (n_new - 1), 2)).alias("pairs"),
    )

    # A term that ends on or before its start is excluded from the sweep, but still overlaps the terms that enclose it.
    intervals = terms.groupBy(*terms.columns).agg(count("*").alias("terms"))
    enclosed_counts = _join_overlapping_terms(
        intervals.where(has_duration), intervals.where(~has_duration)
    ).select("customer_id", (col("earlier.terms") * col("later.terms")).alias("pairs"))
    overlaps = union_all([sweep_counts, enclosed_counts]).where(col("pairs") > 0)
    return overlaps.groupBy("customer_id").agg(F.sum("pairs").alias("pairs"))


def uncovered_activity(tables: Tables, as_of: date) -> DataFrame:
    """Return activity dated outside all of the customer's terms. Open-ended terms are treated as ending on `as_of`."""
    spells = merge_terms_into_spells(tables.subscriptions, effective_end(as_of)).select(
        "customer_id", "spell_start", "spell_end"
    )
    return lookup_join(
        tables.activity.select("activity_id", "customer_id", "activity_date"),
        spells,
        ["customer_id"],
        "left_anti",
        where=col("activity_date").between(col("spell_start"), col("spell_end")),
        spread_by=["activity_id"],
    )


def find_orphan_payments(tables: Tables) -> DataFrame:
    """Return payments whose method is missing from `payment_methods`. Retired methods still count as known."""
    return tables.payments.join(
        broadcast_catalog(tables.payment_methods), "method_id", "left_anti"
    ).select("payment_id", "method_id")


def find_orphan_sessions(tables: Tables) -> DataFrame:
    """Return sessions that reference a nonexistent subscription."""
    sessions = tables.sessions.select("session_id", "subscription_id")
    known_ids = tables.subscriptions.select("subscription_id")
    return lookup_join(
        sessions, known_ids, ["subscription_id"], "left_anti", spread_by=["session_id"]
    )


def integrity_audit(tables: Tables, as_of: date) -> DataFrame:
    """Report row counts, four consistency checks, and whether every plan has a price in every market."""

    def build_check(
        name: str, table: str, df: DataFrame, actual: Column, expected: Column
    ) -> DataFrame:
        result = df.agg(
            lit(name).alias("check_name"),
            lit(table).alias("table_name"),
            actual.alias("found"),
        )
        return result.withColumn("expected", expected.cast("bigint"))

    row_count, zero = count("*"), lit(0)
    expected_price_count = (
        tables.service_plans.agg(row_count).scalar()
        * tables.markets.agg(row_count).scalar()
    )
    session_counts = tables.sessions.groupBy("subscription_id").count()
    orphan_session_counts = session_counts.join(
        tables.subscriptions, "subscription_id", "left_anti"
    )
    checks = [
        table_counts(tables).select(
            lit("row_count").alias("check_name"),
            "table_name",
            col("row_count").alias("found"),
        ),
        build_check(
            "overlapping_terms",
            "subscriptions",
            count_overlaps(tables.subscriptions),
            coalesce_zero(F.sum("pairs")),
            zero,
        ),
        build_check(
            "uncovered_activity",
            "activity",
            uncovered_activity(tables, as_of),
            row_count,
            zero,
        ),
        build_check(
            "unknown_method", "payments", find_orphan_payments(tables), row_count, zero
        ),
        build_check(
            "unknown_subscription",
            "sessions",
            orphan_session_counts,
            coalesce_zero(F.sum("count")),
            zero,
        ),
        build_check(
            "price_rows",
            "plan_prices",
            tables.plan_prices,
            row_count,
            expected_price_count,
        ),
    ]
    return union_all(checks).withColumn("passed", col("found") == col("expected"))


def _end_date_or_max() -> Column:
    return effective_end(date.max)


def _join_overlapping_terms(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Return each customer's overlapping terms as struct pairs, where `later` starts no sooner than `earlier`.

    Each earlier term is first range-joined to the distinct start dates of the later terms, which have low cardinality,
    and then equi-joined to the later terms on that date.
    """

    def pack_as_struct(terms: DataFrame, name: str) -> DataFrame:
        return terms.select(
            "customer_id", struct(*terms.drop("customer_id").columns).alias(name)
        )

    skew_options = {
        "spread_by": ["earlier"],
        "sample_from": earlier,
        "hot_on": ["customer_id"],
    }
    later_by_day = pack_as_struct(later, "later").withColumn(
        "day", col("later.start_date")
    )
    earlier_by_day = lookup_join(
        repartition_small_input(pack_as_struct(earlier, "earlier"), "earlier"),
        later_by_day.select("customer_id", "day").distinct(),
        ["customer_id"],
        where=(col("earlier.start_date") <= col("day"))
        & (col("day") < col("earlier.until")),
        **skew_options,
    )
    overlaps = col("earlier.start_date") < col("later.until")
    return lookup_join(
        earlier_by_day,
        later_by_day,
        ["customer_id", "day"],
        where=overlaps,
        **skew_options,
    )
