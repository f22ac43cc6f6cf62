"""Read-optimized copies of the large tables and the common lookup queries that use them."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, trunc

from ritornello.functions.dates import (
    term_covers,
    last_closed_month_end,
    term_ends_on_or_after,
)
from ritornello.operators.joins import union_all
from ritornello.params import RiskRules
from ritornello.plans.concurrency import run_concurrently
from ritornello.sources.layout import (
    get_layout_table,
    build_standard_layouts,
    write_with_layout,
)
from ritornello.sources.tables import Tables


class LookupTables:
    """Read-optimized table copies stored under one root directory.

    Spark doesn't infer partition filters from source column filters, so lookups specify both for partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        payment_grain: str = "year",
        activity_grain: str = "month",
    ) -> None:
        self._spark, self._root = spark, root
        self._payment_grain = payment_grain
        self._activity_grain = activity_grain
        self._layouts = build_standard_layouts(payment_grain, activity_grain)

    def write(self, tables: Tables) -> None:
        """Overwrite all five lookup tables."""
        run_concurrently(
            self._spark,
            lambda name: write_with_layout(
                tables[name], self._root, self._layouts[name]
            ),
            self._layouts,
        )

    def table(self, name: str, condition: Column | None = None) -> DataFrame:
        """Read a lookup table with its source table's columns. `condition` may also reference partition columns."""
        df = get_layout_table(self._spark, self._root, self._layouts[name]).read()
        return (df if condition is None else df.where(condition)).select(
            *self._layouts[name].spec.columns
        )

    def in_place_of(self, tables: Tables) -> Tables:
        """Return `tables` with the optimized copies substituted, so report filters can skip files using statistics."""
        return tables.replace(**{name: self.table(name) for name in self._layouts})

    def customers_by_market(
        self, market_id: int, start_date: date, end_date: date
    ) -> DataFrame:
        """Return the market's customers who signed up between `start_date` and `end_date`, inclusive."""
        return self.table(
            "customers",
            (col("market_id") == market_id)
            & col("signup_date").between(start_date, end_date),
        )

    def customers_by_email(self, email: str) -> DataFrame:
        return self.table("customers", col("email") == email)

    def subscriptions_current(self, as_of: date) -> DataFrame:
        return self.table("subscriptions", col("active") & term_ends_on_or_after(as_of))

    def subscriptions_covering(self, day: date) -> DataFrame:
        return self.table("subscriptions", term_covers(lit(day)))

    def payments_failed(self, since: date) -> DataFrame:
        return self.table(
            "payments",
            col("failed")
            & _build_date_range_filter("payment_date", self._payment_grain, since),
        )

    def sessions_active(self) -> DataFrame:
        return self.table("sessions", col("active"))

    def activity_recent(self, since: date) -> DataFrame:
        return self.table(
            "activity",
            _build_date_range_filter("activity_date", self._activity_grain, since),
        )

    def activity_by_customer(
        self, customer_id: int, start_date: date, end_date: date
    ) -> DataFrame:
        date_filter = _build_date_range_filter(
            "activity_date", self._activity_grain, start_date, end_date
        )
        return self.table("activity", (col("customer_id") == customer_id) & date_filter)


def build_sample_lookups(
    lookup_tables: LookupTables, as_of: date, market_id: int
) -> Mapping[str, DataFrame]:
    """Build one query of each type to exercise the lookup tables, using typical report parameters for `as_of`."""
    rules = RiskRules()
    closed_month_end = last_closed_month_end(as_of)
    last_year = as_of.year - 1
    latest_customer_email = (
        lookup_tables.table("customers").agg(max_by("email", "customer_id")).first()[0]
    )
    min_customer_id = (
        lookup_tables.table("activity").agg(F.min("customer_id")).first()[0]
    )
    return {
        "customers_by_market": lookup_tables.customers_by_market(
            market_id, date(last_year, 1, 1), date(last_year, 12, 31)
        ),
        "customers_by_email": lookup_tables.customers_by_email(latest_customer_email),
        "subscriptions_current": lookup_tables.subscriptions_current(as_of),
        "subscriptions_covering": lookup_tables.subscriptions_covering(
            date(as_of.year, 1, 1)
        ),
        "payments_failed": lookup_tables.payments_failed(
            as_of - timedelta(days=rules.failed_days)
        ),
        "sessions_active": lookup_tables.sessions_active(),
        "activity_recent": lookup_tables.activity_recent(
            as_of - timedelta(days=rules.activity_days)
        ),
        "activity_by_customer": lookup_tables.activity_by_customer(
            min_customer_id, closed_month_end.replace(day=1), closed_month_end
        ),
    }


def summarize_lookups(lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and the minimum and maximum ID for each lookup."""
    return union_all(
        df.agg(
            lit(name).alias("lookup"),
            count("*").alias("row_count"),
            F.min(df.columns[0]).alias("min_id"),
            F.max(df.columns[0]).alias("max_id"),
        )
        for name, df in lookups.items()
    )


def _build_date_range_filter(
    date_column: str, grain: str, start_date: date, end_date: date = date.max
) -> Column:
    return col(date_column).between(start_date, end_date) & col("period").between(
        trunc(lit(start_date), grain), end_date
    )
