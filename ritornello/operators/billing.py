"""Localized pricing, charge generation, and reconciliation of charges against payments."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    least,
    lit,
    when,
    xxhash64,
)

from ritornello.functions.dates import (
    ascending,
    last_closed_month_end,
    month_diff,
    month_label,
    month_start,
)
from ritornello.functions.numbers import (
    TOTAL_TYPE,
    sum_amounts,
    coalesce_zero,
    apply_share,
)
from ritornello.operators.joins import HotKeys, lookup_join, union_all
from ritornello.operators.segments import segment_subscriptions
from ritornello.operators.sizing import (
    bounded_partition_count,
    broadcast_catalog,
    repartition_small_input,
)
from ritornello.operators.terms import effective_end
from ritornello.params import BillingRules
from ritornello.schema import SUCCEEDED
from ritornello.sources.tables import Tables


def with_revenue_split(
    df: DataFrame,
    rules: BillingRules = BillingRules(),
    amount_col: str = "gross_amount",
) -> DataFrame:
    """Add `royalty` and `margin`. Each is rounded to cents separately, so their sum may be a cent off the amount."""
    gross = col(amount_col)
    return df.withColumns(
        {
            "royalty": apply_share(gross, rules.royalty_share),
            "margin": apply_share(gross, rules.margin_share),
        }
    )


def with_localized_prices(tables: Tables) -> DataFrame:
    """Return subscriptions with the list price and currency of the customer's market, dropping any without a price."""
    prices = tables.plan_prices.join(
        broadcast_catalog(tables.markets.select("market_id", "currency")), "market_id"
    )
    priced_terms = segment_subscriptions(tables).join(
        broadcast_catalog(prices), ["plan_id", "market_id"]
    )
    return priced_terms.select(
        "subscription_id",
        "customer_id",
        "plan_id",
        "market_id",
        "start_date",
        "end_date",
        "local_price",
        "currency",
    )


def generate_charges(
    priced_terms: DataFrame,
    bill_through: Column,
    rules: BillingRules = BillingRules(),
    first_charge: Column | int = 0,
    tasks: int | None = None,
) -> DataFrame:
    """Generate charges for priced subscriptions, starting at the zero-based charge number `first_charge`.

    Monthly plans are charged on the start date and on the same day of each later month, clamped to month end, through
    `bill_through`. Annual plans are charged once, on the start date. Other plans are never charged.

    If `tasks` is set, the output is partitioned by subscription into that many partitions. Only the terms are shuffled,
    before they are exploded into charges.
    """
    months = month_diff("start_date", bill_through)
    last_monthly = when(
        add_months("start_date", months) <= bill_through, months
    ).otherwise(months - 1)
    plan = col("plan_id")
    last_charge = when(plan.isin(*rules.monthly_plans), last_monthly).when(
        plan.isin(*rules.annual_plans), 0
    )
    charge_no = explode(ascending(lit(first_charge), last_charge))
    repartitioned = repartition_small_input(priced_terms, "subscription_id")
    if tasks:
        repartitioned = repartitioned.repartition(tasks, "subscription_id")
    charges = repartitioned.withColumn("charge_no", charge_no)
    return charges.select(
        "subscription_id",
        "charge_no",
        "customer_id",
        add_months("start_date", col("charge_no")).alias("charge_date"),
        "currency",
        col("local_price").alias("gross_amount"),
    )


def generate_monthly_charges(
    priced_terms: DataFrame, as_of: date, rules: BillingRules = BillingRules()
) -> DataFrame:
    """Generate monthly plan charges through each term's end, even a future one, or through `as_of` if open-ended."""
    return generate_charges(
        priced_terms.where(col("plan_id").isin(*rules.monthly_plans)),
        effective_end(as_of),
        rules,
    )


def generate_annual_charges(
    priced_terms: DataFrame, rules: BillingRules = BillingRules()
) -> DataFrame:
    """Generate one charge for each annual subscription."""
    return generate_charges(
        priced_terms.where(col("plan_id").isin(*rules.annual_plans)),
        col("start_date"),
        rules,
    )


def reconcile_billing(
    tables: Tables, as_of: date, rules: BillingRules = BillingRules()
) -> DataFrame:
    """Find and classify discrepancies between charges and successful payments, per subscription and closed month.

    Terms and payments are co-partitioned by subscription, so generating and comparing charges needs no further shuffle.
    """
    period_end = last_closed_month_end(as_of)
    # Each task holds its payments and about one charge per payment, in both the partial and the final aggregation.
    n_partitions = bounded_partition_count(
        tables.payments.sparkSession, 4 * tables.payments.count()
    )
    charges = generate_charges(
        with_localized_prices(tables),
        least("end_date", lit(period_end)),
        rules,
        tasks=n_partitions,
    )
    due_charges = charges.where(col("charge_date") <= period_end)
    payments = tables.payments.where(
        (col("payment_status") == SUCCEEDED) & (col("payment_date") <= period_end)
    )

    def to_ledger_entries(df: DataFrame, date_col: str, amount_alias: str) -> DataFrame:
        # Hash the currency: min/max on a string column needs a sort-based aggregation, while on a number it doesn't.
        month = month_start(date_col).alias("month")
        currency_hash = xxhash64("currency").alias("currency")
        return df.select(
            "subscription_id",
            month,
            currency_hash,
            col("gross_amount").alias(amount_alias),
        )

    hot_keys = HotKeys.sampled_from(tables.payments, ["subscription_id"])
    payment_entries = _partition_by_subscription(
        to_ledger_entries(payments, "payment_date", "paid"), n_partitions, hot_keys
    )
    monthly_totals = (
        union_all(
            [to_ledger_entries(due_charges, "charge_date", "due"), payment_entries]
        )
        .groupBy("subscription_id", "month")
        .agg(
            F.sum("due").isNull().alias("nothing_due"),
            sum_amounts("due").alias("due_amount"),
            coalesce_zero(F.sum("paid_count")).alias("paid_count"),
            sum_amounts("paid").alias("paid_amount"),
            (F.min("currency") != F.max("currency")).alias("mixed_currencies"),
        )
    )
    finding = (
        when(col("paid_count") == 0, "unpaid")
        .when(col("nothing_due"), "unexpected")
        .when(col("mixed_currencies"), "currency")
        .when(col("paid_amount") > col("due_amount"), "overpaid")
        .when(col("paid_amount") < col("due_amount"), "underpaid")
    )
    return monthly_totals.where(finding.isNotNull()).select(
        "subscription_id",
        month_label("month").alias("month"),
        "due_amount",
        "paid_count",
        "paid_amount",
        finding.alias("finding"),
    )


def geo_pricing_report(
    tables: Tables, rules: BillingRules = BillingRules()
) -> DataFrame:
    """Report each list price with its revenue split and the payment totals, of any status, for that plan and currency.

    Payments are attributed to markets by currency, so markets that share a currency each show the full totals.
    """
    subscription_plans = tables.subscriptions.select("subscription_id", "plan_id")
    revenue = (
        lookup_join(
            tables.payments,
            subscription_plans,
            ["subscription_id"],
            spread_by=["payment_id"],
        )
        .groupBy("plan_id", "currency")
        .agg(
            count("*").alias("payments"),
            F.sum("gross_amount").cast(TOTAL_TYPE).alias("gross_revenue"),
        )
    )
    price_list = tables.plan_prices.join(
        broadcast_catalog(tables.service_plans), "plan_id"
    ).join(broadcast_catalog(tables.markets), "market_id")
    report = with_revenue_split(price_list, rules, "local_price").join(
        revenue, ["plan_id", "currency"], "left"
    )
    return report.select(
        "plan_id",
        "market_id",
        "plan_name",
        "country",
        "currency",
        "local_price",
        "royalty",
        "margin",
        coalesce_zero("payments").alias("payments"),
        "gross_revenue",
    ).orderBy("plan_id", "market_id")


def price_coverage(tables: Tables) -> DataFrame:
    """Return every plan and market combination, whether it has a price, and its subscription count."""
    market_ids = tables.markets.agg(collect_list("market_id")).scalar()
    plans = tables.service_plans.select("plan_id", market_ids.alias("market_ids"))
    plan_markets = plans.select("plan_id", explode("market_ids").alias("market_id"))
    join_keys = ["plan_id", "market_id"]
    subscription_counts = segment_subscriptions(tables).groupBy(*join_keys).count()
    return (
        plan_markets.join(broadcast_catalog(tables.plan_prices), join_keys, "left")
        .join(subscription_counts, join_keys, "left")
        .select(
            *join_keys,
            col("local_price").isNotNull().alias("priced"),
            "local_price",
            coalesce_zero("count").alias("subscriptions"),
        )
    )


def _partition_by_subscription(
    payment_entries: DataFrame, tasks: int, hot_keys: HotKeys | None
) -> DataFrame:
    """Repartition the `paid` amounts by subscription into `tasks` partitions and add `paid_count`.

    A subscription rarely has two payments in a month, so only hot keys are worth pre-aggregating before the shuffle.
    """

    def repartition_unaggregated(df: DataFrame) -> DataFrame:
        return df.repartition(tasks, "subscription_id").withColumn(
            "paid_count", isnotnull("paid").cast("bigint")
        )

    if hot_keys is None:
        return repartition_unaggregated(payment_entries)
    hot_entries, regular_entries = hot_keys.split(payment_entries)
    hot_totals = hot_entries.groupBy("subscription_id", "month", "currency").agg(
        F.sum("paid").alias("paid"), count("paid").alias("paid_count")
    )
    return union_all(
        [
            repartition_unaggregated(regular_entries),
            hot_totals.repartition(tasks, "subscription_id"),
        ]
    )
