"""Billing jobs that write terms from agreements, charges from terms, and monthly royalty statements from payments."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from ritornello.functions.dates import last_closed_month_end, month_start
from ritornello.functions.numbers import coalesce_zero
from ritornello.operators.billing import (
    generate_charges,
    with_localized_prices,
    with_revenue_split,
)
from ritornello.operators.constraints import mark_accepted
from ritornello.operators.joins import union_all
from ritornello.operators.ordering import assign_ids
from ritornello.operators.payments import royalty_statement
from ritornello.operators.terms import (
    effective_end,
    expand_renewals,
    with_subscription_status,
)
from ritornello.params import BillingRules
from ritornello.schema import SUBSCRIPTIONS
from ritornello.sources.store import ValidatedTable, StoredTable
from ritornello.sources.tables import Tables


def get_terms_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the terms table, which extends the subscriptions schema with the source agreement ID and term number."""
    return StoredTable(
        spark,
        f"{root}/agreed_subscriptions",
        f"{SUBSCRIPTIONS.ddl}, agreement_id bigint, term_no int",
    )


def build_terms(
    tables: Tables, as_of: date, target_table: StoredTable, first_id: int = 1
) -> None:
    """Overwrite the table with agreement terms that have started by `as_of`, assigning IDs from `first_id`."""
    terms_df = with_subscription_status(expand_renewals(tables.agreements), as_of)
    target_table.replace(
        assign_ids(
            terms_df, SUBSCRIPTIONS.id_column, ["agreement_id", "term_no"], first_id
        )
    )


def append_terms(
    tables: Tables, as_of: date, subscriptions_table: ValidatedTable
) -> None:
    """Append agreement terms that have started by `as_of` and aren't stored yet, assigning the next available IDs."""
    key_columns = ["agreement_id", "term_no"]
    existing_keys_df = read_agreement_terms(subscriptions_table).select(*key_columns)
    new_terms_df = with_subscription_status(
        expand_renewals(tables.agreements), as_of
    ).join(existing_keys_df, key_columns, "left_anti")
    first_id = subscriptions_table.stored.next_id(SUBSCRIPTIONS.id_column)
    subscriptions_table.append(
        mark_accepted(
            assign_ids(new_terms_df, SUBSCRIPTIONS.id_column, key_columns, first_id)
        )
    )


def read_agreement_terms(subscriptions_table: ValidatedTable) -> DataFrame:
    """Return the ID, agreement ID and term number of each stored subscription generated from an agreement."""
    agreement_terms_df = subscriptions_table.records().where(
        col("agreement_id").isNotNull()
    )
    return agreement_terms_df.select("subscription_id", "agreement_id", "term_no")


def get_charges_table(spark: SparkSession, root: str) -> StoredTable:
    schema = (
        "charge_id string, subscription_id bigint, charge_no int, customer_id bigint, charge_date date, "
        "currency string, gross_amount decimal(10,2), royalty decimal(10,2), margin decimal(10,2)"
    )
    return StoredTable(spark, f"{root}/charges", schema)


def run_billing(
    tables: Tables,
    as_of: date,
    charges_table: StoredTable,
    rules: BillingRules = BillingRules(),
) -> None:
    """Append charges that are due and not yet billed. Existing charges are never repriced.

    Charge IDs combine the subscription ID and charge number. They are deterministic, need no coordination between
    tasks, and can serve as a payment provider's idempotency key.
    """
    priced_df = with_localized_prices(tables).join(
        _get_last_charge_numbers(charges_table), "subscription_id", "left"
    )
    unbilled_df = generate_charges(
        priced_df,
        effective_end(as_of),
        rules,
        first_charge=coalesce_zero(col("last_charge_no") + 1),
    )
    charge_id = concat_ws("/", "subscription_id", "charge_no").alias("charge_id")
    charges_table.append(with_revenue_split(unbilled_df, rules).select(charge_id, "*"))


def _get_last_charge_numbers(charges_table: StoredTable) -> DataFrame:
    """Incrementally update the ledger and return each billed subscription's `last_charge_no`.

    The ledger's label is a high-water mark of processed charge loads, so it catches up after any failure.
    """
    ledger = StoredTable(
        charges_table.spark,
        f"{charges_table.path}/ledger",
        "subscription_id bigint, last_charge_no int",
    )
    high_water_mark = max((int(load.label) for load in ledger.live_loads()), default=0)
    if new_loads := [
        load for load in charges_table.live_loads() if load.number > high_water_mark
    ]:
        billed_df = union_all(
            [
                ledger.read(),
                charges_table.read(new_loads).withColumnRenamed(
                    "charge_no", "last_charge_no"
                ),
            ]
        )
        latest_df = billed_df.groupBy("subscription_id").agg(
            F.max("last_charge_no").alias("last_charge_no")
        )
        ledger.replace(latest_df, str(new_loads[-1].number))
    return ledger.read()


def get_statement_table(spark: SparkSession, root: str) -> StoredTable:
    amount_columns = ("gross_revenue", "royalty", "margin", "rounding_gap", "refunded")
    column_defs = [
        "month string",
        "currency string",
        "paid_count bigint",
        *(f"{name} decimal(20,2)" for name in amount_columns),
    ]
    return StoredTable(spark, f"{root}/royalty_statement", ", ".join(column_defs))


def write_royalty_statement(
    tables: Tables,
    as_of: date,
    target_table: StoredTable,
    months: Sequence[date] | None = None,
    rules: BillingRules = BillingRules(),
) -> None:
    """Overwrite the statement for the given months (default: all closed months), leaving other months unchanged.

    Any date within a month selects that month. Earlier versions remain available in the table's replaced loads.
    """
    closed_month_end = last_closed_month_end(as_of)
    payments_df = tables.payments
    is_target_month = col("month") <= f"{closed_month_end:%Y-%m}"
    if months is not None:
        month_starts = [month.replace(day=1) for month in months]
        if not month_starts or max(month_starts) > closed_month_end:
            raise ValueError(f"name months that are complete on {as_of}")
        payments_df = payments_df.where(
            (col("payment_date") >= min(month_starts))
            & month_start("payment_date").isin(month_starts)
        )
        is_target_month = col("month").isin(
            [f"{start_date:%Y-%m}" for start_date in month_starts]
        )
    target_table.replace(
        royalty_statement(payments_df, as_of, rules).unionByName(
            target_table.read().where(~is_target_month)
        )
    )
