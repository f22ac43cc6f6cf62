"""Table load and storage jobs.

Incremental loads write to the table in `out_dir`, initializing it from the source export on the first run.
Foreign keys are validated against the parent tables in `out_dir`, falling back to the export for any that are missing.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ritornello import schema
from ritornello.params import RiskRules, Segment
from ritornello.plans import activity, intake, lookups
from ritornello.plans.refresh import refresh
from ritornello.plans.risk_history import run_risk_report
from ritornello.plans.warehouse import load_warehouse
from ritornello.queries.defaults import CUTOFF, FEED_CUTOFF, resolve_output_dir
from ritornello.sources.store import ValidatedTable, StoredTable
from ritornello.sources.tables import Tables, load_tables


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the base tables, quarantine rows that violate constraints, and return loaded and quarantined counts."""
    return load_warehouse(
        spark, load_tables(spark, data_dir), resolve_output_dir(spark, out_dir), strict
    )


def nightly_activity_load(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append staged activity for new (customer, date) keys to the activity table and return the appended rows."""
    out_dir = resolve_output_dir(spark, out_dir)
    tables = load_tables(spark, out_dir, data_dir)
    target = activity.get_activity_table(spark, out_dir)
    target.start_from(tables.activity)
    activity.load_daily_activity(tables, target)
    return activity.read_appended_activity(target)


def warehouse_daily_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = FEED_CUTOFF,
    rules: RiskRules = RiskRules(),
    segment: Segment = Segment(),
    load: bool = True,
) -> DataFrame:
    """Load the warehouse, append nightly activity, and report at-risk customers from recent months of stored data."""
    out_dir = resolve_output_dir(spark, out_dir)
    if load:
        load_warehouse(spark, load_tables(spark, data_dir), out_dir)
        activity.load_daily_activity(
            load_tables(spark, out_dir, data_dir),
            activity.get_activity_table(spark, out_dir),
        )
    return run_risk_report(load_tables(spark, out_dir), as_of, rules, segment)


def stored_table(
    spark: SparkSession, data_dir: str, *, name: str = "subscriptions"
) -> DataFrame:
    """Read the current rows of a stored table, for inspection or for export as plain files to other tools."""
    if name in schema.SPECS:
        return load_tables(spark, data_dir)[name]
    return StoredTable(spark, f"{data_dir}/{name}").read()


def customer_intake(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest sign-ups from raw messages, enforcing unique emails, and return each message's outcome."""
    return _append_messages(spark, data_dir, out_dir, schema.CUSTOMERS)


def payment_intake(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest payment attempts from raw messages and return each message's outcome."""
    return _append_messages(spark, data_dir, out_dir, schema.PAYMENTS)


def session_intake(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest sessions from raw messages and return each message's outcome."""
    return _append_messages(spark, data_dir, out_dir, schema.SESSIONS)


def subscription_upsert(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert terms from raw messages into the subscriptions table and return the resulting table."""
    tables, target = _prepare_intake(spark, data_dir, out_dir, schema.SUBSCRIPTIONS)
    intake.upsert_messages(tables, schema.SUBSCRIPTIONS, target)
    return intake.read_upserted_rows(target)


def query_layout_write(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = CUTOFF,
    market_id: int = 5,
) -> DataFrame:
    """Write read-optimized copies of the five large tables and summarize common lookups run against them."""
    lookup_tables = lookups.LookupTables(spark, resolve_output_dir(spark, out_dir))
    lookup_tables.write(load_tables(spark, data_dir))
    return lookups.summarize_lookups(
        lookups.build_sample_lookups(lookup_tables, as_of, market_id)
    )


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = CUTOFF,
    segment: Segment = Segment(),
) -> DataFrame:
    """Run and store all the standard reports for a cutoff, or resume an interrupted run."""
    return refresh(spark, data_dir, resolve_output_dir(spark, out_dir), as_of, segment)


def restart_drill(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = CUTOFF,
    segment: Segment = Segment(),
    stop_after: int = 6,
) -> DataFrame:
    """Test recovery by stopping a full refresh (by default after the risk history is saved) and resuming it."""
    out_dir = resolve_output_dir(spark, out_dir)
    refresh(spark, data_dir, out_dir, as_of, segment, stop_after)
    return refresh(spark, data_dir, out_dir, as_of, segment)


def _append_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None, spec: schema.TableSpec
) -> DataFrame:
    tables, target = _prepare_intake(spark, data_dir, out_dir, spec)
    intake.append_messages(tables, spec, target)
    return intake.read_message_outcomes(target)


def _prepare_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None, spec: schema.TableSpec
) -> tuple[Tables, ValidatedTable]:
    out_dir = resolve_output_dir(spark, out_dir)
    tables = load_tables(spark, out_dir, data_dir)
    target = intake.get_intake_table(spark, out_dir, spec)
    target.start_from(tables[spec.name])
    return tables, target
