"""Run the standard risk report and maintain its append-only history table."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from ritornello.operators.ordering import assign_ids
from ritornello.operators.risk import sort_by_urgency, build_risk_report
from ritornello.params import RiskLabels, RiskRules, Segment
from ritornello.schema import RISK_HISTORY
from ritornello.sources.store import StoredTable
from ritornello.sources.tables import Tables, conform_to_schema


def get_history_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the risk history table. It is created on the first run and stores one load per run."""
    return StoredTable(
        spark, f"{root}/{RISK_HISTORY.name}", f"{RISK_HISTORY.ddl}, run_no int"
    )


def run_risk_report(
    tables: Tables,
    as_of: date,
    rules: RiskRules = RiskRules(),
    segment: Segment = Segment(),
    labels: RiskLabels = RiskLabels(),
    only_at_risk: bool = True,
    history: StoredTable | None = None,
) -> DataFrame:
    """Return the risk report, most urgent first, and append the same rows to `history` if it is provided.

    On failure, the exception propagates and the history table is left unchanged.
    """
    report_df = build_risk_report(tables, as_of, rules, segment, labels, only_at_risk)
    return sort_by_urgency(
        report_df if history is None else append_risk_history(report_df, history, as_of)
    )


def append_risk_history(
    report_df: DataFrame,
    history: StoredTable,
    as_of: date,
    run_ts: datetime | None = None,
    label: str | None = None,
) -> DataFrame:
    """Append a report to the history table as a new run and return the saved report rows.

    `run_ts` is a UTC timestamp that defaults to now. `label` identifies the load so jobs can check that it was written.
    """
    run_ts = run_ts or datetime.now(UTC)
    numbered_df = assign_ids(
        report_df, "report_id", ["customer_id"], history.next_id("report_id")
    )
    run_metadata = {"run_ts": run_ts.replace(tzinfo=None).isoformat(), "as_of": as_of}
    run_df = numbered_df.withColumns(
        {name: lit(value) for name, value in run_metadata.items()}
    )
    history.append(
        conform_to_schema(run_df, RISK_HISTORY).withColumn(
            "run_no", lit(len(history.loads()) + 1)
        ),
        label,
    )
    return numbered_df.drop("report_id")


def read_risk_history(history: StoredTable) -> DataFrame:
    """Return the full risk history, newest row first."""
    return history.read().orderBy(desc("report_id"))
