"""Resumable pipeline that refreshes all standard reports for a cutoff date."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ritornello.operators.audits import integrity_audit
from ritornello.operators.churn import customer_churn, mrr_churn
from ritornello.operators.joins import union_all
from ritornello.operators.lifetime_value import cohort_ltv
from ritornello.operators.retention import retention_matrix
from ritornello.operators.risk import build_risk_report, risk_summary
from ritornello.params import Segment
from ritornello.plans.risk_history import append_risk_history, get_history_table
from ritornello.sources.store import StoredTable
from ritornello.sources.tables import load_tables

_LAST_REPORT = "risk_summary"


@dataclass(frozen=True)
class _Step:
    report: str
    table: StoredTable
    run: Callable[[], None]
    stored_result: Callable[[], DataFrame]


def refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    as_of: date,
    segment: Segment = Segment(),
    stop_after: int | None = None,
) -> DataFrame:
    """Run the reports in order, write each to its own table under `out_dir`, and return their row counts.

    Each step's load is labelled with the cutoff date, segment and run number, and a step is skipped if its table
    already has that label. Rerunning after a failure, or after `stop_after` steps, therefore resumes the run without
    appending the risk report twice. Rerunning after a completed run starts a new one on the current data. Audit
    findings do not stop the pipeline. The row count for the risk report step covers the entire history table.
    """
    label = _get_next_run_label(spark, out_dir, as_of, segment)
    steps = _build_steps(spark, data_dir, out_dir, as_of, segment, label)[:stop_after]
    for step in steps:
        if not step.table.has(label):
            step.run()
    return union_all(
        step.stored_result().agg(
            lit(step_no).alias("step_no"),
            lit(step.report).alias("report"),
            count("*").alias("row_count"),
        )
        for step_no, step in enumerate(steps, 1)
    )


def format_run_label(as_of: date, segment: Segment, run_no: int = 1) -> str:
    """Return a run's load label, which `StoredTable.read_labelled` uses to look up its results."""
    market, plan = (
        "all" if value is None else value
        for value in (segment.market_id, segment.plan_id)
    )
    return f"{as_of}-market-{market}-plan-{plan}-run-{run_no}"


def _get_next_run_label(
    spark: SparkSession, out_dir: str, as_of: date, segment: Segment
) -> str:
    """Return the label for the run that follows the last completed run.

    Run numbers are shared across cutoff dates and segments, so expiring old loads cannot cause a label to be reused.
    An interrupted run restarts from scratch if another run has completed since.
    """
    completed = StoredTable(spark, f"{out_dir}/{_LAST_REPORT}").live_loads()
    return format_run_label(
        as_of,
        segment,
        int(completed[-1].label.rpartition("-")[2]) + 1 if completed else 1,
    )


def _build_steps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    as_of: date,
    segment: Segment,
    label: str,
) -> list[_Step]:
    tables = load_tables(spark, data_dir)
    history = get_history_table(spark, out_dir)

    def build_overwrite_step(report: str, compute: Callable[[], DataFrame]) -> _Step:
        table = StoredTable(spark, f"{out_dir}/{report}")
        return _Step(
            report,
            table,
            lambda: table.replace(compute(), label),
            lambda: table.read_labelled(label),
        )

    def save_risk_report() -> None:
        append_risk_history(
            build_risk_report(tables, as_of, segment=segment),
            history,
            as_of,
            label=label,
        )

    return [
        build_overwrite_step("integrity_audit", lambda: integrity_audit(tables, as_of)),
        build_overwrite_step(
            "retention_matrix", lambda: retention_matrix(tables, as_of, segment)
        ),
        build_overwrite_step("customer_churn", lambda: customer_churn(tables, segment)),
        build_overwrite_step("mrr_churn", lambda: mrr_churn(tables, segment)),
        build_overwrite_step("cohort_ltv", lambda: cohort_ltv(tables, segment)),
        _Step("risk_report_saved", history, save_risk_report, history.read),
        build_overwrite_step(
            _LAST_REPORT, lambda: risk_summary(history.read_labelled(label))
        ),
    ]
