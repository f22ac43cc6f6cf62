"""Analysis of saved risk report runs: run numbering, latest score changes, and risk episodes.

Scores are not recomputed. If a cutoff date has multiple runs, the latest is used. Duplicate customers within a run are
deduplicated by keeping the row with the highest `report_id`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    desc,
    get,
    greatest,
    isnull,
    lit,
    max_by,
    when,
)

from ritornello.functions.numbers import coalesce_zero
from ritornello.operators.joins import lookup_join
from ritornello.operators.ordering import assign_ids
from ritornello.operators.terms import (
    effective_end,
    is_current,
    merge_terms_into_spells,
)
from ritornello.sources.tables import Tables

_RUN_KEY = ["run_ts", "as_of"]


def with_run_numbers(history: DataFrame) -> DataFrame:
    """Add `run_no`, the chronological run number starting at 1, and sort by `report_id` descending."""
    runs = assign_ids(history.select(*_RUN_KEY).distinct(), "run_no", _RUN_KEY)
    numbered_df = lookup_join(history, runs, _RUN_KEY, spread_by=["report_id"])
    other_cols = history.drop("report_id").columns
    return numbered_df.select(
        "report_id", col("run_no").cast("int"), *other_cols
    ).orderBy(desc("report_id"))


def risk_history_changes(tables: Tables) -> DataFrame:
    """Classify customer score changes between the last two cutoff dates as new, worse, better, recovered or left."""
    previous_cutoff, latest_cutoff = [
        None,
        None,
        *_collect_cutoffs(tables.risk_history),
    ][-2:]
    previous_as_of, as_of = (
        lit(cutoff).cast("date") for cutoff in (previous_cutoff, latest_cutoff)
    )

    def get_score_at(cutoff: Column) -> Column:
        return F.max(when(col("as_of") == cutoff, col("risk_score")))

    scores = (
        _get_effective_scores(
            tables.risk_history.where(col("as_of").isin(previous_as_of, as_of))
        )
        .groupBy("customer_id")
        .agg(
            get_score_at(previous_as_of).alias("score_before"),
            get_score_at(as_of).alias("score_after"),
        )
    )
    score_before, score_after = (
        greatest(coalesce_zero(name), lit(0))
        for name in ("score_before", "score_after")
    )
    current_subscribers = (
        tables.subscriptions.where(is_current(as_of))
        .select("customer_id", lit(True).alias("stays"))
        .distinct()
    )
    change_type = (
        when(score_before == 0, "new")
        .when(score_after == 0, when(col("stays"), "recovered").otherwise("left"))
        .otherwise(when(score_after > score_before, "worse").otherwise("better"))
    )
    changed_df = scores.where(score_before != score_after).join(
        current_subscribers, "customer_id", "left"
    )
    cutoff_cols = [previous_as_of.alias("previous_as_of"), as_of.alias("as_of")]
    return changed_df.select(
        "customer_id",
        *cutoff_cols,
        "score_before",
        "score_after",
        change_type.alias("change")
    )


def risk_episodes(tables: Tables) -> DataFrame:
    """Group each customer's consecutive at-risk cutoff dates into episodes (gaps and islands).

    `outcome` indicates whether a subscription covered the next cutoff. A customer has one score per cutoff and one
    spell per period of continuous coverage, so the work per customer is bounded by the number of calendar days.
    """
    cutoffs = _collect_cutoffs(tables.risk_history)
    cutoff_array = lit(cutoffs).cast("array<date>")
    at_risk_df = _get_effective_scores(tables.risk_history).where(
        col("risk_score") >= 1
    )
    row_number = F.row_number().over(Window.partitionBy("customer_id").orderBy("as_of"))
    episodes = (
        at_risk_df.withColumn(
            "cutoff_no", array_position(cutoff_array, col("as_of")).cast("int")
        )
        .withColumn("episode", col("cutoff_no") - row_number)
        .groupBy("customer_id", "episode")
        .agg(
            F.min("as_of").alias("first_as_of"),
            F.max("as_of").alias("last_as_of"),
            count("*").cast("int").alias("cutoffs"),
            F.max("risk_score").alias("peak_score"),
            get(cutoff_array, F.max("cutoff_no")).alias("next_as_of"),
        )
    )
    spells = merge_terms_into_spells(
        tables.subscriptions, effective_end(max(cutoffs, default=date.max))
    )
    spells = spells.select(
        col("customer_id").alias("subscriber"), "spell_start", "spell_end"
    )
    covers_next_cutoff = col("next_as_of").between(col("spell_start"), col("spell_end"))
    outcome = (
        when(isnull("next_as_of"), "open")
        .when(isnull("subscriber"), "lapsed")
        .otherwise("stayed")
    )
    return episodes.join(
        spells, [col("customer_id") == col("subscriber"), covers_next_cutoff], "left"
    ).select(
        "customer_id",
        "first_as_of",
        "last_as_of",
        "cutoffs",
        "peak_score",
        outcome.alias("outcome"),
    )


def _collect_cutoffs(history: DataFrame) -> list[date]:
    return sorted(cutoff for (cutoff,) in history.select("as_of").distinct().collect())


def _get_effective_scores(history: DataFrame) -> DataFrame:
    """Return one `risk_score` per `customer_id` and `as_of`, taken from that cutoff date's latest run.

    The broadcast side is small because it has one row per cutoff date.
    """
    latest_runs = history.groupBy("as_of").agg(F.max("run_ts").alias("run_ts"))
    latest_records = history.join(broadcast(latest_runs), _RUN_KEY)
    return latest_records.groupBy("customer_id", "as_of").agg(
        max_by("risk_score", "report_id").alias("risk_score")
    )
