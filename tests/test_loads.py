"""Test the persisted output, idempotency and failure recovery of the load jobs."""

import json
import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ritornello import Segment, load_tables, schema
from ritornello.operators import constraints
from ritornello.operators.risk import build_risk_report
from ritornello.operators.staging import validate_staged_rows, get_new_customer_days
from ritornello.plans import (
    activity,
    billing,
    intake,
    lookups,
    refresh,
    risk_history,
    warehouse,
)
from ritornello.queries import billing_sql, loads, loads_sql, risk, risk_sql
from ritornello.queries.billing import agreement_billing
from ritornello.queries.defaults import CUTOFF
from ritornello.sources import store
from ritornello.sources.store import StoredTable
from ritornello.sources.tables import SchemaError, get_warehouse_table
from tests.building import create_arrow_table, create_df, tables, write_exports
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
)


@pytest.fixture
def t(spark, awkward_dir):
    return load_tables(spark, awkward_dir)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


def test_warehouse_load_enforces_constraints_without_data_loss(
    spark, t, awkward, out_dir
):
    first_run_rows = collect_rows(warehouse.load_warehouse(spark, t, out_dir))
    assert_same_rows(
        warehouse.load_warehouse(spark, t, out_dir).collect(), first_run_rows
    )
    for spec in schema.BASE_TABLES:
        table = get_warehouse_table(spark, out_dir, spec)
        assert_same_rows(
            table.read().unionByName(table.quarantine().drop("outcome")).collect(),
            awkward[spec.name],
        )
    loaded_tables = load_tables(spark, out_dir)
    assert (
        constraints.count_constraint_violations(loaded_tables)
        .where("violations > 0")
        .isEmpty()
    )
    assert (
        constraints.count_foreign_key_violations(loaded_tables)
        .where("orphan_rows > 0")
        .isEmpty()
    )
    assert constraints.find_duplicate_keys(loaded_tables).isEmpty()


def test_warehouse_load_fails_on_missing_column_before_writing(
    spark, awkward, tmp_path, out_dir
):
    exports_dir = write_exports(
        tmp_path, {name: rows for name, rows in awkward.items() if name != "sessions"}
    )
    pq.write_table(
        create_arrow_table("sessions", []).drop_columns("device"),
        tmp_path / "sessions.parquet",
    )
    with pytest.raises(SchemaError, match="device"):
        loads.warehouse_load(spark, exports_dir, out_dir=out_dir)
    assert not Path(out_dir).exists()


def test_strict_load_rejects_null_and_duplicate_keys(spark, as_if_large):
    plans = [
        (1, "Solo", 0, 1),
        (1, "Solo", 0, 1),
        (1, "Duo", 0, 2),
        (None, "Anon", 0, 1),
        (2, None, 0, 1),
    ]
    input_tables = tables(spark, service_plans=plans)
    classified_df = warehouse.classify_rows(
        input_tables.service_plans, schema.SERVICE_PLANS, input_tables, strict=True
    )
    expected = [
        ("Duo", "loaded"),
        ("Solo", "duplicate"),
        ("Solo", "duplicate"),
        ("Anon", "invalid"),
        (None, "invalid"),
    ]
    assert_same_rows(collect_rows(classified_df, "plan_name", "outcome"), expected)


def test_daily_risk_job_is_rerunnable_and_prunes_older_partitions(
    spark, awkward_dir, tmp_path, out_dir
):
    for _ in range(2):
        loads.warehouse_daily_risk(spark, awkward_dir, out_dir=out_dir)
    report_df = loads.warehouse_daily_risk(
        spark, str(tmp_path / "no exports"), out_dir=out_dir, load=False
    )
    assert set(
        re.findall(
            r"PartitionFilters: [^]]*period#\d+ >= (\d+)", get_executed_plan(report_df)
        )
    ) == {"202605", "202606"}
    assert_matches_sql(report_df, loads_sql.WAREHOUSE_DAILY_RISK, awkward_dir)


def test_late_arriving_row_does_not_scan_intervening_partitions(spark, t, out_dir):
    table = activity.get_activity_table(spark, out_dir)
    table.start_from(t.activity)
    existing_row = (
        t.activity.join(t.customers, "customer_id")
        .where("activity_date < '2026-01-01'")
        .first()
    )
    staged_rows = [
        (existing_row.customer_id, day, 5, datetime(2026, 8, 2))
        for day in (existing_row.activity_date, date(2026, 8, 1))
    ]
    intervening_files = list(Path(out_dir).glob("**/period=2026*/*.parquet"))
    for file in intervening_files:
        file.write_bytes(b"deliberately corrupted, so that reading it fails")
    new_rows_df = get_new_customer_days(
        validate_staged_rows(create_df(spark, "activity_stage", staged_rows), t),
        table.by_period(),
    )
    assert intervening_files and collect_rows(new_rows_df, "activity_date") == [
        (date(2026, 8, 1),)
    ]


def test_incremental_and_replayed_nightly_loads_match_single_load(
    spark, t, awkward_dir, out_dir
):
    table = activity.get_activity_table(spark, out_dir)
    table.start_from(t.activity)
    first_batch_df = t.activity_stage.where("staged_at < '2026-05-01'")
    for batch_df in (first_batch_df, t.activity_stage, t.activity_stage):
        activity.load_daily_activity(t.replace(activity_stage=batch_df), table)
    appended_df = activity.read_appended_activity(table)
    assert_matches_sql(appended_df, loads_sql.NIGHTLY_ACTIVITY_LOAD, awkward_dir)
    assert_same_rows(
        table.read().exceptAll(appended_df).collect(), t.activity.collect()
    )
    rejected_rows = collect_rows(table.quarantine())
    assert len(rejected_rows) == len(set(rejected_rows)) and {
        row[-1] for row in rejected_rows
    } == {"missing", "invalid", "orphan"}


def test_nightly_load_can_restart_after_write_failure(
    spark, awkward_dir, out_dir, monkeypatch
):
    original_append = StoredTable.append

    def failing_append(table, rows, label=None):
        original_append(
            table,
            rows.withColumn(
                "songs", expr("if(songs = 16, raise_error('lost'), songs)")
            ),
            label,
        )

    with monkeypatch.context() as patched:
        patched.setattr(StoredTable, "append", failing_append)
        with pytest.raises(Exception, match="lost"):
            loads.nightly_activity_load(spark, awkward_dir, out_dir=out_dir)
    restarted_df = loads.nightly_activity_load(spark, awkward_dir, out_dir=out_dir)
    assert_matches_sql(restarted_df, loads_sql.NIGHTLY_ACTIVITY_LOAD, awkward_dir)


@pytest.mark.parametrize(
    ("spec", "statement"),
    [
        (schema.CUSTOMERS, loads_sql.CUSTOMER_INTAKE),
        (schema.SESSIONS, loads_sql.SESSION_INTAKE),
    ],
    ids=["customers", "sessions"],
)
def test_incremental_and_replayed_message_loads_match_single_load(
    spark, t, awkward_dir, out_dir, spec, statement
):
    table = intake.get_intake_table(spark, out_dir, spec)
    table.start_from(t[spec.name])
    for batch_df in (
        t.intake_messages.where("message_id < 500"),
        t.intake_messages,
        t.intake_messages,
    ):
        intake.append_messages(t.replace(intake_messages=batch_df), spec, table)
    outcomes_df = intake.read_message_outcomes(table)
    assert_matches_sql(outcomes_df, statement, awkward_dir)
    assert (
        table.read().count()
        == t[spec.name].count() + outcomes_df.where("outcome = 'loaded'").count()
    )
    source_messages = set(collect_rows(t.intake_messages, "message_id", "payload"))
    assert (
        set(collect_rows(table.quarantine(), "message_id", "payload")) < source_messages
    )


def test_late_arriving_messages_do_not_overwrite_newer_upserts(
    spark, t, awkward_dir, out_dir
):
    table = intake.get_intake_table(spark, out_dir, schema.SUBSCRIPTIONS)
    table.start_from(t.subscriptions)
    for batch_filter in ("message_id >= 500", "message_id < 500", "true"):
        intake.upsert_messages(
            t.replace(intake_messages=t.intake_messages.where(batch_filter)),
            schema.SUBSCRIPTIONS,
            table,
        )
    assert_matches_sql(
        intake.read_upserted_rows(table), loads_sql.SUBSCRIPTION_UPSERT, awkward_dir
    )
    rejected_rows = collect_rows(table.quarantine(), "message_id")
    assert rejected_rows and len(rejected_rows) == len(set(rejected_rows))
    assert len(table.stored.loads()) == 3


def test_newer_message_updates_row_inserted_by_earlier_upsert(spark, t, out_dir):
    table = intake.get_intake_table(spark, out_dir, schema.SUBSCRIPTIONS)
    row = {
        "subscription_id": 1,
        "customer_id": t.customers.first()[0],
        "plan_id": 1,
        "start_date": "2026-06-01",
    }
    for message_id, change in enumerate(
        [{}, {"end_date": "2026-06-30", "status": "cancelled"}]
    ):
        message = (
            message_id,
            datetime(2026, 6, 20),
            "subscriptions",
            json.dumps(row | change),
        )
        input_tables = t.replace(
            intake_messages=create_df(spark, "intake_messages", [message])
        )
        intake.upsert_messages(input_tables, schema.SUBSCRIPTIONS, table)
    upserted_rows = collect_rows(
        intake.read_upserted_rows(table), "end_date", "status", "action", "message_id"
    )
    assert upserted_rows == [(date(2026, 6, 30), "cancelled", "updated", 1)]


def test_upsert_writes_only_changes_until_compaction(spark, t, out_dir, monkeypatch):
    monkeypatch.setattr(store, "UPSERTS_BEFORE_COMPACTION", 3)
    table = intake.get_intake_table(spark, out_dir, schema.SUBSCRIPTIONS)
    table.start_from(t.subscriptions)
    existing_row = t.subscriptions.join(t.customers, "customer_id").first()
    row_count = t.subscriptions.count()
    # The messages are synthetic, and the second is deliberately malformed.
    change = {
        "subscription_id": existing_row.subscription_id,
        "customer_id": existing_row.customer_id,
        "start_date": "2031-01-01",
    }
    payloads = [
        json.dumps(change | {"plan_id": 1}),
        "{",
        json.dumps(change | {"plan_id": 2}),
    ]
    load_row_counts = []
    for message_id, payload in enumerate(payloads):
        batch_df = create_df(
            spark,
            "intake_messages",
            [(message_id, datetime(2026, 6, 20), "subscriptions", payload)],
        )
        intake.upsert_messages(
            t.replace(intake_messages=batch_df), schema.SUBSCRIPTIONS, table
        )
        load_row_counts.append(
            [table.stored.read([load]).count() for load in table.stored.live_loads()]
        )
        assert load_tables(spark, out_dir).subscriptions.count() == row_count
    assert load_row_counts == [[row_count, 1], [row_count, 1, 1], [row_count + 1]]
    assert collect_rows(table.read().where("start_date = '2031-01-01'"), "plan_id") == [
        (2,)
    ]


def test_agreement_billing_is_idempotent(spark, t, awkward_dir, out_dir):
    agreement_billing(spark, awkward_dir, out_dir=out_dir)
    charges_df = agreement_billing(spark, awkward_dir, out_dir=out_dir)
    assert_matches_sql(charges_df, billing_sql.AGREEMENT_BILLING, awkward_dir)
    assert set(collect_rows(t.subscriptions)) < set(
        collect_rows(load_tables(spark, out_dir).subscriptions)
    )


def test_foreign_keys_resolve_to_rows_added_by_earlier_load(
    spark, awkward, tmp_path, out_dir
):
    # The messages are synthetic test data.
    customer = {
        "email": "new@mail.example",
        "signup_date": "2026-06-20",
        "market_id": 4,
        "age": 30,
    }
    subscription = {
        "subscription_id": 7,
        "customer_id": 1,
        "plan_id": 1,
        "start_date": "2026-06-20",
    }
    payloads = {"customers": customer, "subscriptions": subscription}
    messages = [
        (n, datetime(2026, 6, 20), target, json.dumps(payloads[target]))
        for n, target in enumerate(payloads)
    ]
    exports_dir = write_exports(
        tmp_path,
        {**awkward, "customers": [], "subscriptions": [], "intake_messages": messages},
    )
    loads.customer_intake(spark, exports_dir, out_dir=out_dir)
    upserted_df = loads.subscription_upsert(spark, exports_dir, out_dir=out_dir)
    assert collect_rows(upserted_df, "subscription_id", "customer_id", "action") == [
        (7, 1, "inserted")
    ]


def test_build_terms_writes_subscription_columns_with_unique_ids(spark, t, out_dir):
    table = billing.get_terms_table(spark, out_dir)
    billing.build_terms(t, CUTOFF, table, first_id=500)
    ids = sorted(
        row.subscription_id
        for row in table.read().select(*schema.SUBSCRIPTIONS.columns).collect()
    )
    assert ids and ids == list(range(500, 500 + len(ids)))


def test_billing_rerun_appends_only_newly_due_charges(spark, t, awkward_dir, out_dir):
    table = billing.get_charges_table(spark, out_dir)
    counts = []
    for as_of in (date(2026, 2, 28), CUTOFF, CUTOFF):
        billing.run_billing(t, as_of, table)
        counts.append(table.read().count())
    assert (
        counts[0]
        < counts[1]
        == counts[2]
        == table.read().select("charge_id").distinct().count()
    )
    assert_matches_sql(
        table.read().drop("charge_id"), billing_sql.BILLING_RUN, awkward_dir
    )

    for file in Path(out_dir).glob("charges/_loads/*/load=0000000[12]-add/*.parquet"):
        file.write_bytes(b"deliberately corrupted, so that reading it fails")
    billing.run_billing(t, date(2026, 7, 18), table)
    assert (
        table.read(table.live_loads()[-1:]).agg(F.min("charge_date")).first()[0]
        > CUTOFF
    )


def test_royalty_statement_rerun_overwrites_only_requested_month(spark, out_dir):
    def build_payment_tables(*entries: tuple[int, str, int]):
        rows = [
            (0, 1, 1, currency, Decimal(amount), date(2026, month, 9), "succeeded")
            for month, currency, amount in entries
        ]
        return tables(spark, payments=rows)

    table = billing.get_statement_table(spark, out_dir)
    billing.write_royalty_statement(
        build_payment_tables((3, "AUR", 10), (4, "AUR", 20), (4, "BOR", 30)),
        CUTOFF,
        table,
    )
    billing.write_royalty_statement(
        build_payment_tables((3, "AUR", 11), (4, "AUR", 21)),
        CUTOFF,
        table,
        months=[date(2026, 4, 30)],
    )
    statement_rows = collect_rows(table.read(), "month", "currency", "gross_revenue")
    assert_same_rows(statement_rows, [("2026-03", "AUR", 10), ("2026-04", "AUR", 21)])
    with pytest.raises(ValueError, match="complete"):
        billing.write_royalty_statement(
            build_payment_tables(), CUTOFF, table, months=[CUTOFF]
        )


def test_risk_history_assigns_consecutive_ids_across_runs(
    spark, awkward_dir, as_if_large
):
    history_df = risk.risk_history_runs(spark, awkward_dir)
    assert_matches_sql(
        history_df.drop("report_id", "run_ts"),
        risk_sql.RISK_HISTORY_SCORES,
        awkward_dir,
    )
    rows = history_df.collect()
    assert [row.report_id for row in rows] == list(range(len(rows), 0, -1))
    runs = [(row.run_no, row.run_ts) for row in rows]
    assert runs == sorted(runs, reverse=True) and len(set(runs)) == 3


def test_full_report_is_appended_to_history_only_when_saved(
    spark, t, awkward_dir, out_dir
):
    history_table = risk_history.get_history_table(spark, out_dir)
    risk.risk_report_saved(spark, awkward_dir, out_dir=out_dir, save=False).collect()
    assert not history_table.exists()
    report_df = risk.risk_report_saved(spark, awkward_dir, out_dir=out_dir)
    first_run_rows = history_table.read().collect()
    assert_same_rows(
        collect_rows(history_table.read(), *report_df.columns), report_df.collect()
    )
    risk_history.append_risk_history(
        build_risk_report(t, CUTOFF),
        history_table,
        CUTOFF,
        run_ts=datetime(2026, 6, 19, 3),
    )
    assert_same_rows(
        history_table.read().where("run_ts <> '2026-06-19 03:00:00'").collect(),
        first_run_rows,
    )


def test_reading_saved_history_leaves_it_unchanged(spark, awkward_dir, out_dir):
    saved_df = risk.risk_history_runs(
        spark, awkward_dir, out_dir=out_dir, cutoffs=[CUTOFF, date(2026, 1, 1)]
    )
    files = sorted(Path(out_dir).rglob("*"))
    assert collect_rows(
        risk.risk_history_read(spark, out_dir), *saved_df.columns
    ) == collect_rows(saved_df)
    assert sorted(Path(out_dir).rglob("*")) == files


def test_empty_report_still_increments_run_number(spark, t, out_dir):
    history_table = risk_history.get_history_table(spark, out_dir)
    for segment in (Segment(market_id=404), Segment()):
        risk_history.run_risk_report(t, CUTOFF, segment=segment, history=history_table)
    assert set(collect_rows(history_table.read(), "run_no")) == {(2,)}


def test_risk_history_supports_constraint_checks(spark, t, out_dir):
    history_table = risk_history.get_history_table(spark, out_dir)
    for _ in range(2):
        deleted_customer_id = (
            risk_history.run_risk_report(t, CUTOFF, history=history_table)
            .first()
            .customer_id
        )
    updated_tables = t.replace(
        risk_history=history_table.read(),
        customers=t.customers.where(col("customer_id") != deleted_customer_id),
    )
    assert constraints.find_duplicate_keys(
        updated_tables, [schema.RISK_HISTORY]
    ).isEmpty()
    orphans_df = constraints.count_foreign_key_violations(
        updated_tables, [schema.RISK_HISTORY]
    )
    assert collect_rows(orphans_df) == [
        ("risk_history", "customer_id", "customers", 2, 1)
    ]


def test_refresh_resumes_after_failure_without_rerunning_completed_steps(
    spark, awkward_dir, out_dir, monkeypatch
):
    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "risk_summary", fail)
        with pytest.raises(RuntimeError, match="stopped"):
            loads.full_refresh(spark, awkward_dir, out_dir=out_dir)
    resumed_df = loads.restart_drill(spark, awkward_dir, out_dir=out_dir)
    assert_matches_sql(resumed_df, loads_sql.FULL_REFRESH, awkward_dir)
    assert [
        len(list(table_dir.glob("_loads/*/load=*")))
        for table_dir in Path(out_dir).iterdir()
    ] == [1] * 7
    summary_table = StoredTable(spark, f"{out_dir}/risk_summary")
    assert_matches_sql(summary_table.read(), risk_sql.RISK_SUMMARY, awkward_dir)

    loads.full_refresh(
        spark, awkward_dir, out_dir=out_dir, segment=Segment(market_id=4)
    )
    assert set(collect_rows(summary_table.read(), "country")) == {("Borduña",)}
    assert_matches_sql(
        summary_table.read_labelled(refresh.format_run_label(CUTOFF, Segment())),
        risk_sql.RISK_SUMMARY,
        awkward_dir,
    )
    assert_same_rows(
        loads.full_refresh(spark, awkward_dir, out_dir=out_dir).collect()[:5],
        resumed_df.collect()[:5],
    )


def test_refresh_after_completed_run_reads_new_input(spark, awkward, tmp_path, out_dir):
    row_counts = []
    for part, payments in enumerate(
        [awkward["payments"][:400], awkward["payments"][400:]]
    ):
        exports_dir = write_exports(
            tmp_path / "in",
            {**({} if part else awkward), "payments": payments},
            str(part),
        )
        loads.full_refresh(spark, exports_dir, out_dir=out_dir)
        audit_df = loads.stored_table(spark, out_dir, name="integrity_audit")
        row_counts += collect_rows(
            audit_df.where("check_name = 'row_count' AND table_name = 'payments'"),
            "found",
        )
    assert row_counts == [(400,), (900,)]


def test_lookup_tables_preserve_all_rows_and_enable_data_skipping(
    spark, t, awkward, awkward_dir, out_dir
):
    lookup_tables = lookups.LookupTables(
        spark, out_dir, payment_grain="quarter", activity_grain="quarter"
    )
    for _ in range(2):
        lookup_tables.write(t)
    for name in ("customers", "subscriptions", "payments", "sessions", "activity"):
        assert_same_rows(lookup_tables.table(name).collect(), awkward[name])
    sample_lookups = lookups.build_sample_lookups(lookup_tables, CUTOFF, market_id=5)
    assert_matches_sql(
        lookups.summarize_lookups(sample_lookups),
        loads_sql.QUERY_LAYOUT_WRITE,
        awkward_dir,
    )
    assert_matches_sql(
        build_risk_report(lookup_tables.in_place_of(t), CUTOFF),
        risk_sql.RISK_REPORT_SAVED,
        awkward_dir,
    )
    pushdown_lookups = {
        "customers_by_market",
        "customers_by_email",
        "subscriptions_covering",
    }
    for name, df in sample_lookups.items():
        scan = get_executed_plan(df).rpartition("FileScan")[2]
        assert (
            "PushedFilters: []" if name in pushdown_lookups else "PartitionFilters: []"
        ) not in scan, name
