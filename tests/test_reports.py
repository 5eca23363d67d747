"""Report tests on small synthetic datasets with hand-calculated expected values."""

from datetime import time, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_row_counts
from tests.helpers import at, create_df, process, request
from tideload.insurance import (
    COMPLETIONS,
    DICTIONARY,
    MART_READINESS,
    POLICIES,
    POLICY_FACT,
    POLICY_FEED,
    POLICY_VERSIONS,
)
from tideload.operators import baselines, bookkeeping, quality, reconcile, runs
from tideload.operators.dictionary import staging_routes
from tideload.operators.lateness import overlap_sizing
from tideload.operators.readiness import compute_ready_intervals
from tideload.sources.schemas import AUDIT_LOG, CONTROL, REQUESTS


def april_timestamp(day_time: str):
    return at(f"2026-04-{day_time}")


# A successful run, two failed attempts, an abandoned run, and a success after a coverage gap.
AUDIT_LOG_ROWS = [
    ("16 01:00", "OPEN RUN", "IN_PROGRESS", 0, "15 21:45", "16 01:00"),
    ("16 01:05", "EXTRACT POLICIES", "SUCCESS", 1250, "15 21:45", "16 01:00"),
    ("16 01:10", "MERGE FACT", "COMPLETED", 1240, "15 21:45", "16 01:00"),
    ("16 01:15", "CLOSE RUN", "COMPLETED", 0, None, None),
    ("17 01:00", "OPEN RUN", "IN_PROGRESS", 0, "16 00:45", "17 01:00"),
    ("17 01:01", "EXTRACT POLICIES", "SUCCESS", 50, "16 00:45", "17 01:00"),
    ("17 01:02", "MERGE FACT", "FAILED", 0, "16 00:45", "17 01:00"),
    ("17 01:30", "MERGE FACT", "FAILED", 0, "16 00:45", "17 01:00"),
    ("18 01:00", "OPEN RUN", "WARNING", 0, None, None),
    ("18 01:00", "OPEN RUN", "IN_PROGRESS", 0, "16 00:45", "18 01:00"),
    ("19 01:00", "OPEN RUN", "IN_PROGRESS", 0, "18 00:45", "19 01:00"),
    ("19 01:02", "EXTRACT POLICIES", "SUCCESS", 300, "18 00:45", "19 01:00"),
    ("19 01:03", "MERGE FACT", "COMPLETED", 300, "18 00:45", "19 01:00"),
    ("19 01:04", "CLOSE RUN", "COMPLETED", 0, None, None),
]


@pytest.fixture
def audit(spark):
    def build_log_entry(log_id, day_time, step, status, row_count, *window):
        bounds = (bound and april_timestamp(bound) for bound in window)
        return (
            log_id,
            april_timestamp(day_time),
            "P",
            step,
            row_count,
            status,
            None,
            *bounds,
        )

    return create_df(
        spark,
        AUDIT_LOG.columns,
        [build_log_entry(i, *row) for i, row in enumerate(AUDIT_LOG_ROWS)][::-1],
    )


def test_run_history(audit):
    columns = ("open_log_id", "ended_at", "outcome", "rows_extracted", "rows_merged")
    assert sorted(collect_row_counts(runs.run_history(audit), *columns)) == [
        (0, april_timestamp("16 01:15"), "COMPLETED", 1250, 1240),
        (4, april_timestamp("17 01:30"), "FAILED", 50, 0),
        (9, april_timestamp("18 01:00"), "ABANDONED", 0, 0),
        (10, april_timestamp("19 01:04"), "COMPLETED", 300, 300),
    ]


def test_consecutive_failures_form_one_outage_until_next_run_closes(audit):
    outage = (
        6,
        "P",
        april_timestamp("17 01:02"),
        "MERGE FACT",
        None,
        2,
        april_timestamp("19 01:04"),
    )
    assert collect_row_counts(runs.outages(audit)) == {outage: 1}


def test_only_merged_windows_count_as_covered(audit):
    assert collect_row_counts(runs.coverage_gaps(audit)) == {
        ("P", april_timestamp("16 01:00"), april_timestamp("18 00:45")): 1
    }


def test_step_duration_model_and_load_time_forecast(spark, audit):
    model_df = baselines.step_duration_model(audit, april_timestamp("18 00:00"))
    # 50 rows took 60s and 1,250 took 300s, so the linear fit predicts 110s for the 120s step.
    extract_model, merge_model = sorted(model_df.collect())
    assert extract_model[1:] == pytest.approx((2, 1, 50, 0.2, 10))
    assert merge_model[1:] == pytest.approx((1, 1, 300, 0, 240))

    pending_df = spark.sql(
        "VALUES ('P', 100, 1000) AS t(process_name, next_rows, backlog_rows)"
    )
    windows_df = spark.sql("VALUES ('P', 1), ('P', 2) AS t(process_name, extract_to)")
    steps = ["EXTRACT POLICIES", "MERGE FACT"]
    forecast = baselines.load_time_forecast(
        pending_df, windows_df, model_df, steps
    ).first()
    assert (forecast.next_seconds, forecast.catch_up_seconds) == pytest.approx(
        (370, 900)
    )


def test_ready_interval_spans_trigger_to_consumer_run(spark):
    finish_times = [
        ("CORE_EXPORT", "16 01:00"),
        ("HOURLY_FEED", "16 02:00"),
        ("MART_BUILD", "16 03:00"),
        ("CORE_EXPORT", "16 03:00"),
        ("CORE_EXPORT", "16 20:00"),
        ("CORE_EXPORT", "17 01:00"),
    ]
    completions_df = create_df(
        spark,
        COMPLETIONS.columns,
        [("W", name, april_timestamp(ts)) for name, ts in finish_times],
    )
    assert sorted(
        collect_row_counts(compute_ready_intervals(completions_df, MART_READINESS))
    ) == [
        ("W", april_timestamp("16 02:00"), april_timestamp("16 03:00"), True),
        ("W", april_timestamp("16 20:00"), april_timestamp("17 00:00"), False),
    ]


def test_overlap_captures_late_commits_and_rereads_on_time_commits(spark):
    lags = [("16 01:50", 0), ("16 01:50", 20), ("16 01:00", 90), ("16 12:00", 0)]
    records = [
        {
            "version_id": i,
            "changed_at": april_timestamp(ts),
            "committed_at": april_timestamp(ts) + timedelta(minutes=lag),
        }
        for i, (ts, lag) in enumerate(lags)
    ]
    versions_df = POLICY_VERSIONS.to_frame(spark, records * 2)
    sizing_df = overlap_sizing(versions_df, POLICY_FEED, time(2), [0, 15, 60])
    assert sorted(collect_row_counts(sizing_df)) == [
        (0, 2, 2, 0),
        (15, 1, 2, 1),
        (60, 0, 3, 1),
    ]


def test_primary_key_determines_staging_route(spark):
    def build_entries(table: str, key_columns: str, **types: str) -> list[dict]:
        entries = [
            {"entry_kind": "COLUMN", "column_name": n, "data_type": types[n]}
            for n in types
        ]
        entries += [{"entry_kind": "CONSTRAINT", "constraint_type": "P"}]
        entries += [
            {"entry_kind": "CONSTRAINT_COLUMN", "column_name": name}
            for name in key_columns
        ]
        return [
            {"owner_name": "O", "table_name": table, "object_name": table} | e
            for e in entries
        ]

    entries = [
        *build_entries("NO_KEY", "", A="NUMBER", CHANGED_AT="DATE"),
        *build_entries("COMPOSITE_KEY", "AB", A="NUMBER", B="NUMBER"),
        *build_entries("NO_CHANGE_TIME", "A", A="NUMBER", changed_at="DATE"),
        *build_entries("TEXT", "A", A="VARCHAR2", CHANGED_AT="DATE"),
        *build_entries("UNSUPPORTED", "A", A="RAW", CHANGED_AT="DATE"),
    ]
    routes = staging_routes(DICTIONARY.to_frame(spark, entries)).collect()
    assert [row.route == row.table_name for row in routes] == [True] * 5


def test_reconciles_by_key_and_by_control_totals(spark):
    def create_policies_df(*rows: tuple):
        columns = ("policy_id", "premium", "product_code")
        return POLICIES.to_frame(spark, [dict(zip(columns, row)) for row in rows])

    one, two = Decimal(1), Decimal(2)
    source_df = create_policies_df(
        (1, None, "A"), (2, two, "B"), (3, one, "C"), (4, one, None)
    )
    fact_df = create_policies_df(
        (1, None, "A"), (2, one, "B"), (3, one, "c"), (5, one, None)
    )
    differences_df = reconcile.find_fact_differences(source_df, fact_df, POLICY_FACT)
    findings = collect_row_counts(differences_df, "policy_id", "finding")
    assert sorted(findings) == [
        (2, "STALE"),
        (3, "FROZEN"),
        (4, "MISSING"),
        (5, "DELETED"),
    ]

    totals_df = reconcile.compute_control_totals(
        source_df, fact_df, {"product": F.col("product_code")}, "premium"
    )
    assert set(collect_row_counts(totals_df)) == {
        ("A", 1, 1, 0, 0, True),
        ("B", 1, 1, 2, 1, False),
        ("C", 1, 0, 1, 0, False),
        ("c", 0, 1, 0, 1, False),
        (None, 1, 1, 1, 1, True),
    }


def test_bookkeeping_not_null_and_length_constraints(spark):
    watermark = april_timestamp("16 01:00")
    processes = [
        process("😀" * 30, watermark),
        process("p" * 31, watermark, chunk_days=None),
    ]
    control_df = CONTROL.to_frame(spark, processes)
    requests_df = REQUESTS.to_frame(
        spark, [request(1, requested_by="u" * 51, requested_at=None)]
    )
    audit_df = create_df(spark, AUDIT_LOG.columns, [(1, watermark, None, "s" * 201)])
    violations_df = bookkeeping.bookkeeping_violations(
        control_df, requests_df, audit_df
    )
    assert sorted(
        collect_row_counts(violations_df, "table_name", "rule_name").elements()
    ) == [
        ("audit_log", "process_name_not_null"),
        ("audit_log", "status_not_null"),
        ("audit_log", "step_name_length"),
        ("load_control", "chunk_days_not_null"),
        ("load_control", "process_name_length"),
        ("reload_requests", "requested_at_not_null"),
        ("reload_requests", "requested_by_length"),
    ]
    max_lengths = {"process_name": 30}
    assert collect_row_counts(quality.length_report(control_df, max_lengths)) == {
        ("process_name", 30, 2, 31, 1): 1
    }
    assert collect_row_counts(quality.overlong_values(control_df, max_lengths)) == {
        ("process_name", "p" * 31): 1
    }
