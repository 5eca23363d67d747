"""Tests for timestamp functions, key formatting and session utilities."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, configured, create_df
from tideload.functions import times
from tideload.functions.keys import get_key_kind, format_key
from tideload.session import (
    get_max_broadcast_bytes,
    make_scratch_path,
    map_concurrently,
)

# This wall-clock time does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = at("2025-03-30 02:30:00.120000")


@pytest.mark.parametrize(
    ("data_type", "value", "text"),
    [
        ("bigint", 2**63 - 1, "9223372036854775807"),
        ("decimal(38,10)", Decimal(4200), "4200"),
        ("decimal(38,10)", Decimal(0), "0"),
        ("decimal(38,10)", Decimal("-0.0000000010"), "-0.000000001"),
        ("decimal(20,0)", Decimal(100), "100"),
        ("string", " a.0 ", " a.0 "),
        ("date", date(2025, 1, 2), "2025-01-02 00:00:00"),
        ("timestamp_ntz", DST_GAP_TIMESTAMP, "2025-03-30 02:30:00"),
    ],
)
def test_format_key(spark, data_type, value, text):
    keys_df = create_df(spark, {"key": data_type}, [(value,)])
    assert keys_df.select(format_key(F.col("key"), data_type)).first()[0] == text


def test_rejects_floating_point_key_type():
    with pytest.raises(TypeError):
        get_key_kind("double")


@pytest.mark.parametrize(
    "time", [DST_GAP_TIMESTAMP, at("1899-12-31 23:45"), datetime.max]
)
def test_timestamp_conversion_to_micros_and_string_is_lossless(spark, time):
    literal = times.timestamp_literal(time)
    round_tripped = times.from_micros(times.to_micros(literal))
    row = (
        spark.range(1)
        .select(round_tripped, times.format_timestamp_micros(literal))
        .first()
    )
    assert tuple(row) == (time, time.isoformat(" ", "microseconds"))


def test_rejects_timezone_aware_timestamp():
    with pytest.raises(ValueError, match="time zone"):
        times.timestamp_sql(datetime(2025, 1, 1, tzinfo=UTC))


@pytest.mark.parametrize(
    ("settings", "limit"),
    [
        ({}, 64 << 20),
        ({"spark.tideload.broadcastLimit": "512"}, 512),
        ({"spark.tideload.broadcastLimit": "1GB"}, 1 << 30),
        ({"spark.sql.autoBroadcastJoinThreshold": "-1"}, -1),
    ],
)
def test_broadcast_limit_uses_session_config(spark, settings, limit):
    with configured(spark, settings):
        assert get_max_broadcast_bytes(spark) == limit


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = make_scratch_path(spark, "rows")
    second = make_scratch_path(spark, "rows")
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second
    assert first.startswith(base_dir)


def test_map_concurrently_completes_other_tasks_on_failure(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: results.append(2 // divisor), [0, 1, 2])
    assert sorted(results) == [1, 2]
