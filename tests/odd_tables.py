"""Small synthetic tables that cover edge cases while respecting key constraints.

Values are sampled from short lists, so ties and duplicates are common. They include nulls, window
boundaries and adjacent values, a timestamp in a daylight-saving gap, extreme numbers, and strings
that differ only in case, padding or Unicode normalization form. The data is skewed: one hot key
per table accounts for about a third of its rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tideload import insurance
from tideload.sources.schemas import AUDIT_LOG, CONTROL, REQUESTS
from tideload.sources.tables import Table

Tables = list[tuple[Table, list[tuple]]]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

NOW = datetime(2025, 9, 16, 2)
WATERMARK = datetime(2025, 9, 13, 2)
BOUNDARY_TIMESTAMPS = [
    NOW,
    WATERMARK,
    *map(
        datetime.fromisoformat,
        [
            "2021-11-01",
            "2025-03-30 02:30",
            "2025-09-06 02:00",
            "2025-09-09",
            "2025-09-10 12:00",
        ]
        + [
            "2025-09-13",
            "2025-09-15",
            "2025-09-15 10:00",
            "2025-09-16",
            "2025-09-16 08:00",
        ],
    ),
]
NEAR_BOUNDARY_TIMESTAMPS = [
    boundary + timedelta(minutes=minutes, microseconds=micros)
    for boundary in BOUNDARY_TIMESTAMPS
    for minutes in (-15, 0, 15)
    for micros in (-1, 0, 250_000)
]
TIMESTAMPS = [
    *NEAR_BOUNDARY_TIMESTAMPS,
    datetime(1899, 12, 31, 23, 45),
    datetime(1969, 12, 31),
    datetime(9000, 1, 1),
]
LAGS = [
    timedelta(seconds=seconds)
    for seconds in (-5, 0, 1, 900, 900.000001, 86_400, 300_000)
]

IDS = [*range(-2, 60), 2**63 - 1]
MONEY_AMOUNTS = [
    Decimal(text)
    for text in ("0", "-0.01", "0.5", "10", "9999999999999999.99", "-7.10")
]
CLAIM_NUMBERS = [
    "",
    " ",
    "c1",
    "C1",
    "C1 ",
    "007",
    "7",
    "é",
    "é",
    "x" * 300,
    *"abcdefgh",
]
PRODUCTS = ["", "auto", "AUTO", "AUTO ", "p" * 30, "p" * 31, "\U0001f697" * 30]
STATUSES = [*insurance.POLICY_STATUSES, "", "active", "ACTIVE "]
NAMED_PROCESSES = ["DELTA_MAIN", "KEY_EXTRACT", "HISTORY_LOAD", "WEEKLY_CATCHUP"]
BATCHES = ["BATCH_1", "BATCH_2", "BATCH_3"]
OTHER_PROCESSES = ["", "delta_main", "～", "\U0001f697", *(f"P{i}" for i in range(30))]
SOURCES = [
    "POLICIES",
    "CLAIMS",
    "CLAIM_ACTIVITIES",
    "POLICYHOLDERS",
    "policies",
    "a/b=c",
    "",
]
ROLES = ["HOURLY_FEED", "CORE_EXPORT", "MART_BUILD"]
EVENTS = [
    ("OPEN RUN", "IN_PROGRESS"),
    ("OPEN RUN", "WARNING"),
    ("EXTRACT POLICIES", "SUCCESS"),
    ("EXTRACT POLICIES", "SUCCESS"),
    ("EXTRACT CLAIMS", "SUCCESS"),
    ("EXTRACT CLAIMS", "FAILED"),
    ("MERGE FACT", "COMPLETED"),
    ("CLOSE RUN", "COMPLETED"),
    ("CLOSE RUN", "FAILED"),
    ("close run", "COMPLETED"),
]


class RandomDataGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.1 else self.choice(values)

    def skewed(self, hot_value, values):
        return hot_value if self.random() < 1 / 3 else self.choice(values)

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 4) + rows[:1] * (len(rows) // 3)
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int) -> Tables:
    rng = RandomDataGenerator(seed)
    return [
        *_generate_policy_tables(rng),
        *_generate_other_source_tables(rng),
        *_generate_process_tables(rng),
        _generate_dictionary_table(rng),
    ]


def clear_non_control_tables(tables: Tables) -> Tables:
    """Return the tables with all but the control table emptied."""
    return [(table, rows if table is CONTROL else []) for table, rows in tables]


def drop_far_future_completions(tables: Tables) -> Tables:
    """Filter out far-future completions, each of which would close out millions of days."""
    return [
        (
            table,
            [
                row
                for row in rows
                if table is not insurance.COMPLETIONS or row[2] != max(TIMESTAMPS)
            ],
        )
        for table, rows in tables
    ]


def to_arrow(table: Table, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in table.columns.items()]
    )
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema)


def write_tables(tables: Tables, output_dir: Path) -> str:
    for table, rows in tables:
        pq.write_table(to_arrow(table, rows), output_dir / f"{table.name}.parquet")
    return str(output_dir)


def _generate_policy_tables(rng: RandomDataGenerator) -> Tables:
    def generate_attributes() -> tuple:
        return tuple(
            map(rng.maybe, (MONEY_AMOUNTS, TIMESTAMPS, [1, 2, 3], PRODUCTS, STATUSES))
        )

    def apply_drift(row: tuple) -> tuple:
        return tuple(
            new if rng.random() < 0.2 else old
            for old, new in zip(row, generate_attributes())
        )

    def generate_version_row(version_id: int) -> tuple:
        changed_at = rng.choice(TIMESTAMPS)
        premium, *other_attributes = generate_attributes()
        premium = rng.skewed(premium, [Decimal(rng.randrange(-50, 9000)) / 100])
        policy_id = rng.maybe([rng.skewed(7, IDS)])
        committed_at = changed_at + rng.choice(LAGS)
        return (
            version_id,
            policy_id,
            premium,
            *other_attributes,
            rng.maybe([changed_at]),
            committed_at,
        )

    current_attributes = {key: generate_attributes() for key in IDS}
    policies = [
        (key, *current_attributes[key], rng.maybe(TIMESTAMPS))
        for key in rng.sample(IDS, 55)
    ]
    fact_rows = [
        (
            key,
            *apply_drift(current_attributes[key]),
            rng.maybe([WATERMARK, NOW]),
            rng.maybe([WATERMARK, NOW]),
        )
        for key in rng.sample(IDS, 45)
    ]
    return [
        (insurance.POLICIES, policies),
        (insurance.POLICY_FACT.table, fact_rows),
        (
            insurance.POLICY_VERSIONS,
            rng.with_copies([generate_version_row(i) for i in range(-5, 500)]),
        ),
    ]


def _generate_other_source_tables(rng: RandomDataGenerator) -> Tables:
    choice_or_null = rng.maybe
    names = ["", " ", "Jan", "Nowak ", "Łukasz"]
    claims = [
        (
            key,
            *map(
                choice_or_null,
                (IDS, ["OPEN", "REOPENED", "open"], MONEY_AMOUNTS, names, TIMESTAMPS),
            ),
        )
        for key in rng.sample(CLAIM_NUMBERS, 14)
    ]
    activities = [
        (
            key,
            *map(
                choice_or_null,
                ([rng.skewed("C1", CLAIM_NUMBERS)], names, MONEY_AMOUNTS),
            ),
            None,
            choice_or_null(TIMESTAMPS),
        )
        for key in range(20, 120)
    ]
    policyholders = [
        tuple(map(choice_or_null, (IDS, names, names, TIMESTAMPS, TIMESTAMPS)))
        for _ in range(80)
    ]
    requests = [
        (
            rng.skewed("BATCH_1", [*BATCHES, "batch_1"]),
            source,
            key,
            rng.skewed("PENDING", ["PENDING", "COMPLETED", "ERROR", "pending"]),
            "someone",
            rng.choice(TIMESTAMPS),
        )
        for source in SOURCES
        for key in rng.sample([*IDS, 1000, 1001], 35)
    ]
    string_keys = [
        *CLAIM_NUMBERS,
        *map(str, IDS[:20]),
        *(str(timestamp) for timestamp in BOUNDARY_TIMESTAMPS),
    ]
    staged_keys = [
        (
            rng.choice(["SHARED", "TYPED", "SOURCE"]),
            rng.skewed("POLICIES", SOURCES),
            *map(choice_or_null, (IDS, string_keys, TIMESTAMPS)),
            rng.choice([WATERMARK, NOW]),
        )
        for _ in range(300)
    ]
    return [
        (insurance.CLAIMS, claims),
        (insurance.CLAIM_ACTIVITIES, activities),
        (insurance.POLICYHOLDERS, rng.with_copies(policyholders)),
        (insurance.PRODUCTS, [(key, choice_or_null(names)) for key in IDS]),
        (
            insurance.ORDERS,
            [(key, choice_or_null(IDS), choice_or_null(TIMESTAMPS)) for key in IDS],
        ),
        (REQUESTS, requests),
        (insurance.STAGED_KEYS, rng.with_copies(staged_keys)),
    ]


def _generate_process_tables(rng: RandomDataGenerator) -> Tables:
    def generate_control_row(
        name: str, watermarks: list, chunk_sizes: list, statuses: list
    ) -> tuple:
        updated_at = NOW - timedelta(hours=24, microseconds=rng.choice([0, 1]))
        watermark = rng.choice(watermarks)
        upper_bound = rng.maybe(NEAR_BOUNDARY_TIMESTAMPS)
        chunk_days = rng.choice(chunk_sizes)
        status = rng.choice(statuses)
        return name, watermark, upper_bound, chunk_days, status, updated_at, "someone"

    def generate_audit_event(log_id: int) -> tuple:
        step, status = rng.choice(EVENTS)
        start = rng.choice(NEAR_BOUNDARY_TIMESTAMPS)
        end = (
            rng.choice(NEAR_BOUNDARY_TIMESTAMPS)
            if rng.random() < 0.1
            else start + rng.choice(LAGS)
        )
        return (
            log_id,
            rng.choice(NEAR_BOUNDARY_TIMESTAMPS),
            rng.skewed("DELTA_MAIN", OTHER_PROCESSES[-8:] + OTHER_PROCESSES[:4]),
            step,
            rng.maybe([0, 5, 5, 6, 10**9, *rng.sample(range(100), 5)]),
            status,
            rng.maybe(["", "e" * 4000]),
            rng.maybe([start]),
            rng.maybe([end]),
        )

    weighted_statuses = ["COMPLETED"] * 6 + ["IN_PROGRESS", "FAILED"]
    control_rows = [
        generate_control_row("DELTA_MAIN", [WATERMARK], [0, 2, 7], weighted_statuses),
        generate_control_row("KEY_EXTRACT", [WATERMARK], [0, 2], weighted_statuses),
        generate_control_row(
            "HISTORY_LOAD", [datetime(2024, 10, 1, 2, 30)], [0, 7], weighted_statuses
        ),
        generate_control_row(
            "WEEKLY_CATCHUP", [datetime(2025, 9, 6, 2)], [7], ["IN_PROGRESS"]
        ),
        *(
            generate_control_row(
                name,
                NEAR_BOUNDARY_TIMESTAMPS,
                [-3, -1, -1, 0, 0, 1, 3, 180, 99_999],
                weighted_statuses,
            )
            for name in BATCHES + OTHER_PROCESSES[:-4]
        ),
    ]
    all_processes = NAMED_PROCESSES + OTHER_PROCESSES
    completions = [
        tuple(
            map(
                rng.maybe,
                ([rng.skewed("DELTA_MAIN", all_processes[:8])], ROLES, TIMESTAMPS),
            )
        )
        for _ in range(400)
    ]
    dependencies = [
        tuple(map(rng.maybe, (all_processes, all_processes, TIMESTAMPS)))
        for _ in range(60)
    ]
    return [
        (CONTROL, control_rows),
        (
            AUDIT_LOG,
            [
                generate_audit_event(log_id)
                for log_id in rng.sample(range(-100, 10**6), 900)
            ],
        ),
        (insurance.COMPLETIONS, rng.with_copies(completions + dependencies)),
    ]


def _generate_dictionary_table(rng: RandomDataGenerator) -> tuple[Table, list[tuple]]:
    def generate_entry() -> tuple:
        return (
            rng.skewed(
                "COLUMN", ["COLUMN", "CONSTRAINT", "CONSTRAINT_COLUMN", "INDEX_COLUMN"]
            ),
            rng.choice(["APP", "app", *(f"OWNER_{i}" for i in range(20))]),
            rng.choice(["T", "t", "U"]),
            rng.maybe(["PK", "pk", "～", "\U0001f697"]),
            rng.maybe(["P", "P", "U"]),
            rng.maybe(["ID", "id", "CHANGED_AT"]),
            rng.maybe([1, 2, 10]),
            rng.maybe(["NUMBER", "VARCHAR2", "DATE", "BLOB", "number"]),
            rng.maybe(["Y", "N"]),
            rng.maybe(IDS),
            rng.maybe(IDS),
            rng.maybe([0.5, 1e-9]),
            rng.maybe(["NONE"]),
            rng.maybe(["NO"]),
        )

    return insurance.DICTIONARY, list(
        dict.fromkeys(generate_entry() for _ in range(600))
    )
