"""Insurance warehouse definitions: tables, sources, facts, targets and rules.

Everything else in the library is generic. To load another warehouse, declare it like this one.
"""

from dataclasses import replace

from tideload.jobs.append import AppendTarget
from tideload.jobs.incremental import LoadModel
from tideload.operators.cascade import ForeignKey
from tideload.operators.facts import ChangeFeed, Fact, Rollup
from tideload.operators.history import HistoryTable
from tideload.operators.quality import at_least, max_length, not_null, one_of
from tideload.operators.readiness import ReadinessRule
from tideload.operators.summaries import SummaryTable
from tideload.sources.tables import Clustering, Partitioning, Source, Table
from tideload.streaming.parents import ParentMatch

_MONEY_TYPE = "decimal(18,2)"
_TIMESTAMP_TYPE = "timestamp_ntz"
_AUDIT_COLUMNS = {"inserted_at": _TIMESTAMP_TYPE, "updated_at": _TIMESTAMP_TYPE}

_POLICY_COLUMNS = {
    "policy_id": "bigint",
    "premium": _MONEY_TYPE,
    "signed_at": _TIMESTAMP_TYPE,
    "agent_id": "bigint",
    "product_code": "string",
    "policy_status": "string",
}

# Source tables.

POLICIES = Table("policies", _POLICY_COLUMNS | {"changed_at": _TIMESTAMP_TYPE})

POLICY_VERSIONS = Table(
    "policy_versions",
    {"version_id": "bigint", **POLICIES.columns, "committed_at": _TIMESTAMP_TYPE},
)

CLAIMS = Table(
    "claims",
    {
        "claim_no": "string",
        "policy_id": "bigint",
        "claim_status": "string",
        "reserve": _MONEY_TYPE,
        "description": "string",
        "changed_at": _TIMESTAMP_TYPE,
    },
)

CLAIM_ACTIVITIES = Table(
    "claim_activities",
    {
        "activity_id": "bigint",
        "claim_no": "string",
        "activity_type": "string",
        "amount": _MONEY_TYPE,
        "note": "string",
        "changed_at": _TIMESTAMP_TYPE,
    },
)

POLICYHOLDERS = Table(
    "policyholders",
    {
        "holder_id": "bigint",
        "first_name": "string",
        "surname": "string",
        "enrolled_at": _TIMESTAMP_TYPE,
        "changed_at": _TIMESTAMP_TYPE,
    },
)

PRODUCTS = Table("part", {"p_partkey": "bigint", "p_name": "string"})

ORDERS = Table(
    "orders",
    {"o_orderkey": "bigint", "o_custkey": "bigint", "o_orderdate": _TIMESTAMP_TYPE},
)

STAGED_KEYS = Table(
    "staged_keys",
    {
        "staging_kind": "string",
        "table_source": "string",
        "number_id": "bigint",
        "text_id": "string",
        "date_id": _TIMESTAMP_TYPE,
        "extracted_at": _TIMESTAMP_TYPE,
    },
)

COMPLETIONS = Table(
    "completions",
    {
        "waiting_process": "string",
        "finished_process": "string",
        "finished_at": _TIMESTAMP_TYPE,
    },
)

DICTIONARY = Table(
    "dictionary_entries",
    {
        "entry_kind": "string",
        "owner_name": "string",
        "table_name": "string",
        "object_name": "string",
        "constraint_type": "string",
        "column_name": "string",
        "column_position": "int",
        "data_type": "string",
        "is_nullable": "string",
        "num_distinct": "bigint",
        "num_nulls": "bigint",
        "density": "double",
        "histogram": "string",
        "virtual_column": "string",
    },
)

# Change tracking for the source tables.

POLICY_SOURCE = Source(
    "POLICIES", POLICIES, "policy_id", batch="BATCH_1", unique_key=True
)

ACTIVITY_SOURCE = Source(
    "CLAIM_ACTIVITIES",
    CLAIM_ACTIVITIES,
    "activity_id",
    batch="BATCH_2",
    unique_key=True,
)

HOLDER_SOURCE = Source("POLICYHOLDERS", POLICYHOLDERS, "holder_id", batch="BATCH_3")

ENROLMENT_SOURCE = Source("POLICYHOLDERS", POLICYHOLDERS, "enrolled_at")

CLAIM_SOURCE = Source("CLAIMS", CLAIMS, "claim_no", unique_key=True)

ACTIVITIES_BY_CLAIM_SOURCE = Source("CLAIM_ACTIVITIES", CLAIM_ACTIVITIES, "claim_no")

CLAIM_WITH_ACTIVITIES = replace(
    CLAIM_SOURCE, batch="BATCH_2", children=(ACTIVITIES_BY_CLAIM_SOURCE,)
)

POLICY_HISTORY = Source("POLICIES", POLICY_VERSIONS, "policy_id")

POLICY_HISTORY_BY_DAY = replace(
    POLICY_HISTORY, table=replace(POLICY_VERSIONS, day_column="changed_day")
)

POLICY_FEED = ChangeFeed(POLICY_VERSIONS, "policy_id")

# Sources with a numeric, a string and a date key, respectively.
KEY_SOURCES = (POLICY_SOURCE, CLAIM_SOURCE, ENROLMENT_SOURCE)

# Foreign key relationships between the sources.

ACTIVITY_CLAIM_FK = ForeignKey(ACTIVITY_SOURCE, "claim_no", CLAIM_SOURCE)

CLAIM_POLICY_FK = ForeignKey(CLAIM_SOURCE, "policy_id", POLICY_SOURCE)

LINKED_SOURCES = (ACTIVITY_SOURCE, CLAIM_SOURCE, POLICY_SOURCE)

FOREIGN_KEYS = (ACTIVITY_CLAIM_FK, CLAIM_POLICY_FK)

ACTIVITY_MATCH = ParentMatch(ACTIVITY_CLAIM_FK, inherited=("policy_id",))

# Fact tables and the loads that maintain them.

SIGNED_MONTH = Partitioning(
    "signed_month", "coalesce(date_format(CAST(signed_at AS DATE), 'yyyy-MM'), 'none')"
)

SALES_SUMMARY = SummaryTable(
    Table(
        "sales_summary",
        {
            "agent_id": "bigint",
            "product_code": "string",
            "policy_status": "string",
            "policy_count": "bigint",
            "premium_total": "decimal(38,2)",
        },
        clustering=Clustering("agent_id", then_by=("product_code", "policy_status")),
    ),
    count="policy_count",
    sums={"premium_total": "premium"},
)

POLICY_FACT = Fact(
    Table(
        "policy_fact",
        _POLICY_COLUMNS | _AUDIT_COLUMNS,
        clustering=Clustering("policy_id"),
    ),
    POLICY_SOURCE,
    updatable=("premium", "policy_status", "agent_id"),
    totals=("premium",),
    summaries=(SALES_SUMMARY,),
)

MONTHLY_POLICY_FACT = replace(
    POLICY_FACT,
    table=Table("policy_fact_by_month", _POLICY_COLUMNS | _AUDIT_COLUMNS, SIGNED_MONTH),
    summaries=(),
)

CLAIM_FACT = Fact(
    Table(
        "claim_fact",
        {
            "claim_no": "string",
            "policy_id": "bigint",
            "claim_status": "string",
            "reserve": _MONEY_TYPE,
            "activity_count": "bigint",
            "amount_total": "decimal(38,2)",
            **_AUDIT_COLUMNS,
        },
        clustering=Clustering("claim_no"),
    ),
    CLAIM_WITH_ACTIVITIES,
    updatable=(
        "policy_id",
        "claim_status",
        "reserve",
        "activity_count",
        "amount_total",
    ),
    rollups=(
        Rollup(
            ACTIVITIES_BY_CLAIM_SOURCE,
            {
                "activity_count": "count(*)",
                "amount_total": "sum(CAST(amount AS DECIMAL(28,2)))",
            },
        ),
    ),
)

CHANGED_MONTH = Partitioning(
    "changed_month",
    "coalesce(date_format(CAST(changed_at AS DATE), 'yyyy-MM'), 'none')",
)

MONTHLY_VERSIONS = Table(
    "policy_versions_by_month", POLICY_VERSIONS.columns, CHANGED_MONTH
)

POLICY_PERIODS = HistoryTable("policy_history", POLICY_FEED, POLICY_FACT.updatable)

NIGHTLY_LOAD = LoadModel(
    (POLICY_SOURCE, ACTIVITY_SOURCE, HOLDER_SOURCE), (POLICY_FACT,)
)

WAREHOUSE_LOAD = LoadModel(
    (*NIGHTLY_LOAD.sources, CLAIM_WITH_ACTIVITIES), (POLICY_FACT, CLAIM_FACT)
)

POLICY_LOAD = NIGHTLY_LOAD.of_batch(POLICY_SOURCE.batch)

# Append loader targets.

CUSTOMER_TARGET = AppendTarget(
    Table("target_customers", {"customer_id": "bigint", "full_name": "string"}),
    POLICYHOLDERS,
    # A null first name or surname is treated as empty; the separating space is always kept.
    {
        "customer_id": "holder_id",
        "full_name": "concat_ws('', first_name, ' ', surname)",
    },
)

PRODUCT_TARGET = AppendTarget(
    Table("target_products", {"product_sku": "string", "product_name": "string"}),
    PRODUCTS,
    {"product_sku": "p_partkey", "product_name": "p_name"},
)

ORDER_TARGET = AppendTarget(
    Table(
        "target_orders",
        {"order_id": "bigint", "customer_id": "bigint", "order_date": _TIMESTAMP_TYPE},
    ),
    ORDERS,
    {"order_id": "o_orderkey", "customer_id": "o_custkey", "order_date": "o_orderdate"},
)

APPEND_TARGETS = (CUSTOMER_TARGET, PRODUCT_TARGET, ORDER_TARGET)

# Data quality and readiness rules.

POLICY_STATUSES = ("QUOTED", "ACTIVE", "SUSPENDED", "LAPSED", "CANCELLED", "EXPIRED")

POLICY_RULES = (
    not_null("key_not_null", "policy_id"),
    not_null("time_not_null", "changed_at"),
    max_length("product_length", "product_code", 30),
    one_of("status_list", "policy_status", POLICY_STATUSES),
    at_least("premium_range", "premium", 0),
)

MART_READINESS = ReadinessRule(
    required="HOURLY_FEED", trigger="CORE_EXPORT", consumer="MART_BUILD"
)

# Processes in the control table.

DELTA_MAIN = "DELTA_MAIN"
KEY_EXTRACT = "KEY_EXTRACT"
FIRST_EXTRACT = "FIRST_EXTRACT"
HISTORY_LOAD = "HISTORY_LOAD"
WEEKLY_CATCHUP = "WEEKLY_CATCHUP"
FEED_LOAD = "FEED_LOAD"
PERIOD_LOAD = "PERIOD_LOAD"
SOURCE_COPY = "SOURCE_COPY"

# Processes whose watermarks track how far the fact tables have been loaded.
FACT_PROCESSES = (DELTA_MAIN, HISTORY_LOAD, WEEKLY_CATCHUP, *WAREHOUSE_LOAD.batches)
