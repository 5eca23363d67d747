"""Reconcile a fact table with its source, using null-safe equality and exact string comparison."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.functions.times import TimeWindow
from tideload.operators.changes import pending_requests
from tideload.operators.facts import Fact

MISSING = "MISSING"
DELETED = "DELETED"
STALE = "STALE"
FROZEN = "FROZEN"


def find_fact_differences(
    source_df: DataFrame, fact_df: DataFrame, fact: Fact
) -> DataFrame:
    """Return each mismatched key, its ``finding``, and its ``source`` and ``fact`` rows as structs.

    MISSING keys exist only in the source and DELETED keys only in the fact table. STALE rows differ
    in a column that a reload would update, and FROZEN rows only in insert-only columns.
    """
    finding_sql = (
        f"CASE WHEN fact IS NULL THEN '{MISSING}' WHEN source IS NULL THEN '{DELETED}' "
        f"WHEN {_any_differs_sql(fact.updatable)} THEN '{STALE}' "
        f"WHEN {_any_differs_sql(fact.frozen)} THEN '{FROZEN}' END AS finding"
    )
    return (
        _pack_attributes(source_df, fact, "source", fact.source.changed_at)
        .join(_pack_attributes(fact_df, fact, "fact"), fact.key, "full")
        .selectExpr(fact.key, finding_sql, "source", "fact")
        .filter("finding IS NOT NULL")
    )


def find_missing_or_stale_keys(
    source_df: DataFrame, fact_df: DataFrame, fact: Fact
) -> DataFrame:
    """Return the keys that are missing or stale in the fact table, which a reload would fix."""
    compare_cols = [fact.key, *fact.updatable]
    is_match = F.expr(
        f"source.{fact.key} = fact.{fact.key} AND NOT {_any_differs_sql(fact.updatable)}"
    )
    current_df = source_df.select(*compare_cols).alias("source")
    loaded_df = fact_df.select(*compare_cols).alias("fact")
    return current_df.join(loaded_df, is_match, "left_anti").select(fact.key)


def compute_control_totals(
    source_df: DataFrame,
    fact_df: DataFrame,
    group_by: Mapping[str, Column],
    amount_col: str,
) -> DataFrame:
    """Compare source and fact row counts and exact monetary totals per group, in one shuffle."""
    group_cols = [expr.alias(name) for name, expr in group_by.items()]
    decimal_amount = F.expr(f"CAST({amount_col} AS DECIMAL(28,2)) AS amount")
    combined_df = source_df.select(
        *group_cols, decimal_amount, F.lit(True).alias("in_source")
    ).union(fact_df.select(*group_cols, decimal_amount, F.lit(False)))
    totals_df = combined_df.groupBy(*group_by).agg(
        F.expr("count_if(in_source) AS source_rows"),
        F.expr("count_if(NOT in_source) AS fact_rows"),
        F.expr(
            f"zeroifnull(sum(amount) FILTER (WHERE in_source)) AS source_{amount_col}"
        ),
        F.expr(
            f"zeroifnull(sum(amount) FILTER (WHERE NOT in_source)) AS fact_{amount_col}"
        ),
    )
    is_balanced = f"source_rows = fact_rows AND source_{amount_col} = fact_{amount_col}"
    return totals_df.withColumn("balanced", F.expr(is_balanced))


def preview_merge(
    source_df: DataFrame,
    fact_df: DataFrame,
    queue_df: DataFrame,
    fact: Fact,
    window: TimeWindow,
) -> DataFrame:
    """Dry-run a load over ``window``, returning each staged row's action and effect on the totals.

    The action is INSERT, CHANGE (with its ``changed_columns``) or TOUCH, which only refreshes the
    load metadata.
    """
    in_window = F.coalesce(
        window.contains(f"source.{fact.source.changed_at}"), F.lit(False)
    )
    requests_df = pending_requests(queue_df, fact.source).selectExpr(
        f"record_id AS {fact.key}", "status"
    )
    staged_df = (
        _pack_attributes(source_df, fact, "source", fact.source.changed_at)
        .join(requests_df, fact.key, "left")
        .withColumns({"in_window": in_window, "requested": F.col("status").isNotNull()})
        .filter("in_window OR requested")
    )
    has_changes = f"fact IS NOT NULL AND {_any_differs_sql(fact.updatable)}"
    changed_cols_sql = ", ".join(
        f"if({_any_differs_sql([name])}, '{name}', NULL)" for name in fact.updatable
    )
    return staged_df.join(
        _pack_attributes(fact_df, fact, "fact"), fact.key, "left"
    ).selectExpr(
        fact.key,
        "in_window",
        "requested",
        f"CASE WHEN fact IS NULL THEN 'INSERT' WHEN {has_changes} THEN 'CHANGE' ELSE 'TOUCH' END "
        "AS action",
        f"if({has_changes}, concat_ws(',', {changed_cols_sql}), NULL) AS changed_columns",
        *(
            f"CAST(zeroifnull(source.{name}) - zeroifnull(fact.{name}) AS DECIMAL(38,2)) "
            f"AS {name}_change"
            for name in fact.totals
        ),
    )


def _pack_attributes(
    df: DataFrame, fact: Fact, struct_name: str, *extra_cols: str
) -> DataFrame:
    return df.select(
        fact.key, F.struct(*fact.attributes, *extra_cols).alias(struct_name)
    )


def _any_differs_sql(columns: Sequence[str]) -> str:
    predicates = [f"NOT source.{name} <=> fact.{name}" for name in columns]
    return f"({' OR '.join(predicates) or 'false'})"
