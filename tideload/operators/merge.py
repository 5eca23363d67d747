"""Upserts. Each returns the merged table, with the operation applied to each row in ``action``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.errors import DUPLICATE_KEY
from tideload.functions.times import timestamp_sql
from tideload.operators.joins import (
    SizedFrame,
    lookup_join,
    prefilter_by_keys,
    split_by_prefilter,
)

# Values of the action column, which is null for unaffected rows.
INSERT = "INSERT"
UPDATE = "UPDATE"


def upsert(
    target: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    on_match: Mapping[str, str],
    on_insert: Mapping[str, str] | None = None,
    within: SizedFrame | None = None,
) -> DataFrame:
    """Merge ``delta`` into ``target``, which must be unique on ``keys``. No rows are deleted.

    ``on_match`` and ``on_insert`` map columns to SQL over ``old.*`` and ``new.*``. Matched rows
    keep their values for columns not in ``on_match``. Inserted rows take columns not in
    ``on_insert`` from the delta, or null if absent. Duplicate keys in the delta fail the query with
    DUPLICATE_KEY.

    ``within`` must be a superset of the delta's keys. It prefilters the target so that only
    candidate matches are shuffled, and the remaining rows bypass the join.
    """
    candidates, unaffected = (
        split_by_prefilter(target, within) if within else (target, None)
    )
    if unaffected is not None:
        merged = upsert(candidates, delta, keys, on_match, on_insert)
        return merged.unionByName(unaffected, allowMissingColumns=True)

    insert_exprs = {name: f"new.`{name}`" for name in delta.columns} | dict(
        on_insert or {}
    )

    def build_column_sql(name: str) -> str:
        old_value = f"old.`{name}`"
        return (
            f"CASE WHEN new._copies IS NULL THEN {old_value} "
            f"WHEN old._present THEN {on_match.get(name, old_value)} "
            f"ELSE {insert_exprs.get(name, 'NULL')} END AS `{name}`"
        )

    key_list = ", ".join(f"`{key}`" for key in keys)
    error_message_sql = (
        f"concat('{DUPLICATE_KEY}: ', to_json(struct({key_list})), ' is merged twice')"
    )
    # The duplicate check reuses the shuffle and sort that the join already requires.
    new = delta.selectExpr("*", f"count(*) OVER (PARTITION BY {key_list}) AS _copies")
    new = new.filter(f"assert_true(_copies = 1, {error_message_sql}) IS NULL").alias(
        "new"
    )
    old = target.selectExpr("*", "true AS _present").alias("old")
    join_condition = " AND ".join(f"old.`{key}` = new.`{key}`" for key in keys)
    return old.join(new, F.expr(join_condition), "full").selectExpr(
        *map(build_column_sql, target.columns),
        f"CASE WHEN new._copies IS NULL THEN NULL "
        f"WHEN old._present THEN '{UPDATE}' ELSE '{INSERT}' END AS action",
    )


def upsert_staging_keys(
    staging: DataFrame, keys: SizedFrame, extracted_at: datetime | None
) -> DataFrame:
    """Upsert distinct ``keys`` into a staging table, setting their ``extracted_at``.

    Unlike the target of :func:`upsert`, staging may contain duplicate and null keys. All matching
    rows get the new timestamp, each new key is inserted once, and no rows are deleted.
    """
    key_columns = keys.rows.columns
    extracted_at_sql = timestamp_sql(extracted_at)
    existing = lookup_join(
        staging, keys.select(*key_columns, F.expr("true AS seen")), key_columns
    ).selectExpr(
        *key_columns,
        f"if(seen, {extracted_at_sql}, extracted_at) AS extracted_at",
        f"if(seen, '{UPDATE}', NULL) AS action",
    )
    existing_keys = prefilter_by_keys(staging, keys).select(*key_columns).distinct()
    new_keys = keys.rows.join(existing_keys, key_columns, "left_anti")
    return existing.union(
        new_keys.selectExpr(*key_columns, extracted_at_sql, f"'{INSERT}'")
    )
