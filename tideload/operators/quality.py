"""Checks for constraints that Parquet does not enforce: row rules, unique keys and foreign keys."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.functions.keys import is_valid_key, format_value


@dataclass(frozen=True)
class QualityRule:
    """A condition on one column. As with a SQL CHECK, a row passes if the condition is null."""

    name: str
    column: str
    holds: Callable[[Column], Column]

    @property
    def broken(self) -> Column:
        return ~self.holds(F.col(self.column))


def not_null(name: str, column: str) -> QualityRule:
    return QualityRule(name, column, lambda value: value.isNotNull())


def max_length(name: str, column: str, max_code_points: int) -> QualityRule:
    return QualityRule(name, column, lambda value: F.length(value) <= max_code_points)


def one_of(name: str, column: str, allowed_values: Sequence[Any]) -> QualityRule:
    return QualityRule(name, column, lambda value: value.isin(*allowed_values))


def at_least(name: str, column: str, min_value: Any) -> QualityRule:
    return QualityRule(name, column, lambda value: value >= min_value)


def violates_any_rule(rules: Sequence[QualityRule]) -> Column:
    """Return a predicate that is true if a row violates any rule, otherwise false or null."""
    return reduce(operator.or_, (rule.broken for rule in rules), F.lit(False))


def find_constraint_violations(
    rows: DataFrame, rules: Sequence[QualityRule], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per violation with ``id_cols``, ``rule_name`` and the untruncated value."""
    dtypes = dict(rows.dtypes)
    violations = (
        F.when(
            rule.broken,
            F.struct(
                F.lit(rule.name).alias("rule_name"),
                format_value(F.col(rule.column), dtypes[rule.column]).alias(
                    "bad_value"
                ),
            ),
        )
        for rule in rules
    )
    invalid_df = rows.filter(violates_any_rule(rules))
    return invalid_df.select(*id_cols, F.inline(F.array_compact(F.array(*violations))))


def split_by_rules(
    rows: DataFrame, rules: Sequence[QualityRule]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid, listing each invalid row's ``broken_rules``."""
    is_invalid = violates_any_rule(rules)
    violated_rule_names = F.concat_ws(
        ",", *(F.when(rule.broken, rule.name) for rule in rules)
    )
    valid_df = rows.filter(~is_invalid.eqNullSafe(True))
    return valid_df, rows.filter(is_invalid).withColumn(
        "broken_rules", violated_rule_names
    )


def length_report(rows: DataFrame, lengths: Mapping[str, int]) -> DataFrame:
    """Compare the non-null values of string columns against their declared ``lengths``."""
    checks = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(declared_length).alias("declared_length"),
            F.count(column).alias("values_checked"),
            F.max(F.length(column)).alias("longest"),
            F.count_if(F.length(column) > declared_length).alias("too_long"),
        )
        for column, declared_length in lengths.items()
    )
    return rows.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))


def overlong_values(rows: DataFrame, lengths: Mapping[str, int]) -> DataFrame:
    """Return every ``value`` that exceeds its column's declared length, untruncated."""
    rules = [
        max_length(column, column, declared_length)
        for column, declared_length in lengths.items()
    ]
    return find_constraint_violations(rows, rules).toDF("column_name", "value")


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their total and distinct row counts.

    Keys containing a null are excluded. Exact duplicates are combined before the first shuffle,
    which partitions by all columns and so spreads a hot key across tasks.
    """
    return (
        rows.dropna(subset=list(keys))
        .groupBy(*rows.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter("row_count > 1")
    )


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
    """Count rows per foreign key that has no matching parent. Each input is a single key column."""
    ((_, data_type),) = child_df.dtypes
    key = F.col("orphan_key")
    return (
        child_df.toDF("orphan_key")
        .filter(is_valid_key(key, data_type))
        .groupBy(key)
        .agg(F.count("*").alias("row_count"))
        .join(parent_df.toDF("orphan_key"), "orphan_key", "left_anti")
        .withColumn("orphan_key", format_value(key, data_type))
    )
