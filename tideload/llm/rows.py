"""Shared input handling for operators: duplicate ids and passthrough columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tideload.operators.joins import store


def extend(
    df: DataFrame,
    inputs: Mapping[str, Column],
    transform: Callable[[DataFrame], DataFrame],
    outputs: Sequence[str] = (),
) -> DataFrame:
    """Append the ``outputs`` columns that ``transform`` computes from the named ``inputs``.

    Existing columns pass through under temporary aliases to avoid name collisions with those that
    ``transform`` uses. Existing columns with the output names are replaced.
    """
    aliases = [f"carried_{position}" for position in range(len(df.columns))]
    output_names = {name.lower() for name in outputs}
    passthrough = {
        alias: name
        for alias, name in zip(aliases, df.columns)
        if name.lower() not in output_names
    }
    staged = (
        df.select("*", *inputs.values())
        .toDF(*aliases, *inputs)
        .select(*passthrough, *inputs)
    )
    return (
        transform(staged)
        .select(*passthrough, *outputs)
        .toDF(*passthrough.values(), *outputs)
    )


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Deterministically keep one row per id, plus all rows with a null id.

    Full rows are shuffled only for duplicate ids; otherwise only the ids are shuffled.
    """
    ids = df.select(F.col(id_column).alias("id")).dropna()
    duplicate_ids = store(ids.groupBy("id").count().filter("count > 1").select("id"))
    if not duplicate_ids.count:
        return df

    def drop_duplicates(staged: DataFrame) -> DataFrame:
        row = F.struct(*staged.columns)
        duplicate_groups = staged.join(
            duplicate_ids.join_side, "id", "left_semi"
        ).groupBy("id")
        deduplicated = duplicate_groups.agg(
            F.min_by(row, F.sha2(F.to_json(row), 256)).alias("row")
        )
        non_duplicates = staged.join(duplicate_ids.join_side, "id", "left_anti")
        return non_duplicates.unionByName(deduplicated.select("row.*"))

    return extend(df, {"id": F.col(id_column)}, drop_duplicates)


def integer_id(df: DataFrame, id_column: str) -> Column:
    """Return the id column as a bigint named ``id``, failing fast on non-integer types."""
    data_type = df.select(id_column).schema[0].dataType
    if (
        not isinstance(data_type, IntegralType)
        and getattr(data_type, "scale", None) != 0
    ):
        hint = f"derive one first, for example as xxhash64({id_column})"
        raise TypeError(
            f"{id_column} is {data_type.simpleString()}, but ids must be integers; {hint}"
        )
    return F.col(id_column).cast("bigint").alias("id")


def select_rows_with_id(df: DataFrame, id_column: str, **columns: Column) -> DataFrame:
    """Select the :func:`integer_id` followed by the given columns, dropping rows with a null id."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return df.select(integer_id(df, id_column), *aliased_columns).dropna(subset="id")


def sanitize_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD so that Python can decode the text."""
    return F.make_valid_utf8(text.cast("string"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; in a lambda, Spark recomputes it per use."""
    return F.transform(F.array(value), func)[0]
