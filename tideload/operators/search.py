"""Per-row binary search over a bounded, sorted list of points, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def encode_point(point: Column | str) -> Column:
    """Serialize a struct to the JSON format that :meth:`SortedPoints.decode` expects."""
    return F.to_json(point, _LOSSLESS_JSON_OPTIONS)


@dataclass(frozen=True)
class SortedPoints:
    """A constant ``array`` of structs in ascending order, embedded in the query plan."""

    array: Column
    size: int

    @classmethod
    def decode(cls, points: Sequence[str], point_type: StructType) -> SortedPoints:
        """Parse points serialized by :func:`encode_point`. They must be in ascending order."""
        json_array = F.lit(f"[{','.join(points)}]")
        return cls(
            F.from_json(json_array, ArrayType(point_type), _LOSSLESS_JSON_OPTIONS),
            len(points),
        )

    @classmethod
    def of(cls, spark: SparkSession, points: pa.Table, schema_ddl: str) -> SortedPoints:
        """Build the points from an Arrow table in ascending order, with schema ``schema_ddl``.

        Uses a scalar subquery instead of a literal to keep the plan small for any number of points.
        """
        structs = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in points.columns], points.column_names
        )
        single_row_table = pa.table(
            {"points": pa.ListArray.from_arrays([0, len(structs)], structs)}
        )
        points_df = spark.createDataFrame(
            single_row_table, f"points array<struct<{schema_ddl}>>"
        )
        return cls(points_df.scalar(), len(structs))

    def count_up_to(
        self, df: DataFrame, value: Column, output_col: str, field: str = ""
    ) -> DataFrame:
        """Add ``output_col``: the number of points (or their ``field``) <= ``value``; 0 for null.

        The binary search is unrolled into one projection per step so that it runs in generated
        code. A lambda over the array would be interpreted, at several times the cost.
        """
        search_exprs = ["0 AS _found_0"]
        for step, bit in enumerate(reversed(range(self.size.bit_length()))):
            offset_col, stride = f"_found_{step}", 1 << bit
            point_sql = f"get(_points, {offset_col} + {stride - 1})" + (
                field and f".`{field}`"
            )
            search_exprs.append(
                f"{offset_col} + if({point_sql} <= _sought, {stride}, 0) AS _found_{step + 1}"
            )
        # explode() blocks predicate pushdown through the search steps, which would inline each
        # step's expression twice into the next.
        result = F.expr(f"explode(array(_found_{len(search_exprs) - 1}))").alias(
            output_col
        )
        search_df = df.withColumns({"_points": self.array, "_sought": value})
        return search_df.selectExpr("*", *search_exprs).select(*df.columns, result)
