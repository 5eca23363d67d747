"""Range-clustered tables: each file covers one key range, tracked in a small min/max index.

The index is a plain Parquet bounds table with one row per file, which Spark aggregates from the
files as they are written. Tasks look up keys in the bounds by binary search, so a read or merge
opens only the files that may contain its keys. Attached or appended directories are unindexed
(``loose``): every read includes them, and the next merge clusters them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.operators.search import SortedPoints
from tideload.session import get_shuffle_parallelism
from tideload.sources.tables import Table

BOUNDS_SUFFIX = ".key-bounds"
# The column used to repartition rows into one task per output file.
FILE_COLUMN = "_file"

SAMPLES_PER_FILE = 128
MAX_SAMPLES = 1 << 22
# Sorts after every row with the same key.
BOUNDARY_TIEBREAKER = 2**63 - 1


def resolve_data_paths(spark: SparkSession, folders: Sequence[str]) -> list[str]:
    """Return the data paths for ``folders``, expanding bounds tables into the files they list."""
    bounds_folders, unindexed_folders = _split_bounds_and_data_folders(folders)
    indexed_files = (
        spark.read.schema("file string").parquet(*bounds_folders).collect()
        if bounds_folders
        else []
    )
    return [file for (file,) in indexed_files] + unindexed_folders


class KeyRangeIndex:
    """A key-ordered index of the files of a clustered ``table`` stored in ``folders``.

    Null keys sort first. Adjacent files overlap on at most one key, and only if it has
    duplicates, so that a hot key can span any number of files.
    """

    def __init__(self, spark: SparkSession, table: Table, folders: Sequence[str] = ()):
        self.spark = spark
        self.table = table
        self.key = table.clustering.key
        self.key_type = key_type = table.columns[self.key]
        self.bounds = Table(
            "bounds", dict(file="string", rows="bigint", low=key_type, high=key_type)
        )
        self.bounds_folders, self.loose = _split_bounds_and_data_folders(folders)

    @cached_property
    def files(self) -> pa.Table:
        """The bounds table, collected to the driver; no larger than Spark's own file listing."""
        if not self.bounds_folders:
            return self.bounds.to_arrow([])
        bounds_df = self.bounds.read(self.spark, self.bounds_folders)
        files = _sort_ascending(bounds_df.toArrow(), "low", "high")
        if pc.any(pc.greater(files["high"][:-1], files["low"][1:])).as_py():
            raise ValueError(
                f"the files of {self.table.name} overlap; rewrite it to sort them"
            )
        return files

    def rows_near(self, keys_df: DataFrame) -> DataFrame:
        """Read only the files that may contain a key in ``keys_df``."""
        return self._read({index for span in self._locate(keys_df) for index in span})

    def plan_rewrite(self, delta_df: DataFrame, row_count: int) -> RewritePlan:
        """Plan the file rewrites needed to upsert ``row_count`` new or changed rows.

        Every file whose range contains a key in ``delta_df`` is rewritten. Keys between two files,
        or beyond the last, go to new files and are compacted with any adjacent file under half the
        target size. This prevents small loads from accumulating small files.
        """
        incoming_df = delta_df.select(self.key, *self.table.clustering.then_by)
        keys_df = incoming_df.select(self.key)
        if self.loose:
            unindexed_df = self._read([])
            keys_df = keys_df.union(unindexed_df.select(self.key))
            row_count = row_count + unindexed_df.count()
        file_row_counts = self.files["rows"].to_pylist()
        rows_per_file = self.table.clustering.file_rows(
            sum(file_row_counts) + row_count, get_shuffle_parallelism(self.spark)
        )

        spans = self._locate(keys_df)
        affected_files = set()
        for span in spans:
            adjacent_files = range(
                max(span.start - 1, 0), min(span.start + 1, len(file_row_counts))
            )
            affected_files.update(
                span
                or (i for i in adjacent_files if 2 * file_row_counts[i] < rows_per_file)
            )
        existing_df = self._read(affected_files)
        retained_files = set(range(len(file_row_counts))) - affected_files

        # Add fixed boundaries so that a new file's key range never spans a retained file.
        next_files = {span.stop for span in spans} | {
            index + 1 for index in affected_files
        }
        lower_bounds = self._take(next_files & retained_files)["low"]
        split_points = pa.table(
            {
                "key": lower_bounds,
                "tie": pa.repeat(BOUNDARY_TIEBREAKER, len(lower_bounds)),
            }
        )
        row_count += sum(file_row_counts[index] for index in affected_files)
        if round(row_count / rows_per_file) > 1:
            combined_df = existing_df.select(incoming_df.columns).union(incoming_df)
            split_points = self._with_even_cuts(
                split_points, combined_df, row_count, rows_per_file
            )
        return RewritePlan(self, existing_df, split_points, self._take(retained_files))

    def place(self) -> Column:
        """Build a row's sort key: the clustering key, then a hash tiebreaker for equal keys."""
        then_by = ", ".join(f"`{name}`" for name in self.table.clustering.then_by)
        tiebreaker = f"shiftright(xxhash64({then_by}), 1)" if then_by else "0L"
        return F.expr(
            f"struct(CAST(`{self.key}` AS {self.key_type}) AS key, {tiebreaker} AS tie)"
        )

    def _locate(self, keys_df: DataFrame) -> list[range]:
        """Return the distinct spans of file indices covering each key, empty for an unmatched key.

        With a single file the lookup is skipped, since reading the file costs no more.
        """
        if self.files.num_rows < 2:
            return [range(self.files.num_rows)]
        # A key sorts after an equal lower bound and before an equal upper bound.
        search_key = F.expr(
            f"struct(try_cast(`{self.key}` AS {self.key_type}) AS key, 0L AS side)"
        )
        endpoints = {
            bound: pc.make_struct(self.files[bound], side, field_names=["key", "side"])
            for side, bound in enumerate(("low", "high"))
        }
        endpoint_type = f"struct<key {self.key_type}, side bigint>"
        points = SortedPoints.of(
            self.spark,
            pa.table(endpoints),
            f"low {endpoint_type}, high {endpoint_type}",
        )
        spans_df = points.count_up_to(
            keys_df.select(self.key), search_key, "_first", field="high"
        )
        spans_df = points.count_up_to(spans_df, search_key, "_stop", field="low")
        return [
            range(*span)
            for span in spans_df.select("_first", "_stop").distinct().collect()
        ]

    def _with_even_cuts(
        self, boundaries: pa.Table, df: DataFrame, row_count: int, rows_per_file: int
    ) -> pa.Table:
        """Add split points from a bounded sample to divide rows evenly between ``boundaries``."""
        sample_interval = max(
            rows_per_file // SAMPLES_PER_FILE, row_count // MAX_SAMPLES + 1
        )
        sort_keys_df = df.select(self.place().alias("place"))
        sample = (
            sort_keys_df.filter(f"pmod(xxhash64(place), {sample_interval}) = 0")
            .select("place.*")
            .toArrow()
        )
        # Deduplicate: an updated row is sampled from both the existing and the incoming data.
        sample = sample.group_by(["key", "tie"]).aggregate([]).cast(boundaries.schema)
        candidates = _sort_ascending(
            pa.concat_tables([boundaries, sample]), "key", "tie"
        )

        is_boundary = pc.equal(candidates["tie"].combine_chunks(), BOUNDARY_TIEBREAKER)
        split_indices = pc.indices_nonzero(is_boundary).to_pylist()
        for boundary, next_boundary in pairwise([-1, *split_indices, len(candidates)]):
            segment = range(boundary + 1, next_boundary)
            num_files = round(len(segment) * sample_interval / rows_per_file)
            split_indices += (
                segment[len(segment) * i // num_files] for i in range(1, num_files)
            )
        return _take(candidates, set(split_indices))

    def _take(self, file_indices: Iterable[int]) -> pa.Table:
        return _take(self.files, file_indices)

    def _read(self, file_indices: Iterable[int]) -> DataFrame:
        return self.table.read(
            self.spark, self._take(file_indices)["file"].to_pylist() + self.loose
        )


@dataclass(frozen=True)
class RewritePlan:
    """The existing rows to rewrite (``stored``), the split points between the output files
    (``cuts``), and the bounds of the retained files (``kept``)."""

    ranges: KeyRangeIndex
    stored: DataFrame
    cuts: pa.Table
    kept: pa.Table

    def deal(self, df: DataFrame) -> DataFrame:
        """Add ``FILE_COLUMN`` and repartition the rows into one task per output file."""
        if not self.cuts.num_rows:
            return df.coalesce(1).selectExpr("*", f"0 AS {FILE_COLUMN}")
        assigned_df = self._points.count_up_to(df, self.ranges.place(), FILE_COLUMN)
        return assigned_df.repartitionById(self.cuts.num_rows + 1, FILE_COLUMN)

    def in_order(self, partitioned_df: DataFrame) -> DataFrame:
        """Sort the output of :meth:`deal`, or a join of it on ``FILE_COLUMN``, for writing."""
        # Spark preserves the partitioning of co-partitioned join inputs, unless they have only one.
        partitioned_df = (
            partitioned_df if self.cuts.num_rows else partitioned_df.coalesce(1)
        )
        return partitioned_df.sortWithinPartitions(self.ranges.key)

    def write_bounds(self, output_folders: Sequence[str], path: str) -> str:
        """Write the bounds table for the retained files and ``output_folders``; return its path."""
        range_index = self.ranges
        key = f"`{self.ranges.key}`"
        bounds_df = range_index.spark.createDataFrame(self.kept, range_index.bounds.ddl)
        for folder in output_folders:
            by_file = range_index.table.read(range_index.spark, [folder]).groupBy(
                "_metadata.file_name"
            )
            stats_df = by_file.agg(
                F.expr("count(*) AS rows"),
                F.expr(f"if(count({key}) < count(*), NULL, min({key})) AS low"),
                F.expr(f"max({key}) AS high"),
            )
            file_path = F.concat(F.lit(f"{folder}/"), "file_name")
            bounds_df = bounds_df.union(
                stats_df.select(file_path, "rows", "low", "high")
            )
        bounds_df.coalesce(1).write.parquet(path + BOUNDS_SUFFIX)
        return path + BOUNDS_SUFFIX

    @cached_property
    def _points(self) -> SortedPoints:
        schema = f"key {self.ranges.key_type}, tie bigint"
        return SortedPoints.of(self.ranges.spark, self.cuts, schema)


def _split_bounds_and_data_folders(
    folders: Sequence[str],
) -> tuple[list[str], list[str]]:
    bounds_folders = [folder for folder in folders if folder.endswith(BOUNDS_SUFFIX)]
    return bounds_folders, [
        folder for folder in folders if folder not in bounds_folders
    ]


def _sort_ascending(arrow_table: pa.Table, *columns: str) -> pa.Table:
    return arrow_table.sort_by(
        [(name, "ascending") for name in columns], null_placement="at_start"
    )


def _take(arrow_table: pa.Table, indices: Iterable[int]) -> pa.Table:
    return arrow_table.take(pa.array(sorted(indices), pa.int64()))
