"""A Parquet archive partitioned into one directory per calendar day."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.sources.files import Folder
from tideload.sources.layouts import gather
from tideload.sources.tables import Table

# Partition directory name format (dd-MM-yyyy), and the directory for rows with a null timestamp.
DAY_FORMAT = "%d-%m-%Y"
UNDATED = "undated"

_DELIVERY = "delivery-"


@dataclass(frozen=True)
class ArchiveReport:
    """Names of the daily partitions that a call created, or skipped because they already exist."""

    created: tuple[str, ...]
    skipped: tuple[str, ...]


class DayArchive:
    """An archive of ``table`` under ``<root>/<day>/``, partitioned by the date of ``time_column``.

    Spark writes all days to a hidden staging directory in one job, and each completed partition
    is then renamed into place. An existing partition is therefore never partially written.
    """

    def __init__(self, spark: SparkSession, root: str, table: Table, time_column: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.table = table
        self._day = F.col(time_column).cast("date")
        if not self.folder.exists():
            raise FileNotFoundError(f"the archive folder {root} does not exist")

    def add_missing_days(self, rows: DataFrame) -> ArchiveReport:
        """Archive the days in ``rows`` that have no partition yet, skipping existing partitions."""
        days = {day for (day,) in rows.select(self._day).distinct().collect()}
        archived = set(self.folder.names())
        missing_days = {day for day in days if _format_folder_name(day) not in archived}
        staged = (
            self._write(rows.filter(self._falls_on(missing_days)))
            if missing_days
            else {}
        )
        created = {
            name for name, path in staged.items() if self.folder.move(path, name)
        }
        skipped = set(map(_format_folder_name, days)) - created
        return ArchiveReport(tuple(sorted(created)), tuple(sorted(skipped)))

    def add_delivery(self, rows: DataFrame, delivery_id: str) -> None:
        """Append rows to new or existing daily partitions, in a subdirectory for ``delivery_id``.

        Retries are idempotent: they only add the days that an earlier attempt did not commit.
        """
        for day, staged_path in self._write(rows).items():
            self.folder.move(staged_path, f"{day}/{_DELIVERY}{delivery_id}")

    def read(self) -> DataFrame:
        """Read all archived rows, adding the partition directory name as ``folder_day``."""
        reader = self.spark.read.schema(self.table.ddl)
        parent, grandparent = (
            F.substring_index(
                F.substring_index("_metadata.file_path", "/", -depth), "/", 1
            )
            for depth in (2, 3)
        )
        day = F.when(parent.startswith(_DELIVERY), grandparent).otherwise(parent)
        df = reader.parquet(self.folder.path, recursiveFileLookup=True)
        return df.withColumn("folder_day", day)

    def _falls_on(self, days: set[date | None]) -> Column:
        """Build a predicate matching ``days``, with a lower bound so the scan skips older files."""
        dates = sorted(filter(None, days))
        predicate = (
            (self._day >= dates[0]) & self._day.isin(dates) if dates else F.lit(False)
        )
        return predicate | self._day.isNull() if None in days else predicate

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Stage rows, splitting large days across tasks, and return each day's staging path."""
        staging_dir = f"_unfinished/{uuid.uuid4().hex}"
        dated_df = self.table.conform(rows).withColumn("folder_day", self._day)
        gather(dated_df, "folder_day").write.parquet(
            self.folder / staging_dir, partitionBy="folder_day"
        )
        return {
            _format_folder_name(_parse_partition_date(part)): f"{staging_dir}/{part}"
            for part in self.folder.names(staging_dir)
        }


def _format_folder_name(day: date | None) -> str:
    return day.strftime(DAY_FORMAT) if day else UNDATED


def _parse_partition_date(partition: str) -> date | None:
    value = partition.partition("=")[2]
    return date.fromisoformat(value) if value[0].isdigit() else None
