"""Write results as Parquet tables and update them incrementally.

Existing output is overwritten only by Spark's own writers, and only in folders that a job has
reserved with `claim`.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from settlebook.sources.storage import SharedPath
from settlebook.sources.tables import column_names

PARTS_PER_MERGE = 8

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def publish_view(rows: DataFrame, name: str) -> DataFrame:
    """Create or replace a session-scoped temporary view and return it."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def publish_table(rows: DataFrame, name: str) -> DataFrame:
    """Save `rows` as a catalog table and return it. Fail if it exists with different columns."""
    spark = rows.sparkSession
    if spark.catalog.tableExists(name) and spark.table(name).columns != rows.columns:
        raise FileExistsError(
            f"the table {name} exists and is not the output of an earlier run"
        )
    rows.write.saveAsTable(name, "parquet", "overwrite")
    return spark.table(
        name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"
    )


def claim(spark: SparkSession, path: str) -> None:
    """Reserve `path` for job output that later runs may overwrite.

    A non-empty, unclaimed folder is rejected so that a wrong output path cannot cause data loss.
    The marker file is stored next to the folder so that it survives overwrites.
    """
    parent, name = posixpath.split(str(path).rstrip("/"))
    marker = SharedPath(spark, posixpath.join(parent, f".{name}.settlebook"))
    if not marker.exists():
        if SharedPath(spark, path).children():
            raise FileExistsError(
                f"{path} is not empty and is not the output of an earlier run"
            )
        marker.touch()


def claim_and_clear(spark: SparkSession, path: str) -> None:
    """Reserve a folder with `claim` and clear any previous output."""
    claim(spark, path)
    if SharedPath(spark, path).children():
        empty_writer = (
            spark.range(0, numPartitions=1).selectExpr("id", "id as part").write
        )
        options = {"partitionOverwriteMode": "STATIC", _SUCCESS_MARKER_CONF: "false"}
        empty_writer.options(**options).parquet(path, "overwrite", "part")
    SharedPath(spark, path).make_folder()


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str | int
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and read it back."""
    spark = rows.sparkSession
    claim(spark, path)
    writer = (
        _repartition_for_write(rows, partition_by)
        .write.mode("overwrite")
        .partitionBy(*partition_by)
    )
    writer.options(partitionOverwriteMode="STATIC", **options).parquet(path)
    SharedPath(spark, f"{path}/_SUCCESS").touch()
    return read_output_table(spark, path, rows.schema)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `write_table` finished writing the table at `path`."""
    return SharedPath(spark, f"{path}/_SUCCESS").exists()


def read_output_table(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read an output table with all columns, including partition columns, in schema order."""
    names = column_names(schema) if isinstance(schema, str) else schema.names
    return (
        spark.read.schema(schema)
        .parquet(path)
        .selectExpr(*(f"`{name}`" for name in names))
    )


def get_partition_values(rows: DataFrame, column: str) -> list[str]:
    """Collect the distinct values of a low-cardinality date or bucket column as strings."""
    values_df = rows.select(column).distinct().selectExpr(f"string({column})")
    return sorted(row[0] for row in values_df.collect())


def filter_partitions(rows: DataFrame, column: str, values: Collection) -> DataFrame:
    """Filter to the given dates or bucket numbers with a predicate that can be pushed down."""
    data_type = rows.schema[column].dataType.simpleString()
    literals = ", ".join(f"cast('{value}' as {data_type})" for value in values)
    return rows.filter(f"{column} in ({literals})" if values else "false")


def _repartition_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns, splitting skewed partitions across tasks."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


@dataclass(frozen=True)
class Progress:
    """Track a job's completed steps as empty marker files in a folder."""

    spark: SparkSession
    folder: str

    def finished(self) -> list[str]:
        return SharedPath(self.spark, self.folder).children()

    def record(self, step: str) -> None:
        SharedPath(self.spark, f"{self.folder}/{step}").touch()


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table that is updated a few partitions at a time.

    All updates are idempotent and safe to retry after an interruption. The partition column must
    be a non-null date or integer.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str

    @property
    def progress(self) -> Progress:
        return Progress(self.spark, f"{self.path}/_progress")

    def read(self) -> DataFrame:
        SharedPath(self.spark, self.path).make_folder()
        return read_output_table(self.spark, self.path, self.schema)

    def partitions(self) -> list[str]:
        """Return the existing partition values as strings."""
        prefix = f"{self.partition}="
        names = SharedPath(self.spark, self.path).children()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def replace_partitions(self, rows: DataFrame, values: Collection) -> None:
        """Overwrite the partitions in `values` with `rows`, clearing any that receive no rows."""
        partitions_to_clear = set(map(str, values)).intersection(self.partitions())
        if partitions_to_clear:
            partitions_to_clear -= set(get_partition_values(rows, self.partition))
        self._overwrite_filled(rows)
        self._overwrite_empty(partitions_to_clear)

    def upsert(
        self, updates_df: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by `updates_df` with `merge(existing_df, updates_df)`.

        Partition overwrites are not atomic and replace the only copy of the existing rows, so
        the merged rows are written to a staging table first. If applying them is interrupted,
        the next call finishes doing so before it reads the table.
        """
        self._apply_staged()
        if affected_partitions := get_partition_values(updates_df, self.partition):
            existing_df = filter_partitions(
                self.read(), self.partition, affected_partitions
            )
            write_table(merge(existing_df, updates_df), self._staging)
            self._apply_staged()

    @property
    def _staging(self) -> str:
        return f"{self.path}_staged"

    def _apply_staged(self) -> None:
        applied_marker = SharedPath(self.spark, f"{self._staging}/_APPLIED")
        if is_complete(self.spark, self._staging) and not applied_marker.exists():
            self._overwrite_filled(
                read_output_table(self.spark, self._staging, self.schema)
            )
            applied_marker.touch()

    def _overwrite_filled(self, rows: DataFrame) -> None:
        claim(self.spark, self.path)
        writer = _repartition_for_write(rows, [self.partition]).write.partitionBy(
            self.partition
        )
        writer.option("partitionOverwriteMode", "DYNAMIC").parquet(
            self.path, mode="overwrite"
        )

    def _overwrite_empty(self, values: Collection) -> None:
        """Clear partitions explicitly, since dynamic overwrite skips those with no new rows."""
        for value in values:
            empty_df = (
                self.spark.createDataFrame([], self.schema)
                .limit(0)
                .drop(self.partition)
            )
            empty_df.write.parquet(
                f"{self.path}/{self.partition}={value}", mode="overwrite"
            )


@dataclass(frozen=True)
class AppendedTable:
    """A table with one folder per increment, which makes appends idempotent.

    `compact` uses `merge` to combine every `PARTS_PER_MERGE` folders at one level into a single
    folder at the next, so folder count and write amplification grow logarithmically with the
    number of increments. Files are sorted by the date column `sort_by` to enable data skipping.
    If `gather_dates` is false, appends sort within existing partitions to avoid a shuffle, and
    only `compact` clusters rows by date.
    """

    spark: SparkSession
    path: str
    schema: str
    sort_by: str | None = None
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    gather_dates: bool = True

    def append(self, rows: DataFrame, increment: int) -> DataFrame:
        """Write an increment, conformed to the table schema, and read it back."""
        claim(self.spark, f"{self.path}/level=0")
        return self._write(rows, 0, increment)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those preceding the current increment, given as `before`."""
        return self._read(
            [part for part in self._parts() if before is None or part[1] < before]
        )

    def next_increment(self) -> int:
        """Return the last fully written increment number plus one, or 0 if there is none."""
        return max(
            (last_increment + 1 for _, last_increment in self._parts()), default=0
        )

    def compact(self, increment: int) -> None:
        """Run any compaction due before `increment` is read or written. Safe to retry."""
        level = 0
        while increment and increment % PARTS_PER_MERGE ** (level + 1) == 0:
            level += 1
        if parts_to_merge := [
            part for part in self._parts() if part[0] < level and part[1] < increment
        ]:
            claim(self.spark, f"{self.path}/level={level}")
            self._write(self.merge(self._read(parts_to_merge)), level, increment - 1)
        for compacted_level in range(level):
            claim_and_clear(self.spark, f"{self.path}/level={compacted_level}")

    def _parts(self) -> list[tuple[int, int]]:
        """List (level, last increment) for complete folders not superseded by a higher level."""
        parts = []
        for level in reversed(self._numbers(self.path, "level=")):
            for last_increment in self._numbers(
                f"{self.path}/level={level}", "increment="
            ):
                is_new = not parts or last_increment > parts[-1][1]
                if is_new and is_complete(
                    self.spark, self._folder(level, last_increment)
                ):
                    parts.append((level, last_increment))
        return parts

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        names = SharedPath(self.spark, folder).children()
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def _folder(self, level: int, last_increment: int) -> str:
        return f"{self.path}/level={level}/increment={last_increment}"

    def _read(self, parts: list[tuple[int, int]]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(self._folder(*p) for p in parts)
        )

    def _write(self, rows: DataFrame, level: int, last_increment: int) -> DataFrame:
        rows = rows.to(StructType.fromDDL(self.schema))
        if self.sort_by:
            if level or self.gather_dates:
                rows = _repartition_for_write(rows, [self.sort_by])
            rows = rows.sortWithinPartitions(self.sort_by)
        return write_table(rows, self._folder(level, last_increment))
