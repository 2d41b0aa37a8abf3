"""Temporary folders and tables on storage shared by all executors.

All intermediate results are stored under `spark.checkpoint.dir` so that they survive
executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_temp_tables: ContextVar[list[SharedPath]] = ContextVar("working tables")


class SharedPath:
    """A path on any Hadoop-compatible file system, for listing folders and creating markers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the absolute URI with special characters escaped."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty marker file unless it exists."""
        self._fs.createNewFile(self._path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="settlebook-"))
    return sc.getCheckpointDir()


def new_temp_folder(spark: SparkSession, label: str) -> str:
    """Return a unique temporary folder path on shared storage."""
    return f"{_get_shared_root(spark)}/settlebook/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return `output` if provided, otherwise a new temporary folder path for the job."""
    return str(output).rstrip("/") if output else new_temp_folder(spark, job_name)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back.

    This truncates the lineage like `checkpoint()`, but allows downstream column pruning and gives
    the optimizer accurate sizes for choosing between broadcast and shuffle joins. The table is
    deleted when the enclosing `working_tables` block exits, or otherwise on application exit.
    """
    spark = rows.sparkSession
    path = new_temp_folder(spark, label)
    # Disable dictionary encoding so that the on-disk size approximates the in-memory size.
    rows.write.option("parquet.enable.dictionary", False).parquet(path)
    table_path = SharedPath(spark, path)
    table_path._fs.deleteOnExit(table_path._path)
    _scoped_temp_tables.get([]).append(table_path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def working_tables() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """On exit, delete the temporary tables that `materialize` wrote inside the block.

    Intended for loops and long-running applications. Results must be saved inside the block, for
    example with the yielded function, a variant of `materialize` whose tables outlive the block.
    """
    temp_tables: list[SharedPath] = []
    outer_context = copy_context()
    token = _scoped_temp_tables.set(temp_tables)
    try:
        yield lambda rows, label: outer_context.copy().run(materialize, rows, label)
    finally:
        _scoped_temp_tables.reset(token)
        for table in temp_tables:
            table._fs.delete(table._path, True)
            table._fs.cancelDeleteOnExit(table._path)
