"""Read raw files from landing folders in batch or streaming mode."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from settlebook.session import run_concurrently, register_pickle_by_value
from settlebook.sources.sinks import claim, write_table
from settlebook.sources.storage import SharedPath, new_temp_folder
from settlebook.sources.tables import require_path
from settlebook.sources.task_files import TaskFolder

register_pickle_by_value(__name__)

# By default, a file stream ignores files modified more than a week before the newest one.
MAX_FILE_AGE = "36500d"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_PATH_SEGMENT_LENGTH = 200

# Hidden paths that Spark's readers skip, and Hadoop's checksum sidecar files.
_HIDDEN = re.compile(r"(^|/)(\.|_[^/=]*(/|\Z))|\._COPYING_(/|\Z)")
_CHECKSUM = re.compile(r"(^|/)\.[^/]+\.crc\Z")


@dataclass(frozen=True)
class Inbox:
    """A landing folder read as one row per file, with columns `source_file` and `content`.

    `source_file` is relative to the folder. Files whose names start with `.` or `_` are hidden
    and have null `content`, so a producer can upload under a hidden name and rename the file
    once it is complete. `escaped_names` is set by `unpack_archive`.
    """

    folder: str
    escaped_names: bool = False

    @classmethod
    def at(cls, folder: Inbox | str) -> Inbox:
        return folder if isinstance(folder, cls) else cls(str(folder))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, spark.read).union(self.passed_over(spark))

    def passed_over(self, spark: SparkSession) -> DataFrame:
        """Return the empty and hidden files that Spark's readers skip."""
        list_skipped = partial(
            _list_skipped_files, SharedPath(spark, self.folder).uri()
        )
        files_df = spark.range(1, numPartitions=1).mapInArrow(
            list_skipped, "name string, content binary"
        )
        return self._named(files_df, "name")

    def watch(self, spark: SparkSession, max_files_per_trigger: int) -> DataFrame:
        """Stream the folder's files, once per file name, excluding those in `passed_over`."""
        reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
        return self._load(spark, reader.option("maxFileAge", MAX_FILE_AGE))

    def _load(self, spark: SparkSession, reader) -> DataFrame:
        folder = (
            SharedPath(spark, require_path(spark, self.folder)).qualified().rstrip("/")
        )
        files_df = reader.load(
            folder, "binaryFile", _FILE_SCHEMA, recursiveFileLookup=True
        )
        return self._named(files_df, f"substr(path, {len(folder) + 2})")

    def _named(self, files_df: DataFrame, name_expr: str) -> DataFrame:
        if self.escaped_names:
            name_expr = f"url_decode(translate({name_expr}, '/@', ''))"
        return files_df.selectExpr(f"{name_expr} as source_file", "content")


def unpack_archive(files_df: DataFrame, folder: str | None = None) -> Inbox:
    """Restore a table of archived files (`source_file`, `content`) to a given or new folder."""
    folder = folder or new_temp_folder(files_df.sparkSession, "inbox")
    claim(files_df.sparkSession, folder)
    target = SharedPath(files_df.sparkSession, folder)
    target.make_folder()
    contents_df = files_df.selectExpr("source_file", "binary(content)")
    contents_df.mapInArrow(
        partial(_write_files, target.uri()), "source_file string"
    ).count()
    return Inbox(folder, escaped_names=True)


def _escape_file_name(name: str) -> str:
    """Encode a name as a relative path that stays inside the folder and is visible to Spark.

    The name is percent-encoded and split into short path segments. `@` and `/` then occur only as
    padding, so removing them and decoding restores the original name.
    """
    encoded = quote(name, safe=" ()").replace("._", ".%5F")
    offsets = range(0, len(encoded) or 1, _PATH_SEGMENT_LENGTH)
    return "@/".join(
        "@" + encoded[offset : offset + _PATH_SEGMENT_LENGTH] for offset in offsets
    )


def _list_skipped_files(
    uri: str, trigger: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _ in trigger:
        skipped = {
            name: None if _HIDDEN.search(name) else b""
            for name, size in TaskFolder(uri).files()
            if (not size or _HIDDEN.search(name)) and not _CHECKSUM.search(name)
        }
        columns = [
            pa.array(list(skipped), pa.string()),
            pa.array(skipped.values(), pa.binary()),
        ]
        yield pa.record_batch(columns, ["name", "content"])


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(uri)
    for batch in batches:
        for name, content in zip(*batch.columns):
            with folder.create(_escape_file_name(name.as_py())) as file:
                file.write(content.as_buffer())
        yield batch.select([0])


@dataclass(frozen=True)
class LoadResult:
    """The result of a file load: the parsed `rows` and the `rejected` files with a `reason`."""

    rows: DataFrame
    rejected: DataFrame

    def store(self, path: str) -> DataFrame:
        """Write the tables `path` and `<path>_rejected`, and return the rows read from `path`."""
        stored_df, _ = run_concurrently(
            self.rows.sparkSession,
            lambda: write_table(self.rows, path),
            lambda: write_table(self.rejected, f"{path}_rejected"),
        )
        return stored_df
