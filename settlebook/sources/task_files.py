"""Files that tasks stream to and from shared storage themselves."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem

from settlebook.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Schemes that only Hadoop uses, and what PyArrow calls the same stores.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def to_arrow_uri(uri: str) -> str:
    """A Hadoop URI in the form that PyArrow understands."""
    scheme, colon, rest = uri.partition(":")
    return _ARROW_SCHEMES.get(scheme, scheme) + colon + rest


class TaskFolder:
    """A folder as a task sees it, given its `SharedPath.uri`."""

    def __init__(self, uri: str):
        self._storage, self._folder = FileSystem.from_uri(to_arrow_uri(uri))

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """A stream whose bytes appear under `name` once the block has ended without an error."""
        path = f"{self._folder}/{name}"
        unfinished = f"{self._folder}/.{uuid.uuid4().hex}.part"
        if "/" in name:
            self._storage.create_dir(path.rpartition("/")[0])
        file = self._storage.open_output_stream(unfinished, None, buffer_size=1 << 20)
        try:
            with file:
                yield file
        except BaseException:
            self._storage.delete_file(unfinished)
            raise
        self._storage.move(unfinished, path)

    def files(self) -> Iterator[tuple[str, int]]:
        """The relative path and the size of each file, also of those in subfolders."""
        for entry in self._storage.get_file_info(
            FileSelector(self._folder, recursive=True)
        ):
            if entry.is_file:
                yield entry.path.removeprefix(self._folder).lstrip("/"), entry.size

    def open(self, name: str) -> pa.NativeFile:
        """A file for reading at any position."""
        return self._storage.open_input_file(f"{self._folder}/{name}")
