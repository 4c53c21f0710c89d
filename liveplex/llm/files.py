"""Binary files in any store that pyarrow knows: local, S3, GCS, HDFS, Azure."""

from __future__ import annotations

import re

from pyarrow import NativeFile, fs


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", uri)))


def create(uri: str) -> NativeFile:
    """Open a new file for writing, with the folders above it."""
    store, path = _resolve(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path)


def open_ranges(uri: str) -> NativeFile:
    """Open a file for reading at any place."""
    store, path = _resolve(uri)
    return store.open_input_file(path)


class Ahead:
    """Reads ranges of a file through one buffer, so that neighbours cost one request."""

    def __init__(self, file: NativeFile, size: int = 4 << 20):
        self.file, self.size, self.at, self.data = file, size, 0, b""

    def read(self, at: int, length: int) -> bytes:
        if at < self.at or at + length > self.at + len(self.data):
            self.at, self.data = at, self.file.read_at(max(length, self.size), at)
        return self.data[at - self.at:at - self.at + length]
