"""Direct file I/O on shared storage from Spark tasks, using Arrow file systems.

Each task attempt writes to a unique file name and returns that name in its output rows. Spark
commits the rows of only one attempt, so partial files left by a lost executor are never read.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path or URI to an Arrow file system and path."""
    if re.match(r"(?!file:)\w+:/", path):
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
    return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)


def create(directory: str, prefix: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file in ``directory`` and return its name and output stream."""
    file_system, location = _resolve(directory)
    file_system.create_dir(location)
    name = f"{prefix}-{uuid.uuid4().hex[:16]}{suffix}"
    return name, file_system.open_output_stream(f"{location}/{name}", compression=None)


def open_random_access(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, location = _resolve(path)
    return file_system.open_input_file(location)


def map_into_memory(path: str) -> pa.Buffer:
    """Return a file's bytes, memory-mapped from mounted storage or fetched from a remote store."""
    file_system, location = _resolve(path)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with (
        pa.memory_map(location) if is_local else file_system.open_input_file(location)
    ) as file:
        return file.read_buffer()
