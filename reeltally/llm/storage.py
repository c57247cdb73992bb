"""Direct file I/O from tasks, on a shared mount or any filesystem supported by Arrow."""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs


def is_mounted(location: str) -> bool:
    """Return whether the location is on a local or mounted filesystem."""
    return location.startswith(("file:", "/"))


@contextmanager
def create(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that failed or duplicate task attempts are safe."""
    file_system, path = _resolve_filesystem(location)
    directory, _, name = path.rpartition("/")
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(directory)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        yield file
    file_system.move(temp_path, path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for range reads."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


def read_buffer(location: str) -> pa.Buffer:
    """Return a whole file as a buffer, memory-mapped if it is on a local or mounted filesystem."""
    file = (
        pa.memory_map(_resolve_filesystem(location)[1])
        if is_mounted(location)
        else open_file(location)
    )
    with file:
        return file.read_buffer()


def write_arrays(location: str, named_arrays: dict) -> None:
    """Save named arrays and scalars, which must fit in memory, as one compressed file."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **named_arrays)
    with create(location) as file:
        file.write(buffer.getvalue())


def read_arrays(location: str) -> dict:
    """Load the arrays and scalars saved by ``write_arrays``."""
    with np.load(io.BytesIO(read_buffer(location))) as named_arrays:
        return {
            name: value if value.ndim else value.item()
            for name, value in named_arrays.items()
        }


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if is_mounted(location):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", location)
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", location))
