"""Binary files in a folder that every executor shares.

Paths are URIs or absolute paths, so the same code writes to a mounted folder or to
an object store.  A file is written under a temporary name and then moved, so a
reader never sees half a file and a repeated task leaves the same file behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """A file that gets its final name only when it is complete."""
    store, path = locate(uri)
    folder, _, name = path.rpartition("/")
    store.create_dir(folder, recursive=True)
    unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished, compression=None) as out:
        yield out
    store.move(unfinished, path)


def open_mapped(uri: str) -> pa.NativeFile:
    """Memory-mapped where the folder is mounted, ranged reads elsewhere."""
    store, path = locate(uri)
    if isinstance(store, fs.LocalFileSystem):
        return pa.memory_map(path)
    return store.open_input_file(path)
