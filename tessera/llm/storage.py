"""Files that tasks write on the cluster's shared storage."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or of a plain absolute path."""
    if uri.startswith("file:"):
        uri = "file://" + uri.removeprefix("file:").removeprefix("//")
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(uri: str) -> Iterator[NativeFile]:
    """Write a file that appears under its name only once it is complete.

    A task that is run again writes the same content and takes the name over,
    so readers never meet half a file.
    """
    system, path = file_system(uri)
    folder, name = os.path.split(path)
    system.create_dir(folder, recursive=True)
    part = f"{folder}/_{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        yield out
    system.move(part, path)
