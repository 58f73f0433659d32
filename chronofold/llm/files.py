"""Binary files that tasks write and read in a shared folder.

A task that is run again writes a file of its own; only the names that successful tasks
return are ever read, so lost executors leave no doubtful data behind.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def _place(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def create(folder: str, suffix: str):
    """A new file's path and its open stream; the folder is made if needed."""
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    system, place = _place(path)
    system.create_dir(place.rsplit("/", 1)[0], recursive=True)
    return path, system.open_output_stream(place)


def open_stream(path: str):
    system, place = _place(path)
    return system.open_input_stream(place, buffer_size=1 << 20)


def open_random(path: str):
    system, place = _place(path)
    return system.open_input_file(place)
