"""Files that tasks write and read themselves in the cluster's shared folder."""

from __future__ import annotations

import re

import numpy as np
from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder's URI (a plain path is local to the cluster's shared mount)."""
    return fs.FileSystem.from_uri(re.sub(r"^s3a://", "s3://", re.sub(r"^file:/+", "file:///", uri)))


def read_array(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A whole flat file as an array: mapped into memory where the file system is a mount."""
    size = store.get_file_info(path).size
    if not size:
        return np.zeros(0, dtype=kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype=kind)
