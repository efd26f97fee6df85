"""NumPy arrays as files in a shared folder: written once by tasks, memory-mapped by workers."""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import lru_cache

import numpy as np
import zstandard
from pyarrow import fs


def write_array(folder: str, name: str, values: np.ndarray) -> None:
    """Store ``values`` under ``name``. A task that runs twice writes the same bytes, so the first copy stays."""
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    part = f"{root}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values))
    if files.get_file_info(f"{root}/{name}").type == fs.FileType.NotFound:
        files.move(part, f"{root}/{name}")
    else:
        files.delete_file(part)


@lru_cache(maxsize=100_000)
def mapped_array(folder: str, name: str, dtype: str) -> np.ndarray:
    """The stored array, mapped into memory.

    A file on a remote store is first copied to an unnamed local file, which
    the system frees when the worker ends.
    """
    files, root = fs.FileSystem.from_uri(folder)
    path = f"{root}/{name}"
    if files.get_file_info(path).type == fs.FileType.NotFound:
        raise FileNotFoundError(path)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with tempfile.TemporaryFile() as copy, files.open_input_stream(path) as source:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        os.fsync(copy.fileno())
        return np.memmap(copy, dtype, "r")


def write_counts(folder: str, name: str, counts: np.ndarray) -> None:
    """Store counts in a byte each; those of 255 and more lie beside them, with their places."""
    write_array(folder, name, np.minimum(counts, 255).astype(np.uint8))
    large = np.flatnonzero(counts >= 255)
    write_array(folder, f"{name}-large", np.concatenate([large, counts[large]]).astype(np.int64))


def counts_at(folder: str, name: str, places: np.ndarray) -> np.ndarray:
    """The stored counts at ``places``."""
    counts = mapped_array(folder, name, "uint8")[places].astype(np.int64)
    large = np.flatnonzero(counts == 255)
    if len(large):
        where, stored = mapped_array(folder, f"{name}-large", "int64").reshape(2, -1)
        counts[large] = stored[np.searchsorted(where, places[large])]
    return counts


def pack(values: np.ndarray) -> bytes:
    """The bytes of ``values`` grouped by significance, which sorted or small integers make small, and compressed."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpack(data: memoryview | bytes, dtype: str) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T).view(dtype).ravel()
