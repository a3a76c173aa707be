"""Numpy arrays in a folder that all machines share, mapped into memory by the tasks that read them."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyarrow import fs


def save(folder: str, **arrays: np.ndarray) -> str:
    """Write the arrays one after another into a new file; the returned line tells where each lies.

    A repeated task writes another file, and readers only learn of the one whose line they got.
    """
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    name, at, parts = f"{uuid.uuid4().hex}.bin", 0, []
    with store.open_output_stream(f"{base}/{name}") as out:
        for key, values in arrays.items():
            data = np.ascontiguousarray(values).tobytes()
            out.write(data + bytes(-len(data) % 8))
            parts.append(f"{key}:{values.dtype.str}:{at}:{len(values)}")
            at += len(data) + -len(data) % 8
    return " ".join([f"{folder}/{name}", *parts])


def load(line: str) -> dict[str, np.ndarray]:
    """The arrays of one file, mapped rather than read; a remote file is first copied to a nameless local one."""
    path, *parts = line.split(" ")
    store, name = fs.FileSystem.from_uri(path)
    if isinstance(store, fs.LocalFileSystem):
        file = open(name, "rb")
    else:
        file = tempfile.TemporaryFile()
        with store.open_input_stream(name) as source:
            while piece := source.read(1 << 24):
                file.write(piece)
        file.flush()
    with file:
        size = file.seek(0, 2)
        whole = np.memmap(file, np.uint8, "r") if size else np.zeros(0, np.uint8)
    out = {}
    for part in parts:
        key, kind, at, length = part.split(":")
        kind = np.dtype(kind)
        out[key] = whole[int(at):int(at) + int(length) * kind.itemsize].view(kind)
    return out
