"""Filesystem access for executor-side writers and readers (per-key JSON files, ZIP
archives, state versions), through ``pyarrow.fs`` so the same code reaches local disks,
HDFS and object stores by URI."""

from __future__ import annotations

import os
import uuid

from pyarrow import fs as pafs


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """``(filesystem, path)`` for a URI or a plain local path."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), os.path.abspath(uri)


def join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def ensure_dir(filesystem: pafs.FileSystem, path: str) -> None:
    filesystem.create_dir(path, recursive=True)


def write_atomic(filesystem: pafs.FileSystem, path: str, data: bytes) -> None:
    """Write ``data`` to ``path`` through a uniquely named temporary file and a rename, so
    a retried or concurrent attempt never leaves a partial file under the final name."""
    tmp = f"{path}.tmp-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(tmp) as out:
        out.write(data)
    filesystem.move(tmp, path)


def read_if_exists(filesystem: pafs.FileSystem, path: str) -> bytes | None:
    """File bytes, or None when there is no such file (a lookup by name, no listing)."""
    try:
        with filesystem.open_input_stream(path) as f:
            return f.read()
    except FileNotFoundError:
        return None


def exists(filesystem: pafs.FileSystem, path: str) -> bool:
    return filesystem.get_file_info(path).type != pafs.FileType.NotFound


def list_dirs(filesystem: pafs.FileSystem, path: str) -> list[str]:
    """Base names of the sub-folders of ``path`` (empty when it does not exist)."""
    info = filesystem.get_file_info(path)
    if info.type == pafs.FileType.NotFound:
        return []
    entries = filesystem.get_file_info(pafs.FileSelector(path, recursive=False))
    return sorted(e.base_name for e in entries if e.type == pafs.FileType.Directory)
