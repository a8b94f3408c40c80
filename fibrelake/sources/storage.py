"""File-system access shared by the driver and Python tasks.

Paths may be plain local paths or URIs (``file://``, ``s3://``, ``gs://``,
``hdfs://``, ``abfs://``); ``pyarrow.fs`` resolves them, so the same code
lands files on a laptop and on a cluster's shared storage.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyarrow import fs as pafs
from pyspark.sql import SparkSession


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system holding ``path`` and the path within it."""
    if "://" in path and not path.startswith("file://"):
        return pafs.FileSystem.from_uri(path)
    if path.startswith("file://"):
        path = path[len("file://"):]
    return pafs.LocalFileSystem(), os.path.abspath(path)


def join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def exists(path: str) -> bool:
    fs, p = filesystem(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def is_dir(path: str) -> bool:
    fs, p = filesystem(path)
    return fs.get_file_info(p).type == pafs.FileType.Directory


def make_dirs(path: str) -> None:
    fs, p = filesystem(path)
    fs.create_dir(p, recursive=True)


def list_dir(path: str) -> list[tuple[str, bool]]:
    """Direct children of a folder as ``(name, is_folder)``; empty if missing."""
    fs, p = filesystem(path)
    if fs.get_file_info(p).type != pafs.FileType.Directory:
        return []
    infos = fs.get_file_info(pafs.FileSelector(p, recursive=False))
    return [(i.base_name, i.type == pafs.FileType.Directory) for i in infos]


def read_text(path: str) -> str:
    fs, p = filesystem(path)
    with fs.open_input_stream(p) as f:
        return f.read().decode("utf-8")


def write_text_atomic(path: str, text: str) -> None:
    """Write a small file under a temporary name, then move it into place.

    On POSIX file systems and HDFS the move replaces the old file in one
    step; on object stores a single small put is already atomic.
    """
    fs, p = filesystem(path)
    tmp = f"{p}.tmp-{uuid.uuid4().hex}"
    with fs.open_output_stream(tmp) as out:
        out.write(text.encode("utf-8"))
    fs.move(tmp, p)


def move(src: str, dst: str) -> None:
    fs, s = filesystem(src)
    _, d = filesystem(dst)
    fs.move(s, d)


def writes_in_place(path: str) -> bool:
    """Whether several tasks can write to different places of one file."""
    return isinstance(filesystem(path)[0], pafs.LocalFileSystem)


def unique_name(prefix: str) -> str:
    """A name that sorts by creation time and never repeats."""
    return f"{prefix}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint
    directory. On a local master with neither set, a new temporary folder is
    made and registered as the checkpoint directory; on a cluster that is an
    error, since a machine-local folder is not visible to other hosts.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for intermediate tables"
            )
        base = tempfile.mkdtemp(prefix="fibrelake-")
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(base)
    except Exception:
        pass
    return base


def workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job's intermediate tables and files.

    It lives under ``checkpoint_root``, so every executor can read what
    another wrote and lost executors can be replaced.
    """
    base = checkpoint_root(spark)
    path = join(base, "fibrelake", unique_name(f"{purpose}-"))
    make_dirs(path)
    return path
