"""File-system helpers for landed files, stage markers and archives.

Paths may be local (plain or ``file:``) or any file system pyarrow can open (``hdfs://``,
``s3://``, ``gs://``). Helpers that touch individual files run inside Spark tasks
(``mapInPandas``) when the files are many, so the driver never loops over file bodies.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrail.session import local_path, qualified


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The pyarrow file system and the path within it."""
    uri = qualified(uri)
    local = local_path(uri)
    if local is not None:
        return pafs.LocalFileSystem(), local
    return pafs.FileSystem.from_uri(uri)


def join_path(root: str, rel: str) -> str:
    return f"{root.rstrip('/')}/{rel.lstrip('/')}"


def exists(uri: str) -> bool:
    fs, path = filesystem(uri)
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def stage_done(uri: str) -> bool:
    """A Spark output folder is complete once its commit marker is present."""
    return exists(join_path(uri, "_SUCCESS"))


def list_files(root: str, recursive: bool = True) -> list[tuple[str, int, float]]:
    """(relative path, size, modification time in seconds) of every file under ``root``.

    Only file metadata is read. This is the listing any file-based reader performs.
    """
    fs, base = filesystem(root)
    info = fs.get_file_info(pafs.FileSelector(base, recursive=recursive, allow_not_found=True))
    out = []
    for i in info:
        if i.type == pafs.FileType.File:
            rel = i.path[len(base.rstrip("/")) + 1:]
            mtime = i.mtime.timestamp() if i.mtime is not None else 0.0
            out.append((rel, int(i.size), mtime))
    return sorted(out)


def write_if_absent(root: str, rel: str, body: bytes, mtime: float | None = None) -> bool:
    """Write a file unless one already exists; True when written.

    The body goes to a name of its own first. A writer that dies leaves no file under the real name,
    and of two writers one succeeds.
    """
    fs, base = filesystem(root)
    target = join_path(base, rel)
    if fs.get_file_info(target).type != pafs.FileType.NotFound:
        return False
    parent, name = target.rsplit("/", 1)
    fs.create_dir(parent, recursive=True)
    partial = f"{parent}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(partial) as out:
        out.write(body)
    if not isinstance(fs, pafs.LocalFileSystem):
        fs.move(partial, target)
        return True
    if mtime is not None:
        os.utime(partial, (mtime, mtime))
    try:
        os.link(partial, target)  # unlike a rename, fails if the target exists
    except FileExistsError:
        return False
    finally:
        os.unlink(partial)
    return True


def read_small_file(uri: str) -> bytes:
    fs, path = filesystem(uri)
    with fs.open_input_stream(path) as file:
        return file.read()


def land_files_if_absent(files: DataFrame, target_root: str, path: str = "path", body: str = "body",
                         landed_at: str | None = "landed_at") -> DataFrame:
    """Write each row's body to ``target_root/<path>`` unless a file is already there.

    Returns (path, written). Files are written by the Spark tasks holding the rows; an
    existing file is never overwritten, so a second run writes nothing. Local files get
    their landing time as modification time.
    """
    target_root = qualified(target_root)
    cols = [F.col(path).alias("path"), F.col(body).alias("body")]
    landed = F.unix_micros(F.col(landed_at).cast("timestamp")) if landed_at else F.lit(None).cast("bigint")
    cols.append(landed.alias("landed_us"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            written = []
            for rel, text, us in zip(batch["path"], batch["body"], batch["landed_us"]):
                data = (text or "").encode("utf-8")
                mtime = None if us is None or pd.isna(us) else float(us) / 1e6
                written.append(write_if_absent(target_root, rel, data, mtime))
            yield pd.DataFrame({"path": batch["path"], "written": written})

    return files.select(*cols).mapInPandas(write, "path string, written boolean")


def move_files(paths: DataFrame, source_root: str, archive_root: str, path: str = "path") -> DataFrame:
    """Move (rename) each listed file from ``source_root`` to ``archive_root`` under the same
    relative name; returns (path, archived). Runs in the tasks holding the paths. Both roots
    must be on one file system, so a move never copies and deletes."""
    source_root, archive_root = qualified(source_root), qualified(archive_root)
    src_kind = type(filesystem(source_root)[0])
    if src_kind is not type(filesystem(archive_root)[0]):
        raise ValueError("the archive must be on the same file system as the landing folder")

    def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        src_fs, src_base = filesystem(source_root)
        dst_fs, dst_base = filesystem(archive_root)
        for batch in batches:
            done = []
            for rel in batch["path"]:
                src = join_path(src_base, rel)
                dst = join_path(dst_base, rel)
                if src_fs.get_file_info(src).type == pafs.FileType.NotFound:
                    done.append(dst_fs.get_file_info(dst).type != pafs.FileType.NotFound)
                    continue
                dst_fs.create_dir(dst.rsplit("/", 1)[0], recursive=True)
                src_fs.move(src, dst)
                done.append(True)
            yield pd.DataFrame({"path": batch["path"], "archived": done})

    return paths.select(F.col(path).alias("path")).mapInPandas(move, "path string, archived boolean")


def land_files_report(files: DataFrame, target_root: str, report_path: str) -> DataFrame:
    """``land_files_if_absent`` run once, its (path, written) outcome saved to ``report_path``.

    Writing files is a side effect, so the outcome is materialised rather than recomputed
    each time the result is read.
    """
    land_files_if_absent(files, target_root).write.mode("errorifexists").parquet(report_path)
    return files.sparkSession.read.parquet(report_path)


def child_names(uri: str) -> list[str]:
    """Names directly inside a folder (empty if it does not exist)."""
    fs, base = filesystem(uri)
    info = fs.get_file_info(pafs.FileSelector(base, recursive=False, allow_not_found=True))
    names = (i.path.rstrip("/").rsplit("/", 1)[-1] for i in info)
    return sorted(n for n in names if not n.startswith("."))
