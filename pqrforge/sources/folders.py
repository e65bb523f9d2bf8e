"""Keep a folder with one file per key up to date, each named after its key.

Spark names the files that it writes itself.  Programs that want ``<key>.pqr`` get such a
folder here: tasks write the files through the folder's own file system, unchanged files
stay untouched, and replaced ones are kept under a number.  A file first gets a temporary
name, so a task that is lost and run again leaves no half-written file.  The folder has one
writer at a time.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE = 1 << 20


def file_name(key: str, suffix: str) -> str:
    """The key with every byte but ASCII letters, digits, - and _ as % and two hex digits."""
    return re.sub(rb"[^A-Za-z0-9_-]", lambda m: b"%%%02X" % m[0][0], key.encode()).decode() + suffix


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and its path there."""
    if re.match(r"(file:)?/", folder):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", folder)
    return fs.FileSystem.from_uri(folder)


def exists(files: fs.FileSystem, path: str) -> bool:
    return files.get_file_info(path).type != fs.FileType.NotFound


def digest(files: fs.FileSystem, path: str) -> tuple[str, int, int]:
    """SHA-256, bytes and lines of a file, read piece by piece."""
    sha, size, lines = hashlib.sha256(), 0, 0
    with files.open_input_stream(path) as stream:
        while piece := stream.read(PIECE):
            sha.update(piece)
            size, lines = size + len(piece), lines + piece.count(b"\n")
    return sha.hexdigest(), size, lines


def keep_old(files: fs.FileSystem, path: str) -> None:
    """Rename a file: _1 is appended, or the lowest number that is free."""
    files.move(path, next(p for k in count(1) if not exists(files, p := f"{path}_{k}")))


def sync_folder(lines: DataFrame, folder: str, key: str = "structure_id", suffix: str = ".pqr") -> DataFrame:
    """Make the folder hold exactly the files of ``lines``; returns (``file_name``, ``action``).

    ``lines`` has the key, ``line_no`` and ``line``.  Actions are ``written``, ``replaced``,
    ``same`` and ``retired``, the last for files whose key has no lines any more.  All of it
    happens when the result is computed, which is done once, here.
    """
    spark, run = lines.sparkSession, uuid.uuid4().hex[:8]
    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        now, stream, done = None, None, []

        def finish() -> None:
            stream.close()
            path, new = f"{root}/{file_name(now, suffix)}", temporary(now)
            held = exists(files, path)
            if held and digest(files, path) == digest(files, new):
                files.delete_file(new)
                done.append((file_name(now, suffix), "same"))
                return
            if held:
                keep_old(files, path)
            files.move(new, path)
            done.append((file_name(now, suffix), "replaced" if held else "written"))

        def temporary(name: str) -> str:
            return f"{root}/.{file_name(name, suffix)}.{run}"

        for batch in batches:
            for name, rows in batch.groupby(key, sort=False):
                if name != now:
                    if stream:
                        finish()
                    now, stream = name, files.open_output_stream(temporary(name))
                stream.write("".join(f"{line}\n" for line in rows["line"]).encode())
            yield pd.DataFrame(done, columns=["file_name", "action"])
            done.clear()
        if stream:
            finish()
            yield pd.DataFrame(done, columns=["file_name", "action"])

    def retire(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        for batch in batches:
            for name in batch["file_name"]:
                if exists(files, f"{root}/{name}"):  # not if a lost task did it already
                    keep_old(files, f"{root}/{name}")
            yield batch.assign(action="retired")

    schema = "file_name string, action string"
    # A file's lines come to one task in order and pass through it; it holds none of them.
    written = lines.repartition(key).sortWithinPartitions(key, "line_no").select(key, "line").mapInPandas(write, schema).checkpoint()
    gone = folder_files(spark, folder, suffix).filter("is_current").select("file_name").join(written, "file_name", "left_anti")
    return written.unionByName(gone.mapInPandas(retire, schema).checkpoint())


def folder_files(spark: SparkSession, folder: str, suffix: str = ".pqr", key: str = "structure_id") -> DataFrame:
    """(``file_name``, ``key``, ``is_current``, ``n_lines``, ``n_bytes``, ``sha256``) of the folder's files, replaced ones included."""
    pattern = re.compile(rf"([A-Za-z0-9_%-]*){re.escape(suffix)}(_\d+)?")

    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        for _ in batches:
            found = [f.base_name for f in files.get_file_info(fs.FileSelector(root)) if pattern.fullmatch(f.base_name)]
            for at in range(0, len(found), 10000):
                yield pd.DataFrame({"file_name": found[at:at + 10000]})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        for batch in batches:
            rows = []
            for name in batch["file_name"]:
                sha, size, lines = digest(files, f"{root}/{name}")
                rows.append((name, pattern.fullmatch(name)[2] is None, lines, size, sha))
            yield pd.DataFrame(rows, columns=["file_name", "is_current", "n_lines", "n_bytes", "sha256"])

    listed = spark.range(1, numPartitions=1).mapInPandas(names, "file_name string").repartition("file_name")
    found = listed.mapInPandas(read, "file_name string, is_current boolean, n_lines long, n_bytes long, sha256 string")
    stem = F.regexp_extract("file_name", r"^([A-Za-z0-9_%-]*)", 1)
    return found.select("file_name", F.url_decode(stem).alias(key), "is_current", "n_lines", "n_bytes", "sha256")
