"""The landing folder: listing deliveries and reading the CSV members of zip archives.

Listing uses Spark's ``binaryFile`` source without selecting the content
column, so only file metadata is read (Spark skips empty and ``_``-prefixed
files). Archives are opened on executors: first their member index, then
tasks stream the members line by line out of their deflate streams, so a
large member never sits in memory, the members of one archive are read in
parallel and no archive bytes pass through the driver. The result has
the shape of delivered member lines ``(archive, member, line_no, text)`` and
feeds the same conforming code as lines kept in a table.

Damage never fails a whole load. What can't be read is a row with line number 0 and the
problem as its text, so that a load can hold back the batches concerned.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import open_file

LINES_SCHEMA = "archive string, member string, line_no bigint, text string"
INDEX_SCHEMA = "archive string, path string, member string, file_size bigint, header string, problem string"
BATCH_LINES = 8192
# Unpacked text for each reading task. Members are often smaller, and a task costs as much as many of them.
BYTES_PER_TASK = 32 << 20
# Longer first lines are no headers; a large file without line breaks isn't read whole for one.
MAX_HEADER_BYTES = 1 << 20
# What the zip reader raises for damaged or encrypted data. Storage errors are others; they fail the task.
DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError)
UNFINISHED, DAMAGED, LONG_HEADER = "unfinished upload", "damaged member", "header too long"


class ArchiveFile(io.BufferedReader):
    """A stored file that refuses places before its start with an OSError, as Python's own files do.

    The zip reader looks for its records from the end, and takes that error as the sign of a short file.
    """

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return super().seek(offset, whence)
        except pa.ArrowInvalid as error:
            raise OSError(str(error)) from error


def list_deliveries(spark: SparkSession, landing_dir: str, pattern: str = "*") -> DataFrame:
    """Files in the landing folder (not recursive): path, name, size_bytes, modified_at."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", False).load(landing_dir))
    return files.select(
        "path",
        F.element_at(F.split("path", "/"), -1).alias("name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def is_unsafe_member(name: str) -> bool:
    """True for member paths that are absolute or climb out of the archive."""
    n = name.replace("\\", "/")
    if n.startswith("/") or (len(n) > 1 and n[1] == ":"):
        return True
    return ".." in posixpath.normpath(n).split("/") or ".." in n.split("/")


def _first_line(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> tuple[str | None, str | None]:
    """Line 1 of a member (its header) and what is wrong with it, reading only the start of its stream.

    No line for an empty member, and for one that can't be read; reading its lines finds that too.
    """
    try:
        with zf.open(info) as fh:
            raw = fh.readline(MAX_HEADER_BYTES)
    except DAMAGE:
        return None, None
    if len(raw) == MAX_HEADER_BYTES and not raw.endswith(b"\n"):
        return None, LONG_HEADER
    return raw.removesuffix(b"\n").decode("utf-8", "replace") if raw else None, None


def _member_index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for archive, path in zip(pdf["name"], pdf["path"]):
            with ArchiveFile(open_file(path)) as file:
                try:
                    with zipfile.ZipFile(file) as zf:
                        for info in zf.infolist():
                            if not info.is_dir() and not is_unsafe_member(info.filename):
                                rows.append((archive, path, info.filename, info.file_size, *_first_line(zf, info)))
                except zipfile.BadZipFile:
                    # A zip without its list of members, which comes last, broke off on its way. Other files
                    # are no archives and have no members; the report of unreadable archives lists them.
                    file.seek(0)
                    if file.read(4) == b"PK\x03\x04":
                        rows.append((archive, path, None, None, None, UNFINISHED))
        if rows:
            yield pd.DataFrame(rows, columns=["archive", "path", "member", "file_size", "header", "problem"]).astype({"file_size": "Int64"})


def _member_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["archive", "member", "line_no", "text"]
    for pdf in batches:
        for archive, path, member in zip(pdf["archive"], pdf["path"], pdf["member"]):
            rows, line_no = [], 0
            try:
                with ArchiveFile(open_file(path)) as file, zipfile.ZipFile(file) as zf, zf.open(member) as fh:
                    for raw in fh:
                        line_no += 1
                        rows.append((archive, member, line_no, raw.removesuffix(b"\n").decode("utf-8", "replace")))
                        if len(rows) >= BATCH_LINES:
                            yield pd.DataFrame(rows, columns=columns)
                            rows = []
            except DAMAGE:
                rows.append((archive, member, 0, DAMAGED))
            if rows:
                yield pd.DataFrame(rows, columns=columns)


def member_index(archives: DataFrame) -> DataFrame:
    """Members of the given archives (``name``, ``path``): archive, path, member, file_size, header, problem.

    Reads each archive's central directory and the first line (header) of
    each member only. Members whose path is absolute or contains ``..`` are
    left out, so they are never extracted. An unfinished upload is a row without a member.
    """
    return archives.select("name", "path").mapInPandas(
        _member_index, INDEX_SCHEMA)


def read_zip_members(archives: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Lines of every member of the given archives (columns ``name`` and ``path``).

    Every member is a separate deflate stream, so members are read in
    parallel, also those of one archive. The number of tasks follows the unpacked size of all members
    (see :func:`reading_tasks`), and each task streams its members line by line.
    Line 1 of each member is its header; a damaged member also has a line 0.
    ``index`` is a :func:`member_index` result when the caller already has one.
    """
    members = (index if index is not None else member_index(archives)).where("member is not null")
    n_members, n_bytes = members.agg(F.count("*"), F.coalesce(F.sum("file_size"), F.lit(0))).first()
    n_tasks = reading_tasks(n_members, n_bytes, archives.sparkSession.sparkContext.defaultParallelism)
    # Dealt in turn, not by hash, so that no task gets several members while others get none.
    return members.select("archive", "path", "member").repartition(n_tasks).mapInPandas(_member_lines, LINES_SCHEMA)


def reading_tasks(n_members: int, n_bytes: int, cores: int) -> int:
    """Tasks for reading so many members: by their size, with a few for each core, and never more than members."""
    return max(1, min(n_members, max(4 * cores, n_bytes // BYTES_PER_TASK)))
