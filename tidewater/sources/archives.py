"""Checks of zip archives as they arrived: what can't be read, and text that is no valid UTF-8.

Archives are rows (``name``, ``content``), such as Spark's ``binaryFile`` source gives. Every member is
unpacked once as a stream, so only the packed archive is held in memory.
"""

from __future__ import annotations

import copy
import io
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMBER_SCHEMA = ("archive string, member string, problem string, n_lines bigint, n_invalid bigint, "
                 "n_replaced bigint, first_line_no bigint")
# What the zip reader raises for damaged, encrypted or unknown data. The bytes are in memory, so no
# storage error can hide among them.
DAMAGE = (zipfile.BadZipFile, zlib.error, struct.error, EOFError, OSError, RuntimeError, ValueError)
REPLACED = "�".encode()


def _is_utf8(line: bytes) -> bool:
    try:
        line.decode("utf-8")
    except UnicodeDecodeError:
        return False
    return True


def _check_member(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> tuple:
    """(problem, n_lines, n_invalid, n_replaced, first_line_no) of one member."""
    # The reader stops at the recorded length; without that limit, longer data shows as well.
    unlimited = copy.copy(info)
    unlimited.file_size = 1 << 62
    size = n_lines = n_invalid = n_replaced = 0
    first = None
    try:
        with archive.open(unlimited) as stream:
            for n_lines, line in enumerate(stream, start=1):
                size += len(line)
                invalid = not _is_utf8(line)
                replaced = not invalid and REPLACED in line
                n_invalid += invalid
                n_replaced += replaced
                if first is None and (invalid or replaced):
                    first = n_lines
    except DAMAGE:
        size = -1
    if size != info.file_size:
        return "damaged", None, None, None, None
    return None, n_lines, n_invalid, n_replaced, first


def _check_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in MEMBER_SCHEMA.split(", ")]
    for pdf in batches:
        for name, content in zip(pdf["name"], pdf["content"]):
            if not content:
                rows = [(name, None, "empty", None, None, None, None)]
            else:
                try:
                    archive = zipfile.ZipFile(io.BytesIO(content))
                    rows = [(name, info.filename, *_check_member(archive, info)) for info in archive.infolist()]
                except DAMAGE:
                    rows = [(name, None, "no_directory", None, None, None, None)]
            if rows:
                yield pd.DataFrame(rows, columns=columns).astype({c: "Int64" for c in columns[3:]})


def check_archives(archives: DataFrame) -> DataFrame:
    """One row per member, and one per archive that has no readable list of members.

    ``problem`` is ``empty`` (an archive without bytes), ``no_directory`` (no complete list of members, as
    in a broken-off upload), ``damaged`` (a member that doesn't unpack to its recorded length and
    checksum) or NULL. Members without a problem have their number of lines, of lines that aren't valid
    UTF-8, of valid lines that hold the mark of a lost character (U+FFFD), and the first line of either kind.
    """
    return archives.select("name", "content").mapInPandas(_check_archives, MEMBER_SCHEMA)


def unreadable_archive_report(archives: DataFrame) -> DataFrame:
    """Archives and members that can't be read in full, and why (see :func:`check_archives`)."""
    return check_archives(archives).where("problem IS NOT NULL").select("archive", "member", "problem")


def member_encoding_report(archives: DataFrame) -> DataFrame:
    """Readable members with lines that are no valid UTF-8 or lost characters before delivery."""
    return check_archives(archives).where(F.col("first_line_no").isNotNull()).drop("problem")
