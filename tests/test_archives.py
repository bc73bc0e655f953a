"""Reports on damaged archives and broken text. All archives here are made up."""

from __future__ import annotations

import io
import zipfile

from tidewater.sources.archives import member_encoding_report, unreadable_archive_report


def _archive(members: dict[str, bytes], packing=zipfile.ZIP_DEFLATED) -> bytes:
    target = io.BytesIO()
    with zipfile.ZipFile(target, "w", packing) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return target.getvalue()


def _with_size(content: bytes, place: int, size: int) -> bytes:
    """The archive with another unpacked length in the directory entry number ``place``."""
    at = -1
    for _ in range(place + 1):
        at = content.index(b"PK\x01\x02", at + 1)
    return content[:at + 24] + size.to_bytes(4, "little") + content[at + 28:]


def test_reports(spark):
    broken = ("ok\n".encode() + b"caf\xe9\n" + "lost �\n".encode() + b"\xed\xa0\x80 \xef\xbf\xbd\n" + b"last")
    good = _archive({"good.csv": "﻿grüße\r\n".encode(), "empty.csv": b"", "folder/": b""})
    two = _archive({"a.csv": b"abc\n" * 50, "b.csv": broken}, zipfile.ZIP_STORED)
    wrong_sum = bytearray(two)
    wrong_sum[two.index(b"abc\n")] ^= 1
    rows = [("good", good), ("nothing", b""), ("null", None), ("page", b"<html></html>"), ("cut", two[:-30]),
            ("no members", _archive({})), ("broken text", _archive({"t.csv": broken})), ("wrong sum", bytes(wrong_sum)),
            ("too short", _with_size(good, 0, 3)), ("too long", _with_size(good, 0, 300))]
    frame = spark.createDataFrame([(n, None if c is None else bytearray(c)) for n, c in rows], "name string, content binary")
    assert {tuple(r) for r in unreadable_archive_report(frame).collect()} == {
        ("nothing", None, "empty"), ("null", None, "empty"), ("page", None, "no_directory"), ("cut", None, "no_directory"),
        ("wrong sum", "a.csv", "damaged"), ("too short", "good.csv", "damaged"), ("too long", "good.csv", "damaged")}
    assert {tuple(r) for r in member_encoding_report(frame).collect()} == {
        ("broken text", "t.csv", 5, 2, 1, 2), ("wrong sum", "b.csv", 5, 2, 1, 2)}
