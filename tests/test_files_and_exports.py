"""File readers and writers by value, exports in other time zones, import from an archive."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import subprocess
import sys
import time
import zipfile

import pandas as pd
import pytest

import tidewater
from tidewater.plans.export import export_snapshot
from tidewater.session import local_path


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_export_in_another_process_time_zone_and_twice_a_day(spark, workdir, monkeypatch, kind):
    frame = spark.sql(f"SELECT CAST('2025-02-28 18:00:00.000001' AS {kind}) AS exedate, 'x' AS v")
    out, archive = f"{workdir}/out", f"{workdir}/archive"
    monkeypatch.setenv("TZ", "Europe/Berlin")
    time.tzset()
    try:
        for _ in range(3):
            summary, _ = export_snapshot(spark, {"t": frame}, out, archive, "snap")
            assert [(r.exedate_day, r.n_rows) for r in summary.collect()] == [("20250228", 1)]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert os.listdir(out) == ["snap_20250228.zip"]
    assert sorted(os.listdir(archive)) == ["snap_20250228.zip", "snap_20250228_2.zip"]


def test_other_storage_is_no_local_path():
    assert local_path("file:///a%20b/c") == "/a b/c"
    with pytest.raises(ValueError):
        local_path("s3a://bucket/key")
