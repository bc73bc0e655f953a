"""Batch ingestion from zip deliveries: gate, load once, survive a stopped run."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pytest

from pyspark.sql import functions as F
from tidewater.sources.landing import read_zip_members, reading_tasks
from tidewater.sources.members import Contract

# Two made-up contracts: one ALM member and one per other feed.
CONTRACTS = {
    "pl": Contract("pl.csv", "pl", "ALM", ("KEY_DATE", "AMT")),
    "pos": Contract("pos.csv", "pos", "POS_CONTRIBUTION_TB", ("KEY_DATE", "ID")),
    "hgb": Contract("hgb.csv", "hgb", "IMP", ("KEY_DATE", "ID")),
    "cr": Contract("cr.csv", "cr", "CREDIT", ("KEY_DATE", "BANK")),
}
LOAD = dt.datetime(2026, 1, 5, 10, 0, 0)


def _zip(folder, name, members):
    with zipfile.ZipFile(os.path.join(folder, name), "w") as zf:
        for member, lines in members.items():
            zf.writestr(member, "\n".join(lines))


@pytest.fixture()
def landing(workdir):
    """One complete batch whose ALM delivery came twice, and a sender whose batch lacks two feeds."""
    folder = os.path.join(workdir, "landing")
    os.makedirs(folder)
    day = "2025-06-30"
    _zip(folder, "N3_CREDIT_20250630_050000000.zip", {"cr.csv": ["KEY_DATE;BANK", f"{day};17", f"{day};17"]})
    _zip(folder, "N3_IMP_20250630_050100000.zip", {"hgb.csv": ["REMARK;ID;KEY_DATE", f"late;7;{day}"]})
    _zip(folder, "N3_POS_CONTRIBUTION_TB_20250630_050200000.zip", {"pos.csv": ["KEY_DATE;ID"]})
    _zip(folder, "N3_ALM_20250630_050300000.zip", {"pl.csv": ["KEY_DATE;AMT", f"{day};1", f"{day};2"]})
    _zip(folder, "N3_ALM_20250630_170300000.zip", {"../pl.csv": ["KEY_DATE;AMT", f"{day};8"], "pl.csv": ["amt;key_date", f"3;{day}"], "notes.txt": ["hi"]})
    _zip(folder, "N4_CREDIT_20250630_060000000.zip", {"cr.csv": ["KEY_DATE;BANK", f"{day};9"]})
    with open(os.path.join(folder, "N4_ALM_20250630_060000000.zip"), "wb") as fh:
        fh.write(b"made-up bytes that are not a zip archive")
    return folder


def test_zip_reader_skips_escaping_members(spark, landing):
    names = ["N3_ALM_20250630_170300000.zip", "N4_ALM_20250630_060000000.zip"]
    archives = spark.createDataFrame([(n, os.path.join(landing, n)) for n in names], "name string, path string")
    assert {(r.member, r.line_no) for r in read_zip_members(archives).collect()} == {("pl.csv", 1), ("pl.csv", 2), ("notes.txt", 1)}


def test_many_small_members_share_tasks(spark, workdir):
    cores = spark.sparkContext.defaultParallelism
    n_members = 10 * cores
    _zip(workdir, "small.zip", {f"{i}.csv": ["A", str(i)] for i in range(n_members)})
    archives = spark.createDataFrame([("small.zip", os.path.join(workdir, "small.zip"))], "name string, path string")
    lines = read_zip_members(archives).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.member, r.line_no, r.text) for r in lines) == sorted(
        (f"{i}.csv", n, text) for i in range(n_members) for n, text in ((1, "A"), (2, str(i))))
    assert len({r.task for r in lines}) <= 4 * cores
    assert reading_tasks(10_000, 100 << 30, cores=8) == 3200
