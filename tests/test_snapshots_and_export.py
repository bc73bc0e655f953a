"""Report runs: latest rows, alignment gate, export bundle, current views, runs."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

from pyspark.sql import functions as F

from tidewater.operators import snapshots
from tidewater.plans.export import export_snapshot

T = dt.datetime


def _pl(spark, rows):
    return spark.createDataFrame(rows, "exedate timestamp_ntz, portfolio_name string, pl_item_name string")


def test_latest_rows_keep_ties_and_copies(spark):
    df = _pl(spark, [(T(2024, 1, 31, 9), "A", "x"), (T(2024, 1, 31, 18), "A", 'say "hi"; ok'),
                     (T(2024, 1, 31, 18), "A", 'say "hi"; ok'), (None, "B", "y")])
    assert snapshots.latest_snapshot_rows(df).count() == 2
    empty = _pl(spark, [])
    assert snapshots.latest_snapshot_rows(empty).count() == 0


def test_export_bundle_and_gate(spark, workdir):
    pl = _pl(spark, [(T(2024, 1, 31, 9), "A", "x"), (T(2024, 1, 31, 18), "A", 'say "hi"; ok'),
                     (T(2024, 1, 31, 18), None, "")])
    bp = _pl(spark, [(T(2024, 1, 31, 20), "P", "v")])
    out, arch = os.path.join(workdir, "out"), os.path.join(workdir, "archive")
    os.makedirs(out)
    open(os.path.join(out, "snap_20231231.zip"), "wb").close()
    summary, members = export_snapshot(spark, {"pl": pl, "bp": bp}, out, arch, "snap")
    assert {(r.table_name, r.exedate_day, r.n_rows, r.bundle) for r in summary.collect()} == {
        ("pl", "20240131", 2, "snap_20240131.zip"), ("bp", "20240131", 1, "snap_20240131.zip")}
    assert os.listdir(arch) == ["snap_20231231.zip"]
    with zipfile.ZipFile(os.path.join(out, "snap_20240131.zip")) as zf:
        assert sorted(zf.namelist()) == ["bp.csv", "pl.csv"]
        text = zf.read("pl.csv").decode("utf-8").splitlines()
    assert len(text) == 2 and all(line.startswith('"2024-01-31T18:00:00') for line in text)
    assert '"say \\"hi\\"; ok"' in text[0] + text[1]
    # A misaligned day writes nothing and moves nothing.
    bp2 = _pl(spark, [(T(2024, 2, 1, 1), "P", "v")])
    summary, members = export_snapshot(spark, {"pl": pl, "bp": bp2}, out, arch, "snap")
    assert summary.count() == 0 and members.count() == 0
    assert sorted(os.listdir(out)) == ["snap_20240131.zip"]
    summary, _ = export_snapshot(spark, {"pl": pl, "bp": _pl(spark, [])}, out, arch, "snap")
    assert summary.count() == 0


def test_aligned_gate(spark):
    a = _pl(spark, [(T(2024, 1, 31, 9), "A", "x")])
    b = _pl(spark, [(T(2024, 1, 31, 23), "A", "x")])
    r = snapshots.snapshots_aligned(snapshots.latest_dates({"a": a, "b": b})).first()
    assert (r.aligned, r.day, r.n_tables) == (True, "20240131", 2)
    r = snapshots.snapshots_aligned(snapshots.latest_dates({"a": a, "b": _pl(spark, [])})).first()
    assert (r.aligned, r.day) == (False, None)


def _bp(spark, rows):
    return spark.createDataFrame(rows, "exedate timestamp_ntz, bp_number string, position_id string, "
                                       "value_type string, value_amt double, currency_id string, status string")


BP_ROWS = [
    (T(2024, 1, 31), "B1", "P1", "EAD", 1.0, "EUR", "PERFORMING"),
    (T(2024, 2, 29), "B1", "P1", "EAD", 2.0, "EUR", "WATCHLIST"),
    (T(2024, 3, 31), "B1", "P1", "EAD", 3.0, "EUR", "WATCHLIST"),
    (T(2024, 3, 31), "B1", "P1", "EAD", None, "EUR", "DEFAULT"),
    (T(2024, 4, 30), "B1", "P1", "EAD", 4.0, "EUR", "PERFORMING"),
    (T(2024, 4, 30), "B1", "P2", "EAD", 5.0, "USD", None),
    (None, "B1", "P1", "EAD", 9.0, "EUR", "DEFAULT"),
    (T(2024, 5, 31), "B1", None, "EAD", 9.0, "EUR", "DEFAULT"),
]


def test_current_values_merge_in_any_order(spark):
    rows = _bp(spark, BP_ROWS)
    full = sorted(map(tuple, snapshots.current_position_values(rows).collect()))
    early = _bp(spark, BP_ROWS[:3])
    late = _bp(spark, BP_ROWS[3:])
    step = snapshots.current_position_values(late, snapshots.current_position_values(early))
    assert sorted(map(tuple, step.collect())) == full
    step2 = snapshots.current_position_values(early, snapshots.current_position_values(late))
    assert sorted(map(tuple, step2.collect())) == full
    got = {r.position_id: (r.value_amt, r.status) for r in snapshots.current_position_values(rows).collect()}
    assert got == {"P1": (4.0, "PERFORMING"), "P2": (5.0, None)}


def test_collapse_runs(spark):
    runs = snapshots.collapse_runs(_bp(spark, BP_ROWS)).where(F.col("position_id") == "P1").orderBy("run_no")
    got = [(r.run_no, r.status, r.run_length) for r in runs.collect()]
    assert got == [(1, "PERFORMING", 1), (2, "WATCHLIST", 1), (3, "DEFAULT", 1), (4, "PERFORMING", 1)]
    assert sum(r for _, _, r in got) == 4
