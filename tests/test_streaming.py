"""Streaming jobs: resumable document loading and batch release on the last feed."""

from __future__ import annotations

import datetime as dt
import json
import os
import zipfile
from tidewater.sources.members import Contract
from tidewater.streaming.landing import late_deliveries, loaded_tables, run_landing_stream



def _write(folder, name, body, when):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(body)
    t = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (t, t))


CONTRACTS = {
    "pl": Contract("pl.csv", "pl", "ALM", ("KEY_DATE", "AMT")),
    "pos": Contract("pos.csv", "pos", "POS_CONTRIBUTION_TB", ("KEY_DATE", "ID")),
    "hgb": Contract("hgb.csv", "hgb", "IMP", ("KEY_DATE", "ID")),
    "cr": Contract("cr.csv", "cr", "CREDIT", ("KEY_DATE", "BANK")),
}


def _zip(folder, name, member, lines, when):
    path = os.path.join(folder, name)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr(member, "\n".join(lines))
    t = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (t, t))


def test_landing_stream_releases_on_last_feed(spark, workdir):
    landing, out, ckpt = (os.path.join(workdir, x) for x in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    t0 = dt.datetime(2024, 2, 1, 8)
    hour = dt.timedelta(hours=1)
    # Made-up deliveries: three feeds, then a first ALM and a redelivered ALM before the last feed.
    _zip(landing, "S_POS_CONTRIBUTION_TB_20240131_080000000.zip", "pos.csv", ["KEY_DATE;ID", "2024-01-31;1"], t0)
    _zip(landing, "S_IMP_20240131_080000000.zip", "hgb.csv", ["KEY_DATE;ID", "2024-01-31;1"], t0 + hour)
    _zip(landing, "S_ALM_20240131_080000000.zip", "pl.csv", ["KEY_DATE;AMT", "2024-01-31;1"], t0 + 2 * hour)
    run_landing_stream(spark, landing, os.path.join(workdir, "no-ledger"), out, ckpt, CONTRACTS,
                       dt.datetime(2026, 1, 5))
    assert not os.path.exists(os.path.join(out, "loaded"))
    _zip(landing, "S_ALM_20240131_090000000.zip", "pl.csv", ["KEY_DATE;AMT", "2024-01-31;2", "2024-01-31;3"],
         t0 + 3 * hour)
    _zip(landing, "S_CREDIT_20240131_080000000.zip", "cr.csv", ["KEY_DATE;BANK", "2024-01-31;7"], t0 + 4 * hour)
    run_landing_stream(spark, landing, os.path.join(workdir, "no-ledger"), out, ckpt, CONTRACTS,
                       dt.datetime(2026, 1, 5))
    _zip(landing, "S_ALM_20240131_100000000.zip", "pl.csv", ["KEY_DATE;AMT", "2024-01-31;9"], t0 + 5 * hour)
    run_landing_stream(spark, landing, os.path.join(workdir, "no-ledger"), out, ckpt, CONTRACTS,
                       dt.datetime(2026, 1, 5))
    loaded = {(r.batch_date, r.table_name): r.n_rows for r in loaded_tables(spark, out).collect()}
    assert loaded == {("20240131", "pl"): 2, ("20240131", "pos"): 1, ("20240131", "hgb"): 1, ("20240131", "cr"): 1}
    late = [r.name for r in late_deliveries(spark, out).collect()]
    assert late == ["S_ALM_20240131_100000000.zip"]


def test_short_files_dont_stop_the_landing_stream(spark, workdir):
    landing, out, ckpt, ledger = (os.path.join(workdir, x) for x in ("landing", "out", "ckpt", "ledger"))
    os.makedirs(landing)
    for feed, member in (("POS_CONTRIBUTION_TB", "pos.csv"), ("IMP", "hgb.csv"), ("CREDIT", "cr.csv")):
        _zip(landing, f"S_{feed}_20250228_080000000.zip", member, ["KEY_DATE", "2025-02-28"], dt.datetime(2025, 3, 1))
    # Made-up bytes, too few for an archive.
    _write(landing, "S_ALM_20250228_080000000.zip", "not a zip", dt.datetime(2025, 3, 1))
    run_landing_stream(spark, landing, ledger, out, ckpt, CONTRACTS, dt.datetime(2026, 1, 5))
    assert {r.table_name: r.n_rows for r in loaded_tables(spark, out).collect()} == {"pos": 1, "hgb": 1, "cr": 1}


def test_replayed_release_still_reports_late_deliveries(spark, workdir):
    """The stream stops between the ledger and the commit of its micro-batch, and starts again."""
    landing, out, ckpt, ledger = (os.path.join(workdir, x) for x in ("landing", "out", "ckpt", "ledger"))
    os.makedirs(landing)
    t0, hour = dt.datetime(2025, 3, 1, 8), dt.timedelta(hours=1)

    def run():
        run_landing_stream(spark, landing, ledger, out, ckpt, CONTRACTS, dt.datetime(2026, 1, 5))

    for feed, member in (("POS_CONTRIBUTION_TB", "pos.csv"), ("IMP", "hgb.csv"), ("ALM", "pl.csv"), ("CREDIT", "cr.csv")):
        _zip(landing, f"S_{feed}_20250228_080000000.zip", member, ["KEY_DATE", "2025-02-28"], t0)
    run()
    commits = os.path.join(ckpt, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    os.remove(os.path.join(commits, f".{last}.crc"))
    _zip(landing, "S_ALM_20250228_100000000.zip", "pl.csv", ["KEY_DATE", "2025-02-28", "2025-02-28"], t0 + hour)
    run()
    assert {r.table_name: r.n_rows for r in loaded_tables(spark, out).collect()} == {"pl": 1, "pos": 1, "hgb": 1, "cr": 1}
    assert [r.name for r in late_deliveries(spark, out).collect()] == ["S_ALM_20250228_100000000.zip"]
    assert spark.read.parquet(f"{out}/tables/pl").count() == 1


def test_many_small_deliveries_take_one_micro_batch(spark, workdir):
    landing, out = os.path.join(workdir, "landing"), os.path.join(workdir, "out")
    os.makedirs(landing)
    # Made-up deliveries of 15 senders; each feed arrives an hour after the one before.
    for hour, contract in enumerate(CONTRACTS.values()):
        for i in range(15):
            _zip(landing, f"S{i}_{contract.feed}_20240131_080000000.zip", contract.member, ["KEY_DATE", "2024-01-31"],
                 dt.datetime(2024, 2, 1, hour))
    run_landing_stream(spark, landing, os.path.join(workdir, "ledger"), out, os.path.join(workdir, "ckpt"), CONTRACTS, dt.datetime(2026, 1, 5))
    assert [f for f in os.listdir(os.path.join(workdir, "ckpt", "commits")) if f.isdigit()] == ["0"]
    assert {tuple(r) for r in loaded_tables(spark, out).select("sender", "table_name", "n_rows").collect()} == {
        (f"S{i}", name, 1) for i in range(15) for name in CONTRACTS}
