"""Snapshot export: the latest run of every report table, bundled into one dated zip.

The gate runs first: each table's greatest run time is computed (one global
aggregate per table, a single row each) and the days must agree. Only then
are the rows of exactly those run times selected - with literal filters on
the values the gate saw, so a run arriving meanwhile cannot slip in -
written as export-format CSV parts in parallel, and streamed into the zip by
one task. Earlier bundles move to the archive folder only after the new one
is complete.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.snapshots import latest_dates, rows_of_run
from tidewater.session import local_path
from tidewater.sinks.files import archive_earlier_bundles, write_quoted_parts, zip_bundle

EXPORT_SCHEMA = "table_name string, exedate_day string, n_rows bigint, bundle string"
BUNDLE_SCHEMA = "bundle string, member string, n_lines bigint"


def export_snapshot(spark: SparkSession, frames: Mapping[str, DataFrame], out_dir: str, archive_dir: str,
                    prefix: str, date_col: str = "exedate") -> tuple[DataFrame, DataFrame]:
    """Export each table's latest-run rows into ``<out_dir>/<prefix>_<yyyyMMdd>.zip``.

    Returns (summary, members): one summary row per exported table
    (table_name, exedate_day, n_rows, bundle) and one row per zip member
    (bundle, member, n_lines). When any table is empty or the latest days
    differ, nothing is written or moved and both frames are empty.
    """
    # As text: a timestamp that passes through Python would be read in the process's time zone.
    latest = latest_dates(frames, date_col).withColumn(
        "latest_exedate", F.col("latest_exedate").cast("string")).collect()
    days = {r.latest_day for r in latest}
    if not latest or None in days or len(days) != 1:
        return spark.createDataFrame([], EXPORT_SCHEMA), spark.createDataFrame([], BUNDLE_SCHEMA)
    day = days.pop()
    bundle_name = f"{prefix}_{day}.zip"
    root = local_path(out_dir)
    os.makedirs(root, exist_ok=True)
    staging = os.path.join(root, f"_staging_{day}_{uuid.uuid4().hex[:8]}")
    members: dict[str, str] = {}
    counts: dict[str, int] = {}
    for r in latest:
        rows = rows_of_run(frames[r.table_name], r.latest_exedate, date_col)
        part_dir = os.path.join(staging, r.table_name)
        write_quoted_parts(rows, part_dir)
        members[f"{r.table_name}.csv"] = part_dir
        counts[r.table_name] = rows.count()
    complete = os.path.join(staging, bundle_name)
    lines = zip_bundle(spark, members, complete).collect()
    archive_earlier_bundles(root, archive_dir, prefix)
    os.replace(complete, os.path.join(root, bundle_name))
    shutil.rmtree(staging)
    summary = spark.createDataFrame(
        [(t, day, n, bundle_name) for t, n in counts.items()], EXPORT_SCHEMA)
    member_rows = spark.createDataFrame([(m.bundle, m.member, m.n_lines) for m in lines], BUNDLE_SCHEMA)
    return summary, member_rows
