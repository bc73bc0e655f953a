"""Tables that hold the latest row of each key, kept up to date as rows arrive.

Such a table is parted by a hash of some key columns. A merge reads and rewrites only the parts that
its new rows belong to; all others keep their files. The rewritten parts lie in a new folder, and the
catalog is pointed at them when they are complete, so readers always find every key once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import stored
from tidewater.sinks.tables import partition_folder, point_partitions, register_table

PART = "part_no"
# Enough parts that one holds a small share of the keys; each is written by as many tasks as it needs.
PARTS = 64


def part_number(columns: list[str], n_parts: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(n_parts)).cast("int")


def merge_rows(spark: SparkSession, name: str, path: str, rows: DataFrame, part_by: list[str],
               merge: Callable[[DataFrame | None, DataFrame], DataFrame], n_parts: int = PARTS) -> list[int]:
    """Merge ``rows`` into the table ``name`` and return the parts that were rewritten.

    ``merge(current, rows)`` gives the new rows of the parts concerned; ``current`` is None when there are
    none yet. ``part_by`` are key columns of which new rows have few values at a time, such as a sender
    and a date. ``path`` must be a new folder for each merge, and ``n_parts`` the same for all. A merge that
    is stopped leaves the table as it was.
    """
    # Stored, as the rows are read twice: for the parts they touch, and to be merged.
    rows = stored(rows, "rows-to-merge")
    touched = sorted(r[0] for r in rows.select(part_number(part_by, n_parts)).distinct().collect())
    if not touched:
        return []
    known = []
    current = None
    if spark.catalog.tableExists(name):
        current = spark.table(name).where(F.col(PART).isin(touched)).drop(PART)
        known = [int(r[0].partition("=")[2]) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]
    merged = merge(current, rows).withColumn(PART, part_number(part_by, n_parts))
    merged.write.partitionBy(PART).parquet(path)
    new = [str(p) for p in touched if p not in known]
    register_table(spark, name, path, schema=merged.schema, partition_col=PART, values=new)
    point_partitions(spark, name, {str(p): partition_folder(path, str(p), PART) for p in touched if p in known}, PART)
    spark.catalog.refreshTable(name)
    return touched
