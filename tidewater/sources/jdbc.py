"""Parallel reads of source database tables over JDBC.

A table is read as ``n_splits`` range predicates on a split column, each
read by its own task; rows whose split value is NULL go to the first split,
so every row is read exactly once. The bounds come from one MIN/MAX query
pushed to the database. An optional ``as_of`` clause (for example a change
number) is appended to the table reference so that all tables of one load
see the same point in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def split_predicates(column: str, lower: int, upper: int, n_splits: int) -> list[str]:
    """WHERE clauses that cover every value of ``column`` (NULL included) exactly once."""
    if lower is None or upper is None:
        return [f"{column} IS NULL OR {column} IS NOT NULL"]
    n = max(1, min(n_splits, upper - lower + 1))
    step = (upper - lower + 1) / n
    cuts = [lower + int(round(step * i)) for i in range(1, n)]
    preds = []
    for i in range(n):
        lo = f"{column} >= {cuts[i - 1]}" if i > 0 else None
        hi = f"{column} < {cuts[i]}" if i < n - 1 else None
        cond = " AND ".join(c for c in (lo, hi) if c) or f"{column} IS NOT NULL"
        preds.append(f"({cond}) OR {column} IS NULL" if i == 0 else cond)
    return preds


def table_reference(table: str, as_of: str | None = None) -> str:
    """The table as a subquery, read as of one point in time when ``as_of`` is given."""
    clause = f" {as_of}" if as_of else ""
    return f"(SELECT * FROM {table}{clause}) src"


def import_table(spark: SparkSession, url: str, table: str, split_column: str, n_splits: int,
                 properties: dict | None = None, as_of: str | None = None) -> DataFrame:
    """Read a whole source table with ``n_splits`` parallel range reads on ``split_column``."""
    props = dict(properties or {})
    source = table_reference(table, as_of)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({split_column}) lo, MAX({split_column}) hi FROM {source}) b",
                             properties=props).first()
    predicates = split_predicates(split_column, bounds[0], bounds[1], n_splits)
    return spark.read.jdbc(url, source, predicates=predicates, properties=props)
