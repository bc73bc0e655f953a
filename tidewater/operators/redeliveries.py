"""Comparing deliveries: with the sender's earlier volumes, and with the delivery they replace."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import strip_cr
from tidewater.sources.members import MEMBER_KEY, data_lines, layouts_for

# Earlier business dates that say what is usual, and how many of them it takes.
USUAL_DATES, FEWEST_DATES = 6, 3


def _delivered(classified: DataFrame, lines: DataFrame) -> DataFrame:
    """Usable deliveries that brought any member, each name once."""
    named = classified.where("status = 'ok'").select(
        F.col("name").alias("archive"), "sender", "batch_date", "feed", "time_token").distinct()
    return named.join(lines.where("line_no = 1").select("archive"), "archive", "left_semi")


def newest_deliveries(classified: DataFrame, lines: DataFrame) -> DataFrame:
    """sender, batch_date and archive of the newest delivery of each feed, loaded before or not."""
    return _delivered(classified, lines).groupBy("sender", "batch_date", "feed").agg(
        F.max(F.struct("time_token", "archive")).alias("last")).select("sender", "batch_date", F.col("last.archive").alias("archive"))


def delivery_volume_anomalies(classified: DataFrame, lines: DataFrame, contracts_df: DataFrame) -> DataFrame:
    """Non-empty data lines of every delivered table beside the median of the sender's earlier dates.

    The newest delivery of each (sender, batch_date, feed) counts. ``verdict`` is ``low`` below half of
    the usual number of rows, ``high`` above twice, else ``usual``; NULL with fewer than three earlier dates.
    """
    n_data = F.count_if((F.col("line_no") > 1) & (strip_cr(F.col("text")) != ""))
    counts = (lines.join(F.broadcast(contracts_df.select("member", "table_name")), "member")
              .groupBy("archive", "table_name").agg(n_data.alias("n"))
              .join(newest_deliveries(classified, lines), "archive").groupBy("sender", "batch_date", "table_name").agg(F.sum("n").alias("n_rows")))
    before = Window.partitionBy("sender", "table_name").orderBy("batch_date").rowsBetween(-USUAL_DATES, -1)
    earlier = F.col("earlier")
    median = (F.get(earlier, F.floor((F.size(earlier) - 1) / 2)) + F.get(earlier, F.floor(F.size(earlier) / 2))) / 2
    usual = counts.withColumn("earlier", F.sort_array(F.collect_list("n_rows").over(before))).withColumn(
        "usual_rows", F.when(F.size(earlier) >= FEWEST_DATES, median))
    verdict = (F.when(F.col("n_rows") < F.col("usual_rows") / 2, "low")
               .when(F.col("n_rows") > F.col("usual_rows") * 2, "high")
               .when(F.col("usual_rows").isNotNull(), "usual"))
    return usual.select("sender", "batch_date", "table_name", "n_rows", "usual_rows", verdict.alias("verdict"))


def redelivery_differences(classified: DataFrame, lines: DataFrame, contracts_df: DataFrame) -> DataFrame:
    """Rows that a redelivery keeps, adds and removes against the delivery before it, table by table.

    Rows are compared in their contract's columns, whatever their order; a row repeated k times counts k
    times. All tables go through one aggregation over whole rows, which combines equal rows before the shuffle.
    """
    order = Window.partitionBy("sender", "batch_date", "feed").orderBy("time_token", "archive")
    pairs = _delivered(classified, lines).select("archive", F.lag("archive").over(order).alias("previous_archive")).where(
        "previous_archive IS NOT NULL")
    sides = pairs.select(F.explode(F.array(
        F.struct("archive", F.col("archive").alias("later"), F.lit(1).alias("sign")),
        F.struct(F.col("previous_archive").alias("archive"), F.col("archive").alias("later"), F.lit(-1).alias("sign"))))
        .alias("side")).select("side.*")
    layout = layouts_for(lines, contracts_df, sides)
    fields = F.col("fields")
    values = F.transform("positions", lambda p: F.when(p == 0, F.lit("Null")).otherwise(F.get(fields, p - 1)))
    rows = data_lines(lines).join(layout, MEMBER_KEY).groupBy("later", "table_name", values.alias("row")).agg(
        F.count_if(F.col("sign") == 1).alias("n_new"), F.count_if(F.col("sign") == -1).alias("n_old"))
    n_same = F.least("n_new", "n_old")
    counts = rows.groupBy("later", "table_name").agg(
        F.sum(n_same).alias("n_same"), F.sum(F.col("n_new") - n_same).alias("n_added"),
        F.sum(F.col("n_old") - n_same).alias("n_removed"))
    # Tables whose members hold only headers have no rows to count.
    return (layout.select("later", "table_name").distinct().join(counts, ["later", "table_name"], "left")
            .na.fill(0, ["n_same", "n_added", "n_removed"]).withColumnRenamed("later", "archive")
            .join(pairs, "archive").select("archive", "previous_archive", "table_name", "n_same", "n_added", "n_removed"))
