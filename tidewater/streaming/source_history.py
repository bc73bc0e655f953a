"""Keeping the history of source tables while their changes arrive as files.

Every micro-batch writes its changes into a folder named by its number, with overwrite, so a replayed one
changes nothing and a restarted stream goes on where it stopped. Changes may come late or twice; the versions
are derived from the log when it is read, so no written file is ever rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.source_history import CHANGE_KEY, row_versions

CHANGE_SCHEMA = "source_table string, row_id bigint, change_no bigint, operation string, row_values array<string>"


def run_change_stream(spark: SparkSession, incoming: str, history_dir: str, checkpoint: str,
                      files_per_trigger: int = 100) -> None:
    """Add the changes in every new Parquet file at ``incoming`` to the history, then stop."""
    def handle(changes: DataFrame, epoch: int) -> None:
        changes.dropDuplicates(CHANGE_KEY).write.mode("overwrite").parquet(f"{history_dir}/epoch={epoch}")

    query = (spark.readStream.schema(CHANGE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(incoming)
             .writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def kept_versions(spark: SparkSession, history_dir: str) -> DataFrame:
    """All row versions known so far (see :func:`tidewater.operators.source_history.row_versions`)."""
    return row_versions(spark.read.schema(CHANGE_SCHEMA).parquet(history_dir))
