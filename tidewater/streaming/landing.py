"""Continuous ingestion: release each (sender, date) batch as soon as its last feed arrives.

The landing folder is read as a file stream (``binaryFile`` without its
content column), oldest files first. Names are classified and ledgered names
dropped with the same column expressions as the batch job. A stateful
operator keyed by (sender, batch_date) keeps the deliveries that arrived so
far; when the fourth feed arrives it emits one ``load`` event per feed -
the delivery with the greatest time token among those arrived, ties to the
greater name - and marks the batch released. Deliveries of a released batch
are emitted as ``late`` events and never loaded.

Each micro-batch's load events go through the batch loader
(:func:`tidewater.plans.ingest.load_batches`): partitions are overwritten
by batch, and results and late reports are written into a folder named by
the micro-batch id with overwrite, so a replayed micro-batch rewrites the
same files. Loaded and superseded names go to the ledger of the batch job
last, so neither job loads what the other has. They go there under the stream's own name, and the
stream ignores those entries: a micro-batch that stopped just after them then sees the same deliveries again.
A batch with an archive that can't be read in full is reported and left to the batch job. Progress lives in the query's
checkpoint, so a restarted stream resumes where it stopped and loads nothing
twice. State holds the names of waiting batches and a mark for each released one.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.functions.names import FEEDS, classify
from tidewater.plans.ingest import append_ledger, hold_batches, load_batches, read_ledger, stage_lines, with_file_stamp
from tidewater.session import scratch_dir, stored
from tidewater.sources.members import Contract

EVENT_SCHEMA = ("kind string, sender string, batch_date string, feed string, name string, path string, "
                "time_token string")
STATE_SCHEMA = "arrived string, released boolean"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Every micro-batch runs the jobs of a whole load, so it takes many deliveries. They are often small, and a limit
# by their number would repeat those jobs for every few of them.
BYTES_PER_TRIGGER = 1 << 30


def release_batches(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Stateful step per (sender, batch_date): collect arrivals, release on the last feed."""
    sender, batch_date = key
    if state.exists:
        arrived_json, released = state.get
        arrived = json.loads(arrived_json)
    else:
        arrived, released = [], False
    rows = pd.concat(list(pdfs), ignore_index=True).sort_values(["modified_at", "name"])
    out = []
    for r in rows.itertuples(index=False):
        entry = {"feed": r.feed, "name": r.name, "path": r.path, "time_token": r.time_token}
        if released:
            out.append(("late", sender, batch_date, r.feed, r.name, r.path, r.time_token))
            continue
        arrived.append(entry)
        if {a["feed"] for a in arrived} >= set(FEEDS):
            for feed in FEEDS:
                best = max((a for a in arrived if a["feed"] == feed), key=lambda a: (a["time_token"], a["name"]))
                out += [("load" if a is best else "superseded", sender, batch_date, feed, a["name"], a["path"], a["time_token"])
                        for a in arrived if a["feed"] == feed]
            released, arrived = True, []
    state.update((json.dumps(arrived), released))
    if out:
        yield pd.DataFrame(out, columns=["kind", "sender", "batch_date", "feed", "name", "path", "time_token"])


def delivery_events(spark: SparkSession, landing_dir: str, ledger: DataFrame,
                    bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Streaming frame of load and late events from the landing folder."""
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
             .option("maxBytesPerTrigger", bytes_per_trigger)
             .option("maxFileAge", "36500d").load(landing_dir)
             .select("path", F.element_at(F.split("path", "/"), -1).alias("name"),
                     F.col("modificationTime").cast("timestamp_ntz").alias("modified_at")))
    usable = (classify(files)
              .where(F.col("status") == "ok")
              .join(ledger.select("name").distinct(), "name", "left_anti"))
    return usable.groupBy("sender", "batch_date").applyInPandasWithState(
        release_batches, EVENT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def _handle(spark: SparkSession, out_dir: str, ledger_path: str, contracts: dict[str, Contract], load_ts: dt.datetime, name: str):
    def handle(events: DataFrame, epoch: int) -> None:
        events = stored(events.withColumn("batch_id", F.concat_ws("_", "sender", "batch_date")), "events")
        late = events.where("kind = 'late'").drop("batch_id")
        if not late.isEmpty():
            late.write.mode("overwrite").parquet(f"{out_dir}/late/epoch={epoch}")
        picks = with_file_stamp(events.where("kind = 'load'"))
        if picks.isEmpty():
            return
        with scratch_dir(spark, "member-lines") as staging:
            lines, headers, problems = stage_lines(spark, picks.select("name", "path"), staging)
            held = hold_batches(picks, problems, ledger_path, load_ts)
            picks = picks.join(held, "batch_id", "left_anti")
            counts = load_batches(spark, lines, picks, contracts, f"{out_dir}/tables", load_ts, headers=headers)
            (counts.groupBy("sender", "batch_date", "table_name").agg(F.sum("n_rows").cast("bigint").alias("n_rows"))
             .write.mode("overwrite").parquet(f"{out_dir}/loaded/epoch={epoch}"))
        # A replayed micro-batch may list names again, which does no harm.
        append_ledger(events.where("kind != 'late'").join(held, "batch_id", "left_anti"), ledger_path, load_ts, name)
    return handle


def run_landing_stream(spark: SparkSession, landing_dir: str, ledger_path: str, out_dir: str,
                       checkpoint: str, contracts: dict[str, Contract], load_ts: dt.datetime,
                       bytes_per_trigger: int = BYTES_PER_TRIGGER) -> None:
    """Process every file now in the landing folder, then stop (resumable from ``checkpoint``)."""
    name = f"stream {checkpoint}"
    ledger = read_ledger(spark, ledger_path).where(~F.col("loaded_by").eqNullSafe(name))
    events = delivery_events(spark, landing_dir, ledger, bytes_per_trigger)
    query = (events.writeStream.foreachBatch(_handle(spark, out_dir, ledger_path, contracts, load_ts, name))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def loaded_tables(spark: SparkSession, out_dir: str) -> DataFrame:
    """All (sender, batch_date, table_name, n_rows) rows the stream loaded so far."""
    return spark.read.parquet(f"{out_dir}/loaded").drop("epoch")


def late_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """Deliveries that arrived after their batch was released."""
    return spark.read.parquet(f"{out_dir}/late").drop("epoch")
