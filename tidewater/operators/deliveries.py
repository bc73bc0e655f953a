"""Delivery gating: classify landing files, group them into batches, decide what loads.

The landing listing is metadata (one row per file), so every operator here is
a light projection, a grouping by (sender, batch_date) or an anti join with
the load ledger. Groups hold the files of one batch, a handful of rows each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.names import FEEDS, classify, file_creation_ts
from tidewater.session import table


def classify_deliveries(landing: DataFrame) -> DataFrame:
    """One row per landing file: path, name, sender, feed, batch_date, time_token, status."""
    return classify(landing.select("path", "name")).select(
        "path", "name", "sender", "feed", "batch_date", "time_token", "status")


def delivery_timestamps(classified: DataFrame) -> DataFrame:
    """File creation stamp of every usable delivery, from its date and time tokens."""
    return classified.where(F.col("status") == "ok").select(
        "path", "feed", "batch_date",
        file_creation_ts(F.col("batch_date"), F.col("time_token")).alias("filecreationts"),
    )


def _ledger_names(ledger: DataFrame) -> DataFrame:
    return ledger.select("name")


def pending_deliveries(landing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landing files whose name no earlier load run consumed."""
    return landing.join(_ledger_names(ledger), "name", "left_anti").select("path", "name", "modified_at")


def candidates(classified: DataFrame, ledger: DataFrame) -> DataFrame:
    """Usable deliveries that are not in the ledger."""
    return classified.where(F.col("status") == "ok").join(_ledger_names(ledger), "name", "left_anti")


def group_deliveries(classified: DataFrame) -> DataFrame:
    """Usable deliveries per (sender, batch_date): sorted names, count, sorted feeds."""
    ok = classified.where(F.col("status") == "ok")
    return ok.groupBy("sender", "batch_date").agg(
        F.array_join(F.sort_array(F.collect_list("name")), "|").alias("names"),
        F.count("*").cast("int").alias("n_files"),
        F.array_join(F.sort_array(F.collect_set("feed")), ",").alias("feeds"),
    )


def complete_batches(classified: DataFrame, ledger: DataFrame, feeds: tuple[str, ...] = FEEDS) -> DataFrame:
    """Candidates of batches that have every feed, each marked chosen or superseded.

    A (sender, batch_date) is complete when its non-ledgered usable deliveries
    cover all feeds. Per feed the greatest time token wins, ties going to the
    greater name; the others are superseded. Incomplete batches give no rows.
    """
    cand = candidates(classified, ledger).where(F.col("feed").isin(*feeds))
    batch = Window.partitionBy("sender", "batch_date")
    per_feed = Window.partitionBy("sender", "batch_date", "feed").orderBy(
        F.col("time_token").desc(), F.col("name").desc())
    return (
        cand.withColumn("n_feeds", F.size(F.collect_set("feed").over(batch)))
        .where(F.col("n_feeds") == len(feeds))
        .withColumn("chosen", F.row_number().over(per_feed) == 1)
        .select("sender", "batch_date", "feed", "name", "chosen", "path", "time_token")
    )


def chosen_deliveries(classified: DataFrame, ledger: DataFrame) -> DataFrame:
    """The delivery of each feed that loads for each complete batch, with its file stamp."""
    return (
        complete_batches(classified, ledger).where("chosen")
        .select("sender", "batch_date", "feed", "name", "path",
                file_creation_ts(F.col("batch_date"), F.col("time_token")).alias("filecreationts"))
    )


def pair_deliveries(classified: DataFrame, ledger: DataFrame,
                    left: str = "ALM", right: str = "POS_CONTRIBUTION_TB") -> DataFrame:
    """Pair the k-th left-feed delivery of a (sender, date) with its k-th right-feed one.

    Each feed's candidates are ranked by time token, then name; ranks present
    in only one feed wait for a later run.
    """
    cand = candidates(classified, ledger).where(F.col("feed").isin(left, right))
    rank = Window.partitionBy("sender", "batch_date", "feed").orderBy("time_token", "name")
    ranked = cand.withColumn("pair_rank", F.row_number().over(rank))
    lhs = ranked.where(F.col("feed") == left).select(
        "sender", "batch_date", "pair_rank", F.col("name").alias("alm_name"))
    rhs = ranked.where(F.col("feed") == right).select(
        "sender", "batch_date", "pair_rank", F.col("name").alias("pos_name"))
    return lhs.join(rhs, ["sender", "batch_date", "pair_rank"], "inner")


def delivery_status_report(classified: DataFrame, ledger: DataFrame,
                           feeds: tuple[str, ...] = FEEDS) -> DataFrame:
    """One load status per landing file, with the feeds a waiting batch still lacks.

    Status, first that applies: unrelated / malformed (from the name), loaded
    (in the ledger), ready (chosen), superseded (in a complete batch, not
    chosen), waiting.
    """
    loaded = _ledger_names(ledger).distinct().withColumn("in_ledger", F.lit(True))
    gate = complete_batches(classified, ledger, feeds).select("name", "chosen")
    cand = candidates(classified, ledger)
    present = cand.groupBy("sender", "batch_date").agg(F.collect_set("feed").alias("present"))
    all_feeds = F.array(*[F.lit(f) for f in sorted(feeds)])
    base = (
        classified.join(loaded, "name", "left")
        .join(gate, "name", "left")
        .join(present, ["sender", "batch_date"], "left")
    )
    status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("in_ledger"), F.lit("loaded"))
        .when(F.col("chosen"), F.lit("ready"))
        .when(F.col("chosen").isNotNull(), F.lit("superseded"))
        .otherwise(F.lit("waiting"))
    )
    missing = F.array_join(
        F.array_except(all_feeds, F.coalesce(F.col("present"), F.array().cast("array<string>"))), ",")
    return base.select("path", "name", status.alias("status"), missing.alias("missing")).select(
        "path", "name", "status",
        F.when(F.col("status") == "waiting", F.col("missing")).alias("missing_feeds"),
    )


def sender_feed_gaps(classified: DataFrame, feeds: tuple[str, ...] = FEEDS) -> DataFrame:
    """Per sender and batch date with any usable delivery, the feeds never delivered."""
    ok = classified.where(F.col("status") == "ok")
    present = ok.groupBy("sender", "batch_date").agg(F.collect_set("feed").alias("present"))
    all_feeds = F.array(*[F.lit(f) for f in feeds])
    return present.select(
        "sender", "batch_date", F.explode(F.array_except(all_feeds, F.col("present"))).alias("feed"))


def late_redeliveries(classified: DataFrame, landing: DataFrame, feeds: tuple[str, ...] = FEEDS) -> DataFrame:
    """Usable deliveries that arrived after their batch already had every feed.

    A batch becomes complete at the first moment each feed has arrived at
    least once: the latest of the per-feed earliest arrivals. Deliveries of
    the batch arriving after that moment are reported with their delay in
    hours. Two small aggregations over the listing and one join; batches
    that never complete give no rows.
    """
    usable = classified.where(F.col("status") == "ok").join(
        landing.select("path", "modified_at"), "path", "inner")
    complete = batch_completion_times(classified, landing, feeds)
    late = usable.join(complete, ["sender", "batch_date"], "inner").where(F.col("modified_at") > F.col("complete_at"))
    delay = (F.unix_micros(F.col("modified_at").cast("timestamp"))
             - F.unix_micros(F.col("complete_at").cast("timestamp"))) / F.lit(3_600_000_000.0)
    return late.select("sender", "batch_date", "feed", "name", "modified_at", "complete_at",
                       F.round(delay, 3).alias("delay_hours"))


def batch_completion_times(classified: DataFrame, landing: DataFrame, feeds: tuple[str, ...] = FEEDS) -> DataFrame:
    """When each (sender, batch_date) first had every feed: the latest per-feed first arrival."""
    usable = classified.where(F.col("status") == "ok").join(
        landing.select("path", "modified_at"), "path", "inner")
    first = usable.groupBy("sender", "batch_date", "feed").agg(F.min("modified_at").alias("first_at"))
    return first.groupBy("sender", "batch_date").agg(
        F.count("*").alias("n_feeds"), F.max("first_at").alias("complete_at")
    ).where(F.col("n_feeds") == len(feeds)).drop("n_feeds")


def batch_load_latency(classified: DataFrame, landing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per loaded batch: when it became complete, when it was loaded, and the hours between.

    Batches are taken from the load ledger (batch_id = sender_batchdate);
    a batch whose deliveries never completed in the listing keeps NULL
    completion and latency.
    """
    loads = ledger.groupBy("batch_id").agg(
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
        F.count_distinct("loaded_at").alias("n_loads"))
    complete = batch_completion_times(classified, landing).select(
        F.concat_ws("_", "sender", "batch_date").alias("batch_id"), "complete_at")
    hours = (F.unix_micros(F.col("first_loaded_at").cast("timestamp"))
             - F.unix_micros(F.col("complete_at").cast("timestamp"))) / F.lit(3_600_000_000.0)
    return loads.join(complete, "batch_id", "left").select(
        "batch_id", "complete_at", "first_loaded_at", "last_loaded_at", "n_loads",
        F.round(hours, 3).alias("hours_to_load"))


def ledger_double_loads(ledger: DataFrame) -> DataFrame:
    """Names the ledger records more than once."""
    return (
        ledger.groupBy("name").agg(
            F.count("*").alias("n_loads"),
            F.count_distinct("batch_id").alias("n_batches"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        ).where(F.col("n_loads") >= 2)
    )


def monthly_landing_summary(spark: SparkSession, landing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files and loaded files per month of arrival, as SQL over temporary views."""
    landing.createOrReplaceTempView("landing")
    ledger.createOrReplaceTempView("ledger")
    return spark.sql(MONTHLY_LANDING_SQL)


MONTHLY_LANDING_SQL = """
SELECT date_format(l.modified_at, 'yyyy-MM') AS month,
       count(*) AS n_files,
       count(k.name) AS n_loaded
FROM landing l
LEFT JOIN (SELECT DISTINCT name FROM ledger) k ON l.name = k.name
GROUP BY 1
"""


# Runners over a folder of tables --------------------------------------------------

def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "landing_files")


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "ingest_ledger")


def run_classify_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_deliveries(_landing(spark, tables_dir))


def run_delivery_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_timestamps(classify_deliveries(_landing(spark, tables_dir)))


def run_group_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_deliveries(classify_deliveries(_landing(spark, tables_dir)))


def run_complete_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complete_batches(classify_deliveries(_landing(spark, tables_dir)),
                            _ledger(spark, tables_dir)).select(
        "sender", "batch_date", "feed", "name", "chosen")


def run_pending_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pending_deliveries(_landing(spark, tables_dir), _ledger(spark, tables_dir))


def run_pair_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pair_deliveries(classify_deliveries(_landing(spark, tables_dir)), _ledger(spark, tables_dir))


def run_delivery_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_status_report(classify_deliveries(_landing(spark, tables_dir)),
                                  _ledger(spark, tables_dir))


def run_sender_feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sender_feed_gaps(classify_deliveries(_landing(spark, tables_dir)))


def run_late_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing = _landing(spark, tables_dir)
    return late_redeliveries(classify_deliveries(landing), landing)


def run_batch_load_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing = _landing(spark, tables_dir)
    return batch_load_latency(classify_deliveries(landing), landing, _ledger(spark, tables_dir))


def run_ledger_double_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_double_loads(_ledger(spark, tables_dir))


def run_query_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_landing_summary(spark, _landing(spark, tables_dir), _ledger(spark, tables_dir))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# the delivery reports return; the tests compare the Spark jobs with it.

_CLASSIFIED_CTE = """
t AS (
  SELECT path, name, string_split(name, '_') AS tok,
         CASE WHEN contains(name, 'POS_CONTRIBUTION_TB') THEN 'POS_CONTRIBUTION_TB'
              WHEN contains(name, 'ALM') THEN 'ALM'
              WHEN contains(name, 'IMP') THEN 'IMP'
              WHEN contains(name, 'CREDIT') THEN 'CREDIT' END AS feed
  FROM landing_files),
r AS (SELECT *, CASE WHEN feed = 'POS_CONTRIBUTION_TB' THEN 5 ELSE 3 END AS di FROM t),
s AS (
  SELECT path, name, tok[1] AS sender, feed,
         CASE WHEN feed IS NOT NULL THEN tok[di] END AS batch_date,
         CASE WHEN feed IS NOT NULL THEN split_part(tok[di + 1], '.', 1) END AS time_token,
         tok[di + 1] IS NOT NULL AS has_time
  FROM r),
c AS (
  SELECT path, name, sender, feed, batch_date, time_token,
         CASE WHEN feed IS NULL THEN 'unrelated'
              WHEN NOT ends_with(name, '.zip') OR NOT has_time
                   OR NOT coalesce(regexp_full_match(batch_date, '[0-9]{8}'), false)
                   OR try_strptime(batch_date, '%Y%m%d') IS NULL
                   OR NOT coalesce(regexp_full_match(time_token, '[0-9]{9}'), false) THEN 'malformed'
              ELSE 'ok' END AS status
  FROM s),
cand AS (SELECT * FROM c WHERE status = 'ok' AND name NOT IN (SELECT name FROM ingest_ledger)),
full_batches AS (SELECT sender, batch_date FROM cand GROUP BY 1, 2 HAVING count(DISTINCT feed) = 4),
gate AS (
  SELECT sender, batch_date, feed, name,
         row_number() OVER (PARTITION BY sender, batch_date, feed ORDER BY time_token DESC, name DESC) = 1
           AS chosen
  FROM cand JOIN full_batches USING (sender, batch_date))
"""

CLASSIFY_DELIVERIES_SQL = f"WITH {_CLASSIFIED_CTE} SELECT * FROM c"

DELIVERY_TIMESTAMPS_SQL = f"""WITH {_CLASSIFIED_CTE}
SELECT path, feed, batch_date,
       CASE WHEN CAST(substr(time_token, 1, 2) AS INT) <= 23 AND CAST(substr(time_token, 3, 2) AS INT) <= 59
                 AND CAST(substr(time_token, 5, 2) AS INT) <= 59
            THEN strftime(strptime(batch_date, '%Y%m%d'), '%Y-%m-%d') || 'T' || substr(time_token, 1, 2) || ':'
                 || substr(time_token, 3, 2) || ':' || substr(time_token, 5, 2) || '.'
                 || substr(time_token, 7, 3) || '000' END AS filecreationts
FROM c WHERE status = 'ok'"""

GROUP_DELIVERIES_SQL = f"""WITH {_CLASSIFIED_CTE}
SELECT sender, batch_date, string_agg(name, '|' ORDER BY name) AS names, CAST(count(*) AS INT) AS n_files,
       string_agg(DISTINCT feed, ',' ORDER BY feed) AS feeds
FROM c WHERE status = 'ok' GROUP BY 1, 2"""

COMPLETE_BATCHES_SQL = f"WITH {_CLASSIFIED_CTE} SELECT sender, batch_date, feed, name, chosen FROM gate"

PENDING_DELIVERIES_SQL = """
SELECT path, name, modified_at FROM landing_files WHERE name NOT IN (SELECT name FROM ingest_ledger)"""

PAIR_DELIVERIES_SQL = f"""WITH {_CLASSIFIED_CTE},
rk AS (SELECT *, row_number() OVER (PARTITION BY sender, batch_date, feed ORDER BY time_token, name) AS k
       FROM cand WHERE feed IN ('ALM', 'POS_CONTRIBUTION_TB'))
SELECT a.sender, a.batch_date, CAST(a.k AS INT) AS pair_rank, a.name AS alm_name, p.name AS pos_name
FROM rk a JOIN rk p ON a.sender = p.sender AND a.batch_date = p.batch_date AND a.k = p.k
WHERE a.feed = 'ALM' AND p.feed = 'POS_CONTRIBUTION_TB'"""

DELIVERY_STATUS_REPORT_SQL = f"""WITH {_CLASSIFIED_CTE},
present AS (SELECT sender, batch_date, list(DISTINCT feed) AS feeds FROM cand GROUP BY 1, 2),
st AS (
  SELECT c.path, c.name, p.feeds,
         CASE WHEN c.status <> 'ok' THEN c.status
              WHEN c.name IN (SELECT name FROM ingest_ledger) THEN 'loaded'
              WHEN g.chosen THEN 'ready'
              WHEN g.chosen IS NOT NULL THEN 'superseded'
              ELSE 'waiting' END AS status
  FROM c LEFT JOIN gate g ON g.name = c.name
  LEFT JOIN present p ON p.sender = c.sender AND p.batch_date = c.batch_date)
SELECT path, name, status,
       CASE WHEN status = 'waiting' THEN array_to_string(
            list_filter(['ALM', 'CREDIT', 'IMP', 'POS_CONTRIBUTION_TB'],
                        lambda f: NOT list_contains(coalesce(feeds, []), f)), ',') END AS missing_feeds
FROM st"""

SENDER_FEED_GAPS_SQL = f"""WITH {_CLASSIFIED_CTE},
ok AS (SELECT DISTINCT sender, batch_date FROM c WHERE status = 'ok'),
f AS (SELECT unnest(['POS_CONTRIBUTION_TB', 'ALM', 'IMP', 'CREDIT']) AS feed)
SELECT ok.sender, ok.batch_date, f.feed FROM ok CROSS JOIN f
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.status = 'ok' AND c.sender = ok.sender
                  AND c.batch_date = ok.batch_date AND c.feed = f.feed)"""

LEDGER_DOUBLE_LOADS_SQL = """
SELECT name, count(*) AS n_loads, count(DISTINCT batch_id) AS n_batches,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM ingest_ledger GROUP BY name HAVING count(*) >= 2"""

MONTHLY_LANDING_SUMMARY_SQL = """
SELECT strftime(modified_at, '%Y-%m') AS month, count(*) AS n_files,
       count(*) FILTER (WHERE name IN (SELECT name FROM ingest_ledger)) AS n_loaded
FROM landing_files GROUP BY 1"""

LATE_REDELIVERIES_SQL = f"""WITH {_CLASSIFIED_CTE},
u AS (SELECT c.*, l.modified_at FROM c JOIN landing_files l USING (path) WHERE c.status = 'ok'),
f AS (SELECT sender, batch_date, feed, min(modified_at) AS first_at FROM u GROUP BY 1, 2, 3),
k AS (SELECT sender, batch_date, max(first_at) AS complete_at FROM f GROUP BY 1, 2 HAVING count(*) = 4)
SELECT u.sender, u.batch_date, u.feed, u.name, u.modified_at, k.complete_at,
       round(date_diff('microsecond', k.complete_at, u.modified_at) / 3600000000.0, 3) AS delay_hours
FROM u JOIN k USING (sender, batch_date)
WHERE u.modified_at > k.complete_at"""

BATCH_LOAD_LATENCY_SQL = f"""WITH {_CLASSIFIED_CTE},
u AS (SELECT c.*, l.modified_at FROM c JOIN landing_files l USING (path) WHERE c.status = 'ok'),
f AS (SELECT sender, batch_date, feed, min(modified_at) AS first_at FROM u GROUP BY 1, 2, 3),
k AS (SELECT sender || '_' || batch_date AS batch_id, max(first_at) AS complete_at
      FROM f GROUP BY sender, batch_date HAVING count(*) = 4),
g AS (SELECT batch_id, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
             count(DISTINCT loaded_at) AS n_loads FROM ingest_ledger GROUP BY batch_id)
SELECT g.batch_id, k.complete_at, g.first_loaded_at, g.last_loaded_at, g.n_loads,
       round(date_diff('microsecond', k.complete_at, g.first_loaded_at) / 3600000000.0, 3) AS hours_to_load
FROM g LEFT JOIN k USING (batch_id)"""
