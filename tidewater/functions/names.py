"""Column expressions over delivery file names.

A delivery is named ``<sender>_<feed>_<yyyyMMdd>_<HHmmssSSS>.zip``. The feed
``POS_CONTRIBUTION_TB`` itself holds two underscores, so its date and time sit
two tokens further right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The four delivery feeds, in the order in which a name is tested for them:
# the first one the name contains (case-sensitive) is its feed.
FEEDS = ("POS_CONTRIBUTION_TB", "ALM", "IMP", "CREDIT")

# Zero-based token positions of (date, time) after splitting a name on '_'.
FEED_TOKENS = {
    "POS_CONTRIBUTION_TB": (4, 5),
    "ALM": (2, 3),
    "IMP": (2, 3),
    "CREDIT": (2, 3),
}


def classify(df: DataFrame, name_col: str = "name") -> DataFrame:
    """Add sender, feed, batch_date, time_token and status for the names in ``name_col``.

    status is ``unrelated`` when no feed is found, ``malformed`` when the name
    does not end in ``.zip``, a token is missing, the date is not a calendar
    date written ``yyyyMMdd`` or the time is not exactly nine digits, else
    ``ok``. Unrelated names get no date or time; malformed ones keep what
    could be read.

    The work is staged in successive projections (tokens and feed first,
    then the token positions, then the checks), so every intermediate value
    is computed once per row instead of being inlined into each column that
    uses it.
    """
    name = F.col(name_col)
    feed = F.coalesce(*[F.when(name.contains(f), F.lit(f)) for f in FEEDS])
    idx = F.coalesce(*[F.when(F.col("feed") == f, F.lit(FEED_TOKENS[f][0])) for f in FEEDS])
    staged = (
        df.withColumns({"_tok": F.split(name, "_"), "feed": feed})
        .withColumn("_di", idx)
        .withColumns({"_raw_date": F.get(F.col("_tok"), F.col("_di")),
                      "_raw_time": F.get(F.col("_tok"), F.col("_di") + 1)})
        .withColumn("_time", F.split_part(F.col("_raw_time"), F.lit("."), F.lit(1)))
    )
    raw_date, raw_time, time_token = F.col("_raw_date"), F.col("_raw_time"), F.col("_time")
    valid_date = raw_date.rlike(r"^[0-9]{8}$") & F.try_to_date(raw_date, "yyyyMMdd").isNotNull()
    valid_time = time_token.rlike(r"^[0-9]{9}$")
    status = (
        F.when(F.col("feed").isNull(), F.lit("unrelated"))
        .when(~name.endswith(".zip"), F.lit("malformed"))
        .when(raw_date.isNull() | raw_time.isNull(), F.lit("malformed"))
        .when(~valid_date | ~valid_time, F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )
    return staged.withColumns({
        "sender": F.get(F.col("_tok"), 0),
        "batch_date": F.when(F.col("feed").isNotNull(), raw_date),
        "time_token": F.when(F.col("feed").isNotNull() & raw_time.isNotNull(), time_token),
        "status": status,
    }).drop("_tok", "_di", "_raw_date", "_raw_time", "_time")


def file_creation_ts(batch_date: Column, time_token: Column) -> Column:
    """ISO text ``yyyy-MM-ddTHH:mm:ss.ffffff`` from a date and an ``HHmmssSSS`` time.

    Built from the tokens themselves, so no time zone ever applies; an hour
    above 23 or a minute or second above 59 gives NULL. Milliseconds become
    microseconds by appending ``000``.
    """
    hh = F.substring(time_token, 1, 2)
    mi = F.substring(time_token, 3, 2)
    ss = F.substring(time_token, 5, 2)
    ms = F.substring(time_token, 7, 3)
    ok = (
        time_token.rlike(r"^[0-9]{9}$")
        & (hh.cast("int") <= 23) & (mi.cast("int") <= 59) & (ss.cast("int") <= 59)
        & F.try_to_date(batch_date, "yyyyMMdd").isNotNull()
    )
    text = F.concat(
        F.substring(batch_date, 1, 4), F.lit("-"), F.substring(batch_date, 5, 2), F.lit("-"),
        F.substring(batch_date, 7, 2), F.lit("T"), hh, F.lit(":"), mi, F.lit(":"), ss,
        F.lit("."), ms, F.lit("000"),
    )
    return F.when(ok, text)


def format_iso_micros(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss.ffffff`` text."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
