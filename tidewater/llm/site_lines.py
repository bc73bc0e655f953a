"""Line deduplication by site-relative frequency.

Navigation, adverts and footers repeat over the pages of a site. A line is boilerplate if it is on more
than a given share of its site's pages; such lines are dropped, all others stay in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import table

BOILERPLATE_RATIO = 0.2
# A line on a single page isn't boilerplate, even where that page is the whole site.
LEAST_PAGES = 2
# A site's pages meet its boilerplate in so many tasks, however many pages it has.
SITE_PARTS = 64

_HIDDEN = r"(?is)<(script|style|title|noscript)\b.*?</\1\s*>|<!--.*?-->"
_BREAKS = (r"(?i)</?(?:p|br|hr|div|li|ul|ol|h[1-6]|tr|td|th|table|nav|article|aside|section|header|footer|main"
           r"|form|blockquote|pre|body|html|head)\b[^>]*>")
# The references that pages use in text; &amp; comes last, so that &amp;lt; stays &lt;.
_REFERENCES = (("&nbsp;", " "), ("&middot;", "·"), ("&copy;", "©"), ("&quot;", '"'), ("&#39;", "'"),
               ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&"))


def page_text(html: Column) -> Column:
    """The visible text of a page, a line for each block element."""
    text = F.regexp_replace(html, _HIDDEN, "\n")
    text = F.regexp_replace(F.regexp_replace(text, _BREAKS, "\n"), "<[^>]*>", "")
    for reference, character in _REFERENCES:
        text = F.replace(text, F.lit(reference), F.lit(character))
    return text


def url_host(url: Column) -> Column:
    """Lower-case host of an address, null if it has none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def drop_site_lines(frame: DataFrame, id_col: str, site: Column, text: Column, ratio: float = BOILERPLATE_RATIO,
                    least_pages: int = LEAST_PAGES) -> DataFrame:
    """One row per input row: the key as ``id``, site, n_lines, n_dropped and the ``text`` that stays.

    Lines are trimmed and empty ones left out. Lines that are on over ``ratio`` of the site's pages,
    and on ``least_pages`` at least, are dropped wherever they occur. Rows without a site keep all
    their lines; a null text has none. Repeated rows count as pages of their own.
    """
    lines = F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), "[\r\n]+"), lambda x: F.trim(F.regexp_replace(x, r"\s+", " "))),
                     lambda x: x != "")
    pages = frame.select(F.col(id_col).alias("id"), site.alias("site"), lines.alias("lines"))
    sited = pages.where("site is not null")
    # Counts combine within each task first, so neither a large site nor a frequent line makes a large group.
    on_pages = sited.select("site", F.explode(F.array_distinct("lines")).alias("line")).groupBy("site", "line") \
        .agg(F.count("*").alias("n")).where(F.col("n") >= least_pages)
    totals = sited.groupBy("site").agg(F.count("*").alias("n_pages"))
    # A site has at most (mean lines of a page) / ratio boilerplate lines, so the list stays short.
    boilerplate = on_pages.join(totals, "site").where(F.col("n") > ratio * F.col("n_pages")) \
        .groupBy("site").agg(F.collect_list("line").alias("boilerplate")) \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SITE_PARTS - 1))))
    kept = F.when(F.col("boilerplate").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: ~F.array_contains("boilerplate", x)))
    pages = pages.withColumn("part", F.pmod(F.xxhash64("id", F.size("lines")), F.lit(SITE_PARTS)).cast("int"))
    return pages.join(boilerplate, ["site", "part"], "left").withColumn("kept", kept).select(
        "id", "site", F.size("lines").alias("n_lines"), (F.size("lines") - F.size("kept")).alias("n_dropped"),
        F.array_join("kept", "\n").alias("text"))


def run_site_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The text of all web pages without their sites' boilerplate."""
    pages = table(spark, sf_dir, "pages")
    return drop_site_lines(pages, "page_id", url_host(F.col("url")), page_text(F.col("html"))) \
        .withColumnRenamed("id", "page_id").withColumnRenamed("site", "host")
