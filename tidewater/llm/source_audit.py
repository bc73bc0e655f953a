"""How the vocabulary of each source differs from the other sources of its language.

Documents become exact sparse count vectors over one vocabulary, with Spark's CountVectorizer; of it, each
language keeps the terms that enough of its own documents have. Summed by source, the vectors give each term's
smoothed share in parts per billion, and a divergence (p - q)^2 / (p + q) between two shares of a term. Two
kinds of result come of it: the distance between each two sources of a language, and the terms that a source
uses most beyond the language's own share.

Most sources lack most terms, so a pair is evaluated from three sparse parts: what each source would
differ if the other had none of its terms, a correction for the terms that both have, and one constant
for the terms that neither has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import written
from tidewater.session import delete_at_exit, new_work_dir, table

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# No document count, however large, cuts the vocabulary.
VOCABULARY_SIZE = 2**31 - 1
# Terms are dealt over groups of about so many for comparing pairs of sources.
TERMS_PER_GROUP = 4096
_NO_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_SHARE = "1 + (1000000000 * (cast({count} AS decimal(18)) + 2)) div (cast(n AS decimal(18)) + 2 * v)"


def term_lists(frame: DataFrame, lang_col: str, source_col: str, text_col: str) -> DataFrame:
    """lang, source and terms of every row."""
    lang, source, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang_col, source_col, text_col))
    # One pass over the whole text costs less than a call for each term. In plain ASCII, lower changes only A-Z and is faster.
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)) \
        .otherwise(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return frame.select(lang.alias("lang"), source.alias("source"), F.array_remove(F.split(lowered, _NO_TERM), "").alias("terms"))


def count_terms(documents: DataFrame, least_documents: int) -> tuple[DataFrame, DataFrame]:
    """(lang, source, term_no, count, lang_count) of the kept terms that a source has, and their names (term_no, term)."""
    spark = documents.sparkSession
    # A term that enough documents of one language have is in as many of all, so one vocabulary serves every language.
    # The vocabulary depends on the number of documents with a term, so each counts its terms once.
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(least_documents),
                            vocabSize=VOCABULARY_SIZE).fit(documents.select(F.array_distinct("terms").alias("terms")))
    # The stored model hands the vocabulary to executors without a way through Python.
    path = new_work_dir(spark, "vocabulary")
    model.save(path)
    delete_at_exit(spark, path)
    names = spark.read.parquet(f"{path}/data").select(F.posexplode("vocabulary").alias("term_no", "term"))
    vectors = model.transform(documents).select("lang", "source", F.unwrap_udt("vector").alias("v"))
    counts = vectors.select("lang", "source", F.explode(F.arrays_zip("v.indices", "v.values")).alias("t")) \
        .groupBy("lang", "source", F.col("t.indices").alias("term_no")) \
        .agg(F.sum(F.col("t.values").cast("long")).alias("count"), F.count("*").alias("n_documents"))
    counts = written(counts, "term-counts")
    of_lang = counts.groupBy("lang", "term_no").agg(F.sum("count").alias("lang_count"), F.sum("n_documents").alias("n_documents")) \
        .where(F.col("n_documents") >= least_documents).drop("n_documents")
    return written(counts.drop("n_documents").join(of_lang, ["lang", "term_no"]), "kept-term-counts"), names


def divergence(p: str, q: str) -> Column:
    """The divergence of two shares, rounded down. Shares are at most 10^9 + 1, so the square fits 64 bits."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def shared_corrections(shares: DataFrame, n_groups: int) -> DataFrame:
    """lang, low, high and value: for sources that share terms, the sum over these of

    f(p, q) - f(p, q0) - f(p0, q) + f(p0, q0), where p0 and q0 are the sources' shares of absent terms.
    ``shares`` has source numbers within each language. Each task adds up its terms, so it hands on one row
    for a pair and not one for each term that the pair shares.
    """
    def f(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    def corrections(key: tuple, rows: pa.Table) -> pa.Table:
        source, term, p, p0 = (rows[c].to_numpy() for c in ("source_no", "term_no", "p", "p0"))
        order = np.lexsort((source, term))
        source, term, p, p0 = source[order], term[order], p[order], p0[order]
        sums: dict[int, int] = {}
        left = np.arange(len(term))
        for distance in range(1, len(term)):
            # Rows of one term lie together; pair each with the one so many places on.
            left = left[left + distance < len(term)]
            left = left[term[left] == term[left + distance]]
            if not len(left):
                break
            right = left + distance
            value = f(p[left], p[right]) - f(p[left], p0[right]) - f(p0[left], p[right]) + f(p0[left], p0[right])
            pairs, place = np.unique(source[left] << 32 | source[right], return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, place, value)
            for pair, n in zip(pairs.tolist(), total.tolist()):
                sums[pair] = sums.get(pair, 0) + n
        pairs = np.fromiter(sums, np.int64, len(sums))
        return pa.table({"lang": pa.array([key[0].as_py()] * len(sums), pa.string()), "low": pairs >> 32,
                         "high": pairs & 0xFFFFFFFF, "value": pa.array(sums.values(), pa.int64())})

    return shares.select("lang", F.pmod(F.hash("term_no"), F.lit(n_groups)).alias("terms"), "source_no", "term_no", "p", "p0") \
        .groupBy("lang", "terms").applyInArrow(corrections, "lang string, low long, high long, value long") \
        .groupBy("lang", "low", "high").agg(F.sum("value").alias("value"))


def compare_sources(sources: DataFrame, shares: DataFrame, n_groups: int) -> DataFrame:
    """lang, source, item (the other source) and value of each ordered pair of sources of a language."""
    one, other = (sources.select("lang", F.col("source_no").alias(f"{x}_no"), F.col("source").alias(x), F.col("p0").alias(f"{x}_p0"),
                                 F.col("n_terms").alias(f"{x}_terms"), *(["v"] if x == "low" else [])) for x in ("low", "high"))
    pairs = one.join(other, "lang").where("low_no < high_no")
    # A source's terms that occur equally often have equal shares, so each such group is evaluated once.
    levels = shares.groupBy("lang", "source_no", "p").agg(F.count("*").alias("n_equal"))
    alone = levels.join(sources.select("lang", F.col("source_no").alias("other_no"), F.col("p0").alias("q0")), "lang") \
        .where("source_no != other_no") \
        .groupBy("lang", F.least("source_no", "other_no").alias("low_no"), F.greatest("source_no", "other_no").alias("high_no")) \
        .agg(F.sum(divergence("p", "q0") * F.col("n_equal")).alias("alone"))
    both = shared_corrections(shares, n_groups).select("lang", F.col("low").alias("low_no"), F.col("high").alias("high_no"),
                                                       F.col("value").alias("both"))
    key = ["lang", "low_no", "high_no"]
    absent = divergence("low_p0", "high_p0") * (F.col("v") - F.col("low_terms") - F.col("high_terms"))
    value = F.coalesce(absent, F.lit(0)) + F.coalesce("alone", F.lit(0)) + F.coalesce("both", F.lit(0))
    valued = pairs.join(alone, key, "left").join(both, key, "left").withColumn("value", value.cast("long"))
    ways = F.array(F.struct(F.col("low").alias("source"), F.col("high").alias("item")),
                   F.struct(F.col("high").alias("source"), F.col("low").alias("item")))
    return valued.select("lang", "value", F.explode(ways).alias("way")).select("lang", "way.source", "way.item", "value")


def audit_sources(frame: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                  least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank of two reports on every source of every language.

    ``pair``: each other source of the language, with their distance, the largest first. ``term``: the
    ``top_terms`` terms that stand out in the source. Terms are runs of letters (A-Z lowered) in at least
    ``least_documents`` documents of the language. Null languages, sources and texts count as empty text;
    repeated rows count each time; a source without terms is compared as well; ties are in byte order; an
    empty table gives no rows.
    """
    documents = term_lists(frame, lang_col, source_col, text_col)
    spark = frame.sparkSession
    every = written(documents.groupBy("lang", "source").agg(F.count("*").alias("n_documents")), "sources")
    if every.isEmpty():
        return spark.createDataFrame([], "lang string, source string, part string, item string, value long, rank int")
    counts, names = count_terms(documents, least_documents)
    of_lang = written(counts.groupBy("lang", "term_no").agg(F.first("lang_count").alias("lang_count")), "lang-term-counts")
    sizes = of_lang.groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_count").alias("lang_n"))
    numbered = Window.partitionBy("lang").orderBy("source")
    sources = written(
        every.join(counts.groupBy("lang", "source").agg(F.sum("count").alias("n"), F.count("*").alias("n_terms")), ["lang", "source"], "left")
        .join(sizes, "lang", "left").fillna(0, ["n", "n_terms", "v", "lang_n"])
        .withColumn("source_no", F.row_number().over(numbered).cast("long"))
        .withColumn("p0", F.when(F.col("v") > 0, F.expr(_SHARE.format(count="0")))), "source-sizes")
    shares = written(counts.join(sources.select("lang", "source", "source_no", "n", "v", "p0", "lang_n"), ["lang", "source"])
                     .withColumn("p", F.expr(_SHARE.format(count="count"))), "term-shares")
    n_groups = 1 + (of_lang.groupBy("lang").count().agg(F.max("count")).first()[0] or 0) // TERMS_PER_GROUP
    pairs = compare_sources(sources, shares, n_groups)

    lang_share = F.expr(_SHARE.format(count="lang_count").replace("cast(n ", "cast(lang_n "))
    terms = shares.withColumn("q", lang_share).where("p > q") \
        .select("lang", "source", "term_no", divergence("p", "q").alias("value"))
    named = terms.join(names, "term_no").select("lang", "source", F.col("term").alias("item"), "value")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(best).alias("rank")).unionByName(
        named.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)
        .select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))


def run_source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Differences between the sources of all documents."""
    return audit_sources(table(spark, sf_dir, "documents"))
