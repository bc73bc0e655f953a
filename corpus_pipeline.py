"""Prepares a training corpus: from raw documents to packed token sequences.

    python -c "import corpus_pipeline as c; c.run(spark, 'hdfs:///corpus').write.parquet('hdfs:///packed')"

Each stage works on what the one before has kept, written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, exact_dedup, ngram_join, packing, quality, secrets
from tidewater.llm.common import written
from tidewater.session import table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the table ``labels``, doesn't reject."""
    model = quality.train_quality(docs, table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_column(model, F.col("text")) >= quality.THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space."""
    kept = exact_dedup.find_exact_copies(docs).where("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256")
    digest = F.sha2(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", ""), 256)
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (digest == kept["text_sha256"])
    repeated = docs.groupBy("doc_id").count().where("count > 1").limit(1).count()
    stays = docs.join(kept, same, "left_semi")
    # Rows repeated with their key and text are one document.
    return stays.dropDuplicates(["doc_id", "text"]) if repeated else stays


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of similar texts; documents without a key all stay."""
    first = ngram_join.join_similar(docs).where("component_id = doc_id").select(F.col("doc_id").alias("first_id")).distinct()
    named = docs.where("doc_id is not null")
    return named.join(first, named["doc_id"] == first["first_id"], "left_semi").unionByName(docs.where("doc_id is null"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of each credential; ``n_chars`` follows the text."""
    masked = docs.withColumn("text", secrets.masked_column(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return packing.pack_documents(docs, bpe.word_tokenizer_path())


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("credentials", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
