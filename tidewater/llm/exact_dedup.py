"""Exact deduplication by block naming.

Each text, without its white space, is cut into fixed-size blocks. Sorting the blocks gives equal
blocks equal integer names. Adjacent names are then paired and the pairs named in the same way, until
one name is left for each text. No step compares by hash alone, so two texts share the last name
exactly when they are equal, however long they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import keyed_texts, record_batch, written
from tidewater.session import table

BLOCK_BYTES = 16_384
# Blocks and pairs are sorted within so many groups by hash; a name holds the group and the rank in it.
GROUPS = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_BLOCKS_SCHEMA = """doc_id long, row long, n_chars long, text_sha256 string, block_refs array<long>,
    ref long, block binary"""


def cut_blocks(frame: DataFrame, id_col: str, text_col: str, block_bytes: int) -> DataFrame:
    """A row for each text (its length, digest and block references) and one for each block.

    Copies of a block within one batch are stored once, so that a text copied very often
    contributes a few blocks per task instead of one per copy.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40  # numbers rows and blocks uniquely over all tasks
        for batch in batches:
            refs, digests, known = [], [], {}
            first_row = number
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                bare = text.translate(None, WHITE_SPACE)
                digests.append(hashlib.sha256(bare).hexdigest())
                pieces = [bare[i:i + block_bytes] for i in range(0, max(1, len(bare)), block_bytes)]
                refs.append([known.setdefault(p, first_row + len(known)) for p in pieces])
            n = batch.num_rows
            number += max(n, len(known))
            yield _aligned(n, {"doc_id": batch.column(0), "row": pa.array(range(first_row, first_row + n), pa.int64()),
                               "n_chars": pc.utf8_length(batch.column(1)).cast(pa.int64()),
                               "text_sha256": pa.array(digests, pa.string()),
                               "block_refs": pa.array(refs, pa.list_(pa.int64()))})
            yield _aligned(len(known), {"ref": pa.array(known.values(), pa.int64()),
                                        "block": pa.array(known.keys(), pa.binary())})

    return keyed_texts(frame, id_col, text_col).mapInArrow(cut, _BLOCKS_SCHEMA)


def _aligned(n: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    types = {"doc_id": pa.int64(), "row": pa.int64(), "n_chars": pa.int64(), "text_sha256": pa.string(),
             "block_refs": pa.list_(pa.int64()), "ref": pa.int64(), "block": pa.binary()}
    return record_batch({c: columns.get(c, pa.nulls(n, t)) for c, t in types.items()})


def _named(frame: DataFrame, *content: str) -> DataFrame:
    """Add ``name``: an integer that is equal exactly for rows with equal ``content`` columns."""
    group: Column = F.pmod(F.xxhash64(*content), F.lit(GROUPS))
    ordered = Window.partitionBy("name_group").orderBy(*content)
    return frame.withColumn("name_group", group) \
        .withColumn("name", (F.dense_rank().over(ordered) - 1).cast("long") * GROUPS + F.col("name_group")) \
        .drop("name_group")


def name_texts(cut: DataFrame) -> DataFrame:
    """row, ``level`` and ``name`` of each text; equal (level, name) means equal text."""
    blocks = _named(cut.where("ref is not null").select("ref", "block"), "block").select("ref", "name")
    texts = cut.where("row is not null")
    # A text with one block needs no pairs; its row keeps the level 0.
    sequence = written(texts.select("row", F.posexplode("block_refs").alias("place", "ref"),
                                    F.size("block_refs").alias("n_blocks")).join(blocks, "ref").drop("ref"), "block-names")
    done = sequence.where("n_blocks = 1").select("row", F.lit(0).alias("level"), "name")
    longest = sequence.agg(F.max("n_blocks")).first()[0] or 1
    sequence = sequence.where("n_blocks > 1")
    for level in range(1, (longest - 1).bit_length() + 1):
        side = F.col("place") % 2
        pairs = sequence.groupBy("row", "n_blocks", F.floor(F.col("place") / 2).alias("place")).agg(
            F.max(F.when(side == 0, F.col("name"))).alias("left_name"),
            F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right_name"))
        names = _named(pairs.select("left_name", "right_name").distinct(), "left_name", "right_name")
        sequence = written(pairs.join(names, ["left_name", "right_name"])
                           .select("row", "place", "name", F.ceil(F.col("n_blocks") / 2).alias("n_blocks")), "pair-names")
        done = done.unionByName(sequence.where("n_blocks = 1").select("row", F.lit(level).alias("level"), "name"))
        sequence = sequence.where("n_blocks > 1")
    return done


def find_exact_copies(frame: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical without spaces, tabs and line breaks; null counts as
    empty, and all empty texts are equal. Of equal texts the one with the most characters stays, then
    the smallest key (a null key last); of repeated rows with one key, exactly one is ``kept``.
    """
    cut = written(cut_blocks(frame, id_col, text_col, block_bytes), "text-blocks")
    texts = cut.where("row is not null").select("doc_id", "row", "n_chars", "text_sha256").join(name_texts(cut), "row")
    texts = written(texts, "text-names")
    first = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    groups = texts.groupBy("level", "name").agg(first.alias("first"), F.count("*").alias("size")).where("size > 1") \
        .select("level", "name", "size", F.col("first.doc_id").alias("first_id"), F.col("first.row").alias("first_row"))
    alone = F.col("size").isNull()
    return texts.join(groups, ["level", "name"], "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("first_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("row") == F.col("first_row"))).alias("kept"), "text_sha256")


def run_exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return find_exact_copies(table(spark, sf_dir, "documents"))
