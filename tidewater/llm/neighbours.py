"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes by a learned rotation. Each block of the index keeps the codes' substrings
in tables. If two codes differ in at most r bits, one of their m substrings differs in at most r/m
bits, so probing the tables at that distance retrieves every code within the radius; the found vectors
are ranked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import record_batch, written
from tidewater.session import table

# The rotation and the radius are learned from at most so many vectors.
SAMPLE_VECTORS = 8000
SAMPLE_QUERIES = 400
# The radius holds this share of the sample's true neighbours. Neighbours in the whole table are
# nearer than those in a sample, so the share found there is larger.
RADIUS_SHARE = 0.97
MOST_BITS = 64
SUBSTRING_BITS = 8
# Index blocks and query blocks hold about so many bytes of vectors. Every index block is sent once for each query block.
BLOCK_BYTES = 4 << 20
QUERY_BLOCK_BYTES = 16 << 20


@dataclass
class BinaryCodes:
    """A centre, a rotation to bits, and the radius within which to search."""
    centre: np.ndarray
    rotation: np.ndarray  # dimensions x bits
    radius: int

    @property
    def n_tables(self) -> int:
        return -(-self.rotation.shape[1] // SUBSTRING_BITS)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """A row of ``n_tables`` bytes for each vector."""
        return np.packbits((unit_rows(vectors) - self.centre) @ self.rotation > 0, axis=1)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1; scaled by their largest value first, so that squares neither vanish nor overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def learn_codes(sample: np.ndarray, k: int) -> BinaryCodes:
    """Iterative quantisation: rotate the main axes so that the signs lose as little as possible."""
    n, dimensions = sample.shape
    bits = min(dimensions, MOST_BITS)
    if not n:
        return BinaryCodes(np.zeros(dimensions), np.eye(dimensions, bits), bits)
    unit = unit_rows(sample)
    centre = unit.mean(axis=0)
    axes = np.linalg.svd((unit - centre).T @ (unit - centre))[0][:, :bits]
    projected = (unit - centre) @ axes
    turn = np.linalg.qr(np.random.default_rng(11).normal(size=(bits, bits)))[0]
    for _ in range(25):
        left, _, right = np.linalg.svd(projected.T @ np.where(projected @ turn > 0, 1.0, -1.0))
        turn = left @ right
    codes = BinaryCodes(centre, axes @ turn, bits)
    if n > 20 * k:
        coded, queries = codes.encode(sample), np.arange(min(n, SAMPLE_QUERIES))
        nearness = unit[queries] @ unit.T
        nearness[queries, queries] = -2
        nearest = np.argpartition(-nearness, k, axis=1)[:, :k]
        distance = np.bitwise_count(coded[queries][:, None] ^ coded[nearest]).sum(axis=2)
        codes.radius = int(np.quantile(distance, RADIUS_SHARE))
    return codes


class SubstringTables:
    """The codes of one block of vectors, indexed by each of their bytes.

    For each table and value of the byte, a bitmap marks the rows whose byte is near that value. A search then
    joins one bitmap of each table, however many values are near.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.words = _as_words(codes)
        marks = codes.T[:, None] == np.arange(256, dtype=np.uint8)[:, None]
        self.near = [np.packbits(marks, axis=2)]  # by distance: tables x values x rows, 8 to a byte

    def near_rows(self, distance: int) -> np.ndarray:
        """Bitmaps of the rows whose bytes differ in at most ``distance`` bits from each value."""
        values = np.arange(256)
        while len(self.near) <= distance:
            wider = self.near[-1].copy()
            for bit in range(8):
                wider |= self.near[-1][:, values ^ (1 << bit)]
            self.near.append(wider)
        return self.near[distance]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs in at most ``radius`` bits."""
        tables = len(code)
        each, rest = divmod(radius, tables)
        # If the first rest + 1 substrings all differ in over ``each`` bits and the others in each or
        # more, the codes differ in more than radius bits.
        found = np.bitwise_or.reduce(self.near_rows(min(each, 8))[np.arange(rest + 1), code[:rest + 1]])
        if each and rest + 1 < tables:
            found |= np.bitwise_or.reduce(self.near_rows(min(each - 1, 8))[np.arange(rest + 1, tables), code[rest + 1:]])
        rows = np.flatnonzero(np.unpackbits(found, count=len(self.codes)).view(bool))
        return rows[np.bitwise_count(self.words[rows] ^ _as_words(code[None])[0]) <= radius]


def _as_words(codes: np.ndarray) -> np.ndarray:
    """Each code as one number of 64 bits."""
    padded = np.zeros((len(codes), MOST_BITS // 8), np.uint8)
    padded[:, :codes.shape[1]] = codes
    return padded.view(np.uint64)[:, 0]


def usable_vectors(frame: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id and vector (doubles) of the rows that have a key and a direction."""
    return frame.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")) \
        .where(F.col("id").isNotNull() & (F.size("vector") > 0)) \
        .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))) \
        .where(F.exists("vector", lambda x: x != 0))


def _blocks(vectors: DataFrame, n_blocks: int, names: tuple[str, str, str]) -> DataFrame:
    """The vectors in ``n_blocks`` rows: block number, ids and vectors side by side as bytes."""
    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        flat = pa.concat_arrays([c.flatten() for c in rows["vector"].chunks])
        return pa.table({names[0]: pa.array([key[0].as_py()], pa.int64()),
                         names[1]: pa.array([rows["id"].to_numpy().tobytes()], pa.binary()),
                         names[2]: pa.array([flat.to_numpy().tobytes()], pa.binary())})

    return vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("n")) \
        .applyInArrow(pack, f"{names[0]} long, {names[1]} binary, {names[2]} binary")


def nearest_neighbours(frame: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score (cosine) of the ``k`` nearest found vectors of each query.

    ``is_query`` is a condition on ``id``; candidates are all vectors but those with the query's id.
    Equal scores rank by the smaller id. Vectors that are null, zero, hold nulls or non-finite values,
    have no id or another dimension than most of the table take no part. A query gets fewer than ``k``
    rows only if there are fewer candidates. Repeated rows count once.
    """
    vectors = usable_vectors(frame, id_col, vector_col)
    usual = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimensions = usual["n"] if usual else 1
    vectors = written(vectors.where(F.size("vector") == dimensions).dropDuplicates(["id"]), "vectors")
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).toArrow()["vector"].combine_chunks()
    codes = learn_codes(sample.flatten().to_numpy().reshape(-1, dimensions), k)
    asked = vectors.where(is_query)
    n_blocks, n_query_blocks = (max(1, -(-x.count() // max(256, most // (8 * dimensions))))
                                for x, most in ((vectors, BLOCK_BYTES), (asked, QUERY_BLOCK_BYTES)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block, query_ids, queries in zip(*(c.to_pylist() for c in batch.columns)):
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                block, queries = (np.frombuffer(x, np.float64).reshape(-1, dimensions) for x in (block, queries))
                tables, unit = SubstringTables(codes.encode(block)), unit_rows(block)
                rough = unit.astype(np.float32)
                found = [_rank(tables, ids, unit, rough, *q, codes.radius, k)
                         for q in zip(query_ids, codes.encode(queries), unit_rows(queries))]
                yield record_batch({"query_id": np.repeat(query_ids, [len(i) for i, _ in found]),
                                    "vec_id": np.concatenate([i for i, _ in found]),
                                    "score": np.concatenate([s for _, s in found])})

    # The stated queries meet the whole index block by block; each pair of blocks is one row.
    index = _blocks(vectors, n_blocks, ("block", "ids", "vectors")).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_query_blocks - 1).cast("long"))))
    queries = _blocks(asked, n_query_blocks, ("query_block", "query_ids", "queries")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
    # A pair takes seconds but few bytes; the stated number keeps pairs from being gathered in a few tasks by their size.
    index, queries = (x.repartition(n_blocks * n_query_blocks, "block", "query_block") for x in (index, queries))
    pairs = index.join(queries, ["block", "query_block"]).select("ids", "vectors", "query_ids", "queries")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.mapInArrow(search, "query_id long, vec_id long, score double") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def _rank(tables: SubstringTables, ids: np.ndarray, unit: np.ndarray, rough: np.ndarray, query_id: int, code: np.ndarray,
          query: np.ndarray, radius: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the block's ``k`` nearest vectors within the radius, or within any if there are fewer.

    ``rough`` holds the vectors of ``unit`` in single precision.
    """
    for reach in (radius, 8 * len(code)):
        rows = tables.within(code, reach)
        rows = rows[ids[rows] != query_id]
        if len(rows) >= k:
            break
    if len(rows) > 4 * k:
        # Rough scores only leave out what can't be among the best; the rest is scored in full.
        scores = rough.take(rows, axis=0) @ query.astype(np.float32)
        error = len(query) * np.finfo(np.float32).eps
        rows = rows[scores >= np.partition(scores, -k)[-k] - 2 * error]
    scores = (unit[rows] * query).sum(axis=1)
    best = np.lexsort((ids[rows], -scores))[:k]
    return ids[rows[best]], scores[best]


def run_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one."""
    return nearest_neighbours(table(spark, sf_dir, "embeddings"), F.col("id") % 50 == 0)
