"""Similarity join on word shingles: which documents share most of their five-word sequences.

The documents and their shingles form a sparse 0/1 matrix; the overlaps of all document pairs are its
product with itself. Three exact bounds keep that product small:

1. A document with a link shares at least the threshold's part of its own shingles. Counting, block
   by block of shingles, how many of its shingles occur elsewhere rules most documents out.
2. In any fixed order of shingles, two linked documents agree within a prefix of known length. With
   rare shingles first, documents that share no prefix shingle, directly or through others, fall apart
   into small groups.
3. Within a group, tiles of documents are multiplied; pairs whose sizes differ too much are skipped.

A tile reports only the links that join documents not yet connected, so a large group of near copies
gives few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import keyed_texts, portions, record_batch, return_memory, written
from tidewater.operators.graph import connected_components
from tidewater.session import table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# Tiles pair blocks of about so many documents of one group.
TILE_DOCUMENTS = 512
# Bits of the filter that keeps other texts from being read into shingle sets: 4 MB at any corpus size.
FILTER_BITS = 1 << 25


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_sets(texts: pa.Array, n_words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text, A-Z lowered.

    A text with fewer words is one shingle as a whole; one without words has none.
    """
    for first, after in portions(texts):
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts[first:after]))
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))[coded.indices.to_numpy()]
        full = pc.binary_length(words.values).to_numpy(zero_copy_only=False) > 0  # outer white space splits off empty words
        offsets = np.r_[0, np.cumsum(full)][words.offsets.to_numpy()]
        hashes = hashes[full]
        rolled = np.zeros(max(0, len(hashes) - n_words + 1), np.uint64)
        for k in range(n_words):
            rolled = _mixed(rolled + hashes[k:k + len(rolled)] + np.uint64(k + 1))
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if b - a >= n_words:
                yield np.unique(rolled[a:b - n_words + 1])
            else:
                yield np.frombuffer(xxhash.xxh3_64_digest(hashes[a:b].tobytes()), np.uint64)[:b - a]


def _digest(shingles: np.ndarray) -> bytes | None:
    """Identity of a shingle set; None for the empty one, which equals nothing."""
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def count_shared(texts: DataFrame, percent: int, n_blocks: int) -> DataFrame:
    """doc_id, digest and n_shingles of every text, and whether enough of its shingles occur elsewhere.

    Each portion of documents sends one row to every block of shingles: the shingles, in 32 bits
    beside the block's number, and how many belong to each document. Equal sets of a portion are
    sent once. Two shingles that agree in these bits only let a document pass to the exact steps.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion = TaskContext.get().partitionId() << 32
        for batch in (b.slice(i, j - i) for b in batches for i, j in portions(b.column(1))):
            sets = list(shingle_sets(batch.column(1)))
            digests = [_digest(s) for s in sets]
            place: dict[bytes, int] = {}
            at = [-1 if d is None else place.setdefault(d, len(place)) for d in digests]
            chosen: dict[int, np.ndarray] = dict(zip(at, sets))
            own = [chosen[i] for i in range(len(place))]
            shingles = np.concatenate(own) if own else np.zeros(0, np.uint64)
            owner = np.repeat(np.arange(len(own), dtype=np.int32), [len(s) for s in own])
            block = (shingles % np.uint64(n_blocks)).astype(np.int32)
            order = np.argsort(block, kind="stable")
            low = (shingles // np.uint64(n_blocks)).astype(np.uint32)[order]
            owner, ends = owner[order], np.searchsorted(block[order], np.arange(n_blocks + 1))
            yield record_batch({
                "portion": np.full(n_blocks, portion, np.int64), "block": np.arange(n_blocks, dtype=np.int32),
                "counts": pa.array([np.bincount(owner[a:b], minlength=len(own)).astype(np.int32).tobytes()
                                    for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                "shingles": pa.array([low[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                "doc_id": pa.array([batch.column(0).to_pylist()] + [None] * (n_blocks - 1), pa.list_(pa.int64())),
                "digest": pa.array([digests] + [None] * (n_blocks - 1), pa.list_(pa.binary())),
                "n_shingles": pa.array([[len(s) for s in sets]] + [None] * (n_blocks - 1), pa.list_(pa.int64())),
                "place": pa.array([at] + [None] * (n_blocks - 1), pa.list_(pa.int32()))})
            portion += 1
        return_memory()

    def shared(_key: tuple, rows: pa.Table) -> pa.Table:
        counts = [np.frombuffer(c, np.int32) for c in rows["counts"].to_pylist()]
        parts = [np.frombuffer(s, np.uint32) for s in rows["shingles"].to_pylist()]
        every = np.concatenate(parts)
        ordered = np.sort(every)
        repeated = ordered[1:][ordered[1:] == ordered[:-1]]
        repeated = repeated[np.r_[True, repeated[1:] != repeated[:-1]]] if len(repeated) else repeated
        found = []
        for part, count in zip(parts, counts):
            hit = np.zeros(len(part) + 1, np.int32)
            if len(repeated):
                near = np.minimum(np.searchsorted(repeated, part), len(repeated) - 1)
                hit[1:] = np.cumsum(repeated[near] == part)
            ends = np.cumsum(count)
            found.append((hit[ends] - hit[ends - count]).astype(np.int32).tobytes())
        return rows.drop_columns(["counts", "shingles", "block"]).append_column("shared", pa.array(found, pa.binary()))

    def judged(_key: tuple, rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(s, np.int32).astype(np.int64) for s in rows["shared"].to_pylist())
        head = next(r for r in rows.select(["doc_id", "digest", "n_shingles", "place"]).to_pylist() if r["place"] is not None)
        passes = [p >= 0 and int(100 * total[p]) >= percent * n for p, n in zip(head["place"], head["n_shingles"])]
        return pa.table({"doc_id": pa.array(head["doc_id"], pa.int64()), "digest": pa.array(head["digest"], pa.binary()),
                         "n_shingles": pa.array(head["n_shingles"], pa.int64()), "may_link": pa.array(passes, pa.bool_())})

    head = "doc_id array<long>, digest array<binary>, n_shingles array<long>, place array<int>"
    return texts.mapInArrow(blocks, f"portion long, block int, counts binary, shingles binary, {head}") \
        .groupBy("block").applyInArrow(shared, f"portion long, {head}, shared binary") \
        .groupBy("portion").applyInArrow(judged, "doc_id long, digest binary, n_shingles long, may_link boolean")


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap over the hashes of ``ids``: all of them pass, and few others until it fills up."""
    slot = F.xxhash64("id").bitwiseAND(FILTER_BITS - 1)
    words = ids.select(F.shiftright(slot, 6).alias("word"), F.expr("shiftleft(1L, int(xxhash64(id) & 63))").alias("bit")) \
        .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """digest and group of the sets that share a prefix shingle with another, directly or through others."""
    rows = sets.select("digest", "n_shingles", F.explode("shingles").alias("shingle"))
    frequent = rows.groupBy("shingle").agg(F.count("*").alias("frequency")).where("frequency > 1")
    least = F.ceil(F.col("n_shingles") * percent / 100)
    # Shingles of one document only come first in the order, so they use up the prefix unseen.
    prefix = written(
        rows.join(frequent, "shingle").groupBy("digest", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("frequency", "shingle"))).alias("shared"))
        .where(F.size("shared") >= least)
        .select("digest", F.explode(F.slice("shared", F.lit(1), (F.size("shared") - least + 1).cast("int"))).alias("s"))
        .select("digest", F.col("s.shingle").alias("shingle")), "prefix-shingles")
    hubs = prefix.groupBy("shingle").agg(F.min("digest").alias("dst"), F.count("*").alias("n")).where("n > 1")
    edges = prefix.join(hubs, "shingle").select(F.col("digest").alias("src"), "dst").where("src != dst").distinct()
    return connected_components(sets.sparkSession, edges).select(F.col("id").alias("digest"), F.col("component").alias("group"))


def tile_links(digests: list[bytes], sets: list[np.ndarray], percent: int) -> list[tuple[bytes, bytes]]:
    """Links that connect the linked sets of one tile, by the product of its sparse incidence matrix.

    Rows are in the order of their sizes; a row is multiplied only with the following rows that are
    small enough to reach the threshold, and only while those are in more than one component.
    """
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), digests[i]))
    sizes = np.array([len(sets[i]) for i in order])
    _, columns = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    starts = np.r_[0, np.cumsum(sizes)]
    row = np.zeros(columns.max() + 1, np.int32)
    component = np.arange(len(order))
    links = []
    for i in range(len(order) - 1):
        last = int(np.searchsorted(sizes * percent, sizes[i] * 100, side="right"))
        if last <= i + 1 or (component[i + 1:last] == component[i]).all():
            continue
        own = columns[starts[i]:starts[i + 1]]
        row[own] = 1
        overlap = np.add.reduceat(row[columns[starts[i + 1]:starts[last]]], starts[i + 1:last] - starts[i + 1])
        row[own] = 0
        for j in i + 1 + np.flatnonzero(100 * overlap >= percent * (sizes[i] + sizes[i + 1:last] - overlap)):
            if component[i] != component[j]:
                component[component == component[j]] = component[i]
                links.append((digests[order[i]], digests[order[j]]))
    return links


def link_sets(sets: DataFrame, percent: int, tile_documents: int = TILE_DOCUMENTS) -> DataFrame:
    """src and dst of links that connect all linked sets (digest, n_shingles, shingles)."""
    groups = candidate_groups(sets, percent)
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / tile_documents).cast("int").alias("n_blocks"))
    block = F.pmod(F.xxhash64("digest"), F.col("n_blocks")).cast("int")
    tiles = groups.join(sizes, "group").withColumn("block", block).select(
        "digest", "group", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"), "block") \
        .select("digest", "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def links_of(_key: tuple, rows: pa.Table) -> pa.Table:
        values = rows["shingles"].combine_chunks()
        flat, ends = values.values.to_numpy().view(np.uint64), values.offsets.to_numpy()
        found = tile_links(rows["digest"].to_pylist(), [flat[a:b] for a, b in zip(ends[:-1], ends[1:])], percent)
        return pa.table({"src": pa.array([a for a, _ in found], pa.binary()), "dst": pa.array([b for _, b in found], pa.binary())})

    return tiles.join(sets.select("digest", "shingles"), "digest").select("group", "low", "high", "digest", "shingles") \
        .groupBy("group", "low", "high").applyInArrow(links_of, "src binary, dst binary")


def join_similar(frame: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    Two documents are linked when their shingle sets overlap in at least ``percent`` of their union;
    ``component_id`` is the smallest doc_id reachable by links. Null and empty texts have no shingles
    and are linked with nothing. Rows with a null key are returned without a component and link
    nothing. Repeated rows give repeated results.
    """
    spark = frame.sparkSession
    texts = keyed_texts(frame, id_col, text_col)
    n_blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    documents = written(count_shared(texts, percent, n_blocks), "shingle-counts")
    named = documents.where("doc_id is not null and digest is not null")
    classes = written(named.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("may_link").alias("may_link")),
                      "shingle-classes")

    candidates = classes.where("may_link")
    passing = spark.sparkContext.broadcast(id_filter(candidates.select(F.col("first_id").alias("id"))))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(1).to_numpy() & (FILTER_BITS - 1)
            chosen = batch.column(0).filter(pa.array(passing.value[slots >> 6] >> (slots & 63) & 1 == 1))
            for at in range(0, len(chosen), 1024):
                sets = list(shingle_sets(chosen[at:at + 1024]))
                yield record_batch({"digest": pa.array([_digest(s) for s in sets], pa.binary()),
                                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                                    "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})
        return_memory()

    # The bitmap spares most texts the way through a shuffle; the join then keeps exactly the candidates.
    sets = written(texts.where("id is not null").select("text", F.xxhash64("id"))
                   .mapInArrow(sets_of, "digest binary, n_shingles long, shingles array<long>")
                   .join(candidates.select("digest"), "digest", "left_semi").dropDuplicates(["digest"]), "shingle-sets")
    linked = connected_components(spark, link_sets(sets, percent)).join(
        classes.select(F.col("digest").alias("id"), "first_id"), "id")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest"))
    classes = classes.join(linked.join(smallest, "component").select(F.col("id").alias("digest"), "smallest"), "digest", "left") \
        .select("digest", F.coalesce("smallest", "first_id").alias("component_id"))
    return documents.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("digest")).alias("digest")) \
        .join(classes, "digest", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def run_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of similar texts among all documents."""
    return join_similar(table(spark, sf_dir, "documents"))
