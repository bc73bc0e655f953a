"""Packing of tokenised documents into training sequences by bounded-space online best fit.

Each task keeps a fixed number of open sequences in a bitset keyed by free space. A piece goes to
the open sequence that it fills best; if none has room and all places are taken, the fullest one is
closed for a new one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bpe import codec, word_tokenizer_path
from tidewater.llm.common import PORTION_BYTES, keyed_texts, map_texts, record_batch, written
from tidewater.session import table

SEQUENCE_TOKENS = 4096
END_ID = 1
OPEN_SEQUENCES = 512
# Each packing task gets about so many tokens; its last open sequences are the only ones left unfilled.
TOKENS_PER_TASK = 100_000_000


class OpenSequences:
    """A fixed number of open sequences; ``place`` finds room for a piece."""

    def __init__(self, capacity: int, places: int, first_number: int = 0):
        self.capacity, self.places, self.next_number = capacity, places, first_number
        self.occupied = 0  # bit i: an open sequence has i tokens free
        self.by_space: dict[int, list[int]] = {}
        self.n_open = 0

    def place(self, length: int) -> tuple[int, int]:
        """Number of the sequence that takes the piece, and the piece's offset in it."""
        fitting = self.occupied >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            if self.n_open == self.places and length < self.capacity:
                self._take((self.occupied & -self.occupied).bit_length() - 1)  # the fullest closes
            space, number = self.capacity, self.next_number
            self.next_number += 1
        if left := space - length:
            self.by_space.setdefault(left, []).append(number)
            self.occupied |= 1 << left
            self.n_open += 1
        return number, self.capacity - space

    def _take(self, space: int) -> int:
        numbers = self.by_space[space]
        number = numbers.pop()
        if not numbers:
            self.occupied ^= 1 << space
        self.n_open -= 1
        return number


def cut_pieces(frame: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
               capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document's ids and ``end_id``: doc_id, piece, start, length, ids.

    Only documents longer than ``capacity`` are cut, after every ``capacity`` ids.
    """
    def rows_of(keys: pa.Array, texts: pa.Array) -> dict:
        rows, pieces, lists = [], [], []
        row = 0
        for ids, offsets in codec(tokenizer_path).words.encode(texts):
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            counts = -(-np.diff(offsets) // capacity)
            document = np.repeat(np.arange(len(counts)), counts)
            piece = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
            bounds = np.append(offsets[document] + piece * capacity, len(ids))
            rows.append(row + document)
            pieces.append(piece)
            lists.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())))
            row += len(counts)
        piece, ids = np.concatenate(pieces), pa.concat_arrays(lists)
        return {"doc_id": keys.take(pa.array(np.concatenate(rows))), "piece": pa.array(piece, pa.int32()),
                "start": piece * capacity, "length": pc.list_value_length(ids).cast(pa.int64()), "ids": ids}

    return map_texts(keyed_texts(frame, id_col, text_col), rows_of,
                     "doc_id long, piece int, start long, length long, ids array<int>",
                     finish=lambda: codec(tokenizer_path).words.clear(), most_bytes=PORTION_BYTES)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES,
                tokens_per_task: int = TOKENS_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which need the columns of ``cut_pieces``.

    Pieces are dealt evenly over the tasks and arrive in the order of a hash, so that long and
    short ones mix. A sequence lies within one task.
    """
    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: Iterator[pa.Array]) -> Iterator[pa.Array]:
        opened = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in lengths:
            placed = [opened.place(n) for n in batch.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([p[0] for p in placed], pa.int64()),
                                              pa.array([p[1] for p in placed], pa.int64())], ["sequence_id", "offset"])

    tasks = 1 + (pieces.agg(F.sum("length")).first()[0] or 0) // tokens_per_task
    dealt = pieces.withColumn("deal", F.xxhash64("doc_id", "piece", "ids"))
    # Python sees the lengths alone; the ids wait in the JVM, which spills them if need be.
    return dealt.repartition(tasks, "deal").sortWithinPartitions("deal", "doc_id", "piece") \
        .withColumn("place", place.asNondeterministic()("length")).select(*pieces.columns, "place.*")


def pack_documents(frame: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of every row's whole text: its ids, its sequence and its place there.

    Null and empty texts are the end id alone; repeated rows are packed each time; a null key stays
    null; an empty table gives no rows.
    """
    return pack_pieces(written(cut_pieces(frame, tokenizer_path, id_col, text_col), "token-pieces"))


def packed_digests(packed: DataFrame) -> DataFrame:
    """Packed pieces with ``ids_crc32``, of the ids as 32-bit little-endian numbers, in place of ``ids``.

    Compares packed corpora without storing their ids.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, bounds = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_pylist()
            sums = pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())
            yield record_batch({"doc_id": batch.column("doc_id"), "piece": batch.column("piece"),
                                "start": batch.column("start"), "length": batch.column("length"), "ids_crc32": sums,
                                "sequence_id": batch.column("sequence_id"), "offset": batch.column("offset")})

    return packed.mapInArrow(digest, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                     "sequence_id long, offset long")


def run_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of up to 4096 tokens, with digests of their ids."""
    return packed_digests(pack_documents(table(spark, sf_dir, "documents"), word_tokenizer_path()))
