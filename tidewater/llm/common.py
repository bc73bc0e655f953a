"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import delete_at_exit, new_work_dir


# Numpy work on words and shingles goes over so much text at a time, which bounds a worker's memory.
PORTION_BYTES = 4 << 20
_LOWERED = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def keyed_texts(frame: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the key and the text of ``frame``, as ``id`` and ``text`` (null text: empty).

    Operators work on these two columns, so further columns of the input may have any name.
    """
    return frame.select(F.col(id_col).cast("long").alias("id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def return_memory() -> None:
    """Give freed memory back to the system. Worker processes outlive their tasks and share a limit."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:  # other C libraries have no such call
        trim(0)


def map_texts(texts: DataFrame, rows_of: Callable[[pa.Array, pa.Array], dict], schema: str,
              finish: Callable[[], None] | None = None, most_bytes: int | None = None) -> DataFrame:
    """Apply ``rows_of(ids, texts)`` to every Arrow batch of a ``keyed_texts`` frame.

    ``rows_of`` returns the columns of ``schema`` by name. A task's memory is bounded by one batch and
    what ``rows_of`` keeps; ``finish`` frees that at the end of the task. With ``most_bytes``, ``rows_of``
    gets slices of about so much text, for results that are as large as the text.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, column = batch.column(0), batch.column(1)
                for first, after in portions(column, most_bytes) if most_bytes else [(0, len(column))]:
                    yield record_batch(rows_of(ids[first:after], column[first:after]))
        if finish is not None:
            finish()
        return_memory()

    return texts.mapInArrow(apply, schema)


def portions(texts: pa.Array, most_bytes: int = PORTION_BYTES) -> Iterator[tuple[int, int]]:
    """First and last place of slices of about ``most_bytes`` of text, with one text at least."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        after = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + most_bytes)))
        yield first, after
        first = after


def lang_portions(batches: Iterator[pa.RecordBatch], most_bytes: int = PORTION_BYTES) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Slices of rows in one language with about ``most_bytes`` of text, from batches with ``lang`` and ``text``."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch.filter(pc.equal(langs.indices, code))
            for first, after in portions(rows.column("text"), most_bytes):
                yield lang, rows.slice(first, after - first)


def lowered_words(raw: np.ndarray, offsets: np.ndarray, outside: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
    """All words of the texts that ``raw_text`` gives, A-Z lowered, and the places of their first bytes.

    ``outside`` tells for each of the 256 bytes whether it parts words; no word crosses texts.
    """
    inside = ~outside[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    places = np.append(np.cumsum(inside)[starts] - 1, np.count_nonzero(inside))
    return string_array(_LOWERED[raw[inside]], places), starts


def record_batch(columns: dict) -> pa.RecordBatch:
    """A record batch from a dictionary of Arrow arrays, numpy arrays or lists."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


def raw_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, and the offsets between texts."""
    _, offsets, data = texts.cast(pa.string()).buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def string_array(raw: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """The texts that lie in UTF-8 bytes between ``offsets``."""
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(raw))


def written(frame: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Write ``frame`` to a new folder of the shared scratch space and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation. The folder is
    new for each call and is deleted when the Spark session's JVM ends.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, purpose)
    writer = frame.write.partitionBy(partition_by) if partition_by else frame.write
    writer.parquet(path)
    delete_at_exit(spark, path)
    return spark.read.schema(frame.schema).parquet(path)
