"""Token ids of a corpus in compact binary files, in the order of the documents' keys.

A file is a Parquet file whose rows are blocks of whole documents. In each block the distinct ids are
ranked by frequency, and every document's ids are stored as ranks of one to four bytes, the commonest
in one. The byte counts lie apart in control bytes, four ids to a byte, so that a reader finds all
counts of a control byte, and from them the places of all ids, by table lookup.

| column | content |
| --- | --- |
| file_no, block_no | order of the blocks |
| start | number of ids before the block within its file |
| doc_ids, lengths | keys of the block's documents and their numbers of ids |
| ranked_ids | distinct ids, 32 bits each, commonest first |
| control, ranks | byte counts less one, in two bits each, lowest first; ranks, lowest byte first |
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bpe import byte_characters
from tidewater.llm.common import keyed_texts, portions, raw_text, record_batch, return_memory, string_array, written
from tidewater.llm.word_ids import WordIds
from tidewater.session import table

END_ID = 0
# Text of about so many bytes makes a block.
BLOCK_TEXT_BYTES = 1 << 20
# A worker process remembers the ids of about so many words.
MOST_WORDS = 600_000
BLOCKS_SCHEMA = """file_no int, block_no int, start long, doc_ids array<long>, lengths array<long>,
    ranked_ids binary, control binary, ranks binary"""

_ASCII_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_STOP = np.isin(np.arange(256), list(b".,;:!?"))
_ALPHANUMERIC = np.array([chr(b).isalnum() for b in range(128)] + [False] * 128)
# White space beyond ASCII, by the first byte of its UTF-8 form.
_WIDE_SPACE = {0xC2: "\x85\xa0", 0xE1: "\u1680", 0xE3: "\u3000",
               0xE2: "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f"}
# How byte-level BPE splits text before it merges bytes.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Short words of printable ASCII but for <, which begins special tokens, and of Latin letters.
_COMMON = re.compile("[ \n]?[!-;=-~À-ÖØ-öø-ÿ]{1,64}")
# For each control byte, the number of bytes of its four ranks.
_SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def _white_space(raw: np.ndarray) -> np.ndarray:
    white = _ASCII_SPACE[raw]
    for lead, characters in _WIDE_SPACE.items():
        at = np.flatnonzero(raw == lead)
        for form in {c.encode() for c in characters} if len(at) else ():
            inside = at[at + len(form) <= len(raw)]
            match = np.all([raw[inside + i] == b for i, b in enumerate(form)], axis=0)
            for i in range(len(form)):
                white[inside[match] + i] = True
    return white


def split_before_spaces(texts: pa.Array) -> pa.ListArray:
    """Cut texts where byte-level tokenizers always do: before white space, and between a word and a stop."""
    raw, offsets = raw_text(texts)
    white = _white_space(raw)
    first = np.zeros(len(raw) + 1, bool)
    first[1:-1] = (white[1:] & ~white[:-1]) | (_STOP[raw[1:]] & _ALPHANUMERIC[raw[:-1]])
    first[offsets] = True
    starts = np.flatnonzero(first[:-1])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets), pa.int32()),
                                    string_array(raw, np.append(starts, len(raw))))


@lru_cache(maxsize=2)
def byte_level_ids(path: str) -> WordIds:
    """Ids as the tokenizers library gives them; each worker process loads a file once.

    Words of common characters are encoded by tiktoken with the file's own vocabulary, which gives the
    same ids in a third of the time; all others by the library itself.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks are parallel already
    import tiktoken
    from tokenizers import Tokenizer

    tool = Tokenizer.from_file(path)
    tool.no_truncation()
    tool.no_padding()
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["content"] for t in model["added_tokens"]}
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
    fast = tiktoken.Encoding("file", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [fast.encode_ordinary(w) if _COMMON.fullmatch(w) else None for w in words]
        others = [i for i, x in enumerate(ids) if x is None]
        for i, found in zip(others, tool.encode_batch_fast([words[i] for i in others], add_special_tokens=False)):
            ids[i] = found.ids
        return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64, len(ids))

    # The table stays for the worker's next task, as new words cost most.
    return WordIds(encode_words, split=split_before_spaces, most_words=MOST_WORDS)


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``ranked_ids``, ``control`` and ``ranks`` of a block (see the module's description)."""
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[ranked] = np.arange(len(ranked), dtype=np.uint32)
    ranks = rank[ids]
    sizes = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[:len(ids)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]]
    return ranked.astype("<u4"), control, used


def unpack_ids(ranked_ids: bytes, control: bytes, ranks: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    sizes = _SIZES[np.frombuffer(control, np.uint8)].ravel()[:n]
    ends = np.cumsum(sizes)
    if n and ends[-1] != len(ranks):
        raise ValueError("control bytes and ranks of a token block don't fit together")
    raw = np.append(np.frombuffer(ranks, np.uint8), np.zeros(3, np.uint8))
    first = ends - sizes
    values = raw[first].astype(np.uint32)
    for i in (1, 2, 3):
        longer = np.flatnonzero(sizes > i)
        if not len(longer):
            break
        values[longer] |= raw[first[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return np.frombuffer(ranked_ids, "<u4")[values]


def token_blocks(frame: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = END_ID) -> DataFrame:
    """The corpus as blocks of token ids, to be written as Parquet: every row's whole text and ``end_id``.

    Each task makes one file of an ascending range of keys. Null and empty texts are the end id alone;
    rows with a null key come first; repeated keys stand together in any order; an empty table gives
    no blocks.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, start, number = byte_level_ids(tokenizer_path), 0, 0
        for batch in batches:
            for first, after in portions(batch.column(1), BLOCK_TEXT_BYTES):
                found = list(tool.encode(batch.column(1)[first:after]))
                ids = np.concatenate([np.insert(i, o[1:], end_id) for i, o in found])
                lengths = np.concatenate([np.diff(o) + 1 for _, o in found])
                ranked, control, ranks = pack_ids(ids)
                yield record_batch({
                    "file_no": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "block_no": pa.array([number], pa.int32()), "start": pa.array([start], pa.int64()),
                    "doc_ids": pa.array([batch.column(0)[first:after]], pa.list_(pa.int64())),
                    "lengths": pa.array([lengths], pa.list_(pa.int64())),
                    "ranked_ids": pa.array([ranked.tobytes()], pa.binary()),
                    "control": pa.array([control.tobytes()], pa.binary()), "ranks": pa.array([ranks.tobytes()], pa.binary())})
                start, number = start + len(ids), number + 1
        return_memory()

    return keyed_texts(frame, id_col, text_col).repartitionByRange("id").sortWithinPartitions("id") \
        .mapInArrow(blocks, BLOCKS_SCHEMA)


def read_token_files(blocks: DataFrame, column: str = "ids array<int>",
                     values: Callable[[np.ndarray, np.ndarray], pa.Array] | None = None) -> DataFrame:
    """doc_id, ``start`` (ids of all documents before it), n_tokens and ids of each stored document.

    With ``values``, ``column`` holds what it makes of each block's ids and the offsets between
    documents, so that a reader that needs only a summary doesn't hand the ids on.
    """
    def lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))

    make = values or lists
    # One row for each file, so its size is that of the job's task list.
    files = blocks.groupBy("file_no").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n")) \
        .orderBy("file_no").collect()
    before = dict(zip([f.file_no for f in files], accumulate([0, *(f.n for f in files)])))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = {name: batch.column(name)[i] for name in batch.schema.names}
                lengths = block["lengths"].values.to_numpy()
                offsets = np.append(0, np.cumsum(lengths))
                ids = unpack_ids(*(block[c].as_py() for c in ("ranked_ids", "control", "ranks")), int(offsets[-1]))
                yield record_batch({"doc_id": block["doc_ids"].values, "n_tokens": lengths,
                                    "start": before[block["file_no"].as_py()] + block["start"].as_py() + offsets[:-1],
                                    column.split()[0]: make(ids, offsets)})
        return_memory()

    return blocks.mapInArrow(documents, f"doc_id long, n_tokens long, start long, {column}")


def run_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents and read them back, with a digest of each document's ids."""
    def digests(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        wide = ids.astype("<u4", copy=False)
        return pa.array([zlib.crc32(wide[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())

    blocks = written(token_blocks(table(spark, sf_dir, "documents"), byte_tokenizer_path()), "token-files")
    return read_token_files(blocks, "ids_crc32 long", digests).select("doc_id", "start", "n_tokens", "ids_crc32")


def byte_tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
