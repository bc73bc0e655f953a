"""Token files against the tokenizers library, and their format as a round trip."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.test_tokens import ODD
from tidewater.llm import token_files

MORE = ["a.b c.,d  e \n\n f", "x \xa0y", "x    　y \x85 ", "'s. it's 5.5 10,000", "a<|endoftext|> b  <|endoftext|>c ", "\r\n\t x", "é. É? ½!"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(token_files.byte_tokenizer_path())


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.one_of(st.text(max_size=40), st.text("aB'st .,\n\t\xa0 é1<|", max_size=40)), min_size=1, max_size=5))
def test_any_text_has_the_ids_of_the_library(library, texts):
    (ids, offsets), = token_files.byte_level_ids(token_files.byte_tokenizer_path()).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == \
        [library.encode(t, add_special_tokens=False).ids for t in texts]


@settings(max_examples=200, deadline=None)
@given(ids=st.lists(st.one_of(st.integers(0, 3), st.integers(0, 70_000)), max_size=700))
def test_packed_ids_come_back(ids):
    packed = token_files.pack_ids(np.array(ids, np.int64))
    assert token_files.unpack_ids(*(x.tobytes() for x in packed), len(ids)).tolist() == ids


def test_ranks_of_three_bytes_come_back():
    ids = np.r_[np.arange(70_000), np.full(9, 69_999)]
    ranked, control, ranks = token_files.pack_ids(ids)
    assert ranked[0] == 69_999 and len(ranks) > 2 * 70_000
    assert (token_files.unpack_ids(ranked.tobytes(), control.tobytes(), ranks.tobytes(), len(ids)) == ids).all()


def test_documents_come_back_in_the_order_of_their_keys(spark, library, workdir, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TEXT_BYTES", 20_000)
    texts = ODD + MORE
    frame = spark.createDataFrame([(1000 - 7 * i, t, 1) for i, t in enumerate(texts)] + [(None, "no key", 2)], "doc_id long, text string, start int")
    token_files.token_blocks(frame.repartition(5), token_files.byte_tokenizer_path()).write.parquet(f"{workdir}/tokens")
    found = token_files.read_token_files(spark.read.parquet(f"{workdir}/tokens")).collect()
    start = 0
    for key, text in [(None, "no key")] + [(1000 - 7 * i, t) for i, t in reversed(list(enumerate(texts)))]:
        row, = (r for r in found if r.doc_id == key)
        ids = library.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        start += len(ids)
    assert len(found) == len(texts) + 1


def test_no_documents_make_empty_files(spark, workdir):
    empty = spark.createDataFrame([], "doc_id long, text string")
    token_files.token_blocks(empty, token_files.byte_tokenizer_path()).write.parquet(f"{workdir}/none")
    assert token_files.read_token_files(spark.read.parquet(f"{workdir}/none")).collect() == []


def test_digests_of_a_table(spark, sf0001, library):
    rows = {r.doc_id: r for r in token_files.run_token_files(spark, sf0001).collect()}
    start = 0
    for doc_id, text in sorted(map(tuple, spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert rows.pop(doc_id)[1:] == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert not rows
