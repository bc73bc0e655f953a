"""Encoding against the tokenizers library, and packing against its invariants."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidewater.llm import bpe, packing

ODD = [None, "", "  ", "a<|endoftext|>b <|ENDOFTEXT|>", "It's I'LL don't 'S", "aaaaaaa aaa", "İstanbul ΣΑΣ ß ẞ", "é ́a café", "x\x1cy \x1f z",
       "a b　c d\x85e", "日本語テキスト 123４５ ½²", "🎉🎉 a🎉b", "\x00\x01 \x7f", "ﬁ Å K ſ 'ſ", "z" * 30_000, "word " * 5000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.word_tokenizer_path())


@pytest.fixture(scope="module")
def codec():
    return bpe.BpeCodec(bpe.word_tokenizer_path())


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(max_size=60), min_size=1, max_size=5))
def test_any_text_encodes_and_decodes_as_the_library_does(codec, library, texts):
    for text, ids in zip(texts, codec.encode(pa.array(texts))):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected
        assert codec.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_encoded_frame(spark, library):
    frame = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(ODD)] + [(None, "a", None)], "doc_id long, text string, ids array<int>")
    found = {r.doc_id: r.ids for r in bpe.encode_texts(frame, bpe.word_tokenizer_path()).collect()}
    assert found.pop(None) == library.encode("a").ids
    assert found == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(ODD)}
    digests = bpe.encoding_digests(frame, bpe.word_tokenizer_path()).where("doc_id is not null").collect()
    assert {r.doc_id: r.n_tokens for r in digests} == {i: len(ids) for i, ids in found.items()}


def test_a_full_word_table_starts_anew(codec, library):
    small = bpe.WordIds(codec.encode_words, lower_case=True, most_words=3)
    for text in ("one two three four", "five one six", "two seven"):
        ids, _ = next(small.encode(pa.array([text])))
        assert ids.tolist() == library.encode(text).ids


def test_pieces_hold_all_ids_and_fill_sequences(spark, library):
    rows = [*enumerate(ODD), (3, ODD[3]), (None, "a b")]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, offset int")
    packed = packing.pack_documents(frame, bpe.word_tokenizer_path())
    found = packing.packed_digests(packed).collect()
    expected, expected_ids = [], []
    for doc_id, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[start:start + 4096], "<u4")
            expected.append((str(doc_id), piece, start, len(part), zlib.crc32(part.tobytes())))
            expected_ids.append((str(doc_id), piece, part.tolist()))
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(expected)
    assert sorted((str(r.doc_id), r.piece, r.ids) for r in packed.collect()) == sorted(expected_ids)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 4096
    assert packing.pack_documents(frame.limit(0), bpe.word_tokenizer_path()).count() == 0


def test_best_fit_takes_the_fullest_sequence_with_room():
    opened = packing.OpenSequences(10, places=2)
    assert opened.place(4) == (0, 0)
    assert opened.place(7) == (1, 0)
    assert opened.place(3) == (1, 7)   # fits both, fills the second
    assert opened.place(8) == (2, 0)
    assert opened.place(7) == (3, 0)   # no room and no place left: the fullest, 2, closes
    assert opened.place(2) == (3, 7)
    assert opened.place(6) == (0, 4)
    assert opened.place(10) == (4, 0)


def test_packing_wastes_little():
    rng = random.Random(1)
    lengths = [min(4096, int(rng.lognormvariate(6.5, 1)) + 1) for _ in range(20_000)]
    opened = packing.OpenSequences(4096, packing.OPEN_SEQUENCES)
    assert len({opened.place(n)[0] for n in lengths}) <= 1.02 * sum(lengths) / 4096 + 1
