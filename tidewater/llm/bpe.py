"""Byte-pair encoding and decoding with batched merge rounds in numpy.

The symbols of many words lie in one flat array. Each round finds every word's lowest-rank pair and
merges it in all words at once; the ranks of new pairs come from binary search over the sorted pair
keys. The tokenizer file gives the vocabulary, the merges and how texts are normalised and split.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tidewater.llm.common import keyed_texts, map_texts
from tidewater.llm.word_ids import WordIds, take_runs
from tidewater.session import table

NO_RANK = np.iinfo(np.int32).max
# Words of these characters are their own normal form but for the case, and split by the short pattern.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]*")
_PLAIN_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BpeCodec:
    """Encodes and decodes as the tokenizers library does with the same file of word-end BPE."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        vocabulary, suffix = model["model"]["vocab"], model["model"].get("end_of_word_suffix") or ""
        self.tokens = np.array([t for t, _ in sorted((vocabulary | self.special).items(), key=lambda x: x[1])], object)
        characters = byte_characters()
        self.byte_of = {c: b for b, c in enumerate(characters)}
        self.inner = np.array([vocabulary[c] for c in characters], np.uint32)
        self.final = np.array([vocabulary[c + suffix] for c in characters], np.uint32)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        pairs = np.array([(vocabulary[a], vocabulary[b]) for a, b in merges], np.uint32).reshape(-1, 2)
        if len(self.tokens) > 1 << 16:
            raise ValueError("pair keys of 32 bits hold vocabularies of up to 65,536 tokens")
        keys = pairs[:, 0] << np.uint32(16) | pairs[:, 1]
        order = np.argsort(keys)
        self.rank_at, self.keys = order.astype(np.int32), keys[order]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.uint32)
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words = WordIds(self.encode_words, lower_case=True)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, ``NO_RANK`` where there is no such merge."""
        keys = left << np.uint32(16) | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank_at[at], NO_RANK)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many pieces in one array, and the number of ids of each. No piece is empty."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        raw = np.frombuffer(b"".join(pieces), np.uint8)
        last = np.cumsum(lengths) - 1
        symbols = self.inner[raw]
        symbols[last] = self.final[raw[last]]
        owner = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
        rank = np.full(len(raw), NO_RANK, np.int32)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
        done_symbols, done_owner = [], []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(owner)]))
            finished = lowest == NO_RANK
            if finished.any():
                done_symbols.append(symbols[finished])
                done_owner.append(owner[finished])
                symbols, owner, rank, lowest = (x[~finished] for x in (symbols, owner, rank, lowest))
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == lowest)
            # Of overlapping equal pairs (a a a), every other one merges, from the left.
            first = np.r_[True, np.diff(at) != 1]
            if not first.all():
                run_start = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            rank[at] = rank[at + 1]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            place = np.cumsum(stays) - 1
            symbols, owner, rank = symbols[stays], owner[stays], rank[stays]
            at = place[at]
            touched = np.zeros(len(symbols) + 1, bool)
            touched[at] = touched[at - 1] = True  # -1 marks the place after the last one
            changed = np.flatnonzero(touched[:len(symbols) - 1])
            changed = changed[owner[changed] == owner[changed + 1]]
            rank[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        symbols, owner = np.concatenate(done_symbols), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return symbols[order], np.bincount(owner, minlength=len(pieces))

    def pieces(self, word: str) -> list[bytes]:
        """The parts of a word that are merged separately, as bytes in normal form."""
        if _PLAIN.fullmatch(word):
            return [p.encode() for p in _PLAIN_PIECES.findall(word.lower())]
        parts = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(word))
        return [bytes(map(self.byte_of.__getitem__, p)) for p, _ in parts]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without white space in one array, and the number of ids of each word."""
        parts: list[bytes | int] = []
        counts = []
        for word in words:
            before = len(parts)
            for part in self._special.split(word) if self._special and "<" in word else (word,):
                if part in self.special:
                    parts.append(self.special[part])
                elif part:
                    parts += self.pieces(part)
            counts.append(len(parts) - before)
        distinct = list({p for p in parts if isinstance(p, bytes)})
        ids, lengths = self.merge(distinct) if distinct else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        specials = list(self.special.values())
        number = {p: i for i, p in enumerate([*distinct, *specials])}
        ids, lengths = np.r_[ids, np.array(specials, np.int64)], np.r_[lengths, np.ones(len(specials), np.int64)]
        at = np.fromiter(map(number.__getitem__, parts), np.int64, len(parts))
        flat = take_runs(ids, (np.cumsum(lengths) - lengths)[at], lengths[at]).astype(np.int32)
        ends = np.r_[0, np.cumsum(lengths[at])][np.cumsum(counts)]
        return flat, np.diff(ends, prepend=0)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        return [ids[a:b] for ids, offsets in self.words.encode(texts) for a, b in zip(offsets[:-1], offsets[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens joined by a space, special tokens included; the file names no decoder."""
        return " ".join(self.tokens[ids])


@lru_cache(maxsize=2)
def codec(path: str) -> BpeCodec:
    """One codec for each worker process and file."""
    return BpeCodec(path)


def encode_texts(frame: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ``ids`` (array of int) of every row's whole text.

    Null and empty texts have no ids; repeated rows give repeated results; a null key stays null.
    """
    def rows_of(keys: pa.Array, texts: pa.Array) -> dict:
        return {"doc_id": keys, "ids": pa.array(codec(tokenizer_path).encode(texts), pa.list_(pa.int32()))}

    return map_texts(keyed_texts(frame, id_col, text_col), rows_of, "doc_id long, ids array<int>",
                     finish=lambda: codec(tokenizer_path).words.clear())


def encoding_digests(frame: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """n_tokens and SHA-256 digests of the ids (decimal, joined by a space) and of the decoded ids.

    Compares encodings of a corpus without storing them; rows as in ``encode_texts``.
    """
    def rows_of(keys: pa.Array, texts: pa.Array) -> dict:
        tool = codec(tokenizer_path)
        encoded = tool.encode(texts)
        numbers = np.array([str(i) for i in range(len(tool.tokens))], object)
        return {"doc_id": keys, "n_tokens": pa.array(map(len, encoded), pa.int64()),
                "ids_sha256": [hashlib.sha256(" ".join(numbers[ids]).encode()).hexdigest() for ids in encoded],
                "decoded_sha256": [hashlib.sha256(tool.decode(ids).encode()).hexdigest() for ids in encoded]}

    return map_texts(keyed_texts(frame, id_col, text_col), rows_of,
                     "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
                     finish=lambda: codec(tokenizer_path).words.clear())


def word_tokenizer_path(folder: str | None = None) -> str:
    """The word-end BPE file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_encoding_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encoding and decoding of all documents."""
    return encoding_digests(table(spark, sf_dir, "documents"), word_tokenizer_path())
