"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit, a linear classifier over hashed n-grams of
bytes predicts which half of the languages a text belongs to. Decoding sums the loss of each
codeword against all predicted bits and takes the nearest; some wrong bits do no harm. A small lead
over the second codeword marks the text as ambiguous.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import keyed_texts, map_texts, record_batch
from tidewater.llm.quality import held_out
from tidewater.session import table

# Training reads at most so many texts of each language.
SAMPLE_PER_LANGUAGE = 600
N_BITS = 24
BUCKETS = 4096
AMBIGUOUS_BELOW = 0.6
UNDETERMINED = "und"
_LATIN_LETTER = re.compile("[A-Za-z]")


def ngram_features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed 1- to 3-byte sequences of the whole lower-case text."""
    raw = np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8).astype(np.uint32)
    pairs = raw[:-1] | raw[1:] << 8
    triples = pairs[:-1] | raw[2:] << 16
    counts = np.zeros(BUCKETS)
    for salt, grams in ((1, raw), (2, pairs), (3, triples)):
        hashed = (grams + np.uint32(salt << 24)) * np.uint32(2654435761) >> np.uint32(20)
        counts += np.bincount(hashed, minlength=BUCKETS)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def has_letter(text: str) -> bool:
    return bool(_LATIN_LETTER.search(text)) or any(map(str.isalpha, text))


def codewords(n_languages: int, n_bits: int = N_BITS) -> np.ndarray:
    """A row of +1 and -1 for each language: distinct rows far apart, columns that split the languages.

    Of many random matrices (fixed seed), the one with the largest least distance between rows.
    """
    rng = np.random.default_rng(7)
    n_bits = max(n_bits, 4 * int(np.ceil(np.log2(max(2, n_languages)))))
    best, best_distance = None, -1
    for _ in range(200):
        order = np.argsort(rng.random((n_bits, n_languages)), axis=1)
        code = np.where(order < (n_languages + 1) // 2, 1, -1).T
        product = code @ code.T - 2 * n_bits * np.eye(n_languages, dtype=int)
        distance = (n_bits - product.max()) / 2 if n_languages > 1 else n_bits
        if distance > best_distance:
            best, best_distance = code, distance
    return best.astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray      # languages x bits
    weights: np.ndarray   # features x bits
    bias: np.ndarray
    bit_trust: np.ndarray  # how much each bit's classifier counts in decoding

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest codeword and its probability, for each row."""
        margins = np.clip(features @ self.weights + self.bias, -8, 8)
        loss = (np.log1p(np.exp(-margins[:, None, :] * self.code)) * self.bit_trust).sum(axis=2)
        likelihood = np.exp((loss.min(axis=1, keepdims=True) - loss) / max(1e-9, self.bit_trust.sum()) * 8)
        return loss.argmin(axis=1), likelihood.max(axis=1) / likelihood.sum(axis=1)


def fit_languages(features: np.ndarray, languages: list[str]) -> LanguageModel:
    """One ridge-regularised logistic classifier for each bit of the codewords, by gradient steps."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((0, 1), np.float32), np.zeros((BUCKETS, 1), np.float32),
                             np.zeros(1, np.float32), np.ones(1, np.float32))
    code = codewords(len(names))
    own = np.searchsorted(names, languages)
    bits = code[own]
    balance = (len(own) / len(names) / np.bincount(own))[own][:, None].astype(np.float32)
    weights, bias = np.zeros((features.shape[1], code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    speed, bias_speed = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(120):
        margin = np.clip(features @ weights + bias, -30, 30)
        pull = balance * bits / (1 + np.exp(bits * margin)) / len(own)
        speed = 0.9 * speed + features.T @ pull - 1e-6 * weights
        bias_speed = 0.9 * bias_speed + pull.sum(axis=0)
        weights += 20 * speed
        bias += 2 * bias_speed
    right = ((features @ weights + bias) * bits > 0).mean(axis=0)
    return LanguageModel(names, code, weights, bias, np.clip(2 * right - 1, 0.01, 1).astype(np.float32))


def train_languages(documents: DataFrame, lang_col: str = "lang", learnable: Column | None = None) -> LanguageModel:
    """Fit on the texts of each known language with the smallest hashes of their ids.

    ``learnable`` is a condition on ``id``. Only n-gram features come to the driver, of at most
    ``SAMPLE_PER_LANGUAGE`` texts a language.
    """
    known = documents.select(F.col("doc_id").cast("long").alias("id"), F.col(lang_col).alias("known_lang")) \
        .where("known_lang is not null")
    if learnable is not None:
        known = known.where(learnable)
    # The rank limit is applied before the shuffle too, so a frequent language sends few rows.
    first = Window.partitionBy("known_lang").orderBy(F.xxhash64("id"), "id")
    chosen = known.withColumn("place", F.row_number().over(first)).where(F.col("place") <= SAMPLE_PER_LANGUAGE) \
        .select("id", "known_lang").dropDuplicates(["id"])

    def rows(batches):
        for batch in batches:
            texts = batch.column(0).to_pylist()
            yield record_batch({"known_lang": batch.column(1), "features": [ngram_features(x).tobytes() for x in texts]})

    sample = keyed_texts(documents, "doc_id", "text").join(F.broadcast(chosen), "id").select("text", "known_lang") \
        .where("text != ''").mapInArrow(rows, "known_lang string, features binary").toArrow()
    found = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32).reshape(-1, BUCKETS)
    return fit_languages(found, sample["known_lang"].to_pylist())


def identify_languages(frame: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                       ambiguous_below: float = AMBIGUOUS_BELOW) -> DataFrame:
    """doc_id, ``lang_pred``, ``score`` (probability) and ``ambiguous`` of every row's whole text.

    Null texts and texts without a letter are ``und`` with score 0, as is everything for a model
    without languages. Equal texts get equal results; a null key stays null.
    """
    def rows_of(ids: pa.Array, texts: pa.Array) -> dict:
        found = texts.to_pylist()
        names, scores = np.full(len(found), UNDETERMINED, dtype=object), np.zeros(len(found))
        known = np.flatnonzero([bool(model.languages) and has_letter(x) for x in found])
        for part in np.array_split(known, -(-len(known) // 1024)) if len(known) else ():
            best, scores[part] = model.predict(np.stack([ngram_features(found[i]) for i in part]))
            names[part] = np.array(model.languages, dtype=object)[best]
        return {"doc_id": ids, "lang_pred": pa.array(names, pa.string()), "score": scores,
                "ambiguous": scores < ambiguous_below}

    return map_texts(keyed_texts(frame, id_col, text_col), rows_of,
                     "doc_id long, lang_pred string, score double, ambiguous boolean")


def run_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of all documents; a third of the ids is held out from training."""
    documents = table(spark, sf_dir, "documents")
    model = train_languages(documents, learnable=~held_out("id", 3, 1))
    return identify_languages(documents, model).select(
        "doc_id", F.coalesce(held_out("doc_id", 3, 1), F.lit(False)).alias("held_out"), "lang_pred", "score", "ambiguous")
