"""Quality classifier by compression.

Text resembles what helps to compress it. One zstandard dictionary is built from texts labelled
good and one from texts labelled bad; a text is compressed with each, piece by piece, and the
difference of the sizes, relative to the text's size, becomes a probability by logistic calibration.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import keyed_texts, map_texts
from tidewater.session import table

# Training reads at most so many texts of each label; a text gives the dictionaries about so many pieces at most.
SAMPLE_PER_LABEL = 3000
SAMPLE_PIECES = 8
# Texts are compressed in pieces: within longer ones, the text itself outweighs the dictionary.
PIECE_BYTES = 512
DICTIONARY_BYTES = 65_536
# Fewer pieces than this can't train a dictionary's statistics; they are then its plain content.
LEAST_PIECES = 200
LEVEL = 3
THRESHOLD = 0.3


@dataclass
class QualityModel:
    """Dictionaries of good and bad text and the calibration weights; small enough for a task's closure."""
    good: bytes
    bad: bytes
    weights: np.ndarray
    _tools: tuple | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_tools": None}

    def features(self, text: str) -> list[float]:
        """The normalised size difference and the size itself relative to the text's, up to squares.

        The size tells how repetitive a text is, which both dictionaries see alike.
        """
        if self._tools is None:
            self._tools = tuple(_compressor(d) for d in (self.good, self.bad))
        raw = text.encode()
        pieces = [raw[i:i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]
        good, bad = (sum(len(tool.compress(p)) for p in pieces) for tool in self._tools)
        n = len(raw) + 16  # the frame around a short text isn't text
        difference, size = (bad - good) / n * 10, good / n * 4
        return [1.0, difference, size, difference * size, difference ** 2, size ** 2]

    def score(self, text: str) -> float:
        """Probability that the text is good."""
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.features(text), self.weights), -30, 30))))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(h, x.T @ (weight * (y - p)) - ridge * w)
    return w


def fit_quality(texts: list[str], labels: list[int], shares: tuple[float, float] = (0.5, 0.5)) -> QualityModel:
    """A model from labelled texts (1 good, 0 bad).

    Half of the texts build the dictionaries and the other half calibrates, so that the calibration
    sees texts that the dictionaries don't hold. ``shares`` are the labels' shares (bad, good) in the
    corpus, to which the probabilities refer. A label without texts gives an empty dictionary.
    """
    y = np.array(labels, int)
    own = np.arange(len(y)) % 2 == 0
    model = _with_dictionaries([sample_pieces(texts[i]) for i in np.flatnonzero(own)], y[own])
    _calibrate(model, [model.features(texts[i]) for i in np.flatnonzero(~own)], y[~own], shares)
    return model


def sample_pieces(text: str) -> list[bytes]:
    """Pieces taken evenly from the whole text."""
    raw = text.encode()
    step = max(4 * PIECE_BYTES, -(-len(raw) // SAMPLE_PIECES))
    return [raw[i:i + PIECE_BYTES] for i in range(0, len(raw), step)]


def _with_dictionaries(pieces: list[list[bytes]], y: np.ndarray) -> QualityModel:
    """A model without weights from the pieces of each text and the texts' labels."""
    return QualityModel(*(_dictionary([p for i in np.flatnonzero(y == k) for p in pieces[i]]) for k in (1, 0)), np.zeros(6))


def _calibrate(model: QualityModel, features: list[list[float]], y: np.ndarray, shares: tuple[float, float]) -> None:
    if len(y):
        counts = np.bincount(y, minlength=2)
        weight = np.array([s / max(c, 1) for s, c in zip(shares, counts)])[y] * len(y)
        model.weights = fit_logistic(np.array(features), y, weight)


def _dictionary(pieces: list[bytes]) -> bytes:
    if len(pieces) < LEAST_PIECES:
        return b"".join(pieces)[:DICTIONARY_BYTES]
    return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if data is not None:
        data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def train_quality(documents: DataFrame, labels: DataFrame, learnable: Column | None = None) -> QualityModel:
    """Fit as ``fit_quality`` on a bounded sample of the labelled ``documents``: the first by hash of their ids.

    Tasks read the sampled texts whole; only pieces and features of them come to the driver. ``learnable`` is a condition on ``id``. Rows without a label are left out.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("id"), F.col("quality").cast("int").alias("quality")) \
        .where("quality in (0, 1)").dropDuplicates(["id"])
    if learnable is not None:
        known = known.where(learnable)
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    order = F.xxhash64("id")
    chosen = None
    for quality in (0, 1):
        part = known.where(F.col("quality") == quality).orderBy(order, "id").limit(SAMPLE_PER_LABEL)
        chosen = part if chosen is None else chosen.unionByName(part)
    # At most 2 * SAMPLE_PER_LABEL ids are broadcast; the texts never shuffle.
    texts = keyed_texts(documents, "doc_id", "text")
    rows = map_texts(texts.join(F.broadcast(chosen.select("id")), "id").select("id", "text"),
                     lambda ids, texts: {"id": ids, "pieces": pa.array(map(sample_pieces, texts.to_pylist()), pa.list_(pa.binary()))},
                     "id long, pieces array<binary>").toArrow().sort_by("id")
    label = {r["id"]: r["quality"] for r in chosen.collect()}
    ids = rows["id"].to_pylist()
    rest = sorted(set(ids))[1::2]
    calibrating = set(rest)
    own = [i for i, x in enumerate(ids) if x not in calibrating]
    model = _with_dictionaries(rows["pieces"].take(pa.array(own, pa.int64())).to_pylist(), np.array([label[ids[i]] for i in own], int))
    if rest:
        others = documents.sparkSession.createDataFrame([(x,) for x in rest], "id long")
        found = map_texts(texts.join(F.broadcast(others), "id").select("id", "text"),
                          lambda ids, texts: {"id": ids, "features": pa.array(map(model.features, texts.to_pylist()), pa.list_(pa.float64()))},
                          "id long, features array<double>").toArrow().sort_by("id")
        total = max(1, sum(counts.values()))
        _calibrate(model, found["features"].to_pylist(), np.array([label[x] for x in found["id"].to_pylist()], int),
                   (counts.get(0, 0) / total, counts.get(1, 0) / total))
    return model


def score_quality(frame: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, ``score`` (0 to 1, higher: better) and ``predicted`` (1 from ``threshold`` on) of every row.

    Only the text decides. Null and empty texts get the score of an empty text; equal texts get equal
    scores; a null key stays null.
    """
    def rows_of(ids: pa.Array, texts: pa.Array) -> dict:
        scores = np.array([model.score(x) for x in texts.to_pylist()])
        return {"doc_id": ids, "score": scores, "predicted": (scores >= threshold).astype("int32")}

    return map_texts(keyed_texts(frame, id_col, text_col), rows_of, "doc_id long, score double, predicted int")


def quality_column(model: QualityModel, text: Column) -> Column:
    """The score of a text column, for filters that keep a table's other columns; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(model.score).astype("float64")

    return score(text)


def held_out(column: str, parts: int, part: int) -> Column:
    """Whether crc32 of the id as text leaves ``part`` when divided by ``parts``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts == part


def run_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents; a fifth of the ids is held out from training."""
    documents = table(spark, sf_dir, "documents")
    model = train_quality(documents, table(spark, sf_dir, "labels"), ~held_out("id", 5, 0))
    return score_quality(documents, model).select(
        "doc_id", F.coalesce(held_out("doc_id", 5, 0), F.lit(False)).alias("held_out"), "score", "predicted")
