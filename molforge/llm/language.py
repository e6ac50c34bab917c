"""Predict the language of texts from averaged embeddings of hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molforge.llm.grams import bucket, byte_grams, letters
from molforge.llm.words import slices, text_bytes
from molforge.session import ship_package

#: Texts without a letter have no language.
UNKNOWN = "und"
_BITS, _SIZES = 12, (2, 3, 4)


def subword_shares(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """One row per text: the share of each hash bucket among its character n-grams."""
    codes = letters(data)
    shares = np.zeros((len(texts) - 1, 1 << _BITS), np.float32)
    for n in _SIZES:
        hashed = bucket(byte_grams(codes, n), _BITS)
        for row, a, b in zip(shares, texts[:-1], texts[1:]):
            if b - a >= n:
                row += np.bincount(hashed[a:b - n + 1], minlength=1 << _BITS)
    return shares / np.maximum(shares.sum(axis=1, keepdims=True), 1)


def _packed_rows(column: pa.Array) -> pa.Array:
    """The rows of ``subword_shares``, each as a bit per bucket and the shares that aren't zero."""
    data, texts = text_bytes(column)
    return pa.array([np.packbits(row > 0).tobytes() + row[row > 0].tobytes() for i, j in slices(texts)
                     for row in subword_shares(data[texts[i]:texts[j]], texts[i:j + 1] - texts[i])], pa.binary())


def _unpacked(rows: np.ndarray) -> np.ndarray:
    shares = np.zeros((len(rows), 1 << _BITS), np.float32)
    for row, packed in zip(shares, rows):
        used = np.unpackbits(np.frombuffer(packed, np.uint8, len(row) // 8)).view(bool)
        row[used] = np.frombuffer(packed, np.float32, offset=len(row) // 8)
    return shares


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """``table[bucket, language]`` is the bucket's embedding times the softmax weights."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float

    @classmethod
    def fit(cls, rows: np.ndarray, languages: list[str], dim: int = 16, epochs: int = 30, rate: float = 0.5,
            precision: float = 0.99, seed: int = 0) -> LanguageModel:
        """Stochastic gradient descent over packed rows of ``subword_shares``.

        A fifth of the rows, but never the only one of a language, calibrates the model: the temperature makes its scores
        honest, and below ``least_score`` fewer than ``precision`` of its answers are right.
        """
        names = sorted(set(languages))
        y = np.searchsorted(names, languages)
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(y))
        needed = order[np.unique(y[order], return_index=True)[1]]
        held = np.setdiff1d(order[:len(y) // 5], needed)
        learn = np.setdiff1d(order, held)
        scale = np.sqrt(np.float32(1 << _BITS))  # shares are small; unit steps need them near one
        embed = rng.normal(0, 0.1, (1 << _BITS, dim)).astype(np.float32)
        weights, bias = np.zeros((dim, len(names)), np.float32), np.zeros(len(names), np.float32)
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            for batch in np.array_split(rng.permutation(learn), max(1, len(learn) // 32)):
                x = _unpacked(rows[batch]) * scale
                hidden = x @ embed
                wrong = _softmax(hidden @ weights + bias)
                wrong[np.arange(len(batch)), y[batch]] -= 1
                wrong /= max(1, len(batch))
                back = wrong @ weights.T
                weights -= step * hidden.T @ wrong
                bias -= step * wrong.sum(axis=0)
                embed -= step * x.T @ back
        model = cls(names, scale * embed @ weights, bias, 1.0, 0.0)
        if len(held):
            model._calibrate(rows[held], y[held], precision)
        return model

    def _calibrate(self, rows: np.ndarray, y: np.ndarray, precision: float) -> None:
        logits = np.concatenate([_unpacked(rows[a:a + 1000]) @ self.table + self.bias for a in range(0, len(rows), 1000)])
        losses = {t: -np.log(_softmax(logits / t)[np.arange(len(y)), y] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
        self.temperature = float(min(losses, key=losses.get))
        scores = _softmax(logits / self.temperature)
        order = np.argsort(-scores.max(axis=1))
        right = np.cumsum(scores.argmax(axis=1)[order] == y[order]) / np.arange(1, len(y) + 1)
        enough = np.flatnonzero(right >= precision)
        self.least_score = float(scores.max(axis=1)[order[enough[-1]]]) if len(enough) else 1.0

    def predict(self, column: pa.Array) -> pa.StructArray:
        """Language, score and acceptance of each text."""
        data, texts = text_bytes(column)
        best, score = np.zeros(len(column), np.int64), np.zeros(len(column))
        for i, j in slices(texts):
            part = data[texts[i]:texts[j]], texts[i:j + 1] - texts[i]
            chances = _softmax((subword_shares(*part) @ self.table + self.bias) / self.temperature)
            best[i:j], score[i:j] = chances.argmax(axis=1), chances.max(axis=1)
        ascii_letters = np.concatenate([[0], np.cumsum((data | 0x20) - ord("a") < 26)])
        without = np.flatnonzero(np.diff(ascii_letters[texts]) == 0)
        without = [i for i in without if not any(map(str.isalpha, data[texts[i]:texts[i + 1]].tobytes().decode()))]
        names = np.array([*self.languages, UNKNOWN], object)
        best[without], score[without] = len(self.languages), 0.0
        accepted = (score >= self.least_score) & (best < len(self.languages))
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score, pa.float64()), pa.array(accepted)],
                                          ["lang_pred", "score", "accepted"])


def sample_texts(labelled: DataFrame, text: str, language: str, key: str, per_language: int, most_texts: int) -> DataFrame | None:
    """About ``per_language`` texts of each language, or fewer so that there are about ``most_texts`` together.

    Each language has one text at least. Texts are chosen by a hash, ``pick``; repeated rows count once.
    """
    pick = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), F.col(key), F.col(text)), 11)
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(language).cast("string").alias("language"), pick.alias("pick"), F.col(text).alias("text"))
    counts = rows.groupBy("language").agg(F.count("*").alias("n"), F.min("pick").alias("least")).toArrow()
    if not len(counts):
        return None
    share = F.lit(min(per_language, most_texts / len(counts))) / F.col("n")
    limits = labelled.sparkSession.createDataFrame(counts).select("language", F.greatest("least", (share * (1 << 53)).cast("long")).alias("limit"))
    return rows.join(F.broadcast(limits), "language").where("pick <= limit").drop("limit").dropDuplicates(["language", "pick"])


def train(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
          per_language: int = 1500, most_texts: int = 30_000) -> LanguageModel | None:
    """Fit a model for all languages on a sample of their texts.

    Texts become rows of n-gram shares on the executors; those rows, 17 KB each at most,
    come to the driver. With more than ``most_texts / per_language`` languages, each has fewer
    texts, so that the sample stays as large. Rows without text or language don't count.
    Without any row left there is no model.
    """
    ship_package(labelled.sparkSession)
    sample = sample_texts(labelled, text, language, key, per_language, most_texts)
    if sample is None:
        return None
    found = sample.select("language", "pick", F.arrow_udf(_packed_rows, "binary")("text").alias("shares")).toArrow()
    found = found.sort_by([("pick", "ascending"), ("language", "ascending")])
    return LanguageModel.fit(np.array(found["shares"].to_pylist(), object), found["language"].to_pylist())


def detect_language(df: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` to each row.

    ``accepted`` is false where the score is too low to be trusted. A text that is null or
    has no letter is ``und`` with a score of 0, and so is every text if there is no model.
    Input columns named as one of the new ones are replaced.
    """
    new = ("lang_pred", "score", "accepted")
    row = F.struct(*[c for c in df.columns if c not in new]).alias("row")
    if model is None:
        return df.select(row).select("row.*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    ship_package(df.sparkSession)
    return df.select(row, _predictor(model)(F.col(text).cast("string")).alias("found")).select("row.*", "found.*")


def _predictor(model: LanguageModel):
    def predict(column: pa.Array) -> pa.Array:
        return model.predict(column)

    return F.arrow_udf(predict, "struct<lang_pred string, score double, accepted boolean>")
