"""Score texts for toxicity with a linear classifier on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molforge.llm.grams import bucket, byte_grams, letters
from molforge.llm.words import slices, text_bytes
from molforge.session import ship_package

#: Lengths of the n-grams, and bits of the table that tells quickly which ones the model doesn't know.
_SIZES, _BITS = (4, 5, 6), 20


def text_grams(column: pa.Array, known: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text as sorted whole numbers; with ``known`` (sorted),
    the distinct places in ``known`` of those it has."""
    data, texts = text_bytes(column)
    if known is not None:
        maybe = np.zeros(1 << _BITS, bool)
        maybe[bucket(known, _BITS)] = True
    for i, j in slices(texts):
        codes, at = letters(data[texts[i]:texts[j]]), texts[i:j + 1] - texts[i]
        if known is None:
            grams = [byte_grams(codes, n) for n in _SIZES]
            for a, b in zip(at[:-1], at[1:]):
                yield np.unique(np.concatenate([g[a:max(a, b - n + 1)] for n, g in zip(_SIZES, grams)]))
            continue
        places, owners = [], []
        for n in _SIZES:
            grams = byte_grams(codes, n)
            hit = np.flatnonzero(maybe[bucket(grams, _BITS)])
            place = np.searchsorted(known, grams[hit])
            right = known[np.minimum(place, len(known) - 1)] == grams[hit]
            hit, place = hit[right], place[right]
            owner = np.searchsorted(at, hit, "right") - 1
            inside = hit + n <= at[owner + 1]
            places.append(place[inside])
            owners.append(owner[inside])
        pairs = np.unique(np.concatenate(owners) * len(known) + np.concatenate(places))
        ends = np.searchsorted(pairs, np.arange(j - i + 1) * len(known))
        yield from (pairs[a:b] % len(known) for a, b in zip(ends[:-1], ends[1:]))


def _class_counts(labels: pa.Array, column: pa.Array, rows: int = 500) -> pa.Table:
    """How many texts of either class have each n-gram. Some texts at a time are counted and added
    up, as the n-grams of a whole batch fill much memory."""
    toxic = labels.to_numpy(zero_copy_only=False) == 1
    known, counts = np.zeros(0, np.uint64), np.zeros((2, 0), np.int64)
    for a in range(0, len(column), rows):
        grams = list(text_grams(column[a:a + rows]))
        of = np.repeat(toxic[a:a + rows], [len(g) for g in grams])
        every = np.concatenate([known, *grams])
        every, place = np.unique(every, return_inverse=True)
        old, new = place[:len(known)], place[len(known):]
        added = np.array([np.bincount(new[of == side], minlength=len(every)) for side in (True, False)])
        added[:, old] += counts
        known, counts = every, added
    return pa.table({"gram": known.view(np.int64), "toxic": counts[0], "clean": counts[1]})


@dataclass
class ToxicityModel:
    """``weights`` belong to the sorted n-grams ``known``; they contain the log-count ratios."""

    known: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> pa.Array:
        """The probability that each text is toxic."""
        if not len(self.known):
            return pa.array(np.full(len(column), 1 / (1 + np.exp(-self.bias))))
        margins = np.array([self.weights[f].sum() for f in text_grams(column, self.known)], np.float64) + self.bias
        return pa.array(1 / (1 + np.exp(-np.clip(margins, -50, 50))), pa.float64())


def fit_weights(texts: list[np.ndarray], toxic: np.ndarray, ratios: np.ndarray, importance: np.ndarray,
                penalty: float = 1e-3, steps: int = 300, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Logistic regression on the presence of n-grams, each scaled by its log-count ratio.

    ``texts`` holds the places of the n-grams that each text has, ``importance`` the weight
    of each text. Returns one weight per n-gram, its ratio included, and the bias.
    """
    sizes = np.array([len(t) for t in texts])
    feature = np.concatenate([*texts, np.zeros(0, np.int64)]).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    value = ratios[feature]
    importance = importance / importance.sum()
    weights, bias = np.zeros(len(ratios)), 0.0
    first, second = np.zeros(len(ratios) + 1), np.zeros(len(ratios) + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(owner, value * weights[feature], len(texts)) + bias
        wrong = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - toxic) * importance
        gradient = np.append(np.bincount(feature, value * wrong[owner], len(ratios)) + penalty * weights / len(ratios), wrong.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights * ratios, float(bias)


def train(df: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
          per_class: int = 10_000, most_grams: int = 20_000) -> ToxicityModel:
    """Fit a model on the texts of ``df`` whose ``key`` has a 0 or 1 in ``labels``.

    At most ``per_class`` labels of either class are used, chosen by a hash of the key, so
    the label table that is sent to every executor is small. The executors count in how
    many texts of either class each n-gram stands. Of those that one class has e times as often
    as the other, the ``most_grams`` with the clearest difference become features; common n-grams
    that tell little would fill the driver's memory. If one class is missing, every text scores the share of
    toxic labels (0 without labels).
    """
    spark = df.sparkSession
    ship_package(spark)
    labels = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")).where("key IS NOT NULL AND toxic IN (0, 1)")
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        share = float(min(totals, default=0))
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 50.0 if share else -50.0)
    sides = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("key"), "key").limit(per_class) for k in (0, 1)]
    chosen = sides[0].unionAll(sides[1])
    sample = (df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
              .join(F.broadcast(chosen), "key"))  # at most 2 * per_class short rows
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = max(n.get(1, 0), 1), max(n.get(0, 0), 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _class_counts(batch.column("toxic"), batch.column("text")).to_batches()

    counts = (sample.select("toxic", "text").mapInArrow(count, "gram long, toxic long, clean long")
              .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    # Count ratios are smoothed by one text of either class; their standard error grows as counts shrink.
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2.0)) - F.log((F.col("clean") + 1) / (clean + 2.0))
    clear = F.abs(ratio) / F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    best = (counts.select("gram", ratio.alias("ratio"), clear.alias("clear")).where("clear > 3 AND abs(ratio) > 1")
            .orderBy(F.desc("clear"), "gram").limit(most_grams).toArrow())
    grams = best["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    known, ratios = grams[order], best["ratio"].to_numpy()[order]
    if not len(known):
        share = totals[1] / (totals[0] + totals[1])
        return ToxicityModel(known, np.zeros(0), float(np.log(share / (1 - share))))

    def places(column: pa.Array) -> pa.Array:
        return pa.array([f.astype(np.int32) for f in text_grams(column, known)], pa.list_(pa.int32()))

    rows = sample.select("toxic", F.arrow_udf(places, "array<int>")("text").alias("places")).toArrow()
    y = rows["toxic"].to_numpy()
    lists = rows["places"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
    importance = np.where(y == 1, totals[1] / toxic, totals[0] / clean)
    return ToxicityModel(known, *fit_weights([flat[a:b] for a, b in zip(ends[:-1], ends[1:])], y, ratios, importance))


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability (0 to 1) that the text is toxic, to each row.

    A null or empty text has no n-grams and scores what the model holds of such a text. An
    input column named ``score`` is replaced.
    """
    ship_package(df.sparkSession)

    def scores(column: pa.Array) -> pa.Array:
        return model.scores(column)

    row = F.struct(*[c for c in df.columns if c != "score"]).alias("row")
    return df.select(row, F.arrow_udf(scores, "double")(F.col(text).cast("string")).alias("score")).select("row.*", "score")
