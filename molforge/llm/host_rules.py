"""Judge documents by simple rules, and whole hosts by how often their documents fail them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molforge.llm.words import mix, slices, split_words, text_bytes
from molforge.session import checkpoint_dir, ship_package

#: What is measured of each text.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Failing one of these rejects the document itself.
DOCUMENT_RULES = {"short": "n_words < 50", "repeats": "100 * n_repeat_words > 50 * n_words"}
#: A host may also be rejected for how often its documents fail one of these.
HOST_RULES = DOCUMENT_RULES | {"symbols": "2 * n_symbols > n_words", "lines": "n_dup_lines > 10"}


def measure_texts(column: pa.Array) -> pa.Array:
    """The ``MEASURES`` of each text; a null text has no words.

    Words are runs of characters other than ASCII white space. ``n_repeat_words`` counts the
    words that stand in a three-word window which the text has twice or more, the first
    time included; ``n_dup_lines`` the lines with a word that equal an earlier line.
    """
    data, texts = text_bytes(column)
    parts = [_measure(data[texts[i]:texts[j]], texts[i:j + 1] - texts[i]) for i, j in slices(texts)]
    columns = np.concatenate(parts, axis=1) if parts else np.zeros((len(MEASURES), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], MEASURES)


def _measure(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    words = split_words(data, texts)
    n_words = np.diff(words.first)
    owner = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[data])])
    sums = np.concatenate([[0], np.cumsum(chars[words.end] - chars[words.start])])
    repeated = np.zeros(len(owner), bool)
    if len(owner) > 2:
        h = words.hash
        window = mix(mix(mix(h[:-2]) + h[1:-1]) + h[2:] + owner[:-2])
        window = np.flatnonzero(owner[:-2] == owner[2:]), window[owner[:-2] == owner[2:]]
        order = np.argsort(window[1], kind="stable")
        same = window[1][order][1:] == window[1][order][:-1]
        at = window[0][order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(order) else order
        for k in range(3):
            repeated[at + k] = True
    repeats = np.concatenate([[0], np.cumsum(repeated)])
    raw = data.tobytes()
    lines = [_dup_lines(raw[a:b]) for a, b in zip(texts[:-1], texts[1:])]
    return np.array([n_words, np.diff(sums[words.first]), np.diff(symbols[texts]), lines,
                     np.diff(repeats[words.first])], np.int64)


def _dup_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\v\f\r")]
    return len(lines) - len(set(lines))


def judge_documents(df: DataFrame, text: str = "text", host: str = "source", most_failures: float = 0.8) -> DataFrame:
    """Add the ``MEASURES``, ``base_failed``, ``host_failed`` and ``kept`` to each row.

    ``base_failed``: the document fails a rule of ``DOCUMENT_RULES``. ``host_failed``: its
    host does. For each rule of ``HOST_RULES``, the share of a host's documents that fail is
    shrunk towards the share of all hosts by a beta prior fitted to them, so a few bad
    documents don't condemn a small host; a host fails when a shrunk share exceeds
    ``most_failures``. ``kept``: neither failed.

    Documents without a host are judged by the document rules alone. Input columns named as
    one of the new ones are replaced. Equal rows count as often as they occur.
    """
    spark = df.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    fields = ", ".join(f"{m} long" for m in MEASURES)
    measured = F.arrow_udf(measure_texts, f"struct<{fields}>")(F.col(text).cast("string"))
    new = {*MEASURES, "base_failed", "host_failed", "kept"}
    rows = df.select(F.struct(*[c for c in df.columns if c not in new]).alias("row"),
                     F.col(host).cast("string").alias("host"), measured.alias("m"))
    bad = failing_hosts(rows.select("host", "m.*"), most_failures).withColumn("host_failed", F.lit(True))
    failed = _any(DOCUMENT_RULES.values())
    return (rows.join(bad, "host", "left").select("row.*", "m.*", "host_failed")
            .withColumns({"base_failed": failed, "host_failed": F.coalesce("host_failed", F.lit(False))})
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed")))


def _any(rules) -> Column:
    return F.expr(" OR ".join(f"({r})" for r in rules))


def failing_hosts(measured: DataFrame, most_failures: float) -> DataFrame:
    """The hosts whose shrunk failure rate exceeds ``most_failures`` for some rule; one column, ``host``."""
    counts = (measured.where("host IS NOT NULL").groupBy("host")
              .agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.expr(rule)).alias(name) for name, rule in HOST_RULES.items()])
              .checkpoint())
    summary = counts.agg(F.sum("n").alias("n"), F.count("n").alias("hosts"), *[x for name in HOST_RULES for x in (
        F.sum(name).alias(name), F.sum(F.col(name) ** 2 / F.col("n")).alias(f"{name}_squares"))]).first()
    rejected = F.lit(False)
    for name in HOST_RULES if summary["n"] else ():
        mean = summary[name] / summary["n"]
        spread = summary[f"{name}_squares"] / summary["n"] - mean ** 2  # hosts count by their documents
        chance = mean * (1 - mean) * summary["hosts"] / summary["n"]  # so much even if all hosts are alike
        strength = beta_strength(mean, spread - chance)
        rejected |= (F.col(name) + strength * mean) / (F.col("n") + strength) > most_failures
    return counts.where(rejected).select("host")


def beta_strength(mean: float, variance: float) -> float:
    """How many documents the prior counts for: the beta distribution with this mean and
    variance has that sum of parameters. Held between 1 and 1000."""
    if variance <= 0:
        return 1000.0
    return min(max(mean * (1 - mean) / variance - 1, 1.0), 1000.0)
