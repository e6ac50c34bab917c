"""Repeated passages against a count of all windows, and odd rows."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from molforge.llm.repeated_passages import RunIndex, cut_repeats, find_repeats

LENGTH = 200


def repeats(texts):
    """Parts of each text that are covered by windows found twice or more."""
    data = [(t or "").encode() for t in texts]
    windows = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    found = []
    for d in data:
        gone = np.zeros(len(d) + 2, np.int8)
        for i in range(len(d) - LENGTH + 1):
            if windows[d[i:i + LENGTH]] > 1:
                gone[i + 1:i + 1 + LENGTH] = 1
        edges = np.flatnonzero(np.diff(gone))
        found.append([tuple(x) for x in edges.reshape(-1, 2).tolist()])
    return found


def made_up_texts():
    rng = np.random.default_rng(5)
    write = lambda n: "".join(rng.choice(list("abcde é\n"), n))
    passage, line = write(420), write(61)
    texts = [write(300) + passage + write(200) for _ in range(12)]           # a passage in many texts
    texts += [write(50) + passage[k:k + 198 + k] + write(90) for k in range(0, 9, 2)]  # just too short, and just long enough
    texts += [passage, passage[:150] + "X" + passage[151:], write(900)]
    texts += [texts[-1], texts[-1], texts[-1][:600] + write(9)]               # copies
    texts += [line * 12, "a" * 700, "a" * 199 + "b", line * 3 + write(500) + line * 4]  # repeats within a text
    texts += [None, "", " ", "short", "short", write(199), write(200)]
    return texts


@pytest.mark.parametrize("most_together", [4096, 3])
def test_parts_match_all_windows(spark, most_together):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("text_key", F.lit("x")).withColumn("anchor", F.lit(1)).repartition(3)
    rows = find_repeats(docs, most_together=most_together).withColumn("kept", cut_repeats(F.col("text"), F.col("repeats"))).collect()
    expected = repeats(texts)
    assert len(rows) == len(texts) and sum(map(len, expected)) > 20
    for r in rows:
        parts = [tuple(p) for p in r["repeats"]]
        assert parts == expected[r["doc_id"]]
        data = (r["text"] or "").encode()
        gone = {i for a, b in parts for i in range(a, b)}
        assert bytes(r["kept"]) == bytes(b for i, b in enumerate(data) if i not in gone)


def test_long_text_across_blocks(spark):
    rng = np.random.default_rng(6)
    long = "".join(rng.choice(list("abcdefgh"), 2_300_000))
    place = (1 << 20) - 150
    docs = spark.createDataFrame([(1, long), (2, long[place:place + 400]), (3, long[5:204])], "doc_id long, text string")
    found = {r["doc_id"]: [tuple(p) for p in r["repeats"]] for r in find_repeats(docs).collect()}
    assert found == {1: [(place, place + 400)], 2: [(0, 400)], 3: []}


def test_matching_statistics():
    rng = np.random.default_rng(7)
    texts = ["".join(rng.choice(list("ab"), n)).encode() for n in (5, 90, 1, 200, 60)] + [b"ab" * 40]
    data = b"\xff".join(texts) + b"\xff"
    index = RunIndex.build(np.frombuffer(data, np.uint8))
    assert index.lengths.sum() == len(data) and (index.lengths > 1).any()
    found, at = index.matching_statistics(), 0
    for text in texts:
        for i in range(len(text)):
            longest = next(n for n in range(len(text) - i, -1, -1) if n == 0 or data.find(text[i:i + n]) != at + i or data.find(text[i:i + n], at + i + 1) >= 0)
            assert min(found[at + i], len(text) - i) == longest
        at += len(text) + 1


def test_odd_rows(spark, odd_texts):
    found = find_repeats(odd_texts).collect()
    assert len(found) == 8 and {len(r["repeats"]) for r in found if r["doc_id"] == 6} == {1}
    assert find_repeats(odd_texts.limit(0)).count() == 0
    with pytest.raises(ValueError):
        find_repeats(odd_texts, length=64)
