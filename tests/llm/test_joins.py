"""Operators that bring rows together: results against brute force, and odd rows."""

import re
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from molforge.llm.jaccard_join import _compared, link_texts, packed, shared_tokens, text_sets
from molforge.llm.joins import connected_components, small_batches
from molforge.llm.revisits import canonical_url, resolve_revisits


def find(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


def test_components_of_long_chains(spark):
    numbers = np.random.default_rng(0).permutation(3000)
    links = [(int(numbers[i]), int(numbers[i + 1])) for i in range(2999) if i % 100 != 99]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).toPandas()
    assert len(found) == 3000 and sorted(found.groupby("component").size()) == [100] * 30
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_force(rows):
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(parent, a), find(parent, b)))
                parent[high] = low
    return {k: (len(s), find(parent, k)) for k, s in sets.items()}


def test_links_match_all_pairs(spark):
    """Families of copies with few to many changes, on both sides of the threshold, and a shared passage."""
    rng = np.random.default_rng(4)
    word = lambda: f"w{rng.integers(5000)}"
    shared, rows = [word() for _ in range(60)], []
    for family in range(12):
        base = [word() for _ in range(int(rng.integers(5, 150)))] + (shared if family % 2 else [])
        for _ in range(25):
            copy = list(base)
            for place in rng.choice(len(copy), int(rng.integers(0, 1 + len(copy) // 12)), replace=False):
                copy[place] = word()
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows) + i, t) for i, t in enumerate(["", None, "A b", "a  B", "a b c", "a b c d e", "A b c d e"])]
    found = link_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == brute_force(rows)


def test_equal_half_hashes_link_nothing(spark):
    """Two texts just under the threshold, with different shingles whose hashes end in the same 32 bits."""
    rng = np.random.default_rng(6)
    ends = [" ".join(f"w{k}" for k in row) for row in rng.integers(0, 5000, (300_000, 5))]
    halves = np.concatenate(list(text_sets(pa.array(ends), 5))).astype(np.uint32)
    order = np.argsort(halves, kind="stable")
    equal = np.flatnonzero(np.diff(halves[order]) == 0)
    assert len(equal)
    rows = []
    for k in equal:
        base = " ".join(f"b{k}x{i}" for i in range(30))
        rows += [(len(rows) + i, f"{base} {ends[order[k + i]]}") for i in (0, 1)]
    found = link_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("doc_id = component_id").count() == len(rows)


def test_odd_rows_are_linked(spark, odd_texts):
    found = defaultdict(list)
    for r in link_texts(odd_texts).collect():
        found[r["doc_id"]].append(r["component_id"])
    assert found == {1: [1, 1], 2: [2], 3: [3], 4: [4], None: [None], 6: [6], 7: [7]}
    assert link_texts(odd_texts.limit(0)).count() == 0
    with pytest.raises(ValueError):
        link_texts(odd_texts, threshold=50)


def test_long_texts_reach_python_in_small_batches(spark):
    sizes = lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches)
    texts = spark.range(0, 9000, 1, 1).select(F.repeat(F.lit("word "), 400).alias("text"))
    with small_batches(spark):
        inside = [r[0] for r in texts.mapInArrow(sizes, "size long").collect()]
    assert len(inside) > 2 and max(inside) < 9_000_000
    assert len(texts.mapInArrow(sizes, "size long").collect()) == 1


def test_each_pair_is_compared_by_one_python_step(spark):
    """Further steps, such as one for the filter, would take workers and memory of their own."""
    sets = {i: np.arange(i, i + 100, dtype=np.int32) * 1_000_003 for i in (1, 2, 90)}
    stored = spark.createDataFrame([(i, bytearray(packed(s))) for i, s in sets.items()], "id long, tokens binary")
    found = _compared(spark.createDataFrame([(1, 2), (1, 90)], "a long, b long"), stored, 75)
    assert [tuple(r) for r in found.collect()] == [(1, 2, True)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("MapInArrow|ArrowEvalPython", plan)) == 1


def test_canonical_urls(spark):
    urls = ["HTTP://www.A.org:80/x/?b=2&utm_source=q&a=1#top", "https://a.org/x?a=1&b=2", "a.org", None]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()]
    assert got == ["a.org/x?a=1&b=2", "a.org/x?a=1&b=2", "a.org", None]


def test_revisits_find_the_latest_earlier_response(spark):
    """Captures are made up: one page with many, some with equal times."""
    rng, start = np.random.default_rng(5), datetime(2026, 1, 1)
    rows = [(i, f"http://{'hot' if i % 3 else f'h{i % 7}'}.org/", start + timedelta(minutes=int(rng.integers(400))), int(rng.choice([200, 304])),
             {"ETag": f'{rng.choice(["", "W/"])}"{rng.integers(2)}"', "Content-Length": str(i)}) for i in range(600)]
    rows += [(1000, None, start, 304, {}), (1001, "http://hot.org", None, 304, None), (1002, "http://hot.org", start + timedelta(days=9), 304, {"Date": "now"})]
    frame = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>")
    found = {r["record_id"]: r for r in resolve_revisits(frame).collect()}
    assert len(found) == sum(r[3] == 304 for r in rows)
    tag = lambda r: r[4]["ETag"].removeprefix("W/")
    for row in rows[:600]:
        if row[3] == 304:
            earlier = [r for r in rows[:600] if r[3] == 200 and r[1] == row[1] and r[2] < row[2]]
            full = max(earlier, key=lambda r: (r[2], r[0]), default=None)
            got = found[row[0]]
            assert got["payload_record_id"] == (full and full[0])
            assert got["outcome"] == ("missing" if not full else "resolved" if tag(full) == tag(row) else "changed")
            if got["merged_headers"]:
                assert got["merged_headers"] == {"etag": row[4]["ETag"], "content-length": str(full[0])}
    assert [found[i]["outcome"] for i in (1000, 1001, 1002)] == ["missing", "missing", "unchecked"]
    assert resolve_revisits(frame.limit(0)).count() == 0


def test_packed_sets_take_two_bytes_a_token_and_keep_what_they_share():
    rng = np.random.default_rng(5)
    for size in (1, 30, 700, 20_000):
        tokens = rng.integers(-2**31, 2**31, 2 * size).astype(np.int32)
        one, other = packed(tokens[:size]), packed(tokens[size // 4:size // 4 + size])
        assert len(one) < 2.2 * size + 8
        shared, sizes, bits = shared_tokens(one, other)
        assert sizes == 2 * size and abs(shared - (size - size // 4)) <= 4 + 4 * size**2 / 2**bits
