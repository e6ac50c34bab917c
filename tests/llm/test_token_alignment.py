"""Token alignment against a plain version, and odd rows."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from molforge.llm.token_alignment import TokenizerPair, align_texts, label_groups

A, B = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
pytestmark = pytest.mark.skipif(not os.path.exists(A), reason="needs the tokenizer files in TOKENIZER_DIR")


def groups(pair, text):
    """Lists of A ids and B ids that cover the same bytes, one token after the other."""
    if not text:
        return []
    a, b = pair._a.encode(" " + text, add_special_tokens=False).ids, pair._b.encode(text)
    whole = (" " + text).encode()
    if b"".join(pair.a_tokens.tokens[i] for i in a) != whole or b"".join(pair.b_tokens.tokens[i] for i in b) != whole:
        return []
    ends_a, ends_b = (list(accumulate(len(v.tokens[i]) for i in ids)) for v, ids in ((pair.a_tokens, a), (pair.b_tokens, b)))
    found, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        x, y = ends_a.index(end) + 1, ends_b.index(end) + 1
        found.append((a[i:x], b[j:y]))
        i, j = x, y
    return found


def test_groups_and_counts_match_plain_python(spark):
    rng = np.random.default_rng(3)
    texts = [None, "", " ", "  two  spaces ", "<|endoftext|> and </s>", "piece ▁ sign", "\x00 nul", "日本語 😀 é", "tabs\t\tand\n\nlines", "same text", "same text"]
    texts += ["".join(rng.choice(list("abcdefghi stT'09é-_\n"), 200)) for _ in range(30)]
    pair = TokenizerPair.load(A, B)
    expected = [groups(pair, t) for t in texts]
    links = [[(a[-1], b[-1]) for a, b in g] for g in expected]
    counts = Counter(link for row in links for link in row)
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("links", F.lit("x")).repartition(4)
    found = {r["doc_id"]: r for r in align_texts(docs, A, B).collect()}
    for k, (g, row) in enumerate(zip(expected, links)):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        assert tuple(found[k]) == (k, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(row), sum(counts[x] == best[x[1]] for x in row),
                                   sum(counts[x] for x in row), hashlib.sha256(text.encode()).hexdigest() if g else "")
    assert expected[5] == [] and expected[4]


def test_long_chains_of_overlaps():
    a = np.array([1] + [2] * 5000 + [1])  # every token overlaps the next of the other side
    b = np.full(5001, 2)
    in_a, in_b, n = label_groups(a, b)
    assert n == 1 and not in_a.any() and not in_b.any()
    assert label_groups(np.array([2, 2]), np.array([1, 1, 2]))[1].tolist() == [0, 0, 1]


def test_odd_rows(spark, odd_texts):
    found = align_texts(odd_texts, A, B).collect()
    assert len(found) == 8 and all((r["groups_sha256"] == "") == (r["n_a"] == 0) for r in found)
    assert align_texts(odd_texts.limit(0), A, B).count() == 0
    spaces = spark.createDataFrame([(1, " " * 1_000_000 + "x")], "doc_id long, text string")
    assert align_texts(spaces, A, B).first()["n_groups"] > 0
