"""Operators that judge each row: results against plain Python, and odd rows."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from molforge.llm import decontaminate, host_rules, language, licenses, pieces, sharding, toxicity, url_filter

WORDS = "the of and to in a is that it was for on are with as his they be at one".split()


def texts(n, seed=0, length=60):
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(WORDS, length)) for _ in range(n)]


def test_shards_hold_the_mixture(spark, odd_texts):
    rows = spark.range(1003).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"))
    found = sharding.interleave(rows, 4).toPandas()
    sizes = found.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and sorted(found["doc_id"]) == list(range(1003))
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in found.groupby("shard"))
    mixture = found.groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (mixture.max(axis=1) - mixture.min(axis=1)).max() <= 2
    odd = sharding.interleave(odd_texts, 3).toPandas()
    assert len(odd) == 8 and sorted(odd.groupby("shard").size()) == [2, 3, 3]
    assert sharding.interleave(rows.limit(0), 4).count() == 0


def test_text_measures_match_plain_python():
    samples = [*texts(20), "a b c a b c a", None, "", "x\nx\n\n \nx y\nx", "#one $two\v<b>", "é " * 5]
    found = host_rules.measure_texts(pa.array(samples)).to_pylist()
    for text, got in zip(samples, found):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert list(got.values()) == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]


def test_hosts_fall_by_their_documents(spark, odd_texts):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(f"{h}{i}", good if h == "good" or i == 0 else "too short", h) for h in ("good", "bad") for i in range(60)]
    rows += [("few0", "too short", "few"), ("few1", good, "few"), ("none", good, None)]
    judged = {r["doc_id"]: r for r in host_rules.judge_documents(spark.createDataFrame(rows, "doc_id string, text string, source string")).collect()}
    assert judged["good5"]["kept"] and judged["few1"]["kept"] and judged["none"]["kept"]
    assert judged["bad0"]["host_failed"] and not judged["bad0"]["base_failed"] and not judged["bad0"]["kept"]
    assert host_rules.judge_documents(odd_texts).count() == 8
    assert host_rules.judge_documents(odd_texts.limit(0)).count() == 0


def test_small_hosts_that_are_alike_survive(spark):
    # Half of all documents are too short, whatever their host; one host has nothing else.
    rows = spark.range(6000).select(F.concat(F.lit("h"), F.floor(F.sqrt("id") * 25)).alias("host"), (F.xxhash64("id") % 2 == 0).alias("short"))
    rows = rows.unionByName(spark.range(300).select(F.lit("bad").alias("host"), F.lit(True).alias("short")))
    measured = rows.select("host", F.when(F.col("short"), 10).otherwise(90).alias("n_words"), *[F.lit(0).alias(m) for m in host_rules.MEASURES if m != "n_words"])
    assert [r["host"] for r in host_rules.failing_hosts(measured, 0.8).collect()] == ["bad"]


def test_url_rules_and_model(spark):
    urls = ["https://WWW.Example.com/en/1?q", "http://a.example.com/en/", "http://x.net/es/1", "http://x.net/de/1#a", "http://notcom/", None, "no scheme",
            "http://free-casino-pills.org/x", "http://history-library.org/x"]
    rules = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"))
    model = url_filter.UrlModel.fit(url_filter.labelled_urls(spark))
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, host string")
    got = [tuple(r) for r in url_filter.filter_urls(rows, model, rules).orderBy("page_id").select("host", "path", "rule", "verdict").collect()]
    assert got == [("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.example.com", "/en/", "example.com/en/", "block"),
                   ("x.net", "/es/1", "net/es/", "block"), ("x.net", "/de/1", None, "allow"), ("notcom", "/", None, got[4][3]), ("", "", None, "allow"),
                   ("", "", None, "allow"), ("free-casino-pills.org", "/x", None, "block"), ("history-library.org", "/x", None, "allow")]


def edit_distance_inside(needle, text):
    """Fewest edits that turn any stretch of ``text`` into ``needle``."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(needle, 1):
        last, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(last[j - 1] + (c != d), last[j] + 1, row[j - 1] + 1))
    return min(row)


def test_passages_match_full_alignment(spark, odd_texts):
    rng = np.random.default_rng(1)
    item = texts(1, 5, 30)[0][:80]
    docs = []
    for edits in range(0, 13):
        copy = list(item.upper() if edits % 2 else item)
        for place in sorted(rng.choice(len(copy), edits, replace=False), reverse=True):
            copy[place:place + 1] = [["#"], [], ["#", copy[place]]][int(rng.integers(3))]
        docs.append(texts(1, 100 + edits)[0] + "".join(copy) + texts(1, 200 + edits)[0])
    index = decontaminate.Passages.build(list(decontaminate._windows([(7, item)], 80, 25)), 0.08)
    found = list(index.find(pa.array([*docs, None, ""])))
    expected = [edit_distance_inside(item, d.lower()) for d in docs]
    assert [bool(x) for x in found] == [e <= 6 for e in expected] + [False, False]
    assert [x[0]["edits"] for x in found if x] == [e for e in expected if e <= 6]
    benchmark = spark.createDataFrame([(1, "three four five six seven eight nine ten"), (2, None), (3, "short"), (None, "x")], "item_id long, text string")
    hits = decontaminate.find_passages(odd_texts, benchmark).where("size(passages) > 0").collect()
    assert [r["doc_id"] for r in hits] == [6]
    assert decontaminate.find_passages(odd_texts, benchmark, block=1).where("size(passages) > 0").count() == 1
    assert decontaminate.find_passages(odd_texts, benchmark.limit(0)).where("size(passages) > 0").count() == 0


def test_copies_are_found_wherever_they_begin():
    item = " ".join(texts(3, 5, 30))[:300]
    before, after = texts(2, 100)
    index = decontaminate.Passages.build(list(decontaminate._windows([(7, item)], 80, 25)), 0.08)
    for size in (80, 90, 110):
        docs = [before + item[a:a + size] + after for a in range(len(item) - size + 1)]
        assert all(index.find(pa.array(docs)))


def test_languages_are_told_apart(spark, odd_texts):
    other = "der die und das ist ein nicht mit auf für sich von dem den".split()
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(WORDS if i % 2 else other, 40)), "en" if i % 2 else "de") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 200"))
    found = language.detect_language(docs.where("doc_id >= 200"), model)
    assert found.where("lang = lang_pred AND score BETWEEN 0 AND 1").count() >= 97
    odd = {r["doc_id"]: r["lang_pred"] for r in language.detect_language(odd_texts, model).collect()}
    assert odd[2] == odd[3] == odd[4] == "und" and odd[7] in ("en", "de")
    assert language.train(docs.limit(0)) is None
    assert language.detect_language(odd_texts, None).where("lang_pred = 'und' AND score = 0").count() == 8


def test_every_language_is_learned_from_a_bounded_sample(spark):
    rows = [(i, f"{texts(1, i)[0]} {i}", f"l{i % 250}") for i in range(750)] + [(None, "the same text", "l0")] * 50
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert len(language.train(docs).languages) == 250
    sample = language.sample_texts(docs, "text", "lang", "doc_id", 1500, 100)
    assert sample.select("language").distinct().count() == 250 and sample.count() < 400
    two = docs.withColumn("lang", F.col("doc_id") % 2)
    assert 60 < language.sample_texts(two, "text", "lang", "doc_id", 1500, 100).count() < 140


def test_toxic_words_are_learned(spark, odd_texts):
    rows = [(i, t + (" you utter nitwit " if i % 4 == 0 else " my dear friend ") + t, int(i % 4 == 0)) for i, t in enumerate(texts(400, 3, 30))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id < 300").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(docs.where("doc_id >= 300"), model)
    assert scored.where("(score >= 0.3) = (toxic = 1)").count() >= 98
    assert toxicity.score_toxicity(odd_texts, model).where("score BETWEEN 0 AND 1").count() == 8
    for none in (docs.limit(0), docs.where("toxic = 0")):
        assert toxicity.score_toxicity(odd_texts, toxicity.train(docs, none)).where("score < 0.001").count() == 8


@pytest.mark.parametrize("expression, labels, free", [
    ("mit or gpl-2.0-only and apache-2.0", {"mit", "gpl", "apache"}, True),
    ("(mit or gpl-2.0-only) and gpl-3.0", {"mit", "gpl"}, False),
    ("gpl-2.0 with classpath-exception-2.0 and mit", {"gpl", "mit"}, True),
    ("gpl-2.0 with anything", {"gpl"}, False),
    ("cc-by-nc-4.0 with classpath-exception-2.0", {"cc-by-nc"}, False),
    ("mit with anything", {"mit"}, True),
    ("mitre-thing", set(), False),
    ("bsd-3-clause or cc0-1.0 or cc0 or lgpl-2.1-or-later", {"bsd", "cc0", "lgpl"}, True),
    ("gpl-3.0+ and cc-by-sa-3.0-de and gplv2.", {"gpl", "cc-by-sa"}, False)])
def test_licence_expressions(expression, labels, free):
    assert licenses.evaluate(expression) == (labels, free)
    assert licenses.evaluate("mit and") is None and licenses.evaluate("") is None and licenses.evaluate("(mit") is None


def test_licence_notices(spark, odd_texts):
    rows = [(1, "Under the MIT-License, or the mit  license."), (2, "x\n# SPDX-License-Identifier: Apache-2.0 OR GPL-2.0\ny"), (3, "permit license"), (4, "CC BY-NC 4.0")]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"], got[1]["base_labels"], got[1]["n_words"]) == (2, 2, 6, "mit", 8)
    assert (got[2]["labels"], got[2]["free_use"], got[2]["n_base"]) == ("apache,gpl", True, 0)
    assert got[3]["labels"] == "" and got[3]["first_word"] is None and got[4]["labels"] == "cc-by-nc"
    assert licenses.scan_licenses(odd_texts).where("score = 0").count() == 8


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_have_the_best_score(model_path):
    vocabulary = pieces.Pieces.load(model_path)
    score = dict(zip(vocabulary.keys.tolist(), vocabulary.scores.tolist()))
    by_id = dict(zip(vocabulary.ids.tolist(), vocabulary.scores.tolist()))
    samples = ["the weather  is fine", "unbelievable", "aaaaaaaaaa bb", "Straßenbahnhaltestelle", "x\ty\n"]
    for text, ids in zip(samples, vocabulary.encode(pa.array(samples)).to_pylist()):
        line = "▁" + text.replace(" ", "▁")
        best = [0.0] + [-1e99] * len(line)
        for end in range(1, len(line) + 1):
            for start in range(max(0, end - vocabulary.longest), end):
                best[end] = max(best[end], best[start] + score.get(pieces._piece_key(line[start:end]), -1e99))
        assert sum(by_id[i] for i in ids) == pytest.approx(best[-1])


def test_texts_come_back(spark, odd_texts, model_path):
    codec = pieces.PieceCodec(spark, model_path)
    back = odd_texts.select("text", codec.encode(F.col("text")).alias("ids")).select("text", "ids", codec.decode(F.col("ids")).alias("back"))
    assert back.where("back = coalesce(text, '')").count() == 8
    assert back.where("size(ids) = 0").count() == 2
