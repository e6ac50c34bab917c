"""Align the tokens of two tokenizers over the same texts, and count which ids stand for each other.

Tokenizer A is a byte-level BPE from a ``tokenizers`` JSON file and reads a space and the text;
tokenizer B is a SentencePiece model, which adds that space itself. Where tokens of both end at
the same byte, the texts fall into groups: the smallest runs of A tokens and B tokens that cover the same bytes.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molforge.llm.joins import stored
from molforge.llm.words import slices, spans, text_bytes
from molforge.session import ship_package

#: How byte-level BPE splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_GROUPS = pa.struct([(name, pa.list_(pa.int32())) for name in ("a_ids", "b_ids", "a_sizes", "b_sizes")])
_DIGEST = pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string()), ("links", pa.list_(pa.int32()))])


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as U+0100 onwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@dataclass
class _Vocabulary:
    """The bytes of every token id, and their number."""

    tokens: list[bytes]
    sizes: np.ndarray = field(init=False)

    def __post_init__(self):
        self.sizes = np.array([len(t) for t in self.tokens])

    def joined(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@dataclass
class TokenizerPair:
    """Two tokenizers, kept as the contents of their files so that executors need no files."""

    a_json: str
    b_model: bytes

    @classmethod
    def load(cls, a_path: str, b_path: str) -> TokenizerPair:
        with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
            return cls(a.read(), b.read())

    def __getstate__(self):
        return {"a_json": self.a_json, "b_model": self.b_model}

    @cached_property
    def _a(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self.a_json)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _a_fast(self) -> tiktoken.Encoding | None:
        """The same encoding some six times faster, if the file is a plain byte-level BPE."""
        content = json.loads(self.a_json)
        step = content["pre_tokenizer"] or {}
        vocabulary = content["model"].get("vocab", {})
        merges = [m if isinstance(m, str) else " ".join(m) for m in content["model"].get("merges", [])]
        in_order = [vocabulary.get(m.replace(" ", "", 1)) for m in merges] == list(range(256, 256 + len(merges)))
        if content["normalizer"] or step.get("type") != "ByteLevel" or not step.get("use_regex") or step.get("add_prefix_space") or not in_order:
            return None
        ranks = {t: i for i, t in enumerate(self.a_tokens.tokens) if t}
        return tiktoken.Encoding("pair", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.b_model)

    @cached_property
    def a_tokens(self) -> _Vocabulary:
        content, value = json.loads(self.a_json), _byte_of_letter()
        added = {t["id"] for t in content["added_tokens"]}
        vocabulary = content["model"]["vocab"]
        tokens = [b""] * (max(*vocabulary.values(), *added) + 1)
        for token, i in vocabulary.items():
            if i not in added:
                tokens[i] = bytes(value[c] for c in token)
        return _Vocabulary(tokens)

    @cached_property
    def b_tokens(self) -> _Vocabulary:
        model = self._b
        return _Vocabulary([bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
                            else b"" if model.is_control(i) or model.is_unknown(i)
                            else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())])

    @cached_property
    def linkable(self) -> np.ndarray:
        """Every id pair that can ever be linked, as sorted numbers (B id x size of A + A id).

        Of two tokens that end together, the bytes of one are a suffix of the other's. So the
        number of pairs is bounded by the bytes of both vocabularies, however much text there is.
        """
        a, b = self.a_tokens.tokens, self.b_tokens.tokens
        pairs = set()
        for one, other, key in ((a, b, lambda i, j: j * len(a) + i), (b, a, lambda i, j: i * len(a) + j)):
            ids: dict[bytes, list[int]] = {}
            for j, token in enumerate(other):
                if token:
                    ids.setdefault(token, []).append(j)
            pairs |= {key(i, j) for i, token in enumerate(one) for k in range(len(token)) for j in ids.get(token[k:], ())}
        return np.array(sorted(pairs), np.int64)

    def _encode_a(self, text: str) -> np.ndarray:
        if self._a_fast:
            try:
                return self._a_fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
            except ValueError:  # a run of white space too long for its pattern search
                pass
        return np.array(self._a.encode(text, add_special_tokens=False).ids, np.int64)

    def align(self, column: pa.Array) -> pa.StructArray:
        """Ids of both tokenizers, and how many of each form every group."""
        column = pc.fill_null(column, "")
        _, texts = text_bytes(column)
        parts = [self._align(column[i:j]) for i, j in slices(texts, 1 << 20)]
        return pa.concat_arrays(parts) if parts else pa.array([], _GROUPS)

    def _align(self, column: pa.Array) -> pa.StructArray:
        texts = column.to_pylist()
        none = np.zeros(0, np.int64)
        a, b = [self._encode_a(" " + t) if t else none for t in texts], self._b.encode(texts, num_threads=1)
        for k, text in enumerate(texts):
            whole = (" " + text).encode()
            if text and self.a_tokens.joined(a[k].tolist()) == whole and self.b_tokens.joined(b[k]) == whole:
                b[k] = np.fromiter(b[k], np.int64, len(b[k]))
            else:
                a[k] = b[k] = none
        n_a, n_b = (np.array([len(ids) for ids in side]) for side in (a, b))
        a, b = np.concatenate([none, *a]), np.concatenate([none, *b])
        label_a, label_b, n_groups = label_groups(self.a_tokens.sizes[a], self.b_tokens.sizes[b])
        first_b = np.concatenate([[0], np.cumsum(n_b)])
        groups = np.concatenate([label_b, [n_groups]])[first_b]
        lists = ((a, np.concatenate([[0], np.cumsum(n_a)])), (b, first_b),
                 (np.bincount(label_a, minlength=n_groups), groups), (np.bincount(label_b, minlength=n_groups), groups))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values.astype(np.int32))) for values, at in lists],
                                          fields=list(_GROUPS))

    def digest(self, column: pa.StructArray) -> pa.StructArray:
        """Numbers of tokens and groups, the hash of the groups as text, and the links as places in ``linkable``."""
        (a, at_a), (b, at_b), (size_a, at_groups), (size_b, _) = (_flat(column.field(k)) for k in range(4))
        last_a, last_b = np.cumsum(size_a) - 1, np.cumsum(size_b) - 1
        links = np.searchsorted(self.linkable, b[last_b] * len(self.a_tokens.tokens) + a[last_a])
        hashes = []
        for i, j in slices(at_a + at_b, 1 << 18):
            g, h = at_groups[i], at_groups[j]
            text, at = self._write_groups(a[at_a[i]:at_a[j]], b[at_b[i]:at_b[j]], size_a[g:h], size_b[g:h])
            at = at[at_groups[i:j + 1] - g].tolist()
            hashes += [hashlib.sha256("".join(text[x:y])[:-1].encode()).hexdigest() if y > x else "" for x, y in zip(at[:-1], at[1:])]
        fields = [np.diff(at_a), np.diff(at_b), np.diff(at_groups), pa.array(hashes, pa.string()),
                  pa.ListArray.from_arrays(pa.array(at_groups.astype(np.int32)), pa.array(links.astype(np.int32)))]
        return pa.StructArray.from_arrays([pa.array(x) for x in fields], fields=list(_DIGEST))

    @cached_property
    def _written(self) -> np.ndarray:
        """Each id followed by a comma, by ``|`` and by ``;``."""
        most = max(len(self.a_tokens.tokens), len(self.b_tokens.tokens))
        return np.array([[f"{i}{mark}" for mark in ",|;"] for i in range(most)], object)

    def _write_groups(self, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The ids with their marks in the order of writing, and where each group begins."""
        begin = np.concatenate([[0], np.cumsum(size_a + size_b)])
        ids, marks = np.zeros(begin[-1], np.int64), np.zeros(begin[-1], np.int64)
        ids[spans(begin[:-1], size_a)] = a
        ids[spans(begin[:-1] + size_a, size_b)] = b
        marks[begin[:-1] + size_a - 1] = 1
        marks[begin[1:] - 1] = 2
        return self._written[ids, marks].tolist(), begin


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def label_groups(size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number the groups of overlapping tokens: the group of each A token and B token, and their number.

    Every token points to the token of the other side that overlaps it and reaches farthest to
    the right, or to itself if none reaches beyond it; of two that end together the B token is the goal. Following two pointers
    at once, all tokens arrive at the last token of their group in a logarithmic number of steps.
    """
    end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
    if not len(end_a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    from_a = len(end_a) + np.searchsorted(end_b - size_b, end_a) - 1
    last_a = np.searchsorted(end_a - size_a, end_b) - 1
    from_b = np.where(end_a[last_a] > end_b, last_a, len(end_a) + np.arange(len(end_b)))
    points = np.concatenate([from_a, from_b])
    while True:
        further = points[points]
        if np.array_equal(further, points):
            break
        points = further
    goal = np.zeros(len(points), bool)
    goal[points] = True
    label = (np.cumsum(goal) - 1)[points]
    return label[:len(end_a)], label[len(end_a):], int(goal.sum())


class TokenAligner:
    """Column functions and counts for one pair of tokenizers.

    Texts that are null, empty, or not restored exactly by both tokenizers have no tokens.
    """

    def __init__(self, spark: SparkSession, a_path: str, b_path: str):
        ship_package(spark)
        self._local = TokenizerPair.load(a_path, b_path)
        self._pair = spark.sparkContext.broadcast(self._local)

    def align(self, text: Column) -> Column:
        """``a_ids`` and ``b_ids`` of a text, and ``a_sizes`` and ``b_sizes``: how many of them form each group."""
        pair = self._pair

        def align(column: pa.Array) -> pa.Array:
            return pair.value.align(column)

        return F.arrow_udf(align, "struct<a_ids:array<int>,b_ids:array<int>,a_sizes:array<int>,b_sizes:array<int>>")(text.cast("string"))

    def digest(self, rows: DataFrame) -> DataFrame:
        """Per row of ``doc_id`` and ``text``: ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256``, and
        ``links``: the pairs of ids that end each group, as numbers. Some texts at a time are aligned, so
        that memory doesn't grow with the size of Arrow batches."""
        pair = self._pair

        def digest(batches):
            for batch in batches:
                texts = pc.fill_null(batch.column(1), "")
                for i, j in slices(text_bytes(texts)[1], 1 << 20):
                    found = pair.value.digest(pair.value.align(texts[i:j]))
                    yield pa.RecordBatch.from_arrays([batch.column(0)[i:j], *found.flatten()], ["doc_id", *_DIGEST.names])

        key = rows.schema["doc_id"].dataType.simpleString()
        return rows.select("doc_id", F.col("text").cast("string")).mapInArrow(
            digest, f"doc_id {key}, n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>")

    def count_links(self, rows: DataFrame) -> DataFrame:
        """How often each id pair is linked in a column ``links``: ``a_id``, ``b_id``, ``count``, and
        ``best``, whether no other pair of that B id is more frequent."""
        pair = self._pair

        def count(batches):
            total = np.zeros(len(pair.value.linkable), np.int64)
            for batch in batches:
                total += np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False), minlength=len(total))
            found = np.flatnonzero(total)
            b_id, a_id = np.divmod(pair.value.linkable[found], len(pair.value.a_tokens.tokens))
            yield pa.RecordBatch.from_arrays([pa.array(a_id), pa.array(b_id), pa.array(total[found])], ["a_id", "b_id", "count"])

        counts = rows.select("links").mapInArrow(count, "a_id long, b_id long, count long").groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
        highest = counts.groupBy("b_id").agg(F.max("count").alias("highest"))
        return counts.join(highest, "b_id").select("a_id", "b_id", "count", (F.col("count") == F.col("highest")).alias("best"))

    def rate_links(self, links: Column, counts: DataFrame) -> Column:
        """``n_best`` and ``count_sum`` of the links of a text, with the table of ``count_links``.

        That table is sent to all executors: it has no more rows than ``linkable`` has pairs.
        """
        table = counts.toPandas()
        keys = table["b_id"].to_numpy() * len(self._local.a_tokens.tokens) + table["a_id"].to_numpy()
        count, best = np.zeros(len(self._local.linkable), np.int64), np.zeros(len(self._local.linkable), np.int64)
        at = np.searchsorted(self._local.linkable, keys)
        count[at], best[at] = table["count"], table["best"]
        values = counts.sparkSession.sparkContext.broadcast((best, count))

        def rate(column: pa.Array) -> pa.Array:
            found, at = _flat(column)
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[found])])[at]) for x in values.value]
            return pa.StructArray.from_arrays([pa.array(x) for x in sums], ["n_best", "count_sum"])

        return F.arrow_udf(rate, "struct<n_best:long,count_sum:long>")(links)


def align_texts(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): numbers of tokens, groups and links, how many links are the
    best of their B id in the whole table, the sum of the links' counts, and a hash of the groups."""
    aligner = TokenAligner(docs.sparkSession, a_path, b_path)
    aligned = stored(aligner.digest(docs))
    rated = aligned.withColumn("r", aligner.rate_links(F.col("links"), aligner.count_links(aligned)))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), "r.*", "groups_sha256")
