"""Encode texts with the pieces of a SentencePiece model, and decode them again."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from molforge.llm.grams import bucket
from molforge.llm.words import characters, hash_ranges, slices, spans, text_bytes
from molforge.session import ship_package

_SPACE, _LITERAL, _BITS, _CELLS = 0x2581, 0x110000, 20, 1 << 18
_BASE = np.uint64(0xD1342543DE82EF95)


@dataclass
class Pieces:
    """The vocabulary: sorted hashes of its pieces with their ids and scores, and each id's bytes."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    longest: int
    unknown: float
    data: np.ndarray
    ends: np.ndarray

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a model file. It must have byte pieces, so that any text can be encoded."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        texts = [model.id_to_piece(i) for i in every]
        byte_ids = np.array([i for i in every if model.is_byte(i)])
        if len(byte_ids) != 256:
            raise ValueError(f"{path} has no byte pieces")
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        if any("▁" in texts[i].lstrip("▁") for i in plain):
            raise ValueError(f"{path} has pieces that go on after a space")
        scores = [model.get_score(i) for i in plain]
        unknown = min(scores) - 10
        keys = [_piece_key(texts[i]) for i in plain]
        known = {texts[i] for i in plain}
        # An ASCII character without a piece has one byte, so its byte piece serves as one.
        alone = [b for b in range(128) if chr(b) not in known and b != 0x20]
        keys += [_piece_key(chr(b)) for b in alone]
        order = np.argsort(np.array(keys, np.uint64))
        raw = [b"" if model.is_control(i) or model.is_unknown(i) else texts[i].replace("▁", " ").encode() for i in every]
        for value, i in enumerate(byte_ids):
            raw[i] = bytes([value])
        return cls(np.array(keys, np.uint64)[order], np.array([*plain, *byte_ids[alone]], np.int32)[order],
                   np.array(scores + [unknown] * len(alone))[order], byte_ids.astype(np.int32), max(len(texts[i]) for i in plain),
                   unknown, np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in raw])]))

    def encode(self, column: pa.Array) -> pa.ListArray:
        """The piece ids of each text: those with the highest sum of scores."""
        spaced = pc.binary_join_element_wise(" ", pc.fill_null(column, ""), "")
        data, texts = text_bytes(pc.if_else(pc.equal(spaced, " "), "", spaced))
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for i, j in slices(texts, 1 << 23):
            found = self._encode(data[texts[i]:texts[j]], texts[i:j + 1] - texts[i])
            ids.append(found[0])
            counts.append(found[1])
        ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))

    def _encode(self, data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row and their number in each text. Pieces have spaces only in front, so
        texts fall into words that begin with their spaces; each different word is encoded once."""
        space = data == 0x20
        opens = space.copy()
        opens[1:] &= ~space[:-1]
        opens[texts[texts < len(data)]] = True
        start = np.flatnonzero(opens)
        ends = np.append(start[1:], len(data))
        _, first, which = np.unique(hash_ranges(data, start, ends), return_index=True, return_inverse=True)
        points, at = characters(data, np.append(start, len(data)))
        points = np.where(points == _SPACE, _LITERAL, np.where(points == 0x20, _SPACE, points))
        ids, counts = self._encode_words(points, at[first], at[first + 1] - at[first])
        offsets = np.cumsum(counts) - counts
        sums = np.concatenate([[0], np.cumsum(counts[which])])
        return ids[spans(offsets[which], counts[which])], np.diff(sums[np.searchsorted(start, texts)])

    def _encode_words(self, points: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        word, place, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        order = np.argsort(length, kind="stable")
        sizes, groups = np.unique(length[order], return_index=True)
        for size, group in zip(sizes, np.split(order, groups[1:])):
            rows = max(1, _CELLS // int(size))
            for a in range(0, len(group), rows):
                part = group[a:a + rows]
                row, at, found = self._best_pieces(points[start[part][:, None] + np.arange(size)])
                word.append(part[row])
                place.append(at)
                ids.append(found)
        word, place, ids = np.concatenate(word), np.concatenate(place), np.concatenate(ids)
        order = np.lexsort((place, word))
        word, place, ids = word[order], place[order], ids[order]
        if (ids < 0).any():  # characters without a piece become the pieces of their bytes
            letters = [self.byte_ids[list((chr(p) if p != _LITERAL else "▁").encode())] if i < 0 else [i]
                       for i, p in zip(ids.tolist(), points[start[word] + place].tolist())]
            word = np.repeat(word, [len(x) for x in letters])
            ids = np.concatenate(letters).astype(np.int32)
        return ids, np.bincount(word, minlength=len(start))

    def _best_pieces(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best segmentation of equally long words: row, first character and id (-1: none) of each piece.

        The words advance together: at each character, the best way to end there is the
        maximum over the last piece's length, which is kept as the way back. Of equal sums, the
        shorter last piece wins.
        """
        n, size = words.shape
        reach = min(self.longest, size)
        prefix = np.zeros((n, size + 1), np.uint64)
        for k in range(size):
            prefix[:, k + 1] = prefix[:, k] * _BASE + words[:, k].astype(np.uint64) + np.uint64(1)
        scores = np.full((n, size + 1, reach), -np.inf)
        found = np.full((n, size + 1, reach), -1, np.int32)
        scores[:, 1:, 0] = self.unknown
        power = np.ones(1, np.uint64)
        for k in range(1, reach + 1):
            power = power * _BASE
            keys = (prefix[:, k:] - prefix[:, :-k] * power).ravel()
            hit = np.flatnonzero(self._maybe[bucket(keys, _BITS)])
            at = np.minimum(np.searchsorted(self.keys, keys[hit]), len(self.keys) - 1)
            right = self.keys[at] == keys[hit]
            row, end = np.divmod(hit[right], size + 1 - k)
            scores[row, end + k, k - 1] = self.scores[at[right]]
            found[row, end + k, k - 1] = self.ids[at[right]]
        best = np.full((n, size + reach), -np.inf)  # column of character c: c + reach - 1
        best[:, reach - 1] = 0
        back = np.zeros((n, size + 1), np.int64)
        every = np.arange(n)
        for end in range(1, size + 1):
            ways = best[:, end - 1:end + reach - 1][:, ::-1] + scores[:, end]
            back[:, end] = ways.argmax(axis=1)
            best[:, end + reach - 1] = ways[every, back[:, end]]
        rows, places, ids = [], [], []
        row, end = every, np.full(n, size)
        while len(row):
            last = back[row, end]
            ids.append(found[row, end, last])
            end = end - last - 1
            rows.append(row)
            places.append(end)
            row, end = row[end > 0], end[end > 0]
        return np.concatenate(rows), np.concatenate(places), np.concatenate(ids)

    @property
    def _maybe(self) -> np.ndarray:
        if "maybe" not in self.__dict__:
            self.__dict__["maybe"] = np.zeros(1 << _BITS, bool)
            self.__dict__["maybe"][bucket(self.keys, _BITS)] = True
        return self.__dict__["maybe"]

    def decode(self, column: pa.Array) -> pa.Array:
        """The text of each list of ids. Ids without text of their own give none; bytes that form no
        character become U+FFFD."""
        texts = []
        for part in (column[a:a + 1000] for a in range(0, len(column), 1000)):
            flat = part.flatten().to_numpy(zero_copy_only=False)
            sizes = self.ends[flat + 1] - self.ends[flat]
            raw = self.data[spans(self.ends[flat], sizes)].tobytes()
            counts = pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
            texts += [raw[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(ends[:-1], ends[1:])]
        return pa.array(texts, pa.string())


def _piece_key(text: str) -> int:
    key = 0
    for c in text:
        key = (key * int(_BASE) + ord(c) + 1) % (1 << 64)
    return key


class PieceCodec:
    """Column functions that encode and decode with one model.

    A null or empty text has no pieces, and the empty list decodes to the empty text.
    Every other text comes back exactly.
    """

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        self._pieces = spark.sparkContext.broadcast(Pieces.load(path))

    def encode(self, text: Column) -> Column:
        """Piece ids of a text, as ``array<int>``."""
        pieces = self._pieces

        def encode(column: pa.Array) -> pa.Array:
            return pieces.value.encode(column)

        return F.arrow_udf(encode, "array<int>")(text.cast("string"))

    def decode(self, ids: Column) -> Column:
        """The text of piece ids."""
        pieces = self._pieces

        def decode(column: pa.Array) -> pa.Array:
            return pieces.value.decode(column)

        return F.arrow_udf(decode, "string")(ids)
