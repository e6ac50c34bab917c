"""Find passages of benchmark texts in documents, small changes included."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molforge.llm.grams import bucket, byte_grams
from molforge.llm.words import characters, slices, spans, text_bytes
from molforge.session import ship_package

_Q, _BITS, _UNIT = 8, 20, 1 << 32
#: What is returned for each passage: the benchmark text, the character range in the document, and the edits.
PASSAGE = "array<struct<item_id: long, start: long, end: long, edits: int>>"


def _lower(points: np.ndarray) -> np.ndarray:
    return points + 32 * ((points >= ord("A")) & (points <= ord("Z")))


@dataclass
class Passages:
    """Windows of benchmark texts and an index of their character q-grams.

    A document has a window if a stretch of it can be turned into the window by at most
    ``edits`` insertions, deletions and replacements of characters. Each edit destroys at
    most q of the window's q-grams, so all but q times ``edits`` of them are also in the
    document, at offsets that differ by no more than ``edits``.
    """

    items: np.ndarray
    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    edits: np.ndarray
    grams: np.ndarray
    places: np.ndarray
    first: np.ndarray
    around: np.ndarray

    @classmethod
    def build(cls, windows: list[tuple[int, int, np.ndarray]], edit_rate: float) -> Passages:
        """Index windows given as benchmark text, place in it and letters, in order of their places.

        What overlapping windows have in common is kept once: the q-gram at ``places`` in ``letters``
        is in ``around`` windows from ``first`` on.
        """
        parts, starts, end, reach = [], [], 0, 0
        for _, at, window in windows:
            known = max(0, reach - at) if at else 0
            parts.append(window[known:])
            starts.append(end - known)
            end, reach = end - known + len(window), at + len(window)
        letters, starts, lengths = np.concatenate(parts), np.array(starts), np.array([len(w) for *_, w in windows])
        grams = byte_grams(letters.astype(np.uint8), _Q)
        places = np.arange(len(grams))
        first = np.searchsorted(starts + lengths - _Q, places)
        around = np.searchsorted(starts, places, "right") - first
        order = np.argsort(grams, kind="stable")
        order = order[around[order] > 0]
        return cls(np.array([i for i, *_ in windows]), letters, starts, lengths, (lengths * edit_rate).astype(int),
                   grams[order], places[order], first[order], around[order])

    def find(self, column: pa.Array) -> Iterator[list[dict]]:
        """The passages in each text."""
        data, texts = text_bytes(column)
        maybe = np.zeros(1 << _BITS, bool)
        maybe[bucket(self.grams, _BITS)] = True
        for i, j in slices(texts):
            points, at = characters(data[texts[i]:texts[j]], texts[i:j + 1] - texts[i])
            found: list[list[dict]] = [[] for _ in range(j - i)]
            for owner, passage in self._passages(_lower(points), at, maybe):
                found[owner].append(passage)
            yield from found

    def _passages(self, points: np.ndarray, at: np.ndarray, maybe: np.ndarray) -> Iterator[tuple[int, dict]]:
        owner, window, low = self._regions(points, at, maybe)
        open_: tuple[int, dict] | None = None
        matches = []
        for a in range(0, len(owner), 4096):  # so many alignments at a time
            part = slice(a, a + 4096)
            edits, start, end = self._align(points, at, owner[part], window[part], low[part])
            good = edits <= self.edits[window[part]]
            matches += zip(owner[part][good].tolist(), self.items[window[part][good]].tolist(), start[good].tolist(), end[good].tolist(), edits[good].tolist())
        for own, item, start, end, edits in sorted(matches):
            if open_ and open_[0] == own and open_[1]["item_id"] == item and start <= open_[1]["end"]:
                open_[1]["end"], open_[1]["edits"] = max(end, open_[1]["end"]), max(edits, open_[1]["edits"])
                continue
            if open_:
                yield open_
            open_ = own, {"item_id": item, "start": start, "end": end, "edits": edits}
        if open_:
            yield open_

    def _regions(self, points: np.ndarray, at: np.ndarray, maybe: np.ndarray) -> tuple[np.ndarray, ...]:
        """Diagonal bands with enough shared q-grams: text, window and first diagonal of each."""
        grams = byte_grams(points.astype(np.uint8), _Q)
        hit = np.flatnonzero(maybe[bucket(grams, _BITS)])
        first, last = (np.searchsorted(self.grams, grams[hit], side) for side in ("left", "right"))
        owner = np.searchsorted(at, hit, "right") - 1
        good = (last > first) & (hit + _Q <= at[owner + 1])
        hit, first, count, owner = hit[good], first[good], (last - first)[good], owner[good]
        entry = spans(first, count)
        # Bands are as wide as two steps and begin at every step, so the diagonals of a match
        # lie together in one.
        step, shift = int(self.edits.max()) + 1, len(self.letters)
        band = (np.repeat(hit, count) - self.places[entry] + shift) // step
        bands = int(band.max(initial=0)) + 2
        owner = np.repeat(owner, count)
        least = np.maximum(self.lengths - _Q + 1 - _Q * self.edits, 1)
        # Most shared q-grams are alone on their diagonals, so no window around them can match.
        keys, which, shared = np.unique(owner * bands + band, return_inverse=True, return_counts=True)
        near, beside = shared.copy(), np.diff(keys) == 1
        near[1:] += shared[:-1] * beside
        near[:-1] += shared[1:] * beside
        good = near[which] >= least[self.first[entry]]
        entry, band, owner = entry[good], band[good], owner[good]
        count = self.around[entry]
        window, band = spans(self.first[entry], count), np.repeat(band, count)
        group = (np.repeat(owner, count) * len(self.items) + window) * bands
        keys, shared = np.unique(np.concatenate([group + band, group + np.maximum(band - 1, 0)]), return_counts=True)
        group, band = np.divmod(keys, bands)
        owner, window = np.divmod(group, len(self.items))
        good = shared >= least[window]
        owner, window, band = owner[good], window[good], band[good]
        return owner, window, band * step - shift + self.starts[window]

    def _align(self, points, at, owner, window, low) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fewest edits that turn a stretch of the text near the diagonals from ``low`` into the
        window, and the stretch's range in its text. Cells hold edits and starting column together."""
        most = int(self.edits.max())
        low = low - most
        width = 2 * (most + 1) + 2 * most
        column = np.arange(width)
        begin, end = at[owner][:, None], at[owner + 1][:, None]
        best = np.tile(column, (len(owner), 1)).astype(np.int64)
        done, final = self.lengths[window], np.zeros((len(owner), width), np.int64)
        for row in range(int(done.max(initial=0))):
            wanted = self.letters[self.starts[window] + np.minimum(row, done - 1)]
            text = low[:, None] + row + column
            letter = np.where((text >= begin) & (text < end), points[np.clip(text, 0, len(points) - 1)], -2)
            skip = np.concatenate([best[:, 1:], np.full((len(owner), 1), 1 << 60)], axis=1) + _UNIT
            best = np.minimum(best + _UNIT * (letter != wanted[:, None]), skip)
            best = np.minimum.accumulate(best - column * _UNIT, axis=1) + column * _UNIT
            final = np.where((done == row + 1)[:, None], best, final)
        at_end = final.argmin(axis=1)
        cell = final[np.arange(len(owner)), at_end]
        start = np.maximum(low + cell % _UNIT, begin[:, 0])
        stop = np.minimum(low + done + at_end, end[:, 0])
        return cell // _UNIT, start - begin[:, 0], stop - begin[:, 0]


def _windows(rows: Iterable, length: int, least: int, edit_rate: float = 0.08) -> Iterator[tuple[int, int, np.ndarray]]:
    # A copy that begins between two windows lacks at most half a step of the nearer one, which
    # takes no more than half of the edits that a window may have.
    step = int(length * edit_rate) + 1
    for item, text in rows:
        points = _lower(np.frombuffer((text or "").encode("utf-32-le"), np.int32))
        if len(points) >= least:
            for a in sorted({*range(0, len(points) - length, step), max(0, len(points) - length)}):
                yield item, a, points[a:a + length]


def find_passages(df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                  length: int = 80, least: int = 25, edit_rate: float = 0.08, block: int = 100_000) -> DataFrame:
    """Add ``passages``: the stretches of each text that equal a benchmark passage but for few edits.

    Benchmark texts are cut into overlapping windows of ``length`` characters; shorter texts
    are one window, and those under ``least`` characters, null ones included, tell nothing and
    are left out. ``edit_rate`` is the share of a window's characters that may be edited. Case
    of A-Z doesn't count. Windows begin so close to each other that an unchanged copy of ``length``
    characters is found wherever in the benchmark text it begins. Windows of one benchmark text that overlap in the document become
    one passage. A benchmark of any size works: it is sent to the executors in blocks
    of ``block`` windows (some 30 MB), all of which are searched in one pass over the texts.

    Texts without a passage, null and empty ones included, have an empty list. An input
    column named ``passages`` is replaced.
    """
    spark = df.sparkSession
    ship_package(spark)
    source = benchmark.select(F.col(item).cast("long"), F.col(item_text).cast("string")).where(F.col(item).isNotNull()).distinct()
    found: list[Column] = []
    part: list[tuple[int, int, np.ndarray]] = []
    for window in _windows(source.toLocalIterator(), length, least, edit_rate):
        part.append(window)
        if len(part) == block:
            found.append(_finder(spark, Passages.build(part, edit_rate))(F.col(text).cast("string")))
            part = []
    if part:
        found.append(_finder(spark, Passages.build(part, edit_rate))(F.col(text).cast("string")))
    row = F.struct(*[c for c in df.columns if c != "passages"]).alias("row")
    passages = F.concat(*found) if found else F.array().cast(PASSAGE)
    return df.select(row, passages.alias("passages")).select("row.*", "passages")


def _finder(spark, index: Passages):
    sent = spark.sparkContext.broadcast(index)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())]))

    def find(column: pa.Array) -> pa.Array:
        return pa.array(list(sent.value.find(column)), kind)

    return F.arrow_udf(find, PASSAGE)
