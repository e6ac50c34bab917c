"""Find every passage that stands more than once in a corpus, however many texts share it.

Texts are read as UTF-8 bytes. A window is a place where a passage of full length can begin. Each
window has an anchor: of the short strings in it, the one with the smallest hash. Equal
windows have equal anchors, so bringing together the text around equal anchors loses nothing.
The text that comes together is highly repetitive; it gets a run-length index, whose run ends tell all long matches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molforge.llm.joins import broadcast_if_small, stored
from molforge.llm.words import hash_ranges, rolling_hashes, slices, spans, text_bytes
from molforge.session import ship_package

#: Bytes of an anchor, and bytes of text searched for anchors or indexed at a time.
_ANCHOR, _BLOCK = 64, 1 << 20
#: Surroundings of one anchor that are indexed together; anchors with more are told apart further.
MOST_TOGETHER = 4096
_END = 0xFF  # no UTF-8 text has this byte

_PLACES = "anchor long, around long, text_key long, at long, windows int, offset int"


@dataclass
class RunIndex:
    """A run-length compressed Burrows-Wheeler transform of some texts, with the text position at both ends of every run.

    ``letters`` and ``lengths`` are the runs. ``heads`` and ``tails`` are positions of the first and last suffix of each
    run, ``above`` and ``below`` how far these agree with the suffix sorted before and after them.
    Text ends count as letters that all differ.
    """

    letters: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    above: np.ndarray
    below: np.ndarray
    size: int

    @classmethod
    def build(cls, data: np.ndarray) -> RunIndex:
        """Index texts of fewer than 512 bytes, each followed by the byte 255."""
        order, ranks = _sort_suffixes(data)
        before = data[order - 1]
        first = np.ones(len(order), bool)
        first[1:] = (before[1:] != before[:-1]) | (before[1:] == _END)
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(order)) - 1
        neighbour = lambda at, step: _agreement(data, ranks, order[at], order[np.clip(at + step, 0, len(order) - 1)])
        return cls(before[starts], ends - starts + 1, order[starts], order[ends], neighbour(starts, -1), neighbour(ends, 1), len(data))

    def matching_statistics(self) -> np.ndarray:
        """For each position, the length of the longest string from there on that also begins elsewhere; may reach past a text's end.

        Inside a run, the match of a position goes on from the position before. So the matches at
        run ends say all: read from left to right, the farthest reach so far is that of every position.
        """
        reach = np.zeros(self.size, np.int64)
        np.maximum.at(reach, self.heads, self.heads + self.above)
        np.maximum.at(reach, self.tails, self.tails + self.below)
        return np.maximum(np.maximum.accumulate(reach) - np.arange(self.size), 0)


def _sort_suffixes(data: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order of all suffixes by their first 512 bytes, and their ranks by the first 8, 16, ... 256 bytes.

    Each step doubles the bytes looked at, and sorts only suffixes that still share their rank.
    """
    n = len(data)
    keys = _eight_bytes(data)
    order = np.argsort(keys, kind="stable")
    differs = np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]])
    group = np.maximum.accumulate(np.where(differs, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[order] = group
    ranks = [rank]
    for length in (8, 16, 32, 64, 128, 256):
        alone = differs & np.append(differs[1:], True)
        tied = np.flatnonzero(~alone)
        suffix = order[tied]
        further = suffix + length
        key = (rank[suffix] << 32) | np.where(further < n, rank[np.minimum(further, n - 1)] + 1, 0)
        by_key = np.argsort(key, kind="stable")
        order[tied], key = suffix[by_key], key[by_key]
        differs[tied[1:]] |= key[1:] != key[:-1]
        group = np.maximum.accumulate(np.where(differs, np.arange(n), 0))
        rank = rank.copy()
        rank[order[tied]] = group[tied]
        ranks.append(rank)
    return order, ranks[:-1]


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(data)].copy().view(">u8").ravel().astype(np.uint64)


def _agreement(data: np.ndarray, ranks: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many bytes two suffixes have in common, from their ranks (up to 511). A suffix has 0 in common with itself."""
    length, most = np.zeros(len(one), np.int64), len(data) - np.maximum(one, other)
    for k in range(len(ranks) - 1, -1, -1):
        inside = length < most
        same = np.zeros(len(one), bool)
        same[inside] = ranks[k][one[inside] + length[inside]] == ranks[k][other[inside] + length[inside]]
        length += same * (8 << k)
    for _ in range(7):
        inside = np.flatnonzero(length < most)
        same = data[one[inside] + length[inside]] == data[other[inside] + length[inside]]
        if not same.any():
            break
        length[inside[same]] += 1
        most[inside[~same]] = 0
    return np.where(one == other, 0, np.minimum(length, len(data) - np.maximum(one, other)))


def find_anchors(data: np.ndarray, texts: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Split the windows of some texts by their anchors.

    Each entry is a row of neighbouring windows with the same anchor: ``at`` (the first), ``windows`` (their
    number), ``offset`` of the anchor from the first, and hashes of the anchor and of all their text.
    """
    span = length - _ANCHOR + 1
    found = []
    for low in range(0, len(data), _BLOCK):
        part = data[low:low + _BLOCK + length - 1]
        if len(part) < length:
            continue
        hashes = rolling_hashes(part, _ANCHOR)
        place = np.arange(len(hashes), dtype=np.uint64)
        anchor = (_lowest((hashes >> np.uint64(24) << np.uint64(24)) | place, span) & np.uint64((1 << 24) - 1)).astype(np.int64)
        cut = np.zeros(len(anchor) + 1, np.int64)  # more than 0 where a text's end cuts the window
        ends_here = texts[np.searchsorted(texts, low, "right"):np.searchsorted(texts, low + len(part))] - low
        np.add.at(cut, np.clip(ends_here - length + 1, 0, len(anchor)), 1)
        np.add.at(cut, np.clip(ends_here, 0, len(anchor)), -1)
        anchor[np.cumsum(cut)[:-1] > 0] = -1
        start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        count = np.diff(np.append(start, len(anchor)))
        whole = anchor[start] >= 0
        start, count = start[whole], count[whole]
        found.append((start + low, count, anchor[start] - start, hashes[anchor[start]], hash_ranges(part, start, start + count + length - 1)))
    names = ("at", "windows", "offset", "anchor", "around")
    kinds = (np.int64, np.int64, np.int64, np.uint64, np.uint64)
    return {n: np.concatenate([np.zeros(0, kind), *(f[k] for f in found)]) for k, (n, kind) in enumerate(zip(names, kinds))}


def _lowest(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` neighbours."""
    rows = np.full(-(-len(values) // span) * span, np.uint64((1 << 64) - 1))
    rows[:len(values)] = values
    rows = rows.reshape(-1, span)
    so_far = np.minimum.accumulate(rows, axis=1).ravel()
    to_come = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_come[:len(values) - span + 1], so_far[span - 1:len(values)])


def _places(docs: DataFrame, length: int) -> DataFrame:
    def places(batches):
        for batch in batches:
            data, texts = text_bytes(batch.column(1))
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for i, j in slices(texts, 2 * _BLOCK):
                found = find_anchors(data[texts[i]:texts[j]], texts[i:j + 1] - texts[i], length)
                which = np.searchsorted(texts[i:j + 1], found["at"] + texts[i], "right") - 1 + i
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found["anchor"].view(np.int64)), pa.array(found["around"].view(np.int64)), pa.array(keys[which]),
                     pa.array(found["at"] + texts[i] - texts[which]), pa.array(found["windows"].astype(np.int32)), pa.array(found["offset"].astype(np.int32))],
                    ["anchor", "around", "text_key", "at", "windows", "offset"])

    return docs.mapInArrow(places, _PLACES)


def _surroundings(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The text around one place of each kind: ``anchor``, ``around``, ``offset`` and ``bytes``."""
    wanted = stored(places.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "around", "offset", "at", "windows")).alias("places")))

    def cut(batches):
        for batch in batches:
            data, texts = text_bytes(batch.column(0))
            which = np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False))
            anchor, around, offset, at, windows = batch.column(1).flatten().flatten()
            size = windows.to_numpy() + length - 1
            start = texts[which] + at.to_numpy()
            for a in range(0, len(start), 10_000):
                s, n = start[a:a + 10_000], size[a:a + 10_000]
                ends = np.concatenate([[0], np.cumsum(n)]).astype(np.int32)
                text = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(data[spans(s, n)])])
                yield pa.RecordBatch.from_arrays([x[a:a + 10_000] for x in (anchor, around, offset)] + [text], ["anchor", "around", "offset", "bytes"])

    wanted = F.broadcast(wanted) if places.count() <= 2_000_000 else wanted
    return (docs.join(wanted, "text_key").select("text", "places")
            .mapInArrow(cut, "anchor long, around long, offset int, bytes binary").dropDuplicates(["anchor", "around"]))


def _split_crowded(pieces: DataFrame, length: int, most: int) -> tuple[DataFrame, list[DataFrame]]:
    """Tell anchors apart that have more than ``most`` different surroundings.

    Their windows are split in halves by how far before the anchor they begin, and all text that the windows of
    a half share becomes the new anchor. Pieces that are then equal consist of repeated windows only and are
    settled; one of them stays to be compared with others. After eight halvings a piece is one
    window, and all pieces of an anchor are equal. Returns the pieces to index and those settled.
    """
    def halve(width):
        def split(batches):
            for batch in batches:
                columns = {name: batch.column(name).to_pylist() for name in ("anchor", "around", "first", "offset", "bytes")}
                rows = []
                for anchor, around, first, offset, text in zip(*columns.values()):
                    last = len(text) - length  # windows 0 to last begin offset to offset - last bytes before the anchor
                    for half in range((offset - last) // width, offset // width + 1):
                        a, b = max(0, offset - half * width - width + 1), min(last, offset - half * width)
                        core = text[offset - half * width:offset - half * width - width + 1 + length]
                        rows.append((anchor, around, first + a, offset - a, text[a:b + length], core + bytes([half])))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 6, types)],
                                                 ["anchor", "around", "first", "offset", "bytes", "core"])

        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        return split

    width, settled, ready = 256, [], []
    while True:
        crowded = stored(pieces.groupBy("key").count().where(F.col("count") > most).select("key"))
        if crowded.isEmpty() or width == 1:
            break
        width //= 2
        crowded = broadcast_if_small(crowded)
        ready.append(pieces.join(crowded, "key", "left_anti"))
        halves = stored(pieces.join(crowded, "key", "left_semi").mapInArrow(halve(width), "anchor long, around long, first int, offset int, bytes binary, core binary")
                        .select("anchor", "around", "first", "offset", "bytes", F.xxhash64("core").alias("key"), F.xxhash64("bytes", "core").alias("same")))
        kinds = stored(halves.groupBy("key", "same").agg(F.count("*").alias("n"), F.min(F.struct("anchor", "around", "first")).alias("one")))
        repeated = kinds.where("n > 1").select("key", "same")
        settled.append(halves.join(broadcast_if_small(repeated), ["key", "same"], "left_semi")
                       .select("anchor", "around", "first", (F.col("first") + F.octet_length("bytes") - length).cast("int").alias("last")))
        pieces = stored(halves.join(kinds.select("key", "same", "one.*"), ["key", "same", "anchor", "around", "first"], "left_semi").drop("same"))
    for other in ready:
        pieces = pieces.unionByName(other)
    return pieces, settled


def _index_matches(pieces: DataFrame, length: int) -> DataFrame:
    """Windows of the pieces that also begin elsewhere, found with run-length indexes over some anchors at a time."""
    def matches(rows):
        texts = [r[3] for r in rows]
        size = np.array([len(t) + 1 for t in texts])
        begin = np.cumsum(size) - size
        found = RunIndex.build(np.frombuffer(bytes([_END]).join(texts) + bytes([_END]), np.uint8)).matching_statistics() >= length
        found[spans(begin + size - length, np.full(len(size), length))] = False  # no whole window begins there
        edges = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]]).astype(np.int8)))
        first, last = edges[::2], edges[1::2] - 1
        which = np.searchsorted(begin, first, "right") - 1
        shift = np.array([r[2] for r in rows])[which] - begin[which]
        keys = [pa.array([rows[w][k] for w in which.tolist()], pa.int64()) for k in (0, 1)]
        return pa.RecordBatch.from_arrays([*keys, pa.array((first + shift).astype(np.int32)), pa.array((last + shift).astype(np.int32))],
                                          ["anchor", "around", "first", "last"])

    def index(batches):
        waiting, size, key = [], 0, None
        for batch in batches:
            for row_key, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if row_key != key and size > _BLOCK // 2:
                    yield matches(waiting)
                    waiting, size = [], 0
                key = row_key
                waiting.append(row)
                size += len(row[3])
        if waiting:
            yield matches(waiting)

    return (pieces.select("key", "anchor", "around", "first", "bytes").repartition("key").sortWithinPartitions("key")
            .mapInArrow(index, "anchor long, around long, first int, last int"))


def find_repeats(docs: DataFrame, length: int = 200, most_together: int = MOST_TOGETHER) -> DataFrame:
    """``docs`` with ``repeats``: the parts of each ``text``, as (``start``, ``end``) in bytes, that are covered by
    strings of ``length`` bytes (128 to 255) which also begin anywhere else, in the same text or another.

    Strings may overlap; parts that touch are one. Matches never cross texts. A null text has no parts. Texts are told
    apart by a 64-bit hash. Repeated rows count as separate texts, so all of a long enough text goes that stands twice.
    """
    if not 128 <= length <= 255:
        raise ValueError("length must be from 128 to 255")
    ship_package(docs.sparkSession)
    keyed = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), F.col("text").cast("string"))
    places = stored(_places(keyed.where(F.octet_length("text") >= length), length))
    anchors = stored(places.groupBy("anchor").agg(F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high")).where("n > 1"))
    whole = [F.lit(0).alias("first"), F.lit(None).cast("int").alias("last")]
    alike = anchors.where("low = high").select("anchor", F.col("low").alias("around"), *whole)
    mixed = stored(anchors.where("low != high").select("anchor"))
    kinds = stored(places.join(broadcast_if_small(mixed), "anchor", "left_semi").groupBy("anchor", "around")
                   .agg(F.count("*").alias("n"), F.min(F.struct("text_key", "at", "windows", "offset")).alias("one")))
    pieces = stored(_surroundings(keyed, stored(kinds.select("anchor", "around", "one.*")), length).withColumn("first", F.lit(0)).withColumn("key", F.col("anchor")))
    pieces, settled = _split_crowded(pieces, length, most_together)
    repeated = alike.unionByName(kinds.where("n > 1").select("anchor", "around", *whole))
    for found in [_index_matches(pieces, length), *settled]:
        repeated = repeated.unionByName(found)
    repeated = broadcast_if_small(stored(repeated))
    start = F.col("at") + F.col("first")
    end = F.col("at") + F.coalesce("last", F.col("windows") - 1) + length
    parts = places.join(repeated, ["anchor", "around"]).select("text_key", start.alias("start"), end.alias("end"))
    parts = parts.mapInArrow(_merge_neighbours, "text_key long, parts array<struct<start:long,end:long>>").distinct()
    lists = stored(parts.groupBy("text_key").agg(F.sort_array(F.flatten(F.collect_list("parts"))).alias("parts")).select("text_key", _merge("parts").alias("repeats")))
    lists = F.broadcast(lists) if (lists.select(F.sum(F.size("repeats"))).first()[0] or 0) <= 2_000_000 else lists
    named = docs.drop("repeats").select(F.struct("*").alias("row"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    return named.join(lists, "text_key", "left").select("row.*", F.coalesce("repeats", F.array().cast("array<struct<start:long,end:long>>")).alias("repeats"))


def _merged(row: np.ndarray, start: np.ndarray, end: np.ndarray, rows: int) -> pa.ListArray:
    """For each of ``rows`` rows its parts, made one where they overlap or touch; given by row and start."""
    base = row * (int(end.max(initial=0)) + 2)  # rows behind each other, so that they never touch
    reach = np.maximum.accumulate(end + base)
    first = np.flatnonzero(np.concatenate([[True], start[1:] + base[1:] > reach[:-1]])[:len(start)])
    last = np.append(first, len(start))[1:] - 1
    parts = pa.StructArray.from_arrays([pa.array(start[first]), pa.array((reach - base)[last])], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row[first], np.arange(rows + 1)).astype(np.int32)), parts)


def _merge_neighbours(batches):
    """Parts of one text mostly come together, so much fewer are left to shuffle."""
    for batch in batches:
        key, start, end = (c.to_numpy() for c in batch.columns)
        keys, row = np.unique(key, return_inverse=True)
        order = np.lexsort((start, row))
        yield pa.RecordBatch.from_arrays([pa.array(keys), _merged(row[order], start[order], end[order], len(keys))], ["text_key", "parts"])


def _merge(parts: str) -> Column:
    def merge(column: pa.Array) -> pa.Array:
        start, end = (x.to_numpy() for x in column.flatten().flatten())
        row = np.repeat(np.arange(len(column)), pc.list_value_length(column).to_numpy(zero_copy_only=False))
        return _merged(row, start, end, len(column))

    return F.arrow_udf(merge, "array<struct<start:long,end:long>>")(parts)


def cut_repeats(text: Column, repeats: Column) -> Column:
    """The bytes of a text that stay when its ``repeats`` go."""
    def cut(texts: pa.Array, parts: pa.Array) -> pa.Array:
        kept = []
        for text, gone in zip(texts, parts):
            data, at, rest = (text.as_py() or "").encode(), 0, []
            for part in gone.as_py():
                rest.append(data[at:part["start"]])
                at = part["end"]
            kept.append(b"".join([*rest, data[at:]]))
        return pa.array(kept, pa.binary())

    return F.arrow_udf(cut, "binary")(text.cast("string"), repeats)
