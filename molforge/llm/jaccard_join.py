"""Link texts whose word shingles overlap strongly, and group what is linked."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from molforge.llm.joins import broadcast_if_small, connected_components, small_batches, stored
from molforge.llm.words import LOWER, mix, shingle_sets, slices, split_words, text_bytes
from molforge.session import checkpoint_dir, ship_package


def text_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct ``n``-word shingles; case of A-Z doesn't count."""
    data, texts = text_bytes(column)
    for i, j in slices(texts):
        at = texts[i:j + 1] - texts[i]
        yield from shingle_sets(split_words(data[texts[i]:texts[j]], at, fold=LOWER), n)


def set_id(tokens: np.ndarray) -> np.ndarray:
    """One number for a set; equal sets have the same."""
    return mix(mix(tokens).sum(keepdims=True) + np.uint64(len(tokens)))


def signatures(tokens: np.ndarray, frequent: np.ndarray, threshold: int) -> np.ndarray:
    """Numbers of which two sets share at least one if their Jaccard similarity is ``threshold`` percent.

    Tokens are ordered: rare ones first, then frequent ones, each by hash. Similar sets share
    a token within a short prefix. If it is rare, the token itself is the signature. If no
    rare token is shared, the sets differ in all of them, which leaves few differences among the
    frequent ones. Then most neighbours in the order of frequent tokens are neighbours in
    both sets, so a longer prefix of such pairs has one in common. Pairs are shared by
    far fewer sets than their tokens.

    For a set of n tokens, d = (1 - threshold) * n of them at most are missing from a similar
    set. The prefix has d + 1 tokens. With r rare tokens among the d missing ones, 2 * (d - r)
    pairs at most aren't shared, counting those that the other set's own tokens part.
    """
    missing = len(tokens) * (100 - threshold) // 100
    rare = tokens[~frequent]
    if len(rare) > missing:
        return rare[:missing + 1].copy()  # not a view, which would hold all tokens in memory
    common = tokens[frequent]
    pairs = np.sort(mix(common[:-1] * np.uint64(0x9E3779B97F4A7C15) + common[1:]))
    return np.concatenate([rare, pairs[:2 * len(tokens) * (100 - threshold) // 100 - 2 * len(rare) + 1]])


def _frequent_shingles(texts: DataFrame, n: int, least: int = 2, most: int = 2_000_000, texts_at_once: int = 10_000) -> np.ndarray:
    """Sorted hashes of the ``most`` most frequent shingles, counted over all texts.

    A shingle that less than ``least`` of some ``texts_at_once`` texts have isn't counted there, so that
    the executors send only few. Which shingles count as frequent decides how fast the join is,
    never what it finds.
    """
    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        sets = []
        for batch in batches:
            sets.extend(text_sets(batch.column(0), n))
            if len(sets) >= texts_at_once:
                yield sets
                sets = []
        yield sets

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in together(batches):
            cuts = np.arange(8, dtype=np.uint64) << np.uint64(61)
            places = [np.append(np.searchsorted(s, cuts), len(s)) for s in sets]
            for k in range(8 if sets else 0):  # an eighth of the hashes at a time, for less memory
                found, counts = np.unique(np.concatenate([s[p[k]:p[k + 1]] for s, p in zip(sets, places)]), return_counts=True)
                yield pa.record_batch({"token": found[counts >= least].view(np.int64), "n": counts[counts >= least]})

    counted = texts.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "token").limit(most).select("token").toArrow()
    return np.sort(top["token"].to_numpy().view(np.uint64))


def link_texts(df: DataFrame, text: str = "text", key: str = "doc_id", threshold: int = 75, n: int = 5) -> DataFrame:
    """Group texts by similarity: ``key``, ``n_shingles`` and ``component_id`` for each row.

    Two texts are linked if the Jaccard similarity of their sets of ``n``-word shingles is
    ``threshold`` percent (67 to 100) or more. A text with fewer words has one shingle, all of
    them. ``component_id`` is the smallest key that links lead to, the row's own included. Texts
    without words, null ones included, are linked with nothing. Rows without a key have no
    component and link nothing. Repeated rows are in one component.

    Texts with equal sets count as one. Sets that share a signature are candidates, and
    candidates that aren't yet known to be connected are compared by a part of each hash. Where that
    leaves a doubt, the pair is compared again by whole hashes.
    """
    if not 67 <= threshold <= 100:
        raise ValueError("threshold must be from 67 to 100 percent")
    spark = df.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    rows = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    with small_batches(spark):
        frequent = spark.sparkContext.broadcast(_frequent_shingles(rows.select("text"), n))
        texts, groups = _candidates(rows, frequent, threshold, n)

        def sets_of(ids: DataFrame, form: str) -> DataFrame:
            return _stored_sets(rows, texts, ids, n, form, frequent)

        connected, links, unsure = _connect(groups, sets_of, threshold)
        unsure = stored(_apart(unsure, connected))
        if not unsure.isEmpty():
            whole = sets_of(unsure.select(F.explode(F.array("a", "b")).alias("id")), "whole")
            exact = _compared(unsure, whole, threshold, whole=True).select("a", "b")
            connected = connected_components(links.unionAll(stored(exact)))
        frequent.destroy()
    known = texts.join(connected, texts["id"] == connected["node"], "left").select("key", "n", F.coalesce("component", "id").alias("component"))
    first = known.where("key IS NOT NULL AND n > 0").groupBy("component").agg(F.min("key").alias("first"))
    linked = F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("key"))
    return known.join(first, "component", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("key").isNotNull(), linked).alias("component_id"))


def _contained(tokens: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``tokens`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(tokens), bool)
    return known[np.minimum(np.searchsorted(known, tokens), len(known) - 1)] == tokens


def _repeated_signatures(signed: DataFrame) -> DataFrame:
    """The first 44 bits (``sign_key``) of all signatures that stand in ``signs`` more than once.

    Signatures travel as sorted arrays, one for each value of the first 12 bits, of which each number
    holds only the next 32 bits. Different signatures may begin alike, which makes a group with one member.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.sort(batch.column(0).flatten().to_numpy().view(np.uint64) >> np.uint64(20))
            parts, starts = np.unique(keys >> np.uint64(32), return_index=True)
            ends = np.append(starts, len(keys)).astype(np.int32)
            codes = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.astype(np.uint32).view(np.int32)))
            yield pa.record_batch({"part": parts.astype(np.int32), "codes": codes})

    packed = signed.select("signs").mapInArrow(pack, "part int, codes array<int>").repartition("part")
    key = F.shiftleft(F.col("part").cast("long"), 32) + F.col("code").cast("long").bitwiseAND(0xFFFFFFFF)
    return (packed.select("part", F.explode("codes").alias("code")).groupBy("part", "code").count()
            .where("count > 1").select(key.alias("sign_key")))


def _candidates(rows: DataFrame, frequent: Broadcast, threshold: int, n: int) -> tuple[DataFrame, DataFrame]:
    """Each text's key, set size ``n`` and set ``id``; and which sets have which shared signature.
    The ``weight`` of a set is the number of its shared signatures.

    Exact copies are set aside first, so only signatures of different sets count as shared.
    """
    def sign(column: pa.Array) -> pa.Array:
        found = [(len(tokens), set_id(tokens), signatures(tokens, _contained(tokens, frequent.value), threshold)) for tokens in text_sets(column, n)]
        ends = np.cumsum([0, *(len(s) for _, _, s in found)]).astype(np.int32)
        signs = np.concatenate([np.zeros(0, np.uint64), *(s for _, _, s in found)]).view(np.int64)
        ids = np.concatenate([np.zeros(0, np.uint64), *(i for _, i, _ in found)]).view(np.int64)
        return pa.StructArray.from_arrays([pa.array([size for size, _, _ in found], pa.int64()), pa.array(ids), pa.ListArray.from_arrays(pa.array(ends), pa.array(signs))],
                                          ["n", "id", "signs"])

    signed = (rows.select("key", F.arrow_udf(sign, "struct<n: long, id: long, signs: array<long>>")("text").alias("s"))
              .select("key", "s.*").checkpoint())
    comparable = signed.where("key IS NOT NULL AND n > 0")
    copied = comparable.groupBy("id").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    copies = comparable.select("id", "key").join(copied, "id").where("key != first").select("id", "key").distinct().checkpoint()
    single = comparable.join(broadcast_if_small(copies), ["id", "key"], "left_anti")
    shared = _repeated_signatures(single).checkpoint()
    postings = single.select(F.explode("signs").alias("sign"), "id", "n").withColumn("sign_key", F.shiftrightunsigned("sign", 20))
    groups = postings.join(broadcast_if_small(shared), "sign_key").select("sign", "id", "n").distinct().checkpoint()
    # Near copies share many signatures; one is enough for all that the same sets share.
    alike = (groups.groupBy("sign").agg(F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
             .groupBy("x", "y").agg(F.min("sign").alias("sign")).select("sign").checkpoint())
    central = groups.groupBy("id").agg(F.count(F.lit(1)).alias("weight"))
    return signed.select("key", "n", "id").checkpoint(), groups.join(broadcast_if_small(alike), "sign").join(central, "id").checkpoint()


def _stored_sets(rows: DataFrame, texts: DataFrame, groups: DataFrame, n: int, form: str, frequent: Broadcast) -> DataFrame:
    """The sets whose ``id`` is in ``groups``: ``id`` and ``tokens``, in one of three forms.

    ``packed`` tokens take two bytes each, which is enough to compare most sets. ``signed`` ones are 31 bits of each
    hash and a sign: negative for shingles that aren't ``frequent``. They take two tokens
    for one about once in ten thousand pairs of sets with 500 tokens. ``whole`` ones are the hashes themselves.
    """
    kind = {"packed": "binary", "signed": "array<int>", "whole": "array<long>"}[form]

    def signed(tokens: np.ndarray) -> np.ndarray:
        rare = ~_contained(tokens, frequent.value)
        return (tokens.astype(np.uint32) >> np.uint32(1) | rare.astype(np.uint32) << np.uint32(31)).view(np.int32)

    def store(column: pa.Array) -> pa.Array:
        ids, tokens = [], []
        for found in text_sets(column, n):
            ids.append(set_id(found)[0])
            tokens.append(packed((found.astype(np.uint32) >> np.uint32(1)).view(np.int32)) if form == "packed" else signed(found) if form == "signed" else found.view(np.int64))
        stored_as = {"packed": pa.binary(), "signed": pa.list_(pa.int32()), "whole": pa.list_(pa.int64())}[form]
        return pa.StructArray.from_arrays([pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(tokens, stored_as)], ["id", "tokens"])

    examples = (texts.join(groups.select("id").distinct(), "id", "left_semi").where("key IS NOT NULL")
                .groupBy("id").agg(F.min("key").alias("key")).select("key").distinct().checkpoint())
    sets = stored(rows.join(broadcast_if_small(examples), "key", "left_semi")
                  .select(F.arrow_udf(store, f"struct<id: long, tokens: {kind}>")("text").alias("s")).select("s.*"))
    if sets.count() > sets.select("id").distinct().count():  # only if keys are repeated
        sets = stored(sets.dropDuplicates(["id"]))
    return sets


def _connect(groups: DataFrame, sets_of: Callable[[DataFrame, str], DataFrame], threshold: int, steps: int = 2, few: int = 16) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Components (``node``, ``component``) of all sets in ``groups`` that are surely similar enough, the
    links between them, and the pairs for which parts of the hashes leave it open.

    In each step the member of each group that shares most signatures, for near copies the one
    with the fewest changes, is compared with all others that it isn't yet connected to, and
    leaves the group. Groups whose members are all connected are done, so a
    large group of near copies takes few steps and few pairs. After the last step, members that
    aren't connected are compared with each other: all of them in a group of ``few`` members at most,
    in a larger one those that differ from their leader alike. ``sets_of`` gives the sets with the ids of a table.
    """
    spark = groups.sparkSession
    sets = sets_of(groups, "packed")
    compared = links = unsure = spark.createDataFrame([], "a long, b long")
    connected = spark.createDataFrame([], "node long, component long")
    met = None
    for _ in range(steps):
        members = _with_component(groups, connected)
        first = F.max(F.struct("weight", F.col("id").alias("id2"), F.col("n").alias("n2"), F.col("component").alias("component2")))
        leaders = (members.groupBy("sign").agg(first.alias("leader"), F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low < high").select("sign", "leader.id2", "leader.n2", "leader.component2"))
        met = stored(members.join(leaders, "sign").where("id != id2"))
        groups = met.select("sign", "id", "n", "weight", F.col("id2").alias("leader"))
        pairs = stored(_new_pairs(met, compared, threshold))
        if not pairs.isEmpty():
            compared = compared.unionAll(pairs)
            found = stored(_compared(pairs, sets, threshold))
            links, unsure = links.unionAll(found.where("sure").select("a", "b")), unsure.unionAll(found.where("NOT sure").select("a", "b"))
            connected = connected_components(links)
    members = _with_component(groups, connected)
    unlike = (members.groupBy("sign").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("members"))
              .where("low < high").select("sign", "members"))
    members = stored(members.join(unlike, "sign"))
    small = members.where(F.col("members") <= few).select("sign", "id", "n", "component")
    met = small.join(small.toDF("sign", "id2", "n2", "component2"), "sign").where("id < id2")
    large = stored(members.where(F.col("members") > few).select("leader", "id", "n", "component").distinct())
    columns = ["id", "n", "component", "id2", "n2", "component2"]
    met = met.select(columns)
    if not large.isEmpty():
        differing = sets_of(large.select(F.explode(F.array("leader", "id")).alias("id")), "signed")
        met = met.unionAll(_alike_differences(large, differing, threshold).select(columns))
    pairs = stored(_new_pairs(met, compared, threshold))
    if pairs.isEmpty():
        return connected, links, unsure
    found = stored(_compared(pairs, sets, threshold))
    links, unsure = links.unionAll(found.where("sure").select("a", "b")), unsure.unionAll(found.where("NOT sure").select("a", "b"))
    return connected_components(links), links, unsure


def _apart(pairs: DataFrame, connected: DataFrame) -> DataFrame:
    """The ``pairs`` that aren't in one component."""
    ends = [connected.select(F.col("node").alias(f"node_{c}"), F.col("component").alias(f"component_{c}")) for c in "ab"]
    return (pairs.join(ends[0], F.col("a") == F.col("node_a"), "left").join(ends[1], F.col("b") == F.col("node_b"), "left")
            .where(F.coalesce("component_a", "a") != F.coalesce("component_b", "b")).select("a", "b").distinct())


def _with_component(groups: DataFrame, connected: DataFrame) -> DataFrame:
    return (groups.join(connected, groups["id"] == connected["node"], "left")
            .select(*groups.columns, F.coalesce("component", "id").alias("component")))


def _new_pairs(met: DataFrame, compared: DataFrame, threshold: int) -> DataFrame:
    """Pairs of sets that may be similar by their sizes and are neither connected nor ``compared``."""
    return (met.where("component != component2").where(100 * F.least("n", "n2") >= threshold * F.greatest("n", "n2"))
            .select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b")).distinct()
            .join(compared, ["a", "b"], "left_anti"))


def _alike_differences(members: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Pairs of members of one leader that may be similar, judged by how they differ from it.

    Two sets differ from each other in the tokens in which just one of them differs from the
    leader. If they are similar, but one isn't similar to the leader, then they share some of
    their differences from it. These are ordered, the least common ones first. Sets X and Y with x and y
    differences from the leader, and h at most from each other, have (h + x - y) / 2 at most
    that only X has, so the first shared one is no further down X's list. Copies of one text with changes of
    their own share only common differences, which stand too far down.
    """
    both = _side_by_side(members.select(F.col("leader").alias("a"), F.col("id").alias("b")), sets)
    differing = stored(both.select(F.col("a").alias("leader"), F.col("b").alias("id"),
                                   F.sort_array(F.concat(F.array_except("left", "right"), F.array_except("right", "left"))).alias("tokens")))
    differing = differing.join(_with_early_match(differing, members, threshold), ["leader", "id"], "left_semi")
    tokens = differing.select("leader", "id", F.size("tokens").alias("d"), F.explode("tokens").alias("token"))
    shared = tokens.withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("leader", "token"))).where("sets > 1")
    listed = Window.partitionBy("leader", "id")
    place = F.col("d") - F.count(F.lit(1)).over(listed) + F.row_number().over(listed.orderBy("sets", "token")) - 1
    most = F.col("n") * (100 - threshold) / threshold  # differences from any similar set
    placed = stored(shared.withColumn("place", place).join(members, ["leader", "id"]).where(F.col("place") <= most)
                    .select("leader", "token", "id", "n", "component", "d", "place"))
    other = placed.select("leader", "token", *[F.col(c).alias(f"{c}2") for c in ("id", "n", "component", "d", "place")])
    apart = F.floor((F.col("n") + F.col("n2")) * (100 - threshold) / (100 + threshold))
    return (placed.where(2 * F.col("place") <= most).join(other, ["leader", "token"])
            .where("component != component2 AND (d < d2 OR d = d2 AND id < id2)")
            .where((2 * F.col("place") <= apart + F.col("d") - F.col("d2")) & (2 * F.col("place2") <= apart + F.col("d2") - F.col("d"))))


def _with_early_match(differing: DataFrame, members: DataFrame, threshold: int) -> DataFrame:
    """The members (``leader``, ``id``) that share one of their first differences from the leader with another member.

    In any order of differences, those of similar sets have one in common that is no further down than the
    number of tokens in which the sets may differ. Rare shingles come first here, so texts that
    have only a frequent passage in common are left out.
    """
    most = F.floor(F.col("n") * (100 - threshold) / threshold).cast("int") + 1
    first = differing.join(members.select("leader", "id", "n"), ["leader", "id"]).select("leader", "id", F.explode(F.slice("tokens", F.lit(1), most)).alias("token"))
    common = first.groupBy("leader", "token").count().where("count > 1")
    return stored(first.join(common, ["leader", "token"], "left_semi").select("leader", "id").distinct())


def packed(tokens: np.ndarray) -> bytes:
    """A set of 31-bit hashes in two bytes each: the gaps between them, in order.

    Only so many leading bits of each hash are kept that gaps are about 10,000 on average, whatever the set's size. A
    gap of 65,535 or more takes further numbers, 65,535 each.
    """
    kept = _kept_bits(len(tokens))
    gaps = np.diff(np.sort((tokens & 0x7FFFFFFF) >> (31 - kept)), prepend=0)
    more = gaps // 0xFFFF
    numbers = np.full(len(gaps) + more.sum(), 0xFFFF, np.uint16)
    numbers[np.cumsum(more) + np.arange(len(gaps))] = gaps % 0xFFFF
    return numbers.tobytes()


def _kept_bits(size: int) -> int:
    return min(31, size.bit_length() + 14)


def shared_tokens(left: bytes, right: bytes) -> tuple[int, int, int]:
    """How many hashes two ``packed`` sets share, how many both have in all, and how many bits were compared."""
    sets = []
    for numbers in (np.frombuffer(left, np.uint16), np.frombuffer(right, np.uint16)):
        sets.append(np.cumsum(numbers, dtype=np.int64)[numbers != 0xFFFF])
    kept = [_kept_bits(len(s)) for s in sets]
    one, other = (s >> (k - min(kept)) for s, k in zip(sets, kept))
    return len(np.intersect1d(one, other)), len(one) + len(other), min(kept)


def _side_by_side(pairs: DataFrame, sets: DataFrame, together: int = 256) -> DataFrame:
    """The tokens of both sets of each pair (``a``, ``b``), as ``left`` and ``right``, in either order.

    A set in many pairs is sent once for about ``together`` of them, not for each.
    """
    used = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("pairs")))
    in_pairs = [broadcast_if_small(used.select(F.col("id").alias(end), F.col("pairs").alias(f"pairs_{end}"))) for end in "ab"]
    a_is_hub = F.col("pairs_a") >= F.col("pairs_b")
    dealt = stored(pairs.select("a", "b").join(in_pairs[0], "a").join(in_pairs[1], "b")
                   .select("a", "b", F.when(a_is_hub, F.col("a")).otherwise(F.col("b")).alias("hub"), F.when(a_is_hub, F.col("b")).otherwise(F.col("a")).alias("id"),
                           F.ceil(F.greatest("pairs_a", "pairs_b") / together).alias("parts"))
                   .withColumn("part", F.pmod(F.xxhash64("id"), "parts")).drop("parts"))
    hubs = stored(dealt.select(F.col("hub").alias("id"), "part").distinct())
    left = sets.join(broadcast_if_small(hubs, 500_000), "id").select(F.col("id").alias("hub"), "part", F.col("tokens").alias("left"))
    right = sets.join(broadcast_if_small(dealt, 500_000), "id").select("a", "b", "hub", "part", F.col("tokens").alias("right"))
    return left.join(right, ["hub", "part"]).select("a", "b", "left", "right")


def _compared(pairs: DataFrame, sets: DataFrame, threshold: int, whole: bool = False) -> DataFrame:
    """The pairs whose sets are, or may be, as similar as asked: ``a``, ``b`` and whether it's ``sure``.

    Parts of different tokens may be equal. The number of shared tokens may be wrong by as many as
    there are such cases, which is hardly ever more than ``slack``.
    """
    enough = lambda shared: (100 + threshold) * shared >= threshold * F.col("sizes")
    if whole:
        both = _side_by_side(pairs, sets).select("a", "b", F.size(F.array_intersect("left", "right")).alias("shared"), (F.size("left") + F.size("right")).alias("sizes"))
        return both.where(enough(F.col("shared"))).select("a", "b", F.lit(True).alias("sure"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, left, right = batch.columns
            found = np.array([shared_tokens(x.as_py(), y.as_py()) for x, y in zip(left, right)], np.int32).reshape(-1, 3)
            yield pa.record_batch([a, b, *map(pa.array, found.T)], ["a", "b", "shared", "sizes", "bits"])

    both = _side_by_side(pairs, sets).mapInArrow(compare, "a long, b long, shared int, sizes int, bits int")
    expected = F.col("sizes").cast("double") ** 2 / F.pow(F.lit(2.0), F.col("bits") + 2)
    slack = F.when(expected < 1e-6, 1).when(expected < 1e-3, 2).when(expected < 1e-2, 3).otherwise(4 + 4 * expected)
    return both.where(enough(F.col("shared") + slack)).select("a", "b", enough(F.col("shared") - slack).alias("sure"))
