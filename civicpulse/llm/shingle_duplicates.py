"""Near-duplicates by word shingles, found with HyperMinHash and confirmed on whole sets.

Each text is a set of hashed word shingles. The hash space is dealt into 256
buckets, and a bucket keeps its smallest hash as a small register: the number of
leading zeros and the ten bits that follow. Two sets agree in a register about
as often as their Jaccard similarity says. Bands of six registers bring similar
sets together, and the share of equal registers, less the share expected from
chance collisions, tells which pairs are worth comparing.

Equal sets are one class from the start. Each band's sets are then compared with
the one that has most copies, which joins most large groups of near-copies. Only
where sets of different groups still share a band are they compared with each
other, in blocks of bounded size. Every link is confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.components import connected_components
from civicpulse.llm.staging import staged
from civicpulse.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 80
#: Two sets at the limit share no band once in 300,000 times; most have several bands in common.
REGISTERS, BAND_ROWS = 256, 6
BANDS = REGISTERS // BAND_ROWS
MANTISSA_BITS = 10
#: Shingles of one side of a block of comparisons.
BLOCK_SHINGLES = 2_000_000

#: Bytes of text hashed at once.
_PART_BYTES = 8 << 20
#: A to Z in lower case, and every ASCII white space as a space.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
#: The place of every bucket on each other bucket's own list, in which it looks for a register when it is empty.
_PLACES = np.random.default_rng(1).permuted(np.tile(np.arange(REGISTERS), (REGISTERS, 1)), axis=1)
_LISTS = np.argsort(_PLACES, axis=1)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit number with its bits spread over all others; different numbers stay different."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of words of each text.

    A word's hash is the sum of a random number for each byte and its place in the word.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]).translate(_LOWER), np.uint8)
    inside = data != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    counts = np.diff(np.searchsorted(starts, np.cumsum([1, *(len(text) + 1 for text in texts)])))
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    places = np.flatnonzero(inside) - np.repeat(starts, lengths)
    return np.add.reduceat(_mixed((places << 8 | data[inside]).astype(np.uint64) + np.uint64(1)), np.cumsum(lengths) - lengths), counts


def _joined(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words from ``starts`` on."""
    found = np.full(len(starts), size, np.uint64)
    for i in range(size):
        found = _mixed(found + hashes[starts + i])
    return found


def shingle_sets(texts: list[bytes], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's word shingles, text after text, and where each text's begin.

    Words are split at ASCII white space, with A to Z in lower case. A text of
    fewer words than ``size`` is one shingle, and one without words has none.
    """
    hashes, lengths = _word_hashes(texts)
    opens = np.cumsum(lengths) - lengths
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    ends = np.cumsum(counts)
    begins = ends - counts
    found = np.zeros(counts.sum(), np.uint64)
    whole = np.repeat(lengths >= size, counts)
    found[whole] = _joined(hashes, (np.arange(len(found)) + np.repeat(opens - begins, counts))[whole], size)
    for short in range(1, size):
        found[begins[lengths == short]] = _joined(hashes, opens[lengths == short], short)
    for begin, end in zip(begins.tolist(), ends.tolist()):
        found[begin:end].sort()
    new = np.r_[True, found[1:] != found[:-1]][:len(found)]
    new[begins[counts > 0]] = True
    return found[new], np.r_[0, np.cumsum(new)][np.r_[begins, len(found)]]


def registers(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The 256 registers of each set: leading zeros above ten mantissa bits. Sets are given as by :func:`shingle_sets`.

    An empty bucket takes the register of the first filled one on its own list of
    buckets, so small sets agree in as many registers as large ones. The registers
    of an empty set are all 0.
    """
    sets = len(starts) - 1
    buckets = np.repeat(np.arange(sets), np.diff(starts)) * REGISTERS + (shingles >> np.uint64(56)).astype(np.int64)
    smallest = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]][:len(buckets)])
    fraction, exponent = np.frexp((shingles[smallest] & np.uint64((1 << 56) - 1)).astype(np.float64))
    mantissa = np.maximum(0, (2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    found, filled = np.zeros(sets * REGISTERS, np.uint16), np.zeros(sets * REGISTERS, bool)
    found[buckets[smallest]] = (56 - exponent).astype(np.uint16) << np.uint16(MANTISSA_BITS) | mantissa
    filled[buckets[smallest]] = True
    empty = np.flatnonzero(~filled & np.repeat(np.diff(starts) > 0, REGISTERS))
    for attempt in range(16):
        source = empty // REGISTERS * REGISTERS + _LISTS[empty % REGISTERS, attempt]
        hit = filled[source]
        found[empty[hit]] = found[source[hit]]
        empty = empty[~hit]
    # What is left belongs to sets with few filled buckets.
    for row in np.unique(empty // REGISTERS).tolist():
        own, wanting = np.flatnonzero(filled[row * REGISTERS:(row + 1) * REGISTERS]), empty[empty // REGISTERS == row] % REGISTERS
        found[row * REGISTERS + wanting] = found[row * REGISTERS + own[_PLACES[wanting[:, None], own].argmin(axis=1)]]
    return found.reshape(sets, REGISTERS)


def _in_parts(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts, null ones empty, in lists of about ``_PART_BYTES``; at least one list."""
    part, size = [], 0
    for text in texts.cast(pa.binary()):
        part.append(text.as_py() or b"")
        size += len(part[-1])
        if size >= _PART_BYTES:
            yield part
            part, size = [], 0
    yield part


def estimated_similarity(equal: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, corrected for registers that are equal by chance.

    By chance, the smallest hashes of two buckets have the same leading zeros
    and mantissa. How often depends on how many hashes fall into a bucket.
    """
    zeros = np.arange(56.0)
    chances = []
    for size in (size_a, size_b):
        load = np.maximum(np.asarray(size, np.float64) / REGISTERS, 1e-9)[..., None]
        some = -np.expm1(-load)
        chances.append((np.exp(-load * 2.0 ** -(zeros + 1)) - np.exp(-load * 2.0 ** -zeros)) / some)
    chance = (chances[0] * chances[1]).sum(axis=-1) / (1 << MANTISSA_BITS)
    return (equal - chance) / (1 - chance)


def _worth_comparing(similarity: int) -> float:
    """The least estimate of a pair to compare: seven standard deviations below the limit."""
    limit = similarity / 100
    return limit - 7 * math.sqrt(limit * (1 - limit) / REGISTERS)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """``docs`` with the size of each text's set, a digest of it and its registers."""

    def sign(texts: pa.Array) -> pa.Array:
        sizes, digests, signed = [], [], []
        for part in _in_parts(texts):
            found, starts = shingle_sets(part, size)
            sizes += np.diff(starts).tolist()
            signed += map(np.ndarray.tobytes, registers(found, starts))
            digests += (xxhash.xxh3_128_digest(found[a:b]) for a, b in zip(starts.tolist(), starts[1:].tolist()))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signed, pa.binary())], ["size", "digest", "registers"])

    return docs.withColumn("__set", F.arrow_udf(sign, "size long, digest binary, registers binary")("text"))


def _whole_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``set`` and ``shingles`` of the sets in ``wanted`` (``set``, ``text_key``), read again from one of the texts each."""

    def hash_sets(texts: pa.Array) -> pa.Array:
        rows = []
        for part in _in_parts(texts):
            found, starts = shingle_sets(part, size)
            rows += (found[a:b].tobytes() for a, b in zip(starts.tolist(), starts[1:].tolist()))
        return pa.array(rows, pa.binary())

    texts = docs.select("text", F.xxhash64("text").alias("text_key")).join(wanted, "text_key")
    return texts.groupBy("set").agg(F.first("text").alias("text")).select(
        "set", F.arrow_udf(hash_sets, "binary")("text").alias("shingles"))


def _similar(pairs: DataFrame, sets: DataFrame, whole: DataFrame, similarity: int) -> DataFrame:
    """Those of the ``pairs`` (``a`` and ``b``) that reach the similarity: estimated first, then counted."""
    limit = _worth_comparing(similarity)

    def estimate(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
        if not len(a):
            return pa.array([], pa.bool_())
        left, right = (np.frombuffer(b"".join(side.to_pylist()), np.uint16).reshape(-1, REGISTERS) for side in (a, b))
        return pa.array(estimated_similarity((left == right).mean(axis=1), size_a.to_numpy(), size_b.to_numpy()) >= limit)

    def confirm(a: pa.Array, b: pa.Array) -> pa.Array:
        rows = []
        for left, right in zip(a, b):
            left, right = (np.frombuffer(side.as_py(), np.uint64) for side in (left, right))
            both = int(np.isin(left, right, assume_unique=True).sum())
            rows.append(100 * both >= similarity * (len(left) + len(right) - both))
        return pa.array(rows, pa.bool_())

    def with_both(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(table.select(F.col("set").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
        return pairs

    likely = with_both(pairs, sets, "registers", "size").where(
        F.arrow_udf(estimate, "boolean")("registers_a", "registers_b", "size_a", "size_b")).select("a", "b")
    return with_both(staged(likely, "likely-pairs"), whole, "shingles").where(
        F.arrow_udf(confirm, "boolean")("shingles_a", "shingles_b")).select("a", "b")


def _compare_block(block: pa.Table, similarity: int) -> pa.Table:
    """Links between sets of different groups in one block, as one link for each two groups that belong together.

    A pair that shares an earlier band is left to that band's block.
    """
    block = block.combine_chunks()
    band, home = block.column("band")[0].as_py(), block.column("home").to_numpy()
    group, ids = block.column("group").to_numpy(), block.column("set").to_numpy()
    signed = np.frombuffer(b"".join(block.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
    shingles = [np.frombuffer(s, np.uint64) for s in block.column("shingles").to_pylist()]
    sizes = np.array(list(map(len, shingles)))
    names, numbers = np.unique(np.concatenate(shingles), return_inverse=True)
    starts = np.r_[0, np.cumsum(sizes)]
    marked = np.zeros(len(names), bool)
    parents: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parents.setdefault(x, x)) != x:
            parents[x] = x = parents[up]
        return x

    limit, links = _worth_comparing(similarity), []
    others = np.flatnonzero(~home) if not home.all() else np.arange(len(ids))
    for i in np.flatnonzero(home).tolist():
        near = others[(group[others] != group[i]) & (100 * np.minimum(sizes[others], sizes[i]) >= similarity * np.maximum(sizes[others], sizes[i]))]
        if home.all():
            near = near[near > i]
        equal = signed[near] == signed[i]
        bands = equal[:, :BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).all(axis=2)
        near = near[(bands.argmax(axis=1) == band) & (estimated_similarity(equal.mean(axis=1), sizes[near], sizes[i]) >= limit)]
        marked[numbers[starts[i]:starts[i + 1]]] = True
        for j in near.tolist():
            if root(group[i]) != root(group[j]):
                both = int(marked[numbers[starts[j]:starts[j + 1]]].sum())
                if 100 * both >= similarity * (sizes[i] + sizes[j] - both):
                    parents[root(group[i])] = root(group[j])
                    links.append((ids[i], ids[j]))
        marked[numbers[starts[i]:starts[i + 1]]] = False
    found = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def _links_in_blocks(banded: DataFrame, sets: DataFrame, whole: DataFrame, similarity: int) -> DataFrame:
    """Links between the sets of different ``group``s that share a band in ``banded`` (``band``, ``key``, ``set``, ``group``)."""
    mixed = banded.groupBy("key").agg(F.count("*").alias("n"), F.min("group").alias("least"), F.max("group").alias("most"))
    mixed = mixed.where("n > 2 and least <> most").select("key")  # a band of two sets has been compared
    open_bands = staged(banded.join(mixed, "key").join(sets.select("set", "size"), "set"), "open-bands")
    parts = open_bands.groupBy("key").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("parts"))
    dealt = open_bands.join(parts, "key").withColumn("part", F.pmod(F.xxhash64("set"), "parts").cast("int"))
    # Each part meets itself and every later part once: as the home side of one block, as the other of the rest.
    blocks = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least("part", other).alias("low"), F.greatest("part", other).alias("high"), (F.col("part") <= other).alias("home")))
    return (
        dealt.select("key", "band", "set", "group", F.inline(blocks))
        .join(sets.select("set", "registers"), "set").join(whole, "set")
        .groupBy("key", "low", "high").applyInArrow(lambda block: _compare_block(block, similarity), "a long, b long")
    )


def shingle_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) as ``doc_id``, ``n_shingles``, ``component`` and ``component_id``.

    Two documents are linked when their sets of ``size``-word shingles have a
    Jaccard similarity of ``similarity`` percent or more. Linked documents share
    a ``component``, whose ``component_id`` is its smallest ``doc_id``. A null
    text or one without words has no shingles and is linked with nothing; its
    component is null and its ``component_id`` its own ``doc_id``. A document
    whose ``doc_id`` is null belongs to its component like any other. Repeated
    rows stay. Other columns are ignored. An empty table gives no rows.
    """
    signed = staged(
        _signatures(docs.select("doc_id", "text"), size).select("doc_id", F.xxhash64("text").alias("text_key"), "__set.*"), "signatures")
    sets = staged(
        signed.where("size > 0").groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.min("text_key").alias("text_key"),
            F.first("size").alias("size"), F.first("registers").alias("registers"))
        .withColumn("set", F.monotonically_increasing_id()), "shingle-sets")

    def key(band: Column) -> Column:
        return F.xxhash64(band, F.substring("registers", band * (2 * BAND_ROWS) + 1, F.lit(2 * BAND_ROWS)))

    bands = sets.select("set", "copies", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"), "registers").select(
        "set", "copies", "band", key(F.col("band")).alias("key"))
    shared = bands.groupBy("key").agg(F.count("*").alias("n"), F.max_by("set", F.struct("copies", "set")).alias("leader")).where("n > 1")
    banded = staged(bands.join(shared, "key").select("key", "band", "set", "leader"), "shared-bands")
    wanted = banded.select("set").distinct().join(sets.select("set", "text_key"), "set")
    whole = staged(_whole_sets(docs, wanted, size), "whole-sets")
    pairs = banded.where("set <> leader").select(F.col("leader").alias("a"), F.col("set").alias("b")).distinct()
    links = staged(_similar(pairs, sets, whole, similarity), "leader-links")
    groups = staged(connected_components(links), "leader-groups")
    grouped = banded.join(groups.withColumnRenamed("node", "set"), "set", "left").select(
        "key", "band", "set", F.coalesce("component", "set").alias("group"))
    links = links.unionByName(staged(_links_in_blocks(grouped, sets, whole, similarity), "block-links"))
    found = connected_components(links).withColumnRenamed("node", "set")
    labelled = staged(
        sets.join(found, "set", "left").select("digest", "first_id", F.coalesce("component", "set").alias("component")), "set-groups")
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = staged(labelled.join(smallest, "component").select("digest", "component", "component_id"), "named-groups")
    return signed.join(named, "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), "component",
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_shingle_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near-duplicates over 4-word shingles, and whether it is the one to keep."""
    found = shingle_duplicate_groups(read_table(spark, root, "documents"), size=4)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
