"""SimHash near-duplicates, found exactly with vantage-point trees over Hamming distance.

A text's fingerprint has 64 bits, and similar texts differ in few of them. To
find all pairs within ``max_bits``, the fingerprint is cut into thirds: two
fingerprints within the limit agree in at least one third up to a third of the
limit. For each third a vantage-point tree splits the fingerprints by their
distance to chosen points. By the triangle inequality, a search only crosses
to the other side of a split when it starts close to the border, so each
fingerprint is compared inside its own shard and in the few shards whose border
it touches. Every candidate is then checked over all 64 bits.

Equal fingerprints are merged before the search, and a shard returns a spanning
forest of its links, not all pairs, so large groups of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.components import connected_components
from civicpulse.llm.staging import staged
from civicpulse.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
THIRDS = (np.uint64((1 << 21) - 1), np.uint64(((1 << 21) - 1) << 21), np.uint64(((1 << 22) - 1) << 42))
#: Fingerprints aimed at per shard, and those drawn to choose the trees' splits: this many, or one in 512 if that is more.
SHARD_ROWS = 8192
TREE_SAMPLE = 16384
#: Largest side of a block of comparisons in one task.
BLOCK_ROWS = 32768

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words are split at ASCII white space, with A to Z in lower case. A bit is set when
    more than half the shingles' hashes have it. Repeated shingles count each time.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at:at + 65536].view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
        # Eight one-byte counters lie in each number; 255 rows cannot overflow them.
        counters = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
        set_bits += counters.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0])


@dataclass(frozen=True)
class Split:
    """One split of a vantage-point tree: distances up to ``border`` go to the near side."""

    point: np.uint64
    border: int
    near: Split | int
    far: Split | int


def _best_split(values: np.ndarray) -> tuple[np.uint64, int] | None:
    """The point and border whose split is even, with few values near the border. None if no split parts the values."""
    best = None
    for point in np.unique(values[:: max(1, len(values) // 16)])[:16]:
        distances = np.bitwise_count(values ^ point)
        border = int(np.median(distances))
        border -= int((distances <= border).all())
        near = (distances <= border).mean()
        touching = ((distances >= border) & (distances <= border + 1)).mean()
        if 0 < near < 1 and (best is None or abs(near - 0.5) + touching < best[0]):
            best = (abs(near - 0.5) + touching, point, border)
    return best and best[1:]


def grow_tree(sample: np.ndarray, leaves: int) -> tuple[Split | int, int]:
    """A tree over the sample with up to ``leaves`` numbered shards, and their number."""
    count = 0

    def grow(values: np.ndarray, wanted: int) -> Split | int:
        nonlocal count
        split = _best_split(values) if wanted > 1 and len(values) > 1 else None
        if split is None:
            count += 1
            return count - 1
        near = np.bitwise_count(values ^ split[0]) <= split[1]
        return Split(*split, grow(values[near], wanted // 2), grow(values[~near], wanted - wanted // 2))

    return grow(sample, leaves), count


def _visits(tree: Split | int, values: np.ndarray, rows: np.ndarray, reach: int, home: np.ndarray) -> Iterator[tuple]:
    """(shard, rows that search it, whether it is their own shard) for each shard within reach of some row."""
    if not isinstance(tree, Split):
        yield tree, rows, home
        return
    distances = np.bitwise_count(values[rows] ^ tree.point).astype(np.int64)
    near = distances <= tree.border
    for side, inside, reached in (
        (tree.near, near, distances <= tree.border + reach),
        (tree.far, ~near, distances > tree.border - reach),
    ):
        if reached.any():
            yield from _visits(side, values, rows[reached], reach, home[reached] & inside[reached])


def _join_groups(parents: dict[int, int], a: np.ndarray, b: np.ndarray) -> None:
    def root(x: int) -> int:
        while (up := parents.setdefault(x, x)) != x:
            parents[x] = x = parents[up]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        x, y = root(x), root(y)
        parents[max(x, y)] = min(x, y)


def _search(a: np.ndarray, b: np.ndarray, mask: np.uint64, reach: int, max_bits: int, parents: dict[int, int]) -> None:
    """Join the groups of all pairs from ``a`` and ``b`` within ``max_bits``, splitting by distance while that prunes."""
    if not len(a) or not len(b):
        return
    split = _best_split(b & mask) if len(a) * len(b) > 1 << 18 else None
    if split is not None:
        point, border = split
        da, db = np.bitwise_count((a & mask) ^ point).astype(np.int64), np.bitwise_count((b & mask) ^ point)
        _search(a[da <= border + reach], b[db <= border], mask, reach, max_bits, parents)
        _search(a[da > border - reach], b[db > border], mask, reach, max_bits, parents)
        return
    step = max(1, (1 << 20) // len(b))
    for at in range(0, len(a), step):
        rows = a[at:at + step]
        close = np.bitwise_count(rows[:, None] ^ b[None, :]) <= max_bits
        if close.sum() <= 4 * (len(rows) + len(b)):
            i, j = np.nonzero(close)
            _join_groups(parents, rows[i], b[j])
            continue
        # Many pairs: spread the smallest number through the block, and keep one link per fingerprint.
        left, right = np.arange(len(rows)), np.full(len(b), len(rows))
        while True:
            right_new = np.where(close, left[:, None], len(rows)).min(axis=0)
            left_new = np.minimum(left, np.where(close, right_new[None, :], len(rows)).min(axis=1))
            if (left_new == left).all() and (right_new == right).all():
                break
            left, right = left_new, right_new
        _join_groups(parents, rows, rows[left])
        _join_groups(parents, b[right < len(rows)], rows[right[right < len(rows)]])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a`` and ``b`` that connect all distinct ``fingerprint`` values within ``max_bits`` of each other.

    Two fingerprints are in one connected component of the result exactly
    when a chain of fingerprints, each within ``max_bits`` of the next, joins them.
    """
    leaves = max(1, prints.count() // SHARD_ROWS)
    drawn = prints.orderBy(F.xxhash64("fingerprint")).select("fingerprint").limit(max(TREE_SAMPLE, 16 * leaves)).toArrow()
    sample = drawn.column(0).to_numpy().view(np.uint64)
    reach = max_bits // len(THIRDS)
    trees, first = [], 0
    for mask in THIRDS:
        tree, shards = grow_tree(sample & mask, leaves)
        trees.append((tree, first))
        first += shards

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for mask, (tree, offset) in zip(THIRDS, trees):
                visits = list(_visits(tree, values & mask, np.arange(len(values)), reach, np.full(len(values), True)))
                own = np.zeros(len(values), np.int64)
                for shard, rows, home in visits:
                    own[rows[home]] = shard
                for shard, rows, home in visits:
                    later = own[rows] <= shard  # of two shards that touch, one search is enough
                    rows, home = rows[later], home[later]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), offset + shard)), pa.array(values[rows].view(np.int64)), pa.array(home)],
                        ["shard", "fingerprint", "home"])

    routed = staged(prints.select("fingerprint").mapInArrow(route, "shard long, fingerprint long, home boolean"), "fingerprint-shards")
    # A shard is compared in blocks of bounded size: all its rows by those that live in it.
    sizes = routed.groupBy("shard").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).alias("rows"), F.ceil(F.count_if("home") / BLOCK_ROWS).alias("homes"))
    sized = routed.join(F.broadcast(sizes), "shard").where("homes > 0")  # sizes has one row per shard
    part = lambda n: F.pmod(F.xxhash64("fingerprint"), n)
    searching = sized.select("shard", F.explode(F.sequence(F.lit(0), F.col("homes") - 1)).alias("home_part"),
                             part(F.col("rows")).alias("row_part"), "fingerprint", F.lit(False).alias("home"))
    living = sized.where("home").select("shard", part(F.col("homes")).alias("home_part"),
                                        F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row_part"), "fingerprint", "home")

    def compare(block: pa.Table) -> pa.Table:
        values, home = block.column("fingerprint").to_numpy().view(np.uint64), block.column("home").to_numpy()
        mask = THIRDS[sum(block.column("shard")[0].as_py() >= offset for _, offset in trees) - 1]
        parents: dict[int, int] = {}
        _search(values[~home], values[home], mask, reach, max_bits, parents)
        links = np.array([(x, up) for x, up in parents.items() if x != up], np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return searching.unionByName(living).groupBy("shard", "home_part", "row_part").applyInArrow(compare, "a long, b long")


def with_fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the SimHash ``fingerprint`` of ``text``, as a signed number; 0 for a null text."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(raw or b"", size) for raw in texts.cast(pa.binary()).to_pylist()], np.uint64)
        return pa.array(found.view(np.int64))

    return docs.select(*[c for c in docs.columns if c.lower() != "fingerprint"], simhash("text").alias("fingerprint"))


def near_duplicate_groups(printed: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``printed`` (with ``doc_id`` and ``fingerprint``) with ``component`` and ``component_id``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked, and
    linked rows share a component. ``component`` is one of its fingerprints and
    ``component_id`` its smallest ``doc_id``, null if all ids in it are null.
    Texts without words have fingerprint 0 and are linked like any others.
    """
    printed = staged(printed.select(*[c for c in printed.columns if c.lower() not in ("component", "component_id")]), "fingerprints")
    ids = staged(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    found = connected_components(fingerprint_links(ids, max_bits)).withColumnRenamed("node", "fingerprint")
    labelled = staged(
        ids.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "components")
    smallest = staged(labelled.groupBy("component").agg(F.min("first_id").alias("component_id")), "component-ids")
    return printed.join(labelled.select("fingerprint", "component"), "fingerprint").join(smallest, "component")


def first_of_each_group(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest ``doc_id``, any one if several share it."""
    numbered = staged(with_fingerprints(docs, size).withColumn("__row", F.monotonically_increasing_id()), "near-duplicate-input")
    grouped = staged(near_duplicate_groups(numbered.select("__row", "doc_id", "fingerprint"), max_bits), "grouped-rows")
    firsts = staged(
        grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component").agg(F.min("__row").alias("__first")),
        "first-rows")
    dropped = grouped.join(firsts, "component").where("__row <> __first").select("__row")
    return numbered.join(dropped, "__row", "left_anti").select(*docs.columns)


def document_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the smallest ``doc_id`` among its near-duplicates."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return near_duplicate_groups(with_fingerprints(docs).drop("text")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
