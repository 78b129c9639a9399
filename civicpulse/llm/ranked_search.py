"""Ranked lexical search: K2-treaps over a grid of terms and documents.

The grid has a row for each term that some item asks for and a column for each
document; a cell holds the term's impact there, which grows with its count and
shrinks with the document's length. Every block of documents becomes one
K2-treap: a quadtree that stores only non-empty cells, each with the largest
impact below it. An item follows the paths of all its terms' rows at once. The
sum of their weighted maxima bounds the score of every document in a range of
columns, so the most promising ranges are opened first and the search ends when
no range can beat the documents found.

Blocks are built and searched in the tasks that read them. Only the best
documents of each block are compared across blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.llm.staging import staged
from civicpulse.sources.tables import read_table

BEST = 50
#: Distinct (item, term) pairs searched in one pass over the documents.
PASS_TERMS = 500_000
#: Size of one K2-treap: non-empty cells at most (but for the last batch read), and documents at most.
BLOCK_CELLS = 2_000_000
BLOCK_DOCS = 1 << 16
#: Ranges of documents opened in one step of a search, times the item's terms.
STEP_CELLS = 1 << 15

#: Separators become spaces and A to Z lower case; digits, letters and all bytes beyond ASCII stay.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: For the children a cell has (as four bits) and a wanted child (two bits): its place among them, or -1.
_PLACE = np.array([[bin(has & ((1 << q) - 1)).count("1") if has >> q & 1 else -1 for q in range(4)] for has in range(16)], np.int64).ravel()


def split_terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: longest runs of letters, digits and characters beyond ASCII."""
    return text.translate(_TERM_BYTES).split()


class K2Treap:
    """A grid of positive numbers, as a quadtree of its non-empty cells with the largest number below each.

    Cells split by row and column at once; when one of the two is down to a
    single line, by the other alone. Cell 0 stands for every empty cell.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int, n_columns: int) -> None:
        #: Columns with like largest cells stand side by side, so that ranges differ more from each other than inside.
        heaviest = np.zeros(n_columns, np.int64)
        np.maximum.at(heaviest, columns, values * n_rows + rows)
        self.names = np.argsort(heaviest % n_rows, kind="stable")
        places = np.empty(n_columns, np.int64)
        places[self.names] = np.arange(n_columns)
        columns = places[columns]
        row_bits, column_bits = (max(0, int(n - 1).bit_length()) for n in (n_rows, n_columns))
        self.depth = max(row_bits, column_bits)
        #: For each level, how far to shift a row or column to its next bit; -1 if it has none left.
        self.row_shift = np.array([row_bits - 1 - level if level < row_bits else -1 for level in range(self.depth)], np.int64)
        self.column_splits = (np.arange(self.depth) < column_bits).astype(np.int64)
        codes = np.zeros(len(rows), np.int64)
        for level in range(self.depth):
            if level < row_bits:
                codes = codes << 1 | (rows >> (row_bits - 1 - level)) & 1
            if level < column_bits:
                codes = codes << 1 | (columns >> (column_bits - 1 - level)) & 1
        order = np.argsort(codes, kind="stable")
        codes, peaks = codes[order], values[order]
        levels = [(peaks, np.zeros(len(codes), np.int64), np.zeros(len(codes), np.uint8))]
        for level in reversed(range(self.depth)):
            bits = int(level < row_bits) + int(level < column_bits)
            parents = codes >> bits
            first = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
            has = np.bitwise_or.reduceat(np.left_shift(1, codes & ((1 << bits) - 1)).astype(np.uint8), first)
            peaks = np.maximum.reduceat(peaks, first)
            codes = parents[first]
            levels.append((peaks, first, has))
        #: For each cell the place of its first child, with four bits for the children it has.
        peaks, children, start = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], 1
        for level_peaks, first, has in reversed(levels):
            start += len(level_peaks)
            peaks.append(level_peaks)
            children.append(first + start << 4 | has)
        self.peaks, self.children = np.concatenate(peaks), np.concatenate(children)

    def best(self, rows: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of the ``count`` columns with the largest weighted sums over ``rows``, all above 0.

        Of equal scores the smaller column comes first.
        """
        row_bits = np.where(self.row_shift[:, None] < 0, 0, rows[None, :] >> np.maximum(self.row_shift, 0)[:, None] & 1)
        level, column = np.zeros(1, np.int64), np.zeros(1, np.int64)
        cells = np.ones((1, len(rows)), np.int64)
        bound = self.peaks[cells] @ weights
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        width = max(1, STEP_CELLS // len(rows))
        while len(bound):
            done = level == self.depth
            if done.any():
                found, scores = np.r_[found, self.names[column[done]]], np.r_[scores, bound[done]]
                order = np.lexsort((found, -scores))[:count]
                found, scores = found[order], scores[order]
            least = scores[-1] if len(scores) == count else 1
            keep = ~done & (bound >= least)
            level, column, cells, bound = level[keep], column[keep], cells[keep], bound[keep]
            if len(bound) > width:
                order = np.argpartition(-bound, width)
                opened, waiting = order[:width], order[width:]
            else:
                opened, waiting = np.arange(len(bound)), np.zeros(0, np.int64)
            splits = self.column_splits[level[opened]]
            children, wanted = self.children[cells[opened]], row_bits[level[opened]] << splits[:, None]
            wanted += (children & 15) << 2
            children >>= 4
            parts = [(level[waiting], column[waiting], cells[waiting], bound[waiting])]
            for side in (0, 1):
                place = _PLACE[wanted + side]
                below = np.where(place < 0, 0, children + place)
                sums = self.peaks[below] @ weights
                kept = (sums >= least) & (splits >= side)
                parts.append((level[opened[kept]] + 1, (column[opened[kept]] << splits[kept]) + side, below[kept], sums[kept]))
            level, column, cells, bound = (np.concatenate(arrays) for arrays in zip(*parts))
        return found, scores


def _item_terms(items: DataFrame) -> DataFrame:
    """One row for each item and distinct term; rows with one ``item_id`` are one item."""
    terms = F.arrow_udf(
        lambda texts: pa.array([sorted(set(split_terms(t or b""))) for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.binary())),
        "array<binary>")
    return items.select("item_id", F.explode(terms("text")).alias("term")).distinct()


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, its number of terms, and the rows and counts of those in ``vocabulary``; documents without terms are left out."""
    size = max(1, len(vocabulary))

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                lengths, ids = [], []
                for text in part.column("text").cast(pa.binary()):
                    words = split_terms(text.as_py() or b"")
                    lengths.append(len(words))
                    ids.append(np.fromiter((vocabulary.get(word, -1) for word in words), np.int64, len(words)))
                lengths, rows = np.array(lengths, np.int64), np.concatenate(ids)
                keys, counts = np.unique((np.repeat(np.arange(len(lengths)), lengths) * size + rows)[rows >= 0], return_counts=True)
                ends = pa.array(np.searchsorted(keys, np.arange(len(lengths) + 1) * size).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(lengths),
                    pa.ListArray.from_arrays(ends, pa.array((keys % size).astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32))),
                ], ["doc_id", "length", "terms", "counts"]).filter(pa.array(lengths > 0))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count_terms, f"doc_id {kind}, length long, terms array<int>, counts array<int>")


def _search(postings: DataFrame, asked: dict, weights: np.ndarray, n_docs: int, n_terms: int, best: int) -> DataFrame:
    """The best documents of each block for each item number in ``asked``, which maps it to its term rows."""

    def search_block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        # Columns follow the ids, so that the smaller id wins among equal scores.
        block = pa.Table.from_batches(parts).sort_by("doc_id").combine_chunks()
        terms, counts = (block.column(c).combine_chunks() for c in ("terms", "counts"))
        columns = np.repeat(np.arange(len(block)), terms.value_lengths().to_numpy())
        rows, tf = terms.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy().astype(np.int64)
        damping = 50 + 50 * block.column("length").to_numpy() * n_docs // n_terms
        impacts = 1_000_000_000 * tf // (1000 * tf + 20 * damping[columns])
        found = []
        if len(rows):
            grid = K2Treap(rows, columns, impacts, len(weights), len(block))
            found = [(item, *grid.best(of_item, weights[of_item], best)) for item, of_item in asked.items()]
        picked = np.concatenate([np.zeros(0, np.int64), *[documents for _, documents, _ in found]])
        return pa.RecordBatch.from_arrays([
            pa.array(np.repeat([item for item, _, _ in found], [len(d) for _, d, _ in found]).astype(np.int64)),
            block.column("doc_id").combine_chunks().take(pa.array(picked)),
            pa.array(np.concatenate([np.zeros(0, np.int64), *[scores for _, _, scores in found]])),
        ], ["item", "doc_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, cells, rows = [], 0, 0
        for batch in batches:
            more = len(batch.column("terms").flatten())
            if parts and (cells + more > BLOCK_CELLS or rows + batch.num_rows > BLOCK_DOCS):
                yield search_block(parts)
                parts, cells, rows = [], 0, 0
            parts.append(batch)
            cells, rows = cells + more, rows + batch.num_rows
        if parts:
            yield search_block(parts)

    kind = postings.schema["doc_id"].dataType.simpleString()
    return postings.mapInArrow(search, f"item long, doc_id {kind}, score long")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``, for N documents with
    terms of which df hold it. A document adds for each distinct term of the item
    its weight times an impact that rises with the term's count and falls with
    the document's length. Equal scores are ranked by ``doc_id``. Documents
    without a term in common are left out, as are items without any document;
    null texts have no terms. Rows with the same ``item_id`` are one item, rows
    with the same ``doc_id`` are ranked each for itself. Other columns are ignored.

    Items are searched in passes of about ``PASS_TERMS`` terms, so their number is
    not limited; each pass reads the documents again.
    """
    asked = staged(_item_terms(items), "item-terms")
    names = staged(asked.select("item_id").distinct().withColumn("item", F.monotonically_increasing_id()), "items")
    passes = max(1, math.ceil(asked.count() / PASS_TERMS))
    numbered = asked.join(names, asked["item_id"].eqNullSafe(names["item_id"])).select("item", "term")
    found = None
    for part in range(passes):
        rows = numbered.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == part).toArrow()
        terms = sorted(set(rows["term"].to_pylist()))
        vocabulary = {term: i for i, term in enumerate(terms)}
        of_items: dict[int, list[int]] = {}
        for item, term in zip(rows["item"].to_pylist(), rows["term"].to_pylist()):
            of_items.setdefault(item, []).append(vocabulary[term])
        postings = staged(_postings(docs, vocabulary), "postings")
        n_docs, n_terms = postings.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        holding = np.zeros(len(terms), np.int64)
        for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
        hits = staged(
            _search(postings, {i: np.array(t, np.int64) for i, t in of_items.items()}, weights, n_docs, n_terms, best), "block-hits")
        found = hits if found is None else found.unionByName(hits)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def benchmark_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, over all documents."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
