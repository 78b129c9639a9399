"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit, a binary classifier over
hashed character trigrams decides between the languages whose codeword has the
bit set and the others. A text's language is the one whose codeword loses least
against all classifier outputs, each output weighted by its strength, so that a
few wrong bits are outvoted. A text whose two best codewords lie close together
is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.sources.tables import read_table

UNDETERMINED = "und"
BUCKETS = 1 << 16
BLOCK_BYTES = 1 << 20
#: Smallest lead, in log-loss, of the best codeword over the next one for a clear decision.
CLEAR_LEAD = 1.0

_LETTERS_ONLY = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)
_BLANK = 0x202020


def _bucket(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint32(2654435761)) >> np.uint32(16)


_BLANK_BUCKET = int(_bucket(np.array([_BLANK], np.uint32))[0])


def _trigram_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Trigram buckets of all texts in bounded blocks, as (buckets, text numbers, their starts in the block).

    Trigrams that would cross from one text into the next are blanked.
    """
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    offsets = np.frombuffer(lowered.buffers()[1], np.int32)[lowered.offset:lowered.offset + len(lowered) + 1].astype(np.int64)
    if len(lowered) == 0 or offsets[-1] == offsets[0]:
        return
    data = np.frombuffer(lowered.buffers()[2], np.uint8)
    filled = np.flatnonzero(np.diff(offsets))
    starts, ends = offsets[filled], offsets[filled + 1]
    for at in range(int(offsets[0]), int(offsets[-1]), BLOCK_BYTES):
        stop = min(at + BLOCK_BYTES, int(offsets[-1]))
        part = np.full(stop - at + 2, 32, np.uint8)
        part[:min(stop + 2, int(offsets[-1])) - at] = data[at:min(stop + 2, int(offsets[-1]))]
        part = _LETTERS_ONLY[part].astype(np.uint32)
        codes = (part[:-2] << np.uint32(16)) | (part[1:-1] << np.uint32(8)) | part[2:]
        for back in (1, 2):
            edge = ends - back
            codes[edge[(edge >= at) & (edge < stop)] - at] = _BLANK
        low, high = np.searchsorted(starts, at, "right") - 1, np.searchsorted(starts, stop, "left")
        yield _bucket(codes), filled[low:high], np.maximum(starts[low:high], at) - at


def codewords(count: int) -> np.ndarray:
    """One row of bits per language; any two rows differ in at least half the length plus one, over two.

    Rows are taken from a Hadamard matrix, whose rows all lie equally far apart.
    """
    size = 8
    while size <= count:
        size *= 2
    both = np.arange(1, count + 1)[:, None] & np.arange(1, size)[None, :]
    return (np.bitwise_count(both.astype(np.uint32)) & 1).astype(bool)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords and the trigram weights of each bit's classifier."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray  # one row per bit, and a last one that counts trigrams with a letter

    def predict(self, texts: pa.Array) -> pa.Array:
        """``lang_pred``, ``score`` and ``ambiguous`` of each text."""
        sums = np.zeros((len(self.weights), len(texts)))
        for buckets, numbers, starts in _trigram_blocks(texts):
            for bit, row in enumerate(self.weights):
                sums[bit, numbers] += np.add.reduceat(row[buckets], starts, dtype=np.float64)
        margins = sums[:-1] / np.sqrt(np.maximum(sums[-1], 1))
        signs = np.where(self.codes, 1.0, -1.0)
        losses = np.stack([np.logaddexp(0, -row[:, None] * margins).sum(axis=0) for row in signs])
        best = losses.argmin(axis=0)
        ordered = np.sort(losses, axis=0)
        lead = ordered[1] - ordered[0] if len(ordered) > 1 else np.full(len(texts), np.inf)
        score = 1 / np.exp(ordered[0] - losses).sum(axis=0)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        names = np.where(lettered, np.array(self.languages, object)[best], UNDETERMINED)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.where(lettered, score, 0.0)), pa.array(~lettered | (lead < CLEAR_LEAD))],
            names=["lang_pred", "score", "ambiguous"])


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang")
        for lang in pc.unique(langs).to_pylist():
            total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for buckets, _, _ in _trigram_blocks(batch.column("text").filter(pc.equal(langs, lang))):
                total += np.bincount(buckets, minlength=BUCKETS)
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(total[used])], ["lang", "bucket", "n"])


def fit_language_model(labelled: DataFrame) -> LanguageModel | None:
    """Fit the bit classifiers on ``text`` and ``lang`` of all rows where both are present.

    Executors count trigrams per language; the driver gets at most 65,536
    counts per language, whatever the number of rows. Every language weighs the
    same, however many texts it has. None if no row is labelled.
    """
    counts = (
        labelled.select("text", "lang").where("text is not null and lang is not null")
        .mapInArrow(_count_trigrams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    )
    languages = sorted(counts["lang"].unique())
    if not languages:
        return None
    shares = np.zeros((len(languages), BUCKETS))
    for i, lang in enumerate(languages):
        rows = counts[counts["lang"] == lang]
        shares[i, rows["bucket"]] = rows["n"]
    shares[:, _BLANK_BUCKET] = 0
    shares = (shares + 0.5) / (shares + 0.5).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = []
    for bit in codes.T:
        present = shares[bit].mean(axis=0) if bit.any() else np.full(BUCKETS, 1 / BUCKETS)
        absent = shares[~bit].mean(axis=0) if not bit.all() else np.full(BUCKETS, 1 / BUCKETS)
        weights.append(np.log(present / absent))
    weights = np.array([*weights, np.ones(BUCKETS)], np.float32)
    weights[:, _BLANK_BUCKET] = 0
    return LanguageModel(languages, codes, weights)


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, from ``text`` alone.

    A text that is null or has no letter gets ``und``, score 0 and the flag; so
    do all texts when the model is None.
    """
    added = ("lang_pred", "score", "ambiguous")
    kept = [c for c in docs.columns if c.lower() not in added]
    if model is None:
        return docs.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    found = docs.select(*kept, predict.asNondeterministic()("text").alias("__found"))
    return found.select(*kept, *[F.col(f"__found.{c}") for c in added])


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that no model learns from; a null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_language_job(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous")
