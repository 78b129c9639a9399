"""Compression bands: zstandard ratios that reject repetitive or incompressible text.

Text that repeats itself compresses far better than prose, and encoded or
random data compresses hardly at all. Ratios depend on length, because a
compressor has little to refer back to at the start of a text, so each length
class has its own limits. Texts are also judged chunk by chunk, which finds a
repetitive or encoded stretch inside an otherwise normal document.

Wide limits hold for any text. Where documents are known to be good, each
length class gets narrower ones, set by how their ratios spread. Texts are read
once: their ratios go to a small table, from which limits are fitted and on
which all documents are then judged.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.staging import staged
from civicpulse.sources.tables import read_table

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CHUNK_BYTES = 8192
LEVEL = 3

#: Upper end of a length class in bytes, lowest and highest accepted ratio of raw to compressed bytes.
BANDS = (
    (256, 0.9, 2.5),
    (1024, 1.2, 3.5),
    (4096, 1.4, 4.5),
    (16384, 1.45, 5.5),
    (float("inf"), 1.5, 7.0),
)
#: Share of a text's bytes that may lie in chunks outside the band for their length.
MAX_BAD_SHARE = 0.05
#: Fitted limits lie this many times as far from the median as the fifth and the 95th percentile of good texts do.
SPREAD = 2.0
#: Good texts that a length class needs for limits of its own.
MIN_GOOD = 30

_FIELDS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "n_bytes": pa.int64(), "zstd_ratio": pa.float64(),
    "chunks": pa.list_(pa.struct({"bytes": pa.int64(), "ratio": pa.float64()})),
}
_DDL = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_bytes long, "
        "zstd_ratio double, chunks array<struct<bytes:long,ratio:double>>")
_VERDICT = ("bad_chunk_share", "in_band")

#: Lowest and highest accepted ratio of each fitted length class.
Limits = dict[int, tuple[float, float]]


def length_class(n_bytes: Column) -> Column:
    """The number of a text's length class; two classes double the length."""
    return F.round(2 * F.log2(F.greatest(n_bytes, F.lit(1)))).cast("int")


def within_band(n_bytes: Column, ratio: Column, limits: Limits | None = None) -> Column:
    """Whether a compression ratio is normal for a text of this length."""
    low, high = F.lit(BANDS[-1][1]), F.lit(BANDS[-1][2])
    for top, least, most in reversed(BANDS[:-1]):
        low, high = F.when(n_bytes <= top, least).otherwise(low), F.when(n_bytes <= top, most).otherwise(high)
    if limits:
        fitted = lambda side: F.create_map(*[F.lit(v) for k, pair in sorted(limits.items()) for v in (k, pair[side])])
        at = length_class(n_bytes)
        low, high = F.coalesce(F.try_element_at(fitted(0), at), low), F.coalesce(F.try_element_at(fitted(1), at), high)
    return ratio.between(low, high)


def repeated_window_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen: dict[tuple, int] = {}
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        first = seen.setdefault(window, i)
        if first != i:
            covered[i:i + 3] = b"\1\1\1"
            covered[first:first + 3] = b"\1\1\1"
    return sum(covered)


def _ratio(raw: bytes, packer: zstandard.ZstdCompressor) -> float:
    return len(raw) / len(packer.compress(raw)) if raw else 0.0


def _measure(raw: bytes, n_chars: int, packer: zstandard.ZstdCompressor) -> tuple:
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    ratio = _ratio(raw, packer)
    chunks = [raw[s:s + CHUNK_BYTES] for s in range(0, len(raw), CHUNK_BYTES)]
    return (
        len(words), n_chars - (len(raw) - len(raw.translate(None, SPACES))), len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_window_words(words), len(raw), ratio,
        [{"bytes": len(c), "ratio": ratio if len(chunks) == 1 else _ratio(c, packer)} for c in chunks],
    )


def compression_profile(texts: pa.Array) -> pa.Array:
    """Word, symbol and repetition counts of each text, and the zstandard ratios of the text and its chunks."""
    packer = zstandard.ZstdCompressor(level=LEVEL)
    lengths = pc.utf8_length(texts).to_pylist()
    rows = [_measure(raw or b"", n or 0, packer) for raw, n in zip(texts.cast(pa.binary()).to_pylist(), lengths)]
    columns = list(zip(*rows)) or [()] * len(_FIELDS)
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, _FIELDS.values())], names=list(_FIELDS))


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of their words, symbols and repetitions, and with the ratios of texts and chunks.

    A null text counts as an empty one, which has no chunks and a ratio of 0.
    Given columns with the names of measures or of the verdict are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in (*_FIELDS, *_VERDICT)]
    profile = F.arrow_udf(compression_profile, _DDL).asNondeterministic()
    measured = docs.select(*kept, profile("text").alias("__profile"))
    return measured.select(*kept, *[F.col(f"__profile.{name}") for name in _FIELDS])


def fit_limits(good: DataFrame) -> Limits:
    """Limits for each length class from the measures of texts known to be good.

    All rows count. Only three percentiles of each class come back, and two
    classes double the length, so there are a few dozen at most. Classes with
    fewer than ``MIN_GOOD`` texts get none.
    """
    spread = F.percentile_approx("zstd_ratio", [0.05, 0.5, 0.95], 10_000).alias("spread")
    classes = good.where("n_words > 0").groupBy(length_class(F.col("n_bytes")).alias("class")).agg(F.count("*").alias("n"), spread)
    limits = {}
    for row in classes.where(F.col("n") >= MIN_GOOD).collect():
        low, middle, high = row["spread"]
        limits[row["class"]] = (middle - SPREAD * (middle - low), middle + SPREAD * (high - middle))
    return limits


def judge_compression(measured: DataFrame, limits: Limits | None = None) -> DataFrame:
    """Measured texts with ``bad_chunk_share`` and ``in_band``: whether a text compresses like prose of its length.

    Length classes without fitted limits keep the wide ones. A text without a word is not in band.
    """
    bad = F.filter("chunks", lambda c: ~within_band(c["bytes"], c["ratio"], limits))
    bad_bytes = F.aggregate(bad, F.lit(0).cast("long"), lambda total, c: total + c["bytes"])
    share = F.when(F.col("n_bytes") > 0, bad_bytes / F.col("n_bytes")).otherwise(0.0)
    normal = (F.col("n_words") > 0) & within_band(F.col("n_bytes"), F.col("zstd_ratio"), limits)
    return measured.withColumn("bad_chunk_share", share).withColumn("in_band", normal & (F.col("bad_chunk_share") <= MAX_BAD_SHARE))


def compression_quality(docs: DataFrame, limits: Limits | None = None) -> DataFrame:
    """``docs`` with their text measures and the verdict on their compression."""
    return judge_compression(text_measures(docs), limits)


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text measures and whether it is kept.

    Texts of fewer than 50 words, and texts where over half the words lie in
    repeated three-word windows, fail whatever their compression says. Limits
    are fitted on the other documents that are labelled as good.
    """
    measured = staged(text_measures(read_table(spark, root, "documents").select("doc_id", "text")).drop("text"), "quality")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    labelled = read_table(spark, root, "labels").where("quality = 1").select("doc_id")
    limits = fit_limits(measured.where(~failed).join(labelled, "doc_id", "left_semi"))
    return judge_compression(measured, limits).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("in_band")).alias("kept"), "zstd_ratio", "bad_chunk_share")
