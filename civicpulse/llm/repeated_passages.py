"""Substring dedup by sliding spans of sentences.

The shortest long enough runs of sentences from and up to each sentence are
hashed, and hashes are joined over the whole corpus. Sentences covered by a span that an earlier text already has are
removed, so each repeated passage stays once, where it comes first.
"""

from __future__ import annotations

import re
import unicodedata
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.staging import staged
from civicpulse.sources.tables import read_table

#: A span runs over at least so many sentences and words.
SPAN_SENTENCES = 2
SPAN_WORDS = 20

#: A sentence of more words is cut into pieces; each ``CUT_WORDS`` words in a row have at least one cut.
SENTENCE_WORDS = 50
CUT_WORDS = 15

#: Full stops, exclamation and question marks of all scripts, Devanagari, Arabic, Chinese and Ethiopic ones among them.
_ENDS = ".!?\u0589\u061d-\u061f\u06d4\u0700-\u0702\u0964\u0965\u1362\u1367\u1368\u104a\u104b\u17d4\u17d5\u203c\u203d\u2047-\u2049\u3002\ufe52\ufe56\ufe57\uff01\uff0e\uff1f\uff61"
#: Letters of scripts without spaces between words: each is compared as a word, but two of the first or four of the second count as one.
_SHORT_WORDS = "\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"  # Chinese, Japanese
_LONG_WORDS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"  # Thai, Lao, Burmese, Khmer
#: Vowel signs and other marks, which are parts of words in Hindi, Arabic and many more scripts.
_MARKS = "".join(c for c in map(chr, range(0x300, 0xfe30)) if unicodedata.category(c) in ("Mn", "Mc"))

SENTENCE = re.compile(rf"[^{_ENDS}\n]*(?:[{_ENDS}]+\s*|\n\s*|$)")
WORD = re.compile(rf"[{_SHORT_WORDS}{_LONG_WORDS}][{_MARKS}]*|(?:[^\W{_SHORT_WORDS}{_LONG_WORDS}]+|[{_MARKS}]+)+")
#: Finds the same words faster in texts without any such letter or mark.
PLAIN_WORD, NOT_PLAIN = re.compile(r"\w+"), re.compile(rf"[{_SHORT_WORDS}{_LONG_WORDS}{_MARKS}\u0130]")  # lower case of the last has a mark
SHORT_WORD, LONG_WORD = (re.compile(rf"(?<!\S)[{letters}]") for letters in (_SHORT_WORDS, _LONG_WORDS))


def _length(words: str) -> float:
    """How many words a sentence counts as."""
    count = words.count(" ") + 1 if words else 0
    return count if words.isascii() or not NOT_PLAIN.search(words) else count - len(SHORT_WORD.findall(words)) / 2 - len(LONG_WORD.findall(words)) * 3 / 4


def _cuts(words: list[str]) -> list[int]:
    """Words after which an overlong sentence is cut: those with the smallest hash of any ``CUT_WORDS`` words in a row.

    A cut depends on no word farther away than that, so equal passages are cut
    alike inside whatever stands around them.
    """
    codes = [xxhash.xxh64_intdigest(w) for w in words]
    found, least = [], 0
    for end, code in enumerate(codes):
        start = end - CUT_WORDS + 1
        if least < start:
            least = min(range(end, start - 1, -1), key=codes.__getitem__)
        elif code <= codes[least]:
            least = end
        if start >= 0 and found[-1:] != [least]:
            found.append(least)
    return [i for i in found if i < len(words) - 1]


def sentences(text: str) -> list[tuple[int, int, str]]:
    """Start, end and normalised words of each sentence, or of each piece of an overlong one.

    Text between words belongs to the sentence before.
    """
    found: list[tuple[int, int, str]] = []
    word = PLAIN_WORD if text.isascii() or not NOT_PLAIN.search(text) else WORD
    for m in SENTENCE.finditer(text):
        words = word.findall(m[0].lower())
        if len(words) > SENTENCE_WORDS:
            matches = list(word.finditer(text, m.start(), m.end()))
            words, places = [w[0].lower() for w in matches], [w.start() for w in matches]
            first, start = 0, m.start()
            for last in [*_cuts(words), len(words) - 1]:
                end = places[last + 1] if last + 1 < len(words) else m.end()
                found.append((start, end, " ".join(words[first:last + 1])))
                first, start = last + 1, end
        elif words or not found:
            found.append((m.start(), m.end(), " ".join(words)))
        else:
            found[-1] = (found[-1][0], m.end(), found[-1][2])
    return found


def spans(text: str) -> list[tuple[int, int, int]]:
    """Hash, first sentence and number of sentences of the shortest long enough spans from and up to each sentence.

    Together they cover every sentence of a passage that is long enough, and
    they depend on nothing outside it.
    """
    parts = [s[2] for s in sentences(text)]
    before = [0, *accumulate(map(_length, parts))]
    places, end = set(), 0
    for start in range(len(parts)):
        end = max(end, start + SPAN_SENTENCES)
        while end <= len(parts) and before[end] - before[start] < SPAN_WORDS:
            end += 1
        if end > len(parts):
            break
        places.add((start, end))
    start = 0
    for end in range(SPAN_SENTENCES, len(parts) + 1):
        while start < end - SPAN_SENTENCES and before[end] - before[start + 1] >= SPAN_WORDS:
            start += 1
        if before[end] - before[start] >= SPAN_WORDS:
            places.add((start, end))
    found = []
    for start, end in sorted(places):
        code = xxhash.xxh64_intdigest(" ".join(parts[start:end]))
        found.append((code - (1 << 64) if code >> 63 else code, start, end - start))
    return found


def _hashed(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts.to_pylist():
        seen: set[int] = set()
        row = []
        for code, start, count in spans(text or ""):
            row.append({"span": code, "at": start, "size": count, "again": code in seen})
            seen.add(code)
        rows.append(row)
    return pa.array(rows, pa.list_(pa.struct({"span": pa.int64(), "at": pa.int32(), "size": pa.int32(), "again": pa.bool_()})))


def _without(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    rows = []
    for text, places in zip(texts.to_pylist(), repeated.to_pylist()):
        if not places:
            rows.append({"text": text, "removed": []})
            continue
        dropped = {i for p in places for i in range(p["at"], p["at"] + p["size"])}
        kept, removed = [], []
        for i, (start, end, _) in enumerate(sentences(text)):
            if i not in dropped:
                kept.append(text[start:end])
            elif removed and removed[-1]["end"] == start:
                removed[-1]["end"] = end
            else:
                removed.append({"start": start, "end": end})
        rows.append({"text": "".join(kept), "removed": removed})
    return pa.array(rows, pa.struct({"text": pa.string(), "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))}))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without passages that an earlier row has, and with ``removed``, their places in the old ``text``.

    Rows count in the order in which the input is read. A passage repeated
    inside one text goes as well. Case and punctuation are ignored in
    comparisons. Every row stays, if need be with an empty text; null texts
    stay null.
    """
    kept = [c for c in docs.columns if c.lower() != "removed"]
    numbered = staged(docs.select(*kept, F.monotonically_increasing_id().alias("__row")), "passage-input")
    hashed = staged(
        numbered.select("__row", F.explode(F.arrow_udf(_hashed, "array<struct<span:long,at:int,size:int,again:boolean>>")("text")).alias("s"))
        .select("__row", "s.*"), "passage-spans")
    shared = staged(
        hashed.groupBy("span").agg(F.min("__row").alias("first_row"), F.max("__row").alias("last_row"))
        .where("first_row < last_row").select("span", "first_row"), "shared-spans")
    later = hashed.join(shared, "span").where("__row > first_row").select("__row", "at", "size")
    repeated = (
        later.unionByName(hashed.where("again").select("__row", "at", "size"))
        .groupBy("__row").agg(F.collect_set(F.struct("at", "size")).alias("__places"))  # at most two for each of the text's sentences
    )
    clean = F.arrow_udf(_without, "text string, removed array<struct<start:int,end:int>>").asNondeterministic()
    cleaned = numbered.join(repeated, "__row", "left").withColumn("__clean", clean("text", "__places"))
    return cleaned.select(*[F.col("__clean.text") if c == "text" else F.col(c) for c in kept], F.col("__clean.removed"))


def document_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that earlier documents have, and where these stood."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).withColumn("n_removed", F.size("removed").cast("long"))
