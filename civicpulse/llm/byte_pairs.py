"""Byte-level BPE encoding and decoding, with merges folded by higher-order functions.

A text is split into words, and each word's bytes are merged pair by pair, the
pair of lowest rank first. The merges are a fold in the plan: a word is an
array of byte ids at first, and the ranks are a literal map. Finished words are
strings with one character per id.

Most words of a corpus are among its frequent ones. The distinct frequent words
are folded once and handed to the executors, which look them up while they
split the texts; every other word is folded where it stands. The result is the
same for every choice of frequent words.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.staging import sampled, staged
from civicpulse.sources.tables import read_table

#: Letters, contractions, digits or other signs, then white space; all but contractions may have a space before them.
#: Letters stand first, as most words are such and no other part can begin like them.
WORD_PATTERN = r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Documents from which frequent words are taken, and the number of words kept.
SAMPLE_DOCS = 20_000
FREQUENT_WORDS = 300_000

#: A prime above all ids, so that pairs in one bucket differ in their right part.
_BUCKETS = 65_537
#: No token and no rank; ids are smaller.
_NONE = 0xFFFF
#: Ids are held as characters of UTF-16, in which larger numbers stand for halves of characters.
_MOST_IDS = 0xD800
#: Longest description of a plan that Spark keeps for each run. The rank map alone would fill megabytes in each.
_PLAN_TEXT = 50_000


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file of the driver: base64 text and a number in each line.

    By default the multilingual vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, file.read_text().splitlines())}


@dataclass(frozen=True)
class BytePairs:
    """A vocabulary: the bytes of each token id, and ids as characters for words already merged."""

    ranks: dict[bytes, int]
    frequent: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if max(self.ranks.values(), default=0) >= _MOST_IDS:
            raise ValueError(f"token ids must be smaller than {_MOST_IDS}")

    def _rank_map(self) -> Column:
        """The ranks of all mergeable pairs as a literal.

        Pairs are dealt into buckets, and each bucket has an offset at which its
        pairs collide with no others: (left, right) stands in ``pairs`` at
        ``offsets[bucket] + right``, as a number of its rank and both parts.
        """
        buckets: dict[int, list[tuple[int, int, int]]] = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    buckets.setdefault((left << 16 | right) % _BUCKETS, []).append((left, right, rank))
        slots = 3 * sum(map(len, buckets.values())) // 2 + 1
        offsets, pairs = [0] * _BUCKETS, [-1] * (slots + _NONE + 1)
        draw = Random(1)
        for bucket, found in sorted(buckets.items(), key=lambda b: -len(b[1])):
            offset = 0
            while any(pairs[offset + right] >= 0 for _, right, _ in found):
                offset = draw.randrange(slots)
            offsets[bucket] = offset
            for left, right, rank in found:
                pairs[offset + right] = rank << 32 | left << 16 | right
        literal = json.dumps({"offsets": offsets, "pairs": pairs})
        return F.from_json(F.lit(literal), "offsets array<int>, pairs array<long>")

    def merged(self, words: Column) -> Column:
        """Each word of an array, given as the ids of its bytes, merged while any pair of neighbours has a rank.

        The fold's state has a number for each pair of neighbours: its rank,
        then its left and its right part, so that the smallest number is the
        pair to merge next. A merge changes only the pairs beside it. The
        state's ends are pairs with nothing, which have no rank.
        """
        def having(value: Column, pairs: Column, body: Callable[[Column, Column], Column]) -> Column:
            # Computes the value once. A fold hands its state on as it is, while a transform would copy the array it returns.
            return F.aggregate(F.array(value), pairs, body)

        def fold(word: Column, known: Column) -> Column:
            def ranked(parts: Column) -> Column:
                slot = F.get(known["offsets"], (parts % _BUCKETS).cast("int")) + parts.bitwiseAND(_NONE).cast("int")
                found = F.get(known["pairs"], slot)
                return F.when(found.bitwiseAND((1 << 32) - 1) == parts, found).otherwise(parts.bitwiseOR(_NONE << 32))

            def merge(pairs: Column, at: Column, best: Column) -> Column:
                token = F.shiftright(best, 32)
                before = F.get(pairs, at - 2).bitwiseAND(_NONE << 16).bitwiseOR(token)
                after = F.shiftleft(token, 16).bitwiseOR(F.get(pairs, at).bitwiseAND(_NONE))
                return F.flatten(F.array(
                    F.slice(pairs, 1, at - 2), F.transform(F.array(before, after), ranked), F.slice(pairs, at + 2, F.size(pairs))))

            def step(pairs: Column, _: Column) -> Column:
                return having(F.array_min(pairs), pairs, lambda pairs, best: F.when(best >= _NONE << 32, pairs).otherwise(
                    having(F.array_position(pairs, best).cast("int"), pairs, lambda pairs, at: merge(pairs, at, best))))

            nothing = F.array(F.lit(_NONE))
            neighbours = F.zip_with(F.concat(nothing, word), F.concat(word, nothing), lambda a, b: F.shiftleft(a.cast("long"), 16) + b)
            # Four hexadecimal digits for each id are one character of UTF-16.
            digits = lambda found: F.substring(F.hex(F.shiftright(found, 16).bitwiseAND(_NONE) + _NONE + 1), 2, 4)
            ids = lambda pairs: F.array_join(F.transform(F.slice(pairs, 2, F.size(pairs)), digits), "")
            return F.aggregate(word, F.transform(neighbours, ranked), step, lambda pairs: F.decode(F.unhex(ids(pairs)), "UTF-16BE"))

        return F.get(F.transform(F.array(self._rank_map()), lambda known: F.transform(words, lambda word: fold(word, known))), F.lit(0))

    def _spell(self) -> Callable[[list[str]], pa.Array]:
        """A function that gives the token ids of each word's bytes."""
        ids = np.array([self.ranks[bytes([byte])] for byte in range(256)], np.int32)

        def spell(words: list[str]) -> pa.Array:
            encoded = [word.encode() for word in words]
            ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids[np.frombuffer(b"".join(encoded), np.uint8)]))

        return spell

    def with_frequent_words(self, docs: DataFrame, sample_docs: int = SAMPLE_DOCS, words: int = FREQUENT_WORDS) -> BytePairs:
        """The same vocabulary, with frequent words merged in advance.

        At most ``words`` distinct words are kept, the most frequent in a random
        sample of about ``sample_docs`` documents. They save time and change no result.
        """
        split = F.arrow_udf(_split_words, "array<string>")
        counted = (
            sampled(docs.select("text"), sample_docs).select(F.explode(split("text")).alias("word"))
            .groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(words)
        )
        _shorten_plan_texts(docs.sparkSession)
        spell = self._spell()
        byte_ids = F.arrow_udf(lambda words: spell(words.to_pylist()), "array<int>")
        spelled = counted.repartition(24).select("word", byte_ids("word").alias("bytes"))
        found = spelled.select("word", F.get(self.merged(F.array("bytes")), F.lit(0)).alias("ids")).toArrow()
        return BytePairs(self.ranks, dict(zip(found["word"].to_pylist(), found["ids"].to_pylist())))

    def encode(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``tokens``: the ids of ``text`` as little-endian unsigned 32-bit numbers, as training reads them.

        No special tokens are added or recognised. A null or empty text has no tokens.
        An empty table gives no rows.
        """
        _shorten_plan_texts(docs.sparkSession)
        known, spell = self.frequent, self._spell()

        def look_up(texts: pa.Array) -> pa.Array:
            rows, spelled, ends = [], [], [0]
            for text in texts.to_pylist():
                merged, at = [], 0
                found = regex.findall(WORD_PATTERN, text or "")
                ids = list(map(known.get, found))
                if None in ids:
                    for i, token in enumerate(ids):
                        if token is None:
                            merged.append("".join(ids[at:i]))
                            spelled.append(found[i])
                            at = i + 1
                rows.append([*merged, "".join(ids[at:])])
                ends.append(len(spelled))
            others = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spell(spelled))
            return pa.StructArray.from_arrays([pa.array(rows, pa.list_(pa.string())), others], ["merged", "others"])

        kept = [c for c in docs.columns if c.lower() != "tokens"]
        looked_up = F.arrow_udf(look_up, "merged array<string>, others array<array<int>>").asNondeterministic()
        split = docs.select(*kept, looked_up("text").alias("__words"))
        in_order = F.zip_with("__words.merged", self.merged(F.col("__words.others")), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
        characters = F.array_join(in_order, "")
        # An id fills two bytes of UTF-16; a zero after each makes it four.
        four_bytes = F.encode(F.regexp_replace(characters, "(?s).", "$0\0"), "UTF-16LE")
        return split.select(*kept, four_bytes.alias("tokens"))

    def decode(self, tokens: Column) -> Column:
        """The bytes of packed token ids, joined from the pieces of each id."""
        pieces = {rank: token for token, rank in self.ranks.items()}

        def join(packed: pa.Array) -> pa.Array:
            return pa.array([b"".join(map(pieces.__getitem__, np.frombuffer(p, "<u4").tolist())) for p in packed.to_pylist()], pa.binary())

        return F.arrow_udf(join, "binary")(tokens)


def _shorten_plan_texts(spark: SparkSession) -> None:
    """Keep the rank map out of the plan descriptions that the session stores."""
    spark.conf.set("spark.sql.maxPlanStringLength", _PLAN_TEXT)


def _split_words(texts: pa.Array) -> pa.Array:
    return pa.array([regex.findall(WORD_PATTERN, text or "") for text in texts.to_pylist()], pa.list_(pa.string()))


def document_tokens_job(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their token ids and of the text decoded from these."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    tokenizer = BytePairs(load_ranks(ranks_path)).with_frequent_words(docs)
    # Written first, so that the tasks which decode need no second Python worker beside the encoder's.
    encoded = staged(tokenizer.encode(docs).drop("text"), "tokens")
    return encoded.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("tokens")), 256).alias("decoded_sha256"))
