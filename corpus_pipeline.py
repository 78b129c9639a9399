"""From raw documents to training tokens, in five stages.

Each stage takes the documents its predecessor kept and returns a DataFrame,
which is written as Parquet and read again for the next stage. All but the last
return the columns of the documents they were given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm import byte_pairs, decontamination, language, near_duplicates, secrets
from civicpulse.llm.staging import staged
from civicpulse.sources.tables import read_table


def _with_given_columns(docs: DataFrame, apply: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``apply`` keeps of ``docs`` and does to ``text``, with all other columns as given.

    ``apply`` sees ``doc_id`` and ``text`` only, so columns that it adds can't replace given ones.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    given = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(None)
    found = apply(docs.select("doc_id", "text", given.alias("__given")))
    return found.select(*[F.col("__given").getField(c).alias(c) if c in others else c for c in docs.columns])


def keep_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter, and those whose language cannot be told."""
    model = language.fit_language_model(docs)
    return _with_given_columns(docs, lambda texts: language.identify_language(texts, model).where("not ambiguous"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _with_given_columns(docs, near_duplicates.first_of_each_group)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    benchmark = read_table(spark, root, "benchmark")
    return _with_given_columns(docs, lambda texts: decontamination.benchmark_hits(texts, benchmark).where("not contaminated"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    masked = secrets.mask_secrets(docs, secrets.train_secret_model(secrets.labelled_strings(docs)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each text, and how many there are."""
    tokenizer = byte_pairs.BytePairs(byte_pairs.load_ranks()).with_frequent_words(docs)
    return tokenizer.encode(docs).drop("text").withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long"))


STAGES = [
    ("language", keep_known_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), f"pipeline-{name}")
    return docs
