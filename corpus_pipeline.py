"""Prepares the documents of a corpus for training: filter, deduplicate, mix and encode.

Each stage is a function of (spark, docs, base_dir) that takes the documents its predecessor kept.
All stages but the last return the columns of `documents`; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.bpe import default_tokenizer_file, encode_documents
from loanlens.llm.common import documents, stored
from loanlens.llm.host_rules import keep_good_documents
from loanlens.llm.line_dedup import without_repeated_lines
from loanlens.llm.mixing import mix_documents
from loanlens.llm.near_dedup import one_of_each_group


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that fail the rules, or whose host fails them too often, go."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Lines that several documents share stay in the first of them only."""
    return without_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays; they share 80% of their five-word shingles."""
    return one_of_each_group(docs, width=5)


def source_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents are repeated or left out so that sources reach their target weights."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """`doc_id`, `source`, number of tokens and token ids (little-endian, 4 bytes each)."""
    encoded, name = encode_documents(docs, default_tokenizer_file(), keep=["doc_id", "source"])
    ids = F.col(name)["ids"]
    return encoded.select("doc_id", "source", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), ids.alias("token_ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("encode", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over `documents`; each result is written as Parquet before the next stage reads it."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
