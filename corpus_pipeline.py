"""Prepare a text corpus for training: filter, deduplicate, mix and tokenize documents.

Every stage is a function of the session, the documents so far and the folder
with the other tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm import bpe, mixing, near_duplicates, perplexity, quality_rules
from scrubline.llm.queries import read, tokenizer
from scrubline.session import scratch_path


def keep_trusted_style(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a language model of trusted text finds too unlikely."""
    trusted = read(spark, folder, "labels").filter("quality = 1").select("doc_id")
    return perplexity.classify(docs, trusted).filter("kept").select("row.*")


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove poor lines, and documents that are little else."""
    kept = quality_rules.clean_lines(docs).filter("kept")
    texts = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast("long")}
    return kept.select(*(texts.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    groups = near_duplicates.find_groups(docs)
    return near_duplicates.keep_firsts(docs, groups)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of each source by weight, some twice, and shuffle them into shards."""
    return mixing.mixed_documents(mixing.plan_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, and whether they decode to its text."""
    spec = tokenizer("byte_bpe_50k.json")
    encoded = docs.select("doc_id", "source", "lang", "text", bpe.encode_text(F.col("text"), spec).alias("ids"))
    same = bpe.decode_ids(F.col("ids"), spec) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "source", "lang", "ids", F.size("ids").alias("n_tokens"), same.alias("decodes"))


STAGES = [
    ("quality classifier", keep_trusted_style),
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Put the documents in ``folder`` through all stages; each one's result is written and read again."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
