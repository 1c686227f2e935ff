"""Ready-to-run corpus jobs over the tables of one folder.

Each takes the session and the folder that holds ``documents.parquet`` and the
other text tables, and returns a digest of what its operator made.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm import (
    bpe, centroids, collocations, html_text, mixing, near_duplicates, nearest, quality_rules, sharding,
)
from scrubline.llm import token_files as files
from scrubline.llm import token_ledger as ledger
from scrubline.session import materialize, scratch_path

END_OF_DOCUMENT = 2
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, by default from the folder in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document is in, by shingles of two words."""
    return near_duplicates.find_groups(read(spark, folder, "documents"), width=2)


def cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What the line rules find in each document, and whether they keep it."""
    found = quality_rules.clean_lines(read(spark, folder, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines_removed"]
    return found.select("row.doc_id", *counts, F.length("cleaned").alias("cleaned_chars"), "base_failed", "kept")


def token_counts(spark: SparkSession, folder: str, version: str = "word_bpe_49k") -> DataFrame:
    """The token count of every document, as the token ledger takes changes."""
    n_tokens = ledger.count_tokens(F.col("text"), tokenizer(f"{version}.json"))
    docs = read(spark, folder, "documents")
    return docs.select("doc_id", "source", "lang", F.lit(version).alias("version"), n_tokens.alias("n_tokens"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the corpus's token files, and a checksum of its ids, read from the files."""
    path = scratch_path(spark, "token-files")
    files.write_token_files(read(spark, folder, "documents"), path, tokenizer("word_bpe_49k.json"), END_OF_DOCUMENT)
    return files.read_token_files(spark, path)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    spec = tokenizer("byte_bpe_50k.json")
    encoded = read(spark, folder, "documents").select("doc_id", bpe.encode_text(F.col("text"), spec).alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe.decode_ids(F.col("ids"), spec).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best partners of every hundredth vector among all others."""
    vectors = read(spark, folder, "embeddings").select("vec_id", nearest.whole_numbers(F.col("embedding")).alias("vector"))
    return nearest.nearest(vectors, F.col("vec_id") % 100 == 0, k=10)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_text.extract_text(read(spark, folder, "pages"))
    return texts.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, read from the shards' files."""
    placed = sharding.place(read(spark, folder, "documents"), F.col("doc_id"), SHARDS, otherwise=F.col("text"))
    path = scratch_path(spark, "shards")
    name = sharding.write_shards(placed, path, files_per_shard=1)
    return spark.read.parquet(path).select("doc_id", F.col(name).alias("shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes, and into which shards."""
    plan = mixing.plan_mix(read(spark, folder, "documents"))
    taken = F.col("size") * F.size("shards")
    return plan.select("row.doc_id", "size", "source_size", "target", taken.alias("taken"), "shards")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector of 64 components, with how far vectors lie from their centroids."""
    embeddings = read(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", centroids.whole_vectors(F.col("embedding"), length=64).alias("vector"))
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    assigned, centres = centroids.cluster(vectors, first=drawn, k=16, rounds=3)
    assigned = materialize(assigned)
    spread = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    # One row per cluster.
    sums = spark.createDataFrame(
        [(c, spread.get(c, 0), sum(spread.values()), ",".join(map(str, centre))) for c, centre in enumerate(centres)],
        "cluster int, cluster_inertia long, inertia long, centroid string",
    )
    sums = sums.withColumn("centroid_sha256", F.sha2("centroid", 256)).drop("centroid")
    joined = assigned.join(F.broadcast(sums), "cluster")
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    found = collocations.find_phrases(read(spark, folder, "documents"), least=30)
    return collocations.best_phrases(found, most=2000)
