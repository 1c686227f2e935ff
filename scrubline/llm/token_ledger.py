"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A ledger is a folder of three append-only tables:

* ``counts``: each change's new token count of a document, null if deleted
* ``deltas``: what a batch adds to or takes from every total
* ``commits``: the batches whose rows count, with the attempt that wrote them

A batch of changes is turned into signed rows: the new count of a document is
added under its present source and language, its earlier one taken off where
it was counted before. Totals are sums of deltas, so no batch rereads the
corpus. A batch takes effect with its one row in ``commits``, written last;
rows of attempts that failed are never read, and repeating a committed batch
changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from scrubline.llm.word_tokens import shared_tokenizer
from scrubline.session import materialize

TABLES = {
    "counts": "doc_id long, source string, lang string, version string, n_tokens long, batch long, attempt string",
    "deltas": "source string, lang string, version string, documents long, tokens long, batch long, attempt string",
    "commits": "batch long, attempt string",
}
KEYS = ["source", "lang", "version"]


def count_tokens(text: Column, tokenizer_json: str) -> Column:
    """The number of token ids of every text; a null text has none."""
    worker_tokenizer = shared_tokenizer(SparkSession.active(), tokenizer_json)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = worker_tokenizer()
        for texts in batches:
            texts = texts.cast(pa.binary())
            yield pa.array([len(tokenizer.encode(t.as_py() or b"")) // 4 for t in texts], pa.int64())

    return F.arrow_udf(count, LongType())(text)


def create_ledger(spark: SparkSession, path: str) -> None:
    """Start an empty ledger in a new folder."""
    for table, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{path}/{table}")


def _committed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The rows of a ledger table that belong to committed batches."""
    read = lambda name: spark.read.schema(TABLES[name]).parquet(f"{path}/{name}")
    # Of two runs that committed the same batch at once, one counts.
    valid = read("commits").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return read(table).join(valid, ["batch", "attempt"])


def commit_batch(path: str, batch: int, changes: DataFrame) -> None:
    """Apply one batch of changes to the ledger.

    ``changes`` has the columns ``doc_id``, ``source``, ``lang``, ``version``
    and ``n_tokens``; a null ``n_tokens`` deletes the document's count of that
    version. Batches are numbered upwards. Several rows of one document and
    version in a batch count once, with the largest count. Rows without a
    ``doc_id`` can't be found again: each is added as a new document.
    """
    spark = changes.sparkSession
    commits = spark.read.schema(TABLES["commits"]).parquet(f"{path}/commits")
    last, done = commits.agg(F.max("batch"), F.coalesce(F.bool_or(F.col("batch") == batch), F.lit(False))).first()
    if done:
        return
    if last is not None and batch < last:
        raise ValueError(f"batch {batch} comes after batch {last} was committed")
    attempt = uuid.uuid4().hex
    stamp = (F.lit(batch).cast("long").alias("batch"), F.lit(attempt).alias("attempt"))
    changes = materialize(changes.select("doc_id", *KEYS, F.col("n_tokens").cast("long")))
    latest = F.max(F.struct("n_tokens", "source", "lang")).alias("new")
    named = changes.filter("doc_id is not null").groupBy("doc_id", "version").agg(latest)
    named = named.select("doc_id", "new.source", "new.lang", "version", "new.n_tokens")
    named.select("*", *stamp).write.mode("append").parquet(f"{path}/counts")

    # Another run may be committing this very batch: only batches before it count as earlier.
    before = _committed(spark, path, "counts").filter(F.col("batch") < batch)
    earlier = before.join(named.select("doc_id", "version"), ["doc_id", "version"], "left_semi")
    last = F.max_by(F.struct("source", "lang", "n_tokens"), "batch").alias("old")
    earlier = earlier.groupBy("doc_id", "version").agg(last).select("old.source", "old.lang", "version", "old.n_tokens")
    signed = (
        named.select(*KEYS, "n_tokens", F.lit(1).alias("sign"))
        .unionByName(changes.filter("doc_id is null").select(*KEYS, "n_tokens", F.lit(1).alias("sign")))
        .unionByName(earlier.select(*KEYS, "n_tokens", F.lit(-1).alias("sign")))
        .filter("n_tokens is not null")
    )
    deltas = signed.groupBy(*KEYS).agg(
        F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens")
    )
    deltas.filter("documents != 0 or tokens != 0").select("*", *stamp).write.mode("append").parquet(f"{path}/deltas")
    spark.range(1).select(*stamp).write.mode("append").parquet(f"{path}/commits")


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens of every source, language and tokenizer version in the ledger."""
    totals = _committed(spark, path, "deltas").groupBy(*KEYS)
    return totals.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents > 0")
