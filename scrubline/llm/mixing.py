"""Mix documents of several sources to target weights, into shuffled shards.

1. Every source gets a target number of words: its share by weight of the
   whole mix, but at most ``MOST_REPEATS`` times its own size; what a small
   source can't give goes to the others by weight.
2. Each source's documents are dealt into blocks by hash. Whole blocks are
   drawn in a permuted order until the target is met; of the last block only
   the documents up to a cut are taken. A target above the source's size takes
   every document once before any is taken again.
3. The drawn blocks are divided among the output shards by a splitting tree:
   at each node the shards are halved, and how many blocks of each source go to
   the left half is drawn from the multivariate hypergeometric distribution. So
   every shard gets the same number of blocks, in a mix as random as dealing
   out all blocks one by one, but only counts are handled, not documents.
4. Each shard's documents are put in a random order within the shard.

All random choices are hashes of a seed and the data, so a rerun makes the
same mix. Everything is Spark expressions; only tables of sources, blocks and
shards are windowed or broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubline.session import materialize

# Relative weights of the sources in code point order, repeating; a null source comes last.
WEIGHTS = (3, 1, 2)
# Words of the mix as a share of all words, and how often a document may be taken.
MIX_SHARE = 1.5
MOST_REPEATS = 2

BLOCK_WORDS = 500_000
SHARD_WORDS = 8_000_000
WORD_SEPARATORS = "[ \t-\r]+"


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; a null text has none."""
    bare = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.coalesce(bare, F.lit("")) == "", 0).otherwise(F.size(F.split(bare, WORD_SEPARATORS))).cast("long")


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that follows from the given values."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / float(1 << 52)


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per source: its ``source_size``, ``target`` words and number of ``blocks``.

    Raising all targets by weight until the mix is full, sources reach their
    limit in the order of limit over weight; those that never do share the rest.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # From here on one row per source.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), place % len(weights))
    limit = F.col("source_size") * MOST_REPEATS
    ranked = sizes.withColumns({"place": place, "weight": weight, "limit": limit})
    order = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(Window.partitionBy()) * MIX_SHARE - full) / open_weight
    levelled = ranked.withColumn("level", level).withColumn("limited", F.col("limit") / F.col("weight") <= F.col("level"))
    first_open = F.min(F.when(~F.col("limited"), F.struct(F.col("limit") / F.col("weight"), "place", "level")))
    final = first_open.over(Window.partitionBy())["level"]
    target = F.when(F.col("limited"), F.col("limit").cast("double")).otherwise(final * F.col("weight"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("source_size") / BLOCK_WORDS)).cast("long")
    return levelled.select("source", "source_size", target.alias("target"), blocks.alias("blocks"))


def _drawn_blocks(sized: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Every copy of a block that the mix takes: ``source``, ``block``, ``copy`` and ``cut``.

    Of a block the documents whose ``draw`` is at most ``cut`` are taken.
    """
    same_source = sized["source"].eqNullSafe(sources["source"])
    blocked = sized.join(sources, same_source).select(
        sized["source"], "size", "draw", "source_size", "target", F.pmod("spread", "blocks").alias("block")
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    blocks = blocked.groupBy("source", "block", "source_size", "target").agg(F.sum("size").alias("size"))
    blocks = blocks.withColumn("whole", whole)
    by_draw = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "block"), "block")
    before = F.sum("size").over(by_draw) - F.col("size")
    rest = F.col("target") - F.col("whole") * F.col("source_size") - before
    # Words still to be taken when the block's turn comes.
    blocks = materialize(blocks.withColumn("rest", rest).drop("source_size", "target"))
    everything = F.lit((1 << 63) - 1)
    copies = (F.col("whole") + (F.col("rest") >= F.col("size")).cast("int")).cast("int")
    numbers = F.explode(F.sequence(F.lit(0), copies)).alias("copy")
    full = blocks.select("source", "block", numbers, everything.alias("cut")).filter("copy > 0")
    last = blocks.filter("rest > 0 and rest < size").select("source", "block", "whole", "rest")
    inside = blocked.alias("d").join(
        last.alias("b"), F.expr("d.source <=> b.source and d.block = b.block")
    ).select("b.*", "d.size", "d.draw")
    taken = F.sum("size").over(Window.partitionBy("source", "block").orderBy("draw"))
    # A document goes in if that brings the total nearer to the target.
    chosen = inside.withColumn("taken", taken).filter(F.col("taken") - F.col("size") / 2 <= F.col("rest"))
    part = chosen.groupBy("source", "block", "whole").agg(F.max("draw").alias("cut"))
    return full.unionByName(part.select("source", "block", (F.col("whole") + 1).cast("int").alias("copy"), "cut"))


def _split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Divide each source's number of blocks among the shards: ``shard``, ``source``, ``blocks``."""
    total = F.aggregate("quota", F.lit(0).cast("long"), lambda a, q: a + q["blocks"])
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("source", "blocks"))).alias("quota")).select(
        F.lit(0).alias("first"), F.lit(shards).alias("last"), "quota"
    )
    width = shards
    while width > 1:
        width = -(-width // 2)
        middle = F.ceil((F.col("first") + F.col("last")) / 2).cast("int")
        share = (F.col("middle") - F.col("first")) / (F.col("last") - F.col("first"))
        nodes = nodes.withColumn("middle", middle).withColumn("room", F.round(total * share).cast("long"))

        # Blocks left to deal out and room left on the left side, before and after one block.
        def deal(state: Column, source: Column, i: Column) -> Column:
            goes_left = _uniform(F.lit(seed), F.col("first"), F.col("last"), source, i) * state["left"] < state["room"]
            return F.struct(
                (state["left"] - 1).alias("left"),
                (state["room"] - goes_left.cast("long")).alias("room"),
            )

        def deal_source(state: Column, quota: Column) -> Column:
            now = F.struct(state["left"].alias("left"), state["room"].alias("room"))
            after = F.aggregate(
                F.sequence(F.lit(1).cast("long"), quota["blocks"]), now, lambda s, i: deal(s, quota["source"], i)
            )
            got = F.struct(quota["source"].alias("source"), (state["room"] - after["room"]).alias("blocks"))
            return F.struct(
                after["left"].alias("left"), after["room"].alias("room"), F.concat(state["got"], F.array(got)).alias("got")
            )

        none = F.filter("quota", lambda q: F.lit(False))
        start = F.struct(total.alias("left"), F.col("room").alias("room"), none.alias("got"))
        nodes = nodes.withColumn("go_left", F.aggregate("quota", start, deal_source)["got"])
        kept = F.zip_with(
            "quota", "go_left", lambda q, g: F.struct(q["source"].alias("source"), (q["blocks"] - g["blocks"]).alias("blocks"))
        )
        some = lambda quota: F.filter(quota, lambda q: q["blocks"] > 0)
        left = F.struct("first", F.col("middle").alias("last"), some(F.col("go_left")).alias("quota"))
        right = F.struct(F.col("middle").alias("first"), "last", some(kept).alias("quota"))
        whole = F.struct("first", "last", "quota")
        halves = F.when(F.col("last") - F.col("first") > 1, F.array(left, right)).otherwise(F.array(whole))
        nodes = materialize(nodes.select(F.explode(halves).alias("n")).select("n.*"))
    return nodes.select(F.col("first").alias("shard"), F.explode("quota").alias("q")).select("shard", "q.*")


def plan_mix(docs: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Decide for every row of ``docs`` how often and into which shards the mix takes it.

    Returns one row for each row, with these columns:

    * ``row``: the row as it was
    * ``size``: its words
    * ``source_size``, ``target``: its source's words, in all and in the mix
    * ``shards``: the shard of every copy that the mix takes, perhaps none

    Rows without a source form a source of their own. Equal rows are treated alike.
    """
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.col("source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        F.xxhash64(F.lit(seed + 1), "doc_id", "text").alias("spread"),
    )
    sized = materialize(keyed.select("source", "size", "draw", "spread"))
    sources = materialize(source_targets(sized, weights))
    drawn = materialize(_drawn_blocks(sized, sources, seed))
    words = sources.agg(F.sum("target")).first()[0] or 0
    shards = max(1, round(words / SHARD_WORDS))
    quotas = _split_quotas(drawn.groupBy("source").agg(F.count("*").alias("blocks")), shards, seed)
    # The n-th drawn block of a source, in yet another order, goes to the shard that holds its n-th place.
    by_shard = Window.partitionBy("source").orderBy("shard")
    end = F.sum("blocks").over(by_shard)
    places = quotas.withColumn("end", end).select(
        "source", "shard", F.explode(F.sequence(F.col("end") - F.col("blocks") + 1, "end")).alias("place")
    )
    in_turn = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "copy", "block"), "copy", "block")
    dealt = drawn.withColumn("place", F.row_number().over(in_turn).cast("long")).alias("d")
    dealt = dealt.join(places.alias("p"), F.expr("d.source <=> p.source and d.place = p.place"))
    copies = F.collect_list(F.struct("d.cut", "p.shard"))  # a block is taken MOST_REPEATS times at most
    plan = dealt.groupBy("d.source", "d.block").agg(copies.alias("copies"))
    sourced = keyed.alias("k").join(sources.alias("s"), F.expr("k.source <=> s.source")).select(
        "k.row", "k.source", "size", "draw", "source_size", "target", F.pmod("spread", "blocks").alias("block")
    )
    taken = F.filter("copies", lambda c: F.col("draw") <= c["cut"])
    return sourced.alias("k").join(plan.alias("p"), F.expr("k.source <=> p.source and k.block = p.block"), "left").select(
        "row",
        "size",
        "source_size",
        "target",
        F.coalesce(F.transform(taken, lambda c: c["shard"]), F.array().cast("array<int>")).alias("shards"),
    )


def mixed_documents(plan: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: every copy of every row taken, one partition per shard, shuffled within it."""
    copies = plan.select("row", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64(F.lit(seed), "copy", "row")
    ordered = copies.withColumn("order", order).repartitionByRange("shard").sortWithinPartitions("shard", "order")
    return ordered.select("row.*")
