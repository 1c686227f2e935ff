"""Near-duplicate documents by MinHash sketches, with every link checked on whole texts.

Two documents are linked if their sets of word shingles have a Jaccard
similarity of ``SIMILARITY`` percent or more; a group is what such links connect.

1. A document's shingle set is sketched by rounds of hashed bin placement: each
   round throws all shingles into the bins, a bin keeps the smallest value of
   the first round that reached it, and late rounds serve one bin each, so every
   bin fills. One round does for a long text, whatever the number of bins.
2. Documents with equal sets become one node.
3. ``BANDS`` bands of ``ROWS`` bins each put nodes into buckets. Nodes of 80 %
   similarity share no bucket with a probability below 1 in 100,000.
4. Each node is compared with the first nodes of some of its buckets. That links
   most groups, with a few comparisons for each node.
5. Where a bucket still holds several groups, each of its nodes outside the
   largest one is compared with all nodes of that group, in blocks of bounded size.
6. The nodes outside are then compared with each other where they share one of their
   rarest shingles. Two sets of 80 % similarity always do, while texts that have only
   a template in common seldom do. So any two nodes that meet in a bucket are linked
   through others, compared, or known to be less alike.
7. In blocks, nodes are first compared by short signatures. Whole sets are only moved
   there for nodes that these find close to another one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubline.llm.components import components
from scrubline.llm.id_filter import marked, may_match, passes, place
from scrubline.llm.shingles import mix, shingle_sets
from scrubline.session import materialize

SIMILARITY = 80
BANDS = 42
ROWS = 6
BINS = BANDS * ROWS

# First nodes of different buckets that a node is compared with to begin with.
FIRSTS = 3
# Nodes of a group that one block of comparisons holds.
BLOCK_NODES = 256
# Nodes that ask in one block.
BLOCK_ASKERS = 4096
# Cells of the rough count of shingles, and the pieces in which tasks add them up.
CELLS = 1 << 18
CELL_SLICES = 256
TEXTS_AT_ONCE = 500
# Bytes in which two signatures agree at least: of pairs of 80 % similarity, one in fifty million has fewer.
LEAST_EQUAL = 165

_EMPTY = np.uint64((1 << 64) - 1)
_VALUE = np.uint64((1 << 44) - 1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The ``BINS`` coordinates of a set of hashed shingles that isn't empty."""
    bins = np.full(BINS, _EMPTY)
    first = 0
    while first < BINS:
        # As many rounds at once as fill all bins more often than not.
        rounds = np.arange(first, min(BINS, first + 1 + 8 * BINS // len(shingles)), dtype=np.uint64)
        hashed = mix(shingles[None, :] + mix(rounds + np.uint64(1))[:, None])
        values = (rounds[:, None] << np.uint64(44)) | (hashed & _VALUE)
        np.minimum.at(bins, ((hashed >> np.uint64(44)) % np.uint64(BINS)).astype(np.int64).reshape(-1), values.reshape(-1))
        first += len(rounds)
        if not (bins == _EMPTY).any():
            return bins
    for i in np.flatnonzero(bins == _EMPTY):
        own = np.array([BINS + i], dtype=np.uint64)
        bins[i] = ((own << np.uint64(44)) | (mix(shingles + mix(own + np.uint64(1))) & _VALUE).min())[0]
    return bins


def band_keys(bins: np.ndarray) -> np.ndarray:
    """One bucket key per band, as signed 64-bit integers."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in bins.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(31) + row)
    return keys.view(np.int64)


def _texts(column: pa.Array) -> Iterator[list[bytes]]:
    """The texts of an Arrow column in small lots; a null text is empty."""
    column = column.cast(pa.binary())
    for at in range(0, len(column), TEXTS_AT_ONCE):
        yield [t or b"" for t in column.slice(at, TEXTS_AT_ONCE).to_pylist()]


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per document its number of shingles, a 128-bit fingerprint of the set, and its band keys."""

    def run(batches: Iterator) -> Iterator:
        for batch in batches:
            sizes, sums, others, keys = [], [], [], []
            for texts in _texts(batch.column("text")):
                for shingles in shingle_sets(texts, width):
                    sizes.append(len(shingles))
                    sums.append(int(shingles.sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0)
                    others.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0)
                    keys.append(band_keys(sketch(shingles)) if len(shingles) else None)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()),
                 pa.array(others, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "sum", "other", "keys"],
            )

    schema = "doc_id long, n_shingles long, sum long, other long, keys array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _shingles(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """The shingle sets of the documents whose id is a ``node`` of ``ids``: ``node``, ``shingles`` and ``signature``.

    A signature has the lowest byte of each coordinate of the set's sketch.
    A filter of fixed size leaves out nearly all other documents right where
    they are read, so no text is shuffled.
    """
    bits = marked(ids)

    def run(batches: Iterator) -> Iterator:
        for batch in batches:
            batch = batch.filter(pa.array(passes(bits, batch.column("place").to_numpy())))
            if not len(batch):
                continue
            at = 0
            for texts in _texts(batch.column("text")):
                sets = shingle_sets(texts, width)
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64))
                short = pa.array([sketch(s).astype(np.uint8).tobytes() if len(s) else bytes(BINS) for s in sets])
                yield pa.record_batch([batch.column("doc_id").slice(at, len(sets)), lists, short], ["node", "shingles", "signature"])
                at += len(sets)

    node = F.col("doc_id").cast("long")
    sets = docs.select(node, "text", place(node).alias("place")).mapInArrow(run, "node long, shingles array<long>, signature binary")
    return sets.join(ids, "node", "left_semi").dropDuplicates(["node"])


def _close_in_blocks(rows: DataFrame) -> DataFrame:
    """Those of ``rows`` whose signature is close to one that they are compared with in their block.

    ``rows``: ``block``, ``asks``, ``node``, ``group`` and ``signature``, which is left out of the result.
    """
    names = ["block", "asks", "node", "group"]

    def run(batches: Iterator) -> Iterator:
        # A block's asked nodes come first.
        block, members, groups, signatures, close = None, [], None, None, None

        def answered() -> list[tuple]:
            return [] if close is None else [(block, False, *members[i][:2]) for i in np.flatnonzero(close)]

        for batch in batches:
            found = []
            for now, asks, node, group, own in zip(*(batch.column(c).to_pylist() for c in [*names, "signature"])):
                if now != block:
                    found.extend(answered())
                    block, members, close = now, [], None
                if not asks:
                    members.append((node, group, own))
                elif members:
                    if close is None:
                        groups = np.array([m[1] for m in members])
                        signatures = np.frombuffer(b"".join(m[2] for m in members), np.uint8).reshape(-1, BINS)
                        close = np.zeros(len(members), dtype=bool)
                    equal = np.count_nonzero(signatures == np.frombuffer(own, np.uint8), axis=1)
                    hits = (equal >= LEAST_EQUAL) & (groups != group)
                    if hits.any():
                        close |= hits
                        found.append((now, True, node, group))
            yield _rows(found)
        yield _rows(answered())

    def _rows(found: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.bool_(), pa.int64(), pa.int64())
        return pa.record_batch([pa.array([x[k] for x in found], t) for k, t in enumerate(types)], names)

    together = rows.repartition("block").sortWithinPartitions("block", "asks")
    return together.select(*names, "signature").mapInArrow(run, "block long, asks boolean, node long, group long")


def _links_in_blocks(rows: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` from each asking node to the other groups in its block, one per group.

    ``rows``: ``block``, ``asks``, ``node``, ``group`` and ``shingles``.
    """

    def joined(members: list) -> tuple:
        nodes, groups, sets = zip(*members)
        sizes = np.array(list(map(len, sets)))
        return nodes, np.array(groups), sizes, np.concatenate(sets), np.cumsum(sizes) - sizes

    def link(asked: tuple, node: int, group: int, shingles: np.ndarray) -> Iterator[tuple[int, int]]:
        nodes, groups, sizes, every, firsts = asked
        at = np.minimum(np.searchsorted(shingles, every), len(shingles) - 1)
        common = np.add.reduceat((shingles[at] == every).astype(np.int64), firsts)
        alike = 100 * common >= SIMILARITY * (sizes + len(shingles) - common)
        hits = np.flatnonzero(alike & (groups != group))
        for hit in hits[np.unique(groups[hits], return_index=True)[1]]:
            yield node, nodes[hit]

    def run(batches: Iterator) -> Iterator:
        # A block's asked nodes come first, so those that ask pass by one at a time.
        block, members, asked = None, [], None
        names = ("block", "asks", "node", "group")
        for batch in batches:
            found = []
            sets = batch.column("shingles")
            for i, (now, asks, node, group) in enumerate(zip(*(batch.column(c).to_pylist() for c in names))):
                if now != block:
                    block, members, asked = now, [], None
                shingles = np.sort(sets[i].values.to_numpy())
                if not asks:
                    members.append((node, group, shingles))
                elif members:
                    asked = asked or joined(members)
                    found.extend(link(asked, node, group, shingles))
            yield pa.record_batch([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    together = rows.repartition("block").sortWithinPartitions("block", "asks")
    return together.select("block", "asks", "node", "group", "shingles").mapInArrow(run, "a long, b long")


def _grouped(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """``nodes`` with the group of each; a node without links is its own group."""
    return nodes.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")


def _in_blocks(asked: DataFrame, askers: DataFrame, sizes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the asking and the asked nodes of every set of comparisons.

    ``asked`` and ``askers`` have the columns ``topic``, ``node`` and ``group``.
    A topic's asked nodes, ``n`` by ``sizes``, and its asking ones are dealt to parts
    of bounded size, and each part of the one kind meets each of the other in a block.
    """
    asking = askers.groupBy("topic").agg(F.count("*").alias("n_asking"))
    sizes = materialize(sizes.join(asking, "topic"))
    n_parts = F.ceil(F.col("n") / BLOCK_NODES)
    n_lots = F.ceil(F.col("n_asking") / BLOCK_ASKERS)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    dealt = lambda n: F.pmod(F.xxhash64("node"), n)
    columns = ["topic", "part", "lot", "asks", "node", "group"]
    held = asked.join(sizes, "topic").select("*", dealt(n_parts).alias("part"), every(n_lots).alias("lot"), F.lit(False).alias("asks"))
    put = askers.join(sizes, "topic").select("*", every(n_parts).alias("part"), dealt(n_lots).alias("lot"), F.lit(True).alias("asks"))
    rows = held.select(columns).unionByName(put.select(columns)).withColumn("block", F.xxhash64("topic", "part", "lot"))
    close = materialize(_close_in_blocks(rows.join(sets.select("node", "signature"), "node")))
    needed = may_match(sets.select("node", "shingles"), "node", close.select("node"))
    return materialize(_links_in_blocks(close.join(needed, "node")))


def _frequencies(sets: DataFrame) -> np.ndarray:
    """About how many sets have a shingle: a count for each of ``CELLS`` lowest bits of shingles."""

    def count(batches: Iterator) -> Iterator:
        cells = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            cells += np.bincount(batch.column("shingles").flatten().to_numpy() & (CELLS - 1), minlength=CELLS)
        slices = [part.tobytes() for part in cells.reshape(CELL_SLICES, -1)]
        yield pa.record_batch([pa.array(np.arange(CELL_SLICES)), pa.array(slices)], ["slice", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(counts.as_py(), dtype=np.int64) for counts in table.column("counts"))
        return pa.table({"slice": table.column("slice").slice(0, 1), "counts": pa.array([total.tobytes()])})

    schema = "slice long, counts binary"
    added = sets.select("shingles").mapInArrow(count, schema).groupBy("slice").applyInArrow(add_up, schema)
    return np.frombuffer(b"".join(row.counts for row in added.orderBy("slice").collect()), dtype=np.int64)


def _rarest(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """``nodes`` once for each of its rarest shingles, the ``topic``.

    Of a set's shingles, in one order for all sets, so many are taken that the others
    are too few for the similarity: two sets that reach it share a shingle taken from both.
    That holds for any order. One by frequency, of which a rough count will do, leaves
    the fewest nodes with a topic in common.
    """
    frequency = _frequencies(sets)

    def take(batches: Iterator) -> Iterator:
        for batch in batches:
            topics = []
            for shingles in batch.column("shingles"):
                found = shingles.values.to_numpy()
                order = np.lexsort((found, frequency[found & (CELLS - 1)]))
                topics.append(found[order[: len(found) - -(-len(found) * SIMILARITY // 100) + 1]])
            owners = np.repeat(batch.column("node").to_numpy(), list(map(len, topics)))
            yield pa.record_batch([pa.array(owners), pa.array(np.concatenate(topics))], ["node", "topic"])

    return sets.select("node", "shingles").mapInArrow(take, "node long, topic long").join(nodes, "node")


def _outside_largest(members: DataFrame, own: DataFrame) -> DataFrame:
    """The nodes of every bucket that aren't in its largest group: ``key``, ``node``, ``group``, ``largest``."""
    met = members.select("key", "node").join(own, "node")
    found = met.groupBy("key", "group").agg(F.count("*").alias("here"))
    mixed = found.groupBy("key").agg(F.max(F.struct("here", "group"))["group"].alias("largest"), F.count("*").alias("groups"))
    return materialize(met.join(mixed.filter("groups > 1"), "key").filter("group != largest").drop("groups"))


def find_groups(docs: DataFrame, width: int = 5) -> DataFrame:
    """Group the near duplicates among documents with the columns ``doc_id`` and ``text``.

    ``width`` is the number of words in a shingle. Returns one row per row:
    ``doc_id``, ``n_shingles`` (the size of the document's set),
    ``component_id`` (the smallest id in its group) and ``kept`` (whether that
    is the document itself). A document without words is alone in its group,
    as is a row without an id, which is kept.
    """
    sketches = materialize(_sketches(docs, width))
    full = sketches.filter("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "sum", "other"]
    classes = materialize(full.groupBy(*same).agg(F.min("doc_id").alias("node")))
    nodes = full.join(classes, [*same]).filter("doc_id = node").select("node", F.explode("keys").alias("key"))
    # Most buckets hold one node. A window finds the others while the keys are moved only once.
    bucket = Window.partitionBy("key")
    met = nodes.select("key", "node", F.min("node").over(bucket).alias("first"), F.max("node").over(bucket).alias("last"))
    members = materialize(met.filter("first < last").select("key", "node", "first").distinct())

    involved = members.select("node").distinct()
    sets = materialize(_shingles(docs.filter("doc_id is not null"), involved, width))

    firsts = F.sort_array(F.collect_set("first"))  # BANDS at most
    pairs = members.filter("node != first").groupBy("node").agg(F.slice(firsts, 1, FIRSTS).alias("firsts"))
    pairs = pairs.select("node", F.explode("firsts").alias("first"))
    ours, theirs = F.col("o.shingles"), F.col("t.shingles")
    common = F.size(F.array_intersect(ours, theirs)).cast("long")
    alike = 100 * common >= SIMILARITY * (F.size(ours).cast("long") + F.size(theirs) - common)
    compared = pairs.join(sets.alias("o"), "node").join(sets.alias("t"), F.col("first") == F.col("t.node"))
    links = materialize(compared.filter(alike).select(F.col("o.node").alias("a"), F.col("first").alias("b")))
    groups = components(links)

    own = materialize(_grouped(involved, groups))
    outside = _outside_largest(members, own)
    askers = outside.select(F.col("largest").alias("topic"), "node", "group").distinct()
    topics = askers.select("topic").distinct()
    asked = own.join(topics, F.col("group") == F.col("topic"))
    more = _in_blocks(asked, askers, asked.groupBy("topic").agg(F.count("*").alias("n")), sets)
    if not more.isEmpty():
        links = links.union(more)
        groups = components(links)

    rest = _grouped(outside.select(F.col("key").alias("topic"), "node"), groups)
    apart = rest.groupBy("topic").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    unlinked = materialize(rest.join(apart.filter("low != high").select("topic"), "topic", "left_semi").select("node", "group").distinct())
    rest = materialize(_rarest(unlinked, sets))
    # Nodes that share one rare shingle mostly share more: of topics with the same nodes, one will do.
    same_nodes = F.bit_xor(F.xxhash64("node")), F.bit_xor(F.xxhash64("node", F.lit(1)))
    apart = rest.groupBy("topic").agg(
        F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"), F.struct(*same_nodes).alias("nodes")
    )
    once = apart.filter("low != high").groupBy("n", "nodes").agg(F.min("topic").alias("topic")).select("topic", "n")
    more = _in_blocks(rest, rest, once, sets)
    if not more.isEmpty():
        groups = components(links.union(more))

    named = classes.join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    result = sketches.join(named, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_firsts(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`find_groups` keeps, one of each id; all rows without an id."""
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    dropped = groups.filter("not kept").select(F.col("doc_id").alias("id")).distinct()
    # The list of dropped ids grows with the corpus, so it is never broadcast.
    left = rows.join(dropped.hint("merge"), "id", "left_anti")
    # Repeated ids are rare; only their rows are moved to be reduced to one.
    repeated = groups.filter("kept and doc_id is not null").groupBy(F.col("doc_id").alias("id")).count()
    repeated = materialize(repeated.filter("count > 1").select("id"))
    if not repeated.isEmpty():
        again = left.join(repeated, "id", "left_semi").dropDuplicates(["id"])
        left = left.join(repeated, "id", "left_anti").unionByName(again)
    return left.select("row.*")
