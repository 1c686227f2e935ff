"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.session import materialize


def components(links: DataFrame) -> DataFrame:
    """For every node in ``links`` (columns ``a`` and ``b``) the smallest node that it is linked to.

    Returns ``node`` and ``component``. Each pass gives a node the smallest
    label among its neighbours, then the label of that label, so chains shrink
    by half or more; passes go on until nothing changes.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("label")))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        moved = labels.join(near, F.col("node") == F.col("a")).select(
            "node", "label", F.least("label", "near").alias("next")
        )
        heads = labels.select(F.col("node").alias("head"), F.col("label").alias("head_label"))
        jumped = moved.join(heads, F.col("next") == F.col("head")).select(
            "node", "label", F.least("next", "head_label").alias("next")
        )
        jumped = materialize(jumped)
        labels = jumped.select("node", F.col("next").alias("label"))
        if jumped.filter("next != label").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
