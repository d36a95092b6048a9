"""Connected components of a graph of links, however large or hot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.tables import discard, stored


def link_components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (src, dst) its ``component``: the smallest node
    that links lead to. Returns node and component.

    Each round a node takes the smallest label among its neighbours' and then the
    label of that label, so a chain of n nodes needs about log n rounds."""
    both = stored(links.select("src", "dst").union(links.select("dst", "src")).distinct(), "links")
    known = labels = stored(both.groupBy(F.col("src").alias("node")).agg(F.least(F.min("src"), F.min("dst")).alias("label")), "labels")
    while True:
        near = both.join(labels.toDF("dst", "near"), "dst").groupBy(F.col("src").alias("node")).agg(F.min("near").alias("near"))
        least = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("next"))
        jumped = least.join(labels.toDF("next", "beyond"), "next").select(
            "node", F.least("next", "beyond").alias("next"), (F.least("next", "beyond") < F.col("label")).alias("moved")
        )
        moved = stored(jumped, "labels")
        discard(known)
        if moved.filter("moved").isEmpty():
            discard(both)
            return moved.select("node", F.col("next").alias("component"))
        known, labels = moved, moved.select("node", F.col("next").alias("label"))
