"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.scratch import Scratch


def connected_components(scratch: Scratch, edges: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``edges`` (``a, b``): the label is the
    smallest node of its component.

    Each pass takes the smallest label among a node's neighbours and then the
    label of that label, so the number of passes grows with the logarithm of
    the longest path.  Every pass is a written table.
    """
    both = scratch.write(edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                         .filter("a <> b").distinct(), "edges")
    labels = scratch.write(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
                           .select("node", F.least("node", "label").alias("label")), "labels-0")
    step = 0
    while True:
        step += 1
        near = (both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("near")), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near")))
        hooked = labels.join(near, "node").select("node", F.col("label").alias("old"),
                                                  F.least("label", "near").alias("up"))
        jump = labels.select(F.col("node").alias("up"), F.col("label").alias("further"))
        name = f"labels-{step}"
        moved = scratch.write(hooked.join(jump, "up").select(
            "node", F.least("up", "further").alias("label"), (F.least("up", "further") < F.col("old")).alias("moved")), name)
        scratch.drop(f"labels-{step - 1}")
        labels = moved.select("node", "label")
        if moved.filter("moved").isEmpty():
            return labels
