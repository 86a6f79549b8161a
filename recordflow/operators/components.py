"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.session import new_run_dir
from recordflow.sinks.tables import materialize


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's neighbours (the larger ones, or the smaller ones and itself) on its smallest neighbour."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b") if larger else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    hung = both.join(least, "a")
    if larger:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    own = least.select("a", F.col("m").alias("b"))
    return hung.select(F.col("b").alias("a"), F.col("m").alias("b")).union(own).where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest ``component`` member that links lead to, for every node of the integer pairs ``edges``.

    Large-star and small-star steps alternate until no edge changes, which takes a number
    of steps logarithmic in the size of a component.  Each step is written to the shared folder, so a
    lost executor costs no earlier step, and only two numbers per step reach the driver.
    """
    folder = new_run_dir(edges.sparkSession, "components")
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    pairs = materialize(pairs, "step=0", folder)
    seen, step = None, 0
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct()
            )
        seen, step = now, step + 1
        pairs = materialize(_stars(_stars(pairs, True), False), f"step={step}", folder)
