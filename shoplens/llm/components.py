"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.stores import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: `node`, `root` (long).

    `links` holds two long columns, one row for each link, in any direction
    and with any repeats; links with a null end are ignored. Nodes without a
    link to another node are absent.

    In each pass every node points its neighbours, and itself, to the smallest
    node next to it, which halves distances. Minima are combined before each
    shuffle, so a node with very many links needs no memory of its own. Each
    pass is written to the shared folder, and the last one changes nothing.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    now = saved(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    seen = None
    while (state := _fingerprint(now)) != seen:
        seen = state
        both = now.union(now.select("low", "node"))
        lowest = both.groupBy("node").agg(F.min("low").alias("least")).select("node", F.least("node", "least").alias("least"))
        pointed = both.join(lowest, "node").select(F.col("low").alias("node"), "least").union(lowest)
        now = saved(pointed.where("node != least").distinct().select("node", F.col("least").alias("low")), "links")
    return now.union(now.select("low", "low").distinct()).toDF("node", "root")


def _fingerprint(links: DataFrame) -> tuple:
    """Count and hash sum of a set of links; equal sets have equal ones."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())
