"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.session import ensure_checkpoint_dir


def _point_to(links: DataFrame, keep: Column | None = None) -> DataFrame:
    """Link every neighbour ``v`` of ``u`` (those that ``keep`` allows) to the smallest id around ``u``."""
    least = links.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    near = links.join(least, "u")
    moved = (near if keep is None else near.where(keep)).select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.unionByName(least.select("u", F.col("low").alias("v"))).where("u != v")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to one row ``(node, component)`` per linked node; the smallest id names the component.

    Links may repeat, point either way or from a node to itself; links with a null end are
    ignored, and nodes without a link to another node have no row.  Each round groups by
    node and keeps only a minimum per node, so a node with many neighbours never gathers
    them; rounds are checkpointed to the shared folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = links.where("u != v and u is not null and v is not null").distinct().checkpoint()
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = _point_to(both, F.col("v") > F.col("u")).distinct()  # large-star
        links = _point_to(links).distinct().checkpoint()  # small-star: every link points down here
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
