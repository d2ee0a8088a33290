"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.scratch import Scratch


def _with_least(links: DataFrame) -> DataFrame:
    """Each link (a, b) with the smallest b of its a."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a")


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    joined = _with_least(both).where("b > a")
    return joined.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("b"))
    moved = _with_least(links).where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least).distinct()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(a, b) for every linked node a but the smallest of its component, b.

    ``links`` holds pairs a > b of any comparable type, repeats allowed. Two
    alternating steps, each a join and an aggregate, flatten every component
    into a star in a number of rounds logarithmic in its diameter. Each round
    is a table in the checkpoint folder; no component is ever gathered in one
    place.
    """
    mark = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    links = scratch.write(links.distinct())
    before = tuple(links.agg(*mark).first())
    while before[0]:
        flatter = scratch.write(_small_star(_large_star(links)))
        scratch.drop(links)
        links = flatter
        after = tuple(links.agg(*mark).first())
        if after == before:
            break
        before = after
    return links
