"""Connected components by repeated joins: every node takes the smallest label among its neighbours' roots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.workspace import Workspace


def _distinct_links(links: DataFrame) -> DataFrame:
    low, high = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return links.select(low, high).where("a < b").distinct()


def _pull_larger(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours move to its smallest neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return _distinct_links(both.where("b > a").join(roots, "a").select(F.col("root").alias("a"), "b"))


def _pull_smaller(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours move to the smallest of them."""
    roots = links.groupBy("b").agg(F.min("a").alias("root"))
    moved = links.join(roots, "b")
    return _distinct_links(moved.select(F.col("root").alias("a"), F.col("a").alias("b")).union(moved.select(F.col("root").alias("a"), "b")))


def connect(links: DataFrame, work: Workspace) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b); component is the smallest node reachable.

    The two pulls alternate until they change nothing, when every component is a star.  The
    links of a hub stay separate rows in joins, so no node's neighbours need to fit in one
    task.  Each round is written to ``work``, and the number of rounds grows with the logarithm of
    the longest chain.
    """
    current = work.save(_distinct_links(links))
    while True:
        moved = work.save(_pull_smaller(_pull_larger(current)))
        size, kept = moved.count(), moved.join(current, ["a", "b"], "left_semi").count()
        if size == kept == current.count():
            break
        current = moved
    return current.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        current.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
