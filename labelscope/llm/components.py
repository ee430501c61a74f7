"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscope.plans.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach.

    Takes links (a, b) and returns (node, root) for every node that has a
    link and isn't itself a root. Alternates two steps that keep the
    components: link each node's larger neighbours to its smallest one, then
    its smaller neighbours. Long chains shorten geometrically, a node with
    very many links is only ever aggregated and joined, never gathered, and
    each round is written to the shared folder, so a lost executor costs a
    re-read. Links from a node to itself and nulls are ignored.
    """
    now = written(_oriented(links.select(F.col("a"), F.col("b"))), "links")
    seen = _content(now)
    while seen[0]:
        now = written(_small_star(_large_star(now)), "links")
        before, seen = seen, _content(now)
        if before == seen:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _oriented(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _content(links: DataFrame) -> tuple:
    """A count and a checksum that change when any link does."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return _oriented(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _oriented(moved.union(least))
