"""Connected components of a link table, computed with joins and partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.config import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``links`` has two columns ``a`` and ``b`` of one type, numbers or texts. Returns ``node`` and
    ``root`` for each node named in them, except nodes that are linked to themselves only. An
    empty table gives an empty table.

    Each step ties every node's larger neighbours to its smallest one, then its smaller
    neighbours and itself to the smallest of them, until nothing changes. Nodes meet their
    neighbours through a minimum, which is aggregated before the shuffle, and a join, whose
    large keys adaptive execution splits.
    """
    ends = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    links = stored(links.where("a <> b").select(*ends).distinct())
    before = _state(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        tied = large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(tied.union(smallest.select("a", F.col("m").alias("b"))).distinct())
        after = _state(links)
        if after == before:
            break
        before = after
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(links.select("b", "b").distinct())
