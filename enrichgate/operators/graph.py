"""Connected components by alternating stars: a number of rounds logarithmic in the size of a component.

Each round first links every node's larger neighbours to the least node around it, then its smaller ones, until
all edges point straight at the least node of their component.  Rounds are checkpointed, so plans stay short and
a lost executor costs one round at most.  Minima are aggregated before any shuffle, so a node with very many
edges needs no task of its own.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichgate.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def components_of_edges(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) of every node of the edges ``a``, ``b``; nulls and loops don't count."""
    checkpoint_root(edges.sparkSession)
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    before = None
    while True:
        # The same edges twice in a row are stars around the least nodes.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == before:
            break
        before = now
        edges = _small_star(_large_star(edges)).distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def connected_components(edges: DataFrame, node: str, value: str) -> DataFrame:
    """``node`` and ``component`` (least node id) of every node that is linked to a value; nulls link nothing."""
    links = edges.select(F.col(node).alias("a"), F.col(value).alias("v")).dropna().distinct()
    first = links.groupBy("v").agg(F.min("a").alias("b"))
    found = components_of_edges(links.join(first, "v").select("a", "b"))
    nodes = links.select(F.col("a").alias("node")).distinct()
    labels = nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    return labels.withColumnRenamed("node", node)


def core_of_frame(links: pd.DataFrame, k: int) -> pd.DataFrame:
    """The links of a frame of two columns that are left once no end has fewer than ``k``; time is linear in the links."""
    left, right = (pd.factorize(links[c])[0] for c in links.columns)
    ends = list(zip(left.tolist(), (~right).tolist(), strict=True))  # left ends count up from 0, right ones down from -1
    near = defaultdict(list)
    for a, b in ends:
        near[a].append(b)
        near[b].append(a)
    degree = {node: len(others) for node, others in near.items()}
    removed = [node for node, n in degree.items() if n < k]
    for node in removed:  # grows while it is read
        for other in near[node]:
            degree[other] -= 1
            if degree[other] == k - 1:
                removed.append(other)
    gone = set(removed)
    return links[[a not in gone and b not in gone for a, b in ends]]


def core_links(links: DataFrame, k: int, task_links: int = 1_000_000) -> DataFrame:
    """The distinct links between two kinds of nodes, one in each column, that are left once no node has fewer than ``k``.

    Every round removes the nodes with fewer links and is checkpointed.  A long chain loses only its ends in a round, so
    as soon as no more than ``task_links`` links are left, one task removes the rest.  Nulls link nothing.
    """
    checkpoint_root(links.sparkSession)
    ends, schema = links.columns, links.schema
    links = links.dropna().distinct().checkpoint()
    n, before = links.count(), None
    while n > task_links and n != before:
        for end in ends:
            enough = links.groupBy(end).count().where(F.col("count") >= k).select(end)
            links = links.join(enough, end, "left_semi").select(ends)
        links = links.checkpoint()
        n, before = links.count(), n
    if n > task_links:
        return links
    return links.groupBy().applyInPandas(lambda frame: core_of_frame(frame, k), schema).checkpoint()
