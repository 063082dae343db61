"""Connected components of a graph of any size, by rounds of star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repurchase.llm.texts import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node of ``links`` (columns ``a`` and ``b``, long) with the smallest node it reaches.

    Every round points each node's larger neighbours, then its smaller ones, at the
    smallest node around it. The number of links never grows, and no node's neighbours
    are gathered: minima are aggregated and joined back. Returns ``node`` and ``component``.
    Nodes without a link to another are left out; repeated links and links to itself change nothing.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges, before = checkpointed(edges), None
    while (now := _signature(edges)) != before:
        before = now
        around = edges.union(edges.select("low", "high")).toDF("node", "other")
        smallest = around.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        larger = around.where("other > node").join(smallest, "node").select(F.col("other").alias("node"), "least").distinct()
        lowest = larger.groupBy("node").agg(F.min("least").alias("lowest"))
        pulled = larger.join(lowest, "node")
        edges = checkpointed(
            pulled.select("node", "lowest").union(pulled.where("least != lowest").select("least", "lowest"))
            .toDF("high", "low").distinct()
        )
    heads = edges.select("low", "low").distinct()
    return edges.union(heads).toDF("node", "component")


def _signature(edges: DataFrame) -> tuple:
    """Two scalars that change when the set of links does."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
