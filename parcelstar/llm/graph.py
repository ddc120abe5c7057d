"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a, b``); a component is named by its smallest node.

    Each turn a node takes the smallest name among its neighbours, and then
    the name of the node so named, which halves the distance to go.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    names = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                   .select("node", F.least("node", "low").alias("component")), "components")
    while True:
        near = (both.join(names, both["b"] == names["node"]).groupBy("a").agg(F.min("component").alias("low")))
        hooked = names.join(near, names["node"] == near["a"]).select("node", F.least("component", "low").alias("c"), F.col("component").alias("was"))
        next_ = names.select(F.col("node").alias("c"), F.col("component").alias("beyond"))
        moved = stored(hooked.join(next_, "c").select("node", F.least("c", "beyond").alias("component"), "was"), "components")
        names = moved.select("node", "component")
        if moved.where("component <> was").isEmpty():
            return names
