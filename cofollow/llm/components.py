"""Connected components of a link table of any size.

Every round hooks each node to the neighbour that comes first in an order drawn
anew for that round, then contracts the links along those hooks. Random orders
shrink chains and stars alike by a constant factor a round, and no task ever
holds a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``.

    ``component`` is the smallest node reachable. Links may be repeated, in either
    direction; links with a null end and links from a node to itself are ignored.
    An empty link table gives an empty result.
    """
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long"))
    ends = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    current = stored(ends.distinct(), "links")
    hooks: list[DataFrame] = []
    while not current.isEmpty():
        turn = F.lit(len(hooks))
        both = current.select("a", "b").unionAll(current.select("b", "a"))
        best = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", turn).alias("order"), "b")).alias("best"))
        first = F.col("best.order") < F.xxhash64("a", turn)
        hook = stored(best.select("a", F.when(first, F.col("best.b")).otherwise(F.col("a")).alias("to")), "hooks")
        hooks.append(hook)
        moved = current.join(hook.withColumnRenamed("to", "x"), "a").join(
            hook.select(F.col("a").alias("b"), F.col("to").alias("y")), "b"
        )
        moved = moved.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        current = stored(moved.distinct(), "links")
    if not hooks:
        return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = hooks[0].select(F.col("a").alias("node"), F.col("to").alias("root"))
    for hook in hooks[1:]:
        step = hook.select(F.col("a").alias("root"), "to")
        roots = roots.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return stored(roots.join(smallest, "root").select("node", "component"), "components")
