"""Connected components of links between hashed nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcount.llm.frames import written


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every node of ``links`` (src, dst, both long); nodes have the same group
    if links connect them, and the group is one of its nodes.

    In each round a node moves to its smallest neighbour, and on to where that one moves.
    Links between nodes that moved to the same place are done, so the graph shrinks until
    none is left.  With hashes as nodes a few rounds are enough, whatever the shape."""
    groups = None
    links = written(links.filter("src != dst").select("src", "dst").distinct())
    while groups is None or not links.isEmpty():
        both = links.unionAll(links.select("dst", "src"))
        nearest = written(both.groupBy(F.col("src").alias("node")).agg(F.least("src", F.min("dst")).alias("near")))
        further = nearest.select(F.col("node").alias("near"), F.col("near").alias("to"))
        moves = written(nearest.join(further, "near").select("node", "to"))
        places = [moves.select(F.col("node").alias(end), F.col("to").alias(f"new_{end}")) for end in ("src", "dst")]
        links = written(links.join(places[0], "src").join(places[1], "dst").filter("new_src != new_dst").select(
            F.least("new_src", "new_dst").alias("src"), F.greatest("new_src", "new_dst").alias("dst")).distinct())
        moved = moves.select(F.col("node").alias("group"), "to")
        groups = moves.withColumnRenamed("to", "group") if groups is None else groups.join(moved, "group", "left").select(
            "node", F.coalesce("to", "group").alias("group"))
    return written(groups)
