"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfmark.session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has the long columns ``a`` and ``b``, in any order and with repeats.
    Each pass points the larger neighbours of every node at its smallest neighbour,
    then does the same among its smaller neighbours. Paths shrink by about half a pass,
    and once nothing changes every node points at its component's smallest node.
    A node's neighbours are only ever reduced to their minimum, so one node may have
    any number of links. Each pass is stored in the shared folder, which keeps plans short
    and lets a lost executor's part be read again.
    """
    spark, root = links.sparkSession, run_dir(links.sparkSession, "components")
    current = links.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").where("a <> b").distinct()
    step, before = 0, None
    while True:
        path = f"{root}/pass-{step}"
        current.write.parquet(path)
        edges = spark.read.schema("a long, b long").parquet(path)
        state = tuple(edges.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0)), F.count_distinct("a")).first())
        # Done once each node has one link, to a node that has none: a star per component.
        if state == before or state[0] == 0:
            break
        before, step = state, step + 1
        both = edges.union(edges.selectExpr("b AS a", "a AS b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a AS node", "least(a, m) AS m")
        larger = edges.selectExpr("b AS node", "a AS other").join(least, "node").selectExpr("other AS a", "m AS b")
        stars = larger.distinct()
        smallest = stars.groupBy("a").agg(F.min("b").alias("m"))
        current = (stars.join(smallest, "a").selectExpr("explode(array(struct(a AS a, m AS b), struct(b AS a, m AS b))) AS e")
                   .selectExpr("e.a", "e.b").where("a <> b").distinct())
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
        edges.selectExpr("b AS node", "b AS component").distinct().join(edges.selectExpr("a AS node").distinct(), "node", "left_anti"))
