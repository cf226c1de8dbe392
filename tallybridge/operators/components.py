"""Connected components implemented with DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallybridge.operators.scaling import lookup_join, checkpoint_with_stats


def connected_components(links: DataFrame) -> DataFrame:
    """Given edges between IDs ``a`` and ``b``, return each linked ``node`` with its ``component``'s minimum ID.

    Alternates large-star and small-star steps until every component is a star centred on its minimum ID;
    see Kiveris et al., Connected Components in MapReduce and Beyond (2014). Edges always point from
    the larger ID ``a`` to the smaller ID ``b``, and the edge count never increases.
    """
    edges = checkpoint_with_stats(
        links.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    ).rows
    while True:
        neighbours = edges.union(edges.select("b", "a")).groupBy("a")
        min_neighbours = checkpoint_with_stats(
            neighbours.agg(
                expr("least(a, min(b)) AS least"), count("*").alias("degree")
            ),
            n_open=expr("count_if(least < a AND degree > 1)"),
        )
        if not min_neighbours.totals["n_open"]:
            return min_neighbours.rows.selectExpr("a AS node", "least AS component")
        centres = min_neighbours.bounding(
            min_neighbours.rows.selectExpr("a AS b", "least")
        )
        large_star_edges = checkpoint_with_stats(
            lookup_join(edges, centres, ["b"]).selectExpr("a", "least AS b").distinct()
        ).rows
        edges_with_min = lookup_join(
            large_star_edges,
            large_star_edges.groupBy("a").agg(F.min("b").alias("least")),
            ["a"],
        )
        edges = checkpoint_with_stats(
            edges_with_min.selectExpr(
                "IF(b = least, a, b) AS a", "least AS b"
            ).distinct()
        ).rows
