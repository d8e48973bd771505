"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges never grows,
and a chain of n nodes converges in about log n iterations. Each step is a min aggregation and a join, so the
neighbours of a giant component's centre never have to be collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.joins import join_null_safe
from tillstream.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    The roots themselves are omitted.
    """
    src, dst = edges.columns
    links = edges.dropna().select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    links = materialize(links.where(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    return links


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("node", "root")
    return join_null_safe(links, min_neighbours, "root").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    joined = join_null_safe(links, _find_min_neighbours(links), "node", "inner")
    new_links = joined.select(
        F.explode(F.array("node", "root")).alias("node"), F.col("lowest").alias("root")
    )
    return new_links.where(F.col("node") != F.col("root")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node has degree one."""
    endpoints = links.unpivot([], ["node", "root"], "end", "member")
    degrees = endpoints.groupBy("member").agg(
        F.bool_or(F.col("end") == "node").alias("has_root"), F.count("*").alias("links")
    )
    return degrees.where(F.col("has_root") & (F.col("links") > 1)).isEmpty()
