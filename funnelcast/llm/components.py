"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, when

from funnelcast.llm.frames import prepare_join_side
from funnelcast.plans.storage import Materialized, materialize


def connected_components(id_pairs: DataFrame) -> Materialized:
    """Map each ``member`` of a two-column edge list to its ``root``, the smallest id in its component.

    Roots are not listed as members. The number of iterations is logarithmic in the longest path length. Neighbours
    are aggregated with ``min`` and never collected into a list, so high-degree vertices are safe.
    """
    pairs = id_pairs.toDF("one", "other").where("one != other")
    edges = materialize(
        pairs.select(
            greatest("one", "other").alias("member"),
            least("one", "other").alias("root"),
        )
    )
    while True:
        min_neighbours = _min_neighbours(edges)
        if _is_star_forest(edges.frame):
            return min_neighbours
        edges = materialize(_large_star(edges.frame, min_neighbours))
        edges = materialize(_small_star(edges.frame, _min_neighbours(edges)))


def _min_neighbours(edges: Materialized) -> Materialized:
    return edges.bounding(
        edges.frame.groupBy("member").agg(F.min("root").alias("root"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex points to exactly one root, treating each root as pointing to itself."""
    pointers = edges.select(explode(array("member", "root")).alias("vertex"), "root")
    return (
        pointers.groupBy("vertex")
        .agg((F.min("root") < F.max("root")).alias("torn"))
        .where("torn")
        .isEmpty()
    )


def _large_star(edges: DataFrame, min_neighbours: Materialized) -> DataFrame:
    """Connect each vertex's larger neighbours to its smallest neighbour."""
    lookup = prepare_join_side(
        min_neighbours.view(min_neighbours.frame.toDF("root", "further"))
    )
    return edges.join(lookup, "root", "left").select(
        "member", coalesce("further", "root").alias("root")
    )


def _small_star(edges: DataFrame, min_neighbours: Materialized) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of them."""
    joined = edges.join(
        prepare_join_side(
            min_neighbours.view(min_neighbours.frame.toDF("member", "smallest"))
        ),
        "member",
    )
    member = when(col("root") == col("smallest"), col("member")).otherwise(col("root"))
    return joined.select(
        member.alias("member"), col("smallest").alias("root")
    ).distinct()
