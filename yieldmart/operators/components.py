"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

Each step is a per-node min aggregation and a join, so no neighbourhood is collected into a single
task and the edge count never grows. Path lengths halve on every iteration, so long chains need only
a few extra iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from yieldmart.operators.skew import salted_join
from yieldmart.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the minimum node of its ``component``.

    The minimum nodes themselves and isolated nodes are omitted from the result.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*node_cols).alias("upper"), least(*node_cols).alias("lower")
    )
    edges = materialize(edges.filter("upper != lower").distinct(), "links")
    while True:
        observation = Observation()
        updated = _small_star(materialize(_large_star(edges), "links"))
        observed = updated.observe(observation, F.max("moved").alias("moved"))
        edges = materialize(observed.drop("moved"), "links")
        if not observation.get["moved"]:
            return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("upper").agg(F.min("lower").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("upper", "lower")
    return salted_join(edges, min_neighbours, ["lower"], "left").selectExpr(
        "upper", "coalesce(least, lower) as lower", "least is not null as moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    is_min = col("lower") == col("least")
    return (
        salted_join(edges, _min_neighbours(edges), ["upper"])
        .select(
            when(is_min, col("upper")).otherwise(col("lower")).alias("upper"),
            col("least").alias("lower"),
            (col("moved") | ~is_min).alias("moved"),
        )
        .groupBy("upper", "lower")
        .agg(F.max("moved").alias("moved"))
    )
