"""Compute the connected components of an edge list by iterative graph contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tablefit.llm.scratch import materialize
from tablefit.operators.lookup import Lookup


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge (``a``, ``b``) to another, with its component's ``root``.

    The root is an arbitrary node of the component. In each iteration, every node takes the lowest-ranked
    of itself and its neighbours as its representative, and nodes with the same representative merge.
    Ranking alternates between node ids, which contracts a star in one step, and a fresh hash, which
    shrinks any graph by a constant fraction. Representatives are found by partial aggregation and
    joined through lookups, so high-degree nodes do not cause task skew.
    """
    roots = edges.select(col("a").alias("node"), col("b").alias("root")).limit(0)
    for iteration in count():
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        edges = materialize(
            edges.filter("a != b").select(*endpoints).distinct(), "links"
        )
        if edges.isEmpty():
            return roots
        rank = (
            struct(xxhash64("other", lit(iteration)), "other")
            if iteration % 2
            else col("other")
        )
        endpoint = explode(array("a", "b"))
        neighbours = (
            edges.withColumn("node", endpoint)
            .withColumn("other", endpoint)
            .groupBy("node")
        )
        representatives = Lookup.build(
            neighbours.agg(min_by("other", rank).alias("pick")), ["node"]
        )
        for side in "ab":
            edges = (
                representatives.attach(edges, [col(side)])
                .drop(side)
                .withColumnRenamed("pick", side)
            )
        if iteration == 0:
            roots = representatives.table.toDF("node", "root")
        else:
            joined = representatives.attach(roots, [col("root")])
            roots = materialize(
                joined.select("node", coalesce("pick", "root").alias("root")), "roots"
            )
