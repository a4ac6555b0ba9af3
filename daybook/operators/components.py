"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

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
    when,
    xxhash64,
)

from daybook.operators.skew import salted_join
from daybook.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` that has an edge to another node.

    ``edges`` has the bigint columns ``a`` and ``b``. Each iteration relabels every node with the
    minimum of itself and its neighbours under a pseudo-random ordering. This contracts the graph by a
    constant factor, so even a long chain needs only a logarithmic number of iterations. Each label is
    the ID of a node in that component.
    """
    edges = _deduplicate_edges(edges)
    mappings = []
    while not edges.isEmpty():
        # Use each seed twice: two iterations with the same ordering contract a star graph of any size.
        mapping = materialize(
            _min_neighbour_labels(edges, seed=len(mappings) // 2), "renaming"
        )
        mappings.append(mapping)
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, "a", mapping), "b", mapping)
        )
    if not mappings:
        return edges.toDF("node", "component")

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = materialize(_relabel(mapping, "component", labels), "components")
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter("a != b").distinct(), "edges")


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    a_has_lower_hash = xxhash64("a", lit(seed)) < xxhash64("b", lit(seed))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(a_has_lower_hash, col("a")).otherwise(col("b")).alias("offer"),
    )
    min_hash_label = min_by("offer", xxhash64("offer", lit(seed)))
    return candidates.groupBy("node").agg(min_hash_label.alias("component"))


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.select(col("node").alias(column), col("component").alias("_new"))
    joined = salted_join(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_new", column)).select(*df.columns)
