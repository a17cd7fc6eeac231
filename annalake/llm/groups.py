"""Label near-duplicate groups with their minimum id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.operators.components import connected_components
from annalake.operators.joins import salted_lookup


def with_component_min(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each node's `smallest` value with the minimum over its connected component.

    `nodes` has one row per `node`, and `edges` has two columns of node ids.
    """
    components = connected_components(edges)
    component_mins = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min("smallest").alias("least"))
    )
    node_mins = salted_lookup(
        components, component_mins, ["component"], "node", "inner"
    ).select("node", "least")
    return (
        nodes.join(node_mins, "node", "left")
        .withColumn("smallest", F.coalesce("least", "smallest"))
        .drop("least")
    )
