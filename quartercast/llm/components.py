"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.llm.workspace import Workspace, skew_join_groups


def connected_components(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the minimum reachable id) for each node connected to another node.

    ``edges`` is a two-column edge list. Each step preserves connectivity and never increases the edge count. The
    number of steps is logarithmic in component size, and no component or neighbourhood is collected in a single task.
    """
    node = F.col("node")
    neighbour = F.col("neighbour")
    min_id = F.col("lowest")
    edges = edges.toDF("node", "neighbour")
    while True:
        oriented = edges.select(
            F.greatest(node, neighbour).alias("node"),
            F.least(node, neighbour).alias("neighbour"),
        )
        desc_edges = workspace.save(oriented.filter(node != neighbour).distinct())
        asc_edges = desc_edges.select(neighbour.alias("node"), node.alias("neighbour"))
        nodes = workspace.groups(
            desc_edges.union(asc_edges), "node", lowest=F.min(F.least(node, neighbour))
        )
        if nodes.filter((min_id < node) & (F.col("n_rows") > 1)).isEmpty():
            return nodes.select(node.alias("doc_id"), min_id.alias("component_id"))
        large_stars = skew_join_groups(asc_edges, nodes, "node").select(
            neighbour.alias("node"), min_id.alias("neighbour")
        )
        small_stars = workspace.with_groups(
            workspace.save(large_stars), "node", lowest=F.min(neighbour)
        )
        relinked_node = F.when(neighbour == min_id, node).otherwise(neighbour)
        edges = small_stars.select(
            relinked_node.alias("node"), min_id.alias("neighbour")
        )
