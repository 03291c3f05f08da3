"""Connected components over similarity links, without materialising all pairs.

Items with identical content share one `node`, identified by a 128-bit digest. Each task emits one
record per linked node: the smallest node reachable within that task, and the number of linked rows.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import to_binary_array, to_byte_buffer
from kerbside.llm.batches import map_groups
from kerbside.llm.lookups import join_lookup, with_group_aggregates
from kerbside.llm.workspace import Workspace, stage

NODE_DTYPE = np.dtype("S16")
LINK_DTYPE = np.dtype(
    [("node", NODE_DTYPE), ("root", NODE_DTYPE), ("n_links", np.int64)]
)
LINK_SCHEMA = "node binary, root binary, n_links long"
_EDGES_PER_BATCH = 500_000


def summarise_links(
    nodes: np.ndarray,
    row_counts: np.ndarray,
    pairs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Return one `LINK_DTYPE` record per linked node.

    `pairs` yields batches of index arrays `(a, b)` that link `nodes[a]` to `nodes[b]`.
    """
    node_ids, inverse = np.unique(nodes, return_inverse=True)
    links = np.zeros(len(node_ids), LINK_DTYPE)
    roots = np.arange(len(node_ids))
    for a, b in pairs:
        for src, dst in ((a, b), (b, a)):
            np.add.at(links["n_links"], inverse[src], row_counts[dst])
        roots = _min_reachable_nodes(
            len(node_ids), roots[inverse[a]], roots[inverse[b]]
        )[roots]
    links["node"], links["root"] = node_ids, node_ids[roots]
    return links[links["n_links"] > 0]


def to_record_batch(links: np.ndarray) -> pa.RecordBatch:
    """Convert `LINK_DTYPE` records to an Arrow record batch."""
    columns = [
        to_binary_array(links["node"]),
        to_binary_array(links["root"]),
        links["n_links"].copy(),
    ]
    return pa.record_batch(columns, names=LINK_DTYPE.names)


def with_components(df: DataFrame, id_column: str, links: DataFrame) -> DataFrame:
    """Add `n_links` and `component_id` to a materialised DataFrame with an id and a `node` column.

    Rows that share a node are linked to each other. Null nodes have no links. `component` is the
    smallest reachable node, so it identifies the component even when ids are null or duplicated.
    """
    with Workspace(df.sparkSession) as workspace:
        links = workspace.stage(links)
        combined_df = (
            df.select(
                "node", F.col(id_column).alias("first_id"), F.lit(1).alias("n_links")
            )
            .filter(F.col("node").isNotNull())
            .unionByName(links.drop("root"), allowMissingColumns=True)
            .unionByName(
                find_component_roots(links, workspace), allowMissingColumns=True
            )
        )
        nodes = combined_df.groupBy("node").agg(
            F.min("first_id").alias("first_id"),
            (F.sum("n_links") - 1).alias("n_links"),
            F.coalesce(F.min("root"), "node").alias("component"),
        )
        linked_df = workspace.stage(nodes.filter(F.col("n_links") > 0))
        labelled_df = with_group_aggregates(
            linked_df, "component", F.min("first_id").alias("component_id")
        )
        components = stage(labelled_df.drop("first_id"))
    defaults = {
        "n_links": F.lit(0),
        "component_id": F.col(id_column),
        "component": F.col("node"),
    }
    joined_df = join_lookup(df, components, "node", "left")
    return joined_df.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )


def find_component_roots(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `links` must be materialised. Tasks contract their edges into stars until no node has multiple
    roots, then pointer jumping flattens the resulting trees. Nodes are digests and therefore
    randomly ordered, which keeps the iteration count low. Edges are grouped by their larger
    endpoint so that the centre of a large star does not become a hot key.
    """
    schema = "node binary, root binary"
    edges = links.filter(F.col("node") != F.col("root")).select("node", "root")
    while True:
        edges = workspace.stage(
            map_groups(edges, "node", _contract_to_stars, schema, _EDGES_PER_BATCH)
        )
        roots = edges.groupBy("node").agg(
            F.min("root").alias("root"), F.max("root").alias("other")
        )
        roots = workspace.stage(roots)
        if roots.filter(F.col("root") != F.col("other")).isEmpty():
            break
    while True:
        roots = roots.select("node", "root")
        ancestors = workspace.stage(
            join_lookup(roots, roots.toDF("root", "above"), "root", "left")
        )
        if ancestors.filter(F.col("above").isNotNull()).isEmpty():
            return roots
        roots = ancestors.withColumn("root", F.coalesce("above", "root"))


def _contract_to_stars(edges: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    endpoints = np.concatenate(
        [to_byte_buffer(edges[name])[0].view(NODE_DTYPE) for name in ("node", "root")]
    )
    node_ids, inverse = np.unique(endpoints, return_inverse=True)
    roots = _min_reachable_nodes(len(node_ids), *inverse.reshape(2, -1))
    leaves = np.flatnonzero(roots != np.arange(len(node_ids)))
    columns = [
        to_binary_array(node_ids[leaves]),
        to_binary_array(node_ids[roots[leaves]]),
    ]
    yield pa.record_batch(columns, names=["node", "root"])


def _min_reachable_nodes(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parents
