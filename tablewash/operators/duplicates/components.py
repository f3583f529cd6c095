"""Connected components by randomized contraction.

Each iteration maps every node to a representative, the lowest-ranked node among itself and its neighbours,
and rewrites the edges between representatives. With random ranks the graph shrinks by a constant factor per
iteration, so even a long chain takes a logarithmic number of progressively cheaper iterations, and no
component is collected into a single task.
See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewash.frames import aggregate, with_columns
from tablewash.functions.sql import Sql
from tablewash.operators.skew import SizedTable, lookup_join, materialize
from tablewash.workspace import checkpoint, store


def connected_components(edges_df: DataFrame) -> SizedTable:
    """Find the connected components of the graph defined by ``edges_df`` (``id_a``, ``id_b``).

    Returns ``node``, ``component`` (its smallest node id) and ``size`` for every node connected to another.
    """
    graph = materialize(
        edges_df.select("id_a", "id_b").where("id_a != id_b"), keep=store
    )
    mappings: list[SizedTable] = []
    while graph.n_rows or not mappings:
        mappings.append(
            materialize(_choose_representatives(graph.table, len(mappings)))
        )
        contracted_df = _relabel_nodes(
            _relabel_nodes(graph.table, "id_a", mappings[-1]), "id_b", mappings[-1]
        ).where("id_a != id_b")
        canonical_df = contracted_df.selectExpr(
            "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b"
        )
        graph = materialize(canonical_df.distinct(), keep=store)

    # Compose the mappings in reverse, smallest first, so each iteration's nodes are processed only once.
    final_mapping = mappings.pop()
    for mapping in reversed(mappings):
        final_mapping = mapping.bounding(
            _relabel_nodes(mapping.table, "leader", final_mapping)
        )
    members_df = checkpoint(final_mapping.table)
    components = materialize(
        aggregate(members_df, ["leader"], "min(node) AS component", "count(*) AS size")
    )
    return materialize(
        lookup_join(members_df, components, ["leader"], "inner").drop("leader")
    )


def _choose_representatives(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to its representative (``leader``).

    Ranks are reused for two iterations, the number needed to contract a star graph. The first two iterations
    rank by node id, since callers typically link a group's members to its smallest id.
    """

    def rank(node: Sql) -> Sql:
        return node if iteration < 2 else f"xxhash64({node}, {iteration // 2})"

    candidates_df = edges_df.selectExpr(
        "explode(array(id_a, id_b)) AS node",
        f"IF({rank('id_a')} < {rank('id_b')}, id_a, id_b) AS offer",
    )
    return aggregate(
        candidates_df, ["node"], f"min_by(offer, {rank('offer')}) AS leader"
    )


def _relabel_nodes(
    df: DataFrame, column: str, representatives: SizedTable
) -> DataFrame:
    """Replace the nodes in ``column`` with their representatives, leaving unmapped nodes unchanged."""
    joined_df = lookup_join(df, representatives.renamed(column, "_next"), [column])
    return with_columns(joined_df, {column: f"coalesce(_next, {column})"}).drop("_next")
