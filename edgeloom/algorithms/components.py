"""Connected components, each identified by its smallest vertex id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from edgeloom.algorithms.spreading import propagate_min_labels
from edgeloom.graph import (
    Graph,
    symmetrise_edges,
    unordered_pairs,
    symmetrise_with_direction,
)
from edgeloom.plans.combine import aggregate, prepare_for_skew_join, union_all
from edgeloom.plans.scratch import LoopState, materialize, materialize_with_metrics

_HOPS_PER_PASS = 3


def weak_components(graph: Graph) -> DataFrame:
    """Return each vertex ``id`` with its weakly connected ``component`` and component ``size``."""
    return _assign_component_ids(graph.ids(), contract_components(graph.edges))


def find_min_id_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``id`` to the smallest vertex id in its ``component``."""
    labels = contract_components(edges)
    component_ids = prepare_for_skew_join(
        aggregate(labels, "label", component="min(id)")
    )
    return labels.join(component_ids, "label").select("id", "component")


def contract_components(edges: DataFrame) -> DataFrame:
    """Assign each non-isolated ``id`` a ``label`` that uniquely identifies its component.

    Each pass contracts every vertex into the nearby vertex with the lowest hash, and the edges
    between contracted vertices form the next, smaller graph. A pass removes a constant fraction of
    the vertices, so even a long chain needs only a logarithmic number of passes (Bögeholz et al.,
    "In-database connected component analysis", 2020).
    """
    remaining_edges = edges.filter("src <> dst").select("src", "dst")
    state, label_maps = LoopState(remaining_edges), []
    while state.advance(remaining_edges, size="count(*)")["size"]:
        label_maps.append(_label_by_min_hash(state.rows, salt=len(label_maps)))
        remaining_edges = unordered_pairs(relabel(state.rows, label_maps[-1]))
    if not label_maps:
        return state.rows.toDF("id", "label")
    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        labels = label_map.join(
            prepare_for_skew_join(labels.toDF("label", "final")), "label", "left"
        )
        labels = labels.selectExpr("id", "coalesce(final, label) AS label")
    return materialize(labels) if label_maps else labels


def relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their labels, dropping edges with an unlabelled one."""
    for endpoint in ("src", "dst"):
        edges = (
            edges.join(labels.toDF(endpoint, "label"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    return edges


def _label_by_min_hash(pairs: DataFrame, salt: int) -> DataFrame:
    """Label each vertex with the lowest-hashed vertex within a few hops, which may be itself."""
    edges = symmetrise_edges(pairs)
    min_label_expr = f"min_by(label, xxhash64({salt}, label))"
    min_endpoint_expr = f"IF(xxhash64({salt}, dst) < xxhash64({salt}, src), dst, src)"
    labels = aggregate(
        edges.selectExpr("dst", f"{min_endpoint_expr} AS label"),
        "dst",
        label=min_label_expr,
    )
    for _ in range(_HOPS_PER_PASS - 1):
        neighbour_labels = edges.join(
            prepare_for_skew_join(labels.toDF("src", "label")), "src"
        )
        labels = aggregate(neighbour_labels, "dst", label=min_label_expr)
    return materialize(labels.toDF("id", "label"))


def strong_components(graph: Graph) -> DataFrame:
    """Return each vertex ``id`` with its strongly connected ``component`` and component ``size``.

    Each vertex is coloured with the lowest-hashed pivot that reaches it and the lowest-hashed pivot
    it can reach. If they match, that pivot identifies its component. Endpoints that differ on either
    pivot can't share a component, so their edge is dropped, and the remaining graph is searched
    again with a new hash.

    The first pivot is the best-connected vertex, which removes the giant component while sending
    along each edge only once (Slota et al., "BFS and Coloring-Based Parallel Algorithms for
    Strongly Connected Components", 2014). In later iterations, every vertex is a pivot.
    """
    state = LoopState(graph.arcs())
    resolved = [graph.ids().selectExpr("id", "id AS label").limit(0)]
    remaining_edges = state.rows
    while state.advance(remaining_edges, size="count(*)")["size"]:
        candidates, metrics = materialize_with_metrics(
            _find_cycle_candidates(state.rows), most="coalesce(max(paths), 0)"
        )
        if not metrics["most"]:
            break
        pivot_filter = f"paths = {metrics['most']!r}D" if len(resolved) == 1 else "true"
        colours = _colour_by_pivots(
            candidates, state.rows, pivot_filter, salt=len(resolved)
        )
        resolved.append(
            colours.filter("above = below").selectExpr("id", "above AS label")
        )
        unresolved = colours.filter("(above = below) IS NOT TRUE")
        unresolved = unresolved.selectExpr("id", "struct(above, below)")
        remaining_edges = (
            state.rows.join(unresolved.toDF("src", "colour"), "src")
            .join(unresolved.toDF("dst", "colour"), ["dst", "colour"])
            .select("src", "dst")
        )
    return _assign_component_ids(graph.ids(), union_all(resolved))


def _find_cycle_candidates(arcs: DataFrame) -> DataFrame:
    """Return each ``id`` with two-hop ``paths`` through it. No other vertex can be on a cycle."""
    path_count_expr = "double(count_if(forward)) * count_if(NOT forward)"
    return (
        aggregate(symmetrise_with_direction(arcs), "src", paths=path_count_expr)
        .toDF("id", "paths")
        .filter("paths > 0")
    )


def _colour_by_pivots(
    vertices: DataFrame, arcs: DataFrame, pivot_filter: str, salt: int
) -> DataFrame:
    """Find each id's lowest-hashed upstream (``above``) and downstream (``below``) pivot, if any."""
    pivots = vertices.filter(pivot_filter).selectExpr(
        "id",
        "explode(array(true, false)) AS forward",
        f"(xxhash64({salt}, id) AS rank, id) AS label",
    )
    ids = vertices.select("id")
    induced_arcs = arcs.join(ids.toDF("src"), "src", "semi").join(
        ids.toDF("dst"), "dst", "semi"
    )
    labels = union_all(
        [
            propagate_min_labels(
                symmetrise_with_direction(induced_arcs), pivots, match=["forward"]
            ),
            ids,
        ]
    )
    upstream_expr, downstream_expr = (
        f"max(IF({direction}, label.id, NULL))"
        for direction in ("forward", "NOT forward")
    )
    return materialize(
        aggregate(labels, "id", above=upstream_expr, below=downstream_expr)
    )


def _assign_component_ids(ids: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign component ids and sizes by label. Unlabelled vertices become singleton components."""
    components = prepare_for_skew_join(
        aggregate(labels, "label", component="min(id)", size="count(*)")
    )
    return ids.join(labels.join(components, "label"), "id", "left").selectExpr(
        "id", "coalesce(component, id) AS component", "coalesce(size, 1) AS size"
    )
