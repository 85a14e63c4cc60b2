"""Node features computed by aggregating neighbour features.

Each hop is one join and one aggregation. Messages are pre-aggregated map-side, so a hub receives
one partial sum per task rather than one message per neighbour.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from edgeloom.functions.values import weighted_sum
from edgeloom.graph import Graph
from edgeloom.plans.combine import aggregate, union_all
from edgeloom.plans.routing import MessageRouter, neighbour_aggregate_sql, own
from edgeloom.plans.scratch import materialize


def aggregate_out_neighbours(graph: Graph, **agg_exprs: str) -> DataFrame:
    """Compute SQL aggregates over the distinct out-neighbours of each ``id``, excluding itself.

    The expressions can reference each neighbour's ID (``dst``) and properties, and must ignore nulls.
    """
    neighbours = graph.arcs().join(graph.vertices.withColumnRenamed("id", "dst"), "dst")
    with_all_vertices = union_all(
        [neighbours.withColumnRenamed("src", "id"), graph.ids()]
    )
    return aggregate(with_all_vertices, "id", **agg_exprs)


def smooth_feature(graph: Graph, value_expr: str, hops: int) -> DataFrame:
    """Return ``id`` and the smoothed SQL ``value_expr`` after each hop: ``hop1``, ``hop2``, ...

    Each hop multiplies by the symmetrically normalised adjacency matrix with self-loops, as in a
    graph convolution (Kipf and Welling, 2017). Edge direction and parallel edges are ignored.
    """
    with MessageRouter(graph.with_loops(graph.neighbours())) as router:
        values = graph.vertices.selectExpr("id", f"double({value_expr}) AS hop0")
        state = router.gather(values, size="count(*)", hop0=own("hop0"))
        for hop in range(1, hops + 1):
            previous_hops = {f"hop{i}": own(f"hop{i}") for i in range(1, hop)}
            current_hop = {
                f"hop{hop}": f"sum(hop{hop - 1} / sqrt(size)) / sqrt(count(*))"
            }
            state = router.gather(
                state, size="count(*)", **previous_hops, **current_hop
            )
        return materialize(state.drop("size"))


@dataclass(frozen=True)
class Layer:
    """A GNN layer: ``relu(own_weights @ h_self + neighbour_weights @ mean(h_neighbours) + bias)``.

    Each matrix has one row per output and one column per input.
    """

    own_weights: Sequence[Sequence[float]]
    neighbour_weights: Sequence[Sequence[float]]
    bias: Sequence[float]

    def outputs(self, inputs: Sequence[str]) -> list[str]:
        """Build one SQL aggregate per output from the ``inputs`` of a vertex and its neighbours."""
        matrices = (self.own_weights, self.neighbour_weights)
        if any(
            [len(row) for row in matrix] != [len(inputs)] * len(self.bias)
            for matrix in matrices
        ):
            raise ValueError(f"both matrices must be {len(self.bias)} by {len(inputs)}")
        terms = [
            *map(own, inputs),
            *(f"coalesce({neighbour_aggregate_sql('avg', x)}, 0)" for x in inputs),
            "1",
        ]
        return [
            f"greatest({weighted_sum([*own_row, *neighbour_row, bias], terms)}, 0)"
            for own_row, neighbour_row, bias in zip(*matrices, self.bias)
        ]


def run_gnn_inference(
    graph: Graph, inputs: Sequence[str], layers: Sequence[Layer]
) -> DataFrame:
    """Return ``id`` and the graph neural network outputs ``h1``, ``h2``, ... for every vertex.

    ``inputs`` are non-null SQL expressions over the vertices. Each layer averages over all
    neighbours in either direction, without neighbour sampling (Hamilton et al., 2017).
    """
    state = graph.vertices.selectExpr(
        "id", *(f"double({expr}) AS h{i}" for i, expr in enumerate(inputs, start=1))
    )
    with MessageRouter(graph.with_loops(graph.neighbours())) as router:
        for layer in layers:
            outputs = enumerate(layer.outputs(state.columns[1:]), start=1)
            state = router.gather(state, **{f"h{i}": output for i, output in outputs})
        return materialize(state)
