"""Standard and personalised PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame

from edgeloom.functions.names import quoted
from edgeloom.graph import Graph
from edgeloom.plans.combine import aggregate, union_all
from edgeloom.plans.routing import MessageRouter
from edgeloom.plans.scratch import LoopState


def pagerank(
    graph: Graph,
    iterations: int = 20,
    damping: float = 0.85,
    weight: str | None = None,
    restart: str = "true",
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``id`` over a fixed number of iterations.

    Each vertex distributes its score across its outgoing edges, in proportion to their positive
    ``weight`` if a column is given. The walk starts and restarts uniformly on the vertices matching
    the SQL predicate ``restart``, which also receive the scores of dangling vertices. Scores sum
    to 1, or are all 0 if no vertex matches ``restart``.

    Edges are not reshuffled between iterations. Each iteration checkpoints the score received by
    each vertex and totals it in the same pass; the remaining mass goes to the restart vertices.
    """
    weight_expr = "1" if weight is None else quoted(weight)
    weighted_edges = aggregate(
        graph.edges, ["src", "dst"], weight=f"sum(double({weight_expr}))"
    )
    restart_flags = graph.vertices.selectExpr("id", f"int(({restart}) IS TRUE) AS home")
    with MessageRouter(weighted_edges) as router:
        out_weights = router.edges.selectExpr("src AS id", "weight")
        totals = aggregate(
            union_all([restart_flags, out_weights]),
            "id",
            home="sum(home)",
            total="sum(weight)",
        )
        state = LoopState(totals.selectExpr("*", "0D AS received"))
        counts = state.advance(state.rows, size="count(*)", homes="sum(home)")
        if not counts["homes"]:
            return state.rows.selectExpr("id", "0D AS score")
        score = _score_expr(0.0, counts["homes"])
        for _ in range(iterations):
            senders = state.rows.filter("total <> 0").selectExpr(
                "id", "total", f"{score} AS score"
            )
            messages = router.send(senders, counts["size"]).withColumnRenamed(
                "dst", "id"
            )
            contributions = aggregate(
                messages, "id", received=f"{damping!r}D * sum(weight / total * score)"
            )
            metrics = state.advance(
                state.rows.drop("received")
                .join(contributions, "id", "left")
                .fillna(0, "received"),
                total="sum(received)",
            )
            score = _score_expr(metrics["total"], counts["homes"])
    return state.rows.selectExpr("id", f"{score} AS score")


def _score_expr(total_received: float, num_restart_vertices: int) -> str:
    """Build the SQL for a vertex's score: what it received plus its share of the restart mass."""
    return f"received + home * {(1 - total_received) / num_restart_vertices!r}D"
