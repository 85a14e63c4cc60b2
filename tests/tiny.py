"""Two test graphs that are small enough to verify by hand."""

from __future__ import annotations

from edgeloom.graph import EdgeTable, PropertyGraph, Relation, VertexTable
from edgeloom.sources.frames import create_small_df

KNOWS = Relation("person", "knows", "person")
BUYS = Relation("person", "buys", "item")

PERSON_SCHEMA = "id bigint, name string, score double, age int, active boolean"
PERSON_ROWS = [
    (30, "c", 0.25, 41, True),
    (10, "a", 1.5, 23, True),
    (50, "e", None, 37, False),
    (20, "b", 2.0, 35, False),
    (40, "d", 0.0, 29, True),
]

# A reciprocal pair, two parallel edges, a self-loop, an edge to a sink vertex, and four
# dangling edges (null or unknown endpoint).
KNOWS_SCHEMA = "k bigint, s bigint, d bigint, w double"
KNOWS_ROWS = [
    (100, 30, 10, 0.5),
    (101, 10, 30, 1.0),
    (102, 10, 20, 2.0),
    (103, 10, 20, 3.0),
    (104, 20, 20, 4.0),
    (105, 30, 50, 1.5),
    (106, 10, 99, 9.0),
    (107, 98, 10, 9.0),
    (108, None, 20, 9.0),
    (109, 20, None, 9.0),
]

# Expected (pos, src, dst) of the valid edges in KNOWS_ROWS after indexing.
EXPECTED_INDEXED_EDGES = [
    (0, 0, 1),
    (1, 0, 1),
    (2, 0, 2),
    (3, 1, 1),
    (4, 2, 0),
    (5, 2, 4),
]


def persons(spark, extra_rows=()):
    return create_small_df(spark, [*PERSON_ROWS, *extra_rows], PERSON_SCHEMA)


def knows(spark, extra_rows=()):
    return create_small_df(spark, [*KNOWS_ROWS, *extra_rows], KNOWS_SCHEMA)


def social(spark) -> PropertyGraph:
    person_table = VertexTable(
        "person", persons(spark), "id", ["name", "score", "age", "active"]
    )
    knows_table = EdgeTable(KNOWS, knows(spark), "s", "d", ["w"], order=["k"])
    return PropertyGraph("social", [person_table], [knows_table])


def shop(spark) -> PropertyGraph:
    social_graph = social(spark)
    items_df = create_small_df(
        spark, [("c", 7.0), ("a", 3.0), ("b", 5.0)], "sku string, price double"
    )
    buys_df = create_small_df(
        spark,
        [(10, "b", 2), (30, "a", 1), (10, "a", 5)],
        "person_id bigint, sku string, qty int",
    )
    return PropertyGraph(
        "shop",
        [*social_graph.vertex_tables, VertexTable("item", items_df, "sku", ["price"])],
        [
            *social_graph.edge_tables,
            EdgeTable(BUYS, buys_df, "person_id", "sku", ["qty"]),
        ],
    )
