"""Tests for reading graph input from named views, in-memory containers and edge files."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from edgeloom.operators.adjacency import build_csr
from edgeloom.sources.edge_files import import_lines, read_edge_files
from edgeloom.sources.frames import as_frame
from edgeloom.sources.tables import FolderTables
from tests import tiny
from tests.support import rows_of


def as_view(frame):
    view_name = f"tiny_{frame.columns[0]}"
    frame.createOrReplaceTempView(view_name)
    return view_name


def as_indexed_frame(frame):
    pandas_df = frame.toArrow().to_pandas(types_mapper=pd.ArrowDtype)
    return pandas_df.set_axis([f"row {i}" for i in range(len(pandas_df))])


CONTAINER_CONVERTERS = {
    "view": as_view,
    "pandas": as_indexed_frame,
    "dict": lambda frame: frame.toArrow().to_pydict(),
    "arrow": lambda frame: frame.toArrow(),
    "arrow stream": lambda frame: frame.toArrow().to_reader(),
}


@pytest.mark.parametrize("kind", CONTAINER_CONVERTERS)
def test_all_input_types_produce_same_adjacency(spark, kind):
    edges, vertices = map(
        CONTAINER_CONVERTERS[kind], (tiny.knows(spark), tiny.persons(spark))
    )
    assert (
        rows_of(build_csr(spark, edges, "s", "d", vertices, "id").edges)
        == tiny.EXPECTED_INDEXED_EDGES
    )


def test_input_containers_are_not_mutated(spark):
    edges = pd.DataFrame({"s": [2, 1], "d": [1, 1], "rowid": [7, 7]}, index=[5, 5])
    vertices = {"id": [1, 2]}
    original_edges = edges.copy()
    build_csr(spark, edges, "s", "d", vertices, "id", edge_ids=True)
    pd.testing.assert_frame_equal(edges, original_edges)
    assert vertices == {"id": [1, 2]}


def test_widens_types_unsupported_by_spark(spark):
    frame = as_frame(
        spark,
        {
            "small": np.array([255], np.uint8),
            "large": np.array([2**64 - 1], np.uint64),
            "matrix": np.array([[1, 2]], np.uint32),
            "category": pa.array(["a"]).dictionary_encode(),
        },
    )
    assert rows_of(frame) == [(255, Decimal(2**64 - 1), [1, 2], "a")]


@pytest.mark.parametrize("table", [[(1, 2)], np.zeros((2, 2)), 3, None])
def test_rejects_unsupported_input_types(spark, table):
    with pytest.raises(TypeError, match="as a table"):
        as_frame(spark, table)


def test_edge_file_import_quarantines_invalid_lines(spark, tmp_path):
    # The invalid lines are synthetic test data.
    (tmp_path / "upload.csv").write_text("10,20,0.5,\n10;20\n10,99,,\n")
    tables = FolderTables(spark, str(tmp_path))
    lines_df = read_edge_files(spark, f"{tmp_path}/*.csv")
    import_lines(lines_df, tiny.social(spark).vertex_tables[0], tables, "good", "bad")
    assert rows_of(tables.read("good")) == [("upload.csv", 10, 20, 0.5, None)]
    assert rows_of(tables.read("bad"), "file_name", "raw_text", "status") == [
        ("upload.csv", "10,99,,", "unknown_vertex"),
        ("upload.csv", "10;20", "bad_shape"),
    ]
