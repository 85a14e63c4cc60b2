"""Operators that turn tables into graphs: ids, adjacency, features, datasets and maintenance."""
