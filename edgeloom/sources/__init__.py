"""Graph data sources: named tables, in-memory containers, catalogs and files."""
