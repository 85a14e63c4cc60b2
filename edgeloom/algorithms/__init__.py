"""Graph algorithms on ``Graph``. They extend the table-to-dataset core with derived features."""
