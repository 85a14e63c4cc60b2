"""The entry point of ``python -m edgeloom`` and ``spark-submit``."""

from edgeloom.cli import main

main()
