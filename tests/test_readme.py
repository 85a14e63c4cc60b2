"""The code examples in the README run successfully."""

from __future__ import annotations

import re
from pathlib import Path

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_readme_examples_run_end_to_end(spark, sample, tmp_path):
    examples = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec("\n".join(examples), {"input_folder": sample, "output_folder": str(tmp_path)})
    assert (tmp_path / "dataset" / "_manifest.json").exists()
    assert "out_degree" in spark.read.parquet(f"{tmp_path}/nodes.parquet").columns
