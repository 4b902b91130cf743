"""Tests that the first Python example in the README runs as written."""

import re
from pathlib import Path

from tests.building import HEADER, csv_line


def test_python_example_runs(spark, tmp_path, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    example = re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "csv").write_text(f"{HEADER}\n{csv_line()}\n")
    exec(example.replace('"/', f'"{tmp_path}/'), {"spark": spark})
    assert capsys.readouterr().out.count("MISSING IN EXCHANGE") == 2
