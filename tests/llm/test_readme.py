"""Tests that the example in the package's README runs unmodified."""

from pathlib import Path

from entiloom import llm
from entiloom.llm.recipe import read_table
from entiloom.llm.token_files import read_token_files
from tests.support.compare import assert_rows_equal, collect_tuples
from tests.support.fixtures import get_sample_dir


def test_readme_example_writes_packed_sequences(spark, tmp_path):
    namespace = {
        name: read_table(spark, get_sample_dir("sf0.001"), name)
        for name in ("documents", "labels")
    }
    namespace |= {"spark": spark, "output_folder": str(tmp_path)}
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    exec(readme.split("```python")[1].split("```")[0], namespace)
    sequences = collect_tuples(namespace["sequences"].select("sequence_id", "ids"))
    assert len(sequences) > 20
    assert_rows_equal(read_token_files(spark, str(tmp_path)).drop("start"), sequences)
