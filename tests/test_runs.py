"""End-to-end tests of workspace state after successful and failed runs."""

import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, when

from entiloom import cli
from entiloom.feeds.sample_data import generate_tables
from entiloom.functions.times import parse_datetime
from entiloom.jobs.dead_letters import reprocess
from entiloom.jobs.drain import drain
from entiloom.jobs.run import trigger
from entiloom.store.tables import RUNS
from tests.support.compare import collect_tuples
from tests.support.model import NOW

LATER = NOW + timedelta(minutes=1)


@pytest.fixture(scope="module")
def tables(spark):
    """Generate tables for 200 customers, where customer 7 has an empty name and customers 8 and 9 share a name."""
    generated = generate_tables(spark, 0.002, NOW)
    name_col = expr(
        "CASE WHEN c_custkey = 7 THEN '' WHEN c_custkey IN (8, 9) THEN 'Shared' ELSE c_name END"
    )
    return replace(
        generated, customers=generated.customers.withColumn("c_name", name_col)
    )


def increment_customer_balances(tables, condition):
    """Return the tables with the balance increased by 1 and `updated_at` advanced for matching customers."""
    updates = {
        "c_acctbal": expr(f"if({condition}, c_acctbal + 1, c_acctbal)"),
        "updated_at": when(expr(condition), LATER).otherwise(col("updated_at")),
    }
    return replace(tables, customers=tables.customers.withColumns(updates))


def read_run_records(workspace, *columns):
    return collect_tuples(workspace.read(RUNS).orderBy("started_at").select(*columns))


def test_cli_loads_generated_source(spark, tmp_path, capsys):
    source_dir = str(tmp_path / "source")
    workspace_dir = str(tmp_path / "workspace")
    cli.main(["generate", source_dir, "--scale", "0.001"], spark)
    cli.main(
        ["run", workspace_dir, "customers", source_dir, "--mode", "initial"], spark
    )
    assert "inserted=100" in capsys.readouterr().out
    for command in (
        "promote",
        "reprocess",
        "restage",
        "cleanup",
        "purge",
        "reap",
        "unused",
    ):
        cli.main([command, workspace_dir], spark)
    with pytest.raises(SystemExit):
        cli.main(["drain", workspace_dir], spark)
    cli.main(["drain", workspace_dir, "--all"], spark)
    cli.main(["compact", workspace_dir, "applied_offsets"], spark)
    cli.main(["seed", workspace_dir, "2026-04-01", "tpch_order"], spark)
    cli.main(["compact", workspace_dir, "entities"], spark)
    capsys.readouterr()
    for name in cli.REPORTS:
        cli.main(["report", workspace_dir, name], spark)
    output = capsys.readouterr().out.replace(" ", "")
    assert "|customer|100|" in output and "|2026-04-01|false|" in output


def test_readme_feed_example_runs(spark, tmp_path):
    vendors = [(1, "Paid Up", 0.0, NOW), (2, "Overdrawn", -1.0, NOW)]
    spark.createDataFrame(
        vendors, ["id", "name", "balance", "updated_at"]
    ).createOrReplaceTempView("vendors")
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    namespace = {"spark": spark, "store_folder": str(tmp_path)}
    exec(readme.split("```python")[1].split("```")[0], namespace)
    assert (
        namespace["run"].promotion.inserted,
        namespace["run"].extraction.transform_failed,
    ) == (1, 1)
