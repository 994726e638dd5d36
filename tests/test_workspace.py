"""Tests for workspace commits, upserts, ID generation and scratch storage."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from entiloom.jobs.retention import compact
from entiloom.store.ids import fresh_ids
from entiloom.store.scratch import discarding_scratch, materialize, scratch_path
from entiloom.store.tables import Table

NOTES = Table("notes", {"id": "bigint", "text": "string"}, key=("id",), id_column="id")
COPIES = Table("copies", NOTES.columns)


def create_notes_df(spark, start, end, text):
    return spark.range(start, end, numPartitions=2).selectExpr(
        "id", f"'{text}' AS text"
    )


def test_scratch_uses_checkpoint_dir_and_cleanup_is_scoped_to_context(spark):
    retained = materialize(spark.range(3), "kept")
    with discarding_scratch():
        discarded = materialize(retained.rows, "discarded")
    assert spark.conf.get("spark.checkpoint.dir") in retained.path
    assert (
        retained.rows.count() == 3 and not Path(urlparse(discarded.path).path).exists()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "anything")
