"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Run it as ``spark-submit corpus_pipeline.py TABLES OUTPUT``, where the folder ``TABLES`` holds
``documents.parquet`` and ``labels.parquet``. The stages and their settings are in ``entiloom.llm.recipe``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from entiloom.llm import recipe
from entiloom.session import build_session
from entiloom.store.scratch import discarding_scratch, scratch_path, write_rows

STAGES = [
    ("quality", recipe.filter_quality),
    ("language", recipe.filter_language),
    ("near_duplicates", recipe.drop_near_duplicates),
    ("mixing", recipe.mix_sources),
    ("packing", recipe.pack_sequences),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on the documents in ``input_dir`` and return the packed chunks.

    Each stage's result is written to shared storage as Parquet, and the next stage reads it from there.
    """
    docs = recipe.read_table(spark, input_dir, "documents")
    for name, stage in STAGES:
        with discarding_scratch():
            docs = write_rows(
                stage(spark, docs, input_dir), scratch_path(spark, name)
            ).rows
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
