"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output from Parquet, so losing an executor never recomputes
more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverloom.llm import jobs
from riverloom.runtime import new_scratch_path
from riverloom.sources.tables import read_table

STAGES = [
    ("language_id", jobs.keep_known_languages),
    ("line_dedup", jobs.remove_repeated_lines),
    ("simhash_near_dedup", jobs.remove_near_duplicates),
    ("decontamination", jobs.remove_contaminated),
    ("best_fit_packing", jobs.pack_documents),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the layout of the packed chunks.

    Each stage writes to a new directory under ``out_dir``, named after the stage. ``out_dir`` defaults
    to a scratch directory in ``spark.checkpoint.dir``, which exists for the lifetime of the application.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs
