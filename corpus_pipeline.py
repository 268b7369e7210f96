"""Build training sequences from raw documents: filter, deduplicate, remove repeats and pack."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meteolake.llm import corpus, stages
from meteolake.workspace import materialize_with_cleanup

STAGES = [
    ("quality", stages.drop_low_quality),
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_duplicates),
    ("repeated_passages", stages.cut_repeated_passages),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed output.

    Each stage's output is materialized as Parquet in shared scratch space, so losing an executor
    only reruns that executor's tasks. Intermediate outputs are deleted; only the final one remains.
    """

    def run_stages() -> DataFrame:
        docs = corpus.read(spark, sf_dir, "documents")
        for name, stage in STAGES[:-1]:
            docs = materialize_with_cleanup(
                spark, name, partial(stage, spark, docs, sf_dir)
            )
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_with_cleanup(spark, STAGES[-1][0], run_stages)
