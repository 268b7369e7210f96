"""Bounded, deterministic sampling of labelled documents for classifier training."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, least, lit, when, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from meteolake.llm import arrays, shingles
from meteolake.llm.texts import Columns, map_chunks, sanitize_text
from meteolake.workspace import materialize

MAX_LABELS = 1000

# The MinHash similarity threshold for near-duplicates, and the number of permutations.
_NEAR_SHARE, _ORDERS = 0.7, 64
_SHINGLE_WORDS = 3


@dataclass(frozen=True)
class LabelledSample:
    """A stratified sample with at most ``per_label`` documents per label.

    ``rows`` has the columns ``text``, ``label`` and ``draw``, the sampling rank within the label.
    ``population`` holds the document count of each label before sampling.
    """

    rows: DataFrame
    population: dict[Any, int]
    per_label: int

    def weight(self, label: Any) -> float:
        """Return the sampling weight of ``label``: how many documents each sampled one represents."""
        return max(1.0, self.population.get(label, 0) / self.per_label)


def _sample_ids_by_hash(
    labels: DataFrame, population: dict[Any, int], per_label: int
) -> DataFrame:
    """Select the ``per_label`` ids with the lowest hashes for each label, ranked in ``draw``."""
    # Pre-filter so that only about twice the limit reaches the driver, however frequent a label is.
    fraction = lit(1.0)
    oversample_size = 2 * per_label + 100
    for label, count in population.items():
        if count > oversample_size:
            fraction = least(
                fraction, when(col("label") == label, oversample_size / count)
            )
    unit_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    sampled_pdf = (
        labels.where(unit_hash <= fraction)
        .withColumn("ticket", unit_hash)
        .toArrow()
        .to_pandas()
    )
    sampled_pdf["draw"] = (
        sampled_pdf.sort_values(["ticket", "doc_id"]).groupby("label").cumcount() + 1
    )
    table = pa.Table.from_pandas(
        sampled_pdf[sampled_pdf["draw"] <= per_label], preserve_index=False
    )
    schema = StructType([*labels.schema, StructField("draw", LongType())])
    return labels.sparkSession.createDataFrame(table.drop_columns("ticket"), schema)


def draw_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> LabelledSample:
    """Sample the documents listed in ``labels`` (``doc_id``, ``label``) by a hash of the id.

    Drops null ids, null labels and documents with conflicting labels, and deduplicates identical
    texts within a label. Sampling shuffles only the ids; the texts are joined in afterwards.
    """
    consistent_df = (
        labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .where("label = other")
    )
    valid_labels_df = materialize(consistent_df.drop("other"), "labels")
    population = dict(valid_labels_df.groupBy("label").count().take(MAX_LABELS + 1))
    if len(population) > MAX_LABELS:
        raise ValueError(f"a classifier learns at most {MAX_LABELS} different labels")

    sampled_ids_df = broadcast(
        _sample_ids_by_hash(valid_labels_df, population, per_label)
    ).alias("drawn")
    sample_df = (
        docs.join(sampled_ids_df, "doc_id")
        .groupBy(sanitize_text().alias("text"), "drawn.label")
        .agg(F.min("drawn.draw").alias("draw"))
    )
    return LabelledSample(materialize(sample_df, "sample"), population, per_label)


def _minhash_sketches(docs: pa.RecordBatch) -> Columns:
    """Replace each text in ``docs`` with its MinHash sketch, dropping texts that have no words."""
    shingle_sets = shingles.shingle_sets(docs["text"], _SHINGLE_WORDS)
    starts = arrays.sizes_to_offsets(shingle_sets.sizes)[:-1][shingle_sets.sizes > 0]
    hashes = shingle_sets.features.astype(np.uint32)
    multipliers = (
        arrays.mix64(np.arange(_ORDERS, dtype=np.uint64)).astype(np.uint32) | 1
    )
    sketches = np.column_stack(
        [np.minimum.reduceat(hashes * m, starts) for m in multipliers]
    )
    non_empty_docs = docs.drop_columns("text").filter(shingle_sets.sizes > 0)
    return {**non_empty_docs.to_pydict(), "sketch": [row.tobytes() for row in sketches]}


def deduplicate_sample(sample: LabelledSample) -> LabelledSample:
    """Remove texts that are near-duplicates of an earlier sampled text with the same label.

    They are not independent evidence: a large cluster makes all its words look typical of a label.
    """
    keyed_df = sample.rows.withColumn("key", xxhash64("text", "label"))
    schema = f"{keyed_df.drop('text').schema.toDDL()}, sketch BINARY"
    sketches_pdf = map_chunks(keyed_df, _minhash_sketches, schema).toArrow().to_pandas()
    duplicate_keys = []
    for _, group in sketches_pdf.sort_values(["draw", "key"]).groupby("label"):
        sketches = np.array(
            [np.frombuffer(sketch, np.uint32) for sketch in group["sketch"]]
        )
        for i, key in enumerate(group["key"]):
            match_counts = (sketches[:i] == sketches[i]).sum(axis=1)
            if match_counts.max(initial=0) >= _NEAR_SHARE * _ORDERS:
                duplicate_keys.append(key)
    if not duplicate_keys:
        return sample
    duplicates_df = keyed_df.sparkSession.createDataFrame(
        pa.table({"key": duplicate_keys})
    )
    deduplicated_df = keyed_df.join(broadcast(duplicates_df), "key", "left_anti").drop(
        "key"
    )
    return replace(sample, rows=materialize(deduplicated_df, "folded-sample"))
