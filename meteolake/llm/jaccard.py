"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Deduplicate identical texts, keeping one representative of each.
2. Compute each set's PartEnum signatures, and count the sets per signature in one shuffle.
3. Keep the rarest signatures of each set that guarantee a collision with every similar set. Most
   sets keep none, as their unique signatures rule out a match, so boilerplate adds no candidates.
4. Compare the sets that share a selected signature exactly, tile by tile (see ``tiles``). A tile
   returns one spanning link per set instead of all pairs; the links give the connected components.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    desc,
    expr,
    greatest,
    least,
    max_by,
    sha2,
    struct,
    unhex,
)

from meteolake.llm import arrays, shingles, tiles
from meteolake.llm.partenum import PartEnum, Signatures, select_signatures
from meteolake.llm.texts import Columns, map_chunks, sanitize_text
from meteolake.workspace import materialize, materialize_with_cleanup

# Signatures that are very common in a document sample are ranked last without an exact count,
# which keeps hot keys out of the shuffle. The sample does not affect which links are found.
_SAMPLED_DOCUMENTS = 8192
_COMMON_MIN_COUNT = 4
_MAX_COMMON = 1 << 16
_COMMON_RANK = 1 << 60


def _component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        np.minimum.at(min_labels, labels, min_labels.copy())
        labels = min_labels[min_labels]


@dataclass(frozen=True)
class _SimilarityJoin:
    """The stages of the similarity join for a given shingle width and threshold."""

    width: int
    scheme: PartEnum

    def _signatures(self, batch: pa.RecordBatch) -> tuple[np.ndarray, Signatures]:
        sets = shingles.shingle_sets(batch["text"], self.width)
        return sets.sizes, self.scheme.signatures(sets)

    def _signature_rows(
        self, texts: DataFrame, exclude_bc: Broadcast | None = None
    ) -> DataFrame:
        def explode_signatures(batch: pa.RecordBatch) -> Columns:
            signatures = self._signatures(batch)[1]
            values = signatures.values.reshape(-1)
            row_idx = signatures.owners()
            if exclude_bc is not None:
                mask = ~pc.is_in(values, exclude_bc.value["signature"]).to_numpy(
                    zero_copy_only=False
                )
                values, row_idx = values[mask], row_idx[mask]
            return {"signature": values, "doc_id": batch["doc_id"].take(row_idx)}

        return map_chunks(texts, explode_signatures, "signature BIGINT, doc_id BIGINT")

    def common_signatures(self, texts: DataFrame) -> pa.Table:
        """Return the signatures frequent in a sample, with a ``frequency`` above any real count."""
        fraction = _SAMPLED_DOCUMENTS / max(_SAMPLED_DOCUMENTS, texts.count())
        sampled = self._signature_rows(texts.sample(fraction, seed=0))
        frequent = (
            sampled.groupBy("signature").count().filter(f"count >= {_COMMON_MIN_COUNT}")
        )
        top = frequent.orderBy(desc("count"), "signature").limit(_MAX_COMMON)
        return top.selectExpr(
            "signature", f"count + {_COMMON_RANK} AS frequency"
        ).toArrow()

    def shared_signatures(self, texts: DataFrame, common_bc: Broadcast) -> DataFrame:
        """Collect each document's non-unique signatures and their counts, excluding common ones."""
        counted = self._signature_rows(texts, common_bc).withColumn(
            "frequency", count("*").over(Window.partitionBy("signature"))
        )
        shared = collect_set(struct("signature", "frequency")).alias("shared")
        return counted.filter("frequency > 1").groupBy("doc_id").agg(shared)

    def with_needed_signatures(
        self, representatives: DataFrame, common_bc: Broadcast
    ) -> DataFrame:
        """Compute each set's size and required signatures; ``text`` is null if it needs none."""

        def select_for_batch(batch: pa.RecordBatch) -> Columns:
            sizes, signatures = self._signatures(batch)
            values = signatures.values.reshape(-1)
            row_idx = signatures.owners()
            shared_counts = pa.Table.from_struct_array(batch["shared"].flatten())
            lookup = pa.concat_tables(
                [common_bc.value, shared_counts], promote_options="default"
            )
            matched = lookup["frequency"].take(pc.index_in(values, lookup["signature"]))
            frequency = matched.fill_null(0).to_numpy()
            exceeds_copies = frequency > batch["copies"].to_numpy()[row_idx]
            selected = select_signatures(signatures, frequency * exceeds_copies)
            counts = np.bincount(row_idx[selected], minlength=len(batch))
            return {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "copies": batch["copies"],
                "n_shingles": sizes,
                "signatures": pa.ListArray.from_arrays(
                    arrays.sizes_to_offsets(counts), values[selected]
                ),
                "text": batch["text"].take(
                    pa.array(np.arange(len(batch)), mask=counts == 0)
                ),
            }

        schema = (
            "doc_id BIGINT, digest BINARY, copies BIGINT, n_shingles BIGINT,"
            " signatures ARRAY<BIGINT>, text STRING"
        )
        return map_chunks(representatives, select_for_batch, schema)

    def compare(self, sets: DataFrame, tile_assignments: DataFrame) -> DataFrame:
        """Compare the sets in each tile, returning one row per tile and linked set.

        ``root`` is the smallest connected id in the tile; ``links`` counts duplicates too.
        """

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            ids = tile["doc_id"].to_numpy()
            block = tile["block"].to_numpy()
            left, right = (
                np.flatnonzero(block == tile[col][0].as_py()) for col in ("low", "high")
            )
            sets = shingles.shingle_sets(tile["text"].combine_chunks(), self.width)
            adjacency = np.zeros((len(tile), len(tile)), bool)
            adjacency[np.ix_(left, right)] = shingles.pairwise_similar(
                sets, left, right, self.scheme.percent
            )
            adjacency |= adjacency.T
            np.fill_diagonal(adjacency, False)
            counts = adjacency @ tile["copies"].to_numpy()
            columns = {
                "doc_id": ids,
                "root": ids[_component_labels(adjacency)],
                "links": counts,
            }
            return pa.table(columns).filter(counts > 0)

        links = (
            sets.filter("text IS NOT NULL")
            .join(tile_assignments, "doc_id")
            .withColumns(
                {"low": least("block", "other"), "high": greatest("block", "other")}
            )
            .select("cluster", "low", "high", "block", "doc_id", "copies", "text")
            .groupBy("cluster", "low", "high")
            .applyInArrow(compare_tile, "doc_id BIGINT, root BIGINT, links BIGINT")
        )
        return materialize(links, "links")

    def run(self, texts: DataFrame, count_links: bool) -> DataFrame:
        """Run the join. See :func:`find_similar_documents` for the output columns."""
        digest = unhex(sha2("text", 256))
        # Hash first so that the aggregation does not sort the full texts.
        hashed = texts.select("doc_id", digest.alias("digest"))
        members = materialize(
            hashed.groupBy("doc_id").agg(expr("max(digest) digest")), "members"
        )
        duplicate_groups = members.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
        common_bc = texts.sparkSession.sparkContext.broadcast(
            self.common_signatures(texts)
        )
        shared = materialize(
            self.shared_signatures(texts, common_bc), "shared-signatures"
        )
        representatives = (
            texts.groupBy("doc_id")
            .agg(max_by("text", digest).alias("text"))
            .join(duplicate_groups, "doc_id")
            .join(shared, "doc_id", "left")
        )
        sets = materialize(
            self.with_needed_signatures(representatives, common_bc), "sets"
        )

        links = tiles.compare_candidates(sets, partial(self.compare, sets), count_links)
        link_counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
        per_group = (
            sets.drop("signatures", "text")
            .join(tiles.components(links), "doc_id", "left")
            .join(link_counts, "doc_id", "left")
            .withColumnRenamed("doc_id", "first_copy")
        )
        per_document = members.join(per_group, "digest").selectExpr(
            "doc_id",
            "n_shingles",
            "IF(n_shingles = 0, doc_id, coalesce(component, first_copy)) AS component_id",
            "IF(n_shingles = 0, 0, copies - 1 + coalesce(links, 0)) AS n_links",
        )
        return per_document if count_links else per_document.drop("n_links")


def find_similar_documents(
    docs: DataFrame, width: int = 5, percent: int = 80, count_links: bool = True
) -> DataFrame:
    """Link documents whose ``width``-word shingles have Jaccard similarity >= ``percent`` percent.

    Returns one row per ``doc_id`` with ``n_shingles``, the size of its shingle set;
    ``component_id``, the smallest id in its connected component; and ``n_links``, the number of
    other documents it links to. There are no false negatives, and the threshold is inclusive. If
    ``count_links`` is false, ``n_links`` is omitted, which avoids all-pairs comparisons within
    large groups of near-duplicates.

    Text that is null or has no words yields an empty set and no links. Rows with a null id are
    dropped. Rows with the same id are treated as one document; if their texts differ, the one with
    the greatest SHA-256 is used. Other columns are ignored.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    run_join = partial(
        _SimilarityJoin(width, PartEnum(percent)).run, texts, count_links
    )
    return materialize_with_cleanup(docs.sparkSession, "similar-documents", run_join)
