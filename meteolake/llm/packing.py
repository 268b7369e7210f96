"""Pack tokenized documents into training sequences with online, bounded-space bin packing.

Each task tokenizes its documents and keeps a fixed number of windows open. Each chunk goes into the
best-fit window; if none fits, the fullest is emitted to free a slot. Windows still open at the end
are merged across small groups of tasks. Only these leftover windows are shuffled.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from meteolake.llm import word_cache
from meteolake.llm.texts import (
    iter_chunks,
    configure_workers,
    release_memory,
    sanitize_text,
)
from meteolake.llm.token_ids import load_encoder
from meteolake.workspace import materialize

_PACKED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "leftover": pa.bool_(),
    }
)
# A sequence id holds the partition id in its high bits and a per-task counter in this many low bits.
_TASK_SHIFT = 32
_TASKS_PER_MERGE = 8
_WINDOWS_PER_BATCH = 256


class DocumentChunk(NamedTuple):
    """A contiguous span of token ids, with its start offset and the document's total token count."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def part(self, begin: int, end: int | None = None) -> DocumentChunk:
        """Return a slice of this chunk, copied so that the original buffer can be freed."""
        return self._replace(start=self.start + begin, ids=self.ids[begin:end].copy())


@dataclass
class Window:
    """A training sequence that is being filled with chunks."""

    room: int
    pieces: list[DocumentChunk] = field(default_factory=list)

    def take(self, chunk: DocumentChunk) -> DocumentChunk | None:
        """Append as much of ``chunk`` as fits and return the remainder, if any."""
        num_tokens = min(self.room, len(chunk.ids))
        self.pieces.append(chunk.part(0, num_tokens))
        self.room -= num_tokens
        return chunk.part(num_tokens) if num_tokens < len(chunk.ids) else None


_CAPACITY_KEY = attrgetter("room")


@dataclass
class BestFitPacker:
    """Best-fit bin packer that keeps one task's open windows sorted fullest first."""

    length: int
    max_open: int
    max_padding: int
    windows: list[Window] = field(default_factory=list)

    def place(self, chunk: DocumentChunk) -> Iterator[Window]:
        """Pack a chunk of any length and yield the windows completed as a result."""
        aligned_end = len(chunk.ids) - len(chunk.ids) % self.length
        for begin in range(0, aligned_end, self.length):
            yield Window(0, [chunk.part(begin, begin + self.length)])
        remainder = chunk.part(aligned_end) if aligned_end < len(chunk.ids) else None
        while remainder is not None:
            best_idx = bisect.bisect_left(
                self.windows, len(remainder.ids), key=_CAPACITY_KEY
            )
            if best_idx == self.max_open:
                fullest = self.windows.pop(0)
                if fullest.room > self.max_padding:
                    remainder = fullest.take(remainder)
                yield fullest
                continue
            window = (
                self.windows.pop(best_idx)
                if best_idx < len(self.windows)
                else Window(self.length)
            )
            remainder = window.take(remainder)
            if window.room:
                bisect.insort(self.windows, window, key=_CAPACITY_KEY)
            else:
                yield window

    def drain(self) -> Iterator[Window]:
        """Flush all open windows, filling the fullest with chunks from the emptiest."""
        pending: list[DocumentChunk] = []
        while self.windows or pending:
            window = self.windows.pop(0) if self.windows else Window(self.length)
            while window.room > self.max_padding and (pending or self.windows):
                pending = pending or self.windows.pop().pieces
                if (remainder := window.take(pending.pop())) is not None:
                    pending.append(remainder)
            yield window


def _to_record_batches(
    windows: Iterable[Window], sequence_ids: Iterator[int], leftover: bool = False
) -> Iterator[pa.RecordBatch]:
    """Yield record batches with one row per chunk, giving each window the next of ``sequence_ids``."""
    windows = iter(windows)
    while window_batch := list(islice(windows, _WINDOWS_PER_BATCH)):
        rows = []
        for window, sequence_id in zip(window_batch, sequence_ids, strict=False):
            offset = 0
            for doc_id, start, doc_tokens, ids in window.pieces:
                id_bytes = ids.astype("<u4").tobytes()
                placement = sequence_id, offset, leftover
                rows.append((doc_id, start, len(ids), id_bytes, doc_tokens, *placement))
                offset += len(ids)
        yield pa.record_batch(list(map(list, zip(*rows, strict=True))), _PACKED_SCHEMA)


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    separator_id: int,
    length: int = 2048,
    open_windows: int = 64,
    max_padding: int = 8,
) -> DataFrame:
    """Tokenize each ``text``, append ``separator_id`` and pack the token ids into sequences.

    Returns one row per chunk: ``doc_id``; ``start``, the token offset within the document;
    ``length``; ``ids`` as little-endian 32-bit integers; ``doc_tokens``; ``sequence_id``, unique but
    not consecutive; and ``offset`` within that sequence. A document is split only if it exceeds the
    sequence length, or to fill a window that would otherwise need more than ``max_padding`` padding
    tokens. At most one sequence per eight tasks exceeds that limit. Set
    ``max_padding = length - 1`` to never split short documents.

    Null or empty text produces only the separator. Every row is packed as a separate document,
    including duplicates and rows with a null id. Best-fit ties go to the window that reached that
    capacity first. Other columns are ignored. Packing depends on row order, so the placement is
    materialized to keep it from changing after an executor is lost.
    """
    if not (open_windows > 0 and 0 <= max_padding < length):
        raise ValueError(
            "packing needs an open window, and less padding than a sequence is long"
        )
    configure_workers(docs.sparkSession)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        load_encoder(tokenizer_path)
    )
    make_packer = partial(BestFitPacker, length, open_windows, max_padding)

    def tokenize_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[DocumentChunk]:
        for batch in batches:
            for sub_batch in iter_chunks(batch, word_cache.CHUNK_BYTES):
                encoded = broadcast_encoder.value(sub_batch["text"]).to_numpy(
                    zero_copy_only=False
                )
                release_memory()
                for doc_id, ids in zip(
                    sub_batch["doc_id"].to_pylist(), encoded, strict=True
                ):
                    yield DocumentChunk(
                        doc_id, 0, len(ids) + 1, np.append(ids, np.int32(separator_id))
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = make_packer()
        sequence_ids = count(TaskContext.get().partitionId() << _TASK_SHIFT)
        completed = (
            window
            for chunk in tokenize_documents(batches)
            for window in packer.place(chunk)
        )
        yield from _to_record_batches(completed, sequence_ids)
        yield from _to_record_batches(packer.windows, sequence_ids, leftover=True)

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        packer, completed = make_packer(), []
        rows = leftovers.to_pylist()
        for row in sorted(
            rows, key=lambda r: (-r["length"], r["sequence_id"], r["offset"])
        ):
            ids = np.frombuffer(row["ids"], "<u4")
            completed += packer.place(
                DocumentChunk(row["doc_id"], row["start"], row["doc_tokens"], ids)
            )
        # Leftovers hold their task's highest sequence ids, so ids from the minimum up are safe to reuse.
        sequence_ids = count(min(row["sequence_id"] for row in rows))
        return pa.Table.from_batches(
            _to_record_batches([*completed, *packer.drain()], sequence_ids),
            _PACKED_SCHEMA,
        )

    schema = from_arrow_schema(_PACKED_SCHEMA)
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    packed = materialize(texts.mapInArrow(pack_partition, schema), "pieces")
    merge_key = expr(f"shiftright(sequence_id, {_TASK_SHIFT}) div {_TASKS_PER_MERGE}")
    merged = (
        packed.where("leftover")
        .groupBy(merge_key)
        .applyInArrow(merge_leftovers, schema)
    )
    return packed.where("NOT leftover").unionByName(merged).drop("leftover")
