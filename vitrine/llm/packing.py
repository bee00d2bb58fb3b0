"""Tokenize documents and pack them into training sequences of several context sizes, without a shuffle.

Each task buffers its documents into bounded-size pools and packs each pool independently (see `packing_plan`).
Per pool, at most one sequence out of thousands and one step per tier are left underfilled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm import ragged
from vitrine.llm.batches import Columns, map_batches, sanitize_text
from vitrine.llm.packing_plan import PackingPlan, Window
from vitrine.llm.vocabularies import CachedEncoder, Vocabulary

POOL_TOKENS = 4 << 20
# Per-document overhead, in tokens, added to the pool size. This also bounds the number of documents in a pool.
DOCUMENT_OVERHEAD = 16
WINDOWS_PER_BATCH = 512
PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "tier int, step_id long, rank int, token_ids binary"
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    plan: PackingPlan = PackingPlan(),
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document piece.

    A piece covers `length` of the document's `doc_tokens` tokens from `start`, placed at `offset` in `sequence_id`.
    `token_ids` stores them as little-endian unsigned 32-bit integers. `tier` is the sequence's context size, and
    `step_id` and `rank` identify its training step and worker. Sequence and step ids are unique but not consecutive.

    `end_id` is appended to every document, so a null or empty text becomes that single token. Rows with null or
    duplicate ids are still packed, and empty input produces no pieces. The layout depends on the row order within
    each partition, so write the result once and read it back rather than recomputing it.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"),
        sanitize_text(),
        F.spark_partition_id().alias("partition"),
    )
    return map_batches(
        rows,
        partial(_pack, vocabulary, end_id, plan, pool_tokens),
        PIECES_SCHEMA,
        batch_bytes=4 << 20,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Combine stored pieces into one row per sequence, with `token_ids` and piece `lengths` for attention masking."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        pieces.groupBy("sequence_id", "tier", "step_id", "rank")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "tier",
            "step_id",
            "rank",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
        )
    )


class _DocumentPool:
    """A buffer of tokenized documents to be packed together."""

    def __init__(self, chunks: list[tuple[pa.Array, np.ndarray, np.ndarray]]):
        doc_ids, token_ids, lengths = zip(*chunks)
        self._doc_ids = pa.concat_arrays(doc_ids)
        self._ids = np.concatenate(token_ids)
        self.lengths = np.concatenate(lengths)
        self._offsets = ragged.lengths_to_offsets(self.lengths)

    def pieces(
        self, windows: list[Window], first_sequence_id: int, first_step_id: int
    ) -> Columns:
        doc_indices, start, length = np.array(
            [piece for window in windows for piece in window.pieces]
        ).T
        window_offsets = ragged.lengths_to_offsets(
            np.array([len(window.pieces) for window in windows])
        )
        window_indices = ragged.owners(window_offsets)
        tier, step, rank = np.array([window[:3] for window in windows])[
            window_indices
        ].T
        token_offsets = ragged.lengths_to_offsets(length)
        token_ids = self._ids[
            ragged.concat_ranges(self._offsets[doc_indices] + start, length)
        ]
        buffers = [
            None,
            pa.py_buffer(token_offsets * token_ids.itemsize),
            pa.py_buffer(token_ids),
        ]
        return {
            "doc_id": self._doc_ids.take(doc_indices),
            "start": start,
            "length": length,
            "doc_tokens": self.lengths[doc_indices],
            "sequence_id": first_sequence_id + window_indices,
            "offset": token_offsets[:-1]
            - token_offsets[window_offsets[window_indices]],
            "tier": tier,
            "step_id": first_step_id + step,
            "rank": rank,
            "token_ids": pa.Array.from_buffers(pa.large_binary(), len(length), buffers),
        }


def _pack(
    vocabulary: Vocabulary,
    end_id: int,
    plan: PackingPlan,
    pool_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    n_sequences = n_steps = 0
    for partition_id, pool in _iter_pools(
        CachedEncoder(vocabulary), end_id, pool_tokens, batches
    ):
        windows = list(plan.windows(pool.lengths.tolist()))
        base_id = partition_id << 32
        for i in range(0, len(windows), WINDOWS_PER_BATCH):
            yield pool.pieces(
                windows[i : i + WINDOWS_PER_BATCH],
                base_id + n_sequences + i,
                base_id + n_steps,
            )
        n_sequences = n_sequences + len(windows)
        n_steps = n_steps + windows[-1].step + 1


def _iter_pools(
    encoder: CachedEncoder,
    end_id: int,
    pool_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, _DocumentPool]]:
    chunks, pool_size = [], 0
    for batch in batches:
        partition_id = batch["partition"][0].as_py()
        token_ids, offsets = encoder.encode_texts(batch["text"])
        chunks.append(
            (
                batch["doc_id"],
                np.insert(token_ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
            )
        )
        pool_size += len(token_ids) + DOCUMENT_OVERHEAD * len(batch)
        if pool_size >= pool_tokens:
            yield partition_id, _DocumentPool(chunks)
            chunks, pool_size = [], 0
    if chunks:
        yield partition_id, _DocumentPool(chunks)
