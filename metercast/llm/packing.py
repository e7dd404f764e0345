"""Pack examples into training sequences under three simultaneous limits: tokens, segments and loss tokens.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., 2011): among the pieces that fit, repeatedly
add the one whose demand vector best aligns with the sequence's remaining capacity. Each task packs its own
partition one pool at a time, so tokens are never shuffled and memory is bounded by the pool size.
"""

import os
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, inline, lit, monotonically_increasing_id

from metercast.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    counts_to_offsets,
    slice_text_batches,
)
from metercast.llm.token_ids import ID_TYPE, Encoder, TokenIds, encoder_for
from metercast.sources import filesystem

SEGMENT_FIELDS = ("doc_id", "start", "length", "offset", "doc_tokens", "loss_tokens")
SEQUENCE_SCHEMA = f"token_ids binary, segments array<struct<{', '.join(f'{name}: long' for name in SEGMENT_FIELDS)}>>"
SEQUENCES_PER_BATCH = 500


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"Every limit must be at least 1: {self}")


class Piece(NamedTuple):
    """A contiguous slice of one example's token ids. The last `loss_tokens` tokens contribute to the loss."""

    doc_id: int | None
    start: int
    doc_tokens: int
    loss_tokens: int
    ids: np.ndarray


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str,
    limits: SequenceLimits = SequenceLimits(),
    end_id: int = 1,
    prompt: str | None = None,
    pool_size: int = 4096,
) -> DataFrame:
    """Pack `examples` (`doc_id`, `text`) and return one row per sequence.

    An example consists of the tokens of the optional `prompt` column, which are masked from the loss, followed by
    its text tokens and `end_id`. It is split only if it exceeds the limits of an empty sequence, and then into the
    longest pieces that fit. A null prompt or text is treated as empty, and every row is a separate example, even with
    a null or duplicate id. Ties between pieces are broken by input order.

    Each sequence has a `sequence_id`, unpadded `token_ids` encoded as little-endian uint32, and `segments`, each with
    its `offset` and `length` in the sequence and its `start` within the example's `doc_tokens`. Packing depends
    on input order, so write the sequences out before shuffling them.
    """
    spark = examples.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        filesystem.read_bytes(spark, tokenizer_file).decode()
    )

    def pack_partition(batches: Batches) -> Batches:
        # Disable tokenizer parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = encoder_for(tokenizer_broadcast.value)
        pieces = (
            piece
            for batch in slice_text_batches(batches)
            for piece in _split_examples(batch, encoder, limits, end_id)
        )
        for pool in batched(pieces, pool_size):
            demands = np.array(
                [(len(piece.ids), 1, piece.loss_tokens) for piece in pool]
            )
            for bins in batched(
                pack_bins_by_dot_product(demands, np.array(astuple(limits))),
                SEQUENCES_PER_BATCH,
            ):
                yield _to_record_batch(
                    [[pool[index] for index in indices] for indices in bins]
                )

    prompt_col = col(prompt) if prompt else lit("")
    inputs = examples.select(
        col("doc_id").cast("long"), "text", prompt_col.alias("prompt")
    )
    return map_batches(inputs, pack_partition, SEQUENCE_SCHEMA).select(
        monotonically_increasing_id().alias("sequence_id"), "*"
    )


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Return one row per segment, with its slice of `token_ids` and their checksum `ids_crc32`."""
    byte_offset, n_bytes = (
        (col(name) * ID_TYPE.itemsize).cast("int") for name in ("offset", "length")
    )
    segments = sequences.select("sequence_id", "token_ids", inline("segments"))
    return segments.withColumn(
        "token_ids", col("token_ids").substr(byte_offset + 1, n_bytes)
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        "token_ids",
    )


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> Iterator[list[int]]:
    """Greedily fill bins and yield each bin's row indices. Every row of `demands` must fit into an empty bin."""
    pending = np.arange(len(demands))
    pending_demands = np.ascontiguousarray(demands.T, np.float64)
    while len(pending):
        remaining_capacity = capacity.astype(np.float64)
        selected = []
        feasible = np.ones(len(pending), bool)
        while feasible.any():
            best = np.argmax(
                ((remaining_capacity / capacity**2) @ pending_demands) * feasible
            )
            selected.append(best)
            remaining_capacity -= pending_demands[:, best]
            feasible[best] = False
            for demand, available in zip(
                pending_demands, remaining_capacity, strict=True
            ):
                feasible &= demand <= available
        yield pending[selected].tolist()
        is_pending = np.ones(len(pending), bool)
        is_pending[selected] = False
        pending = pending[is_pending]
        pending_demands = pending_demands.compress(is_pending, axis=1)


def _split_examples(
    batch: pa.RecordBatch, encoder: Encoder, limits: SequenceLimits, end_id: int
) -> Iterator[Piece]:
    end_token = np.array([end_id], ID_TYPE)
    prompts, texts = (
        _split_ids_by_text(encoder(batch[name])) for name in ("prompt", "text")
    )
    for doc_id, prompt, text in zip(
        batch["doc_id"].to_pylist(), prompts, texts, strict=True
    ):
        ids = np.concatenate([prompt, text, end_token])
        start = 0
        while start < len(ids):
            loss_start = max(start, len(prompt))
            end = min(len(ids), start + limits.tokens, loss_start + limits.loss_tokens)
            yield Piece(
                doc_id, start, len(ids), max(end - loss_start, 0), ids[start:end]
            )
            start = end


def _split_ids_by_text(tokens: TokenIds) -> list[np.ndarray]:
    return np.split(tokens.ids, counts_to_offsets(tokens.counts)[1:-1])


def _to_record_batch(sequences: list[list[Piece]]) -> pa.RecordBatch:
    segments = []
    for sequence in sequences:
        offset = 0
        for piece in sequence:
            segments.append(
                (
                    piece.doc_id,
                    piece.start,
                    len(piece.ids),
                    offset,
                    piece.doc_tokens,
                    piece.loss_tokens,
                )
            )
            offset += len(piece.ids)
    segment_array = pa.array(
        segments, pa.struct([(name, pa.int64()) for name in SEGMENT_FIELDS])
    )
    token_ids = [b"".join(piece.ids for piece in sequence) for sequence in sequences]
    return pa.record_batch(
        {
            "token_ids": token_ids,
            "segments": to_list_array(
                segment_array, [len(sequence) for sequence in sequences]
            ),
        }
    )
