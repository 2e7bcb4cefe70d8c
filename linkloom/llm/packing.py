"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024), without padding or mixing documents."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from linkloom.llm.corpus import deduplicate_and_measure
from linkloom.llm.kernels.arrays import binary_array, lengths_to_offsets, parent_indices
from linkloom.llm.shuffles import running_total
from linkloom.llm.tokenizer import (
    ENCODER_TASK_BYTES,
    select_utf8_text,
    encode_batches,
    broadcast_tokenizer,
)
from linkloom.sources.workspace import materialize


class PackedDocuments(NamedTuple):
    """Materialized ``pieces``: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32)."""

    pieces: DataFrame

    def sequences(self, *content_cols: Column | str) -> DataFrame:
        """Return one sequence per piece, at ``offset`` 0, selecting ``content_cols`` instead of ``ids`` if given.

        ``sequence_id`` is a global zero-based row number, ordered by ``length``, ``doc_id`` and ``start``.
        """
        rows = self.pieces.select(
            "doc_id", "start", "length", *(content_cols or ["ids"]), "doc_tokens"
        )
        numbered = running_total(
            rows, ["length", "doc_id", "start"], lit(1), "sequence_id"
        )
        return numbered.withColumn("offset", lit(0).cast("long"))

    def write(self, folder: str) -> None:
        """Write the sequences as Parquet, partitioned by length so a trainer can read equal-length batches."""
        self.sequences().write.partitionBy("length").parquet(folder)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int = 2048
) -> PackedDocuments:
    """Encode each text with a byte-level tokenizer, append ``end_id``, and split the token ids into pieces.

    A document yields as many pieces of ``max_length`` as fit, then one per set bit of the remaining length, longest
    first, so every token belongs to exactly one piece. A null or empty text yields one piece containing only
    ``end_id``. Long texts are not truncated, rows are deduplicated by id, rows with a null id are dropped, other
    columns are ignored, and empty input produces an empty result.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    corpus = deduplicate_and_measure(docs)
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path, byte_level=True)
    split_pieces = partial(
        _split_into_pieces, definition=definition, end_id=end_id, max_length=max_length
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    texts = select_utf8_text(corpus.rows).coalesce(corpus.tasks(ENCODER_TASK_BYTES))
    return PackedDocuments(materialize(texts.mapInArrow(split_pieces, schema), "zstd"))


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    max_length: int,
) -> Iterator[pa.RecordBatch]:
    piece_sizes = max_length >> np.arange(max_length.bit_length())
    for doc_ids, token_ids, doc_offsets in encode_batches(batches, definition, end_id):
        token_counts = np.diff(doc_offsets)
        piece_counts = token_counts[:, None] // piece_sizes
        piece_counts[:, 1:] %= 2
        rows = parent_indices(piece_counts.sum(axis=1))
        lengths = np.tile(piece_sizes, len(token_counts)).repeat(piece_counts.ravel())
        piece_offsets = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(rows),
                "start": piece_offsets[:-1] - doc_offsets[rows],
                "length": lengths,
                "doc_tokens": token_counts[rows],
                "ids": binary_array(token_ids, piece_offsets),
            }
        )
