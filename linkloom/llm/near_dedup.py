"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact Jaccard verification and union-find."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from linkloom.llm.corpus import select_binary_text, deduplicate_by_id, exclude_documents
from linkloom.llm.kernels.arrays import list_array, lengths_to_offsets, split_batches
from linkloom.llm.kernels.minhash import Bands, super_minhash
from linkloom.llm.kernels.words import shingle_sets
from linkloom.llm.linking import SLICE_BYTES, SimilarityConfig, group_passages
from linkloom.sources.workspace import keeping_only_result, materialize


@keeping_only_result
def near_duplicate_groups(
    docs: DataFrame,
    similarity: float = 0.85,
    shingle_words: int = 5,
    hashes: int = 256,
    miss_rate: float = 1e-6,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept`` for each document.

    Words are split on ASCII whitespace, with A-Z lowercased. Two documents are linked if the Jaccard similarity of
    their shingle sets is at least ``similarity``. There are no false positives. The bands are tuned so that a pair
    exactly at the threshold is missed with probability ``miss_rate``, and more similar pairs far less often.

    A text with fewer than ``shingle_words`` words is one shingle. A null, empty or blank text has no shingles or
    links and is kept. Long texts are not truncated, rows are deduplicated by id, rows with a null id are dropped,
    other columns are ignored, and empty input produces an empty result.
    """
    texts = select_binary_text(deduplicate_by_id(docs))
    bands = Bands.tuned(similarity, hashes, miss_rate)
    schema = "doc_id long, end int, n_shingles long, keys array<long>"
    band_keys = materialize(
        texts.mapInArrow(
            partial(_compute_band_keys, bands=bands, shingle_words=shingle_words),
            schema,
        )
    )
    passages = band_keys.select("doc_id", lit(0).alias("start"), "end", "keys")
    rule = SimilarityConfig(similarity, shingle_words)
    groups = group_passages(
        texts, passages, band_keys.count() * bands.count, rule, slice_bytes
    )
    return (
        band_keys.join(groups, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            coalesce("first_doc", "doc_id").alias("component_id"),
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each :func:`near_duplicate_groups` group, with all its columns."""
    return exclude_documents(
        deduplicate_by_id(docs),
        near_duplicate_groups(docs, **options).filter(~col("kept")),
    )


def _compute_band_keys(
    batches: Iterator[pa.RecordBatch], bands: Bands, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        sizes = offsets[1:] - offsets[:-1]
        has_shingles = sizes > 0
        keys = bands.keys(
            super_minhash(
                shingles, lengths_to_offsets(sizes[has_shingles]), bands.hashes
            )
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "end": pc.binary_length(batch["text"]).cast(pa.int32()),
                "n_shingles": sizes,
                "keys": list_array(
                    keys.ravel().view("<i8"),
                    lengths_to_offsets(has_shingles * bands.count),
                ),
            }
        )
