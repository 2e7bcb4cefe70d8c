"""Paragraph deduplication using MinHash banding, exact Jaccard verification and connected components.

A paragraph is a single line or a block of consecutive short lines, as in hard-wrapped text. A passage pasted into
the middle of a line or block would not match any paragraph, and is detected by :mod:`linkloom.llm.passages`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from linkloom.llm.corpus import (
    select_binary_text,
    deduplicate_and_measure,
    deduplicate_by_id,
    text_size,
)
from linkloom.llm.kernels.arrays import list_array, run_start_mask, split_batches
from linkloom.llm.kernels.minhash import Bands, minhash
from linkloom.llm.kernels.words import TokenizedTexts
from linkloom.llm.linking import (
    KEYS_PER_BUCKET,
    PASSAGE_SCHEMA,
    SimilarityConfig,
    group_passages,
)
from linkloom.llm.passages import (
    to_byte_spans,
    edited_passages,
    find_shared_seeds,
    min_exact_match_words,
    verbatim_passages,
)
from linkloom.llm.spans import (
    bytes_outside_spans,
    total_span_length,
    merge_spans,
    spans_or_empty,
)
from linkloom.sources.workspace import keeping_only_result

# Approximate bytes of prose per key. Only used to size the buckets.
BYTES_PER_KEY = 20


@keeping_only_result
def repeated_paragraphs(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    min_words: int = 20,
    passage_words: int = 50,
    hashes: int = 72,
    miss_rate: float = 1e-4,
    verbatim_words: int = 35,
) -> DataFrame:
    """Return documents that repeat text from earlier ones, with the byte ``spans`` of the duplicate paragraphs.

    Paragraphs of at least ``min_words`` are linked if the Jaccard similarity of their shingles is at least
    ``similarity``. Each connected component keeps all of its paragraphs from the document with the smallest id.
    A pair exactly at the threshold is missed with probability ``miss_rate``.

    A passage of at least ``passage_words``, starting at any position, is marked for removal if it meets the same
    threshold against a passage in the document where part of it first appeared. Every run of ``verbatim_words``
    found in an earlier document is also marked, so a verbatim passage of that length is removed in full.

    Words are split on ASCII whitespace, with A-Z lowercased. A null, empty or short text has no paragraphs. Long
    texts are not truncated, rows are deduplicated by id, rows with a null id are dropped, other columns are
    ignored, and empty input produces an empty result.
    """
    if not 0 < min_words <= passage_words:
        raise ValueError("min_words must lie between 1 and passage_words")
    if verbatim_words < 1:
        raise ValueError("verbatim_words must be at least 1")
    corpus = deduplicate_and_measure(docs)
    rule = SimilarityConfig(similarity, shingle_words)
    bands = Bands.tuned(similarity, hashes, miss_rate)
    texts = select_binary_text(corpus.rows)
    verbatim_words = min(verbatim_words, passage_words)
    buckets = corpus.parts(BYTES_PER_KEY * KEYS_PER_BUCKET)
    compute_keys = partial(
        _compute_band_keys,
        bands=bands,
        shingle_words=shingle_words,
        min_words=min_words,
    )
    # Sort so that retried tasks route keys deterministically, regardless of upstream row order.
    paragraphs = texts.sortWithinPartitions("doc_id").mapInArrow(
        compute_keys, PASSAGE_SCHEMA
    )
    spans = _find_duplicate_paragraphs(
        texts, paragraphs, corpus.parts(BYTES_PER_KEY), rule
    )
    run_words = min(min_exact_match_words(passage_words, rule), verbatim_words)
    seeds, seeded_texts = find_shared_seeds(texts, run_words, buckets)
    spans = spans.union(
        verbatim_passages(seeded_texts, verbatim_words, run_words, buckets)
    )
    return merge_spans(
        spans.union(edited_passages(seeds, seeded_texts, passage_words, rule))
    )


def remove_repeated_paragraphs(docs: DataFrame, **options) -> DataFrame:
    """Return every document with the spans found by :func:`repeated_paragraphs` removed from its ``text``.

    ``n_bytes`` is the original size, and ``n_removed`` counts the bytes in the ``n_spans`` removed ``spans``.
    A null text stays null.
    """
    spans = spans_or_empty(col("spans"))
    joined = (
        deduplicate_by_id(docs)
        .select("doc_id", "text")
        .join(repeated_paragraphs(docs, **options), "doc_id", "left")
    )
    return joined.select(
        col("doc_id").cast("long"),
        text_size().alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        spans.alias("spans"),
        bytes_outside_spans(col("text"), spans).cast("string").alias("text"),
    )


@keeping_only_result
def _find_duplicate_paragraphs(
    texts: DataFrame, paragraphs: DataFrame, expected_keys: int, rule: SimilarityConfig
) -> DataFrame:
    groups = group_passages(texts, paragraphs, expected_keys, rule)
    return groups.filter(col("first_doc") < col("doc_id")).drop("first_doc")


def _compute_band_keys(
    batches: Iterator[pa.RecordBatch], bands: Bands, shingle_words: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        starts, counts = _split_paragraphs(words, min_words)
        keys = bands.keys(
            minhash(*words.shingles(starts, counts, shingle_words), bands.hashes)
        )
        key_lists = list_array(
            keys.ravel().view("<i8"), np.arange(len(keys) + 1) * bands.count
        )
        yield to_byte_spans(batch, words, starts, counts).append_column(
            "keys", key_lists
        )


def _split_paragraphs(
    words: TokenizedTexts, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and word count of each paragraph with at least ``min_words`` words.

    Consecutive short lines are merged up to the next blank line, then remaining short blocks across blank lines.
    """
    line_breaks = np.searchsorted(
        words.starts, np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    )
    starts = np.union1d(words.first, line_breaks)
    for boundaries in (
        np.union1d(words.first, line_breaks[~run_start_mask(line_breaks)]),
        words.first,
    ):
        is_short = np.diff(starts, append=len(words)) < min_words
        starts = starts[
            ~(is_short & np.roll(is_short, 1)) | np.isin(starts, boundaries)
        ]
    counts = np.diff(starts, append=len(words))
    return starts[counts >= min_words], counts[counts >= min_words]
