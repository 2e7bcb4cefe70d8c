"""Detect benchmark contamination in a corpus using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of words, the k-gram with the minimum hash is selected as the fingerprint. A window shared by a
document and a benchmark item therefore has the same fingerprint, at the same offset, in both. The two sides are
joined on fingerprint, and each candidate is expanded to the windows that selected it. Those windows are compared
word for word, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    inline,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
)

from linkloom.llm.corpus import select_binary_text, deduplicate_by_id, exclude_documents
from linkloom.llm.kernels.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_batches,
    sliding_argmin,
)
from linkloom.llm.kernels.words import ALPHANUMERIC, TokenizedTexts
from linkloom.llm.shuffles import salted_join
from linkloom.llm.spans import total_span_length, merge_spans, spans_or_empty
from linkloom.operators.skew import skew_join
from linkloom.sources.workspace import keeping_only_result, materialize

# The prefilter bitmap is broadcast and takes 1 MB to 32 MB. Past that cap, a larger benchmark only sends more
# false positives to the join.
BITMAP_BITS_RANGE = (1 << 23, 1 << 28)
BITS_PER_FINGERPRINT = 64

_FINGERPRINT_SCHEMA = (
    "fingerprint: long, window: long, position: long, context: array<binary>"
)


@keeping_only_result
def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Return each document's ``n_words``, matched word ``spans``, their total length ``n_hit`` and matched ``items``.

    Words are runs of ASCII letters, digits and characters from other scripts, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or all words of a shorter item. A word matches if it falls within
    an occurrence of a window. ``items`` holds the distinct ``item_id`` values, sorted as strings. ``gram_words``
    only trades off the number of fingerprints against the number of false-positive candidates.

    Null and empty texts have no words, in either input. Items may repeat or share an id; an item with a null id
    still matches words but isn't listed. Long texts are not truncated. Documents are deduplicated by id, and those
    with a null id are dropped. Other columns are ignored, and an empty table gives an empty result.
    """
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("binary"))
    winnow = partial(
        _winnow_benchmark_items, window_words=window_words, gram_words=gram_words
    )
    item_fingerprints = materialize(
        items.mapInArrow(winnow, f"struct<{_FINGERPRINT_SCHEMA}, item_id: string>")
    )
    counts_by_window = dict(item_fingerprints.groupBy("window").count().collect())
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_fingerprint_bitmap(item_fingerprints, sum(counts_by_window.values()))
    )

    winnow = partial(
        _winnow_documents,
        windows=sorted(counts_by_window) or [window_words],
        gram_words=gram_words,
        sieve=bitmap,
    )
    schema = f"doc_id long, n_words long, prints array<struct<{_FINGERPRINT_SCHEMA}>>"
    doc_fingerprints = materialize(
        select_binary_text(deduplicate_by_id(docs)).mapInArrow(winnow, schema)
    )
    matches = materialize(
        _find_matching_spans(
            doc_fingerprints.select("doc_id", inline("prints")), item_fingerprints
        )
    )
    doc_item_pairs = matches.select(
        "doc_id", explode(flatten("items")).alias("item_id")
    )
    items_by_doc = doc_item_pairs.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("items")
    )
    spans = spans_or_empty(col("spans"))
    return (
        doc_fingerprints.join(merge_spans(matches), "doc_id", "left")
        .join(items_by_doc, "doc_id", "left")
        .withColumns(
            {
                "n_hit": total_span_length(spans),
                "spans": spans,
                "items": coalesce("items", array()),
            }
        )
        .select("doc_id", "n_words", "n_hit", "spans", "items")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the documents in which :func:`benchmark_overlap` finds no match, with all their columns."""
    return exclude_documents(
        deduplicate_by_id(docs),
        benchmark_overlap(docs, benchmark, **options).filter(col("n_hit") > 0),
    )


def _build_fingerprint_bitmap(
    item_fingerprints: DataFrame, num_fingerprints: int
) -> np.ndarray:
    """Build a bitmap, packed into 64-bit integers, with one bit set for each benchmark fingerprint."""
    num_bits = int(
        np.clip(
            1 << (num_fingerprints * BITS_PER_FINGERPRINT).bit_length(),
            *BITMAP_BITS_RANGE,
        )
    )
    bit_index = col("fingerprint").bitwiseAND(num_bits - 1).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    nonzero_cells = (
        item_fingerprints.groupBy(shiftright(bit_index, 6).alias("cell"))
        .agg(bit_or(mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap


def _find_matching_spans(
    candidates: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Find the document spans (``start`` to ``end``, at least one window long) that match benchmark ``items``.

    Each distinct fingerprint context is expanded once, however many documents contain it. The two sides are
    expanded separately and joined on their words, so a common phrase doesn't cross join its documents and items.
    """
    site = struct("fingerprint", "window", "context").alias("site")
    position = col("position")
    candidates = candidates.select("doc_id", "position", site)
    sites = (
        candidates.groupBy("site")
        .agg(count("*").alias("copies"))
        .withColumn("fingerprint", col("site.fingerprint"))
    )
    candidate_sites = skew_join(
        sites, item_fingerprints.select("fingerprint").distinct(), "fingerprint", "semi"
    )
    item_windows = _expand_match_windows(
        item_fingerprints.select("fingerprint", site, "item_id")
    ).groupBy("fingerprint", "words")
    matched_sites = (
        skew_join(
            _expand_match_windows(candidate_sites),
            item_windows.agg(collect_set("item_id").alias("ids")),
            ["fingerprint", "words"],
            "inner",
        )
        .groupBy("site", "copies")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            collect_list("ids").alias("items"),
        )
    )
    return salted_join(candidates, materialize(matched_sites), "site", "copies").select(
        "doc_id",
        (position + col("start")).alias("start"),
        (position + col("end")).alias("end"),
        "items",
    )


def _expand_match_windows(sites: DataFrame) -> DataFrame:
    """Explode each site's context into windows with ``start``, ``end`` and ``words``. All contain the site's k-gram."""
    window_size = col("site.window").cast("int")
    start = col("start")
    window_starts = sites.withColumn(
        "start", explode(sequence(lit(0), size("site.context") - window_size))
    )
    return window_starts.withColumns(
        {
            "end": start + window_size,
            "words": F.slice("site.context", start + 1, window_size),
        }
    )


def _winnow_benchmark_items(
    batches: Iterator[pa.RecordBatch], window_words: int, gram_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"], ALPHANUMERIC)
        window_sizes = np.minimum(words.counts, window_words)
        for window_size in np.unique(window_sizes[window_sizes > 0]).tolist():
            runs = _winnow(words, window_size, gram_words)
            item_runs = runs.where(
                window_sizes[words.text_of(runs.first)] == window_size
            )
            fingerprints = pa.RecordBatch.from_struct_array(
                _with_context(words, item_runs, window_size)
            )
            yield fingerprints.append_column(
                "item_id", batch["item_id"].take(words.text_of(item_runs.first))
            )


def _winnow_documents(
    batches: Iterator[pa.RecordBatch],
    windows: list[int],
    gram_words: int,
    sieve: Broadcast,
) -> Iterator[pa.RecordBatch]:
    bitmap = sieve.value
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"], ALPHANUMERIC)
        row_indices = []
        fingerprints = []
        for window_size in windows:
            runs = _winnow(words, window_size, gram_words)
            candidate_runs = runs.where(
                bitmap[(runs.fingerprint >> 6) & (len(bitmap) - 1)]
                >> (runs.fingerprint & 63)
                & 1
                == 1
            )
            row_indices.append(words.text_of(candidate_runs.first))
            fingerprints.append(_with_context(words, candidate_runs, window_size))
        row_indices = np.concatenate(row_indices)
        sorted_fingerprints = pa.concat_arrays(fingerprints).take(
            np.argsort(row_indices)
        )
        fingerprints_by_doc = list_array(
            sorted_fingerprints,
            lengths_to_offsets(np.bincount(row_indices, minlength=len(batch))),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "prints": fingerprints_by_doc,
            }
        )


class _Runs(NamedTuple):
    """Runs of consecutive windows that select the same k-gram: first word index, window count and fingerprint."""

    first: np.ndarray
    windows: np.ndarray
    fingerprint: np.ndarray

    def where(self, mask: np.ndarray) -> "_Runs":
        return _Runs(*(field[mask] for field in self))


def _winnow(words: TokenizedTexts, window_size: int, gram_words: int) -> _Runs:
    """Select the minimum-hash k-gram of each window, and group consecutive windows that share it into runs."""
    gram_words = min(gram_words, window_size)
    hashes = words.grams(gram_words)
    window_starts = words.window_starts(window_size)
    min_positions = sliding_argmin(hashes, window_size - gram_words + 1)[window_starts]
    run_starts = np.flatnonzero(run_start_mask(min_positions))
    return _Runs(
        window_starts[run_starts],
        np.diff(run_starts, append=len(min_positions)),
        (hashes[min_positions[run_starts]] + window_size).view(np.int64),
    )


def _with_context(
    words: TokenizedTexts, runs: _Runs, window_size: int
) -> pa.StructArray:
    """Return each fingerprint with the words of its run as ``context``, and that context's ``position`` in the text."""
    context_lengths = runs.windows + window_size - 1
    word_indices = concat_ranges(runs.first, context_lengths)
    word_lengths = words.ends[word_indices] - words.starts[word_indices]
    context_words = binary_array(
        np.frombuffer(words.data, np.uint8)[
            concat_ranges(words.starts[word_indices], word_lengths)
        ],
        lengths_to_offsets(word_lengths),
    )
    fields = {
        "fingerprint": runs.fingerprint,
        "window": np.full(len(context_lengths), window_size),
        "position": runs.first - words.first[words.text_of(runs.first)],
        "context": list_array(context_words, lengths_to_offsets(context_lengths)),
    }
    return pa.record_batch(fields).to_struct_array()
