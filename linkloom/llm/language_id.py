"""Language identification using a bidirectional GRU that classifies every byte of a text."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from linkloom.llm.corpus import deduplicate_by_id, text_size, unique_column_name
from linkloom.llm.kernels.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
)
from linkloom.llm.kernels.gru import PADDING, Weights, position_probabilities, train

UNDETERMINED = "und"
# Texts are split into consecutive windows of this many bytes, which the network processes in batches.
WINDOW_BYTES = 64
WINDOWS_PER_BATCH = 2048


class LanguageModel(NamedTuple):
    """A language classifier: its labels in alphabetical order and its network weights (None if untrained)."""

    languages: list[str]
    weights: Weights | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over all its bytes. Empty texts score 0."""
        data, offsets = flatten_bytes(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for text_indices, windows in (
            _batch_windows(data, offsets) if self.languages else ()
        ):
            symbols = np.ascontiguousarray(windows.T)
            byte_probs = position_probabilities(self.weights, symbols)
            byte_probs *= (symbols != PADDING).astype(np.float32)[:, None]
            np.add.at(totals, text_indices, byte_probs.sum(axis=0).T)
        return totals / np.maximum(np.diff(offsets), 1)[:, None]

    def predict(self, text: Column) -> Column:
        """Return a struct column of ``lang_pred`` and its probability ``score``. Ties are broken alphabetically."""
        labels = pa.array([UNDETERMINED, *self.languages])

        @arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            scores = np.pad(self.probabilities(texts), ((0, 0), (1, 0)))
            fields = labels.take(scores.argmax(axis=1)), pa.array(
                scores.max(axis=1).clip(0, 1)
            )
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        # Mark the UDF nondeterministic so Spark doesn't rerun inference for each reference to its result.
        return predict_language.asNondeterministic()(
            when(_has_letter(text), text).cast("binary")
        )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _batch_windows(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split texts into windows, padding each text's last window, and yield batches of (text indices, windows)."""
    counts = -(-np.diff(offsets) // WINDOW_BYTES)
    rows = parent_indices(counts)
    starts = offsets[rows] + WINDOW_BYTES * (
        np.arange(len(rows)) - lengths_to_offsets(counts)[rows]
    )
    lengths = np.minimum(offsets[rows + 1] - starts, WINDOW_BYTES)
    for batch_start in range(0, len(rows), WINDOWS_PER_BATCH):
        valid_mask = (
            np.arange(WINDOW_BYTES)
            < lengths[batch_start : batch_start + WINDOWS_PER_BATCH, None]
        )
        windows = np.full(valid_mask.shape, PADDING, np.uint16)
        windows[valid_mask] = data[starts[batch_start] :][
            : np.count_nonzero(valid_mask)
        ]
        yield rows[batch_start : batch_start + WINDOWS_PER_BATCH], windows


def fit_language_model(
    docs: DataFrame,
    sample_documents: int = 4000,
    excerpt_bytes: int = 1024,
    hidden_size: int = 8,
    updates: int = 600,
) -> LanguageModel:
    """Train a classifier on documents with a non-null ``lang`` and at least one letter in ``text``.

    Training uses a stratified sample of at most ``sample_documents`` documents, balanced across languages, each
    contributing up to ``excerpt_bytes`` from a pseudorandom offset. The result is deterministic regardless of
    partitioning. With no eligible documents, the model has no languages. ``hidden_size`` is the hidden state size
    per direction; increase it and ``updates`` for more than a handful of languages.
    """
    labelled_df = (
        deduplicate_by_id(docs)
        .select("doc_id", "text", col("lang").cast("string"))
        .dropna(subset="lang")
    )
    lang_counts = (
        labelled_df.groupBy("lang").count().limit(sample_documents + 1).toArrow()
    )
    if len(lang_counts) > sample_documents:
        raise ValueError("there are more languages than sample_documents")
    hash_fraction = pmod(xxhash64("doc_id"), lit(1 << 40)) / (1 << 40)
    excerpt_offset = pmod(
        xxhash64("text"), greatest(text_size() - excerpt_bytes + 1, lit(1))
    )
    excerpt = substring(col("text").cast("binary"), excerpt_offset + 1, excerpt_bytes)
    sample = (
        labelled_df.join(
            broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang"
        )
        .withColumn("turn", hash_fraction * col("count"))
        .filter(
            (col("turn") * len(lang_counts) < sample_documents)
            & _has_letter(col("text"))
        )
        .select("turn", "doc_id", "lang", excerpt.alias("text"))
        .orderBy("turn", "doc_id")
        .limit(sample_documents)
        .toArrow()
    )
    if not len(sample):
        return LanguageModel([], None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    text_indices, windows = map(
        np.concatenate, zip(*_batch_windows(*flatten_bytes(sample["text"])))
    )
    windows_by_language = [
        windows[labels[text_indices] == label] for label in range(len(languages))
    ]
    return LanguageModel(
        languages.tolist(), train(windows_by_language, hidden_size, updates)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language as ``lang_pred``, with a ``score`` from 0 to 1 averaged over all bytes.

    Predictions use only the text, which is never truncated. Texts that are null, empty or contain no letters get
    ``und`` with score 0, as do all texts if the model has no languages. Rows are deduplicated by id, rows with a
    null id are dropped, and other columns are ignored. Empty input produces an empty result.
    """
    scored_df = deduplicate_by_id(docs).select(
        col("doc_id").cast("long"), model.predict(col("text")).alias("guess")
    )
    return scored_df.select("doc_id", "guess.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages`` with at least ``min_score``, preserving all columns.

    ``languages`` defaults to all of the model's languages, so only undetermined and low-confidence texts are
    dropped. If the model has no languages, the default keeps every text that contains a letter.
    """
    if languages is None and not model.languages:
        return deduplicate_by_id(docs).filter(_has_letter(col("text")))
    prediction_col = unique_column_name(docs, "guess")
    is_target_language = col(prediction_col)["lang_pred"].isin(
        model.languages if languages is None else languages
    )
    scored_df = deduplicate_by_id(docs).withColumn(
        prediction_col, model.predict(col("text"))
    )
    return scored_df.filter(
        is_target_language & (col(prediction_col)["score"] >= min_score)
    ).drop(prediction_col)
