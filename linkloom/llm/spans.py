"""Utilities for merging half-open ``[start, end)`` spans and removing them from documents."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from linkloom.llm.corpus import unique_column_name

SPAN_ARRAY_TYPE = "array<struct<start: long, end: long>>"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, returning one row per ``doc_id`` with its sorted ``spans``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(
            "doc_id", "start", "end", (col("start") > prev_max_end).alias("after_gap")
        )
        .withColumn("run", count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(struct(F.min("start"), F.max("end")).alias("span"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list("span")).cast(SPAN_ARRAY_TYPE).alias("spans"))
    )


def spans_or_empty(spans: Column) -> Column:
    """Return the spans, or an empty array if null."""
    return coalesce(spans, array().cast(SPAN_ARRAY_TYPE))


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def bytes_outside_spans(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return the bytes of the text outside the sorted byte ``spans``. Texts without spans never leave the JVM.

    With ``whole_characters``, partially covered characters are preserved, so the result is valid UTF-8.
    """

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned = (
            _remove_byte_spans(data.as_py(), doc_spans.as_py(), whole_characters)
            for data, doc_spans in zip(texts, span_lists)
        )
        return pa.array(cleaned, pa.binary(), size=len(texts))

    data = text.cast("binary")
    return coalesce(remove_spans_udf(when(size(spans) > 0, data), spans), data)


def _remove_byte_spans(
    data: bytes | None, spans: list[dict] | None, whole_characters: bool
) -> bytes | None:
    if data is None:
        return None
    parts, cursor = [], 0
    for span in spans:
        start, end = span["start"], span["end"]
        while whole_characters and start < end and data[start] & 0xC0 == 0x80:
            start += 1
        while whole_characters and start < end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        parts.append(data[cursor:start])
        cursor = end
    return b"".join([*parts, data[cursor:]])


def remove_spans(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove the byte ``spans`` in ``removals`` from each document's text, preserving all columns.

    Multi-byte characters are never split, ``n_chars`` is updated if present, and documents whose entire text is
    removed are dropped.
    """
    join_key = unique_column_name(docs, "cut_id")
    spans_col = unique_column_name(docs, "cuts")
    joined = docs.join(
        removals.select("doc_id", "spans").toDF(join_key, spans_col),
        col("doc_id") == col(join_key),
        "left",
    )
    is_unchanged = col(spans_col).isNull()
    cleaned = joined.filter(
        is_unchanged | (total_span_length(col(spans_col)) < octet_length("text"))
    )
    cleaned = cleaned.withColumn(
        "text",
        bytes_outside_spans(col("text"), col(spans_col), whole_characters=True).cast(
            "string"
        ),
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length)
        )
    return cleaned.drop(join_key, spans_col)
