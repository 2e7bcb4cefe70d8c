"""Count tokens without materializing token ids, by tokenizing each distinct pre-token in the corpus once."""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, lit, log2, octet_length

from linkloom.llm.corpus import deduplicate_by_id
from linkloom.llm.kernels.arrays import (
    coalesce_batches,
    list_array,
    lengths_to_offsets,
    parent_indices,
    split_batches,
)
from linkloom.llm.kernels.pretokens import (
    TOKEN_BATCH_BYTES,
    load_tokenizer,
    split_pretokens,
)
from linkloom.llm.tokenizer import (
    select_utf8_text,
    broadcast_tokenizer,
    limit_arrow_batch_size,
)
from linkloom.operators.skew import skew_join
from linkloom.sources.workspace import keeping_only_result, materialize

# With the default number of common pre-tokens, this bounds their broadcast to 9 MB.
MAX_COMMON_BYTES = 32


@keeping_only_result
def count_tokens(
    docs: DataFrame, tokenizer_path: str, common_pretokens: int = 200_000
) -> DataFrame:
    """Return each document's UTF-8 length ``n_bytes`` and token count ``n_tokens``, without adding special tokens.

    Per-document pre-token frequencies are joined to each pre-token's subword count. The most frequent pre-tokens
    would be hot keys, so they use a map-side join; the rest use a shuffle join. ``common_pretokens`` limits how
    many are broadcast and does not affect the result.

    Null or empty text has zero bytes and tokens, and special token strings in the text count as those tokens. Long
    texts are not truncated, rows are deduplicated by id, rows with a null id are dropped, other columns are
    ignored, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    texts = select_utf8_text(deduplicate_by_id(docs))
    count_subwords = partial(
        _count_subword_tokens, definition=broadcast_tokenizer(spark, tokenizer_path)
    )
    partial_counts = texts.mapInArrow(_count_pretokens, "pretoken string, uses long")
    pretoken_counts = partial_counts.groupBy("pretoken").agg(
        F.sum("uses").alias("uses")
    )
    schema = "doc_id long, n_bytes long, n_tokens long, rare array<struct<pretoken: string, frequency: long>>"
    with limit_arrow_batch_size(spark):
        vocabulary = materialize(
            pretoken_counts.mapInArrow(
                count_subwords, "pretoken string, uses long, pieces long"
            )
        )
        common = spark.sparkContext.broadcast(
            _most_common_pretokens(vocabulary, common_pretokens)
        )
        doc_counts = materialize(
            texts.mapInArrow(partial(_count_tokens_per_document, common=common), schema)
        )

    rare = skew_join(
        doc_counts.select("doc_id", inline("rare")),
        vocabulary.drop("uses"),
        "pretoken",
        "inner",
    )
    rare_counts = rare.select("doc_id", lit(0), col("frequency") * col("pieces"))
    totals = [F.sum(name).alias(name) for name in ("n_bytes", "n_tokens")]
    return doc_counts.drop("rare").union(rare_counts).groupBy("doc_id").agg(*totals)


def _most_common_pretokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return the most frequent short pre-tokens and their subword counts. A frequency histogram sets the cutoff."""
    short_pretokens = vocabulary.filter(octet_length("pretoken") <= MAX_COMMON_BYTES)
    frequency_bin = floor(8 * log2("uses"))
    histogram = sorted(
        short_pretokens.groupBy(frequency_bin).count().collect(), reverse=True
    )
    cumulative_counts = accumulate(count for _, count in histogram)
    selected_bins = [
        bin_id
        for (bin_id, _), total in zip(histogram, cumulative_counts)
        if total <= limit
    ]
    return (
        short_pretokens.filter(frequency_bin.isin(selected_bins))
        .select("pretoken", "pieces")
        .toArrow()
        .combine_chunks()
    )


def _count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = (
        split_pretokens(batch["text"])[0].value_counts()
        for batch in split_batches(batches, TOKEN_BATCH_BYTES)
    )
    for coalesced in coalesce_batches(
        map(pa.RecordBatch.from_struct_array, counts), 16 << 20
    ):
        merged = (
            pa.table(coalesced)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        yield from merged.rename_columns(["pretoken", "uses"]).to_batches()


def _count_subword_tokens(
    batches: Iterator[pa.RecordBatch], definition: Broadcast
) -> Iterator[pa.RecordBatch]:
    tokenizer = None
    for batch in split_batches(batches, column="pretoken"):
        tokenizer = tokenizer or load_tokenizer(definition.value)
        encodings = tokenizer.encode_batch_fast(
            batch["pretoken"].to_pylist(), add_special_tokens=False
        )
        yield batch.append_column("pieces", pa.array(map(len, encodings), pa.int64()))


def _count_tokens_per_document(
    batches: Iterator[pa.RecordBatch], common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token count from common pre-tokens and the frequencies of its ``rare`` pre-tokens."""
    for batch in split_batches(batches, TOKEN_BATCH_BYTES):
        pretokens, offsets = split_pretokens(batch["text"])
        encoded = pretokens.dictionary_encode()
        pairs, frequency = np.unique(
            parent_indices(np.diff(offsets)) << 32 | encoded.indices.to_numpy(),
            return_counts=True,
        )
        row = pairs >> 32
        dict_indices = pairs & 0xFFFFFFFF
        subword_counts = np.full(len(encoded.dictionary) + 1, -1)
        common_indices = (
            pc.index_in(common.value["pretoken"], encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        subword_counts[common_indices] = common.value["pieces"].to_numpy()
        token_counts = subword_counts[dict_indices] * frequency
        is_rare = token_counts < 0
        rare = pa.record_batch(
            {
                "pretoken": encoded.dictionary.take(dict_indices[is_rare]),
                "frequency": frequency[is_rare],
            }
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_tokens": np.bincount(
                    row, np.maximum(token_counts, 0), len(batch)
                ).astype(np.int64),
                "rare": list_array(
                    rare.to_struct_array(),
                    lengths_to_offsets(np.bincount(row[is_rare], minlength=len(batch))),
                ),
            }
        )
