"""Entry points that take (spark, data_dir) and run each operator on Parquet tables with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from linkloom.llm.corpus import select_binary_text, deduplicate_by_id, read, text_size
from linkloom.llm.decontamination import benchmark_overlap
from linkloom.llm.embedding_dedup import embedding_groups
from linkloom.llm.language_id import fit_language_model, identify_languages
from linkloom.llm.near_dedup import near_duplicate_groups
from linkloom.llm.packing import pack_documents
from linkloom.llm.paragraph_dedup import remove_repeated_paragraphs
from linkloom.llm.sharding import assign_shards
from linkloom.llm.spans import bytes_outside_spans, total_span_length, spans_or_empty
from linkloom.llm.suffix_dedup import repeated_substrings
from linkloom.llm.token_counts import count_tokens
from linkloom.llm.token_files import read_token_files, write_token_files
from linkloom.llm.tokenizer import resolve_tokenizer_path
from linkloom.sources.workspace import Workspace

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def held_out() -> Column:
    """Return whether a document is in the 25% holdout split, which is excluded from all model training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained only on documents outside the holdout split."""
    docs = read(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a digest of the matched benchmark items."""
    overlap = benchmark_overlap(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def paragraph_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of paragraphs in earlier documents, and report the removals per document."""
    cleaned = remove_repeated_paragraphs(read(spark, data_dir, "documents"))
    return cleaned.withColumn("has_repeats", col("n_spans") > 0)


def substring_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of earlier documents, and hash the remaining bytes."""
    docs = read(spark, data_dir, "documents")
    spans = spans_or_empty(col("spans"))
    docs_with_spans = select_binary_text(deduplicate_by_id(docs)).join(
        repeated_substrings(docs), "doc_id", "left"
    )
    return docs_with_spans.select(
        "doc_id",
        text_size().alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(bytes_outside_spans(col("text"), spans), 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and duplicate group, using a cosine similarity threshold of 0.93 within its label."""
    return embedding_groups(read(spark, data_dir, "embeddings"))


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context length."""
    counts = count_tokens(
        read(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token files (to the shared workspace by default) and read back one index row per document."""
    folder = folder or Workspace(spark, "tokens").path("corpus")
    docs = read(spark, data_dir, "documents")
    write_token_files(
        docs, folder, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), end_id=2
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards with equal row counts, clustered by source, language and size."""
    docs = read(spark, data_dir, "documents")
    balance_by = "rows"
    checksums = select_binary_text(deduplicate_by_id(docs)).select(
        "doc_id", crc32("text").alias("text_crc32")
    )
    assignments = assign_shards(
        docs, ["source", "lang", text_size()], 16, balance_by
    ).join(checksums, "doc_id")
    return assignments.withColumns(
        {"law": lit(balance_by), "grown_shard": lit(None).cast("int")}
    ).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "curve"
    )


def sequence_index(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents and return each piece with its sequence id and a checksum of its token ids."""
    packed = pack_documents(
        docs,
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        end_id=1,
        max_length=CONTEXT_TOKENS,
    )
    return packed.sequences(crc32("ids").alias("ids_crc32"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the :func:`sequence_index` of all documents."""
    return sequence_index(read(spark, data_dir, "documents"), tokenizer_dir)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 on five-word shingles."""
    return near_duplicate_groups(read(spark, data_dir, "documents"))
