"""Pipeline from raw documents to training sequences. Each stage reads the previous stage's Parquet output."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.llm.corpus import read
from linkloom.llm.decontamination import drop_contaminated
from linkloom.llm.language_id import fit_language_model, filter_by_language
from linkloom.llm.near_dedup import drop_near_duplicates
from linkloom.llm.queries import held_out, sequence_index
from linkloom.llm.suffix_dedup import remove_repeated_substrings
from linkloom.sources.workspace import keeping_only_result, release


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop texts that are null, have no letters or match no known language.

    Documents without a ``lang`` are classified too. If there are no training labels, all texts with letters are kept.
    """
    return filter_by_language(docs, fit_language_model(docs.filter(~held_out())))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate group (0.8 similarity). Texts without words are all kept."""
    return drop_near_duplicates(docs, similarity=0.8)


def dedup_substrings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document. Null and shorter texts are unchanged."""
    return remove_repeated_substrings(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the benchmark in ``sf_dir``. Texts without words are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split tokens into sequences of power-of-two lengths. A null or empty text yields only its end-of-text token."""
    return sequence_index(docs)


STAGES = [
    ("language_id", filter_languages),
    ("minhash_near_dedup", dedup_documents),
    ("suffix_array_dedup", dedup_substrings),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return one row per packed chunk.

    Every stage deduplicates by ``doc_id`` and drops rows with a null id. All but the last preserve
    their input columns, regardless of name. Empty input produces empty output.
    """
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = keeping_only_result(stage)(spark, docs, sf_dir)
        release(previous_docs)
    return docs
