"""Tests for language identification, evaluated on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from linkloom.llm.corpus import read
from linkloom.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from linkloom.llm.queries import document_languages, held_out
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_edge_case_df,
    create_df,
    generate_text,
)
from tests.support import rows

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {"ab": "abc bca cab", "ba": "cba acb bac", "xy": "xü yö zä"}


def generate_language_text(lang: str, num_words: int, seed: int = 0) -> str:
    return generate_text(seed, num_words, syllables=SYLLABLES[lang])


@pytest.fixture(scope="module")
def labelled(spark):
    valid_rows = [
        (doc_id, generate_language_text(lang, 40, doc_id), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 10, 1)
    ]
    invalid_rows = [
        (91, None, "ab"),
        (92, "123", "digits"),
        (93, generate_language_text("ab", 9), None),
    ]
    return create_df(
        spark,
        valid_rows + invalid_rows + valid_rows[:1],
        "doc_id long, text string, lang string",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, updates=80)


def test_identify_languages_handles_edge_cases(spark, model):
    texts = {
        1: generate_language_text("ab", 9),
        2: generate_language_text("ba", 9),
        3: generate_language_text("xy", 1),
        4: None,
        5: "",
        6: "12 – 3½ !",
    }
    actual = rows(identify_languages(create_edge_case_df(spark, texts), model))
    assert model.languages == ["ab", "ba", "xy"]
    assert [row[:2] for row in actual[:3]] == [(1, "ab"), (2, "ba"), (3, "xy")]
    assert all(0.8 < score <= 1 for *_, score in actual[:3])
    assert actual[3:] == [(4, "und", 0), (5, "und", 0), (6, "und", 0)]


def test_scores_long_text_without_truncation(model):
    head = generate_language_text("ab", 10_000)
    tail = generate_language_text("ba", 30_000)
    head_probs, tail_probs, combined_probs = model.probabilities(
        pa.array([head, tail, f"{head} {tail}"])
    )
    assert head_probs[0] > 0.9 and tail_probs[1] > 0.9
    assert combined_probs == pytest.approx(
        0.25 * head_probs + 0.75 * tail_probs, abs=0.005
    )


def test_filter_selects_requested_languages_and_preserves_columns(spark, model):
    mixed_text = " ".join(generate_language_text(lang, 50) for lang in SYLLABLES)
    docs_df = create_edge_case_df(
        spark,
        {
            1: generate_language_text("ab", 9),
            2: generate_language_text("xy", 9),
            3: mixed_text,
            4: None,
            5: "404",
        },
    )
    assert rows(filter_by_language(docs_df, model)) == [
        (1, generate_language_text("ab", 9), *CONFLICTING_COLUMNS),
        (2, generate_language_text("xy", 9), *CONFLICTING_COLUMNS),
    ]
    assert rows(filter_by_language(docs_df, model, ["xy"]), "doc_id") == [(2,)]


def test_training_is_independent_of_partitioning(labelled):
    model_a, model_b = (
        fit_language_model(labelled.repartition(num_partitions), 12, updates=3)
        for num_partitions in (1, 5)
    )
    assert all(map(np.array_equal, model_a.weights, model_b.weights))


def test_predicts_undetermined_without_training_data(spark, no_docs):
    untrained_model = fit_language_model(no_docs)
    assert rows(identify_languages(no_docs, untrained_model)) == []
    assert rows(
        identify_languages(create_df(spark, [(1, "word")]), untrained_model)
    ) == [(1, "und", 0)]
    assert rows(
        filter_by_language(
            create_df(spark, [(1, "word"), (2, "42"), (3, None)]), untrained_model
        )
    ) == [(1, "word")]


def test_classifies_holdout_documents_with_masked_labels(spark, usual_dir, tmp_path):
    docs_df = read(spark, usual_dir, "documents")
    masked_df = docs_df.withColumn(
        "lang", when(held_out(), "hidden").otherwise(col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions_df = (
        document_languages(spark, str(tmp_path))
        .join(docs_df, "doc_id")
        .filter("held_out")
    )
    assert (
        np.mean(
            [
                lang_pred == lang
                for lang_pred, lang in rows(predictions_df, "lang_pred", "lang")
            ]
        )
        > 0.97
    )
