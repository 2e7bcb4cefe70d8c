"""Tests for embedding deduplication, checked against all-pairs cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from linkloom.llm.corpus import read
from linkloom.llm.embedding_dedup import embedding_groups
from linkloom.llm.queries import embedding_duplicates
from tests.llm import plain
from tests.llm.support import create_df
from tests.support import rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vector_at_angle(degrees: float, length: float = 1) -> list[float]:
    return [
        length * math.cos(math.radians(degrees)),
        length * math.sin(math.radians(degrees)),
    ]


def test_groups_match_expected_values(spark):
    # The cosine threshold of 0.93 corresponds to an angle of 21.57 degrees.
    similar_rows = [
        (4, make_vector_at_angle(0), 1),
        (3, make_vector_at_angle(21.5, 1e200), 1),
        (2, make_vector_at_angle(43, 1e-200), 1),
        (1, make_vector_at_angle(0), 1),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    unmatched = [
        (make_vector_at_angle(64.6), 1),
        (make_vector_at_angle(0), 2),
        (make_vector_at_angle(0), None),
        (make_vector_at_angle(0), None),
        ([1.0, 0.0, 0.0], 1),
    ]
    singleton_rows = [
        (vec_id, *row)
        for vec_id, row in enumerate(
            unmatched + [(vector, 1) for vector in invalid_vectors], 5
        )
    ]
    embeddings_df = create_df(
        spark,
        [
            *similar_rows,
            *singleton_rows,
            similar_rows[0],
            (3, None, 1),
            (None, make_vector_at_angle(0), 1),
        ],
        VECTOR_SCHEMA,
    )
    actual = rows(
        embedding_groups(
            embeddings_df.withColumns(
                dict.fromkeys(["id", "content", "kept", "row"], lit("x"))
            )
        )
    )
    assert actual[:4] == [
        (1, 2, 1, True),
        (2, 1, 1, False),
        (3, 3, 1, False),
        (4, 2, 1, False),
    ]
    assert actual[4:] == [(vec_id, 0, vec_id, True) for vec_id, *_ in singleton_rows]


@pytest.mark.parametrize(("dimensions", "cell_size"), [(3, 7), (24, 64)])
def test_hierarchical_partitioning_finds_all_pairs(spark, dimensions, cell_size):
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(40, dimensions))[
        np.minimum(rng.integers(60, size=300), 39)
    ]
    vectors = centres + rng.choice([0, 0.05, 0.3], size=(300, 1)) * rng.normal(
        size=centres.shape
    )
    input_rows = [
        (vec_id, vector, int(vec_id % 5 == 0))
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    assert rows(
        embedding_groups(
            create_df(spark, input_rows, VECTOR_SCHEMA), cell_size=cell_size
        )
    ) == plain.cluster_by_cosine(input_rows)


def test_handles_empty_input(spark):
    assert rows(embedding_groups(create_df(spark, [], VECTOR_SCHEMA))) == []


def test_matches_reference_on_sample_embeddings(spark, usual_dir):
    input_rows = (
        read(spark, usual_dir, "embeddings")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    assert rows(embedding_duplicates(spark, usual_dir)) == plain.cluster_by_cosine(
        input_rows
    )
