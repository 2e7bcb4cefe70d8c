"""Tests for the array kernels, checked against naive reference implementations."""

import itertools
import tracemalloc
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm.kernels import gru, varbyte
from linkloom.llm.kernels.arrays import (
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    seeds,
    split_batches,
    sliding_argmin,
)
from linkloom.llm.kernels.cover_tree import (
    CoverTree,
    cosine_to_distance,
    find_close_pairs,
)
from linkloom.llm.kernels.hilbert import hilbert_index
from linkloom.llm.kernels.induced_sort import suffix_array
from linkloom.llm.kernels.minhash import (
    Bands,
    intersection_sizes,
    minhash,
    super_minhash,
)
from linkloom.llm.kernels.spill import SpillManager
from linkloom.llm.kernels.words import shingle_sets
from tests.llm.plain import shingles


def test_batching_preserves_rows_and_treats_nulls_as_empty():
    texts = [b"ab", None, b"", b"x" * 50, b"cd", b"e"]
    batches = list(split_batches([pa.record_batch({"text": texts})], size=10))
    assert [batch["text"].to_pylist() for batch in batches] == [texts[:4], texts[4:]]
    data, offsets = flatten_bytes(batches[1]["text"])
    assert (data.tobytes(), offsets.tolist()) == (b"cde", [0, 2, 3])


@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 12))
def test_sliding_argmin_returns_leftmost_minimum(values, width):
    expected = [
        start + int(np.argmin(values[start : start + width]))
        for start in range(len(values) - width + 1)
    ]
    assert sliding_argmin(np.array(values, np.uint64) << 32, width).tolist() == expected


@given(
    st.lists(st.none() | st.text("abAB\0é \n", max_size=60), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, size):
    hashes, offsets = shingle_sets(pa.array(texts, pa.string()), size)
    indices = np.arange(len(texts))
    reference_sets = [shingles(text, size) for text in texts]
    hash_sets = np.split(hashes, offsets[1:-1])
    actual = intersection_sizes(hash_sets * 2, indices, indices + len(texts))
    assert actual.tolist() == [
        [len(left & right) for right in reference_sets] for left in reference_sets
    ]


def build_naive_suffix_and_lcp_arrays(
    symbols: list[int], max_lcp: int
) -> tuple[list[int], list[int]]:
    text = bytes(symbols)
    suffixes = sorted(range(len(text)), key=lambda start: text[start:])
    pairs = itertools.pairwise(text[start : start + max_lcp] for start in suffixes)
    return suffixes, [0, *(len(commonprefix(pair)) for pair in pairs)]


@settings(deadline=None, max_examples=150)
@given(
    unit=st.lists(st.integers(1, 3), max_size=40),
    repeats=st.integers(1, 4),
    block=st.sampled_from([1, 3, 16, 999]),
    limit=st.integers(1, 99),
)
def test_suffix_and_lcp_arrays_match_reference(unit, repeats, block, limit):
    symbols = [*unit * repeats, 0]
    suffixes, lcp = suffix_array(
        np.array(symbols, np.uint16), 4, limit, SpillManager(None, block=block)
    )
    assert (suffixes.tolist(), lcp.tolist()) == build_naive_suffix_and_lcp_arrays(
        symbols, limit
    )


def test_suffix_array_handles_deep_recursion_on_fibonacci_word_with_spill(tmp_path):
    previous, current = [1], [1, 2]
    while len(current) < 2500:
        previous, current = current, current + previous
    suffixes, lcp = suffix_array(
        np.array([*current, 0], np.uint16), 3, 300, SpillManager(str(tmp_path), 64, 32)
    )
    assert (suffixes.tolist(), lcp.tolist()) == build_naive_suffix_and_lcp_arrays(
        [*current, 0], 300
    )
    assert not list(tmp_path.iterdir())


def test_spilling_keeps_peak_memory_below_output_size(tmp_path):
    rng = np.random.default_rng(1)
    text = np.append(np.tile(rng.integers(1, 9, 150_000), 3), 0).astype(np.uint16)
    expected = suffix_array(text, 9, 50, SpillManager(None))
    tracemalloc.start()
    actual = suffix_array(text, 9, 50, SpillManager(str(tmp_path), 1 << 17, 1 << 12))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert all(map(np.array_equal, actual, expected))
    assert peak < sum(array.nbytes for array in expected)


def compute_naive_super_minhash(elements: np.ndarray, num_slots: int) -> list[int]:
    """Compute a SuperMinHash signature without early termination."""
    signature = [2**64 - 1] * num_slots
    for element in elements:
        permutation = list(range(num_slots))
        for rank, hash_value in enumerate(mix64(element + seeds(num_slots)).tolist()):
            swap_index = rank + (hash_value % 2**32 * (num_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 48 | hash_value >> 16
            )
    return signature


def test_early_termination_preserves_super_minhash_signature():
    offsets = lengths_to_offsets([1, 2, 0, 7, 40, 400])
    elements = np.random.default_rng(2).integers(
        2**64, size=offsets[-1], dtype=np.uint64
    )
    expected = [
        compute_naive_super_minhash(members, 32)
        for members in np.split(elements, offsets[1:-1])
    ]
    assert super_minhash(elements, offsets, 32).tolist() == expected


def test_jaccard_estimates_are_unbiased_and_super_minhash_has_lower_variance():
    elements = np.random.default_rng(3).integers(2**64, size=(600, 60), dtype=np.uint64)
    offsets = lengths_to_offsets([45] * len(elements))
    variances = []
    for signature_fn in (minhash, super_minhash):
        left, right = (
            signature_fn(subset.ravel(), offsets, 128)
            for subset in (elements[:, :45], elements[:, 15:])
        )
        estimates = (left == right).mean(axis=1)
        assert estimates.mean() == pytest.approx(0.5, abs=0.01)
        variances.append(estimates.var())
    assert variances[0] == pytest.approx(0.25 / 128, rel=0.2)
    assert variances[1] < 0.7 * variances[0]


def test_lsh_tuning_picks_most_selective_bands_within_miss_rate():
    assert Bands.tuned(0.85, 256, 1e-6) == (36, 7)
    assert Bands(32, 8).miss_rate(0.85) > 1e-6
    assert Bands.tuned(1, 64, 1e-6) == (1, 64)
    with pytest.raises(ValueError):
        Bands.tuned(0.1, 8, 1e-6)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(4)
    weights = gru.initialize_weights(3, 2, rng, np.float64)
    symbols = rng.integers(4, size=(6, 3))
    labels = np.array([0, 1, 1])
    symbols[4:, 0] = gru.PADDING

    def compute_loss() -> float:
        label_probs = gru.position_probabilities(weights, symbols)[
            :, labels, np.arange(3)
        ]
        return -np.log(label_probs[symbols != gru.PADDING]).mean()

    for param, gradient in zip(
        weights, gru.compute_gradients(weights, symbols, labels)
    ):
        delta = 1e-7 * rng.normal(size=param.shape)
        base_loss = compute_loss()
        param += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=0
        )
        param -= delta


def test_gru_ignores_padding_and_is_bidirectional():
    weights = gru.initialize_weights(4, 3, np.random.default_rng(5))
    baseline, padded, changed_suffix = (
        gru.position_probabilities(weights, np.array(symbols)[:, None])
        for symbols in ([1, 2, 3], [1, 2, 3, gru.PADDING, gru.PADDING], [1, 2, 4])
    )
    assert np.allclose(baseline, padded[:3], atol=1e-6)
    assert not np.allclose(baseline[0], changed_suffix[0], atol=1e-4)


def generate_unit_vectors(count: int, dimensions: int, seed: int) -> np.ndarray:
    points = np.random.default_rng(seed).normal(size=(count, dimensions))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("dimensions", [1, 2, 3, 16])
def test_dual_tree_search_matches_brute_force(dimensions):
    left_points = generate_unit_vectors(150, dimensions, 6)
    right_points = generate_unit_vectors(90, dimensions, 7)
    radii = np.linspace(0, 0.6, 90)
    left, right, _ = find_close_pairs(
        CoverTree.build(left_points, np.zeros(150)),
        CoverTree.build(right_points, radii),
        0.3,
    )
    assert sorted(zip(left, right)) == sorted(
        zip(
            *np.nonzero(cosine_to_distance(left_points @ right_points.T) <= 0.3 + radii)
        )
    )


def test_cover_tree_satisfies_nesting_separation_and_covering_invariants():
    tree = CoverTree.from_bytes(
        CoverTree.build(generate_unit_vectors(300, 3, 8), np.zeros(300)).to_bytes()
    )
    assert sorted(tree.centre[tree.fanout == 1]) == list(range(300))
    for node in np.flatnonzero(tree.fanout > 1):
        children = tree.children([node])
        scale = 2.0 ** (np.ceil(np.log2(tree.radius[node])) - 1)
        centres = tree.points[tree.centre[children]]
        assert tree.centre[children[0]] == tree.centre[node]
        distances = cosine_to_distance(centres @ centres.T)[
            np.triu_indices(len(children), 1)
        ]
        assert tree.radius[children].max() <= scale < distances.min()


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_varbyte_writes_control_bytes_first_and_small_values_in_one_byte():
    encoded = varbyte.encode(np.array([1, 256, 65536, 2**24, 255]))
    assert encoded.hex(" ") == "e4 00 01 00 01 00 00 01 00 00 00 01 ff 00 00 00"


@pytest.mark.parametrize("count", [0, 1, 4, 7, 600_001])
def test_varbyte_round_trip(count):
    rng = np.random.default_rng(9)
    values = rng.integers(2**32, size=count) >> rng.integers(32, size=count)
    assert np.array_equal(
        varbyte.decode(np.frombuffer(varbyte.encode(values), np.uint8), count), values
    )
