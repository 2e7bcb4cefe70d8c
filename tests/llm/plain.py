"""Naive reference implementations of the corpus operators, intended for small inputs."""

import math
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable
from itertools import combinations, groupby

Texts = dict[int, str | None]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(words: list[str], size: int) -> list[tuple]:
    """Return all sliding windows of ``size`` words. Shorter non-empty input yields a single window."""
    return [
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    ]


def shingles(text: str | None, size: int = 5) -> set[tuple]:
    return set(windows(re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text)), size))


def split_paragraphs(text: str, min_words: int = 20) -> list[str]:
    """Return paragraphs of at least ``min_words`` words, merging adjacent short lines within blocks, then across blank lines."""

    def merge_short_parts(parts: list[str], separator: str) -> list[str]:
        groups = groupby(parts, lambda part: len(part.split()) < min_words)
        return [
            part
            for is_short, group in groups
            for part in ([separator.join(group)] if is_short else group)
        ]

    blocks = [
        part
        for block in re.split(r"\n\s*\n", text)
        for part in merge_short_parts(block.split("\n"), "\n")
    ]
    return [
        part
        for part in merge_short_parts(blocks, "\n\n")
        if len(part.split()) >= min_words
    ]


def find_contiguous_ranges(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into half-open (start, end) ranges."""
    groups = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [(run[0][1], run[-1][1] + 1) for run in groups]


def label_components(vertices: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {vertex: min(component) for vertex, component in components.items()}


def cluster_by_jaccard(sets: dict[Hashable, set], threshold_pct: int) -> dict:
    pairs = combinations(
        [(key, members) for key, members in sets.items() if members], 2
    )
    overlaps = (
        (a, b, len(left & right), len(left) + len(right))
        for (a, left), (b, right) in pairs
    )
    return label_components(
        sets,
        [
            (a, b)
            for a, b, overlap, total_size in overlaps
            if 100 * overlap >= threshold_pct * (total_size - overlap)
        ],
    )


def find_similar_passage_positions(
    text: str, source: str, size: int = 50, threshold_pct: int = 80
) -> set[int]:
    """Return the word positions in passages of at least ``size`` words that are similar to a passage in ``source``."""
    text_shingles, source_shingles = (
        windows(lower_ascii(doc).split(), 5) for doc in (text, source)
    )
    common = set(text_shingles) & set(source_shingles)
    positions = set()
    matches = [
        (i, j)
        for i, left in enumerate(text_shingles)
        if left in common
        for j, right in enumerate(source_shingles)
        if left == right
    ]
    for (first, source_first), (last, source_last) in combinations(matches, 2):
        left, right = set(text_shingles[first : last + 1]), set(
            source_shingles[source_first : source_last + 1]
        )
        if last + 5 - first >= size and 100 * len(left & right) >= threshold_pct * len(
            left | right
        ):
            positions.update(range(first, last + 5))
    return positions


def find_near_duplicates(texts: Texts, threshold_pct: int = 85) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    group_ids = cluster_by_jaccard(shingle_sets, threshold_pct)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in group_ids.items()
    )


def find_duplicate_byte_spans(
    texts: Texts, size: int = 50
) -> dict[int, list[tuple[int, int]]]:
    """Return each document's spans covered by ``size``-byte substrings that occur in an earlier document."""
    seen, spans_by_id = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        substrings = [
            data[start : start + size] for start in range(len(data) - size + 1)
        ]
        start_ranges = find_contiguous_ranges(
            start for start, substring in enumerate(substrings) if substring in seen
        )
        spans_by_id[doc_id] = find_contiguous_ranges(
            {
                offset
                for start, end in start_ranges
                for offset in range(start, end + size - 1)
            }
        )
        seen.update(substrings)
    return spans_by_id


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def compute_benchmark_overlap(
    texts: Texts, items: Iterable[tuple], size: int = 10
) -> dict[int, tuple]:
    """Return each document's word count, matched word positions and sorted IDs of matching benchmark items."""
    word_pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    item_ids_by_ngram = defaultdict(set)
    overlaps = {}
    for item_id, text in items:
        for ngram in windows(word_pattern.findall(lower_ascii(text)), size):
            item_ids_by_ngram[ngram].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts.items():
        words, matched_positions, matched_ids = (
            word_pattern.findall(lower_ascii(text)),
            set(),
            set(),
        )
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(item_ids)
        overlaps[doc_id] = (
            len(words),
            matched_positions,
            sorted(str(item_id) for item_id in matched_ids - {None}),
        )
    return overlaps


def cluster_by_cosine(rows: list[tuple], min_cosine: float = 0.93) -> list[tuple]:
    """Cluster (id, vector, label) rows by cosine similarity within each label and vector dimension."""
    normalized = [
        (
            vec_id,
            [value / math.hypot(*vector) for value in vector],
            (label, len(vector)),
        )
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    ]
    pairs = combinations(normalized, 2)
    edges = [
        (a[0], b[0])
        for a, b in pairs
        if a[2] == b[2] and math.sumprod(a[1], b[1]) >= min_cosine
    ]
    group_ids = label_components([row[0] for row in rows], edges)
    endpoints = [vertex for edge in edges for vertex in edge]
    return sorted(
        (vec_id, endpoints.count(vec_id), group_id, vec_id == group_id)
        for vec_id, group_id in group_ids.items()
    )
