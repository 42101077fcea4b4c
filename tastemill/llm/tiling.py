"""Greedy string tiling with running Karp-Rabin matching (Wise 1993), for one pair of token sequences."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

from tastemill.operators.arrays import pickle_module_by_value

_BASE = 0x1F3D5B79A2C4E687
_MODULUS = (1 << 61) - 1

# None is a sentinel that never matches. Tokens covered by a tile are marked by replacing them with None.
Tokens = list[int | None]


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[tuple[int, int, int]]:
    """Return non-overlapping matches of at least ``min_match`` tokens as (pattern start, text start, length).

    Tiles overlap in neither sequence. The longest remaining match is marked first, with ties going to the earliest
    pattern position, then the earliest text position. The search length starts at the longest possible match and is
    halved until it reaches ``min_match``.
    """
    pattern = list(pattern)
    text = list(text)
    tiles = []
    search_length = min(len(pattern), len(text))
    while search_length >= min_match:
        heap = sorted(_maximal_matches(pattern, text, search_length))
        while heap:
            neg_length, pattern_pos, text_pos = heapq.heappop(heap)
            length = -neg_length
            unmarked = list(
                _unmarked_spans(
                    pattern[pattern_pos : pattern_pos + length],
                    text[text_pos : text_pos + length],
                )
            )
            if unmarked == [(0, length)]:
                pattern[pattern_pos : pattern_pos + length] = text[
                    text_pos : text_pos + length
                ] = [None] * length
                tiles.append((pattern_pos, text_pos, length))
                continue
            for offset, span_length in unmarked:
                if span_length >= search_length:
                    heapq.heappush(
                        heap, (-span_length, pattern_pos + offset, text_pos + offset)
                    )
        search_length = (
            max(search_length // 2, min_match) if search_length > min_match else 0
        )
    return tiles


def _window_hashes(tokens: Tokens, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start and rolling hash of every window of ``length`` consecutive unmarked tokens."""
    base_power = pow(_BASE, length, _MODULUS)
    hash_value = 0
    run_length = 0
    for i, token in enumerate(tokens):
        if token is None:
            hash_value = run_length = 0
            continue
        run_length += 1
        hash_value = (
            hash_value * _BASE
            + token
            - (tokens[i - length] * base_power if run_length > length else 0)
        ) % _MODULUS
        if run_length >= length:
            yield i - length + 1, hash_value


def _maximal_matches(
    pattern: Tokens, text: Tokens, search_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield maximal matches of at least ``search_length`` tokens as (-length, pattern start, text start)."""
    starts_by_hash = defaultdict(list)
    for i, hash_value in _window_hashes(pattern, search_length):
        starts_by_hash[hash_value].append(i)
    for j, hash_value in _window_hashes(text, search_length):
        for i in starts_by_hash.get(hash_value, ()):
            if i and j and pattern[i - 1] is not None and pattern[i - 1] == text[j - 1]:
                continue
            length = 0
            max_length = min(len(pattern) - i, len(text) - j)
            while (
                length < max_length
                and pattern[i + length] is not None
                and pattern[i + length] == text[j + length]
            ):
                length += 1
            if length >= search_length:
                yield -length, i, j


def _unmarked_spans(pattern: Tokens, text: Tokens) -> Iterator[tuple[int, int]]:
    """Yield the start and length of each span of a match that is unmarked in both sequences."""
    start = 0
    for is_marked, group in groupby(None in pair for pair in zip(pattern, text)):
        length = len(list(group))
        if not is_marked:
            yield start, length
        start += length


pickle_module_by_value(__name__)
