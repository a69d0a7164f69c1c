"""Tests that compare executor-side algorithms with brute-force reference implementations."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mintmark.llm import suffix_levels
from mintmark.llm.alignment import banded_edit_distance, is_within_edit_distance
from mintmark.llm.arrays import (
    MAX_RUN_LENGTH,
    find_anchor_runs,
    merge_spans,
    hash_tokens,
    mask_to_spans,
)
from mintmark.llm.automaton import SuffixAutomaton
from mintmark.llm.decontamination import SeedFamily
from mintmark.llm.tokenizing import HashTable
from tests.llm.support import generate_text

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def words(max_size: int) -> st.SearchStrategy[list[bytes]]:
    return st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=max_size)


def edit_distance(left: list, right: list) -> int:
    costs = list(range(len(right) + 1))
    for row, left_word in enumerate(left, start=1):
        diagonal, costs[0] = costs[0], row
        for column, right_word in enumerate(right, start=1):
            min_cost = min(
                diagonal + (left_word != right_word),
                costs[column] + 1,
                costs[column - 1] + 1,
            )
            diagonal, costs[column] = costs[column], min_cost
    return costs[-1]


@deterministic_settings
@given(words(12), st.integers(1, 40), words(12), st.integers(1, 9), st.integers(0, 8))
def test_duplicate_windows_share_an_anchor_with_multiple_runs(
    period, repeats, tail, anchor_size, slack
):
    sequence = period * repeats + tail
    window_size = anchor_size + slack
    anchors, starts, counts = find_anchor_runs(
        hash_tokens(sequence), window_size, anchor_size
    )
    assert (
        counts.sum() == max(0, len(sequence) - window_size + 1)
        and counts.max(initial=0) <= MAX_RUN_LENGTH
    )
    assert starts.tolist() == (np.cumsum(counts) - counts).tolist()
    seen = {}
    for start, anchor in enumerate(np.repeat(anchors, counts)):
        window = tuple(sequence[start : start + window_size])
        if window in seen:
            assert seen[window] == anchor and (anchors == anchor).sum() > 1
        seen[window] = anchor


def test_first_run_of_periodic_text_contains_all_distinct_windows():
    assert find_anchor_runs(hash_tokens([b"a", b"b", b"c"] * 20), 50, 33)[
        2
    ].tolist() == [10, 1]


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merge_spans_preserves_coverage(spans):
    covered = np.zeros(40, bool)
    for start, length in spans:
        covered[start : start + length] = True
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    assert list(zip(*merge_spans(starts, starts + lengths))) == mask_to_spans(covered)


@deterministic_settings
@given(st.lists(words(15), max_size=4), words(30))
def test_matching_statistics_returns_longest_matching_suffix_lengths(passages, text):
    substrings = {
        tuple(passage[a:b])
        for passage in passages
        for a, b in combinations(range(len(passage) + 1), 2)
    } | {()}
    ends = range(1, len(text) + 1)
    expected = [
        max(n for n in range(end + 1) if tuple(text[end - n : end]) in substrings)
        for end in ends
    ]
    assert SuffixAutomaton(passages).matching_statistics(text).tolist() == expected


@deterministic_settings
@given(words(25), words(25), st.integers(0, 25))
def test_banded_edit_distance_is_upper_bound_and_exact_within_band(left, right, band):
    exact = edit_distance(left, right)
    banded = banded_edit_distance(left, right, band)
    assert banded == exact if exact <= band else banded >= exact
    assert is_within_edit_distance(left, right, band) == (exact <= band)


@pytest.mark.parametrize("seed", range(6))
def test_banded_edit_distance_handles_long_texts(seed):
    rng = np.random.default_rng(seed)
    original = generate_text(seed, 700).split()
    edited = list(original)
    for position in rng.integers(0, 600, 4 * seed + 1):
        edited[position : position + rng.integers(12)] = ["new"] * rng.integers(12)
    exact = edit_distance(original, edited)
    assert (
        banded_edit_distance(original, edited, exact)
        == banded_edit_distance(edited, original, exact)
        == exact
    )
    assert is_within_edit_distance(
        original, edited, exact
    ) and not is_within_edit_distance(original, edited, exact - 1)


@deterministic_settings
@given(st.lists(st.text("ab\x00", min_size=9, max_size=24), max_size=40))
def test_suffix_levels_find_all_repeated_substrings_with_logarithmic_level_count(texts):
    length = 9
    seen = set()
    expected = set()
    actual = set()
    levels = []
    for index, text in enumerate(texts):
        for start in range(len(text) - length + 1):
            if text[start : start + length] in seen:
                expected |= {(index, 5 + start + offset) for offset in range(length)}
            seen.add(text[start : start + length])
        for doc_id, start, stop in suffix_levels.add_passages(
            levels, [(index, 5, text.encode())], length
        ):
            actual |= {(doc_id, position) for position in range(start, stop)}
    assert actual == expected
    assert sum(len(level.suffixes) for level in levels) == len(seen)
    assert len(levels) <= len(seen).bit_length()
    assert all((level.prefixes[:-1] < level.prefixes[1:]).all() for level in levels)


@pytest.mark.parametrize(("span", "substitutions"), [(13, 2), (8, 1), (16, 3), (8, 0)])
def test_at_least_one_seed_matches_after_allowed_substitutions(span, substitutions):
    family = SeedFamily(span, substitutions)
    hashes = hash_tokens(b"%d" % n for n in range(span))
    for positions in combinations(range(span), substitutions):
        changed = hashes.copy()
        changed[list(positions)] += np.uint64(1)
        assert any(
            left == right
            for left, right in zip(family.seeds(hashes), family.seeds(changed))
        )


def test_hash_table_handles_collisions():
    keys = np.arange(0, 200 * 256, 256, dtype=np.uint64)
    table = HashTable(100)
    table.put(keys[:100], np.arange(100))
    assert table.get(keys).tolist() == [*range(100), *[-1] * 100]
