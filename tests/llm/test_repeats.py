"""Test word- and byte-level substring deduplication against brute-force implementations."""

import numpy as np
import pytest

from mintmark.llm import substrings
from mintmark.llm.arrays import mask_to_spans
from mintmark.llm.suffix_dedup import find_repeated_bytes, remove_repeated_bytes
from mintmark.llm.suffix_index import SuffixIndex
from tests.llm.support import documents, generate_text, make_repetitive_corpus


def repeated_window_mask(
    sequence, window: int, seen: set, within_text: bool
) -> np.ndarray:
    """Return a mask of positions covered by a window in ``seen``, then add this sequence's windows to ``seen``."""
    mask = np.zeros(len(sequence), bool)
    local_windows = set()
    for start in range(len(sequence) - window + 1):
        content = sequence[start : start + window]
        if content in seen or within_text and content in local_windows:
            mask[start : start + window] = True
        local_windows.add(content)
    seen |= local_windows
    return mask


def words_by_brute_force(rows: list[tuple]) -> dict:
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words = tuple((text or "").encode().split())
        mask = repeated_window_mask(words, 50, seen, within_text=False)
        deduplicated = b" ".join(
            word for word, is_repeated in zip(words, mask) if not is_repeated
        )
        results[doc_id] = (len(words), mask_to_spans(mask), deduplicated.decode())
    return results


def bytes_by_brute_force(rows: list[tuple]) -> dict:
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        content = (text or "").encode()
        mask = repeated_window_mask(content, 100, seen, within_text=True)
        results[doc_id] = (
            len(content),
            mask_to_spans(mask),
            np.frombuffer(content, np.uint8)[~mask].tobytes(),
        )
    return results


def collect_by_id(df) -> dict:
    rows = df.collect()
    rows_by_id = {
        doc_id: (size, list(map(tuple, spans)), deduplicated)
        for doc_id, size, spans, deduplicated in rows
    }
    assert len(rows_by_id) == len(rows)
    return rows_by_id


@pytest.mark.parametrize(
    "broadcast_words", [0, 500, 10**6], ids=["none", "some", "all"]
)
def test_word_dedup_matches_brute_force_for_any_broadcast_limit(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr(substrings, "PLACES_PER_COPY", 3)
    rows = make_repetitive_corpus()
    result_df = substrings.remove_repeated_words(
        documents(spark, rows), broadcast_words=broadcast_words
    )
    assert collect_by_id(result_df) == words_by_brute_force(rows)


@pytest.mark.parametrize("crowd", [2048, 3], ids=["all indexed", "crowded anchors"])
def test_byte_dedup_matches_brute_force(spark, crowd):
    rows = make_repetitive_corpus()
    assert collect_by_id(
        find_repeated_bytes(documents(spark, rows), crowd=crowd)
    ) == bytes_by_brute_force(rows)


def test_detects_self_overlapping_byte_runs_with_skewed_anchors(spark):
    run_lengths = {
        "-": (120, 100, 101, 150, 120, 400),
        "=": (400, 99, 102, 227),
        "_": (100, 130, 101, 226),
    }
    runs = [
        char * length for char, lengths in run_lengths.items() for length in lengths
    ]
    rows = [
        (n, f"{generate_text(n, 20)} {run} {generate_text(f'after {n}', 20)}")
        for n, run in enumerate(runs)
    ]
    assert collect_by_id(
        find_repeated_bytes(documents(spark, rows), crowd=2)
    ) == bytes_by_brute_force(rows)


@pytest.mark.parametrize(
    ("operator", "brute_force"),
    [
        (substrings.remove_repeated_words, words_by_brute_force),
        (find_repeated_bytes, bytes_by_brute_force),
    ],
)
def test_duplicate_ids_are_collapsed_and_null_ids_pass_through(
    spark, operator, brute_force
):
    text = generate_text(1, 60)
    rows = [(None, text), (1, text), (1, text), (2, None), (2, "!"), (2, text)]
    expected = brute_force([(1, text), (2, text)])
    assert collect_by_id(operator(documents(spark, rows))) == expected | {
        None: expected[1]
    }
    assert operator(documents(spark, [])).isEmpty()


def test_byte_dedup_preserves_columns_and_utf8_boundaries(spark):
    quote = generate_text(1, 40)
    docs_df = documents(
        spark,
        [
            (1, f"{quote}é"),
            (2, f"new {quote}è end"),
            (3, f"{quote} \n"),
            (4, None),
            (5, ""),
        ],
    )
    cleaned_df = remove_repeated_bytes(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert {row.doc_id: (row.text, row.spans) for row in cleaned_df.collect()} == {
        doc_id: (text, {"spans": 1})
        for doc_id, text in [(1, f"{quote}é"), (2, "new  end"), (4, None), (5, "")]
    }


def test_incremental_indexing_matches_full_deduplication(spark, tmp_path):
    rows = sorted(make_repetitive_corpus())
    actual = {}
    for batch in (rows[:6], rows[6:-1], rows[-1:]):
        index = SuffixIndex(spark, str(tmp_path), shards=3)
        actual |= collect_by_id(index.add(documents(spark, batch)))
    assert actual == bytes_by_brute_force(rows)
    assert {row.delivery for row in index.levels().where("depth = 0").collect()} == {2}
    with pytest.raises(ValueError, match="was built with"):
        SuffixIndex(spark, str(tmp_path), shards=4)
