"""Test token counting and sequence packing against full-text encoding by the tokenizer libraries."""

import json
import os
from base64 import b64decode
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from mintmark.execution import create_literal_dataframe
from mintmark.llm import patterns
from mintmark.llm.arrays import hash_tokens
from mintmark.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from mintmark.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from mintmark.llm.token_counts import count_tokens
from mintmark.llm.tokenizing import BYTE_LEVEL_PATTERN, TokenCache, Vocabulary
from tests.llm.support import documents, generate_text
from tests.llm.test_arrays import deterministic_settings
from tests.support import collect_sorted_rows

# Synthetic fragments that exercise tokenizer special cases.
FRAGMENTS = [
    *" \n\t\r\x0b\x00\x1c\xa0 ▁́'.1Σİ字🙂",
    "  ",
    "the",
    "It",
    "'s",
    "é",
    "<s>",
    "</s>",
    "<|endoftext|>",
]
BYTE_TOKENIZER = "byte_bpe_50k.json"
RANK_TOKENIZER = "byte_bpe_multi_50k.tiktoken"
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " "),
    (None, "no id"),
    (4, "twice"),
    (4, "twice"),
    (5, "".join(FRAGMENTS) * 2),
]


@pytest.fixture(scope="module", autouse=True)
def libraries() -> dict:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder that holds the tokenizer files")
    folder = Path(os.environ["TOKENIZER_DIR"])
    packing_tokenizer, byte_tokenizer = (
        Tokenizer.from_file(str(folder / name))
        for name in (PACKING_TOKENIZER, BYTE_TOKENIZER)
    )
    lines = map(bytes.split, (folder / RANK_TOKENIZER).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    rank_tokenizer = Encoding(
        "whole", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return {
        COUNTING_TOKENIZER: SentencePieceProcessor(
            model_file=str(folder / COUNTING_TOKENIZER)
        ).encode,
        PACKING_TOKENIZER: lambda text: packing_tokenizer.encode(
            text, add_special_tokens=False
        ).ids,
        BYTE_TOKENIZER: lambda text: byte_tokenizer.encode(
            text, add_special_tokens=False
        ).ids,
        RANK_TOKENIZER: rank_tokenizer.encode_ordinary,
    }


@pytest.fixture(scope="module")
def tiny_caches(libraries) -> dict[str, TokenCache]:
    return {
        name: TokenCache(Vocabulary.read(name).encoder(), capacity=8)
        for name in libraries
    }


@deterministic_settings
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))
def test_pretoken_encoding_matches_full_text_despite_cache_overflow(
    libraries, tiny_caches, text
):
    for name, cache in tiny_caches.items():
        pretokens = cache.encoder.split(text.encode())
        assert cache.encode(pretokens, hash_tokens(pretokens))[0].tolist() == libraries[
            name
        ](text)


def test_unicode_whitespace_preserves_token_boundaries(libraries, tiny_caches):
    whitespace = [*filter(str.isspace, map(chr, range(0x3001))), "᠎", "​", "﻿"]
    text = "".join(
        f"a{char} b!{char}  c {char} \n{char}'s {char}" for char in whitespace
    )
    for name, cache in tiny_caches.items():
        pretokens = cache.encoder.split(text.encode())
        assert cache.encode(pretokens, hash_tokens(pretokens))[0].tolist() == libraries[
            name
        ](text)


@pytest.mark.parametrize(
    "change", [{"use_regex": False}, {"rstrip": True}, {"content": "two words"}]
)
def test_rejects_tokenizer_whose_tokens_can_cross_word_boundaries(change):
    config = json.loads(Vocabulary.read(BYTE_TOKENIZER).content)
    for section in (config["pre_tokenizer"], *config["added_tokens"]):
        section.update(
            {name: value for name, value in change.items() if name in section}
        )
    with pytest.raises(ValueError, match="word by word"):
        Vocabulary(json.dumps(config).encode(), ".json").encoder()


@pytest.mark.parametrize(
    ("tokenizer", "table_size"),
    [
        (COUNTING_TOKENIZER, 50),
        (PACKING_TOKENIZER, 0),
        (BYTE_TOKENIZER, 50),
        (RANK_TOKENIZER, 50),
    ],
)
def test_token_counts_are_exact_across_lookup_tiers(
    spark, libraries, tokenizer, table_size
):
    rows = [
        *EDGE_CASE_ROWS,
        (6, generate_text(1, 200_000)),
        (7, generate_text(2, 300, "ru")),
    ]
    expected = [
        (doc_id, len((text or "").encode()), len(libraries[tokenizer](text or "")))
        for doc_id, text in rows
    ]
    counts_df = count_tokens(documents(spark, rows), tokenizer, table_size)
    assert sorted(collect_sorted_rows(counts_df), key=str) == sorted(expected, key=str)


def test_packed_sequences_contain_every_token_once_in_order(spark, libraries):
    rows = [
        *EDGE_CASE_ROWS,
        (6, generate_text(1, 3000)),
        (7, "a " * 63),
        (8, "a " * 64),
        *((n, generate_text(n, n)) for n in range(9, 60)),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), PACKING_TOKENIZER, 64), 64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset : row.offset + row.length].tolist(),
        )
        for row in packed_df.collect()
    ]
    encoded = [
        (doc_id, [*libraries[PACKING_TOKENIZER](text or ""), 0])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, start // 64, start, ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert max(map(len, sequences.values())) <= 64
    assert len(sequences) <= sum(len(ids) for _, ids in encoded) / 64 + 2


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    rows = [(n, 0, 1 + n % 3, n, "old") for n in range(40)]
    pieces_df = create_literal_dataframe(
        spark, rows, "doc_id long, piece int, length long, place long, offset string"
    )
    assert collect_sorted_rows(pack_pieces(pieces_df, 7)) == collect_sorted_rows(
        pack_pieces(pieces_df.repartition(5), 7)
    )
    assert (
        pack_pieces(pieces_df, 7)
        .where("place = doc_id AND offset + length <= 7")
        .count()
        == 40
    )
    with pytest.raises(ValueError, match="13 pieces"):
        pack_pieces(pieces_df, 2)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), COUNTING_TOKENIZER).isEmpty()
    assert pack_pieces(
        tokenize_into_pieces(documents(spark, []), PACKING_TOKENIZER, 64), 64
    ).isEmpty()


@deterministic_settings
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=40))
def test_packing_plan_matches_length_histogram(counts):
    histogram = np.array([0, *counts])
    planned_counts = np.zeros(len(counts) + 1, int)
    for parts, repeats in patterns.plan_layouts(histogram):
        assert repeats > 0 and 0 < sum(
            length * copies for length, copies in parts
        ) <= len(counts)
        for length, copies in parts:
            planned_counts[length] += copies * repeats
    assert planned_counts.tolist() == histogram.tolist()


def test_pattern_packing_beats_best_fit_decreasing_on_adversarial_input():
    histogram = np.bincount([40, 30, 30] * 600, minlength=101)
    assert sum(layout.repeats for layout in patterns.plan_layouts(histogram)) == 600
    assert (
        sum(layout.repeats for layout in patterns.best_fit_decreasing(histogram)) == 700
    )


def test_typical_histogram_packs_with_minimal_padding():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 300_000).astype(int) % 2048 + 1
    layouts = patterns.plan_layouts(np.bincount(lengths, minlength=2049))
    assert sum(layout.repeats for layout in layouts) < 1.001 * lengths.sum() / 2048
