"""Tests for language identification, quality rules and benchmark decontamination on synthetic texts."""

from collections import Counter

import numpy as np
import pytest

from mintmark.execution import create_literal_dataframe
from mintmark.llm import language
from mintmark.llm.decontamination import (
    drop_contaminated,
    flag_contamination,
    tokenize_words,
)
from mintmark.llm.quality import STATISTICS, evaluate_quality, compute_text_statistics
from mintmark.llm.robust import fit_robust_estimates
from tests.llm.support import SYLLABLES, documents, replace_words, generate_text
from tests.support import collect_sorted_rows

BENCHMARK_ITEMS = [
    (1, generate_text("item", 30)),
    (2, generate_text("short", 9)),
    (3, generate_text("tiny", 5)),
    (None, generate_text("unnamed", 13)),
]


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rows = [
        (n, generate_text(n, 40, lang), lang) for lang in SYLLABLES for n in range(20)
    ]
    return language.train_language_model(
        documents(spark, [*rows, (None, None, "fr"), (1, "unlabelled", None)])
    )


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_literal_dataframe(
        spark,
        [*BENCHMARK_ITEMS, (7, BENCHMARK_ITEMS[0][1]), (8, None), (9, "")],
        "item_id long, text string",
    )


def test_identifies_language_of_held_out_texts(spark, model):
    rows = [
        (n, generate_text(f"new {n}", 6, lang), None, lang)
        for lang in SYLLABLES
        for n in range(100)
    ]
    predicted = language.identify_languages(documents(spark, rows), model)
    assert (
        predicted.where("lang_pred = source AND score BETWEEN 0.6 AND 1").count() >= 297
    )


def test_language_identification_handles_edge_cases_and_scores_full_text(spark, model):
    mixed_text = f"{generate_text(1, 5000)} {generate_text(2, 200_000, 'ru')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ² -!"),
        (None, generate_text(1, 9)),
        (5, mixed_text),
        *[(4, generate_text(1, 9, "fr"))] * 2,
    ]
    docs = documents(spark, rows)
    assert collect_sorted_rows(
        language.identify_languages(docs, model).selectExpr(
            "doc_id", "lang_pred", "round(score)"
        )
    ) == [
        (None, "en", 1),
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "fr", 1),
        (4, "fr", 1),
        (5, "ru", 1),
    ]
    filtered = language.filter_by_language(docs, model, ["fr", "en"])
    assert (filtered.dtypes, collect_sorted_rows(filtered, "doc_id")) == (
        docs.dtypes,
        [(None,), (4,), (4,)],
    )


def test_ties_resolve_to_first_language_and_empty_model_predicts_undetermined(spark):
    docs = documents(spark, [(1, "same", "b"), (2, "same", "a"), (3, "1", None)])
    tied_model, empty_model = (
        language.train_language_model(train_df)
        for train_df in (docs, documents(spark, []))
    )
    assert (
        collect_sorted_rows(
            language.identify_languages(docs, tied_model), "lang_pred", "score"
        )[:2]
        == [("a", 0.5)] * 2
    )
    assert (
        collect_sorted_rows(language.identify_languages(docs, empty_model), "lang_pred")
        == [("und",)] * 3
    )
    assert collect_sorted_rows(
        language.filter_by_language(docs, empty_model), "doc_id"
    ) == [(1,), (2,)]


def test_chunking_preserves_ngram_counts(monkeypatch):
    text = generate_text(1, 50, "fr")
    expected = np.bincount(*language.count_ngrams(text))
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", 7)
    assert np.bincount(*language.count_ngrams(text)).tolist() == expected.tolist()


def test_text_statistics_match_expected_values():
    text = "a b c d e f g h\n \n \né <€>\na b c d e f g h\n\né <€> "
    stats = dict(zip(STATISTICS, compute_text_statistics(text.encode())))
    assert [stats[name] for name in STATISTICS[:6]] == [20, 24, 4, 1, 20, 4]


def test_multi_block_estimate_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 300.0], [300.0, 400.0]])
    inliers = rng.multivariate_normal([100, -50], covariance, 4000)
    outliers = rng.normal([160, -110], 2, (1000, 2))
    rows = [
        (1, n, vector)
        for n, vector in enumerate(np.vstack([inliers, outliers]).tolist())
    ]
    rows += [(2, 0, [5.0, 5.0])] * 9000 + [(3, 0, [1.0, 2.0])]
    estimates = fit_robust_estimates(
        create_literal_dataframe(
            spark, rows, "group long, salt long, vector array<double>"
        ),
        2,
        0.75,
        50,
    )
    (_, center, whitening), constant_estimate = collect_sorted_rows(estimates)
    distances = [
        np.square((samples - center) @ np.reshape(whitening, (2, 2)).T).sum(1)
        for samples in (inliers, outliers)
    ]
    assert np.allclose(center, [100, -50], atol=1.5)
    assert (
        np.mean(distances[0] < 13.8) > 0.995
        and 0.5 < np.median(distances[0]) < 1.5
        and distances[1].min() > 13.8
    )
    assert constant_estimate == (2, [5, 5], [1, 0, 0, 1])


def test_quality_is_evaluated_relative_to_document_group(spark):
    def generate_table_text(seed: int) -> str:
        return generate_text(seed, 80).replace(" ", " | ")

    rows = [(n, generate_text(n, 40 + n)) for n in range(100)] + [
        (n, generate_table_text(n), "en", None) for n in range(100, 160)
    ]
    rows += [
        (200, generate_table_text(1)),
        (201, generate_text(1, 80).upper()),
        (202, generate_text(1, 19)),
        (203, "a b " * 50_000),
        (204, None),
    ]
    rows += [
        (205, generate_text(1, 80).upper(), "en", "rare"),
        (300, generate_table_text(2), None, None),
        *[(None, generate_text(7, 70))] * 2,
    ]
    results = evaluate_quality(documents(spark, rows)).collect()
    assert len(results) == len(rows)
    assert {row.doc_id for row in results if not row.kept} == {
        200,
        201,
        202,
        203,
        204,
        205,
    }
    assert {row.doc_id for row in results if row.base_failed} == {202, 203, 204}
    assert {row.doc_id for row in results if row.distance is None} == {
        202,
        203,
        204,
        300,
    }
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_overlaps_match_brute_force(spark, benchmark):
    item, short, tiny, unnamed = (text for _, text in BENCHMARK_ITEMS)
    injected = [
        replace_words(item, *range(1, 30, step)) for step in (2, 4, 5, 6, 7, 40)
    ]
    injected += [
        item.upper().replace(" ", "”,\n"),
        short,
        replace_words(short, 4),
        replace_words(short, 2, 6),
        tiny,
        unnamed,
    ]
    texts = [
        f"{generate_text(n, 20)} {text} {generate_text(-n, n)}"
        for n, text in enumerate(injected)
    ]
    texts += [
        " ".join(item.split()[:7]),
        " ".join(item.split()[7:14]),
        f"{generate_text(1, 20_000)} {short}",
    ]

    def find_overlaps(text: str) -> set[tuple]:
        doc_tokens = np.array(tokenize_words(text.encode()))
        overlaps = set()
        for _, item_text in BENCHMARK_ITEMS:
            item_tokens = np.array(tokenize_words(item_text.encode()))
            span = min(13, len(item_tokens))
            if 8 <= span <= len(doc_tokens):
                doc_windows, item_windows = (
                    np.lib.stride_tricks.sliding_window_view(tokens, span)
                    for tokens in (doc_tokens, item_tokens)
                )
                mismatches = (doc_windows[:, None] != item_windows).sum(axis=2)
                overlaps |= {
                    (i, i + span, mismatches[i, j])
                    for i, j in np.argwhere(mismatches <= 2 * span // 13)
                }
        return overlaps

    docs = documents(spark, enumerate(texts))
    flagged = {row.doc_id: row for row in flag_contamination(docs, benchmark).collect()}
    assert {n: set(map(tuple, row.windows)) for n, row in flagged.items()} == dict(
        enumerate(map(find_overlaps, texts))
    )
    assert {n: row.item_ids for n, row in flagged.items() if row.contaminated} == (
        dict.fromkeys(range(2, 7), [1, 7]) | {7: [2], 8: [2], 11: [], 14: [2]}
    )


def test_shared_passage_reports_all_matching_item_ids(spark):
    passage = generate_text("passage", 13)
    other = generate_text("other", 13)
    items = [
        (n, f"{generate_text(n, 9)} {passage} {generate_text(-n, 9)}")
        for n in (3, 1, 2)
    ]
    items += [(None, passage), (4, other), (4, other), (5, f"{other} {passage}")]
    docs = documents(
        spark,
        enumerate(
            [
                passage,
                replace_words(passage, 2, 9),
                other,
                f"{passage} {other}",
                "clean",
            ]
        ),
    )
    flagged = flag_contamination(
        docs, create_literal_dataframe(spark, items, "item_id long, text string")
    ).collect()
    assert {row.doc_id: (row.item_ids, len(row.windows)) for row in flagged} == {
        0: ([1, 2, 3, 5], 1),
        1: ([1, 2, 3, 5], 1),
        2: ([4, 5], 1),
        3: ([1, 2, 3, 4, 5], 4),
        4: ([], 0),
    }


def test_rows_are_decontaminated_independently(spark, benchmark):
    leaked_text = BENCHMARK_ITEMS[0][1]
    docs = documents(
        spark,
        [
            (None, leaked_text),
            (None, "clean"),
            (1, leaked_text),
            (1, leaked_text),
            (1, "clean"),
            (2, None),
            (3, ""),
        ],
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.dtypes == docs.dtypes
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == [
        (None, "clean"),
        (1, "clean"),
        (2, None),
        (3, ""),
    ]
    assert Counter(
        collect_sorted_rows(
            flag_contamination(docs, benchmark.limit(0)), "contaminated"
        )
    ) == {(False,): 7}
    assert flag_contamination(documents(spark, []), benchmark).isEmpty()
