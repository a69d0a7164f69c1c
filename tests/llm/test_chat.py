"""Tests for reply trees and the chat template. All messages are synthetic."""

import random
import re
from hashlib import sha256
from itertools import product

from pyspark.sql.functions import col, lit

from mintmark.execution import create_literal_dataframe
from mintmark.llm import chat
from mintmark.llm.queries import conversation_digests
from mintmark.llm.reply_trees import conversations_to_trees
from tests.support import collect_sorted_rows

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_conversation_paths(
    spark, rows: list[tuple], branches: int
) -> dict[tuple, list[str]]:
    messages = create_literal_dataframe(spark, rows, MESSAGE_SCHEMA).withColumns(
        {name: lit("x") for name in ("depth", "above", "row")}
    )
    formatted = chat.format_reply_trees(messages, branches=branches)
    parsed = formatted.select(
        "tree_id", "branch", chat.parse_turns(col("text"))["text"]
    )
    return {(tree_id, branch): texts for tree_id, branch, texts in parsed.collect()}


def test_top_branches_match_brute_force_in_deep_and_wide_trees(spark, monkeypatch):
    monkeypatch.setattr(chat, "SEGMENT_TURNS", 60)
    rng, rows, expected = random.Random(0), [], {}
    for tree_id, (size, max_lookback) in enumerate(
        [(1, 1), (40, 1), (60, 3), (200, 200)]
    ):
        parents = [
            None,
            *(rng.randrange(max(0, n - max_lookback), n) for n in range(1, size)),
        ]
        scores = [float(rng.randint(-2, 2)) for _ in parents]
        rows += [
            (tree_id, n, parents[n], "user", str(n), scores[n]) for n in range(size)
        ]
        paths = [[0]]
        for node in range(1, size):
            paths.append([*paths[parents[node]], node])
        leaf_paths = [path for path in paths if path[-1] not in parents]
        leaf_paths.sort(
            key=lambda path: (
                -sum(scores[n] for n in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (tree_id, branch): list(map(str, path))
            for branch, path in enumerate(leaf_paths[:3], start=1)
        }
    assert collect_conversation_paths(spark, rows, 3) == expected


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        (1, 1, None, None, "root", None),
        (1, 2, 1, None, "low", 1.0),
        *[(1, 2, 1, None, "high", 4.0)] * 2,
    ]
    rows += [(1, 3, 99, None, "orphan", float("nan"))]
    rows += [(None, 1, None, None, "no tree", 9.0), (1, None, 1, None, "no id", 9.0)]
    rows += [
        (2, n, parent, None, "cycle", 0.0)
        for n, parent in [(1, 2), (2, 1), (3, 1), (4, 4)]
    ]
    assert collect_conversation_paths(spark, rows, 5) == {
        (1, 1): ["root", "high"],
        (1, 2): ["orphan"],
    }


def test_template_produces_expected_text_and_loss_spans(spark):
    rows = [
        (1, None, None, None),
        (1, 1, "assistant", "é</s>"),
        (1, 0, "user", "1 < 2?"),
        (1, 1, "a|>\n", ""),
    ]
    trees = conversations_to_trees(create_literal_dataframe(spark, rows, TURN_SCHEMA))
    (plain,), (with_end,) = (
        chat.format_reply_trees(*trees, learn_end=flag).collect()
        for flag in (False, True)
    )
    assert (
        plain.text
        == "<s><|user|>\n1 < 2?</s>\n<|assistant|>\né<\\/s></s>\n<|a%7C%3E%0A|>\n</s>\n<||>\n</s>\n"
    )
    assert [
        plain.text[slice(*span)] for span in plain.loss_spans + with_end.loss_spans
    ] == ["é<\\/s>", "é<\\/s></s>"]


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    parts = ["<", "\\", "/s>", "s>", "|", "[", "/INST]", "</s>\n", "<|user|>\n", "🙂"]
    texts = ["", "long " * 100_000, *map("".join, product(parts, repeat=3))]
    turns = [
        ("user", "user"),
        ("assistant", "assistant"),
        ("assistant", "assistant"),
        (None, ""),
    ]
    rows = [
        (n, turn, role, text)
        for n, text in enumerate(texts)
        for turn, (role, _) in enumerate(turns)
    ]
    formatted = chat.format_reply_trees(
        *conversations_to_trees(create_literal_dataframe(spark, rows, TURN_SCHEMA))
    )
    loss_text_col = chat.extract_loss_text(col("text"), col("loss_spans"))
    actual = formatted.select(
        "tree_id", "text", chat.parse_turns(col("text")), loss_text_col
    ).collect()
    assert len(actual) == len(texts)
    for tree_id, text, parsed_turns, loss_text in actual:
        assert [text.count(token) for token in chat.CONTROL_STRINGS] == [1, 4, 4, 0, 0]
        assert list(map(tuple, parsed_turns)) == [
            (role, texts[tree_id]) for _, role in turns
        ]
        assert loss_text == texts[tree_id] * 2


def test_single_and_multi_segment_conversations_round_trip(spark, monkeypatch):
    monkeypatch.setattr(chat, "SEGMENT_TURNS", 3)
    rows, expected = [], []
    for conv_id, turn_numbers in enumerate(
        [[0], range(3), range(4), range(8), [0, 1, 1, 1, 2]]
    ):
        turns = [
            (conv_id, 10 * n, ("user", "assistant")[n % 2], f"é{n}")
            for n in turn_numbers
        ]
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        turns_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append(
            (
                conv_id,
                len(turns),
                turns_hash,
                len(loss_text),
                loss_hash,
                len(transcript) + 3 + 8 * len(turns),
            )
        )
        rows += turns
    digests = conversation_digests(
        create_literal_dataframe(spark, rows[::-1], TURN_SCHEMA)
    )
    assert [dtype for _, dtype in digests.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "bigint",
        "string",
        "bigint",
    ]
    assert collect_sorted_rows(digests) == expected


def test_turns_with_duplicate_numbers_are_segmented_in_order(spark, monkeypatch):
    monkeypatch.setattr(chat, "SEGMENT_TURNS", 4)
    unnumbered = (
        [("assistant", "again")] * 10
        + [("user", f"{n:02}") for n in range(12)]
        + [("user", None), (None, "")]
    )
    rows = [(1, 0, "user", "first"), *((1, None, *turn) for turn in unnumbered)]
    formatted = chat.format_reply_trees(
        *conversations_to_trees(
            create_literal_dataframe(spark, rows[::-1], TURN_SCHEMA)
        )
    )
    actual = formatted.select(
        "segment", "n_segments", chat.parse_turns(col("text"))
    ).collect()
    turns = [(role or "", text or "") for *_, role, text in rows]
    assert sorted(actual) == [
        (segment, 7, turns[4 * segment : 4 * segment + 4]) for segment in range(7)
    ]


def test_turns_link_to_parents_across_turn_number_buckets(spark):
    turn_numbers = [-5000, -1, 0, 4095, 4096, 4097, 10**12]
    rows = [(1, turn, "user", "") for turn in (*turn_numbers, *turn_numbers, None)] + [
        (2, 4096, "user", "")
    ]
    messages, _ = conversations_to_trees(
        create_literal_dataframe(spark, rows, TURN_SCHEMA)
    )
    chain = [
        (1, *link) for link in zip([*turn_numbers, 2**63 - 1], [None, *turn_numbers])
    ]
    assert collect_sorted_rows(messages, "tree_id", "message_id", "parent_id") == [
        *chain,
        (2, 4096, None),
    ]


def test_small_tree_texts_are_shuffled_only_for_path_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    schema = "tree_id string, message_id string, parent_id string, score double"
    messages = create_literal_dataframe(session, [("t", "m", "", 0.0)], schema)
    formatted = chat.format_reply_trees(
        messages, messages.withColumns({"role": lit("user"), "text": lit("hi")})
    )
    formatted.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange")
        == len(re.findall(r"Exchange hashpartitioning\(tree_id#\d+, \d+\)", plan))
        == 2
    )
    assert collect_sorted_rows(formatted, "tree_id", "n_segments", "text") == [
        ("t", 1, "<s><|user|>\nhi</s>\n")
    ]


def test_empty_input_returns_empty_output(spark):
    assert chat.format_reply_trees(
        *conversations_to_trees(create_literal_dataframe(spark, [], TURN_SCHEMA))
    ).isEmpty()
