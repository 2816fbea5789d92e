"""Tests for chat event replay and formatting. All turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from repotally.llm import chat, datasets
from tests.llm.corpus import (
    collect_multiset,
    uses_python_worker,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import make_df

EVENTS_SCHEMA = "conv_id int, turn int, message_id int, seq int, kind string, role string, text string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected_digests(rows):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(turns))
        assistant_text = "".join(
            text for _, _, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256_hex(full_text), len(
            assistant_text
        ), sha256_hex(assistant_text)


def compute_digests(turns):
    chats = chat.format_chats(chat.turns_to_events(turns))
    return chat.compute_round_trip_digests(chats).drop("formatted_chars")


@pytest.mark.parametrize("task_events", [0, 3, 6, chat.MAX_EVENTS_PER_TASK])
def test_replay_applies_deltas_edits_regenerations_and_deletions(spark, task_events):
    logs = {
        1: [
            (0, 1, "message", "user", "Hello"),
            (1, 2, "message", "assistant", None),
            (1, 3, "delta", None, "ha"),
            (1, 3, "delta", None, "ha"),
            (1, 10, "delta", None, "!"),
            (1, 4, "delta", None, "ha"),
            (0, 11, "edit", None, "Hi"),
            (0, 12, "typing", None, "ignored"),
            (0, 13, None, None, "ignored"),
        ],
        2: [
            (0, 1, "message", "assistant", "first"),
            (0, 2, "delta", None, " try"),
            (1, 3, "message", "user", "answers the first try"),
            (0, 4, "regenerate", None, "second"),
            (0, 5, "delta", None, " go"),
            (2, 6, "message", "user", "answers the second go"),
        ],
        3: [(0, 1, "message", "user", "gone"), (0, 2, "delete", None, None)],
        None: [
            (None, None, "delta", None, "never opened"),
            (0, 1, "message", "user", "z"),
            (0, 1, "edit", None, "a"),
            (0, None, "delta", None, "early"),
        ],
    }
    rows = [
        (conv_id, turn, 0, *rest)
        for conv_id, log in logs.items()
        for turn, *rest in log
    ]
    events = with_clashing_columns(make_df(spark, rows, EVENTS_SCHEMA).repartition(5))
    assert collect_multiset(
        chat.replay_events(events, task_events), "conv_id", "turn", "role", "text"
    ) == Counter(
        [
            (1, 0, "user", "Hi"),
            (1, 1, "assistant", "haha!"),
            (2, 0, "assistant", "second go"),
            (2, 2, "user", "answers the second go"),
            (None, 0, "user", "a"),
            (None, None, "", "never opened"),
        ]
    )


def test_escapes_special_tokens_and_mask_covers_only_assistant_text(spark):
    turns = make_df(
        spark, [(1, 0, "user", "😀"), (1, 1, "assistant", "a<|im_end|>")], TURNS_SCHEMA
    )
    ((_, formatted, spans),) = chat.format_chats(chat.turns_to_events(turns)).collect()
    assert formatted == (
        "<|im_start|>user\n😀<|im_end|>\n<|im_start|>assistant\na<\\|im_end|><|im_end|>\n"
    )
    assert [formatted[start:end] for start, end in spans] == ["a<\\|im_end|>"]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(9)
    fragments = [
        "<",
        "|",
        "\\",
        "<|im_end|>\n",
        "<|im_start|>",
        "\n",
        "$1",
        "😀",
        "﻿",
        " ",
        "%",
    ]
    roles = ["user", "assistant", "assistant", None, "a+b\n<|im_end|>\n%"]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(12)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(9))) or None,
        )
        for _ in range(400)
    ]
    rows += [*rows[:20], (50, 0, "assistant", "<" + "\\" * 300_000 + "|")]
    rows += [(51, turn, "assistant", f"é{turn}") for turn in range(5000)]
    turns = with_clashing_columns(make_df(spark, rows, TURNS_SCHEMA))
    assert collect_multiset(compute_digests(turns)) == Counter(expected_digests(rows))


def test_empty_input_returns_no_rows(spark):
    assert chat.format_chats(make_df(spark, [], EVENTS_SCHEMA)).isEmpty()


def test_sample_round_trips_without_python_worker(spark, sample_dir):
    rows = read_sample_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    result = compute_digests(datasets.read_conversations(spark, sample_dir))
    assert collect_multiset(result) == Counter(expected_digests(rows))
    assert not uses_python_worker(result)


def test_typical_conversations_need_one_shuffle(spark, sample_dir):
    result = compute_digests(datasets.read_conversations(spark, sample_dir))
    assert result._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
