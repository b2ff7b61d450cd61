"""Tests that chat windows respect the token budget and round-trip every turn. All chat data is synthetic."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest

from bidyard.functions.formulas import with_expressions, aliased_columns
from bidyard.llm import chat_template
from bidyard.llm.chat_windows import (
    TURN_MARKER_TOKENS,
    audit_windows,
    format_conversations,
)
from bidyard.runtime import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    collect_sorted_rows,
    text,
)
from tests.support import get_physical_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    *chat_template.CONTROL_STRINGS,
    "</s>\n",
    "|>\n",
    "<",
    "|",
    ">",
    "[",
    "\\",
    "/s>",
    "INST]",
    "\n",
]


def compute_expected_audit(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, content in rows:
        conversations[conv_id].append(
            (math.inf if turn is None else turn, role or "", content or "")
        )
    for conv_id, turns in conversations.items():
        transcript = "".join(
            f"{role}\n{content}\n" for _, role, content in sorted(turns)
        )
        loss_text = "".join(
            content for _, role, content in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def assert_round_trip(windows, rows):
    actual = collect_sorted_rows(
        audit_windows(windows),
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
    )
    assert actual == in_order(compute_expected_audit(rows))


def make_adversarial_text(rng):
    return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(7)))


def test_windows_keep_system_turn_and_mask_repeated_history(spark):
    messages = zip(
        ["system", *["user", "assistant"] * 2],
        ["rules.", "first?", "first!", "again?", "again!"],
        strict=True,
    )
    df = documents(
        spark,
        [(1, turn, *message) for turn, message in enumerate(messages)],
        TURNS_SCHEMA,
    )
    windows = format_conversations(
        df, budget=40, history=10, tokens="length(text)"
    ).orderBy("token_offset")
    actual = [
        (row.text, [tuple(span) for span in row.loss_spans], row.repeated_turns)
        for row in windows.collect()
    ]
    system_turn = "<s><|system|>\nrules.</s>\n"
    first_reply = "<|assistant|>\nfirst!</s>\n"
    assert actual == [
        (f"{system_turn}<|user|>\nfirst?</s>\n{first_reply}", [(59, 6)], 0),
        (
            f"{system_turn}{first_reply}<|user|>\nagain?</s>\n<|assistant|>\nagain!</s>\n",
            [(84, 6)],
            2,
        ),
    ]


def test_escaping_removes_control_strings_and_is_reversible(spark):
    rng = random.Random(0)
    texts = create_local_dataframe(
        spark,
        [(make_adversarial_text(rng),) for _ in range(3000)] + [("a < b \\ [c] |d|",)],
        "text string",
    )
    escaped = chat_template.escape("text")
    rows = texts.select(
        "text", *aliased_columns(escaped=escaped, back=chat_template.unescape(escaped))
    ).collect()
    assert (
        all(row.back == row.text for row in rows) and rows[-1].escaped == rows[-1].text
    )
    assert not any(
        control in row.escaped
        for row in rows
        for control in chat_template.CONTROL_STRINGS
    )


@pytest.mark.parametrize(("budget", "history"), [(60, 20), (100, 0), (45, 500), (1, 1)])
def test_windows_exceed_budget_only_for_oversized_turns(spark, budget, history):
    rng, rows = random.Random(budget), []
    for conv_id in range(60):
        roles = [
            rng.choice(["system", "user"]),
            *rng.choices(["user", "assistant", make_adversarial_text(rng)], k=conv_id),
        ]
        for turn, role in enumerate(roles):
            rows.append(
                (
                    conv_id,
                    200 * turn - 900,
                    role,
                    make_adversarial_text(rng) * rng.choice([1, 1, 4]),
                )
            )
    windows = format_conversations(
        documents(spark, rows, TURNS_SCHEMA), budget, history, "length(text)"
    )
    assert_round_trip(windows, rows)
    first_roles = {conv_id: role for conv_id, turn, role, _ in rows if turn == -900}
    for row in windows.select(
        "*", *aliased_columns(turns=chat_template.parse("text"))
    ).collect():
        token_counts = [len(turn.text) + TURN_MARKER_TOKENS for turn in row.turns]
        n_system_turns = int(first_roles[row.conv_id] == "system")
        assert row.n_tokens == sum(token_counts) and row.over_budget == (
            sum(token_counts) > budget
        )
        assert (
            not row.over_budget
            or len(token_counts) <= n_system_turns + 1
            or sum(token_counts[:n_system_turns]) >= budget
        )
        assert sum(token_counts[n_system_turns : row.repeated_turns]) <= history
        assert not n_system_turns or row.turns[0].role == "system"


def test_round_trips_edge_case_rows_and_large_conversation(spark, as_if_large):
    rows = [
        (1, turn, "assistant", content)
        for turn, content in enumerate([*EDGE_CASE_TEXTS, text("long", 30_000)])
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, None, None, "last"),
        *[(2, 1, "assistant", "twice")] * 2,
    ]
    rows += [
        (None, 1, "assistant", "nameless"),
        (None, 0, "system", None),
        (3, 0, "system", "alone"),
    ]
    rows += [
        (4, turn, ("user", "assistant")[turn % 2], text(turn, 20))
        for turn in range(5000)
    ]
    assert_round_trip(format_conversations(documents(spark, rows, TURNS_SCHEMA)), rows)


def test_splitting_conversations_across_tasks_preserves_windows(spark, either_size):
    rng = random.Random(1)
    roles = ["system", "user", "assistant", None]
    turn_counts = {None: 150, 0: 150} | {conv_id: conv_id for conv_id in range(1, 20)}
    rows = [
        (
            conv_id,
            rng.choice([None, 0, 0, 1, 2]),
            rng.choice(roles),
            make_adversarial_text(rng),
        )
        for conv_id, n_turns in turn_counts.items()
        for _ in range(n_turns)
    ]
    rows += [(conv_id, -1, "system", "rules.") for conv_id in (0, 3, 12, 12, 20)]
    df = documents(spark, rows, TURNS_SCHEMA)
    single_task, mixed, distributed = (
        format_conversations(df, 90, 25, "length(text)", threshold)
        for threshold in (1000, 10, 0)
    )
    assert (
        collect_sorted_rows(single_task)
        == collect_sorted_rows(mixed)
        == collect_sorted_rows(distributed)
    )
    assert_round_trip(mixed, rows)


def test_short_conversations_shuffle_once_despite_conflicting_columns(spark, capsys):
    rows = [
        (conv_id, turn, "assistant", "hello")
        for conv_id in range(5)
        for turn in range(3)
    ]
    conflicting_columns = dict.fromkeys(
        ["position", "tokens", "conversation", "is_long", "system", "window"], "'x'"
    )
    windows = format_conversations(
        with_expressions(documents(spark, rows, TURNS_SCHEMA), **conflicting_columns)
    )
    assert (
        get_physical_plan(audit_windows(windows), capsys).count("hashpartitioning") == 1
    )
    assert_round_trip(windows, rows)


def test_handles_empty_input_and_uses_no_python_udfs(spark, capsys):
    empty_audit = audit_windows(
        format_conversations(documents(spark, [], TURNS_SCHEMA))
    )
    assert collect_sorted_rows(empty_audit) == []
    nonempty_audit = audit_windows(
        format_conversations(documents(spark, [(1, 0, "user", "hello")], TURNS_SCHEMA))
    )
    assert not re.search(
        "Python|Pandas|Arrow", get_physical_plan(nonempty_audit, capsys)
    )
