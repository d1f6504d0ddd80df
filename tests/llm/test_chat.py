"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import itertools
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from quartercast.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    TurnFormat,
    check_turn_order,
    format_conversations,
    format_turns,
    extract_loss_text,
    parse_turns,
)
from quartercast.llm.queries import chat_read_back
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import assert_same_rows

TAGGED_TEMPLATE = ChatTemplate(
    formats={
        "user": TurnFormat("<|user|>", "<|end|>"),
        "assistant": TurnFormat("<|bot|>", "<|end|>", True, True),
    },
    other=TurnFormat("<|other|>", "<|end|>"),
    name_end="<|says|>",
    transitions={"any": {"user": "any", "assistant": "any"}},
    final=frozenset({"any"}),
)


def make_turns_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def test_formats_conversation_with_loss_on_assistant_turn(spark):
    rows = [
        (1, 2, "assistant", "a < b</s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", None),
    ]
    formatted = format_conversations(make_turns_df(spark, rows)).first()
    assert (
        formatted.text
        == "[SYS] Be brief. [/SYS]\n[INST]  [/INST]\n<s>a < b&#60;/s></s>\n"
    )
    assert [segment.text for segment in formatted.segments if segment.loss] == [
        "a < b&#60;/s>"
    ]
    formatted_turns = format_turns(make_turns_df(spark, rows)).orderBy("turn").collect()
    assert [
        segment for row in formatted_turns for segment in row.segments
    ] == formatted.segments
    tagged_df = format_conversations(
        make_turns_df(spark, rows), TAGGED_TEMPLATE
    ).select(extract_loss_text(F.col("segments"), TAGGED_TEMPLATE), "valid")
    assert tagged_df.first() == ("a < b</s><|end|>", False)


@pytest.mark.parametrize(
    "template", [INSTRUCTION_TEMPLATE, TAGGED_TEMPLATE], ids=["instruction", "tagged"]
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(0)
    controls = template.control_strings
    fragments = [
        *controls,
        *(control[:2] for control in controls),
        *(control[1:] for control in controls),
    ]
    fragments += ["&", "#60;", "&#38;", "&#91;", "<", "[", " ", "\n", "\\", "$1", "🙂"]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "".join(rng.choices(fragments, k=n % 8)) for n in range(1500)
    ]
    turns = [
        (rng.choice(["user", "assistant", "system", "tool", texts[-n]]), text)
        for n, text in enumerate(texts)
    ]
    formatted_df = format_conversations(
        make_turns_df(spark, [(n // 10, n, *turn) for n, turn in enumerate(turns)]),
        template,
    )
    parsed = (
        formatted_df.orderBy("conv_id", "part")
        .select(parse_turns(F.col("text"), template))
        .collect()
    )
    assert [tuple(turn) for (conversation,) in parsed for turn in conversation] == turns


def test_state_machine_matches_sequential_reference_across_blocks(spark):
    turn_numbers = [-5000, 4095, 4096, 2**40]
    role_sequences = [
        roles
        for n in range(1, 5)
        for roles in itertools.product(["system", "user", "assistant"], repeat=n)
    ]
    expected = []
    for conv_id, roles in enumerate(role_sequences):
        state, bad_turn = "start", None
        for turn_number, role in zip(turn_numbers, roles):
            if state != "rejected":
                state = INSTRUCTION_TEMPLATE.transitions[state].get(role, "rejected")
                bad_turn = turn_number if state == "rejected" else None
        expected.append(
            (conv_id, state, state != "rejected", state == "answered", bad_turn)
        )
    rows = [
        (conv_id, *turn, "")
        for conv_id, roles in enumerate(role_sequences)
        for turn in zip(turn_numbers, roles)
    ]
    assert_same_rows(check_turn_order(make_turns_df(spark, rows[::-1])), expected)


def test_long_conversation_is_split_into_parts_with_same_valid_flag(spark):
    rows = [
        (None, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(9000)
    ] + [(None, None, "", "")]
    parts = (
        format_conversations(make_turns_df(spark, rows))
        .orderBy(F.asc_nulls_last("part"))
        .collect()
    )
    assert [(row.part, row.valid) for row in parts] == [
        (part, False) for part in [*range(9), None]
    ]
    unsplit = format_conversations(
        make_turns_df(spark, rows), turns_per_part=None
    ).first()
    assert "".join(row.text for row in parts) == unsplit.text


def test_nulls_and_duplicate_turn_numbers_are_formatted_and_flagged(spark):
    rows = [
        (None, 0, "user", "q"),
        (None, 1, "assistant", "é"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    rows += [(3, None, "assistant", "late"), (3, 7, "user", "q"), (4, 0, None, None)]
    expected_texts = {
        None: "user\nq\nassistant\né\n",
        2: "user\na\nuser\nb\n",
        3: "user\nq\nassistant\nlate\n",
        4: "\n\n",
    }
    report_df = chat_read_back(make_turns_df(spark, rows))
    assert_same_rows(
        report_df.select("conv_id", "turns_sha256"),
        [
            (conv_id, hashlib.sha256(text.encode()).hexdigest())
            for conv_id, text in expected_texts.items()
        ],
    )
    expected = [
        (None, 2, 1, True),
        (2, 2, 0, False),
        (3, 2, 4, False),
        (4, 1, 0, False),
    ]
    assert_same_rows(
        report_df.select("conv_id", "n_turns", "loss_chars", "valid"), expected
    )


def test_plan_has_no_python_udfs_and_empty_input_returns_no_rows(spark, capsys):
    report_df = chat_read_back(make_turns_df(spark, []))
    report_df.explain()
    plan = capsys.readouterr().out
    assert (
        not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
        and report_df.collect() == []
    )


@pytest.mark.parametrize(
    "change", [{"name_end": "]x"}, {"name_end": " "}, {"final": frozenset({"nowhere"})}]
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, **change)
