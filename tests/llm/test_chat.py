"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from dataclasses import replace
from itertools import groupby

import pytest

from funnelcast.llm.chat import (
    INSTRUCTION_TEMPLATE,
    RoleFormat,
    format_conversations,
    audit_conversations,
)
from tests.llm.corpora import (
    to_sorted_tuples,
    generate_sentence,
    table,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "n": "narrator",
    "-": None,
}


def make_conversation(conv_id, roles):
    return [
        (conv_id, turn, ROLES[role], f"text {turn}") for turn, role in enumerate(roles)
    ]


def reference_digests(rows):
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            repr(row[0]),
            row[1] is None,
            row[1],
            row[2] or "",
            row[3] or "",
        ),
    )
    for conv_id, group in groupby(sorted_rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_conversation_with_escaping_and_loss_mask(spark):
    rows = [
        (1, 2, "assistant", "a\\b</s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "[INST]"),
    ]
    row = format_conversations(table(spark, rows, TURNS_SCHEMA)).first()
    assert (
        row.text
        == r"<s><<SYS>>Be brief.<</SYS>>[INST][\INST][/INST][ANSWER]a\\b<\/s></s>"
    )
    assert [segment.text for segment in row.segments if segment.loss] == [r"a\\b<\/s>"]


@pytest.mark.parametrize("part_turns", [4096, 3])
def test_round_trip_preserves_adversarial_text_and_edge_case_rows(spark, part_turns):
    rng = random.Random(1)
    fragments = [
        *INSTRUCTION_TEMPLATE.controls,
        *"\\\\<<[]>/$\n\r😀 s",
        "INST]",
        "SYS>>",
    ]
    rows = [
        (
            conv_id,
            turn,
            rng.choice([*ROLES.values(), "[TEXT]\\"]),
            "".join(rng.choices(fragments, k=rng.randint(0, 8))),
        )
        for conv_id in range(60)
        for turn in range(rng.randint(1, 9))
    ]
    rows += [
        rows[0],
        (0, 0, "user", "a tie"),
        (0, None, "assistant", None),
        (None, 0, "user", "no conversation"),
    ]
    rows += [(99, 0, "assistant", generate_sentence(1, 100_000))] + [
        (98, None, "user", "unnumbered")
    ] * 5
    turns_df = with_conflicting_columns(
        table(spark, rows, TURNS_SCHEMA), "part entry segments cut long"
    )
    audit_df = audit_conversations(
        format_conversations(turns_df, part_turns=part_turns)
    )
    assert to_sorted_tuples(audit_df.select(audit_df.columns[:5])) == to_sorted_tuples(
        reference_digests(rows)
    )


@pytest.mark.parametrize("part_turns", [4096, 2])
def test_role_validation_reports_first_invalid_turn(spark, part_turns):
    expected = {
        "suaua": (True, None, True),
        "uatau": (True, None, False),
        "a": (False, 0, False),
        "uauuaa": (False, 3, False),
        "uauas": (False, 4, False),
        "una": (False, 1, False),
        "ua-": (False, 2, False),
    }
    rows = [
        row
        for conv_id, roles in enumerate(expected)
        for row in make_conversation(conv_id, roles)
    ]
    parts = format_conversations(
        table(spark, rows, TURNS_SCHEMA), part_turns=part_turns
    ).collect()
    assert {(p.conv_id, (p.valid, p.error_turn, p.complete)) for p in parts} == set(
        enumerate(expected.values())
    )
    assert max(part.n_turns for part in parts) <= part_turns


@pytest.mark.usefixtures("either_size")
def test_parts_respect_turn_limit_with_gaps_ties_and_duplicates(spark):
    rows = [(1, turn, "user", f"text {turn}") for turn in (*range(39), 2**62)]
    rows += [(2, 0, "assistant", f"tie {i}") for i in range(40)]
    rows += [(None, None, "assistant", "a copy")] * 40 + make_conversation(3, "ua")
    formatted_df = format_conversations(table(spark, rows, TURNS_SCHEMA), part_turns=8)
    expected = [
        (conv_id, part, 5, 8) for conv_id in (1, 2, None) for part in range(5)
    ] + [(3, 0, 1, 2)]
    assert to_sorted_tuples(
        formatted_df.select("conv_id", "part", "n_parts", "n_turns")
    ) == to_sorted_tuples(expected)
    audit_df = audit_conversations(formatted_df)
    assert to_sorted_tuples(audit_df.select(audit_df.columns[:5])) == to_sorted_tuples(
        reference_digests(rows)
    )


def test_custom_template_can_include_suffix_in_loss(spark):
    template = replace(
        INSTRUCTION_TEMPLATE,
        roles={
            "user": RoleFormat("<|go|>user\n", "<|end|>"),
            "assistant": RoleFormat(
                "<|go|>bot\n", "<|end|>", loss=True, suffix_loss=True
            ),
        },
        controls=["<|go|>", "<|end|>"],
        other_role=("<|go|>other ", "<|end|>", "<|end|>"),
        opening="",
    )
    row = format_conversations(
        table(spark, make_conversation(1, "ua"), TURNS_SCHEMA), template
    ).first()
    assert row.text == "<|go|>user\ntext 0<|end|><|go|>bot\ntext 1<|end|>"
    assert [segment.text for segment in row.segments if segment.loss] == [
        "text 1",
        "<|end|>",
    ]
    with pytest.raises(ValueError, match="must start with a control"):
        replace(template, controls=["<|go|>"])


def test_empty_input_returns_no_conversations(spark):
    assert audit_conversations(
        format_conversations(table(spark, [], TURNS_SCHEMA))
    ).isEmpty()
