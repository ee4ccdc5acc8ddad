"""Format conversations as training text with a loss mask, using a declarative template and a role state machine."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    create_map,
    expr,
    flatten,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sha2,
    signum,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from funnelcast.llm.frames import attach, prepare_join_side
from funnelcast.llm.text import extract_matches, null_to_empty
from funnelcast.plans.ordering import with_running_totals
from funnelcast.plans.storage import materialize

TURNS_PER_PART = 4096

REJECTED = "rejected"


@dataclass(frozen=True)
class RoleFormat:
    """A role's prefix and suffix markers, and whether its text and suffix contribute to the training loss."""

    prefix: str
    suffix: str
    loss: bool = False
    suffix_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The markers for each role and the state machine that defines valid role sequences.

    ``transitions`` maps each state to its allowed roles and their next states; the first key is the initial state.
    A conversation is complete if it ends in one of ``final_states``. A role without a format is rendered as
    ``other_role[0]``, its name, ``other_role[1]``, its text and ``other_role[2]``.

    Every marker starts with one of the ``controls``. Text is escaped by doubling each backslash and inserting a
    backslash after the first character of each control string. This is reversible and prevents text from being parsed
    as a marker.
    """

    roles: Mapping[str, RoleFormat]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: Collection[str]
    controls: Sequence[str]
    other_role: tuple[str, str, str]
    opening: str = ""

    def __post_init__(self) -> None:
        prefixes = [*(role.prefix for role in self.roles.values()), self.other_role[0]]
        markers = [
            *prefixes,
            *(role.suffix for role in self.roles.values()),
            *self.other_role[1:],
        ]
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two or more characters and no backslash."
            )
        if not all(marker.startswith(tuple(self.controls)) for marker in markers):
            raise ValueError("Every marker must start with a control string.")
        if any(
            sum(other.startswith(prefix) for other in prefixes) > 1
            for prefix in prefixes
        ):
            raise ValueError("No role's prefix may start with that of another.")
        tails = {
            control[start:]
            for control in self.controls
            for start in range(1, len(control))
        }
        if any(
            marker.startswith(tail) or tail.startswith(marker)
            for marker in markers
            for tail in tails
        ):
            raise ValueError(
                "The end of a text and a marker must not be able to form a control string together."
            )


# An optional system turn, then alternating user and assistant turns; a tool turn may follow an assistant turn.
TURN_TRANSITIONS = {
    "start": {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "asked"},
}

INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleFormat("<<SYS>>", "<</SYS>>"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[ANSWER]", "</s>", loss=True),
        "tool": RoleFormat("[TOOL]", "[/TOOL]"),
    },
    transitions=TURN_TRANSITIONS,
    final_states=("answered",),
    controls="<s> </s> <<SYS>> <</SYS>> [INST] [/INST] [ANSWER] [TOOL] [/TOOL] [ROLE] [TEXT] [/TEXT]".split(),
    other_role=("[ROLE]", "[TEXT]", "[/TEXT]"),
    opening="<s>",
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of (conv_id, turn, role, text) as one row per conversation, or per part of a very long one.

    Each output row has ``conv_id``, ``part``, ``n_parts``, ``n_turns``, the ``segments`` (text, loss) and their
    concatenated ``text``. Three columns describe the whole conversation: whether its role sequence is ``valid``, the
    first invalid turn (``error_turn``), and whether it is ``complete``. Invalid conversations are flagged but still
    formatted.

    A conversation with more than ``part_turns`` rows is split into parts of that size, regardless of its turn numbers,
    so no single task collects all of it. Parts are numbered from 0 and concatenate to the same text as if unsplit.

    A null text or role is treated as empty, and an empty or unknown role is invalid. Null turn numbers sort last, ties
    are broken by role and then text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form
    one conversation. Text is never truncated, empty input gives an empty result, and other input columns are ignored.
    """
    rows = _with_parts(turns, part_turns)
    roles = sort_array(collect_list(col("entry").dropFields("text"))).alias("entries")
    split_validation = _validate_split_conversations(
        rows.where("split").groupBy("conv_id", "part").agg(roles), template
    )

    parts = rows.groupBy("conv_id", "part").agg(
        sort_array(collect_list("entry")).alias("entries")
    )
    opening = [_segment(lit(template.opening), lit(False))] if template.opening else []
    segments = concat(
        when(col("part") == 0, array(*opening)).otherwise(array()),
        flatten(transform("entries", lambda entry: _turn_segments(entry, template))),
    )
    validation = coalesce(
        "long.verdict",
        _run_state_machine(col("entries"), next(iter(template.transitions)), template),
    )
    return (
        attach(parts, col("conv_id"), materialize(split_validation), "long")
        .withColumns({"segments": segments, "verdict": validation})
        .select(
            "conv_id",
            "part",
            coalesce("long.n_parts", lit(1)).alias("n_parts"),
            size("entries").cast("long").alias("n_turns"),
            "segments",
            array_join("segments.text", "").alias("text"),
            (col("verdict.state") != REJECTED).alias("valid"),
            col("verdict.error_turn").alias("error_turn"),
            col("verdict.state").isin(*template.final_states).alias("complete"),
        )
    )


def escape_control_strings(
    text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Escape backslashes and the template's control strings in ``text``."""
    escaped = replace(text, lit("\\"), lit("\\\\"))
    return regexp_replace(
        escaped, f"(?s)(?={_alternation_pattern(template.controls)}).", r"$0\\"
    )


def unescape(text: Column) -> Column:
    """Reverse ``escape_control_strings`` to recover the original text."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Parse formatted text back into an array of (role, text) turns."""
    name_prefix, name_suffix, text_suffix = template.other_role
    other_role_pattern = f"{re.escape(name_prefix)}(.*?){re.escape(name_suffix)}"
    prefixes = _alternation_pattern(role.prefix for role in template.roles.values())
    suffixes = _alternation_pattern(
        [*(role.suffix for role in template.roles.values()), text_suffix]
    )
    pattern = f"(?s)({prefixes}|{other_role_pattern})(.*?)(?:{suffixes})"
    groups = {"prefix": 1, "name": 2, "text": 3}
    captures = (
        extract_matches(formatted, pattern, group).alias(name)
        for name, group in groups.items()
    )
    role_by_prefix = _map_literal(
        {role.prefix: name for name, role in template.roles.items()}
    )
    return transform(
        arrays_zip(*captures),
        lambda turn: struct(
            coalesce(role_by_prefix[turn["prefix"]], unescape(turn["name"])).alias(
                "role"
            ),
            unescape(turn["text"]).alias("text"),
        ),
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Compute counts and checksums from only the formatted text and loss mask, to reconcile with the source.

    Returns one row per conversation: ``n_turns`` and ``turns_sha256`` (over role, line feed, text and line feed for
    each turn), ``loss_chars`` and ``loss_sha256`` (over the unescaped text that contributes to the loss),
    ``formatted_chars``, ``valid`` and ``complete``. Partial SHA-256 digests cannot be merged, so this function does
    collect all parts of a split conversation in one task.
    """
    turns = parse_turns(col("text"), template)
    loss_texts = transform(
        F.filter("segments", lambda segment: segment["loss"])["text"], unescape
    )
    parts = formatted.select(
        "conv_id",
        "part",
        "n_parts",
        "valid",
        "complete",
        transform(
            turns, lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
        ).alias("turns"),
        loss_texts.alias("learned"),
        length("text").cast("long").alias("formatted_chars"),
    )
    sorted_parts = sort_array(collect_list(struct("part", "turns", "learned")))
    reassembled = (
        parts.where("n_parts > 1")
        .groupBy("conv_id", "valid", "complete")
        .agg(
            flatten(sorted_parts["turns"]).alias("turns"),
            flatten(sorted_parts["learned"]).alias("learned"),
            F.sum("formatted_chars").alias("formatted_chars"),
        )
    )
    return reassembled.unionByName(
        parts.where("n_parts = 1").drop("part", "n_parts")
    ).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join("turns", ""), 256).alias("turns_sha256"),
        length(array_join("learned", "")).cast("long").alias("loss_chars"),
        sha2(array_join("learned", ""), 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
        "complete",
    )


def _with_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Return each turn as a sortable ``entry`` struct, with its ``part`` and whether its conversation is ``split``.

    Rows of long conversations get row numbers computed per range, so gaps in the turn numbers, ties and duplicates
    cannot make a part exceed ``part_turns``.
    """
    if part_turns < 1:
        raise ValueError("A part needs at least one turn.")
    turn = col("turn").cast("long")
    fields = {
        "late": turn.isNull(),
        "turn": turn,
        "role": null_to_empty("role"),
        "text": null_to_empty("text"),
    }
    rows = turns.select(
        "conv_id", *(value.alias(name) for name, value in fields.items())
    )
    turn_counts = turns.groupBy(col("conv_id").alias("long_id")).count()
    long_ids = prepare_join_side(
        materialize(turn_counts.where(col("count") > part_turns).drop("count"))
    )
    is_long = col("conv_id").eqNullSafe(col("long_id"))

    # The copy id only breaks ties between identical rows, so its value never affects the result.
    long_rows = rows.join(long_ids, is_long, "left_semi").withColumn(
        "copy", monotonically_increasing_id()
    )
    numbered_rows = with_running_totals(
        materialize(long_rows), ["conv_id"], [*fields, "copy"], place="1"
    )
    split_rows = numbered_rows.withColumns(
        {"part": expr(f"(place - 1) div {part_turns}"), "split": lit(True)}
    )
    unsplit_rows = rows.join(long_ids, is_long, "left_anti").withColumns(
        {"part": lit(0), "split": lit(False)}
    )
    columns = "conv_id", "part", "split", struct(*fields).alias("entry")
    return unsplit_rows.select(*columns).union(split_rows.select(*columns))


def _run_state_machine(
    entries: Column, initial_state: str, template: ChatTemplate
) -> Column:
    """Run the state machine over ``entries`` and return the resulting ``state``, plus ``error_turn`` if rejected."""
    transitions = _map_literal(
        {name: _map_literal(roles) for name, roles in template.transitions.items()}
    )

    def step(acc: Column, entry: Column) -> Column:
        next_state = transitions[acc["state"]][entry["role"]]
        result = _validation_result(
            coalesce(next_state, lit(REJECTED)),
            when(next_state.isNull(), entry["turn"]),
        )
        return when(acc["state"] == REJECTED, acc).otherwise(result)

    return aggregate(entries, _validation_result(lit(initial_state), lit(None)), step)


def _validate_split_conversations(
    parts: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Validate split conversations by running each part from every state and composing the results in order."""
    results = _map_literal(
        {
            state: _run_state_machine(col("entries"), state, template)
            for state in template.transitions
        }
    )
    sorted_parts = array_sort(
        collect_list(
            struct(
                "part",
                col("entries")[0]["turn"].alias("turn"),
                results.alias("outcomes"),
            )
        ),
        lambda left, right: signum(left["part"] - right["part"]).cast("int"),
    )

    def step(acc: Column, part: Column) -> Column:
        result = coalesce(
            part["outcomes"][acc["state"]],
            _validation_result(lit(REJECTED), part["turn"]),
        )
        return when(acc["state"] == REJECTED, acc).otherwise(result)

    validation = aggregate(
        sorted_parts,
        _validation_result(lit(next(iter(template.transitions))), lit(None)),
        step,
    )
    return parts.groupBy("conv_id").agg(
        count("*").alias("n_parts"), validation.alias("verdict")
    )


def _turn_segments(entry: Column, template: ChatTemplate) -> Column:
    def get_setting(name: str, default: Column) -> Column:
        by_role = _map_literal(
            {
                role: getattr(role_format, name)
                for role, role_format in template.roles.items()
            }
        )
        return coalesce(by_role[entry["role"]], default)

    name_prefix, name_suffix, text_suffix = map(lit, template.other_role)
    no_loss = lit(False)
    return array(
        _segment(
            get_setting(
                "prefix",
                concat(
                    name_prefix,
                    escape_control_strings(entry["role"], template),
                    name_suffix,
                ),
            ),
            no_loss,
        ),
        _segment(
            escape_control_strings(entry["text"], template),
            get_setting("loss", no_loss),
        ),
        _segment(
            get_setting("suffix", text_suffix), get_setting("suffix_loss", no_loss)
        ),
    )


def _segment(text: Column, loss: Column) -> Column:
    return struct(text.alias("text"), loss.alias("loss"))


def _validation_result(state: Column, error_turn: Column) -> Column:
    return struct(state.alias("state"), error_turn.cast("long").alias("error_turn"))


def _map_literal(mapping: Mapping[str, object]) -> Column:
    return create_map(*(lit(item) for pair in mapping.items() for item in pair))


def _alternation_pattern(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, sorted(strings, key=len, reverse=True)))
