"""Turning conversations into training text with a loss mask, by a declarative template and built-in functions only.

The input has one row per turn: conv_id, turn, role and text. A null text or role counts as empty, and all rows
without a ``conv_id`` form one conversation. Rows are ordered by turn, nulls last, and on ties by role and text.
No row is dropped: a conversation whose order is wrong is formatted all the same, and marked.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECTED = "rejected"

# The state machine runs over blocks of 2 ** _BLOCK_BITS turn numbers, then over as many blocks, then over the rest.
_BLOCK_BITS = 12
_BLOCK_LEVELS = 2


@dataclass(frozen=True)
class TurnFormat:
    """The markers around a turn's text, and whether the text and the closing marker are under the loss mask."""

    opener: str
    closer: str
    learn_text: bool = False
    learn_closer: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """How each role's turns are written, and in which order they may come.

    ``transitions[state][role]`` is the state after a turn; the first state listed is the start. A role that is not
    listed for a state leads to ``REJECTED`` for good. A conversation is complete if it ends in a ``final`` state.
    Roles without a format are written in that of ``other``, with their name and ``name_end`` before the text.

    Markers, less the white space around them, are the control strings. Within a text, the first character of a
    control string is written as a character reference such as ``&#60;``, and so is the ``&`` of such a reference.
    """

    formats: Mapping[str, TurnFormat]
    other: TurnFormat
    name_end: str
    transitions: Mapping[str, Mapping[str, str]]
    final: frozenset[str]

    def __post_init__(self):
        reached = {
            state for moves in self.transitions.values() for state in moves.values()
        }
        if REJECTED in self.transitions or not reached | self.final <= set(
            self.transitions
        ):
            raise ValueError(
                f"every state needs its transitions, and none may be called {REJECTED}"
            )
        if len(
            {form.opener.strip() for form in (*self.formats.values(), self.other)}
        ) <= len(self.formats):
            raise ValueError("every role needs an opening marker of its own")
        for one, other in product(self.control_strings, repeat=2):
            overlaps = any(one.endswith(other[:size]) for size in range(1, len(other)))
            if (
                not one
                or overlaps
                or (one != other and one in other)
                or re.search(r"[&#;]|^\d", one)
            ):
                raise ValueError(
                    f"the markers {one!r} and {other!r} cannot be told from text that touches them"
                )

    @property
    def control_strings(self) -> list[str]:
        """What must never appear within a text."""
        forms = (*self.formats.values(), self.other)
        markers = [
            self.name_end,
            *(marker for form in forms for marker in (form.opener, form.closer)),
        ]
        return sorted({marker.strip() for marker in markers})

    def escape(self, text: Column) -> Column:
        """``text`` without any control string. Everything else stays as it is, but for look-alikes of escapes."""
        text = F.regexp_replace(text, r"&(?=#[0-9]+;)", _to_char_reference("&"))
        for control in self.control_strings:
            text = F.replace(
                text,
                F.lit(control),
                F.lit(_to_char_reference(control[0]) + control[1:]),
            )
        return text

    def unescape(self, text: Column) -> Column:
        """The inverse of ``escape``."""
        for character in [
            *sorted({control[0] for control in self.control_strings}),
            "&",
        ]:
            text = F.replace(
                text, F.lit(_to_char_reference(character)), F.lit(character)
            )
        return text


INSTRUCTION_TEMPLATE = ChatTemplate(
    formats={
        "system": TurnFormat("[SYS] ", " [/SYS]\n"),
        "user": TurnFormat("[INST] ", " [/INST]\n"),
        "assistant": TurnFormat("<s>", "</s>\n", learn_text=True),
    },
    other=TurnFormat("[ROLE] ", " [/TURN]\n"),
    name_end=" [/ROLE] ",
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final=frozenset({"answered"}),
)


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Per row: conv_id, turn, role and its ``segments``, each a text and its ``loss`` flag. Nothing is shuffled."""
    rows = _normalize_turns(turns)
    return rows.select(
        "conv_id",
        "turn",
        "role",
        _build_segments(F.col("role"), F.col("text"), template).alias("segments"),
    )


def check_turn_order(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Per conversation: conv_id, end_state, valid, complete, and first_bad_turn where the order is not valid.

    A turn number that is null or comes twice leaves the order open, and is rejected. Each turn is a table from the
    state before it to the state after it. Such tables compose, so long conversations are run block by block.
    """
    states = [*template.transitions, REJECTED]
    numbered = _normalize_turns(turns).groupBy("conv_id", "turn")
    steps = numbered.agg(
        F.when((F.count("*") == 1) & F.isnotnull("turn"), F.min("role")).alias("role")
    )

    def outcome(state: str) -> Column:
        moves = template.transitions.get(state, {})
        reached = F.coalesce(
            *(F.when(F.col("role") == role, to) for role, to in moves.items()),
            F.lit(REJECTED),
        )
        return F.struct(reached.alias("state"), "turn")

    def then(earlier: Column, later: Column) -> Column:
        def go_on(_: Column, so_far: Column) -> Column:
            return F.when(so_far.state == REJECTED, so_far).otherwise(
                later.table[so_far.state]
            )

        return F.coalesce(F.transform_values(earlier, go_on), later.table)

    def by_place(one: Column, other: Column) -> Column:
        comes_first = other.place.isNull() | (one.place < other.place)
        return (
            F.when(one.place.eqNullSafe(other.place), 0)
            .when(comes_first, -1)
            .otherwise(1)
        )

    table = F.create_map(
        *(part for state in states for part in (F.lit(state), outcome(state)))
    )
    blocks = steps.select("conv_id", F.col("turn").alias("place"), table.alias("table"))
    in_order = F.array_sort(F.collect_list(F.struct("place", "table")), by_place)
    composed = F.aggregate(
        in_order, F.lit(None).cast("map<string, struct<state string, turn long>>"), then
    )
    for _ in range(_BLOCK_LEVELS):
        blocks = blocks.groupBy(
            "conv_id", F.shiftright("place", _BLOCK_BITS).alias("block")
        )
        blocks = blocks.agg(composed.alias("table")).withColumnRenamed("block", "place")
    ended = blocks.groupBy("conv_id").agg(composed[states[0]].alias("end"))
    state = F.col("end.state")
    return ended.select(
        "conv_id",
        state.alias("end_state"),
        (state != REJECTED).alias("valid"),
        state.isin(sorted(template.final)).alias("complete"),
        F.when(state == REJECTED, F.col("end.turn")).alias("first_bad_turn"),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    *,
    turns_per_part: int | None = 1024,
) -> DataFrame:
    """The columns of ``check_turn_order``, and the ``segments`` and whole ``text`` of each ``part`` of a conversation.

    A part holds ``turns_per_part`` turn numbers, so ordinary conversations are one row and a huge one is spread over
    tasks; its text is that of its parts in order, null last. With None, every conversation is one row.
    """
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    ordered = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "role", "text"))
    )
    segments = F.flatten(
        F.transform(ordered, lambda row: _build_segments(row.role, row.text, template))
    )
    # As a struct, a null id joins like any other. The verdict is copied to the parts, so texts move only once.
    conversation = F.struct("conv_id").alias("conversation")
    key = ["conversation", "part"]
    rows = _normalize_turns(turns).select(
        "*", conversation, F.struct(part.alias("number")).alias("part")
    )
    verdicts = check_turn_order(turns, template)
    copied = (
        rows.select(key)
        .distinct()
        .join(verdicts.select("*", conversation), "conversation")
    )
    written = rows.groupBy(key).agg(segments.alias("segments")).join(copied, key)
    text = F.array_join("segments.text", "").alias("text")
    return written.select(
        *verdicts.columns, F.col("part.number").alias("part"), "segments", text
    )


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """The role and original text of every turn, read back from a conversation's formatted text alone."""

    def inner(piece: Column, form: TurnFormat) -> Column:
        return piece.substr(
            F.lit(len(form.opener) + 1),
            F.length(piece) - len(form.opener + form.closer),
        )

    def read(piece: Column) -> Column:
        known = (
            F.when(
                piece.startswith(form.opener),
                F.array(template.escape(F.lit(role)), inner(piece, form)),
            )
            for role, form in template.formats.items()
        )
        return F.coalesce(
            *known,
            F.split(inner(piece, template.other), re.escape(template.name_end), 2),
        )

    def turn(parts: Column) -> Column:
        return F.struct(
            template.unescape(parts[0]).alias("role"),
            template.unescape(parts[1]).alias("text"),
        )

    forms = (*template.formats.values(), template.other)
    pattern = "(?s)" + "|".join(
        f"{re.escape(form.opener)}.*?{re.escape(form.closer)}" for form in forms
    )
    return F.transform(
        F.transform(F.regexp_extract_all(formatted, F.lit(pattern), 0), read), turn
    )


def extract_loss_text(
    segments: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    learned = F.filter(segments, lambda segment: segment.loss)
    return F.array_join(
        F.transform(learned, lambda segment: template.unescape(segment.text)), ""
    )


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _normalize_turns(turns: DataFrame) -> DataFrame:
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)


def _build_segments(role: Column, text: Column, template: ChatTemplate) -> Column:
    def by_role(field: str, for_others: Column | None = None) -> Column:
        known = (
            F.when(role == name, getattr(form, field))
            for name, form in template.formats.items()
        )
        return F.coalesce(
            *known,
            F.lit(getattr(template.other, field)) if for_others is None else for_others,
        )

    def segment(content: Column, loss: Column) -> Column:
        return F.struct(content.alias("text"), loss.alias("loss"))

    named = F.concat(
        F.lit(template.other.opener), template.escape(role), F.lit(template.name_end)
    )
    return F.array(
        segment(by_role("opener", named), F.lit(False)),
        segment(template.escape(text), by_role("learn_text")),
        segment(by_role("closer"), by_role("learn_closer")),
    )
