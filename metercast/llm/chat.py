"""Chat formatting from a declarative template: marked turns, loss flags and a check of the order of roles.

The order is checked by a finite-state machine. A conversation is handled in blocks of turns, each of which is run
from every state at once, so that only one small row per block has to meet the others. All of it is built-in SQL.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from metercast.llm.expressions import let, null_to_empty
from metercast.operators.frames import with_columns_no_pushdown
from metercast.operators.joins import join_lookup

TURNS_PER_BLOCK = 256
ESCAPE = "\\"
REJECTED = "rejected"


@dataclass(frozen=True)
class RoleFormat:
    """How a role's turn is marked, and whether its text and its closing mark bear loss."""

    opening: str
    closing: str
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """`transitions` says which role may speak in which state and what state follows; the first state is the start.

    A role that `roles` lacks is written with its name: `stranger.opening`, name, `name_end`, text, `stranger.closing`.
    """

    beginning: str
    roles: Mapping[str, RoleFormat]
    stranger: RoleFormat
    name_end: str
    transitions: Mapping[str, Mapping[str, str]]
    accepting: frozenset[str]

    def __post_init__(self) -> None:
        """Refuse marks with which a formatted text could be read in two ways."""
        openings = [role.opening for role in self.all_roles]
        if len(set(openings)) < len(openings) or set(self.closings) & {
            *openings,
            self.beginning,
            self.name_end,
        }:
            raise ValueError(
                "Every role needs an opening of its own, and no closing may serve another purpose"
            )
        if any(len(mark) < 2 or ESCAPE in mark for mark in self.marks):
            raise ValueError("A mark needs two characters or more, and no backslash")
        for one, other in product(self.marks, repeat=2):
            if (one != other and one in other) or any(
                other.startswith(one[cut:]) for cut in range(1, len(one))
            ):
                raise ValueError(f"The marks {one!r} and {other!r} overlap")

    @property
    def all_roles(self) -> list[RoleFormat]:
        return [*self.roles.values(), self.stranger]

    @property
    def closings(self) -> list[str]:
        return [role.closing for role in self.all_roles]

    @property
    def marks(self) -> list[str]:
        return sorted(
            {
                self.beginning,
                self.name_end,
                *self.closings,
                *(role.opening for role in self.all_roles),
            }
        )

    @property
    def states(self) -> list[str]:
        targets = (
            state for moves in self.transitions.values() for state in moves.values()
        )
        return list(dict.fromkeys([*self.transitions, *targets, REJECTED]))

    def escaped(self, text: Column) -> Column:
        """The text without any mark: backslashes are doubled, and one is put after the first character of a mark."""
        doubled = replace(text, lit(ESCAPE), lit(2 * ESCAPE))
        return regexp_replace(
            doubled, f"(?s)(?={_regex_alternation(self.marks)})(.)", r"$1\\"
        )

    def unescaped(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


INSTRUCTION_TEMPLATE = ChatTemplate(
    beginning="<s>",
    roles={
        "system": RoleFormat("<<SYS>>", "<</SYS>>"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[REPLY]", "</s>", loss_on_text=True),
    },
    stranger=RoleFormat("[ROLE]", "[/SAYS]"),
    name_end="[SAYS]",
    transitions={
        "new": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    accepting=frozenset({"answered"}),
)


def build_chat_segments(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """The segments of `turns` (`conv_id`, `turn`, `role`, `text`), for conversations of any length.

    One row per segment, in the order of `block` and `place`: its `text`, whether it bears `loss`, and whether its
    conversation is `valid`. The template's beginning, which opens every conversation, is not listed.
    """
    blocks = _format_blocks(turns, template)
    parts = blocks.select(
        "conv_id", "block", posexplode("segments").alias("place", "part")
    )
    verdicts = validate_turn_order(turns, template).select("conv_id", "valid")
    return join_lookup(
        parts.select("conv_id", "block", "place", "part.*"),
        verdicts,
        ["conv_id"],
        match_nulls=True,
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """One row per conversation: its `segments` (`text`, `loss`), their whole `text`, and the machine's verdict.

    Turns go by `turn`, null last, then by role and text; a repeated row is a turn again. A null text or role is
    empty, and the rows without `conv_id` are one conversation. Invalid ones are formatted too. A whole conversation
    has to fit into a row here; `chat_segments` has no such bound.
    """
    in_order = sort_array(collect_list(struct("block", "run", "segments")))
    whole = with_columns_no_pushdown(
        _format_blocks(turns, template)
        .groupBy("conv_id")
        .agg(in_order.alias("blocks")),
        segments=concat(
            array(_segment(lit(template.beginning), False)), flatten("blocks.segments")
        ),
        verdict=_validation_result(col("blocks.run"), template),
    )
    return whole.select(
        "conv_id", "segments", concat_ws("", "segments.text").alias("text"), "verdict.*"
    )


def validate_turn_order(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Per conversation: the `state` it ends in, whether that is `valid`, and `n_accepted` turns before a wrong one."""
    runs = _format_blocks(turns.withColumn("text", lit("")), template)
    in_order = sort_array(collect_list(struct("block", "run")))["run"]
    return (
        runs.groupBy("conv_id")
        .agg(_validation_result(in_order, template).alias("verdict"))
        .select("conv_id", "verdict.*")
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """The turns (`role`, `text`) that a formatted text was made of."""

    def after(piece: Column, mark: str) -> Column:
        return substr(piece, lit(len(mark) + 1))

    def turn(role: Column, escaped: Column) -> Column:
        return struct(role.alias("role"), template.unescaped(escaped).alias("text"))

    def parsed(piece: Column) -> Column:
        known = (
            when(
                piece.startswith(role.opening),
                turn(lit(name), after(piece, role.opening)),
            )
            for name, role in template.roles.items()
        )
        parts = split(
            after(piece, template.stranger.opening), re.escape(template.name_end)
        )
        return coalesce(
            *known, let(parts, lambda both: turn(template.unescaped(both[0]), both[1]))
        )

    pieces = split(
        after(text, template.beginning), _regex_alternation(template.closings)
    )
    return transform(array_remove(pieces, ""), parsed)


def _format_blocks(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    entry = struct(
        turn.alias("turn"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    entries = turns.select(
        "conv_id",
        (turn - pmod(turn, TURNS_PER_BLOCK)).alias("block"),
        entry.alias("entry"),
    )
    blocks = entries.groupBy("conv_id", "block").agg(
        sort_array(collect_list("entry")).alias("turns")
    )
    segments = flatten(
        transform("turns", lambda one: _turn_segments(one, template))
    ).alias("segments")
    return blocks.select(
        "conv_id",
        "block",
        _run_state_machine(col("turns.role"), template).alias("run"),
        segments,
    )


def _turn_segments(turn: Column, template: ChatTemplate) -> Column:
    def marked(opening: Column, role: RoleFormat) -> Column:
        text = _segment(template.escaped(turn["text"]), role.loss_on_text)
        return array(
            _segment(opening, False),
            text,
            _segment(lit(role.closing), role.loss_on_closing),
        )

    known = (
        when(turn["role"] == name, marked(lit(role.opening), role))
        for name, role in template.roles.items()
    )
    named = concat(
        lit(template.stranger.opening),
        template.escaped(turn["role"]),
        lit(template.name_end),
    )
    return coalesce(*known, marked(named, template.stranger))


def _segment(text: Column, loss: bool) -> Column:
    return struct(text.alias("text"), lit(loss).alias("loss"))


def _progress_struct(state: Column, n_accepted: Column) -> Column:
    return struct(state.alias("state"), n_accepted.cast("long").alias("n_accepted"))


def _run_state_machine(roles: Column, template: ChatTemplate) -> Column:
    """For each state by its number, the progress that the machine makes from there over these roles."""
    states = template.states
    moves = [
        (state, *move)
        for state, allowed in template.transitions.items()
        for move in allowed.items()
    ]

    def step(so_far: Column, role: Column) -> Column:
        allowed = (
            when(
                (so_far["state"] == states.index(state)) & (role == name),
                _progress_struct(lit(states.index(target)), so_far["n_accepted"] + 1),
            )
            for state, name, target in moves
        )
        return coalesce(
            *allowed,
            _progress_struct(lit(states.index(REJECTED)), so_far["n_accepted"]),
        )

    starts = lit(list(range(len(states))))
    return transform(
        starts, lambda start: aggregate(roles, _progress_struct(start, lit(0)), step)
    )


def _validation_result(runs: Column, template: ChatTemplate) -> Column:
    def continued(so_far: Column, run: Column) -> Column:
        return _progress_struct(
            run[so_far["state"]]["state"],
            so_far["n_accepted"] + run[so_far["state"]]["n_accepted"],
        )

    def judged(end: Column) -> Column:
        state = lit(template.states)[end["state"]]
        valid = state.isin(sorted(template.accepting))
        return struct(
            state.alias("state"),
            valid.alias("valid"),
            end["n_accepted"].alias("n_accepted"),
        )

    return aggregate(runs, _progress_struct(lit(0), lit(0)), continued, judged)


def _regex_alternation(marks: Iterable[str]) -> str:
    return "|".join(map(re.escape, marks))
