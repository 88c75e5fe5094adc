"""Repair conversation roles at minimum cost and render the conversations as training text.

Conversations of any length are repaired optimally without having to fit in a single task. Each is
split into parts, and each part is reduced to a small transfer matrix of costs between every pair
of automaton states. The minimum-cost path through those matrices determines the boundary states,
so the parts can be repaired and rendered independently. Single-part conversations skip these steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retailrec.llm.role_repair import (
    ASSISTANT,
    Automaton,
    Move,
    RepairCosts,
    normalise_role,
)
from retailrec.operators.joins import join_dimension
from retailrec.operators.ranking import rank_in_many_groups
from retailrec.runtime import stage

TURNS_PER_PART = 1_000

_RESULT_SCHEMA = """conv_id long, part long, text string,
    assistant_spans array<struct<start long, end long>>,
    n_turns int, n_merged int, n_relabelled int, n_inserted int, repair_cost long"""


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering turns. Defaults to ChatML.

    Attributes:
        opening: Turn prefix, with a ``{role}`` placeholder.
        closing: Turn suffix.
        joint: Separator between merged turns.
        reserved: Special tokens, escaped in turn text by inserting a space to prevent injection.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def defuse(self, text: str) -> str:
        for token in self.reserved:
            text = text.replace(token, f"{token[0]} {token[1:]}")
        return text


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as chats with valid role order.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are removed,
    null text is treated as empty, null or unknown roles are assigned during repair, and rows with
    a null ``conv_id`` are dropped. Other columns are ignored.

    Returns:
        One row per ``conv_id`` and zero-based ``part`` of up to ``part_turns`` input turns.
        Concatenating the parts' ``text`` gives the full conversation. ``assistant_spans`` are the
        half-open character ranges of assistant text, for loss masking. ``n_turns`` counts the
        turns that begin in the part; ``n_merged``, ``n_relabelled``, ``n_inserted`` and
        ``repair_cost`` summarise the repairs.
    """
    entries = _build_turn_entries(turns)
    long_chats = stage(
        entries.groupBy("conv_id").count().where(col("count") > part_turns)
    )
    if long_chats.isEmpty():
        parts = _group_single_part_chats(entries)
    else:
        entries = join_dimension(entries, long_chats, "conv_id", "left", "count")
        is_long = isnotnull("count")
        split_parts = _split_into_parts(
            entries.where(is_long).drop("count"), part_turns
        )
        parts = _group_single_part_chats(entries.where(~is_long)).unionByName(
            _with_boundary_states(split_parts, costs)
        )
    return _map_rows(
        parts, partial(_format_part, template=template), costs, _RESULT_SCHEMA
    )


def _build_turn_entries(turns: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id`` and an ``entry`` struct that sorts in conversation order."""
    entry = struct(
        isnull("turn").alias("unnumbered"),
        col("turn").alias("turn"),
        col("role").cast("string").alias("role"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    entries = turns.select(col("conv_id").cast("long"), entry).toDF("conv_id", "entry")
    return entries.where(isnotnull("conv_id"))


def _group_single_part_chats(entries: DataFrame) -> DataFrame:
    """Group the turns of conversations known to fit in one part, using a single shuffle."""
    chats = entries.groupBy("conv_id").agg(
        sort_array(collect_set("entry")).alias("turns")
    )
    part_columns = {"part": lit(0), "parts": lit(1)}
    return chats.withColumns(
        {**part_columns, "entry": lit(0), "leave": lit(None).cast("int")}
    )


def _split_into_parts(entries: DataFrame, part_turns: int) -> DataFrame:
    """Split conversations of any length into parts of up to ``part_turns`` ordered ``turns``."""
    ranked = rank_in_many_groups(stage(entries.distinct()), "conv_id", ["entry"])
    parts = ranked.groupBy(
        "conv_id", floor((col("rank") - 1) / part_turns).alias("part")
    )
    return stage(parts.agg(sort_array(collect_list("entry")).alias("turns")))


def _with_boundary_states(parts: DataFrame, costs: RepairCosts) -> DataFrame:
    """Add the ``parts`` count and the optimal repair's ``entry`` and ``leave`` states."""
    roles = parts.select("conv_id", "part", "turns.role")
    schema = "conv_id long, part long, transfer array<array<double>>"
    chains = _map_rows(roles, _compute_transfer_matrix, costs, schema).groupBy(
        "conv_id"
    )
    chains = chains.agg(
        sort_array(collect_list(struct("part", "transfer"))).alias("chain")
    )
    schema = "conv_id long, part long, parts long, entry int, leave int"
    return parts.join(
        stage(_map_rows(chains, _resolve_boundary_states, costs, schema)),
        ["conv_id", "part"],
    )


def _map_rows(
    df: DataFrame,
    map_row: Callable[[dict, Automaton], Iterable[dict]],
    costs: RepairCosts,
    schema: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(costs)
        for batch in batches:
            rows = [
                output
                for row in batch.to_pylist()
                for output in map_row(row, automaton)
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _compute_transfer_matrix(part: dict, automaton: Automaton) -> Iterator[dict]:
    yield part | {
        "transfer": automaton.transfer([normalise_role(role) for role in part["role"]])
    }


def _resolve_boundary_states(chat: dict, automaton: Automaton) -> Iterator[dict]:
    states = automaton.boundaries([item["transfer"] for item in chat["chain"]])
    for part, (entry_state, exit_state) in enumerate(pairwise(states)):
        yield chat | {
            "part": part,
            "parts": len(chat["chain"]),
            "entry": entry_state,
            "leave": exit_state,
        }


def _format_part(
    part: dict, automaton: Automaton, template: ChatTemplate
) -> Iterator[dict]:
    roles = [normalise_role(turn["role"]) for turn in part["turns"]]
    moves = automaton.repair(roles, part["entry"] or 0, part["leave"])
    is_last = part["part"] == part["parts"] - 1
    final_move = automaton.ending(moves[-1].role) if is_last else Move(0)
    builder = _ChatTextBuilder(template, turn_is_open=part["part"] > 0)
    for move, turn in zip(moves, part["turns"], strict=True):
        if move.merged:
            builder.write(template.joint)
        else:
            builder.begin(*move.inserted, move.role)
        builder.write(template.defuse(turn["text"]), trained=move.role == ASSISTANT)
    if is_last:
        builder.begin(*final_move.inserted)
        builder.write(template.closing)
    yield part | {
        "text": "".join(builder.pieces),
        "assistant_spans": builder.spans,
        "n_turns": builder.turns,
        "n_merged": sum(move.merged for move in moves),
        "n_relabelled": sum(
            move.role != role for move, role in zip(moves, roles, strict=True)
        ),
        "n_inserted": sum(len(move.inserted) for move in [*moves, final_move]),
        "repair_cost": sum(move.cost for move in [*moves, final_move]),
    }


class _ChatTextBuilder:
    """Builds one part's text. A turn is closed when the next begins, possibly in a later part."""

    def __init__(self, template: ChatTemplate, turn_is_open: bool) -> None:
        self._template = template
        self._turn_is_open = turn_is_open
        self._length = 0
        self.pieces: list[str] = []
        self.spans: list[dict] = []
        self.turns = 0

    def write(self, text: str, trained: bool = False) -> None:
        if trained and text:
            self.spans.append({"start": self._length, "end": self._length + len(text)})
        self.pieces.append(text)
        self._length += len(text)

    def begin(self, *roles: str) -> None:
        for role in roles:
            if self._turn_is_open:
                self.write(self._template.closing)
            self.write(self._template.opening.format(role=role))
            self._turn_is_open = True
            self.turns += 1
