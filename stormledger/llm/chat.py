"""Apply a chat template to render each conversation as a single text with a loss mask.

To avoid building a string per turn, each task derives byte positions from cumulative segment
lengths, then copies special tokens, roles and texts directly into one Arrow buffer.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    slices,
)
from stormledger.llm.frames import with_rank
from stormledger.operators.joins import Lookup


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start + role + role_end + text + turn_end``.

    Roles and texts are escaped to prevent turn injection: backslashes are doubled, and a backslash
    is inserted after the first character of each delimiter or ``reserved`` token.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_chars = {"\\", *(token[:1] for token in self.controls)}
        if any(
            len(t) < 2 or t[0] == "\\" or first_chars & set(t[1:])
            for t in self.controls
        ):
            raise ValueError(
                "control strings need two or more characters, no backslash,"
                " and first characters that occur nowhere else in them"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for token in self.controls:
            texts = pc.replace_substring(texts, token, f"{token[0]}\\{token[1:]}")
        return texts

    def unescape(self, text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def read_turns(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation back into ``(role, text)`` pairs."""
        turns = (
            turn.removeprefix(self.turn_start).split(self.role_end)
            for turn in formatted.split(self.turn_end)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate(), max_turns: int = 2048
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, ``is_whole``, ``text`` and ``loss_spans``. Each span gives the
    ``start`` and exclusive ``end``, in code points, of a text whose role is in
    ``template.loss_roles``. Each conversation produces one row unless it exceeds ``max_turns``, in
    which case it is split across tasks into zero-indexed parts that concatenate to the full text.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, and ties are
    broken by role and text. Duplicate rows are kept as repeated turns, rows with a null ``conv_id``
    form one conversation, and empty input returns no rows.
    """
    turn_struct = F.struct(
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    # Wrap the ID in a struct to make the join key null-safe.
    turns_df = turns_df.select(
        F.struct("conv_id").alias("conversation"), turn_struct.alias("turn")
    )
    oversized = Lookup.of(
        turns_df.groupBy("conversation")
        .count()
        .filter(F.col("count") > max_turns)
        .drop("count")
    )
    unsplit_df = oversized.join_to(turns_df, ["conversation"], "left_anti")
    parts_df = _group_turns(unsplit_df.withColumn("part", F.lit(0))).withColumn(
        "is_whole", F.lit(True)
    )
    if not oversized.is_empty:
        split_df = _split_conversations(
            oversized.join_to(turns_df, ["conversation"], "left_semi"), max_turns
        )
        parts_df = parts_df.unionByName(split_df.withColumn("is_whole", F.lit(False)))

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["size"].to_numpy()):
                metadata = {
                    name: batch[name][row_slice]
                    for name in ("conv_id", "part", "is_whole")
                }
                yield pa.record_batch(
                    metadata
                    | _render_conversations(batch["turns"][row_slice], template)
                )

    return parts_df.mapInArrow(
        render_batches,
        f"conv_id {parts_df.schema['conv_id'].dataType.simpleString()}, part int, is_whole boolean,"
        " text string, loss_spans array<struct<start: bigint, end: bigint>>",
    )


def _group_turns(turns_df: DataFrame) -> DataFrame:
    return turns_df.groupBy(F.col("conversation.conv_id").alias("conv_id"), "part").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"),
        F.sum(F.octet_length("turn.text")).alias("size"),
    )


def _split_conversations(turns_df: DataFrame, max_turns: int) -> DataFrame:
    # Break ties on the input partition ID so that even identical rows are distributed across tasks.
    turns_df = turns_df.withColumn("origin", F.spark_partition_id())
    ranked_df = with_rank(turns_df, "conversation", "turn", "origin")
    ranked_df = ranked_df.withColumn("block", F.expr(f"rank DIV {max_turns}"))
    blocks_df = ranked_df.select("conversation", "block").distinct()
    part_index = (
        F.row_number().over(Window.partitionBy("conversation").orderBy("block")) - 1
    )
    return _group_turns(
        ranked_df.join(
            blocks_df.withColumn("part", part_index), ["conversation", "block"]
        )
    )


def _render_conversations(
    conversations: pa.ListArray, template: ChatTemplate
) -> dict[str, pa.Array]:
    turns = conversations.flatten()
    turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    segments = [
        pa.repeat(template.turn_start, len(turns)),
        template.escape(turns.field("role")),
        pa.repeat(template.role_end, len(turns)),
        template.escape(turns.field("text")),
        pa.repeat(template.turn_end, len(turns)),
    ]
    stride, text_index = len(segments), 3

    def compute_offsets(length_fn) -> np.ndarray:
        return lengths_to_offsets(
            np.column_stack([length_fn(column) for column in segments]).ravel()
        )

    byte_offsets = compute_offsets(pc.binary_length)
    output = np.frombuffer(pa.allocate_buffer(byte_offsets[-1]), np.uint8)
    for i, column in enumerate(segments):
        data, offsets = to_byte_buffer(column)
        shifts = byte_offsets[i:-1:stride] - offsets[:-1]
        output[np.repeat(shifts, np.diff(offsets)) + np.arange(len(data))] = data

    loss_roles = pa.array(template.loss_roles, pa.string())
    has_loss = pc.is_in(turns.field("role"), loss_roles).to_numpy(zero_copy_only=False)
    loss_indices = np.flatnonzero(has_loss) * stride + text_index
    char_offsets = compute_offsets(pc.utf8_length)
    conv_starts = np.repeat(
        char_offsets[turn_offsets[:-1] * stride], np.diff(turn_offsets)
    )[has_loss]
    spans = pa.StructArray.from_arrays(
        [
            char_offsets[loss_indices] - conv_starts,
            char_offsets[loss_indices + 1] - conv_starts,
        ],
        ["start", "end"],
    )
    return {
        "text": from_byte_buffer(
            output, byte_offsets[turn_offsets * stride], pa.string()
        ),
        "loss_spans": pa.ListArray.from_arrays(
            lengths_to_offsets(has_loss)[turn_offsets], spans
        ),
    }
