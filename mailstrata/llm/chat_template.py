"""Format canonical turns as training text with a loss mask, and parse it back. Everything here runs in the JVM."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, role, ``separator``, text and ``closing``.

    These markers and the ``reserved`` markers of other templates are control strings, which are escaped in roles and
    texts to prevent injection. Escaping inserts a backslash after the first character of each occurrence, even if
    backslashes are already there. Unescaping removes one, so every text round-trips exactly.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self.controls
        if len(set(controls)) < len(controls) or any(
            len(control) < 2 or "\\" in control for control in controls
        ):
            raise ValueError(
                "Control strings must differ, have two characters or more and hold no backslash."
            )
        for left, right in product(controls, repeat=2):
            if any(
                right.startswith(left[i:]) or left.startswith(right, i)
                for i in range(left == right, len(left))
            ):
                raise ValueError(
                    f"{left!r} and {right!r} can overlap, so texts could not be read back."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        return regexp_replace(coalesce(text, lit("")), self._control_start, r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"{self._control_start}\\", "$1")

    def read_turns(self, formatted: Column | str) -> Column:
        """Parse formatted text into ``(role, text)`` turns."""

        def parse_turn(block: Column) -> Column:
            role = substr(
                substring_index(block, self.separator, 1), lit(len(self.opening) + 1)
            )
            text = substring_index(block, self.separator, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse_turn
        )

    def read_loss_texts(
        self, formatted: Column | str, loss_spans: Column | str
    ) -> Column:
        """Extract and unescape the text covered by each span of a loss mask."""
        return transform(
            loss_spans,
            lambda span: self.unescape(
                substr(formatted, span["start"] + 1, span["end"] - span["start"])
            ),
        )

    @property
    def _control_start(self) -> str:
        """Regex that captures the first character of an escaped or unescaped control string."""
        first_chars = re.escape(
            "".join(sorted({control[0] for control in self.controls}))
        )
        suffixes = "|".join(
            rf"(?<={re.escape(control[0])})\\*+{re.escape(control[1:])}"
            for control in self.controls
        )
        return f"([{first_chars}])(?={suffixes})"


def format_chats(
    chats: DataFrame, turns_col: str = "turns", template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Replace ``turns_col`` with the ``formatted`` text and its ``loss_spans``.

    Each span is a zero-based, end-exclusive ``(start, end)`` range of code points covering exactly the text of one
    turn whose role is in ``template.loss_roles``. Concatenating the formatted parts of a conversation gives the same
    text as formatting it whole.

    All rows are preserved, including duplicates. A null turns array produces nulls, and an empty one produces an
    empty string. Null roles and texts become empty strings, and texts are never truncated. Other columns pass
    through unless they share a name with one of the two output columns.
    """

    def render_turn(turn: Column) -> Column:
        header = concat(
            lit(template.opening),
            template.escape(turn["role"]),
            lit(template.separator),
        )
        is_loss_role = turn["role"].isin(list(template.loss_roles))
        return struct(
            header.alias("head"),
            template.escape(turn["text"]).alias("body"),
            is_loss_role.alias("bears_loss"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["position"] + length(turn["head"])
        end = start + length(turn["body"])
        with_span = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["bears_loss"], with_span).otherwise(acc["spans"])
        return struct(
            (end + len(template.closing)).alias("position"), spans.alias("spans")
        )

    blocks = transform(
        turns_col,
        lambda turn: concat(turn["head"], turn["body"], lit(template.closing)),
    )
    initial = struct(lit(0), array()).cast(
        "struct<position: int, spans: array<struct<start: int, end: int>>>"
    )
    output_cols = {
        "formatted": array_join(blocks, ""),
        "loss_spans": aggregate(turns_col, initial, accumulate_spans)["spans"],
    }
    return (
        chats.withColumn(turns_col, transform(turns_col, render_turn))
        .withColumns(output_cols)
        .drop(turns_col)
    )
