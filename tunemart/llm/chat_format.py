"""Rendering canonical turns as training text with a loss mask, and reading such text back.

Only built-in functions are used. Offsets count code points from 0, and ends are exclusive.
"""

import operator
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    floor,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tunemart.functions.arrays import prefix_scan
from tunemart.llm.expressions import null_to_empty


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, role, ``separator``, text, ``closing``. ``reserved`` are further control strings.

    Roles and texts cannot forge a turn: their backslashes are doubled, and a backslash is put after
    the first character of every control string in them.
    """

    opening: str = "<|turn|>"
    separator: str = "<|text|>\n"
    closing: str = "<|end|>\n"
    reserved: tuple[str, ...] = (
        "<|",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def __post_init__(self) -> None:
        if any(
            len(control) < 2 or "\\" in control for control in self.control_strings()
        ):
            raise ValueError(
                "a control string needs two characters or more and may hold no backslash"
            )

    def control_strings(self) -> list[str]:
        """All strings that must not appear in a role or text."""
        return [
            marker.strip()
            for marker in (self.opening, self.separator, self.closing, *self.reserved)
        ]

    def escape(self, text: Column) -> Column:
        """The text without any control string."""
        control = "|".join(map(re.escape, self.control_strings()))
        return regexp_replace(text, rf"(?=\\|{control}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """The inverse of ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_role: str = "assistant",
    turns_per_part: int = 256,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``conv_id``, ``part``, ``text``, ``loss_spans``.

    A part holds ``turns_per_part`` turn numbers, so an endless conversation is spread over rows and
    tasks. Its parts in order, a null one last, make up its whole text. The loss spans cover exactly
    the texts of ``loss_role``.

    Turns without a number come last, equal numbers are ordered by role and text, and repeated rows all
    appear. A null role or text is empty, but a row without any of the three is no turn. A null
    ``conv_id`` is one conversation. Other columns are ignored.
    """
    number = col("turn")
    ordered = struct(
        number, null_to_empty("role").alias("role"), null_to_empty("text").alias("text")
    )
    parts = (
        turns.dropna("all", subset=["turn", "role", "text"])
        .groupBy("conv_id", floor(number / turns_per_part).alias("part"))
        .agg(sort_array(collect_list(ordered)).alias("turns"))
    )

    def piece(turn: Column) -> Column:
        header = concat(
            lit(template.opening),
            template.escape(turn["role"]),
            lit(template.separator),
        )
        text = concat(header, template.escape(turn["text"]), lit(template.closing))
        return struct(
            text.alias("text"),
            when(turn["role"] == loss_role, length(header)).alias("loss_from"),
        )

    def loss_span(turn: Column, end: Column) -> Column:
        start = end - length(turn["text"]) + turn["loss_from"]
        return when(
            start.isNotNull(),
            struct(start.alias("start"), (end - len(template.closing)).alias("end")),
        )

    ends = prefix_scan(
        transform("pieces", lambda turn: length(turn["text"])), operator.add
    )
    return parts.withColumn("pieces", transform("turns", piece)).select(
        "conv_id",
        "part",
        array_join("pieces.text", "").alias("text"),
        array_compact(zip_with("pieces", ends, loss_span)).alias("loss_spans"),
    )


def parse_turns(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """The (``role``, ``text``) of each turn of a formatted text."""
    opening, separator, closing = map(
        re.escape, (template.opening, template.separator, template.closing)
    )
    pattern = lit(f"(?s){opening}(.*?){separator}(.*?){closing}")
    return zip_with(
        regexp_extract_all(text, pattern, 1),
        regexp_extract_all(text, pattern, 2),
        lambda role, said: struct(
            template.unescape(role).alias("role"), template.unescape(said).alias("text")
        ),
    )


def extract_loss_text(
    text: Column, loss_spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """All that lies under the loss mask, unescaped and with nothing between."""
    covered = transform(
        loss_spans,
        lambda span: substring(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return template.unescape(array_join(covered, ""))
