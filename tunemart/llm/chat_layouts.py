"""Turning prompt, instruction and message records of mixed layouts into canonical turns.

A record's nested field paths are hashed to a schema fingerprint. Each distinct fingerprint is matched
once with a declarative layout, which says where roles and texts lie. Only built-in functions are used.

Records are a DataFrame with a ``conv_id`` and a ``record``, which is JSON text, a struct or a variant.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    inline_outer,
    lit,
    map_entries,
    size,
    sort_array,
    struct,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from tunemart.llm.expressions import null_to_empty
from tunemart.operators.joins import size_aware_lookup_join
from tunemart.storage.scratch import materialize

# Paths are listed to this many steps even if no layout needs them, to show what an unknown schema holds.
MIN_PATH_DEPTH = 4


@dataclass(frozen=True)
class TurnSpec:
    """Where one turn, or one for ``each`` item of a list, lies. Paths start with ``$``: the record, or the item.

    ``role`` is a path or the role itself. The optional ``addition`` follows the text after a blank
    line. An ``optional`` turn is left out where it has no text.
    """

    role: str
    text: str
    each: str | None = None
    addition: str | None = None
    optional: bool = False

    def required_paths(self) -> set[str]:
        """The paths that a record must have, with ``[]`` for the items of a list."""
        root = f"{self.each}[]" if self.each else "$"
        return {
            root + path[1:]
            for path in (self.role, self.text)
            if path.startswith("$") and not self.optional
        }


@dataclass(frozen=True)
class Layout:
    """The turns of a record in order. ``position`` is the path of their number, if a record is only one turn."""

    name: str
    turns: tuple[TurnSpec, ...]
    roles: Mapping[str, str] = field(default_factory=dict)
    position: str | None = None

    def required_paths(self) -> list[str]:
        """The paths that identify the layout."""
        return sorted(
            set().union(
                *(turn.required_paths() for turn in self.turns),
                filter(None, [self.position]),
            )
        )


_SYSTEM_TURN = TurnSpec("system", "$.system", optional=True)
LAYOUTS = (
    Layout("turn_rows", (TurnSpec("$.role", "$.text"),), position="$.turn"),
    Layout(
        "messages", (_SYSTEM_TURN, TurnSpec("$.role", "$.content", each="$.messages"))
    ),
    Layout(
        "speakers",
        (_SYSTEM_TURN, TurnSpec("$.from", "$.value", each="$.conversations")),
        roles={"human": "user", "gpt": "assistant", "bot": "assistant"},
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            TurnSpec("user", "$.instruction", addition="$.input"),
            TurnSpec("assistant", "$.output"),
        ),
    ),
    Layout(
        "context",
        (
            _SYSTEM_TURN,
            TurnSpec("user", "$.instruction", addition="$.context"),
            TurnSpec("assistant", "$.response"),
        ),
    ),
    Layout(
        "completion",
        (
            _SYSTEM_TURN,
            TurnSpec("user", "$.prompt"),
            TurnSpec("assistant", "$.completion"),
        ),
    ),
    Layout(
        "response",
        (
            _SYSTEM_TURN,
            TurnSpec("user", "$.prompt"),
            TurnSpec("assistant", "$.response"),
        ),
    ),
    Layout(
        "question",
        (
            _SYSTEM_TURN,
            TurnSpec("user", "$.question"),
            TurnSpec("assistant", "$.answer"),
        ),
    ),
)


def build_schema_catalog(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Each ``fingerprint`` with its ``paths``, its number of ``records`` and its ``layout``.

    That is the first layout whose required paths are all there, so further fields do no harm. It is
    null for schemas that still need one. Null records and broken JSON have no paths. Paths go as deep as
    the deepest that a layout requires, and at least ``LEAST_PATH_DEPTH`` steps; a field or a list is one step.
    """
    schemas = (
        _with_schema_fingerprint(records, layouts)
        .groupBy("fingerprint", "paths")
        .agg(count("*").alias("records"))
    )
    fitting = (
        when(
            size(array_except(lit(layout.required_paths()), "paths")) == 0, layout.name
        )
        for layout in layouts
    )
    return schemas.withColumn("layout", coalesce(*fitting))


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """One row per turn: ``conv_id``, ``layout``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Null roles and texts become empty, a null position stays null, and repeated records give repeated
    turns. A record that no layout fits gives one row with only its ``conv_id``, so that none vanishes.
    """
    catalog = materialize(
        build_schema_catalog(records, layouts).select("fingerprint", "layout")
    )
    known = size_aware_lookup_join(
        _with_schema_fingerprint(records, layouts).drop("paths"),
        catalog,
        ["fingerprint"],
    )
    mapped = (
        when(col("layout") == layout.name, _extract_turns(col("record"), layout))
        for layout in layouts
    )
    return known.select("conv_id", "layout", inline_outer(coalesce(*mapped)))


def _with_schema_fingerprint(
    records: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    steps = (
        path.count(".") + path.count("[")
        for layout in layouts
        for path in layout.required_paths()
    )
    depth = max([MIN_PATH_DEPTH, *steps])
    readers = {StringType: try_parse_json, StructType: to_variant_object}
    as_variant = readers.get(type(records.schema["record"].dataType), col)
    return (
        records.select("conv_id", as_variant("record").alias("record"))
        .withColumn(
            "paths", sort_array(_list_nested_paths(col("record"), lit("$"), depth))
        )
        .withColumn("fingerprint", xxhash64("paths"))
    )


def _list_nested_paths(value: Column, path: Column, depth: int) -> Column:
    def child(step: Column, inner: Column) -> Column:
        return struct(concat(path, step).alias("path"), inner.alias("value"))

    def with_descendants(node: Column) -> Column:
        return array_append(
            _list_nested_paths(node["value"], node["path"], depth - 1), node["path"]
        )

    members = map_entries(try_variant_get(value, "$", "map<string, variant>"))
    children = coalesce(
        transform(
            members,
            lambda member: child(concat(lit("."), member["key"]), member["value"]),
        ),
        transform(
            try_variant_get(value, "$", "array<variant>"),
            lambda item: child(lit("[]"), item),
        ),
    )
    paths = (
        flatten(transform(children, with_descendants))
        if depth > 1
        else children["path"]
    )
    return coalesce(array_distinct(paths), array())


def _extract_turns(record: Column, layout: Layout) -> Column:
    def numbered(turn: Column, place: Column) -> Column:
        position = (
            try_variant_get(record, layout.position, "bigint")
            if layout.position
            else place.cast("long")
        )
        renamed = (
            when(turn["role"] == given, canonical)
            for given, canonical in layout.roles.items()
        )
        role = coalesce(*renamed, turn["role"])
        return struct(
            position.alias("turn"), role.alias("role"), turn["text"].alias("text")
        )

    return transform(
        concat(*(_read_turn(record, turn) for turn in layout.turns)), numbered
    )


def _read_turn(record: Column, turn: TurnSpec) -> Column:
    def read(item: Column) -> Column:
        def at(path: str) -> Column:
            return (
                try_variant_get(item, path, "string")
                if path.startswith("$")
                else lit(path)
            )

        parts = array(*(at(path) for path in (turn.text, turn.addition) if path))
        text = concat_ws("\n\n", array_remove(parts, ""))
        return struct(null_to_empty(at(turn.role)).alias("role"), text.alias("text"))

    items = (
        try_variant_get(record, turn.each, "array<variant>")
        if turn.each
        else array(record)
    )
    found = transform(items, read)
    return F.filter(found, lambda one: one["text"] != "") if turn.optional else found
