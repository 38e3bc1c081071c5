"""Normalize chat records with different layouts into canonical turns.

A layout declares which fields hold the turns. The paths of these fields, such as ``messages[].role``,
are hashed into fingerprints, and each record is converted using the layout that matches its fingerprint.
This lets one table mix prompts, instructions and message lists.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURNS_TYPE = "array<struct<turn: bigint, role: string, text: string>>"


@dataclass(frozen=True)
class FieldsTurn:
    """A turn with a fixed ``role``. Its text is the non-empty fields at ``paths``, separated by blank lines."""

    role: str
    paths: tuple[str, ...]


@dataclass(frozen=True)
class Messages:
    """An array of turns. If the ``text`` path points into a nested array, its elements are joined with newlines."""

    role: str
    text: str
    role_names: tuple[tuple[str, str], ...] = ()

    @property
    def paths(self) -> tuple[str, ...]:
        return self.role, self.text


@dataclass(frozen=True)
class NumberedTurn:
    """A record that holds a single turn with an explicit turn number."""

    turn: str
    role: str
    text: str

    @property
    def paths(self) -> tuple[str, ...]:
        return self.turn, self.role, self.text


@dataclass(frozen=True)
class ChatLayout:
    """A record layout whose ``parts`` produce the turns in order. The ``optional`` paths may be missing."""

    name: str
    parts: tuple[FieldsTurn | Messages | NumberedTurn, ...]
    optional: tuple[str, ...] = ()

    @property
    def paths(self) -> set[str]:
        return {path for part in self.parts for path in part.paths}

    @property
    def required(self) -> set[str]:
        return self.paths - set(self.optional)

    def fingerprints(self) -> set[str]:
        """Return one fingerprint for each subset of the optional fields."""
        subsets = (
            itertools.combinations(self.optional, count)
            for count in range(len(self.optional) + 1)
        )
        return {
            fingerprint([*self.required, *subset])
            for subset in itertools.chain(*subsets)
        }


_SYSTEM = FieldsTurn("system", ("system",))
_SPEAKERS = (
    ("human", "user"),
    ("gpt", "assistant"),
    ("bot", "assistant"),
    ("model", "assistant"),
)

LAYOUTS = (
    ChatLayout("turn_rows", (NumberedTurn("turn", "role", "text"),), ("text",)),
    ChatLayout(
        "messages",
        (_SYSTEM, Messages("messages[].role", "messages[].content")),
        ("system",),
    ),
    ChatLayout(
        "message_parts",
        (_SYSTEM, Messages("messages[].role", "messages[].content[].text")),
        ("system",),
    ),
    ChatLayout(
        "speakers",
        (_SYSTEM, Messages("conversations[].from", "conversations[].value", _SPEAKERS)),
        ("system",),
    ),
    ChatLayout(
        "instruction",
        (
            _SYSTEM,
            FieldsTurn("user", ("instruction", "input")),
            FieldsTurn("assistant", ("output",)),
        ),
        ("system", "input"),
    ),
    ChatLayout(
        "completion",
        (
            _SYSTEM,
            FieldsTurn("user", ("prompt",)),
            FieldsTurn("assistant", ("completion",)),
        ),
        ("system",),
    ),
    ChatLayout(
        "response",
        (
            _SYSTEM,
            FieldsTurn("user", ("prompt",)),
            FieldsTurn("assistant", ("response",)),
        ),
        ("system",),
    ),
    ChatLayout(
        "question",
        (
            _SYSTEM,
            FieldsTurn("user", ("question",)),
            FieldsTurn("assistant", ("answer",)),
        ),
        ("system",),
    ),
)


def fingerprint(paths: Iterable[str]) -> str:
    """Return an order-independent hash of the field paths."""
    return hashlib.sha256(",".join(sorted(paths)).encode()).hexdigest()


def field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    """Yield the path of every leaf field in a schema, using dots for struct fields and ``[]`` for array elements."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from field_paths(
                field.dataType, f"{prefix}.{field.name}" if prefix else field.name
            )
    elif isinstance(data_type, ArrayType):
        yield from field_paths(data_type.elementType, f"{prefix}[]")
    else:
        yield prefix


def detect_layouts(
    records: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    id_column: str = "conv_id",
) -> DataFrame:
    """Detect each record's layout and return its ``conv_id``, ``fingerprint``, ``layout`` name and ``turns``.

    The fingerprint covers the record's non-null fields that some layout reads; other columns are
    ignored. If it matches no layout, because of null values or extra columns named like known
    fields, the first layout with the most non-null required fields is used. If all required fields
    are null and several layouts fit the table's schema, ``layout`` and ``turns`` are null.
    """
    schema_paths = set(field_paths(records.schema))
    candidates = [layout for layout in layouts if layout.required <= schema_paths]
    if not candidates:
        raise ValueError(f"no chat layout fits the fields {sorted(schema_paths)}")
    known_paths = sorted(
        schema_paths & set().union(*(layout.paths for layout in candidates))
    )
    registry = {
        key: layout.name
        for layout in reversed(candidates)
        for key in sorted(layout.fingerprints())
    }

    packed = records.select(
        F.col(id_column).alias("conv_id"), F.struct("*").alias("record")
    )
    non_null_paths = [
        F.when(_is_set(F.col("record"), path), path) for path in known_paths
    ]
    annotated = packed.withColumn(
        "fingerprint", F.sha2(F.concat_ws(",", *non_null_paths), 256)
    )
    exact_match = F.try_element_at(
        F.create_map(*map(F.lit, itertools.chain(*registry.items()))),
        F.col("fingerprint"),
    )
    annotated = annotated.withColumn(
        "layout", F.coalesce(exact_match, _nearest_layout(candidates))
    )
    turns = [
        F.when(F.col("layout") == layout.name, _extract_turns(layout, schema_paths))
        for layout in candidates
    ]
    return annotated.select(
        "conv_id", "fingerprint", "layout", F.coalesce(*turns).alias("turns")
    )


def normalize_turns(
    records: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    id_column: str = "conv_id",
) -> DataFrame:
    """Explode records recognized by ``detect_layouts`` into turn rows: ``conv_id``, ``turn``, ``role``, ``text``.

    Null roles and texts become empty strings. Null ids, null turn numbers and duplicate rows are preserved.
    """
    turns = detect_layouts(records, layouts, id_column).select(
        "conv_id", F.posexplode_outer("turns")
    )
    return (
        turns.filter("pos IS NOT NULL")
        .select("conv_id", "col.*")
        .fillna({"role": "", "text": ""})
    )


def _nearest_layout(layouts: Sequence[ChatLayout]) -> Column:
    if len(layouts) == 1:
        return F.lit(layouts[0].name)
    scores = [
        F.struct(
            sum(
                _is_set(F.col("record"), path).cast("int")
                for path in sorted(layout.required)
            ).alias("n_set"),
            F.lit(-index).alias("precedence"),
            F.lit(layout.name).alias("layout"),
        )
        for index, layout in enumerate(layouts)
    ]
    best_match = F.greatest(*scores)
    return F.when(best_match.n_set > 0, best_match.layout)


def _is_set(value: Column, path: str) -> Column:
    outer, _, inner = path.partition("[].")
    if inner:
        return F.coalesce(
            F.exists(_get_field(value, outer), lambda element: _is_set(element, inner)),
            F.lit(False),
        )
    return _get_field(value, outer).isNotNull()


def _get_field(value: Column, path: str) -> Column:
    for name in path.split("."):
        value = value.getField(name)
    return value


def _extract_text(value: Column, path: str) -> Column:
    outer, _, inner = path.partition("[].")
    if inner:
        return F.array_join(
            F.transform(
                _get_field(value, outer), lambda element: _extract_text(element, inner)
            ),
            "\n",
        )
    return _get_field(value, outer).cast("string")


def _extract_turns(layout: ChatLayout, schema_paths: set[str]) -> Column:
    record = F.col("record")

    def get_text(path: str) -> Column:
        return (
            _extract_text(record, path)
            if path in schema_paths
            else F.lit(None).cast("string")
        )

    def extract_part_turns(part: FieldsTurn | Messages) -> Column:
        if isinstance(part, Messages):
            return _extract_messages(record, part)
        joined_text = F.concat_ws(
            "\n\n", *(F.nullif(get_text(path), F.lit("")) for path in part.paths)
        )
        turn = F.array(
            F.struct(F.lit(part.role).alias("role"), joined_text.alias("text"))
        )
        return (
            turn
            if layout.required & set(part.paths)
            else F.filter(turn, lambda element: element.text != "")
        )

    if isinstance(first_part := layout.parts[0], NumberedTurn):
        turn = F.struct(
            _get_field(record, first_part.turn).try_cast("long"),
            get_text(first_part.role),
            get_text(first_part.text),
        )
        return F.array(turn).cast(TURNS_TYPE)
    turns = F.concat(*map(extract_part_turns, layout.parts))
    return F.transform(
        turns, lambda turn, index: F.struct(index, turn.role, turn.text)
    ).cast(TURNS_TYPE)


def _extract_messages(record: Column, part: Messages) -> Column:
    messages_path, _, role_path = part.role.partition("[].")

    def build_turn(message: Column) -> Column:
        raw_role = _extract_text(message, role_path)
        role = F.coalesce(
            *(
                F.when(raw_role == name, canonical)
                for name, canonical in part.role_names
            ),
            raw_role,
        )
        return F.struct(
            role.alias("role"),
            _extract_text(message, part.text.partition("[].")[2]).alias("text"),
        )

    return F.coalesce(
        F.transform(_get_field(record, messages_path), build_turn), F.array()
    )
