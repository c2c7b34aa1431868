"""Chat records of different layouts as canonical turns, and their training format.

A layout is recognised by its fingerprint: the hash of its nested field paths.
The fingerprint selects a declarative mapping from that layout to canonical
turns. The template marks every turn, and control strings inside texts are
escaped so that reading it back gives the exact input.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"

_TURNS = "array<struct<role:string,text:string>>"


def field_paths(schema: DataType, prefix: str = "") -> list[str]:
    """Paths of all leaf fields: a dot enters a structure, [] an array."""
    if isinstance(schema, ArrayType):
        return field_paths(schema.elementType, prefix + "[]")
    if isinstance(schema, StructType):
        dot = "." if prefix else ""
        return [p for f in schema for p in field_paths(f.dataType, f"{prefix}{dot}{f.name}")]
    return [prefix]


def fingerprint(paths: list[str]) -> str:
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _said(**texts: str) -> Column:
    """Turns from single columns; a column that is NULL or empty makes no turn unless it is the only input."""
    turns = F.array(*(F.struct(F.lit(role).alias("role"), F.col(c).cast("string").alias("text")) for role, c in texts.items()))
    return F.filter(turns, lambda t: t.role.isin("user", "assistant") | (F.coalesce(t.text, F.lit("")) != ""))


def _instructed(with_input: bool) -> Column:
    asked = F.coalesce(F.col("instruction").cast("string"), F.lit(""))
    if with_input:
        more = F.col("input").cast("string")
        asked = F.when(F.coalesce(more, F.lit("")) != "", F.concat(asked, F.lit("\n\n"), more)).otherwise(asked)
    turn = lambda role, text: F.struct(F.lit(role).alias("role"), text.cast("string").alias("text"))
    return F.array(turn("user", asked), turn("assistant", F.col("output")))


def _listed(column: str, role: str, text: str) -> Column:
    names = F.create_map(*(F.lit(x) for pair in (("human", "user"), ("gpt", "assistant"), ("bot", "assistant")) for x in pair))
    turn = lambda t: F.struct(
        F.coalesce(F.try_element_at(names, t[role].cast("string")), t[role].cast("string")).alias("role"),
        t[text].cast("string").alias("text"),
    )
    return F.transform(F.coalesce(F.col(column), F.array()), turn)


_BY_TURN = ["conv_id", "turn", "role", "text"]
_LAYOUTS: list[tuple[list[str], Callable[[], Column]]] = [
    (["messages[].role", "messages[].content"], lambda: _listed("messages", "role", "content")),
    (["conversations[].from", "conversations[].value"], lambda: _listed("conversations", "from", "value")),
    (["instruction", "input", "output"], lambda: _instructed(True)),
    (["instruction", "output"], lambda: _instructed(False)),
    (["system", "prompt", "response"], lambda: _said(system="system", user="prompt", assistant="response")),
    (["prompt", "response"], lambda: _said(user="prompt", assistant="response")),
    (["prompt", "completion"], lambda: _said(user="prompt", assistant="completion")),
    (_BY_TURN, lambda: F.transform("said", lambda t: F.struct(t.role, t.text))),
]
_MAPPINGS = {fingerprint(paths): turns for paths, turns in _LAYOUTS}
_KNOWN = {p for paths, _ in _LAYOUTS for p in paths} - {"conv_id"}


def canonical_turns(records: DataFrame) -> DataFrame:
    """(conv_id, turns) from any known layout; ``turns`` is an array of (role, text).

    Known are one row per turn (conv_id, turn, role, text), message lists and
    single instruction or prompt columns. Fields that no layout uses are ignored.
    Rows by turn are ordered by turn, then role and text; repeated rows stay.
    A missing conv_id column gives NULL ids, and NULL texts and roles stay NULL.
    Raises ValueError for an unknown layout.
    """
    paths = [p for p in field_paths(records.schema) if p in _KNOWN]
    if {"turn", "role", "text"} <= set(paths):
        paths = _BY_TURN
    turns = _MAPPINGS.get(fingerprint(paths))
    if turns is None:
        raise ValueError(f"no mapping for a layout with the fields {sorted(field_paths(records.schema))}")
    conv_id = F.col("conv_id").cast("long") if "conv_id" in records.columns else F.lit(None).cast("long")
    if paths is _BY_TURN:
        said = F.sort_array(F.collect_list(F.struct("turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))))
        records = records.groupBy(conv_id.alias("conv_id")).agg(said.alias("said"))
        conv_id = F.col("conv_id")
    return records.select(conv_id.alias("conv_id"), turns().cast(_TURNS).alias("turns"))


def _escape(text: Column) -> Column:
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def _unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;|"), F.lit("<|")), F.lit("&amp;"), F.lit("&"))


def format_chats(chats: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, pieces): the training format of (conv_id, turns), in pieces with a loss mask.

    The pieces' texts, joined, are the formatted conversation; ``loss`` is true
    for the texts that the model is to learn, those of ``learn_from``, and false for
    all markup and other roles. NULL roles and texts become empty.
    """
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    never = F.lit(False)
    pieces = F.transform(
        "turns",
        lambda t: F.array(
            piece(F.concat(F.lit(TURN), _escape(t.role), F.lit(TEXT)), never),
            piece(_escape(t.text), F.coalesce(t.role == learn_from, never)),
            piece(F.lit(END), never),
        ),
    )
    return chats.select("conv_id", F.flatten(pieces).alias("pieces"))


def formatted_text(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: p.text), "")


def loss_text(pieces: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p.loss), lambda p: _unescape(p.text)), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    parts = F.split(formatted, r"<\|end\|>\n")
    turn = lambda part: F.struct(
        _unescape(F.substring_index(F.substr(part, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
        _unescape(F.substring_index(part, TEXT, -1)).alias("text"),
    )
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)
