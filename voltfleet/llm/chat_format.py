"""Chat training texts from records of different layouts.

A record is a JSON object. Mappings declare where a layout keeps its turns, by field paths such as
``messages[].role``. The paths of a record that any mapping names are hashed, and this fingerprint selects
the mapping; fields that no mapping names don't matter. A fingerprint seen for the first time gets the
mapping whose paths are all there, the one with most paths where several are. Prompt and
completion pairs, instructions with optional input, and message lists thus become the same turns.

A turn is written as ``<|role|>``, its text and ``<|end|>``. Texts that contain such marks are
escaped: a backslash goes before the bar of every ``<|`` and before existing backslashes there, so
the text between two marks can always be restored.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "<|end|>"
_TURN = re.compile(r"<\|([^|]*)\|>(.*?)<\|end\|>", re.DOTALL)


@dataclass(frozen=True)
class Mapping:
    """Where a layout keeps its turns.

    ``turns`` pairs roles with field names. With ``items``, the field of that name is a list of
    messages whose ``role`` and ``text`` fields are named, and whose roles ``roles`` translates.
    """

    paths: frozenset[str]
    turns: tuple[tuple[str, str], ...] = ()
    items: str = ""
    role: str = ""
    text: str = ""
    roles: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Mapping(frozenset({"messages[].role", "messages[].content"}), items="messages", role="role", text="content"),
    Mapping(frozenset({"conversations[].from", "conversations[].value"}), items="conversations", role="from", text="value",
            roles=(("human", "user"), ("gpt", "assistant"))),
    Mapping(frozenset({"prompt", "completion"}), (("user", "prompt"), ("assistant", "completion"))),
    Mapping(frozenset({"prompt", "response"}), (("user", "prompt"), ("assistant", "response"))),
    Mapping(frozenset({"system", "prompt", "response"}), (("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Mapping(frozenset({"instruction", "output"}), (("user", "instruction"), ("assistant", "output"))),
    Mapping(frozenset({"instruction", "input", "output"}), (("user", "instruction"), ("user", "input"), ("assistant", "output"))),
)


def field_paths(value: object, at: str = "") -> set[str]:
    """Paths of all leaves; list items share the path of their list."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[]") for v in value))
    return {at}


def fingerprint(paths: set[str] | frozenset[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


def named_fields(paths: set[str], layouts: tuple[Mapping, ...]) -> set[str]:
    """Paths of a record that mappings name; with a star where a plain value and a nested one are mixed up."""
    found = set()
    for name in frozenset().union(*(m.paths for m in layouts)):
        if name in paths:
            found.add(name)
        if any(path.startswith((f"{name}.", f"{name}[")) or name.startswith((f"{path}.", f"{path}[")) for path in paths):
            found.add(f"{name}*")
    return found


def select_mapping(paths: set[str], layouts: tuple[Mapping, ...], known: dict[str, Mapping | None]) -> Mapping | None:
    """The mapping for a record's paths, looked up by fingerprint in ``known``, which learns new ones."""
    fields = named_fields(paths, layouts)
    key = fingerprint(fields)
    if key not in known:
        fitting = (m for m in layouts if m.paths <= fields and not any(f"{path}*" in fields for path in m.paths))
        known[key] = max(fitting, key=lambda m: len(m.paths), default=None)
    return known[key]


def canonical_turns(record: dict, mapping: Mapping | None) -> list[tuple[str, str]] | None:
    """Turns as (role, text), or None without a mapping; null is empty text."""
    if mapping is None:
        return None
    if not mapping.items:
        return [(role, str(record[name] or "")) for role, name in mapping.turns]
    named = dict(mapping.roles)
    return [(named.get(m.get(mapping.role), m.get(mapping.role) or ""), str(m.get(mapping.text) or "")) for m in record[mapping.items]]


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """The role without bars: each becomes a backslash and a slash."""
    return role.replace("\\", r"\\").replace("|", r"\/")


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "|" if m[1] == "/" else m[1], role)


def format_turns(turns: list[tuple[str, str]]) -> str:
    """The turns as one text."""
    return "".join(f"<|{escape_role(role)}|>{escape(text)}{END}" for role, text in turns)


def read_turns(formatted: str) -> list[tuple[str, str, int, int]]:
    """Role, text, and the range of the escaped text for each turn of a formatted conversation."""
    return [(unescape_role(m[1]), unescape(m[2]), m.start(2), m.end(2)) for m in _TURN.finditer(formatted)]


def _formatted(batches: Iterator[pa.RecordBatch], layouts: tuple[Mapping, ...]) -> Iterator[pa.RecordBatch]:
    known: dict[str, Mapping | None] = {}
    for batch in batches:
        texts, schemas, masks = [], [], []
        for source in batch.column("record").to_pylist():
            try:
                record = json.loads(source or "")
            except ValueError:
                record = None
            paths = field_paths(record) if isinstance(record, dict) else None
            turns = None if paths is None else canonical_turns(record, select_mapping(paths, layouts, known))
            text = None if turns is None else format_turns(turns)
            texts.append(text)
            schemas.append(None if paths is None else fingerprint(paths))
            masks.append(text and [{"start": a, "end": b} for role, _, a, b in read_turns(text) if role == "assistant"])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(schemas, pa.string()), pa.array(texts, pa.string()), pa.array(masks, kind)],
                                         ["conv_id", "schema", "formatted", "loss_mask"])


def format_chats(records: DataFrame, layouts: tuple[Mapping, ...] = LAYOUTS) -> DataFrame:
    """One row per row of ``records`` (conv_id, record): conv_id, schema, formatted, loss_mask.

    ``loss_mask`` holds the character ranges to learn from, the assistant's texts. A record that is
    not a JSON object, or that no mapping fits, gets a NULL text; ``schema``, the hash of all field
    paths of a record, lets such layouts be counted and declared.
    """
    return records.select("conv_id", "record").mapInArrow(
        partial(_formatted, layouts=layouts), "conv_id long, schema string, formatted string, loss_mask array<struct<start: long, end: long>>")


def conversation_records(turns: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) as one record of messages for each conversation."""
    message = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", message.alias("m")))).alias("turns"))
            .select("conv_id", F.to_json(F.struct(F.col("turns.m").alias("messages"))).alias("record")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv_id, text, mask in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_mask")), strict=True):
            turns = read_turns(text or "")
            learnt = "".join(unescape(text[part["start"]:part["end"]]) for part in mask or [])
            whole = "".join(f"{role}\n{turn}\n" for role, turn, _, _ in turns)
            rows.append({"conv_id": conv_id, "n_turns": len(turns), "turns_sha256": hashlib.sha256(whole.encode()).hexdigest(),
                         "loss_chars": len(learnt), "loss_sha256": hashlib.sha256(learnt.encode()).hexdigest(), "formatted_chars": len(text or "")})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations given turn by turn, and summarise what reads back from the result.

    Turns are ordered by number; a repeated row is a repeated turn.
    """
    formatted = format_chats(conversation_records(turns))
    return formatted.mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
