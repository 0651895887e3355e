"""Format conversations as training text that can be read back exactly.

Every turn stands between control strings of its role. After formatting, a parser reads
the turns back; turns that do not come back as they were hold control strings of their own
and are escaped, until the parsed conversation equals the source.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Control strings before and after a turn of each role; other roles are named in theirs.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("<|role ", "<|end|>")
CONTROL = re.compile(r"<<SYS>>|<</SYS>>|\[INST\]|\[/INST\]|<s>|</s>|<\|role [^|]*\|>|<\|end\|>")
#: A control string with any number of backslashes after its first character.
ESCAPED = re.compile(r"([<\[])(\\*)(?=<SYS>>|</SYS>>|INST\]|/INST\]|s>|/s>|\|role [^|]*\|>|\|end\|>)")
LEARNED_ROLE = "assistant"


class Turn(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    return ESCAPED.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: m[1] + m[2][1:], text)


def marks(role: str) -> tuple[str, str]:
    return MARKS.get(role) or (f"{OTHER[0]}{quote(role, safe='')}|>", OTHER[1])


def parse(formatted: str) -> tuple[list[Turn], list[tuple[int, int]]] | None:
    """The turns of a formatted conversation and where their texts stand; None if it does not
    follow the grammar."""
    turns, places, at, opened = [], [], 0, None
    for match in CONTROL.finditer(formatted):
        if opened is None:
            role = next((role for role, (before, _) in MARKS.items() if match[0] == before), None)
            if role is None and match[0].startswith(OTHER[0]):
                role = unquote(match[0][len(OTHER[0]):-2])
            if role is None or match.start() != at:
                return None
            opened = role
        elif match[0] == marks(opened)[1]:
            turns.append(Turn(opened, unescape(formatted[at:match.start()])))
            places.append((at, match.start()))
            opened = None
        else:
            return None
        at = match.end()
    return (turns, places) if opened is None and at == len(formatted) else None


def render(turns: list[Turn]) -> str:
    """The formatted conversation; parsing it gives ``turns``."""
    texts = [turn.text for turn in turns]
    for escaping in (False, True):
        formatted = "".join(f"{marks(turn.role)[0]}{text}{marks(turn.role)[1]}" for turn, text in zip(turns, texts))
        parsed = parse(formatted)
        if parsed and parsed[0] == turns:
            return formatted
        if not escaping:
            for i, turn in enumerate(turns):
                alone = parse(f"{marks(turn.role)[0]}{turn.text}{marks(turn.role)[1]}")
                if not alone or alone[0] != [turn]:
                    texts[i] = escape(turn.text)
    raise ValueError("A conversation did not survive formatting")


def format_conversations(rows: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: its id, the ``formatted`` text and ``learned``, the spans of
    it that a model learns from (start and end in code points, the end exclusive).

    ``rows`` holds a turn each. Turns are ordered by number, then role and text; repeated
    turns stay. Null roles and texts are empty.
    """
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, spans = [], []
            for turns in frame.turns:
                texts.append(render([Turn(turn["role"], turn["text"]) for turn in turns]))
                parsed, places = parse(texts[-1])
                spans.append([{"start": start, "end": end} for turn, (start, end) in zip(parsed, places)
                              if turn.role == LEARNED_ROLE])
            yield pd.DataFrame({"id": frame.id, "formatted": texts, "learned": spans})

    turn = F.struct(F.col(turn_column).alias("turn"), F.coalesce(role_column, F.lit("")).alias("role"),
                    F.coalesce(text_column, F.lit("")).alias("text"))
    grouped = rows.groupBy(F.col(id_column).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    kind = grouped.schema["id"].dataType.simpleString()
    return (grouped.mapInPandas(write, f"id {kind}, formatted string, learned array<struct<start:int,end:int>>")
            .withColumnRenamed("id", id_column))


def read_conversations(formatted: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Read formatted conversations back: the id, ``turns`` (role and text) and
    ``learned_texts``, what stands under the learned spans, unescaped."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({
                "id": frame.id, "turns": [[turn._asdict() for turn in parse(text)[0]] for text in frame.formatted],
                "learned_texts": [[unescape(text[span["start"]:span["end"]]) for span in spans]
                                  for text, spans in zip(frame.formatted, frame.learned)]})

    kind = formatted.schema[id_column].dataType.simpleString()
    return (formatted.select(F.col(id_column).alias("id"), "formatted", "learned")
            .mapInPandas(read, f"id {kind}, turns array<struct<role:string,text:string>>, learned_texts array<string>")
            .withColumnRenamed("id", id_column))
