"""Rescue of what can still be read of replies whose JSON is broken, such as cut-off ones."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laudex.functions import jsonv
from laudex.operators.envelope import with_envelope
from laudex.operators.fields import key_field_columns
from laudex.spec import FINDINGS_KEY

_SPACE = re.compile(r"[ \t\n\r]*")
#: A text, or a comma right before a closing brace or bracket.
_TEXT_OR_LAST_COMMA = re.compile(r'"(?:[^"\\]++|\\.)*+"?|,(?=[ \t\n\r]*[}\]])', re.DOTALL)
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


class _Number(str):
    """A JSON number as it was written."""


_DECODER = json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=lambda name: None)


def _skip(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def _written(value) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{_written(k)}:{_written(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_written, value)) + "]"
    return json.dumps(value, ensure_ascii=isinstance(value, str) and bool(_LONE_SURROGATE.search(value)))


def readable_members(reply: str) -> dict[str, str]:
    """The first object's members up to the first that can't be read: name to JSON text.

    A member counts only if a comma or the closing brace follows, since a value at a cut may lack its end.
    Forgiven are NaN and infinities (null), a comma after the last member, and repeated names (the last value counts).
    """
    found: dict[str, str] = {}
    start = reply.find("{")
    if start < 0:
        return found
    text = _TEXT_OR_LAST_COMMA.sub(lambda m: "" if m[0] == "," else m[0], reply[start:])
    at = 1
    try:
        while text[at := _skip(text, at)] == '"':
            name, at = _DECODER.raw_decode(text, at)
            if text[at := _skip(text, at)] != ":":
                break
            value, at = _DECODER.raw_decode(text, _skip(text, at + 1))
            if text[at := _skip(text, at)] not in ",}":
                break
            found[name] = _written(value)
            if text[at] == "}":
                break
            at += 1
    except (IndexError, ValueError, RecursionError):
        pass  # The text ends here, or goes on with something that is not JSON.
    return found


def _rescued(replies: pd.Series) -> pd.DataFrame:
    members = [readable_members(r) for r in replies]
    return pd.DataFrame({
        "secoes": [[_LONE_SURROGATE.sub("\ufffd", name) for name in m] for m in members],
        "documento": ["{" + ",".join(f"{_written(k)}:{v}" for k, v in m.items()) + "}" if m else None for m in members],
    })


def rescue_replies(calls: DataFrame) -> DataFrame:
    """The readable sections of each reply without valid JSON, with the key fields they hold.

    One row for each call that fails as ``no_json`` or ``bad_json``. ``secoes`` names the sections, ``documento``
    holds them (null if there are none). ``num_achados`` is null unless the findings were among them.
    Values nested more than some hundred levels deep count as unreadable.
    """
    broken = with_envelope(calls).filter(F.col("error_kind").isin("no_json", "bad_json"))
    rescued = F.pandas_udf(_rescued, "secoes array<string>, documento string")
    rows = broken.select("id_chamada", rescued("resposta").alias("_r")).select("id_chamada", "_r.*")
    rows = jsonv.fenced(rows, {"_doc": F.try_parse_json("documento")})
    fields = key_field_columns(F.col("_doc"))
    findings = F.when(F.array_contains("secoes", FINDINGS_KEY), fields["num_achados"])
    return rows.select(
        "id_chamada", "secoes", "documento", fields["birads"].alias("birads"), fields["acr"].alias("acr"), findings.alias("num_achados")
    )
