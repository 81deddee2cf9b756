"""Reading the model's chat replies.

Fence extraction is a JVM expression. Decoding uses Python's ``json`` module
inside an Arrow-batched pandas UDF, because the accepted grammar must be
exactly strict JSON with NaN allowed, duplicate keys resolved last-wins and no
trailing text, which neither ``from_json`` nor ``try_parse_json`` implements.
The UDF is a narrow, per-batch map: it never groups or shuffles.
"""

from __future__ import annotations

import json
import math
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, StringType, StructField,
                               StructType)

from rosterlens.functions.text import strip_ws

JSON_FENCE = "```json"
FENCE = "```"

DECODED_TYPE = StructType([
    StructField("json_ok", BooleanType()),       # text is strict JSON
    StructField("decoded", BooleanType()),       # ... and an object
    StructField("skills", ArrayType(StringType())),
    StructField("persona", StringType()),
    StructField("raw_confidence", DoubleType()),
    StructField("reasoning", StringType()),
    StructField("problem", StringType()),        # why a decoded object is unusable
])


def fenced_json(text: Column) -> Column:
    """JSON text inside the first ```json fence, else the first bare fence, else the text.

    ``text`` is expected already trimmed. An unclosed fence runs to the end.
    """
    after_tag = F.split(text, JSON_FENCE, 2)[1]
    tagged = strip_ws(F.substring_index(after_tag, FENCE, 1))
    bare = strip_ws(F.split(text, FENCE, 3)[1])
    return (F.when(text.contains(JSON_FENCE), tagged)
            .when(text.contains(FENCE), bare)
            .otherwise(text))


def fenced_text(text: str) -> str:
    """The Python twin of :func:`fenced_json` for workers that decide retries themselves."""
    text = text.strip()
    opening = next((mark for mark in (JSON_FENCE, FENCE) if mark in text), None)
    if opening is None:
        return text
    begin = text.index(opening) + len(opening)
    end = text.find(FENCE, begin)
    return text[begin:end if end >= 0 else len(text)].strip()


def attempt_succeeds(status, content) -> bool:
    """Whether one reply is a usable answer: status 200, a JSON object, a usable confidence."""
    if status != 200 or content is None:
        return False
    decoded = decode_one(fenced_text(content))
    return bool(decoded[1]) and decoded[4] is not None


def _number(value):
    """Confidence as a float, or None for null, booleans, text that is no number, NaN."""
    if value is None or isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        try:
            number = float(value)
        except OverflowError:
            return None
    elif isinstance(value, str):
        try:
            number = float(value)
        except (ValueError, OverflowError):
            return None
    else:
        return None
    return None if math.isnan(number) else number


# Half of a surrogate pair: valid in JSON escapes, but no character that Arrow or UTF-8 can hold.
LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _storable(text: str) -> str:
    return LONE_SURROGATE.sub("\ufffd", text)


def decode_one(text):
    """Decode one JSON text into the typed enrichment fields (a tuple in DECODED_TYPE order)."""
    if text is None:
        return (False, False, None, None, None, None, "no content")
    try:
        data = json.loads(text)
    except (ValueError, RecursionError):
        return (False, False, None, None, None, None, "undecodable")
    if not isinstance(data, dict):
        return (True, False, None, None, None, None,
                f"'{type(data).__name__}' object has no attribute 'get'")
    skills = data.get("skills", [])
    if not (isinstance(skills, list) and all(isinstance(s, str) for s in skills)):
        skills = None
    else:
        skills = [_storable(s) for s in skills]
    persona = data.get("persona", "Unknown")
    persona = _storable(persona) if isinstance(persona, str) else None
    reasoning = data.get("reasoning", "")
    reasoning = _storable(reasoning) if isinstance(reasoning, str) else None
    confidence = _number(data.get("confidence_score", 0))
    problem = None
    if confidence is None:
        problem = _storable(f"invalid confidence_score: {data.get('confidence_score')!r}")
    return (True, True, skills, persona, confidence, reasoning, problem)


@F.pandas_udf(DECODED_TYPE)
def decode_reply(texts: pd.Series) -> pd.DataFrame:
    rows = [decode_one(t) for t in texts]
    return pd.DataFrame(rows, columns=[f.name for f in DECODED_TYPE.fields])


# Ship this module's code with the UDF, so Python workers need no installed
# copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scale_confidence(raw: Column) -> Column:
    """0-100 model confidence to a [0, 1] score, clamped."""
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), raw / F.lit(100.0)))
