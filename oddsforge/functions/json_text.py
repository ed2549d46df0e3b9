"""Why a text is not one JSON document: nothing in it, cut off, or malformed."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: What may come next: a value, an object's name, the colon after it, or a comma or closing bracket.
VALUE, NAME, COLON, AFTER = range(4)

BLANK = re.compile(r"[ \t\n\r]*")
CHARACTERS = r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+'
STRING = re.compile(CHARACTERS + '"')
SCALAR = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null")
#: Beginnings of a string, number or word that reach the end of the text.
CUT_STRING = re.compile(CHARACTERS + r"(?:\\(?:u[0-9a-fA-F]{0,3})?)?\Z")
CUT_SCALAR = re.compile(r"(?:-?(?:(?:0|[1-9][0-9]*)(?:\.[0-9]*|(?:\.[0-9]+)?[eE][+-]?[0-9]*)?)?|t|tr|tru|f|fa|fal|fals|n|nu|nul)\Z")


def fault(text: str | None) -> str | None:
    """``empty``, ``truncated`` if more text could complete it, else ``malformed``; None for a JSON document.

    The text is read once, with a stack of the brackets that are open.
    """
    text = text or ""
    at, end = BLANK.match(text).end(), len(text)
    if at == end:
        return "empty"
    open_brackets, expected, may_close = [], VALUE, False
    while at < end:
        sign = text[at]
        if expected == AFTER and not open_brackets:
            return "malformed"
        if sign in "]}" and (expected == AFTER or may_close):
            if not open_brackets or open_brackets.pop() != ("[" if sign == "]" else "{"):
                return "malformed"
            at, expected, may_close = at + 1, AFTER, False
        elif expected == AFTER and sign == ",":
            at, expected = at + 1, VALUE if open_brackets[-1] == "[" else NAME
        elif expected == COLON and sign == ":":
            at, expected = at + 1, VALUE
        elif expected == VALUE and sign in "[{":
            open_brackets.append(sign)
            at, expected, may_close = at + 1, VALUE if sign == "[" else NAME, True
        elif expected in (VALUE, NAME):
            whole, cut = (STRING, CUT_STRING) if sign == '"' else (SCALAR, CUT_SCALAR)
            if expected == NAME and sign != '"':
                return "malformed"
            found = whole.match(text, at)
            if not found or found.end() < end:
                if cut.match(text, at):
                    return "truncated"
                if not found:
                    return "malformed"
            at, expected, may_close = found.end(), COLON if expected == NAME else AFTER, False
        else:
            return "malformed"
        at = BLANK.match(text, at).end()
    return "truncated" if open_brackets or expected != AFTER else None


@F.pandas_udf(StringType())
def json_fault(texts: pd.Series) -> pd.Series:
    """:func:`fault` of every text."""
    return pd.Series([fault(text) for text in texts], dtype=object)
