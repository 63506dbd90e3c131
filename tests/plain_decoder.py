"""A plain-Python decoder with the same rules as the Spark one, used as a brute-force check."""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

NUMBER_TEXT = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def _reject(name):
    raise ValueError(name)


def _whole(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, str):
        if not NUMBER_TEXT.fullmatch(value):
            return None
        try:
            value = Decimal(value)
        except InvalidOperation:
            return None
    if isinstance(value, int):
        number = Decimal(value)
    elif isinstance(value, Decimal):
        number = value
    else:
        return None
    if number != number.to_integral_value():
        return None
    n = int(number)
    return n if LONG_MIN <= n <= LONG_MAX else None


def decode(text, number_fields, text_fields):
    """The decoded fields as a dict, or None when the text does not decode."""
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_float=Decimal, parse_constant=_reject)
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in number_fields:
        n = _whole(obj.get(f))
        if n is None:
            return None
        out[f] = n
    for f in text_fields:
        v = obj.get(f)
        if not isinstance(v, str):
            return None
        out[f] = v
    return out
