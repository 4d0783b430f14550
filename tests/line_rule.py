"""A plain-Python statement of the dataset line rule, used as a brute-force
check of the Spark expressions.  It scans literals by hand instead of using a
regular expression, and converts them with Python's own float parsing."""

from __future__ import annotations

import math

WS = "".join(chr(c) for c in range(0x21))
DIGITS = "0123456789"
HEX = "0123456789abcdefABCDEF"


def java_split(line: str) -> list[str]:
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts if line else [""]


def strip(field: str) -> str:
    return field.strip(WS)


def _run(text: str, i: int, chars: str) -> int:
    while i < len(text) and text[i] in chars:
        i += 1
    return i


def float_value(token: str):
    """The double a floating literal denotes, or None when it is not one."""
    body = token[1:] if token[:1] in "+-" else token
    negative = token[:1] == "-"
    if body in ("NaN", "Infinity"):
        value = math.nan if body == "NaN" else math.inf
        return -value if negative else value
    if body[-1:] in ("d", "D", "f", "F"):
        body = body[:-1]
    if body[:2] in ("0x", "0X"):
        i = _run(body, 2, HEX)
        whole = body[2:i]
        frac = ""
        if i < len(body) and body[i] == ".":
            j = _run(body, i + 1, HEX)
            frac = body[i + 1:j]
            i = j
        if not whole and not frac:
            return None
        if i >= len(body) or body[i] not in "pP":
            return None
        exp = body[i + 1:]
        exp_digits = exp[1:] if exp[:1] in "+-" else exp
        if not exp_digits or any(c not in DIGITS for c in exp_digits):
            return None
        text = f"{'-' if negative else ''}0x{whole or '0'}.{frac or '0'}p{exp}"
        return float.fromhex(text)
    i = _run(body, 0, DIGITS)
    whole = body[:i]
    frac = ""
    if i < len(body) and body[i] == ".":
        j = _run(body, i + 1, DIGITS)
        frac = body[i + 1:j]
        i = j
    if not whole and not frac:
        return None
    if i < len(body):
        if body[i] not in "eE":
            return None
        exp = body[i + 1:]
        exp_digits = exp[1:] if exp[:1] in "+-" else exp
        if not exp_digits or any(c not in DIGITS for c in exp_digits):
            return None
    return float(("-" if negative else "") + body)


def int_value(token: str):
    body = token[1:] if token[:1] in "+-" else token
    if not body or any(c not in DIGITS for c in body):
        return None
    value = int(token)
    return value if -2**31 <= value < 2**31 else None


def parse(line: str, n_features: int = 50):
    """``(id, era, data_type, features, target, reason)`` for one line."""
    fields = java_split(line)
    width = 3 + n_features
    if len(fields) < width:
        return None, None, None, None, None, "short_row"
    values = [float_value(strip(f)) for f in fields[3:width]]
    if any(v is None for v in values):
        return None, None, None, None, None, "bad_feature"
    target = None
    if len(fields) == width + 1:
        target = int_value(strip(fields[width]))
        if target is None:
            return None, None, None, None, None, "bad_target"
    return strip(fields[0]), strip(fields[1]), strip(fields[2]), values, target, None
