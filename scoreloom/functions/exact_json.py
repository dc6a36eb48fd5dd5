"""Pure-Python JSON minifier with no size or depth limit, for the few values that Spark would reject or alter.

Anything Spark can parse is serialized exactly as Spark would, so the output does not depend on the parser used.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from decimal import Decimal

# These patterns behave identically in Python and Java.
STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"

# Matches the start of a number that may not fit a 38-digit decimal or a double. Such numbers are preserved verbatim.
WIDE_NUMBER_PATTERN = (
    r"-?(?:[0-9.]{39}|[0-9.]{19,}+[eE]|[0-9.]++[eE][-+]?0*+[1-9][0-9]{2})"
)

_TOKEN_PATTERN = re.compile(rf"{STRING}|{NUMBER_PATTERN}|true|false|null|[^ \t\r\n]")
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


def compact(text: str) -> str | None:
    """Minify JSON and sort its keys by code point. Return None unless `text` is exactly one JSON value."""
    tokens = (match[0] for match in _TOKEN_PATTERN.finditer(text))
    try:
        value = _read(tokens)
    except (StopIteration, ValueError):
        return None
    return None if next(tokens, None) else value


def _read(tokens: Iterator[str]) -> str:
    """Parse and minify one value, tracking open containers on an explicit stack to avoid the recursion limit."""
    closing_bracket = None
    items = {}
    key = None
    stack = []
    token = next(tokens)
    while True:
        if closing_bracket == "}":
            key = _decode_string(token)
            colon = next(tokens)
            token = next(tokens)
            if colon != ":":
                raise ValueError(colon)
        else:
            key = len(items)
        if token not in _CLOSING_BRACKETS:
            value = _normalize_scalar(token)
        elif (next_token := next(tokens)) == _CLOSING_BRACKETS[token]:
            value = token + next_token
        else:
            stack.append((closing_bracket, items, key))
            closing_bracket = _CLOSING_BRACKETS[token]
            items = {}
            token = next_token
            continue
        while closing_bracket and (token := next(tokens)) == closing_bracket:
            value = _serialize_container(closing_bracket, items | {key: value})
            closing_bracket, items, key = stack.pop()
        if not closing_bracket:
            return value
        if token != ",":
            raise ValueError(token)
        items[key], token = value, next(tokens)


def _serialize_container(closing_bracket: str, items: dict) -> str:
    if closing_bracket == "]":
        return f"[{','.join(items.values())}]"
    return (
        "{"
        + ",".join(
            f"{_quote_string(key)}:{value}" for key, value in sorted(items.items())
        )
        + "}"
    )


def _normalize_scalar(token: str) -> str:
    if token in ("true", "false", "null") or re.match(WIDE_NUMBER_PATTERN, token):
        return token
    if not re.fullmatch(NUMBER_PATTERN, token):
        return _quote_string(_decode_string(token))
    has_exponent = "e" in token.lower()
    number = Decimal(repr(float(token)) if has_exponent else token)
    if has_exponent and number and not -3 <= number.adjusted() < 7:
        mantissa = f"{number.normalize():E}".partition("E")[0]
        return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{number.adjusted()}"
    fixed_point = f"{number:zf}"
    return fixed_point.rstrip("0").rstrip(".") if "." in fixed_point else fixed_point


def _decode_string(token: str) -> str:
    if not token.startswith('"'):
        raise ValueError(token)
    return json.loads(token).encode(errors="replace").decode()


def _quote_string(value: str) -> str:
    escaped = json.dumps(value, ensure_ascii=False)
    return re.sub(
        r"\\(?:u(....)|.)",
        lambda match: f"\\u{match[1].upper()}" if match[1] else match[0],
        escaped,
    )
