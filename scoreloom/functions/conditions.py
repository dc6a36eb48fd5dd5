"""Filter conditions in Spark SQL, extended with the JSON accessor shorthand used by stored flows.

`data->>'name'` and `meta->>'name'` extract a top-level field as text. Other JSON operators are rejected, as are
`::` casts whose semantics differ between Spark and the databases this syntax comes from.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.errors import ParseException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from scoreloom.functions import variants
from scoreloom.functions.payloads import Payload

_TOKEN_PATTERN = re.compile(
    r"""
    '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*"
    | \b(?P<root>data|meta) \s* ->> \s* '(?P<name>(?:[^']|'')*)'
    | (?P<refused> \b(?:data|meta)\s*(?:->|\?) | ->> | \#> | @> | ::\s*(?:numeric|decimal|float)\b(?!\s*\() )
    """,
    re.IGNORECASE | re.VERBOSE,
)


def expand_json_accessors(
    condition: str, roots: Mapping[str, Payload]
) -> tuple[str, dict[str, Column]]:
    """Rewrite the condition as plain Spark SQL and return it with the generated columns it references."""
    columns: dict[str, Column] = {}

    def rewrite_token(match: re.Match) -> str:
        if match["refused"]:
            raise ValueError(
                f"{match[0]!r} is not supported in a condition; write Spark SQL, such as "
                "try_variant_get(data, '$.a.b', 'double') or a cast to decimal(38, 9)"
            )
        if not match["root"]:
            return match[0]
        member = roots[match["root"].lower()].member(match["name"].replace("''", "'"))
        is_scalar = isinstance(member.dtype, (AtomicType, VariantType))
        name = f"_operand_{len(columns)}"
        columns[name] = member.value.cast("string") if is_scalar else member.json()
        if isinstance(member.dtype, VariantType):
            columns[name] = F.replace(
                variants.restore_numbers(columns[name]), F.lit(variants.NUMBER_SENTINEL)
            )
        return name

    return _TOKEN_PATTERN.sub(rewrite_token, condition), columns


def check_syntax(spark: SparkSession, condition: str) -> None:
    """Raise ValueError if a condition is malformed. Names cannot be resolved until the input schema is known."""
    sql, _ = expand_json_accessors(
        condition, {name: Payload(F.col(name)) for name in ("data", "meta")}
    )
    try:
        spark._jsparkSession.sessionState().sqlParser().parseExpression(sql)
    except ParseException as error:
        raise ValueError(f"The condition {condition!r} is malformed") from error
