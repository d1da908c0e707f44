"""Semi-structured gateway payloads.

Payloads arrive as JSON text. They are parsed once into a ``VARIANT`` value; fields are then
read by path. Text that is not one valid JSON value, or that holds an object with a repeated
key, does not parse and gives NULL instead of failing the job.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_payload(text: Column | str) -> Column:
    """JSON text to a ``VARIANT``; NULL when the text is not exactly one JSON value.

    The parser stops after the first value, whatever follows. The text is therefore parsed as the
    first of two elements, its own hash being the second: if that is found in its place, the text
    was one value. Each text is parsed once.
    """
    text = F.col(text) if isinstance(text, str) else text
    mark = F.hex(F.xxhash64(text))
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    value = lambda r: F.when(F.try_variant_get(r.both, "$[1]", "string") == r.mark, F.try_variant_get(r.both, "$[0]", "variant"))
    return F.transform(F.array(F.struct(both.alias("both"), mark.alias("mark"))), value)[0]


def payload_text(payload: Column | str, path: str) -> Column:
    """The value at ``path`` (e.g. ``$.card.bin``) as text; keys are case-sensitive."""
    v = F.col(payload) if isinstance(payload, str) else payload
    return F.try_variant_get(v, path, "string")


def mask_members(payload: Column | str, key: str, mask: str = "***") -> Column:
    """The payload with every non-null member of the object at top-level ``key`` replaced by ``mask``.

    A value there that is neither an object nor null becomes ``mask`` itself. Everything else,
    and a payload without the key, stays as it is.
    """
    v = F.col(payload) if isinstance(payload, str) else payload
    members = lambda value: F.try_variant_get(value, "$", "map<string,variant>")
    hidden = lambda value: F.when(F.is_variant_null(value), value).otherwise(F.parse_json(F.lit(json.dumps(mask))))
    inside = members(v)[key]
    masked = F.when(
        members(inside).isNotNull(), F.to_variant_object(F.transform_values(members(inside), lambda _, m: hidden(m)))
    ).otherwise(hidden(inside))
    whole = F.transform_values(members(v), lambda k, value: F.when(k == key, masked).otherwise(value))
    return F.when(inside.isNull(), v).otherwise(F.to_variant_object(whole))


def payload_decimal(payload: Column | str, path: str, precision: int = 18, scale: int = 2) -> Column:
    """The value at ``path`` as a decimal.

    A JSON number or a numeric string converts with rounding half up; anything else (text
    such as ``"x"``, booleans, objects, JSON null) gives NULL.
    """
    return payload_field(payload, path, f"decimal({precision},{scale})")


def payload_field(payload: Column | str, path: str, data_type: str = "string") -> Column:
    """The value at ``path`` as ``data_type``; NULL when absent or not convertible.

    Text is read as written; any other type converts from the value's text, so a number and
    a numeric string convert alike (decimals round half up).
    """
    text = payload_text(payload, path)
    return text if data_type == "string" else text.try_cast(data_type)
