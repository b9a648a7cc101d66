"""JSON rules of envelopes and webhook bodies."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def compact_json(col: Column) -> Column:
    """Compact JSON text of a struct with null fields kept."""
    return F.to_json(col, {"ignoreNullFields": "false"})


def is_json_object(text: Column) -> Column:
    """True when the text is one well-formed JSON object."""
    return F.json_object_keys(text).isNotNull()


# Options under which ``from_json`` takes only what the JSON standard allows.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_single_value(text: Column) -> Column:
    """Whether nothing but white space follows the first JSON value of ``text``.

    Parsers stop after the first value.  Put into an array and into an object,
    text behind it breaks at least one of the two or becomes a second element.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    keyed = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "value string", STRICT_JSON)
    return F.coalesce((F.size(listed) == 1) & keyed["value"].isNotNull(), F.lit(False))
