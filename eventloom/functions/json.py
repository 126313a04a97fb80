"""JSON expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's JSON parser also takes single quotes and NaN, which are not JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _followed_by_mark(text: Column) -> tuple[Column, Column]:
    # Parsers stop at the end of the first value. In the list [text, mark] the mark is the
    # second element only if the text is exactly one value; being the text's own hash, the
    # mark cannot occur in it.
    mark = F.xxhash64(text).cast("string")
    return F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), mark


def nothing_follows(text: Column) -> Column:
    """True when text that begins with a valid JSON value holds nothing after it."""
    listed, mark = _followed_by_mark(text)
    return F.coalesce(F.get_json_object(listed, "$[1]") == mark, F.lit(False))


def is_json(text: Column) -> Column:
    """True when the whole text is one JSON value (NULL text gives false)."""
    listed, mark = _followed_by_mark(text)
    return F.coalesce(F.get(F.from_json(listed, "array<string>", STRICT_JSON), F.lit(1)) == mark, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object (NULL text gives false)."""
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{"), F.lit(False)) & is_json(text)


def json_text_if_object(text: Column) -> Column:
    """The text when it is a JSON object, else NULL."""
    return F.when(is_json_object(text), text)


def json_in_order(text: Column) -> Column:
    """JSON text without white space and with members in name order, so that equal values are equal text.

    Text that is not JSON is returned as it is.
    """
    return F.coalesce(F.to_json(F.try_parse_json(text)), text)


def whole_number_members(text: Column) -> Column:
    """Map of the members of a JSON object whose values are whole numbers.

    Members holding text (also text made of digits), fractions, booleans, nulls or
    nested values are left out; anything that is not an object gives NULL.
    """
    values = F.from_json(text, "map<string,string>")
    typed = F.from_json(text, "map<string,variant>")
    whole = F.map_filter(values, lambda k, v: v.rlike(r"^-?\d+\z") &
                         (F.schema_of_variant(F.try_element_at(typed, k)) != "STRING"))
    as_long = F.transform_values(whole, lambda _k, v: v.try_cast("bigint"))
    return F.when(is_json_object(text), F.map_filter(as_long, lambda _k, v: v.isNotNull()))
