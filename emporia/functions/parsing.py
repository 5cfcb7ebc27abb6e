"""Typing helpers for JSON log bodies and change-feed row images."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"

# A flat JSON object, as most log bodies are: nothing nested, no escapes and no exponents.
# Repeats never give back what they took, so a match takes one pass and no stack.
_GAP = r"[ \t\r\n]*+"
_STRING = r'[^"\\\x00-\x1F]*+'
_NUMBER = r"-?+(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,17}+)?+"
_FLAT_MEMBER = rf'"({_STRING})"{_GAP}:{_GAP}(?:"{_STRING}"|{_NUMBER}|true|false|null)'  # group 1 is its name
_FLAT_OBJECT = rf"^{_GAP}\{{{_GAP}(?:{_FLAT_MEMBER}{_GAP}(?:,{_GAP}{_FLAT_MEMBER}{_GAP})*+)?+\}}{_GAP}\z"
# Parsers limit the length of names and texts; longer bodies are left to them.
_FLAT_BYTES = 32_768


def is_flat_object(body: Column) -> Column:
    """True when the text is a JSON object without nesting, escapes or exponents, found without parsing it."""
    return F.coalesce((F.octet_length(body) <= F.lit(_FLAT_BYTES)) & body.rlike(_FLAT_OBJECT), F.lit(False))


def member_names(body: Column, flat: Column) -> Column:
    """The names of a JSON object's members in order, repeats kept; ``flat`` as by :func:`is_flat_object`."""
    return F.when(flat, F.regexp_extract_all(body, F.lit(_FLAT_MEMBER), F.lit(1))).otherwise(F.json_object_keys(body))


def is_json_object(body: Column) -> Column:
    """True when the whole text is one JSON object.

    Spark's parsers stop after the first value, so text behind it shows only
    where the body stands inside something else. It must fit both as the only
    element of a list and as a member: no text but one value does. Flat
    objects, the usual case, are told by a pattern at a fraction of the time.
    """
    element = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"r":'), body, F.lit("}")))
    parsed = element.isNotNull() & F.schema_of_variant(F.try_variant_get(member, "$.r", "variant")).startswith("OBJECT")
    return F.when(is_flat_object(body), F.lit(True)).otherwise(F.coalesce(parsed, F.lit(False)))


def stamp_receive_time(body: Column, received_millis: Column, keys: Column | None = None, flat: Column | None = None) -> Column:
    """The body object with any client ``ts`` dropped and ``ts`` set to the receive time, a JSON number.

    The result is one line. Other members keep their values as they are, long
    numbers included. Only a body that has a ``ts`` or names a member twice is
    put together anew; of repeated names the last value stays. ``keys`` can
    hold the body's member names if they are known already, and ``flat``
    whether it is a flat object.
    """
    flat = is_flat_object(body) if flat is None else flat
    body = F.translate(body, "\r\n", "  ")  # between members only: JSON texts have no raw line breaks
    keys, stamp = F.json_object_keys(body) if keys is None else keys, received_millis.cast("string")
    distinct = F.size(keys) == F.size(F.array_distinct(keys))
    as_is = ~F.array_contains(keys, "ts") & distinct
    opened = F.concat(F.lit('{"ts":'), stamp, F.when(F.size(keys) > 0, ",").otherwise(""))
    members = F.try_variant_get(F.try_parse_json(_numbers_to_text(body)), "$", "map<string,variant>")
    kept = F.map_filter(members, lambda k, v: k != F.lit("ts"))
    others = F.filter(F.regexp_extract_all(body, F.lit(_FLAT_MEMBER), F.lit(0)), lambda m: ~m.startswith('"ts"'))
    restamped = F.concat(F.lit("{"), F.array_join(F.array_append(F.array_sort(others), F.concat(F.lit('"ts":'), stamp)), ","), F.lit("}"))
    return (F.when(as_is, F.concat(opened, F.regexp_replace(body, r"^\s*\{", "")))
            .when(flat & distinct, restamped)
            .otherwise(_text_to_numbers(F.to_json(F.map_concat(kept, F.create_map(F.lit("ts"), F.parse_json(stamp)))))))


# Stand for an escaped backslash and an escaped quote while only quotes around strings may be seen.
_BACKSLASH, _QUOTE = "\x01\x01", "\x01\x02"


def _hide_escapes(json: Column) -> Column:
    return F.replace(F.replace(json, F.lit("\\\\"), F.lit(_BACKSLASH)), F.lit('\\"'), F.lit(_QUOTE))


def _show_escapes(json: Column) -> Column:
    return F.replace(F.replace(json, F.lit(_QUOTE), F.lit('\\"')), F.lit(_BACKSLASH), F.lit("\\\\"))


def _numbers_to_text(json: Column) -> Column:
    """Each number as a string behind a ``#``, so that parsing keeps its digits; strings with a ``#`` in front get one more."""
    parts = F.split(_hide_escapes(json), '"')  # every second part is inside a string
    return _show_escapes(F.array_join(F.transform(parts, lambda part, i: F.when(
        i % 2 == 0, F.regexp_replace(part, "-?[0-9][0-9.eE+-]*", '"#$0"')).otherwise(F.regexp_replace(part, "^#", "##"))), '"'))


def _text_to_numbers(json: Column) -> Column:
    """The opposite of :func:`_numbers_to_text`."""
    numbers = F.regexp_replace(_hide_escapes(json), '"#(-?[0-9][^"]*)"', "$1")
    return _show_escapes(F.replace(numbers, F.lit('"##'), F.lit('"#')))


def plain_decimal(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """A plain decimal number text as DECIMAL; null when empty or not a plain number."""
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(f"decimal({precision},{scale})"))


def whole_number(text: Column) -> Column:
    """A whole-number text as BIGINT; null when it is not one."""
    return F.when(text.rlike(_WHOLE_NUMBER), text.try_cast("bigint"))


def after_map(image: Column) -> Column:
    """A change-feed row image (list of name/value pairs) as a map; the last repeat wins.

    Elements that are null or have a null name are skipped; a null image gives
    an empty map. Nearly all images name each column once and become a map as
    they are; only others are searched for repeats, name by name.
    """
    names = F.array_compact(image["name"])
    pairs = F.filter(F.coalesce(image, F.array()), lambda x: x.isNotNull() & x["name"].isNotNull())
    last = F.filter(pairs, lambda x, i: i == F.size(pairs) - F.array_position(F.reverse(names), x["name"]))
    plain = image.isNotNull() & (F.size(F.array_distinct(names)) == F.size(image))
    return (F.when(plain, F.map_from_arrays(image["name"], image["value"]))
            .otherwise(F.map_from_entries(F.transform(last, lambda x: F.struct(x["name"].alias("k"), x["value"].alias("v"))))))
