"""Decode and parse record messages from the topic.

A message payload is UTF-8 JSON holding one record.  Parsing is permissive,
one message at a time, and never fails the job:

* invalid UTF-8 bytes become U+FFFD;
* a null, empty, non-JSON or non-object payload gives six null fields;
* an object followed by trailing text counts as that object;
* keys match case-sensitively and unknown keys are ignored;
* strings are kept as written; any other JSON value in a string field gives
  its JSON text;
* ``year`` and ``vote_count`` accept only 32-bit integer literals, ``rating``
  any JSON number or a bare NaN; a value that cannot be converted becomes
  null for that field alone.

``corrupt`` marks every message where any of this went wrong.  All of it runs
inside the JVM (``from_json``); no Python touches a payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from reelflow.schema import RECORD_FIELDS, RECORD_SCHEMA

_CORRUPT = "_corrupt_record"

_TYPED_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField(_CORRUPT, T.StringType())])
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, **_STRICT}

#: A rating given as a bare NaN, which JSON does not have but producers send.
#: Inside a string value the quotes around the key would be escaped.
_BARE_NAN = r'("rating"\s*:\s*)NaN(?=\s*[,}])'

#: A JSON value other than an object or array, at the start of a payload.
_SCALAR = r'^[ \t\r\n]*(?:null|true|false|-?\d|"(?:[^"\\]|\\.)*")'


def payload_text(value: Column | str = "value") -> Column:
    """The payload as text; invalid UTF-8 sequences become U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def parse_payload(text: Column) -> Column:
    """Struct of the six typed fields plus ``corrupt``.

    For whole tables prefer ``parse_messages``, which parses each payload
    once however many later expressions use the fields.
    """
    return _record_struct(_typed(text), text)


def _plain(text: Column) -> Column:
    """The payload with a null where its rating is a bare NaN."""
    return F.when(text.contains("NaN"), F.regexp_replace(text, _BARE_NAN, "$1null")).otherwise(text)


def _typed(text: Column) -> Column:
    return F.from_json(_plain(text), _TYPED_SCHEMA, _JSON_OPTIONS)


def _as_written(field: str, value: Column, text: Column) -> Column:
    """The reader gives a number in a string field in its own notation, such as 100000.0
    for 1e5.  Values that begin like a number are looked up in the payload."""
    written = F.regexp_extract(text, rf'"{field}"\s*:\s*(-?\d[-+.\deE]*)', 1)
    return F.when((value >= "-") & (value < ":") & (written != ""), written).otherwise(value)


def _record_struct(typed: Column, text: Column) -> Column:
    fields = {f: typed[f] for f in RECORD_FIELDS}
    for name in ("title", "image", "plot"):
        fields[name] = _as_written(name, typed[name], text)
    bare_nan = typed.isNotNull() & text.contains("NaN") & text.rlike(_BARE_NAN) & typed[_CORRUPT].isNull()
    fields["rating"] = F.coalesce(typed["rating"], F.when(bare_nan, F.lit(float("nan"))))
    corrupt = typed.isNull() | typed[_CORRUPT].isNotNull()
    return F.struct(*[value.alias(f) for f, value in fields.items()], corrupt.alias("corrupt"))


def payload_fields(text: Column) -> Column:
    """Every top-level key of an object payload with its raw text value.

    Null when the payload is not a JSON object.  Duplicate keys are kept, a
    JSON null value maps to null, and so does a bare NaN as the rating.
    """
    return F.from_json(_plain(text), T.MapType(T.StringType(), T.StringType()), _STRICT)


def parse_messages(messages: DataFrame, keep: tuple[str, ...] = ("topic", "msg_partition", "msg_offset", "msg_time")) -> DataFrame:
    """One row per message: the ``keep`` columns, the six fields and ``corrupt``.

    The payload is parsed once into a struct column and its fields are
    expanded by a one-row ``inline`` generator.  The generator keeps the
    optimizer from pushing later filters on the fields below it, where every
    field reference would be replaced by its own copy of the parse.
    """
    text = payload_text("value")
    staged = messages.select(*keep, _typed(text).alias("_typed"), text.alias("_text"))
    record = _record_struct(F.col("_typed"), F.col("_text"))
    return staged.select(*keep, F.inline(F.array(record)))


def malformed_reason(value: Column | str = "value", corrupt: Column | None = None) -> Column:
    """Why a payload is not a well-formed record, or null when it is.

    The first that applies: 'empty' (null or zero bytes), 'bad_json' (no
    complete JSON value at the start), 'not_object' (JSON, but not an
    object), 'bad_field' (an object with a field that cannot be converted).
    ``corrupt`` is the flag of a payload that is parsed already.
    """
    v = F.col(value) if isinstance(value, str) else value
    text = payload_text(v)
    is_array = F.from_json(text, "array<string>", _STRICT).isNotNull() & text.rlike(r"^[ \t\r\n]*\[")
    reason = (
        F.when(v.isNull() | (F.octet_length(v) == 0), F.lit("empty"))
        .when(payload_fields(text).isNotNull(), F.lit("bad_field"))
        .when(text.rlike(_SCALAR) | is_array, F.lit("not_object"))
        .otherwise(F.lit("bad_json"))
    )
    return F.when(parse_payload(text)["corrupt"] if corrupt is None else corrupt, reason)
