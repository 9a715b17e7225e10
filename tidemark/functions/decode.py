"""Column functions that turn raw message payloads into typed event fields.

Decoding is schema driven: the job declares a ``StructType`` (or DDL text) and
every payload is parsed once with ``from_json`` into one VARIANT per declared
field. The variant keeps the JSON type of each value, so the typing rules are
exact and independent of what Jackson would coerce:

* STRING fields take a JSON string as is and a JSON number as its literal text;
  booleans, arrays and objects give null.
* Integral fields take JSON integers only (quoted digits and decimals give null).
* FLOAT / DOUBLE / DECIMAL fields take JSON numbers only (never text).
* Fields named as event times hold epoch milliseconds on the wire and become
  timestamps; values outside years 1 to 9999 give null instead of an error.

A payload is *bad* when it is null, empty, not valid JSON or not a JSON object;
then every field is null. Everything stays inside Spark expressions (no UDFs).
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Epoch-millisecond bounds of years 1 to 9999 (0001-01-01T00:00:00Z and
# 9999-12-31T23:59:59.999Z); values outside become null rather than failing.
MIN_EPOCH_MILLIS = -62135596800000
MAX_EPOCH_MILLIS = 253402300799999

# Variant type names of JSON integers.
INTEGER_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Event time as ISO text with a numeric UTC offset, e.g. 2015-12-28T07:40:31+0000.
OFFSET_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssZ"
OFFSET_TIME_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}$"

# The event model of the topic: what every profiling job declares by default.
EVENT_SCHEMA_DDL = "id STRING, timeField BIGINT, amount FLOAT, country STRING"
EVENT_TIME_FIELD = "timeField"
# Names, unlike ids, are never numbers.
TEXT_ONLY_FIELDS = ("country",)


def as_schema(schema: T.StructType | str) -> T.StructType:
    """Accept a ``StructType`` or DDL text such as ``"id STRING, n BIGINT"``."""
    if isinstance(schema, T.StructType):
        return schema
    parsed = T.StructType.fromDDL(schema)
    if not isinstance(parsed, T.StructType):
        raise ValueError(f"not a struct schema: {schema!r}")
    return parsed


def payload_text(value: Column) -> Column:
    """Message bytes as UTF-8 text (the envelope's other columns are dropped)."""
    return value.cast("string")


# Field of the element that marks the end of a payload.
END_MARK = "_end"


def _parse_marked(text: Column, schema: T.StructType) -> Column:
    """The text and an end mark parsed as the elements of one array.

    The mark holds a hash of the text, which no text can hold itself: whatever
    stands around the object shifts the mark, adds elements or breaks the array.
    """
    element = T.StructType([T.StructField(f.name, T.VariantType(), True) for f in schema.fields if f.name != END_MARK])
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(',{"' + END_MARK + '":"'), F.xxhash64(text), F.lit('"}]')),
        T.ArrayType(element.add(END_MARK, T.VariantType())),
        {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )


def _marked_object(parsed: Column, text: Column) -> Column:
    """The first of exactly two elements if the second is the text's own end mark, else null."""
    mark = F.try_variant_get(F.get(parsed, F.lit(1)).getField(END_MARK), "$", "string")
    return F.when((F.size(parsed) == 2) & (mark == F.xxhash64(text).cast("string")), F.get(parsed, F.lit(0)))


def is_bad_payload(text: Column, parsed: Column) -> Column:
    """True for null, empty, invalid or non-object payloads."""
    return text.isNull() | (text == F.lit("")) | parsed.isNull()


def json_number_literal(text: Column, name: str, value: Column) -> Column:
    """Literal text of the number ``value`` that a JSON object stores under key ``name``.

    The key must open an object member (follow ``{`` or ``,``), so text inside
    string values, where quotes are escaped, never matches. Objects inside the
    object may use the same key; of all its numbers, the first that equals
    ``value`` counts. Only consulted where the parsed number has lost its spelling.
    """
    pattern = r'[{,]\s*"\Q' + name + r'\E"\s*:\s*(-?[0-9][0-9.eE+-]*)'
    number = value.cast("double")
    spelled = F.filter(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), lambda x: x.try_cast("double") == number)
    return F.get(spelled, F.lit(0))


def variant_kind(v: Column) -> Column:
    """The JSON type of a variant as Spark names it (``BIGINT``, ``STRING``...)."""
    return F.schema_of_variant(v)


def typed_candidate(v: Column, kind: Column, dtype: T.DataType, literal: Column | None = None) -> Column:
    """The field's value in ``dtype`` when its JSON type fits, else null.

    ``kind`` is the variant's type name, computed once per field by the caller.
    Floating values still need ``finish_value`` (NaN and infinities are no
    JSON numbers).
    """
    is_int = kind.isin(*INTEGER_VARIANT_TYPES)
    is_number = is_int | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    if isinstance(dtype, T.StringType):
        as_text = F.try_variant_get(v, "$", "string")
        # Of the integers only zero has two spellings: 0 and -0.
        number_text = as_text if literal is None else F.when(is_int & (as_text != "0"), as_text).otherwise(literal)
        return F.when(kind == "STRING", as_text).when(is_number, number_text)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.when(is_int, F.try_variant_get(v, "$", dtype.simpleString()))
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.when(is_number, F.try_variant_get(v, "$", dtype.simpleString()))
    if isinstance(dtype, T.BooleanType):
        return F.when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
    if isinstance(dtype, T.TimestampType):
        return F.when(is_int, F.try_variant_get(v, "$", "bigint"))
    if isinstance(dtype, T.VariantType):
        return v
    return F.try_variant_get(v, "$", dtype.simpleString())


def finish_value(raw: Column, dtype: T.DataType) -> Column:
    """Last checks on a candidate: finite floats; integral timestamps from epoch ms."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(raw) & (F.abs(raw) != F.lit(float("inf")).cast(dtype)), raw)
    if isinstance(dtype, T.TimestampType):
        return epoch_millis_to_timestamp(raw)
    return raw


def epoch_millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to TIMESTAMP; out-of-range values give null, not errors."""
    in_range = ms.between(F.lit(MIN_EPOCH_MILLIS), F.lit(MAX_EPOCH_MILLIS))
    return F.when(in_range, F.timestamp_millis(ms))


def offset_text_to_date(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+hhmm`` text to the UTC calendar date of that instant.

    Any other text (quoted epochs included) gives null, never today's date.
    """
    well_formed = text.rlike(OFFSET_TIME_REGEX)
    instant = F.try_to_timestamp(text, F.lit(OFFSET_TIME_PATTERN))
    return F.when(well_formed, utc_date(instant))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def parse_once(df: DataFrame, schema: T.StructType, keep: list[str]) -> DataFrame:
    """``keep``, ``_text`` and ``_json``: the payload parsed exactly once per row.

    ``_json`` has one VARIANT per declared field and is null unless the text is
    exactly one JSON object. The parse is emitted by a one-row generator. Later filters on decoded
    fields (a ``bad`` check, a window's not-null check) then stay above it;
    pushed below a plain projection, each would inline and re-run the parse.
    Filters on the ``keep`` columns still reach the scan.
    """
    parsed = F.struct(_parse_marked(F.col("_text"), schema).alias("_parsed"))
    rows = df.select(*keep, "_text", F.inline(F.array(parsed)))
    return rows.select(*keep, "_text", _marked_object(F.col("_parsed"), F.col("_text")).alias("_json"))


def decode_payloads(
    df: DataFrame,
    schema: T.StructType | str = EVENT_SCHEMA_DDL,
    *,
    value_col: str = "value",
    time_fields: Iterable[str] = (EVENT_TIME_FIELD,),
    keep: Iterable[str] = (),
    bad_col: str = "bad",
    raw_col: str | None = None,
    text_only: Iterable[str] = TEXT_ONLY_FIELDS,
) -> DataFrame:
    """Decode a column of JSON payloads (bytes or text) into typed columns.

    Output: ``keep`` columns, one column per schema field (event-time fields
    as TIMESTAMP), the ``bad`` flag and, if ``raw_col`` is given, the raw text.
    STRING fields in ``text_only`` take no numbers.

    The work is staged so every per-field step runs once per row: one JSON
    parse into variants, then each field's JSON type, then its typed value,
    then the final checks.
    """
    schema = as_schema(schema)
    time_fields = set(time_fields)
    text_only = set(text_only)
    keep = list(keep)
    src = df.schema[value_col].dataType
    text = payload_text(F.col(value_col)) if isinstance(src, T.BinaryType) else F.col(value_col)
    fields = list(schema.fields)
    targets = []
    for f in fields:
        dtype = f.dataType
        if f.name in time_fields and not isinstance(dtype, T.TimestampType):
            if not isinstance(dtype, (T.LongType, T.IntegerType)):
                raise ValueError(f"event-time field {f.name} must be integral epoch millis")
            dtype = T.TimestampType()
        targets.append(dtype)
    slots = [f"_f{i}" for i in range(len(fields))]

    parsed = parse_once(df.select(*keep, text.alias("_text")), schema, keep)
    typed_kinds = parsed.select(
        *keep,
        "_text",
        "_json",
        is_bad_payload(F.col("_text"), F.col("_json")).alias("_bad"),
        *[variant_kind(F.col("_json").getField(f.name)).alias(f"{s}k") for f, s in zip(fields, slots)],
    )
    candidates = typed_kinds.select(
        *keep,
        "_text",
        "_bad",
        *[
            F.when(
                ~F.col("_bad") & ((F.col(f"{s}k") == "STRING") if f.name in text_only else F.lit(True)),
                typed_candidate(
                    F.col("_json").getField(f.name),
                    F.col(f"{s}k"),
                    dtype,
                    json_number_literal(F.col("_text"), f.name, F.try_variant_get(F.col("_json").getField(f.name), "$", "double")),
                ),
            ).alias(s)
            for f, s, dtype in zip(fields, slots, targets)
        ],
    )
    extra = [F.col("_text").alias(raw_col)] if raw_col else []
    return candidates.select(
        *keep,
        *[finish_value(F.col(s), dtype).alias(f.name) for f, s, dtype in zip(fields, slots, targets)],
        F.col("_bad").alias(bad_col),
        *extra,
    )
