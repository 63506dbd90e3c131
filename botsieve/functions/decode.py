"""Strict JSON decoding of event records, as column expressions.

A record decodes when its text is exactly one JSON object (JSON white space
around it allowed) whose required keys hold the required types:

* whole-number fields: a JSON number without a fractional part (5 or 5.0,
  also 5e2) or a string holding such a number ("5"), within signed 64 bits;
* text fields: JSON strings, kept exactly as decoded (no trimming or case change).

Keys are case-sensitive, extra keys are ignored and a repeated key keeps its
last value. Anything else fails: null, booleans, fractions such as 5.5, a
byte-order mark, text after the object, an array, truncated or empty text.

Everything runs in the JVM on Spark's variant type. ``try_parse_json`` stops
after the first value, so two more parses check the whole text: wrapped as
``[text,0]`` it must be an array of exactly two elements ending in that 0, and
wrapped as ``[text]`` it must hold exactly one element; together these hold
only when the text is a single JSON value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Event record of the bus: whole-number and text fields.
EVENT_NUMBER_FIELDS = ("unix_time", "category_id")
EVENT_TEXT_FIELDS = ("ip", "typeID")
# Partner line format: event_time is a whole number of epoch seconds.
PARTNER_NUMBER_FIELDS = ("event_time",)
PARTNER_TEXT_FIELDS = ("type", "ip", "url")

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_NUMBER_TEXT = r"\A-?(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"


def allow_duplicate_keys(df: DataFrame) -> DataFrame:
    """Let the variant parser keep the last of repeated keys (it rejects them otherwise)."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def utf8_text(binary: Column | str) -> Column:
    """Bytes decoded as UTF-8, invalid sequences replaced by U+FFFD."""
    binary = F.col(binary) if isinstance(binary, str) else binary
    return F.make_valid_utf8(binary.cast("string"))


def single_object(text: Column) -> Column:
    """The variant array [object, 0] when ``text`` is exactly one JSON value, else null."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    single = F.call_function("json_array_length", F.concat(F.lit("["), text, F.lit("]"))) == F.lit(1)
    two = ((F.try_variant_get(wrapped, "$[1]", "bigint") == F.lit(0))
           & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    return F.when(single & two, wrapped)


def _text_value(value: Column, kind: Column) -> Column:
    return F.when(kind == F.lit("STRING"), F.try_variant_get(value, "$", "string"))


def _without_fraction(number: Column) -> Column:
    """Whether a number's text stands for a whole number, judged on its digits before any rounding."""
    fraction = F.regexp_extract(number, _NUMBER_TEXT, 2)
    digits = F.concat(F.regexp_extract(number, _NUMBER_TEXT, 1), fraction)
    zeros = F.length(digits) - F.length(F.rtrim(digits, F.lit("0")))
    exponent = F.regexp_extract(number, _NUMBER_TEXT, 3)
    shift = F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("int"))
    return (zeros == F.length(digits)) | (F.length(fraction) - zeros <= shift)


def _digits(text: Column, name: str, value: Column, kind: Column) -> Column:
    """A number as written. The variant rounds numbers with an exponent or over 38 digits to a double;
    their digits are taken from the record: the last number under the key that rounds to the same double."""
    number = F.regexp_extract_all(text, F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), 1)
    double = F.try_variant_get(value, "$", "double")
    written = F.try_element_at(F.filter(number, lambda n: n.try_cast("double") == double), F.lit(-1))
    as_text = F.try_variant_get(value, "$", "string")
    return F.when(kind.isin("DOUBLE", "FLOAT"), F.coalesce(written, as_text)).otherwise(as_text)


def _whole_number(as_text: Column, kind: Column) -> Column:
    is_number = (kind.rlike(_NUMBER_TYPES) | (kind == F.lit("STRING"))) & as_text.rlike(_NUMBER_TEXT)
    return F.when(is_number & _without_fraction(as_text), as_text.try_cast("decimal(38,18)").try_cast("bigint"))


def with_decoded(df: DataFrame, text: Column, number_fields: tuple[str, ...],
                 text_fields: tuple[str, ...]) -> DataFrame:
    """Add ``ok`` and the decoded fields (all null when ``ok`` is false).

    The text is parsed once per row: each step below is its own projection, so
    the parsed variant and each field's value are computed once and reused.
    """
    allow_duplicate_keys(df)
    names = list(number_fields) + list(text_fields)
    staged = df.withColumn("_obj", single_object(text))
    staged = staged.select("*", *[F.try_variant_get("_obj", f"$[0].{n}", "variant").alias(f"_v_{n}")
                                  for n in names])
    staged = staged.select("*", *[F.schema_of_variant(f"_v_{n}").alias(f"_k_{n}") for n in names])
    staged = staged.select("*", *[_digits(text, n, F.col(f"_v_{n}"), F.col(f"_k_{n}")).alias(f"_t_{n}") for n in number_fields])
    values = [_whole_number(F.col(f"_t_{n}"), F.col(f"_k_{n}")).alias(f"_d_{n}") for n in number_fields]
    values += [_text_value(F.col(f"_v_{n}"), F.col(f"_k_{n}")).alias(f"_d_{n}") for n in text_fields]
    staged = staged.select("*", *values)
    ok = F.lit(True)
    for n in names:
        ok = ok & F.col(f"_d_{n}").isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    # The decoded row comes out of a generator: filters on ``ok`` then stay
    # above it instead of being pushed down and re-evaluating the parse.
    row = F.struct(ok.alias("ok"), *[F.when(ok, F.col(f"_d_{n}")).alias(n) for n in names])
    return staged.select(*df.columns, F.inline(F.array(row)))


def decode_events(df: DataFrame, text: Column) -> DataFrame:
    """Add ``ok`` and the four event fields (unix_time, category_id, ip, typeID)."""
    return with_decoded(df, text, EVENT_NUMBER_FIELDS, EVENT_TEXT_FIELDS)


def decode_partner_lines(df: DataFrame, text: Column) -> DataFrame:
    """Add ``ok`` and the partner fields (type, ip, url, unix_time from event_time)."""
    decoded = with_decoded(df, text, PARTNER_NUMBER_FIELDS, PARTNER_TEXT_FIELDS)
    return decoded.withColumnRenamed("event_time", "unix_time")
