"""Reading fields out of extended-JSON documents as typed Spark columns.

Every helper returns a ``Column`` built from JVM-side expressions (``parse_json``,
``variant_get``, ``to_timestamp``), so a projection of a whole table stays inside
whole-stage code generation; no Python runs per row.

The exports come from a document store and use its extended-JSON spellings:

* dates      ``{"$date": "2026-01-31T15:00:00.000Z"}``, ``{"$date": "...+09:00"}``,
             ``{"$date": <epoch ms>}`` or ``{"$date": {"$numberLong": "<ms>"}}``
* 64-bit ints ``{"$numberLong": "4900000000001"}``
* binary ids ``{"$binary": {"base64": "...", "subType": "04"}}``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted ISO-8601 layout of a ``$date`` text: seconds, optional fraction of
# 1-9 digits, then ``Z`` or a ``+hh:mm`` offset.
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
# A text ``$date`` that already names its zone ends with ``Z`` or an offset.
ZONED_SUFFIX = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"

# Names of the written forms of a ``$date``.
FORM_ISO_UTC = "iso_utc"
FORM_ISO_OFFSET = "iso_offset"
FORM_EPOCH_MS = "epoch_ms"
FORM_NUMBER_LONG = "number_long"
FORM_ABSENT = "absent"


def document(raw: Column | str) -> Column:
    """Parse one JSON text into a variant. Malformed text raises (strict load)."""
    return F.parse_json(_col(raw))


def _path(*keys: str) -> str:
    return "$" + "".join(f"['{k}']" for k in keys)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field(doc: Column | str, name: str, spark_type: str, *nested: str) -> Column:
    """A top-level or nested key cast to ``spark_type``.

    Keys are case-sensitive; a missing key or a JSON null gives NULL. The cast is
    strict: text that cannot become the type raises instead of turning into NULL.
    """
    return F.variant_get(_col(doc), _path(name, *nested), spark_type)


def integer(doc: Column | str, name: str, *nested: str) -> Column:
    """A 64-bit integer from a number or numeric text.

    Fractions round half away from zero: the value passes through
    ``decimal(38,0)``, whose cast rounds HALF_UP, instead of a direct ``bigint``
    cast, which would truncate.
    """
    return F.variant_get(_col(doc), _path(name, *nested), "decimal(38,0)").cast("bigint")


def number_long(doc: Column | str, name: str) -> Column:
    """``{"$numberLong": "..."}`` as a 64-bit integer."""
    return F.variant_get(_col(doc), _path(name, "$numberLong"), "bigint")


def binary_id(doc: Column | str, name: str = "_id") -> Column:
    """``{"$binary": {"base64": ...}}`` kept as its base64 text (never decoded)."""
    return F.variant_get(_col(doc), _path(name, "$binary", "base64"), "string")


def _date_value(doc: Column | str, name: str) -> tuple[Column, Column]:
    inner = F.try_variant_get(_col(doc), _path(name, "$date"), "variant")
    kind = F.schema_of_variant(inner)
    return inner, kind


def extended_date(doc: Column | str, name: str) -> Column:
    """The instant held by ``<name>.$date`` as a ``timestamp`` (an absolute instant).

    ISO text honours its offset (text without one is read as UTC), numbers are
    epoch milliseconds, and ``{"$numberLong": ms}`` is unwrapped first. The
    result never depends on the session time zone.
    """
    inner, kind = _date_value(doc, name)
    text = F.variant_get(inner, "$", "string")
    zoned = F.when(text.rlike(ZONED_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return (
        F.when(kind == "STRING", F.to_timestamp(zoned, ISO_INSTANT_PATTERN))
        .when(kind.startswith("OBJECT"), F.timestamp_millis(F.variant_get(inner, "$['$numberLong']", "bigint")))
        .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"),
              F.timestamp_millis(F.variant_get(inner, "$", "decimal(38,0)").cast("bigint")))
    )


def document_instant(raw: Column | str, name: str) -> Column:
    """The instant in a date field, read from the document's text rather than from its parsed form.

    Gives what :func:`extended_date` gives; each serves as a check on the other.
    """
    text = F.get_json_object(_col(raw), f"$['{name}']['$date']")
    millis = F.coalesce(F.get_json_object(text, "$['$numberLong']"), F.when(text.rlike(r"^-?[0-9.]+([eE][+-]?[0-9]+)?$"), text))
    zoned = F.when(text.rlike(ZONED_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(millis.isNotNull(), F.timestamp_millis(millis.cast("decimal(38,0)").cast("bigint"))) \
        .otherwise(zoned.cast("timestamp"))


def extended_date_form(doc: Column | str, name: str) -> Column:
    """How ``<name>.$date`` is written: iso_utc, iso_offset, epoch_ms, number_long or absent."""
    inner, kind = _date_value(doc, name)
    text = F.variant_get(inner, "$", "string")
    return (
        F.when(kind == "STRING",
               F.when(text.endswith("Z"), F.lit(FORM_ISO_UTC)).otherwise(F.lit(FORM_ISO_OFFSET)))
        .when(kind.startswith("OBJECT"), F.lit(FORM_NUMBER_LONG))
        .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"),
              F.lit(FORM_EPOCH_MS))
        .otherwise(F.lit(FORM_ABSENT))
    )


def is_blank(raw: Column | str) -> Column:
    """True for an empty or whitespace-only line."""
    return _col(raw).rlike(r"^\s*$")


def is_one_object(raw: Column | str) -> Column:
    """True when the text is exactly one JSON object (whitespace around it allowed).

    Spark's JSON parsers stop after the first value and ignore what follows, so
    the line is parsed twice, wrapped once as an array element and once as an
    object member: any trailing text breaks at least one of the two (or turns
    the array into more than one element).
    ``try_parse_json`` also rejects a key repeated within one object.
    """
    r = _col(raw)
    return F.coalesce(
        r.rlike(r"^[ \t\r\n]*\{")
        & (F.json_array_length(F.concat(F.lit("["), r, F.lit("]"))) == 1)
        & F.try_parse_json(F.concat(F.lit('{"x":'), r, F.lit("}"))).isNotNull(),
        F.lit(False),
    )
