"""Strict JSON parsing and canonical JSON serialization."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from hearthbook.functions.columns import as_column
from hearthbook.schemas import BOOLEAN, STRING, make_struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Characters that have a two-character escape sequence in JSON.
_SHORT_ESCAPES = {
    '"': '"',
    "\\": "\\",
    "\b": "b",
    "\f": "f",
    "\n": "n",
    "\r": "r",
    "\t": "t",
}

RAW_NUMBER_SUFFIX = "AsWritten"


def parse_json_strict(text: Column | str, schema: DataType) -> Column:
    """Parse `text` as JSON, returning null unless the entire string is one well-formed JSON value.

    `from_json` alone would return a partial result for malformed input. Fields that do not match `schema` are null.
    Valid documents are parsed once; a second parse only runs to distinguish schema mismatches from malformed JSON.
    """

    def extract_value(envelope: Column) -> Column:
        is_valid = _is_complete_envelope(envelope) & (
            F.isnull(envelope["misfit"]) | is_valid_json(text)
        )
        return F.when(is_valid, F.get(envelope["values"], 0))

    return F.get(F.transform(_parse_with_envelope(text, schema), extract_value), 0)


def is_valid_json(text: Column | str) -> Column:
    """Check whether `text` is exactly one JSON value. Null input yields false, not null."""
    is_valid = F.exists(
        _parse_with_envelope(text, STRING),
        lambda envelope: _is_complete_envelope(envelope) & F.isnull(envelope["misfit"]),
    )
    return F.coalesce(is_valid, F.lit(False))


def is_malformed_json(text: Column | str, parsed: Column | str) -> Column:
    """Check whether `text` is invalid JSON, reparsing it only where `parsed` (from `parse_json_strict`) is null."""
    return F.when(F.isnull(parsed), ~is_valid_json(text)).otherwise(False)


def _parse_with_envelope(text: Column | str, schema: DataType) -> Column:
    """Parse `text` inside an envelope whose final sentinel field is only reached without truncation or trailing data.

    The result is wrapped in a single-element array, so a lambda can reference it repeatedly without reparsing.
    """
    wrapped = F.concat(F.lit('{"values":['), text, F.lit('],"closed":true}'))
    return F.array(
        F.from_json(
            wrapped,
            make_struct(values=ArrayType(schema), closed=BOOLEAN, misfit=STRING),
            _STRICT_JSON_OPTIONS,
        )
    )


def _is_complete_envelope(envelope: Column) -> Column:
    return envelope["closed"] & F.equal_null(F.array_size(envelope["values"]), F.lit(1))


def has_key(text: Column | str, key: str) -> Column:
    """Check whether the JSON object in `text` contains `key`, even if its value is null."""
    return F.array_contains(F.json_object_keys(text), key)


def preserve_raw_numbers(text: Column | str, fields: Iterable[str]) -> Column:
    """Add a string field `<field>AsWritten` with the raw literal for each of `fields` that holds a number.

    Parsing turns -18.50 into -18.5 and loses whether 17 was quoted; the added field preserves both.
    """
    pattern = rf'"(?<!\\")({"|".join(fields)})"\s*:\s*(-?\d[\d.eE+-]*)'
    return F.regexp_replace(text, pattern, f'"$1{RAW_NUMBER_SUFFIX}":"$2",$0')


def to_ascii_json_string(text: Column | str) -> Column:
    """Encode `text` as a quoted JSON string in printable ASCII, with lowercase hex escapes per UTF-16 code unit.

    Unless the text needs no escaping, every code unit is escaped first. The printable ones are then
    percent-encoded and URL-decoded to restore them.
    """
    escaped = F.regexp_replace(
        F.lower(F.hex(F.encode(text, "UTF-16BE"))), "....", r"\\u$0"
    )
    for character, letter in _SHORT_ESCAPES.items():
        escaped = F.replace(
            escaped, F.lit(f"\\u{ord(character):04x}"), F.lit(f"%5c%{ord(letter):02x}")
        )
    printable = F.url_decode(F.regexp_replace(escaped, r"\\u00([2-6].|7[^f])", "%$1"))
    is_plain = ~F.regexp_like(text, F.lit(r"[^ !#-\[\]-~]"))
    return F.concat(
        F.lit('"'), F.when(is_plain, as_column(text)).otherwise(printable), F.lit('"')
    )


def json_object(*fields: Column | str) -> Column:
    """Serialize `fields` as a JSON object in the given order, including null fields."""
    return to_json_record(F.struct(*fields))


def to_json_record(struct: Column | str) -> Column:
    """Serialize a struct as a JSON object, including null fields."""
    return F.to_json(struct, {"ignoreNullFields": "false"})
