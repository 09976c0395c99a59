"""Strict JSON-object parsing of one text line into named string fields.

A line is *well formed* when, after surrounding JSON white space, it is
exactly one standard JSON object: double-quoted keys and strings, no trailing
comma, no raw control characters in strings, no comments, no NaN, and nothing
after the closing brace.

Spark's JSON parser (``from_json``) is strict about the object itself when
single quotes and non-numeric numbers are switched off, but it stops after
the first value and ignores whatever follows. Trailing text is caught by
parsing the line inside two wrappers whose closing brackets disagree:

* ``{"k": <line>}`` parses only if the text after the first value is empty
  or starts with ``,`` or ``}``;
* ``[<line>]`` holds exactly one element only if that text is empty or
  starts with ``]``.

Both hold only when nothing follows the object. Both parses run inside the
JVM; the fields come from the first wrapper, so each line is parsed twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowNumericLeadingZeros": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

_WRAP_KEY = "k"

# A number after a colon: only such lines can have a number as a field's value.
_HAS_NUMBER = r":\s*-?[0-9]"
# Everything up to the next number outside strings, and that number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def blank_line(line: Column) -> Column:
    """Empty or only white space (space, tab, line feed, CR, form feed, VT)."""
    return line.rlike(r"^\s*$")


def string_struct(fields: Sequence[str]) -> StructType:
    """A struct type with one nullable string field per name."""
    return StructType([StructField(name, StringType(), True) for name in fields])


def parse_object(line: Column, fields: Sequence[str]) -> tuple[Column, Column]:
    """Return ``(well_formed, record)`` for a text line.

    ``record`` is a struct of ``fields`` as strings: a JSON string's decoded
    text, a number's text as written, nested objects or arrays as JSON text, NULL when a
    field is absent or null. Field names match exactly; other fields are
    ignored. ``record`` is NULL when the line is not well formed.
    """
    wrapped_schema = StructType(
        [
            StructField(_WRAP_KEY, string_struct(fields), True),
            StructField("_corrupt_record", StringType(), True),
        ]
    )
    wrapped = F.from_json(
        F.concat(F.lit('{"' + _WRAP_KEY + '":'), line, F.lit("}")),
        wrapped_schema,
        STRICT_JSON_OPTIONS,
    )
    one_element = F.call_function("json_array_length", F.concat(F.lit("["), line, F.lit("]"))) == 1
    well_formed = (
        wrapped["_corrupt_record"].isNull()
        & wrapped[_WRAP_KEY].isNotNull()
        & F.coalesce(one_element, F.lit(False))
    )
    # Spark rewrites numbers (1.50 as 1.5), so lines that have one are parsed again
    # with their numbers quoted, which keeps each number's own text.
    quoted = F.from_json(F.regexp_replace(line, _NEXT_NUMBER, '$1"$2"'), string_struct(fields), STRICT_JSON_OPTIONS)
    both = F.array(F.struct(wrapped[_WRAP_KEY].alias("plain"), quoted.alias("written")))
    exact = F.transform(
        both,
        lambda b: F.struct(
            *(
                F.when(b["plain"][name].rlike("^-?[0-9]"), b["written"][name])
                .otherwise(b["plain"][name])
                .alias(name)
                for name in fields
            )
        ),
    )
    record = F.when(
        well_formed,
        F.when(line.rlike(_HAS_NUMBER), F.get(exact, F.lit(0))).otherwise(wrapped[_WRAP_KEY]),
    )
    return well_formed, record


def json_string_field(line: Column, field: str) -> Column:
    """True when the top-level ``field`` of a well-formed object line is a JSON string.

    Only that field is read, as a VARIANT, which keeps its JSON type.
    """
    value = F.from_json(line, f"`{field}` variant")[field]
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))
