"""Column expressions over JSON text, built on Spark's VARIANT type.

Request bodies and baskets are stored as sent, so the operators must tell apart
an absent field, a JSON ``null``, ``""``, ``false``, the number ``0`` and the
string ``"0"``.  A body is parsed once to VARIANT; each field is then taken as its
compact JSON text (``"0"`` keeps its quotes, ``0`` does not), and all tests are
cheap string operations on that text.

"Truthy" follows the shop's request rules: absent, null, ``""``, ``false`` and
any number equal to zero are falsy; everything else (``"0"``, ``[]``, ``{}``) is
truthy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text of a whole number, optionally signed and padded with white space.
WHOLE_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# Text of a decimal number as JSON or a till would write it.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# The next number outside a string, with everything before it since the last one.
NEXT_NUMBER = (r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\[\s\S])*+")*+)'
               r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=[\s,\]}]|$)')
# A number that parsers don't print as it was written: a final zero after the point, an exponent, -0 or too many digits.
# One class of first characters lets most of a text be skipped at once.
CHANGED_NUMBER = r"[-0-9](?:(?<=-)0|(?<=[0-9])(?:\.[0-9]*0(?![0-9])|[eE]|[0-9.]{37}))"
# A number that ``keep_numbers`` has put into a string, as it looks in JSON text.
KEPT_NUMBER = r'"\\u0001(-?[0-9][0-9.eE+-]*)"'
# JSON text that starts an object, after optional white space.
OBJECT_START = r"^\s*\{"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it: through a list of one."""
    return F.transform(F.array(value), use)[0]


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once a row, whatever filters and expressions name them later.

    Spark puts the definition of a plain column into every filter on it, so a body would be parsed again for each
    rule it is tested by.  It doesn't do so with what a generator returns, here one row for each row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))


def parse(text: Column) -> Column:
    """JSON text to VARIANT; NULL when the text as a whole is not one JSON value.

    The parser stops after the first value, so the text is read inside brackets, where anything
    left over is an error, and inside an object, which refuses text that closes the bracket itself.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    value = once(F.try_variant_get(listed, "$", "array<variant>"), lambda v: F.when(F.size(v) == 1, v[0]))
    return F.when(named.isNotNull(), value)


def keep_numbers(text: Column) -> Column:
    """JSON text with every number put into a marked string, so that parsing leaves its digits alone.

    Parsers turn ``2.50`` into ``2.5`` and ``1e3`` into ``1000.0``.  ``jtext_as_written`` undoes the marks.
    Text that is not JSON stays so, and text whose numbers parsers leave alone is returned as it is.
    """
    return F.when(text.rlike(CHANGED_NUMBER), F.regexp_replace(text, F.lit(NEXT_NUMBER), F.lit(r'$1"\\u0001$2"'))).otherwise(text)


def jtext_as_written(f: Column) -> Column:
    """``jtext`` of a value parsed after ``keep_numbers``: its numbers are those of the original text."""
    return F.regexp_replace(F.to_json(f), F.lit(KEPT_NUMBER), F.lit("$1"))


def is_object_text(text: Column) -> Column:
    """The text is valid JSON and its top level is an object."""
    return F.coalesce(text.rlike(OBJECT_START) & parse(text).isNotNull(), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def field(v: Column, name: str) -> Column:
    """A top-level field of a VARIANT object, still as VARIANT; SQL NULL when absent."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def jtext(f: Column) -> Column:
    """Compact JSON text of a VARIANT value (``"0"`` quoted, ``0`` bare); NULL when absent."""
    return F.to_json(f)


def kind_of(jt: Column) -> Column:
    """JSON type from the JSON text: OBJECT, ARRAY, STRING, BOOLEAN, NULL or NUMBER; NULL if absent."""
    c = F.substring(jt, 1, 1)
    return (
        F.when(jt.isNull(), F.lit(None))
        .when(c == "{", F.lit("OBJECT"))
        .when(c == "[", F.lit("ARRAY"))
        .when(c == '"', F.lit("STRING"))
        .when((c == "t") | (c == "f"), F.lit("BOOLEAN"))
        .when(c == "n", F.lit("NULL"))
        .otherwise(F.lit("NUMBER"))
    )


def truthy_of(jt: Column) -> Column:
    """JavaScript truthiness from JSON text; absent (NULL) is falsy."""
    c = F.substring(jt, 1, 1)
    number = ~c.isin("{", "[", '"', "t", "f", "n")
    zero = number & (jt.try_cast("double") == 0)
    return F.coalesce(~(jt.isin("null", "false", '""') | zero), F.lit(False))


def text_of(jt: Column) -> Column:
    """String content for strings, the JSON text otherwise; NULL for absent or null."""
    return F.when(F.substring(jt, 1, 1) == '"', F.get_json_object(jt, "$")).when(jt != "null", jt)


def kind(f: Column) -> Column:
    return kind_of(jtext(f))


def truthy(f: Column) -> Column:
    return truthy_of(jtext(f))


def text(f: Column) -> Column:
    return text_of(jtext(f))


def present(f: Column) -> Column:
    """The field occurs in the object (JSON null counts as present)."""
    return f.isNotNull()


def is_json_null(f: Column) -> Column:
    return F.coalesce(jtext(f) == "null", F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "array<variant>").isNotNull(), F.lit(False))


def whole_from_text(t: Column, dtype: str = "bigint") -> Column:
    """Text holding a whole number (quoted or not) as an integer type; NULL otherwise."""
    return F.when(t.rlike(WHOLE_TEXT), F.trim(t).try_cast(dtype))


def decimal_from_text(t: Column, dtype: str = "decimal(12,2)") -> Column:
    """Text holding a decimal number (quoted or not) as ``dtype``; NULL otherwise or on overflow."""
    return F.when(t.rlike(NUMBER_TEXT), F.trim(t).try_cast(dtype))


def json_text(f: Column) -> Column:
    """The JSON text of a VARIANT value (compact form); NULL when absent."""
    return F.to_json(f)
