"""Casting raw JSON values to declared column types, with a reason for every value that fails.

A field is read from a parsed JSON record (a Spark VARIANT) twice: as its variant type and as
text. The rules:

- integer columns take a JSON integer or a string of digits with an optional sign and blanks
  around it, within the column's range;
- decimal columns take a JSON number or a numeric string;
- text columns take a JSON string;
- a missing key, JSON null, or an empty (or all-blank) string gives null;
- anything else is a fault, and the record is rejected with the fault's reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BLANKS = "[ \\t]*"
_INT_TEXT = f"^{_BLANKS}([+-]?[0-9]+){_BLANKS}$"
_DECIMAL_TEXT = f"^{_BLANKS}[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?{_BLANKS}$"
_JSON_INTS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _is_absent(raw_type: Column, text: Column) -> Column:
    # A missing key gives a null variant, JSON null the VOID type.
    blank = (raw_type == F.lit("STRING")) & (F.trim(text, F.lit(" \t")) == F.lit(""))
    return raw_type.isNull() | (raw_type == F.lit("VOID")) | blank


def cast_value(raw_type: Column, text: Column, dtype: T.DataType) -> Column:
    """A field typed by its variant type and text under the rules above; null where it is
    absent, null or faulty.

    Pass ``raw_type`` and ``text`` as columns computed once per field. Patterns are matched on quoted numbers only: they cost much more than
    all the rest, and JSON numbers need none.
    """
    is_string = raw_type == F.lit("STRING")
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(raw_type.isin(*_JSON_INTS), text.try_cast(dtype)).when(is_string, F.regexp_extract(text, _INT_TEXT, 1).try_cast(dtype))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        number = raw_type.isin(*_JSON_INTS, "FLOAT", "DOUBLE") | raw_type.startswith("DECIMAL")
        return F.when(number | (is_string & text.rlike(_DECIMAL_TEXT)), F.trim(text).try_cast(dtype))
    if isinstance(dtype, T.StringType):
        return F.when(is_string, text)
    raise TypeError(f"unsupported column type {dtype}")


def value_fault(value: Column, raw_type: Column, text: Column, dtype: T.DataType, name: str) -> Column:
    """Null when the field is acceptable, else a short reason; ``value`` is its ``cast_value``, as a column."""
    if isinstance(dtype, T.StringType):
        return F.when(~raw_type.isin("VOID", "STRING"), F.lit(f"{name}: not a string"))
    kind = "number" if isinstance(dtype, (T.DoubleType, T.FloatType)) else dtype.simpleString()
    return F.when(value.isNull() & ~_is_absent(raw_type, text), F.lit(f"{name}: not a {kind}"))


def first_fault(faults: list[Column]) -> Column:
    """The first non-null fault reason, or null when every field is acceptable."""
    return F.coalesce(*faults) if faults else F.lit(None).cast("string")


def strict_int_text(text: Column, dtype: T.DataType, label: str) -> Column:
    """Text of an integer (blanks around it allowed) as ``dtype``; '' gives null, other text fails."""
    trimmed = F.trim(text)
    digits = F.regexp_extract(text, _INT_TEXT, 1)
    typed = F.when(digits != F.lit(""), digits.try_cast(dtype))
    return (
        F.when(text.isNull() | (trimmed == F.lit("")), F.lit(None).cast(dtype))
        .when(typed.isNotNull(), typed)
        .otherwise(F.raise_error(F.concat(F.lit(f"{label}: not an integer: "), text)).cast(dtype))
    )
