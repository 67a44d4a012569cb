"""CSV parsing for deliveries: split lines into cells and cast cells to their declared types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, NumericType

from riskloom.functions.features import features_json
from riskloom.schemas import DATE, TIME, Field

# Strings treated as missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
BOOLEAN_TOKENS = ("True", "TRUE", "true", "False", "FALSE", "false")

# Possessive quantifiers keep matching linear and avoid stack overflows for cells of any length.
_UNCLOSED_CELL = r'"[^"]*+(?:""[^"]*+)*+'
_CELL = rf'(?:{_UNCLOSED_CELL}"|[^",]*+)'
_LINE = rf"\A{_CELL}(?:,{_CELL})*+\z"
_UNCLOSED_LINE = rf"\A(?:{_CELL},)*+{_UNCLOSED_CELL}\z"
_DIGITS = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
_PLAIN_NUMBER = rf"\A *+{_DIGITS} *+\z"
_NUMBER = rf"\A *+{_DIGITS}(?:[eE][+-]?+[0-9]++)?+ *+\z"
_YEAR = r"(?!0000)[0-9]{4}"
_TIME_OF_DAY = r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?)?"
_ISO_DATE = rf"\A *+{_YEAR}-[0-9]{{2}}-[0-9]{{2}}{_TIME_OF_DAY} *+\z"
_SLASH_DATE = rf"\A *+([0-9]{{2}})/([0-9]{{2}})/({_YEAR})({_TIME_OF_DAY}) *+\z"


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def has_valid_quoting(line: Column) -> Column:
    """Check whether every cell either contains no quotes or is fully quoted."""
    return line.rlike(_LINE)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether an otherwise valid line ends in an unterminated quoted cell."""
    return line.rlike(_UNCLOSED_LINE)


def split_line(line: Column) -> Column:
    """Split a CSV line into unquoted cells, or return null if its quoting is malformed.

    ``from_csv`` would silently repair malformed quoting and requires one schema for all rows.
    """
    cells = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_CELL}),"), 1)
    return F.when(~line.contains('"'), F.split(line, ",", -1)).when(
        has_valid_quoting(line), F.transform(cells, _unquote)
    )


def nullify_missing(cell: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    return F.when(~cell.isin(*tokens), cell)


def is_number(cell: Column) -> Column:
    return cell.rlike(_NUMBER)


def to_number(cell: Column, data_type: DataType) -> Column:
    """Cast to ``data_type``, rounding half away from zero; null if non-numeric or out of range."""
    decimal_type = (
        data_type if isinstance(data_type, DecimalType) else DecimalType(18, 0)
    )
    # Handle extreme exponents first: a cast rejects 0e99, crashes on 1e2147483647, and would
    # expand every digit of 1e-999999999 before rounding it.
    exponent = F.regexp_extract(cell, r"[eE]([+-]?[0-9]+)", 1).try_cast("double")
    max_exponent = F.length(cell) + decimal_type.precision
    numeric_text = (
        F.when(cell.rlike(_PLAIN_NUMBER), cell)
        .when(~is_number(cell), None)
        .when(~cell.rlike(r"\A[^eE]*[1-9]") | (exponent < -max_exponent), "0")
        .when(exponent <= max_exponent, cell)
    )
    return numeric_text.try_cast(decimal_type).try_cast(data_type)


def to_local_time(cell: Column) -> Column:
    """Parse ``yyyy-MM-dd`` or ``MM/dd/yyyy`` with an optional time; null for anything else."""
    iso_text = F.when(cell.rlike(_ISO_DATE), cell).when(
        cell.rlike(_SLASH_DATE), F.regexp_replace(cell, _SLASH_DATE, "$3-$1-$2$4")
    )
    return iso_text.try_cast(TIME)


def cast_cell(cell: Column, field: Field) -> Column:
    """Cast the cell to the field's declared type; null if it is missing or the cast fails."""
    if isinstance(field.data_type, NumericType):
        return to_number(cell, field.data_type)
    if field.data_type in (DATE, TIME):
        return to_local_time(cell).cast(field.data_type)
    if field.is_json:
        return features_json(cell)
    if field.max_length:
        return F.when(F.length(cell) <= field.max_length, cell)
    return cell


def cast_failure_reason(cell: Column, field: Field) -> Column:
    """Return the reason code for a cell that ``cast_cell`` rejected."""
    if isinstance(field.data_type, NumericType):
        return F.when(is_number(cell), "out_of_range").otherwise("not_a_number")
    if field.data_type in (DATE, TIME):
        return F.lit("not_a_date")
    return F.lit("unreadable_features" if field.is_json else "too_long")


def inferred_type(cell: Column) -> Column:
    """Aggregate: infer the first of bigint, double, boolean and string that fits every cell.

    Of the first three, only double allows missing values.
    """
    bigint_flag, double_flag, boolean_flag = 1, 2, 4
    type_mask = F.bit_and(
        F.when(cell.isNull(), double_flag)
        .when(cell.isin(*BOOLEAN_TOKENS), boolean_flag)
        .when(~is_number(cell), 0)
        .when(
            cell.rlike(_INTEGER) & cell.try_cast("bigint").isNotNull(),
            bigint_flag | double_flag,
        )
        .otherwise(double_flag)
    )
    return (
        F.when(type_mask == (bigint_flag | double_flag), "bigint")
        .when(type_mask == double_flag, "double")
        .when(type_mask == boolean_flag, "boolean")
        .otherwise("string")
    )
