"""Parsing and formatting of delimited text fields.

Parsing is strict and never raises: a field is valid only if it fully matches its pattern.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from kerbline.functions.clock import SECOND_US, as_column

# Field validation patterns: epoch seconds, integer, decimal and non-empty string.
TIME_PATTERN = r"[0-9]{1,10}(?:\.[0-9]+)?"
INTEGER_PATTERN = r"-?[0-9]{1,9}"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
NAME_PATTERN = r"(?s:.+)"


def is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_time_us(text: Column) -> Column:
    """Parse valid epoch seconds to microseconds, rounding half up. Uses decimal because double loses precision."""
    return (text.try_cast("decimal(17, 6)") * SECOND_US).cast("long")


def format_time_us(time_us: Column | str) -> Column:
    """Format epoch microseconds as seconds with exactly six decimal places."""
    return (as_column(time_us).cast("decimal(19, 0)") * F.expr("0.000001BD")).cast(
        "string"
    )


def join_fields(separator: str, fields: Sequence[Column | str]) -> Column:
    """Concatenate fields without quoting. Nulls become empty strings to preserve field positions."""
    return F.concat_ws(
        separator,
        *[F.coalesce(as_column(field).cast("string"), F.lit("")) for field in fields],
    )


@dataclass(frozen=True)
class RecordLayout:
    """Layout of an unquoted delimited record: a separator and an ordered mapping of field names to patterns."""

    separator: str
    fields: Mapping[str, str]
    ignores_extra: bool = True

    def accepts(self, text_col: str) -> Column:
        """Return whether all fields are valid (never null). Uses a single regex, so filtering requires no split."""
        patterns = [
            f"[^{self.separator}]+" if pattern == NAME_PATTERN else pattern
            for pattern in self.fields.values()
        ]
        end_pattern = rf"(?:{self.separator}|\z)" if self.ignores_extra else r"\z"
        return F.col(text_col).isNotNull() & F.col(text_col).rlike(
            rf"\A{self.separator.join(patterns)}{end_pattern}"
        )

    def split(self, text_col: str) -> Column:
        """Split a record into an array of fields. Any extra fields remain unsplit in one trailing element."""
        return F.split(text_col, self.separator, len(self.fields) + 1)

    def texts(self, parts_col: str) -> dict[str, Column]:
        """Return the raw string fields of a ``split`` record, keyed by name. Missing fields are null."""
        return {name: F.get(parts_col, index) for index, name in enumerate(self.fields)}

    def values(self, parts_col: str) -> dict[str, Column]:
        """Return the typed fields of a ``split`` record that has passed ``accepts``.

        Valid fields are never null. Marking them non-nullable stops Spark from reparsing them for each null check.
        """
        parsers = {
            TIME_PATTERN: lambda text: F.coalesce(parse_time_us(text), F.lit(0)),
            INTEGER_PATTERN: lambda text: F.coalesce(text.try_cast("int"), F.lit(0)),
            NAME_PATTERN: lambda text: F.coalesce(text, F.lit("")),
        }
        return {
            name: parsers[self.fields[name]](text)
            for name, text in self.texts(parts_col).items()
        }

    def fault(self, parts_col: str) -> Column:
        """Return the first validation error message for a ``split`` record, or null if it is valid."""
        errors = [
            F.when(text.isNull(), f"missing {name}").when(
                ~is_full_match(text, self.fields[name]), f"unreadable {name}"
            )
            for name, text in self.texts(parts_col).items()
        ]
        if not self.ignores_extra:
            errors.append(
                F.when(F.size(parts_col) > len(self.fields), "too many fields")
            )
        return F.coalesce(*errors)

    def format(self) -> Column:
        """Serialize the layout's columns as a delimited record."""
        fields = [
            format_time_us(name) if pattern == TIME_PATTERN else name
            for name, pattern in self.fields.items()
        ]
        return join_fields(self.separator, fields)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse a field from a polled list as ``data_type``. Empty or malformed values become null."""
    if isinstance(data_type, BooleanType):
        return F.when(text.isin("True", "1"), True).when(text.isin("False", "0"), False)
    if isinstance(data_type, StringType):
        return F.when(text != "", text)
    pattern = (
        INTEGER_PATTERN if isinstance(data_type, IntegralType) else DECIMAL_PATTERN
    )
    return F.when(is_full_match(text, pattern), text.try_cast(data_type))


def parse_csv_text(text: Column | str, schema: StructType) -> Column:
    """Parse unquoted CSV text with a header into an array of ``schema`` structs, preserving line order.

    Columns are matched by name; those missing from the header are null. Empty lines and lines whose field
    count differs from the header's are dropped.
    """
    header = F.split(
        F.regexp_replace(F.substring_index(text, "\n", 1), r"\r\z", ""), ","
    )
    lines = F.filter(
        F.split(text, r"\r?\n"), lambda line, index: (index > 0) & (line != "")
    )
    records = F.transform(lines, lambda line: F.split(line, ","))

    def parse_record(record: Column) -> Column:
        raw_values = [
            F.get(record, (F.array_position(header, name) - 1).cast("int"))
            for name in schema.names
        ]
        return F.struct(
            *[
                parse_value(text, field.dataType).alias(field.name)
                for text, field in zip(raw_values, schema)
            ]
        )

    return F.transform(
        F.filter(records, lambda record: F.size(record) == F.size(header)), parse_record
    )


def normalize_name(column: str) -> Column:
    """Trim a plate or road name, uppercase ASCII letters and convert full-width digits to ASCII; null if empty."""
    normalized = F.translate(
        F.trim(column),
        ascii_lowercase + "０１２３４５６７８９",
        ascii_uppercase + digits,
    )
    return F.when(F.trim(column) != "", normalized)
