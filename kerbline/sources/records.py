"""Parse and validate delimited records so that malformed ones are rejected without failing the job.

Each public function takes keyword arguments that map the text columns to parse to their layouts.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.text import RecordLayout


def parse_records(rows: DataFrame, **layouts: RecordLayout) -> DataFrame:
    """Return every row with a ``valid`` flag and either all its typed fields or a ``reject_reason``."""
    is_valid = F.col("valid")
    validated_rows = _with_parts(rows, layouts).withColumn(
        "valid", _is_valid_record(layouts)
    )
    fields = [
        F.when(is_valid, value).alias(name)
        for name, value in _parse_field_values(layouts).items()
    ]
    return validated_rows.select(
        *rows.columns,
        is_valid,
        *fields,
        F.when(~is_valid, _reject_reason(layouts)).alias("reject_reason"),
    )


def parse_valid_records(rows: DataFrame, **layouts: RecordLayout) -> DataFrame:
    """Return valid rows with typed fields. Filtering ``parse_records`` would validate each row several times."""
    fields = [value.alias(name) for name, value in _parse_field_values(layouts).items()]
    return _with_parts(rows.filter(_is_valid_record(layouts)), layouts).select(
        *rows.columns, *fields
    )


def get_invalid_records(rows: DataFrame, **layouts: RecordLayout) -> DataFrame:
    """Return invalid rows with their original columns and a ``reject_reason``."""
    invalid_rows = _with_parts(rows.filter(~_is_valid_record(layouts)), layouts)
    return invalid_rows.select(
        *rows.columns, _reject_reason(layouts).alias("reject_reason")
    )


def _get_parts_column_name(text_col: str) -> str:
    return f"_{text_col}_parts"


def _with_parts(rows: DataFrame, layouts: Mapping[str, RecordLayout]) -> DataFrame:
    return rows.withColumns(
        {
            _get_parts_column_name(text_col): layout.split(text_col)
            for text_col, layout in layouts.items()
        }
    )


def _is_valid_record(layouts: Mapping[str, RecordLayout]) -> Column:
    return reduce(
        and_, [layout.accepts(text_col) for text_col, layout in layouts.items()]
    )


def _reject_reason(layouts: Mapping[str, RecordLayout]) -> Column:
    return F.coalesce(
        *[
            layout.fault(_get_parts_column_name(text_col))
            for text_col, layout in layouts.items()
        ]
    )


def _parse_field_values(layouts: Mapping[str, RecordLayout]) -> dict[str, Column]:
    return {
        name: value
        for text_col, layout in layouts.items()
        for name, value in layout.values(_get_parts_column_name(text_col)).items()
    }
