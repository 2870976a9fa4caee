"""Helpers to unpivot columns and fill in missing report rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

Record = Mapping[str, Column | str | int | float]


def stack(
    df: DataFrame, keep_cols: Sequence[str], records: Iterable[Record]
) -> DataFrame:
    """Unpivot each row into one row per record, without a shuffle. Non-Column values are treated as literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return df.select(*keep_cols, inline(array(*structs)))


def fill_missing_keys(
    report: DataFrame, keys: Sequence[Record], count_cols: Sequence[str]
) -> DataFrame:
    """Return one ``report`` row for each of ``keys``. Missing keys get 0 in ``count_cols`` and null elsewhere."""
    expected = stack(report.sparkSession.range(1, numPartitions=1), [], keys)
    return expected.join(report, expected.columns, "left").fillna(0, list(count_cols))
