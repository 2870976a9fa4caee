"""Lossless CSV export in a format compatible with other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from textduet.sources.versions import VersionedFolder

# Use RFC 4180 quoting and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _get_array_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, ArrayType)]


def write_csv(rows: DataFrame, path: str, rows_per_file: int = 0) -> None:
    """Write CSV files with headers to a new directory, serializing array columns as JSON.

    If ``rows_per_file`` is set, each task starts a new file after that many rows.
    """
    json_cols = {name: to_json(name) for name in _get_array_columns(rows.schema)}
    rows.withColumns(json_cols).write.options(
        maxRecordsPerFile=rows_per_file, **_CSV_OPTIONS
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_csv`, distinguishing nulls from empty strings."""
    array_cols = _get_array_columns(schema)
    csv_schema = StructType(
        [
            StructField(field.name, StringType()) if field.name in array_cols else field
            for field in schema
        ]
    )
    # Spark reads a quoted empty field as null unless nullValue is overridden.
    df = (
        spark.read.schema(csv_schema)
        .options(multiLine=True, nullValue="\0", **_CSV_OPTIONS)
        .csv(path)
    )
    return df.withColumns(
        {name: from_json(name, schema[name].dataType) for name in array_cols}
    )


def export_csv(rows: DataFrame, output_dir: str, rows_per_file: int = 0) -> DataFrame:
    """Publish ``rows`` as the current version of ``output_dir``, then read back and return the result.

    A rerun replaces the previous version only after all new files are written.
    """
    versioned_folder = VersionedFolder(rows.sparkSession, output_dir)
    with versioned_folder.new_version() as path:
        write_csv(rows, path, rows_per_file)
    return read_csv(rows.sparkSession, versioned_folder.current(), rows.schema)
