"""Schemas and readers for the Parquet tables in a data directory, plus CSV import and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytab.functions.columns import string_columns
from skytab.functions.expressions import quoted
from skytab.sources import files

_PHOTOMETRY_SCHEMA = "u double, g double, r double, i double, z double, redshift double, ra double, `dec` double"

SCHEMAS = {
    "sky_objects": (
        f"objid bigint, {_PHOTOMETRY_SCHEMA}, u_err double, g_err double, r_err double, i_err double, "
        "z_err double, redshift_err double, proper_motion double, camcol int, mjd int, run bigint, "
        "field string, campaign string, remarks string, class string"
    ),
    "catalog_lines": "file_id bigint, line_no bigint, line_text string",
    "new_detections": (
        "detection_id bigint, objid bigint, observed_at timestamp, received_at timestamp, "
        f"{_PHOTOMETRY_SCHEMA}, field string"
    ),
    "three_band_objects": (
        "source_id bigint, g double, r double, i double, `dec` double, "
        "err_g double, r_err double, pos_err double, class string"
    ),
    "model_predictions": (
        "objid bigint, model string, actual int, predicted int, p0 double, p1 double, p2 double"
    ),
    "saved_models": "model string, cv_scores array<double>",
    "search_trials": (
        "study_id bigint, model string, setting_no int, params string, fold int, "
        "score double, fit_seconds double"
    ),
    "importance_log": "study_id bigint, model string, feature string, importance double",
    "epoch_log": (
        "study_id bigint, model string, epoch int, loss double, accuracy double, "
        "val_loss double, val_accuracy double"
    ),
}

# Quotes are escaped by doubling, and whitespace and line breaks are preserved. Null is written as \N,
# and strings that look like this null marker are escaped with an extra backslash.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw labelled catalog. Rows with the same `objid` are exact duplicates."""
    return read_table(spark, data_dir, "sky_objects")


def _replace_in_string_columns(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    return df.withColumns(
        {
            name: F.regexp_replace(quoted(name), pattern, replacement)
            for name in string_columns(df)
        }
    )


def export_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory as CSV files with headers. The output round-trips through `import_csv`."""
    _replace_in_string_columns(df, r"\A(\\+N)\z", r"\\$1").write.options(
        **_CSV_OPTIONS
    ).csv(path)


def import_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read well-formed CSV files with headers and arbitrary columns, inferring the schema if none is given.

    For catalog exports that may be malformed, use `skytab.sources.exports`.
    """
    files.require_path(spark, path, "CSV input")
    df = spark.read.options(**_CSV_OPTIONS).csv(
        path, schema=schema, inferSchema=schema is None
    )
    return _replace_in_string_columns(df, r"\A\\(\\+N)\z", "$1")
