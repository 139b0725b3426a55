"""Build the tables that back the catalog dashboard views."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytab.catalog import BANDS, POSITION
from skytab.functions.columns import available_columns, numeric_columns
from skytab.functions.expressions import quoted
from skytab.jobs.ingest import ingest
from skytab.jobs.prepare import clean_and_record
from skytab.operators import diagrams, distributions
from skytab.operators.correlation import pearson
from skytab.operators.engineering import engineer
from skytab.operators.profiling import preview, summarize_features
from skytab.runtime import create_small_table
from skytab.sources.exports import LINE_COLUMNS, Layout
from skytab.sources.results import Run


def catalog_views(
    df: DataFrame, run: Run, layout: Layout = Layout()
) -> dict[str, Callable[[], DataFrame]]:
    """The color, redshift and position views that the columns allow; the others are named in `views_left_out.json`."""
    class_col = layout.target if layout.target in df.columns else None
    label_options = {"names": layout.naming, "target": layout.target}
    axes = available_columns(df, [*BANDS, *POSITION, "redshift"])[:3]
    views = {
        "color_points": (
            ["g", "r"],
            lambda: diagrams.color_points(df, **label_options),
        ),
        "g_r_histogram": (["g", "r"], lambda: distributions.histogram(df, "g - r", 50)),
        "r_i_histogram": (["r", "i"], lambda: distributions.histogram(df, "r - i", 50)),
        "magnitude_histogram": (
            ["r"],
            lambda: distributions.histogram(df, "r", 30, class_col, own_range=True),
        ),
        "redshift_histogram": (
            ["redshift"],
            lambda: distributions.log_histogram(df, "redshift", 60, class_col),
        ),
        "redshift_categories": (
            ["redshift"],
            lambda: distributions.redshift_categories(df),
        ),
        "positive_redshifts": (
            ["redshift"],
            lambda: df.selectExpr("count_if(redshift > 0) AS n"),
        ),
        "points_3d": (
            axes if len(axes) == 3 else BANDS,
            lambda: diagrams.scatter_points(df, axes, **label_options),
        ),
        "sky_positions": (POSITION, lambda: diagrams.sky_points(df, **label_options)),
    }
    builders = {
        name: build
        for name, (required, build) in views.items()
        if set(required) <= set(numeric_columns(df))
    }
    run.write_json(
        "views_left_out.json", [name for name in views if name not in builders]
    )
    return builders


def _round_doubles(df: DataFrame, decimals: int) -> DataFrame:
    return df.withColumns(
        {
            name: F.bround(name, decimals)
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def build_dashboard(lines: DataFrame, run: Run, layout: Layout = Layout()) -> DataFrame:
    """Run ingestion, cleaning and feature engineering once, write each view's table, and return the feature summary."""
    ingested_df = ingest(lines, run, layout)
    raw_df = ingested_df.drop(*LINE_COLUMNS)
    cleaning_result = clean_and_record(raw_df, run, layout.ids)
    features_df = run.write_table(
        "engineered", engineer(cleaning_result.table, layout.ids, layout.target).table
    )
    feature_cols = numeric_columns(features_df, layout.ids)
    summary_df = summarize_features(features_df, feature_cols)

    shapes = [
        ("raw", cleaning_result.raw_rows, len(raw_df.columns)),
        ("cleaned", cleaning_result.rows, len(cleaning_result.table.columns)),
        ("engineered", cleaning_result.rows, len(features_df.columns)),
    ]
    views = {
        "correlations": lambda: _round_doubles(
            pearson(features_df, feature_cols).table(), 3
        ),
        **catalog_views(features_df, run, layout),
        "shapes": lambda: create_small_table(
            run.spark, shapes, "stage string, rows bigint, columns int"
        ),
        "raw_preview": lambda: preview(ingested_df, LINE_COLUMNS),
        "engineered_preview": lambda: preview(
            features_df,
            list(map(quoted, layout.naming or cleaning_result.table.columns)),
        ),
        "feature_summary": lambda: _round_doubles(summary_df, 4),
    }
    run.write_tables({f"views/{name}": build for name, build in views.items()})
    return summary_df
