"""Queries for catalog cleaning, feature engineering, scaling, feature selection, splitting and class balancing."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from skytab.catalog import ID_COLUMNS, KEY, MAIN_FEATURES, MEASURES, POSITION, TARGET
from skytab.functions.columns import numeric_columns, string_columns
from skytab.functions.expressions import quoted, string_literal_list
from skytab.operators.moments import filter_labelled
from skytab.operators.quantiles import approximate_fences, exact_fences
from skytab.operators.scaling import Scaler
from skytab.operators.splitting import (
    HOLDOUT_FRACTION,
    select_training_objects,
    with_folds,
    with_split,
)
from skytab.plans import create_scratch_run
from skytab.runtime import checkpointed, create_small_table, stage_as_parquet
from skytab.sources.tables import import_csv, read_catalog, read_table


def catalog_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog to CSV and read it back, preserving long strings, nulls and special float values."""
    catalog_df = read_catalog(spark, data_dir)
    with create_scratch_run(spark, "export") as run:
        run.write_csv("catalog", catalog_df)
    return import_csv(spark, run.path("catalog"), catalog_df.schema)


def _scale_catalog(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    columns = (*MAIN_FEATURES, *POSITION)
    features_df = read_catalog(spark, data_dir).select(KEY, *columns)
    scaler = Scaler.fit(features_df, columns, method)
    with create_scratch_run(spark, "scaling") as run:
        run.write_json("scaler.json", asdict(scaler))
    return scaler.transform(features_df)


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the bands, redshift and position to zero mean and unit variance."""
    return _scale_catalog(spark, data_dir, "standard")


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the bands, redshift and position to the range [0, 1]."""
    return _scale_catalog(spark, data_dir, "minmax")


def _read_labelled_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        filter_labelled(read_catalog(spark, data_dir), TARGET)
        .select(KEY, TARGET)
        .distinct()
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split labelled objects into train, validation and test sets, stratified by class."""
    return with_split(
        _read_labelled_objects(spark, data_dir), validation_share=HOLDOUT_FRACTION
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled objects to five folds, stratified by class."""
    return with_folds(_read_labelled_objects(spark, data_dir))
