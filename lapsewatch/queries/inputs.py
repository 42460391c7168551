"""Helpers for loading tables and model packages from the input directory."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.models.package import ModelPackage, find_package, load_packages
from lapsewatch.operators.cleaning import clean_events
from lapsewatch.operators.preparation import TrainingData, prepare_training_data
from lapsewatch.sources.inputs import read_table

PRODUCTION_MODEL = "prod_v3"


def get_table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from the input directory."""
    return read_table(spark, get_table_path(data_dir, name))


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event log."""
    return table(spark, data_dir, "listen_events")


def cleaned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the event log."""
    return clean_events(raw_events(spark, data_dir))


def baseline_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table of the training period."""
    return table(spark, data_dir, "baseline_users")


def training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    """Split and preprocess the baseline users for model training."""
    return prepare_training_data(baseline_users(spark, data_dir))


def load_all_packages(spark: SparkSession, data_dir: str) -> list[ModelPackage]:
    """Load all saved model packages."""
    return load_packages(spark, get_table_path(data_dir, "model_packages"))


def package(
    spark: SparkSession, data_dir: str, name: str = PRODUCTION_MODEL
) -> ModelPackage:
    """Load a model package by name, defaulting to the production model."""
    return find_package(spark, get_table_path(data_dir, "model_packages"), name)
