"""Readers of the landed input tables, always with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matchflow.sources.schemas import INPUT_SCHEMAS, SAVED_RESPONSES


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_saved_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Saved response files with their raw text."""
    return spark.read.schema(SAVED_RESPONSES).parquet(f"{folder.rstrip('/')}/saved_responses.parquet")


@dataclass(frozen=True)
class Inputs:
    """The six landed inputs of the service."""

    match_polls: DataFrame
    fixture_feed: DataFrame
    type_catalog: DataFrame
    provider_entities: DataFrame
    stored_entities: DataFrame
    report_replies: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Inputs":
        return cls(**{name: read_input(spark, folder, name) for name in INPUT_SCHEMAS})
