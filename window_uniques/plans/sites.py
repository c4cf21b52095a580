"""Jobs over the per-minute counts that several sites report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from window_uniques.operators import sites
from window_uniques.sources.tables import read_table


def forecast_site_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per minute of every site, and of all together, for the week after the history."""
    return sites.forecast_site_week(read_table(spark, tables_dir, "site_minutes"))


def site_forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far forecasts of the newest week are off for every site, beside repeating the week before."""
    return sites.site_forecast_errors(read_table(spark, tables_dir, "site_minutes"))
