"""Marts as SQL-queryable tables of the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import conform_mart


def publish_to_catalog(spark: SparkSession, marts: dict[str, DataFrame], database: str,
                       location: str | None = None) -> dict[str, str]:
    """Save each mart as `<database>.<name>`, replacing any earlier table.

    The database is created when missing (at `location` when given). Each
    table gets the mart's declared column types. Returns the table names.
    """
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = {}
    for name, df in marts.items():
        table = f"`{database}`.`{name}`"
        conform_mart(df, name).write.mode("overwrite").format("parquet").saveAsTable(table)
        names[name] = f"{database}.{name}"
    return names


def register_views(spark: SparkSession, marts: dict[str, DataFrame]) -> None:
    """Register each mart as a temporary view under its name."""
    for name, df in marts.items():
        df.createOrReplaceTempView(name)


def query_marts_sql(spark: SparkSession, marts: dict[str, DataFrame], sql: str,
                    params: dict | None = None) -> DataFrame:
    """Run caller-supplied, parameterised SQL over the marts as views.

    Parameters are bound by Spark (`:name` markers), never spliced into the
    text, so a value can't change the statement.
    """
    register_views(spark, marts)
    return spark.sql(sql, args=params or {})
