"""Publishing marts to a relational database over JDBC.

Connection URL and credentials come only from the caller. Spark doesn't enforce
keys, and a keyed table would reject a batch half way. So rows that break a
mart's primary key are held back and counted, and all others are written.
Writing uses overwrite with `truncate`: an existing table keeps its definition
(types, keys, grants), and only its rows change.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.schemas import MART_KEYS, MART_TEXT_LIMITS, conform_mart


@dataclass(frozen=True)
class PublishResult:
    mart: str
    row_count: int
    key_violations: int


def keep_keys(mart: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """A mart with `held_back`: true where the key has a NULL or an earlier row in `order` has the same one.

    Texts are cut to what their database columns hold.
    """
    key = [F.col(c) for c in MART_KEYS[name]]
    complete = reduce(and_, [c.isNotNull() for c in key])
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    limits = {c: F.substring(c, 1, n) for c, n in MART_TEXT_LIMITS.get(name, {}).items()}
    # Names are cut last, as rows with one key are ordered by the whole ones.
    return conform_mart(mart, name).withColumn("held_back", ~complete | (place > 1)).withColumns(limits)


def keeps_definition(spark: SparkSession, url: str) -> bool:
    """Whether Spark can empty a table of this database without dropping it.

    Spark truncates only where it knows that no other table is affected; for
    other databases an overwrite would lose types, keys and grants.
    """
    cascades = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).isCascadingTruncateTable()
    return cascades.isDefined() and not cascades.get()


def publish_to_jdbc(
    marts: dict[str, DataFrame],
    orders: dict[str, list[Column]],
    url: str,
    user: str,
    password: str,
    driver: str | None = None,
    num_partitions: int = 8,
) -> list[PublishResult]:
    """Replace the contents of each mart's table with the rows that keep its key.

    `orders` says which of several rows with one key is the first.
    """
    if not url or user is None or password is None:
        raise ValueError("a JDBC URL and credentials are required")
    if marts and not keeps_definition(next(iter(marts.values())).sparkSession, url):
        raise ValueError(f"Spark would drop and recreate the tables behind {url.split(':')[1]} instead of truncating them")
    props = {"user": user, "password": password, "truncate": "true", "numPartitions": str(num_partitions)}
    if driver:
        props["driver"] = driver
    results = []
    for name, mart in marts.items():
        checked = keep_keys(mart, name, orders[name]).checkpoint()
        checked.where("NOT held_back").drop("held_back").write.jdbc(url, name, mode="overwrite", properties=props)
        results.append(count_rows(checked, name))
    return results


def count_rows(checked: DataFrame, name: str) -> PublishResult:
    """Rows to write and rows held back."""
    return PublishResult(name, *checked.agg(F.count_if(~F.col("held_back")), F.count_if("held_back")).first())


def results_frame(spark: SparkSession, results: list[PublishResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.mart, r.row_count, r.key_violations) for r in results],
        "mart string, row_count bigint, key_violations bigint",
    )
