"""Extract from an external SQL database over JDBC.

A query is read in `num_partitions` parallel slices of a numeric or date
column, so the extract is spread over executors instead of one connection.
Connection options (URL, user, password, driver) come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_sql(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str,
    lower_bound,
    upper_bound,
    num_partitions: int,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of `query` as a DataFrame, read in parallel slices of `partition_column`."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) extract")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .option("fetchsize", "10000")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()
