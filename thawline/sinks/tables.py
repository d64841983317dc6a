"""Parquet tables of readings, partitioned by series type and winter to allow partition pruning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WINTER_SPLIT_SCHEMA = "site_no string, series_type string, winter_year int, ts timestamp_ntz, value double"
WINTER_PARTITION_COLUMNS = ["series_type", "winter_year"]


def materialise_by_winter(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table partitioned by series type and winter, and read it back.

    The input should be clustered by the partition columns, or every task writes a small file to every partition.
    """
    df.write.partitionBy(*WINTER_PARTITION_COLUMNS).parquet(path)
    return read_by_winter(df.sparkSession, path, df.schema.toDDL())


def read_by_winter(
    spark: SparkSession, path: str, schema: str = WINTER_SPLIT_SCHEMA
) -> DataFrame:
    """Read a Parquet table partitioned by series type and winter.

    Spark stores empty partition values as null. A series type is never null, so nulls are restored to empty strings.
    """
    df = spark.read.schema(schema).parquet(path).fillna({"series_type": ""})
    return df.select(*StructType.fromDDL(schema).names)
