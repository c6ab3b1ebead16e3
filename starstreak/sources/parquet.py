"""Read Parquet tables with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starstreak.filesystem import escape_glob


def read_parquet(
    spark: SparkSession, location: str, schema: str | StructType
) -> DataFrame:
    """Read a Parquet path, skipping schema inference and keeping partition values as strings."""
    return spark.read.schema(schema).parquet(escape_glob(location))


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
