"""Join any number of narrow rows to a scan of large binary content without shuffling the content.

A bucketed join shuffles only one side, because the other is already bucketed. For unbucketed files,
the scan's input splits can serve as buckets. A key-only scan finds the partition and row position
of each key. The narrow rows are shuffled to match that partitioning and order, and each task then
zips the corresponding partitions of the two sides.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    monotonically_increasing_id,
    struct,
)

from starstreak.session import session_settings

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"

# monotonically_increasing_id() stores the partition ID above this many low bits.
_ROW_BITS = 33


def _zip_partitions(left: DataFrame, right: DataFrame) -> DataFrame:
    """Zip two DataFrames in the JVM. Corresponding partitions must have equal row counts.

    Spark can only pair up partitions for RDDs and for tables declared as bucketed in a catalog.
    """
    spark = left.sparkSession
    encoders = getattr(spark._jvm, "org.apache.spark.sql.Encoders")
    pair_encoder = encoders.tuple(
        *(encoders.row(df._jdf.schema()) for df in (left, right))
    )
    zipped_rdd = left._jdf.javaRDD().zip(right._jdf.javaRDD()).rdd()
    return DataFrame(
        spark._jsparkSession.createDataset(zipped_rdd, pair_encoder).toDF(), spark
    )


def attach_content(rows: DataFrame, scan: DataFrame, key: str) -> DataFrame:
    """Join `content` from a file scan onto each row and drop the join key.

    The content is loaded by Spark's native reader, so any file system works, and it is never
    shuffled, sorted or broadcast. The job fails if a key is missing from the scan.

    Args:
        rows: Materialized rows, which may contain duplicate keys.
        scan: A plain file scan with a `content` column and unique keys.
        key: The name of the join key column.
    """
    spark = rows.sparkSession
    # Both scans must use the same splits, even if executors are added or removed between them.
    n_splits = spark.conf.get(
        _MIN_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
    )
    with session_settings(spark, {_MIN_PARTITIONS_SETTING: n_splits}):
        content_df = scan.select(key, "content")
        positions = scan.select(key, monotonically_increasing_id().alias("place"))
        rows_by_key = rows.groupBy(key).agg(
            collect_list(struct(*rows.columns)).alias("takers")
        )
        missing_key_error = f"raise_error(concat('no longer there: ', string({key})))"
        partition_id = expr(
            f"int(shiftright(coalesce(place, {missing_key_error}), {_ROW_BITS}))"
        )
        n_partitions = max(content_df._jdf.javaRDD().getNumPartitions(), 1)
        aligned = positions.join(rows_by_key, key, "full").repartitionById(
            n_partitions, partition_id
        )
        zipped = _zip_partitions(aligned.sortWithinPartitions("place"), content_df)
    rows_expr = f"IF(_1.{key} = _2.{key}, _1.takers, raise_error('files changed while being read'))"
    return zipped.selectExpr(f"inline({rows_expr})", "_2.content").drop(key)
