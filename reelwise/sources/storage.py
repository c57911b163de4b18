"""Writing tables to folders of their own, and replacing single partitions.

Tables that a rerun replaces as a whole are published by ``releases``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, where no table may be yet."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    A rerun for the same partition values replaces those partitions and
    leaves every other partition of the table untouched.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_and_read(spark: SparkSession, df: DataFrame, path: str, **kwargs) -> DataFrame:
    """Write ``df`` and return the stored table, which also cuts the lineage."""
    write_table(df, path, **kwargs)
    return spark.read.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to its end, which Spark marks with a file."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def read_json_if_any(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The JSON table at ``path``, or None if nothing was ever written there.

    Any other read error is raised: it doesn't mean that there is no table.
    """
    try:
        return spark.read.json(path, schema)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
