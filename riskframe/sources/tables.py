"""Input tables, stored in the data directory as ``<name>.parquet`` (a single file or a directory of part files)."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.schemas import TABLES, to_ddl
from riskframe.sources import files

_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Set ``spread`` when per-row processing is expensive. Tables too small to provide one row group
    per core are then repartitioned across all cores; larger tables are never shuffled.
    """
    path = f"{data_dir}/{table_name}.parquet"
    df = spark.read.schema(to_ddl(TABLES[table_name])).parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        spread
        and len(df.inputFiles()) < num_cores
        and files.size_in_bytes(spark, path) < num_cores * _ROW_GROUP_BYTES
    ):
        return df.repartition(num_cores)
    return df
