"""Helpers for Hadoop-compatible file systems and the shared directory for intermediate results."""

import re
import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under a directory that match a glob pattern."""
    glob = spark._jvm.org.apache.hadoop.fs.Path(f"{escape_glob(directory)}/{pattern}")
    matches = glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(glob)
    return sorted(match.getPath().toString() for match in matches or ())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(
        hadoop_path
    )


def read_parquet_column_names(df: DataFrame) -> list[str] | None:
    """Return the column names from the footer of the first Parquet input file, or None if there are no files.

    Reading the footer directly avoids the Spark job that schema inference would run for every table opened.
    """
    spark = df.sparkSession
    input_files = df._jdf.inputFiles()
    if len(input_files) == 0:
        return None
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(input_files[0]))
    with closing(
        jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
            spark._jsc.hadoopConfiguration(), path
        )
    ) as file:
        return [
            column.getName()
            for column in file.getFileMetaData().getSchema().getFields().toArray()
        ]


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ritornello-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/ritornello-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it also gives downstream
    joins accurate size statistics and allows column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
