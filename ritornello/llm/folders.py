"""Helpers for reading a directory of corpus tables, splitting documents into folds and training a classifier."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from ritornello.llm import quality
from ritornello.operators.sizing import repartition_small_input
from ritornello.sources.files import escape_glob

QUALITY_FOLDS = 3

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, capping the session's Arrow batch size in bytes unless it is already configured.

    Spark's default batch of 10,000 rows would be held in memory several times across the executor and Python worker.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return repartition_small_input(read_table(spark, data_dir, "documents"), "doc_id")


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of `num_folds`. False if `doc_id` is null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def quality_classifier(spark: SparkSession, data_dir: str) -> quality.QualityClassifier:
    """Train a classifier on the `quality` column of the `labels` table, holding out a third of the documents."""
    train_labels = read_table(spark, data_dir, "labels").where(
        ~is_held_out(QUALITY_FOLDS)
    )
    return quality.train_quality_classifier(
        read_documents(spark, data_dir),
        train_labels.select("doc_id", col("quality").alias("label")),
    )
