"""Build training batches from raw documents: quality filtering, deduplication, source mixing and sequence packing.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
preserves the input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ritornello.llm.folders import quality_classifier, read_documents
from ritornello.llm.jaccard import drop_near_duplicates
from ritornello.llm.mixing import mix_sources, assign_cyclic_weights
from ritornello.llm.packing import pack_sequences
from ritornello.llm.quality import filter_by_quality_score
from ritornello.llm.queries import SOURCE_WEIGHTS
from ritornello.llm.tokens import count_tokens
from ritornello.sources.files import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the labelled documents in `sf_dir`. Only the text is scored."""
    return filter_by_quality_score(docs, quality_classifier(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicates, keeping one row with the lowest id per cluster.

    Empty texts are duplicates of each other. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Upsampled rows keep their id."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including repeated rows, into batches. Empty texts are omitted."""
    return pack_sequences(count_tokens(docs))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
