"""Random forest training and inference."""

import json
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
)

from ritornello.ml.features import FEATURES
from ritornello.operators.sizing import create_literal_df
from ritornello.params import ForestSettings
from ritornello.sources.files import new_scratch_path

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Each partition sends statistics for every node of every tree, so many small partitions cost more than they save.
# Partition count and size therefore both scale with the square root of the row count.
_FEWEST_PARTITIONS = 8
_ROWS_PER_SQUARED_PARTITION = 400

_NO_CHILD = -1


def train_churn_model(
    examples: DataFrame,
    label_col: str,
    key_col: str,
    settings: ForestSettings = ForestSettings(),
) -> PipelineModel:
    """Fit a random forest on the `FEATURES` columns. `key_col` must uniquely identify each example.

    Bootstrap sampling is done per partition, so partitioning and sort order depend only on the key and the row count.
    The same rows therefore produce the same model under any session configuration.
    """
    row_count = examples.count()
    if row_count == 0:
        raise ValueError("there are no examples to train on")
    n_partitions = max(
        _FEWEST_PARTITIONS, math.isqrt(row_count // _ROWS_PER_SQUARED_PARTITION)
    )
    train_df = (
        examples.repartition(n_partitions, key_col)
        .sortWithinPartitions(key_col)
        .select(
            *FEATURES,
            col(label_col)
            .cast("double")
            .alias("_label", metadata=_BINARY_LABEL_METADATA),
        )
    )
    forest = RandomForestClassifier(
        featuresCol="_features",
        labelCol="_label",
        probabilityCol="_chances",
        predictionCol="",
        rawPredictionCol="",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        seed=settings.seed,
        impurity="gini",
        featureSubsetStrategy=str(math.isqrt(len(FEATURES))),
        cacheNodeIds=True,
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="_features"),
            forest,
        ]
    ).fit(train_df)


def prune_to_depth(
    spark: SparkSession, model: PipelineModel, depth: int
) -> PipelineModel:
    """Return the model that the same data and seed would produce with a smaller `max_depth`, without retraining.

    Trees grow level by level, so a shallow forest is a truncated deep one. Nodes are read from the saved model.
    """
    *feature_stages, forest = model.stages
    if not 0 <= depth <= forest.getMaxDepth():
        raise ValueError(
            f"the depth lies between 0 and the forest's own, {forest.getMaxDepth()}"
        )
    if depth == forest.getMaxDepth():
        return model
    source_path = new_scratch_path(spark, "forest")
    pruned_path = new_scratch_path(spark, "forest")
    forest.save(source_path)
    _prune_trees(spark.read.parquet(f"{source_path}/data"), depth).write.parquet(
        f"{pruned_path}/data"
    )
    spark.read.parquet(f"{source_path}/treesMetadata").write.parquet(
        f"{pruned_path}/treesMetadata"
    )
    metadata = json.loads(spark.read.text(f"{source_path}/metadata").first()[0])
    metadata["paramMap"]["maxDepth"] = depth
    spark.range(1, numPartitions=1).select(lit(json.dumps(metadata))).write.text(
        f"{pruned_path}/metadata"
    )
    return PipelineModel(
        [*feature_stages, RandomForestClassificationModel.load(pruned_path)]
    )


def predict_churn(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add the churn `probability` and a `prediction` that is 1 when the probability exceeds 0.5."""
    scored = model.transform(examples).select(
        *examples.columns, vector_to_array("_chances")[1].alias("probability")
    )
    return scored.withColumn("prediction", (col("probability") > 0.5).cast("int"))


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return each feature's share of the forest's decrease in Gini impurity."""
    importances = model.stages[-1].featureImportances.toArray().tolist()
    features = arrays_zip(lit(list(FEATURES)), lit(importances))
    return spark.range(0, 1, 1, 1).select(
        inline(features).alias("feature", "importance")
    )


def _prune_trees(saved_nodes: DataFrame, depth: int) -> DataFrame:
    """Prune a saved forest's nodes to `depth`. Only the tree structure, which the model already holds, is collected."""
    nodes = saved_nodes.toDF("tree", "node")
    fields = ("leftChild", "rightChild", "prediction")
    sorted_nodes = sort_array(
        collect_list(struct("node.id", *(f"node.{name}" for name in fields)))
    )
    trees = (
        nodes.groupBy("tree")
        .agg(sorted_nodes.alias("nodes"))
        .select("tree", *(f"nodes.{name}" for name in fields))
    )
    id_mapping = create_literal_df(
        saved_nodes.sparkSession,
        (
            (tree.tree, *node)
            for tree in trees.collect()
            for node in _collect_nodes_to_depth(tree, 0, depth, 0)
        ),
        "tree int, was int, id int, leftChild int, rightChild int",
    )
    renumbered = col("node")
    for name in ("id", "leftChild", "rightChild"):
        renumbered = renumbered.withField(name, col(name))
    matched = nodes.withColumn("was", col("node.id")).join(
        broadcast(id_mapping), ["tree", "was"]
    )
    return matched.select("tree", renumbered).toDF(*saved_nodes.columns)


def _collect_nodes_to_depth(
    tree: Row, node_id: int, depth: int, new_id: int
) -> list[tuple[int, int, int, int]]:
    """Return a subtree down to `depth` in preorder, as (old id, new id, new left child id, new right child id)."""
    leaf = [(node_id, new_id, _NO_CHILD, _NO_CHILD)]
    left_child = tree.leftChild[node_id]
    right_child = tree.rightChild[node_id]
    if depth == 0 or left_child == _NO_CHILD:
        return leaf
    left = _collect_nodes_to_depth(tree, left_child, depth - 1, new_id + 1)
    right = _collect_nodes_to_depth(
        tree, right_child, depth - 1, new_id + 1 + len(left)
    )
    # Merge sibling leaves that predict the same class, as training does, since this changes their probabilities.
    if (
        len(left) == len(right) == 1
        and tree.prediction[left_child] == tree.prediction[right_child]
    ):
        return leaf
    return [(node_id, new_id, new_id + 1, new_id + 1 + len(left)), *left, *right]
