"""Convert a table of tree nodes to an MLlib model for scoring, feature importances and persistence."""

import json
import uuid

import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from tablefit.sources import filesystem
from tablefit.sources.tables import from_records
from tablefit.sources.workspace import scratch_path, temporary_scratch

# Version of the saved-model format written here. Newer MLlib versions can read older formats.
MODEL_FORMAT_VERSION = "4.1.2"


def as_mllib_forest(
    spark: SparkSession,
    nodes: pd.DataFrame,
    n_features: int,
    params: dict[str, int | str],
) -> RandomForestRegressionModel:
    """Write `grow_trees` nodes and tree parameters in MLlib's saved-model format, then load the model."""

    def build_metadata(class_name: str, **extra_fields: int) -> str:
        identifiers = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": f"{class_name}_{uuid.uuid4().hex}",
        }
        fields = {
            "timestamp": 0,
            "sparkVersion": MODEL_FORMAT_VERSION,
            "numFeatures": n_features,
        }
        param_maps = {
            "paramMap": params | extra_fields,
            "defaultParamMap": {"impurity": "variance"},
        }
        return json.dumps(identifiers | fields | extra_fields | param_maps)

    trees = [
        (tree_id, build_metadata("DecisionTreeRegressionModel"), 1.0)
        for tree_id in range(nodes.tree.nunique())
    ]
    with temporary_scratch(spark):
        path = scratch_path(spark, "forest")
        forest_metadata = build_metadata(
            "RandomForestRegressionModel", numTrees=len(trees)
        )
        filesystem.create_file(spark, f"{path}/metadata/part-00000", forest_metadata)
        tree_metadata_df = from_records(
            spark, trees, "treeID int, metadata string, weights double"
        )
        tree_metadata_df.write.parquet(f"{path}/treesMetadata")
        _to_mllib_nodes(spark, nodes).write.parquet(f"{path}/data")
        return RandomForestRegressionModel.load(path)


def _to_mllib_nodes(spark: SparkSession, nodes: pd.DataFrame) -> DataFrame:
    """Build MLlib nodes with per-tree IDs. Impurity is NaN, as predictions and importances do not use it."""
    node_ids = nodes.groupby("tree").cumcount().to_numpy()
    indexed_nodes = nodes.assign(
        id=node_ids, child=node_ids[nodes.left], splits=nodes.left >= 0
    )
    arrow_table = pa.table(
        {name: values.to_numpy() for name, values in indexed_nodes.items()}
    )
    return spark.createDataFrame(arrow_table).selectExpr(
        "int(tree) AS treeID",
        """struct(
          int(id) AS id, mean AS prediction, double('NaN') AS impurity,
          array(weight, weight * mean, double('NaN')) AS impurityStats, bigint(weight) AS rawCount,
          if(splits, reduction / weight, -1D) AS gain,
          int(if(splits, child, -1)) AS leftChild, int(if(splits, child + 1, -1)) AS rightChild,
          struct(
            int(position) AS featureIndex, array(threshold) AS leftCategoriesOrThreshold, -1 AS numCategories
          ) AS split
        ) AS nodeData""",
    )
