"""Random forests over numeric columns."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREES = 30
DEPTH = 8


class Forest:
    """The chance that ``label`` is 1, learned from the rows of ``training``.

    With labels of one kind only (or none) the chance is their mean, or 0.5.
    """

    def __init__(self, training: DataFrame, features: list[str], label: str = "label"):
        self.model = None
        n, mean = training.agg(F.count(label), F.avg(label)).head()
        self.constant = 0.5 if not n else float(mean)
        if 0 < self.constant < 1 and n:
            columns = VectorAssembler(inputCols=features, outputCol="forest_features")
            rows = columns.transform(training.where(F.col(label).isNotNull())).select(
                F.col(label).cast("double").alias("forest_label"), "forest_features")
            trees = RandomForestClassifier(
                labelCol="forest_label", featuresCol="forest_features", numTrees=TREES, maxDepth=DEPTH,
                minInstancesPerNode=3, seed=17, probabilityCol="forest_probability",
                predictionCol="forest_prediction", rawPredictionCol="forest_votes").fit(rows)
            self.model = PipelineModel([columns, trees])

    def chance(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` with the chance in column ``name``."""
        if self.model is None:
            return rows.withColumn(name, F.lit(self.constant))
        return (self.model.transform(rows)
                .withColumn(name, vector_to_array("forest_probability")[1])
                .drop("forest_features", "forest_votes", "forest_probability", "forest_prediction"))
