"""Member segments by how people use the gym."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("total_checkins", "facility_visits", "total_spend")
SEGMENTS = 5


def segment_features(profiles: DataFrame) -> DataFrame:
    """member_id and the three features of each profile (see ``insights.member_360``), NULL as 0."""
    return profiles.select("member_id", *[F.coalesce(name, F.lit(0).cast(kind)).alias(name) for name, kind in profiles.dtypes if name in FEATURES])


def fit_segments(features: DataFrame, k: int = SEGMENTS, seed: int = 11) -> PipelineModel:
    """Clusters members on the logarithms of their features, scaled alike.

    Rows are put in a fixed order first, so that the same members always give the same segments.
    """
    width = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = features.repartition(width, "member_id").sortWithinPartitions("member_id")
    logs = ", ".join(f"ln(1 + CAST({name} AS DOUBLE)) AS log_{name}" for name in FEATURES)
    stages = [
        SQLTransformer(statement=f"SELECT *, {logs} FROM __THIS__"),
        VectorAssembler(inputCols=[f"log_{name}" for name in FEATURES], outputCol="logs"),
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, predictionCol="segment"),
    ]
    return Pipeline(stages=stages).fit(ordered)


def assign_segments(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Each member's segment and features."""
    return model.transform(features).select("member_id", "segment", *FEATURES)
