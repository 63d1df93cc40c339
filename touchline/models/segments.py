"""Cluster managers into playing styles with k-means."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.form import get_gameweek_scores
from touchline.session import materialize

STYLE_FEATURES = ["mean_points", "points_range", "mean_transfers", "mean_bench"]


def build_style_features(history: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Compute points, transfer and bench features for managers with at least `min_weeks` scores."""
    return (
        get_gameweek_scores(history, "points", "event_transfers", "points_on_bench")
        .groupBy("manager_id")
        .agg(
            F.count("*").alias("weeks"),
            F.avg("points").alias("mean_points"),
            (F.max("points") - F.min("points")).alias("points_range"),
            F.avg("event_transfers").alias("mean_transfers"),
            F.avg("points_on_bench").alias("mean_bench"),
        )
        .filter(F.col("weeks") >= min_weeks)
        .drop("weeks")
    )


def cluster_managers(
    history: DataFrame, num_segments: int = 5, seed: int = 38
) -> DataFrame:
    """Assign each manager a `segment` by running k-means on the standardised style features."""
    features_df = materialize(build_style_features(history))
    if len(features_df.select(STYLE_FEATURES).distinct().take(2)) < 2:
        return features_df.withColumn("segment", F.lit(0).cast("bigint"))
    stages = [
        VectorAssembler(inputCols=STYLE_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment"),
    ]
    clustered_df = Pipeline(stages=stages).fit(features_df).transform(features_df)
    return clustered_df.select(*features_df.columns, F.col("segment").cast("bigint"))
