"""Behavioural customer clustering, for comparison with the segments assigned by marketing."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.splits import repartition_for_training
from tillwise.reports.customers import rfm_measures
from tillwise.rules import AS_OF, SEED
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Source, open_shop

RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def customer_behaviour_clusters(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    clusters: int = 4,
    seed: int = SEED
) -> DataFrame:
    """Cluster buyers with k-means on recency, frequency and monetary value (RFM).

    Features are log-transformed so that a few outlier accounts do not form their own clusters, then
    standardized so that each has equal weight.
    """
    rfm_df = materialize(rfm_measures(open_shop(spark, source), as_of))
    log_features = F.array(
        *(F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS)
    )
    row_count, has_variance = rfm_df.agg(
        F.count("*"), F.min(log_features) != F.max(log_features)
    ).first()
    if not has_variance:
        return rfm_df.withColumn("cluster", F.lit(0))
    features_df = rfm_df.withColumn("point", array_to_vector(log_features))
    stages = [
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=clusters, seed=seed, maxIter=50, tol=0.005, predictionCol="cluster"),
    ]
    model = Pipeline(stages=stages).fit(
        repartition_for_training(features_df, ["customer_id"], row_count)
    )
    return model.transform(features_df).select(*rfm_df.columns, "cluster")
