"""Segment customers by recency, frequency and spend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.scratch import materialize_counted

# Maps each feature to its source RFM column.
_FEATURES = {
    "recency_z": "recency_days",
    "frequency_z": "transactions",
    "spend_z": "sales",
}


def segment_customers(
    rfm_df: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's standardized features and zero-based k-means `segment`.

    Features are log-transformed so that a few very large accounts don't form their own clusters.
    """
    features, customer_count = materialize_counted(_standardize_features(rfm_df))
    if not customer_count:
        return features.withColumn("segment", F.lit(0).cast("long"))
    vectors = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(features)
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(vectors)
    return model.transform(vectors).selectExpr(
        *features.columns, "bigint(prediction) AS segment"
    )


def _standardize_features(rfm_df: DataFrame) -> DataFrame:
    log_features = rfm_df.selectExpr(
        "customer_id",
        *(
            f"log1p(greatest({source}, 0)) AS {name}"
            for name, source in _FEATURES.items()
        ),
    )
    stats = log_features.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)).alias(name) for name in _FEATURES)
    ).first()
    z_scores = {}
    for name, (mean, stddev) in stats.asDict().items():
        z_scores[name] = (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
    return log_features.withColumns(z_scores)
