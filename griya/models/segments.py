"""Market segmentation using k-means clustering on price and size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.functions.sql import comma_separated, literal
from griya.runtime import checkpointed

SEGMENT_FEATURES = ("price", "luas_bangunan", "luas_tanah")


def with_segments(houses: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add `segment`, numbered from 1 by ascending mean price. All `SEGMENT_FEATURES` must be positive."""
    houses = checkpointed(houses)
    feature_stats = houses.selectExpr(
        *(
            f"IF(min({name}) < max({name}), array(avg(ln({name})), stddev_pop(ln({name}))), NULL)"
            for name in SEGMENT_FEATURES
        )
    ).first()
    non_constant_stats = {
        name: stats for name, stats in zip(SEGMENT_FEATURES, feature_stats) if stats
    }
    scaled_exprs = [
        f"(ln({name}) - {literal(mean)}) / {literal(stddev)}"
        for name, (mean, stddev) in non_constant_stats.items()
    ]
    if not scaled_exprs:
        return houses.selectExpr("*", "1 AS segment")

    features = array_to_vector(F.expr(f"array({comma_separated(scaled_exprs)})"))
    # Aggregate identical feature values into weighted points so that each k-means iteration scans far fewer rows.
    points = houses.groupBy(*SEGMENT_FEATURES).count().withColumn("features", features)
    model = KMeans(
        k=num_segments,
        maxIter=50,
        tol=0.01,
        seed=1,
        weightCol="count",
        predictionCol="cluster",
    ).fit(points)
    clustered_df = model.transform(houses.withColumn("features", features))
    clusters_by_price = sorted(
        clustered_df.groupBy("cluster").agg(F.avg("price")).collect(),
        key=lambda row: row[::-1],
    )
    cluster_order = comma_separated(str(row.cluster) for row in clusters_by_price)
    return clustered_df.selectExpr(
        *houses.columns,
        f"int(array_position(array({cluster_order}), cluster)) AS segment",
    )
