"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

import json
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.models.learning import clipped_log1p, to_feature_vector
from tillbook.operators.orders import orders
from tillbook.primitives.files import FileSystemClient
from tillbook.primitives.scratch import materialize

RFM_FEATURES = ("recency_days", "orders", "revenue")


def build_rfm_features(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the RFM features of every known customer who has an invoice with items."""
    customers = materialize(
        orders(invoices.dropna(subset="customer_id"), items)
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("last"),
            F.count("*").alias("orders"),
            F.sum("amount").alias("revenue"),
        )
    )
    recency = F.datediff(customers.agg(F.max("last")).scalar(), "last")
    return customers.withColumn("recency_days", recency).select(
        "customer_id", *RFM_FEATURES
    )


@dataclass(frozen=True)
class Segmentation:
    """Scaling parameters for the log-transformed RFM features, and the centroids in ascending revenue order."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def learn(
        cls, customers: DataFrame, segments: int = 5, seed: int = 1
    ) -> "Segmentation":
        log_features = [clipped_log1p(name) for name in RFM_FEATURES]
        count, means, stddevs = customers.agg(
            F.count("*"),
            *[
                F.array(*[F.zeroifnull(agg_fn(feature)) for feature in log_features])
                for agg_fn in (F.avg, F.stddev_pop)
            ]
        ).first()
        scaler = cls(means, stddevs, centres=[[0.0] * len(RFM_FEATURES)])
        if count == 0:
            return scaler
        points = customers.select(to_feature_vector(scaler._point()).alias("features"))
        model = KMeans(k=segments, seed=seed, maxIter=100, tol=5e-3).fit(points)
        centres = [centre.tolist() for centre in model.clusterCenters()]
        return replace(
            scaler,
            centres=sorted(
                centres, key=lambda centre: centre[RFM_FEATURES.index("revenue")]
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmentation":
        return cls(**json.loads(FileSystemClient(spark).read_text(path)))

    def save(self, spark: SparkSession, path: str) -> None:
        FileSystemClient(spark).write_text(
            path, json.dumps(asdict(self), indent=1), replace=True
        )

    def assign(self, customers: DataFrame) -> DataFrame:
        """Assign each customer the `segment` of the nearest centroid, including customers unseen in training."""
        point = self._point()
        distances = F.array(
            *[
                sum((x - c) ** 2 for x, c in zip(point, centre, strict=True))
                for centre in self.centres
            ]
        )
        nearest = F.array_position("_distances", F.array_min("_distances")) - 1
        return customers.withColumn("_distances", distances).select(
            *customers.columns, nearest.cast("int").alias("segment")
        )

    def _point(self) -> list[Column]:
        feature_stats = zip(RFM_FEATURES, self.means, self.deviations, strict=True)
        return [
            (clipped_log1p(name) - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
            for name, mean, stddev in feature_stats
        ]
