"""k-means from given starting groups, with a result that does not depend on partitioning.

MLlib's version draws its start per partition and adds doubles in arrival order, so a rerun on another
cluster size can give other groups. Here the start is given and sums are taken in decimals.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, count, expr, get, struct

Centres = list[list[float]]

MAX_ITERATIONS = 300
# Points closer to their centre than this are on it, up to rounding.
_DISTANCE_EPSILON = 1e-12


@dataclass(frozen=True)
class KMeans:
    """Lloyd's algorithm on the array column ``point``. Each pass is one aggregation that returns ``k`` rows.

    It stops once at most ``moved_share`` of the points lie nearer to another cluster's mean than to their own.
    """

    k: int
    dimensions: int
    moved_share: float = 0.01

    def _distances(self, centres: Centres) -> Column:
        # As one array constant the centres stay out of the generated code, which all passes can then share.
        squares = " + ".join(
            f"pow(point[{axis}] - centre[{axis}], 2)" for axis in range(self.dimensions)
        )
        constant = ", ".join(
            f"array({', '.join(f'{value!r}D' for value in centre)})"
            for centre in centres
        )
        return expr(f"transform(array({constant}), centre -> sqrt({squares}))")

    def _assign(self, points: DataFrame, centres: Centres, name: str) -> DataFrame:
        nearest = expr("int(array_position(distances, array_min(distances))) - 1")
        return (
            points.withColumn("distances", self._distances(centres))
            .withColumn(name, nearest)
            .drop("distances")
        )

    def _mean(self) -> Column:
        means = (
            f"double(sum(CAST(point[{axis}] AS DECIMAL(38, 20)))) / count(*)"
            for axis in range(self.dimensions)
        )
        return expr(f"array({', '.join(means)}) AS mean")

    def _outlier(self, points: DataFrame, centres: Centres) -> list[float] | None:
        """The point farthest from all centres, unless every point lies on one."""
        remoteness = struct(
            array_min(self._distances(centres)).alias("distance"), "point"
        )
        farthest = points.agg(F.max(remoteness)).first()[0]
        return farthest.point if farthest.distance > _DISTANCE_EPSILON else None

    def _step(
        self, points: DataFrame, earlier: Centres, centres: Centres
    ) -> tuple[Centres, bool]:
        """The means of the non-empty clusters around ``centres``, and whether few points moved since ``earlier``."""
        assigned = self._assign(
            self._assign(points, earlier, "earlier_no"), centres, "cluster_no"
        )
        counts = (
            count("*").alias("size"),
            expr("count_if(cluster_no != earlier_no) AS moved"),
        )
        clusters = sorted(
            assigned.groupBy("cluster_no").agg(self._mean(), *counts).take(self.k)
        )
        moved = sum(cluster.moved for cluster in clusters)
        size = sum(cluster.size for cluster in clusters)
        return [cluster.mean for cluster in clusters], moved <= self.moved_share * size

    def fit(self, points: DataFrame, starting_groups: DataFrame) -> DataFrame:
        """Add ``cluster_no`` and the ``distance`` to that cluster's mean.

        ``starting_groups`` holds each ``point`` with one of at most ``k`` values of ``cluster_no``. The squared
        distances never add up to more than they do for these groups.
        """
        starts = sorted(
            starting_groups.groupBy("cluster_no").agg(self._mean()).take(self.k)
        )
        if not starts:
            return points.selectExpr("*", "0 AS cluster_no", "0D AS distance")
        # Whenever there are earlier centres, the current ones are the means of their clusters.
        earlier = []
        centres = [start.mean for start in starts]
        for _ in range(MAX_ITERATIONS):
            means, is_settled = self._step(points, earlier or centres, centres)
            if is_settled and len(earlier) == len(centres):
                distance = get(self._distances(centres), "cluster_no")
                return self._assign(points, earlier, "cluster_no").withColumn(
                    "distance", distance
                )
            earlier, centres = centres, means
            if len(centres) < self.k and (outlier := self._outlier(points, centres)):
                earlier, centres = [], [*centres, outlier]
        raise RuntimeError(f"k-means did not settle within {MAX_ITERATIONS} passes.")
