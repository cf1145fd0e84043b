"""Statistics for histograms, density curves and violin plots, plus exact medians."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepress.operators.joins import Lookup
from tidepress.operators.ranking import rank_within
from tidepress.session import create_local_df, materialize

_MIN_DENSITY = 1e-300
_WHISKER_IQR_MULTIPLIER = 1.5


class Distribution:
    """The distribution of a size metric, such as the number of words in a document.

    All statistics are derived from a frequency table, so the source data is scanned only once.
    The table stays small: sizes that sum to W have at most sqrt(2 * W) + 1 distinct values.
    """

    def __init__(self, counts: DataFrame, value_col: str):
        self._counts = materialize(
            counts.select(F.col(value_col).cast("bigint").alias("value"), "n").dropna()
        )
        weighted = F.col("value").cast("decimal(20,0)") * F.col("n")
        size, self._least, self._greatest, total, sum_squares = self._counts.agg(
            F.sum("n"),
            F.min("value"),
            F.max("value"),
            F.sum(weighted),
            F.sum(weighted * F.col("value")),
        ).first()
        self.size = size or 0
        self._total = int(total or 0)
        self._squares = int(sum_squares or 0)

    def histogram(self, bins: int) -> DataFrame:
        """Return equal-width bins `(bin, lo, hi, n)` from min to max, including empty bins.

        The last bin includes the maximum. If all values are equal, the range has width 1.
        """
        if not self.size:
            return self._empty("bin int, lo double, hi double, n bigint")
        margin = 0.5 if self._least == self._greatest else 0.0
        start = self._least - margin
        span = self._greatest - self._least + 2 * margin
        bin_idx = F.least(
            F.floor((F.col("value") - start) * bins / span), F.lit(bins - 1)
        )
        all_bins = self._counts.sparkSession.range(0, bins, numPartitions=1).select(
            "id", F.lit(0)
        )
        return (
            self._counts.select(bin_idx.alias("bin"), "n")
            .union(all_bins)
            .groupBy(F.col("bin").cast("int").alias("bin"))
            .agg(F.sum("n").alias("n"))
            .select(
                "bin",
                (start + F.col("bin") * span / bins).alias("lo"),
                (start + (F.col("bin") + 1) * span / bins).alias("hi"),
                "n",
            )
            .orderBy("bin")
        )

    def density(self, points: int, margin: float) -> DataFrame:
        """Return a Gaussian kernel density estimate `(point, x, density)` using Scott's rule.

        The curve extends `margin` bandwidths beyond the data. The result is empty if the values
        have no variance.
        """
        if self._least == self._greatest:
            return self._empty("point int, x double, density double")
        size = self.size
        variance = (size * self._squares - self._total**2) / (size * (size - 1))
        bandwidth = math.sqrt(variance) * size**-0.2
        start = self._least - margin * bandwidth
        end = self._greatest + margin * bandwidth
        x = start + F.col("point") * ((end - start) / (points - 1))
        kernel = F.exp(-F.pow((x - F.col("value")) / bandwidth, 2) / 2)
        estimate = F.sum(F.col("n") * kernel) / (
            size * bandwidth * math.sqrt(2 * math.pi)
        )
        return (
            self._counts.withColumn(
                "point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
            )
            .groupBy("point")
            .agg(
                F.when(estimate < _MIN_DENSITY, 0.0)
                .otherwise(estimate)
                .alias("density")
            )
            .select("point", x.alias("x"), "density")
            .orderBy("point")
        )

    def summary(self) -> DataFrame:
        """Return one row: `n`, exact quartiles and whiskers (the extreme values within 1.5 IQR)."""
        quartiles = F.percentile("value", [0.25, 0.5, 0.75], F.col("n"))
        q1, median, q3 = (
            F.lit(q).cast("double")
            for q in self._counts.agg(quartiles).first()[0] or [None] * 3
        )
        value = F.col("value")
        whisker_range = _WHISKER_IQR_MULTIPLIER * (q3 - q1)
        return self._counts.agg(
            F.lit(self.size).cast("bigint").alias("n"),
            q1.alias("q1"),
            median.alias("median"),
            q3.alias("q3"),
            F.min(F.when(value >= q1 - whisker_range, value)).alias("whisker_low"),
            F.max(F.when(value <= q3 + whisker_range, value)).alias("whisker_high"),
        )

    def _empty(self, schema: str) -> DataFrame:
        return create_local_df(self._counts.sparkSession, schema)


def mean_median(
    df: DataFrame, by: Sequence[str], measures: Mapping[str, Column], row_id: str
) -> DataFrame:
    """Compute the non-null count `n`, mean and exact median for each group and `measure`.

    Spark's built-in `median` holds all of a group's values in one task. This function instead ranks
    them across the cluster, with `row_id` as the tiebreaker, and averages the middle one or two.
    """
    measure_structs = [
        F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value"))
        for name, value in measures.items()
    ]
    unpivoted = (
        df.select(*by, row_id, F.inline(F.array(*measure_structs)))
        .filter(F.col("value").isNotNull())
        .select(F.struct(*by, "measure").alias("series"), "value", row_id)
    )
    ranked = rank_within(unpivoted, ["series"], ["value", row_id], dtype="bigint").drop(
        row_id
    )
    stats = ranked.groupBy("series").agg(
        F.count("*").alias("n"), F.avg("value").alias("mean")
    )
    return (
        Lookup(stats, "series")
        .join(ranked, "inner")
        .filter((2 * F.col("rk")).between(F.col("n"), F.col("n") + 2))
        .groupBy("series", "n", "mean")
        .agg(F.avg("value").alias("median"))
        .select("series.*", "n", "mean", "median")
    )
