"""Economy profiles: clustering of economies and imputation of missing values.

Both work on the matrix of current values with economies as rows and
(series, year) cells as columns, standardised per column across economies so
series in different units weigh alike. ``cv`` is read several times; pass a
table that is written already.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.operators.analysis import member_economies, with_values

COLUMN = ("series_code", "year")


def known_cells(cv: DataFrame, economies: DataFrame) -> DataFrame:
    """Non-NULL, finite values of member economies."""
    return member_economies(with_values(cv), economies).filter(~F.isnan("value"))


def column_statistics(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*COLUMN).agg(F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_sd"))


def standardised_cells(cells: DataFrame) -> DataFrame:
    """z-score of every cell in its (series, year) column; zero in columns whose values are all equal."""
    z = F.when(F.col("_sd") > 0, (F.col("value") - F.col("_mean")) / F.col("_sd")).otherwise(F.lit(0.0))
    return cells.join(column_statistics(cells), list(COLUMN)).select("country_code", *COLUMN, z.alias("z"))


def numbered(df: DataFrame, cols: list[str], name: str, ranges: int = 1024) -> DataFrame:
    """Distinct ``cols`` numbered from 0.

    Numbers follow from the values alone (hash range, then order within it), so they are
    the same whenever they are computed, however the rows were shuffled.
    """
    rows = df.select(*cols).distinct().withColumn("_range", F.pmod(F.xxhash64(*cols), F.lit(ranges)))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*cols)) - 1
    return rows.withColumn("_place", place).join(starts, "_range").select(*cols, (F.col("_start") + F.col("_place")).cast("int").alias(name))


def profile_vectors(z: DataFrame, size: int = 256) -> DataFrame:
    """Each economy's profile as a vector of fixed length (``profile``), and its number of known cells.

    Every (series, year) column is added to one place of the vector with a sign, both chosen
    by hash. That keeps distances between profiles nearly as they are, whatever the number of
    columns. A missing cell adds nothing, as if it were the column's mean.
    """
    spot = F.pmod(F.xxhash64(*COLUMN), F.lit(2 * size))
    signed = F.when(spot < size, F.col("z")).otherwise(-F.col("z"))
    sums = z.groupBy("country_code", (spot % size).cast("int").alias("i")).agg(F.sum(signed).alias("x"), F.count(F.lit(1)).alias("n"))
    rows = sums.groupBy("country_code").agg(
        F.map_from_entries(F.collect_list(F.struct("i", "x"))).alias("_x"), F.sum("n").cast("bigint").alias("cells")
    )
    filled = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.coalesce(F.try_element_at("_x", i), F.lit(0.0)))
    return rows.select("country_code", "cells", filled.alias("profile"))


def cluster_economies(cv: DataFrame, economies: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means clusters of member economies by their standardised value profiles."""
    profiles = profile_vectors(standardised_cells(known_cells(cv, economies)))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    centers = cv.sparkSession.createDataFrame(
        [(i, c.tolist()) for i, c in enumerate(model.clusterCenters())], "cluster INT, _center ARRAY<DOUBLE>"
    )
    squares = F.zip_with("profile", "_center", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    return model.transform(vectors).join(centers, "cluster").select("country_code", "cluster", "cells", distance.alias("distance_to_center"))


def impute_missing(cv: DataFrame, economies: DataFrame, rank: int = 8, reg: float = 0.1, seed: int = 7) -> DataFrame:
    """Fill NULL current values of member economies with an ALS low-rank model of the value matrix.

    The model learns economy and (series, year) factors from the standardised known values;
    a missing cell's estimate is converted back to the column's unit (method ``als``). An
    economy without any known value gets the column's mean (``column_mean``), a year without
    any known value the series' mean over the other years (``series_mean``). Series without
    any value stay empty.
    """
    cells = known_cells(cv, economies)
    z = standardised_cells(cells)
    rows, columns = numbered(cells, ["country_code"], "u"), numbered(cells, list(COLUMN), "i")
    train = z.join(rows, "country_code").join(columns, list(COLUMN))
    als = ALS(rank=rank, regParam=reg, seed=seed, userCol="u", itemCol="i", ratingCol="z", coldStartStrategy="nan")
    model = als.fit(train.select("u", "i", "z"))
    missing = member_economies(cv.filter(F.col("value").isNull()), economies).select("country_code", *COLUMN)
    unseen = F.lit(-1)
    targets = missing.join(rows, "country_code", "left").join(columns, list(COLUMN), "left").select(
        "country_code", *COLUMN, F.coalesce("u", unseen).alias("u"), F.coalesce("i", unseen).alias("i")
    )
    series = cells.groupBy("series_code").agg(F.avg("value").alias("_series_mean"))
    scored = model.transform(targets).join(column_statistics(cells), list(COLUMN), "left").join(series, "series_code", "left")
    estimated = F.col("_mean") + F.col("prediction") * F.col("_sd")
    is_estimated = F.col("_mean").isNotNull() & ~F.isnan("prediction")
    return scored.select(
        "country_code",
        *COLUMN,
        F.when(is_estimated, estimated).otherwise(F.coalesce("_mean", "_series_mean")).alias("value"),
        F.when(is_estimated, "als").when(F.col("_mean").isNotNull(), "column_mean").otherwise("series_mean").alias("method"),
    ).filter(F.col("value").isNotNull())
