"""Learning trip duration from the trip log.

A random-forest regressor (Spark ML) learns the seconds of completed trips
from the two ends and the start time; it predicts held-out trips and
trip-time requests. The forest's trees grow together, level by level, so
training takes a few passes over the data rather than one per tree. Features: both ends' coordinates, their offsets, the
ellipsoidal distance between them, weekday, hour and hour of the week.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geodesy import with_geodesic_metres
from ..functions.timefmt import hour_of_day, weekday_sunday_first
from ..session import new_run_dir
from ..sources.tables import read_table
from .trips import clean_trips

FEATURES = ["olat", "olon", "dlat", "dlon", "dnorth", "deast", "metres", "weekday", "hour", "week_hour"]


def _features(df: DataFrame, olat: str, olon: str, dlat: str, dlon: str, start: str) -> DataFrame:
    d = df.withColumns(
        {
            "olat": F.col(olat),
            "olon": F.col(olon),
            "dlat": F.col(dlat),
            "dlon": F.col(dlon),
            "dnorth": F.col(dlat) - F.col(olat),
            "deast": F.col(dlon) - F.col(olon),
            "weekday": weekday_sunday_first(F.col(start)).cast("double"),
            "hour": hour_of_day(F.col(start)).cast("double"),
        }
    )
    d = d.withColumn("week_hour", (F.col("weekday") - 1) * 24 + F.col("hour"))
    return with_geodesic_metres(d, "metres", "olat", "olon", "dlat", "dlon")


def is_holdout(trip_id) -> F.Column:
    return F.pmod(trip_id, F.lit(10)) == 0


def train_duration_model(trips: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit on completed trips whose id is not a multiple of ten."""
    c = clean_trips(trips).where(F.col("usable") & ~is_holdout(F.col("trip_id")))
    c = _features(c, "pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon", "started_at")
    c = c.withColumn("label", F.col("seconds").cast("double")).where(F.col("metres").isNotNull())
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            RandomForestRegressor(
                labelCol="label", featuresCol="features", numTrees=24, maxDepth=9, minInstancesPerNode=3, seed=seed
            ),
        ]
    )
    # Each tree level scans the training rows; keep them once.
    c = c.select(*FEATURES, "label").persist()
    try:
        return pipe.fit(c)
    finally:
        c.unpersist()


def trip_duration_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Held-out trip and request predictions; the fitted model is saved at
    ``model_path`` (a fresh folder under the scratch folder by default)."""
    trips = read_table(spark, data_dir, "trips")
    model = train_duration_model(trips)
    model.write().overwrite().save(model_path or new_run_dir(spark, "trip_duration_model"))
    held = clean_trips(trips).where(F.col("usable") & is_holdout(F.col("trip_id")))
    held = _features(held, "pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon", "started_at")
    req = read_table(spark, data_dir, "trip_requests").where(
        F.col("origin_lat").isNotNull()
        & F.col("origin_lon").isNotNull()
        & F.col("dest_lat").isNotNull()
        & F.col("dest_lon").isNotNull()
    )
    req = req.withColumn("start", F.coalesce("depart_at", "requested_at"))
    req = _features(req, "origin_lat", "origin_lon", "dest_lat", "dest_lon", "start")
    h = model.transform(held.where(F.col("metres").isNotNull())).select(
        F.lit("holdout").alias("kind"), F.col("trip_id").alias("id"), "prediction"
    )
    r = model.transform(req.where(F.col("metres").isNotNull())).select(
        F.lit("request").alias("kind"), F.col("request_id").alias("id"), "prediction"
    )
    out = h.unionByName(r)
    return out.select("kind", "id", F.greatest(F.col("prediction"), F.lit(1.0)).alias("predicted_s"))
