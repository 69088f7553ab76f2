"""Predictive jobs: late arrivals, cancellations, arrival delay, daily volume and airport
clusters.

Models train on January-October flights and score November-December flights. A scored
flight contributes only what is known before it operates: carrier, flight number,
airports, scheduled clock and distance. Training and scoring run on Spark (MLlib pipelines,
or aggregates joined back by key); nothing is collected to the driver except fitted model
parameters, whose size does not grow with the flights.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.temporal import iso_weekday
from contrail.operators.lookups import checked_broadcast
from contrail.operators.percentiles import nearest_rank_percentiles
from contrail.operators.spread import spread
from contrail.plans.incremental import upsert_flights_silver_query
from contrail.plans.silver import silver_from_folder
from contrail.session import checkpoint_root, scratch_path

TS = "SCHEDULED_DEPARTURE_TS"
TRAIN_LAST_MONTH = 10
CATEGORICAL = ["AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "_hour", "_weekday"]
NUMERIC = ["_distance", "_sched_minutes", "_dep_minute_of_day"]


def _month(c: str = TS) -> Column:
    return F.month(F.col(c))


def scheduled_features(silver: DataFrame) -> DataFrame:
    """Adds features known before departure: hour, ISO weekday, clock minute, distance and
    scheduled duration (missing numbers as 0 with the categorical columns as text)."""
    return silver.withColumns(
        {
            "_hour": F.hour(TS).cast("string"),
            "_weekday": iso_weekday(F.to_date(TS)).cast("string"),
            "_dep_minute_of_day": (F.hour(TS) * 60 + F.minute(TS)).cast("double"),
            "_distance": F.coalesce(F.col("DISTANCE").cast("double"), F.lit(0.0)),
            "_sched_minutes": F.coalesce(F.col("SCHEDULED_TIME").cast("double"), F.lit(0.0)),
            **{c: F.coalesce(F.col(c), F.lit("(none)")) for c in ["AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]},
        }
    )


def split_by_month(rows: DataFrame, last_train_month: int = TRAIN_LAST_MONTH) -> tuple[DataFrame, DataFrame]:
    train = rows.where(_month() <= last_train_month)
    test = rows.where(_month() > last_train_month)
    return train, test


def classifier_pipeline(label: str) -> Pipeline:
    """One-hot carrier, airports, hour and weekday plus scaled clock and distance, into a
    regularised logistic regression."""
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}__i" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(
        inputCols=[f"{c}__i" for c in CATEGORICAL], outputCols=[f"{c}__v" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}__v" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(
        featuresCol="features", labelCol=label, maxIter=60, regParam=0.001, elasticNetParam=0.0, standardization=True
    )
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def fit_and_store(silver_rows: DataFrame, label: Column, model_path: str) -> None:
    """Fit the classifier to ``label`` on all given flights and store it under ``model_path``,
    in place of a model that lies there."""
    rows = scheduled_features(silver_rows).withColumn("_label", label.cast("double"))
    rows = spread(rows.select(*CATEGORICAL, *NUMERIC, "_label"))
    classifier_pipeline("_label").fit(rows).write().overwrite().save(model_path)


def score_stored(silver_rows: DataFrame, model_path: str) -> DataFrame:
    """``silver_rows`` with ``_p``, the chance that the model stored under ``model_path`` gives
    them. Only what is known before departure counts; nothing is fitted."""
    scored = PipelineModel.load(model_path).transform(scheduled_features(silver_rows))
    return scored.withColumn("_p", vector_to_array("probability")[1])


def completed_flights(silver: DataFrame) -> DataFrame:
    """Flights that arrived where planned, with a known arrival delay and departure time."""
    return silver.where(
        (F.col("CANCELLED") == 0) & (F.col("DIVERTED") == 0) & F.col("ARRIVAL_DELAY").isNotNull() & F.col(TS).isNotNull()
    )


def train_late_arrivals(silver: DataFrame, model_path: str) -> None:
    """Learn from completed flights which arrive more than 15 minutes late."""
    fit_and_store(completed_flights(silver), F.col("ARRIVAL_DELAY") > 15, model_path)


def score_late_arrivals(silver: DataFrame, model_path: str) -> DataFrame:
    """Each flight's chance to arrive late, by a model that ``train_late_arrivals`` stored, beside
    whether it did (NULL while unknown)."""
    scored = score_stored(silver.where(F.col(TS).isNotNull()), model_path)
    return scored.select(
        silver_column(scored, "AIRLINE"),
        "FLIGHT_NUMBER",
        silver_column(scored, "ORIGIN_AIRPORT"),
        silver_column(scored, "DESTINATION_AIRPORT"),
        TS,
        (F.col("ARRIVAL_DELAY") > 15).alias("LATE"),
        F.col("_p").alias("PROB_LATE"),
    )


def arrival_delay_classifier(silver: DataFrame, model_path: str) -> DataFrame:
    """Probability that each November-December flight arrives more than 15 minutes late, by a
    model of the earlier months."""
    train, test = split_by_month(completed_flights(silver))
    train_late_arrivals(train, model_path)
    return score_late_arrivals(test, model_path)


def silver_column(df: DataFrame, name: str) -> Column:
    """A code column restored to NULL where features stood in a placeholder."""
    return F.when(F.col(name) != "(none)", F.col(name)).alias(name)


def cancellation_risk_model(silver: DataFrame, model_path: str) -> DataFrame:
    """Probability that each November-December flight is cancelled, by a model of the earlier
    months, which is stored under ``model_path`` for ``score_stored``."""
    train, test = split_by_month(silver.where(F.col(TS).isNotNull() & F.col("CANCELLED").isin(0, 1)))
    fit_and_store(train, F.col("CANCELLED") == 1, model_path)
    scored = score_stored(test, model_path)
    return scored.select(
        silver_column(scored, "AIRLINE"), "FLIGHT_NUMBER", silver_column(scored, "ORIGIN_AIRPORT"), TS,
        "CANCELLED", F.col("_p").alias("PROB_CANCELLED"),
    )


# ---------------------------------------------------------------------------------------
# Arrival delay regression by segment medians


def _segment_medians(train: DataFrame, keys: list[str], name: str) -> DataFrame:
    med = nearest_rank_percentiles(train, keys, "ARRIVAL_DELAY", {name: (1, 2)}, f"{name}_n")
    return med.select(*keys, F.col(name).cast("double").alias(name), F.col(f"{name}_n"))


def _median_predictions(train: DataFrame, rows: DataFrame, fine_min_rows: int | None) -> DataFrame:
    """Predicts each row's delay by the training median of its most specific segment.

    Segments: (carrier, origin, hour) when it has at least ``fine_min_rows`` training rows
    (skipped when None), else (carrier, origin), else carrier, else all flights.
    """
    overall = _segment_medians(train.withColumn("_all", F.lit(1)), ["_all"], "_m0")
    by_airline = _segment_medians(train, ["AIRLINE"], "_m1")
    by_pair = _segment_medians(train, ["AIRLINE", "ORIGIN_AIRPORT"], "_m2")
    out = (
        rows.withColumn("_all", F.lit(1))
        .join(F.broadcast(overall), "_all", "left")
        .join(checked_broadcast(by_airline), "AIRLINE", "left")
        .join(checked_broadcast(by_pair), ["AIRLINE", "ORIGIN_AIRPORT"], "left")
    )
    prediction = F.coalesce("_m2", "_m1", "_m0")
    if fine_min_rows is not None:
        by_hour = _segment_medians(train, ["AIRLINE", "ORIGIN_AIRPORT", "_hour"], "_m3")
        out = out.join(checked_broadcast(by_hour), ["AIRLINE", "ORIGIN_AIRPORT", "_hour"], "left")
        prediction = F.when(F.col("_m3_n") >= fine_min_rows, F.col("_m3")).otherwise(prediction)
    return out.withColumn("PREDICTED_DELAY", prediction)


def _mae(scored: DataFrame) -> float:
    value = scored.agg(F.avg(F.abs(F.col("PREDICTED_DELAY") - F.col("ARRIVAL_DELAY"))).alias("m")).first()["m"]
    return float("inf") if value is None else float(value)


def arrival_delay_regression(silver: DataFrame, fine_min_rows: int = 40) -> DataFrame:
    """Predicted arrival delay minutes for November-December flights.

    Two candidate models, segment medians at (carrier, origin) and at (carrier, origin,
    hour), are compared on September-October after training on January-August; the one
    with the lower mean absolute error is refitted on January-October and scores the test
    months. Medians minimise absolute error and stay robust to the long tail of delays.
    """
    rows = completed_flights(silver).withColumn("_hour", F.hour(TS))
    train, test = split_by_month(rows)
    fit_part, check_part = train.where(_month() <= 8), train.where(_month() > 8)
    coarse = _mae(_median_predictions(fit_part, check_part, None))
    fine = _mae(_median_predictions(fit_part, check_part, fine_min_rows))
    chosen = fine_min_rows if fine < coarse else None
    scored = _median_predictions(train, test, chosen)
    return scored.select("AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", TS, "ARRIVAL_DELAY", "PREDICTED_DELAY")


# ---------------------------------------------------------------------------------------
# Daily departure forecast


def daily_departures(silver: DataFrame, airports: DataFrame, first: str, last: str) -> DataFrame:
    """Departures per (airport, date) for the given airports and every date in
    [first, last], days without flights counted as 0."""
    days = airports.select(
        "ORIGIN_AIRPORT", F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)))).alias("FLIGHT_DATE")
    )
    counts = (
        silver.where(F.col(TS).isNotNull())
        .join(checked_broadcast(airports), "ORIGIN_AIRPORT")
        .groupBy("ORIGIN_AIRPORT", F.to_date(TS).alias("FLIGHT_DATE"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return days.join(counts, ["ORIGIN_AIRPORT", "FLIGHT_DATE"], "left").select(
        "ORIGIN_AIRPORT", "FLIGHT_DATE", F.coalesce("_n", F.lit(0)).cast("long").alias("DEPARTURES")
    )


def _weekday_forecast(history: DataFrame, last_month_start: str, target: DataFrame, weeks: int | None) -> DataFrame:
    """Forecast = the airport's mean daily departures over its last month, scaled by the
    weekday's ratio to the airport's all-history daily mean (weeks None), or the mean of the
    same weekday over the last month (weeks given)."""
    hist = history.withColumn("_wd", iso_weekday("FLIGHT_DATE"))
    recent = hist.where(F.col("FLIGHT_DATE") >= F.to_date(F.lit(last_month_start)))
    level = recent.groupBy("ORIGIN_AIRPORT").agg(F.avg("DEPARTURES").alias("_level"))
    if weeks is None:
        overall = hist.groupBy("ORIGIN_AIRPORT").agg(F.avg("DEPARTURES").alias("_mean"))
        by_wd = hist.groupBy("ORIGIN_AIRPORT", "_wd").agg(F.avg("DEPARTURES").alias("_wd_mean"))
        factors = by_wd.join(overall, "ORIGIN_AIRPORT").select(
            "ORIGIN_AIRPORT", "_wd", F.when(F.col("_mean") > 0, F.col("_wd_mean") / F.col("_mean")).otherwise(1.0).alias("_f")
        )
        out = target.withColumn("_wd", iso_weekday("FLIGHT_DATE")).join(level, "ORIGIN_AIRPORT", "left").join(
            factors, ["ORIGIN_AIRPORT", "_wd"], "left"
        )
        return out.withColumn("FORECAST", F.coalesce(F.col("_level") * F.col("_f"), F.col("_level"), F.lit(0.0)))
    by_wd = recent.groupBy("ORIGIN_AIRPORT", "_wd").agg(F.avg("DEPARTURES").alias("_wd_mean"))
    out = target.withColumn("_wd", iso_weekday("FLIGHT_DATE")).join(by_wd, ["ORIGIN_AIRPORT", "_wd"], "left").join(
        level, "ORIGIN_AIRPORT", "left"
    )
    return out.withColumn("FORECAST", F.coalesce("_wd_mean", "_level", F.lit(0.0)))


def _level_forecast(history: DataFrame, last_month_start: str, target: DataFrame) -> DataFrame:
    recent = history.where(F.col("FLIGHT_DATE") >= F.to_date(F.lit(last_month_start)))
    level = recent.groupBy("ORIGIN_AIRPORT").agg(F.avg("DEPARTURES").alias("_level"))
    return target.join(level, "ORIGIN_AIRPORT", "left").withColumn("FORECAST", F.coalesce("_level", F.lit(0.0)))


def _abs_error(forecast: DataFrame) -> float:
    value = forecast.agg(F.sum(F.abs(F.col("FORECAST") - F.col("DEPARTURES"))).alias("e")).first()["e"]
    return float("inf") if value is None else float(value)


def daily_volume_forecast(silver: DataFrame, year: int | None = None, top: int = 20) -> DataFrame:
    """December daily departures forecast for the busiest origin airports.

    Candidates (last month's level, level times weekday profile, last month's same-weekday
    mean) are back-tested by forecasting November from January-October; the best is then
    applied to December from January-November. December values are never read before
    the forecast is made. ``year`` is that of the newest flight unless given.
    """
    year = year or silver.agg(F.max(F.year(TS)).alias("y")).first()["y"] or 1970
    y = str(year)
    history_rows = silver.where(F.col(TS).isNotNull() & (F.year(TS) == year) & (F.month(TS) <= 11))
    busiest = (
        history_rows.groupBy("ORIGIN_AIRPORT").agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("ORIGIN_AIRPORT")).limit(top).select("ORIGIN_AIRPORT")
    )
    history = daily_departures(history_rows, busiest, f"{y}-01-01", f"{y}-11-30")
    back_hist = history.where(F.col("FLIGHT_DATE") < F.to_date(F.lit(f"{y}-11-01")))
    back_target = history.where(F.col("FLIGHT_DATE") >= F.to_date(F.lit(f"{y}-11-01")))
    candidates = {
        "level": lambda h, start, t: _level_forecast(h, start, t),
        "profile": lambda h, start, t: _weekday_forecast(h, start, t, None),
        "same_weekday": lambda h, start, t: _weekday_forecast(h, start, t, 4),
    }
    errors = {name: _abs_error(make(back_hist, f"{y}-10-01", back_target)) for name, make in candidates.items()}
    best = min(errors, key=errors.get)
    december = daily_departures(silver, busiest, f"{y}-12-01", f"{y}-12-31")
    target = december.select("ORIGIN_AIRPORT", "FLIGHT_DATE", F.col("DEPARTURES").alias("ACTUAL"))
    forecast = candidates[best](history, f"{y}-11-01", target)
    return forecast.select(
        "ORIGIN_AIRPORT", F.col("FLIGHT_DATE").alias("FORECAST_DATE"), "ACTUAL",
        F.greatest(F.col("FORECAST"), F.lit(0.0)).alias("FORECAST"),
    )


# ---------------------------------------------------------------------------------------
# Airport clusters


def airport_delay_clusters(silver: DataFrame, k: int = 5, min_flights: int = 100, seed: int = 7) -> DataFrame:
    """Busy airports grouped into ``k`` clusters by standardised delay, cancellation share
    and taxi-out time.

    MLlib k-means is followed by Lloyd rounds on the final assignment until every airport
    is nearest to its own cluster's mean, so each centroid is exactly its members' mean.
    """
    feats = silver.groupBy(F.col("ORIGIN_AIRPORT").alias("AIRPORT")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("DEPARTURE_DELAY").alias("_delay"),
        (F.count_if(F.col("CANCELLED") == 1) / F.count(F.lit(1))).alias("_cancel"),
        F.avg(F.when(~F.coalesce(F.col("CANCELLED") == 1, F.lit(False)), F.col("TAXI_OUT"))).alias("_taxi"),
    ).where(F.col("_n") >= min_flights)
    all_rows = Window.partitionBy(F.lit(1))
    z = {}
    for src, out in [("_delay", "Z_DELAY"), ("_cancel", "Z_CANCEL"), ("_taxi", "Z_TAXI")]:
        mean = F.avg(src).over(all_rows)
        std = F.stddev_pop(src).over(all_rows)
        z[out] = F.when(std > 0, (F.col(src) - mean) / std).otherwise(F.lit(0.0))
    points = feats.select("AIRPORT", *[expr.alias(name) for name, expr in z.items()])
    points = points.fillna(0.0, subset=list(z))
    assembled = VectorAssembler(inputCols=list(z), outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features", predictionCol="CLUSTER").fit(assembled)
    assigned = model.transform(assembled).select("AIRPORT", *z, F.col("CLUSTER").cast("int"))
    return _lloyd_until_stable(assigned, list(z))


def _lloyd_until_stable(assigned: DataFrame, dims: list[str]) -> DataFrame:
    """Recomputes centroids as member means and reassigns points to the nearest one until
    no point moves, which ends as every round lowers the total squared distance. Only the
    k centroids (k x dims numbers) reach the driver."""
    current = assigned
    while True:
        centres = current.groupBy("CLUSTER").agg(*[F.avg(d).alias(d) for d in dims]).collect()
        distance = {
            row["CLUSTER"]: sum((F.col(d) - F.lit(float(row[d]))) ** 2 for d in dims) for row in centres
        }
        best = None
        for cluster, dist in sorted(distance.items()):
            candidate = F.struct(dist.alias("_d"), F.lit(cluster).alias("_c"))
            best = candidate if best is None else F.least(best, candidate)
        moved = current.withColumn("_new", best["_c"].cast("int"))
        if moved.where(F.col("_new") != F.col("CLUSTER")).limit(1).count() == 0:
            return current
        checkpoint_root(current.sparkSession)
        current = moved.select("AIRPORT", *dims, F.col("_new").alias("CLUSTER")).checkpoint(eager=True)


def _model_path(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, f"models/{name}")


def arrival_delay_classifier_query(spark, data_dir):
    return arrival_delay_classifier(silver_from_folder(spark, data_dir), _model_path(spark, "arrival_delay_classifier"))


def cancellation_risk_model_query(spark, data_dir):
    return cancellation_risk_model(silver_from_folder(spark, data_dir), _model_path(spark, "cancellation_risk_model"))


def arrival_delay_regression_query(spark, data_dir):
    return arrival_delay_regression(silver_from_folder(spark, data_dir))


def daily_volume_forecast_query(spark, data_dir):
    return daily_volume_forecast(silver_from_folder(spark, data_dir))


def airport_delay_clusters_query(spark, data_dir):
    return airport_delay_clusters(silver_from_folder(spark, data_dir))


def score_landed_flights_query(spark, data_dir):
    """Late-arrival chances of the landed flights, by a model trained on the year's flights."""
    path = _model_path(spark, "late_arrivals")
    train_late_arrivals(silver_from_folder(spark, data_dir), path)
    return score_late_arrivals(upsert_flights_silver_query(spark, data_dir), path)
