"""Learned models over the access logs: latency prediction, traffic shapes, outliers.

* ``turnaround_time_model`` predicts the store's processing time of a
  request from its other logged attributes with a random forest (Spark
  MLlib), trained on earlier days and evaluated on later ones.  Averaging
  many trees keeps the rare very slow requests from dominating the fit.
* ``traffic_clusters`` groups databases by the shape of their traffic over
  the hours of the day with k-means.
* ``outlier_scores`` scores every request with stochastic outlier
  selection (SOS; Janssens et al., 2012) among requests of the same
  operation and size class.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbeam.functions import keys as K

# Ship this module's code with the Python tasks, so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CATEGORICAL = ["operation", "bucket", "client_family", "httpstatus", "errorcode", "authtype", "tlsversion"]
NUMERIC = ["hour_of_day", "log_objectsize", "log_bytessent", "has_objectsize", "has_bytessent", "key_depth"]


def _log1p_or_missing(col: str):
    return F.when(F.col(col).isNotNull(), F.log1p(F.greatest(F.col(col), F.lit(0)))).otherwise(F.lit(-1.0))


def turnaround_features(logs: DataFrame) -> DataFrame:
    """Model inputs of every timed row with a turnaround time, plus ``label``.

    Only the hour of day is taken from the request time; total and
    turnaround time are never inputs.  Numeric inputs are never NULL
    (missing values get their own code), and categorical NULLs are
    indexed as a category of their own.
    """
    return logs.where(
        F.col("requesttimestamp").isNotNull() & F.col("turnaroundtime").isNotNull()
    ).select(
        "requestid",
        "requesttimestamp",
        "requestdate",
        "operation",
        "bucket",
        K.client_family(F.col("useragent")).alias("client_family"),
        "httpstatus",
        "errorcode",
        "authtype",
        "tlsversion",
        F.hour("requesttimestamp").cast("double").alias("hour_of_day"),
        _log1p_or_missing("objectsize").alias("log_objectsize"),
        _log1p_or_missing("bytessent").alias("log_bytessent"),
        F.col("objectsize").isNotNull().cast("double").alias("has_objectsize"),
        F.col("bytessent").isNotNull().cast("double").alias("has_bytessent"),
        F.coalesce(K.depth(F.col("key")).cast("double"), F.lit(-1.0)).alias("key_depth"),
        F.col("turnaroundtime").cast("double").alias("label"),
    )


def turnaround_pipeline(seed: int = 7) -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_mean" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            # each category becomes its mean label, so their number has no limit
            TargetEncoder(inputCols=indexed, outputCols=encoded, targetType="continuous", handleInvalid="keep"),
            # plain numbers: the encoder's columns still say that they hold categories
            SQLTransformer(statement=f"SELECT *, {', '.join(f'{c} + 0 AS {c}_value' for c in encoded)} FROM __THIS__"),
            VectorAssembler(inputCols=[*[f"{c}_value" for c in encoded], *NUMERIC], outputCol="features"),
            RandomForestRegressor(numTrees=50, maxDepth=8, maxBins=64, minInstancesPerNode=10, seed=seed),
        ]
    )


def turnaround_time_model(
    logs: DataFrame,
    split_date: str,
    model_path: str | None = None,
    predictions_path: str | None = None,
    seed: int = 7,
) -> DataFrame:
    """Train on rows before ``split_date``, test on the rest; one row of error figures.

    ``baseline_rmse`` is the test error of always predicting the training
    mean; ``rmse`` is the model's.  The fitted pipeline is saved to
    ``model_path`` and the test predictions to ``predictions_path``; both
    must not exist yet.
    """
    spark = logs.sparkSession
    data = turnaround_features(logs)
    split = F.to_date(F.lit(split_date))
    train = data.where(F.col("requestdate") < split).persist()
    test = data.where(~(F.col("requestdate") < split))
    train_rows, mean = train.agg(F.count(F.lit(1)), F.avg("label")).first()
    model = turnaround_pipeline(seed).fit(train)
    if model_path:
        model.write().save(model_path)
    predicted = model.transform(test)
    if predictions_path:
        predicted.select(
            "requestid", "requesttimestamp", "operation", "label", "prediction"
        ).write.mode("errorifexists").parquet(predictions_path)
        predicted = spark.read.parquet(predictions_path)
    rmse = RegressionEvaluator(metricName="rmse").evaluate(predicted)
    test_rows, baseline = predicted.agg(
        F.count(F.lit(1)), F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2))
    ).first()
    train.unpersist()
    return spark.createDataFrame(
        [(int(train_rows), int(test_rows), float(baseline) if baseline is not None else None, float(rmse))],
        "train_rows bigint, test_rows bigint, baseline_rmse double, rmse double",
    )


def hourly_profile(logs: DataFrame) -> DataFrame:
    """Per database (key segment 3): requests and share of them in each UTC hour of day."""
    timed = logs.where(F.col("requesthour").isNotNull())
    counts = (
        timed.groupBy(K.segment(F.col("key"), 3).alias("database"))
        .pivot("requesthour", list(range(24)))
        .agg(F.count(F.lit(1)))
        .na.fill(0)
    )
    hours = [F.col(str(h)) for h in range(24)]
    total = sum(hours[1:], hours[0])
    return counts.where(F.col("database").isNotNull()).select(
        "database",
        total.alias("requests"),
        F.array(*[(h / total).cast("double") for h in hours]).alias("hourly_share"),
    )


def traffic_clusters(logs: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster databases by their share of requests in each hour of the day.

    Returns one row per database: its cluster, requests, busiest hour, its
    24 hourly shares and its distance to the cluster centre.
    """
    profiles = hourly_profile(logs).persist()
    n = profiles.count()
    spark = logs.sparkSession
    if n == 0:
        profiles.unpersist()
        return spark.createDataFrame(
            [], "database string, cluster int, requests bigint, peak_hour int, hourly_share array<double>, distance double"
        )
    vectors = profiles.withColumn("features", array_to_vector("hourly_share"))
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    centers = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster int, center array<double>",
    )
    assigned = model.transform(vectors).join(F.broadcast(centers), "cluster")
    peak = F.array_position("hourly_share", F.array_max("hourly_share")) - 1
    distance = F.sqrt(
        F.aggregate(
            F.zip_with("hourly_share", "center", lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    out = assigned.select(
        "database",
        F.col("cluster").cast("int").alias("cluster"),
        "requests",
        peak.cast("int").alias("peak_hour"),
        "hourly_share",
        distance.alias("distance"),
    )
    profiles.unpersist()
    return out


# Stochastic outlier selection ----------------------------------------

SOS_STEP = 0.05


def _sos_probabilities(values: np.ndarray, counts: np.ndarray, perplexity: float) -> np.ndarray:
    """SOS outlier probability of a point at each distinct value.

    ``values`` are distinct 1-D feature values and ``counts`` how many
    points share each.  Affinities, binding probabilities and outlier
    probabilities are those of SOS over all the points, computed per
    distinct value with multiplicities (a point never binds to itself).
    """
    u = len(values)
    total = counts.sum()
    if total < 2:
        return np.full(u, np.nan)
    h = min(perplexity, total - 1)
    d2 = (values[:, None] - values[None, :]) ** 2
    others = np.tile(counts.astype(float), (u, 1))
    others[np.arange(u), np.arange(u)] -= 1
    target = math.log(h)
    lo = np.full(u, 0.0)
    hi = np.full(u, np.inf)
    beta = np.ones(u)
    for _ in range(64):
        aff = np.exp(-d2 * beta[:, None])
        z = (others * aff).sum(axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            b = aff / z[:, None]
            ent = -(others * np.where(b > 0, b * np.log(b), 0.0)).sum(axis=1)
        high = ent > target
        lo = np.where(high, beta, lo)
        hi = np.where(high, hi, beta)
        beta = np.where(np.isinf(hi), beta * 2, (lo + hi) / 2)
    aff = np.exp(-d2 * beta[:, None])
    z = (others * aff).sum(axis=1)
    b = aff / z[:, None]
    # log p_j = sum over other points i of log(1 - b_ij)
    log_keep = np.log1p(-np.clip(b, 0.0, 1.0 - 1e-15))
    senders = np.tile(counts.astype(float)[:, None], (1, u))
    senders[np.arange(u), np.arange(u)] -= 1
    return np.exp((senders * log_keep).sum(axis=0))


def _sos_group(perplexity: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("level")
        probs = _sos_probabilities(
            pdf["level"].to_numpy(dtype=float) * SOS_STEP, pdf["n"].to_numpy(dtype=float), perplexity
        )
        return pd.DataFrame(
            {"peer_group": pdf["peer_group"], "level": pdf["level"], "outlier_probability": probs}
        )

    return run


def outlier_scores(logs: DataFrame, perplexity: float = 30.0) -> DataFrame:
    """SOS outlier probability of every request's processing time among its peers.

    Peers share the operation and the power-of-two class of the object
    size.  The feature is ``ln(1 + turnaroundtime)`` on a grid of 0.05, so
    a peer group is described by at most a few hundred distinct levels
    with their request counts, whatever its size: the SOS sums over all
    requests of the group are computed from those counts, and each request
    then takes the probability of its level.
    """
    rows = logs.where(F.col("turnaroundtime").isNotNull()).select(
        "requestid",
        "requesttimestamp",
        "operation",
        "key",
        "objectsize",
        "turnaroundtime",
        F.concat_ws(
            "|",
            F.col("operation"),
            F.coalesce(F.floor(F.log2(F.col("objectsize") + 1)).cast("string"), F.lit("none")),
        ).alias("peer_group"),
        F.round(F.log1p(F.greatest(F.col("turnaroundtime"), F.lit(0))) / SOS_STEP).cast("long").alias("level"),
    )
    levels = rows.groupBy("peer_group", "level").agg(F.count(F.lit(1)).alias("n"))
    probs = levels.groupBy("peer_group").applyInPandas(
        _sos_group(perplexity), "peer_group string, level long, outlier_probability double"
    )
    # Usually few rows, but they grow with the operation texts in the log:
    # adaptive execution decides whether to broadcast them.
    return rows.join(probs, ["peer_group", "level"]).select(
        "requestid",
        "requesttimestamp",
        "operation",
        "key",
        "objectsize",
        "turnaroundtime",
        "peer_group",
        "outlier_probability",
    )
