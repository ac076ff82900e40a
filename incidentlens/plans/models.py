"""Learned outputs: shooting risk scores, offense-group guesses, spatial clusters and a daily forecast.

Model fitting uses Spark ML estimators (distributed logistic regression and
k-means); feature building and scoring stay in DataFrame expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens import config
from incidentlens.plans.prepare import INCIDENT_COLUMNS, clean_lookup
from incidentlens.plans.trends import daily_calendar

RISK_CATEGORIES = [
    "OFFENSE_CODE_GROUP",
    "OFFENSE_DESCRIPTION",
    "CRIME_CLASS",
    "UCR",
    "DISTRICT",
    "Name",
    "DAY_OF_WEEK",
    "MONTH",
    "__hour",
]
RISK_SPLIT = dt.date(2023, 1, 1)


def shooting_risk_model(incidents: DataFrame, split: dt.date = RISK_SPLIT, reg: float = 0.01) -> DataFrame:
    """Fit P(shooting) on incidents dated before ``split`` and score those on or after it.

    Features are one-hot codes of offense, class, severity, district,
    neighbourhood, weekday, month and hour, fitted by logistic regression.
    Output: every test row with all incident columns and ``score`` in [0, 1].
    """
    feats = incidents.withColumn("__hour", F.col("TIME_HOUR").cast("string")).withColumn(
        "label", (F.col("SHOOTING") == config.SHOOTING).cast("double")
    )
    train = feats.filter(F.col("DATE") < F.lit(split))
    test = feats.filter(F.col("DATE") >= F.lit(split))
    idx = [f"__i_{c}" for c in RISK_CATEGORIES]
    vec = [f"__v_{c}" for c in RISK_CATEGORIES]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=RISK_CATEGORIES, outputCols=idx, handleInvalid="keep"),
            OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
            VectorAssembler(inputCols=vec, outputCol="__features"),
            LogisticRegression(featuresCol="__features", labelCol="label", regParam=reg, maxIter=50,
                               probabilityCol="__prob", rawPredictionCol="__raw", predictionCol="__pred"),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(*INCIDENT_COLUMNS, vector_to_array("__prob")[1].alias("score"))


def _normal_key(col: F.Column) -> F.Column:
    return F.upper(F.regexp_replace(col, r"\s+", ""))


def _tokens(col: F.Column) -> F.Column:
    return F.filter(F.split(F.upper(col), r"[^A-Z0-9]+"), lambda t: F.length(t) > 1)


def offense_group_classifier(unmatched: DataFrame, offense_codes: DataFrame) -> DataFrame:
    """Guess an offense group for each unmatched description, learned from the lookup's descriptions.

    First by the lookup description equal after upper-casing and removing
    white space (most frequent group among such rows, ties to the smaller
    name); otherwise by token votes weighted by inverse document frequency
    over the lookup's descriptions. Descriptions sharing no token get null.
    """
    codes = clean_lookup(offense_codes).filter(
        F.col("OFFENSE_DESCRIPTION").isNotNull() & F.col("OFFENSE_CODE_GROUP").isNotNull()
    )
    descs = unmatched.filter(F.col("OFFENSE_DESCRIPTION").isNotNull()).select("OFFENSE_DESCRIPTION").distinct()

    by_key = codes.groupBy(_normal_key(F.col("OFFENSE_DESCRIPTION")).alias("__key"), "OFFENSE_CODE_GROUP").agg(
        F.count(F.lit(1)).alias("__k")
    )
    key_rank = Window.partitionBy("__key").orderBy(F.desc("__k"), "OFFENSE_CODE_GROUP")
    key_group = by_key.withColumn("__r", F.row_number().over(key_rank)).filter("__r = 1").select(
        "__key", F.col("OFFENSE_CODE_GROUP").alias("__exact")
    )

    lookup_tokens = codes.select(
        F.explode(F.array_distinct(_tokens(F.col("OFFENSE_DESCRIPTION")))).alias("token"), "OFFENSE_CODE_GROUP"
    )
    docs = codes.count()
    df = lookup_tokens.groupBy("token").agg(F.count(F.lit(1)).alias("__df"))
    weights = lookup_tokens.groupBy("token", "OFFENSE_CODE_GROUP").agg(F.count(F.lit(1)).alias("__tf")).join(df, "token")
    weights = weights.withColumn("__w", F.col("__tf") * F.log(F.lit(float(docs + 1)) / F.col("__df")))

    desc_tokens = descs.select("OFFENSE_DESCRIPTION", F.explode(F.array_distinct(_tokens(F.col("OFFENSE_DESCRIPTION")))).alias("token"))
    votes = desc_tokens.join(weights, "token").groupBy("OFFENSE_DESCRIPTION", "OFFENSE_CODE_GROUP").agg(
        F.sum("__w").alias("__score")
    )
    vote_rank = Window.partitionBy("OFFENSE_DESCRIPTION").orderBy(F.desc("__score"), "OFFENSE_CODE_GROUP")
    voted = votes.withColumn("__r", F.row_number().over(vote_rank)).filter("__r = 1").select(
        "OFFENSE_DESCRIPTION", F.col("OFFENSE_CODE_GROUP").alias("__voted")
    )

    keyed = descs.withColumn("__key", _normal_key(F.col("OFFENSE_DESCRIPTION")))
    return (
        keyed.join(key_group, "__key", "left")
        .join(voted, "OFFENSE_DESCRIPTION", "left")
        .select("OFFENSE_DESCRIPTION", F.coalesce("__exact", "__voted").alias("predicted_group"))
    )


def kmeans_hotspots(incidents: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster incident points into ``k`` hotspots with Spark ML k-means (planar degrees).

    One row per cluster: id, centre, rows, mean distance of its rows to the
    centre, and the most frequent neighbourhood among them.
    """
    points = incidents.select("X", "Y", "Name").filter(F.col("X").isNotNull() & F.col("Y").isNotNull())
    assembled = VectorAssembler(inputCols=["X", "Y"], outputCol="__features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="__features", predictionCol="cluster", maxIter=40).fit(assembled)
    centres = model.clusterCenters()
    cx = F.element_at(F.array(*[F.lit(float(c[0])) for c in centres]), F.col("cluster") + 1)
    cy = F.element_at(F.array(*[F.lit(float(c[1])) for c in centres]), F.col("cluster") + 1)
    labelled = model.transform(assembled).select("cluster", "X", "Y", "Name", cx.alias("center_x"), cy.alias("center_y"))
    dist = F.sqrt((F.col("X") - F.col("center_x")) ** 2 + (F.col("Y") - F.col("center_y")) ** 2)
    stats = labelled.groupBy("cluster", "center_x", "center_y").agg(
        F.count(F.lit(1)).alias("n"), F.avg(dist).alias("mean_distance")
    )
    names = labelled.groupBy("cluster", "Name").agg(F.count(F.lit(1)).alias("__k"))
    top = names.withColumn(
        "__r", F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("__k"), "Name"))
    ).filter("__r = 1").select("cluster", F.col("Name").alias("main_neighbourhood"))
    return stats.join(top, "cluster", "left").withColumn("cluster", F.col("cluster").cast("int"))


FORECAST_START = dt.date(2024, 12, 1)
FORECAST_END = dt.date(2024, 12, 31)


def daily_count_forecast(incidents: DataFrame, start: dt.date = FORECAST_START, end: dt.date = FORECAST_END,
                         recent_days: int = 28) -> DataFrame:
    """Forecast daily incident rows from ``start`` to ``end`` from history before ``start``.

    forecast = recent level x weekday factor x seasonal factor, where the
    level is the mean of the last ``recent_days`` days, the weekday factor is
    each weekday's mean over the last 52 weeks relative to the overall mean,
    and the seasonal factor is the average, over earlier years, of the mean
    in the target window relative to the ``recent_days`` days before it.
    """
    daily = incidents.filter(F.col("DATE").isNotNull()).groupBy("DATE").agg(F.count(F.lit(1)).alias("n"))
    history = daily_calendar(daily.filter(F.col("DATE") < F.lit(start))).cache()
    lo_recent = start - dt.timedelta(days=recent_days)
    lo_year = start - dt.timedelta(days=364)
    level = history.filter(F.col("DATE") >= F.lit(lo_recent)).agg(F.avg("n")).first()[0]
    last_year = history.filter(F.col("DATE") >= F.lit(lo_year))
    overall = last_year.agg(F.avg("n")).first()[0] or 1.0
    weekday = last_year.groupBy(F.dayofweek("DATE").alias("__wd")).agg((F.avg("n") / F.lit(overall)).alias("__wf"))

    # Seasonal ratios of earlier years, all from one aggregate row.
    span = (end - start).days
    exprs, years = [], []
    oldest = history.agg(F.min("DATE")).first()[0] or start
    for back in range(1, start.year - oldest.year + 1):
        try:
            s = start.replace(year=start.year - back)
        except ValueError:
            continue
        e = s + dt.timedelta(days=span)
        b0, b1 = s - dt.timedelta(days=recent_days), s - dt.timedelta(days=1)
        in_t = F.col("DATE").between(F.lit(s), F.lit(e))
        in_b = F.col("DATE").between(F.lit(b0), F.lit(b1))
        exprs += [
            F.avg(F.when(in_t, F.col("n"))).alias(f"t{back}"),
            F.count(F.when(in_t, F.col("n"))).alias(f"k{back}"),
            F.avg(F.when(in_b, F.col("n"))).alias(f"b{back}"),
            F.count(F.when(in_b, F.col("n"))).alias(f"kb{back}"),
        ]
        years.append(back)
    row = history.agg(*exprs).first() if exprs else None
    ratios = [
        row[f"t{y}"] / row[f"b{y}"]
        for y in years
        if row[f"k{y}"] == span + 1 and row[f"kb{y}"] == recent_days and row[f"b{y}"]
    ] if row else []
    season = sum(ratios) / len(ratios) if ratios else 1.0
    days = history.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("DATE"))
    level_c = F.lit(float(level or 0.0))
    return (
        days.withColumn("__wd", F.dayofweek("DATE"))
        .join(F.broadcast(weekday), "__wd", "left")
        .select("DATE", F.greatest(F.lit(0.0), level_c * F.coalesce("__wf", F.lit(1.0)) * F.lit(season)).alias("forecast"))
    )
