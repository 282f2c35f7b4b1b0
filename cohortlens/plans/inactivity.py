"""Which users are about to go inactive, learned from their past activity.

Time is cut into periods of ``days`` days, counted back from the latest activity of anyone. The last one
is what is to be predicted; earlier ones, and only they, teach the model. For each of them, users are
described by their activity before it, and the label says whether they were inactive during it.

Users enter the model in bands of recency, activity and age. The number of combinations is bounded
whatever the number of users, so one distributed count per combination is all that training needs; a
logistic regression on the counts then takes seconds. Counts are exact, so scores do not depend on how
the data is partitioned.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import lookback_start
from cohortlens.operators import stack_by_key
from cohortlens.sources import TableSet
from cohortlens.sources.workspace import scratch_table

DAYS = 30
TAUGHT_PERIODS = 3
BANDS = {"recency": 12, "recent": 10, "earlier": 12, "busy_periods": 13, "age": 8}


def _doubling_band(amount: Column, bands: int) -> Column:
    """0 for nothing, then one band for each doubling, up to the last of ``bands``."""
    return F.least(F.length(F.bin(amount.cast("bigint"))) - F.when(amount == 0, 1).otherwise(0), F.lit(bands - 1)).cast("int")


def activity_periods(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame, days: int = DAYS) -> DataFrame:
    """``user_id, age, periods``: what each user did in each period, as a map from its number to events.

    Period 0 begins ``days`` days before the latest activity of anyone and includes that; higher numbers lie
    further back. ``age`` is the number of the period in which the account was made.
    """
    events = stack_by_key("user_id", [
        photos.select("user_id", F.col("created_dat").alias("moment")),
        likes.select("user_id", F.col("created_at").alias("moment")),
        comments.select("user_id", F.col("created_at").alias("moment")),
    ]).where("user_id is not null and moment is not null")
    cutoff = lookback_start(events.agg(F.max("moment")).scalar(), days)
    seconds = lambda since: F.unix_micros(cutoff.cast("timestamp")) - F.unix_micros(since.cast("timestamp"))
    # A moment exactly at a period's start belongs to that period.
    period = lambda since: F.greatest(F.lit(0), F.ceil(seconds(since) / F.lit(days * 86_400_000_000)).cast("int"))
    per_period = events.groupBy("user_id", period(F.col("moment")).alias("period")).agg(F.count(F.lit(1)).alias("events"))
    per_user = per_period.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("period", "events"))).alias("periods"))
    return (
        users.select(F.col("id").alias("user_id"), period(F.col("created_at")).alias("age"))
        .join(per_user, "user_id", "left")
        .select("user_id", "age", F.coalesce("periods", F.create_map().cast("map<int,bigint>")).alias("periods"))
    )


def described(users: DataFrame, upto: int) -> DataFrame:
    """Users as they were before period ``upto``: bands of what they did, and whether they were ``inactive`` in it."""
    past = F.filter(F.map_entries("periods"), lambda e: e["key"] > upto)
    last = F.array_min(F.transform(past, lambda e: e["key"]))
    total = lambda entries: F.aggregate(entries, F.lit(0).cast("bigint"), lambda n, e: n + e["value"])
    return users.select(
        "*",
        F.coalesce(F.least(last - upto, F.lit(BANDS["recency"] - 1)), F.lit(0)).cast("int").alias("recency"),
        _doubling_band(total(F.filter(past, lambda e: e["key"] == upto + 1)), BANDS["recent"]).alias("recent"),
        _doubling_band(total(F.filter(past, lambda e: e["key"] > upto + 1)), BANDS["earlier"]).alias("earlier"),
        F.least(F.size(past), F.lit(BANDS["busy_periods"] - 1)).cast("int").alias("busy_periods"),
        _doubling_band(F.greatest(F.col("age") - upto, F.lit(0)), BANDS["age"]).alias("age_band"),
        (~F.map_contains_key("periods", F.lit(upto))).alias("inactive"),
    )


def inactivity_risk(
    users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame, days: int = DAYS
) -> DataFrame:
    """``user_id, became_inactive, inactivity_score`` for every user.

    ``became_inactive`` says whether the user did nothing in the last ``days`` days before the latest activity
    of anyone, and ``inactivity_score`` is the probability of that as seen before these days began. It is
    never null: users without any history get the share of such users that stayed inactive.
    """
    history = scratch_table(activity_periods(users, photos, likes, comments, days), "activity-periods")
    bands = ["recency", "recent", "earlier", "busy_periods", "age_band"]
    taught = None
    for period in range(1, TAUGHT_PERIODS + 1):
        known = described(history.where(F.col("age") > period), period).groupBy(*bands, "inactive").agg(F.count(F.lit(1)).alias("users"))
        taught = known if taught is None else taught.unionByName(known)
    cells = taught.groupBy(*bands, "inactive").agg(F.sum("users").cast("double").alias("users"))
    # One more user of each outcome without history: there is always something to learn from.
    nobody = history.sparkSession.createDataFrame([(*[0] * len(bands), outcome, 1.0) for outcome in (True, False)], cells.schema)
    cells = cells.unionByName(nobody).withColumn("label", F.col("inactive").cast("double"))
    cells = cells.orderBy(*bands, "inactive", "users").coalesce(1)
    sizes = [*list(BANDS.values())[:-1], BANDS["age"]]
    encoder = OneHotEncoder(inputCols=bands, outputCols=[f"{b}_is" for b in bands], handleInvalid="keep", dropLast=False)
    every_band = history.sparkSession.range(max(sizes)).select(*[F.least("id", F.lit(n - 1)).cast("int").alias(b) for b, n in zip(bands, sizes)])
    describe = Pipeline(stages=[encoder, VectorAssembler(inputCols=encoder.getOutputCols(), outputCol="features")]).fit(every_band)
    model = LogisticRegression(weightCol="users", regParam=1e-4).fit(describe.transform(cells))
    scored = model.transform(describe.transform(described(history, 0)))
    return scored.select(
        "user_id", F.col("inactive").alias("became_inactive"), F.round(vector_to_array("probability")[1], 6).alias("inactivity_score")
    )


def inactivity_risk_job(spark: SparkSession, location: str) -> DataFrame:
    """Learn from the activity in a data set which users will go inactive, and score every user."""
    t = TableSet(spark, location)
    return inactivity_risk(t["users"], t["photos"], t["likes"], t["comments"])
