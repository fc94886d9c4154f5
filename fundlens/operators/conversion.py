"""Predicting whether a new depositor starts trading within a week.

A user *converts* when a closed trade on one of their real logins falls in
the seven days from their first real deposit.  The features describe the
registration and the first deposit only, so a score is available on the day
of the first deposit:

* hours from registration to the first deposit (0 with a flag when the
  registration time is unknown or later than the deposit),
* the first deposit's amount (log scale; simultaneous first deposits are
  summed), hour and weekday, and the registration's hour, weekday and whether
  it was stamped exactly at midnight,
* the number of real logins the user holds,
* the country, normalised for case and spacing and hashed into a fixed
  number of buckets, so no vocabulary is collected to the driver.

Everything is grouped per login first and then per user (partial aggregates),
so a hot login or user costs one combined row per task, not a gathered list.
The model is a logistic regression trained by MLlib on the users whose id
hashes into the training share; every user is scored, the rest are held out
to measure it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.timefmt import seconds_between
from fundlens.operators import accounts as A
from fundlens.session import work_root

DEFAULT_HORIZON_DAYS = 7
HELD_OUT_SHARE = 5  # one user in five (by id hash) is held out
COUNTRY_BUCKETS = 64
NUMERIC_FEATURES = ["hours_to_deposit", "registration_unknown", "log_first_amount",
                    "deposit_hour", "deposit_weekday", "registration_hour",
                    "registration_weekday", "registered_at_midnight", "real_logins"]


def country_key(country: str = "country") -> F.Column:
    """Country text lower-cased, trimmed and with runs of whitespace as one space."""
    return F.lower(F.trim(F.regexp_replace(F.col(country), r"\s+", " ")))


def conversion_features(users: DataFrame, logins: DataFrame, operations: DataFrame,
                        orders: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """One row per depositing user: features, ``converted`` label and ``split``.

    Users are the uuids of ``tb_users`` with a real deposit of known time;
    their registration is the earliest known one and their country the
    smallest normalised spelling.  The trades reach up to the latest one: users
    whose days are not over by then have the split ``open``, and no label
    unless they have traded already.
    """
    real = A.real_logins(logins)
    first_per_login = (A.deposits(operations)
                       .filter(F.col("operation_date").isNotNull())
                       .groupBy("login", "operation_date")
                       .agg(F.sum("amount").alias("amount"))
                       .groupBy("login")
                       .agg(F.min(F.struct("operation_date", "amount")).alias("first")))
    first = (first_per_login.join(real, "login")
             .groupBy("user_uid")
             .agg(F.min(F.col("first.operation_date")).alias("first_deposit_at")))
    # Simultaneous first deposits on several logins of one user: summed.
    first_amount = (first_per_login.join(real, "login")
                    .join(first.select("user_uid", "first_deposit_at"), "user_uid")
                    .filter(F.col("first.operation_date") == F.col("first_deposit_at"))
                    .groupBy("user_uid").agg(F.sum("first.amount").alias("first_amount")))
    logins_held = real.groupBy("user_uid").agg(F.count(F.lit(1)).alias("real_logins"))
    profile = users.groupBy("uuid").agg(F.min("registration_date").alias("registration_date"),
                                        F.min(country_key()).alias("country"))
    week_end = F.timestamp_add("DAY", F.lit(horizon_days), F.col("first_deposit_at"))
    # Deposits are joined to the logins first, so that trades are shuffled once.
    trades = (orders.filter(F.col("order_close_date").isNotNull())
              .select("login", "order_close_date")
              .join(real.join(first, "user_uid"), "login")
              .filter((F.col("order_close_date") >= F.col("first_deposit_at"))
                      & (F.col("order_close_date") <= week_end))
              .groupBy("user_uid").agg(F.lit(1).alias("converted")))
    base = (profile.join(first.withColumnRenamed("user_uid", "uuid"), "uuid")
            .join(first_amount.withColumnRenamed("user_uid", "uuid"), "uuid", "left")
            .join(logins_held.withColumnRenamed("user_uid", "uuid"), "uuid", "left")
            .join(trades.withColumnRenamed("user_uid", "uuid"), "uuid", "left"))
    latest = orders.agg(F.max("order_close_date").cast("string")).first()[0]
    over = F.coalesce(week_end <= F.lit(latest).cast("timestamp_ntz"), F.lit(False))
    reg, dep = F.col("registration_date"), F.col("first_deposit_at")
    known = reg.isNotNull() & (reg <= dep)
    return base.select(
        "uuid", "country", "registration_date", "first_deposit_at",
        F.when(known, seconds_between(reg, dep) / 3600.0).otherwise(0.0).alias("hours_to_deposit"),
        F.when(known, 0.0).otherwise(1.0).alias("registration_unknown"),
        F.log1p(F.abs(F.coalesce(F.col("first_amount"), F.lit(0)).cast("double"))).alias("log_first_amount"),
        F.hour(dep).cast("double").alias("deposit_hour"),
        F.dayofweek(dep).cast("double").alias("deposit_weekday"),
        F.coalesce(F.hour(reg), F.lit(0)).cast("double").alias("registration_hour"),
        F.coalesce(F.dayofweek(reg), F.lit(0)).cast("double").alias("registration_weekday"),
        F.when(reg == F.date_trunc("DAY", reg), 1.0).otherwise(0.0).alias("registered_at_midnight"),
        F.coalesce(F.col("real_logins"), F.lit(0)).cast("double").alias("real_logins"),
        F.coalesce(F.col("converted"), F.when(over, 0)).cast("double").alias("converted"),
        F.when(~over, F.lit("open")).when(F.pmod(F.xxhash64("uuid"), F.lit(HELD_OUT_SHARE)) == 0, F.lit("held_out"))
        .otherwise(F.lit("train")).alias("split"))


def conversion_pipeline(numeric: list[str] | None = None) -> Pipeline:
    """Feature assembly, scaling and logistic regression on ``converted``."""
    numeric = numeric or NUMERIC_FEATURES
    return Pipeline(stages=[
        FeatureHasher(inputCols=["country"], outputCol="country_vec", numFeatures=COUNTRY_BUCKETS,
                      categoricalCols=["country"]),
        VectorAssembler(inputCols=numeric + ["country_vec"], outputCol="raw_features",
                        handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="converted", maxIter=50, regParam=0.01),
    ])


def fit_conversion_model(features: DataFrame, numeric: list[str] | None = None) -> PipelineModel:
    """Train on the ``train`` split (features are checkpointed: several passes read them)."""
    return conversion_pipeline(numeric).fit(features.filter(F.col("split") == "train"))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every user with the predicted probability of converting and a 0/1 prediction."""
    scored = model.transform(features)
    return scored.select(
        "uuid", "country", "first_deposit_at", "split",
        F.col("converted").cast("int").alias("converted"),
        vector_to_array("probability")[1].alias("conversion_probability"),
        F.col("prediction").cast("int").alias("predicted"))


def deposit_conversion_model(users: DataFrame, logins: DataFrame, operations: DataFrame,
                             orders: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Fit the model and score every depositing user; ``split`` tells held-out users and those whose days are not over."""
    work_root(users.sparkSession)
    features = conversion_features(users, logins, operations, orders, horizon_days).checkpoint()
    return score(fit_conversion_model(features), features)


def held_out_quality(scored: DataFrame) -> DataFrame:
    """Held-out rows: count, base rate, accuracy and area under the ROC curve."""
    held = scored.filter(F.col("split") == "held_out")
    auc = BinaryClassificationEvaluator(rawPredictionCol="conversion_probability", labelCol="converted",
                                        metricName="areaUnderROC").evaluate(
        held.withColumn("converted", F.col("converted").cast("double")))
    return held.agg(F.count(F.lit(1)).alias("users"),
                    F.avg("converted").alias("base_rate"),
                    F.avg((F.col("converted") == F.col("predicted")).cast("double")).alias("accuracy"),
                    F.lit(auc).alias("auc"))


def conversion_model_quality(users: DataFrame, logins: DataFrame, operations: DataFrame,
                             orders: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Fit the conversion model and report its held-out quality (one row)."""
    return held_out_quality(deposit_conversion_model(users, logins, operations, orders, horizon_days))
