"""Spend segments and a purchase amount model, trained with Spark ML."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartledger.schema import PROFILE

MODEL_FEATURES = PROFILE + ["product_category_1", "product_category_2", "product_category_3"]


def spend_segments(users: DataFrame, k: int = 4, max_iter: int = 100, seed: int = 7) -> DataFrame:
    """Group users into ``k`` spending segments by total spend and purchase count.

    k-means runs on standardised features until the centres move less than
    the tolerance (or ``max_iter`` passes); each pass is one distributed
    aggregation. Users with a missing or non-finite total are left out.
    """
    usable = users.where(F.col("money_spend").isNotNull() & ~F.isnan("money_spend")
                         & (F.abs("money_spend") != F.lit(float("inf")))
                         & F.col("no_of_purchase").isNotNull())
    features = Pipeline(stages=[
        VectorAssembler(inputCols=["money_spend", "no_of_purchase"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, maxIter=max_iter,
               tol=1e-6, seed=seed),
    ])
    model = features.fit(usable)
    return model.transform(usable).select("user_id", F.col("segment").cast("int"),
                                          "money_spend", "no_of_purchase")


def purchase_amount_model(sales: DataFrame, is_test) -> DataFrame:
    """Fit a linear model of the amount on one-hot profile and category
    features; report test rows, model RMSE and the RMSE of the training mean."""
    # Each category value is prefixed with its feature name, so empty text
    # still makes a named indicator column.
    text = sales.select(*[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"),
                                                              F.lit("NULL"))).alias(c)
                          for c in MODEL_FEATURES],
                        F.col("purchase").alias("label"), is_test.alias("_test"))
    train, test = text.where(~F.col("_test")), text.where(F.col("_test"))
    indexed = [f"_{c}_idx" for c in MODEL_FEATURES]
    encoded = [f"_{c}_vec" for c in MODEL_FEATURES]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=MODEL_FEATURES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=1e-3,
                         elasticNetParam=0.0),
    ])
    model = pipeline.fit(train)
    mean = train.agg(F.avg("label")).scalar()
    scored = model.transform(test)
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((mean - F.col("label")) ** 2)).alias("baseline_rmse"))


def spend_drivers(users: DataFrame, penalty: float = 1.0) -> DataFrame:
    """What each profile attribute does to a user's spend when the others are held equal.

    A user's spend is explained by a base and one effect per attribute value, fitted by
    least squares with ``penalty`` times the sum of squared effects. ``average_spend`` is the
    plain mean of the users with the value; ``adjusted_spend`` is what all users would spend
    on average if each had it and kept their other attributes.

    Users are added up by profile, then by pairs of values, so that only a table with a row
    per pair of values, however many users there are, is solved on the driver.
    """
    usable = users.where(F.abs("money_spend") < float("inf"))
    profiles = usable.groupBy(*PROFILE).agg(F.count(F.lit(1)).alias("users"), F.sum("money_spend").alias("spend"))
    values = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in PROFILE])
    one = profiles.select("users", "spend", values.alias("values"), F.explode(values).alias("one"))
    singles = one.groupBy("one").agg(F.sum("users").alias("users"), F.sum("spend").alias("spend")).orderBy("one").collect()
    schema = "attribute string, value string, users bigint, average_spend double, adjusted_spend double"
    if not singles:
        return users.sparkSession.createDataFrame([], schema)
    place = {row["one"]: i for i, row in enumerate(singles)}
    together = np.zeros((len(place), len(place)))
    pairs = one.select("users", "one", F.explode("values").alias("other")).groupBy("one", "other")
    for one_value, other, count in pairs.agg(F.sum("users")).collect():
        together[place[one_value], place[other]] = count
    counts = np.array([row["users"] for row in singles], dtype=float)
    spends = np.array([row["spend"] for row in singles])
    total = counts.sum() / len(PROFILE)
    mean = spends.sum() / len(PROFILE) / total
    # Taking means out of both sides removes the base, which has no penalty.
    shares = counts / total
    effects = np.linalg.solve(together - total * np.outer(shares, shares) + penalty * np.eye(len(place)),
                              spends - counts * mean)
    own_mean = {c: sum(shares[i] * effects[i] for v, i in place.items() if v["attribute"] == c) for c in PROFILE}
    return users.sparkSession.createDataFrame(
        [(v["attribute"], v["value"], int(counts[i]), float(spends[i] / counts[i]),
          float(mean + effects[i] - own_mean[v["attribute"]])) for v, i in place.items()], schema)
