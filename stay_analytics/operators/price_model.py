"""Fair nightly price estimated from listing attributes with Spark MLlib.

The model learns log(1 + price) from room type, neighbourhood, capacity,
rooms, location, minimum stay and review signals, using a gradient-boosted
tree ensemble. Training and scoring are MLlib pipeline stages, so feature
encoding, imputation and tree building run as distributed Spark jobs; the
driver only holds the fitted trees.

Training uses the latest snapshot of each listing that has a positive
numeric price; every current listing is scored, priced or not. Attributes that
the listings lack, or that no priced listing has, are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.functions.prices import price_number
from stay_analytics.operators.snapshots import latest_by_key
from stay_analytics.session import ensure_checkpoint_dir

CATEGORICAL = ("room_type", "neighbourhood_cleansed")
NUMERIC = (
    "accommodates", "bathrooms", "bedrooms", "latitude", "longitude",
    "minimum_nights", "number_of_reviews", "review_scores_rating",
    "reviews_per_month",
)


def price_features(listings: DataFrame) -> DataFrame:
    """Latest snapshot per listing with typed features and the log-price label.

    Only the model's columns are projected before taking the latest
    snapshot: the packed row inside ``max_by`` cannot be pruned by the
    optimizer, so long text such as descriptions would otherwise be
    shuffled for nothing.
    """
    needed = ["id", "last_scraped", "price", *CATEGORICAL, *NUMERIC]
    present = [F.col(c) if c in listings.columns else F.lit(None).cast("string").alias(c) for c in needed]
    current = latest_by_key(listings.select(*present), "id", "last_scraped")
    cols = [F.col("id")]
    cols += [F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL]
    cols += [F.col(c).cast("double").alias(c) for c in NUMERIC]
    priced = price_number("price")
    cols += [priced.alias("price_num"), F.log1p(priced).alias("label")]
    return current.select(*cols)


def price_pipeline(
    seed: int = 7, max_iter: int = 30, max_depth: int = 3, min_leaf: int = 100, step: float = 0.1, numeric: Sequence[str] = NUMERIC
) -> Pipeline:
    """Unfitted pipeline: index and encode categories, impute numbers, boost trees.

    The booster is deliberately conservative (shallow trees, a small step,
    a minimum leaf size and row subsampling): where attributes explain
    little of the price, the estimate stays near the typical price instead
    of fitting noise.
    """
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL), outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL],
        outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    imputer = Imputer(
        inputCols=list(numeric), outputCols=[f"{c}_imp" for c in numeric], strategy="median"
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + [f"{c}_imp" for c in numeric],
        outputCol="features",
    )
    booster = GBTRegressor(
        featuresCol="features", labelCol="label", predictionCol="log_fair_price",
        maxIter=max_iter, maxDepth=max_depth, seed=seed, subsamplingRate=0.8,
        stepSize=step, minInstancesPerNode=min_leaf,
    )
    return Pipeline(stages=[indexer, encoder, *([imputer] if numeric else []), assembler, booster])


def training_rows(features: DataFrame) -> DataFrame:
    """Rows usable as training examples: a positive numeric price."""
    return features.where(F.col("price_num") > 0)


def fit_price_model(listings: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit the pipeline on the latest priced snapshot of every listing."""
    return price_pipeline(seed=seed).fit(training_rows(price_features(listings)))


def score_listings(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Fair price and the ratio of asked to fair price for every row of ``features``."""
    scored = model.transform(features)
    fair = F.expm1(F.col("log_fair_price"))
    return scored.select(
        "id",
        "price_num",
        fair.alias("fair_price"),
        F.try_divide(F.col("price_num"), fair).alias("price_to_fair_ratio"),
    )


def listing_price_model(listings: DataFrame, seed: int = 7) -> DataFrame:
    """Fair price for every current listing, from a model fitted on priced listings.

    Every fitting stage and the scoring read the features, so they are
    written once to the session's checkpoint folder. Without a priced listing
    there is no model, and fair prices are NULL.
    """
    spark = listings.sparkSession
    ensure_checkpoint_dir(spark, f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints")
    features = price_features(listings).checkpoint()
    known = training_rows(features).agg(F.count("id").alias("id"), *[F.count(c).alias(c) for c in NUMERIC]).first()
    if not known["id"]:
        nothing = F.lit(None).cast("double")
        return features.select("id", "price_num", nothing.alias("fair_price"), nothing.alias("price_to_fair_ratio"))
    numeric = [c for c in NUMERIC if known[c]]
    return score_listings(price_pipeline(seed=seed, numeric=numeric).fit(training_rows(features)), features)


def evaluate_price_model(listings: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Held-out error of the model and of a constant (mean log price) baseline.

    One row: rmse_model and rmse_baseline on the log1p price of listings
    held out from training, and the number of held-out rows.
    """
    rows = training_rows(price_features(listings))
    train, test = rows.randomSplit([1.0 - test_fraction, test_fraction], seed=seed)
    model = price_pipeline(seed=seed).fit(train)
    mean_label = train.agg(F.avg("label")).scalar()
    predicted = model.transform(test)
    return predicted.agg(
        F.sqrt(F.avg((F.col("log_fair_price") - F.col("label")) ** 2)).alias("rmse_model"),
        F.sqrt(F.avg((mean_label - F.col("label")) ** 2)).alias("rmse_baseline"),
        F.count(F.lit(1)).alias("test_rows"),
    )
