"""Win propensity: a logistic regression over response speed, method, category, quantity and
price position against the CFO floor, trained and scored with Spark ML."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions.pricing import LOST, WON

MAX_RATIO = 1e6
CATEGORICAL = ("response_speed_band", "quote_method", "category")


def propensity_features(fact: DataFrame) -> DataFrame:
    """Model inputs per quote: categorical context, log quantity and price over floor. An unknown
    ratio counts as 1; a ratio beyond ``MAX_RATIO`` either way counts as that."""
    ratio = F.try_divide(F.col("quoted_price_usd"), F.col("minimum_cfo_approved_price_usd"))
    return fact.select(
        "quote_id", "status",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL],
        F.log1p(F.greatest(F.coalesce(F.col("requested_quantity").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_quantity"),
        F.greatest(F.least(F.nanvl(F.coalesce(ratio, F.lit(1.0)), F.lit(1.0)), F.lit(MAX_RATIO)), F.lit(-MAX_RATIO)).alias("price_to_floor"),
        F.when(F.col("status") == WON, 1.0).when(F.col("status") == LOST, 0.0).alias("label"),
    )


def win_propensity(fact: DataFrame, holdout_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Fit on decided quotes (Won or Lost) and score every quote with P(won).

    Training is distributed (L-BFGS over partitions); the held-out split is reported through
    ``is_holdout`` so accuracy can be checked on quotes the model did not see.
    """
    # The features feed several passes (three indexers, the encoder and every L-BFGS
    # iteration), so they are written once to spark.checkpoint.dir with their lineage cut.
    features = propensity_features(fact).withColumn(
        "is_holdout", F.abs(F.xxhash64("quote_id", F.lit(seed))) % 1000 < int(holdout_fraction * 1000)
    ).checkpoint(eager=True)
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["log_quantity", "price_to_floor"],
                                outputCol="features")
    model = Pipeline(stages=[*indexers, encoder, assembler,
                             LogisticRegression(maxIter=50, regParam=0.001)]).fit(
        features.where(F.col("label").isNotNull() & ~F.col("is_holdout")))
    scored = model.transform(features)
    return scored.select(
        "quote_id", "status", *CATEGORICAL, "log_quantity", "price_to_floor", "is_holdout",
        vector_to_array("probability")[1].alias("win_probability"))
