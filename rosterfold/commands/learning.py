"""Commands for model training and inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterfold.plans import learning
from rosterfold.plans.outcome import Outcome
from rosterfold.sources.table import read_stored, store


def learn_portfolio(
    spark: SparkSession, source_1: str, labels: str, output: str
) -> Outcome:
    """Train, evaluate and save the job category model."""
    input_dfs = read_stored(spark, source_1), read_stored(spark, labels)
    return learning.train_portfolio_model(*input_dfs, output)


def score_portfolio(spark: SparkSession, source_1: str, output: str) -> DataFrame:
    """Predict job categories with the saved model."""
    predictions_df = learning.score_portfolio(read_stored(spark, source_1), output)
    return store(predictions_df, f"{output}/predicted_portfolios")


def learn_links(
    spark: SparkSession, source_3: str, source_1: str, output: str
) -> Outcome:
    """Train, evaluate and save the linkage model, and suggest matches for contacts with no key."""
    input_dfs = read_stored(spark, source_3), read_stored(spark, source_1)
    return learning.train_contact_link_model(*input_dfs, output)
