"""Training, persistence and scoring for the two ML models.

Each training run saves its model to a new folder, then replaces a single-row metadata table holding
the model path and test metrics. This ensures scoring never loads a partially written model.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.execution import materialize, run_concurrently
from rosterfold.operators import link_model, portfolio_model
from rosterfold.operators.matching import normalize_contact_names
from rosterfold.plans.outcome import Outcome
from rosterfold.sources.table import Table, store

PORTFOLIO_MODEL = "portfolio_model"
LINK_MODEL = "link_model"
PROPOSED_LINKS = "proposed_links"


def _save_model(model: Model | None, metrics_df: DataFrame, path: str) -> dict:
    model_path = None
    if model is not None:
        model_path = f"{path}/models/{uuid.uuid4().hex}"
        model.save(model_path)
    metadata = metrics_df.withColumn("model_folder", F.lit(model_path).cast("string"))
    return store(metadata, path).first().asDict()


def train_portfolio_model(
    raw_source_1: DataFrame, labels: DataFrame, output: str
) -> Outcome:
    """Train and save the job category model, and predict a category for each person."""
    tokenized = portfolio_model.extract_person_tokens(raw_source_1)
    people = materialize(portfolio_model.add_labels(tokenized, labels))
    model = portfolio_model.train(people)
    predictions = portfolio_model.predict(model, people)
    metrics_df = portfolio_model.evaluate(predictions)
    metrics = _save_model(model, metrics_df, f"{output}/{PORTFOLIO_MODEL}")
    return Outcome(predictions.drop("headline", "tokens"), metrics)


def score_portfolio(raw_source_1: DataFrame, output: str) -> DataFrame:
    """Predict job categories for a new delivery using the latest model saved under ``output``."""
    metadata = (
        Table(raw_source_1.sparkSession, f"{output}/{PORTFOLIO_MODEL}").read().first()
    )
    model = PipelineModel.load(metadata.model_folder) if metadata.model_folder else None
    people = portfolio_model.extract_person_tokens(raw_source_1)
    return portfolio_model.predict(model, people).drop("headline", "tokens")


def train_contact_link_model(
    raw_source_3: DataFrame, raw_source_1: DataFrame, output: str
) -> Outcome:
    """Train and save the record linkage model, and write proposed links for contacts with no key."""
    people = materialize(link_model.extract_person_attributes(raw_source_1))
    contacts = materialize(
        link_model.add_ground_truth(normalize_contact_names(raw_source_3), people)
    )
    candidate_pairs = materialize(link_model.generate_candidate_pairs(contacts, people))
    features = materialize(
        link_model.build_pair_features(candidate_pairs, contacts, people)
    )
    model = link_model.train(features)
    links = materialize(link_model.predict(model, features, contacts))

    proposed_links = links.filter(
        (F.col("split") == "keyless") & F.col("predicted_id").isNotNull()
    )
    metrics, _ = run_concurrently(
        links.sparkSession,
        lambda: _save_model(
            model, link_model.evaluate(links), f"{output}/{LINK_MODEL}"
        ),
        lambda: store(
            proposed_links.drop("split", "true_id"), f"{output}/{PROPOSED_LINKS}"
        ),
    )
    return Outcome(links, metrics)
