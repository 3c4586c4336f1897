"""A supervised job category classifier for titles that keyword rules misclassify.

Naive Bayes over hashed tokens trains in one pass, and the model size does not grow with the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.functions.hashing import is_holdout
from rosterfold.functions.nested import alias_columns, or_empty
from rosterfold.functions.portfolio import OTHER, classify_keywords
from rosterfold.functions.text import normalize_text, extract_words
from rosterfold.operators.skew import first_per_group
from rosterfold.schemas import KEY

_NUM_FEATURES = 2**15
_SMOOTHING = 0.1


def _prefix_tokens(prefix: str, texts: Column) -> Column:
    """Return distinct normalized tokens, prefixed so that skills and titles are separate features."""
    tokens = F.transform(
        texts, lambda text: F.concat(F.lit(f"{prefix}:"), normalize_text(text))
    )
    return F.array_distinct(F.array_compact(or_empty(tokens)))


def extract_person_tokens(raw_source_1: DataFrame) -> DataFrame:
    """Extract each person's ``headline`` and ``tokens`` from their last loaded record."""
    titles = F.flatten(F.array_compact("experiencelist.positionlist"))["title"]
    tokens = F.concat(
        _prefix_tokens(
            "headline", extract_words(F.regexp_replace("headline", r"(?s) at .*", ""))
        ),
        _prefix_tokens(
            "after at", extract_words(F.regexp_extract("headline", r"(?s) at (.*)", 1))
        ),
        _prefix_tokens("role", F.slice(titles, 1, 1)),
        _prefix_tokens("role word", extract_words(F.get(titles, 0))),
        _prefix_tokens("title", extract_words(F.array_join(titles, " "))),
        _prefix_tokens("skill", F.col("skills")),
        _prefix_tokens("subject", F.col("educationlist.subject")),
    )
    tokens_df = raw_source_1.dropna(subset="linkedinid").select(
        F.col("linkedinid").alias(KEY), "line_no", "headline", tokens.alias("tokens")
    )
    return first_per_group(tokens_df, [KEY], [F.desc("line_no")]).drop("line_no")


def add_labels(people_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Add each person's ``label`` and their ``split``: train, test or unlabeled."""
    labeled_df = people_df.join(
        labels_df.select(KEY, F.col("portfolio").alias("label")), KEY, "left"
    )
    split = (
        F.when(F.isnull("label"), "unlabeled")
        .when(is_holdout(KEY), "test")
        .otherwise("train")
    )
    return labeled_df.withColumn("split", split)


def train(people_df: DataFrame) -> PipelineModel | None:
    """Fit the pipeline on the train split, or return ``None`` if the split is empty."""
    train_df = people_df.filter(F.col("split") == "train")
    if train_df.isEmpty():
        return None
    stages = [
        StringIndexer(
            inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(labelCol="class", smoothing=_SMOOTHING),
    ]
    return Pipeline(stages=stages).fit(train_df)


def predict(model: PipelineModel | None, people_df: DataFrame) -> DataFrame:
    """Add the ``predicted`` category and the model's ``confidence`` in it."""
    if model is None:
        return people_df.withColumns(
            {"predicted": F.lit(OTHER), "confidence": F.lit(0.0)}
        )
    label_indexer, hashing_tf, classifier = model.stages
    return classifier.transform(hashing_tf.transform(people_df)).select(
        *people_df.columns,
        *alias_columns(
            predicted=F.lit(label_indexer.labels)[F.col("prediction").cast("int")],
            confidence=F.array_max(vector_to_array(F.col("probability"))),
        ),
    )


def evaluate(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the test split's size, model accuracy and keyword baseline accuracy."""

    def accuracy(prediction: Column) -> Column:
        return F.avg((prediction == F.col("label")).cast("int"))

    return predictions_df.filter(F.col("split") == "test").agg(
        *alias_columns(
            test_people=F.count("*"),
            model_accuracy=accuracy(F.col("predicted")),
            keyword_accuracy=accuracy(classify_keywords("headline")),
        )
    )
