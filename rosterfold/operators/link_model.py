"""Record linkage from contacts to people, using a model trained on contacts that have a key.

Features use only names, employers, titles and towns. Candidates come from equi-joins on composite
blocking keys, which avoids comparing all pairs within an employer, town or common name. ``people``
and ``contacts`` are materialized tables with one row per person and contact, respectively.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.execution import materialize
from rosterfold.functions.hashing import is_holdout
from rosterfold.functions.nested import alias_columns, or_empty, struct_of
from rosterfold.functions.ranking import first_non_null_by_rank, greatest_first
from rosterfold.operators.matching import normalize_person_names, expand_name_variants
from rosterfold.operators.skew import lookup_join, salted_join
from rosterfold.schemas import KEY

LINK_THRESHOLD = 0.5

_MATCH_ATTRIBUTES = ("employer", "title", "town")
# With up to this many people per name, pairing them all costs no more than pruning them.
_COMMON_NAME_THRESHOLD = 8


def extract_person_attributes(raw_source_1: DataFrame) -> DataFrame:
    """Return the last non-null names, town, employers and titles for each person."""
    records = normalize_person_names(raw_source_1)
    attribute_cols = records.drop(KEY, "line_no").columns
    return records.groupBy(KEY).agg(
        *(first_non_null_by_rank(c, greatest_first("line_no")) for c in attribute_cols)
    )


def add_ground_truth(contacts: DataFrame, people: DataFrame) -> DataFrame:
    """Replace each contact's slug with a ``split`` and, if a person has that key, a ``true_id``."""
    ground_truth = people.select(*alias_columns(slug=F.col(KEY), true_id=F.col(KEY)))
    split = (
        F.when(F.isnull("slug"), "keyless")
        .when(is_holdout("slug"), "test")
        .otherwise("train")
    )
    labelled = lookup_join(contacts, ground_truth, "slug", ["contact_id"])
    return labelled.withColumn("split", split).drop("slug")


def _full_name(first_name: Column | str = "first") -> Column:
    return F.to_json(F.array(first_name, "last"))


def _contact_name_variants(contacts: DataFrame, people: DataFrame) -> DataFrame:
    """Expand each contact to their own ``name`` and similar names at their employer or town."""
    contacts = contacts.select("contact_id", "first", "last", *_MATCH_ATTRIBUTES)
    fuzzy_variants = expand_name_variants(
        contacts.withColumn("anchor", F.explode(F.array("employer", "town"))),
        people.withColumn(
            "anchor", F.explode(F.array_append(or_empty("employers"), people.town))
        ),
    )
    variants = contacts.unionByName(fuzzy_variants.drop("anchor")).dropna(
        subset=["first", "last"]
    )
    first_name = F.col("first")
    name = _full_name(
        F.when(_is_initial(first_name), F.substring(first_name, 1, 1)).otherwise(
            first_name
        )
    )
    return variants.select(
        "contact_id", name.alias("name"), *_MATCH_ATTRIBUTES
    ).distinct()


def _person_name_variants(people: DataFrame) -> DataFrame:
    """Expand each person to their ``name`` variants: full name, and first initial plus last name."""
    variants = F.array(_full_name(), _full_name(F.substring("first", 1, 1)))
    named_people = people.dropna(subset=["first", "last"])
    return named_people.withColumn("name", F.explode(F.array_distinct(variants)))


def _explode_blocking_keys(df: DataFrame, **attribute_values: Column) -> DataFrame:
    """Emit a row per ``block`` key: the name plus a value or null wildcard for each attribute."""
    for attr in _MATCH_ATTRIBUTES:
        block_values = F.array_append(
            F.array_compact(or_empty(attribute_values[attr])), F.lit(None)
        )
        df = df.withColumn(f"block_{attr}", F.explode(block_values))
    return df.withColumn(
        "block", F.to_json(F.array("name", *(f"block_{c}" for c in _MATCH_ATTRIBUTES)))
    )


def _prune_common_name_candidates(
    contact_names: DataFrame, person_names: DataFrame
) -> DataFrame:
    """For common names, keep one candidate per group of people with identical features.

    People who share a name, match a contact on the same attributes and have the same missing
    attributes get the same score. Only the greatest key in each group is paired, since it would win
    the tie-break. A person uniquely identified by any attribute combination forms their own group.
    """
    person_blocks = _explode_blocking_keys(
        person_names,
        employer=F.col("employers"),
        title=F.col("titles"),
        town=F.array("town"),
    )
    feature_signature = F.array(
        F.get("employers", 0).eqNullSafe(F.col("block_employer")),
        F.get("employers", 0).isNull(),
        *map(F.isnull, ("employers", "titles", "town")),
    )
    representatives = (
        person_blocks.groupBy("block", feature_signature)
        .agg(F.max(KEY).alias(KEY))
        .select("block", KEY)
    )
    probes = _explode_blocking_keys(
        contact_names, **{attr: F.array(attr) for attr in _MATCH_ATTRIBUTES}
    )
    return salted_join(probes, representatives.hint("merge"), "block", ["contact_id"])


def generate_candidate_pairs(contacts: DataFrame, people: DataFrame) -> DataFrame:
    """Generate candidate pairs to score, with the matched name's frequency in ``bearers``.

    A contact is paired with people who have the same name, the same initial and last name, or a
    similar name that occurs at the contact's employer or town. Common names are pruned by employer,
    title and town, so the pair count scales with the number of contacts rather than name frequency.
    """
    contact_names = materialize(_contact_name_variants(contacts, people))
    distinct_names = contact_names.select("name").distinct()
    person_names = materialize(
        lookup_join(
            _person_name_variants(people), distinct_names, "name", [KEY], "semi"
        )
    )
    name_counts = person_names.groupBy("name").agg(F.count("*").alias("bearers"))
    contact_names = lookup_join(
        contact_names, name_counts, "name", ["contact_id"], "inner"
    )
    person_names = lookup_join(person_names, name_counts, "name", [KEY], "inner")

    is_rare = F.col("bearers") <= _COMMON_NAME_THRESHOLD
    rare_names = person_names.filter(is_rare).select("name", KEY)
    candidate_dfs = (
        salted_join(contact_names.filter(is_rare), rare_names, "name", ["contact_id"]),
        _prune_common_name_candidates(
            contact_names.filter(~is_rare), person_names.filter(~is_rare)
        ),
    )
    pairs = reduce(
        DataFrame.union,
        (df.select("contact_id", KEY, "bearers") for df in candidate_dfs),
    )
    return pairs.groupBy("contact_id", KEY).agg(F.min("bearers").alias("bearers"))


def _is_initial(name: Column) -> Column:
    return name.rlike(r"\A\p{L}\.?\z")


def _comparison_features(contact: Column, person: Column) -> list[Column]:
    """Build features ranging from -1 (mismatch) to 1 (match), with 0 for missing values."""

    def encode_match(is_match: Column) -> Column:
        return 2 * is_match.cast("double") - 1

    def score_similarity(field: str) -> Column:
        edit_distance = F.levenshtein(contact[field], person[field])
        return F.when(edit_distance > 4, -1.0).otherwise(1 - edit_distance / 2)

    same_initial = person["first"].startswith(F.substring(contact["first"], 1, 1))
    features = [
        F.when(~_is_initial(contact["first"]), score_similarity("first")),
        F.when(_is_initial(contact["first"]), encode_match(same_initial)),
        score_similarity("last"),
        encode_match(F.array_contains(person["employers"], contact["employer"])),
        encode_match(F.get(person["employers"], 0) == contact["employer"]),
        encode_match(F.array_contains(person["titles"], contact["title"])),
        encode_match(person["town"] == contact["town"]),
    ]
    return [F.coalesce(feature, F.lit(0.0)) for feature in features]


def build_pair_features(
    pairs: DataFrame, contacts: DataFrame, people: DataFrame
) -> DataFrame:
    """Build each pair's ``features`` vector and a ``label`` marking whether it is a true match."""
    contact_structs = contacts.select("contact_id", F.struct("*").alias("contact"))
    person_structs = people.select(KEY, F.struct("*").alias("person"))
    joined = lookup_join(pairs, person_structs, KEY, ["contact_id"])
    joined = joined.join(contact_structs, "contact_id")
    feature_cols = [
        *_comparison_features(F.col("contact"), F.col("person")),
        F.log("bearers"),
    ]
    return joined.select(
        "contact_id",
        KEY,
        "contact.split",
        *alias_columns(
            features=array_to_vector(F.array(*feature_cols)),
            label=F.col("contact.true_id").eqNullSafe(F.col(KEY)).cast("double"),
        ),
    )


def train(pair_features: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on the train split, or return ``None`` if the split is empty."""
    train_pairs = pair_features.filter(F.col("split") == "train")
    if train_pairs.isEmpty():
        return None
    return LogisticRegression(
        family="binomial", regParam=0.01, maxIter=15, tol=1e-4
    ).fit(train_pairs)


def _probability(model: LogisticRegressionModel) -> Column:
    """Compute a pair's match probability directly from the model coefficients.

    ``model.transform`` would ship the training summary to the tasks. The summary references the
    session, which Spark cannot serialize once any of its jobs has used observed metrics.
    """
    features = vector_to_array(F.col("features"))
    terms = (
        features[i] * weight for i, weight in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def predict(
    model: LogisticRegressionModel | None, pair_features: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return each contact's best match and ``score``, or nulls if none meets ``LINK_THRESHOLD``."""
    scored = pair_features.withColumn(
        "score", F.lit(0.0) if model is None else _probability(model)
    )
    best_matches = (
        scored.groupBy("contact_id")
        .agg(
            F.max(struct_of(score=F.col("score"), predicted_id=F.col(KEY))).alias(
                "best"
            )
        )
        .filter(F.col("best.score") >= LINK_THRESHOLD)
    )
    return contacts.join(best_matches, "contact_id", "left").select(
        "contact_id", "split", "true_id", "best.predicted_id", "best.score"
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return a single row with the contact count, precision and recall for the test split."""
    true_positives = F.count_if(F.col("predicted_id") == F.col("true_id"))
    return predictions.filter(F.col("split") == "test").agg(
        *alias_columns(
            test_contacts=F.count("*"),
            precision=F.try_divide(true_positives, F.count("predicted_id")),
            recall=F.try_divide(true_positives, F.count("true_id")),
        )
    )
