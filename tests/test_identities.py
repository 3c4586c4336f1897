"""Tests for clustering and fuzzy matching against brute force, and for ML models on holdout data."""

import random
from functools import cache

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Observation
from pyspark.sql import functions as F

from rosterfold.execution import create_local_df
from rosterfold.functions.hashing import is_holdout
from rosterfold.operators import identities, link_model, matching, portfolio_model
from rosterfold.plans import learning
from rosterfold.queries.dataset import Dataset
from rosterfold.sources.table import Table
from tests.support import assert_same_rows, table, collect_tuples


def collect_identity_clusters(spark, edges):
    edges_df = create_local_df(
        spark, edges, "linkedin_id string, linkedin_num_id bigint"
    )
    return collect_tuples(identities.build_identity_clusters(edges_df))


def test_clusters_match_brute_force_connected_components(spark):
    rng = random.Random(3)
    edges = [(f"s{rng.randrange(300)}", rng.randrange(300)) for _ in range(380)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for slug, numeric_id in edges:
        merged = component_by_node[slug] | component_by_node[numeric_id]
        component_by_node.update(dict.fromkeys(merged, merged))
    members_by_slug = {
        slug: [n for n in component_by_node[slug] if isinstance(n, str)]
        for slug, _ in edges
    }
    expected = sorted(
        (slug, min(members), len(members)) for slug, members in members_by_slug.items()
    )
    incomplete_edges = [("", 1), ("", 2), (None, 1), ("x", None), ("y", None)]
    assert collect_identity_clusters(spark, edges + incomplete_edges) == [
        *expected,
        ("x", "x", 1),
        ("y", "y", 1),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_clustering_handles_long_chain_and_shared_placeholder_id(spark):
    chain_edges = [
        (f"c{n:03d}", numeric_id) for n in range(300) for numeric_id in (n, n + 1)
    ]
    star_edges = [(f"s{n:03d}", -1) for n in range(600)]
    clusters = collect_identity_clusters(spark, chain_edges + star_edges)
    assert {row[1:] for row in clusters} == {("c000", 300), ("s000", 600)}


@cache
def edits(one, other):
    if not one or not other:
        return len(one + other)
    substitution_cost = edits(one[1:], other[1:]) + (one[0] != other[0])
    return min(substitution_cost, edits(one[1:], other) + 1, edits(one, other[1:]) + 1)


@pytest.mark.parametrize("allowed", [1, 2, 3])
def test_fuzzy_join_finds_all_names_within_edit_distance(spark, allowed):
    rng = random.Random(allowed)
    names = sorted(
        {"".join(rng.choices("aé😀", k=rng.randint(1, 8))) for _ in range(150)}
    )

    def make_names_df(id_column):
        rows = [(name, "orbit", "ada", name) for name in names]
        schema = f"{id_column} string, anchor string, first string, last string"
        return create_local_df(spark, rows, schema)

    matches_df = matching.join_similar_names(
        make_names_df("contact_id"), make_names_df("linkedin_id"), allowed
    )
    distances = ((left, right, edits(left, right)) for left in names for right in names)
    assert set(collect_tuples(matches_df)) == {
        pair for pair in distances if pair[2] <= allowed
    }


def test_portfolio_model_beats_keyword_baseline_and_can_be_reloaded(
    spark, tmp_path, sample_folder
):
    dataset = Dataset(spark, sample_folder)
    result = learning.train_portfolio_model(
        dataset.raw_1(), dataset.table("portfolio_labels"), tmp_path
    )
    assert result.figures["model_accuracy"] >= 0.75
    assert result.figures["model_accuracy"] > result.figures["keyword_accuracy"]
    assert result.rows.filter(
        "predicted IS NULL OR confidence NOT BETWEEN 0 AND 1"
    ).isEmpty()
    rescored_df = learning.score_portfolio(dataset.raw_1(), tmp_path)
    assert_same_rows(rescored_df, result.rows.drop("label", "split"))


def test_holdout_labels_do_not_affect_predictions(spark, tmp_path, awkward_folder):
    dataset = Dataset(spark, awkward_folder)
    labels_df = dataset.table("portfolio_labels")
    altered_label = F.when(is_holdout("linkedin_id"), "Invented").otherwise(
        F.col("portfolio")
    )
    assert_same_rows(
        *(
            learning.train_portfolio_model(dataset.raw_1(), df, tmp_path).rows.drop(
                "label"
            )
            for df in (labels_df, labels_df.withColumn("portfolio", altered_label))
        )
    )


@pytest.mark.parametrize(("labels", "expected"), [([], "Other"), (["Sales"], "Sales")])
def test_predicts_category_without_text_or_training_data(
    spark, tmp_path, labels, expected
):
    people_df = table(
        spark, "raw_source_1", {"linkedinid": "b"}, {"linkedinid": "c"}, {}
    )
    label_rows = ({"linkedin_id": "b", "portfolio": label} for label in labels)
    labels_df = table(spark, "portfolio_labels", *label_rows)
    predictions_df = learning.train_portfolio_model(people_df, labels_df, tmp_path).rows
    assert collect_tuples(predictions_df, "linkedin_id", "predicted") == [
        ("b", expected),
        ("c", expected),
    ]


def test_link_model_is_accurate_without_holdout_key_leakage(
    spark, tmp_path, sample_folder
):
    dataset = Dataset(spark, sample_folder)
    contacts_df = dataset.table("raw_source_3")
    result = learning.train_contact_link_model(contacts_df, dataset.raw_1(), tmp_path)
    assert result.figures["precision"] >= 0.8 and result.figures["recall"] >= 0.7
    assert result.rows.count() == contacts_df.count()
    linked_df = result.rows.filter("split = 'keyless' AND score IS NOT NULL")
    proposed_df = linked_df.drop("split", "true_id")
    assert_same_rows(
        Table(spark, tmp_path / learning.PROPOSED_LINKS).read(), proposed_df
    )

    train_only_url = F.when(F.col("split") == "train", F.col("profile_url"))
    masked_df = contacts_df.join(result.rows, "contact_id").withColumn(
        "profile_url", train_only_url
    )
    retrained_df = learning.train_contact_link_model(
        masked_df.drop("member_number"), dataset.raw_1(), tmp_path
    ).rows
    link_columns = ("contact_id", "predicted_id")
    assert collect_tuples(retrained_df, *link_columns) == collect_tuples(
        result.rows, *link_columns
    )


def test_link_model_returns_one_row_per_edge_case_contact(
    spark, tmp_path, awkward_folder
):
    dataset = Dataset(spark, awkward_folder)
    links_df = learning.train_contact_link_model(
        dataset.table("raw_source_3"), dataset.raw_1(), tmp_path
    ).rows
    assert collect_tuples(links_df, "contact_id") == collect_tuples(
        dataset.table("raw_source_3"), "contact_id"
    )
    assert links_df.filter("(score IS NULL) <> (predicted_id IS NULL)").isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_heavily_duplicated_person_is_paired_once_per_contact(spark):
    def make_record(index):
        employers = [{"companyname": "Orbit"}, {"companyname": f"Other {index}"}]
        names = {"firstname": "Ada", "lastname": "Vale"}
        return {"linkedinid": "ada", **names, "experiencelist": employers}

    source_1_df = table(spark, "raw_source_1", *map(make_record, range(200)))
    contact_row = {"given_name": "Ada", "family_name": "Vail", "employer": "Orbit"}
    contacts_df = matching.normalize_contact_names(
        table(spark, "raw_source_3", *[contact_row] * 200)
    )

    person_names_df = matching.normalize_person_names(source_1_df).withColumn(
        "anchor", F.explode("employers")
    )
    pairs_df = matching.join_similar_names(
        contacts_df.withColumnRenamed("employer", "anchor"), person_names_df
    )
    assert pairs_df.count() == 200
    people_df = link_model.extract_person_attributes(source_1_df)
    pairs_df = link_model.generate_candidate_pairs(contacts_df, people_df)
    assert (
        link_model.build_pair_features(
            pairs_df, link_model.add_ground_truth(contacts_df, people_df), people_df
        ).count()
        == 200
    )


def make_person(
    linkedin_id, first_name, last_name, employer=None, title=None, town=None
):
    return {
        "linkedinid": linkedin_id,
        "firstname": first_name,
        "lastname": last_name,
        "experiencelist": [
            {"companyname": employer, "positionlist": [{"title": title}]}
        ],
        "locationdetails": {"locality": {"name": town}},
    }


def contact(first_name, last_name, employer=None, title=None, town=None):
    columns = ("given_name", "family_name", "employer", "job_line", "town")
    return dict(zip(columns, (first_name, last_name, employer, title, town)))


def collect_candidate_pairs(spark, people, contacts):
    people_df = link_model.extract_person_attributes(
        table(spark, "raw_source_1", *people)
    )
    contacts_df = matching.normalize_contact_names(
        table(spark, "raw_source_3", *contacts)
    )
    return set(
        collect_tuples(
            link_model.generate_candidate_pairs(contacts_df, people_df),
            "contact_id",
            "linkedin_id",
        )
    )


@pytest.mark.parametrize("pilots", [1, 50])
def test_title_disambiguates_people_with_same_name_and_town(spark, pilots):
    titles = {"chemist": "Chemist"} | {f"pilot {n}": "Pilot" for n in range(pilots)}
    people = [
        make_person(linkedin_id, "Ann", "Lee", None, title, "Oslo")
        for linkedin_id, title in titles.items()
    ]
    contacts = [
        contact("ann", last_name, title="chemist", town="oslo")
        for last_name in ("lee", "leee")
    ]
    assert {(1, "chemist"), (2, "chemist")} <= collect_candidate_pairs(
        spark, people, contacts
    )


def test_blocking_limits_pairs_with_full_recall_for_common_initial_and_employer(spark):
    ids = range(1, 401)
    people = [
        make_person(str(n), "John", "Smith", "Orbit", town=f"Town {n}") for n in ids
    ]
    contacts = [contact("J.", "Smith", "Orbit", town=f"Town {n}") for n in ids]
    pairs = collect_candidate_pairs(spark, people, contacts)
    assert {(n, str(n)) for n in ids} <= pairs and len(pairs) < 2 * 400


@pytest.mark.usefixtures("as_if_large")
def test_skewed_name_matches_are_spread_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    name_exprs = "'orbit' AS anchor", "'ann' AS first", "'lee' AS last"
    contacts_df = spark.range(3000).selectExpr("id AS contact_id", *name_exprs)
    people_df = spark.range(50).selectExpr("id AS linkedin_id", *name_exprs)
    partition_counts_df = (
        matching.join_similar_names(contacts_df, people_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [size for (size,) in collect_tuples(partition_counts_df, "count")]
    assert (
        sum(partition_sizes) == 3000 * 50
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


@pytest.mark.parametrize("labels", [[0, 0, 1, 1], [1, 1, 1, 1], [0, 0, 0, 0]])
def test_link_scores_match_model_in_session_with_observed_metrics(spark, labels):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    pairs = [(n, f"p{n}", "train", [n, n % 2], label) for n, label in enumerate(labels)]
    schema = "contact_id long, linkedin_id string, split string, clues array<double>, label double"
    features_df = create_local_df(spark, pairs, schema).withColumn(
        "features", array_to_vector("clues")
    )
    contacts_df = features_df.selectExpr(
        "contact_id", "split", "linkedin_id AS true_id"
    )
    model = link_model.train(features_df)

    scores = dict(
        collect_tuples(
            link_model.predict(model, features_df, contacts_df), "contact_id", "score"
        )
    )
    for pair in features_df.collect():
        probability = model.predictProbability(pair.features)[1]
        assert scores[pair.contact_id] == (
            pytest.approx(probability) if pair.label else None
        )


def test_portfolio_model_tokenizes_entire_headline(spark):
    record = {"linkedinid": "a", "headline": "Building at scale | Data Scientist"}
    tokens_df = portfolio_model.extract_person_tokens(
        table(spark, "raw_source_1", record)
    )
    [(tokens,)] = collect_tuples(tokens_df, "tokens")
    assert {token.split(":")[1] for token in tokens} == {
        "building",
        "scale",
        "data",
        "scientist",
    }
