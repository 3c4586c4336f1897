"""Test staging, merging, derived fields and export against hand-computed results."""

import hashlib

import pytest

from rosterfold import schemas
from rosterfold.operators import careers, merging, quality, staging
from rosterfold.operators.deriving import derive_fields
from rosterfold.operators.export import build_serving_documents
from rosterfold.plans.build import build_canonical_from_raw
from rosterfold.queries.dataset import RUN_TIME, Dataset
from tests.support import assert_same_rows, raw_2, rows, table, collect_tuples, utc

ADA_1 = {
    "id": "u1",
    "linkedinid": "ada-1",
    "fullname": "Ada Vale",
    "headline": "ML Engineer",
    "lastupdated": utc(2025, 10, 1),
    "linkedinconnections": 10,
    "linkedinfollowers": 20,
    "skills": ["sql", "SQL", None, "sql"],
    "experiencelist": [
        {"companyid": "c0", "positionlist": None},
        {
            "companyid": "c1",
            "companyname": "Orbit",
            "positionlist": [
                {
                    "title": "Engineer",
                    "startdate": utc(2020, 1, 1),
                    "enddate": utc(2022, 1, 1),
                }
            ],
        },
    ],
}
ORBIT = {"company": "Orbit", "company_id": "orbit"}
ADA_2 = {
    "linkedin_id": "ada-1",
    "name": "Ada  Vale",
    "position": "Founder",
    "about": "Hello",
    "city": "Norby",
    "connections": 12,
    "followers": "500+",
    "experience": [
        ORBIT | {"title": "Engineer", "start_date": "Jan 2020", "end_date": "Jan 2022"},
        ORBIT | {"title": "Lead", "start_date": "Jan 2022", "end_date": "Present"},
    ],
}


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def canonical(spark, source_1_rows=(), source_2_rows=()):
    return build_canonical_from_raw(
        table(spark, "raw_source_1", *source_1_rows),
        raw_2(spark, *source_2_rows),
        RUN_TIME,
    )


def test_merges_person_present_in_both_sources(spark):
    [ada] = rows(canonical(spark, [ADA_1], [ADA_2]))
    assert ada["canonical_id"] == md5("ada-1")
    assert (ada["identity"]["headline"], ada["identity"]["about"]) == (
        "ML Engineer",
        "Hello",
    )
    assert ada["location"]["locality"] == "Norby"
    assert ada["social_metrics"] == {
        "connections": 12,
        "followers": 20,
        "metrics_as_of": RUN_TIME,
    }
    hash_inputs = [
        "c1Engineer2020-01-01 00:00:00+00",
        "orbitEngineerJan 2020",
        "orbitLeadJan 2022",
    ]
    assert [job["experience_id"] for job in ada["experience"]] == sorted(
        map(md5, hash_inputs)
    )
    assert ada["skills"] == ["SQL", "sql"]
    assert ada["derived_fields"]["primary_portfolio"] == "Software Engineering"
    assert ada["derived_fields"]["years_of_experience"] == round(
        (731 + 731 + 1496) / 365.25, 1
    )
    assert ada["normalization_errors"] == [
        {"field": "full_name", "error": "EXTRA_WHITESPACE", "raw_value": "Ada  Vale"}
    ]


def test_deduplicates_jobs_across_sources(spark):
    staged_df = staging.stage_source_1(table(spark, "raw_source_1", ADA_1)).unionByName(
        staging.stage_source_2(raw_2(spark, ADA_2), RUN_TIME)
    )
    jobs_df = careers.dedupe_jobs(careers.explode_jobs(staged_df))
    assert collect_tuples(jobs_df, "title", "source_system", "copies", "in_both") == [
        ("Engineer", "source_1", 2, True),
        ("Lead", "source_2", 1, False),
    ]
    years_df = careers.years_non_overlapping(staged_df, RUN_TIME)
    assert collect_tuples(years_df) == [("ada-1", 731 + 1496, 1, 6.1)]


def test_all_sources_share_staged_schema(spark):
    for staged_df in (
        staging.stage_source_1(table(spark, "raw_source_1")),
        staging.stage_source_2(raw_2(spark), RUN_TIME),
        staging.stage_source_3(table(spark, "raw_source_3")),
    ):
        assert staged_df.schema.simpleString() == schemas.STAGED_PERSON.simpleString()


def test_source_2_single_column_projection_matches_full_read(spark, awkward_folder):
    raw_df = Dataset(spark, awkward_folder).table("raw_source_2")
    full_rows = rows(
        staging.normalize_source_2(raw_df, RUN_TIME, staging.STAGED_COLUMNS_WITH_NUMBER)
    )
    for column in staging.STAGED_COLUMNS_WITH_NUMBER:
        projected_df = staging.normalize_source_2(raw_df, RUN_TIME, [column])
        assert_same_rows(projected_df, [{column: row[column]} for row in full_rows])


def test_null_keys_are_dropped_and_duplicate_keys_fan_out(spark):
    source_1_rows = [{"linkedinid": key} for key in (None, "", "a", "a")]
    merged_df = canonical(spark, source_1_rows, [{"linkedin_id": "a"}] * 3 + [{}])
    assert collect_tuples(merged_df.groupBy("linkedin_id").count()) == [
        ("", 1),
        ("a", 6),
    ]


def test_merge_keeps_empty_string_and_newer_null_metric(spark):
    source_1_row = {"linkedinid": "a", "headline": "", "lastupdated": RUN_TIME}
    merged_df = canonical(
        spark, [source_1_row], [{"linkedin_id": "a", "position": "x", "connections": 5}]
    )
    assert collect_tuples(
        merged_df, "identity.headline", "social_metrics.connections"
    ) == [("", None)]


def test_undated_record_keeps_metrics_with_epoch_timestamp(spark):
    merged_df = canonical(spark, [{"linkedinid": "a", "linkedinconnections": 3}])
    assert collect_tuples(merged_df, "social_metrics.*") == [(3, None, utc(1970, 1, 1))]
    assert collect_tuples(merged_df, "derived_fields.years_of_experience") == [(None,)]


def test_derive_fields_is_idempotent(spark):
    merged_df = canonical(spark, [ADA_1], [ADA_2])
    assert_same_rows(derive_fields(merged_df, RUN_TIME), merged_df)


@pytest.mark.parametrize(
    ("end", "years"),
    [(utc(2030, 1, 1), "10"), (utc(2020, 7, 1), "0.5"), (utc(2019, 12, 31), "0")],
)
def test_sync_hash_is_md5_of_concatenated_fields(spark, end, years):
    jobs = [{"positionlist": [{"startdate": utc(2020, 1, 1), "enddate": end}]}]
    person = {
        "linkedinid": "a",
        "fullname": "É",
        "skills": ["b", "a"],
        "experiencelist": jobs,
    }
    [document] = rows(
        build_serving_documents(canonical(spark, [person | {"linkedinfollowers": 7}]))
    )
    assert '"title":null,"start_date":"2020-01-01"' in document["experience_json"]
    assert document["sync_hash"] == md5(
        f"É07Other{years}{document['experience_json']}[][]a,b"
    )


def test_new_source_requires_only_column_mapping(spark):
    feed_df = table(
        spark,
        "profile_updates",
        {
            "linkedin_id": "ada-1",
            "about": "Hi",
            "connections": 99,
            "last_updated": utc(2027, 1, 1),
        },
    )
    column_mapping = {
        name: name for name in ("linkedin_id", "about", "connections", "last_updated")
    }
    sources = {
        "source_1": staging.stage_source_1(table(spark, "raw_source_1", ADA_1)),
        "source_4": staging.drop_null_keys(
            staging.to_person_schema(
                feed_df, "source_4", row_id="update_id", **column_mapping
            )
        ),
    }
    documents_df = build_serving_documents(
        derive_fields(merging.merge_sources(sources, RUN_TIME), RUN_TIME)
    )
    columns = (
        "about",
        "connections",
        "followers",
        "source_systems",
        "last_modified_at",
    )
    assert collect_tuples(documents_df, *columns) == [
        ("Hi", 99, 20, ["source_1", "source_4"], utc(2027, 1, 1))
    ]
    with pytest.raises(ValueError, match="nickname"):
        staging.to_person_schema(feed_df, "source_4", nickname="about")


def test_recency_policy_keeps_latest_non_null_value(spark):
    sources = {
        "source_1": staging.stage_source_1(
            table(spark, "raw_source_1", ADA_1 | {"about": "Kept"})
        ),
        "source_2": staging.stage_source_2(
            raw_2(spark, ADA_2 | {"about": None}), RUN_TIME
        ),
    }
    merged_df = merging.merge_sources(sources, RUN_TIME, merging.RECENCY_POLICY)
    assert collect_tuples(merged_df, "identity.headline", "identity.about") == [
        ("Founder", "Kept")
    ]


def test_filter_by_error_with_and_without_code(spark):
    merged_df = canonical(
        spark, [ADA_1, {"linkedinid": "b"}], [ADA_2, {"linkedin_id": "sound"}]
    )
    assert collect_tuples(quality.filter_by_error(merged_df), "linkedin_id") == [
        ("ada-1",),
        ("b",),
    ]
    filtered_df = quality.filter_by_error(merged_df, "NULL_VALUE")
    assert collect_tuples(filtered_df, "linkedin_id", "field") == [
        ("b", "last_updated")
    ]
