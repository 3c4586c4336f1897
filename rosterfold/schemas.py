"""Schemas for the vendor feeds and the shared person record."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = LongType()
FLAG = BooleanType()
DATE, INSTANT = DateType(), TimestampType()

# A person's key is their profile URL slug.
KEY = "linkedin_id"
# The member number is stable across slug changes.
MEMBER_NUMBER = "linkedin_num_id"

SOURCE_1 = "source_1"
SOURCE_2 = "source_2"
SOURCE_3 = "source_3"


def record(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


def records(**fields: DataType) -> ArrayType:
    """Build an array-of-structs type with nullable fields in the given order."""
    return ArrayType(record(**fields))


def lowercase_field_names(dtype: DataType) -> DataType:
    """Return the data type with all field names recursively lowercased."""
    if isinstance(dtype, StructType):
        return record(
            **{
                field.name.lower(): lowercase_field_names(field.dataType)
                for field in dtype
            }
        )
    return (
        ArrayType(lowercase_field_names(dtype.elementType))
        if isinstance(dtype, ArrayType)
        else dtype
    )


# Maps each canonical signal name to its key in the source 1 feed.
SIGNAL_KEYS = {
    "likely_to_explore": "computed_likelyToExplore",
    "recently_left_company": "computed_recentlyLeftCompany",
    "potential_to_leave": "computed_potentialToLeave",
    "prior_backed_founder": "computed_priorBackedFounder",
    "unicorn_early_engineer": "computed_unicornEarlyEngineer",
    "big_tech_alum_private": "computed_bigTechAlumPrivate",
    "big_tech_alum_public": "computed_bigTechAlumPublic",
}

# Source 1's JSONL schema. The loaded table uses the same field names in lowercase.
SOURCE_1_FEED = record(
    id=TEXT,
    linkedinID=TEXT,
    linkedinNumID=INTEGER,
    fullName=TEXT,
    firstName=TEXT,
    lastName=TEXT,
    headline=TEXT,
    about=TEXT,
    lastUpdated=INSTANT,
    location=TEXT,
    locationDetails=record(
        country=record(name=TEXT), region=record(name=TEXT), locality=record(name=TEXT)
    ),
    locationIDList=ArrayType(INTEGER),
    linkedinConnections=INTEGER,
    linkedinFollowers=INTEGER,
    experienceList=records(
        companyID=TEXT,
        companyName=TEXT,
        company=record(headcount=INTEGER, industry=TEXT, financingStatus=TEXT),
        positionList=records(
            title=TEXT,
            startDate=INSTANT,
            endDate=INSTANT,
            location=TEXT,
            description=TEXT,
        ),
    ),
    educationList=records(name=TEXT, subject=TEXT, startDate=INSTANT, endDate=INSTANT),
    skills=ArrayType(TEXT),
    **dict.fromkeys(SIGNAL_KEYS.values(), FLAG),
)

# A raw source 2 record as written by the loaders.
LOADED_RECORD = record(
    row_no=INTEGER,
    file_path=TEXT,
    record_no=IntegerType(),
    loaded_at=INSTANT,
    json_line=TEXT,
)

# Source 2 job fields, excluding the company fields.
SOURCE_2_ROLE = dict.fromkeys(
    ("title", "start_date", "end_date", "location", "description"), TEXT
)

# Source 2 fields used by staging. Types vary between records, so every leaf is read as a string.
SOURCE_2_FEED = record(
    id=TEXT,
    linkedin_id=TEXT,
    linkedin_num_id=TEXT,
    name=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    position=TEXT,
    about=TEXT,
    location=TEXT,
    city=TEXT,
    country_code=TEXT,
    connections=TEXT,
    followers=TEXT,
    experience=records(company=TEXT, company_id=TEXT, **SOURCE_2_ROLE),
    education=records(title=TEXT, degree=TEXT, field=TEXT),
    certifications=records(title=TEXT, subtitle=TEXT, credential_id=TEXT),
)

# Schemas covering the source 2 fields that staging drops.
SOURCE_2_GROUPED_JOBS = records(
    company=TEXT, company_id=TEXT, **SOURCE_2_ROLE, positions=records(**SOURCE_2_ROLE)
)
SOURCE_2_SCHOOL_YEARS = records(title=TEXT, start_year=TEXT, end_year=TEXT)
SOURCE_2_CERTIFICATES = records(
    title=TEXT, subtitle=TEXT, credential_id=TEXT, meta=TEXT
)

JOBS = records(
    experience_id=TEXT,
    company_name=TEXT,
    company_linkedin_id=TEXT,
    title=TEXT,
    start_date=DATE,
    end_date=DATE,
    location=TEXT,
    description=TEXT,
    is_current=FLAG,
    source_system=TEXT,
)
SCHOOLS = records(
    education_id=TEXT,
    institution_name=TEXT,
    degree=TEXT,
    field_of_study=TEXT,
    start_date=DATE,
    end_date=DATE,
    source_system=TEXT,
)
CERTIFICATES = records(
    title=TEXT, issuing_org=TEXT, issue_date=DATE, credential_id=TEXT
)
ERRORS = records(field=TEXT, error=TEXT, raw_value=TEXT)
SIGNALS = record(**dict.fromkeys(SIGNAL_KEYS, FLAG))
IDENTITY = record(
    full_name=TEXT, first_name=TEXT, last_name=TEXT, headline=TEXT, about=TEXT
)
LOCATION = record(
    display_string=TEXT,
    country=TEXT,
    region=TEXT,
    locality=TEXT,
    country_code=TEXT,
    location_ids=ArrayType(INTEGER),
)

# Staged schema shared by all sources. ``row_id`` identifies the raw row; arrays are never null.
STAGED_PERSON = record(
    row_id=INTEGER,
    linkedin_id=TEXT,
    identity=IDENTITY,
    identity_sources=records(
        source_system=TEXT,
        full_name=TEXT,
        headline=TEXT,
        about=TEXT,
        last_updated=INSTANT,
    ),
    location=LOCATION,
    social_metrics=record(
        connections=INTEGER, followers=INTEGER, metrics_as_of=INSTANT
    ),
    experience=JOBS,
    education=SCHOOLS,
    certifications=CERTIFICATES,
    skills=ArrayType(TEXT),
    computed_signals=SIGNALS,
    source_id=TEXT,
    source_system=TEXT,
    last_updated=INSTANT,
    normalization_errors=ERRORS,
)

# Published canonical schema. Additional sources add fields to ``provenance``.
CANONICAL_PERSON = record(
    canonical_id=TEXT,
    linkedin_id=TEXT,
    identity=IDENTITY,
    identity_sources=STAGED_PERSON["identity_sources"].dataType,
    location=LOCATION,
    social_metrics=STAGED_PERSON["social_metrics"].dataType,
    experience=JOBS,
    education=SCHOOLS,
    certifications=CERTIFICATES,
    skills=ArrayType(TEXT),
    computed_signals=SIGNALS,
    derived_fields=record(
        primary_portfolio=TEXT,
        years_of_experience=DoubleType(),
        computation_method=TEXT,
    ),
    provenance=record(
        source_systems=ArrayType(TEXT),
        source_1_id=TEXT,
        source_2_id=TEXT,
        source_1_last_updated=INSTANT,
        source_2_last_updated=INSTANT,
        first_seen_at=INSTANT,
        last_merged_at=INSTANT,
        record_version=INTEGER,
    ),
    sync_metadata=record(doc_id=TEXT, last_synced_at=INSTANT, sync_hash=TEXT),
    normalization_errors=ERRORS,
)

# Fields that make up a person's content in snapshots and served documents.
CONTENT_FIELDS = (
    "full_name",
    "headline",
    "about",
    "location_display",
    "country_code",
    "company_name",
    "connections",
    "followers",
)

# Fields that a partial update can set.
UPDATE_FIELDS = (
    "full_name",
    "headline",
    "about",
    "location_display",
    "connections",
    "followers",
)
