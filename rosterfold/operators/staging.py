"""Staging: map each vendor's records to the shared person schema, without a shuffle.

``normalize_*`` keeps every raw row, for jobs that report on rejects or match on the member number.
``stage_*`` drops rows with a null key. Both return all staged columns unless others are requested.
To add a vendor, define its column mapping and pass it to ``to_person_schema``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from rosterfold import schemas
from rosterfold.functions import errors
from rosterfold.functions.dates import (
    timestamp_literal,
    parse_instant,
    parse_month,
    utc_date,
    utc_text,
)
from rosterfold.functions.hashing import hash_id
from rosterfold.functions.nested import explode_structs, non_null, or_empty, struct_of
from rosterfold.functions.reuse import built_once
from rosterfold.functions.text import (
    clean_name,
    has_extra_whitespace,
    profile_slug,
    strip_whitespace,
    to_int64,
)
from rosterfold.operators.json_fields import extract_json_fields
from rosterfold.schemas import KEY, MEMBER_NUMBER, SOURCE_1, SOURCE_2, SOURCE_3

STAGED_COLUMNS = tuple(schemas.STAGED_PERSON.names)
STAGED_COLUMNS_WITH_NUMBER = (*STAGED_COLUMNS, MEMBER_NUMBER, "raw_number")

# Source 2's end date for a job that has not ended.
OPEN_ENDED = "Present"

# All fields that a vendor mapping may supply.
_MAPPED_FIELDS = schemas.record(
    row_id=schemas.INTEGER,
    linkedin_id=schemas.TEXT,
    raw_number=schemas.TEXT,
    **{field.name: field.dataType for field in (*schemas.IDENTITY, *schemas.LOCATION)},
    connections=schemas.INTEGER,
    followers=schemas.INTEGER,
    experience=schemas.JOBS,
    education=schemas.SCHOOLS,
    certifications=schemas.CERTIFICATES,
    skills=ArrayType(schemas.TEXT),
    computed_signals=schemas.SIGNALS,
    source_id=schemas.TEXT,
    last_updated=schemas.INSTANT,
    normalization_errors=schemas.ERRORS,
)

# Source 2 name fields: target field -> (JSON key, cleaning function).
_SOURCE_2_NAMES = {
    "full_name": ("name", clean_name),
    "first_name": ("first_name", strip_whitespace),
    "last_name": ("last_name", strip_whitespace),
}

# The source 2 JSON keys that each normalized column depends on, excluding the profile slug.
_SOURCE_2_KEYS = {
    "identity": ("name", "first_name", "last_name", "position", "about"),
    "identity_sources": ("name", "position", "about"),
    "location": ("location", "city", "country_code"),
    "social_metrics": ("connections", "followers"),
    "experience": ("experience",),
    "education": ("education",),
    "certifications": ("certifications",),
    "source_id": ("id",),
    "normalization_errors": ("name",),
    MEMBER_NUMBER: (MEMBER_NUMBER,),
    "raw_number": (MEMBER_NUMBER,),
}


@built_once
def _default_value(field: StructField) -> Column:
    default = F.array() if isinstance(field.dataType, ArrayType) else F.lit(None)
    return default.cast(field.dataType.simpleString())


def to_person_schema(
    raw: DataFrame,
    source: str,
    columns: Sequence[str] = STAGED_COLUMNS,
    **mapping: Column | str,
) -> DataFrame:
    """Apply a vendor's flat column mapping and select ``columns`` of the nested person schema.

    Unmapped fields default to null or an empty array. Besides staged columns, ``columns`` may
    include the member number, its ``raw_number`` string, and passthrough columns from ``raw``.
    """
    if unknown_fields := mapping.keys() - set(_MAPPED_FIELDS.names):
        raise ValueError(f"not fields of a person: {sorted(unknown_fields)}")
    flat_cols = {
        field.name: _default_value(field)
        for field in _MAPPED_FIELDS
        if field.name not in mapping
    }
    for name, value in mapping.items():
        flat_cols[name] = F.col(value) if isinstance(value, str) else value
    derived_cols = {
        "identity": F.struct(*schemas.IDENTITY.names),
        "identity_sources": F.array(
            F.struct("source_system", "full_name", "headline", "about", "last_updated")
        ),
        "location": F.struct(*schemas.LOCATION.names),
        "social_metrics": F.struct(
            "connections", "followers", F.col("last_updated").alias("metrics_as_of")
        ),
        MEMBER_NUMBER: to_int64(F.col("raw_number")),
    }
    return raw.withColumns({**flat_cols, "source_system": F.lit(source)}).select(
        *(
            derived_cols[name].alias(name) if name in derived_cols else name
            for name in columns
        )
    )


def drop_null_keys(normalized: DataFrame) -> DataFrame:
    """Drop rows with a null key. Empty-string and duplicate keys are kept."""
    return normalized.filter(F.col(KEY).isNotNull())


def _source_1_jobs(company: Column) -> Column:
    def build_job(position: Column) -> Column:
        start = position["startdate"]
        end = position["enddate"]
        return struct_of(
            experience_id=hash_id(
                company["companyid"], position["title"], utc_text(start)
            ),
            company_name=company["companyname"],
            company_linkedin_id=company["companyid"],
            title=position["title"],
            start_date=utc_date(start),
            end_date=utc_date(end),
            location=position["location"],
            description=position["description"],
            is_current=end.isNull(),
            source_system=F.lit(SOURCE_1),
        )

    return F.transform(or_empty(company["positionlist"]), build_job)


def _source_1_school(school: Column) -> Column:
    return struct_of(
        education_id=hash_id(
            school["name"], school["subject"], utc_text(school["startdate"])
        ),
        institution_name=school["name"],
        degree=F.lit(None).cast("string"),
        field_of_study=school["subject"],
        start_date=utc_date(school["startdate"]),
        end_date=utc_date(school["enddate"]),
        source_system=F.lit(SOURCE_1),
    )


@built_once
def _source_1_mapping() -> dict[str, Column | str]:
    signals = {name: F.col(key.lower()) for name, key in schemas.SIGNAL_KEYS.items()}
    error_cols = [
        errors.null_error(F.col("linkedinid"), KEY),
        errors.null_error(F.col("lastupdated"), "last_updated"),
    ]
    return {
        "row_id": "line_no",
        "linkedin_id": "linkedinid",
        "raw_number": F.col("linkedinnumid").cast("string"),
        "full_name": "fullname",
        "first_name": "firstname",
        "last_name": "lastname",
        "headline": "headline",
        "about": "about",
        "display_string": "location",
        "country": "locationdetails.country.name",
        "region": "locationdetails.region.name",
        "locality": "locationdetails.locality.name",
        "location_ids": or_empty("locationidlist"),
        "connections": "linkedinconnections",
        "followers": "linkedinfollowers",
        "experience": F.flatten(
            F.transform(or_empty("experiencelist"), _source_1_jobs)
        ),
        "education": F.transform(or_empty("educationlist"), _source_1_school),
        "skills": or_empty("skills"),
        "computed_signals": struct_of(**signals),
        "source_id": "id",
        "last_updated": "lastupdated",
        "normalization_errors": non_null(error_cols),
    }


def normalize_source_1(
    raw: DataFrame, columns: Sequence[str] = STAGED_COLUMNS
) -> DataFrame:
    """Normalize source 1 (already typed and clean), flattening company positions into jobs."""
    return to_person_schema(raw, SOURCE_1, columns, **_source_1_mapping())


def source_2_job(employer: Column, role: Column) -> Column:
    """Build a source 2 job struct from an employer struct and a role struct.

    An unparseable end date becomes null but does not mark the job as current.
    """
    start, end = role["start_date"], role["end_date"]
    company = F.coalesce(employer["company_id"], employer["company"])
    return struct_of(
        experience_id=hash_id(company, role["title"], start),
        company_name=employer["company"],
        company_linkedin_id=employer["company_id"],
        title=role["title"],
        start_date=parse_month(start),
        end_date=parse_month(end),
        location=role["location"],
        description=role["description"],
        is_current=end.isNull() | (end == OPEN_ENDED),
        source_system=F.lit(SOURCE_2),
    )


def _source_2_school(school: Column) -> Column:
    null_date = F.lit(None).cast("date")
    return struct_of(
        education_id=hash_id(school["title"], school["degree"]),
        institution_name=school["title"],
        degree=school["degree"],
        field_of_study=school["field"],
        start_date=null_date,
        end_date=null_date,
        source_system=F.lit(SOURCE_2),
    )


def _source_2_certificate(certificate: Column) -> Column:
    return struct_of(
        title=certificate["title"],
        issuing_org=certificate["subtitle"],
        issue_date=F.lit(None).cast("date"),
        credential_id=certificate["credential_id"],
    )


@built_once
def _source_2_mapping() -> dict[str, Column | str]:
    name = F.col("name")
    error_cols = [
        errors.null_error(F.col(KEY), KEY),
        errors.error_if(
            has_extra_whitespace(name), "full_name", errors.EXTRA_WHITESPACE, name
        ),
    ]
    return {
        "row_id": "row_no",
        "linkedin_id": KEY,
        "raw_number": MEMBER_NUMBER,
        **{field: clean(key) for field, (key, clean) in _SOURCE_2_NAMES.items()},
        "headline": "position",
        "about": "about",
        "display_string": "location",
        "locality": "city",
        "country_code": "country_code",
        "connections": to_int64(F.col("connections")),
        "followers": to_int64(F.col("followers")),
        "experience": F.transform("experience", lambda job: source_2_job(job, job)),
        "education": F.transform("education", _source_2_school),
        "certifications": F.transform("certifications", _source_2_certificate),
        "source_id": "id",
        "normalization_errors": non_null(error_cols),
    }


def normalize_source_2(
    raw: DataFrame, as_of: datetime | Column, columns: Sequence[str] = STAGED_COLUMNS
) -> DataFrame:
    """Normalize source 2's JSON lines.

    The records have no timestamp, so ``as_of`` supplies one: the run time or a column of ``raw``.
    Only the keys that ``columns`` need are extracted, since Catalyst cannot prune this parse.
    ``columns`` may include ``is_record`` to distinguish malformed lines from null-key records.
    """
    required_keys = {
        KEY,
        *(key for column in columns for key in _SOURCE_2_KEYS.get(column, ())),
    }
    schema = StructType(
        [field for field in schemas.SOURCE_2_FEED if field.name in required_keys]
    )
    default_cols = {
        f.name: _default_value(f)
        for f in schemas.SOURCE_2_FEED
        if f.name not in required_keys
    }
    parsed = extract_json_fields(raw, schema).withColumns(default_cols)
    last_updated = timestamp_literal(as_of) if isinstance(as_of, datetime) else as_of
    return to_person_schema(
        parsed, SOURCE_2, columns, last_updated=last_updated, **_source_2_mapping()
    )


def report_cleaned_names(raw_source_2: DataFrame) -> DataFrame:
    """Return one row per name changed by cleaning, with its ``raw_value`` and ``cleaned_value``."""
    schema = schemas.record(
        **{key: schemas.TEXT for key, _ in _SOURCE_2_NAMES.values()}
    )
    names = explode_structs(
        struct_of(field=F.lit(field), raw_value=F.col(key), cleaned_value=clean(key))
        for field, (key, clean) in _SOURCE_2_NAMES.items()
    )
    compared = extract_json_fields(raw_source_2, schema).select("row_no", names)
    return compared.filter(F.col("raw_value") != F.col("cleaned_value"))


def normalize_source_3(
    raw: DataFrame, columns: Sequence[str] = STAGED_COLUMNS
) -> DataFrame:
    """Normalize source 3's flat, all-string contacts, extracting the key from the profile URL."""
    key = profile_slug("profile_url")
    first_name, last_name = (
        F.nullif(F.trim(name), F.lit("")) for name in ("given_name", "family_name")
    )
    network_size = F.col("network_size")
    refreshed_at = F.col("refreshed_at")
    connections = to_int64(network_size)
    last_updated = parse_instant(refreshed_at)
    error_cols = [
        errors.null_error(key, KEY),
        errors.cast_error(
            network_size, connections, "connections", errors.INVALID_INT64
        ),
        errors.cast_error(
            refreshed_at, last_updated, "last_updated", errors.INVALID_TIMESTAMP
        ),
    ]
    return to_person_schema(
        raw,
        SOURCE_3,
        columns,
        row_id="contact_id",
        linkedin_id=key,
        raw_number="member_number",
        full_name=F.nullif(F.concat_ws(" ", first_name, last_name), F.lit("")),
        first_name=first_name,
        last_name=last_name,
        headline="job_line",
        about="summary",
        locality="town",
        country_code="country_code",
        connections=connections,
        source_id=F.col("contact_id").cast("string"),
        last_updated=last_updated,
        normalization_errors=non_null(error_cols),
    )


def stage_source_1(
    raw: DataFrame, columns: Sequence[str] = STAGED_COLUMNS
) -> DataFrame:
    """Normalize source 1 and drop rows with a null key."""
    return drop_null_keys(normalize_source_1(raw, columns))


def stage_source_2(
    raw: DataFrame, as_of: datetime | Column, columns: Sequence[str] = STAGED_COLUMNS
) -> DataFrame:
    """Normalize source 2 and drop malformed lines and rows with a null key."""
    return drop_null_keys(normalize_source_2(raw, as_of, columns))


def stage_source_3(
    raw: DataFrame, columns: Sequence[str] = STAGED_COLUMNS
) -> DataFrame:
    """Normalize source 3 and drop rows with a null key."""
    return drop_null_keys(normalize_source_3(raw, columns))
