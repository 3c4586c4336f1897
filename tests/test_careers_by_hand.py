"""Tests for the job, education, company and location queries against hand-computed results."""

from datetime import date

from rosterfold.queries import careers, staging
from tests.support import make_json_rows, utc


def make_company_mention(
    linkedin_id, company_id, name=None, updated_at=None, **attributes
):
    company = {"companyid": company_id, "companyname": name, "company": attributes}
    return {
        "linkedinid": linkedin_id,
        "lastupdated": updated_at,
        "experiencelist": [company],
    }


def make_job(title, start, end):
    return {"title": title, "start_date": start, "end_date": end}


def test_company_attributes_use_latest_non_null_value(answer):
    mentions = [
        make_company_mention("a", "c1", "Newest", utc(2025, 1, 1)),
        make_company_mention("a", "c1", "Older", utc(2024, 1, 1), headcount=5),
        make_company_mention("b", "c1", "Tied", utc(2024, 1, 1), headcount=6),
        make_company_mention(None, "c1", "Undated", headcount=7, industry=""),
        make_company_mention(None, "C1"),
        make_company_mention("c", None, "No id"),
    ]
    assert answer(careers.company_dimension, raw_source_1=mentions) == [
        ("C1", None, None, None, None, 0),
        ("c1", "Newest", 6, "", None, 2),
    ]


def test_company_name_match_prefers_largest_company_then_smallest_id(answer):
    companies = [
        make_company_mention("a", "small", "Orbit"),
        *(make_company_mention(linkedin_id, "tall", "ORBIT ") for linkedin_id in "ab"),
        *(make_company_mention("a", company_id, "Café") for company_id in ("x", "X")),
        make_company_mention("a", "blank", " "),
    ]
    jobs = [{"company": name} for name in (" orbit", "CAFÉ", "Cafe", "", None)]
    source_2_rows = make_json_rows({"linkedin_id": "p", "experience": jobs})
    actual = answer(
        careers.enrich_companies,
        "job_no company_id",
        raw_source_1=companies,
        raw_source_2=source_2_rows,
    )
    assert actual == [(1, "tall"), (2, "X"), (3, None), (4, None), (5, None)]


def test_city_resolves_by_most_frequent_display_match_or_unambiguous_locality(answer):
    def make_location(display_name, *names):
        levels = zip(("country", "region", "locality"), names)
        details = {level: {"name": name} for level, name in levels}
        return {"location": display_name, "locationdetails": details}

    locations = [
        *[make_location("The Bay", "US", "CA", "Oakland")] * 2,
        make_location("The Bay", "AU", "NSW", "Perth"),
        make_location("Tied", "UK", None, "Perth"),
        make_location("Tied", "UK", "Fife", "Cupar"),
        make_location("Nowhere", None, None, "Nowhere"),
    ]
    cities = (" the bay", "Tied", "OAKLAND", "Perth", "Nowhere", "")
    source_2_rows = make_json_rows(
        *({"linkedin_id": "p", "city": city} for city in cities)
    )
    columns = "row_no locality matched_by"
    assert answer(
        careers.resolve_locations,
        columns,
        raw_source_1=locations,
        raw_source_2=source_2_rows,
    ) == [
        (1, "Oakland", "display"),
        (2, "Cupar", "display"),
        (3, "Oakland", "locality"),
        *((row_no, None, None) for row_no in (4, 5, 6)),
    ]


def test_grouped_positions_are_exploded_without_parent_row(answer):
    positions = [
        make_job("Lead", "Mar 2021", "Present"),
        make_job(None, "Jan 2020", "soon"),
    ]
    jobs = [
        {
            "company": "Orbit",
            "title": "Heading",
            "location": "Oslo",
            "positions": positions,
        },
        {"company": "Vale", "title": "Cook", "positions": []},
    ]
    columns = "job_no position_no company_name title location start_date is_current"
    source_2_rows = make_json_rows({"linkedin_id": "p", "experience": jobs})
    assert answer(
        staging.expand_grouped_positions, columns, raw_source_2=source_2_rows
    ) == [
        (1, 1, "Orbit", "Lead", None, date(2021, 3, 1), True),
        (1, 2, "Orbit", None, None, date(2020, 1, 1), False),
        (2, 0, "Vale", "Cook", None, None, True),
    ]


def test_education_dates_parse_from_integer_year_or_year_month(answer):
    years = [(2018, " 2019-06 "), ("1000", "9999-12")]
    years += [("0999", "2018-13"), ("", None), ([1], 2018.0)]
    schools = [{"start_year": start, "end_year": end} for start, end in years]
    source_2_rows = make_json_rows(
        {"linkedin_id": "p", "education": schools}, {"education": schools}
    )
    columns = "school_no start_date end_date unreadable"
    assert answer(
        staging.recover_education_dates, columns, raw_source_2=source_2_rows
    ) == [
        (1, date(2018, 1, 1), date(2019, 6, 1), 0),
        (2, date(1000, 1, 1), date(9999, 12, 1), 0),
        (3, None, None, 2),
        (4, None, None, 1),
        (5, None, None, 1),
    ]


def test_issue_month_is_parsed_only_from_start_of_meta_field(answer):
    meta_values = ["Issued SEPTEMBER 2020 Expires Jan 2022", "Issued may 2019"]
    meta_values += [
        "issued May 2019",
        "Issued  May 2019",
        "Issued May 20190",
        "Issued Sept 2019",
    ]
    certifications = [{"subtitle": "Guild", "meta": meta} for meta in meta_values]
    source_2_rows = make_json_rows(
        {"linkedin_id": "p", "certifications": certifications}
    )
    columns = "cert_no issuing_org issued_month"
    assert answer(
        staging.conform_certifications, columns, raw_source_2=source_2_rows
    ) == [
        (1, "Guild", date(2020, 9, 1)),
        (2, "Guild", date(2019, 5, 1)),
        *((cert_no, "Guild", None) for cert_no in (3, 4, 5, 6)),
    ]


def test_title_ties_break_lexicographically_and_open_jobs_end_at_run_date(answer):
    jobs = [
        make_job("cook", "Jan 2024", "Feb 2024"),
        make_job("Sales", "Jan 2024", "Feb 2024"),
        make_job("Engineer", "Jan 2021", "Present"),
        make_job("Baker", "Jan 2010", "Jan 2015"),
        make_job(None, "Jan 2025", None),
    ]
    undated_record = {
        "linkedin_id": "q",
        "experience": [make_job("Sales", "2020", None)],
    }
    source_2_rows = make_json_rows(
        {"linkedin_id": "p", "experience": jobs}, undated_record
    )
    assert answer(
        careers.classify_by_title, raw_source_1=[], raw_source_2=source_2_rows
    ) == [
        ("p", "Sales", "Sales", "Engineer", "Software Engineering"),
        ("q", None, "Other", None, "Other"),
    ]


def test_reports_all_job_anomalies_without_flagging_run_date_as_future(answer):
    today = utc(2026, 2, 5, 23)
    tomorrow = utc(2026, 2, 6)
    periods = [(today, today), (tomorrow, today), (today, tomorrow)]
    positions = [{"startdate": start, "enddate": end} for start, end in periods]
    source_1_rows = [
        {"linkedinid": "p", "experiencelist": [{"positionlist": positions}]}
    ]
    source_2_rows = make_json_rows(
        {"linkedin_id": "p", "experience": [make_job("Cook", "2020", "soon")]}
    )
    columns = "source_system job_no anomaly"
    actual = answer(
        careers.job_period_anomalies,
        columns,
        raw_source_1=source_1_rows,
        raw_source_2=source_2_rows,
    )
    assert actual == [
        ("source_1", 2, "ENDS_BEFORE_START"),
        ("source_1", 2, "FUTURE_START"),
        ("source_1", 3, "FUTURE_END"),
        ("source_2", 1, "NO_START"),
        ("source_2", 1, "UNREADABLE_END"),
    ]


def test_dedupe_education_prefers_source_1_and_fills_last_loaded_degree(answer):
    source_1_rows = [{"linkedinid": "p", "educationlist": [{"name": "Tech"}]}]
    schools = [
        {"title": "Tech", "field": "", "degree": degree}
        for degree in (None, "MSc", "PhD")
    ]
    source_2_rows = make_json_rows(
        {
            "linkedin_id": "p",
            "education": [{"title": "Tech", "degree": "BSc"}, {"title": "tech"}],
        },
        {"linkedin_id": "p", "education": schools},
    )
    columns = "source_system institution_name field_of_study degree copies in_both"
    assert answer(
        careers.dedupe_education,
        columns,
        raw_source_1=source_1_rows,
        raw_source_2=source_2_rows,
    ) == [
        ("source_1", "Tech", None, "MSc", 5, True),
        ("source_2", "tech", None, None, 1, False),
    ]


def test_source_mix_counts_join_fanout_and_sums_rounded_years(answer):
    def make_record(start, end):
        return {"linkedin_id": "p", "experience": [make_job("Cook", start, end)]}

    source_1_rows = [{"linkedinid": "p", "headline": "Sales"}, {"linkedinid": "q"}]
    # 182 days rounds to 0.5 years, and -366 days rounds to -1.0.
    dated_records = make_record("Jan 2020", "Jul 2020"), make_record(
        "Jan 2021", "Jan 2020"
    )
    source_2_rows = make_json_rows(*dated_records, make_record("", ""))
    assert answer(
        careers.portfolio_by_source_mix,
        raw_source_1=source_1_rows,
        raw_source_2=source_2_rows,
    ) == [
        ("source_1", "Other", 1, 1, 0, None, None),
        ("source_1,source_2", "Sales", 3, 1, 2, -0.5, -0.25),
    ]
