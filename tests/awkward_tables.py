"""Small synthetic edge-case tables that are far dirtier than real data.

Values are drawn from short lists, so ties, duplicates and conflicts are common. One hot key
accounts for about a third of the rows, and some of the JSON is deliberately malformed.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from rosterfold.functions.portfolio import PORTFOLIOS
from rosterfold.schemas import SIGNAL_KEYS
from tests.support import utc, write_rows

KEYS = [None, "", " p1", "P1", "é", "😀", "ﬁ", *(f"p{n}" for n in range(70))]
FIRST_NAMES = [
    None,
    "",
    " ",
    "Ada",
    " ada ",
    "Adda",
    "Ádä",
    "A",
    "Al",
    "Bo\t",
    "Bodil",
    "😀da",
]
LAST_NAMES = [None, "", "Vale", "VALE ", "Vales", "Vael", "Valentin", "Oak", "\xa0Oak"]
NAMES = [
    None,
    "",
    "Ada Vale",
    "Ada  Vale",
    " Ada\t\nVale\xa0",
    "Ada\xa0\xa0Vale",
    "{Bo}",
    "1.5 Bo",
]
TITLES = [
    None,
    "",
    "ML Engineer",
    "Recruiter",
    "HR Lead",
    "Head of HR",
    "VP Sales",
    "Nurse",
    "COO",
]
NOTES = [None, "", 'Said "hi"\\\n/', "[draft]", "x" * 101, "é" * 100, "1", "true"]
COMPANIES = [None, "", "Orbit", " orbit", "ORBIT", "Órbit", "Delta Labs"]
TOWNS = [None, "", "Norby", " NORBY", "Sudby", "Norby, Upland", "Upland"]
INTEGERS = [None, 0, 1, 12, 23, -4, 2**40]
NUMERIC_STRINGS = [
    None,
    "",
    "n/a",
    " 7 ",
    "+7",
    "007",
    "-7",
    "7.0",
    "500+",
    "٧",
    str(2**63),
    "7\n",
]
TIMESTAMPS = [
    None,
    utc(1960, 1, 1, 23, 59, 59, 999_999),
    utc(2020, 1, 1),
    utc(2020, 1, 31, 8, 0, 0, 500_000),
    utc(2022, 1, 1),
    utc(2025, 11, 2, 8, 30),
    utc(2025, 11, 2, 9, 30),
    utc(2026, 2, 5, 12),
    utc(2027, 6, 1, 1),
]
MONTHS = [
    None,
    "",
    "Present",
    "present",
    "Jan 2020",
    " january 2020 ",
    "JAN 2022",
    "Sept 2021",
    "2019",
    "May 1950",
    "Mar  2021",
    "Dec 2030",
    "Mar 21",
    2020,
]
YEARS = [
    None,
    "",
    2018,
    "2018",
    " 2018-06 ",
    "2018-13",
    "0999",
    2018.5,
    "2018-6",
    True,
    [],
]
NON_STRING_VALUES = [{}, [], {"a": 1}, ["x"], 5, 2.5, False]
MALFORMED_JSON = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[1]",
    "<html>",
    '{"linkedin_id": "p1"',
    "{'linkedin_id': 'p1'}",
    '{"linkedin_id": "p1"} x',
    '{"linkedin_id": "p1"}{}',
    '{"linkedin_id": "p1"},{}',
    '{"linkedin_id": "p1"}]}',
    '{"linkedin_id": "p1", "n": NaN}',
    '{"linkedin_id": "p1",}',
    '[{"linkedin_id": "p1"}] x',
    '[{"linkedin_id": "p1"}, null]',
    '["{}"]',
    "[[]]",
    "[{}],[{}]",
]
SNAPSHOTS = ["2024Q1", "2024Q2", "2024Q3", "2024Q4", "2025Q1", "2025Q2"]


class _EdgeCaseGenerator(random.Random):
    def key(self):
        return "hot" if self.random() < 1 / 3 else self.choice(KEYS)

    def several(self, factory, max_items=3):
        if self.random() < 0.1:
            return None
        items = [
            None if self.random() < 0.05 else factory()
            for _ in range(self.randint(0, max_items))
        ]
        return items + items[: self.randint(0, 1)]

    def pick(self, **choices):
        return {name: self.choice(values) for name, values in choices.items()}

    def loosely(self, fields: dict) -> dict:
        """Randomly drop a few keys and replace a few values with values of another type."""
        retained = {key: value for key, value in fields.items() if self.random() > 0.05}
        return {
            k: self.choice(NON_STRING_VALUES) if self.random() < 0.03 else v
            for k, v in retained.items()
        }

    def company(self):
        def make_position():
            return self.pick(
                title=TITLES,
                startDate=TIMESTAMPS,
                endDate=TIMESTAMPS,
                location=TOWNS,
                description=NOTES,
            )

        details = self.pick(headcount=INTEGERS, industry=NOTES, financingStatus=NOTES)
        identifiers = self.pick(
            companyID=[None, "", *"12345678"], companyName=COMPANIES
        )
        return identifiers | self.pick(
            company=[None, details], positionList=[self.several(make_position)]
        )

    def person_1(self):
        def make_education():
            return self.pick(
                name=COMPANIES, subject=TITLES, startDate=TIMESTAMPS, endDate=TIMESTAMPS
            )

        location_details = self.pick(
            country=[None, {"name": "Upland"}, {"name": "Lowland"}],
            region=[None, {"name": None}, {"name": "North"}],
            locality=[None, {"name": "Norby"}, {"name": f"Town {self.randint(0, 40)}"}],
        )
        return self.pick(
            id=KEYS,
            linkedinID=[self.key()],
            linkedinNumID=[None, None, self.randint(0, 400)],
            fullName=NAMES,
            firstName=FIRST_NAMES,
            lastName=LAST_NAMES,
            headline=TITLES,
            about=NOTES,
            lastUpdated=TIMESTAMPS,
            location=TOWNS,
            locationDetails=[None, location_details, location_details],
            locationIDList=[None, [], [1, 2]],
            linkedinConnections=INTEGERS,
            linkedinFollowers=INTEGERS,
            experienceList=[self.several(self.company)],
            educationList=[self.several(make_education)],
            skills=[self.several(lambda: self.choice(["sql", "SQL", "a,b", "", "é"]))],
            **dict.fromkeys(SIGNAL_KEYS.values(), [None, True, False]),
        )

    def line_1(self):
        record = self.person_1()
        if self.random() < 0.3:
            record = self.loosely(record)
        elif self.random() < 0.2:
            record |= self.pick(
                lastUpdated=[
                    None,
                    "yesterday",
                    "2025-02-30T00:00:00Z",
                    "2025-03-01T02:00:00+02:00",
                ],
                experienceList=[
                    None,
                    [{"positionList": [{"title": 5}]}],
                    ["text"],
                    [{"x": {}}],
                ],
                linkedinFollowers=[None, 2**63 - 1, 2**63, 3.0, "3"],
            )
        nested = {
            "a": [{"b": {"c": [[{"d": {"e": {"f": {"g": [1, 2.5, None]}}}}]]}}, 3]
        }
        return self.as_text(
            record | self.pick(extra=[None, nested, [], "text", {"": 1, "A": 1}])
        )

    def person_2(self):
        def make_position():
            return self.loosely(
                self.pick(
                    title=TITLES,
                    start_date=MONTHS,
                    end_date=MONTHS,
                    location=TOWNS,
                    description=NOTES,
                )
            )

        def make_experience():
            positions = [None, self.several(make_position)]
            company = self.pick(
                company=COMPANIES, company_id=[None, "", "c"], positions=positions
            )
            return (
                "text"
                if self.random() < 0.03
                else self.loosely(company) | make_position()
            )

        def make_education():
            details = self.pick(
                title=COMPANIES, degree=[None, "BS", "MS"], field=TITLES
            )
            return self.loosely(details | self.pick(start_year=YEARS, end_year=YEARS))

        def make_certification():
            notes = [
                f"Issued {self.choice(MONTHS)}{suffix}"
                for suffix in ("", " Expires May 2030", "x")
            ]
            return self.pick(
                title=TITLES, subtitle=COMPANIES, credential_id=INTEGERS, meta=notes
            )

        counts = [*INTEGERS, *NUMERIC_STRINGS, 12.5, 12.0]
        record = self.pick(
            id=KEYS,
            linkedin_id=[self.key()],
            linkedin_num_id=[self.choice(NUMERIC_STRINGS), self.randint(0, 400)],
            name=NAMES,
            Name=NAMES,
            first_name=FIRST_NAMES,
            last_name=LAST_NAMES,
            position=TITLES,
            about=NOTES,
            location=TOWNS,
            city=[self.choice(TOWNS), f"town {self.randint(0, 40)}"],
            country_code=[None, "", "XA"],
            connections=counts,
            followers=counts,
            experience=[self.several(make_experience)],
            education=[self.several(make_education)],
            certifications=[self.several(make_certification)],
        )
        return self.loosely(record)

    def as_text(self, value, indent=None):
        if self.random() < 0.15:
            return self.choice(MALFORMED_JSON)
        ensure_ascii = self.random() < 0.5
        return json.dumps(
            value, default=datetime.isoformat, ensure_ascii=ensure_ascii, indent=indent
        )

    def file(self, day: date, name: str):
        records = [
            self.person_2() | {f"new_{day.day % 2}": 1}
            for _ in range(self.randint(0, 4))
        ]
        content = self.choice([records, records, self.person_2()])
        force_valid_json = day.day == 8
        return {
            "file_path": f"{day}/{name}",
            "delivery_date": day,
            "file_name": name,
            "modified_at": self.choice(TIMESTAMPS[2:]),
            "file_text": (
                json.dumps(content)
                if force_valid_json
                else self.as_text(content, indent=1)
            ),
        }

    def contact(self):
        slug = self.key()
        urls = [
            None,
            None,
            "n/a",
            "x/in/",
            f"x/in/{slug}",
            f" x/in/{slug}?a=/in/b",
            f"x/IN/{slug}",
        ]
        time_suffixes = [
            "",
            "T10:00:00Z",
            "T10:00:00-05:00",
            "T24:00:00Z",
            "T10:00:00",
            "T10:00Z",
            " ",
        ]
        return self.pick(
            profile_url=urls,
            member_number=NUMERIC_STRINGS,
            given_name=FIRST_NAMES,
            family_name=LAST_NAMES,
            job_line=TITLES,
            summary=NOTES,
            employer=COMPANIES,
            town=TOWNS,
            country_code=[None, "XB"],
            network_size=NUMERIC_STRINGS,
            refreshed_at=[
                None,
                "2025-02-30",
                *(f"2027-03-01{suffix}" for suffix in time_suffixes),
            ],
        )

    def content(self):
        return self.pick(
            full_name=NAMES[1:],
            headline=TITLES,
            about=NOTES[:3],
            location_display=TOWNS,
            country_code=[None, "", "XA", "XB"],
            company_name=COMPANIES,
            connections=INTEGERS,
            followers=INTEGERS,
        )

    def update(self, update_id: int):
        updated_fields = {
            field: value
            for field, value in self.content().items()
            if self.random() < 0.5
        }
        return updated_fields | self.pick(
            update_id=[update_id],
            linkedin_id=[self.key()],
            source_system=["source_1", "source_2", "source_3"],
            last_updated=TIMESTAMPS,
            received_at=[
                utc(2026, 2, 6, 12),
                utc(2026, 2, 6, 12, 0, 0, 1),
                utc(2026, 2, 7),
            ],
        )

    def snapshots(self):
        people = {key: self.content() for key in KEYS[1:]}
        for snapshot, sample_rate in zip(SNAPSHOTS, (1, 0.95, 0.6, 1, 0.7, 0.9)):
            keys = [key for key in people if self.random() < sample_rate]
            if snapshot == SNAPSHOTS[-1]:
                keys += [None, None, "p1", "p1", *["hot"] * 180]
            for key in keys:
                if key not in people or self.random() < 0.2:
                    field, value = self.choice(list(self.content().items()))
                    people[key] = people.get(key, {}) | {field: value}
                source = (
                    "source_3" if snapshot == "2024Q2" and key == "p2" else "source_1"
                )
                metadata = self.pick(
                    source_system=[source, "source_2"], last_updated=TIMESTAMPS
                )
                yield {"snapshot_id": snapshot, "linkedin_id": key} | people[
                    key
                ] | metadata
        for snapshot in ("2023Q3", "2023Q4"):
            yield {"snapshot_id": snapshot, "source_system": "source_4"}


def _lowercase_keys(value):
    if isinstance(value, dict):
        return {key.lower(): _lowercase_keys(item) for key, item in value.items()}
    return (
        [_lowercase_keys(item) for item in value] if isinstance(value, list) else value
    )


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    gen = _EdgeCaseGenerator(seed)
    snapshots = list(gen.snapshots())
    updates = [gen.update(update_id) for update_id in range(-5, 500)]
    served = {
        row["linkedin_id"]: row for row in snapshots if row["snapshot_id"] == "2025Q1"
    }
    file_names = [
        "a b.json",
        "_c+d%20.json",
        "é#.json",
        *(f"{i}.json" for i in range(16)),
    ]
    delivery_dates = [date(2026, 1, day) for day in (1, 8, 15, 22)]
    files = [
        gen.file(day, name)
        for day in delivery_dates
        for name in file_names
        if gen.random() < 0.9
    ]
    tables = {
        "raw_source_1": [_lowercase_keys(gen.person_1()) for _ in range(180)],
        "raw_source_2": [
            {
                "file_name": "f",
                "loaded_at": gen.choice(TIMESTAMPS[1:]),
                "json_line": line,
            }
            for line in [
                None,
                *MALFORMED_JSON,
                *(gen.as_text(gen.person_2()) for _ in range(240)),
            ]
        ],
        "raw_source_3": [gen.contact() for _ in range(200)],
        "source_1_lines": [
            {"line_no": n**3, "json_line": gen.line_1()} for n in range(-3, 120)
        ],
        "source_2_files": [
            *files,
            gen.file(date(2026, 1, 10), "0.json") | {"file_text": ""},
        ],
        "profile_updates": updates + gen.choices(updates, k=60),
        "people_snapshots": snapshots,
        "snapshot_catalog": [
            {
                "snapshot_id": snapshot,
                "snapshot_date": date(2025, 1, 1) - timedelta(n * 37 % 100),
            }
            | gen.pick(
                approved=[None, True, False],
                promoted_at=TIMESTAMPS,
                rolled_back_at=TIMESTAMPS[::4],
            )
            for n, snapshot in enumerate([*SNAPSHOTS, "2026Q1"])
        ],
        "served_documents": [
            row | {"doc_id": key, "last_synced_at": TIMESTAMPS[3]}
            for key, row in served.items()
        ],
        "portfolio_labels": [
            {"linkedin_id": key, "portfolio": gen.choice(PORTFOLIOS)}
            for key in KEYS[1:40]
        ],
    }
    for name, records in tables.items():
        gen.shuffle(records)
        write_rows(folder / f"{name}.parquet", name, records)
    return str(folder)
