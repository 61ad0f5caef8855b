"""Small test tables that cover many edge cases. All names, URLs and malformed texts are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from starboard.model import DIMENSIONS, FACTS, staged_column_name

FIRST_SECOND = 1_230_768_000
LAST_SECOND = 2_176_847_999

EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "Acme",
    "acme",
    "Acme ",
    " ACME",
    "A  cme",
    "A cme",
    "Café",
    "Café",
    "two\nlines",
]
EDGE_CASE_NAMES += ["Ａ", "\U0001f600", 'quo"te\\', "é" * 128, "x" * 255, "null"]
IDS = [
    None,
    "",
    "j1",
    "J1",
    "j1 ",
    "i" * 36,
    "i" * 37,
    *(f"id-{number}" for number in range(40)),
]
STATUSES = [None, "", "Active", "active", "Inactive", "Suspended", "Clôturée"]
APPLY_URLS = [
    None,
    "",
    "https://jobs.example/" + "p" * 2480,
    *(f"https://jobs.example/{n}" for n in range(60)),
]
AGES = [None, -1, 0, 13, 14, 30, 31, 99, 100, 999, 2**31 - 1]
DAYS = [None, -1, 0, 1, 7, 30, 365, 366, 9999, 2**31 - 1]
EPOCHS = [
    None,
    -(2**63),
    -2_208_988_801,
    -2_208_988_800,
    -1,
    0,
    FIRST_SECOND - 1,
    FIRST_SECOND,
    LAST_SECOND,
]
EPOCHS += [
    LAST_SECOND + 1,
    7_258_118_399,
    FIRST_SECOND * 1000 - 1,
    LAST_SECOND * 1000 + 999,
    2**63 - 1,
]
EPOCHS += [1_709_251_200 + 43_200 * half_days for half_days in range(14)]
DATE_KEYS = [
    None,
    -(2**62),
    -1,
    0,
    1,
    10_949,
    10_950,
    10_951,
    2**40,
    *range(4740, 5200, 23),
]
FILE_NAMES = [
    "_underscore.json",
    ".dotted",
    "at 10:30.json",
    "a%20b+c.json",
    "[x]{y}*?.json",
    "not-really.gz",
]
FILE_NAMES += ["café #1.JSON", "part._COPYING_", "day=1"]

EDGE_CASE_JSON_TEXTS = [
    "",
    " \t\r\n",
    " ",
    "[]",
    "{}",
    "null",
    "7",
    '"text"',
    "[null]",
    "[[]]",
    '[{"id": "j1"}, 5]',
    '{"id": "cut',
    '{"id": "j1"} {"id": "j2"}',
    '{"id": "j1"}}',
    '{"id": "j1"}, "x": 1',
    "{'id': 'j1'}",
    "<html>busy</html>",
    '{"adverts": [], "applicants": {}}',
    '{"adverts": {"activeDays": 1.0, "publicationDateTime": "5", "Status": 1}}',
    '{"adverts": {"activeDays": 2147483648, "publicationDateTime": 9223372036854775808}}',
    '{"applicants": [3, {"age": "30", "pets": [{"a": 1}, {"a": 2.5, "A": true}]}, {"age": true}]}',
    '{"id": 17, "title": true, "ID": null, "applicants": [null, {}], "tags": [[], [[1]], null]}',
    '[{"pay": {"low": 1}, "n": 1}, {"pay": "ask", "n": null}]',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table. Most columns are skewed, with one value in over a third of the rows."""
    generator = _DataGenerator(random.Random(seed))
    return {
        "bucket_files": generator.bucket_files(),
        "posting_lines": generator.posting_lines(),
        "postings": generator.postings(),
        "staged_rows": generator.staged_rows(),
        **generator.star(),
    }


class _DataGenerator:
    def __init__(self, rng: random.Random):
        self.dice = rng

    def pick(self, values: list):
        return values[-1] if self.dice.random() < 0.35 else self.dice.choice(values)

    def applicant(self) -> dict:
        return {
            "age": self.pick(AGES),
            "applicationDate": self.pick(EPOCHS),
            "firstName": self.pick(EDGE_CASE_NAMES),
            "lastName": self.pick(EDGE_CASE_NAMES),
        }

    def advert(self) -> dict:
        return {
            "activeDays": self.pick(DAYS),
            "applyUrl": self.pick(APPLY_URLS),
            "id": self.pick(IDS),
            "publicationDateTime": self.pick(EPOCHS),
            "status": self.dice.choice(STATUSES),
        }

    def job(self) -> dict:
        return {
            "id": self.pick(IDS),
            **{
                field: self.pick(EDGE_CASE_NAMES)
                for field in ("title", "company", "sector", "city")
            },
        }

    def document(self) -> dict:
        applicants = [
            self.pick([None, self.applicant(), self.applicant()])
            for _ in range(self.dice.randint(1, 5))
        ]
        return {
            **self.job(),
            "adverts": self.advert() if self.dice.random() < 0.9 else None,
            "applicants": self.dice.choice([None, [], applicants, applicants * 2]),
        }

    def load(self) -> dict:
        number = self.pick(list(range(8)))
        landed_at = datetime(2024, 4, 7, 2, 30) - timedelta(
            days=number // 2, microseconds=number // 4
        )
        return {"load_id": f"load {number}.json", "landed_at": landed_at}

    def bucket_files(self) -> list[dict]:
        def make_body() -> str:
            content = self.dice.choice(
                [self.document(), [self.document() for _ in range(8)]]
            )
            text = json.dumps(
                content,
                indent=self.dice.choice([None, 2]),
                ensure_ascii=self.dice.random() < 0.5,
            )
            return " \n" + text.replace("\n", self.dice.choice(["\n", "\r\n"]))

        files = {
            f"landing/{name}": make_body()
            for name in [*FILE_NAMES, *(f"load {n}.json" for n in range(12))]
        }
        files |= {
            f"landing/broken-{number}.json": text
            for number, text in enumerate(EDGE_CASE_JSON_TEXTS)
        }
        files |= {
            f"landing/copy-{number}.json": files["landing/load 1.json"]
            for number in range(4)
        }
        files |= {
            "landing/": "",
            "landing/_empty": "",
            "landing/held/waiting.json": make_body(),
            "landing/year=2024/waiting.json": make_body(),
            "landing-old/other.json": make_body(),
            "processed/load 2.json": make_body(),
            "processed/LOAD 3.json": files["landing/load 4.json"],
            "processed/.dotted": "",
            "processed/old/load 5.json": files["landing/load 5.json"],
            "readme": "kept by hand",
        }
        return [
            {"file_path": path, "modified_at": self.load()["landed_at"], "body": text}
            for path, text in files.items()
        ]

    def posting_lines(self) -> list[dict]:
        texts = [
            *EDGE_CASE_JSON_TEXTS,
            *EDGE_CASE_JSON_TEXTS,
            *(json.dumps(self.document()) for _ in range(60)),
        ]
        return [
            {**self.load(), "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(texts, 1)
        ]

    def postings(self) -> list[dict]:
        return [
            {**self.load(), "doc_no": doc_no, **self.document()}
            for doc_no in range(1, 300)
        ]

    def staged_rows(self) -> list[dict]:
        def make_row() -> dict:
            nested = {"adverts": self.advert(), "applicants": self.applicant()}
            flat = {
                staged_column_name(parent, name): value
                for parent in nested
                for name, value in nested[parent].items()
            }
            return {"load_id": self.load()["load_id"], **self.job(), **flat}

        return [make_row() for _ in range(3000)] + [make_row()] * 1500

    def star(self) -> dict[str, list[dict]]:
        samples = self.staged_rows()[:120]
        tables, choices = {}, {}
        for dimension in DIMENSIONS:
            rows = samples[: 10 if len(dimension.natural_key) == 1 else 120]
            values = [tuple(row[column] for column in dimension.staged) for row in rows]
            values = [
                value
                for index, value in enumerate(values)
                if None in value or values[:index].count(value) < 2
            ]
            surrogate_keys = self.keys(len(values))
            tables[dimension.name] = [
                {
                    dimension.key: key,
                    **dict(zip(dimension.natural_key, value)),
                    "insert_date": self.insert_date(),
                }
                for key, value in zip(surrogate_keys, values)
            ]
            choices[dimension.key] = [None, 999_999, *surrogate_keys]
        for fact in FACTS:
            choices |= {
                fact.date_key: DATE_KEYS,
                fact.measure: AGES if fact.measure == "age" else DAYS,
            }
            rows = [
                {
                    "load_id": self.pick(
                        [
                            f"only {fact.name}",
                            "old",
                            *(f"load {n}.json" for n in range(5, 11)),
                        ]
                    )
                }
                | {column: self.pick(choices[column]) for column in fact.grain}
                for _ in range(3000 if fact.measure == "age" else 150)
            ]
            rows += rows[:40] + rows[:1] * (len(rows) // 2)
            tables[fact.name] = [
                {fact.key: key, **row, "insert_date": self.insert_date()}
                for key, row in zip(self.keys(len(rows)), rows)
            ]
        return tables

    def keys(self, count: int) -> list[int]:
        return self.dice.sample(
            [*range(-70, count), *range(2**46 - 40, 2**46 + 40)], count
        )

    def insert_date(self) -> datetime:
        return datetime(2023, 1, 1) + timedelta(days=100 * self.dice.randint(-3, 3))
