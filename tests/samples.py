"""Builders for small test extracts. All records, including the corrupted ones, are synthetic."""

import json
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatledger.datasets import DATASET_NAMES
from beatledger.sources.extract import SCHEMAS

EXTRACTS = ("sample", "odd", "empty")
INGESTION_TIME = "2025-04-09T11:00:00.363Z"


def make_date(offset_days: float) -> datetime:
    """Return the datetime ``offset_days`` days after 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(days=offset_days)


def make_location(
    street="High Street", latitude="52.0", longitude="0.1", street_id=1
) -> dict:
    return {
        "latitude": latitude,
        "longitude": longitude,
        "street": {"id": street_id, "name": street},
    }


def crime(
    id: int, persistent_id: str | None = "", fetched: float = 0, **fields
) -> dict:
    defaults = {
        "category": "disorder",
        "month": "2023-05",
        "location": make_location(),
        "file_name": f"fetch-{fetched}",
    }
    return {
        "id": id,
        "persistent_id": persistent_id,
        "ingestion_time": make_date(fetched),
        **defaults,
        **fields,
    }


def search(
    timestamp: str | None = "2023-05-04T10:00:00Z", fetched: float = 0, **fields
) -> dict:
    defaults = {
        "gender": "Male",
        "object_of_search": "Flares",
        "outcome": "Arrest",
        "location": make_location(),
    }
    return {
        "datetime": timestamp,
        "ingestion_time": make_date(fetched),
        "file_name": f"fetch-{fetched}",
        **defaults,
        **fields,
    }


def response(response_id: int, body, **fields) -> dict:
    request = {"year": "2025", "month": "01", "city": "Aby", "data_type": "Crimes"}
    body_text = json.dumps(body) if isinstance(body, list) else body
    defaults = {
        "status_code": 200,
        "received_at": make_date(500 + response_id),
        "body": body_text,
    }
    return {"response_id": response_id, **request, **defaults, **fields}


def city(name: str, latitude="52.0", longitude="0.1", force_id="north") -> dict:
    return {
        "city": name,
        "latitude": latitude,
        "longitude": longitude,
        "force_id": force_id,
    }


def targets(*pairs: tuple[str | None, str | None], force_id="north") -> list[dict]:
    """Build rows mapping objects of search to crime categories for a police force."""
    return [
        {"force_id": force_id, "object_of_search": search_object, "category": category}
        for search_object, category in pairs
    ]


def folder(file_name: str, lines: list, data_type: str = "Crimes") -> list[dict]:
    """Build a folder's ``landed_lines`` rows. Dicts become JSON with a default ingestion time; strings are unchanged."""
    texts = [
        (
            json.dumps({"ingestion_time": INGESTION_TIME, **line})
            if isinstance(line, dict)
            else line
        )
        for line in lines
    ]
    return [
        {
            "file_name": file_name,
            "data_type": data_type,
            "line_no": line_no,
            "json_text": text,
        }
        for line_no, text in enumerate(texts, start=1)
    ]


def create_table_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of an extract table. Missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), SCHEMAS[table])


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def parametrize_extracts(name: str) -> pytest.MarkDecorator:
    """Parametrize a test to run with the named query's ``result`` for each extract."""
    return pytest.mark.parametrize(
        "name, extract", [(name, extract) for extract in EXTRACTS]
    )


def write_extract(path: Path, **tables: list[dict]) -> Path:
    """Write an extract as Parquet files. Omitted tables are written empty."""
    path.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            _to_arrow_table(table, tables.get(table, [])), path / f"{table}.parquet"
        )
    return path


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))


class EdgeCaseRecordGenerator:
    """Generates records from small pools of mostly edge-case values to produce duplicate keys and sort ties."""

    STREETS = [
        None,
        "",
        " ",
        "NULL",
        "Unnamed street",
        'a,"b"\\',
        "two\nlines",
        "cr\r\nlf",
        "Café",
        "Café",
    ]
    LATITUDES = [
        "52.0125",
        " 52.0135 ",
        "52.01449",
        "5.20125e1",
        "-1.0005",
        "0",
        "89.9999",
        "999",
        "52,01",
        "NaN",
    ]
    LONGITUDES = [
        "0.0005",
        "-0.0005",
        "-0.0004",
        "0",
        "0.00151",
        "179.9999",
        "-179.9999",
        "1d",
        "",
        None,
    ]
    MONTHS = [
        "2022-01",
        "2022-12",
        "2023-02",
        "2023-02",
        "2023-03",
        "2023-13",
        "2023-2",
        "2023-02\n",
        "",
        None,
    ]
    TIMES = [
        *(
            "2023-02-28T23:30:00+01:00",
            "2023-03-01T00:10:00Z",
            "2022-12-31",
            "2023-02-24T24:00:00Z",
        ),
        *("2024-03-10T02:30:00Z", "2023-02-30T10:00:00Z", "14/06/2024 21:05", "", None),
    ]
    # The second timestamp falls in a daylight saving gap, so it doesn't exist in the test time zone.
    FETCHES = [
        make_date(-300),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 7, 1),
        datetime(2025, 1, 1),
        make_date(400.5),
    ]
    CITIES = ["Aby", "Bec", "Éze", "aby", "Gone"]
    BROKEN = [
        "",
        "  ",
        "\t",
        "503",
        "null",
        '{"id": 1',
        "[]",
        '[{"id": 1}]',
        '{"id": 1} x',
        "{}{}",
        "{'id': 1}",
    ]

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def text(self, *base_values: str) -> str | None:
        return self.pick(
            *base_values,
            *base_values,
            None,
            "",
            " ",
            base_values[0].lower(),
            base_values[0] + " ",
        )

    def location(self) -> dict | None:
        street = {
            "id": self.pick(None, 1, 2, 3),
            "name": self.pick("Quay", self.pick(*self.STREETS)),
        }
        point = {
            "latitude": self.pick(*self.LATITUDES),
            "longitude": self.pick(*self.LONGITUDES),
        }
        hotspot = {
            "latitude": self.pick("52.0125", "52.0135"),
            "longitude": self.pick("0.0005", "0.00151"),
        }
        full_location = {**point, "street": street}
        return self.pick(
            None,
            {**point, "street": None},
            {**hotspot, "street": street},
            full_location,
            full_location,
            full_location,
        )

    def crime(self) -> dict:
        outcome = {
            "category": self.text("Open", "Closed"),
            "date": self.pick(*self.MONTHS),
        }
        return {
            "id": self.random.randint(-5, 600),
            "persistent_id": self.pick(
                None,
                "",
                "  ",
                "MISSING",
                "\t",
                *[f"p{self.random.randint(0, 400)}"] * 12,
            ),
            "category": self.text("Disorder", "Unknown", "disorder"),
            "context": self.pick(None, "", "{not json", "[note]"),
            "location": self.location(),
            "location_subtype": self.pick(None, "", "  ", "\t", "Pier"),
            "location_type": self.text("Local"),
            "month": self.pick(*self.MONTHS),
            "outcome_status": self.pick(None, outcome, outcome),
        }

    def search(self) -> dict:
        boolean_fields = [
            "involved_person",
            "outcome_linked_to_object_of_search",
            "removal_of_more_than_outer_clothing",
        ]
        string_fields = [
            "age_range",
            "legislation",
            "operation",
            "operation_name",
            "type",
        ]
        return {
            **{name: self.pick(None, True, False) for name in boolean_fields},
            **{name: self.pick(None, "Some", "Some", "") for name in string_fields},
            "datetime": self.pick(*self.TIMES),
            "gender": self.pick("Male", "male", None, "Not specified"),
            "object_of_search": self.pick(
                "Controlled drugs", "controlled drugs", "Flares", None
            ),
            "outcome": self.pick(
                "Arrest",
                "Arrest",
                self.text("Arrest", "Not specified", "Community resolution"),
            ),
            "outcome_object": self.pick(
                None, {"id": None, "name": None}, {"id": "x", "name": "X"}
            ),
            "location": self.location(),
            "officer_defined_ethnicity": self.pick("Méridane", "méridane", None),
            "self_defined_ethnicity": self.pick("Other", "Other", None),
        }

    def force(self) -> dict:
        method = {
            "url": self.pick(None, "N/A", "u"),
            "description": self.text("D"),
            "title": self.pick(None, "T"),
        }
        force_id = self.pick("north", "south", "silent", "", None)
        method_lists = (
            [None, []]
            if force_id == "silent"
            else [None, [], [None], [method], [method, None, method]]
        )
        string_fields = {
            name: self.text("Watch")
            for name in ("name", "description", "url", "telephone")
        }
        return {
            "id": force_id,
            **string_fields,
            "engagement_methods": self.pick(*method_lists),
        }

    def category(self) -> dict:
        return {
            "url": self.text("Disorder", "N/A"),
            "name": self.text("Riot", "Unknown Category", "Affray"),
        }

    def request(self) -> dict:
        return {
            "year": self.pick("2022", "2022", "2024", "2024", "2021", "24", "2024 "),
            "month": self.pick("01", "01", "12", "12", "3", "13"),
            "city": self.pick(*self.CITIES),
            "data_type": self.pick(*DATASET_NAMES, "Crimes", "Crimes", "crimes"),
        }

    def stored(self, record_factory, count: int) -> list[dict]:
        rows = [
            {
                **record_factory(),
                "ingestion_time": self.pick(*self.FETCHES),
                "file_name": f"f{self.random.randint(0, 9)}",
            }
            for _ in range(count)
        ]
        return rows + rows[::9]

    def damaged(self, record: dict) -> dict:
        """Return a copy of the record, occasionally injecting a type mismatch or fields that aren't in the schema."""
        mistyped_field = {
            self.pick(
                "id", "location", "involved_person", "engagement_methods"
            ): self.pick("x", "", True)
        }
        extra_fields = {
            "extra": {"deep": {"er": [1], "n": 1.5}},
            "extra.deep": {},
            "file_name": "elsewhere",
        }
        return {**record, **self.pick({}, {}, {}, mistyped_field, extra_fields)}

    def landed(self, data_type: str, record_factory) -> list[dict]:
        rows = folder("blank", ["", " "], data_type) + folder(
            "junk", self.BROKEN, data_type
        )
        for i, name in enumerate(["f1", "new", "odd/name=%41", "007", ""]):
            valid_timestamps = [
                f"2025-04-0{i + 1}T11:00:00{suffix}" for suffix in (".5Z", "+02:00")
            ]
            ingestion_times = [*valid_timestamps * 4, None, "soon"]
            records = [
                {
                    **self.damaged(record_factory()),
                    "ingestion_time": self.pick(*ingestion_times),
                }
                for _ in range(14)
            ]
            records = self._without_ties(records) if data_type == "Crimes" else records
            nested_record = {
                **records[0],
                "url": {"a": 1},
                "category": [],
                "gender": {},
            }
            rows += folder(
                name,
                [
                    *records,
                    dict(reversed(records[0].items())),
                    nested_record,
                    *self.BROKEN[:6],
                ],
                data_type,
            )
        return rows

    def response(self, response_id: int) -> dict:
        records = [
            self.damaged({**self.crime(), "id": 1000 + 10 * response_id + n})
            for n in range(3)
        ]
        valid_bodies = [
            records,
            records + records[:1],
            json.dumps([*records, {}], indent=1),
        ]
        invalid_bodies = [
            None,
            " [ ]\n",
            "[1]",
            "[{}, null]",
            '["{}"]',
            "[[]]",
            "[{}] x",
            "[{}]]",
            *self.BROKEN,
        ]
        return response(
            response_id,
            self.pick(
                *valid_bodies,
                *valid_bodies,
                self.pick(*invalid_bodies),
                self.pick(*invalid_bodies),
            ),
            **self.request(),
            status_code=self.pick(200, 200, 200, 200, 503),
            received_at=datetime(
                2025, 3, 9, self.pick(0, 2, 12, 13), 30, 5, self.pick(0, 999_999)
            ),
        )

    def tables(self) -> dict[str, list[dict]]:
        crimes = self.stored(self.crime, 1200)
        # Stored crimes with the same id and ingestion time are always exact duplicates.
        first_by_key = {}
        crimes = [
            first_by_key.setdefault((row["id"], row["ingestion_time"]), row)
            for row in crimes
        ]
        factories = dict(
            zip(
                [*DATASET_NAMES, "crimes"],
                [self.crime, self.search, self.force, self.category, self.crime],
            )
        )
        fetch_log = [
            {**self.request(), "timestamp_fetched": self.pick(*self.FETCHES)}
            for _ in range(60)
        ]
        folders = [*(f"f{i}" for i in range(1, 12)), "new"]
        return {
            "crimes": crimes,
            "stop_searches": self.stored(self.search, 2500),
            "police_forces": self.stored(self.force, 80),
            "crime_categories": self.stored(self.category, 40),
            "landed_lines": [
                row
                for name, factory in factories.items()
                for row in self.landed(name, factory)
            ],
            "api_responses": [self.response(response_id) for response_id in range(400)],
            "fetch_log": [
                {**row, "file_name": self.pick(*folders)}
                for row in fetch_log + fetch_log[:30] * 2
            ],
            "fetch_requests": [
                {
                    "request_id": n,
                    **self.request(),
                    self.pick("", "", "year", "city"): None,
                    "requested_at": make_date(n % 7),
                }
                for n in range(400)
            ],
            "cities": [
                city("Aby", "52.02", "0.01"),
                city("Bec", "52.02", "0.01", "south"),
                city("Éze", "60.1", "-179.5", "west"),
                city("Nowhere", "0", "0"),
            ],
            "search_targets": targets(
                *[
                    (search_object, "Disorder ")
                    for search_object in ("flares", "Controlled drugs", None, "")
                ]
            ),
        }

    @staticmethod
    def _without_ties(crimes: list[dict]) -> list[dict]:
        """Deduplicate by id, because the tie-break between landed crimes with the same id and time is unspecified."""
        return list({record["id"]: record for record in crimes}.values())
