"""Builders for small test tables. All data is synthetic, including API keys and corrupted responses.

`write_edge_case_tables` covers the edge cases in a few hundred rows: skew (a key, a run and a firm that each account
for a third of their table), many exact duplicates, timestamp ties, page overlaps and gaps, and assorted invalid values.
"""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedlake.recall import DATE_FIELDS, FIELDS, IDENTIFIER_MEMBERS, TEXT_COLUMNS

START = datetime(2021, 12, 31, 23, 59, tzinfo=UTC)

_INSTANT = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_TEXTS = pa.list_(pa.string())
_IDENTIFIERS = pa.struct(
    {
        name: _TEXT if name == "is_original_packager" else _TEXTS
        for name in IDENTIFIER_MEMBERS
    }
)


def _string_fields(names: Iterable[str]) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, _TEXT)


SCHEMAS = {
    "recalls": {
        **_string_fields(TEXT_COLUMNS),
        "_synced_at": _INSTANT,
        "_deleted": pa.bool_(),
    },
    "recall_feed": {
        "delivery_id": pa.int64(),
        "received_at": _INSTANT,
        **_string_fields(FIELDS),
        "openfda": _IDENTIFIERS,
    },
    "feed_pages": {
        **dict.fromkeys(["fetch_id", "run_id", "page_skip"], pa.int64()),
        **dict.fromkeys(["page_limit", "attempt"], pa.int32()),
        "fetched_at": _INSTANT,
        "http_status": pa.int32(),
        "body": _TEXT,
    },
    "sync_runs": {
        "run_id": pa.int64(),
        "started_at": _INSTANT,
        **_string_fields(
            ["api_key", "page_limit", "max_records", "sync_mode", "last_sync_date"]
        ),
        **dict.fromkeys(["total_processed", "last_cursor"], pa.int64()),
    },
    "recall_updates": {
        "update_id": pa.int64(),
        "issued_at": _INSTANT,
        **_string_fields(["recall_number", "field_name", "new_value"]),
    },
    "recall_deletes": {
        "delete_id": pa.int64(),
        "issued_at": _INSTANT,
        "recall_number": _TEXT,
    },
    "remote_records": {"record_id": pa.int64(), "run_id": pa.int64(), "record": _TEXT},
    "remote_faults": {
        **dict.fromkeys(["fault_id", "run_id", "page_skip"], pa.int64()),
        **dict.fromkeys(["attempt", "http_status"], pa.int32()),
    },
    "field_rules": {
        **_string_fields(["field_name", "value_type", "value_format"]),
        "is_exact": pa.bool_(),
        "allowed_values": _TEXTS,
        "value_pattern": _TEXT,
    },
    "search_requests": {
        "request_id": pa.int64(),
        **_string_fields(
            ["kind", "field_name", "term", "low_value", "high_value", "count_field"]
        ),
        **dict.fromkeys(["page_skip", "page_limit"], pa.int32()),
    },
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing fields default to null."""
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_file(path: Path, table_name: str, rows: Iterable[Mapping]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)
    return str(path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> Path:
    """Write every table to `data_dir` as Parquet. Tables not provided are written empty."""
    for table_name in SCHEMAS:
        write_file(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return data_dir


def stored(key: str, **fields: object) -> dict:
    return {"recall_number": key, "_synced_at": START, "_deleted": False, **fields}


def delivery(
    number: int, key: str | None, second: float | None = None, **fields: object
) -> dict:
    return {
        "delivery_id": number,
        "received_at": at(number if second is None else second),
        "recall_number": key,
        **fields,
    }


def record(key: object, report_date: object = "20240101", **fields: object) -> dict:
    return {"recall_number": key, "report_date": report_date, **fields}


def request(number: int, content: list | str | None, **overrides: object) -> dict:
    """Build a request log row. `content` is either a list of page results or the raw response body."""
    body = (
        json.dumps({"meta": {}, "results": content})
        if isinstance(content, list)
        else content
    )
    defaults = {
        "run_id": 1,
        "page_skip": 0,
        "page_limit": 2,
        "attempt": 1,
        "fetched_at": at(number),
        "http_status": 200,
    }
    return {"fetch_id": number, "body": body, **defaults, **overrides}


_DATES = [
    None,
    "",
    "2021-07-01",
    " 20210701",
    "20210701\n",
    "2021",
    "20210230",
    "00000101",
    "２０２１０７０１",
    "19120229",
]
_VALUES = {
    "event_id": [
        None,
        "",
        "N/A",
        "7",
        "007",
        "300150",
        "300149",
        "9" * 19,
        "0" * 20 + "5",
        "+5",
        "5.0",
        "12\n",
    ],
    "status": [None, "", "Terminated", "Terminated", "On-Going", "Ongoing", "Pending"],
    "classification": [
        None,
        "Class I",
        "Class I",
        "Class II",
        "Class III",
        "class  i.",
        "Class I ",
    ],
    "product_type": [None, "Food", "food", "Drugs"],
    "recalling_firm": [
        None,
        "",
        "--",
        "ACME, co.",
        "Acme Cp",
        "Acme Coo",
        "Acm Co",
        "Amce Co",
        "A",
        "B",
        "抹茶",
        "𠀀茶",
    ],
    "address_1": [None, "PO Box 1", *(f"{number} Main St." for number in range(60))],
    "postal_code": [None, "1234", "12345", "12345-6789", "54321"],
    "state": [
        None,
        "",
        "N/A",
        "NC",
        "NM",
        "NMX",
        "OR",
        "IN",
        "or",
        *(f"A{letter}" for letter in "ABCDE"),
    ],
    "voluntary_mandated": [None, "", "N/A", "Voluntary: Firm initiated"],
    "distribution_pattern": [
        None,
        "NATIONWIDE.",
        "Nation-wide",
        "𠀀nationwide",
        "in NC or OR, NC; ZZ",
        "éNC nationwide",
    ],
    "product_quantity": [
        None,
        "5",
        " 1,250.5 Cases",
        "12,34 lbs",
        "1234,567 lbs",
        "3lbs2",
        "about 5 cases",
        "\t4 kg",
    ],
    "reason_for_recall": [
        None,
        "Undeclared  MILK!",
        "undeclared milkfat",
        "milk undeclared",
        "Listeria",
        "salmonella_x",
    ],
    "code_info": [
        None,
        "\t\u00a0",
        "[see label",
        '{"a": 1}',
        "[1] x",
        " [1]",
        "[]",
        "cafe\u0301 🌶 " * 40,
        "N/A",
    ],
}
_LISTS = [
    None,
    [],
    [None],
    ["a,b", "a,b", ""],
    ['q"\\/', "\\u00E9"],
    ["é🌶\x7f\x1f\n"],
    ["123456"],
    ["123456\n", "12"],
]
_LIST_TEXTS = [
    None,
    "[]",
    '["a", "a", null, 1, "1", ["b"], "[c", "~d~"]',
    '["Caf\\u00e9", ""]',
    '["cut',
    '{"a": 1}',
    '"a"',
]
_WRONG_TYPE_VALUES = [
    7,
    -2.5,
    True,
    [],
    ["é", {"b": None, "a": [1]}],
    {},
    {"deep": {"er": "x"}},
    "[x",
    "~1~",
    2**63,
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(
        self, default: object, alternatives: list, probability: float = 1 / 3
    ) -> object:
        return (
            default if self.random.random() < probability else self.pick(alternatives)
        )

    def key(self) -> str | None:
        return self.mostly(
            "N/A",
            [None, "", "F-1 ", "f-1", *(f"F-{number}" for number in range(0, 300, 9))],
        )

    def instant(self) -> datetime:
        return at(
            self.pick([0, 30, 59.999999, 60, 60.000001, 90])
            + 86_400 * self.pick([0, 0, 1, 2, 9, 40])
        )

    def date(self) -> str | None:
        valid = f"{self.pick([2004, 2013, 2014, 2020, 2021, 2021, 2022])}{self.pick(['0101', '0630', '0701', '1231'])}"
        return self.mostly(valid, _DATES, 0.75)

    def fields(self) -> dict:
        codes = [
            f"UPC {self.random.randrange(90):0{self.pick([12, 12, 13])}d}"
            for _ in range(self.pick([0, 1, 2]))
        ]
        return {
            **{name: self.pick(values) for name, values in _VALUES.items()},
            **{name: self.date() for name in DATE_FIELDS},
            "recall_number": self.key(),
            "event_id": self.mostly(
                str(self.random.randrange(70)), _VALUES["event_id"], 0.7
            ),
            "recalling_firm": self.mostly("Acme Co", _VALUES["recalling_firm"]),
            "product_description": self.mostly(
                None, [", ".join(["Ice cream 🌶" * self.pick([1, 12]), *codes])], 0.1
            ),
        }

    def recalls(self) -> list[dict]:
        def make_row(key: str) -> dict:
            list_fields = {
                name: self.pick(_LIST_TEXTS)
                for name in ("openfda_brand_name", "openfda_upc")
            }
            audit_fields = {
                "_synced_at": self.instant(),
                "_deleted": self.random.random() < 0.1,
            }
            return {
                **self.fields(),
                **list_fields,
                **audit_fields,
                "recall_number": key,
            }

        return [
            make_row(key)
            for key in [
                "N/A",
                "",
                "É",
                "𠀀",
                "Ａ",
                *(f"F-{number}" for number in range(200)),
            ]
        ]

    def deliveries(self) -> list[dict]:
        rows, fields = [], self.fields()
        for delivery_id in self.random.sample(range(-50, 500), 240):
            fields = self.mostly(fields, [self.fields()])
            openfda = {name: self.pick(_LISTS) for name in ("brand_name", "rxcui")} | {
                "is_original_packager": "[x]"
            }
            metadata = {"delivery_id": delivery_id, "received_at": self.instant()}
            rows.append(
                {
                    **metadata,
                    **fields,
                    "openfda": self.pick([None, {}, openfda, openfda]),
                }
            )
        return self.with_copies(rows)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        hot_key_duplicates = [
            next(row for row in rows if row["recall_number"] == "N/A")
        ] * (len(rows) // 2)
        rows = rows + hot_key_duplicates + self.random.sample(rows, len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def operations(self, id_column: str, count: int) -> list[dict]:
        columns = [
            None,
            "status",
            "status",
            "STATUS",
            "state",
            "openfda_upc",
            "recall_number",
            "_deleted",
            "officer",
        ]
        return self.with_copies(
            [
                {
                    id_column: operation_id,
                    "issued_at": self.instant(),
                    "recall_number": self.key(),
                }
                | {
                    "field_name": self.pick(columns),
                    "new_value": self.pick([None, "", f"value {operation_id}"]),
                }
                for operation_id in self.random.sample(range(1000), count)
            ]
        )

    def element(self) -> object:
        fields = {
            name: value
            for name, value in self.fields().items()
            if self.random.random() < 0.9
        }
        for name in self.random.sample(
            [
                "state",
                "report_date",
                "recall_number",
                "extra",
                "extra_deep_er",
                "a.b `c`",
            ],
            2,
        ):
            if self.random.random() < 0.3:
                fields[name] = self.pick(_WRONG_TYPE_VALUES)
        fields |= {
            "openfda": self.pick([{}, [], {"upc": self.pick(_LISTS)}]),
            "share": self.pick([1, 0.5, None]),
        }
        shuffled = dict(self.random.sample(list(fields.items()), len(fields)))
        return self.mostly(
            shuffled, [None, 42, True, json.dumps(record("F-0")), [record("F-0")]], 0.9
        )

    def body(self, limit: int) -> str | None:
        elements = [
            self.element()
            for _ in range(self.mostly(max(limit, 0), [0, 1, limit + 1], 0.93))
        ]
        total = self.mostly(
            self.random.randrange(30), [None, "9", 9.5, -1, 2**63, 2**62], 0.7
        )
        meta = {
            "last_updated": self.pick(["2024-01-01", 5, "[x"]),
            "results": {"total": total},
        }
        envelope = {
            "results": elements,
            "meta": self.mostly(meta, [None, json.dumps(meta)], 0.9),
        }
        valid = json.dumps(
            envelope, indent=self.pick([None, 1]), ensure_ascii=self.pick([True, False])
        )
        malformed = [
            None,
            "",
            "<html>",
            valid[:-9],
            valid + " x",
            "[]",
            "{}",
            '{"results": {"a": 1}}',
            '{"results": "[1]"}',
        ]
        return self.mostly(valid, malformed, 0.9)

    def requests(self) -> list[dict]:
        rows = []
        for run_id in range(1, 22):
            limits = (
                [2] if run_id == 1 else self.pick([[2], [3], [1, 2, 3], [2, 3], [0, 1]])
            )
            step = limits[0] if len(limits) == 1 else 1
            for skip in range(
                self.pick([0, 0, -step]),
                step * (60 if run_id == 1 else self.random.randrange(1, 13)),
                step,
            ):
                for attempt in range(1, self.mostly(2, [1, 3, 3, 3, 6], 0.85)):
                    limit = self.pick(limits)
                    status = self.mostly(200, [None, 404, 429, 503], 0.92)
                    params = {
                        "run_id": run_id,
                        "page_skip": skip,
                        "page_limit": limit,
                        "attempt": attempt,
                    }
                    rows.append(
                        params
                        | {
                            "fetched_at": self.instant(),
                            "http_status": status,
                            "body": self.body(limit),
                        }
                    )
        fetch_ids = self.random.sample(range(len(rows)), len(rows))
        return [
            row | {"fetch_id": fetch_id}
            for row, fetch_id in zip(rows, fetch_ids, strict=True)
        ]

    def runs(self) -> list[dict]:
        return [
            {
                "run_id": run_id,
                "started_at": START,
                "api_key": self.mostly(
                    "made-up-key", [None, "", "other-made-up-key"], 0.7
                ),
                "page_limit": self.mostly("2", [None, "ten", ""], 0.8),
                "max_records": self.pick(
                    [None, None, "0", "5", "500", "1e3", "1" * 10]
                ),
                "sync_mode": self.pick([None, "incremental", "Incremental", "full"]),
                "last_sync_date": self.pick(
                    [
                        None,
                        "2021-06-30T00:00:00Z",
                        "2021-07-01",
                        "2021-13-40T00:00:00Z",
                        "x",
                    ]
                ),
                "total_processed": self.pick([None, 17]),
                "last_cursor": self.pick([None, 0, 0, 1, 2]),
            }
            for run_id in [*range(1, 20), 99]
        ]

    def remote_records(self) -> list[dict]:
        malformed = [
            None,
            "",
            '{"recall_number": "cut',
            "{} x",
            '{"recall_number": 1, "recall_number": "B"}',
        ]
        return [
            {"record_id": record_id, "run_id": self.mostly(1, list(range(21)), 1 / 3)}
            | {"record": self.mostly(json.dumps(self.element()), malformed, 0.1)}
            for record_id in range(1800, 0, -3)
        ]

    def remote_faults(self) -> list[dict]:
        faults = [
            {
                "fault_id": fault_id,
                "run_id": self.pick(range(21)),
                "page_skip": self.pick([0, 0, 1, 2, 3, 4, 6]),
            }
            | {"attempt": self.pick([1, 1, 2, 3, 4])}
            for fault_id in range(200)
        ]
        return faults + faults[:20]

    def searches(self) -> list[dict]:
        conditions = [
            *(
                ("match", "reason_for_recall", term)
                for term in ["milk", "UNDECLARED, milk", "milk milk", "--", "", None]
            ),
            ("match", "classification", "class i"),
            ("match", "recall_number", "f"),
            ("match", "recalling_firm", "𠀀茶"),
            ("match", "Status", "pending"),
            ("match", "_deleted", "false"),
            *(("exact", "state", term) for term in ["", "NC", "nc", None]),
            ("fuzzy", "state", "NC"),
            (None, None, "NC"),
        ]
        ranges = [
            (None, None),
            ("2013", None),
            (None, "2014"),
            ("20210630", "20210701"),
            ("2021", "2021"),
            ("3", "2"),
        ]
        rows = [
            {"kind": kind, "field_name": field, "term": term}
            for kind, field, term in conditions
        ]
        rows += [
            {
                "kind": "range",
                "field_name": "report_date",
                "low_value": low,
                "high_value": high,
            }
            for low, high in ranges
        ]
        return [
            row
            | {
                "request_id": request_id,
                "count_field": self.pick(
                    [None, "hue", "state", "recall_number", "status"]
                ),
            }
            | {
                "page_skip": self.pick([None, -1, 3, 20, 2**31 - 1]),
                "page_limit": self.pick([None, -1, 0, 7, 5000]),
            }
            for request_id, row in enumerate(rows * 2)
        ]


_RULES = [
    {
        "field_name": "status",
        "value_type": "string",
        "is_exact": True,
        "allowed_values": ["Pending", None, "it's"],
    },
    {
        "field_name": "state",
        "value_type": "string",
        "is_exact": True,
        "allowed_values": [],
        "value_pattern": "NC|OR",
    },
    {"field_name": "product_type", "is_exact": None, "value_pattern": "[0-9]{5,4}"},
    {
        "field_name": "city",
        "value_type": "string",
        "is_exact": True,
        "value_pattern": "",
    },
    {
        "field_name": "recall_number",
        "value_type": "string",
        "is_exact": True,
        "value_pattern": "a)(b",
    },
    {
        "field_name": "openfda_rxcui",
        "value_type": "array",
        "is_exact": True,
        "value_pattern": r"\d{6}",
    },
    {"field_name": "openfda_upc", "value_type": "array"},
    {"field_name": "openfda_is_original_packager", "allowed_values": ["true"]},
    {"field_name": "STATUS", "is_exact": True, "allowed_values": ["x"]},
    {"field_name": "delivery_id", "is_exact": True, "value_pattern": "x"},
]


def write_edge_case_tables(data_dir: Path, seed: int) -> Path:
    generator = _EdgeCaseGenerator(seed)
    return write_tables(
        data_dir,
        recalls=generator.recalls(),
        recall_feed=generator.deliveries(),
        recall_updates=generator.operations("update_id", 150),
        recall_deletes=generator.operations("delete_id", 40),
        feed_pages=generator.requests(),
        sync_runs=generator.runs(),
        search_requests=generator.searches(),
        field_rules=_RULES,
        remote_records=generator.remote_records(),
        remote_faults=generator.remote_faults(),
    )
