"""Test named jobs on small synthetic inputs against hand-computed results, covering ties, nulls and boundaries."""

import json
from datetime import date

import pytest

from feedlake.plans.catalog import discover_jobs
from feedlake.recall import FIELDS, IDENTIFIER_COLUMNS
from tests.made_up import START, at, delivery, record, request, stored, write_tables

SECONDS_PER_DAY = 86_400


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables and returns its rows in deterministic order."""

    def run_job(job_name: str, **tables: list[dict]) -> list[tuple]:
        result = (
            discover_jobs()[job_name](spark, str(write_tables(tmp_path, **tables)))
            .toArrow()
            .to_pylist()
        )
        return sorted(
            (tuple(row.values()) for row in result),
            key=lambda row: [(c is not None, c) for c in row],
        )

    return run_job


def section(rows: list[tuple], name: str) -> list[tuple]:
    """Assert that a report section's rows are numbered consecutively and return each row's non-null values."""
    section_rows = [row for row in rows if row[0] == name]
    assert [row[1] for row in section_rows] == list(range(1, len(section_rows) + 1))
    return [
        tuple(value for value in row[2:] if value is not None) for row in section_rows
    ]


def search(request_id: int, kind: str | None, field: str, **overrides: object) -> dict:
    return {
        "request_id": request_id,
        "kind": kind,
        "field_name": field,
        "page_limit": 10,
        **overrides,
    }


def test_overview_report(run):
    recalls = [
        stored("a", report_date="20200101", status="Pending", city="not in the sample"),
        stored(
            "B",
            report_date="20200101",
            status="",
            city="\u00a0\t",
            code_info="é" * 101,
            _deleted=True,
        ),
        stored(
            "A",
            report_date="N/A",
            classification="Class II",
            recalling_firm="Acme",
            product_description="x" * 100,
        ),
        stored("C", classification="Class I", status="Pending"),
        stored("D", report_date="2019", product_description=""),
        stored("E", report_date="2018"),
        stored("F", report_date="2018"),
    ]
    rows = run("overview_report", recalls=recalls)
    assert section(rows, "records") == [(7,)]
    assert section(rows, "columns") == [(name, 48) for name in FIELDS[:20]]
    assert section(rows, "nested_columns") == [
        (name, 21) for name in IDENTIFIER_COLUMNS[:10]
    ]
    assert section(rows, "classification") == [("Class I", 1), ("Class II", 1)]
    assert section(rows, "status") == [("Pending", 2), ("", 1)]
    assert section(rows, "recent") == [
        ("Acme", "A", "x" * 50 + "...", "N/A", "Class II"),
        ("B", "20200101"),
        ("a", "20200101"),
        ("D", "...", "2019"),
        ("E", "2018"),
    ]
    assert section(rows, "sample") == [
        ("recall_number", "A", "A"),
        ("classification", "A", "Class II"),
        ("recalling_firm", "A", "Acme"),
        ("product_description", "A", "x" * 100),
        ("report_date", "A", "N/A"),
        ("recall_number", "B", "B"),
        ("code_info", "B", "é" * 100 + "..."),
        ("report_date", "B", "20200101"),
        ("recall_number", "C", "C"),
        ("status", "C", "Pending"),
        ("classification", "C", "Class I"),
    ]


def test_detail_report(run):
    recalls = [stored(f"S{state}", state=state) for state in "ABCDEFGHIJ"] + [
        stored(
            "1",
            state="Z",
            product_description="undated",
            code_info="{b",
            product_type="",
        ),
        stored(
            "3",
            state="Z",
            product_description="p" * 101,
            report_date="20200101",
            code_info="[a",
        ),
        stored(
            "2",
            product_description="tied",
            report_date="20200101",
            reason_for_recall="milk",
            code_info=" [c",
        ),
        stored(
            "4", report_date="N/A", voluntary_mandated="N/A", city="[", _deleted=True
        ),
    ]
    rows = run("detail_report", recalls=recalls)
    string_columns = [(name, "string") for name in FIELDS + IDENTIFIER_COLUMNS]
    assert section(rows, "columns") == [
        *string_columns,
        ("_synced_at", "timestamp"),
        ("_deleted", "boolean"),
    ]
    assert section(rows, "state") == [("Z", 2), *((state, 1) for state in "ABCDEFGHI")]
    assert (section(rows, "product_type"), section(rows, "voluntary_mandated")) == (
        [("", 1)],
        [("N/A", 1)],
    )
    assert section(rows, "year") == [("N/A", 1), ("2020", 2)]
    assert section(rows, "descriptions") == [
        ("2", "tied...", "milk..."),
        ("3", "p" * 100 + "..."),
        ("1", "undated..."),
    ]
    assert section(rows, "nested") == [("city", 1, "[..."), ("code_info", 2, "[a...")]


SEARCH_RECALLS = [
    stored("A", state="NC", classification="Class I", status="x"),
    stored("B", state="NM", classification="CLASS  i.", status=""),
    stored("C", state="NMX", classification="Class III", status="x"),
    stored("a", state="", classification="I class", status="w"),
    stored("D", classification="Class I"),
    stored("E", state="NC", classification="Class I", status="x", _deleted=True),
]


def test_search_batch_filters_and_paginates(run):
    searches = [
        search(1, "match", "classification", term="class I"),
        search(2, "exact", "classification", term="Class I"),
        search(3, "range", "state", low_value="NC", high_value="NM"),
        search(4, "range", "state", page_skip=2),
        search(5, "range", "state", page_skip=-3, page_limit=None),
        search(6, "range", "state", page_limit=0),
        search(7, "range", "state", low_value="NM", high_value="NC"),
        search(8, "match", "classification", term="?!"),
        search(9, "exact", "STATE", term="NC"),
        search(10, None, "state", term="NC"),
        search(11, "range", "state", high_value=""),
    ]
    assert run("search_batch", recalls=SEARCH_RECALLS, search_requests=searches) == [
        *((1, 0, 3, "A"), (1, 1, 3, "B"), (1, 2, 3, "D")),
        *((2, 0, 2, "A"), (2, 1, 2, "D")),
        *((3, 0, 2, "A"), (3, 1, 2, "B")),
        *((4, 2, 4, "C"), (4, 3, 4, "a")),
        (5, 0, 4, "A"),
        (6, -1, 4, None),
        *((request_id, -1, 0, None) for request_id in (7, 8, 9, 10)),
        (11, 0, 1, "a"),
    ]


def test_search_facets(run):
    searches = [
        search(1, "match", "classification", term="class", count_field="status")
    ]
    searches += [
        search(2, "range", "state", count_field="hue"),
        search(3, "range", "state"),
    ]
    rows = run("search_facets", recalls=SEARCH_RECALLS, search_requests=searches)
    assert rows == [(1, "", 1, 2), (1, "w", 1, 3), (1, "x", 2, 1)]


def test_search_results_before_and_after_sync(run):
    pages = [
        request(
            1,
            [
                record("A", state="TX"),
                record("E", state="NC", status="y"),
                record("F", hue="red"),
            ],
        )
    ]
    searches = [
        search(
            1, "range", "state", low_value="NC", high_value="NM", count_field="status"
        ),
        search(2, "exact", "hue", term="red"),
        search(3, "exact", "state", term="TX", count_field="status"),
    ]
    assert run(
        "sync_and_search",
        recalls=SEARCH_RECALLS,
        feed_pages=pages,
        search_requests=searches,
    ) == [
        (1, 2, 2, 1, 1, 2, "", 1),
        (2, 0, 0, 0, 0, 0, None, 0),
        (3, 0, 1, 1, 0, 0, None, 0),
    ]


def test_facets_by_exact_value(run):
    rules = [
        {"field_name": name, "is_exact": True}
        for name in ("status", "recall_number", "openfda_upc", "hue")
    ]
    rows = run(
        "facet_exact",
        recalls=SEARCH_RECALLS,
        field_rules=[*rules, {"field_name": "state"}],
    )
    assert rows == [("status", "", 1, 2), ("status", "w", 1, 3), ("status", "x", 2, 1)]


def test_facets_by_token(run):
    recalls = [
        stored("A", code_info="Lot_7 lot café"),
        stored("B", code_info="LOT cafe\u0301"),
    ]
    recalls += [stored("C", city="lot"), stored("D", code_info="lot", _deleted=True)]
    assert run("facet_tokens", recalls=recalls) == [
        ("code_info", token, count)
        for token, count in (("7", 1), ("cafe", 1), ("café", 1), ("lot", 2))
    ]


def test_column_profile(run):
    recalls = [
        stored(str(city), city=city) for city in (None, "", "\u00a0\t", "N/A", "🌶" * 4)
    ]
    profiles = {row[0]: row[1:] for row in run("column_profile", recalls=recalls)}
    assert profiles["city"] == (9, "string", 5, 4, 2, 1, 4)
    assert profiles["state"] == (10, "string", 5, 0, 0, 0, None)
    assert profiles["_deleted"] == (48, "boolean", 5, 5, None, None, None)


def test_date_audit(run):
    initiation = {"recall_initiation_date": "20200301"}
    recalls = [
        stored(
            "A",
            **initiation,
            report_date="20200301",
            center_classification_date="20200228",
        ),
        stored(
            "B",
            **initiation,
            report_date=" 20200301",
            status="Terminated",
            termination_date="",
        ),
        stored(
            "C",
            recall_initiation_date="20210229",
            report_date="19990101",
            status="terminated",
        ),
        stored("D", _deleted=True),
    ]
    assert run("date_audit", recalls=recalls) == [
        ("A", "center_classification_date", "before_initiation", "20200228", 2),
        ("B", "report_date", "invalid", " 20200301", None),
        ("B", "termination_date", "missing", "", None),
        ("C", "recall_initiation_date", "invalid", "20210229", None),
    ]


def test_retry_summary(run):
    pages = [
        request(1, None, http_status=429),
        request(2, None, attempt=2),
        request(60, [], attempt=3),
        request(61, None, http_status=599, fetched_at=at(60)),
        request(3, None, http_status=None, page_skip=2),
    ]
    december = date(2021, 12, 1)
    january = date(2022, 1, 1)
    assert run("retry_summary", feed_pages=pages) == [
        (december, "bad_body", 1, 1, 1, 1),
        (december, "rate_limited", 1, 0, 1, 1),
        (december, "timeout", 1, 0, 1, 0),
        (january, "ok", 1, 1, 1, 0),
        (january, "server_error", 1, 0, 1, 0),
    ]


def test_sync_completeness(run):
    def make_page(
        request_id: int, run_id: int, skip: int, total: object, *results: object
    ) -> dict:
        body = json.dumps({"meta": {"results": {"total": total}}, "results": results})
        return request(request_id, body, run_id=run_id, page_skip=skip)

    pages = [
        make_page(1, 1, 0, 9, record("A"), 42),
        make_page(2, 1, 1, 9, record("A")),
        make_page(3, 1, 4, 5, record("B"), None),
    ]
    pages += [
        make_page(4, 2, 0, 0),
        make_page(5, 3, 0, "1", record("C")),
        make_page(6, 7, 0, 1, record("D")),
    ]
    runs = [{"run_id": run_id, "started_at": START} for run_id in (1, 2, 3, 4)]
    assert run("sync_completeness", feed_pages=pages, sync_runs=runs) == [
        (1, 5, 4, 2, 2, 2, False),
        (2, 0, 0, 0, 0, None, True),
        (3, None, 1, 1, None, None, False),
        (4, None, 0, 0, None, None, False),
    ]


def test_request_rate_audit(run):
    # 240 simultaneous requests, one 59 seconds later, and one after exactly a minute, which falls on the next day.
    pages = [
        request(request_id, None, run_id=2, fetched_at=START)
        for request_id in range(240)
    ]
    pages += [
        request(300, None, run_id=3, fetched_at=at(59)),
        request(301, None, run_id=3, fetched_at=at(60)),
    ]
    runs = [
        {"run_id": run_id, "started_at": START, "api_key": "made-up-key"}
        for run_id in (1, 2, 3)
    ]
    assert run(
        "request_rate_audit",
        feed_pages=[*pages, request(302, None, run_id=9)],
        sync_runs=runs,
    ) == [
        (2, date(2021, 12, 31), True, 241, 241, 1, False),
        (2, date(2022, 1, 1), True, 1, 2, 0, False),
        (9, date(2022, 1, 1), False, 1, 1, 0, False),
    ]


def test_reconcile_table_with_feed(run):
    recalls = [
        stored("A", city="Ely"),
        stored("B", status=""),
        stored("C", _deleted=True),
    ]
    feed = [
        delivery(2, "A", 5, city="Ely"),
        delivery(1, "A", 5),
        delivery(3, "B", city="x"),
        delivery(4, "c"),
    ]
    assert run(
        "reconcile_table", recalls=recalls, recall_feed=[*feed, delivery(5, None)]
    ) == [
        ("A", "same", None, START, at(5)),
        ("B", "different", "city,status", START, at(3)),
        ("C", "only_stored", None, START, None),
        ("c", "only_feed", None, None, at(4)),
    ]


def test_status_history(run):
    feed = [
        delivery(1, "A"),
        delivery(2, "A"),
        delivery(2, "A"),
        delivery(3, "A", 7, status=""),
        delivery(4, "A", 7),
    ]
    assert run("status_history", recall_feed=feed) == [
        ("A", 1, None, None, at(1), at(7), 2),
        ("A", 2, "", None, at(7), at(7), 1),
        ("A", 3, None, None, at(7), None, 1),
    ]


def test_high_water_mark(run):
    dates = [
        (0, "20210101"),
        (0, "20211301"),
        (60, "20220316"),
        (60 + SECONDS_PER_DAY, "2022-04-01"),
    ]
    feed = [
        delivery(index, None, seconds, report_date=day)
        for index, (seconds, day) in enumerate(dates)
    ]
    assert run("high_water_mark", recall_feed=feed + feed[:1]) == [
        (date(2021, 12, 31), 2, 1, "2021-01-01T00:00:00Z", "2021-06-30T00:00:00Z"),
        (date(2022, 1, 1), 1, 1, "2022-03-16T00:00:00Z", "2022-03-16T00:00:00Z"),
        (date(2022, 1, 2), 1, 0, None, "2022-03-16T00:00:00Z"),
    ]


def test_weekly_trend(run):
    days = ("20200106", "20200112", "20210104", "20200230")
    rows = run(
        "weekly_trend",
        recalls=[
            stored(day, classification="Class I", report_date=day) for day in days
        ],
    )
    weeks = [row[1:] for row in rows if row[0] == "Class I"]
    assert (len(rows), weeks[0], weeks[1]) == (
        159,
        (date(2020, 1, 6), 2, 2.0, None),
        (date(2020, 1, 13), 0, 1.0, None),
    )
    assert (weeks[12][2], weeks[13][2], weeks[52]) == (
        2 / 13,
        0.0,
        (date(2021, 1, 4), 1, 1 / 13, 2),
    )


def test_key_collisions(run):
    milk, eggs = (
        {"event_id": "1", "product_description": product}
        for product in ("milk", "eggs")
    )
    feed = [
        delivery(1, "A", **eggs),
        delivery(1, "A", **eggs),
        delivery(2, "B", **milk),
    ]
    feed += [
        delivery(3, "B", event_id="2"),
        delivery(4, " c\n"),
        delivery(5, "é"),
        delivery(6, "É"),
        delivery(7, None),
    ]
    assert run(
        "key_collisions",
        recalls=[stored(key, **milk) for key in "ABC"],
        recall_feed=feed,
    ) == [
        (" c\n", "C", 1, 0, 2, False),
        ("A", "A", 2, 2, 1, True),
        ("C", "C", 1, 1, 2, True),
    ]


def test_daily_operation_counts(run):
    feed = [
        delivery(1, "A"),
        delivery(2, "A", city=""),
        delivery(3, "B"),
        delivery(3, "B"),
        delivery(4, None),
    ]
    feed += [delivery(60, "B", openfda={"upc": ["1"]})]
    updates = [{"update_id": 1, "issued_at": at(2 * SECONDS_PER_DAY)}] * 2
    rows = run(
        "sync_operation_counts",
        recalls=[stored("A", _deleted=True)],
        recall_feed=feed,
        recall_updates=updates,
    )
    assert rows == [
        (date(2021, 12, 31), 1, 1, 1, 1, 0, 0, 2),
        (date(2022, 1, 1), 0, 0, 1, 0, 0, 0, 2),
        (date(2022, 1, 2), 0, 0, 0, 0, 1, 0, 2),
    ]


def test_cursor_missed_changes(run):
    feed = [
        delivery(1, None, report_date="20211201"),
        delivery(2, "B", report_date="20210630"),
        delivery(60, "A", report_date="20211130", status=""),
        delivery(61, "A", report_date="20211130", status="", city="not watched"),
        delivery(62, "C", report_date="20211101"),
        delivery(63, "D", report_date="20211201"),
    ]
    assert run("cursor_missed_changes", recalls=[stored("A")], recall_feed=feed) == [
        (60, "A", "changed", date(2021, 12, 1), 1),
        (62, "C", "new", date(2021, 12, 1), 30),
    ]


def test_field_changes(run):
    feed = [
        delivery(2, "A", 5, city="Ely"),
        delivery(1, "A", 5, city="ely"),
        delivery(3, "B", city="first"),
    ]
    assert run(
        "field_changes",
        recalls=[stored("A", city="Ely", state="")],
        recall_feed=feed * 2,
    ) == [
        (1, "city", "A", at(5), "Ely", "ely"),
        (1, "state", "A", at(5), "", None),
        (2, "city", "A", at(5), "ely", "Ely"),
    ]


def test_schema_drift_from_data_dictionary(run):
    value_types = {"a_b": "array", "c": "string", "d": None}
    rules = [
        {"field_name": name, "value_type": value_type}
        for name, value_type in value_types.items()
    ]
    pages = [
        request(1, [{"a": {"b": "no list"}, "D": None}, 42]),
        request(2, [{"a": {"b": 1}, "a_b": []}]),
    ]
    assert run("dictionary_drift", feed_pages=pages, field_rules=rules) == [
        ("D", "undeclared", 1, None, at(1), at(1)),
        ("a_b", "declared", 2, 1, at(1), at(2)),
        ("c", "unseen", 0, 0, None, None),
        ("d", "unseen", 0, None, None, None),
    ]


def test_constraint_violations(run):
    rules = [
        {
            "field_name": "status",
            "allowed_values": ["Pending"],
            "value_pattern": "[0-9]{5,4}",
        },
        {"field_name": "openfda_upc", "value_pattern": "[0-9]+"},
    ]
    feed = [
        delivery(1, None, status="", openfda={"upc": ["1", "2\n", "x"]}),
        delivery(2, "A", openfda={"upc": [None]}),
    ]
    feed += [*feed, delivery(3, "B", status="Pending")]
    assert run("check_constraints", recall_feed=feed, field_rules=rules) == [
        ("openfda_upc", "pattern", 1, 1, "2\n"),
        ("status", "allowed_values", 2, 1, ""),
    ]


def test_detect_nested_values(run):
    values = ("[1]", '{"a": NaN}', "[1] x", " [1]")
    recalls = [
        stored(key, code_info=value) for key, value in zip("ACBD", values, strict=True)
    ]
    assert run("detect_nested_values", recalls=recalls) == [
        ("code_info", 2, 1, 1, "B", "[1] x...")
    ]


def test_non_blank_cells(run):
    recalls = [
        stored("A", city=" \t", state="N/A", country="x" * 101, _synced_at=at(0.9))
    ]
    assert [row[1:] for row in run("non_blank_cells", recalls=recalls)] == [
        ("_deleted", 48, "false", 5),
        ("_synced_at", 47, "2021-12-31 23:59:00", 19),
        ("country", 12, "x" * 100 + "...", 101),
        ("recall_number", 1, "A", 1),
        ("state", 10, "N/A", 3),
    ]


def test_search_range_boundaries(run):
    recalls = [
        stored("A", report_date="20040101", event_id="0300150", state="NC"),
        stored("B", report_date="20131231", event_id="9" * 19, state="NM"),
        stored("C", report_date="20100230", event_id="300149", state="NM "),
        stored("D", report_date="20140101", event_id="+400000", state="nc"),
    ]
    assert [row[:2] for row in run("search_range", recalls=recalls)] == [
        ("event_id", "A"),
        ("report_date", "A"),
        ("report_date", "B"),
        ("state", "A"),
        ("state", "B"),
    ]


def test_facets_by_json_array_element(run):
    recalls = [
        stored(
            "A", openfda_upc='["a,b", "a,b", null, 1, ""]', classification="Class I"
        ),
        stored("B", openfda_upc='["\\u0061,b"]', openfda_is_original_packager='["x"]'),
        stored("C", openfda_upc='["a,b"'),
    ]
    assert run("facet_list_values", recalls=recalls) == [
        ("openfda_upc", "", 1, 1),
        ("openfda_upc", "a,b", 2, 1),
    ]


def test_top_firms_by_year(run):
    firm_events = [
        ("z", "1"),
        ("z", "01"),
        ("z", "1a"),
        *((firm, None) for firm in ["", *"abcdefghi"]),
    ]
    recalls = [
        stored(str(index), recalling_firm=firm, event_id=event_id, report_date="2020")
        for index, (firm, event_id) in enumerate(firm_events)
    ]
    rows = run("top_firms_by_year", recalls=[*recalls, stored("X", report_date="2020")])
    assert rows[0] == ("2020", 1, "z", 3, 0, 2, 3 / 13)
    assert [row[2] for row in rows[1:]] == ["", *"abcdefgh"]


def test_firm_repeat_events_uses_one_year_lookback(run):
    days = {
        "5": "20190101",
        "6": "20190102",
        "9": "20200102",
        "10": "20200102",
        "x": "20190601",
    }
    recalls = [
        stored(key, recalling_firm="F", event_id=key, recall_initiation_date=day)
        for key, day in days.items()
    ]
    assert [
        (row[1], *row[4:]) for row in run("firm_repeat_events", recalls=recalls)
    ] == [("10", 3, 365, 1), ("5", 1, None, 0), ("6", 2, 1, 1), ("9", 4, 0, 1)]


def test_termination_times_uses_nearest_rank_percentiles(run):
    ends = [*(f"202001{day:02d}" for day in range(1, 11)), "20191231", None]
    recalls = [
        stored(
            str(end),
            classification="",
            recall_initiation_date="20200101",
            termination_date=end,
        )
        for end in ends
    ]
    assert run("termination_times", recalls=recalls) == [
        ("", 2020, 12, 10, 4.5, 4, 8, 9)
    ]


def test_open_recalls_by_month(run):
    spans = [
        ("Class I", "20200131", "20200131"),
        ("Class I", "20200115", "x"),
        ("Class II", "20200229", "20200301"),
    ]
    recalls = [
        stored(
            start_date,
            classification=hazard,
            recall_initiation_date=start_date,
            termination_date=end_date,
        )
        for hazard, start_date, end_date in [
            *spans,
            ("Class III", "20200601", "20200531"),
        ]
    ]
    assert [
        (row[0], row[1].month, *row[2:])
        for row in run("open_recalls_by_month", recalls=recalls)
    ] == [
        *(("Class I", 1, 2, 1, 1), ("Class I", 2, 0, 0, 1), ("Class I", 3, 0, 0, 1)),
        *(("Class II", 2, 1, 0, 1), ("Class II", 3, 0, 1, 0)),
    ]


def test_event_summary(run):
    recalls = [
        stored(
            "A",
            event_id="7",
            recalling_firm="b",
            classification="Class III",
            report_date="20200101",
        ),
        stored(
            "B",
            event_id="7",
            recalling_firm="a",
            classification="Class II",
            report_date="3",
            status="Terminated",
        ),
        stored("C", event_id="07", classification="class i"),
        stored("D", event_id="7 "),
    ]
    assert run("event_summary", recalls=recalls) == [
        ("07", 1, None, None, None, None, None, 1),
        ("7", 2, "a", "Class II", None, date(2020, 1, 1), date(2020, 1, 1), 1),
    ]


def test_distribution_reach(run):
    recalls = [
        stored("A", state="", distribution_pattern="in OR or OR; ZZ, NATIONWIDE"),
        stored("B", state="OR"),
    ]
    recalls += [stored("C", state="IN"), stored("D", state="ZZ", _deleted=True)]
    assert run("distribution_reach", recalls=recalls) == [
        ("", "OR", 1, 0),
        ("", "nationwide", 1, 0),
    ]


def test_quantity_totals(run):
    quantities = (
        " 1,250.5 Cases of 6",
        "2cases",
        "12,34 cases",
        "\t4 cases",
        "5",
        None,
    )
    recalls = [
        stored(str(quantity), product_quantity=quantity, report_date="20201")
        for quantity in quantities
    ]
    assert run("quantity_totals", recalls=recalls) == [
        ("2020", "(unread)", 4, None, None),
        ("2020", "cases", 2, 1252.5, 1250.5),
    ]


def test_recall_cube_excludes_null_dimension_values(run):
    recalls = [
        stored("A", state="", status="x", recalling_firm="F"),
        stored("B", state="", recalling_firm="F"),
    ]
    assert run("recall_cube", recalls=[*recalls, stored("C")]) == [
        ("all", None, None, None, None, 3, 1),
        ("state", None, "", None, None, 2, 1),
        ("state,status", None, "", None, "x", 1, 1),
        ("status", None, None, None, "x", 1, 1),
    ]
