"""Test JSON handling against Python's parser. Malformed inputs are synthetic."""

import json
import time

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlake.functions.json_cells import column_type, tag_json
from feedlake.functions.json_text import array_to_json, parse_json
from feedlake.operators.shape import flatten
from feedlake.sources.pages import (
    measure_responses,
    explode_record_cells,
    split_records,
    summarize_responses,
    unwrap_results,
)
from tests.made_up import make_df, request
from tests.support import collect_rows

# Each example is a full page of values, so a few examples give enough coverage.
few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
texts = st.text(
    st.sampled_from([*'~~{["\\:, _1eutrA/', "\n", "\x1f", "\x7f", "é", "\u2028", "🌶"]),
    max_size=6,
)
scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | texts
)
names = st.sampled_from(["a", "b", "a_b", "", "~1~", "~~"]) | texts
values = st.recursive(
    scalars,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(names, inner, max_size=4),
)
many_records = st.lists(
    st.dictionaries(names, values, min_size=1, max_size=4), min_size=20, max_size=30
)


def expected_cells(record: dict) -> dict[str, str | None]:
    cells, stack = {}, [((), record)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [((*path, name), child) for name, child in value.items()]
        else:
            text = (
                None
                if value is None or value == []
                else value if isinstance(value, str) else json.dumps(value)
            )
            cells.setdefault("_".join(path), text)
    return cells


def make_request_df(spark, body: str):
    return make_df(spark, "feed_pages", [request(1, body)])


def collect_cells(spark, record_json: str) -> dict[str, tuple]:
    cells_df = explode_record_cells(
        make_request_df(spark, '{"results": [' + record_json + "]}")
    )
    return {row.column_name: (row.json_type, row.value) for row in cells_df.collect()}


@few_examples
@given(
    records=many_records, ascii_only=st.booleans(), indent=st.sampled_from([None, "\t"])
)
def test_arbitrary_records_flatten_to_expected_cells(
    spark, records, ascii_only, indent
):
    body = json.dumps({"results": records}, ensure_ascii=ascii_only, indent=indent)
    cells = collect_rows(explode_record_cells(make_request_df(spark, body)))
    expected = {
        (index, name): text
        for index, record in enumerate(records)
        for name, text in expected_cells(record).items()
    }
    assert {
        (cell["position"], cell["column_name"]): cell["value"] for cell in cells
    } == expected
    assert len(cells) == len(expected)


@few_examples
@given(elements=st.lists(values, min_size=30, max_size=40), ascii_only=st.booleans())
def test_unwrap_results_round_trips_elements(spark, elements, ascii_only):
    unwrapped_df = unwrap_results(
        make_request_df(
            spark, json.dumps({"results": elements}, ensure_ascii=ascii_only)
        )
    )
    assert [
        json.loads(row.record) for row in unwrapped_df.orderBy("position").collect()
    ] == elements


@few_examples
@given(
    arrays=st.lists(st.lists(st.none() | texts, max_size=4), min_size=30, max_size=40)
)
def test_arrays_serialize_to_canonical_json(spark, arrays):
    df = spark.createDataFrame([(items,) for items in arrays], "items array<string>")
    assert [row[0] for row in df.select(array_to_json("items")).collect()] == [
        json.dumps(items) if items else None for items in arrays
    ]


def test_numeric_literals_are_preserved_verbatim(spark):
    literals = [
        "1.50",
        "1e3",
        "-0",
        "1E+400",
        "0.1000000000000000000001",
        "123456789012345678901234567890",
    ]
    fields = ",".join(f'"n{index}":{number}' for index, number in enumerate(literals))
    cells = collect_cells(spark, "{" + fields + ', "all":[' + ",".join(literals) + "]}")
    assert cells.pop("all") == ("array", "[" + ", ".join(literals) + "]")
    assert list(cells.values()) == [("number", number) for number in literals]


def test_escape_sequences_in_keys_and_values_are_normalized(spark):
    cells = collect_cells(
        spark,
        r'{"\u0073tatus" : "\u007bx", "a": ["\u0022 \/", "\u00C9"], "t": "\u007e1~"}',
    )
    assert cells == {
        "status": ("string", "{x"),
        "a": ("array", r'["\" /", "\u00c9"]'),
        "t": ("string", "~1~"),
    }


@pytest.mark.parametrize(
    ("record", "value"),
    [
        ('{"a_b": 1, "a": {"b": 2}}', "2"),
        ('{"a": {"b": 2}, "a_b": 1}', "1"),
        ('{"a_b": 1, "a": {"b": null}}', None),
        ('{"a_b": 1, "a": {"b": {}}}', "1"),
        ('{"a_b": 1, "a_b": 3}', "3"),
    ],
)
def test_column_name_collision_keeps_last_value(spark, record, value):
    assert {name: cell[1] for name, cell in collect_cells(spark, record).items()} == {
        "a_b": value
    }


def test_handles_deep_nesting_and_long_strings(spark):
    long_text = 'quote " and \\ ' * 50_000
    record = '{"d":' * 200 + json.dumps([long_text]) + "}" * 200
    assert collect_cells(spark, record) == {
        "_".join("d" * 200): ("array", json.dumps([long_text]))
    }


def test_column_types_are_inferred_from_literals(spark):
    expected_types = {
        "1": "bigint",
        "-0": "bigint",
        str(-(2**63)): "bigint",
        str(2**63): "double",
        "1.0": "double",
        "1e2": "double",
        "true": "boolean",
        '"true"': "string",
        '"[]"': "string",
        "[0]": "string",
        "[]": None,
        "null": None,
    }
    cells = parse_json(
        tag_json(F.lit("[" + ",".join(expected_types) + "]")), "array<string>"
    )
    assert spark.range(1).select(F.transform(cells, column_type)).first()[0] == list(
        expected_types.values()
    )


def test_responses_must_be_strictly_valid_json_objects(spark):
    valid = [
        "{}",
        ' {"results": 5}\n',
        '{"a": 1, "a": 2}',
        '{"results": [{"a": 1, "a": 2}]}',
        '{"meta": [1]}',
    ]
    invalid = [
        *("", " ", "null", "[]", '"{}"', '""', "7", "{", "\ufeff{}"),
        *(
            "{} x",
            "{}{}",
            "{},{}",
            '{},"a":{}',
            "{}}",
            '{}},"a":{"b":{}',
            '{"results": []}]',
        ),
        *(
            '{"results":[{"recall_number":"X"}]},"~end":null}} <html>',
            '{},"end":null}}',
            '{},"value":null}}',
        ),
        *(
            "{'a': 1}",
            "{a: 1}",
            "{1: 2}",
            "{true: 2}",
            '{"a": 1,}',
            '{"results": [1,]}',
            '{"a": /* c */ 1}',
        ),
        *(
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": 1.}',
            '{"a": +1}',
            '{"a": -}',
            '{"a": truex}',
            '{"a": 1 2}',
        ),
        *(
            '{"a": "line\nbreak"}',
            r'{"a": "\x"}',
            r'{"a": "x \1}',
            '{"results": [{"a": [}]}',
        ),
    ]
    requests_df = make_df(
        spark,
        "feed_pages",
        [request(index, body) for index, body in enumerate(valid + invalid)],
    )

    def collect_bodies(df) -> set[str]:
        return {(valid + invalid)[row.fetch_id] for row in df.collect()}

    assert collect_bodies(measure_responses(requests_df).filter("answered")) == set(
        valid
    )
    assert collect_bodies(summarize_responses(requests_df)) == set(valid)
    assert collect_bodies(
        split_records(requests_df).filter("reason = 'unreadable_page'")
    ) == set(invalid)


def test_parse_json_rejects_input_that_escapes_its_wrapper(spark):
    df = spark.createDataFrame(
        [('[1],"~end":null}} junk',), ("[1]}}",), ("[1]",)], "text string"
    )
    assert [
        row[0] for row in df.select(parse_json("text", "array<int>")).collect()
    ] == [None, None, [1]]


def test_flattening_scales_linearly_with_sibling_objects(spark):
    def time_flatten(num_records: int, num_siblings: int) -> float:
        wide_record = {f"o{index}": {"x": index} for index in range(num_siblings)} | {
            "o0_x": "clash"
        }
        cells_df = explode_record_cells(
            make_df(spark, "feed_pages", [request(1, [wide_record] * num_records)])
        )
        start_time = time.perf_counter()
        assert cells_df.count() == num_records * num_siblings
        return time.perf_counter() - start_time

    # Both cases have the same total object count. Work quadratic in record size would take 16 times as long.
    assert time_flatten(16, 1000) * 4 > time_flatten(1, 16_000)


def test_summaries_and_loads_extract_same_record_keys(spark):
    elements = [
        '{"recall_number": "A", "report_date": "20240101"}',
        r'{"recall\u005fnumber": "[B", "report_date": 20250101}',
        '{"recall_number": 7}',
        '{"recall_number": {"x": "y"}, "report_date": "20260101"}',
        json.dumps('{"recall_number": "D"}'),
        "1e999",
    ]
    duplicate_field_json = '{"recall_number": 1, "recall_number": "C"}'
    bodies = [
        '{"results": [' + ",".join(page) + "]}"
        for page in (elements, [*elements, duplicate_field_json])
    ]
    requests_df = make_df(
        spark, "feed_pages", [request(index, body) for index, body in enumerate(bodies)]
    )

    summaries = summarize_responses(requests_df).orderBy("fetch_id").collect()
    assert [(row["keys"], str(row.latest)) for row in summaries] == [
        (["A", "[B"], "2024-01-01"),
        (["A", "[B", "C"], "2024-01-01"),
    ]
    loaded_rows = (
        split_records(requests_df)
        .filter("loads")
        .orderBy("fetch_id", "position")
        .collect()
    )
    assert [row.record_key for row in loaded_rows] == ["A", "[B", "A", "[B", "C"]


def test_structs_flatten_to_columns(spark):
    schema = (
        "recall_number string, a_b int, a struct<b int, c struct<`d.e` boolean>>, "
        "upc_codes array<string>, lots array<struct<code string, cases int>>, none array<int>"
    )
    df = spark.createDataFrame(
        [("F-1", 1, (2, (True,)), ["123", "987"], [("L,1", None)], [])], schema
    )
    assert collect_rows(flatten(df)) == [
        {
            "recall_number": "F-1",
            "a_b": 2,
            "a_c_d.e": True,
            "upc_codes": '["123", "987"]',
            "lots": '[{"code": "L,1", "cases": null}]',
            "none": None,
        }
    ]
