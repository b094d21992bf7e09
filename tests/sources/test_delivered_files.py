"""Tests for landing and parsing raw files. All data, including malformed input, is synthetic."""

import csv
import io
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from fleetmart.quality.uploads import profile_json_structure
from fleetmart.schemas import CUSTOMER_FIELDS, UPLOADS, to_ddl
from fleetmart.sources.customer_csv import parse_customer_files
from fleetmart.sources.landing import Landing
from fleetmart.sources.rental_json import parse_rental_files, read_rentals_json
from tests.support.compare import assert_same_rows
from tests.support.tables import march


def make_uploads_df(spark, *contents: str):
    rows = [
        (f"{index:03d}", march(1), content) for index, content in enumerate(contents)
    ]
    return spark.createDataFrame(rows, to_ddl(UPLOADS))


def test_landing_round_trips_files_with_special_names(spark, tmp_path):
    names = [
        "plain.json",
        "",
        "_hidden",
        ".dot",
        "../up",
        "a:b*",
        "x.gz",
        "100% +é",
        "20250101",
    ]
    rows = [
        (name, march(1 + n % 2), f"é\r\n{n}" * (n % 3)) for n, name in enumerate(names)
    ]
    landing = Landing(spark, f"{tmp_path}/with space/day={{date}}/")
    for _ in range(2):
        landing.land(spark.createDataFrame(rows, to_ddl(UPLOADS)))
    assert landing.days() == [march(1), march(2)]
    assert_same_rows(landing.read().union(landing.empty_files()), rows)
    assert {row.batch_date for row in landing.read([march(2)]).collect()} == {march(2)}


def test_landed_file_is_never_overwritten(spark, tmp_path):
    landing = Landing(spark, f"{tmp_path}/{{date}}/")
    landing.land(make_uploads_df(spark, "first"))
    with pytest.raises(Exception, match="FileExistsError"):
        landing.land(make_uploads_df(spark, "second"))
    assert [row.content for row in landing.read().collect()] == ["first"]


def test_reads_daily_files_with_batch_date_in_file_name(spark, tmp_path):
    (tmp_path / "day_20250301.json").write_text('[{"rental_id": "R1"}]')
    (tmp_path / "day_20250302.json").write_text("")
    (tmp_path / "day_20250303.json").write_text("[]")
    (tmp_path / "other_20250304.json").write_text("[{}]")
    rentals_df = read_rentals_json(Landing(spark, f"{tmp_path}/day_{{date}}.json"))
    assert_same_rows(
        rentals_df.select("file_name", "batch_date", "corrupt", "rental_id"),
        [
            ("day_20250301.json", march(1), False, "R1"),
            ("day_20250302.json", march(2), True, None),
        ],
    )


def test_missing_directory_batch_or_date_placeholder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Landing(spark, f"{tmp_path}/absent/{{date}}/").read()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Landing(spark, f"{tmp_path}/{{date}}/").read([march(1)])
    with pytest.raises(ValueError):
        Landing(spark, f"{tmp_path}/no_date.json")


def test_file_that_is_not_a_json_array_of_objects_yields_one_corrupt_row(spark):
    malformed = [
        '[{"rental_id": "R1"}',
        '{"rental_id": "R1"}',
        "[{}]]",
        "[{}] []",
        "[{},]",
        "[{}, 1]",
    ]
    malformed += ["[{'rental_id': 1}]", '[{"amount": NaN}]', '[{"amount": 01}]']
    malformed += ['["{}"]', "[{}, null]"]
    rows = parse_rental_files(make_uploads_df(spark, *malformed)).collect()
    assert [row[2:] for row in rows] == [
        (True, *[None] * 11, content) for content in malformed
    ]


def test_corrupt_flag_matches_strict_parser_on_single_edit_mutations(spark):
    record = {
        "rental_id": "R",
        "car": {"make": "Aro", "year": 2020},
        "x": [{}],
        "amount": 1.5,
    }
    valid_json = json.dumps([record, record])
    mutations = {
        valid_json[:pos] + token + valid_json[pos + num_deleted :]
        for pos in range(len(valid_json))
        for token in ["", *'{}[],:"\\x0\n', "\\q", "\t"]
        for num_deleted in (0, 1)
    }

    def is_valid(content: str) -> bool:
        try:
            records = json.loads(content)
        except ValueError:
            return False
        return isinstance(records, list) and all(
            isinstance(item, dict) for item in records
        )

    corrupt_rows = (
        parse_rental_files(make_uploads_df(spark, *mutations))
        .filter("corrupt")
        .collect()
    )
    assert {row.content for row in corrupt_rows} == {
        text for text in mutations if not is_valid(text)
    }


def test_invalid_number_becomes_null_without_affecting_other_fields(spark):
    cases = {
        "7": (7, 7.0),
        '"-7"': (-7, -7.0),
        "-2147483648": (-(2**31), -(2.0**31)),
        "2147483648": (None, 2.0**31),
        "2.0": (None, 2.0),
        '"12.50"': (None, 12.5),
        "1.5e2": (None, 150.0),
        "1e999": (None, None),
        '"1e999"': (None, None),
        '"12,5"': (None, None),
        '"Infinity"': (None, None),
        '""': (None, None),
        "true": (None, None),
        "[7]": (None, None),
    }
    template = '{"quantity": @, "car": {"year": @, "make": "Aro"}, "amount": @, "rental_id": "R"}'
    content = "[" + ",".join(template.replace("@", text) for text in cases) + "]"
    rows = parse_rental_files(make_uploads_df(spark, content)).collect()
    assert [(row.quantity, row.amount) for row in rows] == list(cases.values())
    assert all(
        (row.year, row.make, row.rental_id) == (row.quantity, "Aro", "R")
        for row in rows
    )


def test_non_object_value_in_struct_field_does_not_mark_file_corrupt(spark):
    cars = [7, "Aro", "", [], [[1]], True, None, {"make": "Aro"}]
    records = [
        {"car": car, "rental_period": {"end_date": "x"}, "quantity": 2} for car in cars
    ]
    rentals_df = parse_rental_files(make_uploads_df(spark, json.dumps(records)))
    assert_same_rows(
        rentals_df.select("corrupt", "make", "end_date", "quantity"),
        [(False, None, "x", 2)] * 7 + [(False, "Aro", "x", 2)],
    )


def test_json_profile_reports_raw_types_and_counts_each_record_once(spark):
    record = {
        "a": "{}",
        "b": {"c": "1", "d": {"deep": 1}},
        "b.c": "true",
        "": None,
        'q"\\': [{}],
    }
    content = json.dumps([record, {"a": -1.5, "b": {}}, {"a": False}])
    assert_same_rows(
        profile_json_structure(make_uploads_df(spark, content, "[{", "[]")).drop(
            "batch_date", "files"
        ),
        [
            ("a", "string", 1),
            ("a", "number", 1),
            ("a", "boolean", 1),
            ("b", "object", 2),
            ("b.c", "string", 1),
            ("b.d", "object", 1),
            ("", "null", 1),
            ('q"\\', "array", 1),
        ],
    )


def test_csv_handles_line_endings_quotes_and_ragged_rows(spark):
    content = '\ufeff"A","x\ny",,""\r\n\r\nB,"say ""hi"", ok",c\\,d,extra\n \n""\nC,6\'2" tall\nD'
    parsed_df = parse_customer_files(make_uploads_df(spark, content)).drop(
        "file_name", "batch_date"
    )
    assert parsed_df.collect() == [
        (1, "A", "x\ny", None, None),
        (2, "B", 'say "hi", ok', "c\\", "d"),
        (3, " ", None, None, None),
        (4, None, None, None, None),
        (5, "C", "6'2\" tall", None, None),
        (6, "D", None, None, None),
    ]


def test_very_long_fields_are_not_truncated(spark):
    name = 'a,"b"\n' * 50_000
    content = 'A,"' + name.replace('"', '""') + '"'
    assert parse_customer_files(make_uploads_df(spark, content)).first()["name"] == name
    content = json.dumps([{"rental_id": name}])
    assert parse_rental_files(make_uploads_df(spark, content)).first().rental_id == name
    assert (
        profile_json_structure(make_uploads_df(spark, content)).first().json_type
        == "string"
    )


CSV_RECORDS = st.lists(st.text('ab ,"\\\r\n#é\t', max_size=5), min_size=1, max_size=6)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(CSV_RECORDS, min_size=20, max_size=40), st.sampled_from(["\n", "\r\n"]))
def test_csv_round_trip(spark, records, line_ending):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending).writerows(records)
    parsed_df = parse_customer_files(make_uploads_df(spark, buffer.getvalue())).select(
        *CUSTOMER_FIELDS
    )
    padded = [(*record, "", "", "")[:4] for record in records]
    assert parsed_df.collect() == [
        tuple(field or None for field in record) for record in padded
    ]
