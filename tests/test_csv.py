"""Tests for reading, writing and loading CSV. The malformed files are synthetic."""

import random
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from feira.sources.csv_files import BYTE_ORDER_MARK, read_csv, read_header, write_csv
from feira.sources.detection import infer_types, get_inferred_schema
from feira.sources.loading import (
    load_files,
    load_numbered_records,
    load_table,
    table_name,
)
from feira.sources.schemas import LINE_NO, get_file_columns
from feira.sources.tables import read_table
from feira.storage.frames import create_local_df
from feira.storage.warehouse import Layer
from tests.support import (
    JOB_ERRORS,
    assert_same_rows,
    get_query_plan,
    collect_dicts,
    count_tasks_per_stage,
    count_tuples,
)

TRANSLATION_COLUMNS = get_file_columns("category_translation")


@pytest.fixture(params=["whole", "cut"])
def either_size(request, settings):
    """Read each file as a single input split, or as splits of a few thousand bytes."""
    if request.param == "cut":
        settings(
            {
                "spark.sql.files.maxPartitionBytes": "4001",
                "spark.sql.files.openCostInBytes": "0",
            }
        )


@pytest.fixture(params=[7, 30, 2**27])
def any_split_size(request, settings):
    settings({"spark.sql.files.maxPartitionBytes": str(request.param)})


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_round_trip_preserves_arbitrary_text(spark, either_size, tmp_path, line_end):
    rng = random.Random(3)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "a",
        "😀",
        "NaN",
        "\0",
        BYTE_ORDER_MARK,
    ]

    def generate_text() -> str | None:
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(tokens, k=rng.randrange(5)))
        )

    records = [
        *((generate_text(), generate_text()) for _ in range(2000)),
        (None, None),
        ("x\n" * 25_000, ""),
    ]
    df = create_local_df(spark, records, "one string, other string")
    write_csv(df, f"{tmp_path}/out", byte_order_mark=True, line_end=line_end)
    assert count_tuples(read_csv(spark, f"{tmp_path}/out", dict(df.dtypes))) == Counter(
        records
    )


@pytest.mark.parametrize(
    "table", ["raw_orders", "order_items", "products", "exchange_rates"]
)
def test_round_trip_preserves_all_data_types(spark, awkward, tmp_path, table):
    df = read_table(spark, awkward, table).drop(LINE_NO)
    write_csv(df, f"{tmp_path}/out")
    assert_same_rows(
        collect_dicts(read_csv(spark, f"{tmp_path}/out", get_file_columns(table))),
        collect_dicts(df),
    )


def test_empty_export_has_header(spark, tmp_path):
    write_csv(create_local_df(spark, [], "one string, other string"), f"{tmp_path}/out")
    assert (tmp_path / "out" / "header.csv").read_text() == "one,other\n"
    assert read_csv(spark, f"{tmp_path}/out", TRANSLATION_COLUMNS).count() == 0


def test_spreadsheet_export_is_read_by_column_position(spark, either_size, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(
        f'{BYTE_ORDER_MARK}Nome,Name\r\n01037,candles\r\n"a,""b""",\r\nredes,""'.encode()
    )
    expected = [("01037", "candles"), ('a,"b"', None), ("redes", "")]
    assert count_tuples(read_csv(spark, str(path), TRANSLATION_COLUMNS)) == Counter(
        expected
    )


def test_quoted_empty_field_is_null_except_in_string_columns(
    spark, either_size, tmp_path
):
    (tmp_path / "export.csv").write_text(
        '"a","b","c"\n"","",""\n"x","7","2024-02-29"\n'
    )
    df = read_csv(
        spark, str(tmp_path), {"name": "string", "count": "bigint", "day": "date"}
    )
    assert count_tuples(df) == Counter([("", None, None), ("x", 7, date(2024, 2, 29))])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_unquoted_whitespace_is_preserved(spark, either_size, tmp_path, line_end):
    path = tmp_path / "export.csv"
    path.write_bytes(
        line_end.join(["a,b", " velas\t, candles ", "", "#x, ", ""]).encode()
    )
    assert count_tuples(read_csv(spark, str(path), TRANSLATION_COLUMNS)) == Counter(
        [(" velas\t", " candles "), ("#x", " ")]
    )


@pytest.mark.parametrize(
    "records",
    [
        'disco,5"\nvelas,candles\ndisco,7"\n',
        'velas,"candles\nredes,nets\n',
        'velas,"candles\nredes,"nets\n',
        'velas,candles\nredes,"ne',
        "velas,candles\rredes,nets\r",
    ],
)
def test_stray_and_unclosed_quotes_fail_for_any_split_size(
    spark, any_split_size, tmp_path, records
):
    (tmp_path / "export.csv").write_bytes(f"a,b\n{records}".encode())
    with pytest.raises(JOB_ERRORS, match="out of place"):
        read_csv(spark, str(tmp_path), TRANSLATION_COLUMNS).collect()


def test_file_with_cr_line_endings_fails_instead_of_parsing_as_header(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(b"a,b\rvelas,candles\r")
    with pytest.raises(JOB_ERRORS, match="out of place"):
        read_csv(spark, str(tmp_path), TRANSLATION_COLUMNS).collect()


def test_reads_mixed_line_endings(spark, any_split_size, tmp_path):
    (tmp_path / "one.csv").write_bytes(b'a,b\r\nvelas,candles\r\n"1\r\n2\n\n3",""""\n')
    (tmp_path / "two.csv").write_bytes(b"a,b\nx,y\r\nz,w\n")
    expected = [("velas", "candles"), ("1\r\n2\n\n3", '"'), ("x", "y"), ("z", "w")]
    assert count_tuples(read_csv(spark, str(tmp_path), TRANSLATION_COLUMNS)) == Counter(
        expected
    )


@pytest.mark.parametrize(("records", "shuffles"), [("x,y\n", 0), ('x,"y\nz"\n', 1)])
def test_read_csv_shuffles_at_most_once(spark, tmp_path, records, shuffles):
    (tmp_path / "export.csv").write_text(f"a,b\n{records}")
    assert (
        get_query_plan(
            read_csv(spark, str(tmp_path), {LINE_NO: "bigint", **TRANSLATION_COLUMNS})
        ).count(" Exchange ")
        == shuffles
    )


@pytest.mark.parametrize(("record", "stages"), [("x,y\n", 4), ('x,"y\nz"\n', 5)])
def test_split_numbering_adds_no_extra_stage(
    spark, either_size, tmp_path, record, stages
):
    (tmp_path / "export.csv").write_text("a,b\n" + record * 2000)
    assert (
        len(
            count_tasks_per_stage(
                spark,
                lambda: read_csv(spark, str(tmp_path), TRANSLATION_COLUMNS).collect(),
            )
        )
        == stages
    )


def test_unclosed_quote_is_not_closed_by_next_file(spark, any_split_size, tmp_path):
    for name in ("a 1.csv", "a!.csv"):
        (tmp_path / name).write_text('a,b\nx,y\nz,"w\n')
    with pytest.raises(SparkRuntimeException, match=r"out of place in \S+/a%201\.csv"):
        read_csv(spark, str(tmp_path), TRANSLATION_COLUMNS)


def test_multiline_parsing_uses_two_sorts_and_no_aggregation(spark, tmp_path):
    (tmp_path / "export.csv").write_text('a,b\nx,"y\nz"\n')
    plan = get_query_plan(
        read_csv(spark, str(tmp_path), {LINE_NO: "bigint", **TRANSLATION_COLUMNS})
    )
    lines_plan = plan.partition("BroadcastExchange")[0]
    assert (
        lines_plan.count(" Sort "),
        plan.count("Aggregate"),
        plan.count("sort_array"),
    ) == (2, 0, 1)


def test_multiline_parsing_preserves_order_nulls_duplicates_and_embedded_blank_lines(
    warehouse, any_split_size, tmp_path
):
    records = [
        '"z\ny,x\n\nw",""',
        '"z\ny,x\n\nw",""',
        "",
        ",",
        ",",
        '"\n","\r\n"',
        "",
        '"b\n""a""\n",c',
    ]
    (tmp_path / "export.csv").write_bytes("\r\n".join(['"a\nb",c', *records]).encode())
    expected = (
        [("z\ny,x\n\nw", "")] * 2
        + [(None, None)] * 2
        + [("\n", "\r\n"), ('b\n"a"\n', "c")]
    )
    loaded_df = load_numbered_records(warehouse, str(tmp_path), "category_translation")
    assert count_tuples(loaded_df) == Counter(
        (line_no, *record) for line_no, record in enumerate(expected, 1)
    )


@pytest.mark.parametrize(
    "text",
    [
        'a,b\nx,"1\n2"3"4\n5"\n',
        'a,b\nx,"1\n2"3\n',
        'a,b\nx,"1\n2"\ny,3"4"\n',
        'a,"b\nc"d\nx,y\n',
    ],
)
def test_stray_quote_in_any_line_fails_and_reports_file_name(
    spark, any_split_size, tmp_path, text
):
    (tmp_path / "one.csv").write_text("a,b\nx,y\n")
    (tmp_path / "two.csv").write_text(text)
    with pytest.raises(JOB_ERRORS, match=r"out of place in \S+/two\.csv"):
        read_csv(spark, str(tmp_path), TRANSLATION_COLUMNS).collect()


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("date", "2024"),
        ("date", "2024-01-02 junk"),
        ("date", "2023-02-29"),
        ("double", "0.2d"),
        ("decimal(12,2)", "2.999"),
        ("timestamp_ntz", "2024-01-02 03"),
    ],
)
def test_invalid_value_fails_instead_of_being_coerced(spark, tmp_path, kind, value):
    (tmp_path / "export.csv").write_text(f"a\n{value}\n")
    with pytest.raises(JOB_ERRORS, match="holds a value that is no"):
        read_csv(spark, str(tmp_path), {"a": kind}).collect()


def test_timestamp_with_offset_is_converted_to_utc(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "a\n2024-01-01 23:30:00-03:00\n2024-01-02T02:30:00Z\n2024-01-02 02:30:00\n"
    )
    assert count_tuples(read_csv(spark, str(tmp_path), {"a": "timestamp_ntz"})) == {
        (datetime(2024, 1, 2, 2, 30),): 3
    }


def test_schema_is_inferred_from_all_values_and_can_load_the_file(warehouse, tmp_path):
    lines = [
        f'{BYTE_ORDER_MARK}count,"unit.price",zip,day,"sent\nat",note,none',
        '1,2.5,"20000",2024-02-29,2024-01-01,"a\nb",',
        f'-7,{2**63},01037,2024-03-01,2024-01-01 10:00:00,5,""',
        '"",1e3,30000,,2024-01-02,,',
    ]
    (tmp_path / "new.csv").write_text("\n".join(lines), encoding="utf-8")
    assert count_tuples(
        infer_types(warehouse, str(tmp_path), ["new.csv"]).drop("table_name")
    ) == Counter(
        [
            ("count", 2, "bigint", "bigint", 0),
            ("unit.price", 3, "double", "double", 0),
            ("zip", 3, "string", "bigint", 1),
            ("day", 2, "date", "date", 0),
            ("sent\nat", 3, "timestamp", "timestamp", 0),
            ("note", 2, "string", "string", 0),
            ("none", 0, "string", "string", 0),
        ]
    )
    loaded_df = read_csv(
        warehouse.spark, f"{tmp_path}/new.csv", get_inferred_schema(warehouse, "new")
    )
    assert (
        1,
        2.5,
        "20000",
        date(2024, 2, 29),
        datetime(2024, 1, 1),
        "a\nb",
        None,
    ) in count_tuples(loaded_df)


def test_read_header_uses_one_task_regardless_of_export_size(
    spark, either_size, tmp_path
):
    (tmp_path / "a.csv").touch()
    for name in ("b.csv", "c.csv"):
        (tmp_path / name).write_text("a,b\n" + 'x,"y\nz"\n' * 2000)
    assert count_tasks_per_stage(spark, lambda: read_header(spark, str(tmp_path))) == [
        1
    ]


@pytest.mark.parametrize(
    ("files", "names"),
    [
        (
            {"a.csv": f'{BYTE_ORDER_MARK}a,"b,""c""",,a\r\n1,2,3,4\r\n'},
            ["a", 'b,"c"', "", "a"],
        ),
        ({"a.csv": 'a,"b\n\nc"\n1,2\n'}, ["a", "b\n\nc"]),
        ({"a 1.csv": "first", "a!.csv": "second\n" * 9}, ["first"]),
        ({"[b]{c}*?\\%20+#.csv": "first\n", "b.csv": "second\n"}, ["first"]),
        ({"a.csv": "", "b.csv": "second\n"}, ["second"]),
        ({"a.csv": "\r\nvalue\n", "b.csv": "second\n"}, ["second"]),
    ],
)
def test_read_header_uses_first_file_with_a_header(
    spark, any_split_size, tmp_path, files, names
):
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    assert read_header(spark, str(tmp_path)) == names


@pytest.mark.parametrize("text", ["", "\na,b\n"])
def test_missing_header_raises_error(spark, tmp_path, text):
    (tmp_path / "new.csv").write_text(text)
    with pytest.raises(ValueError, match="has no header"):
        read_header(spark, str(tmp_path))


@pytest.mark.parametrize(
    "text",
    ["a,b\r1,2\r", 'a,"b\n1,2\n', 'a,b\n1,"2\n', 'a,b\n1,2"3"\n', "a,b\n1,2,3\n"],
)
def test_no_schema_is_inferred_from_malformed_file(warehouse, tmp_path, text):
    (tmp_path / "new.csv").write_bytes(text.encode())
    with pytest.raises(JOB_ERRORS):
        infer_types(warehouse, str(tmp_path), ["new.csv"])
    with pytest.raises(FileNotFoundError):
        get_inferred_schema(warehouse, "new")


@pytest.mark.parametrize(
    ("table", "bad_record"),
    [
        ("order_payments", "o2,1,boleto,1"),
        ("order_payments", "o2,1,boleto,1,2.00,extra"),
        ("order_payments", "o2,first,boleto,1,2.00"),
        ("order_payments", "o2,1.5,boleto,1,2.00"),
        ("order_payments", 'o2,1,boleto,1,"2,50"'),
        ("order_payments", 'o2,1,"bol"eto",1,2.00'),
        ("order_payments", 'o2,1,"boleto,1,2.00'),
        ("sellers", 's2,01037,sao paulo,"SP\ns3,01037,sao paulo,SP'),
        ("customer_pii", ",a,b,c,d,e,f"),
    ],
)
def test_bad_record_fails_load_and_leaves_table_unchanged(
    warehouse, either_size, tmp_path, table, bad_record
):
    valid_csv = "\n".join(
        [
            ",".join(get_file_columns(table)),
            ",".join("1" * len(get_file_columns(table))),
        ]
    )
    (tmp_path / "good.csv").write_text(f"{valid_csv}\n")
    (tmp_path / "bad.csv").write_text(f"{valid_csv}\n{bad_record}\n")
    loaded_version = load_table(warehouse, f"{tmp_path}/good.csv", table)
    with pytest.raises(JOB_ERRORS):
        load_table(warehouse, f"{tmp_path}/bad.csv", table)
    assert warehouse.table(Layer.RAW, table).versions.current() == loaded_version


def test_load_is_idempotent_and_reports_column_stats(warehouse, tmp_path):
    (tmp_path / "category.translation.csv").write_text(
        'a,b\n"",😀é\nx,\n', encoding="utf-8"
    )
    for _ in range(2):
        report_df = load_files(warehouse, str(tmp_path), ["category.translation.csv"])
    assert count_tuples(report_df) == Counter(
        [
            ("category_translation", "product_category_name", 2, 0, 1, 1),
            ("category_translation", "product_category_name_english", 2, 1, 0, 2),
        ]
    )
    assert (
        warehouse.table(Layer.RAW, table_name("category.translation.csv"))
        .read()
        .count()
        == 2
    )


def test_records_are_numbered_in_file_name_order_regardless_of_file_size(
    warehouse, either_size, tmp_path
):
    record_counts, expected = {
        "a 1.csv": 2,
        "a!.csv": 300,
        "b.csv": 0,
        "c.csv": 40,
        "é.csv": 3,
    }, []
    for name, record_count in record_counts.items():
        records = [(name, f"line\n{i}") for i in range(record_count)]
        lines = ["a,b\n", *(f'{file_name},"{text}"\n' for file_name, text in records)]
        (tmp_path / name).write_text("".join(lines), encoding="utf-8")
        expected += records
    loaded_df = load_numbered_records(warehouse, str(tmp_path), "category_translation")
    assert count_tuples(loaded_df) == Counter(
        (line_no, *record) for line_no, record in enumerate(expected, 1)
    )
