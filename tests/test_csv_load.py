"""Tests for loading landing zone CSV files. All test data, valid or malformed, is synthetic."""

import csv
import gzip
import logging
import random
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import substring_index

from retail_mart import schemas
from retail_mart.plans import load, queries
from retail_mart.sources import landing
from retail_mart.sources.csv_records import MAX_LINE_BREAKS
from retail_mart.sources.landing import LandingFolder
from retail_mart.streaming.queries import stream_landing_ingest
from tests.plain_csv import validate_archive, filter_latest_drop
from tests.support import assert_same_rows, parse_ts, make_df, read_table, write_tables


def write_landing_file(folder: Path, name: str, content: str) -> None:
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(content.encode())


def parse_exports(spark, folder: Path, table: str, **options):
    landing_folder = LandingFolder(spark, str(folder), **options)
    return landing_folder.read(landing_folder.exports_of(table)).filter(
        "record_text IS NOT NULL"
    )


@pytest.fixture(scope="module")
def verdicts(sample_dir):
    return list(validate_archive(read_table(sample_dir, "landing_records")))


@pytest.mark.parametrize(
    "query, table",
    [
        (queries.csv_load_orders, "raw_orders"),
        (queries.csv_load_order_items, "raw_order_items"),
        (queries.csv_load_reviews, "raw_order_reviews"),
    ],
)
def test_loaded_rows_match_reference_parser(spark, sample_dir, verdicts, query, table):
    loaded_df = query(spark, sample_dir)
    assert loaded_df.schema == schemas.RAW[table]
    assert_same_rows(
        loaded_df,
        [v.row.values() for v in filter_latest_drop(verdicts, table) if v.row],
    )


def test_load_totals_match_reference_parser(spark, sample_dir, verdicts):
    expected = []
    for table in schemas.RAW:
        records = filter_latest_drop(verdicts, table)
        file_count = len({v.file_name for v in records})
        loaded_count = sum(v.reason is None for v in records)
        expected.append(
            (
                table,
                records[0].drop_date,
                file_count,
                loaded_count,
                len(records) - loaded_count,
            )
        )
    assert_same_rows(queries.extract_load(spark, sample_dir), expected)


def test_rejected_counts_match_reference_parser(spark, sample_dir, verdicts):
    counts = Counter((v.file_name, v.reason) for v in verdicts if v.reason)
    expected = [(*key, count) for key, count in counts.items()]
    assert_same_rows(queries.csv_rejected_records(spark, sample_dir), expected)


def test_streaming_ingest_matches_reference_parser(spark, sample_dir, verdicts):
    expected = []
    for name in {v.file_name for v in verdicts if v.table == "raw_order_items"}:
        records = [v for v in verdicts if v.file_name == name]
        prices = [v.row["price"] or 0 for v in records if v.row]
        expected.append((name, len(prices), len(records) - len(prices), sum(prices)))
    assert_same_rows(stream_landing_ingest(spark, sample_dir), expected)


def test_empty_archive_loads_no_rows(spark, empty_dir):
    expected = [(table, None, 0, 0, 0) for table in schemas.RAW]
    assert_same_rows(queries.extract_load(spark, empty_dir), expected)
    for query in (
        queries.csv_load_orders,
        queries.csv_rejected_records,
        stream_landing_ingest,
    ):
        assert query(spark, empty_dir).isEmpty()


REJECTED = "rejected"


@pytest.mark.parametrize(
    "table, column, cases",
    [
        (
            "raw_order_items",
            "order_item_id",
            {
                "3.0": 3,
                "-007": -7,
                '"4"': 4,
                "2147483647": 2**31 - 1,
                "NA": None,
                '"nan"': None,
            }
            | dict.fromkeys(
                ["2147483648", "3.5", "3.", "dois", "1e2", "na", '"3\n"'], REJECTED
            ),
        ),
        (
            "raw_order_items",
            "price",
            {
                "10.005": Decimal("10.01"),
                "-10.005": Decimal("-10.01"),
                "0": 0,
                '""': None,
            }
            | {
                "99999999.994": Decimal("99999999.99"),
                "0.00" + "4" + "9" * 50: 0,
                "NULL": None,
            }
            | dict.fromkeys(
                ["99999999.995", '"1,50"', "R$ 5", "1e3", "NaN", "-", "9" * 50],
                REJECTED,
            ),
        ),
        (
            "raw_orders",
            "order_purchase_timestamp",
            {
                "2017-10-15 00:30:00": parse_ts("2017-10-15 00:30"),
                "2020-02-29": parse_ts("2020-02-29"),
            }
            | dict.fromkeys(
                ["2021-02-30 10:00:00", "2021-01-01 24:00:00", "2021-1-1", "pendente"]
            )
            | dict.fromkeys(
                ["2021-01-01T10:00:00", "0000-01-01", "2021", "2021-01-01 23:59:60"]
            ),
        ),
        (
            "raw_orders",
            "order_approved_at",
            {
                "2021-03-04": parse_ts("2021-03-04"),
                "NULL": None,
                "2021-02-30": REJECTED,
                "pendente": REJECTED,
            },
        ),
        (
            "raw_sellers",
            "seller_zip_code_prefix",
            {
                "01037": "01037",
                "NA": "NA",
                " x ": " x ",
                '""': None,
                '""""': '"',
                "a\\": "a\\",
            },
        ),
    ],
    ids=["integer", "money", "lenient time", "strict time", "text"],
)
def test_parses_values_by_column_type(spark, tmp_path, table, column, cases):
    write_landing_file(
        tmp_path, landing.ROUTES[table].replace("*", "1"), "\n".join([column, *cases])
    )
    rows = parse_exports(spark, tmp_path, table).collect()
    assert {
        row.record_text: REJECTED if row.reason else row[column] for row in rows
    } == cases


@pytest.mark.parametrize("whole_file_bytes", [10**6, 0], ids=["whole", "split"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_handles_blank_lines_and_missing_or_extra_fields(
    spark, tmp_path, line_end, whole_file_bytes
):
    header = '\N{BYTE ORDER MARK}review_score,"review_id"'
    lines = [header, "5,a", "", "4", "3,b,", "x,c,d", ",", "x,e"]
    write_landing_file(tmp_path, "order_reviews-1.csv", line_end.join(lines) + line_end)
    parsed_df = parse_exports(
        spark, tmp_path, "raw_order_reviews", whole_file_bytes=whole_file_bytes
    )
    assert_same_rows(
        parsed_df.select(
            "record_text", "review_score", "review_id", "order_id", "reason"
        ),
        [
            ("5,a", 5, "a", None, None),
            ("4", 4, None, None, None),
            ("3,b,", 3, "b", None, "extra_fields"),
            ("x,c,d", None, "c", None, "extra_fields"),
            (",", None, None, None, None),
            ("x,e", None, "e", None, "bad_value"),
        ],
    )


@pytest.mark.parametrize("whole_file_bytes", [10**7, 0], ids=["whole", "split"])
def test_free_text_round_trip(spark, tmp_path, configure, whole_file_bytes):
    configure({"spark.sql.files.maxPartitionBytes": "8000"})
    rng = random.Random(2)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        '\\"',
        " ",
        "\0",
        "NA",
        "😀",
        "é",
        "#",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(1, 12))) for _ in range(1500)]
    texts.append('long "text",\n' * 5000)
    rows = [(text, f"r{i}", text[::-1]) for i, text in enumerate(texts)]
    for name, file_rows in (
        ("order_reviews-1.csv", rows[:700]),
        ("order_reviews-2.csv", rows[700:]),
    ):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            header = ("review_comment_message", "review_id", "review_comment_title")
            csv.writer(file).writerows([header, *file_rows])

    parsed_df = parse_exports(
        spark, tmp_path, "raw_order_reviews", whole_file_bytes=whole_file_bytes
    )
    assert_same_rows(parsed_df.filter(landing.is_accepted()).select(*header), rows)


@pytest.mark.parametrize("whole_file_bytes", [10**6, 0], ids=["whole", "split"])
def test_quote_in_unquoted_field_is_literal(spark, tmp_path, whole_file_bytes):
    write_landing_file(
        tmp_path,
        "sellers-1.csv",
        'seller_id,seller_city\na,d"oeste\nb,lins\nc,d"agua\n',
    )
    parsed_df = parse_exports(
        spark, tmp_path, "raw_sellers", whole_file_bytes=whole_file_bytes
    )
    sellers_df = parsed_df.select("seller_id", "seller_city")
    assert_same_rows(sellers_df, [("a", 'd"oeste'), ("b", "lins"), ("c", 'd"agua')])


def read_and_assert_consistent(spark, folder: Path, bodies: list[str]) -> list:
    """Write CSV files, assert that whole-file, split and gzip reads match, and return the rows."""
    for i, body in enumerate(bodies):
        content = f"seller_id,seller_city\n{body}"
        name = f"sellers-{i}.csv"
        write_landing_file(folder, name, content)
        (folder / f"{name}.gz").write_bytes(gzip.compress(content.encode()))
    read_options = [{}, {"whole_file_bytes": 0}, {"routes": {"raw_sellers": "*.gz"}}]
    whole_file_rows, split_rows, gzip_rows = (
        parse_exports(spark, folder, "raw_sellers", **options)
        .withColumn("file_name", substring_index("file_name", ".", 1))
        .collect()
        for options in read_options
    )
    assert_same_rows(split_rows, whole_file_rows)
    assert_same_rows(gzip_rows, whole_file_rows)
    return whole_file_rows


def test_unbalanced_quotes_do_not_merge_records_in_any_read_mode(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "6000"})
    valid_records = [f"s{n},lins" for n in range(900)]
    longest_record = 'a,"' + "x\n" * MAX_LINE_BREAKS + '"'
    files = [
        ['a,tv de 32"', *valid_records],
        ['a,tv de 32"', *valid_records, 'b,monitor 24"', "c,too,many"],
        ['a,"never closed', *valid_records],
        ['a,"never closed', *valid_records, 'b,"two\nlines"', 'c,"quoted"'],
        [*valid_records, longest_record, '"x\n","\n"'],
        ['a,"', *["x"] * MAX_LINE_BREAKS, 'too far"'],
    ]
    rows = read_and_assert_consistent(
        spark, tmp_path, ["\n".join(records) for records in files]
    )
    expected = [
        (f"sellers-{n}", text) for n, records in enumerate(files) for text in records
    ]
    assert Counter((row.file_name, row.record_text) for row in rows) == Counter(
        expected
    )
    assert [row.record_text for row in rows if row.reason] == ["c,too,many"]


def test_fuzzed_quoting_parses_consistently_across_read_modes(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng = random.Random(3)
    tokens = ['"', '"', '""', ',"', '",', ",", "\n", "\n", "\r\n", "a"]
    bodies = [
        "".join(rng.choices(tokens, k=size)) for size in (0, 3, 9, 30, 3000, 3000)
    ]
    read_and_assert_consistent(spark, tmp_path, [*bodies, '"\n' * 601])


def test_loads_latest_drop_per_table(spark, tmp_path, warehouse, caplog):
    folder = tmp_path / "2030-01-01" / "landing zone"
    write_landing_file(folder, "2022-10-01/orders-1.csv", "order_id\nold\n")
    write_landing_file(
        folder, "2022-10-01/sellers-1.csv", "seller_id\nkept\nbad,surplus\n"
    )
    write_landing_file(folder, "2022-10-01/products-1.csv", "product_id\ngone\n")
    write_landing_file(folder, "2022-11-01/orders-a b+%.csv", "order_id\nnew\nnew\n")
    write_landing_file(folder, "2022-11-01/products-2.csv", "product_id\n")
    full_header = "product_category_name_english,product_category_name"
    write_landing_file(
        folder, "2022-11-01/category_translation-1.csv", f"{full_header}\nbed,cama\n"
    )
    for ignored_name in (
        "sellers-2.csv.tmp",
        "Sellers-2.csv",
        "sellers.csv",
        "orderXitems-1.csv",
    ):
        write_landing_file(folder, f"2022-11-01/{ignored_name}", "seller_id\nignored\n")
    warehouse.table("raw_customers").replace(
        make_df(spark, "raw_customers", [{"customer_id": "c"}])
    )

    with caplog.at_level(logging.WARNING):
        for _ in range(2):
            load.load_raw(LandingFolder(spark, str(folder)), warehouse)

    totals = {name: stats for name, *stats in load.summarize_load(warehouse).collect()}
    assert totals["raw_orders"] == [date(2022, 11, 1), 1, 2, 0]
    assert totals["raw_sellers"] == [date(2022, 10, 1), 1, 1, 1]
    assert totals["raw_products"] == [date(2022, 11, 1), 1, 0, 0]
    assert totals["raw_customers"] == [None, 0, 1, 0]
    assert totals["raw_order_items"] == [None, 0, 0, 0]
    assert "no files for raw_sellers" in caplog.text
    assert "no files for raw_orders" not in caplog.text
    assert "raw_orders lacks or adds columns: order_id" in caplog.text
    assert "raw_category_translation lacks" not in caplog.text
    assert_same_rows(
        warehouse.read("rejected_sellers"),
        [
            (
                date(2022, 10, 1),
                "sellers-1.csv",
                "seller_id",
                "bad,surplus",
                "extra_fields",
            )
        ],
    )


def test_loads_flat_folder_with_custom_routes(spark, tmp_path, warehouse):
    write_landing_file(tmp_path, "flat/shop_sellers_export.csv", "seller_id\ns\n")
    landing_folder = LandingFolder(
        spark, str(tmp_path / "flat"), {"raw_sellers": "*_sellers_*.csv"}
    )
    load.load_raw(landing_folder, warehouse)
    load.load_raw(landing_folder, warehouse, resume=True)
    assert_same_rows(warehouse.read("raw_sellers"), [("s", None, None, None)])
    assert warehouse.table("raw_sellers").version().number == 1


def test_restore_archive_handles_special_file_names_and_multiple_parts(spark, tmp_path):
    name = "sellers-a b+c%20=#[1]/2.csv"
    records = [("seller_id,seller_city", f"s{i},lins") for i in range(200)]
    records += [
        ("seller_city,seller_id", 'x,"two\nlines"'),
        ("seller_city,seller_id", ""),
    ]
    archive = [
        dict(record_id=n, drop_date="2022-10-01", file_name=name)
        | dict(header_line=header, record_text=text)
        for n, (header, text) in enumerate(records)
    ]
    landing.restore_archive(
        make_df(spark, "landing_records", archive),
        str(tmp_path / "out"),
        part_bytes=500,
    )

    restored_df = parse_exports(spark, tmp_path / "out", "raw_sellers")
    expected = [(name, header, text) for header, text in records if text]
    assert_same_rows(
        restored_df.select("file_name", "header_line", "record_text"), expected
    )
    assert len(restored_df.inputFiles()) > 3

    totals_df = queries.extract_load(
        spark, write_tables(tmp_path / "data", landing_records=archive)
    )
    assert totals_df.filter("table_name = 'raw_sellers'").first()[2:] == (2, 201, 0)
