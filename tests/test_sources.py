"""Test reading tables and CSV exports. The malformed records in this module are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
from datetime import datetime
from decimal import Decimal as D
from pathlib import Path

import pytest

from stallwatch import Release, Store
from stallwatch.jobs import queries
from stallwatch.jobs.loading import LOAD_REPORT, QUARANTINE
from stallwatch.scratch import materialize
from stallwatch.sources.csv_exports import Exports
from stallwatch.sources.csv_records import (
    validate_records,
    is_loaded,
    get_rejected_records,
    typed_columns,
)
from stallwatch.sources.schemas import CATEGORY_LOOKUP, SHOP_TABLES
from stallwatch.sources.tables import FILE_FORMATS, read_tables
from stallwatch.streaming.queries import stream_order_files
from tests.shops import write_tables
from tests.support import assert_same_rows, load_with_python, read_sql_rows

LOOKUP_HEADER = "product_category_name,product_category_name_english"


def as_archive(folder: Path, table: str, texts: list[str]) -> str:
    return write_tables(
        folder,
        landing_files=[
            (f"{table}_{n}.csv", table, text) for n, text in enumerate(texts)
        ],
    )


def as_files(folder: Path, table: str, texts: list[str]) -> str:
    folder.mkdir(exist_ok=True)
    for index, text in enumerate(texts):
        (folder / f"{table}_{index}.csv").write_bytes(text.encode())
    return str(folder)


@pytest.fixture(params=[as_archive, as_files])
def parse(request, spark, tmp_path):
    """Return a function that parses CSV exports into loaded rows and rejected (number, reason, text) records."""

    def parse_exports(table: str, *texts: str):
        reader = Exports(spark, request.param(tmp_path, table, texts))
        records = materialize(
            validate_records(reader.records(reader.files())), "records"
        )
        return (
            records.filter(is_loaded()).select(*typed_columns(table)).collect(),
            sorted(
                get_rejected_records(records)
                .select("record_number", "reject_reason", "record_text")
                .collect()
            ),
        )

    return parse_exports


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_tables_round_trip_in_every_format(spark, tiny_dir, tmp_path, file_format):
    for name in ("order_items", "order_reviews"):
        df = read_tables(spark, tiny_dir)[name].replace("", None)
        writer = df.write.options(
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
        writer.save(
            f"{tmp_path}/{name}.{file_format}", file_format, header=True, escape='"'
        )
        assert_same_rows(read_tables(spark, str(tmp_path), file_format)[name], df)


def test_unknown_format_raises(spark):
    with pytest.raises(ValueError, match="xlsx"):
        read_tables(spark, "anywhere", "xlsx")


def generate_random_exports(
    files: int, most_rows: int, also: str = ""
) -> tuple[list[str], list[tuple]]:
    """Return random customer CSV exports with mixed dialects and edge-case characters, and their expected rows."""
    rng = random.Random(1)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\n\n",
        "\\",
        '\\"',
        "#",
        "\t",
        "é",
        "\U0001f600",
        "\ufeff",
    ]
    texts, expected = [], []
    for _ in range(files):
        n_rows = rng.randrange(most_rows)
        rows = [
            [
                "".join(rng.choices([*tokens, *also], k=rng.randrange(5)))
                for _ in range(2)
            ]
            for _ in range(n_rows)
        ]
        eol = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        buffer = io.StringIO(newline="")
        writer = csv.writer(
            buffer, lineterminator=eol * rng.choice([1, 2]), quoting=quoting
        )
        writer.writerows([["customer_id", "customer_state"], *rows])
        texts.append(
            rng.choice(["", "\ufeff", eol])
            + buffer.getvalue().removesuffix(rng.choice(["", eol]))
        )
        expected += [tuple(field or None for field in row) for row in rows]
    return texts, expected


def test_arbitrary_text_round_trips_through_csv(parse):
    texts, expected = generate_random_exports(files=60, most_rows=20)
    loaded, rejected = parse("customers", *texts)
    assert rejected == []
    assert_same_rows(loaded, expected)


@pytest.mark.parametrize("parse", [as_archive], indirect=True)
def test_archive_preserves_nul_characters(parse):
    texts, expected = generate_random_exports(files=60, most_rows=20, also="\0")
    assert_same_rows(parse("customers", *texts)[0], expected)


def test_archive_directory_and_stream_loads_match_at_any_partition_size(
    spark, tmp_path, configure
):
    texts = [
        text.replace("customer_state", "order_status", 1)
        for text in generate_random_exports(files=6, most_rows=100)[0]
    ]
    oversized_field = "line\n" * 500
    texts.append(
        f'order_id,order_approved_at\n5" nails,\n"{oversized_field}",\nshort\nlate,soon\n'
    )
    expected = [
        row for text in texts for row in load_with_python("market_orders", text)[0]
    ]
    rejected = [
        (3, "wrong number of fields", "short"),
        (4, "unreadable order_approved_at", "late,soon"),
    ]
    rejected = [
        ("market_orders_6.csv", "market_orders", *record) for record in rejected
    ]

    for write in (as_archive, as_files):
        in_dir = write(tmp_path / write.__name__, "market_orders", texts)
        out_dir = f"{tmp_path}/{write.__name__}-out"
        queries.load_raw_tables(spark, in_dir, out_dir)
        assert_same_rows(Release(spark, out_dir, "loaded")["market_orders"], expected)
        assert_same_rows(Release(spark, out_dir, "loaded")[QUARANTINE], rejected)
        assert_same_rows(
            stream_order_files(spark, in_dir, out_dir).drop("file_name"), expected
        )
        assert_same_rows(Store(spark, out_dir)[QUARANTINE], rejected)
        configure({"spark.sql.files.maxPartitionBytes": 256})


def test_large_field_with_escaped_quotes_is_not_truncated(parse):
    comment = 'so "late",\n' * 100_000
    escaped = comment.replace('"', '""')
    loaded, _ = parse(
        "order_reviews", f'order_id,review_comment_message\no,"{escaped}"'
    )
    assert loaded == [("o", None, comment, None)]


def test_columns_match_by_exact_name(parse):
    loaded, _ = parse(
        "sellers",
        "extra,seller_zip_code_prefix,Seller_City, seller_state,seller_id\n1,007,x,y,s",
    )
    assert loaded == [("s", "007", None, None)]


def test_rejects_wrong_field_count_but_allows_empty_fields_and_lines(parse):
    text = '\r\ncustomer_id,customer_state\r\n\r\na,\n,\nshort\nlong,AA,\n \n""\n\n'
    loaded, rejected = parse("customers", text)
    assert loaded == [("a", None), (None, None)]
    assert [(number, record) for number, _, record in rejected] == [
        (3, "short"),
        (4, "long,AA,"),
        (5, " "),
        (6, '""'),
    ]


def test_unescaped_quote_does_not_corrupt_subsequent_records(parse):
    cities = ['pier 5"' if n == 10 else "town" for n in range(1_000)]
    loaded, rejected = parse(
        "sellers", "seller_id,seller_city\n" + "".join(f"s,{city}\n" for city in cities)
    )
    assert ([row.seller_city for row in loaded], rejected) == (cities, [])


@pytest.mark.parametrize(
    ("column", "readable", "unreadable"),
    [
        (
            "order_item_id",
            {"7": 7, "007": 7, "-1": -1, "2147483647": 2**31 - 1},
            ["2147483648", "1.5", " 1", "1\n", "1e2", "4 x", "n/a", "-", "٣"],
        ),
        (
            "price",
            {
                "12": D(12),
                "12.5": D("12.5"),
                ".5": D("0.5"),
                "1.500": D("1.5"),
                "9999999999.99": D("9999999999.99"),
            },
            ["12,50", "10000000000", "1.005", "1e2", "NaN", ".", "1 ", "1.2.3"],
        ),
        (
            "shipping_limit_date",
            {
                "2016-02-29 23:59:59": datetime(2016, 2, 29, 23, 59, 59),
                "2017-10-15 00:00:00": datetime(2017, 10, 15),
            },
            [
                "2018-02-30 10:15:00",
                "2018-03-01",
                "2018-3-1 01:02:03",
                "2018-03-01T01:02:03",
                "2018-03-01 24:00:00",
                "2018-03-01 23:59:60",
                "2018-03-01 01:02:03.5",
                "0000-01-01 00:00:00",
            ],
        ),
    ],
)
def test_rejects_malformed_and_out_of_range_values(parse, column, readable, unreadable):
    loaded, rejected = parse(
        "order_items",
        "\n".join([column, *(f'"{v}"' for v in [*readable, *unreadable])]),
    )
    assert [row[column] for row in loaded] == list(readable.values())
    assert [(reason, raw.strip('"')) for _, reason, raw in rejected] == [
        (f"unreadable {column}", v) for v in unreadable
    ]


def test_load_matches_python_csv_reader_and_is_idempotent(spark, sample_dir, tmp_path):
    expected_tables = {name: [] for name in SHOP_TABLES}
    expected_report = []
    for file_name, table, text in read_sql_rows(sample_dir, "landing_files"):
        if table in expected_tables:
            rows, rejected_count = load_with_python(table, text)
            expected_tables[table] += rows
            expected_report.append(
                (
                    file_name,
                    table,
                    len(rows),
                    rejected_count,
                    sum(row.count(None) for row in rows),
                )
            )

    for _ in range(2):
        assert_same_rows(
            queries.load_raw_tables(spark, sample_dir, str(tmp_path)), expected_report
        )
    loaded = Release(spark, tmp_path, "loaded")
    for name, rows in expected_tables.items():
        assert loaded[name].schema == SHOP_TABLES[name]
        assert_same_rows(loaded[name], rows)
    assert_same_rows(
        loaded[QUARANTINE].groupBy("file_name").count(),
        [(r[0], r[3]) for r in expected_report if r[3]],
    )


def test_load_report_includes_files_without_records(spark, tmp_path):
    files = [
        ("blank.csv", "sellers", ""),
        ("mark.csv", "sellers", "\ufeff\n"),
        ("head.csv", "sellers", "seller_id\n"),
    ]
    report = queries.load_raw_tables(spark, write_tables(tmp_path, landing_files=files))
    assert_same_rows(report, [(name, "sellers", 0, 0, 0) for name, _, _ in files])


def test_files_are_routed_to_tables_by_path_prefix(spark, tmp_path):
    in_dir = tmp_path / "in box+1"
    (in_dir / "customers").mkdir(parents=True)
    (in_dir / "customers" / "são paulo.csv").write_text(
        "\ufeffcustomer_id,customer_state\r\nc1,AA", encoding="utf-8"
    )
    (in_dir / "customers_[2].csv.gz").write_bytes(
        gzip.compress(b"customer_state,customer_id\nBB,c2\n")
    )
    (in_dir / "readme.txt").write_text("not an export")
    (in_dir / "weather.csv").write_text("day\nmonday\n")

    queries.load_raw_tables(spark, str(in_dir), str(tmp_path / "out"))
    loaded = Release(spark, tmp_path / "out", "loaded")
    assert_same_rows(loaded["customers"], [("c1", "AA"), ("c2", "BB")])
    assert_same_rows(
        loaded[LOAD_REPORT].select("file_name", "loaded_rows", "rejected_rows"),
        [
            ("customers/são paulo.csv", 1, 0),
            ("customers_[2].csv.gz", 1, 0),
            ("weather.csv", 0, 1),
        ],
    )


def test_category_lookup_requires_exact_header(spark, tmp_path):
    texts = {
        "good.csv": f"\ufeff{LOOKUP_HEADER}\r\n Casa ,home\r\nsem_nome,\r\nshort\r\nlivros,books\r\nlivros,books",
        "swapped.csv": "product_category_name_english,product_category_name\ngames,jogos\n",
        "wide.csv": f"{LOOKUP_HEADER},extra\n",
    }
    in_dir = write_tables(
        tmp_path / "in",
        landing_files=[(name, CATEGORY_LOOKUP, t) for name, t in texts.items()],
    )
    assert_same_rows(
        queries.load_category_lookup(spark, in_dir, str(tmp_path / "out")),
        [
            (" Casa ", "home"),
            ("sem_nome", None),
            ("livros", "books"),
            ("livros", "books"),
        ],
    )
    assert_same_rows(
        Release(spark, tmp_path / "out", "lookup")[QUARANTINE].select(
            "file_name", "record_number", "reject_reason"
        ),
        [
            ("good.csv", 3, "wrong number of fields"),
            ("swapped.csv", 0, "wrong header"),
            ("swapped.csv", 1, "wrong header"),
            ("wide.csv", 0, "wrong header"),
        ],
    )
