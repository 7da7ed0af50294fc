"""Synthetic shop datasets for tests, written as directories of Parquet tables."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stallwatch.sources.schemas import INPUT_TABLES


def write_tables(data_dir: Path, **rows: list[tuple]) -> str:
    """Write each input table as a directory with one Parquet file. Tables not given in ``rows`` are empty."""
    for name in INPUT_TABLES:
        _write_file(
            Path(data_dir, f"{name}.parquet", "part-0.parquet"),
            name,
            rows.pop(name, []),
        )
    assert not rows, f"no such tables: {list(rows)}"
    return str(data_dir)


def add_files(data_dir: Path | str, **rows: list[tuple]) -> None:
    """Append the given rows to each named table as a new Parquet file."""
    for name, new_rows in rows.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        _write_file(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet", name, new_rows
        )


def _write_file(path: Path, table: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(INPUT_TABLES[table].names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(INPUT_TABLES[table])), path
    )


def at(text: str | None) -> datetime | None:
    """Parse a string such as '03-01' or '03-01 14:30' as a timestamp in 2018."""
    return text and datetime.fromisoformat(f"2018-{text}")


def to_money(amount: object) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def order(
    order_id,
    bought="01-01",
    delivered="01-05",
    promised="01-10",
    status="delivered",
    customer=None,
) -> tuple:
    return (
        order_id,
        customer,
        status,
        at(bought),
        None,
        None,
        at(delivered),
        at(promised),
    )


def line(order_id, seller, price=10, freight=None, product=None) -> tuple:
    return order_id, 1, product, seller, None, to_money(price), to_money(freight)


def review(order_id, score, answered_at=None) -> tuple:
    return order_id, score, None, at(answered_at)


def update(update_id: int, updated_at: str, order_row: tuple) -> tuple:
    return update_id, at(updated_at), *order_row


def generate_edge_case_shop(
    seed: int = 1, num_orders: int = 1_200
) -> dict[str, list[tuple]]:
    """Generate a shop dataset with edge cases and data quality issues.

    Includes frequent nulls in nullable columns, duplicate rows, orphaned foreign keys, tied prices and out-of-order
    timestamps. Some IDs and names are empty or differ only in case, whitespace or accents. The data is skewed
    towards one seller, one customer and one product.
    """
    rng = random.Random(seed)

    def maybe_null(value, null_rate=0.05):
        return None if rng.random() < null_rate else value

    def pick_skewed(values):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    sellers = [
        "big",
        "Big",
        "big ",
        "",
        "é",
        "ｚ",
        "\U0001f600",
        *(f"s{n}" for n in range(25)),
    ]
    new_sellers = [f"new{n}" for n in range(40)]
    products = [f"p{n}" for n in range(150)]
    customers = ["regular", "", *(f"c{n}" for n in range(400))]
    categories = [
        "livros",
        "Livros",
        " livros",
        "jogos",
        "música",
        "Unknown",
        "",
        " ",
        "\t",
        "casa",
        None,
    ]
    late_rates = {
        seller: rng.choice([0.0, 0.1, 0.2, 0.3, 0.6])
        for seller in sellers + new_sellers
    } | {"big": 0.22}
    scores = {
        seller: rng.choice([[1, 2, 4], [3, 3, 4], [4, 5], [5], [None]])
        for seller in late_rates
    } | {"big": [3, 5]}

    def make_order_row(order_id, seller):
        day_offset = rng.choice([*range(90), *range(125, 360)])
        bought = datetime(2017, 9, 1) + timedelta(
            days=day_offset, hours=rng.choice([0, 23])
        )
        promised = bought.replace(hour=0) + timedelta(days=rng.choice([5, 10]))
        delay = (
            rng.choice([1, 2, 30])
            if rng.random() < late_rates[seller]
            else rng.choice([0, 0, -1, -3, -12])
        )
        delivered = promised + timedelta(days=delay, hours=rng.choice([0, 0, 23]))
        status = rng.choice(
            ["delivered"] * 25
            + ["canceled", "canceled", "cancelled", "Delivered", "delivered ", None]
        )
        step_times = [
            bought + timedelta(hours=rng.choice([-1, 0, 30, 60])) for _ in range(2)
        ]
        return (
            order_id,
            maybe_null(pick_skewed(customers)),
            status,
            *map(maybe_null, [bought, *step_times, delivered, promised]),
        )

    tables = {
        name: []
        for name in (
            "market_orders",
            "order_items",
            "order_reviews",
            "order_payments",
            "order_updates",
        )
    }
    for order_number in range(num_orders):
        order_id = f"o{order_number}" if order_number else ""
        seller = (
            rng.choice(new_sellers) if rng.random() < 0.06 else pick_skewed(sellers)
        )
        order_row = make_order_row(order_id, seller)
        purchased_at = order_row[3] or datetime(2018, 1, 1)
        if rng.random() < 0.97:
            tables["market_orders"].append(order_row)
        for position in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 2, 3, 6])):
            item_seller = seller if rng.random() < 0.8 else rng.choice(sellers)
            product = (
                f"only-{item_seller}"
                if item_seller in new_sellers or rng.random() < 0.2
                else pick_skewed(products)
            )
            price = to_money(rng.choice([0, 10, 10, 20, "0.35"]))
            freight = to_money(rng.choice([0, 0, "0.15"]))
            item_row = (
                order_id,
                position,
                maybe_null(product),
                item_seller,
                maybe_null(purchased_at + timedelta(1)),
                maybe_null(price),
                maybe_null(freight),
            )
            tables["order_items"] += [item_row] * rng.choice([1, 1, 1, 2])
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            answered_at = maybe_null(
                (order_row[7] or purchased_at)
                + timedelta(days=rng.choice([-2, 0, 3, 30, 31, 100]))
            )
            review_row = (
                maybe_null(order_id),
                maybe_null(rng.choice(scores[seller])),
                None,
                answered_at,
            )
            tables["order_reviews"] += [review_row] * rng.choice([1, 1, 2])
        for position in range(rng.choice([0, 1, 1, 2])):
            tables["order_payments"].append(
                (
                    maybe_null(order_id),
                    position,
                    "card",
                    maybe_null(to_money(rng.choice([0, 10, 20]))),
                )
            )
        for _ in range(rng.choice([0, 0, 0, 0, 1, 4])):
            updated_at = datetime(2018, 12, rng.randint(1, 3))
            update_row = (
                len(tables["order_updates"]),
                updated_at,
                *make_order_row(order_id, seller),
            )
            tables["order_updates"] += [update_row] * rng.choice([1, 1, 2])

    states = ["AA", "aa", "BB", "", None]
    translations = [
        ("livros", "books"),
        ("jogos", "books"),
        ("música", None),
        ("casa", "home"),
        ("unused", "spare"),
    ]
    return tables | {
        "products": [(product, rng.choice(categories)) for product in products[:-10]],
        "product_category_translation": translations,
        "sellers": [
            (seller, maybe_null("00123"), maybe_null(" Vila "), pick_skewed(states))
            for seller in [*sellers[:-3], "idle"]
        ],
        "customers": [(customer, pick_skewed(states)) for customer in customers[:-30]],
    }
