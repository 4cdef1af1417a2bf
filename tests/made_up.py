"""Synthetic feeds for tests. Invalid values are intentional."""

from __future__ import annotations

import csv
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marketmill.sources import feeds
from marketmill.sources.csv import csv_name
from marketmill.sources.feeds import Feed

Rows = list[dict]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
}
INVALID_TIMESTAMPS = (
    "pending",
    "0000-00-00 00:00:00",
    "2023-02-30 10:00:00",
    "2023-01-05 24:00:00",
    "2023-01-05 10:00:60",
    "2023-01-05",
    "2023-1-5 10:00:00",
    "2023-01-05T10:00:00",
    "2023-01-05 10:00:00.5",
    " 2023-01-05 10:00:00",
    "2023-01-05 10:00:00\n",
    "27/08/2022 14:05",
)


def write_parquet(path: Path, feed: Feed, rows: Iterable[dict]) -> None:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in feed.column_types.items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_feeds(feed_dir: Path, rows: Mapping[Feed, Rows]) -> str:
    """Write all nine feeds as Parquet; missing feeds are empty and missing columns are null."""
    for feed in feeds.FEEDS:
        write_parquet(feed_dir / feeds.parquet_name(feed), feed, rows.get(feed, []))
    return str(feed_dir)


def write_csv_feeds(feed_dir: Path, rows: Mapping[Feed, Rows]) -> str:
    """Write all nine feeds as CSV files, without Spark."""
    feed_dir.mkdir(parents=True, exist_ok=True)
    for feed in feeds.FEEDS:
        with open(feed_dir / csv_name(feed), "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, sorted(feed.declared), lineterminator="\n")
            writer.writeheader()
            writer.writerows(rows.get(feed, []))
    return str(feed_dir)


def table(header: str, *rows: tuple) -> Rows:
    """Build row dicts from tuples and a header of space-separated column names."""
    return [dict(zip(header.split(), row, strict=True)) for row in rows]


def worked_example() -> dict[Feed, Rows]:
    """Return an eight-order dataset, small enough to verify every report by hand."""
    duplicate_order = (
        "o1",
        "c1",
        "delivered",
        "01-07 23:59:59",
        "01-08 01:00:00",
        "01-09 11:59:59",
    )
    orders = [
        duplicate_order,
        duplicate_order,
        ("o2", "c2", "delivered", "03-05 00:00:00", "03-05 01:00:00", "03-15 00:00:00"),
        ("o3", "c3", "canceled", "03-06 10:00:00", "03-06 11:00:00", None),
        ("o4", "c4", "canceled", "01-08 00:00:00", None, None),
        ("o5", "c5", "delivered", "06-03 08:00:00", "06-03 09:00:00", "06-05 08:00:00"),
        ("o6", "c6", None, "02-01 12:00:00", "02-01 13:00:00", None),
        ("o7", "c7", "delivered", "05-01 09:00:00", "05-01 10:00:00", "05-04 09:00:00"),
        ("o8", "c9", "delivered", "not-a-date", None, None),
    ]
    items = [
        ("o1", 1, "p1", "s1", "10.00", "0.02"),
        ("o1", 2, "p1", "s1", "10.00", "0.02"),
        ("o1", 3, "p2", "s2", "30.00", "5.00"),
        ("o2", 1, "p1", "s1", "25.00", "5.06"),
        ("o3", 1, "p2", "s2", "60.00", "10.00"),
        ("o5", 1, "p3", "s1", "100.00", "0.00"),
        ("o6", 1, "p4", "s2", "8.00", "2.00"),
        ("o7", 1, "p9", "s2", "190.00", "10.00"),
        ("o8", 1, "p2", "s2", "5.00", "0.00"),
    ]
    return {
        feeds.ORDERS: table(
            "order_id customer_id order_status "
            "order_purchase_timestamp order_approved_at order_delivered_customer_date",
            *((*row[:3], *(ts and f"2018-{ts}" for ts in row[3:])) for row in orders),
        ),
        feeds.CUSTOMERS: table(
            "customer_id customer_unique_id customer_city customer_state",
            ("c1", "u1", "sao paulo", "SP"),
            ("c2", "u1", "campinas", "SP"),
            ("c3", "u2", "niteroi", "RJ"),
            ("c4", "u3", "niteroi", "RJ"),
            ("c5", "u4", None, None),
            ("c6", "u5", "curitiba", "PR"),
            ("c7", "u6", "curitiba", "PR"),
        ),
        feeds.ITEMS: table(
            "order_id order_item_id product_id seller_id price freight_value",
            *((*row[:4], *map(Decimal, row[4:])) for row in items),
        ),
        feeds.PRODUCTS: table(
            "product_id product_category_name",
            ("p1", "beleza"),
            ("p2", "cama"),
            ("p3", None),
            ("p4", "sem_traducao"),
        ),
        feeds.TRANSLATIONS: table(
            "product_category_name product_category_name_english",
            ("beleza", "beauty"),
            ("cama", "bedding"),
        ),
        feeds.PAYMENTS: table(
            "order_id payment_sequence payment_installments payment_value",
            ("o1", 1, 3, Decimal("27.52")),
            ("o1", 2, 3, Decimal("27.52")),
            ("o2", 1, 10, Decimal("30.06")),
        ),
        feeds.REVIEWS: table(
            "review_id order_id review_score review_comment_message",
            ("r1", "o1", 5, 'said "great", twice\non two lines'),
            ("r2", "o1", 4, None),
            ("r3", "o2", 1, "late"),
            ("r4", "o5", 3, None),
        ),
    }


def generate_dirty_feeds(seed: int = 1, order_count: int = 900) -> dict[Feed, Rows]:
    """Generate random feeds with nulls, duplicate rows and keys, orphaned records and hot keys."""
    rng = random.Random(seed)

    def random_key(prefix: str, count: int) -> str:
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(count)}"

    def random_amount(max_cents: int) -> Decimal:
        return (
            Decimal(rng.choice([0, 500, 500, -250, *rng.sample(range(max_cents), 6)]))
            / 100
        )

    def random_timestamp(start: datetime, min_days: float, max_days: float) -> str:
        ts = start + timedelta(days=rng.uniform(min_days, max_days))
        return rng.choice(INVALID_TIMESTAMPS) if rng.random() < 0.03 else f"{ts:%F %T}"

    def random_zip_prefix() -> str:
        return random_key("0", 25)

    def random_city() -> str:
        return rng.choice(["vila", "vila", "vila", "VILA", "vila ", "são d'ouro, sul"])

    def random_state() -> str:
        return rng.choice(["AA", "AA", "AA", "aa", "BB"])

    def random_order_id() -> str:
        return f"o{rng.randrange(order_count + 20)}"

    categories = [
        "kites",
        "Kites",
        "maps/globes",
        "maps globes",
        'café, "fine"',
        "unknown",
        "kites",
    ]
    statuses = [*["delivered"] * 6, "canceled", "canceled", "Canceled", "canceled "]
    start_date = datetime(2022, 8, 20)
    days = [
        start_date + timedelta(days=day) for day in range(520) if not 100 < day < 290
    ]
    rows = {feed: [] for feed in feeds.FEEDS}
    rows[feeds.TRANSLATIONS] = [
        (f"cat{n}", name) for n, name in enumerate(categories)
    ] + [(None, "😀")]
    for i in range(order_count):
        day, order_id, customer_id = rng.choice(days), f"o{i}", f"c{i}"
        timestamps = [
            random_timestamp(day, *span)
            for span in ((0, 1), (0.9, 2), (1, 4), (0, 25), (10, 20))
        ]
        rows[feeds.ORDERS].append(
            (order_id, customer_id, rng.choice(statuses), *timestamps)
        )
        rows[feeds.CUSTOMERS].append(
            (
                customer_id,
                random_key("u", 500),
                random_zip_prefix(),
                random_city(),
                random_state(),
            )
        )
        rows[feeds.PAYMENTS].append(
            (random_order_id(), 1, "card", rng.randrange(12), random_amount(30_000))
        )
        message = rng.choice([None, " ", 'a "b",\r\nc\\', "ótimo"])
        review_fields = (
            rng.randrange(6),
            "title",
            message,
            random_timestamp(day, 5, 9),
            random_timestamp(day, 9, 60),
        )
        rows[feeds.REVIEWS].append((f"r{i}", random_order_id(), *review_fields))
        coordinates = (
            rng.choice([0.0, 95.0, *[rng.uniform(-30, 5)] * 5]),
            rng.uniform(-190, -20),
        )
        rows[feeds.GEOLOCATION].append(
            (random_key("0", 23), *coordinates, random_city(), random_state())
        )
        for item_number in (1, 2, 3):
            parent_order_id = "o7" if rng.random() < 0.1 else random_order_id()
            item_fields = (
                random_key("p", 64),
                random_key("s", 16),
                random_timestamp(day, 1, 5),
                random_amount(20_000),
                random_amount(3_000),
            )
            rows[feeds.ITEMS].append((parent_order_id, item_number, *item_fields))
    for i in range(60):
        measures = (float(rng.randrange(3)) for _ in feeds.PRODUCT_MEASURES)
        rows[feeds.PRODUCTS].append((f"p{i}", f"cat{i % 8}", *measures))
    rows[feeds.SELLERS] = [
        (f"s{i}", random_zip_prefix(), random_city(), random_state()) for i in range(15)
    ]
    return {
        feed: _corrupt_rows(rng, table(" ".join(feed.declared), *rows[feed]))
        for feed in rows
    }


def _corrupt_rows(rng: random.Random, rows: Rows) -> Rows:
    with_nulls = [
        {name: None if rng.random() < 0.03 else v for name, v in row.items()}
        for row in rows
    ]
    duplicates = rng.choices(with_nulls, k=len(rows) // 10 + 1)
    key = next(iter(rows[0]))
    key_conflicts = [{**rng.choice(rows), key: row[key]} for row in rows[1::25]]
    corrupted = with_nulls + duplicates + key_conflicts
    rng.shuffle(corrupted)
    return corrupted
