"""Small shop datasets for tests. All names, addresses and malformed records are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tillwise.sources.schemas import BASE_TABLES


def worked_example_tables():
    """Return a dataset small enough to verify by hand, where each row exercises one business rule."""
    customers = [
        (1, "Norland", "Premium", 30),  # buys twice
        (2, "Norland", "Regular", 45),  # last bought exactly 180 days ago
        (
            3,
            "Westmark",
            "Regular",
            18,
        ),  # last bought 181 days ago; ties with customer 2 on spend
        (4, "Eastvale", "At-Risk", 64),  # has no completed orders
        (5, "Isleby", "Occasional", 27),  # has no orders
        (6, "Southam", "Occasional", 52),  # only order has a differently cased status
    ]
    products = [
        (1, "Monitor", "Electronics", Decimal("500.00"), Decimal("300.00"), 10),
        (
            2,
            "Atlas",
            "Books",
            Decimal("20.05"),
            Decimal("10.00"),
            100,
        ),  # produces a mean on a half-cent boundary
        (
            3,
            "Gloves",
            "Clothing",
            Decimal("16.00"),
            Decimal("11.00"),
            50,
        ),  # has a margin of exactly 31.25%
        (4, "Shelf", "Home", Decimal("40.00"), Decimal("20.00"), 25),  # never sells
    ]
    orders = [
        (101, 1, date(2023, 12, 31), "completed", "Norland"),
        (
            102,
            1,
            date(2024, 2, 14),
            "completed",
            "Westmark",
        ),  # follows a month without sales
        (103, 2, date(2024, 7, 4), "completed", "Norland"),
        (104, 3, date(2024, 7, 3), "completed", "Eastvale"),
        (105, 4, date(2024, 11, 1), "returned", "Eastvale"),
        (106, 4, date(2024, 11, 2), "cancelled", "Eastvale"),
        (107, 6, date(2024, 12, 30), "Completed", "Isleby"),
        (108, 1, date(2024, 10, 10), "completed", "Norland"),  # has no line items
    ]
    line_items = [(101, 1, 1), (101, 2, 2), (102, 3, 3), (103, 2, 1), (103, 3, 1)]
    line_items += [(104, 2, 1), (104, 3, 1), (105, 1, 1), (106, 2, 1), (107, 1, 2)]
    prices = {product[0]: product[3] for product in products}
    return {
        "customers": [
            (
                key,
                f"Customer {key}",
                f"c{key}@example.com",
                country,
                segment,
                date(2023, 1, key),
                age,
            )
            for key, country, segment, age in customers
        ],
        "products": products,
        "orders": orders,
        "order_items": [
            (
                item_id,
                order_id,
                product_id,
                quantity,
                prices[product_id],
                quantity * prices[product_id],
            )
            for item_id, (order_id, product_id, quantity) in enumerate(
                line_items, start=1
            )
        ],
    }


NAMES = [
    "Ada",
    " padded ",
    'say "hi"',
    "a,b",
    "back\\slash",
    "two\nlines",
    "cr\rlf\r\n",
    "",
    "Zoë 🛒",
    "long " * 900,
]
COUNTRIES = [
    "Norland",
    "Norland",
    "norland",
    " Norland",
    "Éire",
    "ÉIRE",
    "",
    " ",
    "ｗide",
    "🏝",
]
SEGMENTS = ["Gold", "Gold", "Silver", "gold ", ""]
CATEGORIES = ["Toys", "Toys", "toys", "Tools, Big", "Café"]
ORDER_STATUSES = ["completed"] * 12 + ["Completed", "COMPLETED", " completed"]
ORDER_STATUSES += ["returned", "Returned", "cancelled", "pending", ""]
BOUNDARY_DATES = [
    "2022-06-15",
    "2022-12-31",
    "2023-01-01",
    "2024-02-29",
    "2024-07-03",
    "2024-07-04",
    "2024-10-02",
]
BOUNDARY_DATES += ["2024-10-03", "2024-12-31", "2025-01-01", "1999-12-31", "2999-01-01"]
DELAYS = [timedelta(0)] * 4 + [
    timedelta(minutes=-5),
    timedelta(hours=1),
    timedelta(hours=1, microseconds=1),
]
DELAYS += [
    timedelta(days=3),
    timedelta(hours=168),
    timedelta(hours=168, microseconds=1),
    timedelta(days=20),
]

MALFORMED_RECORDS = {
    "customers": [
        '1,"open,,,,,',
        '2,a"b,,,,,',
        "3,x,,,,2023-02-30,",
        "4,x,,,,,1.0",
        ",x,,,,,",
        "5,x",
    ],
    "products": [
        "1,x,y,1.234,1,1",
        "2,x,y,1.,1,1",
        "3,x,y,10000000000000000,1,1",
        "4,x,y,1,1,1,extra",
    ],
    "orders": [
        "1,2,0000-01-01,x,y",
        "2, 2,,x,y",
        '"",2,,x,y',
        '3,"2"x,,x,y',
        "4,2,,two\nlines,y",
        " ",
    ],
    "order_items": [
        "9223372036854775808,1,1,1,1,1",
        "+1,1,1,1,1,1",
        "1,١,1,1,1,1",
        "1,1,1,1,1e2,1",
        '1,"1\n",1,1,1,1',
    ],
}


def csv_record(values):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def to_csv_lines(tables, extra=None):
    """Serialize each base table as raw CSV lines in two files, with headers, blank lines and any ``extra`` records."""
    lines = []
    for dataset, schema in BASE_TABLES.items():
        header = ",".join(schema.names)
        records = [
            header,
            header,
            "",
            *map(csv_record, tables[dataset]),
            *(extra or {}).get(dataset, []),
        ]
        lines += [
            (dataset, f"{dataset}-{index % 2}.csv", record)
            for index, record in enumerate(records)
        ]
    return [
        (line_id, *line)
        for line_id, line in enumerate(
            [*lines, ("Orders", "other.csv", "not a known dataset")]
        )
    ]


def with_duplicate_ids(tables, seed=3):
    """Add exact duplicate records and records with conflicting primary keys."""
    rng = random.Random(seed)
    result = dict(tables)
    for table in ("customers", "products", "orders"):
        records = tables[table]
        key_conflicts = [
            (rng.choice(records)[0], *record[1:])
            for record in rng.sample(records, len(records) // 6)
        ]
        result[table] = records + rng.sample(records, len(records) // 6) + key_conflicts
    return result


def generate_edge_case_tables(seed=1):
    """Generate random tables with nulls, ties, duplicates, orphaned foreign keys and a hot key in a third of rows."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def pick(values):
        return maybe_null(rng.choice(values))

    def skewed_key(count):
        return 1 if rng.random() < 1 / 3 else rng.randint(1, count + count // 10)

    def random_amount():
        return maybe_null(
            Decimal(rng.choice([0, 5, 1000, 1000, -350, rng.randint(1, 50_000)])) / 100
        )

    def random_date():
        uniform_date = date(2023, 1, 1) + timedelta(rng.randrange(731))
        return maybe_null(
            date.fromisoformat(rng.choice(BOUNDARY_DATES))
            if rng.random() < 0.2
            else uniform_date
        )

    def random_timestamps():
        """Return low-cardinality event and arrival times, some in the daylight saving gap and some around midnight."""
        start = rng.choice(
            [
                datetime(2025, 1, 1, 23),
                datetime(2025, 2, 12, 23),
                datetime(2025, 3, 9, 1),
            ]
        )
        event_time = start + timedelta(
            minutes=30 * rng.randrange(6), microseconds=rng.choice([0, 0, 0, 1])
        )
        return event_time, event_time + rng.choice(DELAYS)

    def make_customer(customer_id):
        email = pick(
            [
                "none",
                "",
                "hot@example.com",
                " HOT@example.com",
                f"u{rng.randrange(40)}@example.com",
            ]
        )
        return (
            customer_id,
            pick(NAMES),
            email,
            pick(COUNTRIES),
            pick(SEGMENTS),
            random_date(),
            pick([-1, 0, 9, 37, 40, 124]),
        )

    def make_order(order_id):
        return (
            order_id,
            maybe_null(skewed_key(80)),
            random_date(),
            pick(ORDER_STATUSES),
            pick(COUNTRIES),
        )

    def make_item(item_id, order_id, product_id):
        return (
            item_id,
            order_id,
            product_id,
            pick([1, 1, 2, 3, 0, -1]),
            random_amount(),
            random_amount(),
        )

    def with_duplicates(records):
        return rng.sample(
            records + rng.choices(records, k=20) + records[:1] * 30, len(records) + 50
        )

    orders = [
        (i, 1, random_date(), "completed", "Norland") if i <= 4 else make_order(i)
        for i in range(1, 301)
    ]
    order_product_pairs = [
        (maybe_null(skewed_key(300)), maybe_null(skewed_key(60))) for _ in range(1100)
    ]
    order_product_pairs += [
        (order_id, product_id)
        for order_id in (2, 3, 4)
        for product_id in rng.sample(range(1, 66), 36)
    ]
    order_product_pairs += [
        (order_id, product_id)
        for order_id in range(10, 24)
        for product_id in (5, 6, 7, 8, 9)
    ]
    tables = {
        "customers": [make_customer(customer_id) for customer_id in range(1, 81)],
        "products": [
            (
                product_id,
                pick(NAMES),
                pick(CATEGORIES),
                random_amount(),
                random_amount(),
                pick([-3, 0, 7, 500]),
            )
            for product_id in [*range(1, 61), 900, 901]
        ],
        "orders": orders,
        "order_items": with_duplicates(
            [make_item(i, *pair) for i, pair in enumerate(order_product_pairs)]
        ),
        "order_updates": with_duplicates(
            [
                (i, *make_order(skewed_key(310)), *random_timestamps())
                for i in range(300)
            ]
        ),
        "order_item_feed": with_duplicates(
            [
                (
                    *make_item(
                        i, maybe_null(skewed_key(310)), maybe_null(skewed_key(60))
                    ),
                    *random_timestamps(),
                )
                for i in range(1000, 1600, 2)
            ]
        ),
        "customer_updates": with_duplicates(
            [
                (i, *make_customer(skewed_key(80)), *random_timestamps())
                for i in range(200)
            ]
        ),
    }
    return tables | {
        "csv_lines": to_csv_lines(with_duplicate_ids(tables), MALFORMED_RECORDS)
    }
