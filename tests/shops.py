"""Small test datasets. All customers, products and corrupted values are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta

NAN = float("nan")


def make_customer(customer_id, age):
    return customer_id, None, None, "ACTIVE", None, age


def make_article(
    article_id, name, product_type="Top", colour="Black", index_group="Ladieswear"
):
    return article_id, name, product_type, "Garment", colour, index_group, None


def make_purchase(day, customer_id, article_id, price=0.05, channel=2):
    return date.fromisoformat(day), customer_id, article_id, price, channel


def zero_pad_id(number):
    return f"{number:010}"


# Small enough to compute every feature, recommendation list and score by hand.
SMALL_SHOP = {
    "customers": [
        make_customer(f"u{number}", age)
        for number, age in enumerate([25, 22, 40, None, 121, 24, 61], 1)
    ],
    "articles": [
        make_article(str(number), name)
        for number, name in enumerate([" Tee ", "TEE", "Jeans", "Coat", None, "Hat"], 1)
    ],
    "purchases": [
        make_purchase("2020-06-16", "u3", "5", 0.05, 1),
        make_purchase("2020-06-17", "u3", "4", 0.20, 2),
        make_purchase("2020-09-01", "u1", "1", 0.01, 2),
        make_purchase("2020-09-01", "u1", "1", 0.01, 2),
        make_purchase("2020-09-02", "u2", "1", 0.01, 1),
        make_purchase("2020-09-02", "u2", "2", 0.01, 2),
        make_purchase("2020-09-05", "u6", "1", 0.00, 1),
        make_purchase("2020-09-05", "u1", "9", 0.03, 1),
        make_purchase("2020-09-05", "u9", "1", 0.01, 1),
        make_purchase("2020-09-10", "u3", "3", 0.05, 2),
        make_purchase("2020-09-12", "u4", "4", 0.20, 2),
        make_purchase("2020-09-15", "u1", "3", 0.04, 1),
        make_purchase("2020-09-16", "u1", "4", 0.20, 2),
        make_purchase("2020-09-16", "u1", "4", 0.20, 2),
        make_purchase("2020-09-18", "u2", "3", 0.04, 2),
        make_purchase("2020-09-20", "u4", "3", 0.04, 1),
        make_purchase("2020-09-22", "u5", "5", 0.05, 2),
    ],
}

# Only two days of sales: the training set is empty, all ages are missing and all prices are equal.
NEW_SHOP = {
    "customers": [make_customer("u1", None), make_customer("u2", NAN)],
    "articles": [make_article("1", "Tee"), make_article("2", "Coat")],
    "purchases": [
        make_purchase("2024-01-01", "u1", "2", 0.1),
        make_purchase("2024-01-02", "u1", "1", 0.1),
    ],
    "ranked_lists": [("u1", "stylist", 1, None)],
}


def generate_dirty_shop(seed=7):
    """Generate all input tables with every expected data quality issue and a few hot keys."""
    choice = random.Random(seed).choice
    ages = [
        None,
        NAN,
        -1,
        0,
        17,
        25,
        25.5,
        26,
        33,
        40,
        41,
        60.5,
        61,
        100,
        101,
        120,
        121,
        151,
    ]
    flags = [None, NAN, 1.0]
    labels = [None, "ACTIVE", "active ", ""]
    customers = [
        (
            f"c{n}",
            choice(flags),
            choice(flags),
            choice(labels),
            choice(labels),
            choice(ages),
        )
        for n in range(60)
    ]

    def sample_text(*values):
        value = choice(values)
        padded = f"\N{NO-BREAK SPACE}\t{value}\N{IDEOGRAPHIC SPACE}\r\n"
        return choice([value] * 6 + [value.upper(), padded, None, " "])

    article_numbers = [*range(1, 50), 12345678901]
    descriptions = [
        'say "hi", twice',
        "back\\slash\\",
        '\\"',
        "two\r\nlines\rand\nmore",
        "#1",
        "\\N",
        "",
    ]
    articles = [
        (
            choice([str(n), zero_pad_id(n)]),
            sample_text(f"Crêpe {n % 20}", 'The "Piqué", long'),
            sample_text("Top", "Coat", "Sock", "Hat"),
            sample_text("Garment"),
            sample_text(*(f"Colour {shade}" for shade in range(13))),
            sample_text("Ladieswear", "Menswear", "Sport"),
            sample_text(*descriptions),
        )
        for n in article_numbers
    ]

    def sample_customer_id():
        return choice(
            [f"c{choice(range(55))}"] * 12 + ["c0"] * 6 + [None, "C1", "stranger"]
        )

    def sample_article_id():
        number = choice([choice(article_numbers[2:])] * 12 + [7] * 6 + [999])
        return choice([str(number), zero_pad_id(number)] * 10 + [None])

    def sample_purchase(start_date, day_offsets):
        price = choice([choice(range(1, 60)) / 400] * 20 + [None, NAN, 0.0, -0.02, 0.1])
        day = start_date + timedelta(days=choice(day_offsets))
        return (
            day,
            sample_customer_id(),
            sample_article_id(),
            price,
            choice([1, 2, 2, -3]),
        )

    # The gap before the last week makes the training set end well before the cutoff.
    trading_days = [
        *range(0, 400, 3),
        *range(340, 400),
        *range(428, 435),
        *range(428, 435),
    ]
    purchases = [sample_purchase(date(2023, 7, 1), trading_days) for _ in range(900)]
    purchases += [*purchases[:60], make_purchase("2025-03-01", "stranger", "7")]

    start = datetime(2024, 9, 25, 22, 30, tzinfo=UTC)
    batches = [
        (
            n // 25,
            n % 25 + 1,
            start + timedelta(days=n // 25),
            *sample_purchase(date(2024, 8, 20), range(45)),
        )
        for n in range(150)
    ]
    requests = [
        (n, start + timedelta(minutes=7 * n), sample_customer_id()) for n in range(80)
    ]
    ranked_lists = [
        (
            sample_customer_id() or "c2",
            choice(["stylist", "trend", "a/b"]),
            choice(range(9)),
            sample_article_id(),
        )
        for _ in range(900)
    ]
    return {
        "customers": customers,
        "articles": articles,
        "purchases": purchases,
        "purchase_batches": batches + batches[20:60],
        "ranked_lists": [*ranked_lists, ("c3", "silent", 1, None)],
        "lookup_requests": requests + requests[::7],
    }
