"""Synthetic low-cardinality source data with frequent ties, duplicates and nulls.

All names are fictional, and the CSV lines are corrupted on purpose.
"""

from random import Random

from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.helpers import csv_line

_IDS = [*range(-1, 30), 2**40]
_CUSTOMER_NUMBERS = [f"K{n}" for n in range(25)]
_PRODUCT_NUMBERS = ["P1", "p1 ", " P1", "P2", "P3", "P4", "Pé", "P😀", "P￿", ""]
_CATEGORY_CODES = ["AA-BB", "aa-bb", "CC-DD"]
_DATES = ["2020-02-29", "2023-12-31", "2024-01-01", "2024-02-29", "2025-06-01"]
_TIMESTAMPS = [f"{day} {time}" for day in _DATES for time in ("00:00:00", "13:30:00")]
_INT_DATES = [
    20200229,
    20231231,
    20240101,
    20240228,
    20240229,
    20240301,
    20241105,
    20250228,
]
_BAD_INT_DATES = [
    0,
    -2024011,
    2024011,
    202401011,
    20230229,
    20241301,
    10000101,
    15821010,
    99991231,
]
_EDGE_CASE_NUMBERS = [" 7 ", "+7", "7.0", "1e3", "\t7", " ", "٧", "9" * 20]
_EDGE_CASE_TEXTS = ["x" * 51, "😀" * 50, '"a"', "a\rb"]
_BAD_DATES = [
    "2023-02-29",
    "0000-01-01",
    "0001-01-01",
    " 2024-01-01 ",
    "2024-01-01 24:00:00",
]

_COLUMN_VALUES = {
    CUSTOMERS: [
        _IDS,
        [*_CUSTOMER_NUMBERS, "k1 ", " K1", "", "  "],
        ["Ana", " Ana ", "ANNA", "Anna", "An😀a", "Bo\t", ""],
        ["Diaz", "diaz ", "Li"],
        ["M", "s ", " M", "D"],
        ["M", " f ", "Male", ""],
        _DATES,
    ],
    PRODUCTS: [
        _IDS,
        [
            *(f"{code}-{n}" for code in _CATEGORY_CODES for n in _PRODUCT_NUMBERS),
            "AB",
            "",
            " ",
        ],
        ["Lamp", " Lamp", "Lamp ", ""],
        [-5, 0, 7, 2_000_000_000],
        ["M", "r ", " T", "S", "Road"],
        _TIMESTAMPS,
        _TIMESTAMPS,
    ],
    SALES: [
        [*(f"S{n}" for n in range(60)), "s1", "S1 ", ""],
        [*_PRODUCT_NUMBERS, "unknown"],
        [*_IDS, 31, 32, 33],
        *[_INT_DATES * 3 + _BAD_INT_DATES] * 3,
        [-7, 0, 7, 20, 50, 2_000_000_000],
        [-2, 0, 1, 2, 5],
        [-10, 0, 7, 10],
    ],
    DEMOGRAPHICS: [
        [*_CUSTOMER_NUMBERS, "NASK1", "nask2", "NASNASK3", " NASK4", "NAS", "k5 "],
        ["1900-01-01", "1900-01-01", "2000-02-29", "2025-01-01", "2025-01-02"],
        ["M", " female ", "Male\r", "U", ""],
    ],
    LOCATIONS: [
        [*(f"K-{n}" for n in range(25)), "k-1-", "K–2", "-"],
        ["DE", " usa ", "US\t", "  ", "France", "france", "México", "México"],
    ],
    CATEGORIES: [
        ["AA_BB", "aa_bb ", "EE_FF", "AB", ""],
        ["Gear", " Gear", ""],
        ["Lamps", "Lamps ", 'a","b'],
        ["Yes", "no"],
    ],
}
_ROW_COUNTS = {CUSTOMERS: 60, PRODUCTS: 90, SALES: 400, CATEGORIES: 6}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table in a data directory, keyed by table name."""
    rng = Random(seed)
    tables = {feed.name: _generate_rows(rng, feed) for feed in FEEDS}
    feed_lines = [("elsewhere.csv", 2, "another_feed", "a,b")]
    for feed in FEEDS:
        for file_name, first_line in (
            (f"_{feed.name} 100%+é*.txt", 1),
            (f"../{feed.name}", 2),
        ):
            csv_lines = [
                _corrupt_csv_line(rng, row) for row in _generate_rows(rng, feed)[::2]
            ]
            feed_lines += [
                (file_name, n, feed.name, line)
                for n, line in enumerate(csv_lines, first_line)
            ]
    rng.shuffle(feed_lines)
    return tables | {"feed_lines": feed_lines}


def _generate_rows(rng: Random, feed) -> list[tuple]:
    rows = [
        tuple(
            None if rng.random() < 0.1 else rng.choice(values)
            for values in _COLUMN_VALUES[feed]
        )
        for _ in range(_ROW_COUNTS.get(feed, 25))
    ]
    return [
        *rows,
        *rng.choices(rows, k=len(rows) // 6),
        (None,) * len(_COLUMN_VALUES[feed]),
    ]


def _corrupt_csv_line(rng: Random, row: tuple) -> str:
    fields = list(row)
    if rng.random() < 0.3:
        edge_case_value = rng.choice(_EDGE_CASE_NUMBERS + _EDGE_CASE_TEXTS + _BAD_DATES)
        fields[rng.randrange(len(fields))] = edge_case_value
    if rng.random() < 0.1:
        fields = rng.choice([[], fields[1:], [*fields, ""]])
    return csv_line(fields) + rng.choice(["", "", "\r", "\r", "\r\r"])
