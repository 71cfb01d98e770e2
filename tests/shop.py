"""Small synthetic retail dataset with one row per cleansing rule and hand-computed expected tables."""

from datetime import datetime

from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    LOCATIONS,
    PRODUCTS,
    SALES,
)

AS_OF = datetime(2025, 1, 1)

BRONZE = {
    CUSTOMERS: [
        (1, "CU01", " Ana ", "Diaz ", "M", " f ", "2024-03-01"),
        (1, "CU01", "Old", "Diaz", "S", "M", "2023-01-01"),
        (1, "CU01", "Undated", "Diaz", "S", "M", None),
        (2, "CU02", "Bo", "Li", "s ", None, "2024-01-05"),
        (3, "CU03", "Cy", "Ng", " M", "X", None),
        (4, "CU04", "Di", "Oz", None, "M", "2024-02-02"),
        (5, "CU05", "Ed", "Po", "S", None, "2024-02-03"),
        (None, "CU99", "No", "Id", "M", "M", "2024-01-01"),
    ],
    PRODUCTS: [
        (
            10,
            "BI-RB-P1",
            "Road 1",
            100,
            "R",
            "2021-01-01 00:00:00",
            "2020-01-01 00:00:00",
        ),
        (11, "BI-RB-P1", "Road 1", 120, "r ", "2022-03-01 08:30:00", None),
        (
            20,
            "AC-HE-P2",
            " Cap",
            None,
            "S",
            "2021-06-01 00:00:00",
            "2021-12-31 00:00:00",
        ),
        (30, "ZZ-ZZ-P3", "Odd", -5, None, "2021-06-01 00:00:00", None),
        (40, "BI-MB-P4", "Peak", 300, "M", "2020-01-01 00:00:00", None),
        (41, "BI-MB-P4", "Peak", 310, "T", "2024-03-01 00:00:00", None),
    ],
    SALES: [
        ("SO1", "P1", 1, 20210601, 20210608, 20210613, 200, 2, 100),
        ("SO1", "P2", 1, 20210601, 20210608, 20210613, None, 3, 10),
        ("SO2", "P1", 2, 0, 1234, 202401011, 999, 2, 50),
        ("SO3", "P2", 3, 20240110, 20240109, 20240120, 40, 2, -20),
        ("SO4", "P3", 4, 20240201, 20240208, 20240213, 7, 2, None),
        ("SO5", "P4", 5, 20240301, 20240308, 20240313, 50, 5, 0),
        ("SO6", "PX", 1, 20240401, 20240408, 20240413, 10, 0, None),
        ("SO7", "P1", 9, 20240501, 20240508, 20240513, -7, 2, None),
        ("SO8", "P4", 2, 20240601, 20240608, None, None, 2, -15),
    ],
    DEMOGRAPHICS: [
        ("NASCU01", "1980-05-05", "Male"),
        ("CU02", "2090-01-01", " female "),
        ("nasCU04", "2025-01-01", ""),
        ("CU05", None, None),
        ("NASCU77", "1970-01-01", "m"),
    ],
    LOCATIONS: [
        ("CU-01", "DE"),
        ("C-U-02", " usa "),
        ("CU-04", "  "),
        ("CU-05", " france "),
        ("CU-77", None),
        ("CU-78", "US"),
    ],
    CATEGORIES: [
        ("BI_RB", "Bikes", "Racers", "Yes"),
        ("BI_MB", "Bikes", "Trail", "Yes"),
        ("AC_HE", "Gear", " Caps", "No"),
    ],
}

SILVER = {
    CUSTOMERS: [
        (1, "CU01", "Ana", "Diaz", "Married", "Female", "2024-03-01"),
        (2, "CU02", "Bo", "Li", "Single", "N/A", "2024-01-05"),
        (3, "CU03", "Cy", "Ng", "N/A", "N/A", None),
        (4, "CU04", "Di", "Oz", "N/A", "Male", "2024-02-02"),
        (5, "CU05", "Ed", "Po", "Single", "N/A", "2024-02-03"),
    ],
    PRODUCTS: [
        (10, "BI_RB", "P1", "Road 1", 100, "Road", "2021-01-01", "2022-02-28"),
        (11, "BI_RB", "P1", "Road 1", 120, "Road", "2022-03-01", None),
        (20, "AC_HE", "P2", " Cap", 0, "Other Sales", "2021-06-01", None),
        (30, "ZZ_ZZ", "P3", "Odd", -5, "n/a", "2021-06-01", None),
        (40, "BI_MB", "P4", "Peak", 300, "Mountain", "2020-01-01", "2024-02-29"),
        (41, "BI_MB", "P4", "Peak", 310, "Touring", "2024-03-01", None),
    ],
    SALES: [
        ("SO1", "P1", 1, "2021-06-01", "2021-06-08", "2021-06-13", 200, 2, 100),
        ("SO1", "P2", 1, "2021-06-01", "2021-06-08", "2021-06-13", 30, 3, 10),
        ("SO2", "P1", 2, None, None, None, 100, 2, 50),
        ("SO3", "P2", 3, "2024-01-10", "2024-01-09", "2024-01-20", 40, 2, 20),
        ("SO4", "P3", 4, "2024-02-01", "2024-02-08", "2024-02-13", 7, 2, 3),
        ("SO5", "P4", 5, "2024-03-01", "2024-03-08", "2024-03-13", 0, 5, 10),
        ("SO6", "PX", 1, "2024-04-01", "2024-04-08", "2024-04-13", 10, 0, None),
        ("SO7", "P1", 9, "2024-05-01", "2024-05-08", "2024-05-13", None, 2, -3),
        ("SO8", "P4", 2, "2024-06-01", "2024-06-08", None, 30, 2, None),
    ],
    DEMOGRAPHICS: [
        ("CU01", "1980-05-05", "Male"),
        ("CU02", None, "Female"),
        ("CU04", "2025-01-01", "N/A"),
        ("CU05", None, "N/A"),
        ("CU77", "1970-01-01", "Male"),
    ],
    LOCATIONS: [
        ("CU01", "Germany"),
        ("CU02", "United States"),
        ("CU04", "N/A"),
        ("CU05", "france"),
        ("CU77", "N/A"),
        ("CU78", "United States"),
    ],
    CATEGORIES: BRONZE[CATEGORIES],
}

GOLD = {
    DIM_CUSTOMERS: [
        (
            1,
            1,
            "CU01",
            "Ana",
            "Diaz",
            "Germany",
            "Married",
            "Female",
            "1980-05-05",
            "2024-03-01",
        ),
        (
            2,
            2,
            "CU02",
            "Bo",
            "Li",
            "United States",
            "Single",
            "Female",
            None,
            "2024-01-05",
        ),
        (3, 3, "CU03", "Cy", "Ng", None, "N/A", "N/A", None, None),
        (4, 4, "CU04", "Di", "Oz", "N/A", "N/A", "Male", "2025-01-01", "2024-02-02"),
        (5, 5, "CU05", "Ed", "Po", "france", "Single", "N/A", None, "2024-02-03"),
    ],
    DIM_PRODUCTS: [
        (
            1,
            20,
            "P2",
            " Cap",
            "AC_HE",
            "Gear",
            " Caps",
            "No",
            0,
            "Other Sales",
            "2021-06-01",
        ),
        (2, 30, "P3", "Odd", "ZZ_ZZ", None, None, None, -5, "n/a", "2021-06-01"),
        (
            3,
            11,
            "P1",
            "Road 1",
            "BI_RB",
            "Bikes",
            "Racers",
            "Yes",
            120,
            "Road",
            "2022-03-01",
        ),
        (
            4,
            41,
            "P4",
            "Peak",
            "BI_MB",
            "Bikes",
            "Trail",
            "Yes",
            310,
            "Touring",
            "2024-03-01",
        ),
    ],
    FACT_SALES: [
        ("SO1", 3, 1, "2021-06-01", "2021-06-08", "2021-06-13", 200, 2, 100),
        ("SO1", 1, 1, "2021-06-01", "2021-06-08", "2021-06-13", 30, 3, 10),
        ("SO2", 3, 2, None, None, None, 100, 2, 50),
        ("SO3", 1, 3, "2024-01-10", "2024-01-09", "2024-01-20", 40, 2, 20),
        ("SO4", 2, 4, "2024-02-01", "2024-02-08", "2024-02-13", 7, 2, 3),
        ("SO5", 4, 5, "2024-03-01", "2024-03-08", "2024-03-13", 0, 5, 10),
        ("SO6", None, 1, "2024-04-01", "2024-04-08", "2024-04-13", 10, 0, None),
        ("SO7", 3, None, "2024-05-01", "2024-05-08", "2024-05-13", None, 2, -3),
        ("SO8", 4, 2, "2024-06-01", "2024-06-08", None, 30, 2, None),
    ],
}
