"""Tests that compare query results with manually computed rows."""

from datetime import date

import pytest

from tallymill.plans.catalog import named_queries
from tallymill.plans.drones.dashboard import DRONE_REPORTS
from tallymill.plans.logistics.tables import PERSONNEL, UNITS
from tallymill.plans.phones.tables import PHONE_SPECS
from tests.awkward_tables import DRONE_ROWS
from tests.builders import write_rows
from tests.helpers import assert_rows_equal

# The mean of supplies_available is 30. Unit 1 is duplicated, and unit 3 has no personnel.
UNIT_ROWS = [
    *[(1, "A", 10, "Kyiv")] * 2,
    (2, "B", 30, None),
    (3, "C", 70, "Kyiv"),
    (None, "D", None, "Lviv"),
]
PERSONNEL_ROWS = [
    (1, "Ann", "cook", 1, "2022-12-31 10:00"),
    (None, "Bo", "driver", 1, "2022-02-30"),
    *(
        (employee_id, f"P{employee_id}", None, 2, f"2023-0{9 - employee_id}-01")
        for employee_id in range(3, 8)
    ),
    (None, "Cy", None, 2, "2023-02-01"),
    (9, "Di", None, 99, "2020-01-01"),
]


def make_phone_row(
    line_no: int, weight: str, battery: str, india_price: str | None, usa_price: str
) -> tuple:
    return (
        line_no,
        "Acme",
        "M",
        weight,
        "8GB",
        "8MP",
        "8MP",
        "X",
        battery,
        "6 inches",
        "1",
        india_price,
        "3",
        usa_price,
        "5",
        2020,
    )


PHONE_ROWS = [
    make_phone_row(1, "100.5g", "4000mAh", "INR 2", "USD 200"),
    make_phone_row(2, "100.5g", "4000mAh", "INR 2", "USD 200"),
    make_phone_row(3, "200g", "3,600mAh", "Not available", "$799"),
    make_phone_row(4, "200g", "5000mAh", None, "USD 400"),
    make_phone_row(5, "200g", "4500mAh", None, ""),
]

EXPECTED = {
    "staffing_by_base": [
        ("Kyiv", 3, 1, 90, 4, 22.5),
        (None, 1, 0, 30, 6, 5.0),
        ("Lviv", 1, 1, 0, 0, None),
    ],
    "assignments_by_base_and_period": [
        ("year", date(2022, 1, 1), "Kyiv", "2022", 2),
        ("quarter", date(2022, 10, 1), "Kyiv", "Q4 2022", 2),
        ("year", date(2023, 1, 1), None, "2023", 6),
        ("quarter", date(2023, 1, 1), None, "Q1 2023", 3),
        ("quarter", date(2023, 4, 1), None, "Q2 2023", 3),
    ],
    "senior_employees_per_unit": [
        (1, 1, 1, "Ann", date(2022, 12, 31)),
        (2, 1, None, "Cy", date(2023, 2, 1)),
        (2, 2, 7, "P7", date(2023, 2, 1)),
        (2, 3, 6, "P6", date(2023, 3, 1)),
        (2, 4, 5, "P5", date(2023, 4, 1)),
        (2, 5, 4, "P4", date(2023, 5, 1)),
    ],
    "employees_per_unit": [
        (2, "B", 5, 1),
        (1, "A", 2, 2),
        (3, "C", 0, 3),
        (None, "D", 0, 4),
    ],
    "employees_in_low_supply_units": [
        (1, "Ann", "cook", "A", 10),
        (None, "Bo", "driver", "A", 10),
    ]
    * 2,
    "unit_employee_name_pieces": [
        (1, "A", 1, 2, "Bo, Bo, Ann, Ann"),
        (2, "B", 1, 5, "Cy, P3, P4, P5, P6, P7"),
        (3, "C", 1, 0, None),
        (None, "D", 1, 0, None),
    ],
    "drone_series_comparison": [
        ("year", "2022", 1, 10, None),
        ("year", "2023", 2, -7, 2),
        ("quarter", "Q4 2022", 1, 10, None),
        ("quarter", "Q1 2023", 2, -7, 0),
        ("quarter", "Q2 2023", 3, None, 2),
    ],
    "phone_parse_audit": [
        ("mobile_weight", "100.5g", 100.0, 100.5, 2),
        ("battery_capacity", "3,600mAh", None, 3600.0, 1),
        ("launched_price_india", "Not available", None, None, 1),
        ("launched_price_usa", "$799", None, 799.0, 1),
        ("launched_price_usa", "", None, None, 1),
    ],
    "phone_incomplete_prices": [
        (3, "1", None, "3", "$799", "5", 1),
        (4, "1", None, "3", "USD 400", "5", 1),
        (5, "1", None, "3", None, "5", 2),
    ],
    "price_scatter_points": [
        ("weight", 1, 100.0, 200.0, 1),
        ("weight", 3, 200.0, 300.0, 2),
        ("weight", 4, 200.0, 400.0, 1),
        ("battery_mah", 1, 4000.0, 200.0, 1),
        ("battery_mah", 3, 4500.0, 300.0, 2),
        ("battery_mah", 4, 5000.0, 400.0, 1),
        ("ram_gb", 1, 8.0, 200.0, 1),
        ("ram_gb", 3, 8.0, 300.0, 2),
        ("ram_gb", 4, 8.0, 400.0, 1),
        ("screen_size_inches", 1, 6.0, 200.0, 1),
        ("screen_size_inches", 3, 6.0, 300.0, 2),
        ("screen_size_inches", 4, 6.0, 400.0, 1),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("tiny"))
    rows_by_table = {
        UNITS: UNIT_ROWS,
        PERSONNEL: PERSONNEL_ROWS,
        PHONE_SPECS: PHONE_ROWS,
        DRONE_REPORTS: DRONE_ROWS,
    }
    for table, rows in rows_by_table.items():
        write_rows(table.path(data_dir), table, rows)
    return data_dir


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, tiny_dir, query):
    assert_rows_equal(named_queries()[query](spark, tiny_dir), EXPECTED[query])
