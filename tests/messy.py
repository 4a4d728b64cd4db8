"""Generate small, seeded raw tables with many ties, nulls, duplicates and unparseable values.

All data, including the deliberately corrupted text, is synthetic.
"""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.building import make_order_line, order, update

INVALID_DATES = [
    None,
    "",
    "2023-02-30",
    "2023-1-5",
    " 2023-01-05",
    "2023-01-05T00",
    "05/01/2023",
    "2023-01-05\n",
]
INVALID_NUMBERS = [
    None,
    "",
    "NaN",
    "inf",
    "-Infinity",
    "12,50",
    "EUR 4",
    "1d",
    "0x10",
    "1 000",
    "e5",
    ".",
    "٣",
]
EDGE_CASE_NUMBERS = [
    "0",
    "-0.00",
    " 7.5 ",
    "+3",
    ".5",
    "5.",
    "1.005",
    "-1.005",
    "2.5e1",
    "1E-2",
    "0.004999",
    "99.995",
]
OUTLIER_COSTS = ["900", "-800", "400"]
STATUSES = ["Delivered", "In Transit", "Pending", "Cancelled", "Returned"]
EDGE_CASE_STATUSES = [
    None,
    "",
    "PENDING\t",
    "\u00a0in transit\u2003",
    "In  Transit",
    "in-transit",
    "cancelled\n",
    "x" * 2000,
]
PRIORITIES = [
    "Standard",
    "Standard",
    "Standard",
    "High",
    "Critical",
    " critical ",
    "HIGH\u3000",
    "urgent",
    None,
]
REGION_COUNTRY_PAIRS = [
    ("Europe", "Norland"),
    ("Europe", "Norland"),
    ("Africa", "Sudia"),
    (None, "Sudia"),
    ("europe", None),
]

CARRIERS = [
    ("C1", "Swift", "Air", "Express"),
    ("C2", "Steady", "Ground", "Economy"),
    ("C3", "Steady", "Ground", None),
    ("C4", None, None, "Premium"),
    ("C5", "Costless", "Sea", "Standard"),
    ("C6", "Idle", "Rail", "Standard"),
    ("C1", "Swift again", "Sea", "Economy"),
    (None, "Unassigned", "Air", "Express"),
]
WAREHOUSES = [
    ("W1", "Harbour", "Alby", "Europe", "Norland"),
    ("W2", "Harbour", "Alby", "Europe", "Norland"),
    ("W3", None, None, "Africa", "Sudia"),
    ("W4", 'Gate "B", east', "Évry", "Africa", "Sudia"),
    ("W5", "Idle", "Alby", None, None),
    ("W1", "Harbour again", "Bray", "Europe", "Norland"),
    (None, "Nowhere", "Bray", "Europe", "Norland"),
]
PRODUCTS = [
    ("P1", 'Lamp, 12" tall', "Lighting", "Desk", 1.5, 0.1),
    ("P2", "two\nlines and a back\\slash\\", "Lighting", "Floor", None, 0.2),
    ("P3", "  padded ÿ 灯  ", "Garden", "Desk", 0.25, None),
    ("P4", "carriage\r\nreturn\r", None, None, 3.0, 0.3),
    ("P5", None, "Garden", "Pots", 2.0, 0.3),
    ("P6", '#"', "garden", "Pots", 2.0, 0.3),
    ("P1", "Lamp again", "Garden", "Desk", 9.0, 0.1),
    (None, "Nameless", "Garden", "Pots", 1.0, 0.1),
]
FILTERS = [
    ("everything", "region", None),
    ("everything", "date_to", "2024-02-30"),
    ("everything", "mood", "good"),
    ("nothing", "region", "Atlantis"),
    ("two starts", "date_from", "2023-06-01"),
    ("two starts", "date_from", "2024-01-01"),
    ("two starts", "date_to", "2024-03-01"),
    ("two starts", "date_to", "2024-06-15"),
    ("before the calendar", "year", "2021"),
    ("steady", "carrier_name", "Steady"),
    ("steady", "carrier_name", "Steady"),
    ("steady", "priority_level", "Standard"),
    ("mixed", "warehouse_name", "Harbour"),
    ("mixed", "warehouse_name", 'Gate "B", east'),
    ("mixed", "carrier_type", "Air"),
    ("mixed", "country", "Norland"),
    ("mixed", "order_status", "Delivered"),
    ("mixed", "year_quarter", "2023-Q4"),
    ("mixed", "year_quarter", "2024-Q1"),
]
FILES = {
    "plain.csv": [
        "order_id,order_date,country,order_value,order_id",
        'A1,2024-01-05,"Sudia, North",1.005,ignored',
        'A1,2024-01-05,"Sudia, North",1.005,ignored',
        "",
        'A2,2024-13-01,"say ""hi""",NaN',
        '"",,"""",1e2,',
        "A3,2024-01-05,x,1,y,one too many",
        "A4,2024-01-05,x,1,y,",
        " ",
    ],
    "loose.csv": [
        '\ufeff"ORDER - Value", Order\tId ,note,shipping-cost',
        ' 7 , B1 ,"' + "long, note " * 3000 + '",-2',
        'EUR 4,back\\slash,,"3"',
    ],
    "header only.csv": ["order_id"],
}


def _maybe_inject_edge_case(
    rng: Random, probability: float, edge_cases: list, default: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_amount(rng: Random, max_amount: int) -> str:
    return _maybe_inject_edge_case(
        rng,
        0.2,
        INVALID_NUMBERS + EDGE_CASE_NUMBERS,
        f"{rng.randrange(max_amount * 100) / 100:.2f}",
    )


def _order(rng: Random, order_id: str | None) -> dict:
    year_month = rng.choice(
        [
            (2021, 12),
            (2022, 1),
            (2023, 2),
            (2023, 11),
            (2023, 12),
            (2024, 2),
            (2024, 8),
            (2024, 12),
        ]
    )
    month_start = date(
        *_maybe_inject_edge_case(
            rng, 0.15, [(2022, 4 + n) for n in range(7)] + [(2025, 1)], year_month
        ),
        1,
    )
    carrier_id = rng.choice(
        ["C1", "C1", "C1", "C2", "C2", "C3", "C4", "C5", "c1", "", None]
    )
    is_late = rng.random() < {"C1": 0.05, "C2": 0.6}.get(carrier_id, 0.2)
    region, country = rng.choice(REGION_COUNTRY_PAIRS)
    row = order(
        order_id,
        placed=str(month_start + timedelta(rng.choice([0, 0, 14, 27]))),
        delay=rng.choice([1, 3, 4, 7, 8, 14, 15, 31] if is_late else [0, -1, -5, -6]),
        customer_id=rng.choice(["U1", "U1", "U1", "U2", "U3", "U4", "U9", "", None]),
        carrier_id=carrier_id,
        warehouse_id=rng.choice(["W1", "W1", "W1", "W2", "W3", "W4", "W1 ", None]),
        region=region,
        country=country,
        order_status=_maybe_inject_edge_case(
            rng, 0.3, EDGE_CASE_STATUSES, rng.choice(STATUSES)
        ),
        shipping_cost=(
            None
            if carrier_id == "C5"
            else _maybe_inject_edge_case(
                rng, 0.02, OUTLIER_COSTS, _generate_amount(rng, 60)
            )
        ),
        order_value=_maybe_inject_edge_case(
            rng, 0.1, ["0", "100", "250000"], _generate_amount(rng, 900)
        ),
        priority_level=rng.choice(PRIORITIES),
    )
    for column in ("order_date", "expected_delivery_date", "actual_delivery_date"):
        row[column] = _maybe_inject_edge_case(
            rng, 0.06, INVALID_DATES + ["2023-11-20"], row[column]
        )
    return row


def _generate_order_line(rng: Random, line_id: str | None) -> dict:
    return make_order_line(
        line_id,
        _maybe_inject_edge_case(
            rng, 0.1, [None, "unknown", "O1", "O1"], f"O{rng.randrange(450)}"
        ),
        product_id=rng.choice(["P1", "P1", "P2", "P3", "P4", "P5", "P6", "P9", None]),
        quantity=_maybe_inject_edge_case(
            rng, 0.2, INVALID_NUMBERS + EDGE_CASE_NUMBERS, rng.choice("123")
        ),
        unit_price=_maybe_inject_edge_case(
            rng, 0.5, ["10", "10.005"], _generate_amount(rng, 50)
        ),
        discount=_maybe_inject_edge_case(
            rng, 0.3, ["1.4", "-0.2", "0.125", "1", None, "n/a"], "0"
        ),
    )


def _generate_update(rng: Random, update_id: int) -> dict:
    event_time = datetime(2024, 12, 20, tzinfo=UTC) + timedelta(
        hours=rng.randrange(0, 480, 12)
    )
    event_time -= timedelta(microseconds=rng.choice([0, 0, 1]))
    due_date = date(2024, 12, 28) + timedelta(rng.randrange(16))
    return update(
        update_id,
        _maybe_inject_edge_case(rng, 0.04, [None], f"O{rng.randrange(480, 560)}"),
        at=None,
        updated_at=_maybe_inject_edge_case(rng, 0.04, [None], event_time),
        received_at=event_time
        + timedelta(hours=rng.choice([0, 48, 48]), microseconds=rng.choice([0, 1])),
        order_date=_maybe_inject_edge_case(
            rng, 0.2, [None, date(2024, 8, 3), date(2025, 3, 3)], date(2024, 12, 18)
        ),
        expected_delivery_date=_maybe_inject_edge_case(rng, 0.1, [None], due_date),
        actual_delivery_date=rng.choice(
            [None, None, due_date, due_date + timedelta(2)]
        ),
        carrier_id=rng.choice(["C1", "C2", None]),
        warehouse_id=rng.choice(["W1", "W1", "W2", None]),
        order_status=rng.choice(STATUSES + EDGE_CASE_STATUSES + ["In Transit"] * 3),
        priority_level=rng.choice(PRIORITIES),
        shipping_cost=rng.choice([None, Decimal("-1.50"), Decimal("12.25")]),
        order_value=rng.choice([None, Decimal("-20.00"), Decimal("310.10")]),
    )


def _rows_to_dicts(columns: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return the rows of every raw table, shuffled so their order is independent of ``source_row``."""
    rng = Random(seed)
    orders = [
        _order(
            rng, _maybe_inject_edge_case(rng, 0.1, [None, "O1", "O1", "O2"], f"O{n}")
        )
        for n in range(520)
    ]
    order_lines = [
        _generate_order_line(
            rng, _maybe_inject_edge_case(rng, 0.02, [None], f"L{rng.randrange(3000)}")
        )
        for _ in range(1100)
    ]
    updates = [_generate_update(rng, update_id) for update_id in range(300)]
    customers = [
        ("U1", "B2B", "Retail", "Norland", "Europe"),
        ("U2", "B2C", None, "Sudia", "Africa"),
        ("U3", None, "Retail", None, None),
        ("U4", "Enterprise", "Mining", "Norland", "Europe"),
        ("U3", "SME", "Retail", "Sudia", "Africa"),
        (None, "SME", "Retail", "Sudia", "Africa"),
    ]
    tables = {
        "raw_orders": orders
        + rng.sample(orders, 15)
        + [_order(rng, f"O{n}") for n in range(10, 50)],
        "raw_order_lines": order_lines + rng.sample(order_lines, 15),
        "order_updates": updates + rng.sample(updates, 30),
        "raw_customers": _rows_to_dicts(
            "customer_id customer_segment industry country region", customers
        ),
        "raw_products": _rows_to_dicts(
            "product_id product_name category subcategory weight volume", PRODUCTS
        ),
        "raw_carriers": _rows_to_dicts(
            "carrier_id carrier_name carrier_type service_level", CARRIERS
        ),
        "raw_warehouses": _rows_to_dicts(
            "warehouse_id warehouse_name city region country", WAREHOUSES
        ),
        "dashboard_filters": _rows_to_dicts("filter_set slicer choice", FILTERS),
        "order_file_lines": [
            {"file_name": file_name, "line_no": 3 * i + 5, "line_text": line}
            for file_name, lines in FILES.items()
            for i, line in enumerate(lines)
        ],
    }
    numbered_tables = {
        name: [row | {"source_row": 3 * n} for n, row in enumerate(rows)]
        for name, rows in tables.items()
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in numbered_tables.items()}
