"""Small source tables of edge-case rows. All data, including the corrupted lines, is synthetic."""

import random
from datetime import datetime, timedelta

NAN = float("nan")
OUTLET_IDS = [f"O{number}" for number in range(40)]
DISTRIBUTOR_IDS = ["D1", "D2", "D3"]
LARGE_ACCOUNT = "O0"


def build() -> dict[str, list[tuple]]:
    """Generate the rows of every source table. Row IDs are non-contiguous, start below zero and are shuffled."""
    chance = random.Random(7)
    builders = {
        "transactions_history": _generate_transactions,
        "outlet_master": _generate_outlets,
        "outlet_coordinates": _generate_coordinates,
        "distributor_seasonality": _generate_seasonality,
        "holiday_list": _generate_holidays,
        "map_points": _generate_points,
        "map_shapes": _generate_shapes,
        "scored_pairs": _generate_scored_pairs,
        "delivery_lines": _generate_delivery_lines,
    }
    tables = {}
    for name, builder in builders.items():
        rows = [
            ((index - 5) * 300_007, *row) for index, row in enumerate(builder(chance))
        ]
        tables[name] = chance.sample(rows, len(rows))
    return tables


def _inject_faults(
    chance: random.Random, row: tuple, faults: list[list], rate: float = 0.02
) -> tuple:
    return tuple(
        chance.choice(bad_values) if bad_values and chance.random() < rate else value
        for value, bad_values in zip(row, faults)
    )


def _generate_transactions(chance: random.Random) -> list[tuple]:
    volume_generators = [
        lambda: chance.randint(1, 4000) / 8,
        lambda: 50.0,
        lambda: min(chance.randint(1, 800) / 8, 25.0),
        lambda: chance.choice([0.0, -0.0, 40.0]),
        lambda: 0.0,
        lambda: 0.1,
        lambda: chance.randint(1, 400) / 4,
    ]
    bad_amounts = [None, NAN, -1.0]
    faults = [
        [None, "", "o1", "O1 "],
        [None],
        [None, 13, 0],
        [None, "", "D9"],
        [None, ""],
        *[bad_amounts] * 2,
        [],
    ]
    rows = []
    for _ in range(1500):
        outlet_index = 0 if chance.random() < 1 / 3 else chance.randrange(38)
        year, month = chance.choice(
            [
                (2024, 1),
                (2024, 6),
                (2024, 11),
                (2024, 12),
                (2025, 1),
                (2025, 10),
                (2026, 1),
            ]
        )
        received_at = datetime(year, month, 28) + timedelta(
            days=chance.choice([5, 5, 5, 40, 400]), microseconds=123
        )
        sku = f'K{chance.randrange(200 if outlet_index == 0 else 4)}, "é"'
        volume = volume_generators[outlet_index % len(volume_generators)]()
        row = (
            f"O{outlet_index}",
            year,
            month,
            chance.choice(DISTRIBUTOR_IDS),
            sku,
            volume,
            volume * 3,
            received_at,
        )
        rows.append(
            _inject_faults(
                chance, (*row[:-1], min(received_at, datetime(2026, 1, 9))), faults
            )
        )
    single_sale = ("O38", 2025, 1, "D1", "K0", 7.0, 7.0, datetime(2025, 2, 1))
    return [*rows, single_sale, *[rows[3]] * 700]


def _generate_outlets(chance: random.Random) -> list[tuple]:
    types = [
        "Bakry",
        "Grocry",
        "grocery\t",
        "\u00a0Kiosk\u3000",
        "smmt",
        "HOTEL",
        "Café",
        "\uff21",
        "\U0001f600",
        " ",
    ]
    sizes = ["Small", "small", " Medium", "medium", "Large", "Extra Large"]
    rows = [
        (outlet, chance.choice(types), chance.choice(sizes), chance.choice([0, 2, 999]))
        for outlet in OUTLET_IDS
    ]
    overridden_ids = {"O7", "O8"}
    edge_cases = [
        (LARGE_ACCOUNT, "Hotel", "Large", 5),
        ("O7", "Bakry", "small", 1),
        ("O7", " Bakery", "Small", 1),
        ("O8", None, "Small", 1),
        ("O8", "Kiosk", "", 1),
        ("O8", "Kiosk", "Small", None),
        ("", "Kiosk", "Small", 1),
        ("nowhere", "Kiosk", "Small", 1),
        ("nowhere", "Kiosk", "Small", 1),
    ]
    return [
        *[row for row in rows if row[0] not in overridden_ids],
        rows[1],
        *edge_cases,
    ]


def _random_position(
    chance: random.Random, max_offset: float = 0.03
) -> tuple[float, float]:
    return chance.uniform(-max_offset, max_offset), chance.uniform(
        -max_offset, max_offset
    )


def _generate_coordinates(chance: random.Random) -> list[tuple]:
    invalid_rows = [
        ("O1", None, 1.0),
        ("O2", NAN, 1.0),
        ("O3", 0.0, 0.0),
        ("O4", 91.0, 0.0),
        ("", 1.0, 1.0),
    ]
    edge_cases = [
        ("O5", 90.0, 180.0),
        ("O6", 0.0, 0.01),
        ("O9", 0.001, 0.001),
        ("O10", 0.001, 0.001),
        ("O11", 30.0, 30.0),
    ]
    return [
        *invalid_rows,
        *edge_cases,
        *[(outlet, *_random_position(chance)) for outlet in OUTLET_IDS],
        (None, 1.0, 1.0),
    ]


def _generate_seasonality(chance: random.Random) -> list[tuple]:
    labels = ["Favorable", "Moderate", "Un-Favorable", "favorable", None, ""]
    months = [(year, month) for year in (2024, 2025) for month in (1, 6, 10, 11, 12)]
    rows = [
        (distributor_id, *month, chance.choice(labels))
        for distributor_id in DISTRIBUTOR_IDS * 2
        for month in months
    ]
    without_d3_january = [row for row in rows if (row[0], row[2]) != ("D3", 1)]
    return [
        *without_d3_january,
        ("", 2024, 1, "Moderate"),
        (None, 2024, 1, "Moderate"),
        ("D9", 2024, 1, None),
    ]


def _generate_holidays(chance: random.Random) -> list[tuple]:
    dates = [
        "2024-01-15",
        "2024-02-29",
        "2025-02-29",
        "2024-1-5",
        "15/01/2024",
        "2024-06-01\n",
        "2025-01-01",
        "",
        None,
    ]
    return [
        (chance.choice(dates), chance.choice(["Public", "public", "Bank", "", None]))
        for _ in range(60)
    ]


def _random_tags(chance: random.Random) -> tuple:
    return (
        None,
        chance.choice(
            ["school", "hospital", "marketplace", "School", "school;library", None]
        ),
        chance.choice(["bus_stop", None, None, None]),
        chance.choice(["supermarket", " supermarket", None, None]),
        chance.choice(["hotel", "attraction", "guest_house", *[None] * 9]),
    )


def _generate_points(chance: random.Random) -> list[tuple]:
    edge_cases = [
        (None, 0.0),
        (NAN, 0.0),
        (90.0, 180.0),
        (0.0, 360.0),
        *[(0.001, 0.001)] * 60,
    ]
    return [
        (*position, *_random_tags(chance))
        for position in [
            *edge_cases,
            *[_random_position(chance, 0.05) for _ in range(150)],
        ]
    ]


def _generate_shapes(chance: random.Random) -> list[tuple]:
    def make_path(*vertices: tuple) -> list[dict]:
        return [{"lon": lon, "lat": lat} for lon, lat in vertices]

    def make_square(half_side: float) -> list[dict]:
        return make_path(
            (-half_side, -half_side),
            (half_side, -half_side),
            (half_side, half_side),
            (-half_side, half_side),
        )

    edge_cases = [
        (True, [make_square(60.0)]),
        (True, [make_square(1.0), make_square(0.028)]),
        (False, [make_square(0.5)]),
        (None, [make_square(0.02)]),
        (False, [make_path((-3.0, -3.01), (3.0, 3.0))]),
        (True, [make_path((0.01, 0.01))]),
        (True, [None, [], make_square(0.001)]),
        (True, [make_square(0.001), make_path((None, 0.0))]),
        (True, [[*make_square(0.001), None]]),
        (False, [make_path((0.0, 0.0), (0.0, NAN))]),
        (False, [make_path((0.0, 0.0), (0.0, 90.0))]),
        (True, None),
        (True, []),
        (True, [[]]),
    ]
    random_shapes = [
        (
            chance.random() < 0.7,
            [make_path(*[_random_position(chance, 0.06) for _ in range(6)])],
        )
        for _ in range(25)
    ]
    return [
        *[(*shape, None, "school") for shape in edge_cases],
        *[(*shape, *_random_tags(chance)) for shape in random_shapes],
    ]


def _generate_scored_pairs(chance: random.Random) -> list[tuple]:
    pair_generators = {
        "potential": lambda: (
            float(chance.randrange(-2, 30)),
            chance.randrange(-40, 400) / 4,
        ),
        "frontier": lambda: (
            chance.choice([0.0, 0.0, 0.0, 5.0, 80.0]),
            chance.random() * 90,
        ),
        "constraint": lambda: (
            chance.choice([-0.1, 0.0, 0.25, 0.6, 1.0]),
            chance.randrange(-2, 13) / 10,
        ),
    }
    faults = [[], [None], [None], [None], [None, NAN], [None, NAN]]
    rows = [
        (
            name,
            chance.choice(OUTLET_IDS[:30]),
            2022,
            chance.randint(1, 3),
            *pair_generators[name](),
        )
        for name in chance.choices(list(pair_generators), k=300)
    ]
    rows = [_inject_faults(chance, row, faults, 0.05) for row in rows]
    degenerate = [
        ("one", 1.0, 2.0),
        *[("flat", 0.1, 0.1)] * 3,
        *[("Flat", -0.1, 0.2)] * 3,
        ("potential", -1e-6, 1.0),
    ]
    return [
        *rows,
        *[
            (name, "O1", 2022, 1, actual, predicted)
            for name, actual, predicted in degenerate
        ],
    ]


def _generate_delivery_lines(chance: random.Random) -> list[tuple]:
    header = "outlet_id,cal_year,cal_month,distributor_id,sku_id,volume_liters,total_bill_value"
    numeric_faults = [
        "",
        "NA",
        '"N/A"',
        " +7 ",
        "1.",
        ".5",
        "1e2",
        "1e999",
        "1d",
        "Infinity",
        '"1,5"',
        "-3",
        "\u0663",
        "7\t",
    ]
    outlet_faults = ["", "null", " O1", 'O"1']
    faults = [
        outlet_faults,
        [*numeric_faults, "1234567890"],
        ["Jan", '"1"'],
        ["D9"],
        ['"open', '""'],
        *[numeric_faults] * 2,
    ]
    rows = []
    for file_name in ("a.csv", "b.csv", "c.csv"):
        records = [
            (
                chance.choice(OUTLET_IDS[:14]),
                "2025",
                "1",
                "D1",
                f'"K{chance.randrange(4)}, ""é"""',
                f"{volume}.5",
                "9",
            )
            for volume in range(80)
        ]
        body = [
            ",".join(
                _inject_faults(
                    chance, record, faults, 0.15 if file_name != "c.csv" else 0
                )
            )
            for record in records
        ]
        rows += [
            (file_name, line)
            for line in (
                header,
                *body,
                body[0],
                "",
                " ",
                ",,,,,,",
                ",,,,,,,",
                "O1,2025",
            )
        ]
    long_line = 'O1,2025,1,D1,"' + 'x,""' * 20_000 + '",1,'
    return [
        *rows,
        ("a.csv", header),
        ("d.csv", header),
        ("e.csv", ""),
        ("e.csv", long_line),
        *[("f.csv", "junk")] * 2,
    ]
