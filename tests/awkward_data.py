"""Small, seeded input tables covering the edge cases that inputs are allowed to contain.

All data is synthetic, including the deliberately malformed CSV text.
"""

import math
import random
from datetime import date, timedelta

from tests.tables import august, august_at

LARGE_STORE_NBR = 2**40
STORES = [-7, 1, 2, 10, LARGE_STORE_NBR]
FAMILIES = [
    "TEA",
    "tea",
    "TEA ",
    'A, "B"',
    "CAF\u00c9",
    "CAFE\u0301",
    "\U0001f3ee",
    "\uff5e",
    "",
    "__missing__",
]
CSV_HEADER = "id,date,store_nbr,family,sales,onpromotion"


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    history = _generate_history(rng)
    requests = _generate_requests(rng)
    return {
        "daily_sales": history,
        "forecast_requests": requests,
        "stores": [
            (1, "Alder", "North", "corner", 2),
            (2, "Alder", "South", None, 10),
            (10, None, None, "N/A", None),
            (55, "alder ", "North", "super", 17),
            (LARGE_STORE_NBR, "Birch\\", "North", " two\r\nlines ", 1),
        ],
        "oil_prices": [
            (
                day,
                rng.choice(
                    [None, math.nan, *(round(rng.uniform(40, 60), 2) for _ in range(4))]
                ),
            )
            for day in map(august, rng.sample(range(-100, 30), 110))
            if day.weekday() < 5 and day != august(16)
        ],
        "holiday_events": [
            (
                august(rng.randrange(-60, 30)),
                "public",
                rng.choice(
                    ["national", "state", "state", "city", "city", "National", None]
                ),
                rng.choice(["North", "South", "Alder", "Birch\\", None]),
                rng.choice(["", 'a "day", moved\nagain \\', "lone\rreturn", '"', None]),
                rng.choice([False, False, True, None]),
            )
            for _ in range(70)
        ],
        "store_traffic": [
            row
            for store in (1, 2, 66, LARGE_STORE_NBR)
            for day in rng.sample(range(-90, 20), 70)
            for row in [(august(day), store, rng.choice([None, 0, -1, 2**31 - 1, 40]))]
            * rng.choice([1, 1, 3])
        ],
        "submission_template": [(request[0], 0.0) for request in requests],
        "submitted_forecasts": _generate_submissions(
            rng, [request[0] for request in requests]
        ),
        "run_log": _generate_runs(rng),
        "sales_updates": _generate_updates(rng, history, requests),
        "inbound_files": [
            (100 - 7 * index, "week.csv", august_at(33, index % 3), content)
            for index, content in enumerate(_generate_uploads())
        ],
    }


def _random_sales(rng: random.Random) -> float | None:
    if rng.random() < 0.15:
        return rng.choice([None, math.nan, 0.0, 0.0, -0.0, -0.5, -1.0, -30.0, 90_000.0])
    return round(rng.lognormvariate(2, 1), 3)


def _random_promotion(rng: random.Random) -> int | None:
    return rng.choice([0, 0, 0, 0, 1, 2, 5, 12, -1, None])


def _assign_shuffled_ids(
    rng: random.Random, rows: list[tuple], first: int
) -> list[tuple]:
    """Assign sparse ids in random order, then shuffle the rows."""
    permutation = rng.sample(range(len(rows)), len(rows))
    rows_with_ids = [
        (first + index * 2**33, *row)
        for index, row in zip(permutation, rows, strict=True)
    ]
    return rng.sample(rows_with_ids, len(rows_with_ids))


def _generate_history(rng: random.Random) -> list[tuple]:
    days = [date(2015, 12, 10) + timedelta(n) for n in range(30)] + [
        august(n) for n in range(-70, 18)
    ]
    rows = [
        (day, store, family, _random_sales(rng), _random_promotion(rng))
        for store in STORES
        for family in rng.sample(FAMILIES, 5)
        for day in rng.choices(days, k=rng.choice([1, 6, 7, 13, 14, 90, 120]))
    ]
    rows += [(day, 1, "UNKNOWN SALES", None, 0) for day in days[-20:]]
    rows += [
        (day, 1, "CONSTANT", 0.1, 0)
        for day in days[-40:]
        for _ in range(rng.choice([1, 3]))
    ]
    rows += [(day, 2, "RETURNS", -2.0, _random_promotion(rng)) for day in days[-30:]]
    rows += [(day, 2, "LATE START", _random_sales(rng), 1) for day in days[-5:]]
    rows += [
        (day, 10, "DEAD", None if n == 6 else float(n == 14), 0)
        for n, day in enumerate(days[-60::2])
    ]
    # Add skew: one series holds about a third of all rows, most of them on a single day.
    rows += [
        (
            rng.choice([august(3), rng.choice(days)]),
            1,
            "TEA",
            _random_sales(rng),
            _random_promotion(rng),
        )
        for _ in range(500)
    ]
    return _assign_shuffled_ids(rng, rows, first=-(2**41))


def _generate_requests(rng: random.Random) -> list[tuple]:
    series = [
        (store, family)
        for store in [*STORES, 55, 99]
        for family in rng.sample([*FAMILIES, "NEW"], 6)
    ]
    series += [
        (1, "UNKNOWN SALES"),
        (1, "CONSTANT"),
        (2, "RETURNS"),
        (2, "LATE START"),
        (10, "DEAD"),
    ]
    rows = [
        (august(day), store, family, _random_promotion(rng))
        for store, family in series
        for day in rng.choices(range(16, 34), k=8)
    ]
    rows += [
        (august(rng.choice([18, 25, 26])), 1, "TEA", _random_promotion(rng))
        for _ in range(150)
    ]
    return _assign_shuffled_ids(rng, rows, first=1)


def _generate_updates(
    rng: random.Random, history: list[tuple], requests: list[tuple]
) -> list[tuple]:
    rows = rng.sample(history, 150) + [row for row in history if row[3] == "LATE START"]
    rows += [
        (*request[:4], _random_sales(rng), request[4])
        for request in rng.sample(requests, 300)
    ]
    rows += [
        (2 + index, august(index), 1, "FOUND", _random_sales(rng), None)
        for index in range(10)
    ]
    messages = []
    for row_id, day, store, family, sales, promotion in rows:
        for _ in range(rng.choice([1, 1, 2, 4])):
            values = rng.choice(
                [
                    (day, store, family, sales, promotion),
                    (day, store, family, _random_sales(rng), promotion),
                    (day, store, family, None, _random_promotion(rng)),
                    (day - timedelta(9), store, rng.choice(FAMILIES), sales, promotion),
                ]
            )
            messages.append(
                (
                    august_at(
                        rng.choice([18, 24, 40]), rng.choice([0, 11.9999, 12, 23.5])
                    ),
                    row_id,
                    *values,
                )
            )
    updates = _assign_shuffled_ids(rng, messages, first=5)
    return updates + rng.sample(updates, 60) + updates[:1] * 200


def _generate_submissions(rng: random.Random, request_ids: list[int]) -> list[tuple]:
    rows_by_file = {
        "good.csv": [(row_id, rng.uniform(-1, 20)) for row_id in request_ids],
        "GOOD.csv": [(row_id, 3.0) for row_id in request_ids],
        "short.csv": [(row_id, 1.0) for row_id in request_ids[5:]],
        "padded.csv": [
            (row_id, 1.0) for row_id in [*request_ids[3:], request_ids[4], -5, -5]
        ],
        "unusable.csv": [
            (row_id, rng.choice([None, math.nan, math.inf, -math.inf, -1.0]))
            for row_id in request_ids
        ],
        "foreign.csv": [(-6, 1.0)],
    }
    return [(path, *row) for path, rows in rows_by_file.items() for row in rows]


def _generate_runs(rng: random.Random) -> list[tuple]:
    scores = [None, math.nan, 0.4, 0.4, 0.55, 0.7]
    runs = [
        (
            august_at(1, rng.choice([0, 23.9999999])),
            rng.choice(["b", "B", "\U0001f3ee", "\uff5e"]),
            rng.choice(["mean", "Mean", "trees"]),
            rng.choice(scores),
            rng.choice(scores),
            rng.choice(["good.csv", "short.csv", "other.csv", "", None]),
            rng.choice(["", None, 'line\n"two"']),
        )
        for _ in range(40)
    ]
    runs += [
        (august_at(2), "flat", "constant", 0.1, score, None, None)
        for score in (0.2, 0.3, 0.5)
    ]
    return [
        *runs,
        *runs[:5],
        (august_at(2), "unscored", "idle", None, None, None, None),
    ]


def _generate_uploads() -> list[str | None]:
    lines = [
        "1,2017-09-01,1,TEA,1.5,0",
        '"2","2017-09-01","+1","A, ""B""","1e3","NA"',
        "",
        "3,2017-09-02,-1, TEA ,-.5,",
        "1,2017-09-01,1,TEA,2.5,0",
        '9223372036854775807,0001-01-01,1,"""",5.,2147483647',
        "9223372036854775808,2017-09-01,1,TEA,1,0",
        "4,2017-09-01,1,TEA,1,2147483648",
        "4,2017-02-29,1,TEA,1,0",
        "4,2017-9-1,1,TEA,1,0",
        "4,2017-09-01, 1,TEA,1,0",
        "4,2017-09-01,1,TEA,1e999,0",
        "4,2017-09-01,1,TEA,Infinity,0",
        "4,2017-09-01,1,TEA,1d,0",
        "4,2017-09-01,1,TEA,1,1.0",
        "4,2017-09-01,\u0661,TEA,1,0",
        '4,2017-09-01,1,12" PLATE,1,0',
        '4,2017-09-01,1,"TEA"x,1,0',
        '4,2017-09-01,1,"TEA,1,0',
        "4,2017-09-01,1,TEA,1",
        "4,2017-09-01,1,TEA,1,0,",
        '4,2017-09-01,1,"",1,0',
        "x,2017-09-01,1,null,1,0",
        " ",
        CSV_HEADER,
    ]
    base_csv = "\n".join([CSV_HEADER, *lines])
    return [
        base_csv,
        base_csv,
        "\ufeff" + "\r\n".join([CSV_HEADER, *reversed(lines), ""]),
        'note,"sales",family,onpromotion,store_nbr,date,id,note\n'
        '"x,y",7,TEA,1,2,2017-09-03,3,\n,8,a\rb,1,2,2017-09-03,5,\r',
        f"{CSV_HEADER}\n6,2017-09-01,1,TEA,1,0\r",
        f"{CSV_HEADER},id\n1,2017-09-01,1,TEA,1,0,1",
        f"{CSV_HEADER.upper()}\n{lines[0]}",
        f'{CSV_HEADER},no"te\n{lines[0]},',
        f"\n{base_csv}",
        CSV_HEADER,
        "\ufeff\r\n\n",
        "\r",
        "",
        "",
        None,
        None,
    ]
