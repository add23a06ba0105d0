"""A small dataset with many edge cases. All data, including the malformed strings, is synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import product

from airledger.schemas import POLLUTANTS
from tests.support.tables import (
    parse_timestamp,
    body,
    element,
    epoch,
    make_reading,
    make_response,
)

NAN, INF = float("nan"), float("inf")
LARGE_ID = 2**53 + 1

# Covers chained neighbours, neighbours across the antimeridian and pole, duplicate or missing names, and an invalid latitude.
PROVINCE_ROWS = [
    (1, "Alpha", 10.0, 100.0),
    (2, "Béta", 10.3, 100.0),
    (3, "Alpha", 10.6, 100.1),
    (4, None, -20.0, 179.9),
    (5, "", -20.0, -179.9),
    (6, "North", 89.9, 0.0),
    (LARGE_ID, "Polar", 89.9, 180.0),
    (8, "Nowhere", 95.0, 10.0),
    (-9, "Silent", 10.0, 100.3),
]
REPORTING_IDS = [1, 2, 3, 4, 5, 6, LARGE_ID, 77]
# The periods span year boundaries, a leap day and New York's daylight saving time (DST) transitions.
PERIOD_START_DATES = [
    "2018-12-30",
    "2020-02-28",
    "2022-12-31",
    "2023-03-11",
    "2023-11-04",
    "2024-03-09",
]
EDGE_CASE_CONCENTRATIONS = [None, NAN, INF, -INF, -9999.0, 0.0, 5000.0]
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"list": []}',
    '{"list": null}',
    '{"list": ""}',
    '{"list": 3}',
    '{"list": {"dt": 1700000000}}',
    '[{"list": [{"dt": 1700000000}]}]',
    '{"list": [{"dt": 1700000000}]',
    '{"list": [{"dt": 1700000000}, {"dt": 17',
    '{"list": [{"dt": 1700000000}]}}',
    '{"list": [{"dt": 1700000000}]} trailing',
    '{"list": [{"dt": 1700000000}]}{"list": []}',
    '{"list": [{"dt": 1700000000}]},"x":1',
    '{"list": [{"dt": 1700000000}]},"complete":true} junk',
    '{"list": [{"dt": 1700000000}]},{"seal":1}]} junk',
    '{"list": [{"dt": 1700000000}]}],"x":[1',
    '1],"parts":[{"list": [{"dt": 1700000000}]}',
    "{'list': [{'dt': 1700000000}]}",
    ' {\n"list" : [ 7, null, [], {"dt": 1.7e9, "main": 3, "components": []}, {"dt": 1700000000.5}, {"dt": "1"} ] }\n',
    '{"list": [{"components": {"co": "n/a", "no": "12", "o3": true, "so2": {}, "nh3": "NaN", "pm10": -1}, "dt": -5}]}',
]


def generate_edge_case_tables() -> dict[str, list]:
    """Generate deterministic edge-case rows, keyed by table name."""
    rng = random.Random(7)
    return {
        "province": PROVINCE_ROWS,
        "population": _generate_population(rng),
        "air_pollution": _generate_readings(rng),
        "reading_feed": _generate_feed(rng),
        "api_responses": _generate_responses(rng),
        "run_log": _generate_run_log(rng),
        "gazetteer": _generate_gazetteer(rng),
        "population_sheet": _generate_population_sheet(rng),
    }


def _generate_population(rng: random.Random) -> list[tuple]:
    historical_rows = [
        (province_id, year, rng.choice([None, NAN, 0.0, -1.0, 1000.0, 2500.0, 40000.0]))
        for province_id, year in product(REPORTING_IDS, (2017, 2018, 2020))
    ]
    latest_counts = zip(
        [1, 2, 3, 4, 5, LARGE_ID, 99],
        [500.0, 0.0, NAN, None, -4.0, 900.0, 1.0],
        strict=True,
    )
    return historical_rows + [
        (province_id, 2022, count) for province_id, count in latest_counts
    ]


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = []
    for province_id, start in product(REPORTING_IDS, PERIOD_START_DATES):
        values = dict.fromkeys(POLLUTANTS, 37.5)
        time = parse_timestamp(start)
        aqi = rng.randint(1, 5)
        while time < parse_timestamp(start) + timedelta(days=3):
            for name in POLLUTANTS:
                if rng.random() < (0.15 if name in ("co", "no") else 0.8):
                    values[name] = rng.choice(
                        [0.1, 0.2, 0.3, 36.0, 37.5, 39.0, 41.0, 80.0, 120.0]
                    )
            aqi = (
                rng.choice([None, 0, 1, 3, 4, 4, 5, 6]) if rng.random() < 0.25 else aqi
            )
            edge_case_values = {
                name: rng.choice(EDGE_CASE_CONCENTRATIONS)
                for name in POLLUTANTS
                if rng.random() < 0.03
            }
            province_overrides = (
                {"nh3": None, "no": 0.0, "so2": 0.1} if province_id in (3, 4) else {}
            )
            if province_id == 5 and start > "2023-06":
                aqi = None
            created_at = parse_timestamp("2024-03-10 02:00") + timedelta(
                minutes=15 * rng.randrange(12)
            )
            concentrations = values | edge_case_values | province_overrides
            rows.append(
                make_reading(
                    province_id,
                    time,
                    air_quality_index=aqi,
                    created_at=created_at,
                    **concentrations,
                )
            )
            time += timedelta(
                minutes=rng.choices(
                    [60, 20, 61, 120, 240, 300, 1500], [85, 6, 2, 3, 2, 1, 1]
                )[0]
            )
    return rows


def _generate_feed(rng: random.Random) -> list[dict]:
    rows = []
    for record_id in range(900):
        is_hot_key = record_id % 2 == 0
        start = (
            "2022-12-31"
            if is_hot_key
            else rng.choice([*PERIOD_START_DATES, "2024-06-01"])
        )
        pm2_5 = rng.choice(
            [10.0, 25.0, 25.0, 45.0, 45.0, rng.choice(EDGE_CASE_CONCENTRATIONS)]
        )
        components = {"pm2_5": pm2_5, "co": 1.5}
        rows.append(
            {
                "record_id": record_id,
                "batch_id": record_id // 2 + rng.randrange(3),
                "province_id": 1 if is_hot_key else rng.choice([*REPORTING_IDS, None]),
                "fetched_at": parse_timestamp("2024-05-30 00:00:00.5")
                + timedelta(hours=12 * rng.randrange(6)),
                "dt": (
                    None
                    if rng.random() < 0.02
                    else epoch(start) + 3600 * rng.randrange(50)
                ),
                "main": rng.choice(
                    [
                        None,
                        {"aqi": None},
                        {"aqi": 2},
                        {"aqi": 2},
                        {"aqi": 4},
                        {"aqi": 5},
                    ]
                ),
                "components": None if rng.random() < 0.03 else components,
            }
        )
    return rows + rng.sample(rows, 40)


def _generate_responses(rng: random.Random) -> list[dict]:
    times = [
        "2022-12-31 23:00",
        "2023-01-01",
        "2023-01-31",
        "2023-03-12 02:00",
        "2024-06-03",
        "2024-06-03 13:00",
    ]
    rows = [make_response(1000 + i, text) for i, text in enumerate(EDGE_CASE_BODIES)]
    for response_id in range(150):
        _, _, lat, long = rng.choice([*PROVINCE_ROWS[:4], (0, None, 1.0, 1.0)])
        elements = [
            element(rng.choice(times), rng.randint(1, 5), pm2_5=rng.randrange(90))
            for _ in range(3)
        ]
        rows.append(
            make_response(
                response_id,
                body(*elements),
                fetched=rng.choice(
                    [
                        "2024-06-01 08:00:00.2",
                        "2024-06-01 08:00:00.7",
                        "2024-06-03 12:00:01",
                    ]
                ),
                request_id=rng.randrange(35),
                attempt=rng.randint(1, 7),
                province_id=rng.choice([1, 2, 77, None]),
                lat=lat,
                long=long,
                endpoint=rng.choice(["history", "history", "current"]),
                status_code=rng.choice([200, 200, 200, 200, None, 502, 503, 504, 429]),
            )
        )
    return rows + rng.sample(rows, 15)


def _generate_run_log(rng: random.Random) -> list[tuple]:
    configs = [None, "null", "{}", '{"province_ids": [1, 2']
    configs += [
        json.dumps({"province_ids": ids}) for ids in (REPORTING_IDS, REPORTING_IDS[3:])
    ]
    logs = [None, "", "t - j - INFO - fine\n", "t - j - ERROR - \n"]
    logs += ["t - j - ERROR - Gave 503 - try 12\nt - j - ERROR - Later\n"]
    rows = {}
    for _ in range(260):
        time = datetime.fromtimestamp(
            epoch("2024-03-10 01:30") + 900 * rng.randrange(10), UTC
        )
        logged_at = rng.choice(
            [f"{time:%F %T}"] * 3 + [f"{time:%F %T}.000000", f"{time:%F %T}.000001"]
        )
        if rng.random() < 0.06:
            logged_at = rng.choice(["", "soon", "2024", "2024-02-30 10:00:00"])
        job_name = rng.choice(["north", "North", "south"])
        run_id = rng.choice([*range(1, 15), 70_000, LARGE_ID])
        status = rng.choice(["start", "start", "fail", "success", "success", "FAIL"])
        rows[job_name, run_id, logged_at, status] = (
            rng.choice(configs),
            rng.choice(logs),
        )
    return [(*key, *values) for key, values in rows.items()]


def _generate_gazetteer(rng: random.Random) -> list[tuple]:
    names = [
        "Alpha",
        "Alpha ",
        "\N{IDEOGRAPHIC SPACE}Béta\N{NO-BREAK SPACE}",
        "\tALPHA",
    ]
    names += ['Comma, "quoted"', "Two\nlines", "a\r\nb", "back\\", " ", "NA", None]
    lats = [
        "10.0",
        "10.25",
        " 10.5 ",
        "+1e1",
        "-20.1",
        "89.95",
        "91",
        "10,5",
        "inf",
        "1d",
        "N/A",
        "",
        None,
    ]
    longs = ["100.0", "100.05", "100.", "179.95", "-180", "181", "null", None]
    rows = [(0, None, "only a local name", None, "", "NaN", "NULL", "a remark")]
    rows += [
        (place_id, "First", None, "District", f"Twin {place_id}", "10.0", "100.0", None)
        for place_id in (1, 2)
    ]
    for i in range(1, 160):
        name_fields = [rng.choice(names) for _ in range(4)]
        rows.append(
            (
                i * 10**10,
                *name_fields,
                rng.choice(lats),
                rng.choice(longs),
                rng.choice(names),
            )
        )
    rng.shuffle(rows)
    return rows


def _generate_population_sheet(rng: random.Random) -> list[tuple]:
    labels = ["Alpha Province", " Alpha Province Province\t", "POLAR", "Plr Province"]
    labels += ["Béta Province", "Be\N{COMBINING ACUTE ACCENT}ta Province"]
    labels += [
        "North",
        "North Province",
        "South",
        "Unheard of Province",
        " Province",
        None,
    ]
    rows = []
    for row_order in range(220):
        region = rng.choice(["North", "South", None])
        age_group = rng.choice(["Total"] * 3 + ["total", "Total ", "0-4", None])
        counts = [rng.choice([None, -1.0, 0.0, 100.0, 100.5, 200.0]) for _ in range(3)]
        rows.append(
            (row_order * 3, region, rng.choice(labels), age_group, *counts, None)
        )
    return rows
