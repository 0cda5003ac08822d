"""Generate a small edge-case dataset. All data, including the malformed text, is synthetic."""

import random
from datetime import timedelta
from itertools import count
from pathlib import Path

from cashtide.sources.schemas import PAYOUT_HEADER, ROUTING_CODES, SHEET_HEADERS
from tests.support.rows import (
    RUN_DATE,
    make_cashout,
    cents,
    day,
    date_range,
    make_sheet_export,
    parse_utc,
    write_rows,
)

FIRST_DAY = day("2025-01-01")
SPECIAL_CHARS_NAME = "o'k\\ ${x} \U0001f4b8/é"

# Segment name -> (payout dates, daily amount function). Each has a provider of the same name.
SERIES_SHAPES = {
    "flat": (date_range(FIRST_DAY, 397), lambda rng, n: 250),
    "zeros": (date_range(day("2025-11-20"), 74), lambda rng, n: rng.choice([0, None])),
    "refunds": (
        date_range(day("2025-05-01"), 90, 3),
        lambda rng, n: -rng.uniform(5, 90),
    ),
    "fading": (
        date_range(day("2025-10-05"), 120),
        lambda rng, n: 1250 - 10 * n + rng.gauss(0, 9),
    ),
    "kinked": (
        date_range(FIRST_DAY, 397),
        lambda rng, n: 99 + 4 * abs(n - 150) + rng.gauss(0, 9),
    ),
    "mondays": (
        date_range(day("2025-06-23"), 32, 7),
        lambda rng, n: rng.uniform(50, 99),
    ),
    "days_29": (date_range(day("2026-01-04"), 29), lambda rng, n: rng.uniform(1, 9)),
    "days_30": (date_range(day("2026-01-03"), 30), lambda rng, n: rng.uniform(1, 9)),
    "idle_18": (
        date_range(RUN_DATE - timedelta(18), 40, -1),
        lambda rng, n: rng.uniform(1, 9),
    ),
    "idle_30": (
        date_range(RUN_DATE - timedelta(30), 40, -1),
        lambda rng, n: 2**n / 100,
    ),
    "idle_31": (
        date_range(RUN_DATE - timedelta(31), 40, -5),
        lambda rng, n: rng.uniform(1, 9),
    ),
    "rare": (date_range(day("2025-04-01"), 7, 45), lambda rng, n: rng.uniform(1, 9)),
    "unlisted": (
        date_range(day("2025-06-01"), 99, 2),
        lambda rng, n: rng.uniform(1, 9),
    ),
}


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    runs = _make_runs(rng)
    tables = {
        "wallet_transactions": _make_ledger(rng),
        "segment_rules": _make_rules(),
        "segment_registry": _make_registry(),
        "holiday_calendar": _make_calendar(rng),
        "forecast_runs": runs,
        "forecast_points": _make_points(rng, runs),
        "saved_models": _make_saved_models(),
        "payout_csv_lines": _make_payout_lines(rng),
        "sheet_exports": _make_sheet_exports(rng),
        "funding_rows": _make_funding_rows(rng),
        "holiday_rules": _make_holiday_rules(random.Random(seed)),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def _make_ledger(rng: random.Random) -> list[dict]:
    txn_ids = count(-100)
    rows = [
        make_cashout(
            next(txn_ids),
            ds,
            amount_fn(rng, n),
            cod_provider=name,
            des_transaction_type=None,
        )
        for name, (days, amount_fn) in SERIES_SHAPES.items()
        for n, ds in enumerate(days)
    ]
    code_choices = (
        [
            "ZAMP",
            "ZAMP",
            "MANUAL",
            "MANUAL",
            " manual",
            "MANUAL\t",
            SPECIAL_CHARS_NAME,
            "",
            None,
        ],
        ["GUATEMALA", "PERU", "guatemala", "", None],
        ["SENT_TO_CRYPTO", "SENT_TO_CRYPTO", "SENT_TO_BANK", "ſent_to_crypto", None],
        ["DLOCAL", "WISE", None],
        ["GTQ", "PEN", "", None],
    )
    for _ in range(3000):
        timestamp = parse_utc("2024-12-25") + timedelta(hours=rng.randrange(415 * 24))
        amount = rng.choice([None, 0, -5, 5, 10, 10, rng.random() * 99])
        row = make_cashout(next(txn_ids), timestamp, amount)
        row.update(zip(ROUTING_CODES, map(rng.choice, code_choices)))
        row["id_wallet"] = rng.choice([None, 2, 2, 2, 3, rng.randrange(-9, 40)])
        row["is_cashout"] = rng.choice(["1"] * 30 + ["0", "01", "1 ", "true", None])
        row["dat_posted"] += timedelta(
            seconds=rng.choice([0, 0, 9, -9, 86400, 86401, 4_000_000])
        )
        rows.append(row)
    boundaries = [
        "2024-12-31 23:59:59.999999",
        "2025-01-01",
        "2026-02-01 23:59:59.999999",
        "2026-02-02",
    ]
    rows += [
        make_cashout(next(txn_ids), timestamp, 1)
        for timestamp in [*boundaries, "1969-12-31", "2099-01-01"]
    ]
    rows.append(make_cashout(2**63 - 1, "2025-03-03", 1, dat_transaction=None))
    rows += [
        make_cashout(
            next(txn_ids),
            "2025-08-08",
            f"999999999999999{n}.9{n}",
            cod_provider="unlisted",
        )
        for n in range(7, 10)
    ]
    return rows + rng.choices(rows[-3000:], k=60)


def _make_rules() -> list[dict]:
    rules = [{"segment": name, "providers": [name]} for name in SERIES_SHAPES] + [
        {
            "segment": "zamp",
            "providers": ["ZAMP", "ZAMP"],
            "transaction_types": ["SENT_TO_CRYPTO"],
        },
        {"segment": "zamp", "providers": ["ZAMP", None], "countries": ["PERU", ""]},
        {
            "segment": "wise",
            "providers": ["MANUAL"],
            "pay_flows": ["WISE"],
            "except_country": "PERU",
        },
        {
            "segment": "dlocal",
            "providers": ["MANUAL"],
            "except_country": "GUATEMALA",
            "except_currency": "GTQ",
        },
        {"segment": "", "currencies": ["PEN"]},
        {
            "segment": SPECIAL_CHARS_NAME,
            "providers": [SPECIAL_CHARS_NAME, "MANUAL"],
            "countries": ["PERU"],
        },
        {"segment": "～", "providers": [SPECIAL_CHARS_NAME]},
        {"segment": "never", "providers": ["ZAMP"], "currencies": []},
        {"segment": "never", "pay_flows": [None]},
    ]
    return [
        {"rule_id": rule_id, **rule} for rule_id, rule in enumerate(rules, start=-1)
    ]


def _make_registry() -> list[dict]:
    names = [name for name in SERIES_SHAPES if name != "unlisted"]
    names += [
        "zamp",
        "wise",
        "dlocal",
        "",
        SPECIAL_CHARS_NAME,
        "never",
        "without_rules",
    ]
    countries = [None, [], [None], ["US", "UK", None], ["GB", "US", "GB"]]
    countries += [["US", "XX"], ["CO", "US"]]
    columns = [None, [], ["wise", "wise", None, "total", "nowhere"]]
    columns += [["bamboo_co", "wise"], ["more"]]
    return [
        {
            "segment": name,
            "report_order": n // 2 - 1,
            "display_name": f"[{name}] a/b\\c*d?: \U0001f4b8 and more text",
            "holiday_countries": countries[n % len(countries)],
            "sheet_columns": columns[n % len(columns)],
        }
        for n, name in enumerate(names)
    ]


def _make_calendar(rng: random.Random) -> list[dict]:
    holidays = {
        (
            country,
            FIRST_DAY + timedelta(rng.randrange(-10, 450, 4)),
            rng.choice("aAbé") + " day",
        )
        for country in ("CO", "US", "GB", "UK")
        for _ in range(25)
    }
    holidays |= {("CO", ds, "long break") for ds in date_range(day("2026-01-08"), 13)}
    holidays |= {("CO", day("2026-02-10"), "never seen before"), ("GB", RUN_DATE, "")}
    return [
        dict(zip(("country", "ds", "holiday"), holiday)) for holiday in sorted(holidays)
    ]


def _make_holiday_rules(rng: random.Random) -> list[dict]:
    """Generate rules clustered at year end, where observed dates collide and cross into the next year."""
    dates = [(12, day) for day in range(19, 32)] + [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 29),
        (2, 30),
    ]
    dates += [(13, 1), (None, 5), (5, None), (0, 0), (-1, 1), (7, 19)]
    rules = [
        {
            "country": rng.choice(["GT", "GT", "PE", "XX"]),
            "holiday": rng.choice("aAbcé") + " day",
            "scope": rng.choice(["public"] * 6 + ["bank", "regional", None]),
            "anchor": rng.choice(["date"] * 8 + ["easter", "moon", None]),
            **dict(zip(("month", "day"), rng.choice(dates))),
            "offset_days": rng.choice([None] * 5 + [0, 2, -47]),
            "weekday": rng.choice([None] * 5 + [0, 5, 6]),
            "observance": rng.choice(
                ["next_free"] * 4 + ["nearest", "sunday", "never", None]
            ),
            "first_year": rng.choice([None] * 5 + [2026]),
            "last_year": rng.choice([None] * 5 + [2025]),
        }
        for _ in range(120)
    ]
    return [
        {"rule_id": rule_id, **rule} for rule_id, rule in enumerate(rules + rules[:20])
    ]


def _make_runs(rng: random.Random) -> list[dict]:
    dates = [*date_range(day("2025-12-20"), 6, 6), RUN_DATE, RUN_DATE]
    segments = ["zamp", "zamp", "dlocal", "", SPECIAL_CHARS_NAME, "～", "never"]
    return [
        {
            "run_id": run_id,
            "id_wallet": rng.choice([2, 2, 3]),
            "segment": rng.choice(segments),
            "run_date": rng.choice(dates),
        }
        for run_id in range(-5, 95)
    ]


def _make_points(rng: random.Random, runs: list[dict]) -> list[dict]:
    def sample_amount():
        return cents(
            rng.choice([None, -4, 0, 2.5, 3.5, 10, 1234567890123.5, rng.random() * 30])
        )

    rows = [
        {"run_id": run["run_id"], "ds": ds, "yhat": sample_amount()}
        | {"yhat_lower": sample_amount(), "yhat_upper": sample_amount()}
        for run in [*runs, {"run_id": 999, "run_date": RUN_DATE}]
        for ds in date_range(
            run["run_date"] - timedelta(rng.choice([-3, 0, 9, 50])),
            rng.choice([0, 2, 16, 31, 45, 45]),
            rng.choice([1, 1, 1, 7]),
        )
        if rng.random() < 0.9
    ]
    return rows + rng.choices(rows, k=200)


def _make_saved_models() -> list[dict]:
    valid_model = {
        "id_wallet": 2,
        "segment": "zamp",
        "holiday_country": "CO",
        "first_ds": day("2025-12-01"),
        "last_ds": day("2026-01-10"),
        **{"y_scale": 100.0, "k": -0.9, "m": 1.1, "sigma": 0.1, "edge_effect": 0.2},
        "changepoints": [{"t": 0.2, "delta": 0.0}, {"t": 0.5, "delta": -0.3}],
        "weekly": [0.1, -0.2, 0.3, 0.0, 0.05, -0.06],
        "holidays": [{"holiday": "long break", "effect": 0.4}] * 2,
    }
    overrides = [
        {},
        {"y_scale": -3.0, "sigma": -0.2, "holiday_country": "UK"},
        {"changepoints": [], "holidays": [], "holiday_country": "XX"},
        {"changepoints": [{"t": 1.3, "delta": 2.0}, {"t": -1.0, "delta": 0.1}]},
        {"first_ds": day("1969-11-01"), "last_ds": day("1969-12-20")},
        {"first_ds": day("2026-01-10")},
        {"first_ds": day("2026-03-01")},
        *(
            {name: None}
            for name in ("k", "y_scale", "changepoints", "weekly", "holidays")
        ),
        *({"m": float(value)} for value in ("nan", "inf", "-inf")),
        *(
            {"weekly": [0.0] * 5 + tail}
            for tail in ([], [None], [float("nan")], [0.0, 0.0])
        ),
        *(
            {"changepoints": [entry]}
            for entry in (None, {"t": 0.1}, {"t": float("inf"), "delta": 0.0})
        ),
        *(
            {"holidays": [entry]}
            for entry in (None, {"effect": 0.1}, {"holiday": "a day"})
        ),
    ]
    return [
        {"model_id": model_id, **valid_model, **override}
        for model_id, override in enumerate(overrides)
    ]


def _make_payout_lines(rng: random.Random) -> list[dict]:
    timestamps = [
        "2025-02-29 10:00:00",
        "2025-03-01 24:00:00",
        "2025-3-1 10:00:00",
        "2025-03-01",
        "NA",
    ]
    timestamps += [
        "2025-03-01T10:00:00",
        "0000-01-01 00:00:00",
        "2025-09-07 00:30:00",
        '""',
    ]
    amounts = [
        "0.005",
        "-0.005",
        "1.004",
        "+.5",
        "5.",
        "1E2",
        "1e16",
        "1d",
        "NaN",
        "١",
        "",
        ".",
    ]
    amounts += ['"1,000"', '" 7 "', "\t8 ", "0x10", '"NA"']
    routes = [
        ("BAMBOO", "COLOMBIA"),
        ("COBRE", "COLOMBIA"),
        ('"MANUAL"', " COLOMBIA\t"),
    ] * 2
    routes += [
        ("cobre", "COLOMBIA"),
        ("NA", "PERU"),
        ("X", ""),
        ("X", "UNITED KINGDOM"),
    ]
    routes += [('"say ""hi"""', '"A, B"')]
    txn_types = ["SENT_TO_BANK"] * 5 + ["SENT_TO_CRYPTO", "sent_to_bank", "NA"]
    lines = [
        "",
        " ",
        ",,,,",
        ",,,",
        ",,,,,",
        'a,"b,c,d,e',
        'a,b"c,d,e,f',
        'a,"b"c,d,e,f',
    ]
    lines += [
        'a, "b",c,d,e',
        'a,b,c,"d,e"',
        "a,b,c\rd,e,f\r",
        f'a,b,c,d,"{"x" * 70_000}"',
    ]
    for _ in range(1500):
        valid_timestamp = f"{parse_utc('2025-05-01') + timedelta(hours=rng.randrange(282 * 24)):%Y-%m-%d %H:%M:%S}"
        timestamp = valid_timestamp if rng.random() < 0.95 else rng.choice(timestamps)
        amount = (
            f"{rng.uniform(-20, 300):.3f}"
            if rng.random() < 0.9
            else rng.choice(amounts)
        )
        lines.append(
            ",".join([timestamp, amount, *rng.choice(routes), rng.choice(txn_types)])
        )
    lines = [",".join(PAYOUT_HEADER)] * 3 + lines + lines[-9:]
    return [
        {"file_id": n % 3, "line_no": n // 3 + 1, "line_text": line}
        for n, line in enumerate(lines)
    ]


def _make_sheet_exports(rng: random.Random) -> list[dict]:
    labels = [
        "2025-03-01",
        "2025-03-02",
        "\u00a02025-04-30\ufeff",
        "2024-12-31",
        "2026-02-02",
    ]
    labels += ["2025-02-30", "1/3/2025", "", " ", '"sub\r\ntotal ""a"""']
    cells = ["", "", "1", "1.0", "0", "-0", "2.5", '"1,500.50"', '"1.234,56"']
    cells += ["\u20037\t", "1e3"]
    cells += [
        ".5",
        "5.",
        "-",
        "$5",
        "(5)",
        "1d",
        "NaN",
        "1e999",
        '","',
        " ",
        '"1""2"',
        "1 000",
    ]
    column_names = [
        "Total",
        "Wise",
        "Wise",
        '"Bamboo CO"',
        "More",
        "wise",
        "Wise ",
        "",
        '"a""b"',
    ]
    malformed_lines = ["1", ",,,,,,,,,,,,", '"open', 'a"b', '"a"b', " "]

    def make_csv_body() -> str:
        header = rng.sample(column_names, rng.randrange(1, 7))
        header.insert(rng.randrange(2), rng.choice(["Date/Platform"] * 9 + ["Date"]))
        lines = [",".join(header)] + [
            ",".join(rng.choice(labels if "Date" in name else cells) for name in header)
            for _ in range(rng.choice([0, 3, 9, 9]))
        ]
        position = rng.randrange(len(lines) + 1)
        lines.insert(
            position, "" if rng.random() < 0.8 else rng.choice(malformed_lines)
        )
        return rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(
            ["", "\n", "\r\n\r\n"]
        )

    bodies = [make_csv_body() for _ in range(150)]
    bodies += [None, "", "\r\n\n"]
    bodies += [",".join(SHEET_HEADERS) + "\n2025-03-01" + ",2" * 26, "Total\n \n7"]
    rows = [
        make_sheet_export(export_id, rng.choice([1, rng.randrange(30)]), text)
        | {"fetched_at": parse_utc(rng.choice(labels[:2]))}
        for export_id, text in enumerate(bodies)
    ]
    for n, status in enumerate([None, 299, 300]):
        rows.append(make_sheet_export(200 + n, 40 + n, "Total\n1", http_status=status))
    for n, text in enumerate(["", "a\nb", "a\nb\n"]):
        rows.append(make_sheet_export(300 + n, 50, "", csv_text=text))
    return rows


def _make_funding_rows(rng: random.Random) -> list[dict]:
    rows = [
        {
            "id": rng.choice([0, None, row_id, row_id, -row_id]),
            "sheet_id": rng.randrange(55),
            "date_label": rng.choice(
                ["2025-03-01", "2025-03-02", "2020-01-01", "", None]
            ),
            "total": rng.choice([None, 1.5]),
        }
        for row_id in range(200)
    ]
    return [*rows, *rows[:20], {"id": 2**63 - 1, "sheet_id": 99}]
