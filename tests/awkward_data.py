"""Generate small input tables with a high density of edge cases.

All data is synthetic, including the malformed JSON. Values are sampled from short lists, so ties,
duplicates, nulls and rounding midpoints are common. Keys are skewed: the client 'chain' has about
a third of the rows, and the visitor 'crawler' about a third of the events.
"""

import json
from datetime import date, datetime, timedelta, timezone
from random import Random

from nightmart.quality.checks import get_check_names
from nightmart.sources.schemas import ADS, BOOKINGS, CATEGORIES, SETTINGS_TABLES, WEB

# client: (date_shift, reconciliation threshold, window days, configured categories, days stale)
DEPLOYMENT_SPECS = {
    "chain": (False, None, None, CATEGORIES, 0),
    "shifted": (True, 8, 7, CATEGORIES, 40),
    "ahead": (True, 0, 2, CATEGORIES, -3),
    "no bookings": (False, 50, 14, (WEB, ADS), 1),
    "one day": (False, -1, 1, CATEGORIES, 0),
    "no window": (True, 10, 0, CATEGORIES, 2),
    "web only": (True, None, -3, (WEB,), 5),
    "empty diary": (False, 25, 3, CATEGORIES, 0),
    "silent": (True, None, 28, CATEGORIES, 0),
    "unlisted é": (False, None, 5, (), 0),
}
CLIENTS = [
    *(name for name in DEPLOYMENT_SPECS if name != "silent"),
    "former",
    *["chain"] * 4,
]
CAMPAIGNS = [
    "Promo",
    "promo",
    "PROMO ",
    "Été ✨",
    "ÉTÉ ✨",
    "Ｚ",
    "😀",
    "Brand",
    "(not set)",
    "",
    None,
]
LABELS = ["cpc", "CPC", "email", "(none)", " ", "", None]
AMOUNTS = [
    0.0,
    -0.0,
    0.005,
    1.005,
    -1.015,
    2.675,
    0.333333,
    10.0,
    10.0,
    250.125,
    4e9 + 0.01,
    None,
]
COUNTS = [0, 0, 1, 1, 2, 3, 8, 10, 11, 200, -1, None]
START_TIME = datetime(2020, 12, 31, 23, tzinfo=timezone.utc)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    random = Random(seed)
    ads = [_generate_ad_row(random) for _ in range(900)]
    bookings = [_generate_booking_row(random) for _ in range(500)]
    tables = {
        **_generate_config_tables(random),
        WEB: _add_duplicates([_generate_web_row(random) for _ in range(1200)]),
        ADS: _add_duplicates(ads),
        BOOKINGS: _add_duplicates(
            [row for row in bookings if row["client_id"] != "empty diary"]
        ),
        "web_events": _generate_events(random),
        "ad_restatements": _generate_restatements(random, ads),
        "feed_records": [
            _generate_raw_record(random, record_id) for record_id in range(400)
        ],
        "run_reports": [
            _generate_pipeline_run(random, run_id) for run_id in range(300)
        ],
        "alert_issues": [
            _generate_issue(random, issue_number) for issue_number in range(45)
        ],
        "spend_history": [row | {"branch": "main"} for row in ads],
        "revenue_history": [row | {"branch": "main"} for row in bookings],
    }
    return tables | _generate_draft_settings(tables)


def _generate_draft_settings(
    live_tables: dict[str, list[dict]],
) -> dict[str, list[dict]]:
    """Return draft settings with invalid edits. 'chain', 'shifted' and 'newcomer' remain valid."""
    overrides = {
        "chain": {"rolling_window_days": 5, "dataset_prefix": " ch\t"},
        "shifted": {"reconciliation_threshold_pct": -5, "issue_alerts": False},
        "ahead": {"display_name": "\t", "dataset_prefix": ""},
    }
    clients = [
        row | overrides.get(row["client_id"], {}) for row in live_tables["deployments"]
    ]
    clients = [row for row in clients if row["client_id"] != "no bookings"]
    clients += [clients[0] | {"client_id": name} for name in ("newcomer", "no tables")]
    tables = [
        (
            row | {"source_name": row["source_category"]}
            if row["client_id"] in overrides
            else row
        )
        for row in live_tables["source_tables"]
        if (row["client_id"], row["source_category"]) != ("shifted", BOOKINGS)
    ]
    tables.append(tables[0] | {"client_id": "newcomer"})
    tables.append(
        tables[0] | {"client_id": "silent", "table_name": "x", "source_name": " "}
    )
    tables.append(
        tables[0] | {"client_id": "silent", "table_name": "y", "source_category": "ads"}
    )
    severities = {"chain": " critical\t", "one day": "CRITCAL"}
    checks = [
        row | {"severity": severities.get(row["client_id"], row["severity"])}
        for row in live_tables["check_settings"]
    ]
    drafts = (clients, tables, checks)
    return {f"draft_{name}": rows for name, rows in zip(SETTINGS_TABLES, drafts)}


def _add_duplicates(rows: list[dict]) -> list[dict]:
    return rows + rows[::9] + rows[:1] * 40


def _generate_config_tables(random: Random) -> dict[str, list[dict]]:
    deployments, tables, checks = [], [], []
    for client, (
        date_shift,
        threshold,
        window_days,
        categories,
        _,
    ) in DEPLOYMENT_SPECS.items():
        deployments.append(
            {
                "client_id": client,
                "display_name": client,
                "dataset_prefix": client[:2],
                "date_shift": date_shift,
                "reconciliation_threshold_pct": threshold,
                "rolling_window_days": window_days,
                "issue_alerts": client != "ahead",
                "chat_alerts": random.random() < 0.5,
            }
        )
        tables += [
            {
                "client_id": client,
                "table_name": f"{category}_{suffix}",
                "source_name": random.choice([category, "shared source"]),
                "source_category": category,
            }
            for category in categories
            for suffix in (0, 1, 9)
        ]
        checks += [
            {
                "client_id": client,
                "check_name": name,
                "threshold": random.choice([None, 0, 1, 1, 3, 40, -1]),
                "severity": random.choice([None, "warn", "WARN", "Critical"]),
            }
            for name in random.sample([*get_check_names(), "retired"], 7)
        ]
    tables.append(tables[0] | {"client_id": "former"})
    tables.append(tables[0] | {"table_name": "site_events"})
    return {
        "deployments": deployments,
        "source_tables": tables,
        "check_settings": checks,
    }


def _generate_daily_keys(random: Random, category: str) -> dict:
    client = random.choice(CLIENTS)
    stale_days = DEPLOYMENT_SPECS[client][-1] if client in DEPLOYMENT_SPECS else 0
    age_days = random.choice([*range(12), 20, 29, 30, 45, 70, None])
    day = (
        None
        if age_days is None
        else date(2021, 1, 31) - timedelta(days=age_days + stale_days)
    )
    table_name = f"{category}_{random.randrange(3)}"
    return {
        "client_id": client,
        "table_name": table_name,
        "source_date": day,
        "date": day,
    }


def _generate_web_row(random: Random) -> dict:
    count_columns = ("sessions", "users", "new_users", "engaged_sessions", "purchases")
    return _generate_daily_keys(random, WEB) | {
        "source": random.choice(["seek", "seek", "Seek", "", None]),
        "medium": random.choice(LABELS),
        "campaign": random.choice(CAMPAIGNS),
        **{name: random.choice(COUNTS) for name in count_columns},
        "purchase_revenue": random.choice(AMOUNTS),
    }


def _generate_ad_row(random: Random) -> dict:
    campaign_names = [
        'a | "b", c',
        " padded ",
        "two\r\nlines\n",
        "lone\rreturn",
        "back\\",
        "#1",
        '""',
        "",
        None,
    ]
    return _generate_daily_keys(random, ADS) | {
        "platform": random.choice(["Seek", "Seek", "Chat", None]),
        "campaign_name": random.choice(campaign_names),
        "matched_ga4_campaign": random.choice(
            [*CAMPAIGNS, "Pormo", "ete", "nothing like it"]
        ),
        "impressions": random.choice(COUNTS),
        "clicks": random.choice(COUNTS),
        "spend": random.choice(AMOUNTS),
        "platform_reported_conversions": random.choice(COUNTS),
    }


def _generate_booking_row(random: Random) -> dict:
    keys = _generate_daily_keys(random, BOOKINGS)
    return keys | {
        "booking_date": keys["date"],
        "service_category": random.choice(["sauna", "Sauna", "cut", "", None]),
        "appointments_booked": random.choice(COUNTS),
        "appointments_completed": random.choice(COUNTS),
        "no_shows": random.choice(COUNTS),
        "booking_revenue": random.choice(AMOUNTS),
        "acquisition_channel": random.choice(
            ["seek / cpc", "seek / email", " / ", "phone", None]
        ),
    }


def _generate_events(random: Random) -> list[dict]:
    events = [_generate_event(random) for _ in range(2500)]
    redelivered = [
        row | {"exported_at": row["exported_at"] + timedelta(days=9)}
        for row in events[::7]
    ]
    reordered = [
        row | {"event_params": (row["event_params"] or [])[::-1]}
        for row in events[::50]
    ]
    return _add_duplicates(events) + redelivered + reordered


def _generate_event(random: Random) -> dict:
    event_time = START_TIME + timedelta(
        days=random.choice([-70, 0, 0, 1, 7, 28, 28, 29, 32]),
        minutes=random.choice([0, 0, 30, 60, 75, 120]),
        microseconds=random.choice([0, 0, 0, 1]),
    )
    params = [
        ("ga_session_id", {"int_value": random.randrange(3)}),
        (
            "ga_session_id",
            random.choice([{"int_value": 1}, {"string_value": "7"}, None]),
        ),
        (
            "page_location",
            {"string_value": random.choice(["/a?b#c", "/b#c?d", "?", "/é", None])},
        ),
        ("medium", {"string_value": random.choice(LABELS)}),
        ("campaign", {"string_value": random.choice(CAMPAIGNS)}),
        ("engagement_time_msec", {"int_value": 1200}),
        (None, {"double_value": 0.5}),
    ]
    entries = [None, *({"key": key, "value": value} for key, value in params)]
    names = [
        "first_visit",
        "page_view",
        "user_engagement",
        "view_item",
        "add_to_cart",
        "Purchase",
    ]
    names += [
        "begin_checkout",
        "purchase",
        "purchase",
        "session_start",
        "session_start",
        None,
    ]
    invalid_dates = [
        "20210230",
        "2021011",
        "2021-01-05",
        "20210105 ",
        "2021015 ",
        "",
        None,
    ]
    traffic = {
        name: random.choice(LABELS[:2] + LABELS[-2:]) for name in ("source", "medium")
    }
    order = {
        "purchase_revenue_in_usd": random.choice(AMOUNTS[:-2] + [None]),
        "transaction_id": random.choice(["T1", "t1", "T2", "", None]),
    }
    return {
        "client_id": random.choice(CLIENTS),
        "event_date": random.choice([f"{event_time:%Y%m%d}"] * 30 + invalid_dates),
        "event_timestamp": random.choice([event_time] * 9 + [None]),
        "exported_at": event_time
        + timedelta(hours=random.choice([0, 0, 8, 8, 31, 200])),
        "event_name": random.choice(names),
        "user_pseudo_id": random.choice(["crawler"] * 6 + [*"abcdefgＺ😀", "", None]),
        "user_id": random.choice([None] * 150 + [*"mnopqrs", ""]),
        "device_category": random.choice(["mobile", "desktop", None]),
        "traffic_source": random.choice(
            [traffic | {"name": random.choice(CAMPAIGNS)}, None]
        ),
        "ecommerce": random.choice([order, order, None]),
        "event_params": random.choice([random.sample(entries, 7)] * 10 + [[], None]),
    }


def _generate_restatements(random: Random, ads: list[dict]) -> list[dict]:
    restated = (
        random.sample(ads, 50)
        + [_generate_ad_row(random) for _ in range(25)]
        + ads[:1] * 35
    )
    changes = [
        {},
        {},
        {"spend": None},
        {"platform_reported_conversions": 9},
        {"clicks": 5},
    ]
    changes += [
        {"matched_ga4_campaign": "Brand"},
        {"platform_reported_conversions": None},
    ]
    return [
        random.choice(restated)
        | random.choice(changes)
        | {
            "restatement_id": i,
            "pulled_at": START_TIME + timedelta(hours=random.randrange(20)),
        }
        for i in range(400)
    ]


def _generate_raw_record(random: Random, record_id: int) -> dict:
    category = random.choice([ADS, BOOKINGS])
    row = _generate_ad_row(random) if category == ADS else _generate_booking_row(random)
    source_keys = {name: row.pop(name) for name in ("client_id", "table_name")}
    valid_overrides = [
        {},
        {"Clicks": "x"},
        {"platform": {"b": [1], "a": None}},
        {"service_category": 7},
    ]
    valid_overrides += [
        {"spend": 3, "booking_revenue": -4},
        {"client_id": "other", "extra": [{}]},
    ]
    valid_overrides.append({"no_shows": "x"} if category == ADS else {"spend": "x"})
    fields = dict(random.sample(list(row.items()), len(row) - 1)) | random.choice(
        valid_overrides
    )
    payload = json.dumps(fields, default=str)
    if source_keys["table_name"].endswith("1") and random.random() < 0.6:
        type_mismatches = [
            {"date": value} for value in ("2021-02-30", "2021-1-5", 20210105, "")
        ]
        type_mismatches += [
            {"clicks": value, "no_shows": value} for value in ("5", 2.0, 2**63, [1], "")
        ]
        type_mismatches += [
            {"spend": value, "booking_revenue": value} for value in ("1.5", "NaN", True)
        ]
        malformed = [
            None,
            "",
            "[]",
            "7",
            "null",
            payload[:-9],
            f"[{payload}]",
            f"{payload} and more",
        ]
        malformed += [f"{payload},{payload}", payload.replace('"', "'")]
        payload = random.choice(
            malformed
            + [
                json.dumps(fields | override, default=str)
                for override in type_mismatches
            ]
        )
    return source_keys | {
        "record_id": record_id,
        "source_category": category,
        "payload": payload,
    }


def _generate_pipeline_run(random: Random, run_id: int) -> dict:
    def generate_check() -> object:
        fields = {
            "check": random.choice(
                ["rows", "nulls", "lag", "pipeline_execution", None]
            ),
            "severity": random.choice(["CRITICAL", "critical", "WARN", None]),
            "value": random.choice(
                [1, 2.5, "a|b\r\nc\nd\re", {"z": [1, "é"], "a": None}, None]
            ),
            "threshold": random.choice([0, "100%s", [], False, None]),
            "passed": random.choice([True] * 25 + [False, False, "true", 1, None]),
        }
        non_objects = [7, None, "edited", [{"passed": False}], '{"passed": false}']
        partial_fields = dict(random.sample(list(fields.items()), 4))
        return random.choice(
            [fields] * 9 + [partial_fields, random.choice(non_objects)]
        )

    def generate_table_entry() -> object:
        rows_loaded = random.choice([0, 1, 4, 8, 100, "5", 2.5, None])
        entry = {
            "table_fqn": random.choice(["raw.a", "raw.b", None]),
            "rows_loaded": rows_loaded,
        }
        return random.choice([entry] * 6 + [3])

    checks = [generate_check() for _ in range(random.choice([1, 2, 4]))]
    report = {
        "generated_at": random.choice(
            ["2021-01-05T07:00:00.5Z", "2021-01-05T23:30:00-08:00", "soon", "", None]
        ),
        "pipeline_status": random.choice(["success", "failed", None]),
        "metadata": {
            "extractions": [
                {"tables": [generate_table_entry(), generate_table_entry()]},
                None,
                {"tables": [generate_table_entry()]},
            ]
        },
        "checks": random.choice([checks] * 12 + [[], None, "none", [{}] * 7]),
    }
    text = json.dumps(report, indent=random.choice([None, 2]))
    return {
        "run_id": run_id,
        "client_id": random.choice(CLIENTS),
        "finished_at": START_TIME + timedelta(hours=13 * random.randrange(40)),
        "outcome": random.choice(["success"] * 12 + ["failure", "cancelled"]),
        "report": random.choice(
            [text] * 40 + [None, text[:60], f"[{text}]", f"{text}}}", "{}"]
        ),
    }


def _generate_issue(random: Random, issue_number: int) -> dict:
    client = random.choice(CLIENTS)
    base_title = f"Pipeline alert — {client}"
    return {
        "issue_number": issue_number,
        "client_id": client,
        "title": random.choice(
            [
                base_title,
                f"{base_title} — 2021-01-05",
                f"{base_title}2",
                base_title.upper(),
            ]
        ),
        "issue_state": random.choice(["open", "open", "open", "closed"]),
        "opened_at": START_TIME,
    }
