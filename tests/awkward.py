"""Small input tables with dense coverage of edge cases that could break a job.

All data, including the malformed lines, is synthetic.
"""

import itertools
import random

from tests.builders import (
    BUCKET_MS,
    DAY,
    HOUR,
    MINUTE,
    NON_BROWSER,
    RATE_LIMITED,
    make_delivered_line,
    timestamp_at,
    make_product_view,
    make_request,
    make_requests,
    make_user_agent_rotation,
)

IP_ADDRESSES = [
    *("10.1.2.3", "10.1.2.4", "10.1.9.9", "10.200.0.1", "255.255.255.255", "0.0.0.0"),
    *("010.1.2.3", "10.1.2.256", "10.1.2.3\n", " 10.1.2.3", "2001:db8::1", "", None),
]
AGENTS = [
    *("Browser/1", "Bot/1", 'a "b", c\\', " padded ", "two\r\nlines", "null"),
    *("\N{SPIDER}", "\uffff", "", None),
]
COOKIES = [
    *("session=a", "x=1;\tSESSION_id=b ; y=2", "session=c==", "session= d =e"),
    *("\u2003session=é\u3000", "session=ring-0", "session=", "session; session=a"),
    *("session=a; sessions", "\u00a0session=a", "mysession=a", "", None),
]
URIS = [
    *("/", "/artikeldetails", "/ersatzteile-verschleissteile/a\nb"),
    *("/ersatzteile-verschleissteile", "", None),
]
QUERIES = [
    *("search=1", "search=2&search=", "research=a\nb", "Search=1"),
    *("rm=show_2", "x&rm=a", "", None),
]
REFERERS = [
    *("https://shop.example/", "https://shop.example/artikeldetails?x#y"),
    *(
        "https://shop.example/z#?",
        "https://shop.example",
        "https://shopxexample/",
        None,
    ),
]
LABELS = [
    *(
        (),
        (),
        (),
        None,
        (NON_BROWSER,),
        ("signal:known_bot_data_center", "bot:verified:no"),
    ),
    ("bot:name:a:b", "bot:name:c", "bot:category:seo", "bot:verified", NON_BROWSER),
    ("bot:name:", "bot:category:", "signal:automated_browser"),
    ("bot:name:c",),
]
RULES = (
    ["Default_Action"] * 3
    + ["rate-limit"] * 3
    + ["seo-crawler", "geo-block", "unknown", None]
)

# Time-of-day offsets on, just before and just after bucket, gap and date boundaries.
TIME_OFFSETS_MS = [
    0,
    1,
    BUCKET_MS - 1,
    BUCKET_MS,
    BUCKET_MS + 1,
    2 * BUCKET_MS + 1,
    35 * MINUTE,
    40 * MINUTE + 2,
]
TIME_OFFSETS_MS += [12 * HOUR, DAY - BUCKET_MS, DAY - 1]


def build_edge_case_tables() -> dict[str, list]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    bc_requests = [
        *_make_random_requests(rng, 2500),
        *_make_flood_requests(),
        *_make_scraper_requests(),
        *_make_crawler_requests(),
        *_make_multi_day_incident(),
    ]
    bc_requests += [*_make_probe_requests(), *_make_purchase_sessions()]
    ecp_requests = [
        *_make_random_requests(rng, 150, days=(0, 1, 9)),
        *make_requests(3, ip="198.51.100.1"),
        *make_user_agent_rotation("a"),
    ]
    for records in (bc_requests, ecp_requests):
        rng.shuffle(records)
        for request_id, record in enumerate(records):
            record["request_id"] = request_id
        records += _make_redeliveries(rng, records)
    return {
        "requests_bc": bc_requests,
        "requests_ecp": ecp_requests,
        "delivered_lines": _make_delivered_lines(rng, bc_requests),
        "ip_list_entries": _make_ip_list_entries(rng),
        "session_verdicts": [
            (
                n,
                rng.choice(["a", "b", "c", "heavy", "nobody"]),
                verdict,
                timestamp_at(n % 2),
            )
            for n, verdict in enumerate([True, False, None] * 5)
        ],
        "ip_networks": [
            (n, cidr, rng.choice(["Owner", None]), rng.choice(["hosting", None]))
            for n, cidr in enumerate(
                [
                    "10.1.2.99/24",
                    "10.0.0.0/8",
                    "10.1.2.0/24",
                    "10.1.2.4/32",
                    "128.0.0.0/1",
                ]
                + ["10.1.0.0/33", "10.01.0.0/16", "10.1.9.9", "::/0", "n/a"]
            )
        ],
        "catalog_articles": [
            (str(n), rng.choice(["brakes", None]), "Brand", rng.choice([n, None]))
            for n in range(0, 140, 3)
        ]
        + [("0000001", "never seen", None, 5)],
        "rule_versions": [
            (1, "rate-limit", timestamp_at(BUCKET_MS + 0.001), "BLOCK", 2),
            (3, "rate-limit", timestamp_at(DAY), "BLOCK", 100),
            (2, "rate-limit", timestamp_at(DAY), "CAPTCHA", 1),
            (4, "rate-limit", timestamp_at(5 * DAY), None, None),
            (5, "geo-block", timestamp_at(2 * DAY + 0.5), "BLOCK", None),
            (6, "Default_Action", timestamp_at(-DAY), "ALLOW", None),
            (7, "unused", timestamp_at(0), "BLOCK", None),
        ],
        "load_calls": _make_load_calls(rng),
    }


def _make_random_requests(
    rng: random.Random, count: int, days=(0, 1, 2, 3, 7, 8)
) -> list[dict]:
    records = []
    for _ in range(count):
        record = make_request(
            (
                None
                if rng.random() < 0.03
                else rng.choice(days) * DAY + rng.choice(TIME_OFFSETS_MS)
            ),
            ip=rng.choice(IP_ADDRESSES[:1] * 6 + IP_ADDRESSES),
            agent=rng.choice(AGENTS),
            cookie=rng.choice(COOKIES),
            uri=rng.choice(URIS),
            args=rng.choice(QUERIES),
            referer=rng.choice(REFERERS),
            action=rng.choice(["ALLOW", "ALLOW", "BLOCK", "CAPTCHA", "block", None]),
            rule=rng.choice(RULES),
            country=rng.choice(["DE", "de", "", None]),
            method=rng.choice(["GET", "POST", None]),
            labels=rng.choice(LABELS),
        )
        _corrupt_record(rng, record)
        records.append(record)
    return records


def _corrupt_record(rng: random.Random, record: dict) -> None:
    headers = record["httprequest"]["headers"]
    edge_case_headers = [
        None,
        {"name": None, "value": "x"},
        {"name": "USER-AGENT", "value": None},
    ]
    edge_case_headers += [
        {"name": "cookie", "value": "session=second"},
        {"name": "Host", "value": "h"},
    ]
    if rng.random() < 0.3:
        headers.insert(rng.randint(0, len(headers)), rng.choice(edge_case_headers))
    if record["labels"] is not None and rng.random() < 0.1:
        record["labels"].insert(
            0, rng.choice([None, {"name": None}, {"name": "bot:verified"}])
        )
    if rng.random() < 0.02:
        record["httprequest"]["headers"] = rng.choice([None, []])
    if rng.random() < 0.02:
        record["httprequest"] = None


def _make_redeliveries(rng: random.Random, records: list[dict]) -> list[dict]:
    """Build same-day duplicates, plus records that reuse an ID on another day with different content."""
    originals = [record for record in records if record["action"] != "ALLOW"]
    duplicates = rng.sample(originals, len(originals) // 10)
    reused_id_records = [
        {**other, "request_id": record["request_id"], "day": "2024/01/05"}
        for record, other in zip(rng.sample(originals, 20), originals)
        if record["day"] != "2024/01/05"
    ]
    return duplicates + reused_id_records


def _make_flood_requests() -> list[dict]:
    bot = {"labels": [NON_BROWSER, "bot:name:fast"], "ip": "198.51.100.9"}
    login = {"uri": "/account/login", "method": "POST"}
    return [
        *make_requests(400, HOUR, ip="198.51.100.1", **RATE_LIMITED),
        *make_requests(401, DAY + HOUR, ip="198.51.100.2"),
        *make_requests(401, None, ip=None, country=None),
        *make_requests(390, 8 * DAY - 10, ip="198.51.100.3", country=None),
        *make_requests(11, 8 * DAY + BUCKET_MS - 11, ip="198.51.100.3"),
        *make_requests(11, 8 * DAY + BUCKET_MS - 10, ip="198.51.100.3"),
        *make_requests(60, 8 * DAY + 9 * HOUR, ip="198.51.100.3"),
        *make_requests(20, 8 * DAY - 5, ip="198.51.100.4"),
        *make_requests(50, 4 * HOUR, session="burst", uri="/artikeldetails"),
        *make_requests(51, 5 * HOUR, session="burst", uri="/artikeldetails"),
        *make_requests(51, 5 * HOUR, session="", uri="/artikeldetails"),
        *make_requests(50, 2 * HOUR, agent="Bot/1", **bot),
        *make_requests(51, 3 * HOUR, agent="", **bot),
        *make_requests(80, DAY + 3 * HOUR, agent='a "b", c\\', **bot),
        *make_requests(60, None, agent="Bot/1", **bot),
        *make_requests(99, 3 * HOUR, agent="ios-de-1.0.0", **bot),
        *make_requests(99, 3 * HOUR, agent=None, **bot),
        *(
            make_request(6 * HOUR + n * 3 * MINUTE, ip="198.51.100.5", **login)
            for n in range(21)
        ),
        *(
            make_request(6 * HOUR + n * 2 * MINUTE, ip="198.51.100.6", **login)
            for n in range(21)
        ),
        *make_requests(3, 6 * HOUR, ip="198.51.100.6", action="CAPTCHA", **login),
    ]


def _make_scraper_requests() -> list[dict]:
    records = make_user_agent_rotation("heavy") + make_user_agent_rotation(
        "loner", ip=None
    )
    articles = [*range(100, 130), *range(126, 80, -3), *[7] * 12, *range(9)]
    for i, article in zip(range(5001), itertools.cycle(articles)):
        records.append(
            make_product_view(article, i * 9_000, session="heavy", agent="Heavy/1")
        )
    records.append(make_request(30 * HOUR, agent="Heavy/1", day="2024/01/01"))
    records.append(
        make_request(HOUR, agent="Heavy/1", session="heavy", uri="/artikeldetails")
    )
    for session_index in range(9):
        n_agents = 10 if session_index < 5 else 1
        for octet in (session_index, session_index + 1):
            records += make_user_agent_rotation(
                f"ring-{session_index}",
                n_agents,
                session_index % 3 * DAY,
                ip=f"203.0.113.{octet}",
            )
    for session, days in (("slow", (0, 3, 6)), ("too slow", (0, 3, 7))):
        for day, agent in itertools.product(days, range(4)):
            records.append(
                make_request(day * DAY, session=session, agent=f"Slow/{day}.{agent}")
            )
    product_counts = {
        "copy-1": 12,
        "copy-2": 12,
        "copy-3": 12,
        "longer": 15,
        "too long": 19,
        "short": 9,
    }
    for session, n_products in product_counts.items():
        records += [
            make_product_view(f"p{n}", session=session, ip=None)
            for n in range(n_products)
        ]
    return records


def _make_crawler_requests() -> list[dict]:
    return [
        make_request(
            ip="192.0.2.50", agent="Crawler/1", labels=["bot:verified", "bot:name:z"]
        ),
        make_request(
            ip="192.0.2.50", agent="Crawler/1", labels=["bot:verified", "bot:name:y"]
        ),
        *make_requests(2, ip="192.0.2.50", agent="Crawler/1", labels=["bot:verified"]),
        make_request(ip=None, agent="Crawler/2", labels=["bot:verified"]),
        *(
            make_request(ip=f"192.0.2.{n}", agent=f"Crawler/{m}")
            for n in (50, 51)
            for m in (1, 2)
        ),
        make_request(ip="192.0.2.52", agent="Crawler/1", labels=None),
    ]


def _make_probe_requests() -> list[dict]:
    queries = [
        "a=1&a=2&%61=x+y&&=&b",
        "c=%C3%A9&c=%C3&c=%EF%BF%BD&c=%zz+&c=%+1&c=%&d%3D=a=b%2525",
    ]
    records = [
        make_request(uri="/.env", ip="192.0.2.60", args=query) for query in queries
    ]
    for octet in range(60, 63):
        blocked_fields = {
            "ip": f"192.0.2.{octet}",
            "action": "BLOCK",
            "rule": "attack-signatures",
        }
        records += [
            make_request(uri=path, **blocked_fields)
            for path in ("/.env", "/always-caught")
        ]
    return records


def _make_purchase_sessions() -> list[dict]:
    """Build a session for every ordering of the purchase funnel steps, including ties."""
    steps = [
        {"uri": "/artikeldetails"},
        {"uri": "/basket", "args": "rm=add"},
        {"uri": "/checkout"},
    ]
    return [
        make_request(offset_ms, session=f"buyer-{offsets_ms}", ip=None, **step)
        for offsets_ms in itertools.product(range(3), repeat=3)
        for offset_ms, step in zip(offsets_ms, steps)
    ]


def _make_multi_day_incident() -> list[dict]:
    """Build a single rate-limit incident that crosses two date boundaries."""
    offsets_ms = range(2 * DAY - HOUR, 3 * DAY + HOUR, BUCKET_MS)
    return [
        make_request(offset_ms, ip="198.51.100.7", **RATE_LIMITED)
        for offset_ms in offsets_ms
    ]


def _make_delivered_lines(
    rng: random.Random, existing_records: list[dict]
) -> list[dict]:
    records = _make_random_requests(rng, 120, days=(1, 8, 10)) + make_requests(
        3, 10 * DAY, **RATE_LIMITED
    )
    for i, record in enumerate(records):
        record["request_id"] = 10**6 + (i % 70 if i < 120 else i)
    records += rng.sample(existing_records, 10)
    lines = [
        make_delivered_line(
            record,
            8 * DAY + rng.choice([HOUR, HOUR + 0.5, HOUR + 1, 3 * DAY]),
            rng.choice(["a.json", "B.json"]),
            line_no,
            rng.choice(["BC", "BC", "BC", "ECP"]),
        )
        for line_no, record in enumerate(records)
    ]
    valid_body = '{"requestId": 1, "timestamp": 1704067200000}'
    bodies = [
        None,
        " ",
        "[]",
        valid_body[:-1],
        valid_body + "x",
        valid_body.replace("1,", '"1",'),
        f" {valid_body}\t",
    ]
    paths = [
        "bc/2024/01/01/a",
        "BC/2024/02/30/a",
        "BC/2024/1/1/a",
        "BC/2024/01/01/",
        "BC/a.json",
    ]
    lines += [
        ("BC/2024/01/02/odd", n, timestamp_at(0), body) for n, body in enumerate(bodies)
    ]
    return lines + [(path, 1, timestamp_at(0), valid_body) for path in paths]


def _make_ip_list_entries(rng: random.Random) -> list[tuple]:
    entries = [
        (0, "deny", "203.0.113.1", timestamp_at(0)),
        (1, "deny", "unused", timestamp_at(0)),
    ]
    for entry_id in rng.sample(range(2, 500), 60):
        start = (
            rng.randrange(9) * DAY
            + rng.choice(TIME_OFFSETS_MS)
            + rng.choice([0, 0, 0.5])
        )
        end = start + rng.choice([-1, 0, 1, BUCKET_MS, DAY, 3 * DAY])
        list_name = rng.choice(["deny", "deny", "deny", "deny", "allow", "other"])
        entries.append(
            (
                entry_id,
                list_name,
                rng.choice(IP_ADDRESSES[:3]),
                timestamp_at(start),
                timestamp_at(end),
            )
        )
    return entries


def _make_load_calls(rng: random.Random) -> list[tuple]:
    return [
        (
            call_id,
            timestamp_at(rng.choice([2 * DAY - 1, 2 * DAY])),
            rng.choice(["r", "rate-limit-report", "scraper-report"] * 3 + ["R", None]),
            rng.choice(["BC", "bc", "ecp", None] * 3 + ["Bc", " BC"]),
            rng.choice(
                ["2024-01-01", "2023-02-28", None] * 4 + ["2023-02-29", "2024-1-1", ""]
            ),
            rng.choice([True, False, False, None, None]),
        )
        for call_id in range(50)
    ]
