"""Explicit schemas for the inputs and the stored enriched log. Schema inference is not used."""

_HEADERS = "array<struct<name: string, value: string>>"
_LABELS = "array<struct<name: string>>"

HTTP_REQUEST = f"""struct<
    clientip: string, country: string, httpmethod: string, uri: string, args: string,
    headers: {_HEADERS}
>"""

RAW_LOG_SCHEMA = f"""
    request_id bigint, timestamp bigint, day string, action string, terminatingruleid string,
    httprequest {HTTP_REQUEST}, labels {_LABELS}
"""

# Fields of a record in the firewall's JSON logs. Keys are case-sensitive.
JSON_FIELD_TYPES = {
    "requestId": "bigint",
    "timestamp": "bigint",
    "action": "string",
    "terminatingRuleId": "string",
    "httpRequest": f"""struct<
        clientIp: string, country: string, httpMethod: string, uri: string, args: string,
        headers: {_HEADERS}
    >""",
    "labels": _LABELS,
}
JSON_RECORD_SCHEMA = ", ".join(
    f"{key} {dtype}" for key, dtype in JSON_FIELD_TYPES.items()
)

ENRICHED_LOG_SCHEMA = """
    site string, request_id bigint, timestamp timestamp, unixtime bigint, day string,
    action string, terminating_rule string, client_ip string, country string, method string,
    uri string, uri_c string, params string, user_agent string, referer string, c_session string,
    bot_verified boolean, bot_category string, bot_name string, signal_automatedbrowser boolean,
    signal_nobrowser boolean, signal_botdatacenter boolean
"""

# Auxiliary tables stored alongside the raw logs.
TABLE_SCHEMAS = {
    "delivered_lines": "file_path string, line_no bigint, delivered_at timestamp, body string",
    "session_verdicts": """
        verdict_id bigint, c_session string, automated boolean, reviewed_at timestamp
    """,
    "ip_list_entries": """
        entry_id bigint, list_name string, client_ip string, added_at timestamp,
        removed_at timestamp, reason string
    """,
    "ip_networks": "network_id bigint, cidr string, owner_name string, kind string",
    "catalog_articles": "article_no string, category string, brand string, price_cents bigint",
    "rule_versions": """
        version_id bigint, rule_id string, valid_from timestamp, rule_action string,
        rate_limit bigint
    """,
    "load_calls": """
        call_id bigint, called_at timestamp, report_arg string, site_arg string, day_arg string,
        forced boolean
    """,
}
