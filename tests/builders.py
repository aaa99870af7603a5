"""Builders for small test inputs. All IP addresses, user agents and cookies are synthetic."""

import datetime as dt
import itertools
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from portcullis.analyses.enrichment import enrich_requests
from portcullis.sources import schemas
from portcullis.sources.scopes import Scope

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
BUCKET_MS = 5 * MINUTE

# Test times are millisecond offsets from START_TIME.
START_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)
START_MS = int(START_TIME.timestamp()) * 1000

NON_BROWSER = "signal:non_browser_user_agent"
RATE_LIMITED = {"action": "BLOCK", "rule": "rate-limit"}

_SCHEMAS = {
    **schemas.TABLE_SCHEMAS,
    "requests_bc": schemas.RAW_LOG_SCHEMA,
    "requests_ecp": schemas.RAW_LOG_SCHEMA,
}
_request_ids = itertools.count(1)


def timestamp_at(at: float) -> dt.datetime:
    return START_TIME + dt.timedelta(milliseconds=at)


def scope(day_of_month: int, site: str = "BC") -> Scope:
    return Scope(site, dt.date(2024, 1, day_of_month))


def make_request(
    at=0,
    *,
    ip="192.0.2.1",
    agent="Browser/1",
    session=None,
    uri="/",
    args=None,
    referer=None,
    action="ALLOW",
    rule="Default_Action",
    country="DE",
    method="GET",
    labels=(),
    cookie=None,
    day=None,
    request_id=None,
) -> dict:
    """Build a raw log record. ``day`` defaults to the date of its timestamp."""
    if session is not None:
        cookie = f"session={session}"
    headers = {"User-Agent": agent, "Referer": referer, "Cookie": cookie}
    prefix = "awswaf:managed:aws:bot-control:"
    return {
        "request_id": next(_request_ids) if request_id is None else request_id,
        "timestamp": None if at is None else START_MS + at,
        "day": day or timestamp_at(at or 0).strftime("%Y/%m/%d"),
        "action": action,
        "terminatingruleid": rule,
        "httprequest": {
            "clientip": ip,
            "country": country,
            "httpmethod": method,
            "uri": uri,
            "args": args,
            "headers": [
                {"name": k, "value": v} for k, v in headers.items() if v is not None
            ],
        },
        "labels": (
            None if labels is None else [{"name": prefix + label} for label in labels]
        ),
    }


def make_requests(count: int, at=0, **fields) -> list[dict]:
    """Build ``count`` requests that differ only in request ID."""
    return [make_request(at, **fields) for _ in range(count)]


def make_user_agent_rotation(
    session: str, n_agents: int = 10, at=0, **fields
) -> list[dict]:
    """Build ``n_agents`` requests for one session, each with a different user agent."""
    return [
        make_request(at, session=session, agent=f"Browser/{n}", **fields)
        for n in range(n_agents)
    ]


def make_product_view(product, at=0, **fields) -> dict:
    return make_request(at, uri="/artikeldetails", args=f"search={product}", **fields)


def to_waf_json(record: dict) -> str:
    """Serialize a raw record in the WAF JSON log format."""
    waf_field_names = {"clientip": "clientIp", "httpmethod": "httpMethod"}
    http = record["httprequest"]
    return json.dumps(
        {
            "requestId": record["request_id"],
            "timestamp": record["timestamp"],
            "action": record["action"],
            "terminatingRuleId": record["terminatingruleid"],
            "httpRequest": http
            and {waf_field_names.get(key, key): value for key, value in http.items()},
            "labels": record["labels"],
        }
    )


def make_delivered_line(
    record: dict, at: float, file_name: str = "a.json", line_no=1, site="BC"
) -> dict:
    """Build a ``delivered_lines`` row from a raw record."""
    return {
        "file_path": f"{site}/{record['day']}/{file_name}",
        "line_no": line_no,
        "delivered_at": timestamp_at(at),
        "body": to_waf_json(record),
    }


def make_arrow_table(table_name: str, rows: list) -> pa.Table:
    """Build an Arrow input table from dicts or from tuples of its leading columns."""
    schema = to_arrow_schema(StructType.fromDDL(_SCHEMAS[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, table_name: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), StructType.fromDDL(_SCHEMAS[table_name])
    )


def make_enriched_log(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Build the enriched request log for the main site (BC)."""
    return enrich_requests(
        make_df(spark, "requests_bc", records).withColumn("site", lit("BC"))
    )


def write_tables(folder: Path, **tables: list) -> str:
    """Append one Parquet file to each given table, and create any other missing tables as empty."""
    for table_name in _SCHEMAS:
        table_dir = folder / f"{table_name}.parquet"
        if table_name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            # Write then rename, so that a running streaming query never sees a partial file.
            pq.write_table(
                make_arrow_table(table_name, tables.get(table_name, [])),
                table_dir / "_arriving",
            )
            (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def get_file_stats(folder: str) -> dict[str, tuple[int, int]]:
    """Return each file's inode and modification time, to detect whether a job changed it."""
    return {
        str(path.relative_to(folder)): (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in Path(folder).rglob("*")
        if path.is_file() and path.suffix != ".crc"
    }


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set Spark configs for the block and unset them on exit. Previous values are not restored."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
