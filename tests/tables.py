"""Build small input tables from lists of dicts."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shopclock.domain import WEEKDAYS

TEXT = pa.string()
LONG = pa.int64()
DOUBLE = pa.float64()
TIME = pa.timestamp("us", "UTC")
ATTRIBUTES = "alcohol wifi noise_level price_range good_for_kids by_appointment_only business_parking".split()

LISTING_FIELDS = {
    **dict.fromkeys(["business_id", "name", "city", "state", "postal_code"], TEXT),
    "is_open": LONG,
    "hours": pa.struct(dict.fromkeys(WEEKDAYS, TEXT)),
}
VOTE_FIELDS = {
    "review_id": TEXT,
    "useful": LONG,
    "funny": LONG,
    "cool": LONG,
    "received_at": TIME,
}
LINE_FIELDS = {"line_id": LONG, "line": TEXT}
TABLE_FIELDS = {
    "businesses": {
        **LISTING_FIELDS,
        **dict.fromkeys(["latitude", "longitude", "stars"], DOUBLE),
        **dict.fromkeys(["address", "categories"], TEXT),
        "review_count": LONG,
        "attributes": pa.struct(dict.fromkeys(ATTRIBUTES, TEXT)),
    },
    "reviews": {
        **VOTE_FIELDS,
        "user_id": TEXT,
        "business_id": TEXT,
        "stars": DOUBLE,
        "text": TEXT,
        "date": TIME,
    },
    "business_updates": {
        **LISTING_FIELDS,
        "update_id": LONG,
        "changed_at": TIME,
        "received_at": TIME,
        "is_deleted": pa.bool_(),
    },
    "vote_updates": {**VOTE_FIELDS, "update_id": LONG, "counted_at": TIME},
    "business_lines": LINE_FIELDS,
    "review_lines": LINE_FIELDS,
}


def timestamp_at_day(days: float) -> datetime:
    """Return the UTC timestamp ``days`` days after 2025-01-01."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=days)


def business(business_id: str, monday: str | None = "9:0-17:0", **columns) -> dict:
    location = {"state": "S", "city": "C", "postal_code": "P"}
    return {
        "business_id": business_id,
        **location,
        "is_open": 1,
        "hours": {"monday": monday},
        **columns,
    }


def review(
    review_id: str, business_id: str | None, cool: int | None = 1, **columns
) -> dict:
    return {
        "review_id": review_id,
        "business_id": business_id,
        "cool": cool,
        "received_at": timestamp_at_day(0),
        **columns,
    }


def make_listing_update(
    update_id: int, business_id: str, changed: float, received: float, **columns
) -> dict:
    timestamps = {
        "changed_at": timestamp_at_day(changed),
        "received_at": timestamp_at_day(received),
    }
    return {
        "update_id": update_id,
        **timestamps,
        "is_deleted": False,
        **business(business_id, **columns),
    }


def make_recount(
    update_id: int, review_id: str, counted: float, received: float, **votes
) -> dict:
    timestamps = {
        "counted_at": timestamp_at_day(counted),
        "received_at": timestamp_at_day(received),
    }
    return {"update_id": update_id, "review_id": review_id, **timestamps, **votes}


def make_line_rows(lines: list[str]) -> list[dict]:
    return [{"line_id": 2 * i + 1, "line": line} for i, line in enumerate(lines)]


def to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(TABLE_FIELDS[table]))


def add_file(data_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, files: int = 1, **rows_by_table: list[dict]) -> str:
    """Write all six tables, each split round-robin across ``files`` part files. Omitted tables are written empty."""
    for table in TABLE_FIELDS:
        for file_index in range(files):
            add_file(data_dir, table, rows_by_table.get(table, [])[file_index::files])
    return str(data_dir)


def read_rows(data_dir: Path | str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()
