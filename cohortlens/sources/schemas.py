"""Declared columns of the eleven tables.

Only the columns the analyses read are declared; any other column a table carries is kept
untouched. Identifiers and counts are BIGINT, wait and score INT, money DECIMAL(18,2),
the visit date DATE, event times TIMESTAMP_NTZ and text STRING.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_MONEY = DecimalType(18, 2)

TABLE_COLUMNS: dict[str, dict[str, DataType]] = {
    "er_patients": {
        "patient_id": _ID,
        "visit_date": DateType(),
        "department_referral": _TEXT,
        "patient_gender": _TEXT,
        "patient_race": _TEXT,
        "patient_waittime": IntegerType(),
        "patient_sat_score": IntegerType(),
    },
    "er_doctor": {
        "patient_id": _ID,
        "doctor_name": _TEXT,
        "department_referral": _TEXT,
        "total_bill": _MONEY,
    },
    "users": {"id": _ID, "username": _TEXT, "created_at": _TIME},
    "photos": {"id": _ID, "user_id": _ID, "created_dat": _TIME},
    "likes": {"user_id": _ID, "photo_id": _ID, "created_at": _TIME},
    "comments": {"id": _ID, "user_id": _ID, "photo_id": _ID, "created_at": _TIME},
    "follows": {"follower_id": _ID, "followee_id": _ID},
    "tags": {"id": _ID, "tag_name": _TEXT},
    "photo_tags": {"photo_id": _ID, "tag_id": _ID},
    "ad_campaigns": {
        "id": _ID,
        "campaign_name": _TEXT,
        "impressions": _ID,
        "clicks": _ID,
        "conversions": _ID,
        "cost": _MONEY,
        "revenue": _MONEY,
    },
    "user_interactions": {"engagement_type": _TEXT},
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_COLUMNS)


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(table: str, schema: StructType) -> None:
    """Raise :class:`SchemaMismatch` naming the table and column that break the declaration."""
    present = {f.name.lower(): f.dataType for f in schema.fields}
    for column, expected in TABLE_COLUMNS[table].items():
        actual = present.get(column)
        if actual is None:
            raise SchemaMismatch(f"table {table}: column {column} is missing")
        if actual != expected:
            raise SchemaMismatch(
                f"table {table}: column {column} is {actual.simpleString()}, "
                f"expected {expected.simpleString()}"
            )
