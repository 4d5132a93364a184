"""Builders for small test tables and OData pages. All values are synthetic."""

import json
from collections import Counter
from datetime import datetime

import pyarrow as pa

from stocklight.sources.entities import FLAG, FLOAT, INTEGER, TIMESTAMP
from stocklight.sources.hierarchy import LEVEL2_CODE, LEVEL2_NAME
from stocklight.sources.pages import PAGE_SCHEMA
from stocklight.sources.tables import STAGED_ENTITIES, StagedTables

_ARROW_TYPES = {
    TIMESTAMP: pa.timestamp("us"),
    FLAG: pa.bool_(),
    INTEGER: pa.int64(),
    FLOAT: pa.float64(),
}
PAGE_FIELDS = pa.schema(
    {
        "page_id": pa.int64(),
        "feed": pa.string(),
        "entity": pa.string(),
        "scan_id": pa.int64(),
        "page_no": pa.int32(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)


def build_arrow_table(entity, records):
    schema = pa.schema(
        {
            name: _ARROW_TYPES.get(kind, pa.string())
            for name, kind in entity.columns.items()
        }
    )
    return pa.Table.from_pylist(records, schema)


def staged(spark, entity, columns="", *rows):
    """Create a staged DataFrame with ``rows`` in the space-separated ``columns`` and nulls in all other columns."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return spark.createDataFrame(build_arrow_table(entity, records), entity.schema)


def build_odata_envelope(*records):
    return json.dumps({"d": {"results": records}})


def build_response(entity, body, page_no=1, scan_id=1, status=200, feed="full"):
    return {
        "feed": feed,
        "entity": entity.name,
        "scan_id": scan_id,
        "page_no": page_no,
        "fetched_at": datetime(2025, 10, 1),
        "http_status": status,
        "body": body,
    }


def build_page_table(responses, first_id=1):
    """Build an Arrow table of responses with sequential page ids, treating input order as arrival order."""
    records = [
        {"page_id": page_id, **row} for page_id, row in enumerate(responses, first_id)
    ]
    return pa.Table.from_pylist(records, PAGE_FIELDS)


def create_pages_df(spark, *responses):
    return spark.createDataFrame(build_page_table(responses), PAGE_SCHEMA)


def collect_row_counts(df, *columns):
    """Collect the rows into a Counter of tuples."""
    return Counter(tuple(row) for row in df.select(*(columns or ["*"])).collect())


def collect_by_key(df, key_column, *value_columns):
    """Map each key to its value, or to a tuple for multiple value columns. Keys must be unique."""
    rows = df.select(key_column, *value_columns).collect()
    values_by_key = {
        row[0]: row[1] if len(value_columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


class StubTables(StagedTables):
    """Stub that returns the supplied staged tables, and an empty DataFrame for any other staged table."""

    def __init__(self, spark, mapping=(), **tables):
        self._spark = spark
        self._mapping = mapping
        self._tables = tables

    def __getitem__(self, name):
        return (
            self._tables[name]
            if name in self._tables
            else staged(self._spark, STAGED_ENTITIES[name])
        )

    def hierarchy_mapping(self):
        columns = [
            pa.array([pair[position] for pair in self._mapping], pa.string())
            for position in (0, 1)
        ]
        return self._spark.createDataFrame(
            pa.table(columns, [LEVEL2_CODE, LEVEL2_NAME])
        )
