"""Test helpers for building small tables and comparing results as multisets of rows."""

import json
import math
import uuid
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bedledger.jobs.catalog import load_sql_definition
from bedledger.plans.rules import PERCENTAGE_COLUMNS
from bedledger.schemas import TABLE_SCHEMAS


def day(number: float) -> datetime:
    """Return the timestamp for a fractional day of January 2024, e.g. 1.5 is noon on January 1."""
    return datetime(2023, 12, 31) + timedelta(days=number)


def make_document(*labels: str) -> str:
    return json.dumps(
        [{"label": label, "value": "v"} for label in labels], ensure_ascii=False
    )


def make_rule(
    id,
    name,
    updated_day,
    *places,
    level="City",
    booking=(),
    shares=(25.0,) * 4,
    **overrides,
) -> dict:
    """Build an active rule version with ``updatedat`` set to day number ``updated_day``."""
    return {
        "id": id,
        "name": name,
        "entitytypeenum": "ACTIVE",
        "updatedat": None if updated_day is None else day(updated_day),
        "location": make_document(*places),
        "locationtype": make_document(level),
        "bookingtype": make_document(*booking),
        **dict(zip(PERCENTAGE_COLUMNS, shares, strict=True)),
        **overrides,
    }


def make_residence(name, micromarket="m1", rooms=10, beds=20, **overrides) -> dict:
    return {
        "residence_name": name,
        "core_residence_name": "Core",
        "residence_category": "student",
        "estate_gender": "MIXED",
        "room_count": rooms,
        "bed_count": beds,
        "micromarket_id": micromarket,
        **overrides,
    }


def make_change(change_id, changed_day, op, name, *residence_args, **overrides) -> dict:
    row = make_residence(name, *residence_args, **overrides)
    return {"change_id": change_id, "changed_at": day(changed_day), "op": op, **row}


def make_feed_line(
    line_id: int, received_day: float, payload: dict | str | None
) -> dict:
    if isinstance(payload, dict):
        payload = json.dumps(payload, default=datetime.isoformat)
    return {"line_id": line_id, "received_at": day(received_day), "payload": payload}


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def table(
    spark: SparkSession, name: str, rows: Iterable[dict | tuple] = ()
) -> DataFrame:
    """Create a DataFrame with the schema of the source table ``name``."""
    return spark.createDataFrame(
        make_arrow_table(TABLE_SCHEMAS[name], rows), TABLE_SCHEMAS[name]
    )


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write one Parquet file per source table. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_table_file(data_dir: Path, name: str, rows: Iterable[dict | tuple]) -> None:
    """Append a Parquet file to a table stored as a directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS[name], rows),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(file_pattern)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def run_sql_definition(data_dir: str | Path, name: str) -> pa.Table:
    """Run the SQL definition ``name`` against the source tables in ``data_dir``."""
    return run_sql(data_dir, load_sql_definition(name))


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Iterable, data_type="string"
) -> list:
    """Evaluate an expression over the column ``value``, preserving the order of ``values``."""
    df = make_df(spark, f"value {data_type}", zip(values)).coalesce(1)
    return [result for (result,) in df.select(expression).collect()]


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Count occurrences of each row. Floats are rounded to 12 significant digits; NaN equals NaN."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return Counter(map(_normalize_value, rows))


def assert_same_rows(actual, expected) -> None:
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert not unexpected and not missing, f"surplus: {unexpected}\nmissing: {missing}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return value
