"""Test data builders and DataFrame assertion helpers."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from garimpo.schema import TABLES

START = datetime(2024, 11, 1, tzinfo=UTC)


def timestamp_at(hours: float = 0, **timedelta_kwargs) -> datetime:
    """Return the timestamp at the given offset from 2024-11-01 00:00 UTC."""
    return START + timedelta(hours=hours, **timedelta_kwargs)


def posting(id=1, **overrides) -> dict:
    """Build a synthetic job posting."""
    return {
        "id": id,
        "nome_vaga": "Engenheiro de Dados",
        "empresa": "Ação Exemplo",
        "nivel_experiencia": "Sênior",
        "data_publicacao": "05/11/2024",
        "faixa_salario": "A Combinar",
        "localizacao": "São Paulo",
        "modelo_contrato": "CLT",
        "beneficios": "Academia",
        "descricao_vaga": "python e sql",
        **overrides,
    }


def make_sighting(run_id, id, url="u", hours=0, **overrides) -> dict:
    """Build a synthetic bronze record."""
    timestamps = {
        "scraped_at": timestamp_at(hours),
        "loaded_at": timestamp_at(hours + 1),
    }
    source_metadata = {
        "run_id": run_id,
        "site": "alfa.example",
        "busca": "Dados",
        "url": url,
    }
    return {**posting(id), **source_metadata, **timestamps, **overrides}


def create_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema) -> DataFrame:
    """Create a DataFrame from dicts or tuples. `schema` is a table name, DDL or a StructType."""
    if isinstance(schema, str):
        schema = TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_table(data_dir, table_name: str, rows, file_name: str | None = None) -> str:
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    path = Path(data_dir) / f"{file_name or table_name}.parquet"
    pq.write_table(create_arrow_table(rows, TABLES[table_name]), path)
    return str(path)


def read_table_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(data_dir, query: str) -> list[dict]:
    """Run a DuckDB query against the tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as conn:
        for table_name in TABLES:
            if (path := Path(data_dir) / f"{table_name}.parquet").exists():
                conn.execute(f"CREATE VIEW {table_name} AS FROM '{path}'")
        result = conn.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row):
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def assert_rows_equal(actual: DataFrame, expected) -> None:
    """Assert that rows match, ignoring order. Expected dict keys must match the column names."""
    expected = list(expected)
    if expected and isinstance(expected[0], dict):
        assert set(actual.columns) == set(expected[0])
        expected = [[row[name] for name in actual.columns] for row in expected]
    actual_rows = sorted(
        ([*map(_normalize_value, row.values())] for row in collect_dicts(actual)),
        key=_sort_key,
    )
    expected_rows = sorted(
        ([*map(_normalize_value, row)] for row in expected), key=_sort_key
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for i, (actual_value, expected_value) in enumerate(
            zip(actual_row, expected_row)
        ):
            if isinstance(actual_value, float) and isinstance(expected_value, float):
                if math.isclose(
                    actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12
                ):
                    actual_row[i] = expected_value
        assert (
            actual_row == expected_row
        ), f"found {actual_row!r:.900}, expected {expected_row!r:.900}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
