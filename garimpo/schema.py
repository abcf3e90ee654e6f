"""Column names and schema definitions.

The posting columns keep their Portuguese names because downstream consumers depend on them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT_COLUMNS = (
    "nome_vaga",
    "empresa",
    "nivel_experiencia",
    "data_publicacao",
    "faixa_salario",
    "localizacao",
    "modelo_contrato",
    "beneficios",
    "descricao_vaga",
)
POSTING_COLUMNS = ("id", *TEXT_COLUMNS)
TEXT_DDL = ", ".join(f"{name} string" for name in TEXT_COLUMNS)

# A record is one observation of a posting in one scraper run. Rows sharing a key are duplicates.
RECORD_KEY = ("run_id", "id")
SCRAPE_ORDER = ("scraped_at", "run_id", "id")
FETCH_ORDER = ("fetched_at", "page_id")
UPLOAD_ORDER = ("dropped_at", "drop_id")

_TEXT = StringType()
_LONG = LongType()
_TIME = TimestampType()
_TEXT_COLUMN_TYPES = dict.fromkeys(TEXT_COLUMNS, _TEXT)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


POSTING = _build_schema(id=_LONG, **_TEXT_COLUMN_TYPES)
UNTYPED_POSTING = _build_schema(id=_TEXT, **_TEXT_COLUMN_TYPES)
LANDED_POSTING = _build_schema(file_name=_TEXT, id=_TEXT, **_TEXT_COLUMN_TYPES)
SILVER_RECORD = _build_schema(run_id=_LONG, id=_LONG, **_TEXT_COLUMN_TYPES)

# Columns added by the gold layer, in order. The mean salary requires a `salario` input column.
GOLD_MEASURES = _build_schema(
    principais_habilidades=ArrayType(_TEXT),
    media_salarial=DoubleType(),
    quantidade_vagas_por_localizacao=_LONG,
    quantidade_por_contrato=_LONG,
    quantidade_por_nivel_experiencia=_LONG,
    modalidade_trabalho=_TEXT,
    percentual_vagas=DoubleType(),
    quantidade_vagas_por_cargo=_LONG,
)
GOLD_RECORD = StructType(
    [
        *SILVER_RECORD,
        *(field for field in GOLD_MEASURES if field.name != "media_salarial"),
    ]
)

TABLES = {
    "searches": _build_schema(
        search_id=_LONG, site=_TEXT, site_rank=IntegerType(), nome=_TEXT, url_base=_TEXT
    ),
    "board_pages": _build_schema(
        page_id=_LONG, url=_TEXT, html=_TEXT, site=_TEXT, kind=_TEXT, fetched_at=_TIME
    ),
    "csv_drops": _build_schema(
        drop_id=_LONG, file_name=_TEXT, dropped_at=_TIME, csv_text=_TEXT
    ),
    "bronze_postings": _build_schema(
        id=_LONG,
        **_TEXT_COLUMN_TYPES,
        run_id=_LONG,
        site=_TEXT,
        busca=_TEXT,
        url=_TEXT,
        scraped_at=_TIME,
        loaded_at=_TIME,
    ),
    "silver_archive": _build_schema(id=_LONG, **_TEXT_COLUMN_TYPES, salario=_LONG),
    "role_reviews": _build_schema(
        review_id=_LONG, url=_TEXT, reviewed_at=_TIME, is_data_job=BooleanType()
    ),
    "title_reviews": _build_schema(
        review_id=_LONG, nome_vaga=_TEXT, reviewed_at=_TIME, occupation=_TEXT
    ),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_columns(df: DataFrame, expected: StructType) -> None:
    """Raise `SchemaError` unless `df` has the expected columns and types.

    Extra columns are allowed, and integer types of any width are treated as compatible.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in expected:
        actual_type = actual_types.get(field.name)
        expected_type = field.dataType
        both_integers = isinstance(actual_type, IntegralType) and isinstance(
            expected_type, IntegralType
        )
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != expected_type and not both_integers:
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {expected_type.simpleString()}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
