"""DuckDB SQL fragments shared by several query definitions."""

import re

from garimpo.functions.text import fold_text
from garimpo.schema import TEXT_COLUMNS
from garimpo.vocabulary import ROLE_TERMS, SKILLS

TEXT_COLUMN_LIST = ", ".join(TEXT_COLUMNS)
SKILL_LIST = str(list(SKILLS))
LATEST_FIRST = "scraped_at DESC, run_id DESC, id DESC"
RECORDS = "(SELECT DISTINCT * FROM bronze_postings)"

# DuckDB has no NFKD, so `fold` only handles the compatibility characters used in job postings.
_FULL_WIDTH = "".join(filter(str.isalnum, map(chr, range(0xFF10, 0xFF5B))))
_ONE_TO_ONE = "ºª¹²³\N{NO-BREAK SPACE}" + _FULL_WIDTH
_ONE_TO_MANY = "ﬁﬂ…™"


def fold(text: str) -> str:
    """Build SQL that normalizes compatibility characters and strips accents."""
    for character in _ONE_TO_MANY:
        text = f"replace({text}, '{character}', '{fold_text(character)}')"
    return (
        f"strip_accents(translate({text}, '{_ONE_TO_ONE}', '{fold_text(_ONE_TO_ONE)}'))"
    )


def upper(text: str) -> str:
    """Build SQL that uppercases text using full Unicode case mapping."""
    return f"upper(replace({text}, 'ß', 'SS'))"


def is_blank(text: str) -> str:
    """Build a SQL predicate for text that is null, empty or only spaces."""
    return f"(coalesce(trim({text}, ' '), '') = '')"


def utc_timestamp(timestamp: str) -> str:
    """Build SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def utc_day(timestamp: str) -> str:
    """Build SQL that extracts the UTC date from a timestamp."""
    return f"CAST({utc_timestamp(timestamp)} AS DATE)"


def is_data_role(title: str, any_case: bool = False) -> str:
    """Build a SQL predicate for an accent-folded title that contains a role term."""
    options = "i" if any_case else "c"
    return f"regexp_matches({title}, '{'|'.join(map(re.escape, ROLE_TERMS))}', '{options}')"


def publication_day(text: str = "data_publicacao") -> str:
    """Build SQL that parses a strict dd/MM/yyyy date, returning null for anything else."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d/\d\d/\d{{4}}') AND {text} NOT LIKE '%0000'
        THEN CAST(try_strptime({text}, '%d/%m/%Y') AS DATE) END"""


def normalized_date(folded: str, today: str) -> str:
    """Build SQL that normalizes an accent-folded publication date to dd/MM/yyyy."""
    date_text = rf"regexp_replace({folded}, 'publicada\s*em\s*', '', 'gi')"
    days_ago = rf"TRY_CAST(regexp_extract({date_text}, '\d+') AS INTEGER)"
    return rf"""CASE
        WHEN {folded} = '' THEN NULL
        WHEN regexp_matches({date_text}, '^\d{{4}}-\d\d-\d\d') THEN
            CASE WHEN length({date_text}) = 10 AND {date_text} NOT LIKE '0000%'
                 THEN strftime(TRY_CAST({date_text} AS DATE), '%d/%m/%Y') END
        WHEN {date_text} ILIKE '%ha%' THEN
            CASE WHEN {days_ago} <= {today} - DATE '0001-01-01'
                 THEN strftime({today} - {days_ago}, '%d/%m/%Y') END
        WHEN {date_text} ILIKE '%ontem%' THEN strftime({today} - 1, '%d/%m/%Y')
        WHEN {date_text} ILIKE '%hoje%' THEN strftime({today}, '%d/%m/%Y')
        ELSE {date_text} END"""


def normalized_contract(folded: str) -> str:
    """Build SQL that maps accent-folded text to a normalized contract type."""
    return f"""CASE
        WHEN {folded} ILIKE '%clt%' OR {folded} ILIKE '%profissional%' THEN 'CLT'
        WHEN {folded} ILIKE '%pessoa juridica%' OR {folded} ILIKE '%pj%' THEN 'PJ'
        WHEN {folded} ILIKE '%estagio%' THEN 'ESTÁGIO'
        ELSE lower({folded}) END"""


def normalized_location(folded: str) -> str:
    """Build SQL that normalizes an accent-folded location to a city or home office."""

    def strip_whitespace(text: str) -> str:
        return rf"regexp_replace({text}, '^[\s\v]+|[\s\v]+$', '', 'g')"

    text = strip_whitespace(
        rf"regexp_replace({folded}, '(^|[^\pL\pN_])[A-Z][A-Z]\n?$', '\1')"
    )
    text = strip_whitespace(f"split_part({text}, ',', 1)")
    text = strip_whitespace(
        rf"regexp_replace({text}, '\d\d:\d\d(\s*-\s*\d\d:\d\d)*', '', 'g')"
    )
    return rf"CASE WHEN regexp_matches({text}, '\dh') THEN '100% Home Office' ELSE {text} END"


def work_mode(location: str, hybrid_pattern: str = "híbrido") -> str:
    """Build SQL that classifies a location as remote, hybrid or on-site work."""
    return f"""CASE WHEN contains(lower({location}), 'home office') THEN 'Home Office'
        WHEN regexp_matches(lower({location}), '{hybrid_pattern}') THEN 'Híbrido' ELSE 'Presencial' END"""


def skill_tokens(text: str = "descricao_vaga") -> str:
    """Build SQL that extracts a sorted list of the tokens matching known skills."""
    tokens = rf"string_split_regex(coalesce({text}, ''), '[\s\v]+')"
    return f"list_sort([token FOR token IN {tokens} IF list_contains({SKILL_LIST}, token)])"


SKILL_MENTIONS = f"""[skill FOR skill IN {SKILL_LIST}
    IF contains(lower(coalesce(descricao_vaga, '')), lower(skill))]"""
EMPTY_AS_NULL = ", ".join(f"nullif({name}, '') AS {name}" for name in TEXT_COLUMNS)
RAW_WORK_MODE = work_mode(normalized_location("localizacao"), "hibrido")
BY_DIMENSION = """UNPIVOT INCLUDE NULLS (
    value FOR dimension IN (localizacao, modelo_contrato, nivel_experiencia, nome_vaga))"""
FOLDED_TEXTS = ", ".join(f"{fold(name)} AS {name}" for name in TEXT_COLUMNS)
FOLDED = f"(SELECT * REPLACE ({FOLDED_TEXTS}) FROM {RECORDS})"
DATA_JOBS = f"(SELECT * FROM {FOLDED} WHERE {is_data_role('nome_vaga')})"
ADVERTS = f"""(
    SELECT * FROM (SELECT * FROM {FOLDED}
                   QUALIFY row_number() OVER (PARTITION BY url ORDER BY {LATEST_FIRST}) = 1)
    WHERE {is_data_role('nome_vaga')})"""
DATED = (
    f"(SELECT *, {publication_day()} AS day FROM silver_archive WHERE day IS NOT NULL)"
)
POSTING_SKILLS = (
    f"(SELECT *, unnest(list_distinct({skill_tokens()})) AS skill FROM silver_archive)"
)

SALARIES = rf"""(
    WITH texts AS (SELECT *, lower({fold('faixa_salario')}) AS pay FROM {RECORDS}),
    amounts AS (
        SELECT *, list_filter(
            [CAST(replace(replace(amount, '.', ''), ',', '.') AS DOUBLE)
             FOR amount IN regexp_extract_all(pay, 'r\$ *(\d[\d.]*(,\d\d)?)', 1)],
            lambda amount: amount > 0 AND NOT contains(pay, 'hora')) AS amounts
        FROM texts),
    bounds AS (
        SELECT *,
            CASE WHEN len(amounts) > 1 OR pay NOT LIKE 'ate%'
                 THEN list_min(amounts) END AS salary_min,
            CASE WHEN len(amounts) > 1 OR NOT (pay LIKE 'acima%' OR pay LIKE 'a partir%')
                 THEN list_max(amounts) END AS salary_max
        FROM amounts)
    SELECT *, list_avg([salary_min, salary_max]) AS salario FROM bounds)"""


def transitive_closure_cte(nodes: str, edges: str) -> str:
    """Build a recursive CTE `reach(node, other)` of all nodes connected by `edges(a, b)`."""
    return f"""reach(node, other) AS (
        SELECT node, node FROM {nodes}
        UNION SELECT reach.node, {edges}.b FROM reach JOIN {edges} ON {edges}.a = reach.other)"""
