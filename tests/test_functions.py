"""Tests for the column functions, using hand-computed expected values."""

import unicodedata
from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from garimpo.analytics.matching import employer_key
from garimpo.functions import dates, fields, skills
from garimpo.functions.expressions import let
from garimpo.functions.pay import salary_range
from garimpo.functions.text import fingerprint, fold_accents, is_blank
from tests.support import timestamp_at, create_df, get_physical_plan

TODAY = date(2024, 11, 13)


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_df(spark, enumerate(values), f"position int, value {data_type}")
    results = df.select("position", column_fn(F.col("value"))).collect()
    return [result for _, result in sorted(results)]


def check(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def with_accent_folding(column_fn):
    return lambda text: let(fold_accents(text), column_fn)


def strip_combining_marks(text):
    return "".join(
        c for c in unicodedata.normalize("NFKD", text) if unicodedata.combining(c) == 0
    )


def test_fold_accents_decomposes_and_preserves_case_and_padding(spark):
    cases = {
        " Sênior ": " Senior ",
        "1º 2ª ﬁ ½": "1o 2a fi 1\N{FRACTION SLASH}2",
        "a\N{NO-BREAK SPACE}b": "a b",
        "e\N{COMBINING ACUTE ACCENT}": "e",
        "Łø ß 🚀": "Łø ß 🚀",
        "null": "null",
        "": "",
        None: None,
    }
    check(spark, fold_accents, cases)


def test_fold_accents_matches_unicodedata_for_assigned_characters(spark):
    chars = [
        c
        for c in map(chr, range(0x30000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    texts = ["".join(chars[start : start + 50]) for start in range(0, len(chars), 50)]
    assert evaluate(spark, fold_accents, texts) == [
        strip_combining_marks(text) for text in texts
    ]


def test_fold_accents_uses_no_python_udf(spark):
    folded_df = spark.range(1).select(fold_accents(F.col("id").cast("string")))
    assert "Python" not in get_physical_plan(folded_df)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(st.characters(max_codepoint=0x2FFF)), min_size=40, max_size=40))
def test_fold_accents_is_idempotent(spark, texts):
    folded_texts = evaluate(spark, fold_accents, texts)
    assert evaluate(spark, fold_accents, folded_texts) == folded_texts


def test_role_matching_is_literal_and_case_sensitive(spark):
    cases = {
        "Engenheiro de Dados Sênior": True,
        "Vaga de estágio em BI": True,
        "engenheiro(a) de dados": True,
        "analista de biologia": True,
        "engenheiroa de dados": False,
        "ENGENHEIRO DE DADOS": False,
        "engenheiro de dados sênior": False,
        "Estágio em Dados": False,
        None: None,
    }
    check(spark, with_accent_folding(fields.is_data_role), cases)


def test_role_matching_is_case_insensitive_with_any_case(spark):
    matches_role = with_accent_folding(
        lambda title: fields.is_data_role(title, ["Sênior"], any_case=True)
    )
    check(spark, matches_role, {"SENIOR": True, "sênior": True, "Pleno": False})


def test_empty_role_term_list_matches_nothing(spark):
    check(
        spark,
        lambda title: fields.is_data_role(title, []),
        {"Analista": False, "": False},
    )


def test_normalize_date(spark):
    cases = {
        "Publicada em 05/11/2024": "05/11/2024",
        "PUBLICADA\tEM2024-11-05": "05/11/2024",
        "2024-02-29": "29/02/2024",
        "Publicada há 3 dias": "10/11/2024",
        "Há mais de 30 dias": "14/10/2024",
        "há 5 horas": "08/11/2024",
        "há \N{ARABIC-INDIC DIGIT THREE} dias": "10/11/2024",
        "Publicada ontem": "12/11/2024",
        "Publicada hoje": "13/11/2024",
        "ontem às 9 da manhã": "04/11/2024",
        "Publicada em": "",
        "3 dias atrás": "3 dias atras",
        " 2024-11-05": " 2024-11-05",
        "há 739202 dias": "01/01/0001",
        "há 739203 dias": None,
        "há 99999999999 dias": None,
        "hoje de manhã": None,
        "2024-13-45": None,
        "2024-11-05 10:30": None,
        "": None,
        None: None,
    }
    check(
        spark,
        with_accent_folding(lambda text: dates.normalize_date(text, TODAY)),
        cases,
    )


DATE_FRAGMENTS = st.sampled_from(
    [*" -", "ha", "2024", "02", "30", "9" * 12, "ontem", "publicada em"]
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(DATE_FRAGMENTS, max_size=6).map("".join), min_size=60, max_size=60
    )
)
def test_normalize_date_does_not_raise_on_malformed_input(spark, texts):
    assert len(
        evaluate(spark, lambda text: dates.normalize_date(text, TODAY), texts)
    ) == len(texts)


def test_publication_day_requires_exact_format_and_valid_date(spark):
    invalid_dates = [
        "29/02/2023",
        "1/02/2024",
        "01/02/2024 ",
        "01/02/2024\n",
        "01/01/0000",
        "",
        None,
    ]
    cases = {"29/02/2024": date(2024, 2, 29), **dict.fromkeys(invalid_dates)}
    check(spark, dates.publication_day, cases)


def test_utc_day_truncates_timestamps_to_utc_dates(spark):
    cases = {
        timestamp_at(0): date(2024, 11, 1),
        timestamp_at(0, microseconds=-1): date(2024, 10, 31),
        timestamp_at(1).replace(year=1969): date(1969, 11, 1),
    }
    check(spark, dates.utc_day, cases, "timestamp")


def test_normalize_contract(spark):
    cases = {
        "Regime CLT": "CLT",
        "Pessoa Jurídica": "PJ",
        "CLT ou PJ": "CLT",
        "Autônomo com CNPJ": "PJ",
        "Estágio": "ESTÁGIO",
        "Estágio profissionalizante": "CLT",
        "Estagiário": "estagiario",
        "Temporário ": "temporario ",
        "": "",
        None: None,
    }
    check(spark, with_accent_folding(fields.normalize_contract), cases)


def test_normalize_location(spark):
    cases = {
        "São Paulo, SP": "Sao Paulo",
        "Curitiba PR": "Curitiba",
        "Curitiba PR\n": "Curitiba",
        "Curitiba PR\r\n": "Curitiba PR",
        "Natal RN ": "Natal RN",
        "Rio de Janeiro / RJ": "Rio de Janeiro /",
        "Recife PE, Brasil": "Recife PE",
        "GOIÂNIA": "GOIANIA",
        "TromsøNO": "TromsøNO",
        "SP": "",
        "08:00 - 17:00": "",
        "\tCampinas 09:00-18:00": "Campinas",
        "Jornada\n40h semanais": "100% Home Office",
        "Santos, 40h": "Santos",
        "40H": "40H",
        "\N{ARABIC-INDIC DIGIT SIX}h": "100% Home Office",
        "": "",
        None: None,
    }
    check(spark, with_accent_folding(fields.normalize_location), cases)


@pytest.mark.parametrize("unaccented", [False, True])
def test_classify_work_mode(spark, unaccented):
    cases = {
        "Híbrido ou HOME OFFICE": "Home Office",
        "HÍBRIDO": "Híbrido",
        "Hibrido - Barueri": "Híbrido" if unaccented else "Presencial",
        "Remoto": "Presencial",
        None: "Presencial",
    }
    check(
        spark, lambda location: fields.classify_work_mode(location, unaccented), cases
    )


def test_normalize_company_returns_uppercase_string(spark):
    check(spark, fields.normalize_company, {" Straße ": " STRASSE ", None: None})
    check(spark, fields.normalize_company, {99: "99"}, "int")


def test_employer_key_strips_one_legal_suffix(spark):
    cases = {
        "Ação & Cia S/A ": "ACAOCIA",
        "Casa ME Ltda.": "CASAME",
        "Me Casa": "MECASA",
        "S.A.": "",
    }
    check(spark, employer_key, cases)


def test_infers_seniority_from_title(spark):
    cases = {
        "Analista Sênior/Pleno": "Pleno",
        "Sr. Analista - Estágio": "Estagio",
        "DATA ENGINEER JR2": "Junior/Trainee",
        "Analista de Planejamento": None,
        None: None,
    }
    check(spark, with_accent_folding(fields.title_seniority), cases)


def test_parses_salary_ranges(spark):
    null_range = (None, None, None)
    cases = {
        "R$ 3.500,50": (3500.5, 3500.5, 3500.5),
        "R$\N{NO-BREAK SPACE}6.000 a R$4000": (4000, 6000, 5000),
        "Até R$ 3.000": (None, 3000, 3000),
        "Até R$ 3.000 ou R$ 5.000": (3000, 5000, 4000),
        "A partir de R$ 8.000": (8000, None, 8000),
        "Acima de R$ 0,00, até R$ 2.000": (2000, None, 2000),
        "R$ 5.000 + 13º": (5000, 5000, 5000),
        "R$ 80,00 por HORA": null_range,
        "R$ 0,00": null_range,
        "5 mil": null_range,
        None: null_range,
    }
    check(spark, salary_range, cases)


@pytest.mark.parametrize(
    ("text", "tokens", "phrases", "mentions"),
    [
        (
            "sql e python\x0bsql",
            ["python", "sql", "sql"],
            ["python", "sql"],
            ["python", "sql"],
        ),
        ("Python, (AWS)", [], ["python", "aws"], ["python", "aws"]),
        ("MySQL e python3", [], [], ["python", "sql"]),
        ("Power-BI e machine learning", [], ["machineLearning", "powerBi"], []),
        ("power  bi e\N{NO-BREAK SPACE}etl", [], ["etl"], ["etl"]),
        (None, [], [], []),
    ],
)
def test_skill_matching_by_token_phrase_and_substring(
    spark, text, tokens, phrases, mentions
):
    matchers = skills.skill_tokens, skills.skill_phrases, skills.skill_mentions
    actual = evaluate(
        spark, lambda col: array(*(matcher(col) for matcher in matchers)), [text]
    )
    assert actual == [[tokens, phrases, mentions]]


def test_tokens_preserves_leading_and_trailing_empty_strings(spark):
    check(spark, skills.tokens, {" a \tb ": ["", "a", "b", ""]})


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    check(spark, is_blank, {None: True, "": True, "  ": True, "\t": False, " a": False})


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    pairs = list(product([None, "", ",", "a", "a,", ",a", "-1", "null"], repeat=2))
    df = create_df(spark, pairs * 2, "x string, y string")
    assert df.select(fingerprint("x", "y")).distinct().count() == len(pairs)
