"""Small synthetic tables of edge cases: nulls, blanks, ties, duplicates and skewed keys."""

import random
from datetime import date, timedelta

from garimpo.vocabulary import SKILLS
from tests.support import timestamp_at, write_table

MISSING_VALUES = [None, "", " "]
TITLES = [
    "Engenheiro de Dados",
    "Engenheiro de Dados Sênior",
    "ENGENHEIRO DE DADOS",
    "Analista de BI Jr.",
    "analista de biologia",
    "Data Analyst (Pl/Sr)",
    "Vaga de estágio",
    "Motorista",
]
EMPLOYERS = [
    "Agência Exemplo LTDA",
    "AGENCIA  EXEMPLO",
    "Agencia Exemplos S.A.",
    "Agencia Exenplos ME ",
    "Gencia Exenplos",
    "Straße Dados",
    "Strasse Dados S/A",
    "Curta A",
    "Curta B",
    "Sete Let",
    "Sete Letr",
    "S.A.",
    "ME LTDA",
    "数据",
]
DATES = [
    "Publicada em 05/10/2024",
    "PUBLICADA EM2024-02-29",
    "2023-02-29",
    "0000-01-01",
    "0987-01-01",
    "2024-10-05 10:30",
    "2024-10-05\n",
    " 2024-10-05",
    "há 3 dias",
    "há 739000 dias",
    "há 99999999999999999999 dias",
    "hoje pela manhã",
    "Publicada ontem",
    "HOJE",
    "Publicada em",
    "31/02/2024",
    "01/01/0000",
]
SALARY_TEXTS = [
    "R$ 5.000,00",
    "R$5000",
    "R$\xa09.000,50",
    "R$ 7.000 a R$ 4.000",
    "Até R$ 3.500,50",
    "Até R$ 1.000 ou R$ 2.000",
    "A partir de R$ 20.000",
    "Acima de R$ 0,00 ou R$ 12.000",
    "R$ 0,00",
    "R$ 80,00 por hora",
    "R$ 6.000,5",
    "A Combinar",
]
LOCATIONS = [
    "São Paulo, SP",
    "Curitiba PR\n",
    "Rio de Janeiro / RJ",
    "Natal RN ",
    "SP",
    "GOIÂNIA",
    "\tCampinas 09:00 - 18:00",
    "40h semanais",
    "Santos, 40h",
    "Home Office",
    "Híbrido - Barueri",
    "Hibrido",
]
CONTRACTS = [
    "Regime CLT",
    "Pessoa Jurídica",
    "CNPJ",
    "Estágio",
    "Estagiário",
    "Temporário ",
]
LEVELS = ["Pleno", "Sênior", "Estágio"]
BENEFITS = [
    "Academia, PLR",
    'academia, ACADEMIA ,, PLR; "anual"',
    "Não informado",
    " , ",
    "\tVale",
]
SKILL_NEAR_MATCHES = ["Python,", "Power BI", "MySQL", "(aws)"]
WORDS = [*SKILLS[:7], *SKILL_NEAR_MATCHES, "dados", "ﬁm", '"a;b\\"', "2024", "s3x"]
# Chosen so that many differences fall exactly on, or just either side of, the report thresholds.
SCRAPING_DAYS = [0, 1, 2, 5, 8, 9, 13, 16, 20, 29, 30, 31]
PUBLICATION_DAYS = [0, 1, 6, 7, 14, 15, 27, 28, 29, 120, 134]
SALARIES = [None, None, 0, -1, 1, 999, 1000, 25000, 25001, *[5000] * 6]


def _skewed_choice(rng: random.Random, values, gaps=MISSING_VALUES):
    """Sample from `values` and `gaps`, returning the first value over a third of the time."""
    return values[0] if rng.random() < 0.35 else rng.choice([*values, *gaps])


def _generate_posting_fields(rng: random.Random) -> dict:
    num_words = rng.randint(1, 9)
    text = "".join(
        rng.choice(WORDS) + rng.choice(" \t\n\x0b ") for _ in range(num_words)
    )
    return {
        "nome_vaga": _skewed_choice(rng, TITLES),
        "empresa": _skewed_choice(rng, EMPLOYERS),
        "nivel_experiencia": _skewed_choice(rng, LEVELS),
        "data_publicacao": _skewed_choice(rng, DATES),
        "faixa_salario": _skewed_choice(rng, SALARY_TEXTS),
        "localizacao": _skewed_choice(rng, LOCATIONS),
        "modelo_contrato": _skewed_choice(rng, CONTRACTS),
        "beneficios": _skewed_choice(rng, BENEFITS),
        "descricao_vaga": _skewed_choice(rng, ["sql e\xa0python e sql", *[text] * 9]),
    }


def generate_bronze_rows(seed: int = 7) -> list[dict]:
    rng = random.Random(seed)
    rows = []
    fields_by_url = {}
    for run_id in rng.sample(range(1, 31), 30):
        hours = 24 * rng.choice(SCRAPING_DAYS) + rng.choice([0, 0, 23.9])
        site = rng.choice(["alfa.example", "beta.example"])
        lag_hours = rng.choice([1, 48, 49, 170])
        for record_id in range(1, rng.randint(2, 22)):
            url = _skewed_choice(
                rng, [f"https://x.example/{n}" for n in range(60)], gaps=[""]
            )
            fields = fields_by_url.setdefault(url, _generate_posting_fields(rng))
            if rng.random() < 0.4:
                changed_field = rng.choice([*fields, "faixa_salario", "faixa_salario"])
                fields[changed_field] = _generate_posting_fields(rng)[changed_field]
            row = {
                **fields,
                "id": record_id,
                "run_id": run_id,
                "site": site,
                "busca": (
                    rng.choice(["Analista", "Cientista", "Engenheiro"])
                    if url
                    else "Outra"
                ),
                "url": url,
                "scraped_at": timestamp_at(
                    hours, microseconds=rng.choice([0, 0, 0, 1])
                ),
                "loaded_at": timestamp_at(hours + lag_hours),
            }
            rows += [row] * rng.choice([1, 1, 1, 1, 3])
    return rng.sample(rows, len(rows))


def generate_archive_rows(seed: int = 11) -> list[dict]:
    rng, rows = random.Random(seed), []
    for record_id in range(-5, 400):
        day = date(2023, 12, 20) + timedelta(rng.choice(PUBLICATION_DAYS))
        invalid_dates = [
            None,
            "",
            "1/2/2024",
            "31/02/2024",
            "01/01/0000",
            "01/01/2024\n",
        ]
        row = _generate_posting_fields(rng)
        row.update(
            id=record_id,
            data_publicacao=rng.choice([f"{day:%d/%m/%Y}"] * 30 + invalid_dates),
            salario=rng.choice([*SALARIES, 4000 + record_id]),
            **{
                name: row[name] or ""
                for name in ("nome_vaga", "nivel_experiencia", "beneficios")
            },
        )
        rows.append(row)
    rows[-1].update(nome_vaga="Motorista", salario=10**15)
    return rows


def write_edge_case_tables(folder) -> None:
    write_table(folder, "bronze_postings", generate_bronze_rows())
    write_table(folder, "silver_archive", generate_archive_rows())
    search_terms = [TITLES[0], TITLES[0], "SQL sql Estágio", "inexistente", "", "?"]
    searches = [
        (n, "alfa.example", 1, term, "l") for n, term in enumerate(search_terms)
    ]
    write_table(folder, "searches", searches)
    pages = [
        (1, "l", "", "alfa.example", "listing", timestamp_at()),
        (2, "l", None, "x", "listing", timestamp_at(1)),
    ]
    write_table(folder, "board_pages", pages)
