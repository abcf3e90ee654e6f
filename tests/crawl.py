"""A small synthetic crawl of both job boards, with the expected extraction results."""

from tests.boards import ALFA, BETA, alfa_detail, beta_detail, render_listing
from tests.support import timestamp_at, write_table

JOB = {
    "nome_vaga": "Analista de Dados <Jr>",
    "empresa": "Ação & Filhos",
    "nivel_experiencia": "Júnior",
    "data_publicacao": "Publicada há 3 dias",
    "faixa_salario": "R$ 5.000,00",
    "localizacao": "São Paulo, SP",
    "modelo_contrato": "Pessoa Jurídica",
    "beneficios": ['PLR; "anual"', "", "Academia"],
    "descricao_vaga": ["python e sql", "Conhecimentos:\n- spark"],
}
MINIMAL_JOB = dict(
    JOB, faixa_salario=None, modelo_contrato=None, beneficios=[], descricao_vaga=[]
)
BLANK_FIELDS_JOB = {**JOB, "empresa": "", "faixa_salario": "", "modelo_contrato": ""}
INVALID_JOB = {**JOB, "empresa": None, "localizacao": None}

A = "https://alfa.example"
B = "https://beta.example"
SEARCHES = [
    (1, BETA, 2, "Analista", f"{B}/busca"),
    (2, ALFA, 1, "Analista", f"{A}/busca"),
    (3, ALFA, 1, "Vazia", f"{A}/vazia"),
    (4, ALFA, 1, "Sem página", f"{A}/falhou"),
    (5, ALFA, 1, "Erro", f"{A}/erro"),
    (6, "gama.example", 3, "Outro site", f"{A}/busca"),
    (7, ALFA, 1, "Repetida", f"{A}/busca"),
]
ALFA_LINKS = ["/quebrada", "/boa#topo", None, "/falhou", f"{A}/boa"]
PAGES = [
    (
        1,
        f"{A}/busca",
        render_listing(ALFA, ALFA_LINKS),
        ALFA,
        "listing",
        timestamp_at(2),
    ),
    (
        2,
        f"{A}/busca",
        render_listing(ALFA, ["/antiga"]),
        ALFA,
        "listing",
        timestamp_at(1),
    ),
    (3, f"{A}/busca", None, ALFA, "listing", timestamp_at(3)),
    (4, f"{A}/vazia", render_listing(ALFA, []), ALFA, "listing", timestamp_at(1)),
    (5, f"{A}/falhou", None, ALFA, "detail", timestamp_at(1)),
    (6, f"{A}/erro", "<h1>Muitos acessos</h1>", ALFA, "listing", timestamp_at(1)),
    (
        7,
        f"{B}/busca",
        render_listing(BETA, ["/v?n=1&t=a", "/v?n=2", "/v?n=3"]),
        BETA,
        "listing",
        timestamp_at(1),
    ),
    (10, f"{A}/boa", alfa_detail(BLANK_FIELDS_JOB), ALFA, "detail", timestamp_at(3)),
    (11, f"{A}/boa", alfa_detail(JOB), ALFA, "detail", timestamp_at(3)),
    (
        12,
        f"{A}/quebrada",
        alfa_detail(INVALID_JOB),
        ALFA,
        "detail",
        timestamp_at(3, seconds=1),
    ),
    (13, f"{A}/quebrada", alfa_detail(JOB), ALFA, "detail", timestamp_at(-1)),
    (
        20,
        f"{B}/v?n=1&t=a",
        beta_detail(BLANK_FIELDS_JOB, requirements=["sql", "etl"]),
        BETA,
        "detail",
        timestamp_at(1),
    ),
    (21, f"{B}/v?n=2", beta_detail(MINIMAL_JOB), BETA, "detail", timestamp_at(1.5)),
    (
        22,
        f"{B}/v?n=3",
        beta_detail(JOB, headings=("Descrição", None)),
        BETA,
        "detail",
        timestamp_at(1),
    ),
]
DESCRIPTION_WITH_REQUIREMENTS = [
    "Descrição:",
    *JOB["descricao_vaga"],
    "Requisitos:",
    "sql",
    "etl",
]
EXPECTED_EXTRACTED = {
    10: BLANK_FIELDS_JOB,
    11: JOB,
    12: INVALID_JOB,
    13: JOB,
    20: {
        **BLANK_FIELDS_JOB,
        "nivel_experiencia": "",
        "descricao_vaga": DESCRIPTION_WITH_REQUIREMENTS,
    },
    21: MINIMAL_JOB
    | {"nivel_experiencia": "", "faixa_salario": "A Combinar", "modelo_contrato": "CLT"}
    | {"descricao_vaga": ["Descrição:", "Requisitos:"]},
    22: {**JOB, "nivel_experiencia": "", "descricao_vaga": None},
}
EXPECTED_MISSING_FIELDS = {12: ["empresa", "localizacao"], 22: ["descricao_vaga"]}
EXPECTED_ACCEPTED = [
    (ALFA, 2, 2, 11),
    (ALFA, 2, 5, 11),
    (ALFA, 7, 2, 11),
    (ALFA, 7, 5, 11),
]
EXPECTED_ACCEPTED += [(BETA, 1, 1, 20), (BETA, 1, 2, 21)]


def flat(page_id):
    *texts, benefits, paragraphs = EXPECTED_EXTRACTED[page_id].values()
    return (*texts, ", ".join(benefits), paragraphs and " ".join(paragraphs))


def write_crawl(folder) -> str:
    write_table(folder, "searches", SEARCHES)
    write_table(folder, "board_pages", PAGES)
    return str(folder)
