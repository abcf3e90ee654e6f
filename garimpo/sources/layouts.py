"""Selectors for each job board's listing cards and posting fields.

Adding a board only requires a `Layout`. Paths use `ElementTree` syntax, relative to the page body.
"""

from collections.abc import Mapping
from typing import NamedTuple


class CardSelector(NamedTuple):
    """Selects the first `container`'s `tag` children by class pattern, and the `link` in each."""

    container: str
    tag: str
    class_pattern: str
    link: str = ""


class SiblingSelector(NamedTuple):
    """Selects `parent/tag[j]/inner` for j from `first` until an element is missing or hidden."""

    parent: str
    tag: str
    inner: str = ""
    first: int = 1


class Layout(NamedTuple):
    """Selectors for one job board. A field is required unless it has a default.

    The description consists of `sections`. If the board defines `headings`, one per
    section, these are also required.
    """

    site: str
    cards: CardSelector
    fields: Mapping[str, str]
    defaults: Mapping[str, str]
    benefits: SiblingSelector
    sections: tuple[SiblingSelector, ...]
    headings: tuple[str, ...] = ()


def _xpath_by_class(tag: str, classes: str) -> str:
    return f".//{tag}[@class='{classes}']"


# The selectors below mirror the two boards' markup.
_ALFA_ARTICLE = "div/section[2]/main/article"
ALFA = Layout(
    site="alfa.example",
    cards=CardSelector(
        ".//div[@id='todasVagas']/ul", "li", "vaga", link="header/div[2]/h2/a"
    ),
    fields={
        "nome_vaga": _xpath_by_class("h1", "job-shortdescription__title"),
        "empresa": _xpath_by_class("h2", "job-shortdescription__company"),
        "nivel_experiencia": _xpath_by_class(
            "span", "job-hierarchylist__item job-hierarchylist__item--level"
        ),
        "data_publicacao": _xpath_by_class(
            "li",
            "job-breadcrumb__item job-breadcrumb__item--published job-breadcrumb__item--nostyle",
        ),
        "faixa_salario": _xpath_by_class("ul", "clearfix") + "/li[1]/div/span[2]",
        "localizacao": _xpath_by_class("span", "info-localizacao"),
        "modelo_contrato": _xpath_by_class("span", "info-modelo-contratual"),
    },
    defaults={},
    benefits=SiblingSelector(f"{_ALFA_ARTICLE}/div[2]/ul", "li", inner="span"),
    sections=(SiblingSelector(f"{_ALFA_ARTICLE}/div[3]", "p"),),
)

_BETA_HEADER = "main/div/div/div[1]/div[1]/div[1]/div"
_BETA_BODY = "main/div/div/div[1]/div[3]/div[1]/div"
BETA = Layout(
    site="beta.example",
    cards=CardSelector(
        ".//section[@id='listagem-vagas']", "a", r"\Atext-decoration-none\Z"
    ),
    fields={
        "nome_vaga": _xpath_by_class(
            "h1", "ps-2 ps-md-0 h4 fw-bold m-0 ajuste-titulo-vaga"
        ),
        "empresa": _xpath_by_class("p", "ps-2 ps-md-0 m-0 ajuste-nome-empresa"),
        "data_publicacao": _xpath_by_class("p", "mb-0") + "/small/b",
        "faixa_salario": f"{_BETA_HEADER}/div[2]/div[3]/ul/li[2]/span/span/span",
        "localizacao": f"{_BETA_HEADER}/ul/li[1]",
        "modelo_contrato": _xpath_by_class(
            "li", "list-group-item border-0 px-0 d-flex"
        ),
    },
    defaults={
        "nivel_experiencia": "",
        "faixa_salario": "A Combinar",
        "modelo_contrato": "CLT",
    },
    benefits=SiblingSelector(f"{_BETA_BODY}/div[2]", "span"),
    sections=(
        SiblingSelector(f"{_BETA_BODY}/div[1]", "p"),
        SiblingSelector(_BETA_BODY, "p", first=3),
    ),
    headings=(f"{_BETA_BODY}/p[1]", f"{_BETA_BODY}/p[2]"),
)

LAYOUTS = (ALFA, BETA)
