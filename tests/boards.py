"""Synthetic HTML pages for the two job boards. A value of None omits its element."""

from html import escape

ALFA, BETA = "alfa.example", "beta.example"


def _render_tag(name, text, classes=None):
    if text is None:
        return ""
    attribute = f' class="{classes}"' if classes else ""
    return f"<{name}{attribute}>{escape(text)}</{name}>".replace("\n", "<br>")


def _render_tags(template, name, texts):
    return "".join(template.format(_render_tag(name, text)) for text in texts)


def render_listing(site, links):
    hrefs = ["" if link is None else f' href="{escape(link)}"' for link in links]
    if site == ALFA:
        card = '<li class="nova vaga"><header><div></div><div><h2><a{}>Ver</a></h2></div></header>'
        cards = '<li class="anuncio"><a href="/cursos">Cursos</a>'.join(
            map(card.format, hrefs)
        )
        return f'<div id="todasVagas"><ul>{cards}</ul></div><ul><li class="vaga">Vistas</ul>'
    card = '<a class="text-decoration-none"{}><article>Ver</article></a>'
    cards = '<a class="text-decoration-none ad" href="/cursos"></a>'.join(
        map(card.format, hrefs)
    )
    return f'<section id="listagem-vagas">{cards}</section>' + card.format(
        ' href="/ajuda"'
    )


def alfa_detail(job):
    """Render an Alfa detail page.

    `job` holds the nine text columns, with lists for the benefits and the description.
    """
    date_classes = "job-breadcrumb__item job-breadcrumb__item--published job-breadcrumb__item--nostyle"
    level_classes = "job-hierarchylist__item job-hierarchylist__item--level"
    return f"""<html><body><div><section></section><section><main><article>
        <header><ul>{_render_tag("li", job["data_publicacao"], date_classes)}</ul>
        {_render_tag("h1", job["nome_vaga"], "job-shortdescription__title")}
        {_render_tag("h2", job["empresa"], "job-shortdescription__company")}
        {_render_tag("span", job["nivel_experiencia"], level_classes)}</header>
        <div><ul class="clearfix">
        <li><div><span>Salário</span>{_render_tag("span", job["faixa_salario"])}</div>
        <li>{_render_tag("span", job["localizacao"], "info-localizacao")}
        <li>{_render_tag("span", job["modelo_contrato"], "info-modelo-contratual")}</ul></div>
        <div><ul>{_render_tags("<li>{}", "span", job["beneficios"])}</ul></div>
        <div>{_render_tags("{}", "p", job["descricao_vaga"])}</div>
        </article></main></section></div></body></html>"""


def beta_detail(job, headings=("Descrição", "Requisitos"), requirements=()):
    contract = _render_tag(
        "li", job["modelo_contrato"], "list-group-item border-0 px-0 d-flex"
    )
    salary = _render_tag("span", job["faixa_salario"])
    return f"""<html><body><main><div><div><div><div><div><div><div></div><div>
        <div>{_render_tag("h1", job["nome_vaga"], "ps-2 ps-md-0 h4 fw-bold m-0 ajuste-titulo-vaga")}
        {_render_tag("p", job["empresa"], "ps-2 ps-md-0 m-0 ajuste-nome-empresa")}</div>
        <div><p class="mb-0">Aberta
        <p class="mb-0"><small>{_render_tag("b", job["data_publicacao"])}</small></div>
        <div><ul>{contract or "<li>"}
        <li><span><span>{salary}</span></span></ul></div></div>
        <ul>{_render_tag("li", job["localizacao"])}</ul></div></div></div>
        <div></div>
        <div><div><div>{_render_tag("p", headings[0])}<div>{_render_tags("{}", "p", job["descricao_vaga"])}</div>
        {_render_tag("p", headings[1])}{_render_tags("{}", "p", requirements)}
        <div>{_render_tags("{}", "span", job["beneficios"])}</div></div></div></div>
        </div></div></div></main></body></html>"""
