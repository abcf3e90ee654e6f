"""A minimal reference page parser, built on the standard library, for verifying job output."""

import re
from html.parser import HTMLParser
from itertools import count, takewhile
from urllib.parse import urldefrag, urljoin
from xml.etree.ElementTree import Element, SubElement

from garimpo.schema import TEXT_COLUMNS
from garimpo.sources.layouts import LAYOUTS

LAYOUT_BY_SITE = {layout.site: layout for layout in LAYOUTS}
LINE_BREAK = "\0"


class ReferencePageParser(HTMLParser):
    """HTML parser that supports only the tags used in the sample pages."""

    def __init__(self, page: dict):
        super().__init__()
        self.url = page["url"]
        self.layout = LAYOUT_BY_SITE[page["site"]]
        self.open = [Element("document")]
        self.feed(page["html"])
        self.body = self.open[0].find("html/body")

    def handle_starttag(self, tag, attrs):
        if (self.open[-1].tag, tag) in [("li", "li"), ("p", "p"), ("p", "div")]:
            self.open.pop()
        element = SubElement(
            self.open[-1], tag, {name: value or "" for name, value in attrs}
        )
        is_hidden = tag == "script" or "none" in element.get("style", "")
        if is_hidden or "hidden" in self.open[-1].attrib:
            element.set("hidden", "")
        if tag == "br":
            self.handle_data(LINE_BREAK)
        elif tag not in ("img", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if tag in [element.tag for element in self.open]:
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if "hidden" not in self.open[-1].attrib:
            SubElement(self.open[-1], "text").text = data

    def text(self, path):
        element = self.body.find(path)
        if element is None or "hidden" in element.attrib:
            return None
        collapsed = re.sub(r"\s+", " ", "".join(element.itertext()))
        return re.sub(f" ?{LINE_BREAK} ?", "\n", collapsed).strip()

    def texts(self, parent_path, tag, inner_path, start_index):
        item_texts = (
            self.text(f"{parent_path}/{tag}[{j}]/{inner_path or '.'}")
            for j in count(start_index)
        )
        return list(takewhile(lambda text: text is not None, item_texts))

    def posting(self) -> dict:
        layout = self.layout
        values = dict.fromkeys(TEXT_COLUMNS) | dict(self.layout.defaults)
        for name, path in layout.fields.items():
            if self.text(path) is not None:
                values[name] = self.text(path)
        values["beneficios"] = self.texts(*layout.benefits)
        headings = [self.text(path) for path in layout.headings]
        sections = [self.texts(*section) for section in layout.sections]
        if None not in headings:
            for heading, section in zip(headings, sections):
                section.insert(0, f"{heading}:")
            values["descricao_vaga"] = sum(sections, [])
        return {**values, "missing": [name for name in values if values[name] is None]}

    def links(self) -> list[str | None]:
        cards, links = self.layout.cards, []
        for card in self.body.findall(f"{cards.container}/{cards.tag}"):
            if re.search(cards.class_pattern, card.get("class", "")):
                link = card.find(cards.link or ".")
                href = None if link is None else link.get("href")
                links.append(href and urldefrag(urljoin(self.url, href)).url)
        return links
