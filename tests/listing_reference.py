"""A plain-Python statement of the listing rules, used to check the Spark jobs row by row.

It parses each page with the standard library's HTMLParser and applies the marker,
space, entry and time rules directly, page by page.
"""

from __future__ import annotations

import re
from datetime import datetime
from html.parser import HTMLParser

MARKER = "[To Parent Directory]"
ENTRY = re.compile(
    r"(\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2} (?:AM|PM))\s?[0-9]+ ([A-Z]{2})\.zip", re.ASCII
)
CODES = set(
    "AC AL AP AM BA CE DF ES GO MA MT MS MG PA PB PR PE PI RJ RN RS RO RR SC SP SE TO".split()
)


class _Text(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self._skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self._skip += 1

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self._skip:
            self._skip -= 1

    def handle_data(self, data):
        if not self._skip:
            self.parts.append(data)


def page_text(html: str) -> str:
    p = _Text()
    p.feed(html)
    p.close()
    return "".join(p.parts)


def body_of(text: str) -> str | None:
    if MARKER not in text:
        return None
    return text.split(MARKER)[1]


def squeeze(body: str) -> str:
    return re.sub(" +", " ", body)


def entries(text: str) -> list[tuple[int, str, str]]:
    return [(i, m.group(1), m.group(2)) for i, m in enumerate(ENTRY.finditer(text))]


def parse_time(raw: str) -> datetime | None:
    try:
        return datetime.strptime(raw, "%m/%d/%Y %I:%M %p")
    except ValueError:
        return None
