"""Read the date and both teams' figures from a box-score page."""

from __future__ import annotations

from html.parser import HTMLParser

SIDES = ("visitor", "home")


class GamePage(HTMLParser):
    """The first time element's date, and per side the table's id and the cells
    of its totals row, by the statistic that they name."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.date: str | None = None
        self.teams: dict[str, str | None] = {}
        self.figures: dict[str, dict[str, str]] = {}
        self.side = self.cell = None
        self.in_totals = False

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        classes = (attributes.get("class") or "").split()
        if tag == "time" and self.date is None:
            self.date = attributes.get("datetime")
        elif tag == "table":
            self.side = next((s for s in SIDES if s in classes and s not in self.teams), None)
            self.in_totals, self.cell = False, None
            if self.side:
                self.teams[self.side] = attributes.get("id")
                self.figures[self.side] = {}
        elif tag == "tr":
            self.in_totals, self.cell = self.side is not None and "totals" in classes, None
        elif tag in ("td", "th"):
            self.cell = attributes.get("data-stat") if tag == "td" and self.in_totals else None

    def handle_endtag(self, tag):
        if tag in ("td", "tr", "table"):
            self.cell = None
        if tag in ("tr", "table"):
            self.in_totals = False
        if tag == "table":
            self.side = None

    def handle_data(self, data):
        if self.cell:
            figures = self.figures[self.side]
            figures[self.cell] = figures.get(self.cell, "") + data


def read_game(html: str | None) -> GamePage:
    page = GamePage()
    page.feed(html or "")
    page.close()
    return page
