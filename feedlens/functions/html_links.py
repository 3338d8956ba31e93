"""Anchor extraction from HTML text with the standard library's HTML parser.

This is the per-row helper behind the link-extraction jobs; Spark runs it
inside `mapInPandas` tasks, one page at a time.  Anchors inside HTML
comments, scripts and styles are not seen.  Tag and attribute names match in
any letter case; attribute values arrive unquoted with character references
decoded.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content or an end tag, so they never enclose an anchor.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr "
    "basefont bgsound frame keygen".split()
)


class AnchorScanner(HTMLParser):
    """Collects (href, in_scope) for every <a> in document order.

    in_scope is True when some enclosing element has tag `scope_tag` and a
    class attribute whose white-space separated tokens include `scope_class`
    (case-sensitive).  Open elements are tracked on a stack; an end tag
    closes the innermost open element of that name, and an end tag with no
    open element of that name is ignored.
    """

    def __init__(self, scope_tag: str | None = None, scope_class: str | None = None):
        super().__init__(convert_charrefs=True)
        self.scope_tag = scope_tag.lower() if scope_tag else None
        self.scope_class = scope_class
        self.stack: list[tuple[str, bool]] = []
        self.open_scopes = 0
        self.anchors: list[tuple[str | None, bool]] = []

    def _matches(self, tag: str, attrs) -> bool:
        if self.scope_tag is None or tag != self.scope_tag:
            return False
        if self.scope_class is None:
            return True
        for name, value in attrs:
            if name == "class" and value and self.scope_class in value.split():
                return True
        return False

    def parse_marked_section(self, i, report=1):
        """Browsers read `<![...]>` as a comment that ends at the next `>`."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            href = None
            for name, value in attrs:
                if name == "href":
                    href = value or ""
            self.anchors.append((href, self.open_scopes > 0))
        if tag in VOID_ELEMENTS:
            return
        m = self._matches(tag, attrs)
        self.stack.append((tag, m))
        if m:
            self.open_scopes += 1

    def handle_startendtag(self, tag, attrs):
        if tag == "a":
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)
        else:
            self.handle_starttag(tag, attrs)
            if tag not in VOID_ELEMENTS:
                self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                for _, m in self.stack[i:]:
                    if m:
                        self.open_scopes -= 1
                del self.stack[i:]
                return


def scan_anchors(html: str | None, scope_tag: str | None = None, scope_class: str | None = None):
    """List of (pos, href, in_scope) for the anchors of one page, pos from 1.
    An href without a value is empty; an anchor without one has null."""
    if not html:
        return []
    scanner = AnchorScanner(scope_tag, scope_class)
    scanner.feed(html)
    scanner.close()
    return [(i + 1, href, scoped) for i, (href, scoped) in enumerate(scanner.anchors)]
