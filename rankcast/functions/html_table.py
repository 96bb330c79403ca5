"""Parse the first table of an HTML page as a browser would render it.

Column expressions can't handle nested tables or omitted end tags, so this is the only place that
processes individual rows in Python. It depends only on the standard library.
"""

import re
from html import unescape

Cell = tuple[bool, str]

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""

# Splitting a page on this pattern yields repeating triples: text, the name of a non-rendered
# element (consumed along with its content), and the name of any other tag.
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|template|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}
        .*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | (/?[a-z][^\s/>]*+){_ATTRIBUTES}>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# Eight significant digits already exceed every code point; thousands would make ``int`` fail.
_DECIMAL_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Row groups in display order.
_SECTION_TAGS = ("thead", "tbody", "tfoot")
_TABLE_TAGS = frozenset(
    (*_SECTION_TAGS, "caption", "col", "colgroup", "td", "th", "tr")
)

# Elements that start a new line and therefore act as word separators.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote br center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol
    option p pre section summary table ul""".split()
)


class _TableBuilder:
    """Accumulates the rows of one table as its tags are parsed."""

    def __init__(self) -> None:
        self.rows: dict[str, list] = {section: [] for section in _SECTION_TAGS}
        self.section: str | None = None
        self.row: list | None = None
        self.holder: str | None = None
        self.text: list[str] = []

    def start(self, tag: str) -> None:
        """Open an element, closing any that can't contain it and inferring missing parents."""
        self.holder = tag if tag in ("td", "th", "caption") else None
        self.text = []
        if tag not in ("td", "th", "tr"):
            self.section, self.row = (tag if tag in _SECTION_TAGS else None), None
            return
        if tag == "tr" or self.row is None:
            self.section, self.row = self.section or "tbody", []
            self.rows[self.section].append(self.row)
        if tag != "tr":
            self.row.append((tag == "th", self.text))

    def end(self, tag: str) -> None:
        """Close an element and its open descendants. Unmatched end tags are ignored."""
        if tag == self.holder:
            self.holder = None
        elif tag == "tr" and self.row is not None:
            self.row = self.holder = None
        elif tag == self.section:
            self.section = self.row = self.holder = None

    def cells(self) -> list[list[Cell]]:
        return [
            [(is_header, " ".join("".join(text).split())) for is_header, text in row]
            for section in _SECTION_TAGS
            for row in self.rows[section]
        ]


def parse_first_table(html: str | None) -> list[list[Cell]] | None:
    """Return the first table's rows as ``(is_header, text)`` cells, or None if there is no table.

    Nested tables contribute their text to the enclosing cell, but add no rows or cells.
    """
    tokens = _MARKUP.split(html or "")
    first_table = _TableBuilder()
    open_tables: list[_TableBuilder] = []
    for raw_tag, text in zip(tokens[2::3], tokens[3::3], strict=True):
        raw_tag = raw_tag.lower() if raw_tag else ""
        tag = raw_tag.removeprefix("/")
        if not open_tables:
            if raw_tag == "table":
                open_tables.append(first_table)
            continue
        if tag in _TABLE_TAGS:
            (open_tables[-1].start if tag == raw_tag else open_tables[-1].end)(tag)
        elif tag == "table":
            # A table that starts outside a cell implicitly closes the current table.
            if (
                raw_tag == "/table" or not open_tables[-1].holder
            ) and open_tables.pop() is first_table:
                return first_table.cells()
            if raw_tag == "table":
                open_tables.append(_TableBuilder())
        if first_table.holder:
            if tag in _BLOCK_TAGS or (tag in _TABLE_TAGS and len(open_tables) > 1):
                first_table.text.append(" ")
            first_table.text.append(
                unescape(_DECIMAL_ENTITY.sub(r"&#\1", text)) if "&" in text else text
            )
    return first_table.cells() if open_tables else None
