"""Per-page HTML parsing that runs on executors.

This module is the only Python that touches page data. It uses the standard
library's ``html.parser`` to build a light element tree, then walks the
positional element paths of the two page layouts. It imports nothing from
the rest of the package, so Spark can ship it to executors by value.

Layout A (auctions, every 7th row from the first; fixed-price cards)::

    #tabContent1/div/div/div[1]/table/tbody/tr   plate td[1]/a/div/div[4],
                                                 start td[2], increment td[3],
                                                 offer td[4], time td[5], bids td[6]
    #tabContent3/div/div[1]/div/div              plate div[1]/div[4], price div[3]

Layout B (at most five auctions; every fixed-price row)::

    #CAR/table/tbody/tr                          plate th[2]/a/div, end date th[3],
                                                 offer th[4], bids th[5]/span[1]
    #CARPLATESLIST/table/tbody/tr                plate th[2]/a/div, price th[4]
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa

# Elements that never have content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Every 7th auction row of layout A is a listing; the six after it are details.
AUCTION_STRIDE_A = 7
# Layout B's capture keeps at most this many auctions per page.
MAX_AUCTIONS_B = 5

# So many pages are turned into rows at once.
PAGES_AT_ONCE = 64

# Element paths, as (tag, 1-based position or None) steps from an element id.
AUCTION_ROWS_A = ("tabContent1", "div/div/div[1]/table/tbody/tr")
AUCTION_CELLS_A = ("td[1]/a/div/div[4]", "td[2]", "td[3]", "td[4]", "td[5]", "td[6]")
FIXED_CARDS_A = ("tabContent3", "div/div[1]/div/div")
FIXED_CELLS_A = ("div[1]/div[4]", "div[3]")
AUCTION_ROWS_B = ("CAR", "table/tbody/tr")
AUCTION_CELLS_B = ("th[2]/a/div", "th[3]", "th[4]", "th[5]/span[1]")
FIXED_ROWS_B = ("CARPLATESLIST", "table/tbody/tr")
FIXED_CELLS_B = ("th[2]/a/div", "th[4]")

# What Spark knows about a page before it is parsed.
PAGE_FACTS = ["url", "html_chars", "has_marker"]

# Output rows: one 'page' row per page, then one row per extracted listing.
# Listing cells go to the columns they mean; a fixed price goes to price.
# Every row carries its page's path, layout and number of extracted
# auctions of that layout; the page row also carries the page's counts.
OUTPUT_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("path", pa.string()),
        ("kind", pa.string()),
        ("pos", pa.int32()),
        ("plate", pa.string()),
        ("starting_price", pa.string()),
        ("min_increment", pa.string()),
        ("current_offer", pa.string()),
        ("time_to_go", pa.string()),
        ("offers_number", pa.string()),
        ("price", pa.string()),
        ("title", pa.string()),
        ("layout", pa.string()),
        ("auctions_listed", pa.int32()),
        ("page_auctions", pa.int32()),
        ("auction_rows", pa.int64()),
        ("total_rows", pa.int64()),
        ("auctions_kept_b", pa.int32()),
        ("url", pa.string()),
        ("html_chars", pa.int32()),
        ("has_marker", pa.bool_()),
    ]
)

OUTPUT_DDL = (
    "page_id bigint, path string, kind string, pos int, plate string, starting_price string, "
    "min_increment string, current_offer string, time_to_go string, offers_number string, "
    "price string, title string, layout string, auctions_listed int, page_auctions int, "
    "auction_rows bigint, total_rows bigint, auctions_kept_b int, "
    "url string, html_chars int, has_marker boolean"
)


class Element:
    """An element and what it holds; it does not know its parent, so that a page's memory is free as soon as it is read."""

    __slots__ = ("tag", "attrs", "children", "__weakref__")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def elements(self, tag: str) -> list[Element]:
        return [c for c in self.children if isinstance(c, Element) and c.tag == tag]

    def text(self) -> str:
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    """Builds an element tree, closing cells and rows the way browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # The document and the elements not closed yet, each within the one before.
        self.open = [Element("#document", {})]
        self.by_id: dict[str, Element] = {}
        self.title: Element | None = None

    def _close(self, tags: set[str], stop: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in stop:
                return
            if self.open[at].tag in tags:
                del self.open[at:]
                return

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th"):
            self._close({"td", "th"}, {"tr", "table"})
        elif tag == "tr":
            self._close({"tr"}, {"table"})
            if self.open[-1].tag == "table":
                self.handle_starttag("tbody", [])
        elif tag in ("tbody", "thead", "tfoot"):
            self._close({"tbody", "thead", "tfoot"}, {"table"})
        elif tag == "li":
            self._close({"li"}, {"ul", "ol"})
        elif tag == "p":
            self._close({"p"}, {"div", "td", "th", "li", "body"})
        node = Element(tag, dict(attrs))
        self.open[-1].children.append(node)
        ident = node.attrs.get("id")
        if ident is not None and ident not in self.by_id:
            self.by_id[ident] = node
        if tag == "title" and self.title is None:
            self.title = node
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.open[-1].tag == tag:
            self.open.pop()

    def handle_endtag(self, tag):
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_page(html: str) -> _TreeBuilder:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder


def _steps(path: str) -> list[tuple[str, int | None]]:
    out = []
    for step in path.split("/"):
        if "[" in step:
            tag, pos = step[:-1].split("[")
            out.append((tag, int(pos)))
        else:
            out.append((step, None))
    return out


def select(node: Element, path: str) -> list[Element]:
    """Elements reached by a positional child path, in document order."""
    current = [node]
    for tag, pos in _steps(path):
        nxt: list[Element] = []
        for parent in current:
            kids = parent.elements(tag)
            if pos is None:
                nxt.extend(kids)
            elif 0 < pos <= len(kids):
                nxt.append(kids[pos - 1])
        current = nxt
    return current


def first_text(node: Element, path: str) -> str | None:
    found = select(node, path)
    return found[0].text() if found else None


def _cells(node: Element, paths: tuple[str, ...]) -> list[str] | None:
    values = []
    for p in paths:
        v = first_text(node, p)
        if v is None:
            return None
        values.append(v)
    return values


def _section(tree: _TreeBuilder, rows_at: tuple[str, str], cells: tuple[str, ...], stride: int = 1, cap: int | None = None):
    anchor = tree.by_id.get(rows_at[0])
    if anchor is None:
        return None, []
    rows = select(anchor, rows_at[1])
    listed = rows[::stride]
    out = []
    for row in listed[:cap] if cap is not None else listed:
        values = _cells(row, cells)
        if values is None:
            break
        out.append(values)
    return len(rows), out


def extract_page(page_id: int, html: str, stride: int = AUCTION_STRIDE_A, max_auctions_b: int = MAX_AUCTIONS_B) -> list[dict]:
    """All rows of one page: a 'page' row, then auction and fixed-price rows."""
    tree = parse_page(html)
    ids = tree.by_id
    layout = "A" if "tabContent1" in ids else ("B" if "CAR" in ids else "outage")
    title = tree.title.text().strip() if tree.title is not None else None
    _, auctions_a = _section(tree, AUCTION_ROWS_A, AUCTION_CELLS_A, stride=stride)
    _, fixed_a = _section(tree, FIXED_CARDS_A, FIXED_CELLS_A)
    listed_b, auctions_b = _section(tree, AUCTION_ROWS_B, AUCTION_CELLS_B, cap=max_auctions_b)
    _, fixed_b = _section(tree, FIXED_ROWS_B, FIXED_CELLS_B)
    page_auctions = len(auctions_a) if layout == "A" else (len(auctions_b) if layout == "B" else 0)
    auction_rows = len(auctions_a) + len(auctions_b)
    rows: list[dict] = [
        dict(kind="page", pos=0, title=title, auctions_listed=listed_b, auction_rows=auction_rows,
             total_rows=auction_rows + len(fixed_a) + len(fixed_b), auctions_kept_b=len(auctions_b))
    ]
    for i, (plate, start, inc, offer, ttg, bids) in enumerate(auctions_a, 1):
        rows.append(dict(kind="auction_a", pos=i, plate=plate, starting_price=start, min_increment=inc,
                         current_offer=offer, time_to_go=ttg, offers_number=bids))
    for i, (plate, price) in enumerate(fixed_a, 1):
        rows.append(dict(kind="fixed_a", pos=i, plate=plate, price=price))
    for i, (plate, ttg, offer, bids) in enumerate(auctions_b, 1):
        rows.append(dict(kind="auction_b", pos=i, plate=plate, time_to_go=ttg, current_offer=offer, offers_number=bids))
    for i, (plate, price) in enumerate(fixed_b, 1):
        rows.append(dict(kind="fixed_b", pos=i, plate=plate, price=price))
    for row in rows:
        row["layout"] = layout
        row["page_auctions"] = page_auctions
    return rows


def extract_batches(
    batches: Iterator[pa.RecordBatch], stride: int = AUCTION_STRIDE_A, max_auctions_b: int = MAX_AUCTIONS_B
) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: pages in, extracted rows out; the page row keeps ``PAGE_FACTS``.

    A few pages at a time are held as Python objects, however many a batch brings.
    """
    names = OUTPUT_SCHEMA.names
    for batch in (whole.slice(at, PAGES_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, PAGES_AT_ONCE)):
        ids = batch.column("page_id").to_pylist()
        paths = batch.column("path").to_pylist()
        pages = batch.column("html").to_pylist()
        facts = batch.select(PAGE_FACTS).to_pylist()
        cols: dict[str, list] = {n: [] for n in names}
        for page_id, path, html, known in zip(ids, paths, pages, facts):
            page, *listings = extract_page(page_id, html, stride, max_auctions_b)
            for row in (page | known, *listings):
                row["page_id"] = page_id
                row["path"] = path
                for n in names:
                    cols[n].append(row.get(n))
        yield pa.RecordBatch.from_pydict(cols, schema=OUTPUT_SCHEMA)
