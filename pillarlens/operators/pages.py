"""Result items from stored search pages.

Items are the ``li`` elements that are direct children of a ``ul`` whose class list contains
``list_news``. For each item the text of the first ``a`` element inside it whose class list contains
``info``, ``news_tit`` and ``api_txt_lines`` gives the publisher, title and snippet: tags removed,
entities decoded, white space kept. Parsing uses the standard library's ``html.parser`` in a function of
one page, so a Python worker holds a few pages at a time, however many there are.
"""

from __future__ import annotations

from html.parser import HTMLParser

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillarlens.operators.articles import keep_first
from pillarlens.session import ship_package

LIST_CLASS = "list_news"
FIELD_CLASSES = {"news": "info", "title": "news_tit", "summary": "api_txt_lines"}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

ITEM_SCHEMA = (
    "page_id bigint, item_pos int, crawl_id bigint, corp string, time string, ds string, start int, "
    "fetched_at timestamp, n_items int, news string, title string, summary string"
)
ITEM_COLUMNS = [c.split()[0] for c in ITEM_SCHEMA.split(", ")]
PAGE_ITEMS = "array<struct<item_pos: int, n_items: int, news: string, title: string, summary: string>>"
PAGE_COLUMNS = ["page_id", "crawl_id", "corp", "time", "ds", "start", "fetched_at"]
WINDOW_KEYS = ["crawl_id", "corp", "ds"]


class _ItemParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, bool]] = []  # (tag, is a result list)
        self.items: list[dict[str, str | None]] = []
        self.item_depth: int | None = None
        self.capture: tuple[list[str], int] | None = None  # (fields, depth of their a element)
        self.buffer: list[str] = []

    def handle_starttag(self, tag, attrs):
        classes = next((v or "" for k, v in attrs if k == "class"), "").split()
        if tag == "li" and self.item_depth is None and self.stack and self.stack[-1][1]:
            self.items.append({f: None for f in FIELD_CLASSES})
            self.item_depth = len(self.stack)
        elif tag == "a" and self.item_depth is not None and self.capture is None:
            current = self.items[-1]
            fields = [field for field, cls in FIELD_CLASSES.items() if cls in classes and current[field] is None]
            if fields:
                self.capture, self.buffer = (fields, len(self.stack)), []
        if tag not in VOID_TAGS:
            self.stack.append((tag, tag == "ul" and LIST_CLASS in classes))

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] == tag:
                self._close_to(depth)
                return

    def _close_to(self, depth: int) -> None:
        if self.capture is not None and depth <= self.capture[1]:
            self.items[-1].update(dict.fromkeys(self.capture[0], "".join(self.buffer)))
            self.capture = None
        if self.item_depth is not None and depth <= self.item_depth:
            self.item_depth = None
        del self.stack[depth:]

    def handle_data(self, data):
        if self.capture is not None:
            self.buffer.append(data)

    def close(self):
        super().close()
        self._close_to(0)


def parse_items(html: str | None) -> list[dict[str, str | None]]:
    """The result items of one page, in order; each a dict of news, title and summary (None if absent)."""
    if not html:
        return []
    p = _ItemParser()
    p.feed(html)
    p.close()
    return p.items


def _page_rows(html: str | None) -> list[tuple]:
    """What a page adds to its columns in each item row: position, number of items and fields; one marker row if it has none."""
    items = parse_items(html)
    if not items:
        return [(None, 0, None, None, None)]
    return [(pos, len(items), *[item[f] for f in FIELD_CLASSES]) for pos, item in enumerate(items, start=1)]


def usable_pages(pages: DataFrame) -> DataFrame:
    """page_id of the first successful fetch of each (crawl_id, corp, ds, start); refusals and later copies drop out."""
    ok = pages.where(F.col("status") == 200).select("crawl_id", "corp", "ds", "start", "fetched_at", "page_id")
    first = ok.groupBy("crawl_id", "corp", "ds", "start").agg(F.min(F.struct("fetched_at", "page_id")).alias("k"))
    return first.select(F.col("k.page_id").alias("page_id"))


def extract_items(pages: DataFrame) -> DataFrame:
    """One row per result item of every usable page, plus a marker row (item_pos null) for a page without items.

    Pages are parsed where they are read; only the compact item rows are joined to the usable page
    ids, so no page text crosses a shuffle."""
    return parse_pages(pages).join(usable_pages(pages), "page_id", "left_semi")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Item and marker rows of every successful fetch, repeated fetches included; pages may be a stream."""
    ship_package(pages.sparkSession)
    # Rows go to Python in small batches; Arrow's would hold 10,000 pages and all their items at once.
    page_rows = F.udf(_page_rows, PAGE_ITEMS, useArrow=False)
    return pages.where(F.col("status") == 200).select(*PAGE_COLUMNS, F.inline(page_rows("html"))).select(*ITEM_COLUMNS)


def complete_items(items: DataFrame) -> DataFrame:
    """Items that carry publisher, title and snippet (empty strings count as present)."""
    return items.where(
        F.col("item_pos").isNotNull() & F.col("news").isNotNull() & F.col("title").isNotNull() & F.col("summary").isNotNull()
    )


def page_stop(items: DataFrame) -> DataFrame:
    """Per crawl window (crawl_id, corp, ds): usable pages, the end-page offset and the pages kept before it.

    An end page is a usable page with at most one item (an empty page included); stop_start is the
    smallest such offset. Only pages below it count as crawled."""
    page_rows = items.where(F.col("item_pos").isNull() | (F.col("item_pos") == 1))
    windows = page_rows.groupBy(*WINDOW_KEYS).agg(
        F.count("*").alias("pages"), end_page().alias("stop_start"), F.collect_list("start").alias("starts")
    )
    kept = F.size(F.filter("starts", lambda s: F.col("stop_start").isNull() | (s < F.col("stop_start"))))
    return windows.select(
        *WINDOW_KEYS, "pages", "stop_start", kept.cast("bigint").alias("kept_pages"),
        F.col("stop_start").isNotNull().alias("complete"),
    )


def end_page() -> Column:
    """Aggregate: the smallest offset whose page has at most one item."""
    return F.min(F.when(F.col("n_items") <= 1, F.col("start")))


def kept_items(items: DataFrame) -> DataFrame:
    """Complete items of pages before their window's end page.

    A crawl window is half a month of one company's search results, so its rows fit in a task."""
    marked = items.withColumn("_stop", end_page().over(Window.partitionBy(*WINDOW_KEYS)))
    return complete_items(marked).where(F.col("_stop").isNull() | (F.col("start") < F.col("_stop"))).drop("_stop")


def crawled_articles(items: DataFrame, scope: tuple[str, ...] = ("corp",)) -> DataFrame:
    """Kept items deduplicated per scope and exact summary, keeping the earliest in crawl order.

    Crawl order is the page's fetched_at, then item_pos, then page_id."""
    kept = kept_items(items).select(
        "page_id", "item_pos", "corp", "time", "ds", "start", "news", "title", "summary", "fetched_at"
    )
    return keep_first(kept, [*scope, "summary"], ["fetched_at", "item_pos", "page_id"]).drop("fetched_at")
