"""Rows of the tables on stored web pages, with cells that span rows or columns filled in."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import read_table

_WHITE = re.compile("[ \t\n\r\f\v\xa0]+")


class _Tables(HTMLParser):
    """Collects ``tables``: rows of cells (text, is header, columns, rows)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[tuple]]] = []
        self.cell: list | None = None
        self.inside = False

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
            self.inside = True
        elif self.inside and tag == "tr":
            self.close_cell()
            self.tables[-1].append([])
        elif self.inside and tag in ("td", "th") and self.tables[-1]:
            self.close_cell()
            spans = dict(attrs)
            self.cell = [[], tag == "th", *(_span(spans.get(name)) for name in ("colspan", "rowspan"))]
        elif tag == "br" and self.cell:
            self.cell[0].append(" ")

    def handle_endtag(self, tag):
        if tag in ("td", "th", "tr", "table"):
            self.close_cell()
        if tag == "table":
            self.inside = False

    def handle_data(self, data):
        if self.cell:
            self.cell[0].append(data)

    def close_cell(self):
        if self.cell:
            text, *rest = self.cell
            self.tables[-1][-1].append((_WHITE.sub(" ", "".join(text)).strip(" "), *rest))
            self.cell = None


def _span(value: str | None) -> int:
    digits = re.match(r"\s*([0-9]+)", value or "")
    return min(max(int(digits[1]), 1), 1000) if digits else 1


def _filled(rows: list[list[tuple]]) -> Iterator[list[str]]:
    """One text per column position of each row; positions that no cell covers are empty."""
    open_spans: dict[int, tuple[str, int]] = {}  # column: text, rows still to cover
    for row in rows:
        placed = {column: text for column, (text, _) in open_spans.items()}
        open_spans = {c: (text, left - 1) for c, (text, left) in open_spans.items() if left > 1}
        column = 0
        for text, _, columns, down in row:
            while column in placed:
                column += 1
            for at in range(column, column + columns):
                placed[at] = text
                if down > 1:
                    open_spans[at] = (text, down - 1)
            column += columns
        yield [placed.get(at, "") for at in range(max(placed, default=-1) + 1)]


def table_rows(pages: DataFrame) -> DataFrame:
    """Every row of every table in ``html``: ``page_id, table_no, row_no`` (from 0), ``is_header, cells``.

    ``is_header`` means that all cells written in the row are ``th``. A cell that spans columns
    or rows is repeated at each position, down to the table's last row. Tags, comments, scripts and styles
    give no text, ``br`` is a space, and runs of white space are one space.
    """
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("table_no", pa.int32()), ("row_no", pa.int64()),
                            ("is_header", pa.bool_()), ("cells", pa.list_(pa.string()))])
        for batch in batches:
            for page, html in zip(batch["page_id"].to_pylist(), batch["html"]):
                parser = _Tables()
                parser.feed(html.as_py() or "")
                parser.close()
                found = [(page, number, at, bool(written) and all(cell[1] for cell in written), cells)
                         for number, table in enumerate(parser.tables)
                         for at, (written, cells) in enumerate(zip(table, _filled(table)))]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)],
                                                     schema=schema)

    return pages.select("page_id", "html").mapInArrow(
        rows, "page_id long, table_no int, row_no long, is_header boolean, cells array<string>")


def membership_page_tables(spark: SparkSession, root: str) -> DataFrame:
    """The table rows of every stored index membership page."""
    return table_rows(read_table(spark, root, "index_pages"))
