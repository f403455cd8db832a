"""Fetched pages and the stat tables inside them.

``raw_pages(url, html, fetched_at)`` holds every fetch; only the latest fetch
of a url counts. Page kinds are told apart by url. Tables are read with
regular expressions inside Spark (no Python per row): the body of the table
with the exact id is cut out, split into rows, and each row into cells keyed
by their ``data-stat`` names.

Every fetch is cut into rows where it is read, so the html never crosses a
shuffle: only compact rows do. The latest fetch of each url is then chosen by
a partial aggregation keyed by url, and the extractors' per-page windows
(last row per game, split families) are partitioned by url too, so one
exchange of compact rows serves all of them.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.functions.cells import cell_text

SITE = "https://www.example.com"

# Page kinds by url shape (after the site prefix).
KIND_PATTERNS = {
    "profile": r"/players/[^/]+/[^/]+\.htm$",
    "gamelog": r"/gamelog/[0-9]{4}/$",
    "advanced": r"/gamelog/[0-9]{4}/advanced$",
    "fantasy": r"/fantasy/[0-9]{4}/$",
    "splits": r"/splits/[0-9]{4}/$",
    "roster": r"/years/[0-9]{4}/fantasy\.htm",
}

ROW_RE = r"(?s)<tr\b[^>]*>.*?</tr>"
HEADER_ROW_RE = r"""^<tr\b[^>]*\bclass\s*=\s*["'][^"']*\bthead\b"""
CELL_RE = r"""(?s)<t[hd]\b[^>]*?\bdata-stat\s*=\s*["']([^"']*)["'][^>]*>(.*?)</t[hd]>"""
ANY_CELL_RE = r"(?s)<t[hd]\b[^>]*>.*?</t[hd]>"


def kind_filter(url: Column, kind: str, site: str = SITE) -> Column:
    pattern = KIND_PATTERNS[kind]
    if kind == "profile":
        return url.rlike("^" + site.replace(".", r"\.") + pattern)
    return url.startswith(site) & url.rlike(pattern)


def table_body(table_id: str) -> Column:
    """The inner html of the ``<tbody>`` of the table whose id is exactly ``table_id``."""
    pattern = (r"""(?s)<table\b[^>]*?\bid\s*=\s*["']""" + table_id + r"""["'][^>]*>"""
               r"""(?:(?!</table>).)*?<tbody\b[^>]*>(.*?)</tbody>""")
    return F.regexp_extract(F.col("html"), pattern, 1)


#: The element that each kind of page is read from.
READ_FROM = {"profile": "meta", "gamelog": "stats", "splits": "stats",
             "advanced": "advanced_rushing_and_receiving", "fantasy": "player_fantasy"}


def usable_pages(raw_pages: DataFrame) -> DataFrame:
    """``url, element`` for each element of ``READ_FROM`` on the latest fetch of a page."""
    found = F.array_compact(F.array(*[
        F.when(F.col("html").rlike(r"""<\w[^>]*\sid\s*=\s*["']""" + element + r"""["']"""), F.lit(element))
        for element in sorted(set(READ_FROM.values()))]))
    fetches = raw_pages.select("url", found.alias("_found"), F.struct("fetched_at", F.xxhash64("html").alias("h"))
                               .alias("_version"))
    return (fetches.groupBy("url").agg(F.max_by("_found", "_version").alias("_found"))
            .select("url", F.explode("_found").alias("element")))


def row_array(table_id: str, table_pos: int = 1) -> Column:
    """Body rows of a table as ``struct(table_pos, row_pos, row)``; row_pos is 1-based."""
    rows = F.regexp_extract_all(table_body(table_id), F.lit(ROW_RE), 0)
    return F.transform(rows, lambda r, i: F.struct(
        F.lit(table_pos).alias("table_pos"), (i + 1).alias("row_pos"), r.alias("row")))


READER_ROWS, PAGES_AT_ONCE = "spark.sql.parquet.columnarReaderBatchSize", 64


@contextmanager
def few_pages_at_once(spark: SparkSession):
    """What is written inside reads ``PAGES_AT_ONCE`` pages at a time.

    Spark decodes 4096 rows at once by default. So many whole pages, in every task of an
    executor, fill its memory.
    """
    usual = spark.conf.get(READER_ROWS)
    spark.conf.set(READER_ROWS, str(min(int(usual), PAGES_AT_ONCE)))
    try:
        yield
    finally:
        spark.conf.set(READER_ROWS, usual)


MAP_KEY_POLICY = ("spark.sql.mapKeyDedupPolicy", "LAST_WIN")


def cell_map(row: Column) -> Column:
    """Map from each cell's ``data-stat`` name to its text; a repeated name keeps its last cell.

    Built with ``map_from_arrays`` under the ``LAST_WIN`` key policy (set by
    ``latest_table_rows`` on the session), a single linear pass per row.
    """
    names = F.regexp_extract_all(row, F.lit(CELL_RE), 1)
    values = F.regexp_extract_all(row, F.lit(CELL_RE), 2)
    return F.map_from_arrays(names, F.transform(values, cell_text))


def _row_columns(row: Column, with_markup: bool) -> list[Column]:
    columns = [row.rlike(HEADER_ROW_RE).alias("is_header"), cell_map(row).alias("cells")]
    if with_markup:
        columns.append(F.regexp_extract_all(row, F.lit(ANY_CELL_RE), 0).alias("raw_cells"))
    return columns


#: The tables of each kind of page that rows are read from.
PAGE_TABLES = {
    "gamelog": ["stats"],
    "advanced": ["advanced_rushing_and_receiving", "advanced_passing"],
    "fantasy": ["player_fantasy"],
    "splits": ["stats", "advanced_splits"],
    "roster": ["fantasy"],
}


@dataclass
class CutPages:
    """Pages whose html was read once, for jobs that need several kinds of page.

    ``latest`` has a row per url: ``url, kind, rows, profile``. Readers of pages take
    this in place of the fetched pages and give the same rows.
    """

    latest: DataFrame

    def of_kind(self, kind: str) -> DataFrame:
        return self.latest.filter(F.col("kind") == kind)

    def table_rows(self, kind: str, tables: list[tuple[str, int]], with_markup: bool) -> DataFrame:
        position = F.create_map(*(F.lit(x) for table in tables for x in table))[F.col("_r.table_id")]
        found = self.of_kind(kind).select("url", F.explode("rows").alias("_r")).withColumn("_position", position)
        return found.filter(F.col("_position").isNotNull()).select(
            "url", F.col("_position").alias("table_pos"), "_r.row_pos", "_r.is_header", "_r.cells",
            *(["_r.raw_cells"] if with_markup else []))


def page_kind(url: Column, site: str = SITE) -> Column:
    return F.coalesce(*(F.when(kind_filter(url, kind, site), F.lit(kind)) for kind in KIND_PATTERNS))


def rows_of_kind(kind: Column) -> Column:
    """The rows of all ``PAGE_TABLES`` of a page; only rosters' rows carry their markup."""
    def cut(table_id: str, with_markup: bool) -> Column:
        def columns(row: Column) -> list[Column]:
            own = _row_columns(row, with_markup)
            return own if with_markup else [*own, F.lit(None).cast("array<string>").alias("raw_cells")]
        return F.transform(row_array(table_id), lambda r: F.struct(
            F.lit(table_id).alias("table_id"), r["row_pos"].alias("row_pos"), *columns(r["row"])))

    found = None
    for name, tables in PAGE_TABLES.items():
        rows = F.concat(*(cut(table, name == "roster") for table in tables))
        found = F.when(kind == name, rows) if found is None else found.when(kind == name, rows)
    return found


def latest_table_rows(raw_pages: DataFrame | CutPages, kind: str, tables: list[tuple[str, int]],
                      site: str = SITE, with_markup: bool = False) -> DataFrame:
    """Body rows of the given tables on the latest fetch of every page of ``kind``.

    Each fetch is cut, where it is read, into one array of compact rows and
    tagged with its version ``(fetched_at, xxhash64(html))``. The latest
    version per url is chosen by ``max_by`` in a partial aggregation, so a url
    fetched very many times contributes one candidate per task to the
    shuffle, and html is never shuffled. A newer fetch without rows hides an
    older full one. The result is hash-partitioned by url, which the per-page
    windows downstream reuse. Columns are ``url``, ``table_pos``, ``row_pos``,
    ``is_header`` (header rows are included) and ``cells``; ``with_markup`` adds
    each cell's markup as ``raw_cells``, for tables read by cell position.
    """
    if isinstance(raw_pages, CutPages):
        return raw_pages.table_rows(kind, tables, with_markup)
    raw_pages.sparkSession.conf.set(*MAP_KEY_POLICY)
    arrays = [row_array(t, p) for t, p in tables]
    all_rows = arrays[0] if len(arrays) == 1 else F.concat(*arrays)
    compact = F.transform(all_rows, lambda r: F.struct(
        r["table_pos"].alias("table_pos"), r["row_pos"].alias("row_pos"), *_row_columns(r["row"], with_markup)))
    fetches = (raw_pages.filter(kind_filter(F.col("url"), kind, site))
               .select("url", F.struct("fetched_at", F.xxhash64("html").alias("h")).alias("_version"),
                       compact.alias("_rows")))
    latest = fetches.groupBy("url").agg(F.max_by("_rows", "_version").alias("_rows"))
    return latest.select("url", F.explode("_rows").alias("_r")).select("url", "_r.*")


def player_url_of(url: Column) -> Column:
    """The profile url of a stat page: cut before ``/gamelog/``, ``/fantasy/`` or ``/splits/``, plus ``.htm``."""
    return F.regexp_replace(url, r"/(gamelog|fantasy|splits)/.*$", ".htm")
