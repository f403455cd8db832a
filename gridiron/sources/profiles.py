"""Player profile pages: name, position, team and per-season page links.

The position is defined by element position ("third child of the second
block in the meta section"), which needs a document tree, so profiles are the
one place that runs Python on executors: an Arrow-batched pandas UDF with the
standard library's ``html.parser``. It runs once per profile page (one per
player), never per stat row. Everything around it stays in Spark.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from gridiron.functions.teams import team_code_of_name
from gridiron.session import run_folder
from gridiron.sources.pages import (MAP_KEY_POLICY, SITE, CutPages, few_pages_at_once, kind_filter, page_kind,
                                    rows_of_kind)

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}

WORD_RE = re.compile(r"\w+")
TEAM_TEXT_RE = re.compile(r"^\w+(?:\s\w+){0,2}$")
LINK_KINDS = ((2, "gamelog", re.compile(r"/gamelog/\d{4}/$"), True),
              (3, "splits", re.compile(r"/splits/\d{4}/$"), False),
              (4, "fantasy", re.compile(r"/fantasy/\d{4}/$"), False))
YEAR_RE = re.compile(r"^\d{4}$")


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.children, self.parent = tag, dict(attrs), [], parent

    def elements(self):
        return [c for c in self.children if isinstance(c, _Node)]

    def inside(self):
        """Everything inside, elements and texts, in page order. Pages can nest thousands deep."""
        left = self.children[::-1]
        while left:
            one = left.pop()
            yield one
            if isinstance(one, _Node):
                left += one.children[::-1]

    def texts(self):
        return (c for c in self.inside() if isinstance(c, str))

    def text(self):
        return "".join(self.texts())

    def find_all(self, pred):
        return (c for c in self.inside() if isinstance(c, _Node) and pred(c))

    def find(self, pred):
        return next(self.find_all(pred), None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, attrs, self.cur)
        self.cur.children.append(node)
        if tag not in VOID_TAGS:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(_Node(tag, attrs, self.cur))

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.cur = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def _nth(node, n, tag):
    """The n-th (1-based) element child of ``node`` if it has tag ``tag``."""
    if node is None:
        return None
    kids = node.elements()
    return kids[n - 1] if len(kids) >= n and kids[n - 1].tag == tag else None


def labelled_word(paragraphs) -> str | None:
    """The word behind the first label: a text that goes on with ``: `` after an element."""
    for paragraph in paragraphs:
        for text in paragraph.texts() if paragraph is not None else ():
            colon, space, rest = text[:1], text[1:2], text[2:]
            if colon == ":" and space.isspace() and (word := WORD_RE.match(rest)):
                return word[0]
    return None


def parse_profile(page: str | None) -> tuple:
    """``(full_name, pos, team_name, links)`` of one profile page.

    ``links`` are ``kind|season|href`` texts in page order.
    """
    if not page:
        return None, None, None, []
    builder = _TreeBuilder()
    builder.feed(page)
    builder.close()
    root = builder.root
    meta = root.find(lambda n: n.attrs.get("id") == "meta")
    full_name = pos = team_name = None
    if meta is not None:
        second = _nth(meta, 2, "div")
        span = None
        heading = _nth(second, 1, "h1") if second is not None else None
        if heading is None:
            heading = meta.find(lambda n: n.tag == "h1")
        if heading is not None:
            span = heading.find(lambda n: n.tag == "span")
        if span is not None:
            full_name = span.text()
        candidates = [
            [_nth(second, 3, "p")],
            [_nth(d, 3, "p") for d in meta.elements() if d.tag == "div"],
            [_nth(second, 2, "p")],
        ]
        for group in candidates:
            pos = labelled_word(group)
            if pos:
                break
        if second is not None:
            team_par = next((p for p in second.elements() if p.tag == "p"
                             and (p.find(lambda n: n.tag == "strong") or _Node("x", {}, None)).text().strip() == "Team"),
                            None)
            if team_par is not None:
                link = team_par.find(lambda n: n.tag == "a" and n.parent is not None and n.parent.tag == "span")
                if link is not None and TEAM_TEXT_RE.match(link.text()):
                    team_name = link.text()
    links = []
    nav = root.find(lambda n: n.attrs.get("id") == "inner_nav")
    menu = _nth(nav, 1, "ul") if nav is not None else None
    for item_no, kind, href_re, inside_div in LINK_KINDS:
        item = _nth(menu, item_no, "li")
        if item is None:
            continue
        scope = item.find(lambda n: n.tag == "div") if inside_div else item
        if scope is None:
            continue
        for a in scope.find_all(lambda n: n.tag == "a"):
            href = a.attrs.get("href") or ""
            text = a.text()
            if href_re.search(href) and YEAR_RE.match(text):
                links.append(f"{kind}|{text}|{href}")
    return full_name, pos, team_name, links


# Ship this module's parser to executors by value, so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROFILE_TYPE = StructType([
    StructField("full_name", StringType()),
    StructField("pos", StringType()),
    StructField("team_name", StringType()),
    StructField("links", ArrayType(StringType())),
])


@pandas_udf(PROFILE_TYPE)
def _parse_profiles(pages: pd.Series) -> pd.DataFrame:
    parsed = [parse_profile(p) for p in pages]
    return pd.DataFrame(parsed, columns=["full_name", "pos", "team_name", "links"])


def parsed_profiles(raw_pages: DataFrame | CutPages, site: str = SITE) -> DataFrame:
    """Latest fetch of every profile page, parsed: ``url, full_name, pos, team_name, links``.

    Every fetch is parsed where it is read; only the small parsed fields are
    shuffled, and ``max_by`` over ``(fetched_at, html hash)`` is partially
    aggregated map-side, so a url fetched very often sends one candidate per
    task, never its pages.
    """
    if isinstance(raw_pages, CutPages):
        return raw_pages.of_kind("profile").select("url", "profile.*")
    fetches = raw_pages.filter(kind_filter(F.col("url"), "profile", site)).select(
        "url", F.struct("fetched_at", F.xxhash64("html").alias("h")).alias("_version"),
        _parse_profiles("html").alias("p"))
    latest = fetches.groupBy("url").agg(F.max_by("p", "_version").alias("p"))
    return latest.select("url", "p.*")


def cut_pages(raw_pages: DataFrame, site: str = SITE, with_profiles: bool = True) -> CutPages:
    """The latest fetch of every page, cut into its tables' rows or parsed as a profile, in one pass.

    The result is written to the shared folder, so that however many kinds of page a job
    reads, the html is read once. Without profiles, no page goes through Python.
    """
    spark = raw_pages.sparkSession
    spark.conf.set(*MAP_KEY_POLICY)
    kind = F.col("kind")
    profile = (_parse_profiles(F.when(kind == "profile", F.col("html"))) if with_profiles
               else F.lit(None).cast(PROFILE_TYPE))
    fetches = raw_pages.withColumn("kind", page_kind(F.col("url"), site)).filter(kind.isNotNull()).select(
        "url", "kind", F.struct("fetched_at", F.xxhash64("html").alias("h")).alias("_version"),
        F.struct(rows_of_kind(kind).alias("rows"), profile.alias("profile")).alias("_found"))
    folder = run_folder(spark, "cut-pages")
    latest = fetches.groupBy("url", "kind").agg(F.max_by("_found", "_version").alias("_found")).select(
        "url", "kind", "_found.*")
    with few_pages_at_once(spark):
        latest.write.partitionBy("kind").parquet(folder)
    return CutPages(spark.read.schema(latest.schema).parquet(folder))


def profile_extract(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Profiles with a position, and the rejected ones with a reason."""
    ok = parsed.filter(F.col("pos").isNotNull()).select("url", "full_name", "pos", "team_name")
    rejects = parsed.filter(F.col("pos").isNull()).select(
        F.lit("profile").alias("source"), "url", F.lit(None).cast("int").alias("row_pos"),
        F.lit("profile without a position").alias("reason"))
    return ok, rejects


def profile_teams(profiles: DataFrame) -> DataFrame:
    """Profiles with the team code of their franchise name."""
    return profiles.withColumn("team", team_code_of_name("team_name"))


def season_links(parsed: DataFrame, site: str = SITE) -> DataFrame:
    """Per profile, kind and season, the page link (the last one in page order wins).

    Every game-log link also yields the advanced page: its url plus ``advanced``.
    """
    exploded = parsed.select(F.col("url").alias("player_url"),
                             F.posexplode("links").alias("link_pos", "link"))
    parts = F.split("link", r"\|", 3)
    links = exploded.select("player_url", "link_pos", F.get(parts, 0).alias("kind"),
                            F.get(parts, 1).cast("int").alias("season"),
                            F.concat(F.lit(site), F.get(parts, 2)).alias("url"))
    advanced = (links.filter(F.col("kind") == "gamelog")
                .withColumn("kind", F.lit("advanced"))
                .withColumn("url", F.concat("url", F.lit("advanced"))))
    both = links.unionByName(advanced)
    w = Window.partitionBy("player_url", "kind", "season").orderBy(F.col("link_pos").desc())
    return (both.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("player_url", "kind", "season", "url"))
