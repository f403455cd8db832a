"""Builders for small made-up pages and tables used by the tests.

Every page here is invented for the tests; none is a copy of a real page.
"""

from __future__ import annotations

import datetime
import os

SITE = "https://www.example.com"
RAW_PAGES_SCHEMA = "url string, html string, fetched_at timestamp"


def cell(stat: str, text: str, tag: str = "td") -> str:
    return f'<{tag} class="right " data-stat="{stat}" >{text}</{tag}>'


def row(cells: list[tuple[str, str]], header: bool = False) -> str:
    attrs = ' class="thead"' if header else ""
    return f"<tr{attrs}>" + "".join(cell(s, t) for s, t in cells) + "</tr>"


def table(table_id: str, rows: list[str]) -> str:
    return (f'<div id="all_{table_id}"><table id="{table_id}" class="stats_table">'
            f'<thead><tr><th data-stat="ranker">Rk</th></tr></thead>'
            f"<tbody>{''.join(rows)}</tbody></table></div>")


def page(*tables: str) -> str:
    return ('<!DOCTYPE html><html><head><title>t</title></head><body><div id="wrap">'
            + "".join(tables) + "</div></body></html>")


def profile(name: str, pos: str | None, team: str | None, links: dict[str, list[int]],
            stem: str) -> str:
    """A profile page: meta block (name, position, team) and the season menu."""
    pos_par = f"<p><strong>Position</strong>: {pos}</p>" if pos else "<p>Throws: Right</p>"
    team_par = (f'<p><strong>Team</strong>: <span><a href="/teams/x/">{team}</a></span></p>'
                if team else "")
    def years(kind):
        return "".join(f'<li><a href="/players/{stem[0]}/{stem}/{kind}/{y}/">{y}</a></li>'
                       for y in links.get(kind, []))
    splits = "".join(f'<a href="/players/{stem[0]}/{stem}/splits/{y}/">{y}</a>'
                     for y in links.get("splits", []))
    fantasy = "".join(f'<a href="/players/{stem[0]}/{stem}/fantasy/{y}/">{y}</a>'
                      for y in links.get("fantasy", []))
    return page(
        '<div id="meta"><div class="media-item"><img src="/i.jpg" alt=""></div>'
        f"<div><h1><span>{name}</span></h1><p>Throws: Right</p>{pos_par}{team_par}</div></div>"
        '<div id="inner_nav"><ul><li><a href="#">Overview</a></li>'
        f"<li><span>Game Logs</span><div><ul>{years('gamelog')}</ul></div></li>"
        f"<li><span>Splits</span>{splits}</li><li><span>Fantasy</span>{fantasy}</li></ul></div>")


def at(day: int) -> datetime.datetime:
    return datetime.datetime(2024, 10, day, 12, 0, 0)


def write_tables(spark, folder: str, tables: dict[str, tuple[list[tuple], str]]) -> str:
    """Write each ``name: (rows, ddl_schema)`` as ``folder/name.parquet``."""
    os.makedirs(folder, exist_ok=True)
    for name, (rows, schema) in tables.items():
        (spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite")
         .parquet(os.path.join(folder, f"{name}.parquet")))
    return folder
