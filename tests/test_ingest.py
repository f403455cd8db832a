"""Ingest properties: a repeated batch changes nothing, the streaming ingest leaves the
same warehouse as the batch ingest, and a second run carries on where the first ended."""

import collections
import os

from pyspark.sql import functions as F

from gridiron import jobs
from gridiron.plans import ingest
from gridiron.schemas import GAMELOG_COLUMNS, PLAYER_COLUMNS


def snapshot(spark, root):
    return {name: collections.Counter(map(tuple, ingest.warehouse_rows(spark, root, name).collect()))
            for name in ingest.TABLES}


def test_repeated_batch_changes_nothing(spark, data_root, tmp_path):
    folder, root = os.path.join(data_root, "sf0.001"), str(tmp_path / "warehouse")
    jobs.ingest_player_pages(spark, folder, root=root)
    once = snapshot(spark, root)
    jobs.ingest_player_pages(spark, folder, root=root)
    assert snapshot(spark, root) == once
    players = {r.pid: r for r in ingest.warehouse_rows(spark, root, "players").collect()}
    latest = {r.pid: r for r in jobs.dedupe_work_batch(spark, folder).collect()}
    profiles = {r.url for r in jobs.profile_extract(spark, folder).collect()}
    for pid, item in latest.items():
        if item.url in profiles:
            assert players[pid].url == item.url and list(players[pid].asDict()) == PLAYER_COLUMNS


def expected_game_logs(spark, folder, deliveries):
    """Stored rows, with what each delivery's latest items cover replaced by their pages' rows."""
    rows = collections.defaultdict(list)
    for r in spark.read.parquet(os.path.join(folder, "game_logs.parquet")).select(*GAMELOG_COLUMNS).collect():
        rows[r.pid, r.season].append(tuple(r))
    pages = collections.defaultdict(list)
    for r in jobs.gamelog_extract(spark, folder).collect():
        pages[r.url].append(r.cells)
    fetched = {r.url for r in spark.read.parquet(os.path.join(folder, "raw_pages.parquet")).select("url").collect()}
    links = collections.defaultdict(list)
    for r in jobs.season_links(spark, folder).filter("kind = 'gamelog'").collect():
        links[r.player_url].append((r.season, r.url))
    for chosen in deliveries:
        latest = {}
        for item in sorted(jobs.work_items_decode(spark, folder).filter(chosen).collect(), key=lambda r: (r.sent_at, r.msg_id)):
            latest[item.pid] = item
        for item in latest.values():
            for season, url in links[item.url]:
                if url in fetched and (item.full_scrape or season == 2024):
                    own = {"pid": item.pid, "fn": item.fn, "ln": item.ln, "season": str(season)}
                    rows[item.pid, str(season)] = [tuple(
                        own[c] if c in own else "0" if cells.get(c) == '"' else cells.get(c) for c in GAMELOG_COLUMNS)
                        for cells in pages[url]]
    return collections.Counter(row for group in rows.values() for row in group)


def test_second_run_carries_on(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    messages = spark.read.parquet(os.path.join(folder, "work_queue.parquet"))
    middle = messages.select(F.median(F.unix_micros(F.col("sent_at").cast("timestamp")))).first()[0]
    early = F.unix_micros(F.col("sent_at").cast("timestamp")) < middle
    queue, state = str(tmp_path / "queue"), str(tmp_path / "state")
    for part in (early, ~early):
        messages.filter(part).repartition(2).write.mode("append").parquet(queue)
        jobs.incremental_ingest(spark, folder, state=state, queue_path=queue)
    after = snapshot(spark, f"{state}/warehouse")
    assert after["game_logs"] == expected_game_logs(spark, folder, (early, ~early))
    jobs.incremental_ingest(spark, folder, state=state, queue_path=queue)
    assert snapshot(spark, f"{state}/warehouse") == after
    rejects = spark.read.parquet(f"{state}/warehouse/rejects").filter("source = 'queue'")
    assert rejects.count() == messages.count() - jobs.work_items_decode(spark, folder).count()


def test_ingest_in_a_fresh_session(spark, data_root):
    """Pages repeat cell names; the ingest reads them whatever the session says about repeated map keys."""
    fresh = spark.newSession()
    fresh.conf.set("spark.sql.mapKeyDedupPolicy", "EXCEPTION")
    found = {r.table_name: r.row_count for r in jobs.incremental_ingest(fresh, os.path.join(data_root, "sf0.001")).collect()}
    assert set(found) == set(ingest.TABLES) and all(found.values())


def test_streaming_equals_batch(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    batch = sorted(tuple(r) for r in jobs.ingest_player_pages(spark, folder).collect())
    stream = sorted(tuple(r) for r in jobs.incremental_ingest(spark, folder).collect())
    assert stream == batch
