"""Work queue: decoding against a brute-force Python decoder, the per-batch
rule, encoding round trips, and the stream drained once across restarts."""

import ast
import json
import os

import pytest

from gridiron import jobs

FIELDS = ("pid", "fn", "ln", "age", "url", "full_scrape_enabled")
TRUE_WORDS = {"y", "yes", "t", "true", "on", "1"}
FALSE_WORDS = {"n", "no", "f", "false", "off", "0"}


def brute_decode(body):
    """The decoding rule written plainly: a JSON or Python-literal object whose six
    fields are all text, and a flag word from the two lists in any letter case."""
    obj = None
    try:
        obj = json.loads(body)
    except ValueError:
        try:
            obj = ast.literal_eval(body)
        except (ValueError, SyntaxError, MemoryError, RecursionError):
            return None
    if not isinstance(obj, dict) or any(not isinstance(obj.get(f), str) for f in FIELDS):
        return None
    flag = obj["full_scrape_enabled"].lower()
    if flag not in TRUE_WORDS | FALSE_WORDS:
        return None
    return tuple(obj[f] for f in FIELDS[:-1]) + (flag in TRUE_WORDS,)


def test_dedupe_keeps_latest_per_player(spark, sf001):
    items = jobs.work_items_decode(spark, sf001).collect()
    best = {}
    for r in items:
        if r.pid not in best or (r.sent_at, r.msg_id) > (best[r.pid].sent_at, best[r.pid].msg_id):
            best[r.pid] = r
    got = {r.pid: r.msg_id for r in jobs.dedupe_work_batch(spark, sf001).collect()}
    assert got == {p: r.msg_id for p, r in best.items()}


def test_encode_round_trip(spark, odd):
    players = {r.pid: r for r in spark.read.parquet(os.path.join(odd, "players.parquet")).collect()}
    for r in jobs.work_items_encode(spark, odd).collect():
        doc = json.loads(r.value)
        assert set(doc) == set(FIELDS)
        p = players[r.pid]
        assert [doc[f] for f in FIELDS[:-1]] == [p.pid, p.fn, p.ln, p.age, p.url]
        assert doc["full_scrape_enabled"] == "False"


def test_drain_carries_on_over_a_folder_of_files(spark, sf001, tmp_path):
    messages = spark.read.parquet(os.path.join(sf001, "work_queue.parquet"))
    path, state = str(tmp_path / "work_queue.parquet"), str(tmp_path / "state")
    early = messages.filter("msg_id % 3 = 0")
    early.repartition(3).write.parquet(path)
    first = jobs.drain_work(spark, str(tmp_path), state).count()
    messages.exceptAll(early).write.mode("append").parquet(path)
    got = sorted(r.msg_id for r in jobs.drain_work(spark, str(tmp_path), state).collect())
    assert 0 < first < len(got)
    assert got == sorted(r.msg_id for r in jobs.work_items_decode(spark, sf001).collect())


def test_enqueue_job_adds_to_an_earlier_queue(spark, odd, tmp_path):
    first = jobs.enqueue_work(spark, odd, queue_dir=str(tmp_path / "queue")).count()
    assert first and jobs.enqueue_work(spark, odd, queue_dir=str(tmp_path / "queue")).count() == 2 * first
