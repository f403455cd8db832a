"""Quality rules for text, tried in the order that rejects most for the least work.

A rule turns a document down by counts taken from its text. Some counts are cheap
and some need every window of words, so the order of the rules decides what the
whole run costs: each document is only measured until a rule turns it down. The
order is found on a sample, where each count is timed and each rule's rejections
are known: next comes the rule that rejects most of what the earlier ones let
pass, per second. The order never changes which documents stay.

Everything that reads text is a Spark SQL expression.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.llm.frames import stored

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words in a window that must not repeat.
WINDOW = 8
#: Documents that the order of the rules is found on, about.
SAMPLE_ROWS = 1000


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def count_of(text: Column, characters: str) -> Column:
    """How many of the text's characters are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    return bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def repeated_words(text: Column) -> Column:
    """Words inside windows that the text holds twice or more."""
    def window_keys(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.when(F.size(hashes) >= WINDOW, F.transform(
            starts, lambda at: F.xxhash64(*(F.get(hashes, at + step) for step in range(WINDOW)))))

    def covered(ordered: Column) -> Column:
        same = lambda window, place: F.coalesce(F.get(ordered, place)["key"] == window["key"], F.lit(False))
        repeats = F.filter(ordered, lambda window, i: same(window, i - 1) | same(window, i + 1))
        starts = F.sort_array(F.transform(repeats, lambda window: window["at"]))
        return bound(starts, lambda own: F.aggregate(F.transform(own, lambda at, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(own, i + 1) - at, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b))

    placed = lambda keys: F.sort_array(F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
    keys = bound(F.transform(words(text), lambda word: F.xxhash64(word)), window_keys)
    return F.coalesce(bound(keys, lambda own: F.when(
        F.size(F.array_distinct(own)) < F.size(own), bound(placed(own), covered))), F.lit(0))


#: What rules are made of: counts from a text that isn't null.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: F.size(words(text)),
    "word_chars": lambda text: F.length(F.translate(text, SPACES, "")),
    "n_symbols": lambda text: count_of(text, SYMBOLS),
    "n_lines": lambda text: F.size(F.split(text, "\n")),
    "n_dup_lines": duplicate_lines,
    "n_repeat_words": repeated_words,
}


@dataclass(frozen=True)
class Rule:
    name: str
    #: The measures that ``fails`` names.
    needs: tuple[str, ...]
    #: SQL condition under which a document is turned down.
    fails: str


BASE_RULES = (
    Rule("too short", ("n_words",), "n_words < 20"),
    Rule("repeated passages", ("n_words", "n_repeat_words"), "100 * n_repeat_words > 30 * n_words"),
)
RULES = (
    *BASE_RULES,
    Rule("symbols between words", ("n_words", "n_symbols"), "10 * n_symbols > n_words"),
    Rule("repeated lines", ("n_lines", "n_dup_lines"), "100 * n_dup_lines > 30 * n_lines"),
    Rule("odd word length", ("n_words", "word_chars"), "word_chars < 3 * n_words or word_chars > 10 * n_words"),
)


def measure(name: str) -> Column:
    return MEASURES[name](F.coalesce(F.col("text"), F.lit(""))).cast("long")


def seconds(sample: DataFrame, *names: str) -> float:
    """What taking the named measures of the sample costs; the better of two runs."""
    taken = []
    for _ in range(2):
        began = time.perf_counter()
        sample.agg(F.max(F.octet_length("text")), *(F.sum(measure(name)) for name in names)).collect()
        taken.append(time.perf_counter() - began)
    return min(taken)


def by_rejection_per_cost(rules: Sequence[Rule], fails: np.ndarray, costs: dict[str, float]) -> list[Rule]:
    """The rules in the order to try them; ``fails`` has a row per document and a column per rule.

    A measure costs nothing once an earlier rule has taken it.
    """
    order, left, taken = [], list(range(len(rules))), set()
    while left:
        def gain(i: int) -> float:
            return fails[:, i].sum() / max(1e-3, sum(costs[m] for m in set(rules[i].needs) - taken))
        best = max(left, key=gain)
        order.append(rules[best])
        taken.update(rules[best].needs)
        fails = fails[~fails[:, best]]
        left.remove(best)
    return order


def planned(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules in the order that costs least, judged by a sample of about ``sample_rows`` documents."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    # One file, so that a measure's time is its work and not the number of tasks.
    sample = stored(docs.select("text").sample(share, seed=0).repartition(1), "rule-sample")
    needed = sorted({name for rule in rules for name in rule.needs})
    idle = seconds(sample)
    costs = {name: max(0.0, seconds(sample, name) - idle) for name in needed}
    judged = sample.select(*(measure(name).alias(name) for name in needed)).select(
        *(F.expr(rule.fails).alias(f"rule_{i}") for i, rule in enumerate(rules))).toArrow()
    fails = np.array([column.to_numpy() for column in judged.columns], bool).reshape(len(rules), -1).T
    return by_rejection_per_cost(rules, fails, costs)


def judged(docs: DataFrame, rules: Sequence[Rule], report: Iterable[str] = ()) -> DataFrame:
    """Per document: doc_id, the measures in ``report``, the first rule that fails, and whether none does.

    Rules are tried in the given order, and what only later rules need isn't measured
    once one has failed. Measures in ``report`` are taken of every document. Null text
    counts as empty; repeated rows and rows without an id are judged like any other.
    """
    report = list(report)
    rows = docs.select("doc_id", "text").withColumns({name: measure(name) for name in report})
    rows, taken = rows.withColumn("failed", F.lit(None).cast("string")), set(report)
    for rule in rules:
        fresh = [name for name in rule.needs if name not in taken]
        rows = rows.withColumns({name: F.when(F.col("failed").isNull(), measure(name)) for name in fresh})
        rows = rows.withColumn("failed", F.coalesce("failed", F.when(F.expr(rule.fails), F.lit(rule.name))))
        taken.update(fresh)
    return rows.select("doc_id", *report, "failed", F.col("failed").isNull().alias("kept"))
