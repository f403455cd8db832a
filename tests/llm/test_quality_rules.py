import re

import numpy as np

from gridiron.llm import quality_rules as rules
from gridiron.llm.queries import quality_verdicts


def counts(text):
    """The quality counts of a text, window by window."""
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    places = {}
    for at in range(len(words) - 7):
        places.setdefault(tuple(words[at:at + 8]), []).append(at)
    repeated = {at + k for own in places.values() if len(own) > 1 for at in own for k in range(8)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_verdicts_equal_counting_word_by_word(spark, folder):
    want = []
    for doc_id, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        n_words, chars, symbols, dup_lines, repeated = counts(text)
        base = n_words < 20 or 100 * repeated > 30 * n_words
        clean = (10 * symbols <= n_words and 100 * dup_lines <= 30 * len((text or "").split("\n"))
                 and 3 * n_words <= chars <= 10 * n_words)
        want.append((doc_id, n_words, chars, symbols, dup_lines, repeated, base, not base and clean))
    got = quality_verdicts(spark, folder).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_order_changes_nothing_but_the_work(spark, odd_docs):
    for order in (rules.RULES, rules.RULES[::-1]):
        found = rules.judged(odd_docs, order, ["n_repeat_words"]).collect()
        assert sorted((str(r.doc_id), r.kept, r.n_repeat_words) for r in found) == sorted(
            (str(r.doc_id), False, counts(r.text)[4]) for r in odd_docs.collect())
    assert rules.judged(odd_docs.limit(0), rules.RULES).count() == 0
    assert sorted(r.name for r in rules.planned(odd_docs.limit(0))) == sorted(r.name for r in rules.RULES)


def test_rules_that_reject_most_for_their_cost_come_first():
    dear, cheap, after = (rules.Rule(name, needs, "") for name, needs in (
        ("dear", ("a",)), ("cheap", ("b",)), ("after", ("a", "b"))))
    fails = np.array([[1, 1, 0], [1, 0, 0], [1, 0, 0], [0, 0, 1]], bool)
    costs = {"a": 10.0, "b": 1.0}
    assert [r.name for r in rules.by_rejection_per_cost([after, dear, cheap], fails[:, [2, 0, 1]], costs)] == [
        "cheap", "dear", "after"]
