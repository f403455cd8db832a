import re
from itertools import permutations

from gridiron.llm import filter_audit
from gridiron.session import run_folder
from gridiron.streaming.tables import table_stream

COLUMNS = "doc_id long, text string, source string, n string"


def failed(doc, docs):
    doc_id, text = doc[0], doc[1] or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    earlier = [d for d in docs if (d[1] or "") == text and d[0] is not None and (doc_id is None or d[0] < doc_id)]
    return "".join(name for name, fails in zip("ABCDE", (
        len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        re.search(r"[#$%&*|]", text), earlier), strict=True) if fails)


def brute_force(docs, labels):
    """Every order applied document by document."""
    rows, removed_by = {}, {}
    labels = {doc_id: own for doc_id, *own in labels}
    for part in {d[2] or "" for d in docs}:
        everyone = [(failed(d, docs), labels.get(d[0], (0, 0))) for d in docs if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left, gone = everyone, []
            for step, name in enumerate(order, 1):
                hit = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                rows[part, "".join(order), step] = (
                    len(left), len(hit), sum(name in d[0] for d in gone), sum(d[0] == name for d in everyone),
                    sum(d[1][0] == 1 for d in hit), sum(d[1][1] == 1 for d in hit))
                removed_by[part, name] = removed_by.get((part, name), 0) + len(hit)
                gone += hit
    return sorted((*key, *row, removed_by[key[0], key[1][key[2] - 1]]) for key, row in rows.items())


def test_smaller_ids_that_arrive_later_take_counts_back(spark):
    plain = " ".join(f"w{k}" for k in range(60))
    files = [[(9, plain, "a", ""), (8, "Short", None, ""), (7, plain + " #", "b", ""), (None, plain, "a", "")],
             [(5, plain, "b", ""), (5, plain, "a", ""), (6, None, "a", ""), (4, "", "b", ""), (3, "É É É | " * 30, "a", "")],
             [(2, plain, "a", ""), (1, "Short", "b", ""), (None, "no id", "b", ""), (None, "no id", "b", "")]]
    labels = [(9, 1, 0), (2, 1, 1), (8, 0, 1), (5, None, 1)]
    table = run_folder(spark, "arriving-documents")
    for rows in files:
        spark.createDataFrame(rows, COLUMNS).coalesce(1).write.mode("append").parquet(table)
    stream = table_stream(spark, table, COLUMNS, maxFilesPerTrigger=1)
    counters = filter_audit.counted(stream, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), buckets=3)
    assert counters.where("n < 0").isEmpty()
    want = brute_force([row for rows in files for row in rows], labels)
    assert sorted(map(tuple, filter_audit.every_order(counters).collect())) == want


def test_no_documents(spark):
    table = run_folder(spark, "no-documents")
    spark.createDataFrame([], COLUMNS).write.parquet(table)
    counters = filter_audit.counted(table_stream(spark, table, COLUMNS), spark.createDataFrame(
        [], "doc_id long, quality int, toxic int"))
    assert filter_audit.every_order(counters).isEmpty()
