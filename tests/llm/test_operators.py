"""Operators against brute-force versions, on stored tables with odd rows and on rows made here."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridiron.llm import (
    components,
    conversations,
    decontamination,
    exact_duplicates,
    language,
    near_duplicates,
    packing,
    queries,
    records,
    repeated_lines,
    secret_scan,
    stages,
    toxicity,
)
from gridiron.llm.tokens import TextEncoder, default_tokenizer
from gridiron.session import run_folder


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return sorted(tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())


def test_encoder_equals_whole_text_encoding():
    encoder, plain = TextEncoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    for text in ("", "Plain words, here.", "don't É́ ß² 'LL a\x1cb", "x<|endoftext|>y (z)!!", "中文 Σς end"):
        for _ in range(2):
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_exact_groups(spark, folder, docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    want = sorted((i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)
    assert sorted(map(tuple, queries.exact_duplicate_groups(spark, folder).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256").collect())) == want


def test_near_duplicates_equal_all_pairs(spark, folder, docs):
    sets, holders = {}, defaultdict(list)
    for doc_id, text in docs:
        words = re.findall("[^\x20\x09-\x0d]+", lower(text))
        sets[doc_id] = {tuple(words[k:k + 2]) for k in range(max(1, len(words) - 1))} if words else set()
        for shingle in sets[doc_id]:
            holders[shingle].append(doc_id)
    group = {i: i for i in sets}
    for a in sets:
        for b, both in Counter(b for s in sets[a] for b in holders[s] if b < a).items():
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    want = sorted((i, len(sets[i]), group[i], group[i] == i) for i in sets)
    assert sorted(map(tuple, queries.near_duplicate_groups(spark, folder).collect())) == want


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 140)] + [(139, 200), (7, 7)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect())
    assert found == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 140)}, 200: 100}


def test_benchmark_windows(spark):
    docs = spark.createDataFrame([(1, "x A b, c d y a b"), (2, "a b c"), (3, None), (4, "Short!")], "doc_id long, text string")
    items = spark.createDataFrame([(10, "a b c d"), (11, "short"), (12, "b c d"), (13, None)], "item_id long, text string")
    for block_bytes in (1, 1000):
        found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in
                 decontamination.shared_passages(docs, items, 3, block_bytes).collect()}
        assert found == {1: (8, 4, ["10", "12"]), 2: (3, 3, ["10"]), 3: (0, 0, []), 4: (1, 1, ["11"])}


def test_longest_matches_equal_all_pairs_of_places(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SEARCHED_AT_ONCE", 7)
    monkeypatch.setattr(decontamination, "JOINED_AT_ONCE", 20)
    rng = np.random.default_rng(5)
    some = lambda sizes: [[str(word) for word in rng.integers(0, 3, size)] for size in sizes]
    texts, items = [*some(rng.integers(0, 40, 30)), ["0"] * 50], [*some([1, 2, 3, 9, 30]), ["0"] * 20]
    window, want = 4, []
    for text in texts:
        want.append(sorted(
            (at, many, str(name), to) for name, item in enumerate(items)
            for at in range(len(text)) for to in range(len(item))
            if not (at and to and text[at - 1] == item[to - 1])
            and (many := next((k for k, (x, y) in enumerate(zip(text[at:], item[to:])) if x != y),
                              min(len(text) - at, len(item) - to))) >= min(window, len(item))))
    block = decontamination.Items.of([(str(name), " ".join(item).encode()) for name, item in enumerate(items)])
    n_words, matches = decontamination.matches_of([" ".join(text).encode() for text in texts], block, window)
    assert n_words.to_pylist() == [len(text) for text in texts]
    assert [sorted(tuple(match.values()) for match in own) for own in matches.to_pylist()] == want


def test_benchmark_overlap_equals_plain_search(spark, folder, docs):
    words = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))
    holders = defaultdict(set)
    for item, text in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect():
        own = words(text)
        for at in range(max(1, len(own) - 9) if own and item is not None else 0):
            holders[tuple(own[at:at + 10])].add(str(item))
    want = []
    for doc_id, text in docs:
        own, hit, items = words(text), set(), set()
        for size in {len(window) for window in holders}:
            for at in range(len(own) - size + 1):
                if found := holders.get(tuple(own[at:at + size])):
                    hit.update(range(at, at + size))
                    items |= found
        want.append((doc_id, len(own), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
    assert sorted(map(tuple, queries.benchmark_overlap(spark, folder).drop("spans").collect())) == sorted(want)


def test_line_counts_are_passed_on_in_parts(spark):
    references = spark.createDataFrame([(k, bytes([k % 5])) for k in range(40)], "doc_id long, key binary").repartition(2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    parts = repeated_lines.counted_by_task(references, 2).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    total = Counter()
    for part in parts:
        total[part.key[0]] += part.n
    assert len(parts) > 10 and total == {k: 8 for k in range(5)}


def test_repeated_line_drops_equal_plain_search(spark, folder, docs):
    key = lambda line: lower(line.strip("\x20\t\n\x0b\x0c\r"))
    first = {}
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            first.setdefault(key(line), doc_id)
    want = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == doc_id]
        want.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert sorted(map(tuple, queries.repeated_line_drops(spark, folder).collect())) == want


def test_packing_is_gapless_whole_and_tight(spark, folder, docs):
    rows = queries.packed_sequences(spark, folder).collect()
    plain = Tokenizer.from_file(default_tokenizer())
    want = []
    for doc_id, text in docs:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(doc_id, k, at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048].tobytes()))
                 for k, at in enumerate(range(0, len(ids), 2048))]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 2048


def test_records_round_trip_and_damage(spark, odd_docs):
    target = run_folder(spark, "records")
    records.write_records(odd_docs, target, file_bytes=50_000)
    index = records.index_records(spark, target)
    plain = Tokenizer.from_file(default_tokenizer())
    want = sorted((str(r.doc_id), [*plain.encode(r.text or "", add_special_tokens=False).ids, 1]) for r in odd_docs.collect())
    assert sorted((str(r.doc_id), r.ids) for r in records.shuffled_records(index, 5).collect()) == want
    data = bytearray(records.frame(1, np.array([5, 70_000], "<u4").tobytes()))
    assert records.parsed(memoryview(data), 0)[1].tolist() == [5, 70_000]
    data[-6] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        records.parsed(memoryview(data), 0)


def test_lines_come_back_when_documents_leave(spark):
    line = "a line that is shared"
    one = spark.createDataFrame([(1, f"{line}\nfirst only line")], "doc_id long, text string")
    two = spark.createDataFrame([(2, f" {line.upper()} \nshort\nshort"), (3, line), (4, None)], "doc_id long, text string")
    index = repeated_lines.added(two, repeated_lines.added(one))
    kept = lambda docs, index: {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(docs, index).collect()}
    assert kept(one.union(two), index) == {1: f"{line}\nfirst only line", 2: "short\nshort", 3: "", 4: ""}
    index = repeated_lines.removed(index, one)
    assert kept(two, index) == {2: f" {line.upper()} \nshort\nshort", 3: "", 4: ""}


def test_a_line_stays_known_when_another_with_its_fingerprint_leaves(spark):
    places, pair = {}, None
    for k in range(400_000):
        line = f"numbered line {k}"
        mark, *both = repeated_lines.CuckooFilter._places(repeated_lines.line_key(line.encode()))
        if (other := places.setdefault((mark, *sorted(both)), line)) != line:
            pair = other, line
            break
    docs = [spark.createDataFrame([(k, text)], "doc_id long, text string") for k, text in enumerate((*pair, pair[0]))]
    index = repeated_lines.added(docs[1], repeated_lines.added(docs[0]))
    index = repeated_lines.added(docs[2], repeated_lines.removed(index, docs[1]))
    assert [r.text for r in repeated_lines.without_repeated_lines(docs[2], index).collect()] == [""]


def test_index_takes_more_shards_as_it_grows(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "SHARD_LINES", 10)
    lines = [f"numbered line {k}" for k in range(60)]
    docs = [spark.createDataFrame([(k, "\n".join(own))], "doc_id long, text string")
            for k, own in enumerate((lines[:5], lines[3:], lines[50:] + ["the only new line"]))]
    index = repeated_lines.added(docs[0])
    assert index.shards == 1
    index = repeated_lines.added(docs[1], index)
    assert index.shards > 5 and index.filters.count() > 1
    index = repeated_lines.added(docs[2], index)
    kept = {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(docs[1].union(docs[2]), index).collect()}
    assert kept == {1: "\n".join(lines[5:]), 2: "the only new line"}


def test_cuckoo_filter_forgets_only_what_is_removed():
    keys = [hashlib.md5(bytes([k % 256, k // 256])).digest() for k in range(20_000)]
    seen = repeated_lines.CuckooFilter()
    for key in keys:
        seen.add(key)
    seen = repeated_lines.CuckooFilter(seen.saved())
    for key in keys[:10_000]:
        seen.remove(key)
    assert all(key in seen for key in keys[10_000:])
    assert sum(key in seen for key in keys[:10_000]) < 100


def test_snapshots_collapse_to_the_longest(spark):
    # Made-up chat turns.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello <|x"), (2, 1, "assistant", "hello <|x"),
             (3, 0, "user", "hi"), (3, 1, "assistant", "hello <|x"), (4, 0, None, None), (5, 0, "user", "other")]
    rows = conversations.maximal_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: (r.n_turns, r.n_equal, r.text) for r in rows.collect()}
    assert set(found) == {2, 4, 5}
    assert found[2] == (2, 2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello < |x<|im_end|>\n")


def test_secret_patterns_and_null_text(spark):
    # Made-up credentials.
    text = "é password = 'abcdef1' AKIA" + "A1" * 8 + " " + "0a" * 12 + " token: abc"
    net = secret_scan.fit(np.zeros((0, 64), np.uint8), np.zeros(0))
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.spans] for r in secret_scan.found_secrets(docs, net).collect()}
    assert found == {1: [("assign", "password = 'abcdef1"), ("access", "AKIA" + "A1" * 8), ("hex", "0a" * 12)], 2: []}


def test_whole_tokens_and_short_values_are_judged(spark):
    # Made-up credentials, and a network made for the test that looks for a Q.
    net = secret_scan.Network(np.zeros((5, 97, 16)), np.zeros(16), np.ones(16), -5.0, threshold=0.5)
    net.kernels[0, ord("Q") - 32, 0] = 10
    tail = "part/" * 20 + "Q1"
    texts = [f"see {tail} there", "pwd: abcdeQghijkl", "key='p@s%wQ!'", "part/" * 20 + "1", "x" * 70_000 + "Q" + "x" * 70_000, "Q"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans] for r in secret_scan.found_secrets(docs, net).collect()}
    assert found == {0: [tail], 1: ["abcdeQghijkl"], 2: ["p@s%wQ!"], 3: [], 4: [texts[4]], 5: []}


def test_threshold_keeps_recall_where_secrets_are_rare():
    # One token in 20 is secret, and nothing tells it from the others.
    labels = np.array([1.0, *[0.0] * 19] * 100)
    windows = np.random.default_rng(1).integers(0, 90, (len(labels), 64)).astype(np.uint8)
    net = secret_scan.fit(windows, labels)
    assert (net.scores(windows)[labels == 1] >= net.threshold).mean() > 0.9


def test_languages_of_held_out_documents(spark, folder):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [r for r in queries.predicted_languages(spark, folder).collect() if r.held_out and r.lang_pred != "und" and truth[r.doc_id]]
    assert sum(truth[r.doc_id] == r.lang_pred for r in rows) / len(rows) > 0.97


def test_toxic_sentence_is_located():
    # Made-up labelled texts.
    texts = [b"good day to you. you utter fool. fine weather.", b"good weather to you. fine day."] * 40
    model = toxicity.fit([toxicity.features(texts)[:3]], [np.array([1, 0] * 40)])
    hashed, sentence, text, _ = toxicity.features(texts[:2])
    scores = model.sentence_scores(hashed, sentence, len(text))
    assert toxicity.noisy_or(scores, text, 2)[0] > 0.5 > toxicity.noisy_or(scores, text, 2)[1]
    assert scores.argmax() == 1


def test_toxic_stage_drops_all_that_is_predicted_toxic(spark, monkeypatch):
    # A model made for the test: one word scores 0.4, all else next to 0.
    weights = np.zeros(toxicity.BUCKETS)
    hashed = toxicity.features([b"borderline"])[0]
    weights[hashed[0]] = (10 + np.log(0.4 / 0.6)) / hashed.shape[1]
    monkeypatch.setattr(toxicity, "trained", lambda *_: toxicity.Model(weights, -10.0))
    monkeypatch.setattr(stages, "read_table", lambda *_: None)
    docs = spark.createDataFrame([(1, "borderline"), (2, "fine")], "doc_id long, text string")
    assert [r.doc_id for r in stages.without_toxic(spark, docs, "").collect()] == [2]


@pytest.mark.parametrize("from_files", [True, False])
def test_filtering_stages_decide_on_rows(spark, monkeypatch, from_files):
    words = " ".join(f"word{k}" for k in range(60))
    rows = [(7, "one text that is repeated"), (7, "one text that is repeated"), (9, "one text that is repeated"),
            (9, "its other text is unique"), (None, words), (None, "no id and unique"), (3, words + " more"), (3, "third")]
    taken = ["_row", "_file", "_gone", "_first", "_number", "row", "group", "id"]
    made = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", *(f"doc_id as {x}" for x in taken))
    path = run_folder(spark, "rows-in-files")
    made.repartition(3).write.parquet(path)
    docs = spark.read.parquet(path) if from_files else made
    items = spark.createDataFrame([("q", words)], "item_id string, text string")
    monkeypatch.setattr(stages, "read_table", lambda *_: items)
    left = lambda stage: sorted((r[:2] for r in stage(spark, docs, "").select(*docs.columns).collect()), key=str)
    want = lambda *gone: sorted((row for k, row in enumerate(rows) if k not in gone), key=str)
    assert left(stages.without_exact_duplicates) == want(1, 2)
    assert left(stages.without_near_duplicates) == want(1, 2, 4)
    assert left(stages.without_benchmark_passages) == want(4, 6)


def test_odd_rows_and_empty_tables_pass_everywhere(spark, odd_docs):
    labels = spark.createDataFrame([(4, 1), (6, 0), (None, 1), (7, None)], "doc_id long, toxic long")
    items = spark.createDataFrame([("q", "never seen here")], "item_id string, text string")
    langs = odd_docs.selectExpr("*", "'en' as lang")
    for docs, n in ((odd_docs, 10), (odd_docs.limit(0), 0)):
        assert exact_duplicates.exact_groups(docs).count() == n
        assert near_duplicates.near_duplicate_groups(docs).count() == n
        assert toxicity.scored(docs, toxicity.trained(docs, labels)).count() == n
        assert secret_scan.found_secrets(docs, secret_scan.trained(docs)).count() == n
        assert language.predicted(docs, language.trained(langs.limit(n))).count() == n
        assert stages.without(docs, docs.where("doc_id = 5")).count() == max(0, n - 2)
        assert decontamination.decontaminated(docs, items).columns == docs.columns
        assert packing.packed(docs).count() >= n
