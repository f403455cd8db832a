"""Secret scans: exact patterns, and a character network for what they miss.

Patterns find assignments to telling names, access keys and long hexadecimal runs.
A small convolutional network then looks at every other long token and every assigned
value, each as a whole and with the text on both sides. It is trained on what the patterns find in a sample, against
the sample's other tokens, calibrated on tokens it hasn't seen, and flags from the
score that keeps the wanted recall there. Its finds only add to the exact ones.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.frames import training_texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: What the network judges: long runs of key characters, and shorter values behind a colon or equals sign.
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
VALUE = re.compile(r"""[:=][\x20\t]*["']?([^\s"':=]{6,})""")
#: Any assignment holds one of these, and a text without them needs no closer look.
NAMES = ("passw", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "learned")

TRAINING_ROWS = 10_000
#: Share of known secrets that must score at least the threshold.
RECALL = 0.98
#: Characters around a token that the network sees with it.
AROUND = 24
WIDTH, FILTERS = 5, 16
#: Characters that the network reads at a time.
BLOCK = 1 << 16

#: Character classes: each printable ASCII character, everything else, and no character.
OTHER, NONE, CLASSES = 95, 96, 97


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of everything the patterns find."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for run in TOKEN.finditer(text):
        if run.end() - run.start() >= 20:
            found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text, *run.span())]
            found += [(m.start(), 2, m.end()) for m in HEX.finditer(text, *run.span())]
    return sorted(found)


def touches(spans: list[tuple[int, int, int]]) -> Callable[[int, int], bool]:
    """Whether a stretch of text overlaps any of ``spans``, which are sorted (start, kind number, end)."""
    starts, reach = [span[0] for span in spans], list(accumulate((span[2] for span in spans), max))

    def touched(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reach[before - 1] > start

    return touched


def candidates(text: str) -> list[tuple[int, int]]:
    """(start, end) of the long tokens, and of the values that hold none."""
    tokens = [m.span() for m in TOKEN.finditer(text)]
    touched = touches([(start, 0, end) for start, end in tokens])
    return sorted(tokens + [m.span(1) for m in VALUE.finditer(text) if not touched(*m.span(1))])


def window(text: str, start: int, end: int) -> np.ndarray:
    """Classes of a token's characters and of those around it."""
    own = np.frombuffer(text[max(0, start - AROUND):end + AROUND].encode("ascii", "replace"), np.uint8)
    codes = np.full(end - start + 2 * AROUND, NONE, np.uint8)
    begin = max(0, AROUND - start)
    codes[begin:begin + len(own)] = np.where((own >= 32) & (own < 127), own - 32, OTHER)
    return codes


@dataclass
class Network:
    """One convolution over characters, the strongest response of each filter, a logistic output."""

    kernels: np.ndarray  # width x classes x filters
    shift: np.ndarray
    out: np.ndarray
    bias: float
    scale: float = 1.0   # calibration of the output
    offset: float = 0.0
    threshold: float = 2.0

    def responses(self, windows: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's strongest response in each window, where that is in the joined windows, and these."""
        codes, sizes = np.concatenate(windows), np.array([len(x) for x in windows])
        ends = np.cumsum(sizes)
        begins = ends - sizes
        across = (ends[:, None] - np.arange(WIDTH - 1, 0, -1)).ravel()
        strongest, where = np.full((len(sizes), FILTERS), -np.inf), np.zeros((len(sizes), FILTERS), np.int64)
        for at in range(0, len(codes) - WIDTH + 1, BLOCK):
            upto = min(at + BLOCK, len(codes) - WIDTH + 1)
            total = self.shift + sum(self.kernels[k][codes[at + k:upto + k]] for k in range(WIDTH))
            # What begins in one window and ends in the next belongs to neither.
            total[across[slice(*np.searchsorted(across, (at, upto)))] - at] = -np.inf
            first, last = np.searchsorted(begins, at, "right") - 1, np.searchsorted(begins, upto)
            own = np.maximum(begins[first:last] - at, 0)
            best = np.maximum.reduceat(total, own)
            owner = np.repeat(np.arange(len(own)), np.diff(own, append=upto - at))
            place = np.minimum.reduceat(np.where(total == best[owner], np.arange(at, upto)[:, None], upto), own)
            better = best > strongest[first:last]
            strongest[first:last][better], where[first:last][better] = best[better], place[better]
        return strongest, where, codes

    def logits(self, windows: Sequence[np.ndarray]) -> np.ndarray:
        return np.concatenate([np.maximum(self.responses(windows[at:at + 2000])[0], 0) @ self.out + self.bias
                               for at in range(0, len(windows), 2000)])

    def scores(self, windows: Sequence[np.ndarray]) -> np.ndarray:
        return logistic(self.scale * self.logits(windows) + self.offset)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(windows: Sequence[np.ndarray], labels: np.ndarray, epochs: int = 8, rate: float = 0.05, batch: int = 128) -> Network:
    """Train on three quarters of the tokens; calibrate and set the threshold on the rest.

    Without both secrets and other tokens there is nothing to learn, and nothing is flagged.
    """
    draw = np.random.default_rng(3)
    net = Network(draw.normal(0, 0.1, (WIDTH, CLASSES, FILTERS)), np.zeros(FILTERS), draw.normal(0, 0.3, FILTERS), 0.0)
    order = draw.permutation(len(labels))
    train, check = order[len(order) // 4:], order[:len(order) // 4]
    if len({*labels[train]}) < 2 or len({*labels[check]}) < 2:
        return net
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    for _ in range(epochs):
        for at in range(0, len(train), batch):
            rows = train[at:at + batch] if at else draw.permutation(train)[:batch]
            strongest, where, codes = net.responses([windows[row] for row in rows])
            active = np.maximum(strongest, 0)
            slope = (logistic(active @ net.out + net.bias) - labels[rows]) * weight[rows] / len(rows)
            back = slope[:, None] * net.out * (strongest > 0)
            net.out -= rate * 4 * (slope @ active)
            net.bias -= rate * 4 * slope.sum()
            net.shift -= rate * 4 * back.sum(0)
            for k in range(WIDTH):
                np.add.at(net.kernels[k], (codes[where + k], np.arange(FILTERS)), -rate * 20 * back)
    raw, truth = net.logits([windows[row] for row in check]), labels[check]
    for _ in range(500):
        error = logistic(net.scale * raw + net.offset) - truth
        net.scale -= 0.05 * (error * raw).mean()
        net.offset -= 0.05 * error.mean()
    known = logistic(net.scale * raw + net.offset)[truth == 1]
    net.threshold = float(np.quantile(known, 1 - RECALL, method="lower"))
    return net


def labelled_tokens(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Windows of the texts' tokens, and whether a pattern finds them secret."""
    windows, labels = [], []
    for text in texts:
        known = touches(exact_spans(text))
        for start, end in candidates(text):
            windows.append(window(text, start, end))
            labels.append(known(start, end))
    return windows, np.array(labels, float)


def trained(docs: DataFrame, rows: int = TRAINING_ROWS) -> Network:
    """A network fitted on the tokens of at most ``rows`` documents."""
    table = training_texts(docs, docs.select("doc_id", F.lit(1).alias("label")), rows)
    return fit(*labelled_tokens(table["text"].to_pylist()))


def found_secrets(docs: DataFrame, network: Network) -> DataFrame:
    """Each document's spans (kind, start, end, score), by start and then kind.

    Positions are code points, ends exclusive. Exact finds score 1. A learned span
    overlaps no exact one. Null text counts as empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = sent.value
        for batch in batches:
            found, windows, places = [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                text = text or ""
                spans = exact_spans(text)
                found.append([(start, kind, end, 1.0) for start, kind, end in spans])
                known = touches(spans)
                for start, end in candidates(text):
                    if not known(start, end):
                        windows.append(window(text, start, end))
                        places.append((row, start, end))
            if windows:
                for (row, start, end), score in zip(places, net.scores(windows).tolist(), strict=True):
                    if score >= net.threshold:
                        found[row].append((start, 3, end, score))
            spans = [[{"kind": KINDS[kind], "start": start, "end": end, "score": score}
                      for start, kind, end, score in sorted(own)] for own in found]
            kind = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()})
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.list_(kind))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, spans array<struct<kind: string, start: long, end: long, score: double>>")
