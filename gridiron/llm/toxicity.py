"""Toxicity by multiple-instance learning: a document is toxic if any sentence is.

A sentence's score is a logistic function of its words and word beginnings. A
document's score is the noisy-or of its sentences', so training needs only labels
of documents, and the fitted sentence scores tell which passages are to blame.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.frames import held_out, in_slices, training_texts, utf8_texts

#: Labelled documents that a model is fitted on, at most.
TRAINING_ROWS = 10_000
#: Text scored at a time.
SLICE_BYTES = 4 << 20
BUCKETS = 1 << 18
#: Besides the whole word, its first letters are a feature, which catches inflected forms.
BEGINNINGS = (4, 5, 6)
#: Score from which a document counts as toxic.
THRESHOLD = 0.3

#: 0: parts words; 1: ends a sentence; else part of a word, letters A-Z in lower case.
CLASSES = np.array([1 if chr(c) in "\n.!?" else c + 32 if 65 <= c <= 90
                    else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 0
                    for c in range(256)], np.uint8)


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of each sentence's words, the words' sentences, the sentences' texts,
    and where sentences end in the texts joined by line feeds.

    Sentences are numbered through all texts; a text without words has one, without features.
    """
    joined = b"\n".join(texts) + b"\n"
    chars = CLASSES[np.frombuffer(joined, np.uint8)]
    inside = chars > 1
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
    start, end = edges[::2], edges[1::2]
    padded = np.concatenate([chars, np.zeros(max(BEGINNINGS), np.uint8)])
    hashed = np.empty((len(start), len(BEGINNINGS) + 1), np.int32)
    state = np.zeros(len(start), np.uint64)
    alive = np.ones(len(start), bool)
    for at in range(max(BEGINNINGS)):
        alive &= start + at < end
        letter = np.where(alive, padded[start + at], 0).astype(np.uint64)
        state = (state ^ letter) * np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(29)
        if at + 1 in BEGINNINGS:
            k = BEGINNINGS.index(at + 1)
            hashed[:, k] = (state + np.uint64(k)) % np.uint64(BUCKETS)
    # The whole word: its beginning with its length and last letters.
    tail = padded[np.maximum(end - 1, 0)].astype(np.uint64) << np.uint64(8) | padded[np.maximum(end - 2, 0)]
    state = (state ^ (tail << np.uint64(16) | (end - start).astype(np.uint64))) * np.uint64(0x9E3779B97F4A7C15)
    hashed[:, -1] = (state >> np.uint64(20)) % np.uint64(BUCKETS)
    sentence_ends = np.flatnonzero(chars == 1)
    text_ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    sentence = np.searchsorted(sentence_ends, start)
    # A word counts once in a sentence, however often it is repeated there.
    _, once = np.unique(sentence.astype(np.uint64) << np.uint64(32) | state >> np.uint64(32), return_index=True)
    return hashed[once], sentence[once], np.searchsorted(text_ends, sentence_ends), sentence_ends


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def sentence_scores(self, hashed: np.ndarray, sentence: np.ndarray, sentences: int) -> np.ndarray:
        total = np.bincount(sentence, self.weights[hashed].sum(1), sentences) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def noisy_or(scores: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """The chance that any of a text's sentences is toxic."""
    return -np.expm1(np.bincount(text, np.log1p(-np.clip(scores, 0, 1 - 1e-9)), texts))


def fit(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], labels: list[np.ndarray],
        steps: int = 300, rate: float = 0.5, decay: float = 1e-4,
        sparse: float = 1e-4, bias: float = -10.0) -> Model:
    """Fit sentence weights to document labels, a part at a time, by ``steps`` adaptive gradient steps or more."""
    model, seen = Model(np.zeros(BUCKETS), bias), np.full(BUCKETS, 1e-8)
    for _ in range(max(10, steps // max(len(parts), 1))):
        for (hashed, sentence, text), label in zip(parts, labels, strict=True):
            scores = model.sentence_scores(hashed, sentence, len(text))
            chance = np.clip(noisy_or(scores, text, len(label)), 1e-9, 1 - 1e-9)
            # Slope of the documents' log loss by each sentence's sum of weights.
            slope = scores * np.where(label[text] == 1, -(1 - chance[text]) / chance[text], 1.0)
            by_bucket = np.bincount(hashed.ravel(), np.repeat(slope[sentence], hashed.shape[1]), BUCKETS)
            by_bucket += decay * model.weights * len(label)
            seen += by_bucket ** 2
            # Words only speak for toxicity: harmless ones can't outweigh an insult beside them.
            model.weights = np.maximum(model.weights - rate * (by_bucket + sparse * len(label)) / np.sqrt(seen), 0)
    return model


def trained(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """A model fitted on labelled documents (``labels``: doc_id, toxic) that aren't held out."""
    table = training_texts(docs, labels.select("doc_id", F.col("toxic").cast("int").alias("label")), rows)
    parts, marks = [], []
    for batch in table.to_batches():
        for rows_ in in_slices([batch], SLICE_BYTES // 4):
            parts.append(features(utf8_texts(rows_["text"]))[:3])
            marks.append(rows_["label"].to_numpy())
    return fit(parts, marks)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """Each document's score, and the sentences that score ``THRESHOLD`` or more themselves.

    Null or empty text has no words and scores next to 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, SLICE_BYTES):
            texts = utf8_texts(batch["text"])
            hashed, sentence, text, ends = features(texts)
            scores = sent.value.sentence_scores(hashed, sentence, len(text))
            joined, found = b"\n".join(texts), [[] for _ in texts]
            for k in np.flatnonzero(scores >= THRESHOLD).tolist():
                begin = int(ends[k - 1]) + 1 if k else 0
                found[text[k]].append(joined[begin:int(ends[k]) + 1].decode(errors="replace").strip())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(noisy_or(scores, text, len(texts))), pa.array(found, pa.list_(pa.string()))],
                ["doc_id", "score", "sentences"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, score double, sentences array<string>").select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "sentences")
