"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One binary classifier per bit weighs the
text's byte trigrams and predicts the bit; decoding picks the language whose word
disagrees least with the predictions, where a bit counts as much as it proved
right for that language in training. A small lead over the next one is flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.frames import held_out, training_texts, utf8_texts

#: Labelled documents that the classifiers are fitted on, at most.
TRAINING_ROWS = 8_000
BUCKETS = 1 << 15
#: Codeword bits where there are too many languages to take every split of them.
RANDOM_BITS = 31
UNDETERMINED = "und"
#: Lead in score below which a prediction is ambiguous.
CLEAR_LEAD = 0.2

#: Letters A-Z in lower case, other ASCII as a space.
FOLDED = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32
                   for c in range(256)], np.uint32)


def codewords(languages: int) -> np.ndarray:
    """A row of bits (1, -1) per language: every split in two, or random ones of many."""
    if languages <= 5:
        splits = np.arange(1, max(2, 2 ** (languages - 1)))
        return np.array([[1 if split >> k & 1 else -1 for split in splits] for k in range(languages)])
    draw = np.random.default_rng(7)
    tries = [draw.choice([-1, 1], (languages, RANDOM_BITS)) for _ in range(200)]
    # The most separate words: the largest smallest distance between two.
    return max(tries, key=lambda code: -(code @ code.T - np.eye(languages) * 2 * RANDOM_BITS).max())


def trigrams(text: bytes) -> np.ndarray:
    chars = FOLDED[np.frombuffer(b" " + text + b" ", np.uint8)]
    mixed = (chars[:-2] << 16 | chars[1:-1] << 8 | chars[2:]) * np.uint32(0x9E3779B1)
    return mixed[chars[1:-1] != 32] >> np.uint32(17)


@dataclass
class Model:
    languages: list[str]
    code: np.ndarray     # languages x bits
    trust: np.ndarray    # languages x bits: the share each bit has in a language's loss
    weights: np.ndarray  # buckets x bits

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For rows of bit margins: the best language's number and all languages' scores."""
        losses = (np.exp(-np.clip(self.code * margins[:, None, :], -8, 8)) * self.trust).sum(2)
        chances = 1 / (1e-9 + losses)
        return losses.argmin(1), chances / chances.sum(1, keepdims=True)


def fit(texts: list[bytes], labels: list[str]) -> Model:
    """Fit one classifier per bit: log ratios of trigram frequencies on its two sides."""
    languages = sorted(set(labels))
    code = codewords(len(languages))
    if not languages:
        return Model([], code, code, np.zeros((BUCKETS, 1), np.float32))
    number = np.array([languages.index(label) for label in labels])
    counts = np.zeros((len(languages), BUCKETS))
    for k, text in zip(number, texts, strict=True):
        counts[k] += np.bincount(trigrams(text), minlength=BUCKETS)
    shares = (counts + 0.1) / (counts + 0.1).sum(1, keepdims=True)
    side = lambda sign: ((code == sign).T @ shares) / np.maximum((code == sign).sum(0), 1)[:, None]
    weights = np.log(np.maximum(side(1), 1e-9) / np.maximum(side(-1), 1e-9)).T.astype(np.float32)
    model = Model(languages, code, np.ones(code.shape), weights)
    right = (np.sign(margins(texts, model)) == code[number])
    trust = np.array([right[number == k].mean(0) for k in range(len(languages))]) + 1e-3
    model.trust = trust / trust.sum(1, keepdims=True)
    return model


def margins(texts: list[bytes], model: Model) -> np.ndarray:
    """Each classifier's mean log ratio, sharpened; 0 for texts without letters."""
    found = np.zeros((len(texts), model.weights.shape[1]))
    for row, text in zip(found, texts, strict=True):
        grams = trigrams(text)
        if len(grams):
            row[:] = 4 * model.weights[grams].sum(0) / len(grams)
    return found


def trained(docs: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """A model fitted on documents with a ``lang`` that aren't held out."""
    table = training_texts(docs, docs.select("doc_id", F.col("lang").alias("label")), rows)
    return fit(utf8_texts(table["text"].combine_chunks()), table["label"].to_pylist())


def predicted(docs: DataFrame, model: Model) -> DataFrame:
    """Each document's language, its score and whether another one is close.

    Null text, text without a letter, and any text where nothing was learned are ``und``, score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            if not known.languages:
                best, leads = np.zeros(batch.num_rows, int), np.zeros((batch.num_rows, 1))
            else:
                best, leads = known.decode(margins(utf8_texts(batch["text"]), known))
            ranked = np.sort(leads, 1)
            lead = ranked[:, -1] - (ranked[:, -2] if leads.shape[1] > 1 else 0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["lettered"], pa.array([(known.languages or [UNDETERMINED])[k] for k in best]),
                 pa.array(ranked[:, -1].astype(float)), pa.array(lead < CLEAR_LEAD)],
                ["doc_id", "lettered", "lang_pred", "score", "ambiguous"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long"), "text", lettered.alias("lettered")).mapInArrow(
        predict, "doc_id long, lettered boolean, lang_pred string, score double, ambiguous boolean").select(
        "doc_id", held_out().alias("held_out"),
        F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"), "ambiguous")
