"""Toxicity of documents and sentences, learned from document labels alone.

A document is a bag of sentences and is toxic if any of them is.  Each sentence
gets a probability from a logistic model of its words; noisy-or combines them,
``1 - product(1 - p)``, and the likelihood of the document labels trains the
word weights.  The sentence scores then locate what is offending.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetshift.llm.batches import id_and_text, labelled_sample, map_texts, prepare, texts_of

MARKS = ".,;:!?\"'()[]*_-"
STOPS = (".", "!", "?")
STEM = 4         # letters of a stem
WINDOW = 40      # words at most in a sentence; longer ones are cut


class Words(dict):
    """What each written word stands for: its word feature, its stem feature, and a sentence's end.

    The three are packed into one number.  The stem is the word's first letters,
    so that inflected forms of an insult share what was learned.
    """

    def __init__(self, features: dict[str, int], limit: int = 500_000):
        super().__init__()
        self.features, self.limit = features, limit

    def __missing__(self, written: str) -> int:
        word = written.strip(MARKS).lower()
        code = ((self.features.get(word, 0) << 31) + (self.features.get(stem(word), 0) << 1)
                + written.endswith(STOPS))
        if len(self) >= self.limit:
            self.clear()
        self[written] = code
        return code


def stem(word: str) -> str:
    return word[:STEM] + "*"


class ToxicityModel:
    """Weights of words and stems (feature 0: too rare to learn) and a bias per sentence."""

    def __init__(self, features: dict[str, int]):
        self.features, self.words = features, Words(features)
        self.weights, self.bias = np.zeros(len(features) + 1), -6.0

    def __getstate__(self) -> dict:
        return self.__dict__ | {"words": Words(self.features)}

    def sentences(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features of all words (two rows), where each sentence starts, and its text's place.

        Every text has at least one sentence: one without words gets feature 0.
        """
        split = [t.split() or [""] for t in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        codes = np.fromiter((self.words[w] for words in split for w in words), np.int64, sizes.sum())
        first = np.zeros(len(codes), bool)
        first[1:] = codes[:-1] & 1
        first[np.cumsum(sizes) - sizes] = True
        place = np.arange(len(codes))
        first |= (place - np.maximum.accumulate(np.where(first, place, 0))) % WINDOW == 0
        starts = np.flatnonzero(first)
        features = np.stack([codes >> 31, (codes >> 1) & ((1 << 30) - 1)])
        return features, starts, np.repeat(np.arange(len(texts)), sizes)[starts]

    def evidence(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Logit of each sentence."""
        words = self.weights[features[0]] + self.weights[features[1]]
        return np.add.reduceat(words, starts) + self.bias if len(starts) else np.zeros(0)

    def learn(self, texts: list[str], toxic: np.ndarray, weight: np.ndarray, steps: int = 200,
              rate: float = 0.1, sparsity: float = 1e-4) -> None:
        """Maximise the likelihood of the document labels (Adam on the whole sample).

        ``sparsity`` is an L1 penalty: words that are no evidence keep no weight.
        """
        features, starts, of = self.sentences(texts)
        sentence = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, features.shape[1])))
        used, sentence = features.ravel(), np.tile(sentence, 2)
        used, sentence = used[used > 0], sentence[used > 0]
        weight = weight / weight.sum()
        mean, square = np.zeros(len(self.weights) + 1), np.zeros(len(self.weights) + 1)
        for step in range(1, steps + 1):
            logit = self.evidence(features, starts)
            hazard = np.logaddexp(0, logit)              # -log(1 - p)
            total = np.bincount(of, hazard, len(texts))
            slope = weight * np.where(toxic == 1, -1 / np.expm1(np.clip(total, 1e-9, 500)), 1.0)
            by_sentence = slope[of] * np.exp(logit - hazard)
            gradient = np.append(np.bincount(used, by_sentence[sentence], len(self.weights))
                                 + sparsity * np.sign(self.weights), by_sentence.sum())
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.99 * square + 0.01 * gradient ** 2
            move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
            self.weights -= move[:-1]
            self.bias -= move[-1]
            self.weights[0] = 0.0
        self.weights[np.abs(self.weights) < 0.3] = 0.0

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        features, starts, of = self.sentences(texts)
        hazard = np.logaddexp(0, self.evidence(features, starts))
        return -np.expm1(-np.bincount(of, hazard, len(texts)))

    def offending(self, text: str, threshold: float = 0.5) -> list[str]:
        """The sentences of a text whose own probability reaches ``threshold``."""
        features, starts, _ = self.sentences([text])
        words = text.split()
        ends = np.append(starts[1:], len(words))
        toxic = self.evidence(features, starts) >= np.log(threshold / (1 - threshold))
        return [" ".join(words[a:b]) for a, b, bad in zip(starts, ends, toxic) if bad]


def train_toxicity_model(labelled: DataFrame, texts: DataFrame, per_label: int = 2000,
                         least_documents: int = 8) -> ToxicityModel:
    """Learn from at most ``per_label`` documents of either label.

    ``labelled`` holds ``doc_id`` and ``label`` (1 toxic, 0 not; null rows are
    left out).  The sample is bounded, so it is fitted on the driver; documents
    are weighted so that the sample stands for all labelled ones.
    """
    totals = {r["label"]: r["count"] for r in
              labelled.where("label in (0, 1)").groupBy("label").count().collect()}
    sample = labelled_sample(labelled.where("label in (0, 1)"), texts, per_label).toPandas()
    sample = sample.sort_values(["doc_id", "label"])
    written = sample["text"].fillna("").tolist()
    documents: Counter = Counter()
    for text in written:
        words = {w.strip(MARKS).lower() for w in set(text.split())} - {""}
        documents.update(words | {stem(w) for w in words})
    common = sorted(w for w, n in documents.items() if n >= least_documents)
    model = ToxicityModel({w: k + 1 for k, w in enumerate(common)})
    if written:
        toxic = sample["label"].to_numpy()
        share = {k: totals[k] / n for k, n in sample["label"].value_counts().items()}
        model.learn(written, toxic, np.array([share[k] for k in toxic]))
    return model


def score_toxicity(df: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score``, ``predicted`` (score of at least 0.5) and the ``offending`` sentences.

    Null and empty texts are scored as one sentence without words.  Repeated
    rows and rows with a null key each give a row; an empty table gives none.
    """
    shared = prepare(df.sparkSession).broadcast(model)

    def work():
        model = shared.value

        def step(batch: pa.RecordBatch) -> list:
            texts = texts_of(batch)
            scores = model.scores(texts)
            return [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype("int32")),
                    [model.offending(t) if s >= 0.5 else [] for t, s in zip(texts, scores)]]
        return step

    return map_texts(id_and_text(df, id_col, text_col), work,
                     "doc_id long, score double, predicted int, offending array<string>")
