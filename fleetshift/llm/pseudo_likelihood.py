"""Masked pseudo-likelihood of documents under a small window network.

The network hides one word and predicts it from the two words on either side.
Its inputs and outputs are word classes: words hashed to one of 4,096 numbers.
A class is predicted digit by digit, to the base 16 and given the digits before,
which gives a proper distribution over all classes from three small softmaxes.
Within its class, a word has its share of the class's uses in the corpus; all
words that the corpus lacks count together as one more use.  A document's score
is the sum of the log probabilities of its words.

Words are counted over the whole corpus, and the counts stay a distributed
table.  Tasks look up common words in a bounded copy; the others are joined.

Training covers the whole corpus.  A start model is fitted on the driver to a
bounded sample.  From it, every task trains on all documents it reads, masking
a quarter of their words at a time until each was predicted once.  The tasks'
parameters are averaged block by block in a shuffle, weighted by words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetshift import session
from fleetshift.llm.batches import ROWS, id_and_text, map_texts, prepare, stored, texts_of

BASE, DIGITS = 16, 3
CLASSES = BASE ** DIGITS
CONTEXT = (-2, -1, 1, 2)
EMBEDDING, HIDDEN = 8, 24
EDGE = CLASSES                    # stands for what lies beyond a text's ends
STEP_WORDS = 4096
MASKED = 4                        # in training, one word in so many is masked at a time


COMMON = 1 << 20                  # a word is common if at least one use in so many is its own


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes that stand for the words of all texts, and the number of words of each text."""
    split = [t.split() for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(split)), np.uint64, sizes.sum()), sizes


def windows(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word classes and the classes around each."""
    words = (hashes % np.uint64(CLASSES)).astype(np.int32)
    gap = max(CONTEXT)
    padded = np.full(len(words) + gap * (len(sizes) + 1), EDGE, np.int32)
    at = np.arange(len(words)) + gap * (1 + np.repeat(np.arange(len(sizes)), sizes))
    padded[at] = words
    return words, np.stack([padded[at + k] for k in CONTEXT], 1)


class WindowNetwork:
    """Embeddings of the context, one hidden layer, and a softmax for each digit of a class."""

    # Which inputs of the last layer each digit may see: the hidden layer with a
    # constant, and the digits before it.
    SEEN = np.zeros((HIDDEN + 1 + BASE * (DIGITS - 1), BASE * DIGITS), np.float32)
    SEEN[:HIDDEN + 1] = 1
    for digit in range(1, DIGITS):
        SEEN[HIDDEN + 1 + BASE * (digit - 1):HIDDEN + 1 + BASE * digit, BASE * digit:] = 1

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        inputs = EMBEDDING * len(CONTEXT)
        self.weights = {
            "embedding": (0.3 * random.standard_normal((CLASSES + 1, EMBEDDING))).astype(np.float32),
            "hidden": (random.standard_normal((inputs, HIDDEN)) / np.sqrt(inputs)).astype(np.float32),
            "digits": np.zeros_like(self.SEEN),
        }

    def predict(self, words: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, ...]:
        """Inputs and hidden layer, inputs of the last layer, scores of all digits, and places of the true ones."""
        inputs = self.weights["embedding"][around].reshape(len(words), -1)
        hidden = np.tanh(inputs @ self.weights["hidden"])
        rows = np.arange(len(words))
        digits = [words // BASE ** k % BASE for k in reversed(range(DIGITS))]
        last = np.zeros((len(words), len(self.SEEN)), np.float32)
        last[:, :HIDDEN], last[:, HIDDEN] = hidden, 1
        for k, digit in enumerate(digits[:-1]):
            last[rows, HIDDEN + 1 + BASE * k + digit] = 1
        scores = np.minimum(last @ self.weights["digits"], 60)
        return inputs, hidden, last, scores, np.stack([BASE * k + d for k, d in enumerate(digits)], 1)

    def log_probabilities(self, words: np.ndarray, around: np.ndarray) -> np.ndarray:
        """Log probability of each word given the words around it."""
        out = np.empty(len(words))
        for at in range(0, len(words), STEP_WORDS):
            *_, scores, true = self.predict(words[at:at + STEP_WORDS], around[at:at + STEP_WORDS])
            chosen = np.take_along_axis(scores, true, 1).sum(1)
            totals = np.exp(scores).reshape(-1, DIGITS, BASE).sum(2)
            out[at:at + len(true)] = chosen - np.log(totals).sum(1)
        return out

    def learn(self, words: np.ndarray, around: np.ndarray, rate: float = 0.05) -> None:
        """One pass over the words in small steps (Adagrad)."""
        if not hasattr(self, "squares"):
            self.squares = {k: np.full_like(v, 1e-3) for k, v in self.weights.items()}
        for at in range(0, len(words), STEP_WORDS):
            near = around[at:at + STEP_WORDS]
            inputs, hidden, last, scores, true = self.predict(words[at:at + STEP_WORDS], near)
            error = np.exp(scores).reshape(-1, DIGITS, BASE)
            error /= error.sum(2, keepdims=True)
            error = error.reshape(len(true), -1)
            error[np.arange(len(true))[:, None], true] -= 1
            back = (error @ self.weights["digits"][:HIDDEN].T) * (1 - hidden ** 2)
            into = np.ascontiguousarray((back @ self.weights["hidden"].T).reshape(-1, EMBEDDING).T)
            flat = near.ravel()
            gradients = {
                "digits": (last.T @ error) * self.SEEN, "hidden": inputs.T @ back,
                "embedding": np.stack([np.bincount(flat, column, CLASSES + 1) for column in into], 1).astype(np.float32),
            }
            for name, gradient in gradients.items():
                gradient /= STEP_WORDS
                self.squares[name] += gradient ** 2
                self.weights[name] -= rate * gradient / np.sqrt(self.squares[name])

    def __getstate__(self) -> dict:
        return {"weights": self.weights}


def start_network(texts: DataFrame, documents: int = 500) -> WindowNetwork:
    """A network fitted to at most ``documents`` documents, chosen by a hash of their key."""
    picked = texts.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    sample = texts.join(F.broadcast(picked), "doc_id").orderBy("doc_id", "text").select("text").toPandas()
    network = WindowNetwork()
    network.learn(*windows(*hashed_words(sample["text"].fillna("").tolist())))
    return network


def train_network(texts: DataFrame) -> WindowNetwork:
    """Train on every document and average what the tasks have learned."""
    spark = texts.sparkSession
    shared = prepare(spark).broadcast(start_network(texts))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, total = WindowNetwork(), 0
        network.weights = {k: v.copy() for k, v in shared.value.weights.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                words, around = windows(*hashed_words(texts_of(batch.slice(at, ROWS))))
                for first in range(MASKED):
                    network.learn(words[first::MASKED], around[first::MASKED])
                total += len(words)
        if total:
            for name, values in network.weights.items():
                rows = np.atleast_2d(values)
                for block in range(0, len(rows), 256):
                    yield pa.RecordBatch.from_pydict({
                        "name": [name], "block": pa.array([block], pa.int32()), "words": [total],
                        "weights": [rows[block:block + 256].tobytes()]})

    def average(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weighted, key = 0, 0.0, None
        for part in parts:
            for row in part.to_pylist():
                key = (row["name"], row["block"])
                total += row["words"]
                weighted = weighted + row["words"] * np.frombuffer(row["weights"], np.float32).astype(np.float64)
        yield pa.RecordBatch.from_pydict({
            "name": [key[0]], "block": pa.array([key[1]], pa.int32()), "words": [total],
            "weights": [(weighted / total).astype(np.float32).tobytes()]})

    schema = "name string, block int, words long, weights binary"
    blocks = texts.mapInArrow(train, schema).groupBy("name", "block").applyInArrow(average, schema)
    network = shared.value
    learned: dict[str, list] = {}
    for row in sorted(blocks.collect(), key=lambda r: (r["name"], r["block"])):  # one network's size
        learned.setdefault(row["name"], []).append(np.frombuffer(row["weights"], np.float32))
    for name, parts in learned.items():
        network.weights[name] = np.concatenate(parts).reshape(network.weights[name].shape)
    return network


class WordShares(NamedTuple):
    """Uses of the corpus's words, for the chance of a word within its class."""

    uses: DataFrame         # every word (its hash) and its uses
    totals: np.ndarray      # uses of each class, with one more for words that the corpus lacks
    common: np.ndarray      # sorted hashes of the common words, closed by the largest number
    common_uses: np.ndarray


def count_words(texts: DataFrame) -> WordShares:
    """Count every word of the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                words, uses = np.unique(hashed_words(texts_of(batch.slice(at, ROWS)))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(uses)], ["word", "uses"])

    spark = texts.sparkSession
    prepare(spark)
    uses = stored(texts.select("text").mapInArrow(count, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses")),
                  session.work_path(spark, "word_uses"))
    totals = np.ones(CLASSES)
    for row in uses.groupBy(F.pmod("word", F.lit(CLASSES)).alias("class")).agg(F.sum("uses").alias("uses")).collect():
        totals[row["class"]] += row["uses"]
    # At most COMMON words can have so large a share.
    common = uses.where(F.col("uses") >= (totals.sum() - CLASSES) / COMMON).toPandas()
    hashes = np.append(common["word"].to_numpy(np.int64).view(np.uint64), np.uint64(2 ** 64 - 1))
    order = np.argsort(hashes, kind="stable")
    return WordShares(uses, totals, hashes[order], np.append(common["uses"].to_numpy(np.int64), 1)[order])


class CorpusModel(NamedTuple):
    network: WindowNetwork
    shares: WordShares


def train_model(texts: DataFrame) -> CorpusModel:
    """Learn from all of ``texts``, which has the columns ``doc_id`` and ``text``."""
    return CorpusModel(train_network(texts), count_words(texts))


def score_documents(df: DataFrame, model: CorpusModel | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (summed) and ``per_word`` (its mean).

    Without a ``model``, one is trained on the documents themselves.  Null and
    blank texts have no words, a sum of 0 and a null mean.  Repeated rows and
    rows with a null key each give a row; an empty table gives none.
    """
    spark = df.sparkSession
    texts = id_and_text(df, id_col, text_col)
    network, shares = model or train_model(texts)
    shared = prepare(spark).broadcast((network, np.log(shares.totals), shares.common, np.log(shares.common_uses)))

    def work():
        network, totals, common, common_uses = shared.value

        def step(batch: pa.RecordBatch) -> list:
            hashes, sizes = hashed_words(texts_of(batch))
            words, around = windows(hashes, sizes)
            at = np.searchsorted(common, hashes)
            rare = common[at] != hashes
            logs = network.log_probabilities(words, around) - totals[words] + np.where(rare, 0, common_uses[at])
            text = np.repeat(np.arange(len(sizes)), sizes)
            ends = np.cumsum(np.bincount(text[rare], minlength=len(sizes)))
            return [batch.column("row"), batch.column("doc_id"), pa.array(sizes), pa.array(np.bincount(text, logs, len(sizes))),
                    pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), hashes[rare].view(np.int64))]
        return step

    # Stored, so that the row numbers stay as they are.
    scored = stored(map_texts(texts.withColumn("row", F.monotonically_increasing_id()), work,
                              "row long, doc_id long, n_words long, common double, rare array<long>"),
                    session.work_path(spark, "likelihood"))
    # A word used once or never adds log 1.
    rare = (scored.select("row", F.explode("rare").alias("word")).join(shares.uses.where("uses > 1"), "word")
            .groupBy("row").agg(F.sum(F.log("uses")).alias("rare")))
    return (scored.drop("rare").join(rare, "row", "left")
            .withColumn("log_likelihood", F.col("common") + F.coalesce("rare", F.lit(0.0)))
            .select("doc_id", "n_words", "log_likelihood",
                    F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).alias("per_word")))
