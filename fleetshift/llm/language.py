"""Language identification by unigram pieces, summed over all segmentations.

Each language has its own probabilities for the pieces of a fixed public
vocabulary.  A word can be cut into pieces in many ways; its probability in a
language is the sum over all of them, found by a forward pass over the word.
A text's language is the one in which its words are likeliest.

The probabilities are learned by expectation maximisation on the word counts
of a bounded sample: forward and backward passes give every piece's expected
uses, summed over segmentations.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetshift.llm.batches import ROWS, id_and_text, labelled_sample, map_texts, prepare, texts_of

UNDETERMINED = "und"
LONGEST_PIECE = 8
WIDTH = 24            # a longer word counts as several of this length
STRAY = 1e-7          # probability of a letter that is no piece of a language
PRIME = np.uint64(0x100000001B3)


def letters_of(word: str) -> str:
    return "".join(filter(str.isalpha, word))


def letter_pieces(sentencepiece_model: bytes) -> list[str]:
    """The vocabulary's pieces that consist of letters, in lower case."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model)
    plain = {model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in plain if p.isalpha() and len(p) <= LONGEST_PIECE)


class Segmentations:
    """Pieces that lie at each place of many words, for forward and backward passes."""

    def __init__(self, pieces: list[str]):
        hashes = np.array([self.hash_of(p) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.piece = hashes[order], order

    @staticmethod
    def hash_of(piece: str) -> int:
        h = 0
        for c in piece:
            h = (h * int(PRIME) + ord(c) + 1) % (1 << 64)
        return h

    def find(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Word lengths, and ``found[l - 1, i, w]``: the piece of length l at place i of word w, or -1."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = int(lengths.max(initial=1))
        padded = "".join(w.ljust(width, "\0") for w in words).encode("utf-32-le", "surrogatepass")
        letters = np.ascontiguousarray(np.frombuffer(padded, np.uint32).reshape(len(words), width).T).astype(np.uint64)
        found = np.full((LONGEST_PIECE, width, len(words)), -1, np.int32)
        h = np.zeros_like(letters)
        for length in range(1, min(LONGEST_PIECE, width) + 1):
            places = width - length + 1
            h = h[:places] * PRIME + letters[length - 1:] + np.uint64(1)
            at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
            inside = np.arange(places)[:, None] + length <= lengths
            found[length - 1, :places] = np.where(inside & (self.hashes[at] == h), self.piece[at], -1)
        return lengths, found


class LanguageModel:
    """Piece probabilities of each language and the words scored so far."""

    def __init__(self, languages: list[str], pieces: list[str], cached_words: int = 400_000):
        self.languages, self.table = languages, Segmentations(pieces)
        self.chance = np.full((len(pieces) + 2, len(languages)), 1 / max(1, len(pieces)))
        self.limit = cached_words
        self.letters: set[str] = set()  # those of the texts it learned from
        self.close()

    def close(self) -> None:
        """Set the two rows after the pieces: a stray letter, and what is no piece (-1)."""
        self.chance[-2:] = [[STRAY], [0.0]]

    def forward(self, lengths: np.ndarray, found: np.ndarray) -> np.ndarray:
        """``alpha[i, w]``: for each language, the chance of the first i letters of word w."""
        places, n = found.shape[1:]
        alpha = np.zeros((places + 1, n, len(self.languages)))
        alpha[0] = 1
        for end in range(1, places + 1):
            for length in range(1, min(LONGEST_PIECE, end) + 1):
                alpha[end] += alpha[end - length] * self.chance[found[length - 1, end - length]]
        return alpha

    def find(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lengths, found = self.table.find(words)
        # A letter that is no piece can still be passed, at a small fixed chance.
        inside = np.arange(found.shape[1])[:, None] < lengths
        found[0][(found[0] < 0) & inside] = len(self.chance) - 2
        return lengths, found

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        lengths, found = self.find(words)
        return np.log(self.forward(lengths, found)[lengths, np.arange(len(words))])

    def learn(self, words: list[str], counts: np.ndarray, rounds: int = 4) -> None:
        """Expectation maximisation from the count of each word in each language."""
        for _ in range(rounds):
            uses = np.zeros_like(self.chance)
            for at in range(0, len(words), 20_000):
                part, weight = words[at:at + 20_000], counts[at:at + 20_000]
                lengths, found = self.find(part)
                alpha = self.forward(lengths, found)
                beta = np.zeros_like(alpha)
                beta[lengths, np.arange(len(part))] = 1
                share = weight / alpha[lengths, np.arange(len(part))]
                for start in range(found.shape[1] - 1, -1, -1):
                    for length in range(1, min(LONGEST_PIECE, found.shape[1] - start) + 1):
                        piece = found[length - 1, start]
                        onward = self.chance[piece] * beta[start + length]
                        beta[start] += onward
                        known = np.flatnonzero((piece >= 0) & (piece < len(uses) - 2))
                        expected = alpha[start][known] * onward[known] * share[known]
                        for k in range(len(self.languages)):
                            uses[:, k] += np.bincount(piece[known], expected[:, k], len(uses))
            uses += 0.01
            self.chance = uses / uses[:-2].sum(0)
            self.close()

    def scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Summed log probabilities of each text per language, and how many letters it has and doesn't know."""
        if not hasattr(self, "known"):
            self.forget()
        split = [t.lower().split() for t in texts]
        fresh = {w for words in split for w in words} - self.known.keys()
        if len(self.known) + len(fresh) > self.limit:
            self.forget()
            fresh = {w for words in split for w in words}
        fresh = list(fresh)
        for at in range(0, len(fresh), 20_000):
            self.add(fresh[at:at + 20_000])
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        rows = np.fromiter((self.known[w] for words in split for w in words), np.int64, sizes.sum())
        table = np.concatenate(self.values)
        self.values = [table]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        sums = np.concatenate([np.zeros((1, table.shape[1])), np.cumsum(table[rows], 0)])
        total = sums[ends[1:]] - sums[ends[:-1]]
        return total[:, :-2], total[:, -2].round(), total[:, -1].round()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.values = [np.zeros((0, len(self.languages) + 2))]

    def add(self, words: list[str]) -> None:
        """Score new words; the last columns count their letters and the unknown ones."""
        plain = [letters_of(w) for w in words]
        blocks = [(k, p[i:i + WIDTH]) for k, p in enumerate(plain) for i in range(0, len(p), WIDTH)]
        rows = np.zeros((len(words), len(self.languages) + 2))
        rows[:, -2] = [len(p) for p in plain]
        rows[:, -1] = [0 if self.letters.issuperset(p) else sum(c not in self.letters for c in p) for p in plain]
        for at in range(0, len(blocks), 20_000):
            part = blocks[at:at + 20_000]
            np.add.at(rows[:, :-2], [k for k, _ in part], self.word_scores([b for _, b in part]))
        start = len(self.known)
        self.known.update(zip(words, range(start, start + len(words))))
        self.values.append(rows)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("known", "values")}


def train_language_model(labelled: DataFrame, texts: DataFrame, pieces: list[str],
                         per_language: int = 1000) -> LanguageModel:
    """Learn from at most ``per_language`` texts of each language in ``labelled``.

    ``labelled`` holds ``doc_id`` and ``label`` (the language; null rows are
    left out).  The sample is bounded, so it is fitted on the driver.
    """
    sample = labelled_sample(labelled, texts, per_language).select("label", "text").toPandas()
    languages = sorted(sample["label"].unique())
    counts: list[Counter] = [Counter() for _ in languages]
    for label, text in zip(sample["label"], sample["text"]):
        counts[languages.index(label)].update((text or "").lower().split())
    seen: dict[str, np.ndarray] = {}
    for k, counter in enumerate(counts):
        total = counter.total() or 1
        for word, n in counter.items():
            for at in range(0, len(plain := letters_of(word)), WIDTH):
                seen.setdefault(plain[at:at + WIDTH], np.zeros(len(languages)))[k] += n / total
    model = LanguageModel(languages, pieces)
    model.letters = set().union(*seen)
    if seen:
        model.learn(list(seen), np.stack(list(seen.values())))
    return model


def identify_language(df: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the language's share of the probability.

    Texts that are null or have no letter get ``und`` and a score of 1, as does
    everything (with score 0) when the model has learned no language.  Repeated
    rows and rows with a null key each give a row; an empty table gives none.
    """
    shared = prepare(df.sparkSession).broadcast(model)

    def work():
        model = shared.value

        def step(batch: pa.RecordBatch) -> list:
            texts = texts_of(batch)
            if not model.languages:
                return [batch.column("doc_id"), [UNDETERMINED] * len(texts), [0.0] * len(texts)]
            logs, letters, _ = model.scores(texts)
            lettered = letters > 0
            best = logs.argmax(1)
            share = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
            return [batch.column("doc_id"),
                    [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, lettered)],
                    pa.array(np.where(lettered, share, 1.0))]
        return step

    return map_texts(id_and_text(df, id_col, text_col), work, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                    lang_col: str = "lang") -> DataFrame:
    """The documents whose language can be told, with missing languages filled in.

    Undetermined texts (null or without a letter) go, and so do those most of
    whose letters occur in no language that was learned.  Every other text has a
    likeliest language and stays, also a short one that fits several.  A null
    in ``lang_col``, if there is such a column, becomes the predicted language;
    a model without languages fills in nothing.
    """
    shared = prepare(docs.sparkSession).broadcast(model)

    def run(batches):
        model = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                texts = [t or "" for t in part.column(text_col).to_pylist()]
                if model.languages:
                    logs, letters, unknown = model.scores(texts)
                    keep = (letters > 0) & (2 * unknown <= letters)
                    if lang_col in part.schema.names:
                        known = part.column(lang_col).to_pylist()
                        filled = [model.languages[k] if was is None else was for k, was in zip(logs.argmax(1), known)]
                        place = part.schema.get_field_index(lang_col)
                        part = part.set_column(place, part.schema.field(place), pa.array(filled, part.schema.types[place]))
                else:
                    keep = np.array([any(map(str.isalpha, t)) for t in texts], bool)
                yield part.filter(pa.array(keep))

    return docs.mapInArrow(run, docs.schema)
