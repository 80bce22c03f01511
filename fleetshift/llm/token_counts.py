"""Exact token counts with a tokenizer compiled to finite-state transducers.

Two deterministic transducers replace the tokenizer:

- The *splitter* reads characters and marks where the tokenizer's split pattern
  starts a new piece.  Its states are few, so what a stretch of text does to all
  of them at once (a state map) is itself one of a few hundred values.  Texts
  are cut into equal chunks; the chunks' state maps are found side by side and
  composed by a parallel prefix scan, which gives every chunk its entry state.
- The *piece transducer* reads the bytes of a piece.  Every transition carries
  the number of tokens by which the count of what has been read changes.  Its
  states are compiled from the merge list when a text first reaches them.
"""

from __future__ import annotations

import json
import unicodedata
from collections import deque
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetshift.llm.batches import id_and_text, map_texts, prepare, texts_of
from fleetshift.llm.byte_bpe import byte_alphabet

# Character classes of the splitter.
LETTER, NUMBER, SPACE, BLANK, OTHER, APOSTROPHE, LETTER_STMD, LETTER_RV, LETTER_E, LETTER_L, END = range(11)
LETTERS = {LETTER, LETTER_STMD, LETTER_RV, LETTER_E, LETTER_L}

# States: at a text's start, in a piece of letters, numbers or other characters,
# after an apostrophe that starts a piece, after such an apostrophe and r/v or l,
# after a whole contraction, and in a blank run (one or more, ending in a space or not).
(START, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AT_APOSTROPHE, AFTER_RV, AFTER_L, CONTRACTED,
 ONE_SPACE, ONE_BLANK, RUN_TO_SPACE, RUN_TO_BLANK) = range(12)

# What a transition marks: a piece starts at this character, at the one before, or both.
HERE, BEFORE = 1, 2


def opening(c: int) -> int:
    """State after a piece's first character."""
    if c in LETTERS:
        return IN_LETTERS
    return {NUMBER: IN_NUMBERS, SPACE: ONE_SPACE, BLANK: ONE_BLANK, OTHER: IN_OTHERS,
            APOSTROPHE: AT_APOSTROPHE, END: START}[c]


def transition(state: int, c: int) -> tuple[int, int]:
    """Next state and marks when the splitter reads a character of class ``c``."""
    blank = c in (SPACE, BLANK)
    if state in (ONE_SPACE, ONE_BLANK, RUN_TO_SPACE, RUN_TO_BLANK):
        if blank:
            return (RUN_TO_SPACE if c == SPACE else RUN_TO_BLANK), 0
        if c == END:  # a run that ends the text is one piece
            return START, HERE
        last_apart = BEFORE if state in (RUN_TO_SPACE, RUN_TO_BLANK) else 0
        if state in (ONE_SPACE, RUN_TO_SPACE):  # the last space joins what follows
            return (IN_OTHERS if c == APOSTROPHE else opening(c)), last_apart
        return opening(c), last_apart | HERE
    if state == IN_LETTERS and c in LETTERS or state == IN_NUMBERS and c == NUMBER:
        return state, 0
    if state in (IN_OTHERS, AT_APOSTROPHE) and c in (OTHER, APOSTROPHE):
        return IN_OTHERS, 0
    if state == AT_APOSTROPHE and c in (LETTER_STMD, LETTER_RV, LETTER_L):
        return {LETTER_STMD: CONTRACTED, LETTER_RV: AFTER_RV, LETTER_L: AFTER_L}[c], 0
    if state in (AFTER_RV, AFTER_L):
        if c == (LETTER_E if state == AFTER_RV else LETTER_L):
            return CONTRACTED, 0
        # No contraction after all: the letter after the apostrophe started a piece.
        return (IN_LETTERS, BEFORE) if c in LETTERS else (opening(c), BEFORE | HERE)
    return opening(c), HERE


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)],
                     np.uint8)
    # The code points with the Unicode property White_Space, besides the space.
    table[[*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
           0x202F, 0x205F, 0x3000]] = BLANK
    table[ord(" ")], table[ord("'")] = SPACE, APOSTROPHE
    for letters, kind in (("stmd", LETTER_STMD), ("rv", LETTER_RV), ("e", LETTER_E), ("l", LETTER_L)):
        table[[ord(x) for x in letters]] = kind
    return table


class Splitter:
    """The compiled splitter with its state maps and their composition table."""

    CHUNK = 1024

    def __init__(self):
        states, classes = RUN_TO_BLANK + 1, END + 1
        table = [[transition(s, c) for c in range(classes)] for s in range(states)]
        self.next = np.array([[t for t, _ in row] for row in table], np.int32)
        self.marks = np.array([[m for _, m in row] for row in table], np.uint8)
        # Every state map that some text causes, found by extending maps one class at a time.
        maps = [tuple(range(states))]
        known = {maps[0]: 0}
        step = []
        for m in maps:
            row = []
            for c in range(classes):
                longer = tuple(int(self.next[s, c]) for s in m)
                if longer not in known:
                    known[longer] = len(maps)
                    maps.append(longer)
                row.append(known[longer])
            step.append(row)
        self.extend = np.array(step, np.int32)
        self.maps = np.array(maps, np.int32)
        self.compose = np.array([[known[tuple(b[s] for s in a)] for b in maps] for a in maps], np.int32)

    def entry_states(self, chunk_maps: np.ndarray) -> np.ndarray:
        """State in which each chunk begins: an exclusive prefix scan over composed maps."""
        scan, reach = chunk_maps.copy(), 1
        while reach < len(scan):
            scan[reach:] = self.compose[scan[:-reach], scan[reach:]]
            reach *= 2
        return np.concatenate([[START], self.maps[scan[:-1], START]])

    def piece_starts(self, classes: np.ndarray) -> np.ndarray:
        """Positions at which pieces (or END characters) start."""
        chunks = -(-len(classes) // self.CHUNK)
        lanes = np.full(chunks * self.CHUNK, END, np.int32)
        lanes[:len(classes)] = classes
        lanes = np.ascontiguousarray(lanes.reshape(chunks, self.CHUNK).T)
        width = self.next.shape[1]
        extend, following, marks = self.extend.ravel(), self.next.ravel(), self.marks.ravel()
        state_map = np.zeros(chunks, np.int32)
        for column in lanes:
            state_map = extend[state_map * width + column]
        state = self.entry_states(state_map)
        marked = np.empty(lanes.shape, np.uint8)
        for k, column in enumerate(lanes):
            at = state * width + column
            marked[k] = marks[at]
            state = following[at]
        marked = marked.T.ravel()[:len(classes)]
        starts = (marked & HERE).astype(bool)
        starts[:-1] |= (marked[1:] & BEFORE).astype(bool)
        return np.flatnonzero(starts)


class PieceTransducer(dict):
    """Token count of a piece; as a mapping it remembers pieces read before.

    A state stands for the bytes read since the piece began.  It knows the last
    token of their encoding.  The encoding of a longer piece ends in the one
    vocabulary token that leaves a shorter, already known encoding before it and
    that the merges do not join with that encoding's last token.
    """

    def __init__(self, tokenizer_json: str, states: int = 400_000, pieces: int = 400_000):
        super().__init__()
        model = json.loads(tokenizer_json)["model"]
        alphabet = byte_alphabet()
        as_bytes = {t: bytes(map(alphabet.__getitem__, t)) for t in model["vocab"]
                    if all(c in alphabet for c in t)}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merge_rank = {(as_bytes[a], as_bytes[b]): k for k, (a, b) in enumerate(pairs)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self.merge_rank}
        self.longest = max(map(len, self.tokens))
        lengths: dict[bytes, set[int]] = {}
        for token in self.tokens:
            lengths.setdefault(token[-2:], set()).add(len(token))
        self.lengths = {end: sorted(of | {1}, reverse=True) for end, of in lengths.items()}  # of tokens by their last two bytes
        self.max_states, self.max_pieces = states, pieces
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}
        self.forget_states()

    def forget_states(self) -> None:
        self.edges: dict[int, int] = {}          # state * 256 + byte -> next state
        self.added: list[int] = [0]              # tokens added by the transition into a state
        self.last: list[bytes] = [b""]           # last token of the encoding

    def side_by_side(self, left: bytes, right: bytes) -> bool:
        """Whether the merges leave these two tokens as they are when adjacent."""
        key = (left, right)
        if (known := self.neighbours.get(key)) is None:
            parts = [bytes([b]) for b in left + right]
            while len(parts) > 1:
                rank, k = min((self.merge_rank.get(pair, 1 << 30), k)
                              for k, pair in enumerate(zip(parts, parts[1:])))
                if rank == 1 << 30:
                    break
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
            if len(self.neighbours) >= self.max_pieces:
                self.neighbours.clear()
            known = self.neighbours[key] = parts == [left, right]
        return known

    def compile(self, read: bytes, path: Sequence[int], counts: Sequence[int]) -> int:
        """Add the state reached after ``read``, the last bytes of a piece.

        ``path`` and ``counts`` are the states and token counts before each of these bytes.
        """
        begins = path[0] == 0  # only then can the first token of ``read`` be the piece's first
        for length in self.lengths.get(read[-2:], (1,)):
            start, token = len(read) - length, read[-length:]
            if start >= 0 and token in self.tokens and ((begins and not start) or self.side_by_side(self.last[path[start]], token)):
                break
        self.added.append(counts[start] + 1 - counts[-1])
        self.last.append(token)
        return len(self.added) - 1

    def __missing__(self, piece: str) -> int:
        """Count a piece's tokens; only its last few states are kept, however long it is."""
        data = piece.encode("utf-8", "surrogatepass")
        state, total, path, counts = 0, 0, deque([0], self.longest), deque([0], self.longest)
        edges = self.edges
        for k, byte in enumerate(data):
            following = edges.get(state * 256 + byte)
            if following is None:
                if len(self.added) >= self.max_states:
                    state = self.forget_all_but(path)
                    edges = self.edges
                following = edges[state * 256 + byte] = self.compile(data[k + 1 - len(path):k + 1], path, counts)
            state = following
            total += self.added[state]
            path.append(state)
            counts.append(total)
        if len(data) <= 64:
            if len(self) >= self.max_pieces:
                self.clear()
            self[piece] = total
        return total

    def forget_all_but(self, path: deque[int]) -> int:
        """Forget all states but those on ``path``, which get new numbers; returns the last one's."""
        begins, kept = path[0] == 0, [self.last[state] for state in path]
        self.forget_states()
        self.last = kept if begins else [b"", *kept]
        self.added = [0] * len(self.last)  # no transition leads to these any more
        path.clear()
        path.extend(range(len(self.last) - len(kept), len(self.last)))
        return path[-1]


class Counter:
    """Counts the tokens of many texts at once."""

    def __init__(self, tokenizer_json: str):
        self.special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self.splitter, self.pieces = Splitter(), PieceTransducer(tokenizer_json)

    def __call__(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; a special token written out in a text counts as one."""
        extra = np.zeros(len(texts), np.int64)
        parts, owner = list(texts), np.arange(len(texts))
        for special in self.special:
            if any(special in t for t in parts):
                split = [t.split(special) for t in parts]
                sizes = np.array([len(x) for x in split])
                np.add.at(extra, owner, sizes - 1)
                parts, owner = [p for x in split for p in x], np.repeat(owner, sizes)
        joined = "\n".join(parts) + "\n"
        ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        classes = character_classes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
        classes[ends] = END
        starts = self.splitter.piece_starts(classes)
        edges = starts.tolist()
        counts = np.fromiter((self.pieces[joined[a:b]] for a, b in zip(edges, edges[1:] + [len(joined)])),
                             np.int64, len(edges))
        counts[classes[starts] == END] = 0
        of = owner[np.searchsorted(ends, starts)]
        return extra + np.bincount(of, counts, len(texts)).astype(np.int64)


@lru_cache(maxsize=1)
def counter(tokenizer_json: str) -> Counter:
    return Counter(tokenizer_json)


def count_tokens(df: DataFrame, tokenizer_json: str, context: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``context`` tokens).

    Null and empty texts have no bytes and no tokens.  Repeated rows are counted
    each; rows with a null key are kept.  An empty table gives no rows.
    """
    spec = prepare(df.sparkSession).broadcast(tokenizer_json)
    rows = (id_and_text(df, id_col, text_col)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text"))

    def work():
        count = counter(spec.value)

        def step(batch: pa.RecordBatch) -> list:
            tokens = count(texts_of(batch))
            return [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens),
                    pa.array(tokens > context)]
        return step

    return map_texts(rows, work, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
