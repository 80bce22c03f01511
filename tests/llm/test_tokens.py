"""Token counts, encoding and training order against the tokenizers library."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetshift.llm import bpe_codec, token_counts, training_order

LETTERS = list("aabcdelrvstmLZé漢0123 ½٣ \n\t\r\xa0 \x1c'''.,!?-_😀")


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Random texts, made up for the test, that mix everything the split pattern tells apart."""
    draw = random.Random(5)
    mixed = ["".join(draw.choice(LETTERS) for _ in range(draw.choice([3, 40, 2500]))) for _ in range(600)]
    return [*mixed, "", " ", "it's we'll 'r 'l", "a" * 5000, " " * 3000, "ab cd\n" * 2000,
            "<|endoftext|>", "one <|endoftext|> two<|endoftext|>", mixed[2], mixed[2]]


@pytest.fixture(scope="module")
def expected(texts, tokenizer_json) -> list[list[int]]:
    return [e.ids for e in Tokenizer.from_str(tokenizer_json).encode_batch(texts, add_special_tokens=False)]


def test_counts_equal_the_library(docs, texts, expected, tokenizer_json):
    rows = token_counts.count_tokens(docs([*enumerate(texts), (None, None)]), tokenizer_json, context=30).collect()
    found = {r["doc_id"]: r for r in rows}
    assert [found[i]["n_tokens"] for i in range(len(texts))] == [len(e) for e in expected]
    assert all(found[i]["n_bytes"] == len(t.encode()) for i, t in enumerate(texts))
    assert all(r["over_limit"] == (r["n_tokens"] > 30) for r in rows)
    assert (found[None]["n_bytes"], found[None]["n_tokens"]) == (0, 0)


def test_chunks_give_the_same_state_as_one_pass():
    """Entry states from the prefix scan equal those of a plain walk."""
    splitter = token_counts.Splitter()
    classes = np.random.default_rng(3).integers(0, token_counts.END + 1, 5 * splitter.CHUNK)
    state, maps, entries = token_counts.START, [], []
    for at in range(0, len(classes), splitter.CHUNK):
        entries.append(state)
        whole = 0
        for c in classes[at:at + splitter.CHUNK]:
            state, whole = splitter.next[state, c], splitter.extend[whole, c]
        maps.append(whole)
    assert splitter.entry_states(np.array(maps)).tolist() == entries


def test_encoding_equals_the_library_and_decodes_back(docs, texts, expected, tokenizer_json):
    library = Tokenizer.from_str(tokenizer_json)
    rows = {r["doc_id"]: r for r in
            bpe_codec.encode_and_decode(docs([*enumerate(texts), (-1, None)]), tokenizer_json).collect()}
    for i, ids in enumerate(expected):
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == ids
        assert rows[i]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert (bytes(rows[-1]["ids"]), rows[-1]["decoded"]) == (b"", "")


def test_digests(docs, tokenizer_json):
    row = bpe_codec.encoding_digests(docs([(1, None)]), tokenizer_json).first()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(row) == (1, 0, empty, empty)


def test_slots_are_a_permutation_with_an_inverse():
    for total in (1, 2, 3, 1000, 65537):
        slots = training_order.feistel_slots(np.arange(total), total, key=9)
        assert sorted(slots.tolist()) == list(range(total))
        assert (training_order.feistel_slots(slots, total, key=9, inverse=True) == np.arange(total)).all()


def test_shards_hold_every_document_and_can_be_resumed(spark, docs, texts, tokenizer_json, tmp_path):
    rows = docs([*enumerate(texts), (None, None)]).repartition(5)
    shards = training_order.training_shards(rows, tokenizer_json, length=64, per_shard=100)
    folder = f"file://{tmp_path}/shards"
    files = training_order.write_shards(shards, folder).collect()
    total = sum(f["sequences"] for f in files)
    stored = list(training_order.read_slots(folder, 0, total + 5, length=64, per_shard=100))
    assert len(stored) == total and {len(s) for s in stored} == {64}
    resumed = next(training_order.read_slots(folder, 150, 1, length=64, per_shard=100))
    assert (resumed == stored[150]).all()

    stream = np.concatenate([stored[s] for s in training_order.feistel_slots(np.arange(total), total, 2024)])
    library = Tokenizer.from_str(tokenizer_json)
    end = library.token_to_id("<|endoftext|>")
    parts = np.split(stream, np.flatnonzero(stream == end))
    decoded = sorted(filter(None, (library.decode([t for t in p.tolist() if t != end]) for p in parts)))
    assert decoded == sorted(filter(None, texts))


def test_empty_tables(docs, tokenizer_json):
    none = docs([])
    assert token_counts.count_tokens(none, tokenizer_json).count() == 0
    assert bpe_codec.encode_and_decode(none, tokenizer_json).count() == 0
    assert training_order.training_shards(none, tokenizer_json).count() == 0


def test_long_words_are_counted_with_few_states(tokenizer_json):
    """Forgetting states within a word changes no count."""
    library, draw = Tokenizer.from_str(tokenizer_json), random.Random(7)
    words = ["".join(draw.choices(["the", "ation", "e", "q", "ing", "é", "漢"], k=n)) for n in (1, 3, 40, 400, 20_000)]
    for states in (40, 5000, 400_000):
        pieces = token_counts.PieceTransducer(tokenizer_json, states=states)
        assert [pieces[w] for w in words] == [len(library.encode(w, add_special_tokens=False).ids) for w in words]
        assert len(pieces.added) <= states + pieces.longest
