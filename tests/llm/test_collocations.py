"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from fleetshift.llm import collocations
from fleetshift.llm.batches import stored
from fleetshift.llm.collocations import pair_counts


def plain_collocations(docs: list[tuple], least: int, top: int) -> list[tuple]:
    counts = defaultdict(Counter)
    for lang, text in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        n = sum(a for p, a in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in frequent.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        rows += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(rows)


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    rng = random.Random(1)
    words = ["the", "The", "of", "new", "york", "city", "état", "x" * 300, "日本", "a b", "it's"]
    docs = [(rng.choice(["en", "en", "fr", None]), "".join(
        rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ",", "\r\n"])
        for _ in range(rng.choice([0, 1, 5, 200])))) for _ in range(300)]
    docs += [("en", "New York City hall " * 60), (None, None), ("de", None), ("en", ""), ("fr", "...!?"), ("es", "uno")]
    table = spark.createDataFrame([(*d, 0, "x") for d in docs], "lang string, text string, id int, word string")
    found = sorted(map(tuple, collocations.collocations(table, least=5, top=40).collect()))
    assert found == plain_collocations(docs, 5, 40)
    assert len({r[0] for r in found}) == 3


def test_counts_are_stored_once_for_all_blocks(spark, monkeypatch):
    rng = random.Random(3)
    docs = [("en", " ".join(rng.choice("abcdefgh") for _ in range(300))) for _ in range(64)]
    sizes = []

    def counted(df, path):
        table = stored(df, path)
        sizes[-1][path.rsplit("/", 1)[1]] = table.count()
        return table

    monkeypatch.setattr(collocations, "stored", counted)
    for tasks in (1, 8):
        sizes.append({})
        table = spark.createDataFrame(docs, "lang string, text string").repartition(tasks).coalesce(tasks)
        assert collocations.collocations(table, least=5).count()
    one, eight = ({k: n for k, n in s.items() if k != "blocks"} for s in sizes)
    assert sizes[0]["blocks"] < sizes[1]["blocks"] and one == eight


def test_runs_of_very_frequent_words_are_shared_by_several_tasks(spark, monkeypatch):
    rng = random.Random(4)
    docs = [("en", " ".join(rng.choice(["of", "of", "the", *"abcdefghij"]) for _ in range(200))) for _ in range(40)]
    monkeypatch.setattr(collocations, "PART_RUNS", 300)
    found = collocations.collocations(spark.createDataFrame(docs, "lang string, text string"), least=5, top=5000)
    assert sorted(map(tuple, found.collect())) == plain_collocations(docs, 5, 5000)


def test_no_documents_give_no_phrases(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(empty).collect() == []


def test_dense_tiles_and_sorted_pairs_give_the_same_counts():
    rng = np.random.default_rng(2)
    left, right = (np.minimum(rng.zipf(1.3, 400_000), 9000) - 1 for _ in range(2))
    pairs, counts = pair_counts(left * 9000 + right, 9000)
    order = np.argsort(pairs)
    expected = np.unique(left * 9000 + right, return_counts=True)
    assert (pairs[order] == expected[0]).all() and (counts[order] == expected[1]).all()
