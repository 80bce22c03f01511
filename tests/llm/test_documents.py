"""Document operators against brute force and on held-out rows."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetshift.llm import (decontamination, jobs, language, near_duplicates, personal_data,
                            pseudo_likelihood, toxicity)
from fleetshift.llm.batches import id_and_text


def prose(draw: random.Random, words: int) -> list[str]:
    return ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 6))) for _ in range(words)]


# ---------------------------------------------------------------- near duplicates

def shingles(text: str | None, words: int) -> set:
    parts = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "")) if w]
    parts = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in parts]
    if not parts:
        return set()
    return {tuple(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))}


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_components_equal_all_pairs(docs, words, percent):
    draw = random.Random(words)
    rows = [None, "", " \t", "one", "ONE", "one two", "One  two"]
    for _ in range(25):  # copies with a few words changed, around and below the limit
        base = prose(draw, draw.choice([4, 30, 150, 700]))
        for _ in range(draw.choice([1, 3, 8])):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 30))):
                copy[draw.randrange(len(copy))] = "changed" + str(draw.random())
            rows.append(" ".join(copy))
    sets = [shingles(t, words) for t in rows]
    root = list(range(len(rows)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    table = docs([*enumerate(rows), (None, rows[-1])])
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(table, words, percent).collect()}
    for i, s in enumerate(sets):
        assert (found[i]["n_shingles"], found[i]["component_id"]) == (len(s), find(i))
        assert found[i]["kept"] == (find(i) == i)
    assert found[None]["component_id"] is None and found[None]["kept"]


def test_one_document_of_each_group_stays(docs):
    text = " ".join(prose(random.Random(1), 60))
    table = docs([(4, text), (2, text), (2, text), (9, "something else"), (7, None)])
    kept = near_duplicates.drop_near_duplicates(table)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 7, 9] and kept.columns == table.columns


def test_documents_that_share_a_key_are_told_apart_by_their_texts(docs):
    draw = random.Random(8)
    texts = [" ".join(prose(draw, 40)) for _ in range(4)]
    table = docs([(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[0]), (None, texts[2]), (None, texts[3]),
                  (None, texts[2]), (3, texts[3] + " more"), (4, None), (4, ""), (5, None)])
    kept = near_duplicates.drop_near_duplicates(table).collect()
    assert sorted((t for r in kept if (t := r["text"])), key=str) == sorted(
        [texts[0], texts[1], texts[2], next(r["text"] for r in kept if (r["text"] or "").startswith(texts[3]))])
    assert sorted(r["doc_id"] for r in kept if not r["text"]) == [4, 4, 5]


# ---------------------------------------------------------------- decontamination

def test_reordered_items_are_caught_and_others_left(docs, spark):
    draw = random.Random(3)
    item = prose(draw, 40)
    filler = prose(draw, 60)
    rows = [
        (1, " ".join([*filler, *item])),                                           # whole
        (2, " ".join([*filler[:9], *item[20:], *filler[9:], *item[:20]]).upper()), # halves swapped
        (3, " ".join([*filler, *item[:12]])),                                      # too little of it
        (4, " ".join(item[::-1])), (5, " ".join(filler)), (6, None), (7, ""),
        (8, "short phrase here"), (1, " ".join(item)), (None, " ".join(item)), (3, " ".join(item)), (None, "clean"),
    ]
    benchmark = spark.createDataFrame([(10, ", ".join(item)), (11, "Short phrase."), (12, None), (13, "...")],
                                      "item_id long, text string")
    found = decontamination.benchmark_overlap(docs(rows), benchmark).collect()
    assert sorted((r["doc_id"] or 0, r["item_id"]) for r in found) == [(0, 10), (1, 10), (1, 10), (2, 10), (3, 10), (8, 11)]
    assert {r["doc_id"]: r["tiles"] for r in found}[2] == 2
    left = decontamination.drop_contaminated(docs(rows), benchmark)
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 3, 4, 5, 6, 7]


def test_unlike_runs_of_small_numbers_have_unlike_hashes():
    runs = np.array([[5, 1000, 5], [6, 130, 189230]])
    assert len({int(decontamination.running_hashes(r, 3)[0]) for r in runs}) == 2


def test_tiles_never_overlap_and_the_longest_comes_first():
    doc, item = list("xabcdeabcxx"), list("abcdeabc")
    seeds = [(i, j) for i in range(len(doc) - 1) for j in range(len(item) - 1) if doc[i:i + 2] == item[j:j + 2]]
    tiles = decontamination.tile(seeds, 2, len(item))
    assert tiles[0] == (1, 0, 8) and len(tiles) == 1


# ---------------------------------------------------------------- personal data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(p) < 256 for p in text.split("."))
    if kind == "phone":
        return 10 <= len(digits) <= 15
    if kind == "card":
        check = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and check % 10 == 0
    return True


def test_anchors_find_what_the_patterns_find():
    draw = random.Random(8)
    pieces = list("0123456789@@..-+ ab()") + ["4111 1111 1111 1111", "+1 (555) 010-9999", "10.0.0.1"]
    for _ in range(4000):  # made-up numbers and addresses
        text = "".join(draw.choice(pieces) for _ in range(draw.randint(0, 40)))
        expected = sorted((m.start(), list(PATTERNS).index(k), m.end()) for k, p in PATTERNS.items()
                          for m in re.finditer(p, text) if valid(k, m[0]))
        found = [(a, personal_data.KINDS.index(k), b) for a, b, k in personal_data.find_spans(text)
                 if k in personal_data.BASE_KINDS]
        assert found == expected, text


def test_redaction_keeps_everything_else(docs):
    # Made-up contact data and credentials.
    rows = [(1, "write to a.b@example.org, password=hunter2222 or https://x.example/a?b."),
            (2, "IBAN: DE89 3704 0044 0532 0130 00"), (3, None), (4, "")]
    out = {r["doc_id"]: r for r in personal_data.redact_documents(docs(rows)).collect()}
    assert out[1]["text"] == "write to <email>, password=<secret> or <url>."
    assert out[2]["text"] == "IBAN: <account>"
    assert out[3]["text"] is None and out[4]["text"] == "" and out[1]["n_chars"] == len(out[1]["text"])


# ---------------------------------------------------------------- learned operators

def test_languages_are_told_apart_on_held_out_rows(spark, sf01):
    rows = jobs.document_languages(spark, sf01).join(jobs.read_documents(spark, sf01), "doc_id")
    held_out = rows.where("held_out and lang is not null")
    assert held_out.where("lang_pred = lang").count() >= 0.97 * held_out.count()


def test_texts_without_letters_are_undetermined(docs, sf01, spark):
    model = jobs.language_model(jobs.read_documents(spark, sf01))
    table = docs([(1, None), (2, ""), (3, "12 - 34!"), (4, "the of and " * 9000), (4, "ñ"), (None, "x" * 3000)])
    found = [(r["doc_id"], r["lang_pred"]) for r in language.identify_language(table, model).collect()]
    assert found[:4] == [(1, "und"), (2, "und"), (3, "und"), (4, "en")] and len(found) == 6
    kept = language.keep_identified(table.withColumn("lang", F.lit(None).cast("string")), model).collect()
    assert [(r["doc_id"], r["lang"]) for r in kept[:1]] == [(4, "en")] and len(kept) == 3
    assert all(r["lang"] in model.languages for r in kept)


def test_documents_in_scripts_never_learned_are_dropped(docs, sf01, spark):
    model = jobs.language_model(jobs.read_documents(spark, sf01))
    table = docs([(1, "这是一个完全不同的语言 ok"), (2, "the of 日"), (3, "Это другой язык"), (4, "a")])
    assert [r["doc_id"] for r in language.keep_identified(table, model).collect()] == [2, 4]


def test_a_word_sums_over_all_its_segmentations():
    model = language.LanguageModel(["x"], ["a", "b", "ab"])
    a, b, ab, whole = *model.chance[:3, 0], np.exp(model.word_scores(["ab"])[0, 0])
    assert whole == pytest.approx(a * b + ab)


def test_toxicity_is_learned_from_document_labels(spark, docs):
    draw = random.Random(4)
    rows, labels = [], []
    for i in range(400):  # "grumf" and its forms are invented insults
        sentences = [" ".join(prose(draw, 12)) + "." for _ in range(6)]
        if toxic := i % 4 == 0:
            sentences[draw.randrange(6)] = f"you {draw.choice(['grumf', 'grumfen', 'grumfish'])} {prose(draw, 1)[0]}."
        rows.append((i, " ".join(sentences)))
        labels.append((i, int(toxic)))
    table = docs([*rows, (None, None), (500, "")])
    labelled = spark.createDataFrame([x for x in labels if x[0] < 300] + [(1, None)], "doc_id long, label int")
    model = toxicity.train_toxicity_model(labelled, id_and_text(table))
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(table, model).collect()}
    assert all(found[i]["predicted"] == toxic for i, toxic in labels if i >= 300)
    assert all("grumf" in s for s in found[300]["offending"]) and found[300]["offending"]
    assert 0 <= found[500]["score"] < 0.5 and found[None]["predicted"] == 0


def test_pseudo_likelihood_prefers_what_the_corpus_repeats(docs):
    draw = random.Random(6)
    usual = "the cat sat on the mat and the dog lay by the door "
    table = docs([*((i, usual * 20) for i in range(60)), (100, " ".join(prose(draw, 240))), (101, None), (102, " ")])
    found = {r["doc_id"]: r for r in pseudo_likelihood.score_documents(table).collect()}
    assert found[0]["per_word"] > found[100]["per_word"] + 2
    assert found[0]["log_likelihood"] == pytest.approx(found[0]["per_word"] * found[0]["n_words"])
    assert all((found[i]["n_words"], found[i]["log_likelihood"], found[i]["per_word"]) == (0, 0, None) for i in (101, 102))


def test_every_word_is_predicted_in_training(docs):
    # Made-up text: each word follows from the one before, and stands at one offset of the mask.
    table = docs([(i, "north east south west " * 100) for i in range(400)]).repartition(1)
    network = pseudo_likelihood.train_network(id_and_text(table))
    start = pseudo_likelihood.start_network(id_and_text(table))
    words, around = pseudo_likelihood.windows(*pseudo_likelihood.hashed_words(["north east south west " * 9]))
    gain = network.log_probabilities(words, around) - start.log_probabilities(words, around)
    assert gain.reshape(-1, 4).mean(0).min() > 0


def test_likelihood_tells_words_of_one_class_apart(docs, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "COMMON", 8)  # some words are looked up, others joined
    classes: dict[int, list[str]] = {}
    for i in range(20_000):  # invented words
        hashes, _ = pseudo_likelihood.hashed_words([f"w{i}"])
        classes.setdefault(int(hashes[0]) % pseudo_likelihood.CLASSES, []).append(f"w{i}")
    often, seldom, once, unseen = next(c for c in classes.values() if len(c) > 3)[:4]
    corpus = docs([(1, f"{often} " * 90), (2, f"{seldom} " * 8), (3, f"{once} other words")])
    model = pseudo_likelihood.train_model(id_and_text(corpus))
    table = docs([(1, often), (2, seldom), (3, once), (4, unseen), (None, f"{seldom} {seldom}")])
    found = {r["doc_id"]: r["log_likelihood"] for r in pseudo_likelihood.score_documents(table, model).collect()}
    assert [found[1] - found[i] for i in (2, 3, 4)] == pytest.approx([np.log(90 / 8), np.log(90), np.log(90)])
    assert len(found) == 5


def test_word_probabilities_sum_to_one():
    network = pseudo_likelihood.WindowNetwork()
    words = np.arange(pseudo_likelihood.CLASSES, dtype=np.int32)
    network.learn(words, np.stack([words[::-1]] * 4, 1))
    around = np.tile(np.array([[1, 2, 3, 4]]), (len(words), 1))
    assert np.exp(network.log_probabilities(words, around)).sum() == pytest.approx(1, abs=1e-3)


def test_empty_tables(spark, docs):
    none = docs([])
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    model = toxicity.train_toxicity_model(spark.createDataFrame([], "doc_id long, label int"), id_and_text(none))
    languages = language.train_language_model(spark.createDataFrame([], "doc_id long, label string"), id_and_text(none), ["a"])
    for result in (near_duplicates.near_duplicates(none), decontamination.benchmark_overlap(none, benchmark),
                   personal_data.personal_data(none), toxicity.score_toxicity(none, model),
                   language.identify_language(none, languages), pseudo_likelihood.score_documents(none)):
        assert result.count() == 0
    assert decontamination.benchmark_overlap(docs([(1, "a b c")]), benchmark.where("false")).count() == 0
    assert language.identify_language(docs([(1, "abc")]), languages).first()["lang_pred"] == "und"
    assert toxicity.score_toxicity(docs([(1, "abc")]), model).first()["predicted"] == 0


def test_pipeline_keeps_clean_documents(spark, sf01):
    import corpus_pipeline
    docs = jobs.read_documents(spark, sf01)
    result = corpus_pipeline.run(spark, sf01)
    assert 0.8 * docs.count() < result.count() < docs.count()
    assert result.where(F.length("decoded") == 0).count() == 0
