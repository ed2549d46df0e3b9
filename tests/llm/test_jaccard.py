"""Groups of texts with common shingles, against comparing all sets of shingles."""

from __future__ import annotations

import random

import numpy as np

from oddsforge.llm.jaccard import COUNT_BITS, meeting_points, shingles, similar_texts, sketch, sketch_distance

SCHEMA = "doc_id long, text string, id string, token string, component_id string"


def made_up_texts():
    """Random words: chains of texts that change bit by bit, copies, a line that most texts start with, and odd texts."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(3000)]
    line = rng.choices(words, k=12)
    texts = [" ".join([*line, *rng.choices(words, k=rng.randint(3, 90))]) for _ in range(60)]
    for _ in range(6):
        text = rng.choices(words, k=rng.randint(20, 200))
        for _ in range(12):
            at = rng.randrange(len(text))
            text = [*text[:at], *rng.choices(words, k=rng.choice([0, 1, 3])), *text[at + 1:]]
            texts.append(" ".join(text))
    texts += [texts[70].upper(), texts[71].replace(" ", " \n\t"), "one two", "One  two", "two one", "x", None, None, "", " \n"]
    return [*texts, "again " * 300, "again " * 20, "É é ü", "é é ü", " ".join(rng.choices(words, k=30_000))]


def test_groups_equal_comparing_all(spark):
    rows = [(i, text, "a", "b", "c") for i, text in enumerate(made_up_texts())]
    rows += [rows[65], (None, rows[65][1], "a", "b", "c")]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, text, *_ in rows:
        words = (text or "").translate(lower).split()
        width = min(5, len(words))
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set())
    alike = np.array([[bool(x and y) and 100 * len(x & y) >= 80 * len(x | y) for y in sets] for x in sets])
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(alike, group[None, :], len(rows)).min(axis=1))
    want = sorted((i if i is not None else -1, len(sets[n]), min(r[0] for r, g in zip(rows, group, strict=True) if g == group[n] and r[0] is not None))
                  for n, (i, *_) in enumerate(rows))
    found = similar_texts(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_shingles, r.component_id) for r in found) == want
    assert len({r.component_id for r in found}) < len(rows) - 20


def test_shingles_are_distinct_and_lowered():
    assert len(shingles("a b c d e f g")) == 3
    assert len(shingles("a a a a a a a a")) == 1
    assert shingles("A b").tolist() == shingles(" a\tB ").tolist() != shingles("b a").tolist()
    assert len(shingles(None)) == len(shingles(" \n")) == 0


def test_a_fifth_of_the_shingles_is_dealt_out(spark):
    texts = [text for text in made_up_texts() if len(shingles(text))]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = meeting_points(rows, np.zeros(1 << COUNT_BITS, np.uint64), 5, 80).count()
    assert 0 < found <= sum(len(shingles(text)) // 5 + 1 for text in texts)


def test_sketches_never_differ_more_than_the_sets():
    sets = [shingles(text) for text in made_up_texts()]
    for x in sets[:140:3]:
        for y in sets:
            assert sketch_distance(sketch(x), sketch(y)) <= len(np.setxor1d(x, y))
    assert sketch_distance(sketch(sets[0]), sketch(sets[1])) > 0


def test_empty_table(spark):
    assert similar_texts(spark.createDataFrame([], SCHEMA)).count() == 0
