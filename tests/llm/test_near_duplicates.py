import random

import numpy as np
import pytest

from cumulo.llm.components import connected_components
from cumulo.llm.near_duplicates import aligned_share, near_duplicate_classes, shingles


def word_shingles(text):
    tokens = text.split()
    return {tuple(tokens[i:i + 5]) for i in range(len(tokens) - 4)} or {tuple(tokens)}


def joined_classes(texts, least=0.8):
    """Classes by comparing all pairs, as the set of members of each text's class."""
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = [word_shingles(text) for text in texts]
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= least * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    return [root(i) for i in range(len(texts))]


def made_up_corpus(rng):
    """Random texts; groups of copies with a few words changed; and a passage that unrelated texts share."""
    vocabulary = [f"w{i}" for i in range(5000)]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage = draw(80)
    texts = [draw(rng.randint(5, 200)) for _ in range(60)]
    texts += [draw(40) + passage for _ in range(60)]
    for original in [draw(150), draw(300), draw(900), texts[70]]:
        for _ in range(25):
            copy = list(original)
            for _ in range(len(copy) // 100):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(copy)
    return [" ".join(text) for text in texts]


def test_classes_equal_those_of_all_pairs(spark):
    texts = made_up_corpus(random.Random(7))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = dict(near_duplicate_classes(docs.withColumn("row", docs.doc_id)).select("doc_id", "class_id").collect())
    expected = joined_classes(texts)
    for i in range(len(texts)):
        assert {j for j in found if found[j] == found[i]} == {j for j in found if expected[j] == expected[i]}


def test_pairs_are_found_among_texts_just_less_alike(spark):
    rng = random.Random(3)
    template = [f"w{i}" for i in range(300)]
    texts = []
    for pair in range(120):
        own = list(template)
        for at in rng.sample(range(30), 5):
            own[10 * at] = f"p{pair}"
        texts += [" ".join(own), " ".join([*own[:-1], "end"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = dict(near_duplicate_classes(docs).select("doc_id", "class_id").collect())
    expected = joined_classes(texts)
    assert len(set(expected)) > 60
    first = {}
    for i, joined in enumerate(expected):
        first.setdefault(joined, i)
    assert found == {i: first[joined] for i, joined in enumerate(expected)}


def test_odd_rows(spark):
    rows = [(5, None), (6, None), (7, ""), (8, ""), (9, "one two"), (10, "one two"), (10, "one two"), (11, "two one"), (12, " \n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, r.class_id) for r in near_duplicate_classes(docs).collect())
    assert found == [(5, 5), (6, 6), (7, 7), (8, 7), (9, 9), (10, 9), (10, 9), (11, 11), (12, 12)]
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_alignment_wants_the_same_order():
    tokens = np.arange(1000)
    changed = tokens.copy()
    changed[500] = -1
    assert aligned_share(shingles(tokens), shingles(changed)) == pytest.approx(991 / 1001)
    assert aligned_share(shingles(tokens), shingles(np.roll(tokens, 500))) == 0
    assert aligned_share(shingles(tokens), shingles(tokens[:700])) == 0
    repeated = np.tile(np.arange(10), 50)
    assert aligned_share(shingles(repeated), shingles(repeated)) == 1


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 300)]
    star = [(1000, i) for i in range(1001, 1500)]
    ring = [(i, (i + 1) % 50) for i in range(50)]
    edges = spark.createDataFrame([*chain, *star, *ring, (7, 7), (9000, 9000)], "a long, b long")
    found = dict(connected_components(edges).collect())
    expected = {i: 100 for i in range(101, 301)} | {i: 1000 for i in range(1001, 1500)} | {i: 0 for i in range(1, 50)}
    assert found == expected
