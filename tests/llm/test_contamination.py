"""Benchmark passages: the search equals a direct comparison of word lists."""

import hashlib
import random
import re

import pytest

from cumulo.llm.contamination import document_contamination, find_items, remove_items

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, window):
    """Per document: words, words hit, ids of the items found."""
    grams = {}
    for item, text in items:
        words = _words(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            grams.setdefault(tuple(words[i:i + size]), set()).add("" if item is None else str(item))
    out = []
    for doc, text in docs:
        words, hit, found = _words(text), set(), set()
        for size in {len(gram) for gram in grams}:
            for i in range(len(words) - size + 1):
                held_by = grams.get(tuple(words[i:i + size]), ())
                found |= set(held_by)
                hit |= set(range(i, i + size)) if held_by else set()
        out.append((doc, len(words), len(hit), sorted(found)))
    return out


# Made-up texts over few words, so that windows, parts of windows and repeats are common.
DRAW = random.Random(3)
SOUP = ["a", "B", "b", "Äb", "äb", "x1", "1", "中", "ab"]
MARKS = [" ", ", ", "\n", "-", "\x00", "\x7f", "_"]


def _text(n):
    return "".join(DRAW.choice(SOUP) + DRAW.choice(MARKS) for _ in range(n))


ITEMS = [(1, _text(6)), (2, _text(4)), (3, "ab ab"), (4, "!!"), (5, None), (6, ""), (10, "x1"), (None, _text(5)), (2, _text(7))]
DOCS = [(i, _text(DRAW.randrange(40))) for i in range(300)] + [
    (900, None), (901, ""), (902, "--"), (None, "ab-AB"), (903, "ab"), (904, "ab"), (904, "ab"), (905, "x1" * 50), (906, "x1")]


def _rows(found):
    return sorted(((r.row.doc_id, r.found.n_words, sum(s.n_words for s in r.found["spans"]), list(r.found["items"]))
                   for r in found.collect()), key=repr)


@pytest.mark.parametrize("part_bytes", [1 << 20, 40])
def test_search_equals_comparing_word_lists(spark, part_bytes):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr("*", "1 as found", "2 as row", "3 as items")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = find_items(docs, items, window=4, part_bytes=part_bytes)
    assert _rows(got) == sorted(_expected(DOCS, ITEMS, 4), key=repr)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{key} long, text string") for key in ("doc_id", "item_id"))
    full = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert find_items(docs, items).count() == 0
    assert _rows(find_items(full, items)) == [(1, 2, 0, [])]


def test_passages_are_cut_from_texts_of_any_length(spark):
    passage = "Which river, of the two, runs through the old town and then north?"
    filler = "Überall Wörter 中 " * 100_000
    docs = spark.createDataFrame([(1, f"{filler}\n{passage} Yes."), (2, "clean text"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, passage.upper())], "item_id long, text string")
    kept = {r.doc_id: r.text for r in remove_items(docs, items).collect()}
    assert kept == {1: f"{filler}\n? Yes.", 2: "clean text", 3: None}
    assert {r.doc_id for r in remove_items(docs, items, whole_documents=True).collect()} == {2, 3}


def test_documents_of_a_table(spark, sf_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/benchmark.parquet").select("item_id", "text").collect()]
    want = {(doc, words, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), hit > 0)
            for doc, words, hit, found in _expected(docs, items, 10)}
    got = document_contamination(spark, sf_dir).collect()
    assert len(got) == len(docs) and {tuple(r) for r in got} == want and any(r.contaminated for r in got)
