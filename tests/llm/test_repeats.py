import hashlib
import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cumulo.llm.columns import stored
from cumulo.llm.repeats import cut_repeats, document_repeats, repeated_passages


def brute_force(texts, length):
    """The remaining bytes and the number of removed stretches of each text."""
    texts = [(text or "").encode() for text in texts]
    seen = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    results = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = b"\x01" * length
        kept = bytes(c for c, g in zip(text, gone, strict=True) if not g)
        results.append((kept, sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))))
    return results


def made_up_texts(seed):
    """Random letters with shared passages, periods, copies and edits."""
    rng = random.Random(seed)
    letters = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    passages = [letters(n) for n in (30, 41, 60, 150)]
    texts = ["".join(rng.choice([letters(rng.randint(0, 60)), rng.choice(passages), "ab" * rng.randint(0, 40)])
                     for _ in range(rng.randint(0, 6))) for _ in range(60)]
    return [*texts, texts[0], texts[1], passages[3][3:], "x" * 39, "y" * 40, "z" * 41, "z" * 90, "", "", None, None]


@pytest.mark.parametrize("seed,length", [(1, 40), (2, 41), (3, 40), (4, 7)])
def test_every_repeated_byte_goes_and_no_other(spark, seed, length):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    changed = {r.text_key: (bytes(r.kept), r.n_spans, r.n_removed) for r in repeated_passages(docs, length).collect()}
    keys = dict(docs.selectExpr("doc_id", "xxhash64(text)").collect())
    for i, (kept, n_spans) in enumerate(brute_force(texts, length)):
        size = len((texts[i] or "").encode())
        assert changed.get(keys[i], ((texts[i] or "").encode(), 0, 0)) == (kept, n_spans, size - len(kept)), i


def test_long_texts_are_read_in_blocks(spark, monkeypatch):
    from cumulo.llm import repeats

    texts = [text for text in made_up_texts(5) if text]
    data = [text.encode() for text in texts]
    for text in data:
        whole = [run for part in repeats.sampled_runs(text, 40) for run in zip(*part, strict=True)]
        monkeypatch.setattr(repeats, "BLOCK", 64)
        blocks = [run for part in repeats.sampled_runs(text, 40) for run in zip(*part, strict=True)]
        monkeypatch.undo()
        spread = lambda runs: [(rank, at + i) for rank, at, n, _ in runs for i in range(n)]
        assert spread(whole) == spread(blocks)


def test_documents_equal_direct_search(spark, odd_dir):
    found = {r.doc_id: r for r in document_repeats(spark, odd_dir).collect()}
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    repeated_ids = {i for i, n in Counter(r.doc_id for r in rows).items() if n > 1}
    for row, (kept, n_spans) in zip(rows, brute_force([r.text for r in rows], 200), strict=True):
        if row.doc_id not in repeated_ids:
            result = found[row.doc_id]
            assert (result.n_bytes - result.n_removed, result.n_spans) == (len(kept), n_spans)
            assert result.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_cutting_keeps_rows_and_columns(spark):
    shared = "é long shared passage "
    rows = [(1, "first " + shared, 1), (2, "second" + shared, 2), (3, None, 3), (4, "short", 4), (4, "short", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    cut = cut_repeats(docs, 20)
    assert cut.columns == docs.columns
    assert sorted(map(tuple, cut.collect()), key=str) == [
        (1, "first ", 1), (2, "second", 2), (3, None, 3), (4, "short", 4), (4, "short", 4)]
    assert cut_repeats(docs.limit(0)).count() == 0


def test_stored_tables_leave_no_shuffle_files(spark):
    """Several searches write tables after large shuffles; together these would take several times the input's disk."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    known = {str(blocks.getAllFiles().apply(i)) for i in range(blocks.getAllFiles().size())}
    before = spark.conf.get(setting, None)
    table = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count(), "shuffled")
    for _ in range(50):
        files = blocks.getAllFiles()
        left = {name for name in (str(files.apply(i)) for i in range(files.size())) if "shuffle_" in name} - known
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(setting, None) == before
    assert table.count() == 7
