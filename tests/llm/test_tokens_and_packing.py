import math
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cumulo.llm.packing import best_fit, cut_into_pieces, pack, pack_documents
from cumulo.llm.tokens import ByteTokenizer, count_tokens, tokenizer_file

#: Made-up texts with everything that could move a token boundary.
PARTS = ["<|endoftext|>", "<|endof", "text|>", " ", "  ", "\n", "\t", "'s", "'re", "'", "a", "é", "ß", "　", "\x85", "1",
         "²", "日本", "!!", "\r\n", "I'LL", "🙂", "word", "\x00"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def tokenizer():
    return ByteTokenizer(tokenizer_file())


def made_up_text(rng, parts):
    return "".join(rng.choice(PARTS) for _ in range(parts))


def test_ids_equal_the_file_s_own_library(library, tokenizer):
    rng = random.Random(1)
    for text in ["", *(made_up_text(rng, rng.randint(1, 20)) for _ in range(3000))]:
        assert tokenizer.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_every_character_splits_alike(library, tokenizer):
    codes = [c for c in range(0x30000) if not 0xD800 <= c <= 0xDFFF]
    texts = ["".join(f"a{chr(c)}b{chr(c)}1{chr(c)} {chr(c)}.\n" for c in codes[i:i + 50]) for i in range(0, len(codes), 50)]
    for text, own in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert tokenizer.encode(text).tolist() == own.ids


@pytest.mark.parametrize("chunk,overlap", [(40, 4), (64, 1), (300, 20)])
def test_overlapping_chunks_join_exactly(library, tokenizer, chunk, overlap):
    rng = random.Random(chunk)
    for _ in range(200):
        text = made_up_text(rng, rng.randint(1, 400))
        parts = list(tokenizer.encode_parts(text, chunk, overlap))
        assert np.concatenate(parts).tolist() == library.encode(text, add_special_tokens=False).ids


def test_texts_without_a_joint_are_read_whole(library, tokenizer):
    for text in ("x" * 5000, " " * 5000, "日本" * 3000, "a\n" * 3000):
        assert np.concatenate(list(tokenizer.encode_parts(text, 100, 10))).tolist() == library.encode(
            text, add_special_tokens=False).ids


def test_counts_of_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (2, "", 5), (3, "é word", 5), (None, "word " * 600, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = sorted(map(tuple, count_tokens(docs).collect()), key=str)
    assert [(r[0], r[1]) for r in found] == [(1, 0), (2, 0), (2, 0), (3, 7), (None, 3000)]
    assert [r[3] for r in found] == [False] * 4 + [True]
    assert count_tokens(docs.limit(0)).count() == 0


def test_pieces_restore_the_ids(spark, library):
    texts = {1: "several words " * 40, 2: None, 3: "", 4: "x"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    pieces = {(r.doc_id, r.piece): r for r in cut_into_pieces(docs, 32, 2).collect()}
    for doc_id, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        own = [pieces[key] for key in sorted(pieces) if key[0] == doc_id]
        assert len(own) == math.ceil(len(ids) / 32)
        assert all(piece.length == 32 for piece in own[1:])
        at = 0
        for piece in own:
            assert piece.start == at
            assert piece.ids_crc32 == zlib.crc32(ids[at:at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_limit(rule):
    lengths = np.random.default_rng(3).integers(1, 101, 3000)
    capacities = np.array([100.0, 4.0, 6000.0])
    lengths = np.minimum(lengths, 77)
    bins, offsets = best_fit(lengths, capacities, np.array([1, 0.1, 0.1]), rule)
    for b in np.unique(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 4 and (own ** 2).sum() <= 6000
        order = np.argsort(offsets[bins == b])
        assert (np.cumsum(own[order]) - own[order] == offsets[bins == b][order]).all()


def test_packing_is_tight_and_gapless(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = pack_documents(docs.withColumn("offset", docs.doc_id)).toPandas()
    bins = rows.sort_values("offset").groupby("sequence_id")
    assert bins.length.sum().max() <= 1024
    assert (bins.length.cumsum() - rows.sort_values("offset").length == rows.sort_values("offset").offset).all()
    assert bins.ngroups <= math.ceil(rows.length.sum() / 1024) * 1.02
    assert set(rows.doc_id) == {r.doc_id for r in docs.select("doc_id").collect()}


def test_packing_nothing_and_repeated_rows(spark):
    pieces = spark.createDataFrame([(1, 10)] * 7, "doc_id long, length long")
    rows = pack(pieces, 30).collect()
    assert len(rows) == 7 and len({r.sequence_id for r in rows}) == 3
    assert pack(pieces.limit(0), 30).count() == 0
