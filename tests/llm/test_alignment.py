"""Token alignment: groups and link counts equal those found by comparing all token ends."""

import hashlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cumulo.llm.alignment import PieceTokenizer, align_tokens, document_alignment, match_ends, score_links
from cumulo.llm.tokens import tokenizer_file


@settings(max_examples=400, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_inner_ends_are_those_without_partner(a, b):
    a, b = sorted(a | {61}), sorted(b | {61})
    inner_a, inner_b = match_ends(np.array(a), np.array(b))
    assert [a[i] for i in inner_a] == sorted(set(a) - set(b)) and [b[i] for i in inner_b] == sorted(set(b) - set(a))


def _libraries():
    import sentencepiece
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return tokenizer, sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


def _byte_ends(pieces):
    ends, at = [], 0
    for piece in pieces:
        at += len(piece)
        ends.append(at)
    return ends


def _expected(rows):
    """Per text its counts and groups, from the tokenizers' own libraries."""
    first, second = _libraries()
    aligned, counts = [], Counter()
    for doc, text in rows:
        groups = []
        if text:
            a = first.encode(f" {text}", add_special_tokens=False).ids
            b = second.encode(text)
            pieces = [second.id_to_piece(i) for i in b]
            spelled = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
            if b"".join(spelled) == f" {text}".encode():
                # In this vocabulary's own spelling every byte is one character.
                a_ends, b_ends = _byte_ends(first.id_to_token(i) for i in a), _byte_ends(spelled)
                at_a = at_b = 0
                for end in sorted(set(a_ends) & set(b_ends)):
                    to_a, to_b = a_ends.index(end) + 1, b_ends.index(end) + 1
                    groups.append((a[at_a:to_a], b[at_b:to_b]))
                    at_a, at_b = to_a, to_b
        counts.update((a[-1], b[-1]) for a, b in groups)
        aligned.append((doc, groups))
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    for doc, groups in aligned:
        links = [(a[-1], b[-1]) for a, b in groups]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        yield (doc, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
               sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


ODD = [(1, None), (2, ""), (3, " "), (4, "a"), (5, "  two  spaces \n\n\tTabs"), (6, "in ▁ text"), (7, "<|endoftext|> <s> <unk>"),
       (8, "中文 и русский 👩‍👩‍👧 é"), (8, "中文 и русский 👩‍👩‍👧 é"), (None, "no id"), (9, "\x00\x01  x"), (10, "1234567890" * 9), (11, "Xx" * 99)]


def test_odd_texts(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").selectExpr("*", "1 as a_ids", "2 as n_a")
    for packed in (False, True):
        got = [tuple(r) for r in score_links(align_tokens(docs, packed=packed)).collect()]
        assert sorted(got, key=repr) == sorted(_expected(ODD), key=repr)


def test_empty_table(spark):
    found = score_links(align_tokens(spark.createDataFrame([], "doc_id long, text string")))
    assert found.collect() == [] and found.columns[0] == "doc_id"


def test_documents_of_a_table(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in document_alignment(spark, sf_dir).collect()) == sorted(_expected(rows))


def test_long_texts_are_encoded_in_parts():
    pieces = PieceTokenizer(tokenizer_file("piece_bpe_32k.model"))
    _, library = _libraries()
    for text in ["Some words,  more   spaces and\nlines 中文中文 — ▁x y. " * 40, " ", "   ", "a ", " a  ", "▁ b c", "x ▁", "n" * 99 + " n"]:
        for size in (1, 7, 100, 1001):
            assert pieces.encode(text, size).tolist() == library.encode(text)
