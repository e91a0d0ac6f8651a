"""Language-model scores of texts from a Katz backoff model of word pairs.

A corpus has many times more word pairs than words, most of them rare, and a
row for each would take several times the room of the texts.  So texts are kept
in *blocks*: a block lists its distinct words once, as hashes, and each text as
places in that list.  A block sends the counts of its words and pairs as one
sorted array per *slice*, an equal range of the hashes.  Every slice is summed
in a task of its own, which sends back to each block the sums of what it sent.
Texts that are only scored send counts of 0, so one exchange serves both
learning and scoring; texts that come later are looked up in tables.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulo.llm.columns import documents, id_bucket, stored

#: Counts up to this one are discounted by Good-Turing estimates.
DISCOUNTED = 5
#: Tokens from which on a block takes no more texts.
BLOCK_TOKENS = 1 << 20
#: Tokens of the corpus for each slice of the hashes.
SLICE_TOKENS = 1 << 21
#: Large steps are done in so many parts, one after the other, so that only one part's shuffled data is on disk at a time.
PARTS = 4
#: Makes one hash of a pair's two.
_SECOND = np.uint64(0x9E3779B97F4A7C15)
_PACKED = ("sizes", "vocabulary", "places")
_ASKED = "slice int, block long, keys binary, type binary, sums binary"
_ANSWER = ("slice", "block", "type", "sums")


def _token_hashes(text: bytes | None) -> np.ndarray:
    """Hashes of a text's words in lower case and of its end, an empty word; for bytes, only ASCII has letters and spaces."""
    return pd.util.hash_array(np.array([*(text or b"").lower().split(), b""], dtype=object), categorize=False)


def packed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", learned: Column | None = None) -> DataFrame:
    """Blocks of texts, stored; those for which the condition ``learned`` holds are in blocks of their own.

    A text's tokens are its words in lower case and one end, which also stands for what is before the first word.
    """
    def packed(block: int, wanted: bool, ids: pa.Array, hashes: list[np.ndarray]) -> pa.RecordBatch:
        vocabulary, places = np.unique(np.concatenate(hashes), return_inverse=True)
        sizes = np.array([len(tokens) for tokens in hashes], np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([wanted]), pa.array([len(places)]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
             *(pa.array([part.tobytes()]) for part in (sizes, vocabulary, places.astype(np.int32)))],
            ["block", "learned", "n", "ids", *_PACKED])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numbers of their own for each task, which also start at different remainders, so that parts get equal shares.
        block = TaskContext.get().partitionId() * ((1 << 32) + 1)
        for batch in batches:
            for wanted in (True, False):
                texts = batch.filter(pc.equal(batch["learned"], wanted))
                hashes, held = [], 0
                for end, text in enumerate(texts["text"].cast(pa.binary()), 1):
                    hashes.append(_token_hashes(text.as_py()))
                    held += len(hashes[-1])
                    if held >= BLOCK_TOKENS or end == len(texts):
                        yield packed(block, wanted, texts["id"].slice(end - len(hashes), len(hashes)), hashes)
                        block, hashes, held = block + 1, [], 0

    rows = docs.select(F.col(id_col).alias("id"), (F.lit(True) if learned is None else learned).alias("learned"),
                       F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("learned", T.BooleanType()), T.StructField("n", T.LongType()),
        T.StructField("ids", T.ArrayType(rows.schema["id"].dataType)), *(
            T.StructField(name, T.BinaryType()) for name in _PACKED)])
    return stored(rows.mapInArrow(pack, schema), "backoff-texts", compression="zstd")


def _by_row(rows: DataFrame, work: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """All rows that ``work`` makes of each row."""
    names = [column.split()[0] for column in schema.split(", ")]

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                yield pd.DataFrame(work(row), columns=names)

    return rows.mapInPandas(run, schema)


def _hashes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint64)


def _packed_sums(sums: np.ndarray) -> tuple[bytes, bytes]:
    """Sums in the smallest type that holds them exactly, after the name of that type."""
    small = sums.astype(np.min_scalar_type(int(sums.max(initial=0))))
    sums = small if (small == sums).all() else sums.astype(float)
    return sums.dtype.str.encode(), sums.tobytes()


def _sums(rows: pd.DataFrame, kinds: int = 1) -> np.ndarray:
    """The sums of all rows after each other, one line for each kind."""
    parts = [np.frombuffer(sums, kind).reshape(kinds, -1) for kind, sums in zip(rows["type"], rows["sums"])]
    return np.concatenate([np.zeros((kinds, 0)), *parts], axis=1)


def _tokens(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's words, and for each token the place of the word before it and its own."""
    places = np.frombuffer(row.places, np.int32)
    return _hashes(row.vocabulary), np.roll(places, 1), places


def _pair_keys(row) -> np.ndarray:
    """For each token, the hash of the pair that it makes with the word before it."""
    vocabulary, before, places = _tokens(row)
    return vocabulary[before] + (vocabulary * _SECOND)[places]


def _asked(row, bits: int, keys: np.ndarray, sums: np.ndarray) -> Iterator[tuple]:
    """What a block sends to each slice where it has keys: these, sorted, and what it adds to their sums."""
    cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
    for part, (first, last) in enumerate(zip([0, *cuts], [*cuts, len(keys)])):
        if first < last:
            yield part, row.block, keys[first:last].tobytes(), *_packed_sums(sums[..., first:last])


def _in_parts(parts: int, part: Callable[[int], DataFrame]) -> DataFrame:
    """All parts of a table, each worked out and stored before the next."""
    return reduce(DataFrame.union, [stored(part(number), "backoff-counts", compression="zstd") for number in range(parts)])


def _lot(rows: DataFrame, parts: int, number: int, column: str) -> DataFrame:
    """The rows of one part; a block or slice is in one part as a whole."""
    return rows.where(F.pmod(F.col(column), F.lit(parts)) == number)


def _added(frame: pd.DataFrame, kinds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A slice's keys, their sums over all blocks, and the place of each key that was sent."""
    keys, places = np.unique(np.concatenate([_hashes(data) for data in frame["keys"]]), return_inverse=True)
    return keys, np.stack([np.bincount(places, part, len(keys)) for part in _sums(frame, kinds)]), places


def _summed(asked: DataFrame, kinds: int = 1) -> DataFrame:
    """For every block and slice, the sums over all blocks of the keys that the block sent.

    One row of each slice also has ``often``: how many of its keys have a first sum of 0, 1, 2, ..., and of any more.
    """
    def add(frame: pd.DataFrame) -> pd.DataFrame:
        _, sums, places = _added(frame, kinds)
        ends = np.cumsum([len(data) // 8 for data in frame["keys"]])[:-1]
        types, own = zip(*(_packed_sums(sums[:, part]) for part in np.split(places, ends)))
        often = np.bincount(np.minimum(sums[0], DISCOUNTED + 2).astype(int), minlength=DISCOUNTED + 3)
        return pd.DataFrame({"slice": frame["slice"], "block": frame["block"], "type": types, "sums": own,
                             "often": [often.tolist(), *[None] * (len(frame) - 1)]})

    return asked.groupBy("slice").applyInPandas(add, "slice int, block long, type binary, sums binary, often array<long>")


def _table(asked: DataFrame, kinds: int = 1) -> DataFrame:
    """All keys of each slice and their sums over all blocks, in one row."""
    def add(frame: pd.DataFrame) -> pd.DataFrame:
        keys, sums, _ = _added(frame, kinds)
        kind, data = _packed_sums(sums)
        return pd.DataFrame({"slice": frame["slice"].iloc[:1], "keys": [keys.tobytes()], "type": [kind], "sums": [data]})

    return asked.groupBy("slice").applyInPandas(add, "slice int, keys binary, type binary, sums binary")


def _looked_up(asked: DataFrame, table: DataFrame, kinds: int = 1, lots: int = 1) -> DataFrame:
    """The sums of all keys that blocks ask for, 0 for unknown ones; a slice's blocks are dealt to ``lots`` tasks."""
    def find(frame: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        keys = _hashes(b"".join(known["keys"]))
        # One more key, for which nothing is known, stands for all unknown ones.
        held = np.concatenate([_sums(known, kinds), np.zeros((kinds, 1))], axis=1)

        def answer(data: bytes) -> tuple[bytes, bytes]:
            wanted = _hashes(data)
            places = np.searchsorted(keys, wanted)
            found = np.append(keys, np.uint64(0))[places] == wanted
            return _packed_sums(held[:, np.where(found, places, len(keys))])

        answers = [answer(data) for data in frame["keys"]]
        return frame[["slice", "block"]].assign(type=[kind for kind, _ in answers], sums=[sums for _, sums in answers])

    dealt = table.withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(lots - 1))))
    return asked.select("slice", "block", "keys", F.pmod(F.hash("block"), F.lit(lots)).alias("lot")).groupBy("slice", "lot").cogroup(
        dealt.groupBy("slice", "lot")).applyInPandas(find, "slice int, block long, type binary, sums binary")


def _answered(blocks: DataFrame, words: DataFrame, pairs: DataFrame, work: Callable[[pa.Table, pd.DataFrame, pd.DataFrame], pa.Table],
              schema: str | T.StructType) -> DataFrame:
    """All rows that ``work`` makes of each block and the sums of its words and of its pairs, both in the order of its keys."""
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        rows = answers.to_pandas().sort_values("slice")
        return work(block, rows[~rows["paired"]], rows[rows["paired"]])

    answers = words.select(*_ANSWER, F.lit(False).alias("paired")).union(pairs.select(*_ANSWER, F.lit(True)))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)


def _row(block: pa.Table):
    return next(block.select(["block", "learned", *_PACKED]).to_pandas().itertuples(index=False))


def good_turing_discounts(often: list[int]) -> list[float]:
    """What share of a count of 1, 2, ... remains, by Katz's formula; 1 where the counts give no usable estimate.

    ``often[r]`` is how many words or pairs were counted ``r`` times.
    """
    if not often[1]:
        return [1.0] * DISCOUNTED
    common = (DISCOUNTED + 1) * often[DISCOUNTED + 1] / often[1]
    shares = [((r + 1) * often[r + 1] / (r * often[r]) - common) / (1 - common) if often[r] and common < 1 else 1.0
              for r in range(1, DISCOUNTED + 1)]
    return [share if 0 < share < 1 else 1.0 for share in shares]


def _often(sums: DataFrame) -> list[int]:
    return list(sums.agg(*(F.coalesce(F.sum(F.col("often")[r]), F.lit(0)) for r in range(DISCOUNTED + 3))).first())


def _discounted(n: np.ndarray, shares: list[float]) -> np.ndarray:
    return n * np.array([1.0, *shares, 1.0])[np.minimum(n, DISCOUNTED + 1).astype(int)]


def _word_counts(bits: int) -> Callable[..., Iterator[tuple]]:
    def count(row):
        vocabulary, _, places = _tokens(row)
        return _asked(row, bits, vocabulary, np.bincount(places, minlength=len(vocabulary)) * row.learned)

    return count


def _pair_counts(bits: int, parts: int, part: int) -> Callable[..., Iterator[tuple]]:
    """Counts of those pairs that are in the slices of one part."""
    def count(row):
        keys = _pair_keys(row)
        if parts > 1:
            keys = keys[(keys >> np.uint64(64 - bits)) % np.uint64(parts) == part]
        keys, n = np.unique(keys, return_counts=True)
        return _asked(row, bits, keys, n * row.learned)

    return count


class _Estimates(NamedTuple):
    """What turns counts into probabilities."""

    tokens: int
    words: int
    total: int
    unseen: float
    single_shares: list[float]
    pair_shares: list[float]

    def share(self, n: np.ndarray) -> np.ndarray:
        """Probabilities of words by their counts."""
        return np.where(n > 0, _discounted(n, self.single_shares) / self.total, self.unseen)

    def after(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By what pair counts after each word are divided, and the weight of single words there."""
        n, kept, covered = sums
        total = n + (kept > n - 1e-6)
        return total, np.where(n > 0, (1 - kept / total) / np.maximum(1 - covered, self.unseen), 1.0)


class BackoffModel:
    """Exactly normalised probabilities of words and word pairs.

    Learned from texts, or from those blocks of ``packed_texts`` that are to be learned.

    ``singles`` has, per word, ``n`` (its count) and ``share`` (its
    probability); ``after`` has ``backoff``, the weight of single-word
    probabilities after a word.  ``pairs`` has, per pair that was seen,
    ``log_share`` and ``n`` of its second word.  Words are hashes there.
    ``unseen`` is the probability of all words that were never seen together.
    """

    def __init__(self, texts: DataFrame):
        self.blocks = blocks = texts if "places" in texts.columns else packed_texts(texts.select(F.lit(0).alias("doc_id"), "text"))
        self.tokens = tokens = blocks.where("learned").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        self.bits = bits = max(0, math.ceil(math.log2(max(1, tokens) / SLICE_TOKENS)))
        self.parts = parts = min(PARTS, 1 << bits)

        counts = stored(_summed(_by_row(blocks, _word_counts(bits), _ASKED)), "backoff-counts", compression="zstd")
        often = _often(counts)
        shares = good_turing_discounts(often)
        kept = tokens - sum(r * often[r] * (1 - share) for r, share in enumerate(shares, 1))
        # Where no count is discounted, one more token, never seen, leaves room for new words.
        total = tokens + (1 if kept > tokens - 0.5 else 0)
        self.words, self.unseen = sum(often[1:]), 1 - kept / total

        #: For every block, how often each of its pairs was seen.
        self.pair_answers = _in_parts(parts, lambda part: _summed(_by_row(blocks, _pair_counts(bits, parts, part), _ASKED)))
        self.estimates = estimates = _Estimates(
            tokens, self.words, total, self.unseen, shares, good_turing_discounts(_often(self.pair_answers)))

        def sums_after(block: pa.Table, counts: pd.DataFrame, together: pd.DataFrame) -> pa.Table:
            row = _row(block)
            vocabulary, before, places = _tokens(row)
            sums = np.zeros((3, len(vocabulary)))
            if row.learned:
                # A pair seen n times adds an n-th of its share each time, and so all of it, whatever blocks it is in.
                n = _sums(together)[0][np.unique(_pair_keys(row), return_inverse=True)[1]]
                # Every word is followed by another or by the end, so it comes before as often as it is counted.
                sums = np.stack([np.bincount(at, weights, len(vocabulary)) for at, weights in (
                    (places, None), (before, _discounted(n, estimates.pair_shares) / n),
                    (before, estimates.share(_sums(counts)[0])[places] / n))])
            return pa.Table.from_pandas(pd.DataFrame(_asked(row, bits, vocabulary, sums), columns=[
                column.split()[0] for column in _ASKED.split(", ")]).astype({"slice": "int32"}), preserve_index=False)

        self._after = _in_parts(parts, lambda part: _answered(*(
            _lot(rows, parts, part, "block") for rows in (blocks.drop("ids"), counts, self.pair_answers)), sums_after, _ASKED))
        #: For every block, the count of each of its words and what ``_Estimates.after`` needs.
        self.word_answers = _in_parts(parts, lambda part: _summed(_lot(self._after, parts, part, "slice"), kinds=3))

    @cached_property
    def word_table(self) -> DataFrame:
        """All words with their sums, for texts that were not counted with the model's."""
        return _in_parts(self.parts, lambda part: _table(_lot(self._after, self.parts, part, "slice"), kinds=3))

    @cached_property
    def pair_table(self) -> DataFrame:
        """All pairs with their counts, for texts that were not counted with the model's."""
        return _in_parts(self.parts, lambda part: _table(
            _by_row(self.blocks.where("learned"), _pair_counts(self.bits, self.parts, part), _ASKED)))

    def _words(self) -> DataFrame:
        estimates = self.estimates

        def unpack(row):
            sums = np.frombuffer(row.sums, row.type).reshape(3, -1).astype(float)
            found = zip(_hashes(row.keys).view(np.int64), sums[0].astype(int), estimates.share(sums[0]), *estimates.after(sums))
            return (word for word in found if word[1])

        return _by_row(self.word_table, unpack, "word long, n long, share double, total double, backoff double")

    @property
    def singles(self) -> DataFrame:
        return self._words().select("word", "n", "share")

    @property
    def after(self) -> DataFrame:
        return self._words().select(F.col("word").alias("before"), "backoff")

    @property
    def pairs(self) -> DataFrame:
        shares = self.estimates.pair_shares

        def unpack(row):
            vocabulary, before, places = _tokens(row)
            hashes = vocabulary.view(np.int64)
            keys, first, n = np.unique(_pair_keys(row), return_index=True, return_counts=True)
            return zip(hashes[before[first]], hashes[places[first]], n)

        found = _by_row(self.blocks.where("learned"), unpack, "before long, word long, times long").groupBy("before", "word").agg(
            F.sum("times").alias("times"))
        kept = F.col("times") * F.element_at(F.array(*map(F.lit, [*shares, 1.0])), F.least("times", F.lit(DISCOUNTED + 1)).cast("int"))
        totals = self._words().select(F.col("word").alias("before"), "total")
        return found.join(totals, "before").join(self.singles, "word").select(
            "before", "word", F.log10(kept / F.col("total")).alias("log_share"), "n")


def score_texts(docs: DataFrame, model: BackoffModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text, or those of all blocks of ``packed_texts``, under the model.

    Gives the id column, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``base_score`` (add-one single-word log10 probability)
    and ``score``: per token the pair's log10 probability if the pair was seen,
    else the backoff weight of the word before it times the word's own
    probability.  A null text counts as empty: it is one end.  The blocks that
    the model was made from are scored with the counts that they already have.
    """
    blocks = docs if "places" in docs.columns else packed_texts(docs, id_col, text_col)
    estimates, bits, parts = model.estimates, model.bits, model.parts
    if blocks is model.blocks:
        words, pairs = model.word_answers, model.pair_answers
    else:
        lots = max(1, math.ceil((blocks.agg(F.sum("n")).first()[0] or 0) / (SLICE_TOKENS << bits)))
        words = _in_parts(parts, lambda part: _looked_up(_lot(
            _by_row(blocks, _word_counts(bits), _ASKED), parts, part, "slice"), _lot(model.word_table, parts, part, "slice"), 3, lots))
        pairs = _in_parts(parts, lambda part: _looked_up(
            _by_row(blocks, _pair_counts(bits, parts, part), _ASKED), _lot(model.pair_table, parts, part, "slice"), lots=lots))

    def score(block: pa.Table, counts: pd.DataFrame, together: pd.DataFrame) -> pa.Table:
        row = _row(block)
        _, before, places = _tokens(row)
        sums = _sums(counts, 3)
        total, backoff = estimates.after(sums)
        n = sums[0][places]
        n_pair = _sums(together)[0][np.unique(_pair_keys(row), return_inverse=True)[1]]
        shares = np.where(n_pair > 0, _discounted(n_pair, estimates.pair_shares) / np.maximum(total, 1)[before],
                          backoff[before] * estimates.share(n))
        # One more count for every known word and for all unknown ones together: these shares sum to 1.
        base = (n + 1) / (estimates.tokens + estimates.words + 1)
        sizes = np.frombuffer(row.sizes, np.int32).astype(np.int64)
        per_text = lambda values: pa.array(np.add.reduceat(values, np.cumsum(sizes) - sizes))
        return pa.Table.from_arrays(
            [block["ids"].combine_chunks().flatten(), pa.array(sizes), per_text((n > 0).astype(np.int64)),
             per_text(np.log10(base)), per_text(np.log10(shares))], [id_col, "n_tokens", "n_known", "base_score", "score"])

    schema = T.StructType([T.StructField(id_col, blocks.schema["ids"].dataType.elementType), *(
        T.StructField(name, kind) for name, kind in (("n_tokens", T.LongType()), ("n_known", T.LongType()),
                                                     ("base_score", T.DoubleType()), ("score", T.DoubleType())))])
    return _in_parts(parts, lambda part: _answered(*(_lot(rows, parts, part, "block") for rows in (blocks, words, pairs)), score, schema))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; one in seven buckets of ids is never learned from."""
    held_out = id_bucket(F.col("doc_id"), 7) == 2
    blocks = packed_texts(documents(spark, data_dir), learned=~held_out)
    model = BackoffModel(blocks)
    return score_texts(blocks, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
