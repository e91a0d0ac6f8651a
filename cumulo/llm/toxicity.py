"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulo.llm.columns import documents, id_bucket

#: Hash buckets of terms.
BUCKETS = 1 << 18
#: Labelled texts that the model is fitted on, at most; drawn by hash.
LABELLED_TEXTS = 20_000
FACTORS = 8
#: Texts in a step of the fit, and steps at least; every text is seen five times or more.
BATCH = 256
STEPS = 200
#: From this much evidence on a term counts fully, and below it in proportion, but never less than the second value.
FULL_EVIDENCE = 60.0
LEAST_VALUE = 0.01


def hashed_terms(text: Column) -> Column:
    """Buckets of the different words of a text, without case and punctuation."""
    found = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(found, lambda term: F.pmod(F.xxhash64(term), F.lit(BUCKETS)).cast("int")))


class _Batch:
    """Texts that the fit looks at together, with their terms in two orders: by text and by term."""

    def __init__(self, lists: list[np.ndarray], labels: np.ndarray):
        self.labels = labels
        sizes = np.array([len(terms) for terms in lists])
        self.texts = np.cumsum(sizes) - sizes
        self.used, self.at = np.unique(np.concatenate(lists), return_inverse=True)
        order = np.argsort(self.at, kind="stable")
        self.rows = np.repeat(np.arange(len(lists)), sizes)[order]
        self.firsts = np.searchsorted(self.at[order], np.arange(len(self.used)))


class FactorizationMachine:
    """Logistic model with a weight for each term and, by factors, for each pair of terms.

    Two terms may thus tell more together than their weights add up to.  Every
    term of the labelled texts takes part.  One whose presence hardly depends
    on the label counts for less, so that many such terms do not drown the
    others.  Scores are calibrated on texts that a first fit has not seen.
    """

    def __init__(self, lists: list[np.ndarray], labels: np.ndarray, rate: float = 0.1):
        self.scale, self.shift = 1.0, 0.0
        unseen = np.arange(len(lists)) % 4 == 0
        self._fit([terms for terms, out in zip(lists, unseen, strict=True) if not out], labels[~unseen], rate)
        if unseen.any():
            kept_out = [terms for terms, out in zip(lists, unseen, strict=True) if out]
            raw = self._raw(np.concatenate(kept_out), np.array([len(terms) for terms in kept_out]))
            self.scale, self.shift = _calibration(raw, labels[unseen])
        self._fit(lists, labels, rate)

    def _fit(self, lists: list[np.ndarray], labels: np.ndarray, rate: float) -> None:
        rng = np.random.default_rng(0)
        seen, with_toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
        for terms, label in zip(lists, labels, strict=True):
            np.add.at(seen, terms, 1)
            np.add.at(with_toxic, terms, label)
        self.terms = np.flatnonzero(seen)
        self.place = np.full(BUCKETS, -1)
        self.place[self.terms] = np.arange(len(self.terms))
        evidence = _evidence(seen[self.terms], with_toxic[self.terms], labels)
        values = np.clip(evidence / FULL_EVIDENCE, LEAST_VALUE, 1).astype(np.float32)[:, None]

        share = (labels.sum() + 1) / (len(labels) + 2)
        self.bias = float(np.log(share / (1 - share)))
        # The first column has the terms' own weights, the others their factors.
        weights = rng.normal(0, 0.01, (len(self.terms), 1 + FACTORS)).astype(np.float32)
        weights[:, 0] = 0
        squares, bias_squares = np.full_like(weights, 1e-8), 1e-8
        filled = np.array([i for i in rng.permutation(len(lists)) if len(lists[i])], np.int64)
        parts = [filled[start:start + BATCH] for start in range(0, len(filled), BATCH)]
        for _ in range(max(5, -(-STEPS // len(parts))) if parts else 0):
            for part in (parts[i] for i in rng.permutation(len(parts))):
                # Made anew in each pass, so that the terms are held in memory once.
                batch = _Batch([self.place[lists[i]] for i in part], labels[part].astype(np.float32))
                value = values[batch.used]
                own = weights[batch.used] * value
                sums = np.add.reduceat(own[batch.at], batch.texts, axis=0)
                alone = np.add.reduceat((own[:, 1:] ** 2).sum(axis=1)[batch.at], batch.texts)
                raw = self.bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - alone)
                error = ((_logistic(raw) - batch.labels) / len(batch.labels)).astype(np.float32)
                sums[:, 0] = 1
                gradient = np.add.reduceat((sums * error[:, None])[batch.rows], batch.firsts, axis=0)
                gradient[:, 1:] -= gradient[:, :1] * own[:, 1:]
                gradient *= value
                gradient[:, 1:] += 1e-3 * weights[batch.used, 1:]
                squares[batch.used] += gradient ** 2
                weights[batch.used] -= rate * gradient / np.sqrt(squares[batch.used])
                bias_squares += float(error.sum()) ** 2
                self.bias -= rate * float(error.sum()) / bias_squares ** 0.5
        self.weights = weights * values

    def _raw(self, flat: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        at = self.place[flat]
        rows, at = np.repeat(np.arange(len(lengths)), lengths)[at >= 0], at[at >= 0]
        total = lambda values: np.bincount(rows, weights=values, minlength=len(lengths))
        result = self.bias + total(self.weights[at, 0])
        for factor in self.weights[:, 1:].T:
            result += 0.5 * (total(factor[at]) ** 2 - total(factor[at] ** 2))
        return result

    def score(self, flat: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Scores of texts whose terms stand one after another in ``flat``."""
        return _logistic(self.scale * self._raw(flat, lengths) + self.shift)


def _logistic(raw: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(raw, -50, 50)))


def _evidence(seen: np.ndarray, with_toxic: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How much each term's presence depends on the label: the likelihood-ratio statistic, about 1 by chance."""
    total, positive = max(len(labels), 1), labels.sum()

    def part(count, expected):
        return np.where(count > 0, count * np.log(np.maximum(count, 1e-9) / np.maximum(expected, 1e-9)), 0)

    return 2 * (part(with_toxic, seen * positive / total) + part(seen - with_toxic, seen * (1 - positive / total))
                + part(positive - with_toxic, (total - seen) * positive / total)
                + part(total - positive - seen + with_toxic, (total - seen) * (1 - positive / total)))


def _calibration(raw: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift under which raw scores give the likeliest labels; 1 and 0 if higher scores do not mean more of them."""
    columns, start = np.column_stack([raw, np.ones(len(raw))]), np.array([1.0, 0.0])

    def loss(line):
        return np.logaddexp(0, columns @ line).sum() - labels @ (columns @ line) + 0.005 * ((line - start) ** 2).sum()

    line = start
    for _ in range(50):
        chance = _logistic(columns @ line)
        slope = columns.T @ (chance - labels) + 0.01 * (line - start)
        step = np.linalg.solve((columns * (chance * (1 - chance))[:, None]).T @ columns + 0.01 * np.eye(2), slope)
        while loss(line - step) > loss(line) and np.abs(step).max() > 1e-6:
            step = step / 2
        line = line - step
    return (float(line[0]), float(line[1])) if line[0] > 0 else (1.0, 0.0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, bound: int = LABELLED_TEXTS) -> FactorizationMachine:
    """Fit the model on up to ``bound`` texts of ``docs`` that ``labels`` marks as toxic (1) or not (0)."""
    drawn = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(bound)
    rows = docs.select("doc_id", hashed_terms(F.col("text")).alias("terms")).join(F.broadcast(drawn), "doc_id").select(
        "doc_id", "terms", "toxic").toPandas().sort_values("doc_id", kind="stable")
    return FactorizationMachine([np.asarray(terms) for terms in rows.terms], rows.toxic.to_numpy(float))


def score_toxicity(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: the id column, ``score`` from 0 to 1, and ``predicted``, 1 from a score of 0.5.

    A null text counts as empty; it gets the score of a text without any known term.
    """
    @F.arrow_udf("double")
    def score(terms: pa.Array) -> pa.Array:
        return pa.array(model.score(terms.flatten().to_numpy(zero_copy_only=False), terms.value_lengths().to_numpy(zero_copy_only=False)))

    scored = docs.select(F.col(id_col), score(hashed_terms(F.col(text_col))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; documents whose id falls into the first of five buckets are never learned from."""
    docs = documents(spark, data_dir)
    held_out = id_bucket(F.col("doc_id"), 5) == 0
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where(~held_out)
    return score_toxicity(docs, fit_toxicity(docs, labels)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
