"""Finding and removing benchmark passages in training texts.

Benchmark texts are cut into windows of consecutive words, and the hashes of
all windows go to every worker.  A training text's own windows are looked up
there; a hit counts only once its words have been compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulo.llm.columns import documents, stored

#: Words of a window.
WINDOW = 10
#: Benchmark text sent to the workers at once.  A larger benchmark is searched for in several passes.
PART_BYTES = 32_000_000
#: Text hashed at once, unless one word is longer: bounds the memory beside the text itself.
BLOCK_BYTES = 1 << 20

FOUND = "struct<n_words:long,spans:array<struct<start:long,end:long,n_words:long>>,items:array<string>>"
_FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([
    ("start", pa.int64()), ("end", pa.int64()), ("n_words", pa.int64())]))), ("items", pa.list_(pa.string()))])

# Each byte as it stands in a word: digits, letters (A-Z as a-z) and all bytes of other scripts; 0 between words.
_FOLDED = np.zeros(256, dtype=np.uint8)
for _byte in [*range(48, 58), *range(97, 123), *range(128, 256)]:
    _FOLDED[_byte] = _byte
_FOLDED[65:91] = np.arange(97, 123)

# A word's hash is the sum of its bytes times powers of an odd number, so sums over a whole block give all of them.
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]), dtype=np.uint64)


class Words:
    """The words of a UTF-8 text: where each begins and ends, and its hash."""

    def __init__(self, raw: np.ndarray, breaks: np.ndarray | None = None):
        self.folded = _FOLDED[raw]
        inside = np.concatenate([[False], self.folded != 0, [False]])
        turns = inside[1:] != inside[:-1]
        if breaks is not None:  # words do not run on from one text into the next
            both = breaks[inside[breaks] & inside[breaks + 1]]
            self.starts = np.sort(np.concatenate([np.flatnonzero(turns)[::2], both]))
            self.ends = np.sort(np.concatenate([np.flatnonzero(turns)[1::2], both]))
        else:
            self.starts, self.ends = np.flatnonzero(turns).reshape(-1, 2).T
        self.hashes = np.zeros(len(self.starts), np.uint64)
        at = 0
        while at < len(self.starts):
            low = self.starts[at]
            stop = max(at + 1, int(np.searchsorted(self.ends, low + BLOCK_BYTES, "right")))
            self.hashes[at:stop] = self._hash(int(low), self.starts[at:stop] - low, self.ends[at:stop] - low)
            at = stop

    def _hash(self, low: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        n = int(ends[-1])
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.folded[low:low + n] * _powers(_STEP, n)[:n], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * _powers(_BACK, n)[starts]
        return hashes ^ (hashes >> np.uint64(29))

    def windows(self, size: int) -> np.ndarray:
        """The hash of every window of ``size`` words, by its first word."""
        n = max(0, len(self.hashes) - size + 1)
        total = np.zeros(n, np.uint64)
        for i in range(size):
            total = total * np.uint64(_STEP) + self.hashes[i:i + n]
        return total

    def text(self, first: int, size: int) -> bytes:
        """The words of a window, joined by spaces."""
        return b" ".join(self.folded[a:b].tobytes() for a, b in zip(self.starts[first:first + size], self.ends[first:first + size]))


@dataclass
class WindowSet:
    """All windows of some items: per size the sorted hashes, and per window's words the items that hold it."""

    hashes: dict[int, np.ndarray]
    items: dict[bytes, list[str]]

    @classmethod
    def of(cls, rows: list[tuple[str, str]], window: int) -> WindowSet:
        hashes: dict[int, set[int]] = {}
        items: dict[bytes, list[str]] = {}
        for item, text in rows:
            found = Words(np.frombuffer(text.encode("utf-8", "replace"), np.uint8))
            size = min(window, len(found.starts))
            if size:
                hashes.setdefault(size, set()).update(found.windows(size).tolist())
                for words in {found.text(i, size) for i in range(len(found.starts) - size + 1)}:
                    items.setdefault(words, []).append(item)
        return cls({size: np.array(sorted(found), np.uint64) for size, found in hashes.items()}, items)

    def search(self, texts: Words) -> list[tuple[int, int, list[str]]]:
        """First word, size and items of every window that is in the set."""
        hits = []
        for size, known in self.hashes.items():
            seen = texts.windows(size)
            places = np.minimum(np.searchsorted(known, seen), len(known) - 1)
            for at in np.flatnonzero(known[places] == seen).tolist():
                held_by = self.items.get(texts.text(at, size))
                if held_by:
                    hits.append((at, size, held_by))
        return hits


def _groups(offsets: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of texts to search together: up to a block of bytes, or one longer text."""
    groups, first = [], 0
    while first < len(offsets) - 1:
        stop = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        groups.append((first, stop))
        first = stop
    return groups


def _scan(texts: pa.Array, earlier: list, windows: WindowSet) -> pa.Array:
    """Search every text of a batch, adding to what ``earlier`` passes found in it."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_binary())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    out = []
    for first, stop in _groups(offsets):
        base = offsets[first]
        raw, ends = data[base:offsets[stop]], offsets[first + 1:stop + 1] - base
        words = Words(raw, np.unique(ends[:-1]))
        bounds = np.concatenate([[0], np.searchsorted(words.starts, ends)])
        hit = np.zeros(len(words.starts), bool)
        items: dict[int, set[str]] = {}
        for at, size, held_by in windows.search(words):
            text = int(np.searchsorted(bounds, at, "right")) - 1
            if at + size <= bounds[text + 1]:  # not a window over two texts
                hit[at:at + size] = True
                items.setdefault(text, set()).update(held_by)
        for i in range(stop - first):
            low, high = int(bounds[i]), int(bounds[i + 1])
            known = earlier[first + i] or {"spans": [], "items": []}
            spans = known["spans"]
            if i in items:
                begin = int(ends[i - 1]) if i else 0
                # Bytes that go on a character begin none: counting the others gives places in characters.
                chars = np.concatenate([[0], np.cumsum((raw[begin:ends[i]] & 0xC0) != 0x80)])
                starts, stops = chars[words.starts[low:high] - begin], chars[words.ends[low:high] - begin]
                mine = hit[low:high]
                for span in spans:
                    mine |= (starts >= span["start"]) & (starts < span["end"])
                edges = np.flatnonzero(np.diff(np.concatenate([[0], mine, [0]]))).reshape(-1, 2).tolist()
                spans = [{"start": int(starts[a]), "end": int(stops[b - 1]), "n_words": b - a} for a, b in edges]
            out.append({"n_words": high - low, "spans": spans, "items": sorted(items.get(i, set()) | set(known["items"]))})
    return pa.array(out, _FOUND)


def _scanner(windows: Broadcast):
    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        return _scan(texts, earlier.to_pylist(), windows.value)

    return scan


def _parts(items: DataFrame, id_col: str, text_col: str, part_bytes: int):
    """The items as lists of (id, text), each of a bounded size."""
    rows = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).alias("text")).where("text != ''")
    n_parts = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes + 1
    for part in range(n_parts):
        yield [(row.id, row.text) for row in rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_parts)) == part).collect()]


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "item_id", text_col: str = "text",
               part_bytes: int = PART_BYTES) -> DataFrame:
    """Where texts of ``docs`` hold passages of ``items``.

    Words are runs of digits, letters and non-ASCII characters; A-Z count as
    a-z.  A text and an item share a passage if they share ``window``
    consecutive words, or all words of an item that has fewer.

    Gives one row per row of ``docs``: ``row``, a struct of its columns, and
    ``found``, with ``n_words`` of the text, ``spans`` (maximal runs of shared
    words: first character, character after the last, number of words) and
    ``items``, the sorted ids (as text) of the items found.  Null and empty
    texts have no words and no items; an item without words is in no text; a
    null item id counts as ''; rows of one id count as one item.
    """
    found = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.lit(None).cast(FOUND).alias("found"))
    for number, part in enumerate(_parts(items, id_col, text_col, part_bytes)):
        if number:  # one part at a time is in a worker's memory
            found = stored(found, "contamination")
        scan = _scanner(docs.sparkSession.sparkContext.broadcast(WindowSet.of(part, window)))
        found = found.select("row", scan(F.col("row.text"), F.col("found")).alias("found"))
    return found


def remove_items(docs: DataFrame, items: DataFrame, whole_documents: bool = False, **options) -> DataFrame:
    """``docs`` without the passages that they share with ``items``, or without the documents that hold any."""
    found = find_items(docs, items, **options)
    if whole_documents:
        return found.where(F.size("found.items") == 0).select("row.*")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            edges = [0, *(place for span in found for place in (span["start"], span["end"])), None]
            kept.append(text if not found else "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return pa.array(kept, pa.string())

    text = cut(F.col("row.text"), F.col("found.spans"))
    return found.select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = find_items(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda total, span: total + span["n_words"])
    return found.select(
        "row.doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (F.size("found.items") > 0).alias("contaminated"))
