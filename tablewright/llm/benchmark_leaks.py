"""Finding benchmark items inside documents by size-partitioned containment search.

A benchmark item is a short set of five-word shingles and a document a long
one, so their Jaccard similarity says little.  The search therefore follows the
size-partitioned MinHash scheme of LSH Ensemble: items are divided into classes
of similar size, and each class is compared with windows of a document that are
at most one and a half times as long as the class's largest item.  Within such
a window a contained item has a Jaccard similarity of a third or more, which
``HASHES`` independent MinHash values cannot miss in practice (1 in 3,000 at the
containment threshold).  Each candidate is then verified by exact containment:
the share of the item's shingles that the whole document holds.

Items are a stated query set: they are broadcast in blocks of ``BLOCK_ITEMS``,
and each block scans all documents once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tables import corpus_table, unique_columns
from tablewright.llm.words import SHINGLE_WORDS, batches_of, hash_words, normalized_words, shingles

CONTAINMENT = 0.8
HASHES = 20
SIZE_RATIO = 1.5
BLOCK_ITEMS = 20_000
_ODD = np.random.default_rng(11).integers(0, 2**62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class ItemIndex:
    """MinHash values of a block of items by size class, and their shingles."""

    def __init__(self, numbers: np.ndarray, values: np.ndarray, bounds: np.ndarray):
        self.numbers = numbers
        self.sets = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        self.classes: list[tuple[int, list[tuple[np.ndarray, np.ndarray]]]] = []
        size, smallest = np.array([len(s) for s in self.sets]), 0
        while (size > smallest).any():
            least = int(size[size > smallest].min())
            largest = max(least, int(least * SIZE_RATIO))
            members = np.flatnonzero((size >= least) & (size <= largest))
            tables = []
            for odd in _ODD:
                low = np.array([(self.sets[i] * odd).min() for i in members], np.uint64)
                order = np.argsort(low, kind="stable")
                tables.append((low[order], members[order]))
            # A window spans three half-blocks, and any run of ``largest`` shingles lies in one.
            self.classes.append((max(1, -(-largest // 2)), tables))
            smallest = largest

    def candidates(self, values: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of text and item that share a MinHash value in some window."""
        found: set[tuple[int, int]] = set()
        lengths = np.diff(bounds)
        full = np.flatnonzero(lengths)
        if not len(full):
            return found
        hashed = np.empty_like(values)
        layouts = []
        for half, _ in self.classes:
            blocks = -(-lengths[full] // half)
            first = np.concatenate([[0], np.cumsum(blocks)])
            text = np.repeat(full, blocks)
            starts = np.repeat(bounds[full], blocks) + half * (np.arange(first[-1]) - np.repeat(first[:-1], blocks))
            layouts.append((text, starts))
        for k, odd in enumerate(_ODD):
            np.multiply(values, odd, out=hashed)
            for (text, starts), (_, tables) in zip(layouts, self.classes):
                low = np.minimum.reduceat(hashed, starts)
                window = low.copy()
                for step in (1, 2):
                    same = text[step:] == text[:-step]
                    np.minimum(window[:-step], low[step:], out=window[:-step], where=same)
                keys, items = tables[k]
                left = np.searchsorted(keys, window)
                for w in np.flatnonzero(keys[np.minimum(left, len(keys) - 1)] == window):
                    for i in range(left[w], int(np.searchsorted(keys, window[w], "right"))):
                        found.add((int(text[w]), int(items[i])))
        return found

    def leaks(self, values: np.ndarray, bounds: np.ndarray, containment: float) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, shared shingles and item shingles of each verified pair."""
        by_text: dict[int, list[int]] = {}
        for text, item in sorted(self.candidates(values, bounds)):
            by_text.setdefault(text, []).append(item)
        for text, items in by_text.items():
            own = np.unique(values[bounds[text]:bounds[text + 1]])
            for item in items:
                wanted = self.sets[item]
                at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                shared = int((own[at] == wanted).sum())
                if shared >= containment * len(wanted) - 1e-9:
                    yield text, item, shared, len(wanted)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text_column: str = "text",
                    containment: float = CONTAINMENT) -> DataFrame:
    """``id_column, item_column, shared_shingles, item_shingles, containment``:
    one row per document and benchmark item whose shingles the document holds
    to ``containment`` or more.

    Letter case, punctuation and white space do not matter.  Items of fewer
    than five words have no shingle of their own length in a longer text and
    are left out, as are null and empty texts.  Repeated documents or items
    give repeated rows; a null id is carried as it is.
    """
    spark = documents.sparkSession
    docs = unique_columns(documents, id_column, text_column).toDF("id", "text")
    items = unique_columns(benchmark, item_column, item_text_column).toDF("item", "text")
    kinds = docs.schema["id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    schema = f"id {kinds[0]}, item {kinds[1]}, shared_shingles int, item_shingles int"
    words = docs.select("id", normalized_words(F.col("text")).alias("words"))
    prepared = items.select("item", normalized_words(F.col("text")).alias("words")).filter(
        F.size(F.split("words", " ")) >= SHINGLE_WORDS)

    found: list[DataFrame] = []
    block: list = []

    def search(rows: list) -> None:
        values, bounds = shingles(*hash_words(pa.array([r["words"] for r in rows], pa.string())))
        index = spark.sparkContext.broadcast(
            (ItemIndex(np.arange(len(rows)), values, bounds), pa.array([r["item"] for r in rows])))

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            own, names = index.value
            hits = list(own.leaks(*shingles(*hash_words(batch.column("words"))), containment))
            text, item, shared, size = (pa.array([h[i] for h in hits], pa.int32()) for i in range(4))
            return pa.RecordBatch.from_arrays([batch.column("id").take(text), names.take(item), shared, size],
                                              names=["id", "item", "shared_shingles", "item_shingles"])

        found.append(words.mapInArrow(batches_of("words", work), schema))

    for row in prepared.toLocalIterator():
        block.append(row)
        if len(block) == BLOCK_ITEMS:
            search(block)
            block = []
    if block:
        search(block)
    result = found[0] if found else spark.createDataFrame([], schema)
    for more in found[1:]:
        result = result.union(more)
    return result.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "shared_shingles", "item_shingles",
                         (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"))


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in the ``documents`` table."""
    return benchmark_leaks(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
