"""Equal texts found by compressed tries over ranges of the alphabet.

Every whole text is inserted into a radix trie whose terminals hold the least id
of their text.  The work is spread by ranges of the texts' order:

1. Borders between ranges are prefixes, each only as long as it takes to tell
   two neighbours of a sample apart.  So they adapt: texts that share a long
   beginning are still told apart.  The sample only balances the ranges.
2. Before the shuffle each task inserts its texts into a trie of its own and
   passes on only those that are new or lower the least id, so a text with any
   number of copies costs a few rows a task.
3. A range arrives sorted.  Its trie is traversed and emptied whenever it holds
   ``TRIE_CHARACTERS``, so a range may be larger than memory.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tables import unique_columns
from tablewright.llm.words import batches_of

TRIE_CHARACTERS = 16 << 20
SAMPLED_TEXTS_PER_RANGE = 20


def common_length(a: str, b: str) -> int:
    """How many characters two texts have in common at their beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class _Node:
    __slots__ = ("label", "children", "least")

    def __init__(self, label: str, least: object = None):
        self.label, self.children, self.least = label, {}, least


class TextTrie:
    """A compressed trie: edges carry runs of characters, and the node at the
    end of an inserted text carries the least value inserted with it."""

    def __init__(self) -> None:
        self._root = _Node("")
        self.characters = 0

    def insert(self, text: str, value: object) -> bool:
        """Insert a text; False if it was there with a value as small."""
        node, at = self._root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = _Node(text[at:], value)
                self.characters += len(text) - at
                return True
            if not text.startswith(child.label, at):
                same = common_length(child.label, text[at:at + len(child.label)])
                fork = _Node(child.label[:same])
                child.label = child.label[same:]
                fork.children[child.label[0]] = child
                node.children[text[at]] = child = fork
            node, at = child, at + len(child.label)
        if node.least is not None and node.least <= value:
            return False
        node.least = value
        return True

    def terminals(self) -> Iterator[object]:
        """The least value of every inserted text."""
        stack = [self._root]
        while stack:
            node = stack.pop()
            if node.least is not None:
                yield node.least
            stack.extend(node.children.values())


def range_borders(texts: DataFrame, ranges: int) -> list[str]:
    """Prefixes that cut the order of ``texts`` (``text``) into ``ranges`` of
    about as many different texts, from a bounded sample of these."""
    wanted = ranges * SAMPLED_TEXTS_PER_RANGE
    every = max(1, texts.count() // wanted)
    sample = texts.filter(F.pmod(F.xxhash64("text"), F.lit(every)) == 0).distinct()

    def borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordered = sorted(t for b in batches for t in b.column("text").to_pylist())
        picked = [i * len(ordered) // ranges for i in range(1, ranges)] if ordered else []
        cuts = {ordered[i][:common_length(ordered[i - 1], ordered[i]) + 1] for i in picked if i}
        yield pa.RecordBatch.from_arrays([pa.array(sorted(cuts), pa.string())], names=["border"])

    return sorted(r[0] for r in sample.repartition(1).mapInArrow(borders, "border string").collect())


def _first_seen(batches: Iterator[pa.RecordBatch], borders: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows that bring a new text or a lower id, with the range of the text."""
    trie = TextTrie()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        nonlocal trie
        if trie.characters > TRIE_CHARACTERS:
            trie = TextTrie()
        texts, ids = batch.column("text").to_pylist(), batch.column("id").to_pylist()
        new = [i for i, (text, own) in enumerate(zip(texts, ids)) if trie.insert(text, own)]
        kept = batch.take(pa.array(new, pa.int32()))
        return pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array([bisect_right(borders, texts[i]) for i in new], pa.int32())], names=["id", "text", "text_key", "range"])

    yield from batches_of("text", work)(batches)


def _least_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, text_key`` of each text's first document; texts arrive sorted."""
    trie, last, value = TextTrie(), "", None

    def found(values: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v[0] for v in values], kind), pa.array([v[1] for v in values], pa.int64())],
                                          names=["id", "text_key"])

    for batch in batches:
        kind = batch.column("id").type
        for text, own, key in zip(*(batch.column(c).to_pylist() for c in ("text", "id", "text_key"))):
            if trie.characters > TRIE_CHARACTERS and text != last:
                yield found(list(trie.terminals()))
                trie = TextTrie()
            trie.insert(text, (own, key))
            last = text
    rest = list(trie.terminals())
    if rest:
        yield found(rest)


def first_documents(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, text_key`` for every different text: the least id among its
    documents, and the text's 64-bit hash.

    A null text equals an empty one.  Rows without an id are left out, as
    they come before or after no other.
    """
    spark = documents.sparkSession
    texts = (unique_columns(documents, id_column, text_column).toDF("id", "text").filter("id is not null")
             .select("id", F.coalesce("text", F.lit("")).alias("text")))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    borders = spark.sparkContext.broadcast(range_borders(texts.select("text"), ranges))
    kind = texts.schema["id"].dataType.simpleString()
    dealt = texts.withColumn("text_key", F.xxhash64("text")).mapInArrow(
        lambda batches: _first_seen(batches, borders.value), f"id {kind}, text string, text_key bigint, range int")
    return (dealt.repartitionById(ranges, F.col("range")).sortWithinPartitions("text")
            .mapInArrow(_least_ids, f"id {kind}, text_key bigint"))
