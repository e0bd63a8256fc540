"""Token totals kept up to date from batches of changes.

A batch inserts, revises and deletes documents.  Each change is turned into
signed entries: the document's earlier count is taken away and its new count,
if it has one, is added.  Totals by source, language and tokenizer are sums of
signed entries, so a batch costs its own text and a look at the ledger of
counts, never a recount of the corpus.

A batch is committed in two steps that both carry its key: its entries are
appended to the ledger, then their sums are added to the totals.  A key that a
step has already recorded is skipped, so a batch may be sent again, also after a
stop between the steps.
"""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.scratch import Scratch
from tablewright.llm.tables import unique_columns
from tablewright.llm.words import batches_of
from tablewright.operators.publish import Warehouse

# How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONGEST_SPACE = 10_000
KEYS = ["source", "lang", "tokenizer"]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's version name and the content of its rank file."""

    version: str
    ranks: bytes

    @staticmethod
    def read(path: str | None = None) -> "Vocabulary":
        """Read a ``.tiktoken`` rank file; by default the English one in the
        folder that ``TOKENIZER_DIR`` names."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        with open(path, "rb") as file:
            return Vocabulary(os.path.splitext(os.path.basename(path))[0], file.read())


@lru_cache(maxsize=2)
def _encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
    return tiktoken.Encoding(vocabulary.version, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _parts(text: str) -> list[str]:
    """The text, cut wherever ``LONGEST_SPACE`` characters of white space follow
    one another: the split pattern cannot take runs of any length."""
    if len(text) <= LONGEST_SPACE:
        return [text]
    cuts = [0, *(c for run in re.finditer(r"\s+", text) for c in range(run.start() + LONGEST_SPACE, run.end(), LONGEST_SPACE)), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def count_tokens(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``texts`` with ``tokens`` in place of ``text``; a null text has none.
    White space longer than ``LONGEST_SPACE`` characters counts in parts."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [f for f in texts.schema.fields if f.name != "text"]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode = _encoding(shared.value).encode_ordinary
        counts = pa.array([sum(len(encode(part)) for part in _parts(t)) for t in batch.column("text").to_pylist()], pa.int64())
        return pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], counts], names=[*[f.name for f in kept], "tokens"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["tokens bigint"])
    return texts.withColumn("text", F.coalesce("text", F.lit(""))).mapInArrow(batches_of("text", work), schema)


class TokenTotals:
    """Totals and their ledger, kept as tables of a :class:`Warehouse`."""

    def __init__(self, warehouse: Warehouse, vocabulary: Vocabulary):
        self._warehouse = warehouse
        self._vocabulary = vocabulary

    def apply(self, changes: DataFrame, batch: str) -> None:
        """Apply ``changes`` (``change, change_no, doc_id, text, source, lang``).

        ``change`` is ``insert``, ``revise`` or ``delete``.  Inserting a known
        document revises it, revising an unknown one inserts it, and deleting
        an unknown one does nothing.  Of several changes to one document the
        one with the greatest ``change_no`` holds, of equal ones the one with
        the most tokens.  Changes without a ``doc_id`` or of another kind are
        ignored.  Null sources and languages are keys of their own.
        """
        if batch not in self._warehouse.applied_runs("ledger"):
            self._warehouse.publish("ledger", self._entries(changes, batch), mode="append", run_key=batch)
        if batch not in self._warehouse.applied_runs("totals"):
            sums = (self._warehouse.read("ledger").filter(F.col("batch") == batch)
                    .select(*KEYS, F.col("sign").alias("documents"), (F.col("sign") * F.col("tokens")).alias("tokens")))
            if self._warehouse.exists("totals"):
                sums = sums.unionByName(self.read())
            totals = (sums.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                      .filter("documents <> 0 or tokens <> 0"))
            self._warehouse.publish("totals", totals, run_key=batch)

    def read(self) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens``."""
        return self._warehouse.read("totals")

    def _entries(self, changes: DataFrame, batch: str) -> DataFrame:
        rows = (unique_columns(changes, "change", "change_no", "doc_id", "text", "source", "lang")
                .filter("doc_id is not null and change in ('insert', 'revise', 'delete')")
                .withColumn("text", F.when(F.col("change") != "delete", F.col("text"))))
        last = F.max(F.struct("change_no", "tokens", "change", "source", "lang")).alias("last")
        latest = Scratch(changes.sparkSession, "token-totals").write(
            count_tokens(rows, self._vocabulary).groupBy("doc_id").agg(last).select("doc_id", "last.*"), "latest")
        added = latest.filter("change <> 'delete'").select(
            "doc_id", "source", "lang", F.lit(self._vocabulary.version).alias("tokenizer"), "tokens", F.lit(1).alias("sign"))
        if self._warehouse.exists("ledger"):
            before = (self._warehouse.read("ledger").join(latest.select("doc_id"), "doc_id", "left_semi")
                      .groupBy("doc_id", *KEYS).agg(F.sum(F.col("sign") * F.col("tokens")).alias("tokens"), F.sum("sign").alias("held"))
                      .filter("held > 0").select("doc_id", *KEYS, "tokens", F.lit(-1).alias("sign")))
            added = added.unionByName(before)
        return added.withColumn("batch", F.lit(batch))
