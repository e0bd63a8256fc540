"""Token ids of a corpus as Parquet files that training jobs read in part.

Documents are written in ascending order of their ids, one row each, with the
token ids as a list column.  Token ids are dictionary encoded (or delta encoded),
ids and positions delta encoded.  Row groups and pages are kept small enough, and
pages carry indexes, so that a reader which filters by document or needs no token
ids reads only the pages concerned:

    corpus = read_tokens(spark, path)
    corpus.filter("doc_id between 100 and 200").select("tokens")
    corpus.agg(F.sum("n_tokens"))
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm.tables import corpus_table, unique_columns
from tablewright.llm.words import batches_of, text_buffer
from tablewright.session import new_run_dir

END_OF_DOCUMENT = 0
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 64 << 10
PAGE_ROWS = 1_000
_REMEMBERED_PIECES = 600_000
_LETTER = np.array([bytes([b]).isalpha() for b in range(256)])
_SIGN = np.array([32 < b < 127 and not bytes([b]).isalnum() for b in range(256)])


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer's JSON file; by default that of the byte-level
    one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def splits_after_words(tokenizer: str) -> bool:
    """Whether no token of this tokenizer reaches from a word into the white
    space or punctuation behind it, so that pieces of a text can be encoded
    alone."""
    rules = json.loads(tokenizer)
    before = rules.get("pre_tokenizer") or {}
    return (rules.get("normalizer") is None and before.get("type") == "ByteLevel"
            and before.get("use_regex", True) and not before.get("add_prefix_space"))


def pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bounds of the pieces of texts given as UTF-8: each ends before white space
    that follows a character which is none, before a sign that follows a letter
    from A to Z, or at the end of its text.

    A character of one byte is none if above 0x20.  Among longer ones all white
    space starts with the bytes C2 and E1 to E3, whose other characters are left
    within a piece.
    """
    if not len(data):
        return np.zeros(1, np.int64)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    solid = (data > 32) & (data < 127)
    solid[1:] |= (data[1:] >= 128) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    solid[2:] |= (data[2:] >= 128) & (data[:-2] >= 0xE4)
    ends = np.zeros(len(data) + 1, bool)
    ends[1:-1] = (solid[:-1] & space[1:]) | (_LETTER[data[:-1]] & _SIGN[data[1:]])
    ends[offsets] = True
    ends[0] = True
    return np.flatnonzero(ends)


class Encoder:
    """Encodes batches of texts, each different piece of them only once."""

    def __init__(self, tokenizer: str):
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True
        self._by_piece = splits_after_words(tokenizer)
        self._known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as 32-bit integers."""
        new = [t for t in texts if t not in self._known]
        if len(self._known) + len(new) > _REMEMBERED_PIECES:
            self._known, new = {}, texts
        self._known.update(zip(new, (array("i", e.ids).tobytes() for e in self._tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return [self._known[t] for t in texts]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and each text's bounds."""
        if not self._by_piece:
            own = [e.ids for e in self._tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
            return np.array([i for ids in own for i in ids], np.int32), np.concatenate([[0], np.cumsum([len(ids) for ids in own], dtype=np.int64)])
        data, offsets = text_buffer(texts)
        bounds = pieces(data, offsets)
        if len(bounds) == 1:
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        split = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
        different = self._encode(split.dictionary.to_pylist())
        which = split.indices.to_numpy()
        lengths = np.array([len(ids) for ids in different], np.int64) // 4
        first = np.cumsum(lengths) - lengths
        ends = np.concatenate([[0], np.cumsum(lengths[which])])
        at = np.arange(ends[-1]) + np.repeat(first[which] - ends[:-1], lengths[which])
        return np.frombuffer(b"".join(different), np.int32)[at], ends[np.searchsorted(bounds, offsets)]


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
    return Encoder(tokenizer)


def _token_rows(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, part, written = _encoder(tokenizer), TaskContext.get().partitionId(), 0

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        nonlocal written
        ids, bounds = encoder.encode(batch.column("text"))
        n = batch.num_rows
        tokens = np.insert(ids, bounds[1:], end_id)
        bounds = bounds + np.arange(n + 1)
        out = pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.full(n, part, np.int32)), pa.array(written + bounds[:-1]), pa.array(np.diff(bounds)),
             pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens, pa.int32()))],
            names=["doc_id", "part", "start_in_part", "n_tokens", "tokens"])
        written += int(bounds[-1])
        return out

    yield from batches_of("text", work)(batches)


def write_tokens(documents: DataFrame, path: str, tokenizer: str, *, end_id: int = END_OF_DOCUMENT, encoding: str = "dictionary",
                 files: int | None = None, row_group_bytes: int = ROW_GROUP_BYTES, page_bytes: int = PAGE_BYTES, page_rows: int = PAGE_ROWS) -> None:
    """Encode ``documents`` (``doc_id, text``) with a tokenizer (the content of
    its JSON file) and write them below ``path`` as ``files`` ranges of ids.

    ``encoding`` of the token ids is ``dictionary`` or ``delta``.  Every document
    ends with ``end_id``; a null text is an empty one.  Rows without an id come
    first, and rows of the same id in the order of their texts.  Names of special
    tokens in a text are ordinary text.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"unknown encoding {encoding}")
    spark = documents.sparkSession
    rows = unique_columns(documents, "doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    rules = spark.sparkContext.broadcast(tokenizer)
    kind = rows.schema["doc_id"].dataType.simpleString()
    encoded = (rows.repartitionByRange(files or int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id")
               .sortWithinPartitions("doc_id", "text")
               .mapInArrow(lambda batches: _token_rows(batches, rules.value, end_id),
                           f"doc_id {kind}, part int, start_in_part bigint, n_tokens bigint, tokens array<int>"))
    (encoded.write.option("parquet.writer.version", "v2").option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#tokens.list.element", str(encoding == "dictionary").lower())
     .option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .option("parquet.page.row.count.limit", page_rows).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, tokens`` of the files below ``path``; ``start``
    is the number of token ids in all documents before.  Only the columns and
    pages that a query needs are read."""
    rows = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    # One row for each file, however many documents these hold.
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("earlier") + F.col("start_in_part")).alias("start"), "n_tokens", "tokens")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32`` in place of the ids: the CRC-32 of a
    document's ids as little-endian unsigned 32-bit integers."""
    kept = [f for f in tokens.schema.fields if f.name != "tokens"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids, bounds = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], pa.array(sums, pa.int64())],
                                             names=[*[f.name for f in kept], "ids_crc32"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["ids_crc32 bigint"])
    return tokens.mapInArrow(work, schema)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole ``documents`` table as token files, and describe each
    document as it is read back from them."""
    path = f"{new_run_dir(spark, 'token-files')}/tokens"
    write_tokens(corpus_table(spark, folder, "documents"), path, read_tokenizer())
    return token_checksums(read_tokens(spark, path))
