"""Quality of documents by nearest-neighbour voting among latent vectors.

A text's terms say how it is written rather than what about: the shape of each
word (letter case, symbols around it, length), pairs of shapes, repetitions of
the word before, and its hashed words.  Term counts are damped, weighted by
their rarity over all documents, and projected onto the leading singular
vectors of a bounded sample of labelled texts.  The labelled vectors are
broadcast; every document's cosine with each of them is computed in blocks, and
its nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tables import corpus_table, id_remainder, unique_columns
from tablewright.llm.words import batches_of, hash_spans, mix, text_buffer, word_spans

SHAPES, WORDS = 2048, 2048
TERMS = SHAPES + WORDS
DIMENSIONS = 48
NEIGHBOURS = 15
MOST_REFERENCES = 3000
_BLOCK = 256

# Kinds of byte: 0 other symbol, 1 lower case, 2 upper case, 3 digit, 4 part of
# a longer UTF-8 character, 5 sentence mark, 6 table or markup mark.
_KIND = np.zeros(256, np.int64)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 1, 2, 3, 4
_KIND[[ord(c) for c in ".,;:'\"()-"]] = 5
_KIND[[ord(c) for c in "|<>{}[]=_/\\"]] = 6


def term_counts(texts: pa.Array) -> np.ndarray:
    """Damped term counts, a row of ``TERMS`` for each text."""
    data, offsets = text_buffer(texts)
    starts, ends, bounds = word_spans(data, offsets)
    n = len(texts)
    if not len(starts):
        return np.zeros((n, TERMS), np.float32)
    hashes = hash_spans(data, starts, ends)
    second = _KIND[data[np.minimum(starts + 1, ends - 1)]]
    length = np.minimum(np.log2(ends - starts).astype(np.int64), 3)
    repeated = np.zeros(len(starts), np.int64)
    repeated[1:] = hashes[1:] == hashes[:-1]
    shape = (((_KIND[data[starts]] * 7 + second) * 7 + _KIND[data[ends - 1]]) * 4 + length) * 2 + repeated
    pair = np.zeros(len(shape), np.int64)
    pair[1:] = shape[1:] * 2801 + shape[:-1] + 1
    text = np.repeat(np.arange(n), np.diff(bounds)) * TERMS
    place = lambda values, size: (mix(values.astype(np.uint64)) % np.uint64(size)).astype(np.int64)
    terms = np.concatenate([text + place(shape, SHAPES // 2), text + SHAPES // 2 + place(pair, SHAPES // 2),
                            text + SHAPES + (hashes % np.uint64(WORDS)).astype(np.int64)])
    counts = np.bincount(terms, minlength=n * TERMS).reshape(n, TERMS)
    return np.log1p(counts).astype(np.float32)


@dataclass
class NeighbourVote:
    """Labelled latent vectors and the projection that leads to them."""

    rarity: np.ndarray
    basis: np.ndarray
    references: np.ndarray
    labels: np.ndarray

    @staticmethod
    def fit(rarity: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> "NeighbourVote":
        weighted = _unit(counts * rarity)
        rng = np.random.default_rng(3)
        width = min(DIMENSIONS, *weighted.shape)
        found = rng.standard_normal((weighted.shape[1], width)).astype(np.float32)
        for _ in range(6):  # subspace iteration towards the leading right singular vectors
            found, _ = np.linalg.qr(weighted.T @ (weighted @ found))
        return NeighbourVote(rarity, found, _unit(weighted @ found), labels.astype(np.float32))

    def score(self, texts: pa.Array) -> np.ndarray:
        """The similarity-weighted share of label 1 among the nearest labelled
        texts; the share among all of them where no neighbour is similar."""
        out = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5, np.float64)
        if not len(self.labels):
            return out
        near = min(NEIGHBOURS, len(self.labels))
        for a in range(0, len(texts), _BLOCK):
            vectors = _unit((term_counts(texts.slice(a, _BLOCK)) * self.rarity) @ self.basis)
            cosine = vectors @ self.references.T
            nearest = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
            weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 0) ** 4
            total = weight.sum(axis=1)
            votes = (weight * self.labels[nearest]).sum(axis=1)
            np.divide(votes, total, out=out[a:a + _BLOCK], where=total > 1e-9)
        return np.clip(out, 0, 1)


def _unit(x: np.ndarray) -> np.ndarray:
    return (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def term_rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequencies of the hashed terms over all rows."""
    def count(batches):
        seen, rows = np.zeros(TERMS, np.int64), 0
        for batch in batches:
            for a in range(0, batch.num_rows, _BLOCK):
                part = term_counts(batch.column("text").slice(a, _BLOCK))
                seen += (part > 0).sum(axis=0)
                rows += len(part)
        yield pa.RecordBatch.from_arrays([pa.array([np.append(seen, rows)], pa.list_(pa.int64()))], names=["seen"])

    parts = texts.mapInArrow(count, "seen array<bigint>").select(F.posexplode("seen").alias("term", "seen"))
    totals = np.zeros(TERMS + 1)
    for row in parts.groupBy("term").agg(F.sum("seen").alias("seen")).collect():  # TERMS + 1 rows
        totals[row["term"]] = row["seen"]
    return np.log((1 + totals[-1]) / (1 + totals[:-1])).astype(np.float32) + np.float32(0.1)


def fit_neighbour_vote(documents: DataFrame, labels: DataFrame, label: str,
                       most_references: int = MOST_REFERENCES) -> NeighbourVote:
    """Fit on at most about ``most_references`` labelled rows, chosen by a hash
    of the id; term rarity covers every document."""
    texts = unique_columns(documents, "doc_id", "text").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = unique_columns(labels, "doc_id", label).toDF("doc_id", "label").filter("label is not null and doc_id is not null")
    share = min(1.0, most_references / max(1, known.count()))
    sample = known.filter(F.pmod(F.xxhash64(F.lit("reference"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = [(np.flatnonzero(c), c[c > 0]) for a in range(0, batch.num_rows, _BLOCK)
                 for c in term_counts(batch.column("text").slice(a, _BLOCK))]
        return pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array([t.astype(np.int16) for t, _ in lists], pa.list_(pa.int16())),
             pa.array([w for _, w in lists], pa.list_(pa.float32()))], names=["label", "terms", "counts"])

    rows = (texts.join(F.broadcast(sample), "doc_id").select(F.col("label").cast("int").alias("label"), "text")
            .mapInArrow(batches_of("text", terms), "label int, terms array<smallint>, counts array<float>").toArrow())
    counts = np.zeros((rows.num_rows, TERMS), np.float32)
    for i, (t, c) in enumerate(zip(rows.column("terms"), rows.column("counts"))):
        counts[i, t.values.to_numpy()] = c.values.to_numpy()
    rarity = term_rarity(texts.select("text"))
    if not rows.num_rows:
        return NeighbourVote(rarity, np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.float32))
    return NeighbourVote.fit(rarity, counts, rows.column("label").to_numpy())


def score_quality(documents: DataFrame, model: NeighbourVote) -> DataFrame:
    """``doc_id, score`` for every row; null and blank texts get the share of
    label 1 among the references, and so does every text if there are none."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    docs = unique_columns(documents, "doc_id", "text").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.score(batch.column("text")))],
                                          names=["doc_id", "score"])

    return docs.mapInArrow(batches_of("text", work), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the
    labels; ``held_out`` marks the documents of the other third."""
    documents, labels = corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels")
    model = fit_neighbour_vote(documents, labels.filter(id_remainder("doc_id", 3) != 1), "quality")
    return score_quality(documents, model).select(
        "doc_id", F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
