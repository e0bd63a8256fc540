"""SimHash fingerprints of documents, and a search within a Hamming radius.

Every pair of neighbouring words is a term; its 64-bit hash votes on each bit
of the fingerprint with the term's weight, and the sign of the sum is the bit.
A pair's weight is the length of its words, up to eight letters each, so that
pairs of function words count less.

The search uses permuted block tables: the 64 bits are cut into ``radius + 2``
blocks, and two fingerprints within the radius agree on at least two of them,
so they meet in one of the tables that are keyed by two blocks.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.scratch import Scratch
from tablewright.llm.tables import corpus_table, unique_columns
from tablewright.llm.words import batches_of, comparable_text, hash_spans, shingles, text_buffer, word_spans

BITS = 64
RADIUS = 3
LONGEST_WEIGHED_WORD = 8
ROWS_PER_RANGE = 4_000
MOST_RANGES = 50_000
QUANTILES = 128


def simhash(texts: pa.Array) -> np.ndarray:
    """A signed 64-bit fingerprint of every text; blank texts have 0."""
    data, offsets = text_buffer(texts)
    starts, ends, words = word_spans(data, offsets)
    terms, bounds = shingles(hash_spans(data, starts, ends), words, 2)
    out = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    if not len(full):
        return out.astype(np.int64)
    length = np.append(np.minimum(ends - starts, LONGEST_WEIGHED_WORD), 0).astype(np.int16)
    counts = np.diff(bounds)
    first = np.arange(bounds[-1]) + np.repeat(words[:-1] - bounds[:-1], counts)
    weight = length[first] + np.where(np.repeat(np.diff(words) > 1, counts), length[first + 1], 0).astype(np.int16)
    begin = bounds[full]
    total = np.add.reduceat(weight, begin, dtype=np.int64)
    for bit in range(BITS):
        votes = np.add.reduceat(weight * ((terms >> np.uint64(bit)) & np.uint64(1)).astype(np.int16), begin, dtype=np.int64)
        out[full] |= (2 * votes > total).astype(np.uint64) << np.uint64(bit)
    return out.astype(np.int64)


def fingerprinted(df: DataFrame, **fingerprints: str) -> DataFrame:
    """``df`` with a 64-bit fingerprint column for each given text column
    (``name="text column"``); the text columns are dropped.  Null and blank
    texts have the fingerprint 0, and texts of symbols alone use those."""
    kept = [c for c in df.columns if c not in fingerprints.values()]
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    schema = ", ".join([f"`{c}` {fields[c]}" for c in kept] + [f"`{n}` bigint" for n in fingerprints])
    prepared = df.select(*kept, *[comparable_text(F.col(c)).alias(n) for n, c in fingerprints.items()])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch.column(c) for c in kept] + [pa.array(simhash(batch.column(n))) for n in fingerprints],
            names=[*kept, *fingerprints])

    return prepared.mapInArrow(batches_of(next(iter(fingerprints)), work, 2 << 20), schema)


def likeness(a: Column, b: Column) -> Column:
    """The cosine of the angle that differing bits estimate, from 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(F.bit_count(a.bitwiseXOR(b)) * (np.pi / BITS)))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``query, fingerprint, distance``: all fingerprints of the column
    ``fingerprint`` at most ``radius`` bits away from each query's; equal values
    appear once, so copies cost nothing."""
    blocks = radius + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(blocks)]

    def tables(df: DataFrame, name: str) -> DataFrame:
        signed = lambda m: m - 2**64 if m >= 2**63 else m
        keys = [F.struct(F.lit(t).alias("table"), F.col(name).bitwiseAND(F.lit(signed(masks[a] | masks[b]))).alias("blocks"))
                for t, (a, b) in enumerate(combinations(range(blocks), 2))]
        return df.select(name, F.explode(F.array(*keys)).alias("key")).select(name, "key.*")

    wanted = queries.select(F.col("fingerprint").alias("query")).distinct()
    there = fingerprints.select("fingerprint").distinct()
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    return (tables(wanted, "query").join(tables(there, "fingerprint"), ["table", "blocks"])
            .select("query", "fingerprint", distance.alias("distance")).filter(F.col("distance") <= radius).distinct())


def in_ranges(df: DataFrame) -> DataFrame:
    """``df`` with ``place``, its ``bigint`` column ``id`` with nulls before all
    others, and ``part``, which numbers ranges of ids in ascending order.

    Ranges are cut at quantiles first, so that outlying ids do not matter, and
    then into equal widths of about ``ROWS_PER_RANGE`` rows.  There are at most
    ``MOST_RANGES`` and one more a quantile.
    """
    span = df.agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count(F.lit(1)).alias("rows"),
                  F.percentile_approx("id", [i / QUANTILES for i in range(1, QUANTILES)]).alias("between")).first()
    low, high = span["low"] or 0, span["high"] or 0
    parts = min(MOST_RANGES, max(1, -(-span["rows"] // ROWS_PER_RANGE)))
    borders = sorted({low, *((span["between"] or []) if parts > 1 else [])})
    each = -(-parts // len(borders))
    widths = [max(1, -(-(end - start) // each)) for start, end in zip(borders, [*borders[1:], high + 1])]
    wide = "decimal(38,0)"
    own = lambda values: F.get(F.array(*[F.lit(v).cast(wide) for v in values]), F.col("quantile"))
    above = F.size(F.filter(F.array(*[F.lit(b).cast("bigint") for b in borders]), lambda b: b <= F.col("id")))
    within = F.greatest(F.lit(0), F.floor((F.col("place") - own(borders)) / own(widths)).cast("int"))
    return (df.withColumn("place", F.coalesce(F.col("id").cast(wide), F.lit(low - 1).cast(wide)))
            .withColumn("quantile", F.greatest(F.lit(0), above - 1))
            .withColumn("part", F.col("quantile") * each + within).drop("quantile"))


def with_next(df: DataFrame, value: str, tie: str) -> DataFrame:
    """``df`` (with a ``bigint`` column ``id``) and ``next_<value>``: the value of
    the row that follows in ascending order of ``id``, nulls first, and of
    ``tie`` among rows of one id; the first row follows the last.

    No task sorts the whole table: each sorts a range of ids, to which the first
    rows of the next range are also sent.  Only the least id of each range is
    broadcast, and the number of ranges is bounded.
    """
    keyed = in_ranges(df)
    heads = keyed.groupBy("part").agg(F.min("place").alias("place"))
    around = Window.orderBy("part")  # one row per range
    heads = heads.select("place", F.coalesce(F.lag("part").over(around), F.max("part").over(Window.partitionBy())).alias("part"))
    borrowed = (keyed.select("place", tie, value).join(F.broadcast(heads), "place")
                .select("part", "place", tie, value, F.lit(True).alias("borrowed")))
    rows = keyed.withColumn("borrowed", F.lit(False)).unionByName(borrowed, allowMissingColumns=True)
    following = F.lead(value).over(Window.partitionBy("part").orderBy("borrowed", "place", tie))
    return rows.withColumn(f"next_{value}", following).filter("not borrowed").select(*df.columns, f"next_{value}")


def documents_and_edits_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how far they move when the last
    quarter of a text is replaced by the beginning of the next document.

    ``near_edited`` and ``near_next`` are the likeness to the edited text and to
    the next document.  For every twentieth id, ``near_fingerprints`` counts the
    other fingerprints of the table within the search radius.
    """
    docs = (unique_columns(corpus_table(spark, folder, "documents"), "doc_id", "text").toDF("id", "text")
            .select("id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("tie")))
    length = F.char_length("text")
    replaced = F.floor(length / 4).cast("int")
    edited = with_next(docs, "text", "tie").select(
        "id", "tie", length.cast("bigint").alias("n_chars"), "text",
        F.concat(F.substr("text", F.lit(1), length - replaced), F.substr("next_text", F.lit(1), replaced)).alias("edited"))
    hashed = edited.withColumn("edited_sha256", F.sha2("edited", 256))
    marked = Scratch(spark, "fingerprints").write(
        fingerprinted(hashed, fingerprint="text", edited_fingerprint="edited"), "fingerprints")
    near = (within_radius(marked.filter(F.col("id") % 20 == 0), marked).filter("query <> fingerprint")
            .groupBy(F.col("query").alias("fingerprint")).agg(F.count(F.lit(1)).alias("near")))
    found = with_next(marked, "fingerprint", "tie").join(near, "fingerprint", "left")
    text = lambda c: F.lpad(F.lower(F.hex(c)), BITS // 4, "0")
    return found.select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256", text("fingerprint").alias("fingerprint"),
        text("edited_fingerprint").alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        F.when(F.col("id") % 20 == 0, F.coalesce("near", F.lit(0))).alias("near_fingerprints"))
