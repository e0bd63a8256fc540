"""Similarity join on word shingles by chosen paths.

Documents are sets of five-word shingles; two are linked if the Jaccard
similarity of their sets is at least 0.8.  The join follows the chosen-path
scheme of Christiani, Pagh and Sivertsen:

1. Equal sets collapse into one, so copies cost nothing further on.
2. Each set keeps ``SAMPLED`` shared-token samples (the shingle with the least
   value under each of so many random orders).  A run sends a set down one or
   two sampled tokens, 1.25 on average, so that two sets at the threshold keep
   one common child on average.
3. Small nodes are compared by brute force, larger ones in blocks, every pair
   of blocks as a task of its own.  Only nodes of more than ``MOST_BLOCKS``
   blocks split again on other samples, up to ``SPLITS`` levels; what is still
   large then is compared in blocks too.  Nothing is capped.
4. ``runs_for(recall)`` independent runs reach the target recall.  A node that
   does not split loses no pair, so the first ``FIRST_RUNS`` runs find the pairs
   of such nodes, and only sets of which a node did split take the other runs.

A pair that meets in several leaves counts in the smallest one only, so links
are counted inside the tasks and never listed as pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.scratch import Scratch
from tablewright.llm.tables import corpus_table, unique_columns
from tablewright.llm.words import SHINGLE_WORDS, batches_of, comparable_text, hash_words, mix, shingles

SIMILARITY = 0.8
RECALL = 0.99
SAMPLED = 32
# A leaf compares each set's samples with 2,000 others, which takes far less time
# than to read its text; its shingles, 4 bytes each, stay within 16 MB.
LEAF_SETS = 2000
LEAF_SHINGLES = 4_000_000
# A split set takes three times as many paths and is written at each level, so
# comparing in a few blocks is cheaper.
MOST_BLOCKS = 8
SPLITS = 6
FIRST_RUNS = 4
_ODD = np.random.default_rng(7).integers(0, 2**62, SAMPLED, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def meeting_probability(similarity: float, splits: int) -> float:
    """The chance that two sets of this similarity share a leaf of one run
    after ``splits`` splits (one child token, or two in a quarter of nodes)."""
    p = 1.0
    for _ in range(splits):
        p = 0.75 * similarity * p + 0.25 * (1 - (1 - similarity * p) ** 2)
    return p


def expected_recall(runs: int, similarity: float = SIMILARITY, splits: int = SPLITS) -> float:
    """The chance that ``runs`` runs find a pair whose nodes all had to split
    ``splits`` times.  All runs draw on the same samples, so it is averaged over
    how many of these the pair shares."""
    return sum(math.comb(SAMPLED, k) * similarity ** k * (1 - similarity) ** (SAMPLED - k)
               * (1 - (1 - meeting_probability(k / SAMPLED, splits)) ** runs) for k in range(SAMPLED + 1))


def runs_for(recall: float, similarity: float = SIMILARITY, splits: int = SPLITS) -> int:
    """The least number of runs that find a pair at the threshold with
    probability ``recall``."""
    if recall >= 1 - (1 - similarity) ** SAMPLED:
        raise ValueError(f"{SAMPLED} samples cannot reach a recall of {recall} at similarity {similarity}")
    runs = 1
    while expected_recall(runs, similarity, splits) < recall:
        runs += 1
    return runs


def _sample(batch: pa.RecordBatch) -> pa.RecordBatch:
    values, bounds = shingles(*hash_words(batch.column("words")))
    n = len(bounds) - 1
    keys, sizes = np.zeros(n, np.int64), np.zeros(n, np.int32)
    for i in range(n):
        own = np.unique(values[bounds[i]:bounds[i + 1]])
        sizes[i] = len(own)
        keys[i] = np.sum(mix(own), dtype=np.uint64).astype(np.int64)
    full = np.flatnonzero(sizes)
    tokens = np.zeros((n, SAMPLED), np.uint64)
    if len(full):
        for k in range(SAMPLED):
            tokens[full, k] = np.minimum.reduceat(values * _ODD[k], bounds[full])
    tokens = mix(tokens)
    marks = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(SAMPLED), n, [None, pa.py_buffer((tokens & np.uint64(255)).astype(np.uint8).tobytes())])
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, n * SAMPLED + 1, SAMPLED), pa.int32()),
                                     pa.array(tokens.reshape(-1).astype(np.int64)))
    return pa.RecordBatch.from_arrays(
        [batch.column("id"), batch.column("text_key"), pa.array(keys), pa.array(sizes), lists, marks.cast(pa.binary())],
        names=["id", "text_key", "set_key", "size", "tokens", "marks"])


def _shingle_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
    values, bounds = shingles(*hash_words(batch.column("words")))
    keys, sets = [], []
    for i in range(len(bounds) - 1):
        own = np.unique(values[bounds[i]:bounds[i + 1]])
        keys.append(int(np.sum(mix(own), dtype=np.uint64).astype(np.int64)))
        sets.append((own >> np.uint64(32)).astype(np.uint32).tobytes())
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sets, pa.binary())], names=["set_key", "shingles"])


def _tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches cut at task borders, with the bounds of each task's rows; the
    input is sorted by task."""
    rest: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        task = table.column("task").to_numpy()
        cuts = np.flatnonzero(task[1:] != task[:-1]) + 1
        if len(cuts):
            yield table.slice(0, cuts[-1]).combine_chunks().to_batches()[0], np.concatenate([[0], cuts])
        rest = table.slice(cuts[-1] if len(cuts) else 0)
    if rest is not None:
        yield rest.combine_chunks().to_batches()[0], np.array([0, rest.num_rows])


def _lists(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Values and bounds of a list or binary column without nulls."""
    if pa.types.is_binary(column.type):
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
        width = np.dtype(dtype).itemsize
        data = column.buffers()[2]
        flat = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
        return np.frombuffer(flat.tobytes(), dtype), (offsets - offsets[0]) // width
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy()[offsets[0]:offsets[-1]], offsets - offsets[0]


def _met_before(leaf: int, paths: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which pairs of the rows share a leaf smaller than ``leaf``."""
    n = len(bounds) - 1
    row = np.repeat(np.arange(n), np.diff(bounds))
    earlier = paths < leaf
    return _common(row[earlier], paths[earlier], n) > 0


def _common(row: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """How many values each pair of rows has in common."""
    distinct, column, times = np.unique(value, return_inverse=True, return_counts=True)
    shared = times > 1
    renumbered = np.cumsum(shared) - 1
    kept = shared[column]
    row, column = row[kept], renumbered[column[kept]]
    out = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width, total = 4096, int(shared.sum())
    for start in range(0, total, width):
        a, b = np.searchsorted(column, [start, start + width])
        block = np.zeros((n, min(width, total - start)), np.float32)
        block[row[a:b], column[a:b] - start] = 1
        out += block @ block.T
    return out


def _comparable(batch: pa.RecordBatch, a: int, b: int, cross: np.ndarray, part: np.ndarray) -> np.ndarray:
    pairs = ~np.eye(b - a, dtype=bool)
    if cross[a]:
        pairs &= part[a:b, None] != part[None, a:b]
    return pairs


def _likely_links(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Rows that agree with another row of their leaf in ``least`` samples."""
    for batch, bounds in _tasks(batches):
        marks = _lists(batch.column("marks"), np.uint8)[0].reshape(-1, SAMPLED)
        leaf, part, cross = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("leaf", "part", "cross"))
        paths, path_bounds = _lists(batch.column("paths"), np.int64)
        keep = np.zeros(batch.num_rows, bool)
        for a, b in zip(bounds, [*bounds[1:], batch.num_rows]):
            if b - a < 2:
                continue
            own = marks[a:b]
            near = np.zeros((b - a, b - a), np.uint8)
            for k in range(SAMPLED):
                near += own[:, k, None] == own[None, :, k]
            likely = (near >= least) & _comparable(batch, a, b, cross, part)
            if likely.any():
                p = path_bounds[a:b + 1]
                likely &= ~_met_before(leaf[a], paths[p[0]:p[-1]], p - p[0])
                keep[a:b] = likely.any(axis=1)
        if keep.any():
            yield batch.filter(pa.array(keep)).select(["task", "leaf", "part", "cross", "set_key", "paths"])


def _exact_links(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Per row of a task: its links to other sets, the documents behind them,
    and the smallest set that it is connected with inside the task."""
    for batch, bounds in _tasks(batches):
        leaf, part, cross, keys, copies = (
            batch.column(c).to_numpy(zero_copy_only=False) for c in ("leaf", "part", "cross", "set_key", "copies"))
        paths, path_bounds = _lists(batch.column("paths"), np.int64)
        sets, set_bounds = _lists(batch.column("shingles"), np.uint32)
        out: list[tuple[np.ndarray, ...]] = []
        for a, b in zip(bounds, [*bounds[1:], batch.num_rows]):
            if b - a < 2:
                continue
            s = set_bounds[a:b + 1]
            sizes = np.diff(s).astype(np.float64)
            common = _common(np.repeat(np.arange(b - a), np.diff(s)), sets[s[0]:s[-1]], b - a)
            linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
            linked &= _comparable(batch, a, b, cross, part)
            if not linked.any():
                continue
            root = keys[a:b].copy()
            while True:
                least = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
                if (least == root).all():
                    break
                root = least
            p = path_bounds[a:b + 1]
            first = linked & ~_met_before(leaf[a], paths[p[0]:p[-1]], p - p[0])
            rows = linked.any(axis=1)
            out.append((keys[a:b][rows], root[rows], first.sum(axis=1)[rows], (first @ copies[a:b])[rows]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out)],
                                             names=["set_key", "root", "similar_sets", "similar_documents"])


def _descend(scratch: Scratch, sets: DataFrame, runs: range) -> tuple[DataFrame, DataFrame]:
    """The leaves that these runs lead to, as ``node, set_key, blocks``, and the
    keys of the sets of which a node was split."""
    name = f"runs-{runs.start}"
    token = lambda run, k: F.xxhash64(F.lit(run), F.lit(k), F.col("tokens")[k % SAMPLED])
    chosen = [token(r, (5 * r + i) % SAMPLED) for r in runs for i in range(2 if r % 4 == 0 else 1)]
    nodes = sets.select("set_key", "size", F.explode(F.array(*chosen)).alias("node"))
    needed = F.greatest(F.ceil(F.col("n") / (LEAF_SETS // 2)), F.ceil(F.col("shingles") / (LEAF_SHINGLES // 2)))
    small = (F.col("n") <= LEAF_SETS) & (F.col("shingles") <= LEAF_SHINGLES)
    found: list[DataFrame] = []
    split = sets.select("set_key").limit(0)
    for depth in range(1, SPLITS + 1):
        loads = (nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("shingles")).filter("n > 1")
                 .select("node", F.when(small, 1).otherwise(F.least("n", needed)).cast("int").alias("blocks")))
        level = scratch.write(nodes.join(loads, "node"), f"{name}-nodes-{depth}")
        large = level.filter(F.col("blocks") > MOST_BLOCKS)
        if depth == SPLITS or large.isEmpty():
            found.append(level.select("node", "set_key", "blocks"))
            break
        found.append(level.filter(F.col("blocks") <= MOST_BLOCKS).select("node", "set_key", "blocks"))
        pick = lambda salt: F.pmod(F.xxhash64("node", F.lit(salt)), F.lit(SAMPLED)).cast("int")
        child = lambda k: F.xxhash64("node", k, F.get("tokens", k))
        second = F.when(F.pmod(F.xxhash64("node", F.lit("second")), F.lit(4)) == 0, child(pick("b")))
        # From here on the rows carry their samples, so only the first split looks
        # them up.  They are written, as the next level counts and then joins them.
        if depth == 1:
            split = large.select("set_key").distinct()
            large = large.join(sets.select("set_key", "tokens"), "set_key")
        children = F.array_distinct(F.array_compact(F.array(child(pick("a")), second)))
        nodes = scratch.write(large.select("set_key", "size", "tokens", F.explode(children).alias("node")), f"{name}-split-{depth}")
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    return rows, split


def _leaves(scratch: Scratch, sets: DataFrame, runs: int) -> DataFrame:
    """``task, leaf, part, cross, set_key``: every leaf with at least two sets."""
    rows, split = _descend(scratch, sets, range(min(FIRST_RUNS, runs)))
    if runs > FIRST_RUNS and not split.isEmpty():
        rows = rows.unionByName(_descend(scratch, sets.join(split, "set_key", "left_semi"), range(FIRST_RUNS, runs))[0])
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    rows = rows.withColumn("part", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = F.when(F.col("blocks") == 1, F.col("node")).otherwise(
        F.xxhash64("node", F.least("part", "other"), F.greatest("part", "other")))
    return rows.select(task.alias("task"), F.col("node").alias("leaf"), "part",
                       (F.col("part") != F.col("other")).alias("cross"), "set_key")


def similar_documents(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                      similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per row of ``documents``: ``id_column``, ``class_id`` (the least
    id among all documents that links connect with it), ``links`` (documents
    linked to it) and ``similar_texts`` (how many different shingle sets those
    have, its own left out).

    Documents of the same words are links of each other; a text of fewer than
    five words has one shingle, all its words.  Null and blank texts are linked
    to nothing and are classes of their own.  Repeated rows count as copies.  A
    row with a null id is linked like others; its class has a null id only if
    no linked document has one.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "similar-documents")
    docs = unique_columns(documents, id_column, text_column).toDF("id", "text")
    keyed = docs.select("id", F.xxhash64("text").alias("text_key"), comparable_text(F.col("text")).alias("words"))
    kind = docs.schema["id"].dataType.simpleString()
    sampled = scratch.write(keyed.mapInArrow(
        batches_of("words", _sample),
        f"id {kind}, text_key bigint, set_key bigint, size int, tokens array<bigint>, marks binary"), "samples")
    sets = scratch.write(sampled.filter("size > 0").groupBy("set_key", "size", "tokens", "marks").agg(
        F.min("id").alias("first_id"), F.min("text_key").alias("text_key"), F.count(F.lit(1)).alias("copies")), "sets")

    leaves = scratch.write(_leaves(scratch, sets, runs_for(recall, similarity)), "leaves")
    paths = leaves.groupBy("set_key").agg(F.sort_array(F.collect_set("leaf")).alias("paths"))
    least = math.floor(SAMPLED * similarity - 3.6 * math.sqrt(SAMPLED * similarity * (1 - similarity)))
    columns = "task bigint, leaf bigint, part int, cross boolean, set_key bigint, paths array<bigint>"
    likely = scratch.write(
        leaves.join(paths.join(sets.select("set_key", "marks"), "set_key"), "set_key")
        .repartition("task").sortWithinPartitions("task")
        .mapInArrow(lambda x: _likely_links(x, least), columns), "likely")

    wanted = likely.select("set_key").distinct().join(sets, "set_key")
    texts = docs.join(wanted.select("text_key"), F.xxhash64("text") == F.col("text_key"), "left_semi")
    shingled = (texts.select(comparable_text(F.col("text")).alias("words"))
                .mapInArrow(batches_of("words", _shingle_sets), "set_key bigint, shingles binary")
                .groupBy("set_key").agg(F.first("shingles").alias("shingles")))
    links = scratch.write(
        likely.join(shingled.join(sets.select("set_key", "copies"), "set_key"), "set_key")
        .repartition("task").sortWithinPartitions("task")
        .mapInArrow(lambda x: _exact_links(x, similarity),
                    "set_key bigint, root bigint, similar_sets bigint, similar_documents bigint"), "links")
    for name in ("leaves", "likely"):
        scratch.drop(name)

    labels = connected_components(scratch, links.select(F.col("set_key").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("set_key").agg(F.sum("similar_sets").alias("similar_texts"),
                                          F.sum("similar_documents").alias("similar_documents"))
    linked = (sets.select("set_key", "first_id", "copies").join(counts, "set_key", "left")
              .join(labels.withColumnRenamed("node", "set_key"), "set_key", "left")
              .withColumn("label", F.coalesce("label", "set_key")))
    classes = linked.groupBy("label").agg(F.min("first_id").alias("class_id"))
    by_set = linked.join(classes, "label").select(
        "set_key", "class_id", F.coalesce("similar_texts", F.lit(0)).alias("similar_texts"),
        (F.coalesce("similar_documents", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return (sampled.select("id", F.when(F.col("size") > 0, F.col("set_key")).alias("set_key")).join(by_set, "set_key", "left")
            .select(F.col("id").alias(id_column), F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
                    F.coalesce("similar_texts", F.lit(0)).cast("bigint").alias("similar_texts")))


def document_similarity_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes and link counts of the whole ``documents`` table."""
    return similar_documents(corpus_table(spark, folder, "documents"))
