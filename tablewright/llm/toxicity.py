"""Toxicity by a weighted lexicon matched with an Aho-Corasick automaton.

Texts are folded first: letter case, accents written with combining marks,
look-alike letters of other scripts and digits or signs used for letters, so
that "1d10t" matches "idiot".  The lexicon is learned from labelled texts: whole
words, and beginnings of words for stems that take many endings, each weighted
by how much more often it occurs in toxic texts.  Terms are picked one after
another by how many toxic texts still lack evidence, so words that merely come
along with insults stay out.  A match inside an exception phrase does not count;
these are two neighbouring words that hold a term but occur in clean texts.  The
sum of the weights is set against the length of the text, and a logistic curve
fitted on the labelled texts turns it into a score.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.scratch import Scratch
from tablewright.llm.tables import corpus_table, id_remainder, unique_columns
from tablewright.llm.words import batches_of

# Look-alike letters of other scripts, and digits and signs that stand for letters.
HOMOGLYPHS = "аеорсухіјѕԁһɡıοαεικνρτυ" + "013457@$"
LETTERS = "aeopcyxijsdhgioaeiknptu" + "oieastas"
STEM_LETTERS = (4, 5, 6)
MOST_LABELLED = 6000
LEAST_TOXIC_TEXTS = 4
LEAST_CLEAN_TEXTS = 4
LEAST_RATIO = 12.0
EVIDENCE = 3
# Harmless phrases that hold a word which is an insult elsewhere, known before any are learned.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "clownfish", "pond scum", "soap scum", "sore loser")


def folded(text: Column) -> Column:
    """The words of a text after folding, a space before and after each."""
    lower = F.translate(F.lower(F.coalesce(text.cast("string"), F.lit(""))), HOMOGLYPHS, LETTERS)
    plain = F.regexp_replace(lower, r"[\p{Mn}\p{Cf}]+", "")
    return F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "), F.lit(" "))


@dataclass
class Lexicon:
    """Term weights, the phrases that excuse a match, and the score's curve."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    offset: float = 0.0
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self):
        return {**self.__dict__, "_automaton": None}

    def automaton(self):
        if self._automaton is None:
            found = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                found.add_word(term, (len(term), weight))
            for phrase in self.exceptions:
                found.add_word(f" {phrase} ", (len(phrase) + 2, None))
            found.make_automaton()
            self._automaton = found
        return self._automaton

    def matches(self, text: str) -> dict[int, float]:
        """The heaviest match of each word outside exception phrases, by the
        place of the space before the word."""
        if not self.weights:
            return {}
        best: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (size, weight) in self.automaton().iter(text):
            start = end - size + 1
            if weight is None:
                excused.append((start, end))
            elif weight > best.get(start, 0.0):
                best[start] = weight
        if excused:
            best = {s: w for s, w in best.items() if not any(a <= s < b for a, b in excused)}
        return best

    def density(self, text: str) -> tuple[float, int]:
        """The weights of all matches added up, per word of the text (at least
        20), and the number of matches."""
        best = self.matches(text)
        return sum(best.values()) / max(20, text.count(" ") - 1), len(best)

    def score(self, text: str) -> float:
        value = self.slope * np.log(self.density(text)[0] + 1e-4) + self.offset
        return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))


def _terms(text: str) -> set[str]:
    found = set()
    for word in set(text.split()):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in STEM_LETTERS if len(word) > n)
    return found


def fit_lexicon(documents: DataFrame, labels: DataFrame, label: str = "toxic", most_labelled: int = MOST_LABELLED) -> Lexicon:
    """Learn term weights from at most about ``most_labelled`` texts of each
    label, chosen by a hash of the id.  Without toxic texts the lexicon is
    empty and every score is 0."""
    docs = unique_columns(documents, "doc_id", "text")
    known = unique_columns(labels, "doc_id", label).toDF("doc_id", "label").filter("label is not null and doc_id is not null")
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    part = F.pmod(F.xxhash64(F.lit("labelled"), "doc_id"), F.lit(1_000_000))
    limit = F.lit(0)
    for value, size in sizes.items():
        limit = F.when(F.col("label") == value, int(min(1.0, most_labelled / size) * 1_000_000)).otherwise(limit)
    sample = Scratch(documents.sparkSession, "toxicity").write(
        docs.join(F.broadcast(known.filter(part < limit)), "doc_id")
        .select(F.col("label").cast("int").alias("label"), folded(F.col("text")).alias("text")), "labelled")

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update(_terms(text))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["term", "texts"])

    toxic = (sample.filter("label = 1").mapInArrow(count_terms, "term string, texts bigint").groupBy("term")
             .agg(F.sum("texts").alias("texts")).filter(F.col("texts") >= LEAST_TOXIC_TEXTS))
    wanted = F.broadcast(toxic.select("term"))
    clean = (sample.filter("label = 0").mapInArrow(count_terms, "term string, texts bigint").join(wanted, "term")
             .groupBy("term").agg(F.sum("texts").alias("clean_texts")))
    counts = [min(most_labelled, sizes.get(v, 0)) or 1 for v in (1, 0)]
    ratio = (F.col("texts") / counts[0]) / ((F.coalesce("clean_texts", F.lit(0)) + 1) / counts[1])
    rows = (toxic.join(clean, "term", "left").withColumn("ratio", ratio).filter(F.col("ratio") >= LEAST_RATIO)
            .select("term", "ratio").collect())
    candidates = Lexicon({term: float(np.log(ratio)) for term, ratio in sorted(map(tuple, rows))}, ())
    lexicon = _most_telling(candidates, sample.filter("label = 1"))
    if not lexicon.weights:
        lexicon.slope, lexicon.offset = 0.0, -30.0
        return lexicon
    lexicon.exceptions += _harmless_phrases(lexicon, sample, counts)

    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    def densities(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = [shared.value.density(t)[0] for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("label"), pa.array(values, pa.float64())], names=["label", "density"])

    fitted = sample.mapInArrow(batches_of("text", densities), "label int, density double").toArrow()
    x, y = np.log(fitted.column("density").to_numpy() + 1e-4), fitted.column("label").to_numpy()
    lexicon.slope, lexicon.offset = _logistic(x, y)
    return lexicon


def _most_telling(candidates: Lexicon, toxic: DataFrame) -> Lexicon:
    """The candidates that explain the toxic texts: each pick is the term with
    the most weight over texts that hold fewer than ``EVIDENCE`` picks so far, or
    a longer one that tells as much; a term and its own beginning are one pick."""
    terms = list(candidates.weights)  # in ascending order
    if not terms:
        return Lexicon({})
    shared = toxic.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def held(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [[shared.value[t] for t in _terms(x) if t in shared.value] for x in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], names=["terms"])

    texts = toxic.mapInArrow(batches_of("text", held), "terms array<int>").toArrow().column("terms").to_pylist()
    own = [np.array(t, np.int64) for t in texts]
    term, text = np.concatenate([*own, np.zeros(0, np.int64)]), np.repeat(np.arange(len(own)), [len(t) for t in own])
    texts_lacking = np.bincount(term, minlength=len(terms))
    holders = np.split(text[np.argsort(term, kind="stable")], np.cumsum(texts_lacking)[:-1])
    weight, length = np.array(list(candidates.weights.values())), np.array([len(t) for t in terms])
    lacking, open_terms, picked = np.full(len(own), EVIDENCE), np.ones(len(terms), bool), {}
    while True:
        gain = texts_lacking * open_terms
        value = gain * weight
        best = int(np.argmax(np.where(value >= 0.98 * value.max(), length, 0)))
        if gain[best] < LEAST_TOXIC_TEXTS:
            return Lexicon(picked)
        picked[terms[best]] = float(weight[best])
        lacking[holders[best]] -= 1
        for i in holders[best][lacking[holders[best]] == 0]:
            texts_lacking[own[i]] -= 1
        chosen = terms[best].rstrip()
        open_terms[bisect_left(terms, chosen):bisect_left(terms, chosen + chr(0x10FFFF))] = False
        for beginning in (chosen[:n] + end for n in range(2, len(chosen)) for end in ("", " ")):
            at = bisect_left(terms, beginning)
            if at < len(terms) and terms[at] == beginning:
                open_terms[at] = False


def _harmless_phrases(lexicon: Lexicon, sample: DataFrame, counts: list[int]) -> tuple[str, ...]:
    """A matched word with the word before or after it, where the two occur in
    at least ``LEAST_CLEAN_TEXTS`` clean texts and ``LEAST_RATIO`` times as often
    in these as in toxic ones; ``counts`` are the toxic and the clean texts."""
    shared = sample.sparkSession.sparkContext.broadcast(lexicon)

    def phrases(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for text in batch.column("text").to_pylist():
            own = set()
            for start in shared.value.matches(text):
                end = text.index(" ", start + 1)
                before, after = text.rfind(" ", 0, start), text.find(" ", end + 1)
                own.update([text[before + 1:end]] if before >= 0 else [])
                own.update([text[start + 1:after]] if after >= 0 else [])
            found.append(list(own))
        return pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.string()))], names=["label", "phrases"])

    seen = (sample.mapInArrow(batches_of("text", phrases), "label int, phrases array<string>")
            .select("label", F.explode("phrases").alias("phrase"))
            .groupBy("phrase").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")))
    harmless = (F.col("clean") >= LEAST_CLEAN_TEXTS) & (F.col("clean") / counts[1] >= LEAST_RATIO * F.col("toxic") / counts[0])
    return tuple(r["phrase"] for r in seen.filter(harmless).select("phrase").orderBy("phrase").collect())


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a ridge-penalised logistic curve, both labels given
    the same total weight."""
    centre = float(x.mean())
    z, beta = np.stack([x - centre, np.ones_like(x)], 1), np.zeros(2)
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y != 1).sum())) * len(y)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(z @ beta, -30, 30)))
        gradient = z.T @ (weight * (y - p)) - beta
        beta = beta + np.linalg.solve((z * (weight * p * (1 - p))[:, None]).T @ z + np.eye(2), gradient)
    return float(beta[0]), float(beta[1] - beta[0] * centre)


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``documents`` with ``toxicity`` from 0 to 1 for every row, in place of a
    column of that name; null and empty texts have no match and score as such."""
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)
    kept = [f for f in documents.schema.fields if f.name.lower() not in ("toxicity", "folded_text")]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["toxicity double"])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = pa.array([shared.value.score(t) for t in batch.column("folded_text").to_pylist()], pa.float64())
        return pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], scores], names=[*[f.name for f in kept], "toxicity"])

    return (documents.select(*[F.col(f.name) for f in kept], folded(F.col("text")).alias("folded_text"))
            .mapInArrow(batches_of("folded_text", work), schema))


def toxicity_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """The lexicon learned from four fifths of the labelled documents."""
    labels = corpus_table(spark, folder, "labels")
    return fit_lexicon(corpus_table(spark, folder, "documents"), labels.filter(id_remainder("doc_id", 5) != 0))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; ``held_out`` marks the fifth of the
    documents whose labels were not learned from."""
    docs = unique_columns(corpus_table(spark, folder, "documents"), "doc_id", "text")
    scored = score_toxicity(docs, toxicity_lexicon(spark, folder))
    return scored.select("doc_id", F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                         F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
