"""Languages of the words of a text by a linear-chain conditional random field.

A word's features are its beginnings and endings, the character trigrams inside
it and the word itself (a learned lexicon), all hashed.  Transition weights say
how readily one language follows another.  Forward-backward gives each word's
probability for each language, also where a text switches in mid-sentence, and
a document's language is the one with the most text.

The model is fitted on word sequences spliced from texts of known languages, so
it sees switches with known labels.

Forward-backward runs over all words of a batch together: texts are cut into
segments, whose transfer matrices are multiplied in step, and only the passage
from segment to segment follows a text's length.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tables import corpus_table, id_remainder, unique_columns
from tablewright.llm.words import batches_of, hash_spans, text_buffer, word_spans

UNKNOWN = "und"
TABLE = 1 << 15
SEGMENT = 32
TEXTS_PER_LANGUAGE = 400
MOST_FITTED_WORDS = 4_000
HASH_PARTS = 10**15
SEQUENCES, SEQUENCE_WORDS, EPOCHS = 4000, 64, 6


def letters_only(text: Column) -> Column:
    """Lower-case runs of letters with a space around each.  Marks belong to the
    letter before them; those of an emoji are no text."""
    lower = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    return F.concat(F.lit(" "), F.regexp_replace(lower, r"^\p{M}+|[^\p{L}\p{M}]+\p{M}*", " "), F.lit(" "))


@dataclass
class WordFeatures:
    """Hashed feature numbers: a few for each word, and one for each byte's
    trigram with the first trigram of each word."""

    affixes: np.ndarray
    trigrams: np.ndarray
    first_trigram: np.ndarray
    bounds: np.ndarray
    lengths: np.ndarray


def word_features(texts: pa.Array) -> WordFeatures:
    """Features of the words of texts that begin and end with a space."""
    data, offsets = text_buffer(texts)
    starts, ends, bounds = word_spans(data, offsets)
    place = lambda x: ((x * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int32)
    wide = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
    inside = np.flatnonzero(data > 32)
    trigrams = place(wide[inside - 1] << np.uint32(16) | wide[inside] << np.uint32(8) | wide[inside + 1]) if len(inside) else np.zeros(0, np.int32)
    affixes = [(hash_spans(data, starts, ends) >> np.uint64(49)).astype(np.int32)]
    for salt, edge, step in ((1, starts, 1), (2, ends - 1, -1)):
        value = np.full(len(starts), salt, np.uint32)
        for k in range(4):
            value = value * np.uint32(16777619) ^ wide[np.clip(edge + step * k, starts - 1, ends)]
            affixes.append(place(value))
    first = np.concatenate([[0], np.cumsum(ends - starts)])[:-1]
    return WordFeatures(np.stack(affixes), trigrams, first, bounds, ends - starts)


@dataclass
class LanguageField:
    """Feature weights and log transition weights of the random field."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def _potentials(self, f: WordFeatures) -> np.ndarray:
        total = np.add.reduceat(self.weights[f.trigrams], f.first_trigram, axis=0) if len(f.first_trigram) else np.zeros((0, len(self.languages)), np.float32)
        for row in f.affixes:
            total += self.weights[row]
        return np.exp(np.maximum(total - total.max(axis=1, keepdims=True), -30))

    def word_probabilities(self, f: WordFeatures) -> np.ndarray:
        """Each word's probability for each language given its whole text."""
        size = len(self.languages)
        counts = np.diff(f.bounds)
        segments = -(-counts // SEGMENT)
        first = np.concatenate([[0], np.cumsum(segments)])
        n = int(first[-1])
        if not n:
            return np.zeros((0, size), np.float32)
        row = np.arange(f.bounds[-1]) - np.repeat(f.bounds[:-1], counts)
        at = np.repeat(first[:-1], counts) + row // SEGMENT, row % SEGMENT
        potentials = np.ones((SEGMENT, n, size), np.float32)
        real = np.zeros((SEGMENT, n, 1), bool)
        potentials[at[1], at[0]] = self._potentials(f)
        real[at[1], at[0]] = True
        step = np.exp(self.transitions).astype(np.float32)

        transfer = np.broadcast_to(np.eye(size, dtype=np.float32), (n, size, size)).copy()
        for t in range(SEGMENT):
            moved = (transfer.reshape(-1, size) @ step).reshape(n, size, size) * potentials[t][:, None, :]
            moved /= moved.max(axis=(1, 2), keepdims=True)
            transfer = np.where(real[t][:, :, None], moved, transfer)

        forward, backward = np.full((2, n, size), 1 / size, np.float32)
        longest = int(segments.max())
        for k in range(1, longest):
            own = first[:-1][segments > k] + k
            reached = np.einsum("ni,nij->nj", forward[own - 1], transfer[own - 1])
            forward[own] = reached / reached.sum(axis=1, keepdims=True)
        for k in range(2, longest + 1):
            own = first[1:][segments >= k] - k
            reached = np.einsum("nij,nj->ni", transfer[own + 1], backward[own + 1])
            backward[own] = reached / reached.sum(axis=1, keepdims=True)

        return _segment_marginals(potentials, real, step, forward, backward)[0][at[1], at[0]]

    def document_languages(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language with the most letters of each text, and its share."""
        f = word_features(texts)
        weighted = self.word_probabilities(f) * f.lengths[:, None]
        sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(weighted, axis=0, dtype=np.float64)])
        totals = sums[f.bounds[1:]] - sums[f.bounds[:-1]]
        best, every = totals.argmax(axis=1), totals.sum(axis=1)
        share = np.divide(totals.max(axis=1), every, out=np.zeros(len(every)), where=every > 0)
        names = [self.languages[b] if e > 0 else UNKNOWN for b, e in zip(best, every)]
        return names, np.clip(share, 0, 1)

    def word_languages(self, text: str) -> list[tuple[str, str]]:
        """The words of one text (letters only), each with its language."""
        words = text.split()
        probabilities = self.word_probabilities(word_features(pa.array([f" {' '.join(words)} ".lower()])))
        return [(w, self.languages[i]) for w, i in zip(words, probabilities.argmax(axis=1))]


def _segment_marginals(potentials, real, step, forward, backward):
    """Word marginals, and the forward and backward values before and after
    each word, of segments that are entered and left with the given values."""
    ahead, behind = np.empty_like(potentials), np.empty_like(potentials)
    for t in range(len(potentials)):
        moved = (forward @ step) * potentials[t]
        forward = np.where(real[t], moved / moved.sum(axis=1, keepdims=True), forward)
        ahead[t] = forward
    for t in reversed(range(len(potentials))):
        behind[t] = backward
        moved = (potentials[t] * backward) @ step.T
        backward = np.where(real[t], moved / moved.sum(axis=1, keepdims=True), backward)
    marginal = ahead * behind
    marginal /= marginal.sum(axis=2, keepdims=True)
    return marginal, ahead, behind


def fit_language_field(texts: dict[str, list[str]], seed: int = 5) -> LanguageField:
    """Fit the field on ``texts`` (by language, :func:`letters_only`) by
    stochastic gradient steps on the likelihood of spliced sequences."""
    languages = sorted(texts)
    size, rng = len(languages), np.random.default_rng(seed)
    field = LanguageField(languages, np.zeros((TABLE, size), np.float32), np.zeros((size, size), np.float32))
    pools = [[w for t in texts[name] if len(w := t.split())] for name in languages]
    if size < 2 or not all(pools):
        return field
    sequences, labels = [], np.empty((SEQUENCES, SEQUENCE_WORDS), np.int64)
    for s in range(SEQUENCES):
        words: list[str] = []
        while len(words) < SEQUENCE_WORDS:
            k = int(rng.integers(size))
            source = pools[k][int(rng.integers(len(pools[k])))]
            start = int(rng.integers(len(source)))
            piece = source[start:start + int(rng.integers(4, SEQUENCE_WORDS))][:SEQUENCE_WORDS - len(words)]
            labels[s, len(words):len(words) + len(piece)] = k
            words += piece
        sequences.append(f" {' '.join(words)} ")

    squares, transition_squares = np.full_like(field.weights, 1e-2), np.full_like(field.transitions, 1e-2)
    batch = 250
    prepared = [(word_features(pa.array(sequences[a:a + batch])), labels[a:a + batch]) for a in range(0, SEQUENCES, batch)]
    for _ in range(EPOCHS):
        for f, known in prepared:
            n = len(known)
            potentials = np.ascontiguousarray(field._potentials(f).reshape(n, SEQUENCE_WORDS, size).transpose(1, 0, 2))
            step = np.exp(field.transitions)
            even = np.full((n, size), 1 / size, np.float32)
            marginal, ahead, behind = _segment_marginals(potentials, np.ones((SEQUENCE_WORDS, n, 1), bool), step, even, even)
            truth = np.eye(size, dtype=np.float32)[known].transpose(1, 0, 2)
            pairs = ahead[:-1, :, :, None] * step * (potentials[1:] * behind[1:])[:, :, None, :]
            pairs /= pairs.sum(axis=(2, 3), keepdims=True)
            change = (np.einsum("tni,tnj->ij", truth[:-1], truth[1:]) - pairs.sum(axis=(0, 1))) / n - 1e-3 * field.transitions
            transition_squares += change ** 2
            field.transitions += (0.3 * change / np.sqrt(transition_squares)).astype(np.float32)
            error = (truth - marginal).transpose(1, 0, 2).reshape(-1, size)
            by_trigram = np.repeat(error, f.lengths, axis=0)
            slope = np.empty_like(field.weights)
            for k in range(size):
                slope[:, k] = np.bincount(f.trigrams, by_trigram[:, k], TABLE)
                for row in f.affixes:
                    slope[:, k] += np.bincount(row, error[:, k], TABLE)
            slope = slope / n - 1e-4 * field.weights
            squares += slope ** 2
            field.weights += 0.1 * slope / np.sqrt(squares)
    return field


def learn_languages(documents: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageField:
    """Fit on about ``texts_per_language`` different texts of each known
    language, chosen by a hash of the text; a long one gives a run of
    ``MOST_FITTED_WORDS`` words.  Rows with a null language or without letters
    are not used."""
    known = (unique_columns(documents, "text", "lang").filter("lang is not null and text is not null")
             .filter(F.col("text").rlike(r"\p{L}")))
    place = F.xxhash64(F.lit("languages"), "text")
    sizes = {r["lang"]: r["texts"] for r in known.groupBy("lang").agg(F.approx_count_distinct(place).alias("texts")).collect()}
    limit = F.lit(0)
    for name, size in sizes.items():
        limit = F.when(F.col("lang") == name, int(min(1.0, texts_per_language / max(1, size)) * HASH_PARTS)).otherwise(limit)
    sample = known.filter(F.pmod(place, F.lit(HASH_PARTS)) < limit).distinct()
    words = F.split(F.trim(letters_only(F.col("text"))), " +")
    start = F.pmod(place, F.greatest(F.size(words) - MOST_FITTED_WORDS, F.lit(0)) + 1).cast("int") + 1
    run = F.array_join(F.slice(words, start, F.lit(MOST_FITTED_WORDS)), " ")
    texts: dict[str, list[str]] = {}
    for row in sample.select("lang", run.alias("text")).orderBy("lang", "text").toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["text"])
    if not texts:
        return LanguageField([], np.zeros((TABLE, 0), np.float32), np.zeros((0, 0), np.float32))
    return fit_language_field(texts)


def identify_languages(documents: DataFrame, field: LanguageField) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``lang_score`` (the share of the text
    in that language) for every row, in place of columns of those names.  Null
    texts and texts without a letter are ``und`` with the score 0, and so is
    every text if no language was learned."""
    shared = documents.sparkSession.sparkContext.broadcast(field)
    kept = [f for f in documents.schema.fields if f.name.lower() not in ("lang_pred", "lang_score", "letters_only")]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["lang_pred string, lang_score double"])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if shared.value.languages:
            names, shares = shared.value.document_languages(batch.column("letters_only"))
        else:
            names, shares = [UNKNOWN] * batch.num_rows, [0.0] * batch.num_rows
        return pa.RecordBatch.from_arrays(
            [*[batch.column(f.name) for f in kept], pa.array(names, pa.string()), pa.array(shares, pa.float64())],
            names=[*[f.name for f in kept], "lang_pred", "lang_score"])

    return (documents.select(*[F.col(f.name) for f in kept], letters_only(F.col("text")).alias("letters_only"))
            .mapInArrow(batches_of("letters_only", work, 2 << 20), schema))


def corpus_languages(documents: DataFrame) -> LanguageField:
    """The field learned from four fifths of the documents."""
    return learn_languages(documents.filter(id_remainder("doc_id", 5) != 0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; ``held_out`` marks the fifth of the
    documents that the model was not fitted on."""
    documents = corpus_table(spark, folder, "documents")
    found = identify_languages(unique_columns(documents, "doc_id", "text"), corpus_languages(documents))
    return found.select("doc_id", F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                        "lang_pred", F.col("lang_score").alias("score"))
