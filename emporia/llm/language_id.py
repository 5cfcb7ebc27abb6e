"""Language identification by sparse multinomial logistic regression.

Features are hashed character n-grams weighted by TF-IDF, where TF is an
n-gram's share of the text and IDF counts all labelled texts. The model is
fitted on a bounded sample by follow-the-regularised-leader with elastic-net
penalties, which leaves most weights at exactly zero, and a temperature fitted
on texts of their own turns scores into probabilities. Prediction reads every text as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.pretokens import slices

UNKNOWN = "und"
# Training texts of each language: its rows of least hash, so the choice doesn't depend on file order.
TEXTS_PER_LANGUAGE = 1000
# Training reads a text in excerpts of so many characters, since texts to judge can be short.
EXCERPT, EXCERPTS = 400, 5
BITS, ORDERS = 16, (1, 2, 3)
# A text is strange to its language if its n-grams are rarer than those of any labelled text of about its length.
# Lengths are in letters and gaps; nothing is said about shorter texts, nor from fewer labelled texts than ENOUGH.
LENGTHS, ENOUGH, MARGIN = (100, 200, 400, 800, 1600), 20, 1.2


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram bucket x language, IDF included
    bias: np.ndarray
    temperature: float
    rarity: np.ndarray  # IDF of each n-gram bucket
    limits: np.ndarray  # language x number of LENGTHS reached: the highest mean rarity of a text


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all character n-grams, text by text, and where each text starts. Case and non-letters don't count.

    Every text is framed by one space on each side, so each has at least one n-gram.
    """
    lowered = [f" {t.lower()} " for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ascii_symbol = (points < 128) & ~((points >= 97) & (points <= 122))
    points[ascii_symbol] = 32
    starts = np.cumsum([0, *map(len, lowered)])
    held = np.ones(len(points), bool)
    held[1:] = (points[1:] != 32) | (points[:-1] != 32)
    held[starts[:-1]] = True
    points, starts = points[held], np.concatenate(([0], np.cumsum(held)))[starts]
    out = np.empty((len(points), len(ORDERS)), np.uint32)
    for column, order in enumerate(ORDERS):
        mixed = np.full(len(points), order, np.uint64)
        for k in range(order):
            mixed[:len(points) - k] = mixed[:len(points) - k] * np.uint64(0x100000001B3) + points[k:]
        out[:, column] = mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)
    return out, starts


def train(rows: list[tuple[str, str]], idf: np.ndarray, epochs: int = 3, alpha: float = 0.5, beta: float = 1.0,
          l1: float = 0.02, l2: float = 0.01) -> LanguageModel:
    """Fit on (excerpts, language) rows with the weight of each n-gram bucket; every fifth row only sets the temperature."""
    languages = sorted({lang for _, lang in rows})
    samples = [(text[at:at + EXCERPT], languages.index(lang), i % 5 == 4) for i, (text, lang) in enumerate(rows)
               for at in range(0, len(text), EXCERPT)]
    size = 1 << BITS
    found, starts = grams([s[0] for s in samples])
    vectors = [np.unique(found[s:e], return_counts=True) for s, e in zip(starts, starts[1:])]
    vectors = [(i, c / c.sum() * idf[i] * 10) for i, c in vectors]

    k = len(languages)
    z, n = np.zeros((size + 1, k)), np.zeros((size + 1, k))  # the last row is the bias

    def weights(i: np.ndarray) -> np.ndarray:
        zi = z[i]
        return np.where(np.abs(zi) > l1, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(n[i])) / alpha + l2), 0)

    fitted = [j for j, s in enumerate(samples) if not s[2]]
    for epoch in range(epochs):
        for j in np.random.default_rng(epoch).permutation(fitted):
            i, x = np.append(vectors[j][0], size), np.append(vectors[j][1], 1.0)
            w = weights(i)
            error = softmax(x @ w)
            error[samples[j][1]] -= 1
            gradient = x[:, None] * error
            z[i] += gradient - (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / alpha * w
            n[i] += gradient**2
    w = weights(np.arange(size + 1))
    held = [j for j, s in enumerate(samples) if s[2]] or fitted
    logits = np.array([vectors[j][1] @ w[vectors[j][0]] + w[size] for j in held]).reshape(len(held), k)
    truth = np.array([samples[j][1] for j in held])
    tried = np.geomspace(0.05, 20, 200)
    loss = [-np.log(softmax(logits / t)[np.arange(len(held)), truth] + 1e-12).mean() for t in tried]
    limits = np.array([rarity_limits([text for text, own in rows if own == lang], idf) for lang in languages])
    return LanguageModel(languages, (w[:size] * idf[:, None] * 10).astype(np.float32), w[size], float(tried[np.argmin(loss)]),
                         idf.astype(np.float32), limits)


def rarity_limits(texts: list[str], idf: np.ndarray) -> list[float]:
    """How rare the n-grams of a text may be on average, by the number of LENGTHS that it reaches."""
    found, starts = grams(texts)
    sums = np.concatenate(([0], np.cumsum(idf[found].mean(axis=1))))
    limits = [np.inf]
    for length in LENGTHS:
        at = starts[:-1][np.diff(starts) >= length]
        limits.append(MARGIN * (sums[at + length] - sums[at]).max() / length if len(at) >= ENOUGH else limits[-1])
    return limits


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and calibrated probability of each text; ``und`` and 0 without any letter."""
    return judge(model, texts)[:2]


def judge(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """As :func:`predict`, and whether each text can be in that language at all, which is never so without any letter."""
    found, starts = grams([t or "" for t in texts])
    logits = np.empty((len(texts), len(model.languages)))
    counts = np.diff(starts) * len(ORDERS)
    for column in range(len(model.languages)):
        own = np.ascontiguousarray(model.weights[:, column])
        each = sum(own[found[:, k]] for k in range(len(ORDERS)))
        logits[:, column] = np.add.reduceat(each, starts[:-1], dtype=np.float64) / counts + model.bias[column]
    share = softmax(logits / model.temperature)
    best = share.argmax(axis=1)
    known = np.fromiter((any(map(str.isalpha, t or "")) for t in texts), bool, len(texts))
    rarity = np.add.reduceat(sum(model.rarity[found[:, k]] for k in range(len(ORDERS))), starts[:-1], dtype=np.float64) / counts
    usual = rarity <= model.limits[best, np.searchsorted(LENGTHS, np.diff(starts), "right")]
    return ([model.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
            np.where(known, share[np.arange(len(texts)), best], 0.0), known & usual)


def excerpts(text: Column) -> Column:
    """Excerpts from evenly spread places of the text, one after another; a text no longer than them is taken whole."""
    room = F.length(text) - EXCERPT
    spread = [F.substring(text, F.floor(room * k / (EXCERPTS - 1)).cast("int") + 1, F.lit(EXCERPT)) for k in range(EXCERPTS)]
    return F.when(F.length(text) <= EXCERPTS * EXCERPT, text).otherwise(F.concat(*spread))


def _texts_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each n-gram bucket occurs; the bucket after the last one counts all texts."""
    n = np.zeros((1 << BITS) + 1, np.int64)
    for batch in batches:
        texts = batch.column(0).to_pylist()
        for rows in slices(np.fromiter(map(len, texts), np.int64, len(texts)), 4 << 20):
            found, starts = grams(texts[rows])
            for s, e in zip(starts, starts[1:]):
                occurs = np.zeros(len(n), bool)
                occurs[found[s:e]] = occurs[-1] = True
                n += occurs
    yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n)), pa.array(n[n > 0])], ["bucket", "n"])


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """The IDF weight of each n-gram bucket over all rows of ``text``, which has no nulls."""
    counts = texts.select("text").mapInArrow(_texts_by_bucket, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    n = np.zeros((1 << BITS) + 1)
    for bucket, texts_with_it in counts.collect():
        n[bucket] = texts_with_it
    return np.log((1 + n[-1]) / (1 + n[:-1])) + 1


def fit_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Train on at most ``per_language`` texts of each ``lang``; None when there is no labelled text.

    Rows without text or ``lang`` are not used. Excerpts of the chosen texts
    are the only text that reaches the driver.
    """
    usable = labelled.where("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= per_language).select("doc_id").distinct())
    rows = (usable.join(F.broadcast(chosen), "doc_id").select("doc_id", excerpts(F.col("text")), "lang").collect())
    return train([(text, lang) for _, text, lang in sorted(rows)], inverse_frequencies(usable)) if rows else None


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """One row per document: doc_id, lang_pred, score (calibrated probability, 0 to 1).

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no
    letter, and everywhere without a model. Only the text is looked at.
    """
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for rows in slices(np.fromiter((len(t or "") for t in texts), np.int64, len(texts)), 4 << 20):
                langs, scores = predict(shared.value, texts[rows])
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows.start:rows.stop], pa.array(langs, pa.string()),
                                                  pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def in_known_language(docs: DataFrame, model: LanguageModel | None, above: float = 0.0) -> DataFrame:
    """The documents in a language that the model has learned, with all their columns; all without a model.

    Texts without a letter are dropped, and so are those whose n-grams are
    rarer than in any labelled text of the language that fits best. Texts too
    short to tell stay. ``above`` can ask for a higher score besides.
    """
    if model is None:
        return docs
    shared, text = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).to_pylist()
            for rows in slices(np.fromiter((len(t or "") for t in texts), np.int64, len(texts)), 4 << 20):
                _, scores, fits = judge(shared.value, texts[rows])
                yield batch.slice(rows.start, rows.stop - rows.start).filter(pa.array(fits & (scores > above)))
    return docs.mapInArrow(run, docs.schema)
