"""Score texts for toxicity with one Kneser-Ney word model for each class.

Each class has discounted counts of word pairs. What the discount takes goes to a shared backoff: the
number of different words that the word follows in each class, then the same for its beginning, and at
last the classes' sizes. So a rare expression speaks softly, and louder the more often it is seen. A
text's evidence is the difference of the two log-likelihoods per word; a logistic curve, fitted on texts
that the counts don't contain, turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.exchange import saved
from starloom.llm.words import Words, find_words, mix, multipliers, slices, span_hashes

#: Labels used at most, which also bounds what is broadcast.
LABELLED = 40_000
#: One of so many labelled texts fits the curve; the others are counted.
CURVE_SHARE = 5
BEGINNING = 5
#: Taken off each count and given to the shared backoff.
DISCOUNT = 0.75
#: Share of expressions that are expected to differ between the classes by more than their backoff.
TELLING = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Evidence for the toxic class by word pair, word and word beginning (sorted hashes), and the curve."""

    pairs: np.ndarray
    pair_evidence: np.ndarray
    words: np.ndarray
    word_evidence: np.ndarray
    beginnings: np.ndarray
    beginning_evidence: np.ndarray
    offset: float = 0.0
    slope: float = 1.0

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Mean evidence per word of each text; 0 for texts without words."""
        words, _, pair, word, begin = hashed(texts)
        value = _look_up(self.beginnings, self.beginning_evidence, begin, np.zeros(len(word)))
        value = _look_up(self.words, self.word_evidence, word, value)
        value = _look_up(self.pairs, self.pair_evidence, pair, value)
        return words.per_row(value) / np.maximum(words.per_row(), 1)

    def probability(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.offset + self.slope * self.evidence(texts), -50, 50)))


def hashed(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words with hashes of the word before (0 at a text's start), of both, of the word and of its beginning."""
    words = find_words(texts, lower=True)
    begin = span_hashes(words.data, words.start, np.minimum(words.end, words.start + BEGINNING))
    word = words.hashes()
    before = np.append(np.uint64(0), word)[:-1]
    before[np.append(True, words.row[1:] != words.row[:-1])[: len(word)]] = 0
    one, other = multipliers(2, seed=2)
    return words, *(x.view(np.int64) for x in (before, mix(before * one + word * other), word, begin))


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other: np.ndarray) -> np.ndarray:
    if not len(keys):
        return other
    distinct, back = np.unique(wanted, return_inverse=True)
    at = np.minimum(np.searchsorted(keys, distinct), len(keys) - 1)[back]
    return np.where(keys[at] == wanted, values[at], other)


def _odds(ordinary: np.ndarray, toxic: np.ndarray, backoff: np.ndarray | float) -> np.ndarray:
    """Log odds of the toxic class by discounted counts; ``backoff`` has the log odds that they fall back to.

    Both are mixed by the chance that the counts don't come from the backoff alone.
    """
    share = 1 / (1 + np.exp(-np.clip(backoff, -30, 30)))
    weight = DISCOUNT * ((ordinary > 0) + 1.0 * (toxic > 0)) + 1
    own = (np.log(np.maximum(toxic - DISCOUNT, 0) + weight * share)
           - np.log(np.maximum(ordinary - DISCOUNT, 0) + weight * (1 - share)))
    seen = ordinary + toxic + 1.0
    gain = toxic * np.log((toxic + share) / seen / share) + ordinary * np.log((ordinary + 1 - share) / seen / (1 - share))
    chance = 1 / (1 + np.exp(np.clip(0.5 * np.log(seen) - gain - np.log(TELLING), -50, 50)))
    return backoff + chance * (own - backoff)


def _model(words: dict[str, np.ndarray], pairs: dict[str, np.ndarray]) -> ToxicityModel:
    """A model without its curve, from counts in ordinary (0) and toxic (1) texts.

    ``words`` has tokens ``n0`` and ``n1`` and different words before, ``c0`` and ``c1``; ``pairs`` has tokens.
    """
    size = np.log(words["n1"].sum() + 1) - np.log(words["n0"].sum() + 1)
    spread = np.log(words["c1"].sum() + 1) - np.log(words["c0"].sum() + 1)
    begins, of = np.unique(words["begin"], return_inverse=True)
    by_begin = _odds(*(np.bincount(of, words[c], minlength=len(begins)) for c in ("c0", "c1")), spread)
    by_word = _odds(words["c0"], words["c1"], by_begin[of]) - spread
    order = np.argsort(words["word"])
    word, by_word = words["word"][order], by_word[order]
    # The classes' odds after the word before; a text's start says nothing.
    after = _look_up(word, _odds(words["n0"], words["n1"], size)[order], pairs["before"], np.full(len(pairs["before"]), size))
    by_pair = _odds(pairs["n0"], pairs["n1"], after + _look_up(word, by_word, pairs["word"], np.zeros(len(after)))) - after
    order = np.argsort(pairs["pair"])
    return ToxicityModel(pairs["pair"][order], by_pair[order].astype(np.float32), word, by_word, begins, by_begin - spread)


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "toxic") -> ToxicityModel:
    """A model from the texts of ``docs`` that ``labels`` marks 1 (toxic) or 0, by id.

    At most ``LABELLED`` labels are used, chosen by a hash of the id. Other labels and null texts don't
    count. Without any labelled text every text gets the same low score.
    """
    chosen = (labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
              .select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(LABELLED))
    texts = docs.where(F.col(text_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").withColumn("key", F.xxhash64("text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, before, pair, word, begin = hashed(part["text"])
            toxic = part["label"].to_numpy()[words.row] == 1
            _, first, back = np.unique(pair, return_index=True, return_inverse=True)
            n = np.bincount(back, minlength=len(first))
            t = np.bincount(back, toxic, minlength=len(first)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (before[first], pair[first], word[first], begin[first], n - t, t)],
                                             ["before", "pair", "word", "begin", "n0", "n1"])

    def columns(df: DataFrame) -> dict[str, np.ndarray]:
        table = df.toArrow()
        return {c: table[c].to_numpy() for c in table.column_names}

    held = F.pmod(F.col("key"), F.lit(CURVE_SHARE)) == 0
    found = saved(sample.where(~held).select("text", "label")
                  .mapInArrow(count, "before bigint, pair bigint, word bigint, begin bigint, n0 bigint, n1 bigint")
                  .groupBy("before", "pair", "word", "begin").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")), "word-pairs")
    words = columns(found.groupBy("word", "begin").agg(
        *(F.sum(c).alias(c) for c in ("n0", "n1")), *(F.count_if(F.col(f"n{k}") > 0).alias(f"c{k}") for k in (0, 1))))
    if not len(words["word"]):
        return ToxicityModel(*(np.zeros(0, t) for t in (np.int64, float) * 3), offset=-3.0)
    # A pair seen once, in an ordinary text, would move the odds by less than 0.03, so it counts as its word.
    model = _model(words, columns(found.where("n1 > 0 or n0 > 1").select("before", "pair", "word", "n0", "n1")))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(model.evidence(part["text"])), part["label"]], ["x", "y"])

    rows = sample.where(held).select("text", "label").mapInArrow(judge, "x double, y int").toArrow()
    offset, slope = _curve(rows["x"].to_numpy(), rows["y"].to_numpy())
    return replace(model, offset=offset, slope=slope)


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve by Newton's method, with a weak pull of the slope to 0."""
    if not len(x):
        return 0.0, 1.0
    scale = max(x.std(), 1e-6)
    features, weights = np.stack([np.ones(len(x)), x / scale], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (y - p) - [0.01 * weights[0], 0.01 * weights[1]]
        step = np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2), slope)
        weights += np.clip(step, -3, 3)
    return float(weights[0]), float(weights[1] / scale)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """All columns of ``docs`` and the probability that the text is toxic; it replaces a column of that name.

    Null and empty texts score as texts without evidence.
    """
    docs = docs.drop(score_column)
    schema = docs.select("*", F.lit(0.0).alias(score_column)).schema

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.probability(part[text_column]))], [*part.schema.names, score_column])

    return docs.mapInArrow(score, schema)
