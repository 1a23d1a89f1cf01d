"""Score texts with a hashed maximum-entropy language model with word classes.

The base is a class-factored softmax: the class of a word after the two words before, times the word's
share of its class. Classes are the most frequent words, one each, and groups of all other words by
their spelling. The softmax over classes has the class before (bigram), the one before that (skip) and a
hash of both (trigram) as features. Its gradient is summed over all training texts by Spark in each step.

Hashed features of the words themselves, pairs and triples of all training texts, refine the base, so the
model grows with the corpus. The features of one context exclude each other, so the softmax over them has
its maximum-likelihood weights at the logarithms of their counts. Gates by the count of the context, fitted
on texts that leave out the word to be predicted, mix triples, pairs and base; so probabilities add up
to 1. Words that training texts lack share what words seen once suggest for them (Good and Turing).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import exchange
from starloom.llm.words import Words, find_words, mix, multipliers, slices

#: Spelling groups: 3 ends (full stop, comma, other), 2 (only ASCII or not), 3 lengths.
SPELLINGS = 18
#: Classes: the end of a text, the most frequent words, the spelling groups.
CLASSES = 64
OWN = CLASSES - SPELLINGS - 1
#: Hashed weights of the trigram feature, gradient steps and their first length.
HASHED, STEPS, RATE = 4096, 12, 2.0
START = CLASSES
#: Levels of a context's count (powers of two; the last is open), and passes that fit their gates.
LEVELS, PASSES = 14, 4
#: Hashed features are told apart by their upper 40 bits.
FEATURE_SHIFT = np.uint64(24)


@dataclass(frozen=True)
class Counts:
    """Training counts: tokens, distinct tokens, frequent words (sorted), and tokens and single words by spelling."""

    tokens: int
    distinct: int
    texts: int
    frequent: np.ndarray
    group_tokens: np.ndarray
    group_once: np.ndarray


def spelling(words: Words) -> np.ndarray:
    """Spelling group of each word."""
    last = words.data[words.end - 1]
    ending = np.where(last == 46, 0, np.where(last == 44, 1, 2))
    high = np.append(0, np.cumsum(words.data >= 128))
    length = words.end - words.start
    return (ending * 2 + (high[words.end] > high[words.start])) * 3 + (length > 3) + (length > 7)


def classes(words: Words, hashes: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all tokens, each text's end (0) included, the two before each, and the words' own classes."""
    own = 1 + OWN + spelling(words)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, hashes.view(np.int64)), len(frequent) - 1)
        own = np.where(frequent[at] == hashes.view(np.int64), 1 + at, own)
    number = words.per_row()
    ends = np.cumsum(number + 1) - 1
    token = np.zeros(len(own) + len(number), np.int64)
    token[np.arange(len(own)) + words.row] = own
    begins = ends - number
    one, two = np.append(START, token[:-1]), np.append([START, START], token[:-2])[: len(token)]
    one[begins] = START
    two[begins] = START
    two[np.minimum(begins + 1, len(token) - 1)[number > 0]] = START
    return token, one * (CLASSES + 1) + two, own


def _before(values: np.ndarray, begins: np.ndarray, first: int) -> np.ndarray:
    """The value of the token before; ``first`` at the beginning of a text."""
    out = np.empty_like(values)
    out[1:] = values[:-1]
    out[begins] = first
    return out


def hashed_features(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each token with the one before, then of each with the two before; each text's first token; the words' places."""
    number = words.per_row() + 1
    begins = np.cumsum(number) - number
    place = np.arange(len(hashes)) + words.row
    token = np.full(number.sum(), 2, np.uint64)  # the end of a text
    token[place] = hashes
    one = _before(token, begins, 1)
    near, far, farther = multipliers(3, seed=3)
    pair = one * far + token * near
    return np.concatenate([mix(pair), mix(pair + _before(one, begins, 1) * farther)]), begins, place


def _level(count: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(count)[1], LEVELS - 1)


def _share(count: np.ndarray, context: np.ndarray) -> np.ndarray:
    return np.minimum(count, context) / np.maximum(context, 1)


def gate_counts(words: Words, hashes: np.ndarray) -> np.ndarray:
    """How many tokens pairs (0) and triples (1) explain, and how many they were asked for, by level of the context's count.

    Each token is predicted from the other tokens of the same texts. Each pass is a step of expectation
    and maximization over the gates.
    """
    features, begins, place = hashed_features(words, hashes)
    size, texts = len(features) // 2, len(begins)
    _, back, times = np.unique(features, return_inverse=True, return_counts=True)
    pair, triple = times[back[:size]], times[back[size:]]
    _, back, times = np.unique(hashes, return_inverse=True, return_counts=True)
    single = np.full(size, texts)
    single[place] = times[back]
    after_one, after_two = _before(single, begins, texts) - 1, _before(pair, begins, texts) - 1
    base, by_pair, by_triple = np.maximum(single - 1, 0.5) / size, _share(pair - 1, after_one), _share(triple - 1, after_two)
    one, two = _level(after_one), _level(after_two)
    gates = np.full((2, LEVELS), 0.5)
    gates[:, 0] = 0
    for _ in range(PASSES):
        part = gates[0][one] * by_pair
        lower = part + (1 - gates[0][one]) * base
        top = gates[1][two] * by_triple
        rest = (1 - gates[1][two]) * lower
        explained = top / (top + rest)
        asked = 1 - explained
        sums = np.array([[np.bincount(one, asked * part / lower, LEVELS), np.bincount(one, asked, LEVELS)],
                         [np.bincount(two, explained, LEVELS), np.bincount(two, minlength=LEVELS)]])
        gates = (sums[:, 0] + 0.01) / (sums[:, 1] + 0.02)
        gates[:, 0] = 0
    return sums


def _gates(sums: np.ndarray) -> np.ndarray:
    """Gates of pairs and triples by level; a level with few tokens follows the one below."""
    gates = np.zeros((2, LEVELS))
    for level in range(1, LEVELS):
        gates[:, level] = (sums[:, 0, level] + 10 * gates[:, level - 1]) / (sums[:, 1, level] + 10)
    return gates


def _bucket_bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Places that cut sorted 64-bit hashes into equal ranges, one for each bucket."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    return np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))


def _steps(keys: np.ndarray) -> np.ndarray:
    """Sorted keys as differences, which squeeze well; ``np.cumsum`` gives them back."""
    return np.diff(keys, prepend=keys.dtype.type(0))


def _features(context: np.ndarray) -> np.ndarray:
    one, two = np.divmod(context, CLASSES + 1)
    hashed = (mix(context.astype(np.uint64)) % np.uint64(HASHED)).astype(np.int64)
    return np.stack([one, CLASSES + 1 + two, 2 * (CLASSES + 1) + hashed], axis=1)


def _log_softmax(weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Natural log-probability of each class after each context; the last weight row is the bias."""
    logits = weights[_features(context)].sum(1) + weights[-1]
    logits -= logits.max(1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(1, keepdims=True))


def _word_counts(word: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order, begins = exchange.runs(word)
    return order, begins, np.add.reduceat(times[order], begins) if len(begins) else times[:0]


def count_words(texts: DataFrame, buckets: int) -> Counts:
    """Counts over all training texts (column ``text``)."""
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = find_words(part["text"], lower=True)
            word, first, times = np.unique(words.hashes(), return_index=True, return_counts=True)
            yield exchange.pack(((word >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64), "bucket",
                                words=word.view(np.int64), times=times, spelled=spelling(words)[first])

    def add(table: pa.Table) -> pa.Table:
        """The bucket's most frequent words, and a row of sums for each spelling group."""
        group = exchange.flat(table, "spelled")
        order, begins, times = _word_counts(exchange.flat(table, "words"), exchange.flat(table, "times"))
        word, group = exchange.flat(table, "words")[order][begins], group[order][begins]
        top = np.argsort(-times, kind="stable")[:OWN]
        sums = [np.bincount(group, w, minlength=SPELLINGS).astype(np.int64) for w in (times, times == 1, np.ones(len(times)))]
        nil = np.zeros(len(top), np.int64)
        return pa.table({"word": pa.array([*word[top].tolist(), *[None] * SPELLINGS], pa.int64()),
                         "spelled": np.append(group[top], np.arange(SPELLINGS)), "times": np.append(times[top], sums[0]),
                         "once": np.append(nil, sums[1]), "distinct": np.append(nil, sums[2])})

    found = (texts.select("text").mapInArrow(send, "bucket int, words array<bigint>, times array<bigint>, spelled array<bigint>")
             .groupBy("bucket").applyInArrow(add, "word bigint, spelled bigint, times bigint, once bigint, distinct bigint"))
    found = exchange.saved(found, "word-counts")
    top = found.where("word is not null").orderBy(F.desc("times"), "word").limit(OWN).collect()
    sums = found.where("word is null").groupBy("spelled").agg(*(F.sum(c).alias(c) for c in ("times", "once", "distinct"))).collect()
    tokens, once = np.zeros(SPELLINGS), np.zeros(SPELLINGS)
    for r in sums:
        tokens[r["spelled"]], once[r["spelled"]] = r["times"], r["once"]
    for r in top:
        tokens[r["spelled"]] -= r["times"]
        once[r["spelled"]] -= r["times"] == 1
    n = texts.count()
    return Counts(int(sum(r["times"] for r in sums)) + n, int(sum(r["distinct"] for r in sums)) + (n > 0), n,
                  np.sort(np.array([r["word"] for r in top], np.int64)), tokens, once)


def train(texts: DataFrame, counts: Counts) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the class softmax after ``STEPS`` gradient steps over all training texts, and the gates."""
    frequent = counts.frequent

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((CLASSES + 1) ** 2 * CLASSES)
        gates = np.zeros((2, 2, LEVELS))
        for part in slices(batches):
            words = find_words(part["text"], lower=True)
            hashes = words.hashes()
            gates += gate_counts(words, hashes)
            token, context, _ = classes(words, hashes, frequent)
            seen += np.bincount(context * CLASSES + token, minlength=len(seen))
        key = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(key, np.arange(-gates.size, 0))),
                                          pa.array(np.append(seen[key], gates))], ["key", "times"])

    # Texts with the same classes in a row give the same gradient, so equal cases are counted once.
    # Keys below 0 are the sums for the gates.
    found = exchange.saved(texts.select("text").mapInArrow(gather, "key bigint, times double").groupBy("key")
                           .agg(F.sum("times").alias("times")), "cases")
    sums = np.zeros(4 * LEVELS)
    for r in found.where("key < 0").collect():
        sums[r["key"]] = r["times"]
    cases = found.where("key >= 0")
    weights = np.zeros((2 * (CLASSES + 1) + HASHED + 1, CLASSES))
    squares = np.full_like(weights, 1e-8)
    for _ in range(STEPS):
        def gradient(batches: Iterable[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(weights)
            for batch in batches:
                context, token = np.divmod(batch["key"].to_numpy(), CLASSES)
                times = batch["times"].to_numpy()
                distinct, back = np.unique(context, return_inverse=True)
                seen = np.bincount(back * CLASSES + token, times, minlength=len(distinct) * CLASSES).reshape(-1, CLASSES)
                miss = seen - seen.sum(1, keepdims=True) * np.exp(_log_softmax(weights, distinct))
                for column in _features(distinct).T:
                    np.add.at(total, column, miss)
                total[-1] += miss.sum(0)
            at = np.flatnonzero(total.ravel())
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["at", "value"])

        step = cases.mapInArrow(gradient, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
        change = np.zeros(weights.size)
        change[step["at"].to_numpy()] = step["value"].to_numpy() / max(counts.tokens, 1)
        change = change.reshape(weights.shape)
        squares = squares + change**2
        weights = weights + RATE * change / np.sqrt(squares) / 3
    return weights, _gates(sums.reshape(2, 2, LEVELS))


def score_texts(docs: DataFrame, held_out: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of all texts, learned from the rows where the SQL condition ``held_out`` is false.

    Texts are lower-cased (A-Z) and end with a token of their own. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens that training texts have), ``train_tokens``, ``base_score``
    (single words with one added to each count) and ``score`` (the model). Null and empty texts have
    the end alone. A row whose condition is null counts as held out.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"),
                       F.coalesce(F.expr(held_out), F.lit(True)).alias("held_out"))
    texts = docs.where("not held_out")
    buckets = exchange.buckets_for(docs)
    counts = count_words(texts, buckets)
    weights, gates = train(texts, counts)
    blocks = exchange.in_blocks(docs).groupBy("block")

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        """For each bucket, the block's distinct words and features in order, with their number in training texts."""
        records = table["record"].combine_chunks()
        words = find_words(records.field("text"), lower=True)
        learned = ~records.field("held_out").to_numpy(zero_copy_only=False)
        hashes = words.hashes()
        features, _, _ = hashed_features(words, hashes)
        sent = []
        for keys, known in (hashes, learned[words.row]), (features, np.tile(np.repeat(learned, words.per_row() + 1), 2)):
            order, begins = exchange.runs(keys, "quicksort")
            times = np.add.reduceat(known[order].astype(np.int64), begins) if len(begins) else np.zeros(0, np.int64)
            keys = keys[order][begins]
            cuts = _bucket_bounds(keys, buckets)
            if sent:
                keys >>= FEATURE_SHIFT
            ranges = [slice(*cut) for cut in zip(cuts, cuts[1:])]
            sent += [np.diff(cuts), [exchange.squeeze(_steps(keys[r])) for r in ranges], [exchange.squeeze(times[r]) for r in ranges]]
        return pa.table([pa.array(range(buckets), pa.int32()), pa.array([key[0].as_py()] * buckets, pa.int32()), *sent],
                        ["bucket", "block", "n_words", "words", "times", "n_features", "features", "seen"])

    def answer(table: pa.Table) -> pa.Table:
        """The numbers in all training texts, in the order of the words and features asked for."""
        told = []
        for count, keys, times in ("n_words", "words", "times"), ("n_features", "features", "seen"):
            sizes = table[count].to_pylist()
            asked = np.concatenate([np.cumsum(exchange.unsqueeze(k.as_py(), n, np.uint64), dtype=np.uint64) for k, n in zip(table[keys], sizes)])
            given = np.concatenate([exchange.unsqueeze(t.as_py(), n, np.int64) for t, n in zip(table[times], sizes)])
            order, begins = exchange.runs(asked, "quicksort")
            sums = np.add.reduceat(given[order], begins) if len(begins) else np.zeros(0, np.int64)
            ends = np.cumsum(sizes)
            told += [table[count], [exchange.squeeze(part) for part in np.split(exchange.spread(begins, order, sums), ends[:-1])]]
        return pa.table([table["block"], table["bucket"], *told], ["block", "bucket", "n_words", "times", "n_features", "seen"])

    def read(told: pa.Table, count: str, name: str) -> np.ndarray:
        return np.concatenate([exchange.unsqueeze(t.as_py(), n, np.int64) for t, n in zip(told[name], told[count].to_pylist())])

    def score(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        records = table["record"].combine_chunks()
        words = find_words(records.field("text"), lower=True)
        hashes = words.hashes()
        told = told.sort_by("bucket")
        order, begins = exchange.runs(hashes, "quicksort")
        times = exchange.spread(begins, order, read(told, "n_words", "times"))
        features, first, place = hashed_features(words, hashes)
        order, begins = exchange.runs(features, "quicksort")
        pair, triple = np.split(exchange.spread(begins, order, read(told, "n_features", "seen")), 2)
        token, context, own = classes(words, hashes, counts.frequent)
        distinct, back = np.unique(context, return_inverse=True)
        chance = np.exp(_log_softmax(weights, distinct))[back, token]
        n = words.per_row() + 1
        group = np.maximum(own - 1 - OWN, 0)
        unseen = (counts.group_once[group] + 1) / (counts.group_tokens[group] + 2)
        share = np.where(times > 0, (1 - unseen) * times / np.maximum(counts.group_tokens[group], 1), unseen)
        chance[place] *= np.where(own > OWN, share, 1.0)
        single = np.full(len(token), counts.texts)
        single[place] = times
        for count, before, gate in ((pair, single, gates[0]), (triple, pair, gates[1])):
            before = _before(before, first, counts.texts)
            gate = gate[_level(before)]
            chance = gate * _share(count, before) + (1 - gate) * chance
        rows = np.repeat(np.arange(len(records)), n)
        base = words.per_row(np.log10(times + 1.0)) + np.log10(counts.texts + 1.0) - n * np.log10(counts.tokens + counts.distinct + 1.0)
        return pa.table({"doc_id": records.field("doc_id"), "held_out": records.field("held_out"), "n_tokens": pa.array(n, pa.int64()),
                         "n_known": pa.array((words.per_row(times > 0) + (counts.texts > 0)).astype(np.int64)),
                         "train_tokens": pa.array(np.full(len(n), counts.tokens)), "base_score": base,
                         "score": np.bincount(rows, np.log10(np.maximum(chance, 1e-300)), minlength=len(n))})

    told = (blocks.applyInArrow(ask, "bucket int, block int, n_words bigint, words binary, times binary, n_features bigint, features binary, seen binary")
            .groupBy("bucket").applyInArrow(answer, "block int, bucket int, n_words bigint, times binary, n_features bigint, seen binary"))
    return blocks.cogroup(told.groupBy("block")).applyInArrow(
        score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
