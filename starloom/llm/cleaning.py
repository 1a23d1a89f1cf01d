"""Judge documents by their lines: drop bad lines, then reject documents that lose too much text.

A line fails if it looks like navigation (many separators, names of menu entries, a row of titles, or
one of several short titles in a row), if it is a short line without closing punctuation that no text
follows, if it looks like boilerplate (notices of licences, cookies, privacy and the like), like shouting
or symbol noise, or if the text already had it. Where open lines make up much of a text, as in poems,
dialogues, recipes and lists, short ones belong to it, and only names of menu entries fail among them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starloom.llm.words import covered, find_words, mix, ngrams, slices, span_hashes, texts_from

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
UPPER, LETTER, MARK = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
UPPER[65:91] = True
LETTER[[*range(65, 91), *range(97, 123), *range(195, 256)]] = True
MARK[[ord(c) for c in "!|{}[]=\\~^_"]] = True
# Second bytes of capitals that begin with a byte of their script: Latin with accents, Greek, Cyrillic.
CAPITAL = np.zeros((256, 256), bool)
CAPITAL[65:91] = True
CAPITAL[0xC3, 0x80:0x9F] = CAPITAL[0xCE, 0x86:0xAC] = CAPITAL[0xD0, 0x80:0xB0] = True
BOILERPLATE = ("licensed under|all rights reserved|terms of (?:use|service)|privacy policy|cookie|copyright|"
               "sign (?:in|up)|subscribe|click here|lorem ipsum|javascript")

MENU = (r"\b(?:home|about(?: us)?|über uns|contact(?: us)?|log ?in|log ?out|register|search|menu|sitemap|faq|help|news|blog|"
        r"products|services|careers|next|previous|share|impressum|kontakt|accueil|inicio)\b")
CLOSED = r"""[.!?:;,…。！？：；，、][\s"'”’»“」』)\]]*$"""

#: Words of a line that may be a title, titles in a row that make a menu, and words that make a row of titles.
TITLE_WORDS, MENU_LINES, MENU_WORDS = 6, 3, 12
#: Words of a line up to which one notice fails it; longer lines need a notice in so many words.
NOTICE_LINE, NOTICE_EVERY = 20, 12
#: Limits per line, and the least share of a document's words that must remain.
MOST_SYMBOLS_PER_WORD = 0.25
MOST_MARKS_PER_WORD = 0.35
MOST_UPPER_SHARE = 0.6
LEAST_KEPT_SHARE = 0.5
#: Share of a text's words in open lines from which on its short ones are the text itself.
LIST_SHARE = 0.35
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_kept_words")


def _sums(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Number of set flags between consecutive edges."""
    return np.diff(np.append(0, np.cumsum(flags))[edges])


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    """How often each line has the pattern, in either case."""
    return pc.count_substring_regex(lines, pattern, ignore_case=True).to_numpy(zero_copy_only=False).astype(np.int64)


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur earlier, and which occur more than once."""
    _, first, back, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return first[back] != np.arange(len(keys)), times[back] > 1


def _fragments(short: np.ndarray, title: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Short open lines that end their text, and those in a run of titles; a heading has text below it."""
    if not len(short):
        return short
    first = np.append(True, row[1:] != row[:-1])

    def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        begins = np.flatnonzero(first | np.append(True, flags[1:] != flags[:-1]))
        return begins, np.diff(np.append(begins, len(flags)))

    begins, length = runs(title)
    menu = title & np.repeat(length >= MENU_LINES, length)
    begins, length = runs(short)
    ends = begins + length
    return menu | short & np.repeat(np.append(first, True)[ends], length)


def judge_lines(texts: pa.Array) -> tuple[dict[str, np.ndarray], pa.Array]:
    """Counts of each text (``COUNTS``), and the texts without their failed lines."""
    words = find_words(texts)
    data, offsets = words.data, words.offsets
    edges = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))  # a line keeps its break
    start, end = edges[:-1], edges[1:]
    row = np.searchsorted(offsets, start, side="right") - 1
    in_line = np.searchsorted(start, words.start, side="right") - 1
    n = np.bincount(in_line, minlength=len(start))
    bare = end - (data[end - 1] == 10) if len(end) else end
    full = n > 0
    copied = np.zeros(len(start), bool)
    copied[full] = _again(mix(span_hashes(data, start[full], bare[full]) + mix(row[full].astype(np.uint64))))[0]
    least = np.maximum(n, 1)
    symbols, marks = _sums(SYMBOLS[data], edges), _sums(MARK[data], edges)
    upper, letters = _sums(UPPER[data], edges), _sums(LETTER[data], edges)
    lines = texts_from(data, edges)
    notices = _matches(lines, BOILERPLATE)
    notice = (notices > 0) & ((n <= NOTICE_LINE) | (notices * NOTICE_EVERY >= n))
    is_open = _matches(lines, CLOSED) == 0
    begins_big = CAPITAL[data[words.start], data[np.minimum(words.start + 1, len(data) - 1)]] if len(data) else np.zeros(0, bool)
    capital = np.bincount(in_line, begins_big, minlength=len(start))
    entries = _matches(lines, MENU)
    menu = is_open & (((entries > 1) & (2 * entries >= n)) | ((n >= MENU_WORDS) & (capital >= 0.8 * n)))
    short = is_open & (n <= TITLE_WORDS) & (end - start <= 12 * TITLE_WORDS)
    initial = np.zeros(len(start), bool)
    initial[full] = begins_big[np.searchsorted(in_line, np.flatnonzero(full))]
    loose = np.zeros(len(start), bool)
    loose[full] = _fragments(short[full], (short & initial)[full], row[full])
    share = np.bincount(row, is_open * n, minlength=len(offsets) - 1) >= LIST_SHARE * words.per_row()
    menu |= loose & (~share[row] | (2 * entries >= least))
    failed = full & (copied | notice | menu | (symbols > MOST_SYMBOLS_PER_WORD * least) | (marks > MOST_MARKS_PER_WORD * least)
                     | ((upper > MOST_UPPER_SHARE * letters) & (n > 3)))

    first, code = ngrams(words.hashes(), words.row, 3)
    twice = _again(mix(code + mix(words.row[first].astype(np.uint64))))[1]
    repeated = covered(len(words.start), first[twice], 3)
    inside = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    counts = {"n_words": words.per_row(), "word_chars": words.per_row(inside[words.end] - inside[words.start]),
              "n_symbols": _sums(SYMBOLS[data], offsets), "n_dup_lines": np.bincount(row[copied], minlength=len(offsets) - 1),
              "n_repeat_words": words.per_row(repeated), "n_kept_words": words.per_row(~failed[in_line])}
    stay = np.repeat(~failed, end - start)
    left = texts_from(data[stay], np.append(0, np.cumsum(stay))[offsets], pc.is_null(texts))
    return {k: v.astype(np.int64) for k, v in counts.items()}, left


def clean_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` with failed lines cut from the text, the ``COUNTS`` and two verdicts.

    Counts are of the whole original text: ``n_dup_lines`` lines with a word that equal an earlier
    line, ``n_repeat_words`` words in three-word runs that occur more than once, ``n_kept_words``
    words in lines that stay. ``base_failed`` marks short or repetitive texts; ``kept`` is false for
    these and for texts that lose half of their words. Null and empty texts have no words and fail.
    Columns named like the new ones are replaced.
    """
    docs = docs.drop(*COUNTS, "base_failed", "kept")
    schema = T.StructType([*docs.schema.fields, *(T.StructField(c, T.LongType()) for c in COUNTS),
                           T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())])

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            counts, left = judge_lines(part[text_column])
            n = counts["n_words"]
            failed = (n < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * n)
            kept = ~failed & (counts["n_kept_words"] >= LEAST_KEPT_SHARE * n)
            columns = [left if name == text_column else part[name] for name in part.schema.names]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, counts.values()), pa.array(failed), pa.array(kept)],
                                             schema.names)

    return docs.mapInArrow(clean, schema)
