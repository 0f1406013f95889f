"""Quality rules on repetition: how much of a text lies in repeated word windows and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketry.llm.text_arrays import SpanHasher, Texts, byte_hasher, mix, read_texts, repeated, slices
from basketry.sources.tables import read_table

SYMBOLS = "#*$%&|<>"

#: Largest share of a text's word characters that repeated windows of so many words may
#: cover. The shortest window also decides ``n_repeat_words``.
WINDOW_LIMITS = {5: 0.30, 8: 0.25, 12: 0.22}

#: Largest share of a text's word characters in lines that stand earlier in the text.
LINE_LIMIT = 0.30

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_RESULT = T.StructType([
    *(T.StructField(name, T.LongType()) for name in
      ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("repeated_share", T.DoubleType()),
    T.StructField("kept", T.BooleanType()),
])


def _word_chars(texts: Texts) -> np.ndarray:
    """Code points of every word: its bytes that do not continue a character."""
    totals = np.zeros(len(texts.data) + 1, dtype=np.int64)
    np.cumsum((texts.data & 0xC0) != 0x80, out=totals[1:])
    return totals[texts.end] - totals[texts.start]


def _covered_words(texts: Texts, windows: SpanHasher, n: int) -> np.ndarray:
    """True for every word inside an ``n``-word window that its text holds at least twice."""
    covered = np.zeros(len(texts.start) + 1, dtype=np.int64)
    begin = np.arange(max(0, len(texts.start) - n + 1))
    begin = begin[texts.text[begin] == texts.text[begin + n - 1]]
    keys = mix(windows(begin, begin + n) + texts.text[begin].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    begin = begin[repeated(keys)]
    covered[begin] += 1
    covered[begin + n] -= 1
    return np.cumsum(covered[:-1]) > 0


def _repeated_lines(texts: Texts, spans: SpanHasher, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the lines equal to an earlier line of it, and their word characters."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    start = np.union1d(texts.bounds[:-1], breaks + 1)
    start = start[start < len(texts.data)]
    end = np.append(start[1:], len(texts.data))
    end = end - (texts.data[end - 1] == 0x0A)
    a, b = np.searchsorted(texts.start, start), np.searchsorted(texts.start, end)
    start, end, a, b = (x[b > a] for x in (start, end, a, b))
    owner = texts.text[a] if len(a) else a
    keys = mix(spans(start, end) + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    later = np.ones(len(keys), dtype=bool)
    later[np.unique(keys, return_index=True)[1]] = False
    totals = np.concatenate([[0], np.cumsum(chars)])
    weights = (totals[b] - totals[a])[later]
    return np.bincount(owner[later], minlength=len(texts)), np.bincount(owner[later], weights, len(texts))


def judge(column: pa.Array) -> list[np.ndarray]:
    """The result columns for one slice of texts."""
    texts = read_texts(column)
    count = lambda mask, weights=None: np.bincount(
        texts.text[mask], None if weights is None else weights[mask], len(texts))
    chars = _word_chars(texts)
    n_words = np.diff(texts.first)
    word_chars = count(slice(None), chars).astype(np.int64)
    spans = byte_hasher(texts)
    windows = SpanHasher(spans(texts.start, texts.end))
    n_dup_lines, line_chars = _repeated_lines(texts, spans, chars)
    share = lambda x: x / np.maximum(word_chars, 1)
    too_much = share(line_chars) > LINE_LIMIT
    n_repeat_words = most = None
    for n, limit in WINDOW_LIMITS.items():
        covered = _covered_words(texts, windows, n)
        part = share(count(covered, chars))
        if n_repeat_words is None:
            n_repeat_words, most = count(covered), part
        too_much |= part > limit
    failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)
    symbols = np.isin(texts.data, np.frombuffer(SYMBOLS.encode(), np.uint8))
    return [n_words, word_chars, texts.sums(symbols), n_dup_lines, n_repeat_words, failed, most, ~failed & ~too_much]


def repetition_rules(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Judge every text by its length and by how much of it repeats.

    Returns one row per input row: the id, ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in five-word windows that the text holds twice or more),
    ``base_failed`` (under ten words, or over a fifth of the words repeat),
    ``repeated_share`` (share of the word characters in repeated five-word windows) and
    ``kept``, which is false when ``base_failed`` is true or a longer window or the repeated
    lines cover more than their limit.

    A null or empty text has no words, so it is not kept. Repeated rows are judged one by
    one. Every text is read whole; there is no shuffle.
    """
    rows = docs.select(id, text)
    schema = T.StructType([rows.schema[0], *_RESULT.fields])
    types = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                columns = [pa.array(x, kind) for x, kind in zip(judge(part[text]), types)]
                yield pa.RecordBatch.from_arrays([part[id], *columns], names=schema.names)

    return rows.mapInArrow(run, schema)


def repetition_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by the repetition rules."""
    return repetition_rules(read_table(spark, folder, "documents"))
