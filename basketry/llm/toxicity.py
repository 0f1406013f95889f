"""Toxic texts, found by the word that most resembles the insults of labelled sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.schemas import extended
from basketry.llm.subsequence_kernel import WordScorer, fold, train
from basketry.session import materialize
from basketry.sources.tables import read_table

#: Labelled documents used for fitting, at most, by label. Chosen by a hash of their id.
FIT_TOXIC = 3_000
FIT_CLEAN = 9_000

#: Longer documents are not used for fitting (all are scored, whole).
FIT_CHARS = 10_000

#: Words that the fit takes to the driver, at most, of each sort.
FIT_WORDS = 8_000

#: A word is an example of an insult from this certainty on; 1 means that not even one word of
#: the whole vocabulary would be so one-sided by chance.
MIN_CERTAINTY = 0.5

#: An insult weighs as much as it has toxic sentences, up to this; a clean word weighs 1.
MAX_WEIGHT = 1_000

#: Words whose score a Python worker remembers. When full, the memory starts afresh.
REMEMBERED_WORDS = 1_000_000

#: Texts whose new words are scored together.
TEXTS_AT_ONCE = 500

#: A word spelled with blanks between its letters.
_SPACED = re.compile(r"(?<!\S)(?:\S\s){3,}\S(?!\S)")


@dataclass
class ToxicityModel:
    """Scores texts from 0 to 1 by their most toxic word."""

    scorer: WordScorer
    slope: float
    offset: float

    def __post_init__(self) -> None:
        self._known: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return {"scorer": self.scorer, "slope": self.slope, "offset": self.offset, "_known": {}}

    def decisions(self, texts: Sequence[str | None]) -> np.ndarray:
        """The highest decision value of a word for each text; -1 for a text without words.

        Words not seen before are scored together for many texts at once.
        """
        known = self._known
        out: list[float] = []
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            words = [_words(x or "") for x in texts[i : i + TEXTS_AT_ONCE]]
            every = set().union(*words)
            new = every.difference(known)
            if new and len(known) > REMEMBERED_WORDS:
                known.clear()
                new = every
            folded = {x: fold(x) for x in new}
            letters = list(set(folded.values()))
            value = dict(zip(letters, self.scorer(letters).tolist()))
            known.update((x, value[y]) for x, y in folded.items())
            out.extend(max(map(known.__getitem__, x), default=-1.0) for x in words)
        return np.array(out, dtype=np.float64)

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Scores from 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.decisions(texts) + self.offset, -30, 30)))


def _words(text: str) -> set[str]:
    words = set(text.split())
    words.update(x.group().replace(" ", "") for x in _SPACED.finditer(text))
    return words


def _sentence_words(sample: DataFrame) -> DataFrame:
    """For each word, the number of different toxic and clean sentences that hold it."""
    sentences = sample.select("toxic", F.explode(F.split("text", r"[.!?\n]+")).alias("sentence"))
    sentences = sentences.groupBy("sentence").agg(F.max("toxic").alias("toxic"))
    words = F.array_distinct(F.split(F.lower(F.trim("sentence")), r"[\x20\x09-\x0D]+"))
    return (
        sentences.select("toxic", F.explode(words).alias("word")).where("length(word) > 2")
        .groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    )


def _decisions(rows: DataFrame, model: ToxicityModel, column: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.decisions(batch[column].to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)],
                                             names=[*batch.schema.names, "decision"])

    return rows.mapInArrow(run, extended(rows.schema, "decision double"))


def _calibrate(decision: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the labels, with both labels weighing alike."""
    weight = np.where(toxic > 0, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1))
    x = np.stack([np.maximum(decision, -3), np.ones(len(decision))], axis=1)
    solution = np.array([3.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ solution, -30, 30)))
        gradient = x.T @ (weight * (p - toxic)) + 1e-4 * (solution - [3.0, 0.0])
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        solution = solution - np.clip(step, -5, 5)
    return float(max(solution[0], 0.1)), float(solution[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
                 label: str = "toxic") -> ToxicityModel:
    """Learn from documents labelled 1 (toxic) or 0.

    A bounded sample of labelled documents is cut into sentences. A word is a positive example
    by how much more often it stands in toxic than in clean sentences, each different sentence
    counted once; words of clean sentences are negative ones. The first machine then picks the
    clean words that it takes for insults, which the second one learns as well. Last, the
    scores of the sampled documents are fitted to their labels.

    Without a toxic label the model finds nothing toxic.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(id).isNotNull()).select(F.col(id).alias("id"), F.col(label).alias("toxic"))
    pick = lambda value, n: known.where(F.col("toxic") == value).orderBy(F.xxhash64("id"), "id").limit(n)
    chosen = F.broadcast(pick(1, FIT_TOXIC).unionByName(pick(0, FIT_CLEAN)))  # at most 12,000 ids
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where(F.length("text") <= FIT_CHARS)
    sample = materialize(texts.join(chosen, "id").select("text", F.col("toxic").cast("int").alias("toxic")), "labelled")
    words = materialize(_sentence_words(sample), "sentence-words")
    bad, good = words.agg(F.sum("bad"), F.sum("good")).first()
    nothing = ToxicityModel(WordScorer(np.zeros(32**3, np.float32), -1.0), 3.0, 0.0)
    if not bad or not good:
        return nothing
    # How unlikely the toxic sentences of a word are if it fell into sentences by chance.
    surprise = F.col("bad") * float(np.log((bad + good) / bad)) - F.col("good") * 5.0
    count = words.count()
    certainty = (surprise / float(np.log(count + 1))).alias("certainty")
    positive = words.select("word", "bad", certainty).where(F.col("certainty") > MIN_CERTAINTY)
    positive = positive.orderBy(F.desc("certainty"), "word").limit(FIT_WORDS).collect()
    clean = words.where("good > 0 AND bad * 20 < good * 20 + bad").select("word", "good")
    usual = clean.orderBy(F.desc("good"), "word").limit(FIT_WORDS // 2).collect()
    usual += clean.orderBy(F.xxhash64("word"), "word").limit(FIT_WORDS // 2).collect()

    weights = {}
    for row in positive:
        if len(word := fold(row["word"])) > 2:
            weight = min(1.0, row["certainty"]) ** 2 * min(row["bad"], MAX_WEIGHT)
            weights[word] = max(weights.get(word, 0), weight)
    negative = {word for row in usual if len(word := fold(row["word"])) > 2}
    for _ in range(3):
        rest = sorted(negative - weights.keys())
        examples = [*weights, *rest]
        label_of = np.repeat([1.0, -1.0], [len(weights), len(rest)])
        model = ToxicityModel(train(examples, label_of, np.array([*weights.values(), *[1.0] * len(rest)])), 3.0, 0.0)
        mistaken = _decisions(clean.select("word"), model, "word").where("decision > -0.7")
        mistaken = mistaken.orderBy(F.desc("decision"), "word").limit(FIT_WORDS).collect()
        negative |= {word for row in mistaken if len(word := fold(row["word"])) > 2}
    scored = _decisions(sample, model, "text").select("decision", "toxic").toPandas()  # at most 12,000 rows
    slope, offset = _calibrate(scored["decision"].to_numpy(), scored["toxic"].to_numpy())
    return ToxicityModel(model.scorer, slope, offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text: the id, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    One row per input row. A null or empty text has the score of a text without any suspicious
    word. There is no shuffle.
    """
    rows = docs.select(id, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch[text].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch[id], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], names=[id, "score", "predicted"])

    return rows.mapInArrow(run, extended(docs.select(id).schema, "score double, predicted int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The rows with a score under 0.5, with all their columns."""
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = columns.index(text)
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column(at).to_pylist()) < 0.5))

    return docs.mapInArrow(run, docs.schema)


def held_out(id: Column) -> Column:
    """The fifth of the documents, by the checksum of their id, that fitting never sees."""
    return F.crc32(id.cast("string")) % 5 == 0


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model fitted to the labels outside the held-out fifth."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", "predicted")
