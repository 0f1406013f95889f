"""Ranked search of a set of queries in all documents, skipping by bounds on pairs of terms."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.text_arrays import slices
from basketry.session import materialize
from basketry.sources.tables import read_table

BEST = 50

#: Queries searched in one pass over the index. Further ones take further passes.
QUERIES_AT_ONCE = 10_000

#: One document in so many is searched first, for scores that the others have to reach. This
#: changes how much is skipped, never the result.
FIRST_SHARE = 64

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, with A to Z in lower case."""
    return text.translate(_TERM_BYTES).split()


@dataclass
class Queries:
    """Queries ready for the search: per query its terms, lightest first, and their weights.

    ``pairs`` are the neighbours in that order, each term in one pair at most.
    """

    names: list[int]
    terms: list[list[int]]
    weight: np.ndarray

    def pairs(self, query: int) -> list[tuple[int, int]]:
        row = self.terms[query]
        return list(zip(row[::2], row[1::2]))


class Block:
    """Documents as lists of postings: per term the documents that hold it and its impacts there.

    An impact is what a term adds to a document's score. Documents are numbered in the order
    that breaks ties.
    """

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int) -> None:
        order = np.argsort(term, kind="stable")
        self._doc, self._impact, self.n_docs = doc[order], impact[order], n_docs
        self._bounds = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.most = np.zeros(n_terms, np.int64)
        np.maximum.at(self.most, term, impact)
        self._joint: dict[tuple[int, int], int] = {}
        self._row = np.zeros(n_docs, np.int64)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self._bounds[term], self._bounds[term + 1])
        return self._doc[part], self._impact[part]

    def intersect(self, a: int, b: int) -> None:
        """Store the largest joint impact of two terms over the documents that hold both."""
        if (a, b) not in self._joint:
            (docs, impacts), (others, more) = self.postings(a), self.postings(b)
            self._row[docs] = impacts
            first = self._row[others]
            self._joint[a, b] = int((first + more).max(where=first > 0, initial=0))
            self._row[docs] = 0

    def bound(self, a: int, b: int) -> int:
        """The most that two terms together add to any document."""
        return max(self._joint[a, b], int(self.most[a]), int(self.most[b]))

    def best(self, row: list[int], pairs: list[tuple[int, int]], least: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``n`` best documents with a score of ``least`` or more, and their scores."""
        # What the first terms of the row add at most. Beyond a pair, its joint bound counts.
        ahead = [0]
        for i, term in enumerate(row):
            pair = i // 2
            ahead.append(ahead[i - 1] + self.bound(*pairs[pair]) if i % 2 else ahead[i] + int(self.most[term]))
        ahead = np.minimum.accumulate(ahead[::-1])[::-1]
        # A document that holds none of the other terms cannot reach ``least``.
        optional = int(np.searchsorted(ahead, least, "left")) - 1
        scores = np.zeros(self.n_docs, np.int64)
        for term in row[optional:]:
            docs, impacts = self.postings(term)
            scores[docs] += impacts
        found = np.flatnonzero(scores)
        reached = scores[found]
        for i in range(optional - 1, -1, -1):
            near = reached + ahead[i + 1] >= least
            found, reached = found[near], reached[near]
            if not len(found):
                break
            docs, impacts = self.postings(row[i])
            if len(docs):
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                reached = reached + np.where(docs[at] == found, impacts[at], 0)
        good = reached >= least
        found, reached = found[good], reached[good]
        top = np.argsort(-reached, kind="stable")[:n]
        return found[top], reached[top]


def index_terms(docs: DataFrame, vocabulary: dict[bytes, int], id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id, ``n_terms`` and the terms of the vocabulary: ``terms`` with their ``counts``."""
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        lists = lambda rows: pa.array(rows, pa.list_(pa.int32()))
        for batch in batches:
            for part in slices(batch, "text"):
                n, held, counts = [], [], []
                for value in part["text"].cast(pa.large_binary()):
                    words = terms(value.as_py() or b"")
                    found = Counter(filter(None, map(number.get, words)))
                    n.append(len(words))
                    held.append(list(found.keys()))
                    counts.append(list(found.values()))
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(n, pa.int64()), lists(held), lists(counts)],
                                                 names=["id", "n_terms", "terms", "counts"])

    return rows.mapInArrow(run, T.StructType([
        rows.schema["id"], *T.StructType.fromDDL("n_terms long, terms array<int>, counts array<int>")]))


def _search(index: DataFrame, queries: Queries, least: dict[int, int], length: tuple[int, int], best: int) -> DataFrame:
    """Per block of documents the best of each query, as far as they reach ``least``."""
    n_docs, n_words = length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bar = [max(1, least.get(name, 1)) for name in queries.names]
        for batch in batches:
            # Numbered by id, so that of equal scores the smaller id comes first.
            batch = batch.take(pa.compute.sort_indices(batch["id"], null_placement="at_end"))
            held = batch["terms"]
            doc = np.repeat(np.arange(len(batch)), np.asarray(pa.compute.list_value_length(held)))
            term, tf = (np.asarray(batch[c].flatten()).astype(np.int64) for c in ("terms", "counts"))
            norm = 50 + 50 * np.asarray(batch["n_terms"]) * n_docs // n_words
            impact = queries.weight[term] * (1_000_000_000 * tf // (1000 * tf + 20 * norm[doc]))
            block = Block(term, doc, impact, len(batch), len(queries.weight))
            number, places, scores = [], [], []
            for q, row in enumerate(queries.terms):
                pairs = queries.pairs(q)
                for pair in pairs:
                    block.intersect(*pair)
                found, reached = block.best(row, pairs, bar[q], best)
                if len(found) == best:
                    bar[q] = int(reached[-1])
                number.append(np.full(len(found), queries.names[q]))
                places.append(found)
                scores.append(reached)
            if number:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(number), pa.int64()), batch["id"].take(pa.array(np.concatenate(places))),
                     pa.array(np.concatenate(scores))], names=["query", "id", "score"])

    return index.mapInArrow(run, T.StructType([
        T.StructField("query", T.LongType()), index.schema["id"], T.StructField("score", T.LongType())]))


def _ranked(found: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search_documents(docs: DataFrame, queries: DataFrame, id: str = "doc_id", text: str = "text",
                     query_id: str = "item_id", query_text: str = "text", best: int = BEST) -> DataFrame:
    """The documents that fit each query best: query id, ``rank``, document id and ``score``.

    Rare terms weigh more than common ones, and a term counts for more in a short document;
    further occurrences add less and less. Equal scores are ranked by the smaller document id,
    null last. Documents without any term of a query are no result for it. A null or empty text
    has no terms, as a document and as a query. Repeated documents are ranked one by one. Equal
    rows of ``queries`` count once; rows that share only their id are searched apart, under it.

    One pass over the texts keeps the terms that some query holds. Each block of documents is
    then searched on its own: the lightest terms of a query that together cannot lift a document
    to the score needed are only looked up for documents found by the others. The bound on them
    counts pairs of terms by the largest impact that both have in one document. Scores needed
    come from a first search in a small share of the documents.
    """
    n_queries = queries.count()
    asked = queries.select(F.col(query_id).alias("query_id"), F.col(query_text).alias("text")).distinct()
    # Numbered by content, not by place, so that a number means the same in every task.
    asked = asked.select(F.xxhash64("query_id", "text").alias("query"), "query_id", "text")
    passes = max(1, -(-n_queries // QUERIES_AT_ONCE))
    results = None
    for turn in range(passes):
        part = asked.where(F.pmod(F.col("query"), F.lit(passes)) == turn)
        found = _ask(docs, part, id, text, best)
        results = found if results is None else results.unionByName(found)
    named = results.join(asked.select("query", "query_id"), "query")
    return named.select(F.col("query_id").alias(query_id), F.col("rank").cast("int").alias("rank"), F.col("id").alias(id), "score")


def _ask(docs: DataFrame, asked: DataFrame, id: str, text: str, best: int) -> DataFrame:
    """Search one set of queries that fits into every task."""
    wanted = {row["query"]: set(terms((row["text"] or "").encode())) for row in asked.collect()}
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())), 1)}
    index = materialize(index_terms(docs, vocabulary, id, text), "terms")
    n_docs, n_words = index.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weight = np.zeros(len(vocabulary) + 1, np.int64)
    for term, df in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    rows = {q: sorted((vocabulary[t] for t in held if weight[vocabulary[t]] > 0), key=lambda t: (weight[t], t))
            for q, held in wanted.items()}
    ready = Queries(list(rows), list(rows.values()), weight)
    size = (n_docs, max(1, n_words))
    index = index.where("size(terms) > 0")
    first = _ranked(_search(index.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_SHARE)) == 0), ready, {}, size, best), best)
    least = {row["query"]: row["score"] for row in first.where(F.col("rank") == best).collect()}
    return materialize(_ranked(_search(index, ready, least, size, best), best), "ranked")


def search_of_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents nearest to each benchmark item, to find leaked test passages."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
