"""Near duplicates by SimHash fingerprints, joined by walking binary tries in pairs."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.schemas import extended
from basketry.llm.text_arrays import slices
from basketry.operators.components import component_roots
from basketry.session import materialize
from basketry.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

#: Pairs of trie nodes held at once; the rest wait. Bounds memory, not the search.
PAIRS_AT_ONCE = 1 << 19


def fingerprint(text: bytes, n: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is 1 if it is 1 in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)))) if len(words) > n else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, HASH_SEED) for x in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id: str, text: str, n: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: its id and ``code``, the fingerprint as a signed 64-bit integer."""
    rows = docs.select(id, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                texts = part[text].cast(pa.large_binary()).fill_null(b"")
                codes = np.fromiter((fingerprint(x.as_py(), n) for x in texts), np.uint64, len(part))
                yield pa.RecordBatch.from_arrays([part[id], pa.array(codes.view(np.int64))], names=[id, "code"])

    return rows.mapInArrow(run, extended(docs.select(id).schema, "code long"))


def block_keys(code: str, max_bits: int) -> F.Column:
    """The subtries in which a fingerprint takes part, as an array of (table, path).

    Two codes that differ in at most ``max_bits`` bits agree on one of ``max_bits + 1`` blocks,
    and within the rest again on one of as many. A trie that branches on those two blocks
    first is walked only along equal branches there: its subtries are independent groups.
    """
    blocks = max_bits + 1
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    outer = [range(a, b) for a, b in zip(edges, edges[1:])]
    keys = []
    for i, block in enumerate(outer):
        others = [bit for bit in range(64) if bit not in block]
        cuts = [round(len(others) * j / blocks) for j in range(blocks + 1)]
        for j, (a, b) in enumerate(zip(cuts, cuts[1:])):
            mask = sum(1 << bit for bit in [*block, *others[a:b]])
            signed = mask - (1 << 64) if mask >> 63 else mask
            keys.append(F.struct(F.lit(i * blocks + j).alias("trie"), F.col(code).bitwiseAND(F.lit(signed)).alias("path")))
    return F.array(*keys)


def _join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the classes of linked members; a class is named by its smallest member."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = labels[labels]
            if np.array_equal(up, labels):
                break
            labels[:] = up


def walk_pairs(codes: np.ndarray, group: np.ndarray, max_bits: int) -> np.ndarray:
    """Classes of the codes linked within a group, as the smallest member's position.

    ``codes`` are ascending within ``group``, without repeats. A node of a trie is a range of
    codes with a common prefix. Node pairs are walked together, one bit at a time: a pair
    splits into up to four, carries the number of bits that differ so far and is dropped once
    that exceeds ``max_bits``. Pairs of single codes are settled by counting their bits.
    """
    labels = np.arange(len(codes))
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(codes) else np.zeros(0, np.int64)
    ends = np.append(starts[1:], len(codes))[: len(starts)]
    # Columns: range a, range b, bits that differ; all pairs of one entry are at one bit.
    waiting = [(63, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while waiting:
        bit, pairs = waiting.pop()
        a, a_end, b, b_end, _ = pairs
        pairs = pairs[:, ~((a == b) & (a_end - a == 1))]  # a single code and itself
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, single], pairs[2, single]
        near = np.bitwise_count(codes[a] ^ codes[b]) <= max_bits
        _join_labels(labels, a[near], b[near])
        pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            continue
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            waiting += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        ones = np.concatenate([[0], np.cumsum((codes >> np.uint64(bit)) & np.uint64(1))]).astype(np.int64)
        a, a_end, b, b_end, differing = pairs
        a_one, b_one = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        same = a == b
        children = [
            np.stack([a, a_one, b, b_one, differing]), np.stack([a_one, a_end, b_one, b_end, differing]),
            np.stack([a, a_one, b_one, b_end, differing + 1]),
            np.stack([a_one, a_end, b, b_one, differing + 1])[:, ~same],
        ]
        pairs = np.concatenate(children, axis=1)
        pairs = pairs[:, (pairs[1] > pairs[0]) & (pairs[3] > pairs[2]) & (pairs[4] <= max_bits)]
        waiting.append((bit - 1, pairs))
    return labels


def near_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all codes within ``max_bits`` bits of each other.

    ``codes`` holds distinct values of ``code``. Within a subtrie only a link to the smallest
    member of the class is returned, so the links never outnumber the codes of a subtrie.
    """
    members = codes.select("code", F.inline(block_keys("code", max_bits)))
    sorted_members = members.repartition("trie", "path").sortWithinPartitions("trie", "path", "code")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            rows = held if batch is None else pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
            if rows is None or not len(rows):
                continue
            trie, path, code = (np.asarray(rows[x]) for x in ("trie", "path", "code"))
            change = np.append(True, (trie[1:] != trie[:-1]) | (path[1:] != path[:-1]))
            # The last group may go on in the next batch.
            done = len(rows) if batch is None else int(np.flatnonzero(change)[-1])
            held = rows[done:]
            if not done:
                continue
            group, code = np.cumsum(change)[:done], code[:done].view(np.uint64)
            order = np.lexsort([code, group])
            code, group = code[order], group[order]
            labels = walk_pairs(code, group, max_bits)
            linked = labels != np.arange(done)
            yield pa.RecordBatch.from_arrays(
                [pa.array(code[labels[linked]].view(np.int64)), pa.array(code[linked].view(np.int64))], names=["a", "b"])

    return sorted_members.select("trie", "path", "code").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", n: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    The fingerprint is taken over shingles of ``n`` words, lower-cased in ASCII, repeats
    included. A text with fewer words is one shingle; a null or empty text has fingerprint
    zero, which links like any other. Returns one row per input row: the id, ``fingerprint``
    (16 hexadecimal digits) and ``component_id``, the smallest id of the group (nulls are
    ignored unless all are null).

    Equal fingerprints are folded before the join, so copies cost nothing there; no pairs of
    documents are formed.
    """
    marked = materialize(fingerprints(docs, id, text, n), "fingerprints")
    codes = materialize(marked.groupBy("code").agg(F.min(id).alias("first")), "codes")
    links = materialize(near_links(codes.select("code"), max_bits), "links")
    roots = component_roots(links)
    grouped = codes.join(roots, codes["code"] == roots["node"], "left").select(
        "code", "first", F.coalesce("root", "code").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "root").select("code", "component_id")
    return marked.join(named, "code").select(
        id, F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near copies among all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
