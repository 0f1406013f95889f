"""Byte-level BPE by prefixes: every prefix of a piece of text has one last token."""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.text_arrays import slices
from basketry.sources.tables import read_table

#: How a text is split before its pieces are encoded one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces, and token pairs, that a Python worker remembers. When full, the memory starts afresh.
REMEMBERED = 500_000


class TokenPairs:
    """A vocabulary of ranked byte strings, and which of its tokens may follow each other.

    Encoding merges the neighbours whose joint string has the lowest rank until none is left.
    A row of tokens is such an encoding exactly if every two neighbours in it are the encoding
    of their joint bytes, so pairs decide, and they are remembered.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        lengths = defaultdict(set)
        for token in ranks:
            lengths[token[-1]].add(len(token))
        self._lengths = {last: sorted(found) for last, found in lengths.items()}
        self._fits: dict[tuple[int, int], bool] = {}

    def merge(self, data: bytes) -> list[int]:
        """The encoding of a short byte string, merge by merge."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[x] for x in parts]

    def fits(self, before: int, token: int) -> bool:
        """True if ``token`` can follow ``before``, or start a piece if ``before`` is -1."""
        known = self._fits.get((before, token))
        if known is None:
            if len(self._fits) >= REMEMBERED:
                self._fits.clear()
            row = [token] if before < 0 else [before, token]
            known = self._fits[before, token] = self.merge(b"".join(self.bytes_of[x] for x in row)) == row
        return known

    def last_token(self, data: bytes, end: int, last: list[int]) -> int:
        """The last token of ``data[:end]``, given those of all shorter prefixes."""
        for length in self._lengths[data[end - 1]]:
            if length > end:
                break
            token = self.ranks.get(data[end - length : end])
            if token is not None and self.fits(last[end - length], token):
                return token
        raise ValueError(f"the vocabulary cannot express byte {data[end - 1]}")


class PrefixTokens:
    """One piece of bytes with the last token of each of its prefixes.

    ``last[i]`` is the last token of ``data[:i]``; ``last[0]`` is -1. Following the tokens back
    from the end gives the encoding. Appending leaves all known prefixes as they are, and after
    an edit only the prefixes near it are found anew.
    """

    def __init__(self, pairs: TokenPairs, data: bytes = b"") -> None:
        self._pairs, self.data, self.last = pairs, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        start = len(self.data)
        self.data += more
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self._pairs.last_token(self.data, end, self.last))

    def cut(self, length: int) -> None:
        """Keep only the first ``length`` bytes."""
        self.data = self.data[:length]
        del self.last[length + 1 :]

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of ``data[start:end]``; returns how many prefixes were found anew."""
        old, shift = self.last, end - start - len(new)
        self.data = self.data[:start] + new + self.data[end:]
        self.last = old[: start + 1]
        edited, same = start + len(new), 0
        for at in range(start + 1, len(self.data) + 1):
            token = self._pairs.last_token(self.data, at, self.last)
            self.last.append(token)
            same = same + 1 if at > edited and token == old[at + shift] else 0
            if same >= self._pairs.longest:
                # A prefix depends on no more than this many bytes and prefixes before it.
                self.last += old[at + shift + 1 :]
                return at - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self._pairs.bytes_of[found[-1]])
        return found[::-1]


def _splitter(pattern: str) -> Callable[[str], list[str]]:
    """Splits a text by the pattern, with the letters and digits that the tiktoken library knows.

    The two libraries follow different versions of Unicode. Characters that are a letter or a
    digit for ``regex`` alone are taken out of the classes ``\\p{L}`` and ``\\p{N}``; texts
    below the first of them need no such care.
    """
    import tiktoken

    single_bytes = {bytes([i]): i for i in range(256)}
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    exact, first = pattern, chr(0x10FFFF)
    for name in (r"\p{L}", r"\p{N}"):
        own = "".join(regex.findall(name, characters))
        library = tiktoken.Encoding(name, pat_str=name, mergeable_ranks=single_bytes, special_tokens={})
        known = library.decode_bytes(library.encode_ordinary(own)).decode()
        newer = sorted(map(ord, set(own).difference(known)))
        if newer:
            starts = [x for x, before in zip(newer, [-1, *newer]) if x != before + 1]
            ends = [x for x, after in zip(newer, [*newer[1:], -1]) if x != after - 1]
            ranges = "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends))
            exact, first = exact.replace(name, f"[{name}--[{ranges}]]"), min(first, chr(newer[0]))
    plain, exact = regex.compile(pattern).findall, regex.compile(exact, regex.V1).findall
    return lambda text: (plain if max(text, default="") < first else exact)(text)


class ByteCodec:
    """Encodes texts piece by piece and decodes token ids. Known pieces are looked up."""

    def __init__(self, path: str, pattern: str = PATTERN) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.pairs = TokenPairs(ranks)
        self._split = _splitter(pattern)
        self._known: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces in order, so that each goes on from the prefix it shares with the last."""
        table = PrefixTokens(self.pairs)
        for piece in sorted(pieces):
            data = piece.encode()
            whole = self.pairs.ranks.get(data)
            if whole is None:
                shared = len(os.path.commonprefix([table.data, data]))
                table.cut(shared)
                table.append(data[shared:])
            self._known[piece] = array("i", table.ids() if whole is None else [whole]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of every text as packed 32-bit integers."""
        split = list(map(self._split, texts))
        pieces = set().union(*split)
        if len(self._known) > REMEMBERED:
            self._known.clear()
        self._learn(pieces.difference(self._known))
        return [b"".join(map(self._known.__getitem__, x)) for x in split]

    def decode(self, ids: array | list[int]) -> bytes:
        return b"".join(map(self.pairs.bytes_of.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(name: str, pattern: str) -> ByteCodec:
    return ByteCodec(SparkFiles.get(name), pattern)


def _share(spark: SparkSession, path: str) -> str:
    """Give every executor the vocabulary file; returns its name there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, vocabulary: str, id: str = "doc_id", text: str = "text",
                 pattern: str = PATTERN) -> DataFrame:
    """Token ids of every whole text: the id and ``ids``, an array of integers.

    ``vocabulary`` is the path of a rank file: a base64 byte string and its rank on each line.
    It must hold all single bytes. The ids are those of the tiktoken library for the same file
    and split pattern; strings of special tokens are ordinary text. A null or empty text has no
    ids. Repeated rows and rows without an id are encoded like any other. There is no shuffle.
    """
    rows, name = docs.select(id, text), _share(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name, pattern)
        for batch in batches:
            for part in slices(batch, text):
                packed = codec.encode([x or "" for x in part[text].to_pylist()])
                bounds = pa.array([0, *map(len, packed)], pa.int64())
                bounds = pa.compute.cast(pa.compute.divide(pa.compute.cumulative_sum(bounds), 4), pa.int32())
                values = pa.Array.from_buffers(pa.int32(), bounds[-1].as_py(), [None, pa.py_buffer(b"".join(packed))])
                yield pa.RecordBatch.from_arrays([part[id], pa.ListArray.from_arrays(bounds, values)], names=[id, "ids"])

    return rows.mapInArrow(run, T.StructType([rows.schema[id], T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_ids(encoded: DataFrame, vocabulary: str, ids: str = "ids", data: str = "data") -> DataFrame:
    """Replace the token ids of every row by ``data``, the bytes that they stand for.

    All other columns stay. Null ids give null; an id outside the vocabulary is an error.
    """
    name = _share(encoded.sparkSession, vocabulary)
    others = [c for c in encoded.columns if c != ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name, PATTERN)
        for batch in batches:
            column = batch[ids]
            found = [codec.decode(x.values.to_numpy()) if x.is_valid else None for x in column]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(found, pa.binary())],
                                             names=[*others, data])

    schema = T.StructType([*encoded.select(others).schema, T.StructField(data, T.BinaryType())])
    return encoded.mapInArrow(run, schema)


def encoding_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents with the vocabulary in the folder ``$TOKENIZER_DIR``.

    Digests of the ids and of the decoded bytes show that both are whole.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_texts(read_table(spark, folder, "documents"), path)
    digests = encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids")
    return decode_ids(digests, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("data", 256).alias("decoded_sha256"))
