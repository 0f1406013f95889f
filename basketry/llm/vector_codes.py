"""Short codes for vectors: each part is named by its nearest entry in a learnt codebook."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.session import materialize, sized_broadcast
from basketry.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: A component x is coded as floor(SCALE * x).
SCALE = 1024
#: Larger components, in whole steps, are taken for broken like non-finite ones: squared distances
#: of up to 8,192 components stay within 64 bits.
LARGEST = 1 << 24
#: Vector parts compared at once. Bounds the memory of a task.
PARTS_AT_ONCE = 1024


class NearestEntry:
    """Exact nearest entries of one codebook by intersecting slices of its coordinates.

    For each dimension the entries are sorted by their coordinate, and a mask holds, bit by
    bit, which entries are among the first ``i``. The entries within a radius of a value lie
    between two such masks. ANDed over all dimensions, they leave the entries inside a cube.
    """

    def __init__(self, book: np.ndarray) -> None:
        self.book = book
        n, width = book.shape
        self._sorted = np.sort(book, axis=0)
        order = np.argsort(book, axis=0, kind="stable")
        bits = np.zeros((width, n + 1, -(-n // 64) * 64), dtype=np.uint8)
        for d in range(width):
            bits[d, np.arange(1, n + 1), order[:, d]] = 1
        first = np.bitwise_or.accumulate(bits, axis=1)
        self._masks = np.packbits(first, axis=2, bitorder="little").view("<u8")
        # Half of the entries have another one this near in every dimension.
        apart = np.stack([np.abs(book - x).max(axis=1) for x in book])
        np.fill_diagonal(apart, 2 * LARGEST)
        self._radius = max(1, int(np.median(apart.min(axis=1))))

    def _inside(self, x: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of ``x``, entry) with no coordinate further apart than the row's radius."""
        left = np.full((len(x), self._masks.shape[2]), ~np.uint64(0))
        for d in range(x.shape[1]):
            low = np.searchsorted(self._sorted[:, d], x[:, d] - radius, "left")
            high = np.searchsorted(self._sorted[:, d], x[:, d] + radius, "right")
            left &= self._masks[d, high] ^ self._masks[d, low]
        bits = np.unpackbits(left.view(np.uint8), axis=1, bitorder="little")
        return np.nonzero(bits[:, : len(self.book)])

    def _nearest(self, x: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows with an entry inside their radius, their nearest one there, and its distance."""
        row, entry = self._inside(x, radius)
        apart = x[row] - self.book[entry]
        distance = np.einsum("ij,ij->i", apart, apart)
        start = np.flatnonzero(np.diff(row, prepend=-1))
        if not len(start):
            return row, entry, distance
        least = np.minimum.reduceat(distance, start)
        # Entries ascend within a row: the first of the least distances has the lowest index.
        hit = np.flatnonzero(distance == np.repeat(least, np.diff(np.append(start, len(row)))))
        hit = hit[np.diff(row[hit], prepend=-1) > 0]
        return row[hit], entry[hit], distance[hit]

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every row of ``x`` its nearest entry, of equals the first, and the squared distance.

        The initial radius is doubled for rows without an entry inside. The nearest entry found
        bounds the distance, so that a second search within this bound misses none.
        """
        code, error = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
        for a in range(0, len(x), PARTS_AT_ONCE):
            block = x[a : a + PARTS_AT_ONCE]
            bound = np.zeros(len(block), np.int64)
            open_rows, radius = np.arange(len(block)), self._radius
            while len(open_rows):
                row, _, distance = self._nearest(block[open_rows], np.full(len(open_rows), radius))
                bound[open_rows[row]] = np.ceil(np.sqrt(distance)).astype(np.int64) + 1
                open_rows, radius = np.delete(open_rows, row), radius * 2
            _, code[a : a + len(block)], error[a : a + len(block)] = self._nearest(block, bound)
        return code, error


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


def _assign(rows: pa.RecordBatch, search: list[NearestEntry]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for part, find in zip(np.split(_matrix(rows["steps"]), len(search), axis=1), search):
        yield part, *find(part)


def _improved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every entry moved to the mean of the parts assigned to it."""
    n_parts, n_entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [NearestEntry(x) for x in books]
        sums, counts = np.zeros_like(books), np.zeros((n_parts, n_entries), np.int64)
        for batch in batches:
            for p, (part, code, _) in enumerate(_assign(batch, search)):
                np.add.at(sums[p], code, part)
                counts[p] += np.bincount(code, minlength=n_entries)
        part, entry = np.nonzero(counts)
        totals = pa.FixedSizeListArray.from_arrays(pa.array(sums[part, entry].ravel()), width).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), totals],
                                         names=["part", "entry", "n", "sums"])

    found = vectors.select("steps").mapInArrow(run, "part long, entry long, n long, sums array<long>")
    sums = [F.sum(F.col("sums")[i]) for i in range(width)]
    moved = books.copy()
    # At most one row for each entry of each codebook.
    for row in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*sums).alias("sums")).collect():
        moved[row["part"], row["entry"]] = [x // row["n"] for x in row["sums"]]
    return moved


def whole_steps(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows with a usable vector, which ``steps`` holds as whole numbers."""
    limit = LARGEST / SCALE
    usable = F.forall(vector, lambda x: F.coalesce((x < limit) & (x >= -limit), F.lit(False)))
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & usable).withColumn("steps", steps)


def code_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
                 entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Replace each vector by one codebook index per part (product quantization).

    Components are rounded down to steps of 1/1024 and vectors cut into equal parts. The
    codebook of a part starts as that part of the vectors with the smallest ids (equal ids: by
    content) and is improved for some rounds: every part goes to its nearest entry, of equals
    the first, and every entry in use moves to the mean of its parts, rounded down.

    Returns one row per usable vector with the id, ``code`` (an array of indexes) and
    ``error`` (squared distance to the coded vector, in steps), and the codebooks as an array
    of part, entry and component. A vector that is null or empty, or has a component that is
    null, not finite or beyond 16,384, gives no row. Repeated rows are coded alike. All vectors
    must have one length, a multiple of ``parts``. Without any usable vector, both are empty.

    Only the codebooks and one sum per entry pass the driver, whatever the number of vectors.
    """
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector"))
    rows = materialize(whole_steps(rows, "vector").select("id", "steps"), "vectors")
    first = [x["steps"] for x in rows.orderBy(F.col("id").asc_nulls_last(), "steps").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, -1 if first else 0).swapaxes(0, 1)
    for _ in range(rounds if first else 0):
        books = _improved(rows, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [NearestEntry(x) for x in books if len(x)]
        for batch in batches:
            _, codes, errors = zip(*_assign(batch, search))
            code = pa.FixedSizeListArray.from_arrays(pa.array(np.stack(codes, axis=1).ravel(), pa.int32()), parts)
            yield pa.RecordBatch.from_arrays([batch["id"], code.cast(pa.list_(pa.int32())), pa.array(sum(errors))],
                                             names=[id, "code", "error"])

    schema = T.StructType([T.StructField(id, rows.schema["id"].dataType), *T.StructType.fromDDL("code array<int>, error long")])
    return rows.mapInArrow(run, schema), books


def codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code all embeddings and compare the errors of their labels.

    ``code`` has two hexadecimal digits per part, ``label_error`` sums the errors of all vectors
    with the same label, and a digest names the codebooks.
    """
    embeddings = read_table(spark, folder, "embeddings")
    keyed = embeddings.select(F.struct("vec_id", "label").alias("key"), "embedding")
    coded, books = code_vectors(keyed, id="key")
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    digits = F.array_join(F.transform("code", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")
    coded = materialize(coded.select("key.vec_id", "key.label", digits.alias("code"), "error"), "codes")
    labels = materialize(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "labels")
    return coded.join(sized_broadcast(labels, labels.count()), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
