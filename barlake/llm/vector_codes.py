"""Short codes for vectors: each part of a vector becomes the number of the nearest
entry of that part's codebook.

All arithmetic is in whole numbers, so codebooks and codes come out the same on any
machine and for any split of the rows. Products of vectors and entries still run as
matrix products of doubles: one side is broken into limbs so short that no sum of
products reaches 2^53, where doubles stop being exact, and the limbs' products are put
together as 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.tables import BROADCAST_IDS, read_table, stored

#: Components may lie within plus or minus this number, so that the squared distance
#: of vectors of up to 512 components fits 64 bits.
LARGEST = 1 << 26
#: Rows compared with the codebooks at once.
ROWS = 4096


def exact_products(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The inner products of two integer matrices' rows, exactly."""
    width = max(rows.shape[1], 1)
    largest = int(np.abs(entries).max(initial=1))
    bits = 53 - (largest * width).bit_length()
    right = entries.T.astype(np.float64)
    products = np.zeros((len(rows), len(entries)), np.int64)
    sign, rest, shift = np.sign(rows), np.abs(rows), 0
    while rest.any():
        limb = sign * (rest & ((1 << bits) - 1))
        products += (limb.astype(np.float64) @ right).astype(np.int64) << shift
        rest, shift = rest >> bits, shift + bits
    return products


def nearest_entries(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the index of the entry at the smallest squared distance, the first
    of several, and that distance."""
    distances = (entries**2).sum(1) - 2 * exact_products(rows, entries)
    index = distances.argmin(1)
    return index, distances[np.arange(len(rows)), index] + (rows**2).sum(1)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    row = np.repeat(np.arange(len(vectors)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy()
    return out


def _coded(vectors: pa.Array, books: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Codes a column some rows at a time: first row, parts, indexes and distances."""
    parts, _, width = books.shape
    for first in range(0, len(vectors), ROWS):
        rows = _matrix(vectors.slice(first, ROWS), parts * width).reshape(-1, parts, width)
        found = [nearest_entries(rows[:, p], books[p]) for p in range(parts)]
        yield first, rows, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _improved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Replaces each entry by the mean of the parts nearest to it, rounded down."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A last component of one counts the rows.
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for _, rows, index, _ in _coded(batch.column(0), books):
                for p in range(parts):
                    np.add.at(total[p], index[:, p], np.pad(rows[:, p], ((0, 0), (0, 1)), constant_values=1))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel()[cell])], names=["cell", "total"])

    # As many rows as the codebooks have numbers, whatever the table's size.
    found = vectors.select("vector").mapInArrow(sums, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros((parts, entries, width + 1), np.int64)
    total.ravel()[found["cell"].to_numpy()] = found["total"].to_numpy()
    count = total[..., -1:]
    return np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)


def learn_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks (part, entry, component) for the integer vectors in ``vector``.

    They start as the vectors with the smallest ``vec_id`` (then the smallest vector),
    fewer if there are fewer, and take ``rounds`` rounds over all rows. Entries that no
    row is nearest to stay. A length that ``parts`` does not divide is filled up with
    zeros. No vectors give codebooks without entries."""
    first = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // parts)
    books = np.ascontiguousarray(_matrix(first, parts * width).reshape(len(first), parts, width).swapaxes(0, 1))
    for _ in range(rounds if len(first) else 0):
        books = _improved(vectors, books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id`` and ``label`` of each row with ``code``, the index of the nearest entry
    for each part, and ``error``, the squared distance to these entries."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, index, distance in _coded(batch.column("vector"), books):
                ids, labels = (batch.column(c).slice(first, len(index)) for c in ("vec_id", "label"))
                codes = pa.FixedSizeListArray.from_arrays(pa.array(index.astype(np.int32).ravel()), index.shape[1]).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([ids, labels, codes, pa.array(distance.sum(1))], names=["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "vector").mapInArrow(encode, f"vec_id long, label {label}, code array<int>, error long")


def whole_vectors(rows: DataFrame, vector: Column, scale: int) -> DataFrame:
    """``rows`` with ``vector`` as whole steps of ``1 / scale``, rounded down. Rows whose
    vector is NULL, or holds a NULL, a number that is not finite or one beyond
    ``LARGEST`` steps, are left out; repeated rows all stay."""
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    return rows.filter(F.coalesce(fits, F.lit(False))).withColumn("vector", steps)


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings in steps of 1/256, their errors, the errors of all rows
    with the same label and a digest of the codebooks."""
    rows = read_table(spark, root, "embeddings")
    vectors = stored(whole_vectors(rows, F.col("embedding"), 256).select("vec_id", "label", "vector"), "vectors")
    books = learn_codebooks(vectors)
    codes = stored(encode_vectors(vectors, books), "codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    # Labels counted to be few go to where the rows are, so that a frequent one does not
    # bring its rows together.
    if by_label.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
        by_label = F.broadcast(by_label)
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id",
        F.array_join(F.transform("code", lambda i: F.lpad(F.lower(F.hex(i)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))), 256).alias("codebooks_sha256"),
    )
