"""Unsupervised dense embeddings for short texts, based on latent semantic analysis.

Each text is first encoded as a sparse vector of its words and character trigrams, hashed into a fixed number of buckets
and weighted by inverse document frequency (IDF). The embedding is its projection onto the top singular vectors of the
document-term matrix. Co-occurring terms, such as a word in a name and a business type, get similar directions, so a
name without a type is still embedded close to businesses of the same kind.

The singular vectors are computed by subspace iteration (Halko, Martinsson and Tropp, 2011). Each pass scans all texts,
and each task returns one matrix of `NUM_HASH_BUCKETS` rows, so driver memory and broadcast size are independent of the
number of texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.errors import ConfigError
from hearthbook.functions.text import extract_letter_runs
from hearthbook.functions.vectors import (
    as_list_array,
    as_matrix,
    make_arrow_udf,
    normalize_rows,
)
from hearthbook.workspace import materialized, distribute_package

NUM_HASH_BUCKETS = 2**16
MAX_EMBEDDING_DIM = 256
# Partial sums are shuffled in bands of `BAND_TERMS` terms. Tasks process texts in chunks of about `SLICE_TERMS` terms.
BAND_TERMS, SLICE_TERMS = 2**10, 2**15


@dataclass(frozen=True)
class TextEmbedding:
    """The IDF `weights` of the hashed terms and the projection matrix `axes`, which has one row per term."""

    weights: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], size: int = 64, passes: int = 3
    ) -> "TextEmbedding":
        """Fit a `size`-dimensional embedding on the concatenated text of `columns`. All rows have equal weight."""
        if not 1 <= size <= MAX_EMBEDDING_DIM:
            raise ConfigError(f"an embedding has 1 to {MAX_EMBEDDING_DIM} numbers")
        spark = df.sparkSession
        doc_freqs = np.zeros(NUM_HASH_BUCKETS)
        distribute_package(spark)
        with materialized(df.select(_hash_terms(columns).alias("terms"))) as texts:
            term_counts = (
                texts.select(F.explode("terms").alias("term"))
                .groupBy("term")
                .count()
                .toArrow()
            )
            doc_freqs[term_counts["term"].to_numpy()] = term_counts["count"].to_numpy()
            weights = (np.log((1 + doc_freqs.max()) / (1 + doc_freqs)) + 1).astype(
                np.float32
            )
            model = cls(
                weights,
                np.random.default_rng(0).standard_normal(
                    (NUM_HASH_BUCKETS, size), np.float32
                ),
            )
            for _ in range(passes):
                model = cls(weights, _orthonormalize(model._multiplied(texts)))
        return model

    def embed(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add a unit-length `vector` column. All texts that contain no letters get the same vector."""
        distribute_package(df.sparkSession)
        embed_udf = make_arrow_udf(
            partial(_embed_texts, df.sparkSession.sparkContext.broadcast(self)),
            "array<float>",
        )
        return df.withColumn("vector", embed_udf(_hash_terms(columns)))

    def _multiplied(self, texts: DataFrame) -> np.ndarray:
        """Multiply `axes` by the Gram matrix of the terms, without materializing that matrix."""
        broadcast_model = texts.sparkSession.sparkContext.broadcast(self)
        size = self.axes.shape[1]
        schema = "band int, sums array<float>"
        bands_df = (
            texts.mapInArrow(partial(_compute_partial_sums, broadcast_model), schema)
            .groupBy("band")
            .applyInArrow(_merge_band_sums, schema)
        )
        band_sums = bands_df.toArrow()
        product = np.zeros((NUM_HASH_BUCKETS // BAND_TERMS, BAND_TERMS * size))
        broadcast_model.destroy()
        if len(band_sums):
            product[band_sums["band"].to_numpy()] = as_matrix(band_sums["sums"])
        return product.reshape(NUM_HASH_BUCKETS, size)

    def slices(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per chunk of texts: the terms, each term's text index and normalized weight, and the text projections."""
        terms = texts.flatten().to_numpy()
        offsets = texts.offsets.to_numpy() - texts.offsets[0].as_py()
        for ends in np.split(
            np.arange(1, len(offsets)),
            np.flatnonzero(np.diff(offsets[1:] // SLICE_TERMS)) + 1,
        ):
            chunk_terms = terms[offsets[ends[0] - 1] : offsets[ends[-1]]]
            starts = offsets[ends - 1] - offsets[ends[0] - 1]
            text_indices = np.repeat(
                np.arange(len(ends)), offsets[ends] - offsets[ends - 1]
            )
            weights = self.weights[chunk_terms]
            weights /= np.sqrt(np.add.reduceat(weights**2, starts))[text_indices]
            yield chunk_terms, text_indices, weights, np.add.reduceat(
                self.axes[chunk_terms] * weights[:, None], starts
            )


def _hash_terms(columns: Sequence[str]) -> Column:
    """Return a text's distinct hashed terms. A constant term is always included so that no text has a zero vector."""
    words = extract_letter_runs(F.lower(F.concat_ws(" ", *columns)))
    trigrams = F.regexp_extract_all(
        F.concat_ws(" ", F.lit(""), words, F.lit("")), F.lit(r"(?=(.\S.))."), 1
    )
    terms = F.concat(
        F.array(F.lit("")),
        F.transform(words, lambda word: F.concat(F.lit("="), word)),
        trigrams,
    )
    return F.array_distinct(
        F.transform(
            terms,
            lambda term: F.pmod(F.xxhash64(term), F.lit(NUM_HASH_BUCKETS)).cast("int"),
        )
    )


def _orthonormalize(axes: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the span of `axes`. If it is rank-deficient, the remaining columns are zero."""
    eigenvalues, eigenvectors = np.linalg.eigh(axes.T @ axes)
    scales = (
        np.where(eigenvalues > 1e-10 * eigenvalues.max(), eigenvalues, np.inf) ** -0.5
    )
    return (axes @ (eigenvectors * scales)[:, ::-1]).astype(np.float32)


def _compute_partial_sums(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(model.value.axes.shape)
    for terms, text_indices, weights, projections in (
        chunk for batch in batches for chunk in model.value.slices(batch[0])
    ):
        order = np.argsort(terms)
        starts = np.flatnonzero(np.diff(terms[order], prepend=-1))
        sums[terms[order[starts]]] += np.add.reduceat(
            projections[text_indices[order]] * weights[order, None], starts
        )
    bands = sums.astype(np.float32).reshape(NUM_HASH_BUCKETS // BAND_TERMS, -1)
    nonzero_bands = np.flatnonzero(bands.any(axis=1))
    yield pa.record_batch(
        {
            "band": nonzero_bands.astype(np.int32),
            "sums": as_list_array(bands[nonzero_bands]),
        }
    )


def _merge_band_sums(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        as_matrix(batch["sums"]).sum(axis=0, dtype=np.float64) for batch in batches
    )
    yield pa.record_batch(
        {"band": pa.array(key), "sums": as_list_array(total[None].astype(np.float32))}
    )


def _embed_texts(model: Broadcast, texts: pa.Array) -> pa.Array:
    return as_list_array(
        normalize_rows(
            np.concatenate(
                [projections for *_, projections in model.value.slices(texts)]
            )
        )
    )
