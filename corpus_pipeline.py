"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, secret redaction and tokenization.

Each stage takes the previous stage's output and the directory containing `documents`, `labels` and `benchmark`.
All but the last preserve the input columns. Every stage accepts nulls in any column, empty and very long texts,
duplicate rows, extra columns of any name and empty tables; its docstring describes how they are handled.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm.decontamination import find_contamination
from hearthbook.llm.jaccard import drop_near_duplicates
from hearthbook.llm.joins import releasing_shuffles
from hearthbook.llm.line_quality import LineQualityModel
from hearthbook.llm.pieces import PieceCodec
from hearthbook.llm.queries import QUALITY_THRESHOLD, read_table
from hearthbook.llm.secrets import SecretScanCache, redacted
from hearthbook.sources.files import Location
from hearthbook.workspace import materialize_outcome, create_scratch_dir

SECRET_SCAN_CACHE_CONF = "spark.hearthbook.secretLedger"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank and low-quality documents, using a line classifier trained on the labelled documents in `sf_dir`."""
    model = LineQualityModel.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        model.score(_pack_original_row(docs))
        .filter(F.col("score") >= QUALITY_THRESHOLD)
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest id. Rows with no id or no words are all kept."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap with benchmark text. Null and empty texts are kept."""
    flagged_df = find_contamination(
        _pack_original_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`. Rows with no secrets or null text are unchanged.

    Runs that set `SECRET_SCAN_CACHE_CONF` to the same directory share a cache and scan each distinct text only once.
    """
    cache_path = spark.conf.get(SECRET_SCAN_CACHE_CONF, None)
    scanned_df = SecretScanCache(
        Location(spark, cache_path) if cache_path else create_scratch_dir(spark)
    ).scan(_pack_original_row(docs))
    redacted_df = scanned_df.withColumn(
        "clean", redacted(F.col("row.text"), F.col("secrets"))
    )
    row = F.col("row").withField("text", F.col("clean"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("secrets") > 0, F.length("clean")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return redacted_df.select(row.alias("row")).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the text, adding or overwriting `token_ids`, `n_tokens` and `round_trip`. Null text yields no ids."""
    return PieceCodec(spark).encode(docs)


def _pack_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack all columns into a `row` struct, so operator output cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize_outcome(spark, partial(stage, spark, docs, sf_dir))
    return docs
