"""Queries that run each operator on a full table from a dataset folder and summarize the output as counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm import chat, warc
from hearthbook.llm.alignment import align_tokens
from hearthbook.llm.decontamination import find_contamination
from hearthbook.llm.fertility import evaluate_fertility
from hearthbook.llm.infill import InfillConfig
from hearthbook.llm.jaccard import jaccard_join
from hearthbook.llm.line_quality import LineQualityModel
from hearthbook.llm.pieces import PieceCodec
from hearthbook.llm.secrets import BASE_RULES, REPORT_RULES, SecretScanCache
from hearthbook.llm.substrings import remove_duplicate_substrings
from hearthbook.llm.token_files import read_tokens, write_tokens
from hearthbook.llm.toxicity import ToxicityModel
from hearthbook.llm.training import held_out
from hearthbook.sources.files import Location
from hearthbook.workspace import create_scratch_dir

# Minimum scores for classifying a text as toxic or as high quality.
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
# Matches any run of ASCII whitespace other than a single space.
IRREGULAR_WHITESPACE = r"\s(?:\s+|(?<! ))"
# The token id that terminates each document in a token stream.
EOS_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(
        (Location(spark, str(folder)) / f"{name}.parquet").required().path
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, using a model trained without the held-out documents."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return _select_predictions(
        ToxicityModel.fit(docs, labels).score(docs), TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fraction of high-quality text, using a model trained without the held-out documents."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return _select_predictions(
        LineQualityModel.fit(docs, labels).score(docs), QUALITY_THRESHOLD
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded_df = PieceCodec(spark).encode(read_table(spark, sf_dir, "documents"))
    return encoded_df.select("doc_id", "n_tokens", "token_ids", "round_trip")


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, plus counts and a digest of the base-rule findings."""
    scanned_df = SecretScanCache(create_scratch_dir(spark), REPORT_RULES).scan(
        read_table(spark, sf_dir, "documents")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    return scanned_df.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    contamination_df = find_contamination(
        *(read_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    )
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives, then read them back and return the records."""
    folder = create_scratch_dir(spark) / "archives"
    warc.write_archives(
        warc.pages_to_captures(read_table(spark, sf_dir, "pages")), folder, named=False
    )
    records = warc.resolve_revisits(warc.read_archives(folder, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word runs found in earlier documents; return removed word counts and a digest of the remaining words."""
    deduplicated_df = remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents")
    )
    normalized_text = F.trim(F.regexp_replace("text", IRREGULAR_WHITESPACE, " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        "longest_repeat",
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.85 over four-word shingles."""
    components_df = jaccard_join(
        read_table(spark, sf_dir, "documents"),
        shingle_words=4,
        percent=85,
        count_links=False,
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


def fertility_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base-rule counts and whether it is kept after also checking tokenizer fertility."""
    evaluated_df = evaluate_fertility(read_table(spark, sf_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    outside = F.array_join("outside", ",").alias("outside")
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "script", outside
    )


def infilled_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points, with digests of the output and the restored text."""
    infill = InfillConfig()
    return infill.transform(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the alignment of each document's byte-level and SentencePiece tokens, including link frequencies."""
    digest = F.expr("IF(groups = '', '', sha2(groups, 256)) AS groups_sha256")
    aligned_df = align_tokens(
        read_table(spark, sf_dir, "documents"), keep=[digest]
    ).documents
    return aligned_df.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a compressed token stream, read it back, and return each one's offset and checksum."""
    folder = create_scratch_dir(spark)
    write_tokens(read_table(spark, sf_dir, "documents"), folder, EOS_ID)
    return read_tokens(folder, packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the windows back, and hash each conversation's turns and the text under its loss mask.

    SHA-256 cannot be partially aggregated, so unlike the formatting, this check collects each conversation into one row.
    """
    windows = chat.parse_windows(chat.format_conversations(turns))
    lines = F.transform(
        "new_turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    part = F.struct(
        "section", "window", F.array_join(lines, "").alias("turns"), "loss_text"
    )
    conversations = windows.groupBy("conv_id").agg(
        F.sum(F.size("new_turns")).alias("n_turns"),
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    loss_text = F.array_join("parts.loss_text", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("parts").cast("long").alias("n_windows"),
    )
