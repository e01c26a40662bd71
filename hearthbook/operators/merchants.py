"""Normalize merchant descriptions and profile the normalized names to identify new rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.text import remove_words, replace_words, split_words, strip
from hearthbook.operators.rows import with_costly_column
from hearthbook.operators.rules import RuleBook, first_matching_rule


def with_normalized_name(
    rows: DataFrame, rules: RuleBook, column: str = "description"
) -> DataFrame:
    """Add `normalized`, a canonical name shared by a merchant's spelling variants and branches, and its `brand`.

    Case-sensitive term replacements are applied first. The text is then lowercased and replaced with the first
    matching brand, if any. Finally, stop words are removed and whitespace is trimmed.
    """
    replaced_text = F.lower(replace_words(column, rules.replacements("switch_term")))
    brand_rules = [rule._replace(term=rule.term.lower()) for rule in rules.of("brand")]
    normalized = strip(
        remove_words(F.coalesce("brand", "_switched"), rules.terms("stop_word"))
    )
    return (
        rows.transform(with_costly_column, "_switched", replaced_text)
        .withColumn("brand", first_matching_rule(brand_rules, "_switched")["term"])
        .transform(with_costly_column, "normalized", normalized)
        .drop("_switched")
    )


def summarize_merchant_names(ledger_df: DataFrame, rules: RuleBook) -> DataFrame:
    """Return one row per distinct description with its normalized name, brand and transaction count."""
    counts_df = ledger_df.groupBy("description").agg(
        F.expr("count(*) AS transaction_count")
    )
    return with_normalized_name(counts_df, rules).select(
        "description", "normalized", "brand", "transaction_count"
    )


def get_relevant_names(ledger_df: DataFrame, rules: RuleBook) -> DataFrame:
    """Return the distinct normalized names, excluding those that match an ignore term, such as transfers and fees."""
    ignore_match = first_matching_rule(rules.of("ignore_term"), "normalized")
    return (
        summarize_merchant_names(ledger_df, rules)
        .filter(F.isnull(ignore_match))
        .select("normalized")
        .distinct()
    )


def compute_word_frequencies(ledger_df: DataFrame, rules: RuleBook) -> DataFrame:
    """Count the occurrences of each word in the relevant names. `weight` is 1 for the most frequent word."""
    word_counts_df = (
        get_relevant_names(ledger_df, rules)
        .select("normalized", F.explode(split_words("normalized")).alias("word"))
        .groupBy("normalized", "word")
        .count()
        .groupBy("word")
        .agg(F.expr("sum(count) AS occurrence_count"), F.expr("count(*) AS name_count"))
    )
    # Take the max over both counts so that the subquery and main query share the same shuffle, which then runs once.
    max_count = word_counts_df.selectExpr(
        "max(struct(occurrence_count, name_count)).occurrence_count"
    ).scalar()
    return word_counts_df.withColumn("weight", F.col("occurrence_count") / max_count)


def search_names(ledger_df: DataFrame, rules: RuleBook, term: str) -> DataFrame:
    """Return the normalized names containing `term`, with transaction and description counts and manual labels."""
    description_counts_df = ledger_df.groupBy("description", "category").count()
    return (
        with_normalized_name(description_counts_df, rules)
        .filter(F.contains("normalized", F.lit(term.lower())))
        .groupBy("normalized")
        .agg(
            F.expr("sum(count) AS transaction_count"),
            F.expr("count(DISTINCT description) AS description_count"),
            F.expr("sort_array(collect_set(category)) AS labels"),
        )
    )


def find_label_conflicts(
    ledger_df: DataFrame, categories_df: DataFrame, rules: RuleBook
) -> DataFrame:
    """Return the merchants with conflicting manual labels, along with the share of the most frequent label.

    A classifier based on the merchant alone cannot also predict the minority labels, so these should be reviewed.
    """
    description_counts_df = ledger_df.groupBy("description", "category").count()
    labelled_df = description_counts_df.join(
        categories_df.selectExpr("id AS category"), "category", "left_semi"
    )
    return (
        with_normalized_name(labelled_df, rules)
        .groupBy("normalized", "category")
        .agg(F.expr("sum(count) AS count"))
        .groupBy("normalized")
        .agg(
            F.expr("sum(count) AS labelled_count"),
            F.expr("count(*) AS label_count"),
            F.expr("min_by(category, struct(-count, category)) AS top_label"),
            F.expr("max(count) / sum(count) AS top_share"),
        )
        .filter("label_count > 1")
    )
