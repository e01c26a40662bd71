"""Match strings against ordered substring rules, using an n-gram index for rule tables too large to scan per row.

To find which *needles* (patterns) occur in which *haystacks* (texts), each needle is indexed by one anchor n-gram:

- The anchor has the largest size in `NGRAM_SIZES` that fits, so it covers over half of the needle or 32 code points.
- It is the needle's rarest n-gram of that size across all needles. This avoids anchoring on a common prefix, such as
  a payment provider's name.

Each haystack's n-grams are joined to the index, and only the resulting candidates are verified. A haystack containing
a needle also contains its anchor, so there are no false negatives. Cost grows with text length, with no cross join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.errors import ConfigError
from hearthbook.functions.columns import array_literal
from hearthbook.operators.keyed import (
    first_per_key,
    join_salted,
    bloom_prefilter,
    value_counts,
)
from hearthbook.workspace import materialize

TERM_IN_NAME, NAME_IN_TERM = DIRECTIONS = "term_in_name", "name_in_term"
# Size 0 is the anchor for the empty needle, since the empty n-gram occurs in every string.
NGRAM_SIZES = (0, 1, 2, 4, 8, 16, 32)


def find_substring_matches(needles: DataFrame, haystacks: DataFrame) -> DataFrame:
    """Return every (`needle`, `haystack`) pair where the needle is a literal substring of the haystack.

    Each input holds distinct strings in a column of that name and is scanned twice. Nulls never match.
    """
    anchors = materialize(_select_anchor_ngrams(needles.filter("needle IS NOT NULL")))
    ngram_sizes = array_literal(
        (size for (size,) in anchors.select("width").distinct().collect()), "int"
    )
    # Key each haystack by its hash to avoid repeating a long string for every n-gram.
    keyed_haystacks = haystacks.withColumn("number", F.xxhash64("haystack"))
    with_sizes = keyed_haystacks.withColumn("width", F.explode(ngram_sizes))
    ngrams = with_sizes.select(
        "number", F.explode(_ngram_hashes("haystack")).alias("gram")
    )
    joined = join_salted(
        materialize(bloom_prefilter(ngrams, anchors, ["gram"])),
        anchors.drop("width"),
        "gram",
    )
    candidates = (
        joined.filter("needle IS NOT NULL").select("number", "needle").distinct()
    )
    return (
        candidates.join(keyed_haystacks, "number")
        .filter(F.contains("haystack", "needle"))
        .select("needle", "haystack")
    )


def _ngram_hashes(text_col: str) -> Column:
    """Return the distinct hashes of a string's n-grams of `width` code points, extracted in a single pass."""
    pattern = F.format_string("(?s)(?=(.{%d})).", "width")
    ngrams = F.when(
        F.col("width") > 0, F.regexp_extract_all(text_col, pattern, 1)
    ).otherwise(F.array(F.lit("")))
    return F.array_distinct(F.transform(ngrams, lambda ngram: F.xxhash64(ngram)))


def _select_anchor_ngrams(needles: DataFrame) -> DataFrame:
    """Return each `needle` with the size (`width`) and hash (`gram`) of its anchor n-gram."""
    anchor_size = F.array_max(
        F.filter(
            array_literal(NGRAM_SIZES, "int"), lambda size: size <= F.length("needle")
        )
    )
    keyed_needles = needles.withColumns(
        {"width": anchor_size, "number": F.unhex(F.sha2("needle", 256))}
    )
    ngrams = materialize(
        keyed_needles.select("number", F.explode(_ngram_hashes("needle")).alias("gram"))
    )
    ngram_counts = value_counts(ngrams, "gram")
    rarest_ngrams = first_per_key(
        join_salted(ngrams, ngram_counts, "gram", ngram_counts),
        ["number"],
        ["count", "gram"],
    )
    return keyed_needles.join(rarest_ngrams, "number").select("needle", "width", "gram")


def with_first_matching_rule(
    df: DataFrame,
    name_col: str,
    rules: DataFrame,
    order_by: Sequence[Column | str],
    direction: str = TERM_IN_NAME,
) -> DataFrame:
    """Add the columns of the first rule, by `order_by`, that matches `name_col`, or nulls if none does.

    A rule matches if its `term` is a substring of the name, or the reverse, depending on `direction`. Both DataFrames
    are scanned several times. If names repeat across rows, apply this through `derive_per_distinct_value`.
    """
    if direction not in DIRECTIONS:
        raise ConfigError(
            f"unknown direction {direction!r}; known are {list(DIRECTIONS)}"
        )
    rules = materialize(first_per_key(rules, ["term"], order_by))
    name_role, term_role = (
        ("haystack", "needle") if direction == TERM_IN_NAME else ("needle", "haystack")
    )
    inputs_by_role = {
        name_role: df.select(name_col).distinct(),
        term_role: rules.select("term"),
    }
    matches = find_substring_matches(
        inputs_by_role["needle"].toDF("needle"),
        inputs_by_role["haystack"].toDF("haystack"),
    )
    matches = matches.withColumnsRenamed({name_role: name_col, term_role: "term"})
    first_matches = first_per_key(
        join_salted(materialize(matches), rules, "term"), [name_col], order_by
    )
    return df.join(first_matches, name_col, "left")


def audit_rules(
    rules: DataFrame,
    outcome_col: str,
    order_by: Sequence[Column | str],
    direction: str = TERM_IN_NAME,
) -> DataFrame:
    """Detect shadowed rules, adding each rule's `status` and a `hidden_by` struct with the first rule that shadows it.

    A rule that matches another rule's term also matches every name that the other rule does. A rule is therefore
    'reachable' if and only if it is the first match for its own term, and dropping all other rules changes no result.
    A shadowed rule is 'redundant' if the shadowing rule has the same `outcome_col` value, and 'contradicted' otherwise.

    `order_by` must have no ties. Rules with a null term never match and are excluded.
    """
    terms_as_names = rules.filter("term IS NOT NULL").select(
        F.col("term").alias("_name"), F.struct("*").alias("_rule")
    )
    first_match = F.struct(*rules.columns)
    is_shadowed = first_match != F.col("_rule")
    has_same_outcome = F.col(outcome_col).eqNullSafe(F.col("_rule")[outcome_col])
    return with_first_matching_rule(
        terms_as_names, "_name", rules, order_by, direction
    ).select(
        "_rule.*",
        F.when(~is_shadowed, "reachable")
        .when(has_same_outcome, "redundant")
        .otherwise("contradicted")
        .alias("status"),
        F.when(is_shadowed, first_match).alias("hidden_by"),
    )


def derive_rules_from_history(
    examples: DataFrame, name_col: str, label_col: str
) -> DataFrame:
    """Derive a rule (`term`, `rule_class`, `support`) for each non-empty name that has a strict majority label."""
    return (
        examples.filter(F.col(name_col) != "")
        .groupBy(F.col(name_col).alias("term"), F.col(label_col).alias("rule_class"))
        .count()
        .groupBy("term")
        .agg(
            F.expr("max_by(rule_class, count) AS rule_class"),
            F.expr("max(count) AS support"),
            F.sum("count"),
        )
        .filter("2 * support > `sum(count)`")
        .select("term", "rule_class", "support")
    )


def order_by_support() -> list[Column | str]:
    """Return the sort order for rules derived from history: descending support, then term."""
    return [F.negative("support"), "term"]
