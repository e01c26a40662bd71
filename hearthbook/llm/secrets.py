"""Incremental credential scanning in pure Spark SQL. Each distinct text is scanned once per rule version.

Each text is a *blob*, identified by its SHA-256. A cache records which blobs were scanned with which rule versions and
the match offsets, but never the secrets themselves. Rescanning the full history of a collection therefore shuffles and
searches only new texts, and changing a rule reruns only that rule.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.errors import ConfigError
from hearthbook.llm.columns import text_or_empty
from hearthbook.llm.joins import salted_join, releasing_shuffles
from hearthbook.llm.spans import replace_spans
from hearthbook.operators.keyed import bloom_prefilter
from hearthbook.sources.files import Location
from hearthbook.workspace import materialized

# One row per blob and scan. Rows are self-contained, so interrupted or repeated scans are safe.
SCAN_CACHE_SCHEMA = "blob_id string, rule_versions array<string>, findings array<struct<version: string, start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """Finds the leftmost, non-overlapping matches of a Java regular expression, which must not match the empty string.

    The secret is capture group `group`, which must end where the match ends. Any prefix, such as a variable name, is
    only used to locate it. Secrets shorter than `min_length` characters are not reported.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A fingerprint that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(self).encode()).hexdigest()[:12]}"


class WholeMatchRule(Rule):
    """A rule whose findings span the whole match. `min_length` still applies only to the secret."""


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", ASSIGNMENT_PATTERN, group=2, min_length=8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Other credentials with publicly documented formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,31}-----)?",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
)
RULES = BASE_RULES + FORMAT_RULES
# Reports include the variable name in an assignment's span. Redaction uses `RULES`, which leave the name in place.
REPORT_RULES = (
    tuple(WholeMatchRule(*astuple(rule)) for rule in BASE_RULES) + FORMAT_RULES
)


@dataclass(frozen=True)
class SecretScanCache:
    """An append-only cache of per-blob scan results, stored as Parquet files in `folder`."""

    folder: Location
    rules: Sequence[Rule] = RULES

    def __post_init__(self) -> None:
        if not self.rules or len({rule.kind for rule in self.rules}) < len(self.rules):
            raise ConfigError("a scan needs at least one rule, and each kind only once")

    def scan(self, docs: DataFrame, key_cols: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Scan blobs with missing cache entries, then add `blob_id` and `secrets` to every row.

        `docs` has a `text` column and is keyed by `key_cols`, such as path and commit. `secrets` is an array of structs
        with `kind`, `start` and `end` (code point offsets, end exclusive), sorted by start and then by rule order.

        A null text is treated as the empty blob and has no secrets. Keys may be null or duplicated: each row gets the
        findings for its own text. Empty input gives empty output. Other columns pass through unless they share a name
        with an output column.
        """
        hashed_df = docs.withColumn("blob_id", F.sha2(text_or_empty(), 256))
        blobs = hashed_df.select(
            "blob_id",
            F.xxhash64(*key_cols).alias("holder"),
            text_or_empty().alias("text"),
        )
        with releasing_shuffles(docs.sparkSession), materialized(
            self._unseen(blobs)
        ) as uncached_df:
            if not uncached_df.isEmpty():
                candidates_df = (
                    bloom_prefilter(blobs, uncached_df, ["holder"])
                    if self.entries().inputFiles()
                    else blobs
                )
                pending_df = candidates_df.join(uncached_df, ["blob_id", "holder"])
                self._scanned(pending_df).write.mode("append").parquet(self.folder.path)
        joined_df = salted_join(hashed_df, self._findings(), "blob_id", key_cols)
        return joined_df.withColumn("secrets", F.coalesce("secrets", F.array()))

    def entries(self) -> DataFrame:
        self.folder.make_folder()
        return self.folder.spark.read.schema(SCAN_CACHE_SCHEMA).parquet(
            self.folder.path
        )

    def _unseen(self, blobs: DataFrame) -> DataFrame:
        """Return blobs with pending `rule_versions`, each with the key hash (`holder`) of a row to read the text from."""
        combined_df = blobs.select("blob_id", "holder").unionByName(
            self.entries().select("blob_id", "rule_versions"), allowMissingColumns=True
        )
        pending_versions = F.array_except(
            self._versions(), F.flatten(F.collect_set("rule_versions"))
        )
        per_blob_df = combined_df.groupBy("blob_id").agg(
            F.min("holder").alias("holder"), pending_versions.alias("rule_versions")
        )
        return per_blob_df.filter("holder IS NOT NULL AND size(rule_versions) > 0")

    def _scanned(self, blobs: DataFrame) -> DataFrame:
        """Scan blobs and return their cache rows. Match end offsets are the running sum of gap and match lengths."""
        matches = F.flatten(
            F.array_compact(F.array(*[_matches(rule) for rule in self.rules]))
        )
        scanned_df = blobs.select(
            "blob_id", "rule_versions", matches.alias("matches")
        ).dropDuplicates(["blob_id"])
        running_window = (
            Window.partitionBy("blob_id", "version")
            .orderBy("number")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        offsets_df = scanned_df.select(
            "blob_id", "rule_versions", F.inline_outer("matches")
        ).withColumn(
            "end", F.sum(F.col("gap") + F.col("size")).over(running_window).cast("int")
        )
        start = F.col("end") - F.col("span_size")
        finding = F.when(
            F.col("accepted"), F.struct("version", start.alias("start"), "end")
        )
        return offsets_df.groupBy("blob_id", "rule_versions").agg(
            F.collect_list(finding).alias("findings")
        )

    def _findings(self) -> DataFrame:
        """Return the `secrets` of each blob that has findings under the current rules."""
        findings_df = self.entries().select("blob_id", F.inline("findings"))
        current_df = findings_df.withColumn(
            "rule", F.array_position(self._versions(), F.col("version"))
        ).filter("rule > 0")
        kinds = F.lit([rule.kind for rule in self.rules])

        def to_secret(finding: Column) -> Column:
            return F.struct(
                kinds[finding["rule"] - 1].alias("kind"),
                finding["start"].alias("start"),
                finding["end"].alias("end"),
            )

        sorted_findings = F.sort_array(F.collect_set(F.struct("start", "rule", "end")))
        return current_df.groupBy("blob_id").agg(
            F.transform(sorted_findings, to_secret).alias("secrets")
        )

    def _versions(self) -> Column:
        return F.lit([rule.version for rule in self.rules])


def _matches(rule: Rule) -> Column:
    """Return the lengths of each match, its secret and the preceding gap; null if the rule is cached or has no match."""
    pattern = F.lit(rule.pattern)
    span_field = "match" if isinstance(rule, WholeMatchRule) else "secret"
    parts = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def measure_match(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("version"),
            index.alias("number"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["match"]).alias("size"),
            F.length(part[span_field]).alias("span_size"),
            (F.length(part["secret"]) >= rule.min_length).alias("accepted"),
        )

    is_pending = F.array_contains("rule_versions", rule.version)
    return F.when(
        is_pending & F.rlike("text", pattern), F.transform(parts, measure_match)
    )


def redacted(text: Column, secrets: Column, placeholder: str = "[REDACTED]") -> Column:
    """Replace each secret, or run of overlapping secrets, with `placeholder`. Text without secrets is unchanged."""
    return replace_spans(text, secrets, placeholder)
