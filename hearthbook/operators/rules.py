"""Manually maintained, ordered rule lists with first-match semantics."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.columns import array_literal
from hearthbook.workspace import collect_bounded

MAX_RULES = 10_000

# Matches an array of terms against a text column and returns the 1-based position of the first match, or 0 if none.
# All matching is literal and case-sensitive.
RuleMatcher = Callable[[str, Column], Column]


def term_equals_text(text: str, terms: Column) -> Column:
    return F.array_position(terms, F.col(text))


def term_in_text(text: str, terms: Column) -> Column:
    return F.array_position(
        F.transform(terms, lambda term: F.contains(text, term)), True
    )


def text_in_term(text: str, terms: Column) -> Column:
    """Match terms that contain the text. This handles truncated names, but an empty name matches any term."""
    return F.array_position(
        F.transform(terms, lambda term: F.contains(term, text)), True
    )


class Rule(NamedTuple):
    rule_id: int
    rule_set: str
    term: str
    replacement: str = ""
    category_id: int | None = None


RULE_SCHEMA = "struct<rule_id bigint, rule_set string, term string, replacement string, category_id bigint>"


class RuleBook:
    """All rule sets. They are maintained manually, so they are small enough to embed in the query plan as literals."""

    def __init__(self, rules: Iterable[Rule]) -> None:
        self._rules = sorted(rules, key=lambda rule: rule.rule_id)

    @classmethod
    def from_table(cls, rules: DataFrame) -> "RuleBook":
        return cls(
            Rule(*row)
            for row in collect_bounded(
                rules.select(*Rule._fields), MAX_RULES, "domain rules"
            )
        )

    def of(self, rule_set: str) -> list[Rule]:
        """Return the rules in `rule_set`, ordered by `rule_id`."""
        return [rule for rule in self._rules if rule.rule_set == rule_set]

    def terms(self, rule_set: str) -> list[str]:
        return [rule.term for rule in self.of(rule_set)]

    def replacements(self, rule_set: str) -> dict[str, str]:
        """Map each term in `rule_set` to the replacement from its first rule, preserving rule order."""
        replacement_by_term: dict[str, str] = {}
        for rule in self.of(rule_set):
            replacement_by_term.setdefault(rule.term, rule.replacement)
        return replacement_by_term


def first_matching_rule(
    rules: Sequence[Rule], text: str, match: RuleMatcher = term_in_text
) -> Column:
    """Return the first rule that matches the column `text` as a struct with the fields of `Rule`, or null."""
    position = match(text, array_literal((rule.term for rule in rules), "string"))
    return F.get(
        array_literal([None, *(rule._asdict() for rule in rules)], RULE_SCHEMA),
        position,
    )
