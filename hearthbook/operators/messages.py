"""Render budget reports as text messages for households."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.errors import ConfigError
from hearthbook.functions.money import (
    CURRENCY_SIGN,
    format_amount,
    progress_bar,
    progress_text,
    to_cents,
)
from hearthbook.operators.budget import Budget
from hearthbook.operators.keyed import join_salted, value_counts
from hearthbook.operators.ranking import with_row_number

TOTAL = "total"
NOTHING_FOUND = "nothing found"

# Template for a drill-down line. Arguments: day/month, merchant description and amount.
LINE_FORMAT = f" - %s\t <b>%s</b> \t\t%s{CURRENCY_SIGN}"
# Hebrew templates for the drill-down heading ("breakdown") and the empty-theme message. Both take the theme name.
HEADING_FORMAT = " פירוט%s\n"
NO_DETAILS_FORMAT = "לא נמצאו פרטים עבור %s"
LINES_PER_PAGE = 20


def format_progress(spending_df: DataFrame) -> DataFrame:
    """Format one day's theme spending as a progress `bar` and `amounts` per household and theme, plus a total row."""
    rollup_df = spending_df.groupingSets(
        [["household_id", "theme"], ["household_id"]], "household_id", "theme"
    ).agg(
        F.expr("sum(expense_cents) AS expense_cents"),
        F.expr("sum(limit_cents) AS limit_cents"),
    )
    spent = F.col("expense_cents")
    limit = F.col("limit_cents")
    return rollup_df.select(
        "household_id",
        F.coalesce("theme", F.lit(TOTAL)).alias("theme"),
        progress_bar(spent, limit).alias("bar"),
        progress_text(spent, limit).alias("amounts"),
        "expense_cents",
    )


def build_outbox_messages(
    spending_df: DataFrame, budget: Budget, report_day: date
) -> DataFrame:
    """Build each household's messages, numbered by `position`: the overall status first, then one per theme."""
    theme_order = [TOTAL, *budget.limits]
    position = F.coalesce(
        F.nullifzero(F.array_position(F.lit(theme_order), F.col("theme"))),
        F.lit(len(theme_order) + 1),
    )
    heading = F.when(F.col("theme") == TOTAL, f"Daily status :: {report_day}")
    no_limit_text = F.concat(
        format_amount(F.col("expense_cents")), F.lit(f" {CURRENCY_SIGN}")
    )
    return format_progress(spending_df).select(
        "household_id",
        position.alias("position"),
        "theme",
        F.concat_ws(
            "\n\n", heading, "theme", "bar", F.coalesce("amounts", no_limit_text)
        ).alias("text"),
    )


def build_drilldown(
    expenses_df: DataFrame, budget: Budget, theme: str | None = None
) -> DataFrame:
    """Number each household's expense lines for one or all themes, newest first. Empty themes get a placeholder line 0."""
    expenses_df = expenses_df.filter(F.col("theme") == theme) if theme else expenses_df
    line = F.format_string(
        LINE_FORMAT,
        F.date_format("date", "dd/MM"),
        F.coalesce("description", F.lit("")),
        F.coalesce(format_amount(to_cents("charged")), F.lit("")),
    )
    group_key = ["household_id", "theme"]
    lines_df = expenses_df.filter("household_id IS NOT NULL").select(
        *group_key, "date", "category", "account_number", line.alias("line")
    )
    numbered_df = with_row_number(
        lines_df,
        "line_number",
        [F.desc("date"), "category", "account_number", "line"],
        group_key,
    )
    placeholders_df = (
        budget.accounts.select("household_id")
        .distinct()
        .withColumn("theme", F.lit(theme) if theme else F.explode(budget.themes()))
        .join(numbered_df.select(group_key).distinct(), group_key, "left_anti")
        .withColumns({"line_number": F.lit(0), "line": F.lit(NOTHING_FOUND)})
    )
    return numbered_df.select(placeholders_df.columns).unionByName(placeholders_df)


def paginate_drilldown(
    lines_df: DataFrame, page_size: int = LINES_PER_PAGE
) -> DataFrame:
    """Split `build_drilldown` output into one message per `page`, each with a heading and up to `page_size` lines."""
    if page_size < 1:
        raise ConfigError("a page holds at least one line")
    paged_lines_df = lines_df.selectExpr(
        "struct(household_id, theme) AS topic",
        f"greatest(ceil(line_number / {page_size}), 1) AS page",
        "*",
    )
    pages_df = paged_lines_df.groupBy("topic", "page").agg(
        F.expr("int(count_if(line_number > 0)) AS line_count"),
        F.expr("sort_array(collect_list(struct(line_number, line))).line AS lines"),
    )
    page_counts_df = value_counts(pages_df, "topic")
    page_text = F.concat_ws(
        "\n", F.format_string(HEADING_FORMAT, "topic.theme"), "lines"
    )
    message = F.when(F.col("line_count") > 0, page_text).otherwise(
        F.format_string(NO_DETAILS_FORMAT, "topic.theme")
    )
    joined_df = join_salted(
        pages_df,
        page_counts_df.withColumnRenamed("count", "page_count"),
        "topic",
        page_counts_df,
    )
    return joined_df.select(
        "topic.*", "page", "page_count", "line_count", message.alias("message")
    )
