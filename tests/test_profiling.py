"""Check that the sketches stay within their error bounds on sample, edge-case and empty ledgers."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from hearthbook.operators.profiling import approximate_frequent_merchants
from hearthbook.queries import profiling
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_sources


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        return str(data_dir / "sf0.1")
    return write_sources(
        tmp_path_factory.mktemp("ledger"),
        generate_edge_case_tables(seed=2) if request.param == "odd" else {},
    )


@pytest.fixture(scope="module")
def ledger(folder):
    return pq.read_table(f"{folder}/credit_transaction.parquet").to_pylist()


def test_distinct_counts(spark, folder, ledger):
    rows_by_period = defaultdict(list, {"all": ledger})
    for row in ledger:
        rows_by_period[f"{row['date']:%Y-%m}"].append(row)
    estimates = profiling.distinct_counts_approx(spark, folder).collect()
    assert {row.period: row.row_count for row in estimates} == {
        period: len(rows) for period, rows in rows_by_period.items()
    }
    for row in estimates:
        for column, estimate in (
            ("description", row.description_estimate),
            ("account_number", row.account_estimate),
        ):
            exact = len({record[column] for record in rows_by_period[row.period]})
            assert abs(estimate - exact) <= max(3, 0.05 * exact)


def test_amount_quantiles(spark, folder, ledger):
    amounts_by_category = defaultdict(list)
    for row in ledger:
        amounts_by_category[row["category"]].append(row["charged_amount"])
    estimates = profiling.amount_quantiles_approx(spark, folder).collect()
    assert {row.category: row.row_count for row in estimates} == {
        category: len(rows) for category, rows in amounts_by_category.items()
    }
    for category, row_count, *quantiles in estimates:
        amounts = sorted(amounts_by_category[category])
        rank_tolerance = 0.005 * row_count + 1
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), quantiles):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= probability * row_count
                <= max_rank + rank_tolerance
            )


def assert_frequency_estimates(estimates, exact_counts):
    total = exact_counts.total()
    descriptions = {row.description for row in estimates}
    assert descriptions >= {
        text for text, count in exact_counts.items() if count >= 0.002 * total
    }
    assert descriptions <= {
        text for text, count in exact_counts.items() if count >= 0.001 * total
    }
    for row in estimates:
        assert row.total_count == total
        assert abs(row.estimated_count - exact_counts[row.description]) <= 0.001 * total


def test_frequent_merchants(spark, folder, ledger):
    estimates = profiling.frequent_merchants_approx(spark, folder).collect()
    assert_frequency_estimates(estimates, Counter(row["description"] for row in ledger))


@pytest.mark.parametrize("tasks", [3, 300])
def test_frequent_merchants_when_cardinality_exceeds_sketch_capacity(spark, tasks):
    description_expr = "CASE WHEN id % 2 = 0 THEN id % 500 WHEN id % 10 = 1 THEN id % 1010 ELSE -id END"
    df = spark.range(0, 300_000, 1, tasks).selectExpr(
        f"string({description_expr}) AS description"
    )
    exact_counts = Counter(df.toArrow()["description"].to_pylist())
    assert_frequency_estimates(
        approximate_frequent_merchants(df).collect(), exact_counts
    )
