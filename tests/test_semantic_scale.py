"""Check that merchant terms are never broadcast, since the full set is too large for one machine."""

import pytest

from hearthbook.operators import similarity
from hearthbook.workspace import materialize
from tests.builders import CATEGORIES, ledger_row
from tests.support import get_executed_plan_nodes, frame


@pytest.fixture
def warehouse(make_warehouse):
    ledger = [
        ledger_row(n, description=f"corner bakery {name}", category=20)
        for n, name in enumerate(["ab", "cd"])
    ]
    return make_warehouse(credit_transaction=ledger, categories=CATEGORIES)


@pytest.fixture
def broadcast_columns(monkeypatch):
    """Return a function that executes a DataFrame and gets its broadcast columns, including those of intermediates."""
    intermediate_dfs = []
    monkeypatch.setattr(
        similarity,
        "materialize",
        lambda df: intermediate_dfs.append(df) or materialize(df),
    )

    def get_broadcast_columns(result_df):
        nodes = [
            node
            for df in [*intermediate_dfs, result_df]
            for node in get_executed_plan_nodes(df)
        ]
        return {
            name
            for node in nodes
            if node.nodeName() == "BroadcastExchange"
            for name in node.schema().fieldNames()
        }

    return get_broadcast_columns


def test_semantic_classification_does_not_broadcast_terms(
    spark, warehouse, broadcast_columns
):
    df = frame(spark, "normalized string, type string", [("bakery", "MISSING")])
    classified_df = similarity.with_semantic_class(
        df, warehouse.lookups(), "normalized", "type"
    )
    assert not broadcast_columns(classified_df) & {"term", "axes"}
    assert classified_df.first().semantic_class == 20


def test_category_matching_does_not_broadcast_terms(warehouse, broadcast_columns):
    matches_df = similarity.match_categories_by_similarity(
        warehouse.ledger.read(), warehouse.categories, warehouse.lookups()
    )
    assert not broadcast_columns(matches_df) & {"term", "axes"}
    assert [row.category_id for row in matches_df.collect()] == [20, 20]
