import json
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthbook.config import Cleaning, Config, Training
from hearthbook.errors import ConfigError, InputError
from hearthbook.operators import rules as rules_module
from hearthbook.operators import similarity
from hearthbook.operators.enrichment import (
    PLACES,
    SEARCH,
    ask_provider,
    get_place_cache_status,
)
from hearthbook.operators.examples import SCORING_COLUMNS
from hearthbook.operators.features import with_features
from hearthbook.operators.merchants import with_normalized_name
from hearthbook.operators.similarity import (
    find_nearest_category,
    match_categories_by_similarity,
)
from hearthbook.plans.enrichment import fill_cache
from hearthbook.sources.catalog import Catalog
from tests.builders import (
    CATEGORIES,
    feature_cache_row,
    knowledge_graph_result,
    ledger_row,
    response,
    rules,
)
from tests.support import frame, values


def compute_features(warehouse, config=Config()):
    return with_features(warehouse.ledger.read(), warehouse.lookups(), config)


def test_computes_expected_features_for_hebrew_and_latin_merchants(make_warehouse):
    expected = [
        ("A I G ב. חובה חיתום", "2018-08-25", "a i g ב. חובה חיתום", 5, "MISSING"),
        ("LIM RIDE COST", "2021-11-01", "lim ride cost", 0, "MISSING"),
        ("PAYPAL  STEAM GAMES", "2020-04-01", "paypal  steam games", 2, "MISSING"),
        ('אקספון 018 בע"מ', "2019-04-15", "אקספון 018", 0, "MISSING"),
        ("ארומה", "2019-07-25", "ארומה", 3, "Cafe"),
        ("חומוס אליהו", "2019-04-15", "חומוס", 0, "Restaurant"),
        ("סונול אילוש", "2019-07-04", "סונול", 3, "תחנת דלק בהרצליה"),
        ('עיריית ת"א -יפו ארנו', "2019-07-28", "עיריית ת״א ארנו", 6, "MISSING"),
        ("שופרסל און ליין", "2019-07-08", "שופרסל", 0, "MISSING"),
    ]
    warehouse = make_warehouse(
        credit_transaction=[
            ledger_row(None, description, txn_date)
            for description, txn_date, *_ in expected
        ],
        domain_rules=rules(
            switch_term=[
                ("paypal  steam games", "steam games"),
                ('ת"א -יפו', "ת״א"),
                ("a i g", "aig"),
            ],
            brand=["סונול", "ארומה", "חומוס", "שופרסל"],
            stop_word=['בע"מ'],
            name_type=[("חומוס", "Restaurant")],
        ),
        feature_cache=[
            feature_cache_row(
                "ארומה",
                knowledge_graph=knowledge_graph_result("ארומה", "Cafe in Haifa"),
            )
        ],
        provider_responses=[
            response(
                1,
                "סונול אילוש",
                knowledge_graph=knowledge_graph_result("סונול", "תחנת דלק בהרצליה"),
            )
        ],
    )
    date_expr = "format_string('%d-%02d-%02d', year(processed_date), month, day)"
    assert (
        values(
            compute_features(warehouse),
            "description",
            date_expr,
            "normalized",
            "weekday",
            "type",
        )
        == expected
    )


def test_long_description_is_normalized_without_truncation(make_warehouse):
    row = ledger_row(1, "x " * 100_000 + "MKT mkt")
    shop_rules = rules(switch_term=[("mkt", "shop")], brand=["shop"])
    warehouse = make_warehouse(credit_transaction=[row], domain_rules=shop_rules)
    assert values(compute_features(warehouse), "normalized") == ["shop"]


def test_config_selects_steps_and_features_by_name(make_warehouse):
    warehouse = make_warehouse(
        credit_transaction=[ledger_row(1, "Cafe 7")],
        feature_cache=[
            feature_cache_row(
                "Cafe 7",
                "places",
                place_results=knowledge_graph_result("Seven", "Cafe"),
            )
        ],
    )
    config = Config(
        extractors={"merchant_name": "notes"},
        enrichers={"places": "description"},
        cleaning=Cleaning(exclude_columns=["place_name"]),
        training=Training(features=["place_type", "normalized", "category_raw"]),
    )
    row = compute_features(warehouse, config).first()
    assert json.loads(row.features) == {
        "place_type": "Cafe",
        "normalized": "MISSING",
        "category_raw": None,
    }
    assert row.category_raw == "MISSING"
    assert "place_name" not in row


def test_config_selects_multi_column_extractors_by_name(make_warehouse):
    ledger = [
        ledger_row(n, "Pizza Roma", f"2023-01-{n:02}", category=5) for n in (1, 9)
    ]
    warehouse = make_warehouse(
        credit_transaction=[
            *ledger,
            ledger_row("refund", "pizza 24", charged_amount=5.0),
        ]
    )
    extractors = {
        "cadence": ["account_number", "normalized", "date"],
        "semantic_class": ["normalized", "type"],
    }
    features = ["purchase_count", "gap_bin", "spent_bin", "semantic_class"]
    overrides = {
        "extractors": extractors | Config().extractors,
        "training": {"features": features},
    }
    config = Config.from_mapping(Config().to_mapping() | overrides)
    features_df = with_features(
        warehouse.ledger.read().select(*SCORING_COLUMNS), warehouse.lookups(), config
    )
    assert values(features_df, "id", *features) == [
        ("1", 1, "MISSING", 0, None),
        ("9", 2, "7-14", 0, None),
        ("refund", 0, "MISSING", None, 5),
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"extractors": {"horoscope": "date"}},
        {"enrichers": {"calendar": "date"}},
        {"extractors": {}},
        {"extractors": {**Config().extractors, "cadence": "date"}},
        {"cleaning": Cleaning(exclude_columns=["weekday"])},
    ],
)
def test_rejects_unknown_steps_and_features(make_warehouse, change):
    with pytest.raises(ConfigError):
        compute_features(make_warehouse(), replace(Config(), **change))


@pytest.mark.parametrize(
    "change",
    [
        {"cleaning": None},
        {"serving": {}},
        {"cleaning": {"inject_unseen_categories": [5]}},
        {"extractors": {"calendar": ["date"]}},
        {"training": {"train_share": 1}},
        {"training": {"features": "weekday"}},
        {"model": {"rounds": 401}},
    ],
)
def test_rejects_invalid_config(change):
    with pytest.raises(ConfigError):
        Config.from_mapping(Config().to_mapping() | change)


def test_example_config_matches_defaults(pytestconfig, tmp_path):
    assert (
        Config.from_file(pytestconfig.rootpath / "conf" / "classifier.toml") == Config()
    )
    for name in ("classifier.json", "classifier.yaml"):
        (tmp_path / name).write_text(json.dumps(Config().to_mapping()))
        assert Config.from_file(tmp_path / name) == Config()


def test_exceeding_max_rules_raises_instead_of_truncating(make_warehouse, monkeypatch):
    monkeypatch.setattr(rules_module, "MAX_RULES", 2)
    with pytest.raises(InputError):
        make_warehouse(domain_rules=rules(brand=["a", "b", "c"])).lookups()


def test_fill_cache_fetches_only_misses_and_returns_unanswered_queries(make_warehouse):
    warehouse = make_warehouse(
        credit_transaction=[
            ledger_row(None, text) for text in ("cached", "new 2", "new 3", "nowhere")
        ],
        feature_cache=[feature_cache_row("cached")],
    )

    def fake_client(query):
        assert query != "cached"
        return (
            {"knowledge_graph": {"title": query.upper()}, "ads": []}
            if query == "new "
            else None
        )

    fetch = partial(ask_provider, provider=SEARCH, client=fake_client, parallel_calls=2)
    for _ in range(2):
        unanswered_df = fill_cache(warehouse, SEARCH, fetch)
        assert values(unanswered_df, "query") == ["nowhere"]
        cache_rows = values(
            warehouse.feature_cache.read(),
            "cache_key",
            "knowledge_graph.title",
            "year(update_date) > 2024",
        )
        assert cache_rows == [("cached", None, False), ("new ", "NEW ", True)]


def test_places_are_cached_once_per_exact_description(make_warehouse):
    responses = [
        (2, "Cafe 7", "first"),
        (3, "Cafe 7", "second"),
        (4, "cached", "newer"),
        (5, "unused", "unused"),
    ]
    warehouse = make_warehouse(
        credit_transaction=[
            ledger_row(None, text) for text in ("Cafe 7", "Cafe 7", "cafe 7", "cached")
        ],
        feature_cache=[
            feature_cache_row("cached", PLACES),
            feature_cache_row("Cafe 7", SEARCH),
        ],
        provider_responses=[
            response(
                n, key, provider=PLACES, place_results=knowledge_graph_result(t, None)
            )
            for n, key, t in responses
        ],
    )
    for expected_status in (("added", 2), ("cached", None)):
        before_df = warehouse.feature_cache.read()
        assert values(fill_cache(warehouse, PLACES), "query") == ["cafe 7"]
        assert warehouse.feature_cache.read().count() == 3
        assert values(
            get_place_cache_status(
                warehouse.ledger.read(), warehouse.feature_cache.read(), before_df
            )
        ) == [
            ("Cafe 7", *expected_status, "first", None, 2),
            ("cached", "cached", None, None, None, 1),
            ("cafe 7", "unanswered", None, None, None, 1),
        ]


def test_nearest_category_matches_brute_force_with_over_10k_categories(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "BLOCK_ITEMS", 4000)
    embeddings = (
        np.random.default_rng(3)
        .normal(size=(12_000, 6))
        .astype(np.float32)
        .astype(float)
    )
    labels = np.arange(len(embeddings)) % 10_050
    sums = np.zeros((10_050, 6))
    np.add.at(sums, labels, embeddings)
    unit_centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    rows = list(zip(range(len(embeddings)), labels.tolist(), embeddings.tolist()))
    nearest_df = find_nearest_category(
        frame(spark, "vec_id long, label int, embedding array<float>", rows), size=6
    )
    expected = [int((unit_centroids @ embedding).argmax()) for embedding in embeddings]
    assert values(nearest_df, "vec_id", "nearest_label") == list(enumerate(expected))


@pytest.mark.parametrize("own_label", [17, 20])
def test_truncated_name_is_matched_regardless_of_own_label(make_warehouse, own_label):
    ledger = [
        ledger_row(None, "pizzeria roma", category=5),
        ledger_row(None, "la pizzer", category=own_label),
    ]
    warehouse = make_warehouse(credit_transaction=ledger, categories=CATEGORIES)
    matches = match_categories_by_similarity(
        warehouse.ledger.read(), warehouse.categories, warehouse.lookups()
    )
    assert values(
        matches.filter("normalized = 'la pizzer'"), "category_id", "similarity"
    ) == [(5, 1)]


def test_merchants_are_matched_by_words_type_or_category_name(make_warehouse):
    labelled = [
        ledger_row(None, "pizza roma", category=5),
        ledger_row(None, "north station", category=17),
    ]
    unlabelled = [
        ledger_row(None, text) for text in ("Pizza 24", "zed", "travel desk", "xyz", "")
    ]
    cache_rows = [
        feature_cache_row(key, knowledge_graph=knowledge_graph_result("t", "Pumps"))
        for key in ("north station", "zed")
    ]
    warehouse = make_warehouse(
        credit_transaction=labelled + unlabelled,
        categories=CATEGORIES,
        feature_cache=cache_rows,
    )
    matches = match_categories_by_similarity(
        warehouse.ledger.read(), warehouse.categories, warehouse.lookups()
    )
    assert values(
        matches.filter("hand_label IS NULL"),
        "normalized",
        "category_name",
        "similarity",
    ) == [
        ("", None, None),
        ("pizza 24", "Dining", 1),
        ("travel desk", "Travel", 1),
        ("xyz", None, None),
        ("zed", "Fuel", 1),
    ]


def test_most_held_out_merchants_are_matched_to_true_label(spark, data_dir):
    sources = Catalog(spark, str(data_dir / "sf0.01"))
    ledger = sources.table("credit_transaction")
    categories = sources.table("categories")
    is_held_out = F.expr("pmod(hash(normalized), 4) = 0")
    masked_df = with_normalized_name(ledger, sources.rules).withColumn(
        "category", F.when(~is_held_out, F.col("category"))
    )
    labels_df = match_categories_by_similarity(
        ledger, categories, sources.lookups
    ).select("normalized", "hand_label")
    matches = (
        match_categories_by_similarity(masked_df, categories, sources.lookups)
        .filter(is_held_out)
        .drop("hand_label")
    )
    eval_df = matches.join(labels_df, "normalized").filter("hand_label IS NOT NULL")
    assert eval_df.selectExpr("avg(int(category_id <=> hand_label))").first()[0] > 0.6
