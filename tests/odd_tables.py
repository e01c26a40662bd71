"""Small source tables covering edge cases: malformed documents, ties, nulls, duplicates and unusual text.

All data is synthetic, and the documents are corrupted intentionally.
"""

import json
import math
import random
from collections.abc import Callable
from datetime import date, timedelta

from tests.builders import (
    ABSENT,
    CATEGORIES,
    HOUSEHOLDS,
    account,
    accounts,
    at,
    bank_account,
    feature_cache_row,
    expense,
    knowledge_graph_result,
    issuer_response,
    ledger_row,
    response,
    rules,
    run,
    score,
    txn,
    voucher,
)

WORDS = [
    *(
        "mkt",
        "MKT",
        "market",
        "Supermarket",
        "st.mall",
        "stxmall",
        "co",
        "co op",
        "ltd",
        "Ltd.",
        "a+b",
        "$1",
        "${x}",
    ),
    *(
        "קפה",
        'בע"מ',
        "דלק",
        "דלק מנטה",
        "ΟΔΟΣ",
        "𝐀co",
        "😀co",
        "co_",
        "fee",
        "17",
        "01",
        "MISSING",
        "%0A",
        "\\",
    ),
]
SEPARATORS = [" ", " ", " ", "  ", "-", ".", "\t", "\r\n", "\xa0", "\u200f", ""]
ACCOUNT_NUMBERS = ["0001", "0001", "0002", "0003", "1", ""]
LABELS = [None, None, 0, 5, 5, 10, 17, 20, 20, 20, 21, 25, 41, 47, 99]
AMOUNTS = [
    0.0,
    -0.04,
    0.05,
    -0.05,
    10.25,
    -35.2,
    -18.0,
    -18.0,
    -420.1,
    849.99,
    1300.25,
    -2600.0,
]
VALID_TIMESTAMPS = [
    "2024-04-30T23:59:59.999Z",
    "2024-05-01T00:00:00.000Z",
    "2024-02-29T21:00:00.000Z",
    "2024-06-03T21:30:00.000Z",
]
INVALID_TIMESTAMPS = [
    "2023-02-29T00:00:00.000Z",
    "2024-05-03T24:00:00.000Z",
    "2024-05-03",
    "Invalid Date",
    "",
    None,
    ABSENT,
]
TIMESTAMPS = VALID_TIMESTAMPS * 5 + INVALID_TIMESTAMPS
START_DATES = [
    None,
    None,
    None,
    "",
    "2024-01-31",
    "2024-05-01",
    "2000-12-31",
    "2024-02-30",
    " 2024-05-01",
    "1/5/2024",
]
RUN_TIMES = [
    "2024-05-20T08:00:00",
    "2024-05-31T23:59:59.999999",
    "2024-06-01T00:00:00",
    "2024-06-09T22:30:00",
]
EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        " \n",
        "null",
        "12",
        '"text"',
        "[]",
        "{ }",
        "[{}]",
        '[1, "x"]',
        '[[{"identifier": 1}]]',
        "[1,]",
    ),
    *(
        '{"accounts": null}',
        '{"Accounts": []}',
        '{"success": false}',
        '{"accounts": []} x',
        '{"accounts": []}}',
    ),
    *(
        "{'accounts': []}",
        '[{"0001": {"txns": null}}]',
        '[{"0001": "txns"}]',
        '[{"identifier": null}]',
    ),
]

RULES = rules(
    switch_term=[
        ("mkt", "market"),
        ("market", "bazaar"),
        ("st.mall", "mall"),
        ("a+b", "$1\\"),
        ("mkt", "never"),
    ],
    brand=["דלק מנטה", "דלק", "BAZAAR"],
    stop_word=["co", "co op", "ltd", 'בע"מ', "${x}"],
    ignore_term=["fee"],
    name_type=[("קפה", "Cafe in town"), ("Ltd ", "Firm"), ("01", "")],
    type_normalization=[("bar", "Restaurant"), ("Haifa", "Northern")],
    raw_class=[("fuel", 17), ("gifts", None), ("fuel", 5)],
    type_class=[("Cafe", 5), ("", 10)],
    name_class=[("דלק מנטה", 17), ("supermarket", None), ("MARKET", 20)],
)


class Dice(random.Random):
    """Seeded random generator with a pool of merchant descriptions shared by all tables."""

    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.texts = ["", " ", *(self._text() for _ in range(70))]

    def _text(self) -> str:
        return "".join(
            self.choice(SEPARATORS) + self.choice(WORDS)
            for _ in range(self.randint(1, 4))
        )

    def pick(self, *options: object) -> object:
        return self.choice(options)

    def usually(self, value: object, *alternatives: object) -> object:
        """Return `value` with 90% probability, otherwise one of `alternatives` (default: None or ABSENT)."""
        return (
            value
            if self.random() < 0.9
            else self.choice(alternatives or [None, ABSENT])
        )

    def some(self, factory: Callable[["Dice"], object], max_count: int) -> list:
        return [factory(self) for _ in range(self.randint(0, max_count))]

    def day(self, start_date: str, num_days: int) -> str:
        return str(
            date.fromisoformat(start_date) + timedelta(days=self.randrange(num_days))
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    dice = Dice(seed)
    ledger = [_ledger_row(dice, row_id) for row_id in range(30, 530)]
    expenses = [_expense(dice) for _ in range(600)]
    balances = [_balance(dice) for _ in range(20)]
    keys = sorted({*dice.texts[:30], *WORDS, *(" " + word for word in WORDS)})
    providers = ["search", "places"]
    responses = [
        response(
            n,
            dice.choice(keys),
            dice.choice(RUN_TIMES),
            dice.choice(providers),
            **_answer(dice),
        )
        for n in range(150)
    ]
    cache = [
        feature_cache_row(key, provider, **_answer(dice))
        for provider in providers
        for key in dice.sample(keys, 35)
    ]
    return {
        "card_scrapes": _runs(dice, _card_payload),
        "bank_scrapes": _runs(dice, _bank_payload),
        "issuer_responses": [_issuer_response(dice, n) for n in range(40)],
        "credit_transaction": ledger,
        "model_scores": [
            entry
            for row in [*ledger[:350], ledger_row("stray")]
            for entry in _scores(dice, row)
        ],
        "clean_transactions": expenses + expenses[:40],
        "bank_balance": balances + balances[:3],
        "feature_cache": cache,
        "provider_responses": responses + responses[:20],
        "embeddings": _embeddings(dice),
        "domain_rules": dice.sample(RULES, len(RULES)),
        "categories": CATEGORIES,
        "household_accounts": [
            *HOUSEHOLDS,
            {"account_number": "0009", "household_id": 9, "holder": "joint"},
        ],
    }


def _transaction(dice: Dice) -> dict | None:
    identifier = dice.randrange(60)
    transaction = txn(
        dice.usually(dice.pick(identifier, str(identifier))),
        date=dice.choice(TIMESTAMPS),
        processedDate=dice.usually("2024-06-02T00:00:00.000Z"),
        description=dice.usually(dice.choice(dice.texts[:8])),
        chargedAmount=dice.usually(dice.pick(-18, -35.2, 0, 12345678.9)),
        originalAmount=dice.usually(-18),
        originalCurrency=dice.usually(""),
        type=dice.usually(dice.pick("normal", "installments"), None, "Normal"),
        status=dice.usually("pending", ABSENT, "void"),
        category=dice.pick(None, ABSENT, "", "fuel"),
        memo=dice.pick(None, "", "note"),
        installments=dice.pick(
            ABSENT, None, {}, {"number": 1, "total": 3}, {"number": 2, "total": None}
        ),
    )
    return transaction if dice.random() < 0.97 else None


def _card_account(dice: Dice, **fields: object) -> dict:
    return account(
        dice.usually(dice.choice(ACCOUNT_NUMBERS)),
        *dice.some(_transaction, 4),
        **fields,
    )


def _card_payload(dice: Dice) -> object:
    first_period = {
        "9": _card_account(dice, index="0"),
        "1": _card_account(dice),
        "5": None,
    }
    return dice.pick(
        accounts(*dice.some(_card_account, 3), None, {"txns": None}),
        accounts(_card_account(dice)),
        [txn(dice.randrange(60)), *dice.some(_transaction, 3)],
        [first_period, None, {"2": _card_account(dice, index="7")}],
    )


def _bank_account(dice: Dice) -> dict:
    summary = {
        "balance": dice.choice(AMOUNTS),
        "creditLimit": dice.usually(dice.pick(0, 5000), None),
    }
    return bank_account(
        dice.usually(dice.choice(ACCOUNT_NUMBERS)),
        *dice.some(_transaction, 3),
        **summary,
    )


def _bank_payload(dice: Dice) -> dict:
    notice = dice.pick({}, {}, {"notice": None}, {"notice": dice.choice(dice.texts)})
    return accounts(*dice.some(_bank_account, 3), **notice)


def _runs(dice: Dice, make_payload: Callable[[Dice], object]) -> list[dict]:
    well_formed = [
        json.dumps(
            make_payload(dice),
            indent=dice.pick(None, 1),
            ensure_ascii=dice.pick(True, False),
        )
        for _ in range(70)
    ]
    payloads = (
        well_formed
        + [text[: dice.randrange(1, len(text))] for text in well_formed[:8]]
        + EDGE_CASE_PAYLOADS
    )
    return [
        run(scrape_id, payload, dice.choice(RUN_TIMES))
        | {
            "start_date": dice.choice(START_DATES),
            "future_months": dice.pick(None, 0, 1, 3, -1),
        }
        for scrape_id, payload in zip(dice.sample(range(1000), len(payloads)), payloads)
    ]


def _voucher(dice: Dice) -> dict:
    purchase_date = dice.pick("03/05/2024", "11/06/2023", "10/06/2023")
    return voucher(
        dice.usually(f"{dice.randrange(50):09d}", None, "n/a", " 17"),
        dealSumType=dice.pick(None, "0", "0", "1"),
        currencyId=dice.pick("NIS", 'ש"ח', "nis", "USD", None),
        moreInfo=dice.pick(
            None, "", "תשלום 2 מתוך 12", "תשלום 3", "הנחה 5 עד 2025", "תשלום 01/03/2024"
        ),
        fullPurchaseDate=dice.usually(purchase_date, "31/04/2024", "3/5/2024", None),
        dealSumOutbound=dice.pick(None, 0, 0.0, False, 12.5, -3),
        voucherNumberRatzOutbound=dice.usually("000000900", None, "000000000"),
        fullPurchaseDateOutbound="04/05/2024",
        fullSupplierNameOutbound=dice.usually("ABROAD ", None),
        paymentSumOutbound=44,
    )


def _dashboard_card(dice: Dice) -> dict:
    return {
        "cardIndex": dice.pick("0", "0", "1", "12", "7", "x", None),
        "cardNumber": dice.usually(dice.choice(ACCOUNT_NUMBERS), None),
        "billingDate": dice.usually("02/06/2024", "", None),
    }


def _issuer_response(dice: Dice, response_id: int) -> dict:
    start_date = dice.pick(None, "01/01/2024", "01/01/2001", "2024-05-04", "04/05/2024")
    vouchers = {index: dice.some(_voucher, 5) for index in ("0", "1", "12")}
    row = issuer_response(
        response_id, vouchers, dice.some(_dashboard_card, 4), start_date=start_date
    )
    for column in ("dashboard", "month_statement"):
        error_payload = row[column].replace('"Status": "1"', '"Status": "-2"')
        row[column] = dice.usually(
            row[column],
            None,
            row[column][:-1],
            error_payload,
            '{"Header": {"Status": "1"}}',
        )
    return row


def _answer(dice: Dice) -> dict:
    types = [
        None,
        "",
        "Cafe",
        "Wine bar in Haifa",
        "Shop in a mall in Acre",
        " in Haifa",
    ]
    return {
        "knowledge_graph": dice.pick(
            None, knowledge_graph_result(dice.pick(None, "Title"), dice.choice(types))
        ),
        "organic_results": dice.pick(
            None,
            [],
            [None],
            [{"title": None}, {"title": "Second"}],
            [{"title": "First"}],
        ),
        "place_results": dice.pick(
            None, knowledge_graph_result(dice.pick(None, "Place"), dice.choice(types))
        ),
    }


def _ledger_row(dice: Dice, row_id: int) -> dict:
    return ledger_row(
        row_id,
        dice.choice(dice.texts),
        dice.pick(dice.day("2023-05-01", 100), dice.day("2024-01-29", 35)),
        account_number=dice.choice(ACCOUNT_NUMBERS),
        charged_amount=dice.choice(AMOUNTS),
        category=dice.choice(LABELS),
        category_raw=dice.pick(
            None, None, None, "", "MISSING", "fuel", "fuel ", "gifts"
        ),
        notes=dice.pick(None, "", "😀", "\uffff"),
    )


def _scores(dice: Dice, row: dict) -> list[dict]:
    """Generate model scores that mostly favour the manual label, including ties and values at the threshold."""
    other_scores = {
        label: dice.pick(0.0, 0.2, 0.5, 0.5)
        for label in dice.choices(LABELS[3:], k=dice.randint(0, 7))
    }
    label_score = {row.get("category") or 10: dice.pick(0.49, 0.5, 0.9, 0.9, 0.9, 1.0)}
    return [
        score(row["id"], class_id, probability)
        for class_id, probability in (other_scores | label_score).items()
    ]


def _expense(dice: Dice) -> dict:
    return expense(
        dice.usually(
            dice.pick(dice.day("2024-06-15", 8), dice.day("2024-04-25", 70)), None
        ),
        dice.usually(dice.choice(AMOUNTS) * dice.pick(1, -1), None),
        dice.choice(LABELS),
        account_number=dice.usually(dice.choice(ACCOUNT_NUMBERS), None),
        description=dice.usually(dice.choice(dice.texts), None),
        transaction_type=dice.usually("expense", None, "income", "Expense"),
        category=dice.pick(None, "Gifts", "gifts", "Food", "\uffff", "😀"),
        loaded_at=at(dice.choice(RUN_TIMES))
        + timedelta(days=dice.pick(0, 0, 0, 20, 45)),
    )


def _balance(dice: Dice) -> dict:
    return {
        "account_number": dice.choice(ACCOUNT_NUMBERS),
        "date": dice.pick(
            date(2023, 11, 30), date(2024, 1, 31), date(2024, 2, 1), date(2024, 5, 1)
        ),
        "balance": dice.choice(AMOUNTS[:3]),
        "credit_limit": dice.pick(0.0, 300.0),
        "credit_utilization": dice.pick(0.0, 100.0),
        "balance_currency": dice.pick("ILS", "ils"),
    }


def _embeddings(dice: Dice) -> list[dict]:
    valid_vectors = [[dice.uniform(-1, 1) for _ in range(64)] for _ in range(20)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [0.0] * 64,
        *([value] + [1.0] * 63 for value in (None, math.nan, -math.inf)),
    ]
    labeled_vectors = [
        (vector, dice.pick(None, 3, 4, 5)) for vector in valid_vectors + invalid_vectors
    ]
    cancelling_and_tied = [
        ([value] * 64, label)
        for value, label in [(1.0, 0), (-1.0, 0), (1.0, 8), (1.0, 7)]
    ]
    return [
        {"vec_id": vec_id, "embedding": vector, "label": label}
        for vec_id, (vector, label) in enumerate(labeled_vectors + cancelling_and_tied)
    ]
