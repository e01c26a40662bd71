import hashlib
import json
from datetime import date

import pytest
from hearthbook.operators import bank, cards
from hearthbook.operators.transactions import filter_recent_transactions
from hearthbook.schemas import BANK_RUNS, CARD_RUNS, ISSUER_RESPONSES
from tests.builders import ABSENT, account, accounts, bank_account, run, txn
from tests.support import frame, values

# The truncated JSON payloads in this file are intentionally malformed.
CARD_BATCH = [
    run(
        7,
        accounts(
            account(
                "0001", txn(1, chargedAmount=-7), txn(2, description=None), txn(ABSENT)
            )
        ),
        "2024-06-01",
    ),
    run(
        3, [txn("1", chargedAmount=-3), txn(2), txn(5, chargedAmount=-3)], "2024-06-02"
    ),
    run(4, '{"accounts": [{"accountNumber": "0001", "txns": [', "2024-06-02"),
]
BANK_BATCH = [
    run(
        1,
        accounts(bank_account("0002", txn(None), txn(None, date="Invalid Date"))),
        "2024-05-30",
    ),
    run(2, accounts(bank_account("0003", txn(None), creditLimit=None)), "2024-06-02"),
    run(
        3, accounts(bank_account("0002", txn(9))), "2024-06-02", start_date="1999-01-01"
    ),
    run(4, '{"accounts": [', "2024-06-02"),
]


def read_quarantined_rows(warehouse):
    return values(warehouse.quarantine.read(), "run_id", "item", "position", "reason")


def test_content_id_is_sha256_of_id_fields_as_sorted_json(spark):
    descriptions = ['בע"מ \\ 😀\n', '"identifier": 5', ""]
    transactions = [
        txn(identifier, description=description, chargedAmount=amount)
        for identifier in (17, "17", None, 10**20)
        for description in descriptions
        for amount in (-18, -18.0, 12345678.9)
    ]
    serialized = [
        json.dumps({name: row[name] for name in bank.ID_FIELDS}, sort_keys=True)
        for row in transactions
    ]
    parsed_df = bank.parse_runs(
        frame(spark, BANK_RUNS, [run(1, accounts(account("1", *transactions)))])
    )
    assert values(bank.extract_transactions(parsed_df), "id") == sorted(
        hashlib.sha256(t.encode()).hexdigest() for t in serialized
    )


def test_content_id_depends_on_number_format_but_not_field_order(spark):
    variants = [
        '"chargedAmount":-1.50,"date":"d"',
        '"date":"d", "chargedAmount" :\n -1.50',
        '"chargedAmount":-1.5,"date":"d"',
    ]
    txns_json = ",".join(
        f'{{{fields},"description":"","processedDate":"p"}}' for fields in variants
    )
    parsed_df = bank.parse_runs(
        frame(
            spark, BANK_RUNS, [run(1, f'{{"accounts": [{{"txns": [{txns_json}]}}]}}')]
        )
    )
    assert values(
        bank.summarize_content_ids(parsed_df), "occurrence_count", "account_count"
    ) == [(1, 0), (2, 0)]


def test_keeps_all_installments_when_not_combined(spark):
    second_installment = txn(
        2, type="installments", installments={"number": 2, "total": 3}
    )
    payload = accounts(
        account("0001", txn(1), second_installment), account("0002", txn(3))
    )
    transactions_df = cards.transactions(
        cards.parse_runs(frame(spark, CARD_RUNS, [run(1, payload)]))
    )
    recent_df = filter_recent_transactions(
        transactions_df, date(2024, 5, 3), combine_installments=False
    )
    assert values(recent_df, "identifier") == ["1", "2", "3"]
