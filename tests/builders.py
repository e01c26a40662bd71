"""Row builders for small source tables. All merchants, accounts and amounts are synthetic."""

import json
from datetime import date, datetime, timezone
from itertools import count

ABSENT = object()

_id_counter = count(1)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def day(text: str | None) -> date | None:
    return date.fromisoformat(text) if text else None


def _drop_absent_fields(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not ABSENT}


def txn(identifier: object = 1, **changes: object) -> dict:
    """Build a valid raw transaction. Fields set to ABSENT are omitted."""
    fields = {
        "type": "normal",
        "identifier": identifier,
        "date": "2024-05-03T21:00:00.000Z",
        "processedDate": "2024-06-02T00:00:00.000Z",
        "originalAmount": -10,
        "originalCurrency": "ILS",
        "chargedAmount": -10,
        "description": "corner shop",
        "status": "completed",
    }
    return _drop_absent_fields(fields | changes)


def account(number: object, *txns: dict | None, **fields: object) -> dict:
    return _drop_absent_fields({"accountNumber": number, "txns": list(txns), **fields})


def bank_account(number: object, *txns: dict, **changes: object) -> dict:
    summary = {
        "balance": 100.0,
        "creditLimit": 1000,
        "creditUtilization": 0,
        "balanceCurrency": "ILS",
    }
    return account(number, *txns, summary=summary | changes)


def accounts(*entries: dict | None, **fields: object) -> dict:
    return {"success": True, "accounts": list(entries), **fields}


def run(
    scrape_id: int,
    payload: object,
    scraped_at: str = "2024-06-01T12:00:00",
    **fields: object,
) -> dict:
    """Build a collector run row. The payload is serialized as JSON unless it is a string or None."""
    text = (
        payload
        if payload is None or isinstance(payload, str)
        else json.dumps(payload, ensure_ascii=False)
    )
    return {
        "scrape_id": scrape_id,
        "scraped_at": at(scraped_at),
        "card_suffix": "0001",
        "payload": text,
        **fields,
    }


def ledger_row(
    id: object = None,
    description: str = "corner shop",
    on: str = "2023-01-10",
    **changes: object,
) -> dict:
    fields = {
        "id": str(id if id is not None else f"row{next(_id_counter)}"),
        "description": description,
        "date": day(on),
        "processed_date": day(on),
        "charged_amount": -10.0,
        "original_amount": -10.0,
        "account_number": "0001",
        "type": "normal",
    }
    return fields | changes


def expense(
    on: str | None,
    charged: float | None,
    category_id: int | None = 20,
    **changes: object,
) -> dict:
    fields = {
        "transaction_id": f"t{next(_id_counter)}",
        "date": day(on),
        "account_number": "0001",
        "description": "corner shop",
        "charged": charged,
        "transaction_type": "expense",
        "category_id": category_id,
        "category": f"name {category_id}" if category_id else None,
        "loaded_at": at(on or "2024-06-01"),
    }
    return fields | changes


def rules(**rule_sets: list) -> list[dict]:
    """Build rule rows in the given order. Each entry is a term, (term, replacement) or (term, category id)."""
    rows = []
    for rule_set, entries in rule_sets.items():
        for entry in entries:
            term, value = entry if isinstance(entry, tuple) else (entry, "")
            column = "replacement" if isinstance(value, str) else "category_id"
            rule = {
                "rule_id": len(rows) + 1,
                "rule_set": rule_set,
                "term": term,
                "replacement": "",
            }
            rows.append(rule | {column: value})
    return rows


def feature_cache_row(key: str, provider: str = "search", **answer: object) -> dict:
    return {
        "cache_key": key,
        "provider": provider,
        "update_date": at("2024-01-01"),
        **answer,
    }


def response(
    fetch_id: int,
    key: str,
    fetched_at: str = "2024-05-01",
    provider: str = "search",
    **answer: object,
) -> dict:
    return {
        "fetch_id": fetch_id,
        "fetched_at": at(fetched_at),
        "provider": provider,
        "cache_key": key,
        **answer,
    }


def knowledge_graph_result(title: str | None, entity_type: str | None) -> dict:
    return {"title": title, "type": entity_type}


def voucher(number: str | None = "000000017", **changes: object) -> dict:
    fields = {
        "currencyId": "NIS",
        "voucherNumberRatz": number,
        "fullPurchaseDate": "03/05/2024",
        "fullSupplierNameHeb": "מכולת",
        "dealSum": 30,
        "paymentSum": 10.5,
        "dealSumOutbound": False,
    }
    return fields | changes


def issuer_response(
    response_id: int,
    vouchers: dict[str, list],
    cards: list | None = None,
    **changes: object,
) -> dict:
    """Build a row with both issuer payloads. `vouchers` is keyed by card index; `cards` defaults to one per index."""
    if cards is None:
        cards = [
            {
                "cardIndex": index,
                "cardNumber": f"00{index}",
                "billingDate": "02/06/2024",
            }
            for index in vouchers
        ]
    txns_by_card = {
        f"Index{index}": {
            "CurrentCardTransactions": [
                {"txnIsrael": txns[:1]},
                None,
                {"txnAbroad": txns[1:]},
            ]
        }
        for index, txns in vouchers.items()
    }
    fields = {
        "response_id": response_id,
        "fetched_at": at("2024-06-10"),
        "start_date": "01/01/2024",
        "dashboard": json.dumps(
            {"Header": {"Status": "1"}, "DashboardMonthBean": {"cardsCharges": cards}}
        ),
        "month_statement": json.dumps(
            {"Header": {"Status": "1"}, "CardsTransactionsListBean": txns_by_card}
        ),
    }
    return fields | changes


def score(transaction_id: str, class_id: int, probability: float) -> dict:
    fields = {
        "transaction_id": transaction_id,
        "class_id": class_id,
        "probability": probability,
    }
    return fields | {"scored_at": at("2024-05-01")}


CATEGORIES = [
    {"id": 1, "category": "Wages"},
    {"id": 5, "category": "Dining"},
    {"id": 10, "category": "Hobbies"},
    {"id": 17, "category": "Fuel", "theme": "transport"},
    {"id": 20, "category": "Food shopping", "theme": "groceries"},
    {"id": 21, "category": None, "theme": "groceries"},
    {"id": 25, "category": "Travel", "theme": "holidays"},
    {"id": 41, "category": "Investment"},
    {"id": 47, "category": "IGNORE"},
]

HOUSEHOLDS = [
    {"account_number": "0001", "household_id": 1, "holder": "first"},
    {"account_number": "0002", "household_id": 1, "holder": "second"},
    {"account_number": "0003", "household_id": 2, "holder": None},
]
