"""Test market data documents against a brute-force reference implementation."""

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest

from corpusflow.plans import stocks, stocks_sql
from tests.support import assert_same_rows, pick_columns, collect_with_json

EPOCH = datetime(1970, 1, 1)
PERIOD_OFFSETS = {"1d": {"days": 1}, "5d": {"days": 5}}
PERIOD_OFFSETS |= {f"{n}mo": {"months": n} for n in (1, 3, 6)}
PERIOD_OFFSETS |= {f"{n}y": {"years": n} for n in (1, 2, 5, 10)}
INTERVAL_MINUTES = {f"{n}m": n for n in (1, 2, 5, 15, 30, 60, 90)} | {
    "1h": 60,
    "1d": 1440,
    "5d": 7200,
}
STATEMENT_TYPES = ("income", "balance", "cashflow")
SECTIONS = {
    "get_stock_info": "Stock Info",
    "get_stock_history": "Stock History",
    "get_financials": "Financials",
    "get_recommendations": "Recommendations",
    "get_dividends": "Dividends",
}


def bar_label(timestamp, interval):
    if interval in INTERVAL_MINUTES:
        start = timestamp - (timestamp - EPOCH) % timedelta(
            minutes=INTERVAL_MINUTES[interval]
        )
        return str(start if INTERVAL_MINUTES[interval] < 1440 else start.date())
    day = timestamp.date()
    start_dates = {
        "1wk": day - timedelta(days=day.weekday()),
        "1mo": day.replace(day=1),
        "3mo": day.replace(month=day.month - (day.month - 1) % 3, day=1),
    }
    return str(start_dates[interval]) if interval in start_dates else None


def filter_by_period(ticks, period):
    if ticks and period in PERIOD_OFFSETS:
        start = (
            ticks[-1]["ts"] - pd.DateOffset(**PERIOD_OFFSETS[period])
        ).to_pydatetime()
        return [tick for tick in ticks if tick["ts"] > start]
    if period == "ytd":
        return [tick for tick in ticks if tick["ts"].year == ticks[-1]["ts"].year]
    return ticks if period == "max" else []


def make_response(count, document, error):
    if count:
        return {"record_count": count, "error": None, "result": document}
    return {"record_count": 0, "error": error, "result": {"error": error}}


class ReferenceMarket:
    """Reference implementation of the market lookups, with a method named after each tool."""

    def __init__(self, data):
        self.ticks = defaultdict(list)
        self.facts = defaultdict(list)
        for tick in data.sql("SELECT DISTINCT * FROM price_ticks ORDER BY ts, tick_id"):
            if tick["price"] is not None:
                self.ticks[tick["symbol"]].append(tick)
        for fact in data.sql(
            "SELECT DISTINCT * FROM symbol_facts ORDER BY fact_date, fact_id"
        ):
            fact["date"] = str(fact["fact_date"])
            self.facts[fact["symbol"], fact["kind"]].append(fact)
        priced_quotes_sql = (
            "SELECT * FROM quotes WHERE regular_market_price IS NOT NULL"
        )
        quotes = data.sql(f"WITH {stocks_sql.RESPONSE_CTES} {priced_quotes_sql}")
        self.quotes = {quote["symbol"]: json.loads(quote["answer"]) for quote in quotes}

    def get_stock_info(self, subject, **_):
        quote = self.quotes.get(subject)
        return make_response(
            int(quote is not None), quote, f"No data found for symbol: {subject}"
        )

    def get_stock_history(self, subject, period, interval_val, **_):
        buckets, bars = defaultdict(list), []
        for tick in filter_by_period(self.ticks.get(subject, []), period):
            buckets[bar_label(tick["ts"], interval_val)].append(tick)
        buckets.pop(None, None)
        for label, ticks in buckets.items():
            prices = [t["price"] for t in ticks]
            volume = sum(t["volume"] or 0 for t in ticks)
            bar = {
                "Open": prices[0],
                "High": max(prices),
                "Low": min(prices),
                "Close": prices[-1],
            }
            bars.append({"Date": label, **bar, "Volume": volume})
        document = {
            "symbol": subject,
            "period": period,
            "interval": interval_val,
            "data": bars,
        }
        return make_response(
            len(bars), document, f"No historical data found for symbol: {subject}"
        )

    def get_financials(self, subject, statement_type, **_):
        if statement_type not in STATEMENT_TYPES:
            hint = "Use 'income', 'balance', or 'cashflow'"
            return make_response(
                0, None, f"Invalid statement_type: {statement_type}. {hint}"
            )
        facts = self.facts.get((subject, statement_type), [])
        valid_facts = [fact for fact in facts if fact["line_item"] is not None]
        amounts = {
            (fact["date"], fact["line_item"]): fact["amount"] for fact in valid_facts
        }
        pivoted = {
            day: {item: amounts.get((day, item)) for _, item in amounts}
            for day, _ in amounts
        }
        document = {
            "symbol": subject,
            "statement_type": statement_type,
            "data": pivoted,
        }
        count = sum(map(len, pivoted.values()))
        return make_response(
            count, document, f"No financial data found for symbol: {subject}"
        )

    def get_recommendations(self, subject, **_):
        facts = self.facts.get((subject, "rating"), [])
        ratings = [pick_columns(fact, "date firm rating") for fact in facts]
        document = {"symbol": subject, "recommendations": ratings}
        return make_response(
            len(ratings), document, f"No recommendations found for symbol: {subject}"
        )

    def get_dividends(self, subject, **_):
        facts = self.facts.get((subject, "dividend"), [])
        amounts = {fact["date"]: fact["amount"] for fact in facts}
        dividends = [
            {"date": day, "dividend": x} for day, x in amounts.items() if x is not None
        ]
        document = {"symbol": subject, "dividends": dividends}
        return make_response(
            len(dividends), document, f"No dividend data found for symbol: {subject}"
        )


@pytest.fixture
def market(data):
    return ReferenceMarket(data)


def get_market_requests(data):
    return [
        request
        for request in data.rows("lookup_requests")
        if request["tool"] in SECTIONS
    ]


def test_sql_market_functions(spark, data, market):
    expected = [
        pick_columns(r, "request_id tool") | getattr(market, r["tool"])(**r)
        for r in get_market_requests(data)
    ]
    assert_same_rows(
        collect_with_json(stocks.sql_market_functions(spark, data.dir), "result"),
        expected,
    )


def test_ticker_report(spark, data, market):
    arguments = {"period": "5d", "interval_val": "1d", "statement_type": "income"}
    expected = [
        {
            "subject": subject,
            "section": section,
            **getattr(market, tool)(subject, **arguments),
        }
        for subject in {request["subject"] for request in get_market_requests(data)}
        for tool, section in SECTIONS.items()
    ]
    assert_same_rows(
        collect_with_json(stocks.ticker_report(spark, data.dir), "result"), expected
    )


def test_history_documents(spark, data, market):
    expected = []
    for symbol, ticks in market.ticks.items():
        document = market.get_stock_history(symbol, "max", "1d")["result"]
        summary = {
            "bar_count": len(document["data"]),
            "first_date": ticks[0]["ts"].date(),
            "last_date": ticks[-1]["ts"].date(),
            "last_close": ticks[-1]["price"],
            "total_volume": sum(tick["volume"] or 0 for tick in ticks),
        }
        expected.append({"symbol": symbol, **summary, "document": document})
    assert_same_rows(
        collect_with_json(stocks.history_documents(spark, data.dir), "document"),
        expected,
    )


def test_statement_documents(spark, data, market):
    expected = []
    for symbol, kind in market.facts:
        document = market.get_financials(symbol, kind)["result"]
        if pivoted := document.get("data"):
            amounts = [
                amount
                for line_items in pivoted.values()
                for amount in line_items.values()
            ]
            summary = {
                "period_count": len(pivoted),
                "line_count": len(amounts) // len(pivoted),
                "filled_cells": len(amounts) - amounts.count(None),
                "latest_period": datetime.fromisoformat(max(pivoted)).date(),
            }
            expected.append(
                dict(summary, symbol=symbol, statement_type=kind, document=document)
            )
    assert_same_rows(
        collect_with_json(stocks.statement_documents(spark, data.dir), "document"),
        expected,
    )
