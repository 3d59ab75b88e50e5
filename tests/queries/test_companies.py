"""Test registry responses and company groups against brute-force reference implementations."""

import json
from collections import defaultdict
from datetime import date

import pytest

from corpusflow.plans import companies
from tests.brute_force.text import terms
from tests.brute_force.web import get_argument
from tests.support import (
    assert_same_rows,
    pick_columns,
    collect_with_json,
    omit_columns,
)

LISTING_TOOLS = {
    "get_company_officers": ("officers", "appointment_id", "appointed_on", 35),
    "get_filing_history": ("filings", "filing_id", "filing_date", 25),
}


def paginated_response(items, key, start, size):
    page_items = [item for i, item in enumerate(items) if start <= i < start + size]
    return {
        "item_ids": ",".join(str(item[key]) for item in page_items),
        "total_results": len(items),
        "error": None,
        "result": {
            "items": json.loads(json.dumps(page_items, default=str)),
            "total_results": len(items),
        },
    }


class ReferenceRegistry:
    def __init__(self, data):
        self.companies = {row["company_number"]: row for row in data.rows("companies")}
        self.words = {
            number: set(terms(row["title"])) for number, row in self.companies.items()
        }
        self.records = defaultdict(dict)
        for tool, (table, key, _, _) in LISTING_TOOLS.items():
            for row in data.rows(table):
                self.records[tool, row["company_number"]][row[key]] = omit_columns(
                    row, "company_number"
                )

    def search(self, query, start, size):
        query_terms = set(terms(query))
        matches = [
            self.companies[n]
            for n, words in self.words.items()
            if query_terms and query_terms <= words
        ]
        matches.sort(
            key=lambda company: (
                len(terms(company["title"])),
                company["company_number"],
            )
        )
        return paginated_response(matches, "company_number", start, min(size, 100))

    def lookup(self, tool, request):
        number = request["subject"]
        if number not in self.companies:
            error = {"error": f"No data found for company: {number}"}
            return {"item_ids": None, "total_results": None, **error, "result": error}
        if tool == "get_company_profile":
            profile = self.companies[number]
            return {
                "item_ids": number,
                "total_results": 1,
                "error": None,
                "result": profile,
            }
        _, key, date_column, size = LISTING_TOOLS[tool]
        items = sorted(self.records[tool, number].values(), key=lambda item: item[key])
        items.sort(key=lambda item: item[date_column] or date.min, reverse=True)
        start = get_argument(request, "start_index", 0)
        size = get_argument(request, "items_per_page", size)
        return paginated_response(items, key, start, size)


@pytest.fixture
def registry(data):
    return ReferenceRegistry(data)


def get_registry_requests(data):
    return [
        r
        for r in data.rows("lookup_requests")
        if r["tool"] in {"get_company_profile", *LISTING_TOOLS}
    ]


def test_sql_registry_functions(spark, data, registry):
    expected = [
        pick_columns(r, "tool request_id") | registry.lookup(r["tool"], r)
        for r in get_registry_requests(data)
    ]
    for request in data.rows("search_requests", "search_companies"):
        start = get_argument(request, "start_index", 0)
        size = get_argument(request, "items_per_page", 10)
        response = registry.search(request["search_query"], start, size)
        expected.append(pick_columns(request, "tool request_id") | response)
    responses_df = companies.sql_registry_functions(spark, data.dir)
    assert_same_rows(collect_with_json(responses_df, "result"), expected)


def test_company_report(spark, data, registry):
    expected = []
    for subject in {request["subject"] for request in get_registry_requests(data)}:
        request = {"subject": subject, "items_per_page": 10}
        profile = registry.lookup("get_company_profile", request)
        title = profile["result"].get("title")
        search_results = profile if profile["error"] else registry.search(title, 0, 5)
        sections = {
            "Search Results": search_results,
            "Company Profile": profile,
            "Company Officers": registry.lookup("get_company_officers", request),
            "Filing History": registry.lookup("get_filing_history", request),
        }
        expected += [
            {"subject": subject, "section": name, **row}
            for name, row in sections.items()
        ]
    assert_same_rows(
        collect_with_json(companies.company_report(spark, data.dir), "result"), expected
    )


def test_company_groups(spark, data):
    groups = {
        row["company_number"]: {row["company_number"]} for row in data.rows("companies")
    }
    companies_by_officer = defaultdict(set)
    for row in data.rows("officers"):
        is_active = row["officer_id"] is not None and row["resigned_on"] is None
        if is_active and row["company_number"] in groups:
            companies_by_officer[row["officer_id"]].add(row["company_number"])
    for numbers in companies_by_officer.values():
        merged_group = max((groups[number] for number in numbers), key=len)
        for member in [
            member for number in numbers - merged_group for member in groups[number]
        ]:
            merged_group.add(member)
            groups[member] = merged_group
    expected = [
        {"company_number": number, "group_id": min(group), "group_size": len(group)}
        for number, group in groups.items()
    ]
    assert_same_rows(companies.company_groups(spark, data.dir), expected)
