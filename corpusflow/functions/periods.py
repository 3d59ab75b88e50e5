"""Period and interval codes for price histories.

Timestamps are bucketed into bars by epoch minute (whole minutes since 1970-01-01). This is much
cheaper than timestamp arithmetic, and nothing here depends on the session time zone.
"""

# Periods with a calendar lookback window; `ytd` and `max` are handled separately.
PERIOD_SPANS = {
    "1d": "1 DAY",
    "5d": "5 DAYS",
    "1mo": "1 MONTH",
    "3mo": "3 MONTHS",
    "6mo": "6 MONTHS",
    "1y": "1 YEAR",
    "2y": "2 YEARS",
    "5y": "5 YEARS",
    "10y": "10 YEARS",
}
PERIODS = (*PERIOD_SPANS, "ytd", "max")

# Bar intervals: fixed lengths in minutes, aligned to 1970-01-01, and calendar units.
INTERVAL_MINUTES = {
    "1m": 1,
    "2m": 2,
    "5m": 5,
    "15m": 15,
    "30m": 30,
    "60m": 60,
    "90m": 90,
    "1h": 60,
    "1d": 1440,
    "5d": 7200,
}
INTERVAL_UNITS = {"1wk": "WEEK", "1mo": "MONTH", "3mo": "QUARTER"}
INTERVALS = (*INTERVAL_MINUTES, *INTERVAL_UNITS)
INTRADAY_INTERVALS = tuple(
    code for code, length in INTERVAL_MINUTES.items() if length < 1440
)


def minute_sql(ts: str) -> str:
    """Build SQL that converts a timestamp to its epoch minute."""
    return f"(unix_date(CAST({ts} AS DATE)) * 1440L + hour({ts}) * 60 + minute({ts}))"


def time_sql(minute: str) -> str:
    """Build SQL that converts an epoch minute to its start timestamp."""
    return f"(TIMESTAMP_NTZ '1970-01-01' + {minute} * INTERVAL 1 MINUTE)"


def first_minute_sql(minute: str, interval: str) -> str:
    """Build SQL that floors an epoch minute to its bar start; null for an unknown interval code."""
    day = f"date_from_unix_date(CAST(floor({minute} / 1440) AS INT))"
    starts = {
        code: f"{minute} - pmod({minute}, {n})" for code, n in INTERVAL_MINUTES.items()
    }
    for code, unit in INTERVAL_UNITS.items():
        starts[code] = f"unix_date(trunc({day}, '{unit}')) * 1440L"
    return _case_when_sql(interval, starts)


def period_start_sql(as_of: str, period: str) -> str:
    """Build SQL for the start of the period ending at ``as_of``; null for an unknown period code.

    Lookback windows exclude the timestamp exactly one span before ``as_of``.
    """
    starts = {
        code: f"{as_of} - INTERVAL {span} + INTERVAL 1 MICROSECOND"
        for code, span in PERIOD_SPANS.items()
    }
    starts["ytd"] = f"CAST(trunc(CAST({as_of} AS DATE), 'YEAR') AS TIMESTAMP_NTZ)"
    starts["max"] = "TIMESTAMP_NTZ '0001-01-01'"
    return _case_when_sql(period, starts)


def bar_label_sql(bar_start: str, interval: str) -> str:
    """Build SQL that formats a bar's start as a date, adding the time only for intraday bars."""
    width = f"if({interval} IN {INTRADAY_INTERVALS}, 19, 10)"
    return f"left(CAST({bar_start} AS STRING), {width})"


def _case_when_sql(expr: str, cases: dict) -> str:
    branches = " ".join(
        f"WHEN '{value}' THEN {result}" for value, result in cases.items()
    )
    return f"CASE {expr} {branches} END"
