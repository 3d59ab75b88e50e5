"""DuckDB reference SQL that computes the expected results of the ``stocks`` queries."""


def _numeric_field_sql(field: str, data_type: str = "DOUBLE") -> str:
    is_number = f"json_type(answer, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} THEN CAST(answer ->> '$.{field}' AS {data_type}) END"


# `document` is the body if it is a JSON object; `answer` is the document if it reports no error.
RESPONSE_CTES = f"""
readable AS (
  SELECT *,
         CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS document
  FROM api_responses
),
responses AS (
  SELECT *, if((document ->> '$.error') IS NULL, document, NULL) AS answer FROM readable
),
parsed_quotes AS (
  SELECT response_id, subject AS symbol, fetched_at, answer,
         {_numeric_field_sql("regularMarketPrice")} AS regular_market_price,
         answer ->> '$.shortName' AS company_name,
         answer ->> '$.sector' AS sector,
         answer ->> '$.industry' AS industry,
         {_numeric_field_sql("marketCap", "BIGINT")} AS market_cap,
         {_numeric_field_sql("currentPrice")} AS current_price,
         {_numeric_field_sql("trailingPE")} AS pe_ratio,
         {_numeric_field_sql("dividendYield")} AS dividend_yield,
         {_numeric_field_sql("fiftyTwoWeekHigh")} AS high_52w,
         {_numeric_field_sql("fiftyTwoWeekLow")} AS low_52w
  FROM responses WHERE kind = 'quote'
),
quotes AS (
  SELECT * FROM parsed_quotes WHERE answer IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) = 1
)"""

_TRADES_CTE = """
trades AS (
  SELECT *, max(ts) OVER (PARTITION BY symbol) AS as_of
  FROM (SELECT DISTINCT * FROM price_ticks WHERE price IS NOT NULL)
)"""

_BAR_START = """CASE
  WHEN interval_val IN ('1m', '2m', '5m', '15m', '30m', '60m', '90m', '1h', '1d', '5d')
    THEN time_bucket(CAST(interval_val AS INTERVAL), ts, TIMESTAMP '1970-01-01')
  WHEN interval_val = '1wk' THEN date_trunc('week', ts)
  WHEN interval_val = '1mo' THEN date_trunc('month', ts)
  WHEN interval_val = '3mo' THEN date_trunc('quarter', ts) END"""

OHLCV_AGGREGATES = """
  first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
  last(price ORDER BY ts, tick_id) AS close, CAST(sum(coalesce(volume, 0)) AS BIGINT) AS volume"""

_FACT_CTES = """
facts AS (
  SELECT * FROM symbol_facts WHERE kind <> 'rating'
  QUALIFY row_number() OVER (
    PARTITION BY symbol, kind, fact_date, if(kind = 'dividend', NULL, line_item)
    ORDER BY fact_id DESC) = 1
),
lines AS (SELECT * FROM facts WHERE kind IN ('income', 'balance', 'cashflow'))"""

PARSED_QUOTES = f"""
WITH {RESPONSE_CTES}
SELECT * EXCLUDE (fetched_at, answer, regular_market_price) FROM parsed_quotes
"""

RESPONSE_OUTCOMES = f"""
WITH {RESPONSE_CTES}
SELECT kind,
       CASE WHEN body IS NULL THEN 'missing' WHEN document IS NULL THEN 'malformed'
            WHEN answer IS NULL THEN 'error' ELSE 'ok' END AS outcome,
       document ->> '$.error' AS error, count(*) AS response_count,
       count(DISTINCT subject) AS subject_count, max(fetched_at) AS last_seen
FROM responses GROUP BY ALL
"""

REQUESTED_QUOTES = f"""
WITH {RESPONSE_CTES}
SELECT request_id, subject, fetched_at, regular_market_price, answer AS info,
       if(symbol IS NULL, 'No data found for symbol: ' || subject, NULL) AS error
FROM lookup_requests LEFT JOIN quotes ON symbol = subject AND regular_market_price IS NOT NULL
WHERE tool = 'get_stock_info'
"""

REQUESTED_HISTORIES = f"""
WITH {_TRADES_CTE},
requests AS (SELECT * FROM lookup_requests WHERE tool = 'get_stock_history'),
bars AS (
  SELECT request_id, {_BAR_START} AS bar_start, {OHLCV_AGGREGATES}
  FROM requests JOIN trades ON symbol = subject
  WHERE CASE
    WHEN period IN ('1d', '5d', '1mo', '3mo', '6mo', '1y', '2y', '5y', '10y')
      THEN ts > as_of - CAST(replace(period, 'mo', 'month') AS INTERVAL)
    WHEN period = 'ytd' THEN year(ts) = year(as_of)
    ELSE period = 'max' END
  GROUP BY request_id, bar_start HAVING bar_start IS NOT NULL
)
SELECT request_id, subject, bar_start, open, high, low, close, volume,
       if(bar_start IS NULL, 'No historical data found for symbol: ' || subject, NULL) AS error
FROM requests LEFT JOIN bars USING (request_id)
"""

REQUESTED_STATEMENTS = f"""
WITH {_FACT_CTES},
named AS (SELECT * FROM lines WHERE line_item IS NOT NULL),
grids AS (
  SELECT * FROM (SELECT DISTINCT symbol, kind, fact_date FROM named)
  JOIN (SELECT DISTINCT symbol, kind, line_item FROM named) USING (symbol, kind)
  LEFT JOIN named USING (symbol, kind, fact_date, line_item)
)
SELECT request_id, subject, statement_type, fact_date AS period_end, line_item, amount,
       CASE WHEN symbol IS NOT NULL THEN NULL
            WHEN statement_type IN ('income', 'balance', 'cashflow')
              THEN 'No financial data found for symbol: ' || subject
            ELSE 'Invalid statement_type: ' || coalesce(statement_type, 'None')
              || '. Use ''income'', ''balance'', or ''cashflow''' END AS error
FROM lookup_requests LEFT JOIN grids ON symbol = subject AND kind = statement_type
WHERE tool = 'get_financials'
"""

REQUESTED_RATINGS = """
SELECT DISTINCT request_id, subject, fact_id, fact_date AS rating_date, firm, rating,
       if(fact_id IS NULL, 'No recommendations found for symbol: ' || subject, NULL) AS error
FROM lookup_requests LEFT JOIN symbol_facts ON symbol = subject AND kind = 'rating'
WHERE tool = 'get_recommendations'
"""

REQUESTED_DIVIDENDS = f"""
WITH {_FACT_CTES}
SELECT request_id, subject, fact_date AS payment_date, amount AS dividend,
       if(amount IS NULL, 'No dividend data found for symbol: ' || subject, NULL) AS error
FROM lookup_requests
LEFT JOIN facts ON symbol = subject AND kind = 'dividend' AND amount IS NOT NULL
WHERE tool = 'get_dividends'
"""

BARS_AT_ALL_INTERVALS = f"""
WITH {_TRADES_CTE}
SELECT symbol, interval_val, {_BAR_START} AS bar_start, {OHLCV_AGGREGATES}, count(*) AS tick_count
FROM (
  SELECT *, unnest(string_split('1m 2m 5m 15m 30m 60m 90m 1h 1d 5d 1wk 1mo 3mo', ' ')) interval_val
  FROM trades
)
GROUP BY symbol, interval_val, bar_start
"""

CLOSES_WITH_DIVIDENDS = f"""
WITH {_TRADES_CTE}, {_FACT_CTES},
closes AS (
  SELECT symbol, CAST(ts AS DATE) AS trade_date, last(price ORDER BY ts, tick_id) AS close
  FROM trades GROUP BY ALL
),
payments AS (
  SELECT p.symbol, fact_date, amount, if(close > amount, 1 - amount / close, 1) AS factor
  FROM (SELECT * FROM facts WHERE kind = 'dividend' AND amount > 0) p
  ASOF LEFT JOIN closes c ON p.symbol = c.symbol AND fact_date > trade_date
),
combined AS (
  SELECT symbol, trade_date, close,
         sum(if(fact_date BETWEEN trade_date - 364 AND trade_date, amount, 0)) AS paid,
         product(if(fact_date > trade_date, factor, 1)) AS scale
  FROM closes LEFT JOIN payments USING (symbol) GROUP BY symbol, trade_date, close
)
SELECT symbol, trade_date, close, paid AS trailing_dividends,
       if(close > 0, paid / close, NULL) AS trailing_yield, close * scale AS adjusted_close
FROM combined
"""

KEY_METRICS = f"""
WITH {_FACT_CTES},
years AS (
  SELECT symbol, fact_date AS period_end,
         max(amount) FILTER (kind = 'income' AND line_item = 'Total Revenue') AS total_revenue,
         max(amount) FILTER (kind = 'income' AND line_item = 'Net Income') AS net_income,
         max(amount) FILTER (kind = 'balance' AND line_item = 'Total Assets') AS total_assets,
         max(amount) FILTER (kind = 'balance' AND line_item = 'Total Debt') AS total_debt,
         max(amount) FILTER (kind = 'cashflow' AND line_item = 'Free Cash Flow') AS free_cash_flow
  FROM lines GROUP BY symbol, fact_date
)
SELECT *, net_income / nullif(total_revenue, 0) AS net_margin,
       total_revenue / nullif(lag(total_revenue) OVER (PARTITION BY symbol ORDER BY period_end), 0)
         - 1 AS revenue_growth
FROM years
"""

STOCK_SCREEN = f"""
WITH {RESPONSE_CTES}, {_TRADES_CTE},
changes AS (
  SELECT symbol,
         last(price ORDER BY ts, tick_id) / nullif(first(price ORDER BY ts, tick_id), 0) - 1
           AS change_1y
  FROM trades WHERE ts > as_of - INTERVAL 1 YEAR GROUP BY symbol
),
opinions AS (
  SELECT symbol, lower(trim(last(rating ORDER BY fact_date, fact_id))) AS opinion
  FROM symbol_facts WHERE kind = 'rating' AND firm IS NOT NULL GROUP BY symbol, firm
),
ranked AS (
  SELECT symbol, sector, market_cap, pe_ratio,
         CAST(row_number() OVER (PARTITION BY sector ORDER BY market_cap DESC NULLS LAST, symbol)
           AS INT) AS sector_rank
  FROM quotes WHERE regular_market_price IS NOT NULL
)
SELECT ranked.*, change_1y,
       count(*) FILTER (opinion IN ('buy', 'strong_buy')) AS buy_count,
       count(*) FILTER (opinion = 'hold') AS hold_count,
       count(*) FILTER (opinion IN ('sell', 'strong_sell')) AS sell_count
FROM ranked LEFT JOIN changes USING (symbol) LEFT JOIN opinions USING (symbol)
GROUP BY ALL
"""
