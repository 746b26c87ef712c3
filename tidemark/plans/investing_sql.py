"""Reference SQL (DuckDB dialect) for the investing queries, used by the tests.

The statements use the same default parameters as the jobs in
``tidemark.plans.investing``: run time 2025-01-08 00:00, no lookback for
the work lists, event width 42 days.
"""

AS_OF = "TIMESTAMP '2025-01-08 00:00:00'"

PANEL_CTE = """
payers AS (SELECT company_id, ticker FROM companies WHERE has_dividend),
ev AS (
  SELECT p.company_id, p.ticker, d.freq_type, d.ex_div_date, d.adj_amount
  FROM payers p JOIN dividends d ON d.company_id = p.company_id
),
px AS (
  SELECT company_id, date AS price_date, (open + high + low + close) / 4.0 AS avg_price
  FROM daily_prices
),
bench AS (
  SELECT date AS price_date, (open + high + low + close) / 4.0 AS index_avg_price
  FROM daily_prices WHERE company_id IN (SELECT company_id FROM companies WHERE is_index)
),
joined AS (
  SELECT e.ticker, e.freq_type, e.ex_div_date, e.adj_amount, x.price_date, x.avg_price
  FROM ev e LEFT JOIN px x
    ON x.company_id = e.company_id
   AND x.price_date BETWEEN e.ex_div_date - INTERVAL 42 DAY AND e.ex_div_date + INTERVAL 42 DAY
  UNION ALL
  SELECT p.ticker, NULL, NULL, NULL, NULL, NULL FROM payers p
  WHERE NOT EXISTS (SELECT 1 FROM dividends d WHERE d.company_id = p.company_id)
),
panel AS (
  SELECT j.ticker, j.freq_type, j.ex_div_date, j.adj_amount, j.price_date,
    CAST(datediff('day', CAST(j.ex_div_date AS DATE), CAST(j.price_date AS DATE)) AS INTEGER) AS ex_div_days,
    j.avg_price, b.index_avg_price
  FROM joined j LEFT JOIN bench b ON b.price_date = j.price_date
),
pairs AS (
  SELECT b.ticker, b.freq_type, b.ex_div_date, b.ex_div_days AS buy_days, a.ex_div_days AS sell_days,
    b.avg_price AS buy_price, a.avg_price AS sell_price, a.adj_amount AS dividend,
    b.index_avg_price AS buy_index_price, a.index_avg_price AS sell_index_price,
    CASE WHEN b.avg_price <> 0 THEN (a.avg_price + a.adj_amount - b.avg_price) / b.avg_price END AS ticker_return,
    CASE WHEN b.index_avg_price <> 0 THEN (a.index_avg_price - b.index_avg_price) / b.index_avg_price END AS index_return
  FROM panel b JOIN panel a
    ON a.ticker = b.ticker AND a.ex_div_date = b.ex_div_date AND a.freq_type = b.freq_type
  WHERE b.ex_div_days BETWEEN -42 AND -1 AND a.ex_div_days BETWEEN 0 AND 42
),
grid AS (
  SELECT ticker, buy_days, sell_days, sell_days - buy_days AS total_days_held,
    count(*) AS num_ex_div_dates, avg(ticker_return - index_return) AS return_vs_index
  FROM pairs GROUP BY ticker, buy_days, sell_days
)
"""

DIVIDEND_EVENT_PANEL_SQL = "WITH " + PANEL_CTE + "SELECT * FROM panel"

DIVIDEND_HOLDING_RETURNS_SQL = "WITH " + PANEL_CTE + "SELECT * FROM pairs"

EXCESS_BY_TICKER_DAYS_SQL = "WITH " + PANEL_CTE + "SELECT * FROM grid"

EXCESS_BY_DAYS_SQL = "WITH " + PANEL_CTE + """
SELECT '_ALL_DAYS' AS ticker, buy_days, sell_days, sell_days - buy_days AS total_days_held,
  count(*) AS num_ex_div_dates, avg(ticker_return - index_return) AS return_vs_index
FROM pairs GROUP BY buy_days, sell_days
"""

EXCESS_BY_WEEKS_SQL = "WITH " + PANEL_CTE + """,
weeks AS (
  SELECT CAST(floor(buy_days / 7) AS BIGINT) AS buy_weeks,
    CAST(floor(sell_days / 7) AS BIGINT) AS sell_weeks, ticker_return, index_return
  FROM pairs
)
SELECT '_ALL_WEEKS' AS ticker, buy_weeks, sell_weeks, sell_weeks - buy_weeks AS total_weeks_held,
  count(*) AS num_ex_div_dates, avg(ticker_return - index_return) AS return_vs_index
FROM weeks GROUP BY buy_weeks, sell_weeks
"""

BEST_HOLDING_WINDOW_SQL = "WITH " + PANEL_CTE + """
SELECT ticker, buy_days, sell_days, total_days_held, num_ex_div_dates, return_vs_index FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY return_vs_index DESC,
                               total_days_held ASC, buy_days DESC) AS rn
  FROM grid WHERE num_ex_div_dates >= 1 AND return_vs_index IS NOT NULL)
WHERE rn = 1
"""

PRICE_COVERAGE_SQL = """
SELECT c.company_id, c.ticker, c.name, c.is_index, min(p.date) AS first_date,
  max(p.date) AS last_date, count(p.company_id) AS price_days
FROM companies c LEFT JOIN daily_prices p ON p.company_id = c.company_id
GROUP BY c.company_id, c.ticker, c.name, c.is_index
"""

INDEX_MEMBERS_STAGED_SQL = """
SELECT fetched_at, row_no, nullif(cells[1], '') AS symbol, nullif(cells[2], '') AS security,
  nullif(cells[3], '') AS sec_filings, nullif(cells[4], '') AS sector,
  nullif(cells[5], '') AS sub_industry, nullif(cells[6], '') AS headquarters,
  nullif(cells[7], '') AS date_first_added,
  CASE WHEN regexp_full_match(cells[8], '[0-9]+') THEN try_cast(cells[8] AS BIGINT) END AS cik,
  nullif(cells[9], '') AS founded
FROM index_page_rows WHERE table_no = 0 AND NOT is_header
"""

INDEX_CHANGES_STAGED_SQL = """
SELECT fetched_at, row_no, CAST(try_strptime(cells[1], '%B %d, %Y') AS DATE) AS change_date,
  nullif(cells[2], '') AS added_ticker, nullif(cells[3], '') AS added_security,
  nullif(cells[4], '') AS removed_ticker, nullif(cells[5], '') AS removed_security,
  nullif(cells[6], '') AS reason
FROM index_page_rows WHERE table_no = 1 AND NOT is_header
"""

COMPANY_REFRESH_CTE = f"""
body AS (SELECT * FROM index_page_rows WHERE NOT is_header),
mem AS (
  SELECT * FROM (
    SELECT cells[1] AS ticker, cells,
      row_number() OVER (PARTITION BY cells[1] ORDER BY row_no DESC, fetched_at DESC) AS rn
    FROM body WHERE table_no = 0 AND cells[1] IS NOT NULL)
  WHERE rn = 1
),
memv AS (
  SELECT ticker, cells[2] AS name, cells[4] AS sector, cells[5] AS industry,
    CASE WHEN regexp_full_match(split_part(split_part(cells[9], ' ', 1), '/', 1), '[+-]?[0-9]+')
         THEN try_cast(split_part(split_part(cells[9], ' ', 1), '/', 1) AS INTEGER) END AS founded,
    CASE WHEN regexp_full_match(split_part(cells[7], ' (', 1), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
         THEN CAST(try_cast(split_part(cells[7], ' (', 1) AS DATE) AS TIMESTAMP) END AS index_add_date
  FROM mem
),
stored AS (
  SELECT c.company_id,
    CASE WHEN m.ticker IS NOT NULL THEN m.name ELSE c.name END AS name,
    c.description, c.ticker,
    CASE WHEN m.ticker IS NOT NULL THEN m.sector ELSE c.sector END AS sector,
    CASE WHEN m.ticker IS NOT NULL THEN m.industry ELSE c.industry END AS industry,
    CASE WHEN m.ticker IS NOT NULL THEN m.founded ELSE c.founded END AS founded,
    CASE WHEN m.ticker IS NOT NULL THEN m.index_add_date ELSE c.index_add_date END AS index_add_date,
    c.index_remove_date,
    CASE WHEN m.ticker IS NOT NULL THEN false ELSE c.is_index END AS is_index,
    c.has_dividend,
    CASE WHEN m.ticker IS NOT NULL THEN {AS_OF} ELSE c.updated_at END AS updated_at
  FROM companies c LEFT JOIN memv m ON m.ticker = c.ticker
),
rem AS (
  SELECT * FROM (
    SELECT cells[4] AS ticker, cells[5] AS name,
      row_number() OVER (PARTITION BY cells[4] ORDER BY row_no DESC, fetched_at DESC) AS rn
    FROM body WHERE table_no = 1 AND cells[5] <> '' AND cells[4] IS NOT NULL)
  WHERE rn = 1
),
fresh AS (
  SELECT ticker, name, sector, industry, founded, index_add_date FROM memv m
  WHERE NOT EXISTS (SELECT 1 FROM companies c WHERE c.ticker = m.ticker)
  UNION ALL
  SELECT ticker, name, NULL, NULL, NULL, NULL FROM rem r
  WHERE NOT EXISTS (SELECT 1 FROM companies c WHERE c.ticker = r.ticker)
    AND NOT EXISTS (SELECT 1 FROM mem m WHERE m.ticker = r.ticker)
),
refreshed AS (
  SELECT * FROM stored
  UNION ALL
  SELECT (SELECT coalesce(max(company_id), 0) FROM companies) + row_number() OVER (ORDER BY ticker),
    name, NULL, ticker, sector, industry, founded, index_add_date, NULL, false, NULL, {AS_OF}
  FROM fresh
)
"""

COMPANY_REFRESH_SQL = "WITH " + COMPANY_REFRESH_CTE + "SELECT * FROM refreshed"

COMPANY_DELETE_BY_TICKER_SQL = """
SELECT * FROM companies
WHERE ticker IS NULL OR ticker NOT IN ('AAAB', 'AAAC', 'NOPE')
"""

STALE_PRICE_TICKERS_SQL = f"""
SELECT DISTINCT replace(ticker, '.', '-') AS ticker FROM companies c
WHERE ticker IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM daily_prices p
  WHERE p.company_id = c.company_id AND p.date > {AS_OF})
ORDER BY 1 LIMIT 1000
"""

STALE_DIVIDEND_TICKERS_SQL = f"""
SELECT DISTINCT replace(ticker, '.', '-') AS ticker FROM companies c
WHERE has_dividend AND ticker IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM dividends d
  WHERE d.company_id = c.company_id AND d.ex_div_date > {AS_OF})
ORDER BY 1 LIMIT 1000
"""

PRICE_REFRESH_SQL = f"""
WITH ids AS (
  SELECT company_id, replace(ticker, '.', '-') AS ticker FROM companies WHERE ticker IS NOT NULL
),
st AS (
  SELECT * FROM (
    SELECT i.company_id, b.date, b.open, b.high, b.low, b.close, b.volume,
      row_number() OVER (PARTITION BY i.company_id, b.date
                         ORDER BY b.fetched_at DESC, b.close DESC NULLS LAST) AS rn
    FROM price_batches b JOIN ids i ON i.ticker = b.ticker)
  WHERE rn = 1
)
SELECT p.company_id, p.date,
  CASE WHEN s.company_id IS NOT NULL THEN s.open ELSE p.open END AS open,
  CASE WHEN s.company_id IS NOT NULL THEN s.high ELSE p.high END AS high,
  CASE WHEN s.company_id IS NOT NULL THEN s.low ELSE p.low END AS low,
  CASE WHEN s.company_id IS NOT NULL THEN s.close ELSE p.close END AS close,
  CASE WHEN s.company_id IS NOT NULL THEN s.volume ELSE p.volume END AS volume,
  CASE WHEN s.company_id IS NOT NULL THEN {AS_OF} ELSE p.updated_at END AS updated_at
FROM daily_prices p LEFT JOIN st s ON s.company_id = p.company_id AND s.date = p.date
UNION ALL
SELECT s.company_id, s.date, s.open, s.high, s.low, s.close, s.volume, {AS_OF}
FROM st s
WHERE NOT EXISTS (SELECT 1 FROM daily_prices p WHERE p.company_id = s.company_id AND p.date = s.date)
  AND s.date >= TIMESTAMP '1980-01-01' AND CAST(s.date AS DATE) < CAST({AS_OF} AS DATE)
"""

DIVIDEND_PAYER_FLAGS_SQL = f"""
WITH payers AS (
  SELECT DISTINCT c.company_id FROM companies c
  JOIN price_batches b ON b.ticker = replace(c.ticker, '.', '-')
  WHERE b.dividends > 0
)
SELECT c.company_id, c.ticker,
  CASE WHEN p.company_id IS NOT NULL THEN true ELSE c.has_dividend END AS has_dividend,
  CASE WHEN p.company_id IS NOT NULL THEN {AS_OF} ELSE c.updated_at END AS updated_at
FROM companies c LEFT JOIN payers p ON p.company_id = c.company_id
"""

FLAT_DIVIDENDS_CTE = """
valid AS (
  SELECT ticker, fetched_at,
    from_json(payload, '{"data": [{"id": "VARCHAR", "type": "VARCHAR", "attributes": {"year": "BIGINT",
      "amount": "VARCHAR", "ex_date": "VARCHAR", "freq": "VARCHAR", "declare_date": "VARCHAR",
      "pay_date": "VARCHAR", "record_date": "VARCHAR", "date": "VARCHAR",
      "adjusted_amount": "DOUBLE", "split_adj_factor": "DOUBLE"}}]}') AS p
  FROM (SELECT ticker, fetched_at, CASE WHEN json_valid(payload) THEN payload ELSE 'null' END AS payload
        FROM dividend_payloads WHERE json_valid(payload))
),
items AS (SELECT ticker, fetched_at, unnest(p.data) AS e FROM valid),
flat AS (
  SELECT ticker, fetched_at, e.id AS id, e.type AS type, e.attributes.year AS year,
    e.attributes.amount AS amount, e.attributes.ex_date AS ex_date, e.attributes.freq AS freq,
    e.attributes.declare_date AS declare_date, e.attributes.pay_date AS pay_date,
    e.attributes.record_date AS record_date, e.attributes.date AS date,
    e.attributes.adjusted_amount AS adjusted_amount,
    e.attributes.split_adj_factor AS split_adj_factor
  FROM items
)
"""

DIVIDEND_PAYLOAD_FLATTEN_SQL = "WITH " + FLAT_DIVIDENDS_CTE + "SELECT * FROM flat"


def _midnight(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_cast({col} AS DATE) AS TIMESTAMP) END")


DIVIDEND_REFRESH_SQL = "WITH " + FLAT_DIVIDENDS_CTE + f""",
ids AS (
  SELECT company_id, replace(ticker, '.', '-') AS ticker FROM companies WHERE ticker IS NOT NULL
),
recs AS (
  SELECT * FROM (
    SELECT i.company_id, {_midnight('f.ex_date')} AS ex_div_date, f.freq AS freq_type,
      {_midnight('f.declare_date')} AS declare_date, {_midnight('f.record_date')} AS record_date,
      {_midnight('f.pay_date')} AS pay_date, try_cast(f.amount AS DOUBLE) AS amount,
      f.adjusted_amount AS adj_amount, f.split_adj_factor,
      row_number() OVER (PARTITION BY i.company_id, {_midnight('f.ex_date')}, f.freq
                         ORDER BY f.fetched_at DESC, f.id DESC) AS rn
    FROM flat f JOIN ids i ON i.ticker = f.ticker
    WHERE {_midnight('f.ex_date')} IS NOT NULL)
  WHERE rn = 1
)
SELECT d.company_id, d.freq_type,
  CASE WHEN r.company_id IS NOT NULL THEN r.declare_date ELSE d.declare_date END AS declare_date,
  d.ex_div_date,
  CASE WHEN r.company_id IS NOT NULL THEN r.record_date ELSE d.record_date END AS record_date,
  CASE WHEN r.company_id IS NOT NULL THEN r.pay_date ELSE d.pay_date END AS pay_date,
  CASE WHEN r.company_id IS NOT NULL THEN r.amount ELSE d.amount END AS amount,
  CASE WHEN r.company_id IS NOT NULL THEN r.adj_amount ELSE d.adj_amount END AS adj_amount,
  CASE WHEN r.company_id IS NOT NULL THEN r.split_adj_factor ELSE d.split_adj_factor END AS split_adj_factor,
  CASE WHEN r.company_id IS NOT NULL THEN {AS_OF} ELSE d.updated_at END AS updated_at
FROM dividends d LEFT JOIN recs r
  ON r.company_id = d.company_id AND r.ex_div_date = d.ex_div_date AND r.freq_type = d.freq_type
UNION ALL
SELECT r.company_id, r.freq_type, r.declare_date, r.ex_div_date, r.record_date, r.pay_date,
  r.amount, r.adj_amount, r.split_adj_factor, {AS_OF}
FROM recs r
WHERE NOT EXISTS (SELECT 1 FROM dividends d WHERE d.company_id = r.company_id
                  AND d.ex_div_date = r.ex_div_date AND d.freq_type = r.freq_type)
"""


def _on(sql: str, **tables: str) -> str:
    """``sql`` with whole-word table names replaced, e.g. companies -> c_final."""
    import re

    for old, new in tables.items():
        sql = re.sub(rf"\b{old}\b", new, sql)
    return sql


# The whole refresh: each step's statement runs on the previous step's result.
INVESTING_FULL_REFRESH_SQL = f"""
WITH c_step1 AS (WITH {COMPANY_REFRESH_CTE} SELECT * FROM refreshed),
c_final AS (
  SELECT c.company_id, c.name, c.description, c.ticker, c.sector, c.industry, c.founded,
    c.index_add_date, c.index_remove_date, c.is_index,
    CASE WHEN p.company_id IS NOT NULL THEN true ELSE c.has_dividend END AS has_dividend,
    CASE WHEN p.company_id IS NOT NULL THEN {AS_OF} ELSE c.updated_at END AS updated_at
  FROM c_step1 c LEFT JOIN (
    SELECT DISTINCT s.company_id FROM c_step1 s
    JOIN price_batches b ON b.ticker = replace(s.ticker, '.', '-') WHERE b.dividends > 0) p
  ON p.company_id = c.company_id
),
p_final AS ({_on(PRICE_REFRESH_SQL, companies="c_step1")}),
d_final AS ({_on(DIVIDEND_REFRESH_SQL, companies="c_final")}),
{_on(PANEL_CTE, companies="c_final", dividends="d_final", daily_prices="p_final")}
SELECT * FROM grid
"""
