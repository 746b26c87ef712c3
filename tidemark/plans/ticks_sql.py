"""Reference SQL (DuckDB dialect) for the tick queries, used by the tests.

Each statement reads the stored tables as views named after them and states
the result independently of the Spark plans: parsing by plain string
functions, the as-of lookup as a join with a ranking instead of a merged
stream, and the moving average as an interval window.
"""

PARSED_TICKS_CTE = r"""
src AS (
  SELECT path, line,
    CASE regexp_extract(path, '/(csv|json)/', 1)
      WHEN 'json' THEN true WHEN 'csv' THEN false
      ELSE starts_with(ltrim(line), '{') END AS is_json
  FROM tick_lines
),
csv_f AS (
  SELECT path, line, list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS f
  FROM src WHERE NOT is_json
),
csv_r AS (
  SELECT path, line, len(f) AS n, f[3] AS tag,
    f[1] AS s_dt, f[2] AS s_arr, f[4] AS sym, f[5] AS s_etm, f[6] AS s_seq, f[7] AS exch,
    f[8] AS s8, f[9] AS s9, f[10] AS s10, f[11] AS s11,
    trim(line, ' ') = '' AS blank
  FROM csv_f
),
csv_t AS (
  SELECT path, line, tag, blank,
    (n < 3) OR (tag = 'T' AND n < 9) OR (tag = 'Q' AND n < 11) AS short,
    false AS broken,
    s_dt, s_arr, sym, s_etm, exch,
    CASE WHEN regexp_full_match(s_seq, '[+-]?[0-9]+') THEN try_cast(s_seq AS INTEGER) END AS seq,
    CASE WHEN tag = 'T' THEN try_cast(s8 AS DECIMAL(30,15)) END AS trade_pr,
    CASE WHEN tag = 'T' AND regexp_full_match(s9, '[+-]?[0-9]+') THEN try_cast(s9 AS INTEGER) END AS trade_size,
    CASE WHEN tag = 'Q' THEN try_cast(s8 AS DECIMAL(30,15)) END AS bid_pr,
    CASE WHEN tag = 'Q' AND regexp_full_match(s9, '[+-]?[0-9]+') THEN try_cast(s9 AS INTEGER) END AS bid_size,
    CASE WHEN tag = 'Q' THEN try_cast(s10 AS DECIMAL(30,15)) END AS ask_pr,
    CASE WHEN tag = 'Q' AND regexp_full_match(s11, '[+-]?[0-9]+') THEN try_cast(s11 AS INTEGER) END AS ask_size
  FROM csv_r
),
json_v AS (
  SELECT path, line, json_valid(line) AS valid,
    CASE WHEN json_valid(line) THEN line ELSE '{}' END AS j
  FROM src WHERE is_json
),
json_t AS (
  SELECT path, line,
    j->>'$.event_type' AS tag,
    trim(line, ' ') = '' AS blank,
    false AS short,
    NOT valid AS broken,
    j->>'$.trade_dt' AS s_dt,
    j->>'$.file_tm' AS s_arr,
    j->>'$.symbol' AS sym,
    j->>'$.event_tm' AS s_etm,
    j->>'$.exchange' AS exch,
    CASE WHEN json_type(j, '$.event_seq_nb') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(j->>'$.event_seq_nb' AS INTEGER) END AS seq,
    CASE WHEN j->>'$.event_type' = 'T' THEN try_cast(j->>'$.price' AS DECIMAL(30,15)) END AS trade_pr,
    CASE WHEN j->>'$.event_type' = 'T' AND json_type(j, '$.size') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(j->>'$.size' AS INTEGER) END AS trade_size,
    CASE WHEN j->>'$.event_type' = 'Q' THEN try_cast(j->>'$.bid_pr' AS DECIMAL(30,15)) END AS bid_pr,
    CASE WHEN j->>'$.event_type' = 'Q' AND json_type(j, '$.bid_size') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(j->>'$.bid_size' AS INTEGER) END AS bid_size,
    CASE WHEN j->>'$.event_type' = 'Q' THEN try_cast(j->>'$.ask_pr' AS DECIMAL(30,15)) END AS ask_pr,
    CASE WHEN j->>'$.event_type' = 'Q' AND json_type(j, '$.ask_size') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(j->>'$.ask_size' AS INTEGER) END AS ask_size
  FROM json_v
),
both_t AS (
  SELECT * FROM csv_t UNION ALL SELECT * FROM json_t
),
typed AS (
  SELECT path, line, tag, blank, short, broken, seq, trade_pr, trade_size, bid_pr, bid_size, ask_pr, ask_size,
    CASE WHEN regexp_full_match(s_dt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(s_dt AS DATE) END AS trade_dt,
    CASE WHEN regexp_full_match(s_arr, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.[0-9]{1,6}')
         THEN try_cast(s_arr AS TIMESTAMP) END AS arrival_tm,
    CASE WHEN regexp_full_match(s_etm, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.[0-9]{1,6}')
         THEN try_cast(s_etm AS TIMESTAMP) END AS event_tm,
    nullif(sym, '') AS symbol, nullif(exch, '') AS exchange
  FROM both_t
),
judged AS (
  SELECT *, error IS NULL AS ok FROM (
    SELECT *,
      CASE
        WHEN blank THEN 'blank line'
        WHEN broken THEN 'broken json'
        WHEN short THEN 'too few fields'
        WHEN tag IS NULL OR tag NOT IN ('T', 'Q') THEN 'unknown record type'
        WHEN trade_dt IS NULL THEN 'bad trade_dt'
        WHEN arrival_tm IS NULL THEN 'bad arrival_tm'
        WHEN symbol IS NULL THEN 'missing symbol'
        WHEN event_tm IS NULL THEN 'bad event_tm'
        WHEN seq IS NULL THEN 'bad event_seq_nb'
        WHEN exchange IS NULL THEN 'missing exchange'
        WHEN tag = 'T' AND trade_pr IS NULL THEN 'bad trade_pr'
        WHEN tag = 'T' AND trade_size IS NULL THEN 'bad trade_size'
        WHEN tag = 'Q' AND bid_pr IS NULL THEN 'bad bid_pr'
        WHEN tag = 'Q' AND bid_size IS NULL THEN 'bad bid_size'
        WHEN tag = 'Q' AND ask_pr IS NULL THEN 'bad ask_pr'
        WHEN tag = 'Q' AND ask_size IS NULL THEN 'bad ask_size'
      END AS error
    FROM typed)
),
parsed AS (
  SELECT path,
    CASE WHEN ok THEN trade_dt END AS trade_dt,
    CASE WHEN ok THEN tag ELSE 'B' END AS rec_type,
    CASE WHEN ok THEN symbol END AS symbol,
    CASE WHEN ok THEN exchange END AS exchange,
    CASE WHEN ok THEN event_tm END AS event_tm,
    CASE WHEN ok THEN seq END AS event_seq_nb,
    CASE WHEN ok THEN arrival_tm END AS arrival_tm,
    CASE WHEN ok THEN trade_pr END AS trade_pr,
    CASE WHEN ok THEN trade_size END AS trade_size,
    CASE WHEN ok THEN bid_pr END AS bid_pr,
    CASE WHEN ok THEN bid_size END AS bid_size,
    CASE WHEN ok THEN ask_pr END AS ask_pr,
    CASE WHEN ok THEN ask_size END AS ask_size,
    CASE WHEN NOT ok THEN line END AS raw_line,
    error, ok
  FROM judged
),
corrected AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb, arrival_tm,
      trade_pr, trade_size, bid_pr, bid_size, ask_pr, ask_size,
      row_number() OVER (PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb
                         ORDER BY arrival_tm DESC, trade_pr DESC NULLS LAST,
                                  bid_pr DESC NULLS LAST, ask_pr DESC NULLS LAST) AS rn
    FROM parsed WHERE rec_type IN ('T', 'Q'))
  WHERE rn = 1
),
trades AS (SELECT * FROM corrected WHERE rec_type = 'T'),
quotes AS (SELECT * FROM corrected WHERE rec_type = 'Q'),
ma AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr,
    avg(trade_pr) OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm
                        RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND CURRENT ROW) AS mov_avg_pr
  FROM trades
),
closes AS (
  SELECT trade_dt + INTERVAL 1 DAY AS trade_dt, symbol, exchange, trade_pr AS close_pr FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_dt, symbol, exchange
                                 ORDER BY event_tm DESC, event_seq_nb DESC) AS rn
    FROM trades) WHERE rn = 1
)
"""

TICK_INGEST_SQL = "WITH " + PARSED_TICKS_CTE + """
SELECT trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr,
  trade_size, bid_pr, bid_size, ask_pr, ask_size, raw_line, error
FROM parsed
"""

TICK_LINE_COUNTS_SQL = "WITH " + PARSED_TICKS_CTE + """
SELECT path, count(*) AS lines,
  count(*) FILTER (WHERE rec_type = 'T') AS trades,
  count(*) FILTER (WHERE rec_type = 'Q') AS quotes,
  count(*) FILTER (WHERE rec_type = 'B') AS bad
FROM parsed GROUP BY path
"""

TICK_EOD_CORRECTIONS_SQL = "WITH " + PARSED_TICKS_CTE + """
SELECT * FROM corrected
"""

TRADE_MOVING_AVG_SQL = "WITH " + PARSED_TICKS_CTE + """
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr, mov_avg_pr FROM ma
"""

PRIOR_CLOSE_SQL = "WITH " + PARSED_TICKS_CTE + """
SELECT CAST(trade_dt AS DATE) AS trade_dt, symbol, exchange, close_pr FROM closes
"""

QUOTE_REPORT_SQL = "WITH " + PARSED_TICKS_CTE + """,
ranked AS (
  SELECT q.trade_dt, q.symbol, q.event_tm, q.event_seq_nb, q.exchange,
    q.bid_pr, q.bid_size, q.ask_pr, q.ask_size,
    m.trade_pr AS last_trade_pr, m.mov_avg_pr AS last_mov_avg_pr,
    row_number() OVER (PARTITION BY q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb
                       ORDER BY m.event_tm DESC NULLS LAST, m.event_seq_nb DESC NULLS LAST,
                                m.exchange DESC NULLS LAST) AS rn
  FROM quotes q LEFT JOIN ma m
    ON m.trade_dt = q.trade_dt AND m.symbol = q.symbol AND m.event_tm <= q.event_tm
)
SELECT r.trade_dt, r.symbol, r.event_tm, r.event_seq_nb, r.exchange, r.bid_pr, r.bid_size,
  r.ask_pr, r.ask_size, r.last_trade_pr, r.last_mov_avg_pr,
  r.bid_pr - c.close_pr AS bid_pr_mv, r.ask_pr - c.close_pr AS ask_pr_mv
FROM ranked r LEFT JOIN closes c
  ON CAST(c.trade_dt AS DATE) = r.trade_dt AND c.symbol = r.symbol AND c.exchange = r.exchange
WHERE r.rn = 1
"""

DAILY_BAR_SUMMARY_SQL = "WITH " + PARSED_TICKS_CTE + """
SELECT trade_dt, symbol, min(trade_pr) AS low, max(trade_pr) AS high,
  sum(trade_size)::BIGINT AS volume
FROM trades GROUP BY trade_dt, symbol
"""

PRIOR_CLOSE_TRADING_DAY_SQL = "WITH " + PARSED_TICKS_CTE + """,
days AS (
  SELECT trade_dt, lead(trade_dt) OVER (ORDER BY trade_dt) AS next_dt
  FROM (SELECT DISTINCT trade_dt FROM trades)
),
last_trade AS (
  SELECT trade_dt, symbol, exchange, trade_pr AS close_pr FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_dt, symbol, exchange
                                 ORDER BY event_tm DESC, event_seq_nb DESC) AS rn
    FROM trades) WHERE rn = 1
)
SELECT d.next_dt AS trade_dt, l.symbol, l.exchange, l.close_pr
FROM last_trade l JOIN days d ON d.trade_dt = l.trade_dt
WHERE d.next_dt IS NOT NULL
"""
