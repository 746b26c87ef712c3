"""Reference SQL of portfolio returns and of the dividend backtest."""

from tidemark.plans.investing_sql import DIVIDEND_HOLDING_RETURNS_SQL

DIVIDEND_CAPTURE_BACKTEST_SQL = f"""
WITH returns AS (
  SELECT *, CASE WHEN isfinite(ticker_return - index_return) THEN ticker_return - index_return END AS excess
  FROM ({DIVIDEND_HOLDING_RETURNS_SQL})
), past AS (
  SELECT d.ticker, d.freq_type, d.ex_div_date, d.buy_days, d.sell_days, d.ticker_return, d.index_return, d.excess,
         count(p.excess) AS past_events, avg(p.excess) AS past_excess
  FROM returns d JOIN returns p ON p.ticker = d.ticker AND p.buy_days = d.buy_days AND p.sell_days = d.sell_days
    AND date_diff('day', p.ex_div_date, d.ex_div_date) > 84
  GROUP BY ALL
)
SELECT ticker, freq_type, ex_div_date, buy_days, sell_days, past_events, past_excess, ticker_return, index_return, excess
FROM past WHERE past_events >= 1
QUALIFY row_number() OVER (PARTITION BY ticker, freq_type, ex_div_date
                           ORDER BY round(past_excess, 9) DESC, sell_days - buy_days, buy_days DESC) = 1
"""

PORTFOLIO_TOTAL_RETURN_SQL = """
WITH usable AS (
  SELECT company_id, date, (open + high + low + close) / 4 AS price FROM daily_prices
  WHERE (open + high + low + close) / 4 > 0 AND isfinite(open + high + low + close)
), held AS (
  SELECT company_id, ticker, min(date) AS buy_date, max(date) AS sell_date,
         arg_min(price, date) AS buy_price, arg_max(price, date) AS sell_price
  FROM usable JOIN companies USING (company_id) WHERE NOT is_index GROUP BY ALL
), bench AS (SELECT * FROM usable WHERE company_id = (SELECT min(company_id) FROM companies WHERE is_index)
), paid AS (
  SELECT h.*, (SELECT coalesce(sum(adj_amount), 0) FROM dividends d WHERE d.company_id = h.company_id
               AND h.buy_date < d.ex_div_date AND d.ex_div_date <= h.sell_date) AS dividends
  FROM held h
), result AS (
  SELECT p.company_id, ticker, buy_date, sell_date, buy_price, sell_price, dividends,
         (sell_price + dividends - buy_price) / buy_price AS total_return, (s.price - b.price) / b.price AS index_return
  FROM paid p LEFT JOIN bench b ON b.date = buy_date LEFT JOIN bench s ON s.date = sell_date
)
SELECT * FROM result
UNION ALL SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, avg(total_return), avg(index_return) FROM result
"""
