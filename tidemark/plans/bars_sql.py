"""Reference SQL (DuckDB dialect) for the price-bar statistics."""

HIGH_VOLUME_RATIO_SQL = """
SELECT company_id, date, CASE WHEN volume <> 0 THEN high / volume END AS hv_ratio
FROM daily_prices
"""

PEAK_HIGH_DAY_SQL = """
SELECT company_id, min(date) FILTER (WHERE high = m) AS peak_date, max(m) AS peak_high FROM (
  SELECT company_id, date, high, max(high) OVER (PARTITION BY company_id) AS m
  FROM daily_prices WHERE high IS NOT NULL)
GROUP BY company_id
"""

CLOSE_VOLUME_STATS_SQL = """
SELECT company_id, avg(close) AS mean_close, min(volume) AS min_volume, max(volume) AS max_volume
FROM daily_prices GROUP BY company_id
"""

DAYS_CLOSE_BELOW_SQL = """
SELECT company_id, count(*) FILTER (WHERE date IS NOT NULL AND close < 60) AS days_below
FROM daily_prices GROUP BY company_id
"""

PCT_DAYS_HIGH_ABOVE_SQL = """
SELECT company_id,
  CASE WHEN count(date) > 0 THEN 100.0 * count(*) FILTER (WHERE high > 80) / count(date) END AS pct_above
FROM daily_prices GROUP BY company_id
"""

HIGH_VOLUME_CORR_SQL = """
WITH ids AS (SELECT DISTINCT company_id FROM daily_prices),
c AS (
  SELECT company_id,
    CASE WHEN count(*) >= 2 AND stddev_samp(high) > 0 AND stddev_samp(volume::DOUBLE) > 0
         THEN corr(high, volume::DOUBLE) END AS corr_high_volume
  FROM daily_prices WHERE high IS NOT NULL AND volume IS NOT NULL GROUP BY company_id
)
SELECT ids.company_id, c.corr_high_volume FROM ids LEFT JOIN c ON c.company_id = ids.company_id
"""

MAX_HIGH_BY_YEAR_SQL = """
SELECT company_id, CAST(year(date) AS INTEGER) AS year, max(high) AS max_high
FROM daily_prices GROUP BY ALL
"""

AVG_CLOSE_BY_MONTH_SQL = """
SELECT company_id, CAST(month(date) AS INTEGER) AS month, avg(close) AS avg_close
FROM daily_prices GROUP BY ALL
"""

DAILY_PRICE_DESCRIBE_SQL = """
WITH long AS (
  SELECT company_id, 'open' AS column_name, open AS v FROM daily_prices
  UNION ALL SELECT company_id, 'high', high FROM daily_prices
  UNION ALL SELECT company_id, 'low', low FROM daily_prices
  UNION ALL SELECT company_id, 'close', close FROM daily_prices
  UNION ALL SELECT company_id, 'volume', CAST(volume AS DOUBLE) FROM daily_prices
)
SELECT company_id, column_name, count(v) AS n, avg(v) AS mean,
  CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min, max(v) AS max
FROM long GROUP BY company_id, column_name
"""
