"""Reference SQL (DuckDB dialect) for the operational reports."""

_MASTERS = """
masters AS (
  SELECT vin, make, year FROM (
    SELECT vin, make, year, row_number() OVER (PARTITION BY vin
                                              ORDER BY incident_date DESC, incident_id DESC) AS rn
    FROM incidents WHERE incident_type = 'I')
  WHERE rn = 1
)
"""

ACCIDENTS_BY_MAKE_YEAR_SQL = "WITH " + _MASTERS + """
SELECT m.make, m.year, count(*) AS accidents
FROM incidents a LEFT JOIN masters m ON m.vin = a.vin
WHERE a.incident_type = 'A'
GROUP BY m.make, m.year
"""

VEHICLES_BY_MAKE_YEAR_SQL = "WITH " + _MASTERS + """
SELECT m.make, m.year, count(*) AS vehicles
FROM (SELECT DISTINCT vin FROM incidents) v LEFT JOIN masters m ON m.vin = v.vin
GROUP BY m.make, m.year
"""

_FIRST_SALES = """
sales AS (
  SELECT ticket_id, trans_date, event_id, event_name, event_date, event_type, event_city,
    customer_id, price, num_tickets FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_id
                                 ORDER BY batch_no, price NULLS LAST, num_tickets NULLS LAST) AS rn
    FROM ticket_sales)
  WHERE rn = 1
)
"""

TICKET_SALES_LOAD_SQL = "WITH " + _FIRST_SALES + "SELECT * FROM sales"

POPULAR_EVENTS_SQL = "WITH " + _FIRST_SALES + """
SELECT event_name, count(*) AS sale_rows, min(event_id) AS first_event_id
FROM sales GROUP BY event_name
ORDER BY sale_rows DESC, first_event_id ASC LIMIT 3
"""

ANSWERS_PER_QUESTION_MONTH_SQL = """
WITH q AS (SELECT DISTINCT question_id, creation_date, title FROM questions),
c AS (
  SELECT question_id, CAST(month(creation_date) AS INTEGER) AS month, count(*) AS cnt
  FROM answers GROUP BY ALL
)
SELECT q.question_id, q.creation_date, q.title, c.month, c.cnt
FROM c JOIN q ON q.question_id = c.question_id
"""

PAYMENT_FLAGS_BATCH_SQL = """
WITH d AS (
  SELECT msg_offset, value,
    json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value ELSE '0' END) = 'OBJECT' AS obj,
    CASE WHEN json_valid(value) THEN value ELSE '{}' END AS j
  FROM payment_messages
),
f AS (
  SELECT msg_offset,
    CASE WHEN obj AND json_type(j, '$.source') = 'VARCHAR' THEN j->>'$.source' END AS source,
    CASE WHEN obj AND json_type(j, '$.target') = 'VARCHAR' THEN j->>'$.target' END AS target,
    CASE WHEN obj AND json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(j->>'$.amount' AS DOUBLE) END AS amount,
    CASE WHEN obj AND json_type(j, '$.currency') = 'VARCHAR' THEN j->>'$.currency' END AS currency
  FROM d
)
SELECT msg_offset, source, target, amount, currency, amount >= 900 AS is_suspicious FROM f
"""

PAYMENT_FRAUD_ROUTING_SQL = """
WITH v AS (
  SELECT msg_offset, value, CASE WHEN json_valid(value) THEN value ELSE '0' END AS j
  FROM payment_messages
),
d AS (
  SELECT msg_offset, value,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(j->>'$.amount' AS DOUBLE) END AS amount
  FROM v
)
SELECT msg_offset,
  CASE WHEN amount IS NULL THEN 'dead' WHEN amount >= 900 THEN 'fraud' ELSE 'legit' END AS route,
  value
FROM d
"""

TASK_ERROR_SIGNATURES_SQL = """
WITH files AS (SELECT path, max(modified_at) AS modified_at FROM task_log_lines GROUP BY path),
recent AS (SELECT * FROM files WHERE modified_at >= (SELECT max(modified_at) FROM files) - INTERVAL 120 HOUR)
SELECT trim(regexp_replace(substr(line, strpos(line, 'ERROR') + 5), '[0-9]+', '#', 'g'), ' -') AS signature,
       count(*) AS error_lines, count(DISTINCT path) AS files, max(recent.modified_at) AS last_modified
FROM task_log_lines JOIN recent USING (path)
WHERE line LIKE '%ERROR%'
GROUP BY 1
"""

EVENT_RECOMMENDATIONS_SQL = "WITH " + _FIRST_SALES.rstrip() + """,
bought AS (SELECT DISTINCT customer_id, event_id FROM sales WHERE customer_id IS NOT NULL AND event_id IS NOT NULL),
upcoming AS (SELECT DISTINCT event_id FROM sales WHERE event_date > (SELECT max(trans_date) FROM sales)),
buyers AS (SELECT event_id, count(*) AS n FROM bought GROUP BY ALL),
likeness AS (
  SELECT a.event_id, b.event_id AS neighbour, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS likeness
  FROM bought a JOIN bought b USING (customer_id) JOIN buyers x ON x.event_id = a.event_id
  JOIN buyers y ON y.event_id = b.event_id
  WHERE a.event_id <> b.event_id AND b.event_id IN (FROM upcoming) GROUP BY ALL
),
neighbours AS (
  FROM likeness
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY round(likeness, 9) DESC, neighbour) <= 10
),
scores AS (
  SELECT customer_id, neighbour AS event_id, sum(likeness) AS score
  FROM bought JOIN neighbours USING (event_id) GROUP BY ALL
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, event_id) AS INTEGER)
  AS rank, event_id, score
FROM scores ANTI JOIN bought USING (customer_id, event_id) QUALIFY rank <= 3
"""
