-- Each sales week's totals as known after each delivery.
WITH log AS (
  SELECT CASE WHEN regexp_full_match(h, '[0-9a-f]{32}')
              THEN substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12)
         END AS contact_key,
         transaction, date_key, coalesce(is_online = 'Y', false) AS is_online,
         core_quantity, other_quantity, core_revenue, other_revenue,
         core_quantity + other_quantity AS total_quantity,
         core_revenue + other_revenue AS total_revenue,
         received_at
  FROM (SELECT *, lower(regexp_replace(regexp_replace(regexp_replace(contact_key, '^\s+|\s+$', '', 'g'), '^(?i)urn:uuid:', ''), '[{}-]', '', 'g')) AS h
        FROM purchase_log) raw
),
d AS (
  SELECT CAST(date_trunc('week', date_key) AS DATE) AS week_start, CAST(date_trunc('week', received_at) AS DATE) AS known_week,
         count(*) AS n, coalesce(sum(total_quantity), 0) AS q, coalesce(sum(total_revenue), 0) AS r
  FROM log WHERE date_key IS NOT NULL GROUP BY 1, 2
)
SELECT week_start, known_week,
       CAST(sum(n) OVER w AS BIGINT) AS n_rows,
       CAST(sum(q) OVER w AS BIGINT) AS total_quantity,
       CAST(sum(r) OVER w AS DECIMAL(29, 2)) AS total_revenue
FROM d
WINDOW w AS (PARTITION BY week_start ORDER BY known_week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
