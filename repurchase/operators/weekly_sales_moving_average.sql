-- Gap-free weekly revenue with a trailing four-week mean.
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
w AS (
  SELECT CAST(date_trunc('week', date_key) AS DATE) AS week_start, CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(29, 2)) AS total_revenue
  FROM log WHERE date_key IS NOT NULL GROUP BY 1
),
series AS (
  SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start FROM w
),
filled AS (
  SELECT s.week_start, CAST(coalesce(w.total_revenue, 0) AS DECIMAL(29, 2)) AS total_revenue
  FROM series s LEFT JOIN w ON s.week_start = w.week_start
)
SELECT week_start, total_revenue,
       avg(CAST(total_revenue AS DOUBLE)) OVER (ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS revenue_4w_avg
FROM filled
