-- Weekly revenue against the same week 364 days earlier.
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
)
SELECT a.week_start, a.total_revenue,
       CAST(a.week_start - INTERVAL 364 DAY AS DATE) AS prior_week,
       b.total_revenue AS prior_revenue,
       CAST(a.total_revenue - b.total_revenue AS DECIMAL(30, 2)) AS revenue_change
FROM w a LEFT JOIN w b ON b.week_start = CAST(a.week_start - INTERVAL 364 DAY AS DATE)
