-- Purchase days per customer with the three earlier purchase days.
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
days AS (
  SELECT contact_key, CAST(date_key AS DATE) AS purchase_day, min(date_key) AS first_time, count(*) AS n_rows
  FROM log WHERE date_key IS NOT NULL GROUP BY 1, 2
)
SELECT contact_key, purchase_day, first_time, CAST(n_rows AS BIGINT) AS n_rows,
       lag(purchase_day, 1) OVER w AS prev_day_1,
       lag(purchase_day, 2) OVER w AS prev_day_2,
       lag(purchase_day, 3) OVER w AS prev_day_3,
       CAST(date_diff('day', lag(purchase_day, 1) OVER w, purchase_day) AS INTEGER) AS gap_days
FROM days WINDOW w AS (PARTITION BY contact_key ORDER BY purchase_day)
