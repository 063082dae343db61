-- Code-compatible training table at cutoff 2021-12-27, horizon 7 days, written
-- with window functions (lag over distinct days) instead of arrays.
WITH log AS (
  SELECT CASE WHEN regexp_full_match(h, '[0-9a-f]{32}')
              THEN substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12)
         END AS contact_key,
         date_key
  FROM (SELECT *, lower(regexp_replace(regexp_replace(regexp_replace(contact_key, '^\s+|\s+$', '', 'g'), '^(?i)urn:uuid:', ''), '[{}-]', '', 'g')) AS h
        FROM purchase_log) raw
),
last_before AS (
  SELECT contact_key, max(date_key) AS last_ts FROM log WHERE date_key < TIMESTAMP '2021-12-27 00:00:00' GROUP BY contact_key
),
first_after AS (
  SELECT contact_key, min(date_key) AS first_ts FROM log WHERE date_key >= TIMESTAMP '2021-12-27 00:00:00' GROUP BY contact_key
),
days AS (
  SELECT DISTINCT contact_key, CAST(date_key AS DATE) AS d FROM log WHERE date_key < TIMESTAMP '2021-12-27 00:00:00'
),
lagged AS (
  SELECT contact_key, d,
         lag(d, 1) OVER (PARTITION BY contact_key ORDER BY d) AS p1,
         lag(d, 2) OVER (PARTITION BY contact_key ORDER BY d) AS p2,
         row_number() OVER (PARTITION BY contact_key ORDER BY d DESC) AS rn
  FROM days
),
latest AS (
  SELECT contact_key,
         coalesce(date_diff('day', p1, d), 99) AS g1,
         coalesce(date_diff('day', p2, d), 99) AS g2
  FROM lagged WHERE rn = 1
),
nxt AS (
  SELECT l.contact_key, date_sub('day', l.last_ts, f.first_ts) AS nd
  FROM last_before l LEFT JOIN first_after f ON l.contact_key = f.contact_key
)
SELECT n.contact_key,
       CAST(g1 AS INTEGER) AS day_difference,
       CAST(g2 AS INTEGER) AS day_difference_2,
       CAST(g2 AS INTEGER) AS day_difference_3,
       CAST(g1 AS DOUBLE) AS day_difference_mean,
       CAST(99 AS DOUBLE) AS day_difference_std,
       CAST(coalesce(nd, 999) AS INTEGER) AS next_purchase_day,
       CAST(CASE WHEN nd <= 7 THEN 1 ELSE 0 END AS INTEGER) AS purchase_next_week
FROM nxt n JOIN latest t ON n.contact_key = t.contact_key
