-- Code-compatible features at scoring date 2022-01-03 for every customer with
-- a row before it.
WITH log AS (
  SELECT CASE WHEN regexp_full_match(h, '[0-9a-f]{32}')
              THEN substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12)
         END AS contact_key,
         * EXCLUDE (contact_key, h)
  FROM (SELECT *, lower(regexp_replace(regexp_replace(regexp_replace(contact_key, '^\s+|\s+$', '', 'g'), '^(?i)urn:uuid:', ''), '[{}-]', '', 'g')) AS h
        FROM purchase_log) raw
),
days AS (
  SELECT DISTINCT contact_key, CAST(date_key AS DATE) AS d FROM log WHERE date_key < TIMESTAMP '2022-01-03 00:00:00'
),
lagged AS (
  SELECT contact_key, d,
         lag(d, 1) OVER (PARTITION BY contact_key ORDER BY d) AS p1,
         lag(d, 2) OVER (PARTITION BY contact_key ORDER BY d) AS p2,
         row_number() OVER (PARTITION BY contact_key ORDER BY d DESC) AS rn
  FROM days
)
SELECT contact_key,
       CAST(coalesce(date_diff('day', p1, d), 99) AS INTEGER) AS day_difference,
       CAST(coalesce(date_diff('day', p2, d), 99) AS INTEGER) AS day_difference_2,
       CAST(coalesce(date_diff('day', p2, d), 99) AS INTEGER) AS day_difference_3,
       CAST(coalesce(date_diff('day', p1, d), 99) AS DOUBLE) AS day_difference_mean,
       CAST(99 AS DOUBLE) AS day_difference_std
FROM lagged WHERE rn = 1
