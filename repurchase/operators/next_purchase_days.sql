-- Last purchase before cutoff 2021-12-27, first on or after it, whole days between.
WITH log AS (
  SELECT CASE WHEN regexp_full_match(h, '[0-9a-f]{32}')
              THEN substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12)
         END AS contact_key,
         * EXCLUDE (contact_key, h)
  FROM (SELECT *, lower(regexp_replace(regexp_replace(regexp_replace(contact_key, '^\s+|\s+$', '', 'g'), '^(?i)urn:uuid:', ''), '[{}-]', '', 'g')) AS h
        FROM purchase_log) raw
),
last_before AS (
  SELECT contact_key, max(date_key) AS last_ts FROM log WHERE date_key < TIMESTAMP '2021-12-27 00:00:00' GROUP BY contact_key
),
first_after AS (
  SELECT contact_key, min(date_key) AS first_ts FROM log WHERE date_key >= TIMESTAMP '2021-12-27 00:00:00' GROUP BY contact_key
)
SELECT l.contact_key,
       l.last_ts AS last_purchase_date,
       f.first_ts AS first_purchase_date,
       CAST(date_sub('day', l.last_ts, f.first_ts) AS INTEGER) AS next_purchase_day
FROM last_before l LEFT JOIN first_after f ON l.contact_key = f.contact_key
