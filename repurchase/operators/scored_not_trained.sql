-- Customers with no row before cutoff 2021-12-27 and one in [cutoff, 2022-01-03).
WITH log AS (
  SELECT CASE WHEN regexp_full_match(h, '[0-9a-f]{32}')
              THEN substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12)
         END AS contact_key,
         * EXCLUDE (contact_key, h)
  FROM (SELECT *, lower(regexp_replace(regexp_replace(regexp_replace(contact_key, '^\s+|\s+$', '', 'g'), '^(?i)urn:uuid:', ''), '[{}-]', '', 'g')) AS h
        FROM purchase_log) raw
),
before_scoring AS (
  SELECT contact_key, min(date_key) AS first_purchase, count(*) AS n
  FROM log WHERE date_key < TIMESTAMP '2022-01-03 00:00:00' GROUP BY contact_key
)
SELECT contact_key, first_purchase, CAST(n AS BIGINT) AS n_transactions
FROM before_scoring WHERE first_purchase >= TIMESTAMP '2021-12-27 00:00:00'
