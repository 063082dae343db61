-- Transactions, mean quantity and span per customer.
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
)
SELECT contact_key,
       CAST(count(*) AS BIGINT) AS n_transactions,
       CAST(avg(total_quantity) AS DOUBLE) AS avg_quantity,
       CAST(date_sub('day', min(date_key), max(date_key)) AS INTEGER) AS span_days,
       CAST(date_sub('day', min(date_key), max(date_key)) AS DOUBLE) / 7.0 AS span_weeks
FROM log GROUP BY contact_key
