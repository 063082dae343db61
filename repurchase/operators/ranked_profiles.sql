-- Competition ranks on three per-customer distribution curves.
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
p AS (
  SELECT contact_key,
         CAST(count(*) AS DOUBLE) AS n_transactions,
         CAST(avg(total_quantity) AS DOUBLE) AS avg_quantity,
         CAST(date_sub('day', min(date_key), max(date_key)) AS DOUBLE) / 7.0 AS span_weeks
  FROM log GROUP BY contact_key
)
SELECT 'n_transactions' AS measure, contact_key, n_transactions AS value,
       CAST(rank() OVER (ORDER BY n_transactions DESC NULLS LAST) AS BIGINT) AS rank FROM p
UNION ALL
SELECT 'avg_quantity', contact_key, avg_quantity, CAST(rank() OVER (ORDER BY avg_quantity ASC NULLS LAST) AS BIGINT) FROM p
UNION ALL
SELECT 'span_weeks', contact_key, span_weeks, CAST(rank() OVER (ORDER BY span_weeks ASC NULLS LAST) AS BIGINT) FROM p
