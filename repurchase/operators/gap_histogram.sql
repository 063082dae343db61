-- Counts of gap lengths between consecutive purchase days.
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
days AS (SELECT DISTINCT contact_key, CAST(date_key AS DATE) AS d FROM log WHERE date_key IS NOT NULL),
gaps AS (
  SELECT contact_key, date_diff('day', lag(d) OVER (PARTITION BY contact_key ORDER BY d), d) AS g FROM days
)
SELECT CAST(g AS INTEGER) AS gap_days, CAST(count(*) AS BIGINT) AS n_gaps,
       CAST(count(DISTINCT contact_key) AS BIGINT) AS n_customers
FROM gaps WHERE g IS NOT NULL GROUP BY g
