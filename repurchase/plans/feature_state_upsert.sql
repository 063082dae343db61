-- Latest four distinct purchase days before 2022-01-10 per customer, newest first.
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
days AS (SELECT DISTINCT contact_key, CAST(date_key AS DATE) AS d FROM log WHERE date_key < TIMESTAMP '2022-01-10 00:00:00'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY contact_key ORDER BY d DESC) AS rn FROM days)
SELECT contact_key, list(d ORDER BY d DESC) AS last_days, CAST(count(*) AS INTEGER) AS n_days
FROM ranked WHERE rn <= 4 GROUP BY contact_key
