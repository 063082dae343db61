-- Cohort retention by week of first purchase.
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
cw AS (SELECT DISTINCT contact_key, CAST(date_trunc('week', date_key) AS DATE) AS wk FROM log WHERE date_key IS NOT NULL),
cohort AS (SELECT contact_key, min(wk) AS cohort_week FROM cw GROUP BY contact_key),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY cohort_week)
SELECT c.cohort_week,
       CAST(date_diff('day', c.cohort_week, cw.wk) / 7 AS INTEGER) AS week_offset,
       CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(count(*) AS BIGINT) AS n_active
FROM cw JOIN cohort c ON cw.contact_key = c.contact_key JOIN sizes s ON s.cohort_week = c.cohort_week
GROUP BY c.cohort_week, cw.wk, s.cohort_size
