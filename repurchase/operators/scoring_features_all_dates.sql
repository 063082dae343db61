-- Code-compatible scoring features at every scheduled scoring date, stacked.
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
sched AS (SELECT cutoff, horizon_days, scoring_date FROM retrain_weeks),
days AS (SELECT DISTINCT contact_key, CAST(date_key AS DATE) AS d FROM log WHERE date_key IS NOT NULL),
hist AS (
  SELECT s.scoring_date AS at_date, d.contact_key, d.d,
         row_number() OVER (PARTITION BY s.scoring_date, d.contact_key ORDER BY d.d DESC) AS rn
  FROM sched s JOIN days d ON d.d < s.scoring_date
),
feat AS (
  SELECT at_date, contact_key,
         max(d) FILTER (WHERE rn = 1) AS d0, max(d) FILTER (WHERE rn = 2) AS d1, max(d) FILTER (WHERE rn = 3) AS d2
  FROM hist GROUP BY at_date, contact_key
)
SELECT at_date AS scoring_date, contact_key,
       CAST(coalesce(date_diff('day', d1, d0), 99) AS INTEGER) AS day_difference,
       CAST(coalesce(date_diff('day', d2, d0), 99) AS INTEGER) AS day_difference_2,
       CAST(coalesce(date_diff('day', d2, d0), 99) AS INTEGER) AS day_difference_3,
       CAST(coalesce(date_diff('day', d1, d0), 99) AS DOUBLE) AS day_difference_mean,
       CAST(99 AS DOUBLE) AS day_difference_std
FROM feat
