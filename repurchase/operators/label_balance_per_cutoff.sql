-- Customers with history and positives under both labels per scheduled cutoff.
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
sched AS (SELECT cutoff, horizon_days FROM retrain_weeks),
per AS (
  SELECT s.cutoff, s.horizon_days, l.contact_key,
         max(l.date_key) FILTER (WHERE l.date_key < CAST(s.cutoff AS TIMESTAMP)) AS last_ts,
         min(l.date_key) FILTER (WHERE l.date_key >= CAST(s.cutoff AS TIMESTAMP)) AS first_ts
  FROM sched s JOIN log l ON l.date_key IS NOT NULL GROUP BY 1, 2, 3
),
labels AS (
  SELECT cutoff,
         coalesce(date_sub('day', last_ts, first_ts) <= horizon_days, false) AS c,
         coalesce(first_ts < CAST(cutoff + to_days(horizon_days) AS TIMESTAMP), false) AS d
  FROM per WHERE last_ts IS NOT NULL
)
SELECT cutoff,
       CAST(count(*) AS BIGINT) AS n_customers,
       CAST(count(*) FILTER (WHERE c) AS BIGINT) AS compat_positive,
       CAST(count(*) FILTER (WHERE d) AS BIGINT) AS documented_positive,
       CAST(count(*) FILTER (WHERE c <> d) AS BIGINT) AS n_disagree
FROM labels GROUP BY cutoff
