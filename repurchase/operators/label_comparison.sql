-- The code's label and the documented label at cutoff 2021-12-27, horizon 7.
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
),
target AS (
  SELECT DISTINCT contact_key FROM log
  WHERE date_key >= TIMESTAMP '2021-12-27 00:00:00' AND date_key < TIMESTAMP '2022-01-03 00:00:00'
),
labels AS (
  SELECT l.contact_key,
         CASE WHEN date_sub('day', l.last_ts, f.first_ts) <= 7 THEN 1 ELSE 0 END AS c,
         CASE WHEN t.contact_key IS NOT NULL THEN 1 ELSE 0 END AS d
  FROM last_before l
  LEFT JOIN first_after f ON l.contact_key = f.contact_key
  LEFT JOIN target t ON l.contact_key = t.contact_key
)
SELECT contact_key, CAST(c AS INTEGER) AS compat_label, CAST(d AS INTEGER) AS documented_label, c <> d AS disagree
FROM labels
