-- Distinct raw key spellings with canonical key and counts.
WITH s AS (
  SELECT contact_key AS raw_key, CASE WHEN regexp_full_match(h, '[0-9a-f]{32}')
              THEN substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12)
         END AS canonical_key, count(*) AS n_rows
  FROM (SELECT *, lower(regexp_replace(regexp_replace(regexp_replace(contact_key, '^\s+|\s+$', '', 'g'), '^(?i)urn:uuid:', ''), '[{}-]', '', 'g')) AS h
        FROM purchase_log) raw GROUP BY contact_key, h
)
SELECT raw_key, canonical_key, CAST(n_rows AS BIGINT) AS n_rows,
       CAST(count(*) OVER (PARTITION BY canonical_key) AS BIGINT) AS n_spellings
FROM s
