-- Every bad data line of the delivered export files with its first reason.
WITH cleaned AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(t, chr(13)) THEN left(t, length(t) - 1) ELSE t END AS text
  FROM (SELECT file_name, line_no,
               CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS t
        FROM export_lines) x
),
headers AS (SELECT file_name, string_split(text, ';') AS header FROM cleaned WHERE line_no = 1),
data AS (
  SELECT c.file_name, c.line_no, c.text, string_split(c.text, ';') AS fields, h.header
  FROM cleaned c LEFT JOIN headers h ON c.file_name = h.file_name
  WHERE c.line_no > 1
),
named AS (
  SELECT file_name, line_no, text, fields, header,
         nullif(CASE WHEN list_position(header, 'contact_key') > 0 THEN fields[list_position(header, 'contact_key')] END, '') AS contact_key,
         nullif(CASE WHEN list_position(header, 'transaction') > 0 THEN fields[list_position(header, 'transaction')] END, '') AS transaction,
         nullif(CASE WHEN list_position(header, 'date_key') > 0 THEN fields[list_position(header, 'date_key')] END, '') AS date_key,
         nullif(CASE WHEN list_position(header, 'is_online') > 0 THEN fields[list_position(header, 'is_online')] END, '') AS is_online,
         nullif(CASE WHEN list_position(header, 'core_quantity') > 0 THEN fields[list_position(header, 'core_quantity')] END, '') AS core_quantity,
         nullif(CASE WHEN list_position(header, 'other_quantity') > 0 THEN fields[list_position(header, 'other_quantity')] END, '') AS other_quantity,
         nullif(CASE WHEN list_position(header, 'core_revenue') > 0 THEN fields[list_position(header, 'core_revenue')] END, '') AS core_revenue,
         nullif(CASE WHEN list_position(header, 'other_revenue') > 0 THEN fields[list_position(header, 'other_revenue')] END, '') AS other_revenue
  FROM data
),
keyed AS (
  SELECT *, CASE WHEN regexp_full_match(hk, '[0-9a-f]{32}')
              THEN substr(hk, 1, 8) || '-' || substr(hk, 9, 4) || '-' || substr(hk, 13, 4) || '-' || substr(hk, 17, 4) || '-' || substr(hk, 21, 12)
         END AS canon,
         try_strptime(date_key, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', '%Y%m%d']) AS parsed
  FROM (SELECT *, lower(regexp_replace(regexp_replace(regexp_replace(contact_key, '^\s+|\s+$', '', 'g'), '^(?i)urn:uuid:', ''), '[{}-]', '', 'g')) AS hk FROM named) y
),
checked AS (
  SELECT *,
         CASE WHEN text = '' THEN 'blank'
              WHEN header IS NULL OR len(fields) <> len(header) THEN 'field_count'
              WHEN contact_key IS NULL OR canon IS NULL THEN 'bad_key'
              WHEN date_key IS NOT NULL AND NOT (regexp_full_match(date_key, '([0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?|[0-9]{8})') AND parsed IS NOT NULL) THEN 'bad_date'
              WHEN (coalesce(NOT regexp_full_match(core_quantity, '[+-]?([0-9]+([.]0*)?|[.]0+)'), false)) OR (coalesce(NOT regexp_full_match(other_quantity, '[+-]?([0-9]+([.]0*)?|[.]0+)'), false)) OR (coalesce(NOT regexp_full_match(core_revenue, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false)) OR (coalesce(NOT regexp_full_match(other_revenue, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false)) THEN 'bad_number'
         END AS reason
  FROM keyed
)
SELECT file_name, line_no, reason FROM checked WHERE reason IS NOT NULL
