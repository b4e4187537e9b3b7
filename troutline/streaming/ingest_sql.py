"""Reference SQL (DuckDB dialect): the batch result each stream must end with."""

FLOW_INGEST_SQL = """
SELECT DISTINCT ON (upper(trim(station)), flow_date)
       upper(trim(station)) AS station, flow_date, value,
       coalesce(lower(trim(symbol)) = 'e', FALSE) AS is_estimated
FROM daily_flows
"""

TAG_READ_STREAM_SQL = """
WITH t AS (SELECT DISTINCT ON (log_name, line_no) * FROM tag_reads),
p AS (
  SELECT log_name, line_no,
         trim(CASE WHEN contains(line, 'TAG') THEN regexp_extract(line, '(?s)^(.*?)\\s*TAG\\s*(.*)$', 1)
                   ELSE line END) AS date_text,
         CASE WHEN contains(line, 'TAG') THEN trim(regexp_extract(line, '(?s)^(.*?)\\s*TAG\\s*(.*)$', 2)) END
           AS tag_id
  FROM t),
q AS (SELECT *, try_strptime(date_text, '%d/%m/%Y %H:%M:%S') AS read_time FROM p)
SELECT log_name, line_no, read_time, tag_id,
       coalesce(year(read_time) = TRY_CAST(regexp_extract(log_name, '(\\d{4})', 1) AS INT), FALSE) AS in_year
FROM q
"""

ASSESSMENT_CURRENT_STATE_SQL = """
WITH a AS (SELECT DISTINCT ON (assessment_id) * FROM crossing_assessments),
xw AS (SELECT DISTINCT external_crossing_reference, stream_crossing_id FROM crossing_ids),
k AS (SELECT a.*, coalesce(a.pscis_crossing_id, xw.stream_crossing_id, a.my_crossing_reference) AS site_id
      FROM a LEFT JOIN xw ON a.my_crossing_reference = xw.external_crossing_reference)
SELECT site_id, arg_max(assessment_id, (date_time_start, assessment_id)) AS assessment_id,
       max(date_time_start) AS date_time_start,
       arg_max(source, (date_time_start, assessment_id)) AS source, count(*) AS n_assessments
FROM k WHERE site_id IS NOT NULL GROUP BY site_id
"""
