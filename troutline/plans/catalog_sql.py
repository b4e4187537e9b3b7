"""Reference SQL (DuckDB dialect) for the flow and photo catalogue jobs."""

_FLOWS = """
fl AS (SELECT DISTINCT ON (station, flow_date) * FROM daily_flows),
v AS (SELECT * FROM fl WHERE value IS NOT NULL)"""

FLOW_DAILY_CLIMATOLOGY_SQL = f"""
WITH {_FLOWS},
span AS (SELECT station, min(year(flow_date)) AS first_year, max(year(flow_date)) AS last_year FROM v GROUP BY 1)
SELECT station, dayofyear(flow_date)::INT AS day_of_year, avg(value) AS mean_flow, stddev_samp(value) AS sd_flow,
       min(value) AS min_flow, max(value) AS max_flow, count(DISTINCT year(flow_date)) AS n_years,
       any_value(first_year)::INT AS first_year, any_value(last_year)::INT AS last_year
FROM v JOIN span USING (station) GROUP BY station, dayofyear(flow_date)
"""

FLOW_LONGTERM_MEAN_SQL = f"""
WITH {_FLOWS}
SELECT station, avg(value) AS mean_flow, count(*) AS n_days, min(flow_date) AS first_date, max(flow_date) AS last_date
FROM v GROUP BY station
"""

FLOW_MONTHLY_STATS_SQL = f"""
WITH {_FLOWS},
m AS (SELECT station, month(flow_date)::INT AS month, avg(value) AS mean_flow,
             quantile_cont(value, [0.05, 0.25, 0.5, 0.75, 0.95]) AS p, min(value) AS min_flow, max(value) AS max_flow
      FROM v GROUP BY ALL)
SELECT station, month, mean_flow, p[3] AS median_flow, min_flow, max_flow, p[1] AS p05, p[2] AS p25, p[4] AS p75,
       p[5] AS p95
FROM m
"""

FLOW_ANNUAL_SCREENING_SQL = f"""
WITH {_FLOWS},
y AS (SELECT station, year(flow_date)::INT AS year, count(value) AS n_days, avg(value) AS mean_flow,
             min(value) AS min_flow, max(value) AS max_flow, stddev_samp(value) AS sd_flow
      FROM fl WHERE year(flow_date) >= 1990 GROUP BY ALL)
SELECT station, year, n_days,
       (date_diff('day', make_date(year, 1, 1), make_date(year + 1, 1, 1)) - n_days)::BIGINT AS n_missing,
       mean_flow, min_flow, max_flow, sd_flow
FROM y
"""

_PHOTOS = """
xw AS (SELECT DISTINCT external_crossing_reference, stream_crossing_id FROM crossing_ids),
pp AS (SELECT *, string_split(path, '/') AS parts FROM photo_files),
ph AS (SELECT *, TRY_CAST(parts[2] AS INT) AS year, TRY_CAST(parts[3] AS BIGINT) AS folder,
              parts[-1] AS photo_name FROM pp),
pm AS (SELECT ph.*, coalesce(xw.stream_crossing_id, ph.folder) AS official_id
       FROM ph LEFT JOIN xw ON ph.folder = xw.external_crossing_reference)"""

_CAPTURED = """coalesce(try_strptime(date_time_original, '%Y:%m:%d %H:%M:%S'),
                        try_strptime(create_date, '%Y:%m:%d %H:%M:%S'))"""

PHOTO_MANIFEST_SQL = f"""
WITH {_PHOTOS}
SELECT path, year, folder, photo_name, length(photo_name)::INT AS photo_name_length, official_id,
       size_bytes / 1048576.0 AS size_mb
FROM pm
"""

PHOTO_LOCATIONS_SQL = f"""
WITH {_PHOTOS}
SELECT path, {_CAPTURED} AS captured, gps_latitude, gps_longitude, 'https://photos.example.org/' || path AS url
FROM ph
WHERE contains(photo_name, '_k_') AND NOT contains(photo_name, '_nm_')
  AND gps_latitude IS NOT NULL AND gps_longitude IS NOT NULL
"""

PHOTO_ROUTING_SQL = f"""
WITH {_PHOTOS},
r AS (SELECT *, CASE WHEN contains(lower(photo_name), 'downstream') THEN 'downstream'
                     WHEN contains(lower(photo_name), 'upstream') THEN 'upstream'
                     WHEN contains(lower(photo_name), 'inlet') THEN 'inlet'
                     WHEN contains(lower(photo_name), 'outlet') THEN 'outlet'
                     WHEN contains(lower(photo_name), 'barrel') THEN 'barrel'
                     WHEN contains(lower(photo_name), 'road') THEN 'road' ELSE 'other' END AS view FROM pm)
SELECT path, official_id, view, 'submission/' || official_id || '/' || view || '_' || photo_name AS target FROM r
"""

PHOTO_SIZE_LISTING_SQL = f"""
WITH {_PHOTOS}
SELECT year, folder, count(*) AS n_files, sum(size_bytes) / 1048576.0 AS total_mb
FROM ph WHERE regexp_matches(path, '(?i)\\.jpg$') GROUP BY ALL
"""

PHOTO_DUPLICATES_SQL = f"""
WITH {_PHOTOS},
c AS (SELECT *, {_CAPTURED} AS captured FROM ph),
g AS (SELECT *, count(*) OVER (PARTITION BY surveyor, captured) AS group_size,
             row_number() OVER (PARTITION BY surveyor, captured
                                ORDER BY starts_with(photo_name, 'IMG_'), length(photo_name) DESC, path) AS rn
      FROM c WHERE captured IS NOT NULL)
SELECT path, captured, group_size, rn = 1 AS keep FROM g WHERE group_size >= 2
"""

PHOTO_COMPLETENESS_SQL = f"""
WITH {_PHOTOS},
a AS (SELECT DISTINCT * FROM crossing_assessments),
k AS (SELECT DISTINCT coalesce(a.pscis_crossing_id, xw.stream_crossing_id, a.my_crossing_reference) AS site_id
      FROM a LEFT JOIN xw ON a.my_crossing_reference = xw.external_crossing_reference),
per AS (
  SELECT official_id AS site_id, count(*) AS n_photos,
         bool_or(contains(replace(lower(photo_name), 'downstream', ''), 'upstream')) AS u,
         bool_or(contains(lower(photo_name), 'downstream')) AS d,
         bool_or(contains(lower(photo_name), 'inlet')) AS i,
         bool_or(contains(lower(photo_name), 'outlet')) AS o,
         bool_or(contains(lower(photo_name), 'barrel')) AS b,
         bool_or(contains(lower(photo_name), 'road')) AS r
  FROM pm WHERE official_id IS NOT NULL GROUP BY official_id)
SELECT k.site_id, coalesce(n_photos, 0) AS n_photos,
       list_filter(['upstream', 'downstream', 'inlet', 'outlet', 'barrel', 'road'],
                   lambda v: NOT coalesce(CASE v WHEN 'upstream' THEN u WHEN 'downstream' THEN d
                                                 WHEN 'inlet' THEN i WHEN 'outlet' THEN o
                                                 WHEN 'barrel' THEN b ELSE r END, FALSE)) AS missing
FROM k LEFT JOIN per USING (site_id) WHERE k.site_id IS NOT NULL
"""

PHOTOS_TO_VISITS_SQL = f"""
WITH {_PHOTOS},
crew AS (SELECT DISTINCT local_name, date_time_start AS visit_start, trim(s) AS surveyor
         FROM habitat_sites, unnest(regexp_split_to_array(crew_members, '[,;]')) AS t(s)
         WHERE trim(s) <> ''),
vis AS (SELECT *, coalesce(lead(visit_start) OVER (PARTITION BY surveyor ORDER BY visit_start, local_name),
                           date_trunc('day', visit_start) + INTERVAL 1 DAY) AS visit_end FROM crew),
p AS (SELECT path, surveyor, {_CAPTURED} AS captured FROM ph)
SELECT p.path, vis.local_name, vis.visit_start
FROM p JOIN vis ON p.surveyor = vis.surveyor AND p.captured >= vis.visit_start AND p.captured < vis.visit_end
"""
