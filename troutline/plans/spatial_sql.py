"""Reference SQL (DuckDB dialect) for the spatial jobs, written as brute force:
every point against every polygon edge or candidate target in its zone."""

from troutline.plans.survey_sql import _FISH, _parts

_PLACED = """
hs AS (SELECT row_number() OVER () AS cid, * FROM (SELECT DISTINCT * FROM habitat_sites)),
rings AS (SELECT watershed_group_code, utm_zone, unnest(boundary) AS ring FROM watershed_areas),
ei AS (SELECT watershed_group_code, utm_zone, ring, unnest(generate_series(1, len(ring) - 1)) AS i FROM rings),
e AS (SELECT watershed_group_code, utm_zone, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2,
             ring[i + 1].y AS y2 FROM ei),
pe AS (
  SELECT hs.cid, e.watershed_group_code,
    ((e.y1 > hs.utm_northing) <> (e.y2 > hs.utm_northing))
      AND hs.utm_easting < e.x1 + (hs.utm_northing - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) AS crosses,
    (e.x2 - e.x1) * (hs.utm_northing - e.y1) - (e.y2 - e.y1) * (hs.utm_easting - e.x1) = 0
      AND hs.utm_easting BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
      AND hs.utm_northing BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2) AS on_edge
  FROM hs JOIN e ON hs.utm_zone = e.utm_zone),
inside AS (
  SELECT cid, watershed_group_code FROM pe GROUP BY ALL
  HAVING sum(CASE WHEN crosses THEN 1 ELSE 0 END) % 2 = 1 OR bool_or(on_edge)),
placed AS (SELECT hs.*, inside.watershed_group_code FROM hs JOIN inside USING (cid))"""

SITES_IN_WATERSHEDS_SQL = f"""
WITH {_PLACED}
SELECT local_name, date_time_start, watershed_group_code FROM placed
"""

SPECIES_PRESENCE_MATRIX_SQL = f"""
WITH {_PLACED}, {_FISH},
pk AS (SELECT DISTINCT nullif(array_to_string({_parts('local_name')}, '_'), '') AS local_name_clean,
              watershed_group_code FROM placed),
pairs AS (SELECT DISTINCT f.species_lc AS species, pk.watershed_group_code
          FROM fish f JOIN pk ON f.local_name_clean = pk.local_name_clean
          WHERE NOT f.is_nfc AND f.species_lc IS NOT NULL)
SELECT species,
  max(CASE WHEN watershed_group_code = 'BULK' THEN 'Yes' END) AS BULK,
  max(CASE WHEN watershed_group_code = 'MORR' THEN 'Yes' END) AS MORR,
  max(CASE WHEN watershed_group_code = 'KISP' THEN 'Yes' END) AS KISP,
  max(CASE WHEN watershed_group_code = 'ZYMO' THEN 'Yes' END) AS ZYMO,
  max(CASE WHEN watershed_group_code = 'KLUM' THEN 'Yes' END) AS KLUM,
  max(CASE WHEN watershed_group_code = 'LKEL' THEN 'Yes' END) AS LKEL
FROM pairs GROUP BY species
"""

WATERSHED_BBOX_FILTER_SQL = """
WITH pts AS (SELECT utm_zone, unnest(flatten(boundary)) AS p FROM watershed_areas WHERE watershed_group_code = 'MORR'),
box AS (SELECT utm_zone, min(p.x) AS x0, max(p.x) AS x1, min(p.y) AS y0, max(p.y) AS y1 FROM pts GROUP BY utm_zone),
hs AS (SELECT DISTINCT * FROM habitat_sites)
SELECT local_name, date_time_start FROM hs JOIN box USING (utm_zone)
WHERE utm_easting BETWEEN x0 AND x1 AND utm_northing BETWEEN y0 AND y1
"""

NEAREST_MODELLED_CROSSING_SQL = """
WITH a AS (SELECT DISTINCT ON (assessment_id) * FROM crossing_assessments
           WHERE utm_zone IS NOT NULL AND easting IS NOT NULL AND northing IS NOT NULL),
m AS (SELECT * FROM modelled_crossings WHERE model_run_id = (SELECT max(model_run_id) FROM modelled_crossings)),
d AS (SELECT a.assessment_id, m.stream_crossing_id,
             sqrt(power(a.easting - m.utm_easting, 2) + power(a.northing - m.utm_northing, 2)) AS dist
      FROM a JOIN m ON a.utm_zone = m.utm_zone),
b AS (SELECT assessment_id, min((dist, stream_crossing_id)) AS best FROM d GROUP BY assessment_id)
SELECT a.assessment_id, b.best[2] AS nearest_crossing_id, b.best[1] AS distance_m
FROM a LEFT JOIN b USING (assessment_id)
"""

# Every assessment against every road piece; distance to the nearest point of a piece.
ROAD_TENURE_NEARBY_SQL = """
WITH a AS (SELECT DISTINCT assessment_id, pscis_crossing_id, my_crossing_reference, utm_zone, easting, northing
           FROM crossing_assessments),
r AS (SELECT DISTINCT ON (road_id) * FROM road_lines WHERE life_cycle_status_code = 'ACTIVE'),
s AS (SELECT road_id, utm_zone, line[i].x AS x, line[i].y AS y, line[i + 1].x - line[i].x AS dx, line[i + 1].y - line[i].y AS dy
      FROM (SELECT *, unnest(range(1, len(line))) AS i FROM r)),
t AS (SELECT assessment_id, road_id, easting - x AS px, northing - y AS py, dx, dy,
             coalesce(greatest(0, least(1, ((easting - x) * dx + (northing - y) * dy) / nullif(dx * dx + dy * dy, 0))), 0) AS f
      FROM a JOIN s USING (utm_zone)),
d AS (SELECT assessment_id, road_id, min(sqrt((px - f * dx) ** 2 + (py - f * dy) ** 2)) AS distance_m
      FROM t GROUP BY ALL HAVING distance_m < 30)
SELECT a.assessment_id, pscis_crossing_id, my_crossing_reference, d.road_id, client_name, map_label, distance_m,
       CASE WHEN d.road_id IS NOT NULL THEN row_number() OVER (PARTITION BY a.assessment_id ORDER BY distance_m, d.road_id) END::INT
         AS road_rank,
       CASE WHEN d.road_id IS NOT NULL THEN concat_ws(' ', trim(client_name), map_label) END AS road_tenure
FROM a LEFT JOIN d USING (assessment_id) LEFT JOIN r ON r.road_id = d.road_id
"""

# Every piece is cut at every edge it meets; a part is inside where its midpoint is.
ROAD_DENSITY_SQL = """
WITH ri AS (SELECT watershed_group_code, utm_zone, unnest(boundary) AS ring, unnest(generate_series(1, len(boundary))) AS k
            FROM watershed_areas),
ei AS (SELECT *, unnest(generate_series(1, len(ring) - 1)) AS i FROM ri),
e AS (SELECT watershed_group_code, utm_zone, k, ring[1].x AS x0, ring[1].y AS y0,
             ring[i].x AS ax, ring[i].y AS ay, ring[i + 1].x AS zx, ring[i + 1].y AS zy FROM ei),
area AS (
  SELECT watershed_group_code, sum(CASE WHEN k = 1 THEN a ELSE -a END) / 1e6 AS area_km2 FROM (
    SELECT watershed_group_code, k, abs(sum((ax - x0) * (zy - y0) - (zx - x0) * (ay - y0))) / 2 AS a FROM e GROUP BY ALL)
  GROUP BY ALL),
li AS (SELECT road_id, utm_zone, line, unnest(generate_series(1, len(line) - 1)) AS i FROM road_lines
       WHERE life_cycle_status_code = 'ACTIVE'),
s AS (SELECT row_number() OVER () AS piece, utm_zone, line[i].x AS x1, line[i].y AS y1, line[i + 1].x AS x2, line[i + 1].y AS y2
      FROM li WHERE line[i].x + line[i].y + line[i + 1].x + line[i + 1].y IS NOT NULL),
se AS (SELECT s.*, e.*, (x2 - x1) * (zy - ay) - (y2 - y1) * (zx - ax) AS den FROM s JOIN e ON s.utm_zone = e.utm_zone
       WHERE greatest(ax, zx) >= least(x1, x2) - 1 AND least(ax, zx) <= greatest(x1, x2) + 1
         AND greatest(ay, zy) >= least(y1, y2) - 1 AND least(ay, zy) <= greatest(y1, y2) + 1),
len2 AS (SELECT *, (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1) AS l2 FROM se),
cut AS (
  SELECT piece, 0.0::DOUBLE AS t FROM s UNION SELECT piece, 1.0 FROM s
  UNION SELECT piece, ((ax - x1) * (zy - ay) - (ay - y1) * (zx - ax)) / den FROM se WHERE den <> 0
  UNION SELECT piece, ((ax - x1) * (x2 - x1) + (ay - y1) * (y2 - y1)) / l2 FROM len2 WHERE l2 > 0
  UNION SELECT piece, ((zx - x1) * (x2 - x1) + (zy - y1) * (y2 - y1)) / l2 FROM len2 WHERE l2 > 0),
span AS (SELECT piece, t AS t0, lead(t) OVER (PARTITION BY piece ORDER BY t) AS t1 FROM cut WHERE t BETWEEN 0 AND 1),
mid AS (SELECT row_number() OVER () AS part, utm_zone, x1 + (t0 + t1) / 2 * (x2 - x1) AS px, y1 + (t0 + t1) / 2 * (y2 - y1) AS py,
               (t1 - t0) * sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)) AS m
        FROM span JOIN s USING (piece) WHERE t1 > t0
        UNION ALL
        SELECT -stream_crossing_id, utm_zone, utm_easting, utm_northing, NULL FROM modelled_crossings
        WHERE model_run_id = (SELECT max(model_run_id) FROM modelled_crossings)),
held AS (
  SELECT watershed_group_code, part, any_value(m) AS m FROM mid JOIN e USING (utm_zone)
  GROUP BY ALL
  HAVING count(*) FILTER ((ay > py) <> (zy > py) AND px < ax + (py - ay) * (zx - ax) / (zy - ay)) % 2 = 1
    OR bool_or(abs((zx - ax) * (py - ay) - (zy - ay) * (px - ax)) <= 1e-6 * sqrt((zx - ax) * (zx - ax) + (zy - ay) * (zy - ay))
               AND px BETWEEN least(ax, zx) - 1e-6 AND greatest(ax, zx) + 1e-6
               AND py BETWEEN least(ay, zy) - 1e-6 AND greatest(ay, zy) + 1e-6)),
total AS (SELECT watershed_group_code, round(coalesce(sum(m), 0) / 1000, 9) AS road_km, count(*) FILTER (m IS NULL) AS n_crossings
          FROM held GROUP BY ALL)
SELECT watershed_group_code, area_km2, coalesce(road_km, 0) AS road_km, coalesce(n_crossings, 0) AS n_crossings,
       CASE WHEN area_km2 <> 0 THEN coalesce(road_km, 0) / area_km2 END AS km_per_km2
FROM area LEFT JOIN total USING (watershed_group_code)
"""
