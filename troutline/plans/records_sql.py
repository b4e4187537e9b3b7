"""DuckDB SQL that states what the record, region and flow-series jobs return."""

from __future__ import annotations

from troutline.plans.crossings_sql import _KEYED, _SIZED
from troutline.sources.tables import CROSSING_ASSESSMENTS, MODELLED_CROSSINGS

_COMPARED = [f.name for f in MODELLED_CROSSINGS.fields if f.name not in ("stream_crossing_id", "model_run_id")]

MODEL_RUN_CHANGES_SQL = f"""
WITH runs AS (SELECT DISTINCT model_run_id AS r FROM modelled_crossings ORDER BY r DESC LIMIT 2),
n AS (SELECT * FROM modelled_crossings WHERE model_run_id = (SELECT max(r) FROM runs)),
o AS (SELECT * FROM modelled_crossings
      WHERE model_run_id = (SELECT min(r) FROM runs) AND (SELECT count(*) FROM runs) = 2),
d AS (
  SELECT coalesce(n.stream_crossing_id, o.stream_crossing_id) AS stream_crossing_id,
         CASE WHEN o.model_run_id IS NULL THEN 'added' WHEN n.model_run_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
         [x FOR x IN [{", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _COMPARED)}]
          IF x IS NOT NULL] AS cols
  FROM n FULL JOIN o ON n.stream_crossing_id = o.stream_crossing_id)
SELECT stream_crossing_id, change, CASE WHEN change = 'changed' THEN cols END AS changed_columns
FROM d WHERE change <> 'changed' OR len(cols) > 0
"""

_CORRECTED = {
    "length_or_width_meters": "CASE WHEN lower(trim(crossing_type)) = 'ford' THEN NULL WHEN length_or_width_meters > 99.9"
    " THEN length_or_width_meters / 10 ELSE length_or_width_meters END",
    "fill_depth_meters": "CASE WHEN fill_depth_meters > 9.9 THEN fill_depth_meters / 10 ELSE fill_depth_meters END",
}
ASSESSMENT_CORRECTIONS_SQL = f"""
SELECT {", ".join(f"{_CORRECTED.get(f.name, f.name)} AS {f.name}" for f in CROSSING_ASSESSMENTS.fields)}
FROM (SELECT DISTINCT * FROM crossing_assessments)
"""

CROSSING_HISTORY_SQL = f"""
WITH {_SIZED}, {_KEYED},
y AS (SELECT site_id, year(date_time_start)::INT AS year, list(barrier_result ORDER BY date_time_start, assessment_id) AS results
      FROM k WHERE site_id IS NOT NULL GROUP BY ALL)
SELECT site_id, list(row(year, results) ORDER BY year) AS history,
       len(list_distinct([x FOR x IN flatten(list(results)) IF x <> 'Unknown'])) > 1 AS changed
FROM y GROUP BY site_id
"""

# Exact numbers; the job estimates them.
CROSSINGS_BY_PERIOD_SQL = f"""
WITH {_SIZED}, {_KEYED}
SELECT coalesce(source, 'Total') AS source, count(DISTINCT site_id)::DOUBLE AS n_crossings FROM k
WHERE site_id IS NOT NULL GROUP BY GROUPING SETS ((source), ())
"""

ASSESSMENT_PAGE_SQL = """
SELECT row_number() OVER (ORDER BY
         CASE WHEN lower(trim(assess_type_phase1)) = 'yes' THEN 'Phase 1' WHEN lower(trim(assess_type_phase2)) = 'yes' THEN 'Phase 2'
              WHEN lower(trim(assess_type_reassessment)) = 'yes' THEN 'Reassessment' END NULLS LAST,
         crossing_type NULLS LAST, continuous_embeddedment_yes_no NULLS LAST, backwatered_yes_no NULLS LAST,
         crew_members NULLS LAST, date_time_start, assessment_id) AS position, assessment_id
FROM (SELECT DISTINCT * FROM crossing_assessments)
"""

DAILY_FLOW_SERIES_SQL = """
WITH f AS (SELECT DISTINCT ON (station, flow_date) station, flow_date, value FROM daily_flows),
d AS (SELECT station, unnest(generate_series(min(flow_date), max(flow_date), INTERVAL 1 DAY))::DATE AS flow_date FROM f GROUP BY station)
SELECT d.station, d.flow_date, v.value, v.flow_date AS value_date
FROM d ASOF LEFT JOIN (SELECT * FROM f WHERE value IS NOT NULL) v ON d.station = v.station AND d.flow_date <= v.flow_date
"""

# Each straight piece is clipped to the box: it overlaps if some part is left.
REGION_FEATURES_SQL = """
WITH pts AS (SELECT utm_zone, unnest(flatten(boundary)) AS p FROM watershed_areas WHERE watershed_group_code = 'MORR'),
b AS (SELECT utm_zone, min(p.x) AS x0, max(p.x) AS x1, min(p.y) AS y0, max(p.y) AS y1 FROM pts GROUP BY utm_zone),
s AS (SELECT road_id, utm_zone, line[i] AS a, line[least(i + 1, len(line))] AS c
      FROM (SELECT *, unnest(generate_series(1, greatest(len(line) - 1, 1))) AS i FROM road_lines WHERE len(line) > 0)),
t AS (SELECT s.road_id, a.x AS ax, a.y AS ay, c.x - a.x AS dx, c.y - a.y AS dy, b.*
      FROM s JOIN b ON s.utm_zone = b.utm_zone WHERE a.x + a.y + c.x + c.y IS NOT NULL),
clip AS (
  SELECT road_id,
    greatest(0, CASE WHEN dx <> 0 THEN least((x0 - ax) / dx, (x1 - ax) / dx) ELSE 0 END,
                CASE WHEN dy <> 0 THEN least((y0 - ay) / dy, (y1 - ay) / dy) ELSE 0 END) AS enters,
    least(1, CASE WHEN dx <> 0 THEN greatest((x0 - ax) / dx, (x1 - ax) / dx) ELSE 1 END,
             CASE WHEN dy <> 0 THEN greatest((y0 - ay) / dy, (y1 - ay) / dy) ELSE 1 END) AS leaves,
    (dx <> 0 OR ax BETWEEN x0 AND x1) AND (dy <> 0 OR ay BETWEEN y0 AND y1) AS possible
  FROM t)
SELECT DISTINCT 'road' AS kind, road_id AS id FROM clip WHERE possible AND enters <= leaves
UNION ALL
SELECT DISTINCT 'cell', cell_id FROM elevation_cells e JOIN b ON e.utm_zone = b.utm_zone
WHERE cell_x <= x1 AND cell_x + 100 > x0 AND cell_y <= y1 AND cell_y + 100 > y0
"""
