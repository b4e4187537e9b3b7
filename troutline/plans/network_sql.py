"""Reference SQL (DuckDB dialect) for the network jobs, by brute force: a
recursive closure of every segment with every segment below it."""

from troutline.plans.crossings_sql import REPLACEMENT_COST_ESTIMATE_SQL
from troutline.plans.survey_sql import _CARDS

_CLOSURE = """
seg AS (
  SELECT s.*, CASE WHEN p.segment_id IS NOT NULL THEN s.downstream_segment_id END AS parent
  FROM stream_segments s LEFT JOIN (SELECT segment_id FROM stream_segments) p
    ON s.downstream_segment_id = p.segment_id),
anc(segment_id, anc_id, dist) AS (
  SELECT segment_id, segment_id, 0 FROM seg
  UNION ALL
  SELECT a.segment_id, s.parent, a.dist + 1 FROM anc a JOIN seg s ON a.anc_id = s.segment_id
  WHERE s.parent IS NOT NULL),
th AS (SELECT * FROM species_thresholds
       WHERE model_run_id = (SELECT max(model_run_id) FROM species_thresholds)),
acc AS (
  SELECT a.segment_id, th.species_code,
         NOT bool_or(coalesce(u.gradient > th.access_gradient_max AND u.length_m >= 100, FALSE)
                     OR coalesce(u.fall_height_m > 5, FALSE)) AS accessible
  FROM anc a JOIN seg u ON a.anc_id = u.segment_id, th
  GROUP BY ALL),
m AS (SELECT * FROM modelled_crossings WHERE model_run_id = (SELECT max(model_run_id) FROM modelled_crossings)),
val AS (
  SELECT seg.*, acc.accessible,
         CASE WHEN acc.accessible AND edge_type IN ('stream', 'river') THEN length_m / 1000 ELSE 0 END AS km
  FROM seg JOIN acc ON seg.segment_id = acc.segment_id AND acc.species_code = 'ST')"""

SEGMENT_OUTLET_PATHS_SQL = f"""
WITH RECURSIVE {_CLOSURE}
SELECT a.segment_id, arg_max(a.anc_id, a.dist) AS outlet_id, max(a.dist)::INT AS depth,
       coalesce(sum(CASE WHEN a.dist > 0 THEN u.length_m END), 0) / 1000 AS km_to_outlet
FROM anc a JOIN seg u ON a.anc_id = u.segment_id GROUP BY a.segment_id
"""

ACCESSIBLE_SEGMENTS_SQL = f"""
WITH RECURSIVE {_CLOSURE}
SELECT seg.segment_id, th.species_code, acc.accessible,
       acc.accessible AND coalesce(seg.gradient <= th.spawn_gradient_max
                                   AND seg.channel_width_m >= th.spawn_channel_width_min, FALSE) AS spawning,
       acc.accessible AND coalesce(seg.gradient <= th.rear_gradient_max
                                   AND seg.channel_width_m >= th.rear_channel_width_min, FALSE) AS rearing,
       CASE WHEN seg.gradient IS NULL THEN NULL WHEN seg.gradient < 0.05 THEN '0-5'
            WHEN seg.gradient < 0.15 THEN '5-15' WHEN seg.gradient < 0.20 THEN '15-20' ELSE '20+' END
         AS gradient_class
FROM seg JOIN th ON TRUE JOIN acc ON acc.segment_id = seg.segment_id AND acc.species_code = th.species_code
"""

UPSTREAM_HABITAT_SQL = f"""
WITH RECURSIVE {_CLOSURE},
up AS (
  SELECT a.anc_id AS s,
    sum(u.km) AS total_km,
    sum(CASE WHEN u.gradient >= 0 AND u.gradient < 0.03 THEN u.km ELSE 0 END) AS km_0_3,
    sum(CASE WHEN u.gradient >= 0.03 AND u.gradient < 0.05 THEN u.km ELSE 0 END) AS km_3_5,
    sum(CASE WHEN u.gradient >= 0.05 AND u.gradient < 0.08 THEN u.km ELSE 0 END) AS km_5_8,
    sum(CASE WHEN u.gradient >= 0.08 AND u.gradient < 0.15 THEN u.km ELSE 0 END) AS km_8_15,
    sum(CASE WHEN u.gradient >= 0.15 AND u.gradient < 0.22 THEN u.km ELSE 0 END) AS km_15_22,
    sum(CASE WHEN u.gradient >= 0.22 AND u.gradient < 0.30 THEN u.km ELSE 0 END) AS km_22_30,
    sum(CASE WHEN u.accessible AND u.edge_type = 'lake' THEN coalesce(u.waterbody_area_ha, 0) ELSE 0 END) AS lake_ha,
    sum(CASE WHEN u.accessible AND u.edge_type = 'wetland' THEN coalesce(u.waterbody_area_ha, 0) ELSE 0 END)
      AS wetland_ha
  FROM anc a JOIN val u ON a.segment_id = u.segment_id GROUP BY a.anc_id)
SELECT m.stream_crossing_id, coalesce(total_km, 0) AS total_km, coalesce(km_0_3, 0) AS km_0_3,
       coalesce(km_3_5, 0) AS km_3_5, coalesce(km_5_8, 0) AS km_5_8, coalesce(km_8_15, 0) AS km_8_15,
       coalesce(km_15_22, 0) AS km_15_22, coalesce(km_22_30, 0) AS km_22_30, coalesce(lake_ha, 0) AS lake_ha,
       coalesce(wetland_ha, 0) AS wetland_ha
FROM m LEFT JOIN up ON m.segment_id = up.s
"""

_BELOW = f"""{_CLOSURE},
bx AS (SELECT * FROM m WHERE barrier_status IN ('BARRIER', 'POTENTIAL')),
bseg AS (SELECT DISTINCT segment_id FROM bx),
firstb AS (SELECT a.segment_id AS u, min(a.dist) AS bd FROM anc a JOIN bseg ON a.anc_id = bseg.segment_id GROUP BY 1),
segbelow AS (
  SELECT a.anc_id AS s, sum(CASE WHEN f.bd IS NULL OR f.bd >= a.dist THEN v.km ELSE 0 END) AS km_below
  FROM anc a JOIN val v ON a.segment_id = v.segment_id LEFT JOIN firstb f ON f.u = a.segment_id
  GROUP BY a.anc_id),
segnup AS (
  SELECT a.anc_id AS s, count(*) AS n_up
  FROM anc a JOIN bx ON bx.segment_id = a.segment_id WHERE a.dist > 0 GROUP BY a.anc_id),
xb AS (
  SELECT m.stream_crossing_id, m.segment_id, coalesce(sb.km_below, 0) AS km_below, coalesce(sn.n_up, 0) AS n_up
  FROM m LEFT JOIN segbelow sb ON sb.s = m.segment_id LEFT JOIN segnup sn ON sn.s = m.segment_id)"""

HABITAT_BELOW_BARRIERS_SQL = f"""
WITH RECURSIVE {_BELOW}
SELECT stream_crossing_id, km_below AS km_below_upstream_barriers, n_up::BIGINT AS n_upstream_barriers FROM xb
"""

BARRIER_CHAIN_SQL = f"""
WITH RECURSIVE {_BELOW},
ch AS (
  SELECT x.stream_crossing_id, list(b.stream_crossing_id ORDER BY a.dist, b.stream_crossing_id) AS ids,
         sum(bk.km_below) AS km_sum
  FROM xb x JOIN anc a ON a.segment_id = x.segment_id AND a.dist > 0
  JOIN bx b ON b.segment_id = a.anc_id
  JOIN xb bk ON bk.stream_crossing_id = b.stream_crossing_id
  GROUP BY x.stream_crossing_id)
SELECT x.stream_crossing_id, coalesce(ch.ids, []::BIGINT[]) AS downstream_barriers,
       len(coalesce(ch.ids, []::BIGINT[]))::INT AS n_downstream, x.n_up::BIGINT AS n_upstream,
       (x.km_below + coalesce(ch.km_sum, 0)) / (len(coalesce(ch.ids, []::BIGINT[])) + 1) AS habitat_per_barrier
FROM xb x LEFT JOIN ch USING (stream_crossing_id)
"""

REMEDIATION_GAIN_SQL = """
WITH m AS (SELECT * FROM modelled_crossings WHERE model_run_id = (SELECT max(model_run_id) FROM modelled_crossings)),
l AS (
  SELECT stream_crossing_id, 'st_network' AS metric, st_network_km AS potential_km,
         st_belowupstrbarriers_network_km AS gain_km FROM m
  UNION ALL
  SELECT stream_crossing_id, 'bt_network', bt_network_km, bt_belowupstrbarriers_network_km FROM m)
SELECT stream_crossing_id, metric, potential_km, gain_km,
       CASE WHEN potential_km <> 0 THEN round_even(round(100 * gain_km / potential_km, 9), 0) END::INT AS percent
FROM l
"""

HABITAT_LONG_SQL = """
WITH m AS (SELECT * FROM modelled_crossings WHERE model_run_id = (SELECT max(model_run_id) FROM modelled_crossings)),
l AS (UNPIVOT m ON st_spawning_km, st_rearing_km, bt_spawning_km, bt_rearing_km INTO NAME metric VALUE v)
SELECT stream_crossing_id, metric, round_even(round(v, 9), 1) AS value_km FROM l WHERE round_even(round(v, 9), 1) > 0
"""

# Power-law channel width: ln(width) on ln(upstream km) by least squares per
# watershed group (five or more surveyed segments), else over all groups.
CHANNEL_WIDTH_MODEL_SQL = f"""
WITH RECURSIVE {_CLOSURE}, {_CARDS},
up AS (
  SELECT a.anc_id AS segment_id, round(sum(u.length_m) / 1000, 9) AS upstream_km
  FROM anc a JOIN seg u ON a.segment_id = u.segment_id GROUP BY a.anc_id),
obs AS (
  SELECT m.segment_id, avg(c.channel_width_avg) AS w
  FROM chosen c JOIN m ON c.site = m.stream_crossing_id
  WHERE c.ef IS NULL AND c.location IN ('us', 'ds') AND c.channel_width_avg > 0
  GROUP BY m.segment_id),
train AS (
  SELECT s.watershed_group_code AS g, ln(up.upstream_km) AS x, ln(obs.w) AS y
  FROM obs JOIN up ON up.segment_id = obs.segment_id JOIN seg s ON s.segment_id = obs.segment_id
  WHERE up.upstream_km > 0),
al AS (SELECT avg(x) AS mx, avg(y) AS my, avg(x * x) AS mxx, avg(x * y) AS mxy FROM train),
grp AS (SELECT watershed_group_code AS g, count(x) AS n, coalesce(sum(x), 0) AS sx, coalesce(sum(y), 0) AS sy,
               coalesce(sum(x * x), 0) AS sxx, coalesce(sum(x * y), 0) AS sxy
        FROM (SELECT DISTINCT watershed_group_code FROM seg) LEFT JOIN train ON g = watershed_group_code GROUP BY ALL),
tot AS (SELECT g, n, n + 5 AS w, sx + 5 * mx AS sx, sy + 5 * my AS sy, sxx + 5 * mxx AS sxx, sxy + 5 * mxy AS sxy FROM grp, al),
fit AS (SELECT *, CASE WHEN sxx - sx * sx / w > 1e-9 * greatest(sxx, 1) THEN (sxy - sx * sy / w) / (sxx - sx * sx / w)
                       ELSE 0 END AS b FROM tot)
SELECT s.segment_id, s.watershed_group_code, s.stream_order, up.upstream_km,
       exp((fit.sy - fit.b * fit.sx) / fit.w + fit.b * ln(up.upstream_km)) AS predicted_width_m,
       fit.n AS n_fit_segments, fit.b AS exponent
FROM seg s JOIN up ON up.segment_id = s.segment_id LEFT JOIN fit ON fit.g = s.watershed_group_code
WHERE s.edge_type IN ('stream', 'river') AND up.upstream_km > 0 AND s.segment_id NOT IN (SELECT segment_id FROM obs)
"""

UPSTREAM_CATCHMENT_SQL = f"""
WITH RECURSIVE {_CLOSURE},
up AS (
  SELECT a.anc_id AS segment_id, count(*) AS n, sum(u.length_m) / 1000 AS km,
         sum(coalesce(u.waterbody_area_ha, 0)) AS ha
  FROM anc a JOIN seg u ON a.segment_id = u.segment_id GROUP BY a.anc_id),
area AS (SELECT a.anc_id AS segment_id, count(DISTINCT e.cell_id) AS ha
         FROM anc a JOIN elevation_cells e ON a.segment_id = e.segment_id GROUP BY a.anc_id)
SELECT m.stream_crossing_id, coalesce(area.ha, 0) / 100 AS drainage_area_km2,
       coalesce(up.n, 0)::BIGINT AS n_upstream_segments,
       round(coalesce(up.km, 0), 9) AS upstream_length_km, round(coalesce(up.ha, 0), 9) AS waterbody_area_ha
FROM m LEFT JOIN up ON m.segment_id = up.segment_id LEFT JOIN area ON m.segment_id = area.segment_id
"""

CATCHMENT_STATS_SQL = f"""
WITH RECURSIVE {_CLOSURE},
c AS (SELECT DISTINCT ON (cell_id) * FROM elevation_cells WHERE segment_id IS NOT NULL),
up AS (SELECT a.anc_id AS segment_id, c.elevation_m AS h, floor((c.aspect_degrees + 22.5) % 360 / 45)::INT AS sector
       FROM anc a JOIN c ON a.segment_id = c.segment_id),
st AS (SELECT segment_id, count(*) AS area_ha, min(h) AS lo, max(h) AS hi,
              round_even(round(quantile_cont(h, 0.5), 6), 0)::INT AS mid, round_even(round(quantile_cont(h, 0.4), 6), 0)::INT AS p60
       FROM up GROUP BY segment_id),
facing AS (SELECT segment_id, arg_min(sector, (-n, sector)) AS sector
           FROM (SELECT segment_id, sector, count(*) AS n FROM up WHERE sector IS NOT NULL GROUP BY ALL) GROUP BY segment_id),
own AS (SELECT m.stream_crossing_id, min(e.elevation_m) AS elev_site
        FROM m JOIN elevation_cells e ON e.utm_zone = m.utm_zone AND m.utm_easting >= e.cell_x
          AND m.utm_easting < e.cell_x + 100 AND m.utm_northing >= e.cell_y AND m.utm_northing < e.cell_y + 100
        GROUP BY ALL)
SELECT m.stream_crossing_id, coalesce(st.area_ha, 0) AS area_ha, own.elev_site, st.lo AS elev_min, st.hi AS elev_max,
       st.mid AS elev_median, st.p60 AS elev_p60,
       (['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'])[facing.sector + 1] AS aspect
FROM m LEFT JOIN st USING (segment_id) LEFT JOIN facing USING (segment_id) LEFT JOIN own USING (stream_crossing_id)
"""

# Every segment against every barrier: it is reopened when all barriers at or
# below it, one at least, lie on the crossing's path to the outlet.
RECONNECTION_PLAN_SQL = f"""
WITH RECURSIVE {_CLOSURE},
bx AS (SELECT * FROM m WHERE barrier_status IN ('BARRIER', 'POTENTIAL')),
bseg AS (SELECT DISTINCT segment_id AS b FROM bx),
below AS (SELECT a.segment_id AS t, b FROM anc a JOIN bseg ON a.anc_id = b),
held AS (SELECT t, count(*) AS n FROM below GROUP BY t),
opened AS (SELECT p.t AS s, q.t, count(*) AS n FROM below p JOIN below q USING (b) WHERE p.t IN (SELECT b FROM bseg) GROUP BY ALL),
km AS (SELECT o.s, sum(val.km) AS km FROM opened o JOIN held USING (t, n) JOIN val ON val.segment_id = o.t GROUP BY o.s),
price AS (SELECT official_id, arg_max((cost_est_1000s,), (date_time_start, assessment_id))[1] AS cost
          FROM ({REPLACEMENT_COST_ESTIMATE_SQL}) r JOIN (SELECT DISTINCT assessment_id, date_time_start FROM crossing_assessments)
            USING (assessment_id)
          WHERE official_id IS NOT NULL GROUP BY official_id),
path AS (SELECT x.stream_crossing_id, x.segment_id, count(*) AS n, count(*) - count(price.cost) AS gaps,
                coalesce(sum(price.cost), 0)::DOUBLE AS cost
         FROM bx x JOIN below ON below.t = x.segment_id JOIN bx y ON y.segment_id = below.b
         LEFT JOIN price ON price.official_id = y.stream_crossing_id GROUP BY ALL)
SELECT stream_crossing_id, n AS n_to_fix, gaps AS n_unpriced, cost AS known_cost_1000s, km.km AS km_reopened,
       CASE WHEN gaps = 0 AND cost <> 0 THEN km.km * 1000 / cost END AS gain_m_per_1000
FROM path JOIN km ON km.s = path.segment_id
"""
