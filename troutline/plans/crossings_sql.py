"""Reference SQL (DuckDB dialect) stating what the crossing jobs return.

Each constant reads the input tables as views named after them and is used
by the tests as an independent statement of the job's result.
"""

# Distinct assessments with typed flags, scores and result.
_SCORED = """
a AS (SELECT DISTINCT * FROM crossing_assessments),
f AS (
  SELECT *,
    CASE WHEN lower(trim(continuous_embeddedment_yes_no)) = 'yes' THEN TRUE
         WHEN lower(trim(continuous_embeddedment_yes_no)) = 'no' THEN FALSE END AS embedded,
    downstream_channel_width_meters / NULLIF(diameter_or_span_meters, 0) AS stream_width_ratio,
    crossing_type IN ('Open Bottom Structure', 'Ford') AS unscored
  FROM a),
s0 AS (
  SELECT *,
    CASE WHEN crossing_type IS NULL THEN NULL WHEN unscored THEN 0
         WHEN length_or_width_meters < 15 THEN 0 WHEN length_or_width_meters < 30 THEN 3
         WHEN length_or_width_meters IS NOT NULL THEN 6 END AS length_score,
    CASE WHEN crossing_type IS NULL THEN NULL WHEN unscored THEN 0
         WHEN embedded IS NULL THEN NULL WHEN NOT embedded THEN 10
         WHEN average_depth_embededdment_meters IS NULL THEN 5
         WHEN average_depth_embededdment_meters >= 0.3 THEN 0
         WHEN coalesce(diameter_or_span_meters, 0) = 0 THEN NULL
         WHEN average_depth_embededdment_meters >= 0.2 * diameter_or_span_meters THEN 0
         ELSE 5 END AS embed_score,
    CASE WHEN crossing_type IS NULL THEN NULL WHEN unscored THEN 0
         WHEN outlet_drop_meters < 0.15 THEN 0 WHEN outlet_drop_meters < 0.30 THEN 5
         WHEN outlet_drop_meters IS NOT NULL THEN 10 END AS outlet_drop_score,
    CASE WHEN crossing_type IS NULL THEN NULL WHEN unscored THEN 0
         WHEN culvert_slope_percent < 1 THEN 0 WHEN culvert_slope_percent < 3 THEN 5
         WHEN culvert_slope_percent IS NOT NULL THEN 10 END AS culvert_slope_score,
    CASE WHEN crossing_type IS NULL THEN NULL WHEN unscored THEN 0
         WHEN stream_width_ratio < 1.0 THEN 0 WHEN stream_width_ratio < 1.3 THEN 3
         WHEN stream_width_ratio IS NOT NULL THEN 6 END AS stream_width_ratio_score
  FROM f),
s1 AS (
  SELECT *, length_score + embed_score + outlet_drop_score + culvert_slope_score
            + stream_width_ratio_score AS final_score
  FROM s0),
s AS (
  SELECT *, CASE WHEN final_score IS NULL THEN 'Unknown' WHEN final_score < 15 THEN 'Passable'
                 WHEN final_score < 20 THEN 'Potential' ELSE 'Barrier' END AS barrier_result
  FROM s1)"""

BARRIER_SCORING_SQL = f"""
WITH {_SCORED}
SELECT assessment_id, length_score::INT AS length_score, embed_score::INT AS embed_score,
       outlet_drop_score::INT AS outlet_drop_score, culvert_slope_score::INT AS culvert_slope_score,
       stream_width_ratio, stream_width_ratio_score::INT AS stream_width_ratio_score,
       final_score::INT AS final_score, barrier_result
FROM s
"""

# Scored assessments with replacement type and span.
_SIZED = _SCORED + """,
z1 AS (SELECT *, barrier_result IN ('Barrier', 'Potential') AS blk,
              downstream_channel_width_meters AS w, fill_depth_meters AS fd FROM s),
z2 AS (
  SELECT *,
    CASE WHEN blk AND w >= 2 THEN 'OBS' WHEN barrier_result IN ('Passable', 'Unknown') THEN NULL
         ELSE 'SS-CBS' END AS fix0,
    CASE WHEN blk AND w >= 2 THEN 15.0::DOUBLE WHEN barrier_result IN ('Passable', 'Unknown') THEN NULL
         ELSE 3.0::DOUBLE END AS span0
  FROM z1),
z3 AS (SELECT *, CASE WHEN blk AND fd - 3 > 0 THEN 15 + 3 * (fd - 3) ELSE span0 END AS span1 FROM z2),
z4 AS (SELECT *, CASE WHEN span1 < w + 4 AND w > 10 THEN span1 + w - 10 ELSE span1 END AS span2 FROM z3),
sz AS (
  SELECT *,
    CASE WHEN blk AND w > 2 AND w <= 3.5 AND fd > 5 THEN 'SS-CBS' ELSE fix0 END AS crossing_fix_code,
    round_even(round(CASE WHEN blk AND w > 2 AND w <= 3.5 AND fd > 5 THEN 4.5 ELSE span2 END * 2, 9), 0) / 2
      AS recommended_diameter_or_span_meters
  FROM z4)"""

STRUCTURE_SIZING_SQL = f"""
WITH {_SIZED}
SELECT assessment_id, barrier_result, crossing_fix_code,
       recommended_diameter_or_span_meters::DOUBLE AS recommended_diameter_or_span_meters
FROM sz
"""

_LATEST_MODEL = """
m AS (SELECT * FROM modelled_crossings
      WHERE model_run_id = (SELECT max(model_run_id) FROM modelled_crossings)),
rc AS (
  SELECT *,
    lower(split_part(replace(replace(replace(
      coalesce(ften_file_type_description, transport_line_type_description,
               CASE WHEN rail_owner_name IS NOT NULL THEN 'rail' END),
      'Forest Service Road', 'fsr'), 'Road ', ''), 'Special Use Permit, ', 'Permit-Special-'), ' ', 1))
      AS road_class,
    coalesce(transport_line_surface_description,
             CASE WHEN ften_file_type_description IS NOT NULL THEN 'loose' END,
             CASE WHEN rail_owner_name IS NOT NULL THEN 'rail' END) AS road_surface
  FROM m)"""

ROAD_CLASS_SURFACE_SQL = f"""
WITH {_LATEST_MODEL}
SELECT stream_crossing_id, road_class, road_surface FROM rc
"""

_KEYED = """
xw AS (SELECT DISTINCT external_crossing_reference, stream_crossing_id FROM crossing_ids),
kk AS (
  SELECT sz.*, coalesce(sz.pscis_crossing_id, xw.stream_crossing_id) AS official_id,
         sz.pscis_crossing_id IS NULL AND xw.stream_crossing_id IS NOT NULL AS backfilled
  FROM sz LEFT JOIN xw ON sz.my_crossing_reference = xw.external_crossing_reference),
k AS (
  SELECT *, coalesce(official_id, my_crossing_reference) AS site_id,
         coalesce(official_id,
                  CASE WHEN my_crossing_reference >= 1000000000 AND my_crossing_reference < 10000000000
                       THEN my_crossing_reference ELSE my_crossing_reference + 1000000000 END)
           AS aggregated_crossings_id
  FROM kk)"""

CROSSING_KEYS_SQL = f"""
WITH {_SIZED}, {_KEYED}
SELECT assessment_id, official_id, site_id, aggregated_crossings_id, backfilled FROM k
"""

# Replacement rates, thousands of dollars: class, surface, bridge per metre, culvert.
_RATES = """
rates(road_class, road_surface, bridge_rate, culvert_rate) AS (VALUES
  ('fsr', 'rough', 30.0, 100.0), ('fsr', 'loose', 30.0, 100.0),
  ('resource', 'rough', 30.0, 100.0), ('resource', 'loose', 30.0, 100.0),
  ('permit', 'rough', 30.0, 100.0), ('permit', 'loose', 30.0, 100.0),
  ('unclassified', 'rough', 30.0, 100.0), ('unclassified', 'loose', 30.0, 100.0),
  ('permit', 'unknown', 30.0, 100.0),
  ('unclassified', 'paved', 50.0, 150.0), ('unclassified', 'unknown', 50.0, 150.0),
  ('local', 'loose', 100.0, 200.0),
  ('local', 'paved', 200.0, 400.0), ('collector', 'paved', 200.0, 400.0),
  ('arterial', 'paved', 750.0, 1500.0), ('highway', 'paved', 750.0, 1500.0),
  ('rail', 'rail', 750.0, 1500.0))"""

_PRICED = f"""{_SIZED}, {_KEYED}, {_LATEST_MODEL}, {_RATES},
p AS (
  SELECT k.*, rc.road_class, rc.road_surface, rc.st_network_km, rc.st_belowupstrbarriers_network_km,
         rc.watershed_group_code,
         round_even(round(CASE WHEN k.crossing_fix_code = 'SS-CBS' THEN rates.culvert_rate
                         WHEN k.crossing_fix_code = 'OBS'
                           THEN rates.bridge_rate * k.recommended_diameter_or_span_meters END::DOUBLE, 9), 0)
           AS cost_est_1000s
  FROM k LEFT JOIN rc ON k.official_id = rc.stream_crossing_id
  LEFT JOIN rates ON rc.road_class = rates.road_class AND rc.road_surface = rates.road_surface)"""

REPLACEMENT_COST_ESTIMATE_SQL = f"""
WITH {_PRICED}
SELECT assessment_id, official_id, crossing_fix_code,
       recommended_diameter_or_span_meters::DOUBLE AS recommended_diameter_or_span_meters,
       road_class, road_surface, cost_est_1000s FROM p
"""

COST_BENEFIT_PHASE1_SQL = f"""
WITH {_PRICED},
q AS (SELECT *, cost_est_1000s AS c, downstream_channel_width_meters AS w FROM p
      WHERE source LIKE 'pscis_phase1%' AND barrier_result IN ('Barrier', 'Potential'))
SELECT assessment_id, official_id, barrier_result, cost_est_1000s, st_network_km,
       st_belowupstrbarriers_network_km,
       CASE WHEN c <> 0 THEN round_even(round(st_network_km * 1000 / c, 9), 1) END AS gross_linear_m_per_1000,
       CASE WHEN c <> 0 THEN round_even(round(st_network_km * 1000 * w * 0.5 / c, 9), 1) END AS gross_area_m2_per_1000,
       CASE WHEN c <> 0 THEN round_even(round(st_belowupstrbarriers_network_km * 1000 / c, 9), 1) END
         AS net_linear_m_per_1000,
       CASE WHEN c <> 0 THEN round_even(round(st_belowupstrbarriers_network_km * 1000 * w * 0.5 / c, 9), 1) END
         AS net_area_m2_per_1000
FROM q
"""

CLIMATE_RISK_SCORES_SQL = """
WITH a AS (SELECT DISTINCT * FROM crossing_assessments),
c AS (
  SELECT assessment_id,
    erosion_issues + embankment_fill_issues + blockage_issues AS cond,
    likelihood_flood_event_affecting_culvert * consequence_flood_event_affecting_culvert AS flood,
    traffic_volume + community_access + cost + constructability + fish_bearing + environmental_impacts AS prio
  FROM a)
SELECT assessment_id, cond::INT AS condition_rating, flood::INT AS flood_risk,
       (cond + flood)::INT AS vulnerability, prio::INT AS priority_rating,
       (cond + flood + prio)::INT AS overall_rating
FROM c
"""

_PRIORITY = """
CASE WHEN barrier_result = 'Passable' THEN NULL
     WHEN lower(trim(habitat_value)) = 'high' THEN CASE WHEN barrier_result = 'Potential' THEN 'mod' ELSE 'high' END
     WHEN lower(trim(habitat_value)) = 'medium' THEN CASE WHEN barrier_result = 'Potential' THEN 'low' ELSE 'mod' END
     WHEN lower(trim(habitat_value)) = 'low' THEN 'low' END"""

CROSSING_PRIORITY_SQL = f"""
WITH {_SCORED}
SELECT assessment_id, barrier_result, {_PRIORITY} AS priority FROM s
"""

FIX_OPTIONS_SQL = f"""
WITH {_SCORED}
SELECT assessment_id,
  list_filter([
    CASE WHEN downstream_channel_width_meters < 2 AND stream_slope < 8 THEN 'streambed simulation' END,
    CASE WHEN outlet_drop_meters = 0 AND culvert_slope_percent < 1 AND stream_width_ratio < 1
         THEN 'add substrate' END,
    CASE WHEN outlet_drop_meters < 0.3 AND culvert_slope_percent < 2 AND stream_width_ratio < 1.2
         THEN 'backwater' END], lambda x: x IS NOT NULL) AS options
FROM s WHERE crossing_type = 'Closed Bottom Structure'
"""

_WITH_GROUP = """
g AS (SELECT k.*, m.watershed_group_code FROM k LEFT JOIN m ON k.official_id = m.stream_crossing_id)"""

ACTIVITY_COUNTS_WITH_TOTALS_SQL = f"""
WITH {_SIZED}, {_KEYED}, {_LATEST_MODEL}, {_WITH_GROUP},
per AS (
  SELECT watershed_group_code,
         count(*) FILTER (WHERE source LIKE 'pscis_phase1%') AS n_phase1,
         count(*) FILTER (WHERE source LIKE 'pscis_phase2%') AS n_phase2,
         count(*) FILTER (WHERE source LIKE 'pscis_reassessments%') AS n_reassessed,
         count(*) AS n_all
  FROM g GROUP BY watershed_group_code)
SELECT watershed_group_code, n_phase1, n_phase2, n_reassessed, n_all FROM per
UNION ALL
SELECT 'Total', sum(n_phase1)::BIGINT, sum(n_phase2)::BIGINT, sum(n_reassessed)::BIGINT, sum(n_all)::BIGINT FROM per
"""

LATEST_MODEL_RUN_SQL = """
SELECT * FROM modelled_crossings
WHERE model_run_id = (SELECT max(model_run_id) FROM modelled_crossings)
"""

MISSING_FROM_MODEL_SQL = f"""
WITH {_SIZED}, {_KEYED}, {_LATEST_MODEL}
SELECT official_id, count(*) AS n_assessments FROM k
WHERE official_id IS NOT NULL AND official_id NOT IN (SELECT stream_crossing_id FROM m)
GROUP BY official_id
"""

RECONCILE_CROSSWALK_SQL = """
WITH a AS (
  SELECT my_crossing_reference AS reference, pscis_crossing_id AS official_id, count(*) AS na
  FROM (SELECT DISTINCT * FROM crossing_assessments)
  WHERE my_crossing_reference IS NOT NULL AND pscis_crossing_id IS NOT NULL GROUP BY ALL),
b AS (SELECT DISTINCT external_crossing_reference AS reference, stream_crossing_id AS official_id, 1 AS nb
      FROM crossing_ids),
d AS (SELECT coalesce(a.reference, b.reference) AS reference, coalesce(a.official_id, b.official_id) AS official_id,
             coalesce(na, 0) - coalesce(nb, 0) AS diff
      FROM a FULL JOIN b ON a.reference = b.reference AND a.official_id = b.official_id)
SELECT reference, official_id, CASE WHEN diff > 0 THEN 'assessments_only' ELSE 'crosswalk_only' END AS side,
       abs(diff)::BIGINT AS n
FROM d WHERE diff <> 0
"""

SITE_TRACKING_SQL = f"""
WITH {_SIZED}, {_KEYED}, {_LATEST_MODEL}, {_WITH_GROUP},
t AS (SELECT *, {_PRIORITY} AS priority FROM g
      WHERE site_id IS NOT NULL AND watershed_group_code IS NOT NULL),
agg AS (
  SELECT site_id, list_sort(list_distinct(list(year(date_time_start)::INT))) AS years, count(*) AS n_assessments,
         arg_max_null(watershed_group_code, (date_time_start, assessment_id)) AS watershed_group_code,
         arg_max_null(priority, (date_time_start, assessment_id)) AS latest_priority
  FROM t GROUP BY site_id)
SELECT site_id, watershed_group_code, years, n_assessments, latest_priority FROM agg WHERE len(years) >= 2
"""

ASSESSMENT_SUBMISSION_SQL = """
WITH a AS (SELECT DISTINCT * FROM crossing_assessments)
SELECT assessment_id,
  CASE WHEN lower(trim(assess_type_phase1)) = 'yes' THEN 'Phase 1'
       WHEN lower(trim(assess_type_phase2)) = 'yes' THEN 'Phase 2'
       WHEN lower(trim(assess_type_reassessment)) = 'yes' THEN 'Reassessment' END AS phase,
  replace(stream_name, 'Trib ', 'Tributary ') AS stream_name,
  CASE WHEN crossing_subtype = 'Ford' THEN 'Other' ELSE crossing_subtype END AS crossing_subtype,
  coalesce(resemble_channel_yes_no, 'No') AS resemble_channel_yes_no,
  CASE WHEN length_or_width_meters > 99.9 THEN 99.0 ELSE length_or_width_meters END AS length_out,
  CASE WHEN fill_depth_meters > 9.9 THEN 9.9 ELSE fill_depth_meters END AS fill_out,
  trim(coalesce(assessment_comment, ''))
   || CASE WHEN length_or_width_meters > 99.9 THEN ' Length ' || length_or_width_meters::VARCHAR || ' m.' ELSE '' END
   || CASE WHEN fill_depth_meters > 9.9 THEN ' Fill depth ' || fill_depth_meters::VARCHAR || ' m.' ELSE '' END
   || CASE WHEN moti_chris_culvert_id > 1000000 THEN ' Highway culvert ID ' || moti_chris_culvert_id || '.'
           WHEN moti_chris_culvert_id IS NOT NULL THEN ' Highway structure ID ' || moti_chris_culvert_id || '.'
           ELSE '' END
   || CASE WHEN moti_chris_culvert_id2 > 1000000 THEN ' Highway culvert ID ' || moti_chris_culvert_id2 || '.' ELSE '' END
   || CASE WHEN moti_chris_culvert_id3 > 1000000 THEN ' Highway culvert ID ' || moti_chris_culvert_id3 || '.' ELSE '' END
   AS comment_out
FROM a
"""

ASSESSMENT_INGEST_SQL = """
WITH a AS (SELECT DISTINCT * FROM crossing_assessments)
SELECT assessment_id,
  CASE WHEN source LIKE 'pscis_phase1%' THEN 1 WHEN source LIKE 'pscis_phase2%' THEN 2
       WHEN source LIKE 'pscis_reassessments%' THEN 3 END AS phase,
  pscis_crossing_id, my_crossing_reference,
  regexp_replace(trim(stream_name), '\\s+', ' ', 'g') AS stream_name, crossing_type,
  CASE WHEN lower(trim(continuous_embeddedment_yes_no)) = 'yes' THEN TRUE
       WHEN lower(trim(continuous_embeddedment_yes_no)) = 'no' THEN FALSE END AS embedded,
  CASE WHEN lower(trim(backwatered_yes_no)) = 'yes' THEN TRUE
       WHEN lower(trim(backwatered_yes_no)) = 'no' THEN FALSE END AS backwatered,
  date_time_start,
  submitted_at > (date_time_start + INTERVAL 180 DAY) AT TIME ZONE 'UTC' AS is_late,
  NOT ((pscis_crossing_id IS NULL AND my_crossing_reference IS NULL)
       OR easting IS NULL OR northing IS NULL OR utm_zone IS NULL) AS valid
FROM a
"""
