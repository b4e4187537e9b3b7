"""Reference SQL (DuckDB dialect) for the report and storage jobs."""

from troutline.plans.crossings_sql import _PRICED, _PRIORITY, _SCORED
from troutline.plans.network_sql import CATCHMENT_STATS_SQL
from troutline.plans.spatial_sql import ROAD_TENURE_NEARBY_SQL
from troutline.plans.survey_sql import _CARDS, _EFFORT, _FISH, HABITAT_PRIORITIES_SQL

PROGRAM_SUMMARY_SQL = f"""
WITH {_SCORED}, {_FISH},
t AS (
  SELECT DISTINCT log_name, line_no,
         CASE WHEN contains(line, 'TAG') THEN trim(regexp_extract(line, '(?s)^(.*?)\\s*TAG\\s*(.*)$', 2)) END
           AS tag_id
  FROM tag_reads),
ft AS (SELECT fish.*, t.tag_id FROM fish LEFT JOIN t ON fish.tag_log = t.log_name AND fish.row_id = t.line_no)
SELECT (SELECT min(date_time_start::DATE) FROM s) AS first_date,
       (SELECT max(date_time_start::DATE) FROM s) AS last_date,
       (SELECT count(*) FROM s WHERE source LIKE 'pscis_phase1%') AS n_phase1,
       (SELECT count(*) FROM s WHERE source LIKE 'pscis_phase2%') AS n_phase2,
       (SELECT count(*) FROM s WHERE source LIKE 'pscis_reassessments%') AS n_reassessed,
       (SELECT count(*) FROM s WHERE barrier_result = 'Barrier') AS n_barrier,
       (SELECT count(*) FROM s WHERE barrier_result = 'Potential') AS n_potential,
       (SELECT count(*) FROM s WHERE barrier_result = 'Passable') AS n_passable,
       (SELECT round_even(round(coalesce(sum(site_length), 0) / 1000, 9), 0)::BIGINT
          FROM (SELECT DISTINCT * FROM habitat_sites)) AS km_surveyed,
       (SELECT count(*) FROM ft WHERE NOT is_nfc AND species IS NOT NULL) AS fish_caught,
       (SELECT count(*) FROM ft WHERE tag_id IS NOT NULL) AS fish_tagged
"""

PERMIT_SUBMISSION_SQL = f"""
WITH {_CARDS}, {_FISH},
g AS (
  SELECT local_name_clean, sampling_method, method_number, pass_number, species_name, life_stage,
         list_sort(list_distinct(list(comments))) AS cs
  FROM fish GROUP BY ALL),
j AS (SELECT g.*, c.comments AS site_comment FROM g LEFT JOIN chosen c ON g.local_name_clean = c.local_name_clean)
SELECT local_name_clean AS local_name, sampling_method, method_number, pass_number, species_name AS species,
       life_stage,
       CASE WHEN site_comment IS NULL AND len(cs) = 0 THEN NULL
            ELSE concat_ws(' ',
                   CASE WHEN site_comment IS NOT NULL THEN 'Site ' || local_name_clean || '. ' || site_comment END,
                   CASE WHEN len(cs) > 0 THEN array_to_string(cs, '; ') END) END AS comments_out
FROM j
"""

EXPORT_BY_PHASE_SQL = """
WITH a AS (SELECT DISTINCT * FROM crossing_assessments),
v AS (SELECT *, CASE WHEN source LIKE 'pscis_phase1%' THEN 1 WHEN source LIKE 'pscis_phase2%' THEN 2
                     WHEN source LIKE 'pscis_reassessments%' THEN 3 END AS phase
      FROM a
      WHERE NOT ((pscis_crossing_id IS NULL AND my_crossing_reference IS NULL)
                 OR easting IS NULL OR northing IS NULL OR utm_zone IS NULL))
SELECT phase, count(*) AS n_rows, min(date_time_start::DATE) AS first_date, max(date_time_start::DATE) AS last_date
FROM v GROUP BY phase
"""

SNAPSHOT_REFRESH_SQL = """
SELECT DISTINCT * FROM modelled_crossings
"""

# Phase 2 barriers: surveyed upstream site length per $1000 (length scale 1).
COST_BENEFIT_PHASE2_SQL = f"""
WITH {_PRICED}, {_CARDS},
up AS (
  SELECT site, any_value(site_length) AS len, any_value(channel_width_avg) AS cw
  FROM chosen WHERE ef IS NULL AND location = 'us' AND site IS NOT NULL GROUP BY site),
q AS (
  SELECT p.*, up.len, up.cw FROM p LEFT JOIN up ON p.official_id = up.site
  WHERE p.source LIKE 'pscis_phase2%' AND p.barrier_result IN ('Barrier', 'Potential'))
SELECT assessment_id, official_id, barrier_result, cost_est_1000s, len AS upstream_length_m,
       cw AS upstream_channel_width_m,
       CASE WHEN cost_est_1000s <> 0 AND len IS NOT NULL
            THEN round_even(round(len / cost_est_1000s, 9), 1) END AS linear_m_per_1000,
       CASE WHEN cost_est_1000s <> 0 AND len IS NOT NULL
            THEN round_even(round(len * downstream_channel_width_meters * 0.5 / cost_est_1000s, 9), 1) END
         AS area_m2_per_1000
FROM q
"""

# One upstream site card per crossing, with its position and comments.
_UPSTREAM_CARD = f"""
uc AS (
  SELECT hp.*, c.utm_zone AS cz, c.utm_easting AS ce, c.utm_northing AS cn, c.comments
  FROM ({HABITAT_PRIORITIES_SQL}) hp JOIN (WITH {_CARDS} SELECT * FROM chosen_noef) c USING (local_name_clean)
  WHERE hp.location = 'us'
  QUALIFY row_number() OVER (PARTITION BY hp.site ORDER BY local_name_clean) = 1)"""

HABITAT_OVERVIEW_SQL = f"""
WITH {_PRICED}, {_UPSTREAM_CARD},
o AS (SELECT * FROM p WHERE assess_type_phase2 = 'Yes' AND official_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY official_id ORDER BY date_time_start DESC, assessment_id DESC) = 1),
roads AS (SELECT assessment_id, concat_ws(' ', nullif(trim(client_name), ''), nullif(trim(map_label), '')) AS label
          FROM ({ROAD_TENURE_NEARBY_SQL}) WHERE road_id IS NOT NULL),
t AS (SELECT assessment_id, string_agg(DISTINCT label, '; ' ORDER BY label) AS tenure FROM roads WHERE label <> '' GROUP BY 1)
SELECT official_id, o.assessment_id, stream_name, road_name, tenure,
       easting::BIGINT || ' ' || northing::BIGINT AS utm, utm_zone, species_codes,
       round_even(round(rearing_m / 1000, 9), 1) AS habitat_gain_km, habitat_value, uc.priority, uc.comments
FROM o LEFT JOIN uc ON uc.site = o.official_id LEFT JOIN t ON t.assessment_id = o.assessment_id
"""

# The layer without its projected position.
CONFIRMATION_MAP_LAYER_SQL = f"""
WITH {_PRICED}, {_UPSTREAM_CARD},
o AS (SELECT * FROM p WHERE source = 'pscis_phase2.xlsm' AND official_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY official_id ORDER BY date_time_start DESC, assessment_id DESC) = 1),
one AS (SELECT site_id, {_PRIORITY} AS word FROM p
        WHERE source LIKE 'pscis_phase1%' AND utm_zone IS NOT NULL AND easting IS NOT NULL AND northing IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY date_time_start DESC, assessment_id DESC) = 1)
SELECT official_id, assessment_id, barrier_result, cost_est_1000s, rearing_m AS upstream_habitat_length_m,
       CASE word WHEN 'high' THEN 'High' WHEN 'mod' THEN 'Moderate' WHEN 'low' THEN 'Low' END AS priority, uc.comments,
       'https://data.example.org/crossing/' || official_id AS data_link
FROM o LEFT JOIN uc ON uc.site = o.official_id LEFT JOIN one ON one.site_id = o.official_id
"""

SITE_SUMMARY_SQL = f"""
WITH {_PRICED}, {_CARDS}, {_FISH}, {_EFFORT},
o AS (SELECT * FROM p WHERE assess_type_phase2 = 'Yes' AND official_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY official_id ORDER BY date_time_start DESC, assessment_id DESC) = 1),
u AS (SELECT ef.site, eff.area_m2, count(*) FILTER (WHERE NOT ef.is_nfc) AS fish
      FROM ef JOIN eff ON ef.local_name_clean = eff.local_name_clean GROUP BY ef.local_name_clean, ef.site, eff.area_m2),
s2 AS (SELECT site, count(*) AS units, sum(area_m2) AS area_fished_m2, sum(fish)::BIGINT AS fish_caught,
              sum(fish) FILTER (WHERE area_m2 > 0) / sum(area_m2) FILTER (WHERE area_m2 > 0) * 100 AS density_100m2
       FROM u GROUP BY site)
SELECT official_id, assessment_id, barrier_result, final_score, area_ha, elev_min, elev_max, elev_median,
       coalesce(units, 0) AS units, area_fished_m2, coalesce(fish_caught, 0) AS fish_caught, density_100m2
FROM o LEFT JOIN ({CATCHMENT_STATS_SQL}) c ON c.stream_crossing_id = official_id LEFT JOIN s2 ON s2.site = official_id
"""
