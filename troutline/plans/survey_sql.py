"""Reference SQL (DuckDB dialect) for the site-card and fish jobs.

Shared pieces are composed into one statement per job, read against views
named after the input tables.
"""

from troutline.sources.tables import HABITAT_SITES, REPLICATE_FAMILIES

# Full tie-break over the card's own columns, nulls first as Spark orders them.
_CARD_TIEBREAK = ", ".join(
    f"{f.name} NULLS FIRST" for f in HABITAT_SITES.fields if f.name not in ("date_time_start", "local_name")
)


def _parts(col: str) -> str:
    return (
        f"list_filter(string_split_regex(replace(lower(trim({col})), 'ef_', 'ef'), '[^a-z0-9]+'),"
        " lambda p: p <> '')"
    )


def _mean(cols: list[str]) -> str:
    total = " + ".join(f"coalesce({c}, 0)" for c in cols)
    count = " + ".join(f"({c} IS NOT NULL)::INT" for c in cols)
    return f"round(round(CASE WHEN ({count}) > 0 THEN ({total}) / ({count}) END, 9), 1)"


_MEANS = ",\n  ".join(f"{_mean(cols)} AS {name}" for name, cols in REPLICATE_FAMILIES.items())

# Distinct site cards with keys and replicate means; one chosen card per key.
_CARDS = f"""
hs AS (SELECT DISTINCT * FROM habitat_sites),
hk AS (SELECT *, {_parts('local_name')} AS parts FROM hs),
cards AS (
  SELECT *, nullif(array_to_string(parts, '_'), '') AS local_name_clean,
         TRY_CAST(parts[1] AS BIGINT) AS site, parts[2] AS location, parts[3] AS ef,
  {_MEANS}
  FROM hk),
chosen AS (
  SELECT * FROM cards WHERE local_name_clean IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY local_name_clean
                             ORDER BY date_time_start, local_name, {_CARD_TIEBREAK}) = 1),
chosen_noef AS (
  SELECT * FROM cards WHERE local_name_clean IS NOT NULL AND ef IS NULL
  QUALIFY row_number() OVER (PARTITION BY local_name_clean
                             ORDER BY date_time_start, local_name, {_CARD_TIEBREAK}) = 1)"""

_CAPITALISED = (
    "array_to_string(list_transform(string_split(trim(species), ' '), lambda w: regexp_extract(w, '^\\P{L}*') || upper(regexp_extract(w, '\\p{L}')) || regexp_extract(w, '^\\P{L}*\\p{L}(.*)', 1)), ' ')"
)
_STAGE = """CASE WHEN length IS NULL OR species IS NULL OR lower(trim(species)) = 'no fish caught'
                 OR contains(lower(trim(species)), 'sculpin') THEN NULL
            WHEN length <= 65 THEN 'fry' WHEN length <= 110 THEN 'parr' WHEN length <= 140 THEN 'juvenile'
            ELSE 'adult' END"""

# Distinct fish with keys, normalised species, stage and method flag.
_FISH = f"""
fr AS (SELECT DISTINCT * FROM fish_records),
fk AS (SELECT *, {_parts('local_name')} AS parts FROM fr),
fish AS (
  SELECT *, nullif(array_to_string(parts, '_'), '') AS local_name_clean,
         TRY_CAST(parts[1] AS BIGINT) AS site, parts[2] AS location, parts[3] AS ef,
         lower(trim(species)) AS species_lc, {_CAPITALISED} AS species_name,
         coalesce(lower(trim(species)) = 'no fish caught', FALSE) AS is_nfc,
         {_STAGE} AS life_stage,
         coalesce(lower(trim(sampling_method)) = 'electrofishing', FALSE) AS is_ef
  FROM fk),
ef AS (SELECT * FROM fish WHERE is_ef)"""

_EFFORT = """
eff AS (
  SELECT u.local_name_clean, u.passes, e.enclosure, c.site_length, c.channel_width_avg AS width,
         round(round(c.site_length * c.channel_width_avg, 9), 1) AS area_m2
  FROM (SELECT local_name_clean, max(pass_number) AS passes FROM ef GROUP BY local_name_clean) u
  LEFT JOIN (
    SELECT local_name_clean, arg_min(enc, (-n, enc)) AS enclosure
    FROM (SELECT local_name_clean, lower(enclosure) AS enc, count(*) AS n FROM ef
          WHERE enclosure IS NOT NULL GROUP BY ALL)
    GROUP BY local_name_clean) e ON u.local_name_clean = e.local_name_clean
  LEFT JOIN chosen c ON u.local_name_clean = c.local_name_clean)"""

_DENSITY = """
g AS (
  SELECT local_name_clean, species_name, life_stage, pass_number,
         count(*) FILTER (WHERE NOT is_nfc) AS catch, bool_or(is_nfc) AS nfc_group
  FROM ef GROUP BY ALL),
d AS (
  SELECT g.*, eff.passes, eff.area_m2,
         CASE WHEN eff.area_m2 <> 0 THEN round(round(g.catch / eff.area_m2 * 100, 9), 1) END AS density_100m2,
         NOT coalesce(g.catch > 0 AND NOT g.nfc_group AND g.pass_number = eff.passes, FALSE) AS nfc_pass
  FROM g LEFT JOIN eff ON g.local_name_clean = eff.local_name_clean)"""

_ALL_CARD_COLUMNS = ", ".join(f.name for f in HABITAT_SITES.fields)

SITE_KEY_AUDIT_SQL = f"""
WITH k AS (
  SELECT *, replace(replace(lower(trim(local_name)), 'ef_', 'ef'), '-', '_') AS k0 FROM habitat_sites),
r AS (SELECT *, CASE WHEN coalesce(k0, '') <> '' THEN k0 END AS key FROM k),
per_row AS (SELECT key, {_ALL_CARD_COLUMNS}, count(*) AS n FROM r GROUP BY ALL)
SELECT key, sum(n)::BIGINT AS n_rows, count(*) AS n_distinct,
       CASE WHEN key IS NULL THEN 'missing' ELSE 'repeated' END AS problem
FROM per_row GROUP BY key HAVING key IS NULL OR sum(n) >= 2
"""

HABITAT_SUMMARY_SQL = f"""
WITH {_CARDS}
SELECT site, CASE location WHEN 'us' THEN 'Upstream' ELSE 'Downstream' END AS location_label,
       site_length, channel_width_avg, wetted_width_avg, residual_pool_avg, gradient_avg, total_cover,
       lower(habitat_value_rating) AS habitat_value_rating
FROM chosen_noef WHERE location IN ('us', 'ds')
"""

HABITAT_PRIORITIES_SQL = f"""
WITH {_CARDS},
m AS (SELECT * FROM modelled_crossings WHERE model_run_id = (SELECT max(model_run_id) FROM modelled_crossings)),
j AS (
  SELECT c.*, m.st_rearing_km,
         list_filter(string_split(regexp_replace(m.observedspp_upstr, '[{{}}]', '', 'g'), ','),
                     lambda x: x <> '' AND x NOT IN ('CCT', 'SST', 'SP')) AS codes
  FROM chosen_noef c LEFT JOIN m ON c.site = m.stream_crossing_id)
SELECT local_name_clean, site, location, crew_members, site_length AS length_surveyed,
       upper(habitat_value_rating[1]) || habitat_value_rating[2:] AS hab_value,
       CASE lower(trim(priority)) WHEN 'high' THEN 'High' WHEN 'mod' THEN 'Moderate' WHEN 'low' THEN 'Low' END
         AS priority,
       CASE WHEN len(codes) > 0 THEN array_to_string(codes, ', ') END AS species_codes,
       round_even(round(round_even(round(st_rearing_km, 9), 4) * 1000, 9), 0) AS rearing_m
FROM j
"""

SITE_SUBMISSION_SHEETS_SQL = f"""
WITH {_CARDS}
SELECT row_number() OVER (ORDER BY site NULLS LAST, location NULLS LAST, ef NULLS FIRST,
                                   local_name_clean NULLS LAST)::INT AS reference_number,
       local_name_clean, replace(trim(gazetted_names), 'Trib ', 'Tributary ') AS gazetted_name,
       utm_zone, utm_easting, utm_northing, date_time_start::DATE AS survey_date
FROM chosen
"""

FISH_LIFE_STAGE_SQL = f"""
SELECT fish_id, {_STAGE} AS life_stage FROM (SELECT DISTINCT * FROM fish_records)
"""

FISH_TAG_JOIN_SQL = """
WITH fr AS (SELECT DISTINCT * FROM fish_records),
t AS (
  SELECT DISTINCT log_name, line_no,
         CASE WHEN contains(line, 'TAG') THEN trim(regexp_extract(line, '(?s)^(.*?)\\s*TAG\\s*(.*)$', 2)) END
           AS tag_id
  FROM tag_reads),
j AS (SELECT fr.*, t.tag_id FROM fr LEFT JOIN t ON fr.tag_log = t.log_name AND fr.row_id = t.line_no)
SELECT fish_id, tag_id AS pit_tag_id,
       CASE WHEN tag_id IS NOT NULL
            THEN coalesce(comments, '') || '. Pit Tag ID: ' || tag_id || '. Row ID: ' || row_id || '. '
            ELSE comments END AS comments_out
FROM j
"""

ELECTROFISHING_CATCH_SQL = f"""
WITH {_FISH}
SELECT site, location, ef, species_lc AS species, count(*) FILTER (WHERE NOT is_nfc) AS catch
FROM ef GROUP BY ALL
"""

FISH_COLLECTION_SUMMARY_SQL = f"""
WITH {_FISH}
SELECT local_name_clean AS local_name, sampling_method, method_number, pass_number, species_name AS species,
       life_stage, CASE WHEN bool_or(is_nfc) THEN 0 ELSE count(*) END::BIGINT AS total_num,
       min(length) AS min_length, max(length) AS max_length
FROM fish GROUP BY ALL
"""

SAMPLING_EFFORT_SQL = f"""
WITH {_CARDS}, {_FISH}, {_EFFORT}
SELECT local_name_clean AS local_name, passes::INT AS passes, enclosure, site_length, width, area_m2 FROM eff
"""

FISH_DENSITY_SQL = f"""
WITH {_CARDS}, {_FISH}, {_EFFORT}, {_DENSITY}
SELECT local_name_clean AS local_name, species_name AS species, life_stage, pass_number, catch, area_m2,
       density_100m2, nfc_pass
FROM d
"""

MULTIPASS_ABUNDANCE_SQL = f"""
WITH {_CARDS}, {_FISH}, {_EFFORT}, {_DENSITY}
SELECT local_name_clean AS local_name, species_name AS species, life_stage,
       sum(catch)::BIGINT AS total_catch, any_value(passes)::INT AS last_pass,
       coalesce(sum(catch) FILTER (WHERE pass_number = passes), 0)::BIGINT AS last_pass_catch,
       coalesce(sum(catch) FILTER (WHERE pass_number = passes), 0) = 0 AS depleted_flag
FROM d WHERE NOT nfc_group GROUP BY ALL
"""

SPECIES_BY_SITE_SQL = f"""
WITH {_FISH},
firsts AS (
  SELECT local_name_clean, species_lc, min((date_time_start, fish_id, trim(species))) AS f
  FROM fish WHERE NOT is_nfc AND species_lc IS NOT NULL AND local_name_clean IS NOT NULL GROUP BY ALL)
SELECT local_name_clean AS local_name, string_agg(f[3], ', ' ORDER BY f) AS species_list,
       count(*)::INT AS n_species
FROM firsts GROUP BY local_name_clean
"""

WIDTH_CLASS_SHARES_SQL = f"""
WITH {_CARDS}, {_FISH},
x AS (
  SELECT f.species_lc AS species,
         CASE WHEN c.channel_width_avg IS NULL THEN NULL WHEN c.channel_width_avg < 2 THEN '0-2'
              WHEN c.channel_width_avg < 5 THEN '2-5' WHEN c.channel_width_avg < 10 THEN '5-10' ELSE '10+' END
           AS width_class
  FROM fish f LEFT JOIN chosen c ON f.local_name_clean = c.local_name_clean
  WHERE NOT f.is_nfc AND f.species_lc IS NOT NULL),
n AS (SELECT species, width_class, count(*) AS count FROM x GROUP BY ALL)
SELECT species, width_class, count, (sum(count) OVER (PARTITION BY species))::BIGINT AS total_spp,
       round_even(round(count * 100.0 / sum(count) OVER (PARTITION BY species), 9), 0)::INT AS percent
FROM n
"""

LENGTH_HISTOGRAM_SQL = f"""
WITH {_FISH},
x AS (SELECT species_lc AS species, length FROM fish
      WHERE length IS NOT NULL AND species_lc IS NOT NULL AND NOT is_nfc),
lo AS (SELECT floor(min(length) / 5) * 5 AS lo FROM x),
b AS (SELECT species, greatest(ceil((length - lo) / 5), 1) AS k, lo FROM x, lo),
c AS (SELECT species, k, lo, count(*) AS count FROM b GROUP BY ALL)
SELECT species, (lo + (k - 1) * 5)::DOUBLE AS bin_low, (lo + k * 5)::DOUBLE AS bin_high, count,
       count / (sum(count) OVER (PARTITION BY species) * 5.0) AS density
FROM c
"""

DENSITY_BOX_STATS_SQL = f"""
WITH {_CARDS}, {_FISH}, {_EFFORT}, {_DENSITY},
x AS (
  SELECT species_name, life_stage, string_split(local_name_clean, '_')[2] AS location, density_100m2 AS v
  FROM d WHERE NOT nfc_group AND density_100m2 IS NOT NULL),
q AS (
  SELECT species_name, life_stage, location,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3
  FROM x GROUP BY ALL)
SELECT q.species_name AS species, q.life_stage, q.location, q.q1, q.med AS median, q.q3,
       min(x.v) FILTER (WHERE x.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(x.v) FILTER (WHERE x.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE x.v < q.q1 - 1.5 * (q.q3 - q.q1) OR x.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM x JOIN q ON x.species_name IS NOT DISTINCT FROM q.species_name
             AND x.life_stage IS NOT DISTINCT FROM q.life_stage
             AND x.location IS NOT DISTINCT FROM q.location
GROUP BY q.species_name, q.life_stage, q.location, q.q1, q.med, q.q3
"""

# Leslie depletion: OLS of catch per effort on the catch of earlier passes.
DEPLETION_ESTIMATE_SQL = f"""
WITH {_FISH},
u AS (SELECT local_name_clean, pass_number, sum(DISTINCT ef_seconds) AS effort FROM ef
      WHERE pass_number IS NOT NULL GROUP BY ALL),
c AS (
  SELECT local_name_clean, species_lc, pass_number, count(*) AS c FROM ef
  WHERE NOT is_nfc AND species_lc IS NOT NULL AND pass_number IS NOT NULL GROUP BY ALL),
elig AS (SELECT local_name_clean, species_lc FROM c GROUP BY ALL HAVING count(*) >= 3),
df AS (
  SELECT g.*, u.pass_number, coalesce(c.c, 0) AS c, u.effort
  FROM elig g JOIN u ON u.local_name_clean = g.local_name_clean
  LEFT JOIN c ON c.local_name_clean = g.local_name_clean AND c.species_lc = g.species_lc AND c.pass_number = u.pass_number),
k AS (
  SELECT *, coalesce(sum(c) OVER (PARTITION BY local_name_clean, species_lc ORDER BY pass_number
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS kk,
         c::DOUBLE / nullif(effort, 0) AS cpue
  FROM df),
agg AS (
  SELECT local_name_clean, species_lc, count(*)::INT AS passes,
         regr_slope(cpue, kk) AS slope, regr_intercept(cpue, kk) AS intercept, count(cpue) = count(*) AS known
  FROM k GROUP BY ALL)
SELECT local_name_clean AS local_name, species_lc AS species, passes, CASE WHEN known THEN slope END AS slope,
       CASE WHEN known THEN intercept END AS intercept, CASE WHEN known AND slope < 0 THEN -intercept / slope END AS n_hat
FROM agg
"""

FISH_ABOVE_BELOW_SQL = f"""
WITH {_CARDS}, {_FISH}, {_EFFORT},
u AS (SELECT DISTINCT ef.local_name_clean, site, location, CASE WHEN area_m2 > 0 THEN area_m2 END AS area
      FROM ef JOIN eff ON ef.local_name_clean = eff.local_name_clean WHERE site IS NOT NULL AND location IN ('us', 'ds')),
side AS (SELECT site, location, sum(area) AS area FROM u GROUP BY ALL),
f AS (SELECT u.site, u.location, species_lc, count(*) AS fish, count(area) AS measured
      FROM ef JOIN u ON ef.local_name_clean = u.local_name_clean WHERE NOT is_nfc AND species_lc IS NOT NULL GROUP BY ALL)
SELECT k.site, k.species_lc AS species, coalesce(a.fish, 0) AS fish_us, coalesce(b.fish, 0) AS fish_ds,
       coalesce(a.measured, 0) / us.area * 100 AS density_us, coalesce(b.measured, 0) / ds.area * 100 AS density_ds,
       us.site IS NOT NULL AND ds.site IS NOT NULL AND a.fish IS NULL AS only_below
FROM (SELECT DISTINCT site, species_lc FROM f) k
LEFT JOIN f a ON a.site = k.site AND a.species_lc = k.species_lc AND a.location = 'us'
LEFT JOIN f b ON b.site = k.site AND b.species_lc = k.species_lc AND b.location = 'ds'
LEFT JOIN side us ON us.site = k.site AND us.location = 'us'
LEFT JOIN side ds ON ds.site = k.site AND ds.location = 'ds'
"""

FISH_INGEST_SQL = f"""
WITH fr AS (SELECT DISTINCT * FROM fish_records),
fk AS (SELECT *, {_parts('local_name')} AS parts,
              coalesce(lower(trim(species)) = 'no fish caught', FALSE) AS nfc FROM fr)
SELECT fish_id, nullif(array_to_string(parts, '_'), '') AS local_name,
       regexp_replace(trim(species), '\\s+', ' ', 'g') AS species, nfc AS is_nfc, length, pass_number,
       NOT (species IS NULL OR (NOT nfc AND length IS NULL) OR coalesce(length > 1000, FALSE)) AS valid
FROM fk
"""

_WS_GROUPS = []
_pos = 1
for _w in (3, 6, 5, 5, 4, 4, 3, 3, 3, 3, 3, 3):
    _WS_GROUPS.append(f"substr(watershed_code_45_digit, {_pos}, {_w})")
    _pos += _w

SITE_CARD_PREPARE_SQL = f"""
WITH {_CARDS}
SELECT local_name, local_name_clean, site, location, ef,
       CASE WHEN coalesce(time_correct, FALSE) THEN date_time_start
            ELSE (date_time_start AT TIME ZONE 'UTC') AT TIME ZONE 'America/Vancouver' END AS date_time_local,
       channel_width_avg, wetted_width_avg, residual_pool_avg, bankfull_depth_avg, gradient_avg,
       CASE WHEN regexp_full_match(watershed_code_45_digit, '[0-9]{{45}}')
            THEN concat_ws('-', {", ".join(_WS_GROUPS)}) END AS ws_code
FROM cards
"""

COMPLETE_EFFORT_SQL = f"""
WITH {_FISH},
f AS (SELECT local_name_clean AS local_name, lower(trim(sampling_method)) AS sampling_method, method_number, pass_number,
             species_lc, is_nfc FROM fish),
e AS (SELECT DISTINCT local_name, sampling_method, method_number, pass_number FROM f),
s AS (SELECT DISTINCT local_name, sampling_method, method_number, species_lc, TRUE AS found FROM f WHERE NOT is_nfc),
g AS (
  SELECT e.*, CASE WHEN s.found THEN s.species_lc ELSE 'no fish caught' END AS species
  FROM e LEFT JOIN s ON e.local_name IS NOT DISTINCT FROM s.local_name
    AND e.sampling_method IS NOT DISTINCT FROM s.sampling_method AND e.method_number IS NOT DISTINCT FROM s.method_number)
SELECT g.*, count(f.is_nfc) AS catch
FROM g LEFT JOIN f ON NOT f.is_nfc AND g.local_name IS NOT DISTINCT FROM f.local_name
  AND g.sampling_method IS NOT DISTINCT FROM f.sampling_method AND g.method_number IS NOT DISTINCT FROM f.method_number
  AND g.pass_number IS NOT DISTINCT FROM f.pass_number AND g.species IS NOT DISTINCT FROM f.species_lc
GROUP BY ALL
"""

TAG_RECAPTURES_SQL = f"""
WITH {_FISH},
t AS (SELECT fish.*, tags.pit_tag_id FROM fish JOIN ({FISH_TAG_JOIN_SQL}) tags USING (fish_id) WHERE tags.pit_tag_id <> ''),
p AS (
  SELECT *, lag(fish_id) OVER w AS pf, lag(date_time_start) OVER w AS pd, lag(length) OVER w AS pl,
         lag(site) OVER w AS ps, lag(location) OVER w AS po
  FROM t WINDOW w AS (PARTITION BY pit_tag_id ORDER BY date_time_start, fish_id))
SELECT pit_tag_id, fish_id, pf AS previous_fish_id, (date_time_start::DATE - pd::DATE)::INT AS days_between,
       length - pl AS growth_mm, site IS DISTINCT FROM ps OR location IS DISTINCT FROM po AS moved
FROM p WHERE pf IS NOT NULL
"""

LIFE_HISTORY_RANGES_SQL = """
SELECT species, watershed_group_code, life_stage,
       CASE life_stage WHEN 'Migration' THEN 1 WHEN 'Spawning' THEN 2 WHEN 'Incubation' THEN 3 WHEN 'Emergence' THEN 4
                       WHEN 'Outmigration' THEN 5 END AS stage_order, start_date, end_date
FROM life_history
WHERE start_date IS NOT NULL AND life_stage NOT IN ('Rearing', 'Upstream fry migration', 'Overwintering')
  AND species <> 'Pacific Lamprey'
"""
