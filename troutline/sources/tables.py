"""Declared schemas of the survey input tables and a reader for them.

Tables are read with an explicit schema, never inferred: field forms drift
between integer, double and text, and an inferred schema would change with
whatever file happens to be read first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


# Side of an elevation cell.
CELL_M = 100


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, B = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType()
NTZ, TS = TimestampNTZType(), TimestampType()

# Climate-change risk scores recorded on the assessment form, 1 to 3.
CLIMATE_SCORE_COLUMNS = [
    "erosion_issues",
    "embankment_fill_issues",
    "blockage_issues",
    "likelihood_flood_event_affecting_culvert",
    "consequence_flood_event_affecting_culvert",
    "traffic_volume",
    "community_access",
    "cost",
    "constructability",
    "fish_bearing",
    "environmental_impacts",
]

CROSSING_ASSESSMENTS = _schema(
    ("assessment_id", L),
    ("source", S),
    ("pscis_crossing_id", L),
    ("my_crossing_reference", L),
    ("crew_members", S),
    ("date_time_start", NTZ),
    ("time_correct", B),
    ("submitted_at", TS),
    ("utm_zone", I),
    ("easting", D),
    ("northing", D),
    ("stream_name", S),
    ("road_name", S),
    ("road_km_mark", D),
    ("crossing_type", S),
    ("crossing_subtype", S),
    ("diameter_or_span_meters", D),
    ("length_or_width_meters", D),
    ("continuous_embeddedment_yes_no", S),
    ("average_depth_embededdment_meters", D),
    ("resemble_channel_yes_no", S),
    ("backwatered_yes_no", S),
    ("percentage_backwatered", D),
    ("fill_depth_meters", D),
    ("outlet_drop_meters", D),
    ("outlet_pool_depth_0_01m", D),
    ("culvert_slope_percent", D),
    ("downstream_channel_width_meters", D),
    ("stream_slope", D),
    ("beaver_activity_yes_no", S),
    ("fish_observed_yes_no", S),
    ("valley_fill", S),
    ("habitat_value", S),
    ("assess_type_phase1", S),
    ("assess_type_phase2", S),
    ("assess_type_reassessment", S),
    ("moti_chris_culvert_id", L),
    ("moti_chris_culvert_id2", L),
    ("moti_chris_culvert_id3", L),
    *[(c, I) for c in CLIMATE_SCORE_COLUMNS],
    ("assessment_comment", S),
)

CROSSING_IDS = _schema(
    ("external_crossing_reference", L),
    ("stream_crossing_id", L),
    ("issued_at", TS),
)

MODELLED_CROSSINGS = _schema(
    ("stream_crossing_id", L),
    ("model_run_id", I),
    ("segment_id", L),
    ("watershed_group_code", S),
    ("utm_zone", I),
    ("utm_easting", D),
    ("utm_northing", D),
    ("ften_file_type_description", S),
    ("transport_line_type_description", S),
    ("transport_line_surface_description", S),
    ("rail_owner_name", S),
    ("barrier_status", S),
    ("stream_order", I),
    ("st_network_km", D),
    ("st_belowupstrbarriers_network_km", D),
    ("st_spawning_km", D),
    ("st_rearing_km", D),
    ("bt_network_km", D),
    ("bt_belowupstrbarriers_network_km", D),
    ("bt_spawning_km", D),
    ("bt_rearing_km", D),
    ("observedspp_upstr", S),
)

STREAM_SEGMENTS = _schema(
    ("segment_id", L),
    ("downstream_segment_id", L),
    ("watershed_group_code", S),
    ("blue_line_key", L),
    ("wscode", S),
    ("edge_type", S),
    ("length_m", D),
    ("gradient", D),
    ("channel_width_m", D),
    ("fall_height_m", D),
    ("waterbody_area_ha", D),
    ("stream_order", I),
)

# Replicate measurement families on the habitat site card.
REPLICATE_FAMILIES = {
    "channel_width_avg": ["channel_width_m"] + [f"channel_width_m_{i}" for i in range(2, 8)],
    "wetted_width_avg": ["wetted_width_m"] + [f"wetted_width_m_{i}" for i in range(2, 8)],
    "residual_pool_avg": ["residual_pool_depth_m"] + [f"residual_pool_depth_m_{i}" for i in range(2, 8)],
    "bankfull_depth_avg": [f"bankfull_depth_number_{i}_m" for i in range(1, 5)],
    "gradient_avg": [
        "gradient_number_1_percent",
        "gradient_number_2_percent",
        "gradient",
        "gradient_number_4_percent",
    ],
}

HABITAT_SITES = _schema(
    ("local_name", S),
    ("gazetted_names", S),
    ("crew_members", S),
    ("date_time_start", NTZ),
    ("time_correct", B),
    ("utm_zone", I),
    ("utm_easting", D),
    ("utm_northing", D),
    ("watershed_code_45_digit", S),
    *[(c, D) for c in REPLICATE_FAMILIES["channel_width_avg"]],
    *[(c, D) for c in REPLICATE_FAMILIES["wetted_width_avg"]],
    *[(c, D) for c in REPLICATE_FAMILIES["residual_pool_avg"]],
    *[(c, D) for c in REPLICATE_FAMILIES["bankfull_depth_avg"]],
    *[(c, D) for c in REPLICATE_FAMILIES["gradient_avg"]],
    ("avg_channel_width_m", D),
    ("temperature_c", D),
    ("conductivity_m_s_cm", D),
    ("p_h", D),
    ("turbidity", S),
    ("total_cover", S),
    ("site_length", D),
    ("enclosure", S),
    ("habitat_value_rating", S),
    ("priority", S),
    ("feature_type", S),
    ("feature_height_length_method", D),
    ("comments", S),
)

FISH_RECORDS = _schema(
    ("fish_id", L),
    ("local_name", S),
    ("date_time_start", NTZ),
    ("sampling_method", S),
    ("method_number", I),
    ("pass_number", I),
    ("species", S),
    ("length", D),
    ("weight", D),
    ("enclosure", S),
    ("ef_seconds", I),
    ("voltage", I),
    ("frequency", I),
    ("tag_log", S),
    ("row_id", I),
    ("comments", S),
)

TAG_READS = _schema(("log_name", S), ("line_no", I), ("line", S))

DAILY_FLOWS = _schema(("station", S), ("flow_date", DateType()), ("value", D), ("symbol", S))

PHOTO_FILES = _schema(
    ("path", S),
    ("size_bytes", L),
    ("surveyor", S),
    ("create_date", S),
    ("date_time_original", S),
    ("gps_latitude", D),
    ("gps_longitude", D),
)

SPECIES_THRESHOLDS = _schema(
    ("model_run_id", I),
    ("species_code", S),
    ("spawn_gradient_max", D),
    ("rear_gradient_max", D),
    ("spawn_channel_width_min", D),
    ("rear_channel_width_min", D),
    ("access_gradient_max", D),
)

_POINT = StructType([StructField("x", D, True), StructField("y", D, True)])

WATERSHED_AREAS = _schema(
    ("watershed_group_code", S),
    ("watershed_group_name", S),
    ("utm_zone", I),
    ("boundary", ArrayType(ArrayType(_POINT))),
)

ROAD_LINES = _schema(
    ("road_id", L),
    ("client_name", S),
    ("map_label", S),
    ("life_cycle_status_code", S),
    ("utm_zone", I),
    ("line", ArrayType(_POINT)),
)

ELEVATION_CELLS = _schema(
    ("cell_id", L),
    ("utm_zone", I),
    ("cell_x", L),
    ("cell_y", L),
    ("elevation_m", I),
    ("aspect_degrees", I),
    ("segment_id", L),
)

LIFE_HISTORY = _schema(
    ("species", S),
    ("life_stage", S),
    ("watershed_group_code", S),
    ("start_date", DateType()),
    ("end_date", DateType()),
)

SCHEMAS: dict[str, StructType] = {
    "crossing_assessments": CROSSING_ASSESSMENTS,
    "crossing_ids": CROSSING_IDS,
    "modelled_crossings": MODELLED_CROSSINGS,
    "stream_segments": STREAM_SEGMENTS,
    "habitat_sites": HABITAT_SITES,
    "fish_records": FISH_RECORDS,
    "tag_reads": TAG_READS,
    "daily_flows": DAILY_FLOWS,
    "photo_files": PHOTO_FILES,
    "species_thresholds": SPECIES_THRESHOLDS,
    "watershed_areas": WATERSHED_AREAS,
    "road_lines": ROAD_LINES,
    "elevation_cells": ELEVATION_CELLS,
    "life_history": LIFE_HISTORY,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one survey table with its declared schema.

    Parquet column pruning and filter pushdown apply: callers select only the
    columns they use and Catalyst pushes that down to the scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
