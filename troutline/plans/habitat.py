"""Habitat site cards: cleaning, key audit, submission sheet, priorities and
channel summaries.

Site cards are small relative to fish records but arrive with typed key
variants and repeated cards; every job here starts from the distinct card
rows and the normalised site key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troutline.functions.keys import format_watershed_code, with_site_key
from troutline.functions.numeric import round_half_even, round_half_up, row_mean
from troutline.functions.text import TRIBUTARY_RULES, norm_lower, replace_terms, upper_first
from troutline.functions.time import repair_clock
from troutline.operators.joins import left_join_nonnull
from troutline.operators.ordered import number_rows
from troutline.operators.rows import first_per_key
from troutline.plans.crossings import latest_model
from troutline.sources.sinks import write_csv_table
from troutline.sources.tables import REPLICATE_FAMILIES, read_table
from troutline.sources.workspace import job_dir


def site_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct whole site-card rows (cards entered twice collapse)."""
    return read_table(spark, tables_dir, "habitat_sites").distinct()


def prepare_site_cards(cards: DataFrame) -> DataFrame:
    """Keys, local clock, replicate means and formatted watershed code.

    Means ignore missing replicates and are rounded to 0.1 with halves away
    from zero; the stale ``avg_channel_width_m`` form field is not used.
    """
    df = with_site_key(cards)
    means = {name: round_half_up(row_mean(cols), 1) for name, cols in REPLICATE_FAMILIES.items()}
    return df.withColumns(
        {
            "date_time_local": repair_clock("date_time_start", "time_correct"),
            **means,
            "ws_code": format_watershed_code("watershed_code_45_digit"),
        }
    )


PREPARED_COLUMNS = [
    "local_name",
    "local_name_clean",
    "site",
    "location",
    "ef",
    "date_time_local",
    "channel_width_avg",
    "wetted_width_avg",
    "residual_pool_avg",
    "bankfull_depth_avg",
    "gradient_avg",
    "ws_code",
]


def prepared_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_site_cards(site_cards(spark, tables_dir))


def chosen_cards(prepared: DataFrame) -> DataFrame:
    """One card per normalised key: earliest survey start, then smaller raw key."""
    return first_per_key(
        prepared.where(F.col("local_name_clean").isNotNull()),
        ["local_name_clean"],
        ["date_time_start", "local_name"],
    )


def site_card_prepare(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean site cards and write the site table plus a report of repeated keys."""
    out = out_dir or job_dir(spark, "site_card_prepare", tables_dir)
    cleaned = prepared_cards(spark, tables_dir).select(*PREPARED_COLUMNS)
    cleaned.write.mode("overwrite").parquet(f"{out}/sites")
    stored = spark.read.parquet(f"{out}/sites")
    (
        stored.groupBy("local_name_clean")
        .agg(F.count(F.lit(1)).alias("n_cards"))
        .where(F.col("n_cards") > 1)
        .write.mode("overwrite")
        .parquet(f"{out}/repeated_keys")
    )
    return stored


def audit_key(local_name) -> F.Column:
    """Key used to spot missing or repeated site cards."""
    return F.replace(F.replace(norm_lower(local_name), F.lit("ef_"), F.lit("ef")), F.lit("-"), F.lit("_"))


def site_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site keys that are missing or repeated, with row and distinct-row counts.

    Counting distinct whole rows is done as two aggregations (rows, then keys)
    rather than a distinct count over every column.
    """
    raw = read_table(spark, tables_dir, "habitat_sites")
    key = audit_key("local_name")
    keyed = raw.withColumn("key", F.when(F.coalesce(key, F.lit("")) != "", key))
    per_row = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy("key").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return per_key.where(F.col("key").isNull() | (F.col("n_rows") >= 2)).select(
        "key",
        "n_rows",
        "n_distinct",
        F.when(F.col("key").isNull(), F.lit("missing")).otherwise(F.lit("repeated")).alias("problem"),
    )


def sheet_order() -> list[F.Column]:
    """Sheet order: site, location (ds before us), unit (none first), key."""
    return [
        F.col("site").asc_nulls_last(),
        F.col("location").asc_nulls_last(),
        F.col("ef").asc_nulls_first(),
        F.col("local_name_clean").asc_nulls_last(),
    ]


def site_submission_sheets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Provincial location sheet with gap-free reference numbers, written as CSV."""
    chosen = chosen_cards(prepared_cards(spark, tables_dir))
    sheet = number_rows(chosen, sheet_order(), "reference_number").select(
        F.col("reference_number").cast("int").alias("reference_number"),
        "local_name_clean",
        replace_terms(F.trim(F.col("gazetted_names")), TRIBUTARY_RULES).alias("gazetted_name"),
        "utm_zone",
        "utm_easting",
        "utm_northing",
        F.to_date("date_time_start").alias("survey_date"),
    )
    out = out_dir or job_dir(spark, "site_submission_sheets", tables_dir)
    # Numbered once and stored; the CSV sheet and the result read the table.
    sheet.write.mode("overwrite").parquet(f"{out}/location_table")
    sheet = spark.read.parquet(f"{out}/location_table")
    write_csv_table(sheet, f"{out}/location_sheet", order=[F.col("reference_number")])
    return sheet


# Priority words on the card and how the report spells them.
PRIORITY_LABELS = [("high", "High"), ("mod", "Moderate"), ("low", "Low")]
# Species codes left out of upstream species lists (hybrids and unknowns).
EXCLUDED_SPECIES_CODES = ["CCT", "SST", "SP"]


PRIORITY_COLUMNS = [
    "local_name_clean",
    "site",
    "location",
    "crew_members",
    "length_surveyed",
    "hab_value",
    "priority",
    "species_codes",
    "rearing_m",
]


def habitat_priorities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-electrofishing sites with crew, length, value, priority and model habitat."""
    return prioritised_cards(spark, tables_dir).select(*PRIORITY_COLUMNS)


def upstream_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One upstream site card per crossing, the first by site key."""
    cards = prioritised_cards(spark, tables_dir).where((F.col("location") == "us") & F.col("site").isNotNull())
    return first_per_key(cards, ["site"], ["local_name_clean"])


def prioritised_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns of ``habitat_priorities`` with each card's position and comments."""
    cards = chosen_cards(prepared_cards(spark, tables_dir).where(F.col("ef").isNull()))
    model = latest_model(spark, tables_dir).select(
        F.col("stream_crossing_id").alias("_model_id"), "observedspp_upstr", "st_rearing_km"
    )
    df = left_join_nonnull(cards, model, ["site"], ["_model_id"])
    p = norm_lower("priority")
    priority = None
    for word, label in PRIORITY_LABELS:
        priority = F.when(p == word, F.lit(label)) if priority is None else priority.when(p == word, F.lit(label))
    codes = F.filter(
        F.split(F.regexp_replace(F.col("observedspp_upstr"), r"[{}]", ""), ","),
        lambda c: (c != "") & ~c.isin(*EXCLUDED_SPECIES_CODES),
    )
    species = F.when(F.size(codes) > 0, F.array_join(codes, ", "))
    return df.select(
        "local_name_clean",
        "site",
        "location",
        "crew_members",
        F.col("site_length").alias("length_surveyed"),
        upper_first("habitat_value_rating").alias("hab_value"),
        priority.alias("priority"),
        species.alias("species_codes"),
        round_half_even(round_half_even(F.col("st_rearing_km"), 4) * 1000.0, 0).alias("rearing_m"),
        "utm_zone",
        "utm_easting",
        "utm_northing",
        "comments",
    )


def habitat_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel metrics of non-electrofishing sites labelled Upstream / Downstream."""
    cards = chosen_cards(prepared_cards(spark, tables_dir).where(F.col("ef").isNull()))
    label = F.when(F.col("location") == "us", F.lit("Upstream")).when(F.col("location") == "ds", F.lit("Downstream"))
    return cards.where(label.isNotNull()).select(
        "site",
        label.alias("location_label"),
        "site_length",
        "channel_width_avg",
        "wetted_width_avg",
        "residual_pool_avg",
        "gradient_avg",
        "total_cover",
        F.lower("habitat_value_rating").alias("habitat_value_rating"),
    )
