"""Fish records: tags, life stages, collection sheets, catch, effort,
density, multi-pass abundance and depletion estimates.

Fish records are the largest table and one electrofishing unit may hold a
large share of them, so every job aggregates fish first (partial, map-side
aggregation) and joins the much smaller per-unit results to site cards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from troutline.functions.keys import with_site_key
from troutline.functions.numeric import round_half_even, round_half_up
from troutline.functions.text import capitalise_words, col_, is_no_fish, norm_lower, squish
from troutline.operators.joins import left_join_nonnull
from troutline.operators.ordered import number_rows, with_previous
from troutline.operators.rows import bounded_broadcast
from troutline.operators.stage import stage
from troutline.plans.habitat import chosen_cards, prepared_cards
from troutline.sources.sinks import write_csv_table
from troutline.sources.tables import read_table
from troutline.sources.workspace import job_dir

# Fork-length upper bounds (mm, inclusive) of each life stage; longer is adult.
LIFE_STAGE_BREAKS = [(65, "fry"), (110, "parr"), (140, "juvenile")]
ADULT = "adult"


def life_stage(species: str | Column, length: str | Column) -> Column:
    """Life stage from fork length; none for sculpins, empty passes or no length."""
    sp, ln = norm_lower(species), col_(length)
    unstaged = ln.isNull() | sp.isNull() | (sp == "no fish caught") | sp.contains("sculpin")
    out = F.when(unstaged, F.lit(None))
    for bound, stage in LIFE_STAGE_BREAKS:
        out = out.when(ln <= bound, F.lit(stage))
    return out.otherwise(F.lit(ADULT))


def distinct_fish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fish rows with pasted-twice copies collapsed (one row per fish_id)."""
    return read_table(spark, tables_dir, "fish_records").dropDuplicates(["fish_id"])


def keyed_fish(spark: SparkSession, tables_dir: str, copies: bool = False) -> DataFrame:
    """Distinct fish with site key parts, normalised species and life stage.

    With ``copies`` rows pasted twice stay: results that only take minima or
    distinct values are the same without shuffling all fish by id.
    """
    df = with_site_key(read_table(spark, tables_dir, "fish_records") if copies else distinct_fish(spark, tables_dir))
    sp = F.trim(F.col("species"))
    return df.withColumns(
        {
            "species_lc": F.lower(sp),
            "species_name": capitalise_words(sp),
            "is_nfc": is_no_fish("species"),
            "life_stage": life_stage("species", "length"),
            "is_ef": norm_lower("sampling_method") == "electrofishing",
        }
    )


def electrofishing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_fish(spark, tables_dir).where(F.col("is_ef"))


# What tells electrofishing catches apart in effort, density and depletion.
CATCH_KEYS = ["local_name_clean", "site", "location", "species_lc", "species_name", "life_stage", "is_nfc", "pass_number", "ef_seconds"]


def electrofishing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct electrofished fish counted in ``n`` per unit, species, stage, pass, effort and enclosure.

    Stored, so jobs that need several summaries of the catch shuffle the fish
    table once, and a unit with very many fish is a few rows from there on.
    """
    fish = electrofishing(spark, tables_dir)
    return stage(fish.groupBy(*CATCH_KEYS, F.lower("enclosure").alias("enclosure")).agg(F.count(F.lit(1)).alias("n")), "catch")


def fish_life_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Life stage of every distinct fish from its fork length."""
    return distinct_fish(spark, tables_dir).select("fish_id", life_stage("species", "length").alias("life_stage"))


# ---------------------------------------------------------------------------
# Tags
# ---------------------------------------------------------------------------

_TAG_LINE = r"(?s)^(.*?)\s*TAG\s*(.*)$"


def parse_tag_lines(reads: DataFrame) -> DataFrame:
    """Split reader-log lines at the first 'TAG' into date text and tag id."""
    line = F.col("line")
    has_tag = line.contains("TAG")
    return reads.withColumns(
        {
            "date_text": F.trim(F.when(has_tag, F.regexp_extract(line, _TAG_LINE, 1)).otherwise(line)),
            "tag_id": F.when(has_tag, F.trim(F.regexp_extract(line, _TAG_LINE, 2))),
        }
    )


def tag_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    reads = read_table(spark, tables_dir, "tag_reads").dropDuplicates(["log_name", "line_no"])
    return parse_tag_lines(reads)


def with_tags(fish: DataFrame, tags: DataFrame) -> DataFrame:
    """Attach ``pit_tag_id`` by (log, line number); untagged fish skip the join."""
    t = tags.select(F.col("log_name").alias("_log"), F.col("line_no").alias("_line"), F.col("tag_id").alias("pit_tag_id"))
    return left_join_nonnull(fish, t, ["tag_log", "row_id"], ["_log", "_line"])


def fish_tag_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PIT tag of each tagged fish, noted in its comments."""
    df = with_tags(distinct_fish(spark, tables_dir), tag_lines(spark, tables_dir))
    note = F.concat(
        F.coalesce(F.col("comments"), F.lit("")),
        F.lit(". Pit Tag ID: "),
        F.col("pit_tag_id"),
        F.lit(". Row ID: "),
        F.col("row_id").cast("string"),
        F.lit(". "),
    )
    return df.select(
        "fish_id",
        "pit_tag_id",
        F.when(F.col("pit_tag_id").isNotNull(), note).otherwise(F.col("comments")).alias("comments_out"),
    )


def tag_recaptures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days, growth and change of site between successive captures of a PIT tag.

    One row per capture after a tag's first, in order of date and fish id. The
    tag alone tells the fish, whatever log or species was recorded with it.
    """
    tagged = with_tags(distinct_fish(spark, tables_dir), tag_lines(spark, tables_dir)).where(F.col("pit_tag_id") != "")
    captures = with_site_key(tagged).select("pit_tag_id", "fish_id", "date_time_start", "length", "site", "location")
    before = F.col("previous")
    moved = ~(F.col("site").eqNullSafe(before["site"]) & F.col("location").eqNullSafe(before["location"]))
    linked = with_previous(
        captures, "pit_tag_id", ["date_time_start", "fish_id"], ["fish_id", "date_time_start", "length", "site", "location"]
    )
    return linked.where(before.isNotNull()).select(
        "pit_tag_id",
        "fish_id",
        before["fish_id"].alias("previous_fish_id"),
        F.date_diff("date_time_start", before["date_time_start"]).alias("days_between"),
        (F.col("length") - before["length"]).alias("growth_mm"),
        moved.alias("moved"),
    )


# ---------------------------------------------------------------------------
# Collection sheet and catch
# ---------------------------------------------------------------------------

COLLECTION_KEYS = ["local_name_clean", "sampling_method", "method_number", "pass_number", "species_name", "life_stage"]


def collection_groups(fish: DataFrame) -> DataFrame:
    """Count and length range per site, method, pass, species and stage.

    Empty-pass groups ('No Fish Caught') count 0.
    """
    return fish.groupBy(*COLLECTION_KEYS).agg(
        F.when(F.max("is_nfc"), F.lit(0)).otherwise(F.count(F.lit(1))).cast("bigint").alias("total_num"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
    )


def fish_collection_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Individual and collection sheets; returns the collection sheet.

    The de-duplicated, keyed fish (the columns both sheets use) are stored
    once, so the fish table is shuffled for de-duplication only once.
    """
    sheet_cols = ["fish_id", "local_name_clean", "sampling_method", "method_number", "pass_number",
                  "species_name", "length", "weight", "life_stage", "comments", "is_nfc"]
    fish = stage(keyed_fish(spark, tables_dir).select(*sheet_cols), "fish-sheets")
    coll = collection_groups(fish).select(
        F.col("local_name_clean").alias("local_name"),
        "sampling_method",
        "method_number",
        "pass_number",
        F.col("species_name").alias("species"),
        "life_stage",
        "total_num",
        "min_length",
        "max_length",
    )
    out = out_dir or job_dir(spark, "fish_collection_summary", tables_dir)
    individual = fish.select(
        "fish_id",
        F.col("local_name_clean").alias("local_name"),
        "sampling_method",
        "method_number",
        "pass_number",
        F.col("species_name").alias("species"),
        "length",
        "weight",
        "life_stage",
        "comments",
    )
    write_csv_table(individual, f"{out}/individual")
    # The collection table is stored once; the sheet and the result read it.
    coll.write.mode("overwrite").parquet(f"{out}/collection_table")
    coll = spark.read.parquet(f"{out}/collection_table")
    write_csv_table(coll, f"{out}/collection", order=[F.col(c).asc_nulls_last() for c in ["local_name", "sampling_method", "method_number", "pass_number", "species", "life_stage"]])
    return coll


def electrofishing_catch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Electrofishing catch per site, location, unit and species; empty passes count 0."""
    return (
        electrofishing(spark, tables_dir)
        .groupBy("site", "location", "ef", F.col("species_lc").alias("species"))
        .agg(F.count_if(~F.col("is_nfc")).alias("catch"))
    )


def complete_effort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch per pass and species, with a zero where a species was caught in other passes only.

    Averages over passes then count those without fish. A sampling event (site
    key, method and its number) without any fish keeps a row per pass, under
    'no fish caught'.
    """
    event = ["local_name", "sampling_method", "method_number"]
    counts = (
        keyed_fish(spark, tables_dir)
        .groupBy(
            F.col("local_name_clean").alias("local_name"),
            norm_lower("sampling_method").alias("sampling_method"),
            "method_number",
            "pass_number",
            F.col("species_lc").alias("species"),
            "is_nfc",
        )
        .agg(F.count(F.lit(1)).alias("catch"))
    )
    counts = stage(counts, "effort")
    caught = counts.where(~F.col("is_nfc"))
    species = caught.select(*[F.col(c).alias(f"_{c}") for c in event], "species", F.lit(True).alias("any")).distinct()
    passes = counts.select(*event, "pass_number").distinct()
    grid = passes.join(species, [passes[c].eqNullSafe(species[f"_{c}"]) for c in event], "left").select(
        *event,
        "pass_number",
        F.when(F.col("any"), F.col("species")).otherwise(F.lit("no fish caught")).alias("species"),
        F.lit(0).cast("long").alias("catch"),
    )
    rows = caught.select(*grid.columns).unionByName(grid)
    return rows.groupBy(*event, "pass_number", "species").agg(F.sum("catch").alias("catch"))


# ---------------------------------------------------------------------------
# Effort and density
# ---------------------------------------------------------------------------


def unit_effort(catch: DataFrame, cards: DataFrame) -> DataFrame:
    """Per electrofishing unit: passes, usual enclosure, site length, width and area."""
    passes = catch.groupBy("local_name_clean").agg(F.max("pass_number").alias("passes"))
    enc = (
        catch.where(F.col("enclosure").isNotNull())
        .groupBy("local_name_clean", F.col("enclosure").alias("enc"))
        .agg(F.sum("n").alias("n"))
        .groupBy("local_name_clean")
        .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("enc"))).alias("_best"))
        .select("local_name_clean", F.col("_best.enc").alias("enclosure"))
    )
    card = cards.select(
        "local_name_clean",
        "site_length",
        F.col("channel_width_avg").alias("width"),
        "utm_zone",
        "utm_easting",
        "utm_northing",
    )
    df = passes.join(enc, "local_name_clean", "left").join(card, "local_name_clean", "left")
    return df.withColumn("area_m2", round_half_up(F.col("site_length") * F.col("width"), 1))


def sampling_effort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Electrofishing effort per unit: passes, enclosure, length, width and area."""
    eff = unit_effort(electrofishing_counts(spark, tables_dir), chosen_cards(prepared_cards(spark, tables_dir)))
    return eff.select(
        F.col("local_name_clean").alias("local_name"),
        F.col("passes").cast("int").alias("passes"),
        "enclosure",
        "site_length",
        "width",
        "area_m2",
    )


def fished_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``site, area_m2, fish`` per electrofishing unit."""
    per_unit = electrofishing(spark, tables_dir).groupBy("local_name_clean", "site").agg(F.count_if(~F.col("is_nfc")).alias("fish"))
    cards = chosen_cards(prepared_cards(spark, tables_dir))
    area = round_half_up(F.col("site_length") * F.col("channel_width_avg"), 1)
    return per_unit.join(cards.select("local_name_clean", area.alias("area_m2")), "local_name_clean", "left")


def fish_above_below(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fish and their density upstream and downstream of each crossing, by species.

    ``only_below`` marks species caught downstream only where both sides were
    fished: the crossing may hold them back. A side's density counts all of its
    units with a known area, those without the species included.
    """
    counts = electrofishing_counts(spark, tables_dir).where(F.col("site").isNotNull() & F.col("location").isin("us", "ds"))
    area = round_half_up(F.col("site_length") * F.col("channel_width_avg"), 1)
    cards = chosen_cards(prepared_cards(spark, tables_dir)).select("local_name_clean", F.when(area > 0, area).alias("area"))
    units = counts.select("local_name_clean", "site", "location").distinct().join(cards, "local_name_clean", "left")
    units = stage(units, "fished-units")
    sides = ["us", "ds"]
    on = {side: F.col("location") == side for side in sides}
    fished = units.groupBy("site").agg(
        *[F.count_if(on[s]).alias(f"units_{s}") for s in sides], *[F.sum(F.when(on[s], F.col("area"))).alias(f"area_{s}") for s in sides]
    )
    caught = counts.where(~F.col("is_nfc") & F.col("species_lc").isNotNull()).join(
        units.select("local_name_clean", F.col("area").isNotNull().alias("measured")), "local_name_clean"
    )
    n = F.col("n")
    fish = caught.groupBy("site", F.col("species_lc").alias("species")).agg(
        *[F.sum(F.when(on[s], n).otherwise(0)).alias(f"fish_{s}") for s in sides],
        *[F.sum(F.when(on[s] & F.col("measured"), n).otherwise(0)).alias(f"measured_{s}") for s in sides],
    )
    return fish.join(fished, "site").select(
        "site",
        "species",
        "fish_us",
        "fish_ds",
        *[(F.col(f"measured_{s}") / F.col(f"area_{s}") * 100.0).alias(f"density_{s}") for s in sides],
        ((F.col("units_us") > 0) & (F.col("fish_us") == 0)).alias("only_below"),
    )


DENSITY_KEYS = ["local_name_clean", "species_name", "life_stage", "pass_number"]


def density_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch per unit, species, stage and pass with area, density and flags."""
    fish = electrofishing_counts(spark, tables_dir)
    eff = unit_effort(fish, chosen_cards(prepared_cards(spark, tables_dir))).select(
        "local_name_clean", "passes", "area_m2"
    )
    groups = fish.groupBy(*DENSITY_KEYS).agg(
        F.sum(F.when(F.col("is_nfc"), 0).otherwise(F.col("n"))).alias("catch"),
        F.max("is_nfc").alias("nfc_group"),
        F.first("location").alias("location"),
    )
    df = groups.join(eff, "local_name_clean", "left")
    area = F.col("area_m2")
    density = F.when(area.isNotNull() & (area != 0), round_half_up(F.col("catch") / area * 100.0, 1))
    real_last = (F.col("catch") > 0) & ~F.col("nfc_group") & (F.col("pass_number") == F.col("passes"))
    return df.withColumn("density_100m2", density).withColumn("nfc_pass", ~F.coalesce(real_last, F.lit(False)))


def fish_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fish per 100 m2 by electrofishing unit, species, life stage and pass."""
    return density_rows(spark, tables_dir).select(
        F.col("local_name_clean").alias("local_name"),
        F.col("species_name").alias("species"),
        "life_stage",
        "pass_number",
        "catch",
        "area_m2",
        "density_100m2",
        "nfc_pass",
    )


def multipass_abundance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch over all passes per unit, species and stage, flagged when the last pass caught none."""
    d = density_rows(spark, tables_dir).where(~F.col("nfc_group"))
    last = F.col("pass_number") == F.col("passes")
    return d.groupBy("local_name_clean", "species_name", "life_stage").agg(
        F.sum("catch").cast("bigint").alias("total_catch"),
        F.first("passes").cast("int").alias("last_pass"),
        F.coalesce(F.sum(F.when(last, F.col("catch"))), F.lit(0)).cast("bigint").alias("last_pass_catch"),
    ).select(
        F.col("local_name_clean").alias("local_name"),
        F.col("species_name").alias("species"),
        "life_stage",
        "total_catch",
        "last_pass",
        "last_pass_catch",
        (F.col("last_pass_catch") == 0).alias("depleted_flag"),
    )


def depletion_estimate(spark: SparkSession, tables_dir: str, min_passes: int = 3) -> DataFrame:
    """Leslie depletion estimate per unit and species from three or more passes.

    Catch per unit effort of each pass is regressed on the catch of the
    earlier passes; the population is where the line reaches zero catch
    (-intercept / slope). The passes of a unit are those that its rows name,
    empty ones included; they need not start at 1. A slope that does not fall
    gives no estimate, and a pass without recorded effort no line either.
    """
    fish = electrofishing_counts(spark, tables_dir).where(F.col("pass_number").isNotNull())
    passes = fish.groupBy("local_name_clean", "pass_number").agg(F.sum_distinct("ef_seconds").alias("effort"))
    catch = (
        fish.where(~F.col("is_nfc") & F.col("species_lc").isNotNull())
        .groupBy("local_name_clean", "species_lc", "pass_number")
        .agg(F.sum("n").alias("c"))
    )
    # A handful of passes per unit, so they fit in an array of each row.
    fished = passes.groupBy("local_name_clean").agg(F.array_sort(F.collect_list(F.struct("pass_number", "effort"))).alias("passes"))
    caught = catch.groupBy("local_name_clean", "species_lc").agg(
        F.map_from_entries(F.collect_list(F.struct("pass_number", "c"))).alias("caught")
    )
    rows = caught.where(F.size("caught") >= min_passes).join(fished, "local_name_clean")
    rows = rows.select("local_name_clean", "species_lc", F.size("passes").alias("n_passes"), "caught", F.posexplode("passes").alias("i", "p"), "passes")
    count = F.coalesce(F.col("caught")[F.col("p.pass_number")], F.lit(0))
    before = F.aggregate(
        F.slice("passes", F.lit(1), F.col("i")),
        F.lit(0).cast("long"),
        lambda total, p: total + F.coalesce(F.col("caught")[p["pass_number"]], F.lit(0)),
    )
    cpue = F.try_divide(count.cast("double"), F.nullif(F.col("p.effort"), F.lit(0)).cast("double"))
    fits = rows.select("local_name_clean", "species_lc", "n_passes", cpue.alias("cpue"), before.alias("k")).groupBy(
        "local_name_clean", "species_lc"
    ).agg(
        F.max("n_passes").alias("passes"),
        F.regr_slope("cpue", "k").alias("slope"),
        F.regr_intercept("cpue", "k").alias("intercept"),
        (F.count_if(F.col("cpue").isNull()) == 0).alias("known"),
    )
    return fits.select(
        F.col("local_name_clean").alias("local_name"),
        F.col("species_lc").alias("species"),
        "passes",
        F.when(F.col("known"), F.col("slope")).alias("slope"),
        F.when(F.col("known"), F.col("intercept")).alias("intercept"),
        F.when(F.col("known") & (F.col("slope") < 0), -F.col("intercept") / F.col("slope")).alias("n_hat"),
    )


# ---------------------------------------------------------------------------
# Species and size summaries
# ---------------------------------------------------------------------------


def species_lists(fish: DataFrame) -> DataFrame:
    """Species per unit, each once, in order of first catch (time, then fish id)."""
    real = fish.where(~F.col("is_nfc") & F.col("species_lc").isNotNull() & F.col("local_name_clean").isNotNull())
    first = real.groupBy("local_name_clean", "species_lc").agg(
        F.min(F.struct("date_time_start", "fish_id", F.trim("species").alias("name"))).alias("f")
    )
    per_unit = first.groupBy("local_name_clean").agg(F.array_sort(F.collect_list("f")).alias("fs"))
    return per_unit.select(
        F.col("local_name_clean").alias("local_name"),
        F.array_join(F.transform("fs", lambda s: s["name"]), ", ").alias("species_list"),
        F.size("fs").cast("int").alias("n_species"),
    )


def species_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct species caught at each site unit, in first-caught order."""
    return species_lists(keyed_fish(spark, tables_dir, copies=True))


# Channel-width classes (m): (upper bound exclusive, label); wider is the last label.
WIDTH_CLASSES = [(2.0, "0-2"), (5.0, "2-5"), (10.0, "5-10")], "10+"


def width_class_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each species' fish caught at sites of each channel-width class."""
    fish = keyed_fish(spark, tables_dir).where(~F.col("is_nfc") & F.col("species_lc").isNotNull())
    per_unit = fish.groupBy("local_name_clean", "species_lc").agg(F.count(F.lit(1)).alias("n"))
    cards = chosen_cards(prepared_cards(spark, tables_dir)).select("local_name_clean", "channel_width_avg")
    df = left_join_nonnull(per_unit, cards.withColumnRenamed("local_name_clean", "_k"), ["local_name_clean"], ["_k"])
    w = F.col("channel_width_avg")
    steps, top = WIDTH_CLASSES
    cls = F.when(w.isNull(), F.lit(None))
    for bound, label in steps:
        cls = cls.when(w < bound, F.lit(label))
    cls = cls.otherwise(F.lit(top))
    counts = df.groupBy(F.col("species_lc").alias("species"), cls.alias("width_class")).agg(
        F.sum("n").cast("bigint").alias("count")
    )
    totals = counts.groupBy("species").agg(F.sum("count").cast("bigint").alias("total_spp"))
    return counts.join(totals, "species").withColumn(
        "percent", round_half_even(F.col("count") * 100.0 / F.col("total_spp"), 0).cast("int")
    )


BIN_WIDTH_MM = 5.0


def length_histogram(spark: SparkSession, tables_dir: str, width: float = BIN_WIDTH_MM) -> DataFrame:
    """Fork-length histogram per species on shared, right-closed bins."""
    fish = keyed_fish(spark, tables_dir).where(
        F.col("length").isNotNull() & F.col("species_lc").isNotNull() & ~F.col("is_nfc")
    )
    lo = fish.select((F.floor(F.min("length") / width) * width).cast("double")).scalar()
    k = F.greatest(F.ceil((F.col("length") - lo) / F.lit(width)), F.lit(1))
    counts = fish.groupBy(F.col("species_lc").alias("species"), k.alias("k")).agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("species").agg(F.sum("count").alias("total"))
    return counts.join(totals, "species").select(
        "species",
        (lo + (F.col("k") - 1) * F.lit(width)).cast("double").alias("bin_low"),
        (lo + F.col("k") * F.lit(width)).cast("double").alias("bin_high"),
        "count",
        (F.col("count") / (F.col("total") * F.lit(width))).alias("density"),
    )


def density_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of fish density by species, stage and location.

    Quartiles interpolate linearly between order statistics; whiskers reach
    the most extreme densities within 1.5 IQR of the box.
    """
    keys = ["species_name", "life_stage", "location"]
    # Density rows are already aggregated per unit, species, stage and pass;
    # they are stored once and read by both the quartile and whisker passes.
    d = stage(
        density_rows(spark, tables_dir)
        .where(~F.col("nfc_group") & F.col("density_100m2").isNotNull())
        .select(*keys, "density_100m2"),
        "density",
    )
    q = d.groupBy(*keys).agg(F.percentile("density_100m2", [0.25, 0.5, 0.75]).alias("qs")).select(
        *keys,
        F.col("qs")[0].alias("q1"),
        F.col("qs")[1].alias("median"),
        F.col("qs")[2].alias("q3"),
    )
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    x = F.col("density_100m2")
    low, high = F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    qr = q.select(*[F.col(k).alias(f"_q_{k}") for k in keys], "q1", "median", "q3", "iqr")
    dd = d.select(*keys, "density_100m2")
    joined = dd.join(bounded_broadcast(qr), [dd[k].eqNullSafe(qr[f"_q_{k}"]) for k in keys]).drop(*[f"_q_{k}" for k in keys])
    return joined.groupBy(*keys).agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(x >= low, x)).alias("whisker_low"),
        F.max(F.when(x <= high, x)).alias("whisker_high"),
        F.count_if((x < low) | (x > high)).alias("n_outliers"),
    ).select(
        F.col("species_name").alias("species"), "life_stage", "location", "q1", "median", "q3",
        "whisker_low", "whisker_high", "n_outliers",
    )


# ---------------------------------------------------------------------------
# Ingest and review sample
# ---------------------------------------------------------------------------

MAX_PLAUSIBLE_LENGTH_MM = 1000.0


def clean_fish(raw: DataFrame) -> DataFrame:
    df = with_site_key(raw.dropDuplicates(["fish_id"]))
    nfc = is_no_fish("species")
    invalid = (
        F.col("species").isNull()
        | (~nfc & F.col("length").isNull())
        | F.coalesce(F.col("length") > MAX_PLAUSIBLE_LENGTH_MM, F.lit(False))
    )
    return df.select(
        "fish_id",
        F.col("local_name_clean").alias("local_name"),
        squish("species").alias("species"),
        nfc.alias("is_nfc"),
        "length",
        "pass_number",
        (~invalid).alias("valid"),
    )


def fish_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean fish table plus a quarantine of unusable rows; reruns give the same tables."""
    out = out_dir or job_dir(spark, "fish_ingest", tables_dir)
    staged = f"{out}/_staged"
    clean_fish(read_table(spark, tables_dir, "fish_records")).write.mode("overwrite").parquet(staged)
    s = spark.read.parquet(staged)
    s.where("valid").write.mode("overwrite").parquet(f"{out}/fish")
    s.where("NOT valid").write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/fish").unionByName(spark.read.parquet(f"{out}/quarantine"))


def qa_tag_sample(spark: SparkSession, tables_dir: str, prop: float = 0.15, seed: int = 1234) -> DataFrame:
    """Repeatable sample of exactly floor(n * prop) tagged fish for manual checks.

    Fish are ranked by a seeded hash of their id, so the choice depends only
    on the seed and the ids, and adding fish never reorders the others.
    """
    tagged = distinct_fish(spark, tables_dir).where(F.col("row_id").isNotNull())
    k = tagged.select(F.floor(F.count(F.lit(1)) * F.lit(prop))).scalar()
    ranked = number_rows(
        tagged.withColumn("_h", F.xxhash64(F.lit(seed), F.col("fish_id"))),
        [F.col("_h"), F.col("fish_id")],
        "_rank",
    )
    return ranked.where(F.col("_rank") <= k).select("fish_id", "local_name", "row_id", "length", "weight").orderBy("row_id", "fish_id")


# ---------------------------------------------------------------------------
# Life history
# ---------------------------------------------------------------------------

# Stages in the order of the life-history chart, and stages it leaves out.
CHART_STAGES = ["Migration", "Spawning", "Incubation", "Emergence", "Outmigration"]
UNCHARTED_STAGES = ["Rearing", "Upstream fry migration", "Overwintering"]


def life_history_ranges(
    spark: SparkSession, tables_dir: str, excluded_species: tuple[str, ...] = ("Pacific Lamprey",)
) -> DataFrame:
    """Dated life-stage ranges per species and watershed group, in stage order."""
    shown = read_table(spark, tables_dir, "life_history").where(
        F.col("start_date").isNotNull()
        & F.col("life_stage").isNotNull()
        & ~F.col("life_stage").isin(*UNCHARTED_STAGES)
        & ~F.col("species").isin(*excluded_species)
    )
    return shown.select(
        "species",
        "watershed_group_code",
        "life_stage",
        F.nullif(F.array_position(F.lit(CHART_STAGES), F.col("life_stage")), F.lit(0)).cast("int").alias("stage_order"),
        "start_date",
        "end_date",
    ).orderBy(F.col("stage_order").asc_nulls_last())
