"""Jobs that match delivered samples to field visits."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.codes import UNRESOLVED, UPLAND_PROTOCOL, WETLAND_PROTOCOL
from loamline.functions.text import fold_case_and_spaces
from loamline.operators import samples
from loamline.operators.similarity import match_within_one_edit
from loamline.plans import intake
from loamline.profiles import PROFILES
from loamline.schemas import SAMPLE_METADATA
from loamline.sources.sample_lists import (
    new_lists_folder,
    read_sample_lists,
    write_sample_lists,
)
from loamline.sources.tables import Tables
from loamline.storage import materialize, resolve_output_dir

_MANUAL_PROFILES = [profile for profile in PROFILES if profile.completed_by_hand]


def sample_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delivery's samples with the site, event and date token parsed from their labels."""
    return samples.build_roster(intake.get_block_ids(Tables(spark, data_dir))).drop(
        "profile"
    )


def match_upland_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match samples to upland visits only, before any wetland match takes precedence."""
    tables = Tables(spark, data_dir)
    roster = samples.build_roster(intake.get_block_ids(tables))
    return samples.match_upland(roster, tables.upland_events).select(*SAMPLE_METADATA)


def resolve_sample_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match samples to upland and wetland visits, marking unmatched samples as ``TBD``."""
    return _get_matched_samples(Tables(spark, data_dir)).select(*SAMPLE_METADATA)


def apply_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace matched metadata with each sample's latest manual override, for all profiles."""
    tables = Tables(spark, data_dir)
    overridden = samples.override_metadata(
        _get_matched_samples(tables), tables.sample_overrides
    )
    return overridden.select(*SAMPLE_METADATA, "overridden")


def export_sample_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    in_force: bool = False,
) -> DataFrame:
    """Export the samples of manual-entry profiles to CSV and return the exported rows.

    Metadata comes from the catalog match. With ``in_force``, manual overrides are applied where
    they exist. In both cases, a later import picks up only what was edited after the export.
    """
    tables = intake.restrict_to_profiles(Tables(spark, data_dir), _MANUAL_PROFILES)
    matched = _get_matched_samples(tables)
    export_dir = new_lists_folder(
        spark, resolve_output_dir(spark, "export_sample_metadata", output_dir)
    )
    write_sample_lists(
        intake.completed_samples(tables, matched) if in_force else matched, export_dir
    )
    return read_sample_lists(spark, export_dir).drop("export_id")


def suggest_event_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest catalog entries within an edit distance of one for each unresolved sample.

    The comparison ignores spaces and ASCII case.
    """
    tables = Tables(spark, data_dir)
    unresolved = _get_matched_samples(tables).filter(F.col("event_name") == UNRESOLVED)
    labels_by_protocol = F.create_map(
        F.lit(UPLAND_PROTOCOL),
        fold_case_and_spaces(F.col("derived_event")),
        F.lit(WETLAND_PROTOCOL),
        fold_case_and_spaces(F.col("sample_id")),
    )
    sample_labels = unresolved.select(
        *samples.SAMPLE_KEY, F.explode(labels_by_protocol).alias("protocol", "label")
    )
    sample_labels = materialize(sample_labels.distinct())
    catalog = (
        _select_candidates(tables.upland_events, UPLAND_PROTOCOL, "event_name")
        .unionByName(_select_candidates(tables.wetland_soil, WETLAND_PROTOCOL, "chem"))
        .distinct()
        .withColumn("entry", fold_case_and_spaces(F.col("candidate")))
    )
    fuzzy_matches = match_within_one_edit(
        sample_labels, catalog, ["protocol"], "label", "entry"
    )
    return (
        fuzzy_matches.join(catalog, ["protocol", "entry"])
        .join(sample_labels, ["protocol", "label"])
        .select(*samples.SAMPLE_KEY, "protocol", "candidate", "distance")
    )


def duplicate_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys in lookup tables that would cause join fan-out during a load."""
    tables = Tables(spark, data_dir)
    upland_events = tables.upland_events
    roster = samples.build_roster(intake.get_block_ids(tables))
    # Multiply soil bag counts by visit counts to get the join cardinality without a row-level join.
    visit_counts = tables.wetland_events.groupBy("event_name").agg(
        F.count("*").alias("n_visits")
    )
    bag_counts = tables.wetland_soil.groupBy("event_name", "chem").agg(
        F.count("*").alias("n_bags")
    )
    wetland_counts = bag_counts.join(materialize(visit_counts), "event_name")
    duplicates_per_lookup = (
        _find_duplicate_keys("upland_event", upland_events, "event_name"),
        _find_duplicate_keys(
            "upland_site_date", upland_events, "site_name", second_key="date_num"
        ),
        _find_duplicate_keys(
            "wetland_chem", wetland_counts, "chem", weight="n_bags * n_visits"
        ),
        _find_duplicate_keys("crosswalk", tables.crosswalk, "parameter_native"),
        _find_duplicate_keys("roster", roster, "sample_id", within="delivery_id"),
    )
    return reduce(DataFrame.unionByName, duplicates_per_lookup)


def visits_without_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the visits missing from the master table, with the number of deliveries for each."""
    tables = Tables(spark, data_dir)
    visit_key = ["protocol", "event_name"]
    visits = samples.combine_catalog_visits(tables.upland_events, tables.wetland_events)
    loaded_visits = tables.soil_chemistry.select(*visit_key).distinct()
    delivery_counts = (
        _get_matched_samples(tables)
        .groupBy(*visit_key)
        .agg(F.count_distinct("delivery_id").alias("n"))
    )
    return (
        visits.join(loaded_visits, visit_key, "left_anti")
        .join(delivery_counts, visit_key, "left")
        .select(
            *visit_key,
            F.col("earliest_date").alias("start_date"),
            F.coalesce("n", F.lit(0)).alias("n_deliveries"),
        )
    )


def _get_matched_samples(tables: Tables) -> DataFrame:
    return intake.get_matched_samples(tables, intake.get_block_ids(tables))


def _select_candidates(catalog: DataFrame, protocol: str, column: str) -> DataFrame:
    return catalog.select(
        F.lit(protocol).alias("protocol"), F.col(column).alias("candidate")
    )


def _find_duplicate_keys(
    lookup_name: str,
    df: DataFrame,
    first_key: str,
    second_key: str | None = None,
    within: str | None = None,
    weight: str = "1",
) -> DataFrame:
    keys = [key for key in (within, first_key, second_key) if key]
    return (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.sum(F.expr(weight)).alias("n_rows"))
        .filter("n_rows > 1")
        .select(
            F.lit(lookup_name).alias("lookup"),
            (F.col(within) if within else F.lit(None))
            .cast("bigint")
            .alias("delivery_id"),
            F.col(first_key).alias("first_key"),
            (F.col(second_key) if second_key else F.lit(None))
            .cast("string")
            .alias("second_key"),
            "n_rows",
        )
    )
