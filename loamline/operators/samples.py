"""Match delivered samples to field events.

Joins do not deduplicate: a key that appears twice in a catalog gives its samples two metadata
rows, and so two rows per result. Validation warns about these duplicates but does not remove them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamline.codes import UNRESOLVED, UPLAND_PROTOCOL, WETLAND_PROTOCOL
from loamline.functions import identifiers
from loamline.functions.dates import parse_date
from loamline.operators.joins import semi_join, left_join, materialize_unless_small
from loamline.profiles import per_profile, profile_satisfies
from loamline.sizing import is_small
from loamline.storage import materialize

SAMPLE_KEY = ["delivery_id", "sample_id"]
METADATA_COLUMNS = ("protocol", "site_name", "event_name", "start_date")


def build_roster(lines: DataFrame) -> DataFrame:
    """Return each delivery's distinct (lab ID, sample ID) pairs with the parsed label fields."""
    return parse_sample_labels(
        lines.filter(
            F.col("block_no") == per_profile(lambda profile: profile.roster_block)
        )
        .filter("lab_id IS NOT NULL AND sample_id IS NOT NULL")
        .select("delivery_id", "profile", "lab_id", "sample_id")
        .distinct()
    )


def parse_sample_labels(samples: DataFrame) -> DataFrame:
    """Add ``site_name``, ``derived_event`` and ``date_token``, parsed from ``sample_id``."""
    sample_id = F.col("sample_id")
    return samples.withColumns(
        {
            "site_name": identifiers.site_name(sample_id),
            "derived_event": identifiers.event_name(sample_id),
            "date_token": identifiers.extract_date_token(sample_id),
        }
    )


def with_default_metadata(roster: DataFrame) -> DataFrame:
    """Add the default metadata for samples that have not been matched to an event."""
    return tag_protocol(
        roster.withColumn("start_date", F.lit(None).cast("timestamp_ntz"))
    )


def with_upland_key(roster: DataFrame) -> DataFrame:
    """Add the ``upland_key`` join key, built according to each sample's profile."""
    match_by_name = profile_satisfies(lambda profile: profile.upland_by_name)
    join_key = F.when(match_by_name, _name_join_key("derived_event"))
    return roster.withColumn(
        "upland_key", join_key.otherwise(_site_join_key("date_token"))
    )


def build_upland_lookup(upland_events: DataFrame) -> DataFrame:
    """Index each upland event by both join keys, so that one join covers all profiles."""
    join_keys = F.array(_name_join_key("event_name"), _site_join_key("date_num"))
    lookup = upland_events.select(
        F.explode(join_keys).alias("upland_key"), "start_date"
    )
    return lookup.filter("upland_key IS NOT NULL")


def match_upland(roster: DataFrame, upland_events: DataFrame) -> DataFrame:
    """Add ``protocol``, ``event_name`` and ``start_date`` from the upland catalog."""
    return join_upland_lookup(roster, build_upland_lookup(upland_events))


def join_upland_lookup(roster: DataFrame, lookup: DataFrame) -> DataFrame:
    """Like ``match_upland``, but take a lookup table already keyed by ``upland_key``."""
    matched = left_join(with_upland_key(roster), lookup, ["upland_key"])
    return tag_protocol(matched.drop("upland_key"))


def tag_protocol(matched: DataFrame) -> DataFrame:
    """Set ``protocol`` and ``event_name``, treating only dated upland events as matches.

    The event name comes from the sample label rather than the catalog.
    """
    has_start_date = F.isnotnull("start_date")
    return matched.withColumns(
        {
            "protocol": F.when(has_start_date, UPLAND_PROTOCOL).otherwise(UNRESOLVED),
            "event_name": F.when(has_start_date, F.col("derived_event")).otherwise(
                UNRESOLVED
            ),
        }
    )


def build_wetland_catalog(
    wetland_events: DataFrame, wetland_soil: DataFrame
) -> DataFrame:
    """Join soil bags to their wetland events; ``chem`` is the bag's sample ID."""
    return wetland_events.join(wetland_soil, "event_name")


def match_wetland(samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Apply wetland event metadata. Even an undated wetland event overrides an upland match."""
    bags = catalog.select(F.col("chem").alias("sample_id"), _wetland_visit_struct())
    return _overwrite_from_struct(
        left_join(samples, bags, ["sample_id"]), "visit", "visit IS NOT NULL"
    )


def match_wetland_staged(
    samples: DataFrame, wetland_events: DataFrame, wetland_soil: DataFrame
) -> DataFrame:
    """Like ``match_wetland``, but join only the delivered bags to their events."""
    bags = semi_join(wetland_soil, wetland_events, ["event_name"])
    bag_lookup = bags.selectExpr("chem AS sample_id", "event_name AS bag_event")
    event_lookup = wetland_events.select(
        F.col("event_name").alias("bag_event"), _wetland_visit_struct()
    )
    matched = left_join(
        left_join(samples, bag_lookup, ["sample_id"]), event_lookup, ["bag_event"]
    )
    return _overwrite_from_struct(
        matched.drop("bag_event"), "visit", "visit IS NOT NULL"
    )


def resolve_events(
    roster: DataFrame,
    upland_events: DataFrame,
    wetland_events: DataFrame,
    wetland_soil: DataFrame,
) -> DataFrame:
    """Enrich the roster with metadata from both field catalogs; wetland matches take precedence.

    For a small roster, a large soil table is prefiltered with a semi join to avoid shuffling it.
    Small bag and event tables are joined to the samples separately, because duplicate keys can
    make their join with each other arbitrarily large.
    """
    if is_small(roster) and not is_small(wetland_soil):
        sample_ids = roster.selectExpr("sample_id AS chem")
        wetland_soil = materialize(semi_join(wetland_soil, sample_ids, ["chem"]))
    upland_matched = match_upland(roster, upland_events)
    catalog = build_wetland_catalog(wetland_events, wetland_soil)
    if is_small(catalog):
        return match_wetland_staged(upland_matched, wetland_events, wetland_soil)
    return match_wetland(upland_matched, catalog)


def combine_catalog_visits(
    upland_events: DataFrame, wetland_events: DataFrame
) -> DataFrame:
    """Return one row per protocol and named event, with ``earliest_date`` and ``latest_date``."""
    catalogs = {UPLAND_PROTOCOL: upland_events, WETLAND_PROTOCOL: wetland_events}
    upland, wetland = (
        events.select(F.lit(protocol).alias("protocol"), "event_name", "start_date")
        for protocol, events in catalogs.items()
    )
    return (
        upland.unionByName(wetland)
        .filter("event_name IS NOT NULL")
        .groupBy("protocol", "event_name")
        .agg(
            F.min("start_date").alias("earliest_date"),
            F.max("start_date").alias("latest_date"),
        )
    )


def get_latest_overrides(overrides: DataFrame) -> DataFrame:
    """Return each sample's latest override record and its ``n_entries``. Supports streaming."""
    override_columns = ("protocol", "site_name", "event_name", "start_date_text")
    return (
        overrides.groupBy(*SAMPLE_KEY)
        .agg(
            F.max(F.struct("entered_at", "entry_id", *override_columns)).alias(
                "latest"
            ),
            F.count("*").alias("n_entries"),
        )
        .select(
            *SAMPLE_KEY,
            *(
                f"latest.{name}"
                for name in ("entry_id", *override_columns, "entered_at")
            ),
            "n_entries",
        )
    )


def override_metadata(
    samples: DataFrame, overrides: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Replace each sample's metadata with its latest manual override, and add ``overridden``.

    All four fields are replaced together, nulls included. If ``condition`` is given, only samples
    that satisfy it are overridden.
    """
    override_struct = F.struct(
        "protocol",
        "site_name",
        "event_name",
        parse_date(F.col("start_date_text")).alias("start_date"),
    )
    latest_overrides = get_latest_overrides(overrides).select(
        *SAMPLE_KEY, override_struct.alias("typed")
    )
    return replace_metadata(samples, latest_overrides, condition)


def replace_metadata(
    samples: DataFrame, overrides: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Like ``override_metadata``, but take one ``typed`` metadata struct per sample.

    Rows overridden by this or an earlier call keep their catalog metadata in ``as_matched``.
    """
    has_override = F.isnotnull("typed")
    as_matched = F.when(F.col("overridden"), F.struct(*METADATA_COLUMNS))
    if "as_matched" in samples.columns:
        as_matched = F.coalesce("as_matched", as_matched)
    joined = (
        samples.join(materialize_unless_small(overrides), SAMPLE_KEY, "left")
        .withColumn(
            "overridden",
            has_override if condition is None else has_override & condition,
        )
        .withColumn("as_matched", as_matched)
    )
    return _overwrite_from_struct(joined, "typed", "overridden")


def _overwrite_from_struct(
    samples: DataFrame, struct_col: str, condition: str
) -> DataFrame:
    """Overwrite columns with the same-named fields of ``struct_col`` where ``condition`` holds."""
    replacements = {
        name: F.expr(f"if({condition}, {struct_col}.{name}, {name})")
        for name in samples.schema[struct_col].dataType.names
    }
    return samples.withColumns(replacements).drop(struct_col)


def _wetland_visit_struct() -> Column:
    protocol = F.lit(WETLAND_PROTOCOL).alias("protocol")
    return F.struct(protocol, "event_name", "start_date").alias("visit")


def _name_join_key(event_col: str) -> Column:
    return F.expr(f"concat('name:', {event_col})")


def _site_join_key(date_col: str) -> Column:
    """Build a site and date join key, prefixed with the site name's length to avoid collisions."""
    return F.expr(f"concat(string(length(site_name)), ':', site_name, {date_col})")
