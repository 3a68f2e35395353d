"""Merge conflict resolution between incoming rows (offers) and existing master table rows.

A delivery's version (``issue`` in column names) is its receipt time followed by its ID. Rows that
predate the first load have neither, so they sort before any delivery.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamline.operators.joins import bloom_split, bloom_join, materialize_unless_small
from loamline.sizing import is_small, estimate_task_count
from loamline.storage import materialize

MERGE_KEY = ["event_name", "parameter_raw"]

# ``status`` values for incoming rows. Only ``APPENDED`` rows are written to the table.
APPENDED = "appended"
FAILED = "failed"
BARRED = "barred"
UNRESOLVED = "unresolved"
SUPERSEDED = "superseded"
ALREADY_STORED = "already_stored"

# ``status`` values for a row deleted from the table and for a row restored in its place.
REMOVED = "removed"
RESTORED = "restored"

# ``status`` value for a row deleted as an exact duplicate of a retained row.
DROPPED_COPY = "dropped_copy"

_MIN_KEYS_PER_TASK = 50_000


def assign_initial_status(attempts_df: DataFrame) -> DataFrame:
    """Add a ``status``: ``FAILED`` for rejected attempts and ``APPENDED`` for all others."""
    return attempts_df.withColumn(
        "status", F.when(F.isnull("reason"), APPENDED).otherwise(FAILED)
    )


def filter_by_status(df: DataFrame, status: str) -> DataFrame:
    return df.filter(F.col("status") == status)


def pass_over(offers: DataFrame, condition: Column, status: str) -> DataFrame:
    """Set ``status`` on rows that are still marked ``APPENDED`` and match ``condition``."""
    should_skip = (F.col("status") == APPENDED) & condition
    return offers.withColumn(
        "status", F.when(should_skip, status).otherwise(F.col("status"))
    )


def pass_over_listed(offers: DataFrame, listed: DataFrame, status: str) -> DataFrame:
    """Apply ``pass_over`` to the rows that match a row of ``listed`` on all of its columns."""
    lookup_df = materialize_unless_small(
        listed.distinct().withColumn("is_listed", F.lit(True))
    )
    if is_small(lookup_df):
        joined_df = offers.join(lookup_df, listed.columns, "left")
    elif lookup_df.isEmpty():
        return offers
    else:
        joined_df = bloom_join(offers, lookup_df, listed.columns, "left")
    return pass_over(joined_df, F.col("is_listed"), status).drop("is_listed")


def collect_parameter_sets(df: DataFrame) -> DataFrame:
    """Collect the distinct sets of ``parameters`` that deliveries contain for each visit.

    Each set has the ``earliest`` and ``latest`` version among the deliveries with exactly that set.
    """
    return (
        df.groupBy("event_name", "received_at", "delivery_id")
        .agg(F.sort_array(F.collect_set("parameter_raw")).alias("parameters"))
        .groupBy("event_name", "parameters")
        .agg(
            F.min(_delivery_version()).alias("earliest"),
            F.max(_delivery_version()).alias("latest"),
        )
    )


def find_conflicting_keys(offered: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Find incoming merge keys that occur in several deliveries or are already stored.

    Both inputs come from ``collect_parameter_sets``. Each visit gets a ``contests`` map keyed by
    parameter, with the latest incoming version as ``winner`` and the latest stored version as
    ``holder``. ``is_repeat`` is true if each of the visit's incoming keys comes only from its
    ``holder`` version. A visit's keys are packed into one row in every shuffle.
    """
    n_keys = offered.agg(F.sum(F.size("parameters"))).first()[0] or 0
    existing_df = existing_df.selectExpr("event_name", "parameters", "latest AS held")
    has_conflict = F.expr("earliest < winner OR holder IS NOT NULL")
    conflict_entry = F.when(
        has_conflict, F.struct("parameter_raw", F.struct("winner", "holder"))
    )
    return (
        offered.unionByName(existing_df, allowMissingColumns=True)
        .repartition(
            estimate_task_count(offered, 2 * n_keys, _MIN_KEYS_PER_TASK), "event_name"
        )
        .withColumn("n_claims", F.count("*").over(Window.partitionBy("event_name")))
        .filter("n_claims > 1 OR earliest < latest")
        .withColumn("parameter_raw", F.explode("parameters"))
        .groupBy(*MERGE_KEY)
        .agg(
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("winner"),
            F.max("held").alias("holder"),
        )
        .filter("winner IS NOT NULL")
        .groupBy("event_name")
        .agg(
            F.map_from_entries(F.collect_list(conflict_entry)).alias("contests"),
            F.expr("bool_and(earliest <=> holder AND winner <=> holder) AS is_repeat"),
        )
        .filter("size(contests) > 0")
    )


def get_superseded_keys(contested: DataFrame) -> DataFrame:
    """Return the keys from ``find_conflicting_keys`` whose stored rows must be replaced."""
    conflicts_df = contested.selectExpr(
        "event_name", "explode(contests) AS (parameter_raw, contest)"
    )
    return conflicts_df.filter("contest.winner > contest.holder").select(*MERGE_KEY)


def settle_offers(
    offers: DataFrame, offered: DataFrame, contested: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Resolve merge key conflicts by marking incoming rows that should be skipped.

    A row is ``SUPERSEDED`` if a later delivery, incoming or stored, has its key, and
    ``ALREADY_STORED`` if its key is already stored from the same delivery.

    Returns all incoming rows and the superseded subset. Rows are not shuffled if their visit
    definitely has no conflicts, or is definitely a repeat among the ``offered`` parameter sets.
    """
    incoming_version = F.col("contest.winner")
    stored_version = F.col("contest.holder")

    def resolve_conflicts(df: DataFrame, conflicts_df: DataFrame) -> DataFrame:
        return (
            df.join(conflicts_df, "event_name", "left")
            .withColumn("contest", F.try_element_at("contests", "parameter_raw"))
            .transform(
                pass_over,
                _delivery_version() < F.greatest(incoming_version, stored_version),
                SUPERSEDED,
            )
            .transform(pass_over, _delivery_version() == stored_version, ALREADY_STORED)
            .drop("contests", "contest", "is_repeat")
        )

    if is_small(offers):
        offers = resolve_conflicts(offers, contested)
        return offers, filter_by_status(offers, SUPERSEDED)
    candidate_df, passthrough_df = bloom_split(offers, contested, ["event_name"])
    if not (repeat_visits_df := contested.filter("is_repeat")).isEmpty():
        non_repeat_visits_df = offered.join(repeat_visits_df, "event_name", "left_anti")
        candidate_df, already_stored_df = bloom_split(
            candidate_df, non_repeat_visits_df, ["event_name"]
        )
        passthrough_df = passthrough_df.union(
            pass_over(already_stored_df, F.lit(True), ALREADY_STORED)
        )
    candidate_df = materialize(resolve_conflicts(candidate_df, contested.hint("merge")))
    return candidate_df.unionByName(passthrough_df), filter_by_status(
        candidate_df, SUPERSEDED
    )


def get_vacated_keys(removed_df: DataFrame) -> DataFrame:
    """Return the keys under which removed rows were merged, before any event name correction."""
    event_name = F.coalesce("as_loaded.event_name", "event_name").alias("event_name")
    return removed_df.filter("merged").select(event_name, "parameter_raw").distinct()


def find_rows_to_restore(displaced_df: DataFrame, retained_df: DataFrame) -> DataFrame:
    """Find the displaced rows to restore alongside the rows retained under the same merge keys.

    These are the rows of the latest merged delivery, plus any append-mode or pre-existing rows that
    it would not have replaced. Rows displaced more than once are restored in their latest state.
    """
    versioned_df = displaced_df.withColumn("issue", _delivery_version())
    key_versions_df = versioned_df.groupBy(*MERGE_KEY, "issue").agg(
        F.max("displaced_in").alias("displaced_in"), F.bool_or("merged").alias("merged")
    )
    key_versions_df = materialize(key_versions_df)
    latest_merged_df = (
        key_versions_df.filter("merged")
        .groupBy(*MERGE_KEY)
        .agg(F.max("issue").alias("floor"))
    )
    retained_versions_df = retained_df.select(
        *MERGE_KEY, _delivery_version().alias("issue")
    ).distinct()
    restorable_df = (
        key_versions_df.join(
            materialize_unless_small(latest_merged_df), MERGE_KEY, "left"
        )
        .filter("floor IS NULL OR issue >= floor")
        .join(retained_versions_df, [*MERGE_KEY, "issue"], "left_anti")
    )
    join_keys = [*MERGE_KEY, "issue", "displaced_in"]
    return versioned_df.join(materialize(restorable_df), join_keys, "left_semi").drop(
        "issue"
    )


def _delivery_version() -> Column:
    return F.struct("received_at", "delivery_id")
