"""Reconciliation of the audit log against the master table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamline.operators import merging

# Identifies a result. Excludes labels and visit, which maintenance and corrections may change.
RESULT_KEY = ["delivery_id", "block_no", "row_no", "parameter_raw", "value_text"]

_ADDED_STATUSES = (merging.APPENDED, merging.RESTORED)
_REMOVED_STATUSES = (merging.REMOVED, merging.DROPPED_COPY)
_STORED = "stored"
_COUNTED_STATUSES = (*_ADDED_STATUSES, *_REMOVED_STATUSES, _STORED)

_COPIES_PER_STEP = 2**16


def explode_dropped_duplicates(duplicates_df: DataFrame) -> DataFrame:
    """Explode each row into ``n_copies - 1`` rows with ``status`` set to ``DROPPED_COPY``.

    Rows are exploded in two steps to keep arrays bounded for very large groups of duplicates.
    """
    chunk_starts_sql = f"sequence(2L, n_copies, {_COPIES_PER_STEP}L)"
    copy_numbers_sql = (
        f"sequence(copy_no, least(copy_no + {_COPIES_PER_STEP - 1}, n_copies))"
    )
    return (
        duplicates_df.filter("n_copies > 1")
        .withColumn("copy_no", F.explode(F.expr(chunk_starts_sql)))
        .withColumn("copy_no", F.explode(F.expr(copy_numbers_sql)))
        .withColumn("status", F.lit(merging.DROPPED_COPY))
    )


def reconcile_results(audit_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Count the audited additions, audited removals and stored rows for each ``RESULT_KEY``.

    ``n_missing`` counts rows expected from the audit log but absent from the table, and
    ``n_unlogged`` the reverse. Key comparison is null-safe. Rows that predate the first load are
    excluded, because they have no delivery and their insertion was never logged.
    """
    changes_df = audit_df.filter(
        F.col("status").isin(*_ADDED_STATUSES, *_REMOVED_STATUSES)
    ).select(*RESULT_KEY, "status")
    entries_df = changes_df.union(master_df.select(*RESULT_KEY, F.lit(_STORED))).filter(
        "delivery_id IS NOT NULL"
    )
    # Partial aggregation would combine few entries, and a line's results compress well together.
    partitioned_df = entries_df.repartition("delivery_id", "block_no", "row_no")
    counts_df = partitioned_df.groupBy(*RESULT_KEY).agg(
        *(
            F.count_if(F.col("status") == status).alias(f"n_{status}")
            for status in _COUNTED_STATUSES
        )
    )
    n_added, n_removed = (
        sum(F.col(f"n_{status}") for status in statuses)
        for statuses in (_ADDED_STATUSES, _REMOVED_STATUSES)
    )
    shortfall = n_added - n_removed - F.col(f"n_{_STORED}")
    zero = F.lit(0)
    return counts_df.withColumns(
        {
            "n_missing": F.greatest(shortfall, zero),
            "n_unlogged": F.greatest(-shortfall, zero),
        }
    )


def reconcile_deliveries(results_df: DataFrame) -> DataFrame:
    """Sum ``reconcile_results`` by delivery; ``is_balanced`` is true if every result reconciles."""
    sum_exprs = (
        F.sum(name).alias(name) for name in results_df.columns if name not in RESULT_KEY
    )
    totals_df = results_df.groupBy("delivery_id").agg(*sum_exprs)
    return totals_df.withColumn("is_balanced", F.expr("n_missing + n_unlogged = 0"))
