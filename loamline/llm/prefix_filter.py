"""Split skewed buckets with prefix filtering, without losing any matching pair.

Shingles are ranked by document frequency. Two sets that meet the similarity threshold must share a
shingle in their *prefixes*, the few rarest shingles of each (Chaudhuri, Ganti and Kaushik, 2006).
Pages generated from one template collide in the same bucket across many bands, but their prefixes
come from the page-specific content.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamline.llm.corpus import store

# Approximate cost, in comparisons, of shuffling a member to one additional bucket.
COMPARISONS_PER_ROW = 100

_MEMBER_COLUMNS = ["doc_id", "n_shingles", "component_id"]


def compute_shared_prefix(
    shingles: np.ndarray, doc_freqs: np.ndarray, min_percent: int
) -> tuple[np.ndarray, int]:
    """Return the prefix's shared shingles and their total number of occurrences in other sets.

    ``shingles`` must be sorted in ascending order. Shingles unique to this set are omitted.
    """
    max_unmatched = len(shingles) * (100 - min_percent) // 100
    prefix_indices = np.argsort(doc_freqs, kind="stable")[: max_unmatched + 1]
    n_other_docs = doc_freqs[prefix_indices] - 1
    return shingles[prefix_indices[n_other_docs > 0]], int(n_other_docs.sum())


def split_crowded(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Rebucket members so that any two that could match still share a bucket.

    Each row of ``members`` has its bucket's ``n_outsiders``, and ``shingle_sets`` has the ``prefix``
    and ``n_prefix_holders`` of each ``doc_id``. When it is cheaper to do so, a member is moved from
    all its current buckets to one bucket per prefix shingle. Each new bucket contains every member
    with that shingle in its prefix, whether or not that member was also moved.
    """
    rebucket_cost = (
        f"n_prefix_holders + size(prefix) * ({COMPARISONS_PER_ROW}L + size(prefix))"
    )
    decisions = store(
        members.groupBy(*_MEMBER_COLUMNS)
        .agg(F.sum("n_outsiders").alias("n_met"))
        .join(shingle_sets.select("doc_id", "prefix", "n_prefix_holders"), "doc_id")
        .selectExpr(*_MEMBER_COLUMNS, "prefix", f"{rebucket_cost} < n_met AS leaves")
    )
    by_shingle = decisions.select(
        *_MEMBER_COLUMNS, "leaves", F.explode("prefix").alias("bucket")
    )
    prefix_buckets = store(by_shingle.filter("leaves").select("bucket").distinct())
    prefix_members = by_shingle.join(prefix_buckets, "bucket", "left_semi")
    remaining_members = members.join(
        decisions.filter("leaves").select("doc_id"), "doc_id", "left_anti"
    )
    return prefix_members.select("bucket", *_MEMBER_COLUMNS).union(
        remaining_members.select("bucket", *_MEMBER_COLUMNS)
    )
