"""Sample a corpus to target weights over a hierarchy of domains, languages and sources."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamline.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_id,
    store,
    materialize_with_cleanup,
    select_texts,
)

LEVELS = ("domain", "lang", "source")
OTHER_DOMAIN = "other"

# Bits in the sampling hash, few enough for a double to represent it exactly.
_DRAW_BITS = 52


@dataclass(frozen=True)
class Mixture:
    """Sampling weights and token budget for a corpus.

    ``domains`` maps each source to its domain; unmapped sources belong to ``OTHER_DOMAIN``. Weights
    are relative to the sibling nodes present in the corpus. They default to 1, and 0 excludes a
    node. The budget is ``budget_tokens``, defaulting to the corpus's total token count. No document
    is sampled more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    budget_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [weight for level in self.levels for weight in level.values()]
        if not all(isfinite(weight) and weight >= 0 for weight in weights):
            raise ValueError("weights must be finite and not negative")
        if self.max_epochs < 1 or (self.budget_tokens or 0) < 0:
            raise ValueError(
                "a mixture needs an epoch and a budget that is not negative"
            )

    @property
    def levels(self) -> tuple[Mapping[str, float], ...]:
        """The weights for each level of the hierarchy, from top to bottom."""
        return self.domain_weights, self.language_weights, self.source_weights


def plan_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Plan which documents to sample, and how often, to meet the mixture's token budget.

    The budget is allocated top-down by weight. A node's shortfall is redistributed to its siblings,
    and to its ancestors' siblings only once those are all exhausted. Each leaf then samples its
    documents epoch by epoch, with a separate seeded order per epoch, until it reaches its budget.
    Tokens are words delimited by ASCII whitespace.

    Returns one row per sampled document and epoch: ``doc_id``, ``domain``, ``lang``, ``source``,
    ``epoch`` (zero-based), ``draw`` (the sort key within the epoch), ``n_tokens`` and ``n_taken``,
    which is below ``n_tokens`` only for a leaf's last document. ``n_taken`` sums to exactly the
    budget, or to the corpus's capacity if that is lower. A null language or source forms its own
    node. Null texts and texts without words are never sampled, a text that exceeds its leaf's budget
    is taken partially, and ties on ``draw`` are broken by ``doc_id``. See the package docstring for
    null and duplicate IDs, extra columns and empty tables.
    """
    domain = _lookup_or_default(mixture.domains, F.col("source"), OTHER_DOMAIN)
    token_counts = store(
        select_texts(docs, "lang", "source").select(
            "doc_id",
            F.array(domain, "lang", "source").alias("path"),
            F.regexp_count("text", F.lit(WORD_PATTERN))
            .cast("bigint")
            .alias("n_tokens"),
        )
    ).filter("n_tokens > 0")
    leaves = store(
        token_counts.groupBy("path").agg(
            F.sum("n_tokens").alias("supply"), F.count("*").alias("n_docs")
        )
    )
    quotas = leaves.join(_allocate_leaf_budgets(leaves, mixture), "path").selectExpr(
        "path",
        "cast(budget div supply AS int) AS full_epochs",
        "budget % supply AS rest",
        "ceil(sqrt(n_docs)) AS n_ranges",
    )
    with_offsets = _with_token_offsets(
        token_counts.join(store(quotas), "path"), mixture.seed
    )
    return (
        with_offsets.withColumn("epoch", F.explode(F.sequence(F.lit(0), "full_epochs")))
        .select(
            "doc_id",
            *(F.col("path")[i].alias(name) for i, name in enumerate(LEVELS)),
            "epoch",
            _sampling_hash(mixture.seed, "epoch").alias("draw"),
            "n_tokens",
            F.expr(
                "if(epoch < full_epochs, n_tokens, least(n_tokens, rest - before)) AS n_taken"
            ),
        )
        .filter("n_taken > 0")
    )


def mix_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Join each row of ``plan_mixture`` to its document, keeping the full text.

    The plan's columns replace any input columns with the same names.
    """
    docs = deduplicate_by_id(docs)
    plan = materialize_with_cleanup(
        docs.sparkSession, lambda: plan_mixture(docs, mixture)
    )
    samples = plan.drop("lang", "source")
    return docs.drop(*(name for name in samples.columns if name != "doc_id")).join(
        samples, "doc_id"
    )


def _allocate_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the ``budget`` for each leaf ``path``, allocated top-down one level at a time."""
    total_budget = F.coalesce(
        F.lit(mixture.budget_tokens), leaves.agg(F.sum("supply")).scalar()
    )
    weights = [
        _lookup_or_default(
            {name: float(value) for name, value in level.items()}, F.col("path")[i], 1.0
        )
        for i, level in enumerate(mixture.levels)
    ]
    included_leaves = leaves.filter(F.least(*weights) > 0)
    budgets = None
    for depth, weight in enumerate(weights):
        nodes = (
            included_leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg((F.sum("supply") * mixture.max_epochs).alias("capacity"))
            .withColumns({"weight": weight, "parent": F.slice("path", 1, depth)})
        )
        if depth:
            nodes = nodes.join(budgets.toDF("parent", "to_share"), "parent")
        else:
            nodes = nodes.withColumn("to_share", total_budget)
        budgets = _allocate_among_siblings(nodes)
    return budgets


def _allocate_among_siblings(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``to_share`` by ``weight``, capping each node at its ``capacity``.

    Nodes are exhausted in ascending order of capacity per unit of weight. Each node yields a
    candidate rate per unit of weight by assuming that all earlier nodes are exhausted; the actual
    rate is the maximum of these. For the remaining nodes, rounding is applied to the running total
    so that no tokens are lost.
    """
    siblings = Window.partitionBy("parent")
    sort_keys = [F.col("capacity") / F.col("weight"), F.col("path")]
    asc_window = siblings.orderBy(*sort_keys)
    desc_window = siblings.orderBy(*(key.desc() for key in sort_keys))
    capacity_before = F.sum("capacity").over(asc_window) - F.col("capacity")
    rate = (F.col("to_share") - capacity_before) / F.sum("weight").over(desc_window)
    exhausted_capacity = F.sum(F.expr("if(exhausted, capacity, 0)")).over(siblings)
    cumulative_fraction = F.try_divide(
        "open_weight", F.max("open_weight").over(siblings)
    )
    share = F.col("running") - F.lag("running", 1, 0).over(asc_window)
    return (
        nodes.withColumn("rate", rate)
        .withColumn("exhausted", sort_keys[0] <= F.max("rate").over(siblings))
        .withColumn(
            "open_weight", F.sum(F.expr("if(exhausted, 0, weight)")).over(asc_window)
        )
        .withColumn(
            "running",
            F.round(
                (F.col("to_share") - exhausted_capacity) * cumulative_fraction
            ).cast("bigint"),
        )
        .withColumn("share", share)
        .selectExpr("path", "if(exhausted, capacity, least(share, capacity)) AS budget")
    )


def _with_token_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``before``, each document's token offset within its leaf's final, partial epoch.

    The prefix sum for a leaf of n documents is split into sqrt(n) hash ranges, so that no single
    task has to sort the whole leaf.
    """
    range_index = F.floor(F.col("draw") / 2**_DRAW_BITS * F.col("n_ranges"))
    bucketed = docs.withColumn("draw", _sampling_hash(seed, "full_epochs")).withColumn(
        "range_no", range_index
    )

    def token_offset(window: Window) -> Column:
        return F.sum("n_tokens").over(window) - F.col("n_tokens")

    range_offsets = (
        bucketed.groupBy("path", "range_no")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn(
            "range_start", token_offset(Window.partitionBy("path").orderBy("range_no"))
        )
        .drop("n_tokens")
    )
    offset_in_range = token_offset(
        Window.partitionBy("path", "range_no").orderBy("draw", "doc_id")
    )
    joined = bucketed.join(range_offsets, ["path", "range_no"])
    return joined.withColumn("before", F.col("range_start") + offset_in_range)


def _sampling_hash(seed: int, epoch_col: str) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), epoch_col, "doc_id"), 64 - _DRAW_BITS
    )


def _lookup_or_default(
    mapping: Mapping[str, str | float], key: Column, default: str | float
) -> Column:
    if not mapping:
        return F.lit(default)
    lookup_map = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.coalesce(F.try_element_at(lookup_map, key), F.lit(default))
