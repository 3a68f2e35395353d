"""Exact similarity joins that avoid an all-pairs comparison."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamline.operators.joins import materialize_unless_small
from loamline.sizing import repartition_small_scan, estimate_task_count
from loamline.storage import materialize

# Each element is identified by two independent 64-bit hashes.
_ELEMENT_KEY = ["hash_1", "hash_2"]

# Number of hash bits used to break ties between elements of similar frequency.
_TIE_BREAK_BITS = 6

# Target number of owners of identical sets per tile (salt bucket) when expanding pairs.
COPIES_PER_TILE = 256

# Upper bound on the average number of elements per array in an intersection.
ELEMENTS_PER_SLICE = 8192

# Minimum number of character positions that justifies the overhead of a task.
MIN_POSITIONS_PER_TASK = 50_000


def match_within_one_edit(
    probes: DataFrame, catalog: DataFrame, keys: Sequence[str], probe: str, entry: str
) -> DataFrame:
    """Return the distinct pairs of ``probe`` and ``entry`` strings at edit ``distance`` 0 or 1.

    Both sides must match on ``keys``. Two strings are within one edit if and only if they share a
    prefix and a suffix separated by at most one character, so they are joined on a hash of that
    pattern. The cost is linear in string length, however many entries share a prefix or a suffix.
    """
    probes = _assign_text_ids(probes, keys, probe)
    entries = _assign_text_ids(catalog, keys, entry)
    n_probe_positions = _count_positions(probes, probe)
    n_entry_positions = _count_positions(entries, entry)
    n_tasks = estimate_task_count(
        entries, 2 * (n_probe_positions + n_entry_positions), MIN_POSITIONS_PER_TASK
    )
    probe_signatures = _build_edit_signatures(
        probes, keys, probe, n_probe_positions
    ).repartition(n_tasks, "pattern")
    entry_signatures = _build_edit_signatures(
        entries, keys, entry, n_entry_positions
    ).repartition(n_tasks, "pattern")
    # Without the hint, the planner sizes the signatures like their input and would broadcast them.
    candidates = _side(probe_signatures.hint("shuffle_hash"), "a", "text_id").join(
        _side(entry_signatures, "b", "text_id"), "pattern"
    )
    return (
        materialize(candidates.drop("pattern").distinct())
        .join(_side(probes, "a", "text_id"), "text_id_a")
        .join(_side(entries, "b", "text_id"), [*keys, "text_id_b"])
        .select(*keys, probe, entry, F.levenshtein(probe, entry, 1).alias("distance"))
        .filter("distance >= 0")
    )


def find_similar_sets(
    rows: DataFrame, owner: str, element: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return pairs ``owner_a`` < ``owner_b`` whose Jaccard ``similarity`` meets ``threshold``.

    Identical sets are deduplicated first, so a group of duplicates costs no more than a single set
    until its pairs are expanded. Prefix filtering then compares two sets only if they share one of
    their rarest elements, which every pair that meets the threshold must.
    """
    elements = materialize(
        rows.select(
            F.col(owner).alias("owner"),
            F.xxhash64(*element).alias("hash_1"),
            F.xxhash64(F.lit(1), *element).alias("hash_2"),
        ).distinct()
    )
    owners = materialize(_group_identical_sets(elements))
    distinct_sets = owners.filter("owner = set_id").select(
        "owner", "set_id", "size", "n_copies"
    )
    shared = materialize(
        _find_shared_elements(elements.join(distinct_sets.drop("n_copies"), "owner"))
    )

    similar_pairs = _verified(
        _generate_candidate_pairs(shared, threshold), shared, threshold
    )
    identical_pairs = distinct_sets.filter("n_copies > 1").selectExpr(
        "set_id AS set_id_a", "set_id AS set_id_b", "1D AS similarity"
    )
    return _expand_to_owner_pairs(similar_pairs.unionByName(identical_pairs), owners)


def _assign_text_ids(rows: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
    """Materialize the distinct non-null strings with a surrogate key, ``text_id``."""
    texts = rows.select(*keys, text).filter(F.col(text).isNotNull()).distinct()
    return materialize(texts.withColumn("text_id", F.monotonically_increasing_id()))


def _count_positions(texts: DataFrame, text: str) -> int:
    return texts.agg(F.sum(F.length(text) + 1)).first()[0] or 0


def _build_edit_signatures(
    texts: DataFrame, keys: Sequence[str], text: str, n_positions: int
) -> DataFrame:
    """Emit two signatures per position: a wildcard replacing the character, and one before it.

    Prefixes are hashed by offset from the start and suffixes by offset from the end, each as a
    running XOR. A sentinel character is appended to cover insertions at the end of the string.
    """
    terminated_text = F.concat(text, F.lit("$"))
    repartitioned = texts.repartition(
        estimate_task_count(texts, n_positions, MIN_POSITIONS_PER_TASK), "text_id"
    )
    annotated = repartitioned.withColumns(
        {"length": F.length(terminated_text), "key_hash": F.xxhash64(F.lit(0), *keys)}
    )
    characters = annotated.select(
        "*", F.posexplode(F.split(terminated_text, "")).alias("place", "symbol")
    )
    hashed = characters.selectExpr(
        "key_hash",
        "text_id",
        "place",
        "xxhash64(place, symbol) AS from_front",
        "xxhash64(place - length, symbol) AS from_back",
    )
    text_window = Window.partitionBy("text_id").orderBy("place")
    running_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_hash = (
        F.bit_xor("from_front").over(running_window).bitwiseXOR(F.col("from_front"))
    )
    suffix_hash = (
        F.bit_xor("from_back")
        .over(full_window)
        .bitwiseXOR(F.bit_xor("from_back").over(running_window))
    )
    context_hash = prefix_hash.bitwiseXOR(suffix_hash).bitwiseXOR(F.col("key_hash"))
    return hashed.withColumn("around", context_hash).selectExpr(
        "text_id", "explode(array(around, around ^ from_back)) AS pattern"
    )


def _group_identical_sets(elements: DataFrame) -> DataFrame:
    """Return each owner's ``size``, the ``set_id`` shared by identical sets, and ``n_copies``."""
    digest_columns = ["size", *_ELEMENT_KEY]
    owners = materialize(
        elements.groupBy("owner").agg(
            F.count("*").alias("size"),
            *(F.bit_xor(name).alias(name) for name in _ELEMENT_KEY),
        )
    )
    distinct_sets = owners.groupBy(*digest_columns).agg(
        F.min("owner").alias("set_id"), F.count("*").alias("n_copies")
    )
    return owners.join(materialize(distinct_sets), digest_columns).drop(*_ELEMENT_KEY)


def _find_shared_elements(members: DataFrame) -> DataFrame:
    """Keep elements found in multiple sets; add ``element_id`` and ``rarity`` (lower is rarer)."""
    tie_break = F.shiftrightunsigned("hash_1", 64 - _TIE_BREAK_BITS)
    rarity = F.shiftleft(F.floor(F.log2("count")), _TIE_BREAK_BITS) + tie_break
    shared_counts = members.groupBy(*_ELEMENT_KEY).count().filter("count > 1")
    element_id = F.monotonically_increasing_id().alias("element_id")
    rarities = materialize(
        shared_counts.select(*_ELEMENT_KEY, element_id, rarity.alias("rarity"))
    )
    return members.join(rarities, _ELEMENT_KEY).drop("owner")


def _meets_threshold(part: Column, total: Column, threshold: Fraction) -> Column:
    return part * threshold.denominator >= total * threshold.numerator


def _side(rows: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return rows.withColumnsRenamed({name: f"{name}_{suffix}" for name in columns})


def _generate_candidate_pairs(shared: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate set pairs by prefix filtering, with elements ordered rarest first.

    A pair qualifies if enough elements remain from its rarest common one to meet the threshold.
    At threshold t the larger set must share a fraction t of its elements, and the smaller
    2t / (1 + t). Sets with a large overlap but too many unique elements each are never paired.
    """

    def prefix_cutoff(min_overlap: Fraction) -> Column:
        has_enough_remaining = _meets_threshold(
            F.col("n_from_here"), F.col("size"), min_overlap
        )
        return F.max(F.when(has_enough_remaining, F.col("rarity")))

    most_frequent_first = Window.partitionBy("set_id").orderBy(F.desc("rarity"))
    cutoffs = materialize(
        shared.groupBy("set_id", "size", "rarity")
        .count()
        .withColumn("n_from_here", F.sum("count").over(most_frequent_first))
        .groupBy("set_id")
        .agg(
            prefix_cutoff(2 * threshold / (1 + threshold)).alias("as_smaller"),
            prefix_cutoff(threshold).alias("as_larger"),
        )
        .filter("as_larger IS NOT NULL")
    )
    with_cutoffs = shared.join(cutoffs, "set_id")
    smaller_prefixes, larger_prefixes = (
        with_cutoffs.filter(f"rarity <= {cutoff_col}").select(
            "set_id", "size", *_ELEMENT_KEY
        )
        for cutoff_col in ("as_smaller", "as_larger")
    )
    return (
        _side(smaller_prefixes, "a", "set_id", "size")
        .join(_side(larger_prefixes, "b", "set_id", "size"), _ELEMENT_KEY)
        .filter("size_a < size_b OR size_a = size_b AND set_id_a < set_id_b")
        .filter(_meets_threshold(F.col("size_a"), F.col("size_b"), threshold))
        .drop(*_ELEMENT_KEY)
        .distinct()
    )


def _verified(
    candidates: DataFrame, shared: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the candidate pairs that meet the threshold, by intersecting their element arrays.

    Very large sets are hash-partitioned into slices. A pair uses the slice count of its larger
    set, ``b``, so each set is sliced at every count up to that of its largest possible match.
    """

    def slice_bits(size: Column) -> Column:
        return F.ceil(F.log2(F.greatest(size / ELEMENTS_PER_SLICE, F.lit(1)))).cast(
            "int"
        )

    max_match_size = F.col("size") * threshold.denominator / threshold.numerator
    slice_bits_range = F.sequence(slice_bits(F.col("size")), slice_bits(max_match_size))
    slices = materialize_unless_small(
        shared.withColumn("bits", F.explode(slice_bits_range))
        .withColumn("slice", F.expr("pmod(hash_2, shiftleft(1L, bits))"))
        .groupBy("set_id", "bits", "slice")
        .agg(F.collect_list("element_id").alias("elements"))
    )
    intersection_size = F.col("n_common")
    union_size = F.col("size_a") + F.col("size_b") - intersection_size
    return (
        repartition_small_scan(candidates, "set_id_a", "set_id_b")
        .withColumn("bits", slice_bits(F.col("size_b")))
        .join(_side(slices, "a", "set_id", "elements"), ["set_id_a", "bits"])
        .join(_side(slices, "b", "set_id", "elements"), ["set_id_b", "bits", "slice"])
        .groupBy(*candidates.columns)
        .agg(
            F.sum(F.size(F.array_intersect("elements_a", "elements_b"))).alias(
                "n_common"
            )
        )
        .filter(_meets_threshold(intersection_size, union_size, threshold))
        .select(
            "set_id_a", "set_id_b", (intersection_size / union_size).alias("similarity")
        )
    )


def _expand_to_owner_pairs(set_pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand set pairs into owner pairs, salting large duplicate groups by tile to avoid skew."""
    n_tiles = F.ceil(F.col("n_copies") / COPIES_PER_TILE)
    tiled = owners.select(
        "set_id", "owner", F.pmod(F.xxhash64("owner"), n_tiles).alias("tile")
    )
    owners_a, owners_b = (_side(tiled, suffix, *tiled.columns) for suffix in "ab")
    join_keys_a = ["set_id_a", "tile_a"]
    join_keys_b = ["set_id_b", "tile_b"]
    groups = owners.filter("owner = set_id").select(
        "set_id", "n_copies", n_tiles.alias("n_tiles")
    )
    groups_a, groups_b = (_side(groups, suffix, *groups.columns) for suffix in "ab")
    pairs_with_counts = materialize(
        set_pairs.join(groups_a, "set_id_a").join(groups_b, "set_id_b")
    )
    n_pairs = (
        pairs_with_counts.selectExpr("sum(n_copies_a * n_copies_b)").first()[0] or 0
    )
    return (
        pairs_with_counts.selectExpr(
            "*", "explode(sequence(0L, n_tiles_a - 1)) AS tile_a"
        )
        .selectExpr("*", "explode(sequence(0L, n_tiles_b - 1)) AS tile_b")
        .join(owners_a, join_keys_a)
        .repartition(
            estimate_task_count(owners, n_pairs, COPIES_PER_TILE**2), *join_keys_b
        )
        .join(owners_b, join_keys_b)
        .filter("set_id_a != set_id_b OR owner_a < owner_b")
        .selectExpr(
            "least(owner_a, owner_b) AS owner_a",
            "greatest(owner_a, owner_b) AS owner_b",
            "similarity",
        )
    )
