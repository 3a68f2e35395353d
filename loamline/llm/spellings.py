"""Map spelling variants to their canonical form using PartEnum signatures.

Each word is encoded as a binary vector with one dimension per letter occurrence (first *a*, second
*a*, and so on), so a single edit changes at most two dimensions. PartEnum (Arasu, Ganti and
Kaushik, 2006) partitions the dimensions and enumerates enough combinations of parts that two such
vectors must match on at least one. An equi-join on these signatures yields candidate pairs, which
are then verified by edit distance.

Anagrams always share their signatures, so bucket size is unbounded. Oversized buckets are split
without losing matches: the edit falls in one half of the words, so the other half must be equal.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamline.llm.corpus import store, materialize_with_cleanup, select_texts
from loamline.operators.graphs import find_roots
from loamline.sizing import repartition_small_scan

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

# A substitution clears one dimension and sets another.
MAX_HAMMING_DISTANCE = 2

# A bucket is split while its word count or remaining comparison length exceeds these limits.
MAX_BUCKET_WORDS = 64
MAX_COMPARED_LETTERS = 1024

# A bucketed word is stored as ``before + core + after``, and the edit must fall in the core. The
# core has ``span`` letters for the bucket's longer words and ``span - 1`` for its shorter words.
_BUCKET_KEYS = ["signature", "before", "after", "span"]


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme that hashes dimensions into ``n_groups`` groups of ``n_parts`` parts each.

    By the pigeonhole principle, some group holds at most its share of the differences between two
    vectors, so they match on all but that many of its parts. More parts produce more signatures
    and fewer false positives.
    """

    n_groups: int = 1
    n_parts: int = 4

    def choices(self) -> list[tuple[int, ...]]:
        """Return the part indices that make up each signature."""
        n_differing = math.ceil((MAX_HAMMING_DISTANCE + 1) / self.n_groups) - 1
        if self.n_parts <= n_differing:
            raise ValueError(f"a group needs more than {n_differing} parts")
        starts = range(0, self.n_groups * self.n_parts, self.n_parts)
        groups = (range(start, start + self.n_parts) for start in starts)
        return [
            parts
            for group in groups
            for parts in combinations(group, len(group) - n_differing)
        ]

    def signed(self, words: DataFrame) -> DataFrame:
        """Explode each row into one row per ``signature`` of its ``word``."""
        n_parts = self.n_groups * self.n_parts

        def hash_part(part: int) -> Column:
            return F.xxhash64(
                F.filter("vector", lambda dim: F.pmod(dim, n_parts) == part)
            )

        signatures = (
            F.xxhash64(F.lit(index), *(F.col("parts")[part] for part in parts))
            for index, parts in enumerate(self.choices())
        )
        return (
            words.withColumn("vector", _hash_letter_occurrences(F.col("word")))
            .withColumn("parts", F.array(*map(hash_part, range(n_parts))))
            .select(*words.columns, F.explode(F.array(*signatures)).alias("signature"))
        )


def extract_letter_runs(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of letters, with A-Z lowercased.

    Null and empty texts produce no rows, and long texts are not truncated. See the package
    docstring for the handling of null and duplicate IDs, extra columns and empty tables.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{letter_pattern}{{{min_length},}}"), 0)
    lowercased = F.translate("run", ascii_uppercase, ascii_lowercase)
    exploded = select_texts(docs).select("doc_id", F.explode(runs).alias("run"))
    return exploded.select("doc_id", lowercased.alias("word"))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: int = 5,
    scheme: PartEnum = PartEnum(),
) -> DataFrame:
    """Map each ``word`` in ``occurrences`` to the more frequent spelling it is a variant of.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are included.
    Two words are neighbours if their Levenshtein distance in code points is 1. A word's ``form`` is
    its most frequent neighbour (ties broken by code-point order), provided that neighbour is at
    least ``min_ratio`` times as frequent. Its ``root`` is the last word in the chain of forms, or
    the word itself if it has no form.

    Returns one row per word with ``word``, ``form``, ``root``, its count ``n``, its neighbour count
    ``n_near`` and the form's count ``form_n``. Every input row counts as an occurrence, including
    duplicates. Null words and other columns are ignored, words are compared in full regardless of
    length, and empty input gives an empty result.
    """
    if min_ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    counts = occurrences.filter(F.length("word") >= min_length).groupBy("word").count()
    words = store(counts.toDF("word", "n").filter(F.col("n") >= min_count))

    def assign_forms() -> DataFrame:
        symmetric_pairs = F.expr(
            "array(struct(one, other), struct(other AS one, one AS other))"
        )
        neighbours = (
            _find_similar_pairs(words, scheme)
            .select(F.inline(symmetric_pairs))
            .groupBy("one.word")
            .agg(
                F.count("*").alias("n_near"),
                F.expr("min(struct(-other.n AS rank, other)).other AS best"),
            )
        )
        form = F.when(F.col("best.n") >= min_ratio * F.col("n"), F.col("best"))
        return words.join(neighbours, "word", "left").select(
            "word",
            form["word"].alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            form["n"].alias("form_n"),
        )

    word_forms = materialize_with_cleanup(words.sparkSession, assign_forms)
    edges = word_forms.filter("form IS NOT NULL").selectExpr(
        "word AS node", "form AS parent"
    )
    return word_forms.join(find_roots(edges), F.expr("word = node"), "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _hash_letter_occurrences(word: Column) -> Column:
    """Encode a word as a sorted array of hashes, one per (letter, occurrence index) pair."""

    def hash_letter(letter: Column) -> Column:
        count = F.length(word) - F.length(F.replace(word, letter))
        return F.transform(
            F.array_repeat(letter, count), lambda _, i: F.xxhash64(letter, i)
        )

    return F.sort_array(
        F.flatten(F.transform(F.array_distinct(F.split(word, "")), hash_letter))
    )


def _find_similar_pairs(words: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return distinct pairs at edit distance 1 as ``one`` and ``other`` structs of (word, n)."""
    members = _split_oversized_buckets(_assign_buckets(words, scheme)).repartition(
        *_BUCKET_KEYS
    )
    left = members.withColumnsRenamed({"core": "one_core", "n": "one_n"})
    is_ordered_pair = (
        "length(one_core) = span AND (length(core) < span OR one_core < core)"
    )
    return (
        left.hint("merge")
        .join(members, _BUCKET_KEYS)
        .filter(f"if({is_ordered_pair}, levenshtein(one_core, core, 1), 0) = 1")
        .selectExpr(
            "struct(concat(before, one_core, after) AS word, one_n AS n) AS one",
            "struct(concat(before, core, after) AS word, n) AS other",
        )
        .distinct()
    )


def _assign_buckets(words: DataFrame, scheme: PartEnum) -> DataFrame:
    """Assign each word to two buckets per signature: for its own length and for length + 1."""
    spans = F.explode(F.expr("array(length(word), length(word) + 1)"))
    return (
        scheme.signed(repartition_small_scan(words, "word"))
        .withColumn("span", spans)
        .selectExpr(
            "xxhash64(signature, span) AS signature",
            "'' AS before",
            "word AS core",
            "'' AS after",
            "span",
            "n",
        )
    )


def _split_oversized_buckets(members: DataFrame) -> DataFrame:
    """Split buckets until each is within the size limits or its words differ at one position."""
    is_oversized = f"span > 1 AND count > {MAX_BUCKET_WORDS} OR span > {MAX_COMPARED_LETTERS} AND count > 1"
    completed = []
    while True:
        members = store(members)
        oversized = store(
            members.groupBy(*_BUCKET_KEYS).count().filter(is_oversized).drop("count")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, members)
        completed.append(members.join(oversized, _BUCKET_KEYS, "left_anti"))
        members = _bisect_members(members.join(oversized, _BUCKET_KEYS, "left_semi"))


def _bisect_members(members: DataFrame) -> DataFrame:
    """Emit two rows per member, one for each half of its core that could contain the edit."""
    left_span = F.expr("int(span div 2)")
    right_span = F.col("span") - left_span
    left_half = F.struct(
        "before",
        F.left("core", F.length("core") - right_span).alias("core"),
        F.concat(F.right("core", right_span), "after").alias("after"),
        left_span.alias("span"),
    )
    right_half = F.struct(
        F.concat("before", F.left("core", left_span)).alias("before"),
        F.substr("core", left_span + 1).alias("core"),
        "after",
        right_span.alias("span"),
    )
    return members.select("signature", F.inline(F.array(left_half, right_half)), "n")
