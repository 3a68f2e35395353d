"""Mask personal data (PII) and the terms that could be used to re-identify it.

Masking an address is not enough if a rare name next to it occurs only with that address. Following
Sánchez and Batet (2016), a term's *disclosure* of an entity is their pointwise mutual information
(PMI) divided by the entity's information content, both computed from document frequencies. It is 0
for a term that is independent of the entity, and 1 for a term that occurs only with it.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamline.llm import arrays
from loamline.llm.corpus import WORD_PATTERN, store, select_texts
from loamline.llm.personal_data import (
    TRIGGER_CHARS,
    Span,
    normalize_identifier,
    find_identifiers,
)
from loamline.llm.words import PUNCTUATION, Words, normalize_words, count_characters

GENERALISED, REMOVED = "generalised", "removed"

# A generalised term keeps this many leading characters, followed by an asterisk.
STEM_CHARS = 3

# Broadcast up to this many disclosing terms (eight bytes each); above that, fall back to a join.
MAX_BROADCAST_TERMS = 2_000_000

_WORD_REGEX = re.compile(WORD_PATTERN)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_RESULT_SCHEMA = "doc_id bigint, text string, spans array<struct<kind: string, start: bigint, end: bigint>>"


def sanitise(
    docs: DataFrame, max_disclosure: float = 0.85, min_support: int = 2
) -> DataFrame:
    """Mask direct identifiers and terms whose disclosure of one is at least ``max_disclosure``.

    The protected entities are the identifiers that ``find_identifiers`` detects anywhere in the
    corpus. Terms are lowercased words with surrounding punctuation stripped. A term must co-occur
    with the entity in ``min_support`` documents with distinct vocabularies, so that coincidences
    and exact duplicates do not trigger masking. It is then masked in every document:
    ``generalised`` to its stem if the stem is below the threshold, and ``removed`` otherwise. With
    30 or more documents, the defaults mask a name that appears twice with its identifier and once
    without it.

    Returns one row per document with ``doc_id``, the sanitised ``text`` and the masked ``spans``
    (kind, start, end), as code point offsets into the input, sorted by start and then kind. A null
    or empty text yields an empty text with no spans, and a very long text is scanned in full in
    linear time. See the package docstring for null and duplicate IDs, extra columns and empty
    tables.
    """
    if not 0 < max_disclosure <= 1 or min_support < 1:
        raise ValueError("max_disclosure or min_support is out of range")
    corpus = select_texts(docs)
    disclosing_terms = store(
        _find_disclosing_terms(corpus, max_disclosure, min_support)
    )
    if disclosing_terms.count() <= MAX_BROADCAST_TERMS:
        term_hashes = np.sort(arrays.as_numpy(disclosing_terms.toArrow()["term"]))
        broadcast_hashes = docs.sparkSession.sparkContext.broadcast(term_hashes)
        return arrays.map_text_batches(
            corpus,
            lambda batch: _mask_batch(batch, broadcast_hashes.value),
            _RESULT_SCHEMA,
        )
    doc_terms = arrays.map_text_batches(
        corpus, _list_terms, "doc_id bigint, terms array<bigint>"
    )
    matches = doc_terms.select("doc_id", F.explode("terms").alias("term")).join(
        disclosing_terms, "term"
    )
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.collect_list("term").alias("revealing")
    )
    return arrays.map_text_batches(
        corpus.join(matches_by_doc, "doc_id", "left"),
        lambda batch: _mask_batch(
            batch, np.sort(arrays.as_numpy(batch["revealing"].flatten()))
        ),
        _RESULT_SCHEMA,
    )


def _find_disclosing_terms(
    corpus: DataFrame, max_disclosure: float, min_support: int
) -> DataFrame:
    """Return the hash of each ``term`` or stem that reaches ``max_disclosure`` for any entity."""
    n_docs = corpus.count()

    def meets_threshold(n_cooccurrences: Column) -> Column:
        information_content = F.log(n_docs / F.col("n_entity"))
        pmi = information_content + F.log(n_cooccurrences / F.col("n_term"))
        return (information_content > 0) & (pmi >= max_disclosure * information_content)

    contexts = store(
        arrays.map_text_batches(
            corpus, _list_contexts, "entities array<bigint>, terms array<bigint>"
        )
        .groupBy("entities", "terms")
        .agg(F.count("*").alias("n_copies"))
        .withColumn("context", F.xxhash64("entities", "terms"))
    )
    doc_frequencies = store(
        arrays.map_text_batches(corpus, _count_terms, "term bigint, n_docs bigint")
        .groupBy("term")
        .agg(F.sum("n_docs").alias("n_term"))
        .filter(F.col("n_term") >= min_support)
    )
    return (
        contexts.select("context", "n_copies", F.explode("terms").alias("term"))
        .join(doc_frequencies, "term")
        .join(_group_entities_by_contexts(contexts, min_support), "context")
        .filter(meets_threshold(F.least("n_entity", "n_term")))
        .groupBy("circle", "n_entity", "term", "n_term")
        .agg(F.sum("n_copies").alias("n_together"), F.count("*").alias("support"))
        .filter(
            (F.col("support") >= min_support) & meets_threshold(F.col("n_together"))
        )
        .select("term")
        .distinct()
    )


def _group_entities_by_contexts(contexts: DataFrame, min_support: int) -> DataFrame:
    """Return each ``context`` with its entity groups and their document frequency, ``n_entity``.

    Entities that occur in exactly the same contexts, as in a duplicated contact directory, share
    one group key, ``circle``. Every term discloses them equally, so each group is joined with the
    terms only once.
    """
    mentions = contexts.select(
        "context", "n_copies", F.explode("entities").alias("entity")
    )
    entity_stats = mentions.groupBy("entity").agg(
        F.bit_xor("context").alias("circle"),
        F.sum("n_copies").alias("n_entity"),
        F.count("*").alias("support"),
    )
    frequent_entities = store(entity_stats.filter(F.col("support") >= min_support))
    return (
        mentions.join(frequent_entities, "entity")
        .select("context", "circle", "n_entity")
        .distinct()
    )


def _hash_terms(terms: pa.Array) -> np.ndarray:
    return arrays.hash_strings(terms).view(np.int64)


def _stem_terms(terms: pa.Array) -> pa.Array:
    """Generalise each term to its stem. Terms too short to truncate are returned unchanged."""
    stems = pc.utf8_replace_slice(terms, STEM_CHARS, 2**31 - 1, "*")
    return pc.if_else(pc.greater(pc.utf8_length(terms), STEM_CHARS), stems, terms)


def _extract_distinct_terms(texts: pa.Array) -> Words:
    """Return the distinct terms and stems of each text."""
    terms = Words.of(texts).terms()
    terms_and_stems = pa.concat_arrays(
        [terms.vocabulary, _stem_terms(terms.vocabulary)]
    ).dictionary_encode()
    ids = (
        arrays.as_numpy(terms_and_stems.indices)
        .reshape(2, -1)
        .T.take(terms.ids, axis=0)
        .ravel()
    )
    return Words(
        terms_and_stems.dictionary, *arrays.distinct_by_segment(ids, 2 * terms.bounds)
    )


def _count_terms(docs: pa.RecordBatch) -> pa.RecordBatch:
    terms = _extract_distinct_terms(docs["text"])
    n_docs = np.bincount(terms.ids, minlength=len(terms.vocabulary))
    return pa.record_batch({"term": _hash_terms(terms.vocabulary), "n_docs": n_docs})


def _list_terms(docs: pa.RecordBatch) -> pa.RecordBatch:
    terms = _extract_distinct_terms(docs["text"])
    hashes = _hash_terms(terms.vocabulary)[terms.ids]
    sorted_hashes = hashes[np.lexsort((hashes, arrays.segment_ids(terms.bounds)))]
    term_lists = arrays.as_list_array(sorted_hashes, terms.bounds)
    return pa.record_batch({"doc_id": docs["doc_id"], "terms": term_lists})


def _list_contexts(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Return hashes of the sorted entities and sorted term hashes for each text with an entity."""
    docs = docs.filter(count_characters(docs["text"], TRIGGER_CHARS) > 0)
    entities_by_doc = [
        sorted({normalize_identifier(text, span) for span in find_identifiers(text)})
        for text in docs["text"].to_pylist()
    ]
    entity_counts = np.array([len(entities) for entities in entities_by_doc], np.int64)
    entity_hashes = _hash_terms(
        pa.array(
            [entity for entities in entities_by_doc for entity in entities], pa.string()
        )
    )
    return pa.record_batch(
        {
            "entities": arrays.as_list_array(
                entity_hashes, arrays.sizes_to_offsets(entity_counts[entity_counts > 0])
            ),
            "terms": _list_terms(docs.filter(entity_counts > 0))["terms"],
        }
    )


def _mask_batch(docs: pa.RecordBatch, disclosing_hashes: np.ndarray) -> pa.RecordBatch:
    words = Words.of(docs["text"])
    terms = normalize_words(words.vocabulary)
    is_disclosing = arrays.isin_sorted(_hash_terms(terms), disclosing_hashes)
    stems = _stem_terms(terms.filter(is_disclosing))
    is_safe_stem = ~arrays.isin_sorted(_hash_terms(stems), disclosing_hashes)
    words_to_mask = words.vocabulary.filter(is_disclosing).to_pylist()
    replacements = dict(
        zip(words_to_mask, pc.if_else(is_safe_stem, stems, None).to_pylist())
    )

    texts = docs["text"].to_pylist()
    spans = [[] for _ in range(docs.num_rows)]
    has_disclosing_term = words.sums(is_disclosing) > 0
    for row in np.flatnonzero(
        has_disclosing_term | (count_characters(docs["text"], TRIGGER_CHARS) > 0)
    ):
        texts[row], spans[row] = _mask_text(
            texts[row], replacements if has_disclosing_term[row] else {}
        )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "text": texts,
            "spans": pa.array(spans, _SPANS_ARROW_TYPE),
        }
    )


def _mask_text(
    text: str, replacements: dict[str, str | None]
) -> tuple[str, list[Span]]:
    """Mask identifiers and the words in ``replacements``; return the text and the masked spans."""
    masks = [(span, f"[{span.kind.upper()}]") for span in find_identifiers(text)]
    if replacements:
        is_masked = np.zeros(len(text), bool)
        for span, _ in masks:
            is_masked[span.start : span.end] = True
        for word in (
            word for word in _WORD_REGEX.finditer(text) if word[0] in replacements
        ):
            start = word.end() - len(word[0].lstrip(PUNCTUATION))
            end = word.start() + len(word[0].rstrip(PUNCTUATION))
            if not is_masked[start:end].all():
                stem = replacements[word[0]]
                masks.append(
                    (
                        Span(GENERALISED if stem else REMOVED, start, end),
                        stem or "[...]",
                    )
                )
        masks.sort(key=lambda mask: mask[0].start)
    parts, cursor = [], 0
    for span, replacement in masks:
        if span.start >= cursor:
            parts += [text[cursor : span.start], replacement]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:], [span for span, _ in masks]
