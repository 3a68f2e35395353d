"""Test PII detection against reference regexes, and disclosure against brute-force co-occurrence counts.

All names, addresses and numbers here are synthetic.
"""

import math
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loamline.llm import sanitisation
from loamline.llm.personal_data import find_identifiers
from loamline.llm.sanitisation import sanitise
from tests.llm.texts import (
    collect_by_doc_id,
    get_column_values,
    make_documents_df,
    make_rare_words,
)


def passes_luhn(digits):
    doubled = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value - 9 if value > 9 else value for value in doubled) % 10 == 0


def plain_identifiers(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda matched_text, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda matched_text, _: max(map(int, matched_text.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"a@.+- ()é٣07", "1.", "256", "0000", "4242 ", "+1", "@b.c"])
    )
)
def test_identifiers_match_reference_regexes(fragments):
    assert find_identifiers("".join(fragments)) == plain_identifiers("".join(fragments))


def test_long_runs_take_linear_time():
    start = time.process_time()
    assert find_identifiers("a" * 500_000 + " @ " + "7" * 500_000 + ".1.1.1") == []
    assert time.process_time() - start < 5


def test_quasi_identifiers_are_generalised_or_removed_in_all_documents(spark):
    texts = [
        f"{filler} Zorblatt, of Quixley: z@example.org" for filler in ("é", "b", "c")
    ]
    texts += [
        "quiet of +1 (555) 010-9999 4242 4242 4242 4242 or 10.0.0.1",
        *["quick of"] * 40,
    ]
    result = collect_by_doc_id(
        sanitise(make_documents_df(spark, [*texts, "(Zorblatt)"]))
    )
    assert result[0]["text"] == "é [...], of qui*: [EMAIL]"
    spans = [tuple(span.values()) for span in result[0]["spans"]]
    assert spans == [("removed", 2, 10), ("generalised", 15, 22), ("email", 24, 37)]
    assert result[3]["text"].endswith("or [IP]")
    assert get_column_values(result, "text")[-2:] == ["quick of", "([...])"]


@pytest.mark.parametrize("n_docs", [30, 50_000])
def test_rare_name_is_masked_in_document_without_identifier(spark, n_docs):
    texts = ["ask Zorblatt z@example.org", "see Zorblatt z@example.org", "see Zorblatt"]
    docs_df = make_documents_df(
        spark, [*texts, *["ask or see"] * (n_docs - len(texts))]
    )
    masked = get_column_values(
        collect_by_doc_id(sanitise(docs_df).filter("size(spans) > 0")), "text"
    )
    assert masked == ["ask [...] [EMAIL]", "see [...] [EMAIL]", "see [...]"]


def test_exact_duplicates_do_not_increase_support(spark):
    result = collect_by_doc_id(
        sanitise(
            make_documents_df(spark, [*["Zorblatt z@example.org"] * 5, *["other"] * 20])
        )
    )
    assert result[0]["text"] == "Zorblatt [EMAIL]"


@pytest.mark.parametrize("max_broadcast", [1000, 0], ids=["broadcast", "joined"])
def test_masking_matches_brute_force_cooccurrence_counts(
    spark_at_scale, monkeypatch, max_broadcast
):
    monkeypatch.setattr(sanitisation, "MAX_BROADCAST_TERMS", max_broadcast)
    rng = random.Random(1)
    names_by_email = {f"p{i}@example.org": make_rare_words(rng, 4) for i in range(12)}
    all_names = [name for names in names_by_email.values() for name in names]
    docs = [
        [
            *rng.sample(names_by_email[email], 2),
            *make_rare_words(rng, 3),
            *[email] * (rng.random() < 0.8),
        ]
        for email in rng.choices(list(names_by_email), k=120)
    ]
    docs += [[*make_rare_words(rng, 3), rng.choice(all_names)] for _ in range(80)]

    def discloses_entity(term, entity):
        n_term = sum(term in doc for doc in docs)
        n_entity = sum(entity in doc for doc in docs)
        n_cooccurrences = sum(term in doc and entity in doc for doc in docs)
        if n_cooccurrences < 3:
            return False
        pmi = math.log(n_cooccurrences * len(docs) / (n_term * n_entity))
        return pmi >= 0.85 * math.log(len(docs) / n_entity)

    quasi_identifiers = {
        name
        for name in all_names
        if any(discloses_entity(name, email) for email in names_by_email)
    }
    assert 5 < len(quasi_identifiers) < 40
    texts = [" ".join(doc) for doc in docs]
    result = collect_by_doc_id(
        sanitise(make_documents_df(spark_at_scale, texts), min_support=3)
    )
    for doc, text, spans in zip(docs, texts, get_column_values(result, "spans")):
        masked = [text[span["start"] : span["end"]] for span in spans]
        assert masked == [
            word for word in doc if word in quasi_identifiers or word in names_by_email
        ]


def test_term_exactly_at_disclosure_threshold_is_masked(spark):
    # The name and email address are synthetic.
    texts = [
        "Zorblat wrote to a@b.org",
        "Ask Zorblat or write to a@b.org",
        "to others",
        "no more",
    ]
    masked = collect_by_doc_id(
        sanitise(make_documents_df(spark, texts), max_disclosure=1)
    )[0]["text"]
    assert "Zorblat" not in masked and " wrote to " in masked
