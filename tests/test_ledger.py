"""Test that reconciling the audit log with the master table detects every discrepancy."""

import random

import pytest

from loamline.operators import ledger
from tests.building import make_df
from tests.checking import assert_same_rows

RESULT_SCHEMA = dict(
    zip(ledger.RESULT_KEY, ["bigint", "int", "int", "string", "string"])
)
ACTION_SIGNS = {"appended": 1, "restored": 1, "removed": -1, "dropped_copy": -1}


@pytest.mark.parametrize("n_rows", [0, 300])
def test_reconciliation_matches_brute_force_counts(spark, n_rows):
    rng = random.Random(1)
    key_choices = ([None, 1, 2], [None, 1], [1, 2], ["pH", "P"], [None, "", "7"])
    master_rows = [tuple(map(rng.choice, key_choices)) for _ in range(n_rows // 5)]
    audit_rows = [
        tuple(map(rng.choice, (*key_choices, [*ACTION_SIGNS, "failed", None])))
        for _ in range(n_rows)
    ]
    expected = []
    for key in {
        *master_rows,
        *(entry[:-1] for entry in audit_rows if entry[-1] in ACTION_SIGNS),
    }:
        action_counts = [audit_rows.count((*key, status)) for status in ACTION_SIGNS]
        discrepancy = sum(
            n * sign for n, sign in zip(action_counts, ACTION_SIGNS.values())
        ) - master_rows.count(key)
        if key[0] is not None:
            expected.append(
                (
                    *key,
                    *action_counts,
                    master_rows.count(key),
                    max(discrepancy, 0),
                    max(-discrepancy, 0),
                )
            )
    audit_df = make_df(spark, audit_rows, **RESULT_SCHEMA, status="string")
    assert_same_rows(
        ledger.reconcile_results(
            audit_df, make_df(spark, master_rows, **RESULT_SCHEMA)
        ),
        expected,
    )


def test_emits_one_row_per_dropped_duplicate(spark):
    copy_counts = [1, 2, 2**16 + 1, 2**16 + 2, 200_000]
    dropped_df = ledger.explode_dropped_duplicates(
        make_df(spark, [(n,) for n in copy_counts], n_copies="bigint")
    )
    assert_same_rows(
        dropped_df.groupBy("n_copies").count(), [(n, n - 1) for n in copy_counts[1:]]
    )
