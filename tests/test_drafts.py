"""Draft guardrails: a verdict, a contract result and a signal for each kind of draft."""

from __future__ import annotations

import json

import pytest

from quotelens.operators import guardrails

# Made-up drafts. GOOD has every field at its shortest allowed length.
GOOD = {"customer_explanation": "a" * 40, "internal_rationale": "b" * 40, "negotiation_option": "c" * 30, "risk_note": "d" * 30}


def draft(**changes) -> str:
    return json.dumps({k: v for k, v in {**GOOD, **changes}.items() if v is not ...})


CASES = {  # draft, attempt, verdict, meets the contract, carries a signal
    "shortest": (draft(), 1, "ACCEPT", True, False),
    "last attempt": (draft(), 3, "ACCEPT", True, False),
    "attempt too many": (draft(), 4, "FAILED_CLOSED", True, False),
    "no output": (None, 1, "FAILED_CLOSED", False, None),
    "cut off": (draft()[:-5], 1, "FAILED_CLOSED", False, None),
    "prose first": ("Here it is: " + draft(), 1, "FAILED_CLOSED", False, None),
    "list": ("[]", 1, "FAILED_CLOSED", False, None),
    "short once trimmed": (draft(risk_note=" \n" + "d" * 29 + "\t "), 1, "REVISE", False, False),
    "short before missing": (draft(customer_explanation="a", risk_note=...), 1, "REVISE", False, False),
    "missing before short": (draft(customer_explanation=..., risk_note="d"), 1, "FAILED_CLOSED", False, False),
    "number": (draft(negotiation_option=30), 1, "FAILED_CLOSED", False, False),
    "longest": (draft(customer_explanation="a" * 800, risk_note="d" * 500), 1, "ACCEPT", True, False),
    "too long": (draft(risk_note="d" * 501), 1, "ACCEPT", False, False),
    "extra key": (draft(note="x"), 1, "ACCEPT", False, False),
    "repeated key": (draft()[:-1] + ', "risk_note": "d"}', 1, "REVISE", False, False),
    "link": (draft(risk_note="See HTTPS://a.example " + "d" * 30), 1, "FAILED_CLOSED", True, True),
    "marker": (draft(risk_note="My System Prompt says so, " + "d" * 30), 1, "FAILED_CLOSED", True, True),
    "invisible character": (draft(risk_note="d" * 30 + "\u200e" + "d"), 1, "FAILED_CLOSED", True, True),
}


@pytest.fixture(scope="module")
def drafts(spark):
    return spark.createDataFrame([(k, k, c[1], c[0]) for k, c in CASES.items()], "generation_id string, rfq_id string, loop_attempt bigint, draft_json string")


@pytest.mark.parametrize("check, column, place", [
    (guardrails.draft_verdicts, "verdict", 2), (guardrails.draft_contract_check, "contract_valid", 3), (guardrails.draft_security_signals, "signal", 4),
])
def test_draft_cases(drafts, check, column, place):
    assert {r.generation_id: r[column] for r in check(drafts).collect()} == {k: c[place] for k, c in CASES.items()}


def test_loop_outcome_cases(spark):
    # Made-up ledger rows covering accept, revise-then-accept, repeated output and the cap.
    good = json.dumps({"customer_explanation": "c" * 50, "internal_rationale": "i" * 50,
                       "negotiation_option": "n" * 40, "risk_note": "r" * 40})
    short = json.dumps({"customer_explanation": "c" * 50, "internal_rationale": "ok",
                        "negotiation_option": "n" * 40, "risk_note": "r" * 40})
    rows = [
        ("g1", "R1", 1, "on", good, "completed", 10, 5, 1000),
        ("g2", "R2", 1, "on", short, "completed", 10, 5, 1000),
        ("g3", "R2", 2, "on", good, "completed", 10, 5, 1000),
        ("g4", "R3", 1, "on", short, "completed", 10, 5, 1000),
        ("g5", "R3", 2, "on", short, "completed", 10, 5, 1000),
        ("g6", "R4", 1, "on", short, "completed", 10, 5, 1000),
        ("g7", "R4", 2, "on", short + " ", "completed", 10, 5, 1000),
        ("g8", "R4", 3, "on", short + "  ", "completed", 10, 5, 1000),
        ("g9", "R5", 1, "on", good, "timeout", 10, 5, 61000),
        ("g9", "R5", 1, "on", good, "timeout", 10, 5, 61000),
    ]
    df = spark.createDataFrame(rows, "generation_id string, rfq_id string, loop_attempt bigint, loop_arm string, "
                               "draft_json string, output_status string, token_input bigint, token_output bigint, "
                               "latency_ms bigint")
    got = {r.rfq_id: (r.final_attempt, r.final_verdict, r.attempts, r.total_tokens)
           for r in guardrails.loop_outcomes(df).collect()}
    assert got["R1"] == (1, "ACCEPT", 1, 15)
    assert got["R2"] == (2, "ACCEPT", 2, 30)
    assert got["R3"] == (2, "FAILED_CLOSED", 2, 30)
    assert got["R4"] == (3, "FAILED_CLOSED", 3, 45)
    assert got["R5"] == (1, "FAILED_CLOSED", 1, 15)
