"""Repairs of conversations against a search over all edits."""

import heapq
import random
import re

import numpy as np

from dockyard.llm import conversations as cv


def cheapest(rows):
    """Least (cost, edits) by trying edits in order of cost; rows are (role initial, truncated, must go)."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        for r in "ua":
            heapq.heappush(heap, (cost + 3, edits + "I", at, roles + r))
        if at < len(rows):
            role, cut, gone = rows[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, roles))
            if not gone:
                heapq.heappush(heap, (cost + 3 * cut, edits + "K", at + 1, roles + role))
                for r in "ua":
                    heapq.heappush(heap, (cost + 3 + 3 * cut, edits + "R", at + 1, roles + r))


def test_repairs_are_the_cheapest():
    rng = random.Random(8)
    cases = ["", "s", "x", "a", "ua", "sua", "ssua", "U", "0u1a", "uaua" * 2]
    cases += ["".join(rng.choice("suauaUAx12") for _ in range(rng.randint(1, 6))) for _ in range(150)]
    got = cv.cheapest_repairs(cases)
    for case, found in zip(cases, got):
        rows = [(cv.ROLES[int(c)] if c.isdigit() else c.lower(), c.isupper(), c.isdigit()) for c in case]
        assert found == cheapest(rows), case


def test_rules_give_the_sequences_back():
    rng = random.Random(1)
    sequences = [np.array([rng.randint(0, 2) for _ in range(rng.randint(0, 40))], np.int64) for _ in range(60)] + [np.zeros(2000, np.int64)]
    rules, written = cv.compressed(sequences, 3)

    def full(symbol):
        return [symbol] if symbol < 3 else full(rules[symbol - 3][0]) + full(rules[symbol - 3][1])

    assert rules and sum(map(len, written)) < sum(map(len, sequences)) / 2
    assert [[c for s in w.tolist() for c in full(s)] for w in written] == [s.tolist() for s in sequences]


def test_repaired_rows(spark):
    rows = [  # made-up chat turns
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "Well"), (1, 5, "user", " \t"),
        (2, None, None, None), (None, 3, "assistant", "Yes."), (3, 0, "system", "Be kind."), (3, 1, "assistant", "How?  \n"), (3, 2, "assistant", "So."),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS place", "2 AS fault")
    faulty = cv.with_faults(table)
    plans = cv.diagnosis(faulty)
    found = {r.conv: tuple(r)[1:] for r in plans.collect()}
    assert found == {
        1: (2, 1, 1, 1, 2, 4 + 4 + 4, "KKDDD"), 2: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 3, "IK"), 3: (0, 0, 0, 0, 2, 3, "KRK"),
    }
    fixed = cv.repaired(faulty, plans)
    got = sorted(((r.conv or 0, r.nth, r.turn, r.role, r.text, r.edit) for r in fixed.collect()))
    assert got == [
        (0, 1, None, "user", "", "I"), (0, 2, 3, "assistant", "Yes.", "K"), (1, 1, 0, "user", "Hi.", "K"), (1, 2, 1, "assistant", "Hello!", "K"),
        (3, 1, 0, "system", "Be kind.", "K"), (3, 2, 1, "user", "How?  \n", "R"), (3, 3, 2, "assistant", "So.", "K"),
    ]
    assert cv.conversation_digests(fixed).count() == 3
    assert cv.diagnosis(cv.with_faults(table.limit(0))).count() == 0
