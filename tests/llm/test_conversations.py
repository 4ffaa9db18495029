"""Repair of conversations against an exhaustive search. All turns are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from tickertone.llm import conversations as C

TURNS = "conv_id long, turn long, role string, text string"


def cheapest(codes: bytes) -> tuple[int, str]:
    """Least cost and the ASCII-least edits, from all edit sequences in order of cost and spelling."""
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, edits, i, last = heapq.heappop(heap)
        if i == len(codes) and last in (0, 3):
            return cost, edits
        if (i, last) in done:
            continue
        done.add((i, last))
        follows = 3 if last == 2 else 2
        heapq.heappush(heap, (cost + 3, edits + "I", i, follows))
        if i < len(codes):
            role, fault = codes[i] % 4, codes[i] - codes[i] % 4
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, last))
            if fault != C.UNUSABLE:
                cut = 3 * (fault == C.CUT_OFF)
                heapq.heappush(heap, (cost + cut + 3, edits + "R", i + 1, follows))
                if role == follows or role == 1 and last == 0:
                    heapq.heappush(heap, (cost + cut, edits + "K", i + 1, role))


@pytest.mark.parametrize("turns", [0, 1, 2, 5, 9, 31, 32, 33, 64, 150])
def test_search_finds_the_cheapest_and_first_edits(turns):
    rng = random.Random(turns)
    for _ in range(60 if turns < 40 else 8):
        codes = bytes(rng.choice([0, 0, 0, 4, 8]) + rng.choice([0, 1, 2, 2, 3, 3]) for _ in range(turns))
        assert C.repair(codes) == cheapest(codes)


def test_very_long_conversation():
    cost, edits = C.repair(bytes([2, 3] * 50_000 + [2]))
    assert (cost, len(edits), edits[-2:]) == (3, 100_002, "KI")


def test_faults_and_repair_of_a_table(spark):
    rows = spark.createDataFrame([
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi"), (1, 4, "user", "Hello?"), (1, 5, "user", " \n"),
        (2, None, "assistant", "Yes."), (2, 7, None, None),
        (None, 0, "user", "Who?"), (None, 1, "assistant", "Me."),
    ], TURNS).repartition(3)
    audits = C.audit_conversations(rows)
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found == {
        1: (1, 1, 1, 1, 1, 11, "KKKDD"),
        2: (0, 1, 0, 0, 1, 7, "IKD"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = sorted(C.repaired_conversations(rows, audits).where("conv_id in (1, 2)").collect(), key=lambda r: (r.conv_id, r.place))
    assert [tuple(r) for r in repaired] == [
        (1, 0, 0, "system", "Be kind."), (1, 1, 1, "user", "Hello?"), (1, 2, 3, "assistant", "Hi"),
        (2, 0, None, "user", ""), (2, 1, None, "assistant", "Yes.")]
    sums = {r.conv_id: r.repaired_sha256 for r in C.audited_with_checksums(rows).collect()}
    assert sums[2] == hashlib.sha256(b"user:\nassistant:Yes.").hexdigest()
    assert sums[None] == hashlib.sha256(b"user:Who?\nassistant:Me.").hexdigest()


def test_empty_table_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, 0, "user", "x" * 200_000 + ".", "a", 3), (1, 1, "assistant", "y.", "b", 4)],
                                 TURNS + ", audit string, cost int")
    assert C.audited_with_checksums(rows).select("cost", "audit").collect() == [(0, "KK")]
    assert C.audited_with_checksums(rows.limit(0)).count() == 0
