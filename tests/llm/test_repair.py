import hashlib
import random
import re
from itertools import product

import movegraph.llm.repair as repair
from movegraph.llm.repair import CUT, USELESS, repair_plans, repaired_hashes, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def tried_out(turns):
    """The cheapest repair, by trying every way to edit the turns."""
    inserts = [(), ("u",), ("a",), ("u", "a"), ("a", "u")]
    edits = []
    for t in turns:
        role, extra = " sua"[t & 3], 5 if t & CUT else 0
        kept = [] if t & USELESS else [(extra, "K", role), (1 + extra, "R", "u"), (1 + extra, "R", "a")]
        edits.append([(2, "D", ""), *kept])
    best = None
    for gaps in product(inserts, repeat=len(turns) + 1):
        start = [(5, "I", r) for r in gaps[0]]
        for chosen in product(*edits):
            path = start + [step for edit, gap in zip(chosen, gaps[1:]) for step in [edit, *((5, "I", r) for r in gap)]]
            if re.fullmatch("(s?(ua)+)?", "".join(r for _, _, r in path)):
                found = sum(c for c, _, _ in path), "".join(e for _, e, _ in path)
                best = min(best or found, found)
    return best


def test_repairs_equal_the_best_of_all_edits():
    rng = random.Random(3)
    kinds = [role | wrong for role in range(4) for wrong in (0, 0, CUT, USELESS)]
    for _ in range(60):
        turns = rng.choices(kinds, k=rng.randrange(4))
        assert repair.repair(bytes(turns)) == tried_out(turns), turns


def test_long_conversations_in_blocks_equal_whole_ones(monkeypatch):
    rng = random.Random(4)
    long = [bytes(rng.choices([1, 2, 3, 2, 3, 6, 7, 10, 0], k=300)) for _ in range(10)]
    monkeypatch.setattr(repair, "BLOCK", 1000)
    whole = [repair.repair(t) for t in long]
    monkeypatch.setattr(repair, "BLOCK", 7)
    assert [repair.repair(t) for t in long] == whole


def test_faults_edits_and_texts_of_made_up_conversations(spark):
    # Made-up chat turns, damaged on purpose.
    rows = [
        (1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Hello!", "x"),
        (2, 0, "user", "Why?", "x"), (2, 0, "user", "Why?", "x"), (2, 3, "user", "Because.", "x"), (2, 4, "user", " \n", "x"),
        (3, None, "system", "Be kind", "x"), (3, 5, None, None, "x"),
        (None, 0, "user", "Lost.", "x"),
    ]
    turns = spark.createDataFrame(rows[::-1], SCHEMA)
    plans = repair_plans(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 1, 1, 0, 3, 5, "KDRD"),
        3: (0, 1, 0, 1, 1, 4, "DD"),
        None: (0, 0, 0, 0, 0, 2, "D"),
    }
    left = {}
    for r in repaired_turns(turns, plans).collect():
        left.setdefault(r["conv_id"], []).append((r["place"], f"{r['role']}:{r['text']}"))
    lines = {c: "\n".join(t for _, t in sorted(mine)) for c, mine in left.items()}
    assert lines == {1: "user:Hi.\nassistant:Hello!", 2: "user:Why?\nassistant:Because."}
    hashes = {r["conv_id"]: r["sha256"] for r in repaired_hashes(turns, plans).collect()}
    assert hashes == {c: hashlib.sha256(t.encode()).hexdigest() for c, t in lines.items()}


def test_no_rows(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert repair_plans(turns).count() == repaired_turns(turns, repair_plans(turns)).count() == 0
