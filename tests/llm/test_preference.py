from movegraph.llm.preference import format_preferences

SCHEMA = "pair_id long, chosen boolean, turn int, role string, text string, prompt string"


def test_common_turns_are_the_prompt(spark):
    # Made-up chat turns.
    both = [(0, "user", "Hi"), (1, "assistant", "Hello"), (2, "user", "Add 2 and 2")]
    rows = [(1, side, *t, "x") for t in both for side in (True, False)]
    rows += [(1, True, 3, "assistant", "4", "x"), (1, False, 3, "assistant", "five", "x"), (1, False, 4, "user", "No", "x")]
    r = format_preferences(spark.createDataFrame(rows[::-1], SCHEMA)).collect()[0]
    assert r["prompt"] == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nAdd 2 and 2<|end|>\n"
    assert r["prompt_turns"] == 3
    assert r["chosen"] == "<|assistant|>\n4<|end|>\n"
    cut = lambda text, spans: [text[s["start"] : s["start"] + s["length"]] for s in spans]
    assert cut(r["chosen"], r["chosen_learnt"]) == ["4<|end|>"]
    assert cut(r["rejected"], r["rejected_learnt"]) == ["five<|end|>"]


def test_nulls_equal_sides_one_side_and_no_rows(spark):
    rows = [(1, s, 0, None, None, "") for s in (True, False)]
    rows += [(2, True, 0, "assistant", "only", ""), (None, True, 0, "user", "a", ""), (3, None, 0, "user", "a", "")]
    found = {r["pair_id"]: r for r in format_preferences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {1, 2}
    assert found[1]["chosen"] == found[1]["rejected"] == "" and found[1]["prompt"] == "<|unknown|>\n<|end|>\n"
    assert found[2]["prompt"] == "" and found[2]["rejected"] == "" and found[2]["chosen"].endswith("only<|end|>\n")
    assert format_preferences(spark.createDataFrame([], SCHEMA)).count() == 0
