"""Common turns become the prompt and masks cover what assistants say."""

from __future__ import annotations

from courtline.llm.preferences import format_preferences


def test_pairs(spark):
    # Made-up conversations.
    common = [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello")]
    pairs = {1: (common + [("user", "Why?"), ("assistant", "So.")], common + [("user", "Why?"), ("assistant", "No.")]),
             2: (common, common), 3: (common, []), 4: (common, common[:1]), None: ([(None, None), ("assistant", "é" * 9999)], [("user", "x")])}
    rows = [(p, side, i, r, t, "extra") for p, sides in pairs.items() for side, turns in zip(("chosen", "rejected"), sides, strict=True)
            for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + rows[:2], "pair_id long, side string, turn long, role string, text string, prompt string")
    show = lambda turns: "".join(f"<|{r or ''}|>\n{t or ''}<|end|>\n" for r, t in turns)
    got = {r.pair_id: r for r in format_preferences(turns).collect()}
    assert set(got) == set(pairs)
    for p, n in {1: 4, 2: 3, 3: 0, 4: 1, None: 0}.items():
        assert (got[p].n_prompt_turns, got[p].prompt) == (n, show(pairs[p][0][:n]))
        for side, whole in zip(("chosen", "rejected"), pairs[p], strict=True):
            assert got[p][side] == show(whole[n:])
            assert [got[p][side][a:b] for a, b in got[p][f"{side}_mask"]] == [t + "<|end|>\n" for r, t in whole[n:] if r == "assistant"]
    assert format_preferences(turns.limit(0)).count() == 0
