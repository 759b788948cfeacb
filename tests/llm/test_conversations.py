"""Repairs equal an exhaustive search over all edits.  All conversations here are made up for the test."""

import hashlib
import random
import re
from functools import cache

from tillroll.llm import conversations

LEGAL = re.compile(r"(s?(ua)+)?")


def outline(rows):
    """Role initial and first fault of every turn."""
    seen, out = set(), []
    for role, text in rows:
        stripped = text.strip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not stripped else "duplicate" if (role, text) in seen
                 else "" if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
        out.append((role[:1], fault))
    return out


def best(turns):
    """Cheapest edits by trying all: (cost, letters, initials)."""
    @cache
    def reachable(i):
        """Every (cost, letters, initials) for the first i turns, with up to two inserts in a row."""
        before = {(0, "", "")} if i == 0 else set()
        if i:
            initial, fault = turns[i - 1]
            extra = fault == "truncated"
            for cost, letters, roles in reachable(i - 1):
                before.add((cost + 3, letters + "D", roles))
                if fault not in ("blank", "duplicate"):
                    before.add((cost + extra, letters + "K", roles + initial))
                    before |= {(cost + 2 + extra, letters + "R", roles + r) for r in "ua"}
        for _ in range(2):
            before |= {(c + 2, e + "I", r + x) for c, e, r in before for x in "ua"}
        # Deleting every turn always works, so nothing dearer can be best.
        return {b for b in before if b[0] <= 3 * len(turns) and re.fullmatch(r"(s?(ua)*u?)?", b[2])}

    return min(b for b in reachable(len(turns)) if LEGAL.fullmatch(b[2]))


def test_edits_equal_exhaustive_search():
    pick = random.Random(4)
    for _ in range(300):
        turns = [(pick.choice("suuuaaat"), pick.choice(["", "", "", "truncated", "blank", "duplicate"]))
                 for _ in range(pick.randint(0, 5))]
        assert conversations.cheapest_edits(turns) == best(turns)[1], turns


def test_sections_do_not_change_the_edits(monkeypatch):
    pick = random.Random(8)
    for size in (1, 2, 3, 90):
        turns = [(pick.choice("suuaax"), pick.choice(["", "", "truncated", "blank"])) for _ in range(120)]
        monkeypatch.setattr(conversations, "SECTION", 1000)
        whole = conversations.cheapest_edits(turns)
        monkeypatch.setattr(conversations, "SECTION", size)
        assert conversations.cheapest_edits(turns) == whole


def test_long_conversation():
    assert conversations.cheapest_edits([("x", "")] * 20_001) == "D" + "R" * 20_000


def made_up():
    pick, rows = random.Random(2), []
    words = ["Hello.", "Yes!", "no end", " ", "", "Why?\n", "Line\nbreak. "]
    for conv in range(60):
        for turn in range(pick.randint(1, 5)):
            rows.append((conv, turn * pick.choice([1, 1, 2]), pick.choice(["system", "user", "assistant", "tool"]), pick.choice(words)))
    return rows


def test_summaries_and_repaired_turns(spark):
    rows = made_up()
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    found = {r.conv_id: r for r in conversations.summarise_repairs(turns).collect()}
    edits = conversations.repair(turns).collect()
    for conv in range(60):
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1], r[2], hashlib.md5(f"{r[2]}:{r[3]}".encode()).hexdigest()))
        plan, numbers = outline([r[2:] for r in own]), {r[1] for r in own}
        row, (cost, letters, roles) = found[conv], best(tuple(plan))
        assert (row.cost, row.audit) == (cost, letters)
        assert [row.blank, row.duplicate, row.truncated] == [
            sum(f == k for _, f in plan) for k in ("blank", "duplicate", "truncated")]
        assert row.gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        pairs = [a[0] + b[0] for a, b in zip(plan, plan[1:])]
        assert row.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        steps = sorted((e for e in edits if e.conv_id == conv), key=lambda e: e.step)
        assert "".join(e.edit[0] for e in steps).upper() == letters
        repaired = [(e.role, e.text) for e in steps if e.role]
        assert "".join(r[0] for r, _ in repaired) == roles
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()


def test_nulls_ties_and_empty_tables(spark):
    rows = [(1, None, None, None), (1, None, "user", "Hi."), (1, 3, "assistant", "Yes."), (1, 3, "assistant", "Yes."),
            (None, 0, "user", "Hi."), (2, None, "user", "Hi.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in conversations.summarise_repairs(turns).collect()}
    assert (found[1].audit, found[1].gaps, found[1].blank, found[1].duplicate) == ("DKKD", 0, 1, 1)
    assert found[None].audit == "KI"
    assert (found[2].gaps, found[2].audit, found[2].cost) == (0, "KI", 2)
    assert conversations.summarise_repairs(turns.limit(0)).count() == 0 == conversations.repair(turns.limit(0)).count()
