"""Repair damaged conversations with the cheapest edits.

A sound conversation starts with an optional system turn and then alternates
between user and assistant, ending with an assistant.  Turns can be kept, given
the other role, deleted or inserted; blank and repeated turns have to go.  Among
the cheapest repairs the one whose edits read first in the alphabet is taken,
so the same damage is always repaired the same way.

Each state of a repair (the turn it has reached and the role before it) has one
integer as its weight.  The high digits hold the cost of the edits that follow;
below them every edit's letter has a digit of fixed width at its own place, with
zeros after the last.  The smaller of two integers is then the better repair by
cost and by letters at once, and a plain minimum over the edits solves both.
Long conversations are solved in sections; a section's integers end in a digit
that ranks what follows, so work grows with the number of turns.

Spark brings the turns of a conversation together in order, first without and
then with their texts.  A task holds a few bytes for each turn of one
conversation but never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHARS_PER_BATCH = 4_000_000
ROWS_PER_BATCH = 10_000
SECTION = 100

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
LETTERS = " DIKR"  # a letter's digit is its place here
DIGIT, RANK = 3, 2  # bits of a letter and of the final rank

START, SYSTEM, USER, ASSISTANT = range(4)  # what the turn before was
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
NEW_TURN = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
IMPOSSIBLE = None

SPACE = r"\x20\x09-\x0D"

EDITS = ("conv_id long, step long, edit string, turn long, old_role string, fault string, out_of_order boolean, "
         "cost long, role string, text string")
SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


def solve_section(turns: list[tuple[str, str]], after: list[int | None]) -> tuple[list[int | None], int]:
    """Weights of the four states before ``turns`` (initial, fault), and the bits of their letters.

    ``after`` has the states' weights after the section, with the letters
    already replaced by a rank.
    """
    bits = DIGIT * (2 * len(turns) + 1)
    cost_at = bits + RANK
    top = cost_at - DIGIT

    def led_by(letter: str, cost: int, rest: int | None) -> int | None:
        """``rest`` after one more edit in front: its letters move down one place."""
        if rest is IMPOSSIBLE:
            return IMPOSSIBLE
        high, low = rest >> cost_at, rest & ((1 << cost_at) - 1)
        moved = (low >> RANK + DIGIT << RANK) | low & ((1 << RANK) - 1)
        return (high + cost << cost_at) | LETTERS.index(letter) << top | moved

    def least(*weights: int | None) -> int | None:
        return min((w for w in weights if w is not IMPOSSIBLE), default=IMPOSSIBLE)

    rest = [w if w is IMPOSSIBLE else (w >> RANK << cost_at) | w & ((1 << RANK) - 1) for w in after]
    for initial, fault in reversed(turns):
        extra = TRUNCATED if fault == "truncated" else 0
        edited = []
        for state in range(4):
            options = [led_by("D", DELETE, rest[state])]
            if fault not in ("blank", "duplicate"):
                options.append(led_by("R", REROLE + extra, rest[NEW_TURN[state]]))
                if initial in NEXT[state]:
                    options.append(led_by("K", extra, rest[NEXT[state][initial]]))
            edited.append(least(*options))
        rest = [least(edited[state], led_by("I", INSERT, edited[NEW_TURN[state]])) for state in range(4)]
    return rest, bits


def cheapest_edits(turns: list[tuple[str, str]]) -> str:
    """Letters of the best repair of ``turns``, each given by its role's initial and its fault."""
    # After the last turn only a missing answer can still be inserted.
    after, sections = [0, IMPOSSIBLE, INSERT << RANK | 1, 0], []
    for begin in reversed(range(0, len(turns), SECTION)):
        weights, bits = solve_section(turns[begin:begin + SECTION], after)
        letters = [IMPOSSIBLE if w is IMPOSSIBLE else w & ((1 << bits + RANK) - 1) for w in weights]
        sections.append((letters, bits))
        order = sorted({x for x in letters if x is not IMPOSSIBLE})
        after = [IMPOSSIBLE if w is IMPOSSIBLE else w >> bits + RANK << RANK | order.index(x)
                 for w, x in zip(weights, letters)]
    state, audit, turn = START, [], 0
    for letters, bits in reversed(sections):
        best = letters[state]
        for place in range(bits // DIGIT - 1, -1, -1):
            letter = LETTERS[best >> RANK + DIGIT * place & ((1 << DIGIT) - 1)]
            if letter == " ":
                break
            audit.append(letter)
            if letter == "K":
                state = NEXT[state][turns[turn][0]]
            elif letter != "D":
                state = NEW_TURN[state]
            turn += letter != "I"
    return "".join(audit) + "I" * (state == USER)


def edited(turns: Iterator[tuple]) -> Iterator[tuple]:
    """The rows of ``EDITS`` for turns sorted as in ``in_order``."""
    for conv_id, both in groupby(turns, itemgetter(0)):
        plan, outline = "", []
        for with_text, rows in groupby(both, itemgetter(1)):
            if not with_text:
                seen, outline = set(), []
                for _, _, _, role, fault, content, _ in rows:
                    if fault != "blank" and content in seen:
                        fault = "duplicate"
                    seen.add(content)
                    outline.append((role[:1], fault))
                plan = cheapest_edits(outline)
                continue
            letters, state, before, step = iter(plan), START, None, 0
            for (_, _, turn, role, _, _, text), (initial, fault) in zip(rows, outline):
                letter = next(letters)
                if letter == "I":
                    state = NEW_TURN[state]
                    yield conv_id, step, "insert", None, None, None, None, INSERT, ROLES[state], ""
                    letter, step = next(letters), step + 1
                out_of_order = before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                extra = TRUNCATED if fault == "truncated" else 0
                if letter == "D":
                    yield conv_id, step, "delete", turn, role, fault, out_of_order, DELETE, None, None
                elif letter == "K":
                    state = NEXT[state][initial]
                    yield conv_id, step, "keep", turn, role, fault, out_of_order, extra, role, text
                else:
                    state = NEW_TURN[state]
                    yield conv_id, step, "rerole", turn, role, fault, out_of_order, REROLE + extra, ROLES[state], text
                step += 1
            if next(letters, None):
                yield conv_id, step, "insert", None, None, None, None, INSERT, ROLES[ASSISTANT], ""


def summarised(edits: Iterator[tuple]) -> Iterator[tuple]:
    """The rows of ``SUMMARY`` for the rows of ``EDITS``."""
    for conv_id, rows in groupby(edits, itemgetter(0)):
        digest, first_line = hashlib.sha256(), True
        counts = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
        illegal = total = distinct = 0
        first = last = None
        audit = []
        for _, _, edit, turn, _, fault, out_of_order, cost, role, text in rows:
            audit.append(edit[0].upper())
            total += cost
            illegal += bool(out_of_order)
            if fault:
                counts[fault] += 1
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            if role is not None:
                digest.update(f"{'' if first_line else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
                first_line = False
        gaps = last - first + 1 - distinct if distinct else 0
        yield conv_id, gaps, *counts.values(), illegal, total, "".join(audit), digest.hexdigest()


def in_order(turns: DataFrame) -> DataFrame:
    """The turns of each conversation together in one partition: all without texts, then all with them."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.md5(F.concat(role, F.lit(":"), text))
    blank = ~text.rlike(f"[^{SPACE}]")
    ended = text.rlike(rf"[.!?][{SPACE}]*\z")
    fault = F.when(blank, "blank").when(ended, "").otherwise("truncated")
    passes = F.explode(F.array(F.lit(False), F.lit(True)))
    return turns.select(
        F.col("conv_id").cast("long"), passes.alias("with_text"), F.col("turn").cast("long"), role.alias("role"),
        fault.alias("fault"), content.alias("content"), text.alias("text"),
    ).withColumn("text", F.when(F.col("with_text"), F.col("text"))).repartition("conv_id").sortWithinPartitions(
        "conv_id", "with_text", F.asc_nulls_first("turn"), "role", "content")


def streamed(turns: DataFrame, produce, schema: str) -> DataFrame:
    """``produce`` over the ordered turns of each partition, in batches of bounded size."""
    names = [part.split()[0] for part in schema.split(", ")]

    def rows_of(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            turn = [None if pd.isna(t) else int(t) for t in batch.turn]
            conv = [None if pd.isna(c) else int(c) for c in batch.conv_id]
            yield from zip(conv, batch.with_text, turn, batch.role, batch.fault, batch.content, batch.text)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for row in produce(rows_of(batches)):
            held.append(row)
            size += len(row[-1] or "")
            if len(held) >= ROWS_PER_BATCH or size >= CHARS_PER_BATCH:
                yield pd.DataFrame(held, columns=names, dtype=object)
                held, size = [], 0
        yield pd.DataFrame(held, columns=names, dtype=object)

    return in_order(turns).mapInPandas(run, schema)


def repair(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation, in order of ``step``.

    The repaired conversation is made of the rows that have a ``role``; ``turn``,
    ``old_role`` and ``fault`` describe the row edited and are NULL for inserted
    turns.  A NULL role or text counts as empty, NULL turns come first and turns
    with equal numbers follow each other by role and content.  Repeated rows are
    duplicates.  Turns with a NULL conv_id form one conversation.  Other columns
    are ignored, and an empty table has no edits.
    """
    return streamed(turns, edited, EDITS)


def summarise_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its gaps and faults, and the cost, letters and digest of its repair.

    NULLs, ties and repeated rows are treated as in ``repair``.
    """
    return streamed(turns, lambda rows: summarised(edited(rows)), SUMMARY)
