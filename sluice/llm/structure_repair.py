"""Repair the structure of damaged conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn followed by pairs of a user's and an
assistant's turn.  Turns are kept, given another role, deleted or inserted, each at its cost.
Dynamic programming over the four states of that grammar finds the cheapest edits.  Walking
backward it keeps the cost vectors only at about every square root of n turns; walking forward it
recomputes one block after the other and takes the first edit in ASCII order that is tight, which
means that it lies on a cheapest way.  So n turns take memory for their square root of vectors.

Spark prepares one character per turn, its role and fault, so a conversation of many millions of
turns fits a task.  Texts never enter the dynamic programming.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import inf, isqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.turn_order import ordered_turns

DELETE, INSERT, REROLE, KEEP_TRUNCATED = 3, 2, 2, 1
#: Characters that don't count as text.
BLANKS = " \t\n\x0b\x0c\r"
#: A turn's code is the place of its role's initial here, plus four times the place of its fault.
INITIALS, FAULTS = "?sua", ["", "blank", "duplicate", "truncated"]
#: States: nothing yet, after the system turn, after a user's and after an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a kept turn leads to, by state and place of its initial.
KEPT = [(None, SYSTEM, USER, None), (None, None, USER, None), (None, None, None, ASSISTANT), (None, None, USER, None)]
#: The only state that a turn of a chosen role can lead to, which also tells the role.
CHOSEN = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Codes that are joined to one text at a time.
BLOCK_TURNS = 65_536


def _with_inserts(costs: list[float]) -> list[float]:
    user, assistant = min(costs[USER], INSERT + costs[ASSISTANT]), min(costs[ASSISTANT], INSERT + costs[USER])
    return [min(costs[START], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant]


#: Costs from each state when no turn is left.
END = _with_inserts([0, inf, inf, 0])


def _choices(code: int, state: int, after: list[float]) -> dict[str, tuple[float, int]]:
    """Cost from here on and next state for every edit that uses up a turn."""
    initial, fault = code % 4, FAULTS[code // 4]
    choices = {"D": (DELETE + after[state], state)}
    if fault not in ("blank", "duplicate"):
        more = KEEP_TRUNCATED if fault == "truncated" else 0
        if (kept := KEPT[state][initial]) is not None:
            choices["K"] = more + after[kept], kept
        choices["R"] = more + REROLE + after[CHOSEN[state]], CHOSEN[state]
    return choices


def _before(code: int, after: list[float]) -> list[float]:
    return _with_inserts([min(cost for cost, _ in _choices(code, state, after).values()) for state in range(4)])


def cheapest_edits(codes: bytes) -> Iterator[tuple[str, int]]:
    """Edits as (initial, state after it), the least in ASCII order of the cheapest."""
    n = len(codes)
    stride = isqrt(n) + 1
    checkpoints, costs = {}, END
    for at in range(n - 1, -1, -1):
        if (at + 1) % stride == 0:
            checkpoints[at + 1] = costs
        costs = _before(codes[at], costs)
    state = START
    for start in range(0, n, stride):
        end = min(start + stride, n)
        block = [checkpoints.get(end, END)]
        for at in range(end - 1, start - 1, -1):
            block.append(_before(codes[at], block[-1]))
        for at in range(start, end):
            here, after = block.pop(), block[-1]
            while True:
                choices = _choices(codes[at], state, after) | {"I": (INSERT + here[CHOSEN[state]], CHOSEN[state])}
                edit = min(e for e, (cost, _) in choices.items() if cost == here[state])
                state = choices[edit][1]
                yield edit, state
                if edit != "I":
                    break
    while END[state]:
        state = CHOSEN[state]
        yield "I", state


def _report(codes: pd.Series) -> pd.DataFrame:
    rows = []
    for text in codes:
        own = bytes(ord(c) - ord("A") for c in text)
        initials = "".join(INITIALS[c % 4] for c in own)
        audit, cost, at = [], 0, 0
        for edit, _ in cheapest_edits(own):
            audit.append(edit)
            cost += {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}[edit]
            if edit != "I":
                cost += KEEP_TRUNCATED if edit != "D" and FAULTS[own[at] // 4] == "truncated" else 0
                at += 1
        sound = sum(a + b in ("su", "ua", "au") for a, b in pairwise(initials))
        rows.append((*(sum(FAULTS[c // 4] == f for c in own) for f in FAULTS[1:]), len(own) - 1 - sound, cost, "".join(audit)))
    return pd.DataFrame(rows, columns=[*FAULTS[1:], "illegal", "cost", "audit"])


def _edit_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per turn that stays or is new: conv_id, place, the depth it had (negative for a new one), edit, new role."""
    columns = ["conv_id", "place", "depth", "edit", "new_role"]
    rows = []
    for batch in batches:
        for conv, text in zip(batch["conv_id"], batch["codes"]):
            depth = 0
            for place, (edit, state) in enumerate(cheapest_edits(bytes(ord(c) - ord("A") for c in text))):
                depth += edit != "I"
                if edit != "D":
                    rows.append((conv, place, -place - 1 if edit == "I" else depth, edit, ROLES[state] if edit in "IR" else None))
                if len(rows) >= BLOCK_TURNS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        yield pd.DataFrame(rows, columns=columns)
        rows = []


def repair_structure(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong in each conversation with the edits that mend it, and the repaired turns.

    ``turns`` has conv_id, turn, role and text; turns follow each other as in ``ordered_turns``, which also tells
    what becomes of nulls.  The first result has one row per conversation: conv_id, gaps (missing turn numbers
    between the first and the last), blank, duplicate and truncated (turns by their first fault), illegal
    (neighbours whose roles may not follow each other), cost and audit (initials of keep, rerole, delete and insert).
    Blank and duplicate turns are always deleted.  The second has conv_id, place, role, text and edit.
    """
    steps = ordered_turns(turns, ["turn", "role", "text"])
    ends = F.rtrim("text", F.lit(BLANKS))
    content = [F.xxhash64("role", "text").alias("content"), F.xxhash64("text", "role", F.lit(1)).alias("content_too")]
    faults = steps.select("conv_id", "depth", "turn", F.substring("role", 1, 1).alias("initial"), (ends == "").alias("is_blank"),
                          F.right(ends, F.lit(1)).isin(".", "!", "?").alias("is_whole"), *content)
    # The first of equal turns is found by grouping, and told to its row by a key that no other row has.
    firsts = faults.groupBy("conv_id", "content", "content_too").agg(F.min("depth").alias("depth")).select("conv_id", "depth", F.lit(True).alias("is_first"))
    fault = F.when(F.col("is_blank"), 1).when(F.col("is_first").isNull(), 2).when(~F.col("is_whole"), 3).otherwise(0)
    code = F.coalesce(*[F.when(F.col("initial") == c, F.lit(i)) for i, c in enumerate(INITIALS) if i], F.lit(0))
    coded = faults.join(firsts, ["conv_id", "depth"], "left").select("conv_id", "depth", F.char(code + 4 * fault + ord("A")).alias("code"))

    def joined(df: DataFrame, keys: list, order: str, text: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, text))), lambda s: s[text]), "").alias("codes"))

    blocks = joined(coded, ["conv_id", F.floor(F.col("depth") / BLOCK_TURNS).alias("block")], "depth", "code")
    codes = joined(blocks, ["conv_id"], "block", "codes")
    named = ", ".join(f"{name} long" for name in (*FAULTS[1:], "illegal", "cost"))
    numbers = steps.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = codes.select("conv_id", F.pandas_udf(_report, f"{named}, audit string")("codes").alias("r")).select("conv_id", "r.*")
    edits = codes.mapInPandas(_edit_rows, "conv_id long, place long, depth long, edit string, new_role string")
    repaired = edits.join(steps.select("conv_id", "depth", "role", "text"), ["conv_id", "depth"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")
    return numbers.join(report, "conv_id"), repaired
