"""Operators over conversations against brute force on small rows made up for the tests."""

import hashlib
import random
from collections import defaultdict
from itertools import pairwise

import pytest

from sluice.llm import chat_packing
from sluice.llm.byte_bpe import default_ranks
from sluice.llm.conversation_trie import prefix_trie
from sluice.llm.structure_repair import cheapest_edits, repair_structure

SCHEMA = "conv_id long, turn long, role string, text string, conversation string, depth int"


@pytest.fixture(scope="module")
def rows():
    """Shared beginnings, copies, a long conversation that spans partitions, nulls, ties and repeated rows."""
    random.seed(4)
    out = [(1, t, ["user", "assistant"][t % 2], f"long {t}") for t in range(300)] + [(2, t, ["user", "assistant"][t % 2], f"long {t if t < 9 else -t}") for t in range(290)]
    for conv in range(10, 60):
        out += [(conv, t, random.choice(["system", "user", "assistant"]), random.choice(["hi", "yes.", "<|im_end|>", r"a <\|b\n|> \\"])) for t in range(random.randrange(1, 5))]
    out += [(70, None, None, None), (70, 3, "user", None), (70, 3, "user", "tie"), (70, 3, "user", "tie"), (70, 9, "line\nbreak\\", ""), (None, 1, "user", "no id")]
    random.shuffle(out)
    return out


@pytest.fixture(scope="module")
def turns(spark, rows):
    return spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def conversations(rows):
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [(role, text) for _, _, role, text in sorted(own)] for conv, own in found.items()}


def test_trie_equals_brute_force(spark, turns, conversations):
    ids = spark.createDataFrame([(c,) for c in [*conversations, 99, None]], "conv_id long")  # 99 has no turns
    whole = {**conversations, 99: []}
    members, children = defaultdict(list), defaultdict(set)
    for conv, own in whole.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv)
            if depth:
                children[tuple(own[:depth - 1])].add(tuple(own[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(whole[c]) == len(node))
    expected = sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), leaves[node], saved[node],
                       hashlib.sha256(ends(node).encode()).hexdigest()) for node, m in members.items())
    assert sorted(tuple(-1 if v is None else v for v in r) for r in prefix_trie(turns, ids).collect()) == expected


def test_packed_chats_are_written_once_and_read_back(spark, turns, conversations, tmp_path):
    path, ranks = str(tmp_path / "chats"), default_ranks()
    chat_packing.write(turns, path, ranks)
    found = defaultdict(list)
    for r in sorted(chat_packing.read_turns(spark, path, ranks).collect(), key=lambda r: r["depth"]):
        found[r["conv_id"]].append((r["role"], r["text"]))
        assert r["loss_text"] == (r["text"] if r["role"] == "assistant" else "")
    assert found == conversations
    parts = sorted(chat_packing.sequences(spark, path).collect(), key=lambda r: r["start"])
    assert len(parts) == len({tuple(own[:d + 1]) for own in conversations.values() for d in range(len(own))})
    stream = [i for r in parts for i in r["ids"]]
    assert all(b["start"] == a["start"] + len(a["ids"]) for a, b in pairwise(parts))
    token = chat_packing.load(ranks).token
    token = token | chat_packing._marks(token)
    whole = {"".join(f"<|im_start|>{chat_packing.escape_role(role)}\n{chat_packing.escape(text)}<|im_end|>\n" for role, text in own[:d + 1])
             for own in conversations.values() for d in range(len(own))}
    for r in parts:  # what a turn attends to, followed by itself, is the beginning of a conversation
        before = [i for a in r["attends"] for i in stream[a["from"]:a["to"]]]
        assert r["position"] == len(before)
        assert b"".join(map(token.__getitem__, before + r["ids"])).decode() in whole


def _cheapest(codes):
    """All edit sequences up to a cost, by plain search: the least cost, then the least text."""
    best = {}
    todo = [(0, "", 0, "")]
    allowed = {"": "su", "s": "u", "u": "a", "a": "u"}
    while todo:
        todo.sort()
        cost, audit, at, last = todo.pop(0)
        if at == len(codes) and last in ("", "a"):
            return audit
        if (at, last) in best:
            continue
        best[at, last] = cost
        for role in set(allowed[last]) - {"s"}:
            todo.append((cost + 2, audit + "I", at, role))
        if at < len(codes):
            initial, fault = "?sua"[codes[at] % 4], codes[at] // 4
            todo.append((cost + 3, audit + "D", at + 1, last))
            if fault not in (1, 2):
                todo += [(cost + 2 + (fault == 3), audit + "R", at + 1, role) for role in set(allowed[last]) - {"s"}]
                if initial in allowed[last]:
                    todo.append((cost + (fault == 3), audit + "K", at + 1, initial))


def test_edits_equal_plain_search():
    random.seed(8)
    for _ in range(300):
        codes = bytes(random.choice([1, 2, 2, 3, 3, 0, 6, 11, 14, 15]) for _ in range(random.randrange(0, 12)))
        assert "".join(e for e, _ in cheapest_edits(codes)) == _cheapest(codes)


def test_repaired_conversations_are_sound(turns, conversations):
    report, repaired = repair_structure(turns)
    roles = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: r["place"]):
        roles[r["conv_id"]].append(r["role"])
    audits = {r["conv_id"]: r for r in report.collect()}
    assert set(audits) == set(conversations)
    for conv, own in conversations.items():
        kept = "".join(r[0] for r in roles[conv])
        assert kept.removeprefix("s").replace("ua", "") == "" and kept != "s"
        assert len(own) == len(audits[conv]["audit"].replace("I", ""))
    assert (audits[70]["gaps"], audits[70]["duplicate"], audits[70]["blank"]) == (5, 1, 3)
    assert audits[1]["audit"] == "K" * 300 and audits[1]["cost"] == 300  # no turn of it ends in a full stop


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).count() == 0
    assert [df.count() for df in repair_structure(none)] == [0, 0]
    chat_packing.write(none, str(tmp_path / "none"), default_ranks())
    assert chat_packing.read_turns(spark, str(tmp_path / "none"), default_ranks()).count() == 0
