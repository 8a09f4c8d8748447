"""Conversation repair against a search over all edits. The chat turns are made up for the test."""

import hashlib
import heapq
import random
import re

from pyspark.sql import functions as F

from tablelearn.llm.conversation_repair import cheapest_edits, repair_conversations, summarize_repairs

LEGAL = re.compile("(s?(ua)+)?")
EMPTY = hashlib.sha256(b"").hexdigest()


def every_repair(turns):
    """Smallest (cost, edits, roles) over all edit sequences, in order of cost and edits."""
    heap = [(0, "", 0, "")]
    best = None
    while heap:
        cost, edits, done, roles = heapq.heappop(heap)
        if best and (cost, edits) > best[:2]:
            return best
        if done == len(turns) and LEGAL.fullmatch(roles):
            best = best or (cost, edits, roles)
        if done < len(turns):
            role, fault = turns[done]
            heapq.heappush(heap, (cost + 4, edits + "D", done + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                heapq.heappush(heap, (cost + extra, edits + "K", done + 1, roles + (role or "?")))
                for other in "ua":
                    heapq.heappush(heap, (cost + extra + 3, edits + "R", done + 1, roles + other))
        if edits.count("I") <= len(turns) + 1 and cost < 4 * len(turns) + 1:
            for other in "ua":
                heapq.heappush(heap, (cost + 3, edits + "I", done, roles + other))


def test_cheapest_edits_equal_a_full_search():
    draw = random.Random(5)
    for _ in range(150):
        turns = [(draw.choice("suuuaaax"), draw.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(draw.randrange(5))]
        chosen, last = cheapest_edits(turns)
        cost = sum(move.cost for move in chosen) + 3 * len(last)
        edits = "".join(move.edits for move in chosen) + "I" * len(last)
        roles = "".join(move.inserted + (move.role or "") for move in chosen) + last
        assert (cost, edits, roles) == every_repair(turns), turns


def summary(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"id": F.lit("x"), "place": F.lit(1), "fault": F.lit(0)})
    present = turns.filter("turn IS NULL OR turn >= 0")
    return {r.conv_id: tuple(r)[1:] for r in summarize_repairs(repair_conversations(present), turns).collect()}


def test_faults_and_repaired_text(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 5, "assistant", " \t"), (2, 7, "assistant", "Because \n"),
            (3, -1, "user", "left out"), (4, None, None, None), (4, None, "", "No role."), (None, 3, "assistant", "Well.")]
    found = summary(spark, rows)
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello."))
    assert found[2] == (5, 1, 1, 1, 2, 11, "KDDK", digest("user:Why?", "assistant:Because \n"))
    assert found[3] == (0, 0, 0, 0, 0, 0, "", EMPTY)
    assert found[4] == (0, 1, 0, 0, 1, 8, "DD", EMPTY)
    assert found[None] == (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:Well."))
    assert summary(spark, []) == {}


def test_long_conversation(spark):
    talk = [(9, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(30000)]
    found = summary(spark, talk[1:] + [(8, 0, "user", "word " * 200000 + ".")])
    assert found[9][5:7] == (3, "I" + "K" * 29999) and found[8][5:7] == (3, "KI")
