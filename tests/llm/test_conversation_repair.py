"""The cheapest repair of conversations against a search over all edits. All turns are made up for these tests."""

import hashlib
import random
from heapq import heappop, heappush

from feedframe.llm.conversation_repair import conversation_report, repair_conversations

COLUMNS = "conv_id long, turn long, role string, text string, range int, mark string"


def mark(role: str, text: str) -> bytes:
    return hashlib.md5(f"{len(role)}:{role}{text}".encode()).digest()


def expected(rows: list[tuple[int | None, str | None, str | None]]) -> tuple:
    """Faults, cost, edits and hash of one conversation, by Dijkstra's search over places and states."""
    turns = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda x: (x[0] is not None, x[0] or 0, x[1], mark(x[1], x[2])))
    seen, kinds = set(), []
    for _, role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        kinds.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    times = [t for t, _, _ in turns if t is not None]
    gaps = max(times) - min(times) + 1 - len(set(times)) if times else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, last, out = heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            found = hashlib.sha256("\n".join(out).encode()).hexdigest()
            return gaps, *(kinds.count(k) for k in ("blank", "duplicate", "truncated")), illegal, cost, audit, found
        due = "assistant" if last == "u" else "user"
        heappush(heap, (cost + 2, audit + "I", at, due[0], (*out, f"{due}:")))
        if at < len(turns):
            _, role, text = turns[at]
            heappush(heap, (cost + 3, audit + "D", at + 1, last, out))
            if kinds[at] in ("", "truncated"):
                more = int(kinds[at] == "truncated")
                heappush(heap, (cost + 2 + more, audit + "R", at + 1, due[0], (*out, f"{due}:{text}")))
                if role[:1] == due[0] or role[:1] == "s" and last == "":
                    heappush(heap, (cost + more, audit + "K", at + 1, role[:1], (*out, f"{role}:{text}")))


def made_up(seed: int) -> dict[int, list[tuple]]:
    dice = random.Random(seed)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "and then", "", None, " \n", "Why? ", "a\nb.", "é。", "Go on."]

    def turns(n: int, odd: float) -> list[tuple]:
        return [
            (None if dice.random() < odd / 4 else t, dice.choice(roles) if dice.random() < odd else ("user", "assistant")[t % 2],
             dice.choice(texts) if dice.random() < odd else f"Line {t}.")
            for t in range(n)
        ]

    found = {i: turns(dice.randrange(1, 9), 0.6) for i in range(60)}
    found[100] = turns(500, 0.1)  # spans many ranges
    found[101] = [(t, "tool", f"Step {t}.") for t in range(301)]  # the cheapest roles depend on how many turns follow
    found[102] = [(t, "user", " ") for t in range(200)] + [(7, "user", "Same.")] * 150
    return found


def test_repairs_equal_a_search_over_all_edits(spark):
    made = made_up(1)
    rows = [(i, *x, 5, "x") for i, some in made.items() for x in some] + [(None, 1, "user", "Lost.", 5, "x")]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, COLUMNS).repartition(5)
    ids = spark.createDataFrame([(i,) for i in [*made, 999]], "conv_id long")
    for ranges in (None, 9):
        found = {r[0]: tuple(r[1:]) for r in conversation_report(spark, turns, ids, ranges).collect()}
        assert found.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
        assert found == {i: expected(some) for i, some in made.items()}


def test_repaired_turns_alternate(spark):
    rows = [(i, *x, 5, "x") for i, some in made_up(3).items() for x in some]
    _, repaired = repair_conversations(spark, spark.createDataFrame(rows, COLUMNS), 4)
    by_conversation: dict[int, str] = {}
    for row in repaired.orderBy("conv_id", "range", "row", "step").collect():
        by_conversation[row.conv_id] = by_conversation.get(row.conv_id, "") + row.role[0]
    assert by_conversation and all(x.removeprefix("s").replace("ua", "") == "" for x in by_conversation.values())


def test_no_turns_give_no_rows(spark):
    report, repaired = repair_conversations(spark, spark.createDataFrame([], COLUMNS))
    assert report.count() == 0 and repaired.count() == 0
