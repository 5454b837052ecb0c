"""Repair of damaged conversations: the cheapest edits that make the turns alternate, by parallel Viterbi.

A repaired conversation is empty or an optional system turn followed by pairs of a user and an assistant turn. Turns may
be kept, deleted (3), given another role (2) or inserted without text (2); a kept turn that breaks off costs 1 more, and
blank and repeated turns must go. The cheapest edits follow from a backward pass over the turns with one cost for each
state, and a forward pass that takes the first cheapest letter of each edit.

All turns lie in ranges of bounded size, so a very long conversation spans many of them. Each range of such a
conversation starts from speculative cost vectors: one as if the conversation ended there, and one for each state in which
the next range may begin. From the latter the true vector at the end of every range is stitched together. The fix-up pass
reruns a range from its true vector only until the costs differ from the speculative ones by a constant; from there on the
speculative choices hold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.texts import text_or_empty
from feedframe.session import work_dir

SPACES = " \t\n\v\f\r"
INFINITE = float("inf")
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn. A turn of the role that is
#: due next leads to:
DUE = (2, 2, 3, 2)
#: Where a kept turn leads from each state, by the initial of its role; None: it can't be kept there.
KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None), "o": (None,) * 4}
#: Costs at the end of a conversation, missing turns inserted.
END = (0, 4, 2, 0)
#: Turns in one piece of text on its way to the hash.
PIECE_TURNS = 1000

Vector = tuple[float, float, float, float]

# A turn is one letter. s, u, a, o (any other role): whole; S, U, A, O: broken off; 1, 2, 3, 4: must be deleted.
TO_INITIALS = str.maketrans("1234", "suao")


@cache
def before(after: Vector, turn: str) -> tuple[float, Vector]:
    """The costs before a turn, given those after it: the least of them, and the vector less that."""
    if turn in "1234":
        return 3, after
    kept, more = KEPT[turn.lower()], int(turn.isupper())
    costs = [
        min(3 + after[s], 2 + more + after[DUE[s]], INFINITE if kept[s] is None else more + after[kept[s]]) for s in range(4)
    ]
    user, assistant = min(costs[2], 2 + costs[3]), min(costs[3], 2 + costs[2])  # with turns inserted before this one
    costs = [min(costs[0], 2 + user), min(costs[1], 2 + user), user, assistant]
    least = min(costs)
    return least, tuple(c - least for c in costs)


@cache
def chosen(after: Vector, turn: str, state: int) -> tuple[str, str, int, int]:
    """First cheapest edits up to and with this turn: their letters, the turns that they leave, the next state, the cost.

    Turns left: u and a are inserted, K is kept, U and A are given that role.
    """
    least, here = before(after, turn)
    letters, left, cost = "", "", 0
    more, kept = int(turn.isupper()), KEPT[turn.lower().translate(TO_INITIALS)]
    while True:
        due, to_go = DUE[state], least + here[state]
        if to_go == 3 + after[state]:
            return letters + "D", left, state, cost + 3
        if to_go == 2 + least + here[due]:
            letters, left, state, cost = letters + "I", left + "-0ua"[due], due, cost + 2
        elif kept[state] is not None and to_go == more + after[kept[state]]:
            return letters + "K", left + "K", kept[state], cost + more
        else:
            return letters + "R", left + "-0UA"[due], due, cost + 2 + more


def backward(turns: str, end: Vector, known: list[Vector] | None = None) -> list[Vector]:
    """The cost vector after each turn, and before the first, less constants; in reverse order.

    ``known`` holds the vectors of an earlier run: the rest is taken from it once both agree.
    """
    vectors = [end]
    for at, turn in enumerate(reversed(turns)):
        if known is not None and known[at] == end:
            return vectors[:-1] + known[at:]
        end = before(end, turn)[1]
        vectors.append(end)
    return vectors


def start_costs(turns: str) -> list[float]:
    """Costs from each state before the turns to each state after them, row by row of the state after."""
    found: list[float] = []
    for state in range(4):
        vector: Vector = tuple(0 if s == state else INFINITE for s in range(4))
        total = 0.0
        for turn in reversed(turns):
            added, vector = before(vector, turn)
            total += added
        found += [total + c for c in vector]
    return found


def stitched_ends(starts: list[list[float]]) -> list[list[float]]:
    """The true cost vector, less a constant, at the end of each range of a conversation."""
    end: list[float] = list(END)
    ends = []
    for costs in reversed(starts):
        ends.append(end)
        end = [min(costs[4 * after + s] + end[after] for after in range(4)) for s in range(4)]
        end = [c - min(end) for c in end]
    return ends[::-1]


def trace(turns: str, vectors: list[Vector], state: int) -> tuple[list[str], list[str], int, int]:
    """Edits and turns left for each turn of a range, its last state and its cost; ``vectors`` as backward() gives them."""
    letters, left, total = [], [], 0
    for turn, after in zip(turns, reversed(vectors[:-1]), strict=True):
        edits, some, state, cost = chosen(after, turn, state)
        letters.append(edits)
        left.append(some)
        total += cost
    return letters, left, state, total


def speculate(turns: pd.Series) -> pd.DataFrame:
    rows = [(start_costs(x), np.array(backward(x, END), np.uint8).tobytes()) for x in turns]
    return pd.DataFrame(rows, columns=["starts", "vectors"])


def ends_of_ranges(starts: pd.Series) -> pd.Series:
    return pd.Series([stitched_ends([list(x) for x in some]) for some in starts])


def _fixed(turns: str, vectors: bytes | None, end: np.ndarray | None) -> list[Vector]:
    if end is None:
        return backward(turns, END)
    known = [tuple(x) for x in np.frombuffer(vectors, np.uint8).reshape(-1, 4).tolist()]
    return backward(turns, tuple(int(x) for x in end), known)


def last_states(turns: pd.Series, vectors: pd.Series, ends: pd.Series) -> pd.Series:
    """The state after a range for each state before it."""
    fixed = [(x, _fixed(x, v, e)) for x, v, e in zip(turns, vectors, ends, strict=True)]
    return pd.Series([[trace(x, v, state)[2] for state in range(4)] for x, v in fixed])


def edit(turns: pd.Series, copies: pd.Series, vectors: pd.Series, ends: pd.Series, states: pd.Series, is_last: pd.Series) -> pd.DataFrame:
    rows = []
    for x, many, v, end, state, last in zip(turns, copies, vectors, ends, states, is_last, strict=True):
        letters, left, state, cost = trace(x, _fixed(x, v, end), int(state))
        more = ("", "II", "I", "")[state] if last else ""
        left.append(("", "ua", "a", "")[state] if last else "")
        initials = x.lower().translate(TO_INITIALS)
        extra = int(many.sum()) - len(many)  # further copies of a turn: all are deleted
        legal = sum(initials.count(pair) for pair in ("su", "ua", "au"))
        audit = "".join(letters) if not extra else "".join(a + "D" * int(n - 1) for a, n in zip(letters, many, strict=True))
        rows.append((audit + more, left, cost + 2 * len(more) + 3 * extra, len(x) - 1 - legal + extra, initials[0], initials[-1]))
    return pd.DataFrame(rows, columns=["audit", "left", "cost", "illegal", "first", "last"])


def keyed_turns(turns: DataFrame) -> DataFrame:
    """Turns as conv_id, untimed, turn, role, text and mark, a hash of role and text; nulls are filled."""
    role, text = text_or_empty("role"), text_or_empty("text")
    mark = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))).alias("mark")
    turn = F.coalesce("turn", F.lit(0)).cast("long").alias("turn")
    return turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").isNotNull().alias("timed"), turn, role.alias("role"), text.alias("text"), mark)


def turn_ranges(spark: SparkSession, keyed: DataFrame, folder: str, ranges: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Faults of each conversation, and its turns by range (conv_id, range, rows, turns), without their texts."""
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    kinds = [F.substring("role", 1, 1).alias("initial"), (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("cut")]
    thin = keyed.select("conv_id", "timed", "turn", F.substring("role", 1, 20).alias("role"), "mark", *kinds)
    order = ["conv_id", "timed", "turn", "role", "mark"]
    distinct = thin.groupBy(*order, "initial", "blank", "cut").agg(F.count("*").alias("copies"))
    dealt = distinct.repartitionByRange(*([ranges] if ranges else []), *order)
    placed = dealt.sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed.write.parquet(f"{folder}/turns")
    placed = spark.read.parquet(f"{folder}/turns")

    # The first turn of each mark; places are spread evenly, however common a mark is.
    first = placed.groupBy("conv_id", "mark").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    found = placed.join(first, "place", "left")
    gone = F.col("blank") | F.col("is_first").isNull()
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = F.when(gone, F.translate(role, "suao", "1234")).when(F.col("cut"), F.upper(role)).otherwise(role)
    found = found.withColumn("letter", letter).withColumn("range", F.shiftright("place", 33))
    once = F.when(F.col("is_first"), 1).otherwise(0)
    row = F.struct("place", "timed", "turn", "mark", "letter", "copies")
    timed = F.when(F.col("timed"), F.col("turn"))
    found.groupBy("conv_id", "range").agg(
        F.array_sort(F.collect_list(row)).alias("rows"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(~F.col("blank"), F.col("copies") - once).otherwise(0)).alias("duplicate"),
        F.sum(F.when(~F.col("blank") & F.col("cut"), once).otherwise(0)).alias("truncated"),
        F.min(timed).alias("lowest"), F.max(timed).alias("highest"),
    ).withColumn("turns", F.array_join("rows.letter", "")).write.parquet(f"{folder}/ranges")
    ranges = spark.read.parquet(f"{folder}/ranges")
    times = placed.where("timed").select("conv_id", "turn").distinct().groupBy("conv_id").agg(F.count("*").alias("times"))
    faults = ranges.groupBy("conv_id").agg(
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")), F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    )
    gaps = F.coalesce(F.col("highest") - F.col("lowest") + 1 - F.col("times"), F.lit(0)).alias("gaps")
    return faults.join(times, "conv_id", "left").select("conv_id", gaps, "blank", "duplicate", "truncated"), ranges


def edited_ranges(spark: SparkSession, ranges: DataFrame, folder: str) -> DataFrame:
    """The cheapest edits of every range, each in view of the whole conversation."""
    several = ranges.groupBy("conv_id").agg(F.count("*").alias("n"), F.max("range").alias("last_range")).where("n > 1")
    spans = ranges.select("conv_id", "range", "turns").join(several, "conv_id").withColumn("run", F.pandas_udf(speculate, "starts array<double>, vectors binary")("turns"))
    spans.select("conv_id", "range", "turns", "last_range", "run.*").write.parquet(f"{folder}/speculated")
    spans = spark.read.parquet(f"{folder}/speculated")

    def by_conversation(rows: DataFrame, column: str) -> DataFrame:  # one small row for each range
        return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("range", column))).alias("all"))

    def one_by_one(rows: DataFrame, column: str, name: str) -> DataFrame:
        rows = rows.select("conv_id", F.posexplode("all.range").alias("at", "range"), column)
        return rows.select("conv_id", "range", F.get(column, F.col("at")).alias(name))

    ends = by_conversation(spans, "starts").withColumn("ends", F.pandas_udf(ends_of_ranges, "array<array<double>>")("all.starts"))
    spans = spans.join(one_by_one(ends, "ends", "end"), ["conv_id", "range"])
    spans.withColumn("states", F.pandas_udf(last_states, "array<int>")("turns", "vectors", "end")).drop("turns", "starts").write.parquet(f"{folder}/fixed")
    spans = spark.read.parquet(f"{folder}/fixed")
    walked = F.aggregate(
        "all.states", F.array(F.lit(0)), lambda states, to: F.concat(states, F.array(F.get(to, F.element_at(states, -1))))
    )
    states = by_conversation(spans, "states").withColumn("states", walked)
    known = spans.drop("states").join(one_by_one(states, "states", "state"), ["conv_id", "range"])
    is_last = F.coalesce(F.col("range") == F.col("last_range"), F.lit(True))
    edits = F.pandas_udf(edit, "audit string, left array<string>, cost long, illegal long, first string, last string")
    done = edits("turns", "rows.copies", "vectors", "end", F.coalesce("state", F.lit(0)), is_last)
    ranges.join(known, ["conv_id", "range"], "left").withColumn("done", done).select("conv_id", "range", "rows", "done.*").write.parquet(f"{folder}/edits")
    return spark.read.parquet(f"{folder}/edits")


def repair_conversations(spark: SparkSession, turns: DataFrame, ranges: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Find the faults of all conversations and mend them with the cheapest edits.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken by ``turn``, nulls first;
    rows of one turn by role, then by a hash of role and text, copies next to each other. A null text is blank, a null role
    is none of the known ones, and turns without a conversation are left out. An empty table gives empty results. ``ranges`` sets into how many ranges the turns are cut;
    Spark chooses if it is not given.

    Returns two tables. One row per conversation: ``conv_id``, ``gaps`` (turn numbers missing between the first and the
    last), ``blank``, ``duplicate``, ``truncated`` and ``illegal`` (pairs of neighbours out of turn), ``cost`` and ``audit``, a letter
    for each edit: Keep, Rerole, Delete, Insert. And one row per repaired turn: ``conv_id``, ``range``, ``row`` and ``step``, which
    give its place, ``whole`` (the conversation is one short range), ``role`` and ``text``.
    """
    folder = work_dir(spark, "conversations")
    keyed = keyed_turns(turns)
    faults, ranges = turn_ranges(spark, keyed, folder, ranges)
    edits = edited_ranges(spark, ranges, folder)

    parts = F.array_sort(F.collect_list(F.struct("range", "audit", "first", "last"))).alias("parts")
    total = edits.groupBy("conv_id").agg(parts, F.sum("cost").alias("cost"), F.sum("illegal").alias("illegal"))
    seams = F.arrays_zip(F.slice("parts.last", F.lit(1), F.size("parts") - 1).alias("a"), F.slice("parts.first", F.lit(2), F.size("parts")).alias("b"))
    illegal = F.col("illegal") + F.size(F.filter(seams, lambda x: ~F.concat(x["a"], x["b"]).isin("su", "ua", "au")))
    total = total.select("conv_id", illegal.alias("illegal"), "cost", F.array_join("parts.audit", "").alias("audit"))

    alone = edits.groupBy("conv_id").agg(F.count("*").alias("n"), F.max(F.size("rows")).alias("most"))
    alone = alone.select("conv_id", F.expr(f"n = 1 AND most < {PIECE_TURNS}").alias("whole"))
    left = edits.join(alone, "conv_id").select("conv_id", "range", "whole", "rows", F.posexplode("left").alias("row", "left")).where("left <> ''")
    left = left.withColumn("from", F.get("rows", F.col("row"))).select("conv_id", "range", "whole", "row", "left", "from.timed", "from.turn", "from.mark")
    steps = F.posexplode(F.split("left", "")).alias("step", "kind")
    key = ["conv_id", "timed", "turn", "mark"]
    texts = keyed.groupBy(*key).agg(F.min("role").alias("role"), F.min("text").alias("text"))
    repaired = left.join(texts, key, "left").select("conv_id", "range", "row", "whole", "role", "text", steps).where("kind <> ''")
    role = F.when(F.col("kind") == "K", F.col("role")).when(F.lower("kind") == "u", "user").otherwise("assistant")
    text = F.when(F.col("kind").isin("K", "U", "A"), F.col("text")).otherwise("")
    repaired = repaired.select("conv_id", "range", "row", "step", "whole", role.alias("role"), text.alias("text"))
    return faults.join(total, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"), repaired


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as one ``role:text`` line per turn: conv_id, repaired_sha256.

    Short conversations are joined and hashed where they are. SHA-256 can't be put together from parts, so the pieces of a
    long conversation pass one hasher in order, a piece at a time.
    """
    line = F.struct("row", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    pieces = repaired.withColumn("piece", F.floor(F.col("row") / PIECE_TURNS)).groupBy("conv_id", "range", "piece", "whole")
    pieces = pieces.agg(F.array_join(F.array_sort(F.collect_list(line))["line"], "\n").alias("lines"))
    pieces = pieces.select("conv_id", "range", "piece", "whole", F.when(F.col("whole"), F.sha2("lines", 256)).otherwise(F.col("lines")).alias("lines"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, hasher = None, None
        for batch in batches:
            ids, hashes = [], []
            for conv_id, whole, lines in zip(batch["conv_id"].to_pylist(), batch["whole"].to_pylist(), batch["lines"], strict=True):
                if whole:
                    ids.append(conv_id)
                    hashes.append(lines.as_py())
                    continue
                if hasher and open_id != conv_id:
                    ids.append(open_id)
                    hashes.append(hasher.hexdigest())
                    hasher = None
                if hasher:
                    hasher.update(b"\n")
                else:
                    open_id, hasher = conv_id, hashlib.sha256()
                hasher.update(lines.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes, pa.string())], ["conv_id", "repaired_sha256"])
        if hasher:
            yield pa.RecordBatch.from_arrays([pa.array([open_id], pa.int64()), pa.array([hasher.hexdigest()])], ["conv_id", "repaired_sha256"])

    ordered = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "range", "piece")
    return ordered.mapInArrow(hashed, "conv_id long, repaired_sha256 string")


def conversation_report(spark: SparkSession, turns: DataFrame, conversations: DataFrame, ranges: int | None = None) -> DataFrame:
    """Faults, edits and the hash of the repaired text for every ``conv_id`` of ``conversations``, with or without turns."""
    report, repaired = repair_conversations(spark, turns, ranges)
    found = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(report, "conv_id", "left").join(conversation_hashes(repaired), "conv_id", "left")
    counts = [c for c in report.columns if c not in ("conv_id", "audit")]
    return found.select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
