"""Repair conversations so that a system turn may open them and user and assistant then take turns.

The roles of a sound conversation spell an alternating string: nothing, or ``ua`` again and again, after one ``s``
or none. A conversation's turns are aligned with such strings of every length that can pay off (Wagner-Fischer edit
distance). Each alignment stays within the band of cells that the cheapest one so far leaves open (Ukkonen), and the
cheapest alignments' edits, traced back letter by letter, are compared: K keeps a turn, R gives it the other role,
D deletes it, I inserts an empty one. Among equally cheap audits the first in ASCII order wins.

Turns are ordered by turn number, then role and text. Long conversations, however large a part of the table they are,
are aligned in pieces by many tasks: for every state of the grammar before and after a piece, its cheapest edits are
found, and the cheapest chain of pieces is the exact result for the whole. Only that chain's choice, with a letter for
each turn, is made for the whole conversation at once.

Blank turns and repeats of an earlier turn are always deleted. A null role or text counts as one space, and a null turn
number comes first. A row that has nothing but its conv_id is no turn: it names a conversation, which is reported
even if it has no turns. Rows without conv_id are left out; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.ordered import store, store_in_order

#: Costs of the edits, and of leaving a turn in that ends without a full stop.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: Turns aligned at once.
PIECE_TURNS = 64
SPACES = " \t\n\x0b\x0c\r"
#: Characters that end a complete turn.
ENDS = (".", "!", "?")

#: What the roles so far end with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: From one state to another: an opening, then a pair of roles any number of times.
WAYS = {
    (NOTHING, NOTHING): [("", "")],
    (NOTHING, SYSTEM): [("s", "")],
    (NOTHING, USER): [("u", "au"), ("su", "au")],
    (NOTHING, ASSISTANT): [("ua", "ua"), ("sua", "ua")],
    (SYSTEM, SYSTEM): [("", "")],
    (SYSTEM, USER): [("u", "au")],
    (SYSTEM, ASSISTANT): [("ua", "ua")],
    (USER, USER): [("", "au")],
    (USER, ASSISTANT): [("a", "ua")],
    (ASSISTANT, ASSISTANT): [("", "ua")],
    (ASSISTANT, USER): [("u", "au")],
}
#: Insertions that complete the roles at the end.
CLOSING = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}


def align(turns: str, target: str, most: int) -> tuple[int, str] | None:
    """Cost and audit of the cheapest edits that give ``turns`` the roles ``target``; None if above ``most``.

    A turn is written as its role's initial or x, in upper case if it is truncated, or as - if it must go. Nothing is
    inserted after the last turn, so that pieces of a conversation have no edit in common.
    """
    n, m = len(turns), len(target)
    free = [0] * (n + 1)  # turns from here on that may stay
    for i in range(n - 1, -1, -1):
        free[i] = free[i + 1] + (turns[i] != "-")
    spare = most - DELETE * (n - free[0])
    if spare < 0:
        return None
    more, fewer = spare // INSERT, spare // DELETE
    too_much = most + 1
    costs: list[dict[int, int]] = [{} for _ in range(n)] + [{m: 0}]

    def edits(i: int, j: int) -> Iterator[tuple[str, int]]:
        """The edits possible at turn ``i`` and role ``j``, in ASCII order, with the cost from there to the end."""
        turn, role, below = turns[i], target[j : j + 1], costs[i + 1]
        yield "D", DELETE + below.get(j, too_much)
        if role in ("u", "a"):
            yield "I", INSERT + costs[i].get(j + 1, too_much)
        if role and turn.lower() == role:
            yield "K", TRUNCATED * turn.isupper() + below.get(j + 1, too_much)
        elif role in ("u", "a") and turn != "-":
            yield "R", REROLE + TRUNCATED * turn.isupper() + below.get(j + 1, too_much)

    for i in range(n - 1, -1, -1):
        done = free[0] - free[i]
        for j in range(min(m, done + more, m - free[i] + fewer), max(0, done - fewer, m - free[i] - more) - 1, -1):
            costs[i][j] = min(cost for _, cost in edits(i, j))
    total = costs[0].get(0, too_much)
    if total > most:
        return None
    audit, i, j = [], 0, 0
    while i < n:
        edit = next(edit for edit, cost in edits(i, j) if cost == costs[i][j])
        audit.append(edit)
        i, j = i + (edit != "I"), j + (edit != "D")
    return total, "".join(audit)


def _cheapest(turns: str, ways: list[tuple[str, str]]) -> tuple[int, str] | None:
    """The cheapest audit over all lengths of the grammar's string, the nearest lengths first."""
    free = len(turns) - turns.count("-")
    least = lambda size: DELETE * (len(turns) - free + max(0, free - size)) + INSERT * max(0, size - free)
    targets = [start + pair * k for start, pair in ways for k in range(len(turns) + 2 if pair else 1)]
    best = None
    for target in sorted(targets, key=lambda t: least(len(t))):
        most = best[0] if best else DELETE * len(turns) + INSERT * len(target) + TRUNCATED
        if least(len(target)) > most:
            break
        found = align(turns, target, most)
        best = min(filter(None, (best, found)), default=None)
    return best


@lru_cache(1 << 16)
def ways_through(turns: str) -> list[tuple[int, int, int, str]]:
    """For each state of the grammar before and after ``turns`` that edits can join: both, the cost and the audit."""
    found = ((states, _cheapest(turns, ways)) for states, ways in WAYS.items())
    return [(*states, *best) for states, best in found if best]


def _edited_roles(turns: str, audit: str, state: int) -> tuple[str, int]:
    """The role that each edit sets, if any, and the state after them."""
    roles, turn = [], iter(turns)
    for edit in audit:
        old = next(turn) if edit != "I" else ""
        role = "-" if edit in "DK" else "a" if state == USER else "u"
        if edit != "D":
            state = AFTER[old.lower() if edit == "K" else role]
        roles.append(role)
    return "".join(roles), state


def best_route(pieces: list[dict]) -> dict:
    """The cheapest chain of ways through a conversation's pieces, and its unlawful neighbours as they were.

    All audits of a piece have a letter for each of its turns and end with the last one's, so none begins another and
    the first difference decides between chains, whatever follows.
    """
    reached, steps = {NOTHING: (0, 0)}, []  # state: cost, rank of the audit so far among the states'
    for piece in pieces:
        found = {}
        for before, after, cost, audit in piece["ways"]:
            if before in reached:
                so_far, rank = reached[before]
                found[after] = min(found.get(after, (1 << 62,)), (so_far + cost, rank, audit, before))
        ranks = {key: i for i, key in enumerate(sorted({way[1:3] for way in found.values()}))}
        reached = {after: (way[0], ranks[way[1:3]]) for after, way in found.items()}
        steps.append({after: (way[3], way[2]) for after, way in found.items()})
    cost, _, state = min((cost + INSERT * len(CLOSING[state]), rank, state) for state, (cost, rank) in reached.items())
    audits, end = [], CLOSING[state]
    for step in reversed(steps):
        state, audit = step[state]
        audits.append(audit + end)
        end = ""
    audits.reverse()
    roles = []
    for piece, audit in zip(pieces, audits):
        changed, state = _edited_roles(piece["turns"], audit, state)
        roles.append(changed)
    initials = "".join(piece["initials"] for piece in pieces)
    illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
    return {"cost": cost, "illegal": illegal, "audits": audits, "roles": roles}


def _pieces(placed: DataFrame) -> DataFrame:
    """Runs of each conversation's turns, with what the alignment needs to know of them and the faults counted."""
    kept = F.rtrim("text", F.lit(SPACES))
    initial = F.left("role", F.lit(1))
    lines = placed.select(
        "conv_id", "place", "role", F.xxhash64("text").alias("text_hash"), F.hash("text").alias("text_check"),
        F.when(initial.isin(*AFTER), initial).otherwise("x").alias("initial"),
        (kept == "").alias("blank"),
        (~F.right(kept, F.lit(1)).isin(*ENDS)).alias("cut"),
    )
    # The first of equal turns is found by its place, so a line repeated all over a conversation is no hot key.
    firsts = lines.groupBy("conv_id", "role", "text_hash", "text_check").agg(F.min("place").alias("place"))
    lines = lines.join(firsts.select("place", F.lit(True).alias("first")), "place", "left")
    repeated = ~F.col("blank") & F.col("first").isNull()
    cut = ~F.col("blank") & ~repeated & F.col("cut")
    code = F.when(F.col("blank") | repeated, "-").when(cut, F.upper("initial")).otherwise(F.col("initial"))
    run = F.array_sort(F.collect_list(F.struct("place", code.alias("code"), "initial")))
    spelled = lambda part: F.array_join(F.transform("run", lambda turn: turn[part]), "")
    return (
        lines.groupBy("conv_id", F.floor(F.col("place") / PIECE_TURNS).alias("piece"))
        .agg(run.alias("run"), *[F.count_if(fault).alias(name) for name, fault in (("blank", F.col("blank")), ("duplicate", repeated), ("truncated", cut))])
        .select("conv_id", F.col("run")[0]["place"].alias("start"), spelled("code").alias("turns"), spelled("initial").alias("initials"), "blank", "duplicate", "truncated")
    )


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations of (conv_id, turn, role, text): a report on each, and the turns of the repaired ones.

    The report has conv_id, gaps (turn numbers missing between the first and the last), the turns that are blank,
    duplicate or truncated, illegal (neighbours that may not follow each other), and the cost and audit of the repair.
    The repaired turns have conv_id, position (that of their edit in the audit, from 1), edit, role and text.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.col(c).cast("string").alias(c) for c in ("role", "text")])
    turns = turns.where(F.col("conv_id").isNotNull())
    said = turns.where(F.coalesce(F.col("turn").cast("string"), "role", "text").isNotNull()).fillna(" ", ["role", "text"])
    order = ["conv_id", "turn", "role", "text"]
    placed = store_in_order(said, order, "conversation_turns", ["conv_id", "turn", "role", F.left("text", F.lit(64))])

    ways = F.udf(ways_through, "array<struct<before: int, after: int, cost: long, audit: string>>", useArrow=True)
    route = F.udf(best_route, "struct<cost: long, illegal: long, audits: array<string>, roles: array<string>>", useArrow=True)
    piece = F.struct("start", "turns", "initials", ways("turns").alias("ways"))
    faults = ["blank", "duplicate", "truncated"]
    joined = _pieces(placed).select("conv_id", *faults, piece.alias("piece")).groupBy("conv_id")
    routes = joined.agg(*[F.sum(f).alias(f) for f in faults], F.array_sort(F.collect_list("piece")).alias("pieces"))
    routes = store(routes.select("conv_id", *faults, F.col("pieces.start").alias("starts"), route("pieces").alias("route")), "conversation_routes")

    span = F.max("turn").cast("decimal(20,0)") - F.min("turn") + 1 - F.count_distinct("turn")
    named = turns.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))
    report = named.join(routes, "conv_id", "left").select(
        "conv_id", "gaps", *[F.coalesce(f, F.lit(0)).alias(f) for f in faults],
        *[F.coalesce(f"route.{name}", F.lit(0)).alias(name) for name in ("illegal", "cost")],
        F.coalesce(F.array_join("route.audits", ""), F.lit("")).alias("audit"),
    )

    edits_before = F.aggregate(F.slice("route.audits", 1, F.col("i")), F.lit(0), lambda n, audit: n + F.length(audit))
    pieces = routes.select("conv_id", "starts", "route", F.explode(F.sequence(F.lit(0), F.size("starts") - 1)).alias("i"))
    pieces = pieces.select(
        "conv_id", edits_before.alias("before"), *[F.get(c, F.col("i")).alias(name) for c, name in (("starts", "start"), ("route.audits", "audit"), ("route.roles", "roles"))]
    )
    edits = pieces.select("*", F.explode(F.sequence(F.lit(1), F.length("audit"))).alias("k"))
    letter = lambda c: F.substring(c, F.col("k"), F.lit(1))
    turns_so_far = F.length(F.translate(F.left("audit", F.col("k")), "I", ""))
    edits = edits.select(
        "conv_id", (F.col("before") + F.col("k")).alias("position"), letter("audit").alias("edit"),
        (F.col("start") + turns_so_far - 1).alias("place"), F.when(letter("roles") == "u", "user").when(letter("roles") == "a", "assistant").alias("new_role"),
    )
    stay = edits.where("edit in ('K', 'R')").join(placed.select("place", "role", "text"), "place")
    new = edits.where("edit = 'I'").select("conv_id", "position", "edit", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return report, stay.select("conv_id", "position", "edit", F.coalesce("new_role", "role").alias("role"), "text").union(new)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines by position, for telling whether two repairs agree.

    A digest needs its text from first to last, so each conversation is read by one task, a batch at a time.
    """
    lines = turns.select("conv_id", "position", F.concat("role", F.lit(":"), "text").alias("line"))
    kind = lines.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            ended = []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if state is None or conv_id != current:
                    if state:
                        ended.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.encode())
            yield _rows(ended, batch.schema.field("conv_id").type)
            of = batch.schema.field("conv_id").type
        if state:
            yield _rows([(current, state.hexdigest())], of)

    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def _rows(ended: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    ids, digests = zip(*ended) if ended else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])
