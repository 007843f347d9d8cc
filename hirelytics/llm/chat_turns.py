"""Chat formatting with least-cost repair of the order of roles.

An automaton says which role may follow which.  Dynamic programming finds the
cheapest way to make a conversation legal: join a turn to the one before, give it
another role, or insert an empty turn.  The repaired turns are then rendered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelytics.session import checkpoint_root
from hirelytics.sources.tables import read_table

ROLES = ("system", "user", "assistant")
START = 3
#: The roles that may follow each role, and those that may come first.
LEGAL = {0: (1,), 1: (2,), 2: (1,), START: (0, 1)}
#: The roles that may end a conversation.
LAST = (1, 2)
MERGE, INSERT, RELABEL = 1.0, 2.0, 3.0
OPENING, CLOSING = "<|{role}|>\n", "<|end|>\n"

#: One way to place a turn: its cost, the role it gets, whether it joins the turn
#: before it, and the roles of the empty turns inserted before it.
Move = tuple[float, int, bool, tuple[int, ...]]


@cache
def inserted(state: int, role: int) -> tuple[int, ...]:
    """The fewest empty turns that make ``role`` legal after ``state``."""
    paths = [(state,)]
    while True:
        for path in paths:
            if role in LEGAL[path[-1]]:
                return path[1:]
        paths = [path + (after,) for path in paths for after in LEGAL[path[-1]]]


@cache
def moves(state: int, role: int) -> list[Move]:
    """All ways to place a turn of ``role`` (3: none known, which any role suits)."""
    found = []
    for new in range(len(ROLES)):
        cost = 0.0 if role in (new, START) else RELABEL
        if new == state:
            found.append((cost + MERGE, new, True, ()))
        if new or state == START:
            empty = inserted(state, new)
            found.append((cost + INSERT * len(empty), new, False, empty))
    return found


def closing_cost(state: int) -> float:
    return 0.0 if state in LAST or state == START else INSERT


def best_path(roles: list[int], entry: int, leave: int | None = None) -> tuple[list[float], list[Move]]:
    """The least cost of ending in each role after these turns, and the moves that end
    in ``leave`` (by default where the conversation closes most cheaply)."""
    costs = [float("inf")] * 4
    costs[entry] = 0.0
    trail = []
    for role in roles:
        new, came = [float("inf")] * 4, [None] * 4
        for state, cost in enumerate(costs):
            if cost < float("inf"):
                for move in moves(state, role):
                    if cost + move[0] < new[move[1]]:
                        new[move[1]], came[move[1]] = cost + move[0], (state, move)
        costs = new
        trail.append(came)
    if leave is None:
        leave = min(range(4), key=lambda s: costs[s] + closing_cost(s))
    path = []
    for came in reversed(trail):
        if came[leave] is None:
            return costs, []
        leave, move = came[leave]
        path.append(move)
    return costs, path[::-1]


def fragments(table: pa.Table) -> list[tuple[int, int]]:
    """The ranges of neighbouring rows that belong to one conversation."""
    ids = table.column("conv_id")
    known, ids = ids.is_valid().to_numpy(), ids.fill_null(0).to_numpy()
    cuts = np.flatnonzero((ids[1:] != ids[:-1]) | (known[1:] != known[:-1])) + 1
    cuts = [0, *cuts.tolist(), len(ids)]
    return list(zip(cuts[:-1], cuts[1:]))


def role_numbers(table: pa.Table) -> list[int]:
    known = {name: i for i, name in enumerate(ROLES)}
    return [known.get((r or "").strip().lower(), START) for r in table.column("role").to_pylist()]


def connect(edges: list[dict]) -> dict[tuple[int, int], tuple[int, int | None, bool, bool]]:
    """For conversations that run over several partitions: the role before and after
    each of their fragments on the cheapest path, and whether it begins and ends the
    conversation.  ``edges`` holds at most two fragments of each partition."""
    plan, run = {}, []
    edges = sorted(edges, key=lambda e: (e["part"], e["start"]))
    for edge, after in zip(edges, [*edges[1:], None]):
        run.append(edge)
        if after and after["part"] != edge["part"] and after["conv_id"] == edge["conv_id"]:
            continue
        best, trail = [float("inf")] * 3 + [0.0], []
        for piece in run:
            costs = np.array(piece["costs"]).reshape(4, 4) + np.array(best)[:, None]
            best, came = costs.min(0).tolist(), costs.argmin(0).tolist()
            trail.append(came)
        state = min(range(4), key=lambda s: best[s] + closing_cost(s))
        for i in range(len(run) - 1, -1, -1):
            entry = trail[i][state]
            plan[run[i]["part"], run[i]["start"]] = (entry, state, i == 0, i == len(run) - 1)
            state = entry
        run = []
    return plan


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Legal turns for (conv_id, turn, role, text), as rows whose ``piece`` texts, in
    the order of ``place``, are the rendered conversation.

    ``action`` tells what happened to a row: keep, merge (into the turn before),
    relabel, relabel and merge, or insert (an empty turn, without ``turn``).  Turns
    are in order of ``turn``, nulls last, then role and text.  An unknown or null role
    takes whichever role fits.  Rows with a null ``conv_id`` are one conversation.

    Rows are sorted over all partitions, so a conversation of any length is spread
    out; only the costs of fragments at the partitions' edges meet on the driver.
    """
    checkpoint_root(turns.sparkSession)
    order = ["conv_id", F.col("turn").asc_nulls_last(), "role", "text"]
    rows = (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         F.col("role").cast("string"), F.col("text").cast("string"))
            .repartitionByRange(*order).sortWithinPartitions(*order).checkpoint())

    def edge_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not sum(map(len, batches)):
            return
        table = pa.Table.from_batches(batches)
        ranges, roles = fragments(table), role_numbers(table)
        ends = sorted({ranges[0], ranges[-1]})
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([TaskContext.get().partitionId()] * len(ends), pa.int32()),
            "start": pa.array([a for a, _ in ends], pa.int32()),
            "conv_id": pa.array([table.column("conv_id")[a].as_py() for a, _ in ends], pa.int64()),
            "costs": [[c for s in range(4) for c in best_path(roles[a:b], s)[0]] for a, b in ends]})

    plan = connect([r.asDict() for r in rows.mapInArrow(
        edge_costs, "part int, start int, conv_id long, costs array<double>").collect()])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not sum(map(len, batches)):
            return
        table, part = pa.Table.from_batches(batches), TaskContext.get().partitionId()
        roles, out = role_numbers(table), []
        conv, turn, text = (table.column(c).to_pylist() for c in ("conv_id", "turn", "text"))
        for a, b in fragments(table):
            entry, leave, begins, ends = plan.get((part, a), (START, None, True, True))
            _, path = best_path(roles[a:b], entry, leave)
            open_turn = not begins
            for i, (_, role, joined, empty) in zip(range(a, b), path):
                for new in empty:
                    out.append((conv[i], None, ROLES[new], "insert", CLOSING * open_turn
                                + OPENING.format(role=ROLES[new])))
                    open_turn = True
                changed = roles[i] not in (role, START)
                action = " and ".join(["relabel"] * changed + ["merge"] * joined) or "keep"
                head = "\n" if joined else CLOSING * open_turn + OPENING.format(role=ROLES[role])
                out.append((conv[i], turn[i], ROLES[role], action, head + (text[i] or "")))
                open_turn = True
            if ends and path[-1][1] not in LAST:
                out.append((conv[a], None, ROLES[1], "insert", CLOSING + OPENING.format(role=ROLES[1])))
            if ends:
                out[-1] = (*out[-1][:4], out[-1][4] + CLOSING)
        names = ("conv_id", "turn", "role", "action", "piece")
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
        columns = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
        places = pa.array((part << 33) + np.arange(len(out)))
        yield pa.RecordBatch.from_arrays([columns[0], places, *columns[1:]],
                                         names=["conv_id", "place", *names[1:]])

    return rows.mapInArrow(render, "conv_id long, place long, turn long, role string, "
                                   "action string, piece string")


def conversation_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and render every conversation."""
    return repair_conversations(read_table(spark, folder, "conversations"))
