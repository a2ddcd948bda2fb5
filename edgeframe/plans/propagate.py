"""Round-by-round message passing over a graph (vertex programs).

Each round, every active vertex sends a message along its outgoing edges;
messages are merged per receiver, receivers update their state, and the
vertices that received a message (or whose state changed) are active next
round.  The loop stops when no vertex is active or at the round limit.

Plan per round: the active senders are joined to the edge table on ``src``
and ``_salt``, by which the edges were salted once and stored bucketed, so only
the senders move, messages are
merged with a partial aggregation by receiver, and the merged messages meet
the state in a one-to-one join on ``id``.  Round state is written to the
round store, so lineage never grows and a stopped run resumes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.graph import Graph
from edgeframe.operators.skew import flagged_salts, hot_keys, salt_count, salt_rows, salted_join, with_hot_flag
from edgeframe.plans.rounds import RoundResult, RoundStore, run_rounds
from edgeframe.plans.shortcuts import chain_shortcuts


class _Program:
    def describe(self) -> dict[str, str]:
        """The program as text that is the same in every session; a merge function counts by the expression it builds."""
        parts = {k: v for k, v in vars(self).items() if k not in ("merge", "passes_on")}
        return {k: str(v) for k, v in parts.items()} | {"merge": str(self.merge(F.col("msg")))}


@dataclass(frozen=True)
class VertexProgram(_Program):
    """What a vertex holds, sends, merges and becomes.

    ``initial``: state columns from vertex columns.  ``message``: the value an
    edge carries, over sender state (``src_<name>``) and edge columns; a null
    message is not sent.  ``send_if``: an optional condition over the same.
    ``merge``: aggregate over the messages one vertex receives.  ``apply``:
    new values of state columns over the current state and ``msg``, applied
    to receivers only.  ``activate``: ``received`` (every receiver is active
    next round) or ``changed`` (only receivers whose state changed).
    ``initially_active``: which vertices send in the first round.
    ``passes_on``: vertices send just what they hold, and hearing of it early or again
    changes nothing in the end, as with a least or greatest value that spreads.  Long chains
    are then crossed by shortcuts; messages can't read edge columns.
    """

    initial: dict[str, Column]
    message: Column
    merge: Callable[[Column], Column]
    apply: dict[str, Column]
    send_if: Column | None = None
    activate: str = "received"
    initially_active: Column | None = None
    passes_on: bool = False


@dataclass(frozen=True)
class EdgeProgram(_Program):
    """Messages that an edge sends to either end after reading the state of both.

    ``initial``, ``merge`` and ``apply`` are as in ``VertexProgram``.  ``to_src``
    and ``to_dst`` are messages over edge columns and the state of both ends
    (``src_<name>``, ``dst_<name>``); a null message is not sent.
    """

    initial: dict[str, Column]
    merge: Callable[[Column], Column]
    apply: dict[str, Column]
    to_src: Column | None = None
    to_dst: Column | None = None


def _state_names(program: VertexProgram) -> list[str]:
    return list(program.initial)


def propagate(
    graph: Graph,
    program: VertexProgram,
    max_rounds: int | None = None,
    state_dir: str | None = None,
    name: str = "propagate",
    on_limit: str = "raise",
    edge_columns: list[str] | None = None,
) -> RoundResult:
    """Run ``program`` to a fixed point; the result frame ``state`` has id and the state columns."""
    spark = graph.vertices.sparkSession
    store = RoundStore.open(
        spark, name, state_dir, keys={"state": "id"}, inputs={"vertices": graph.vertices, "edges": graph.edges}, settings=program.describe()
    )
    names = _state_names(program)
    cols = edge_columns if edge_columns is not None else graph.edges.columns

    def plain_edges() -> DataFrame:
        if not program.passes_on or max_rounds is not None:  # with a limit, the rounds run decide how far values get
            return graph.edges.select(*dict.fromkeys(["src", "dst", *cols]))
        ends = store.static("ends", lambda: graph.edges.select("src", "dst"))
        return ends.unionByName(chain_shortcuts(store, ends))

    plain = store.static("plain_edges", plain_edges)
    hot = store.static("hot_sources", lambda: hot_keys(plain, "src"))
    salts = salt_count(store.buckets)  # fixed for the store, so a resumed run salts alike
    # Salted once and bucketed by (src, _salt): rounds ship senders to the edges, never the reverse.
    edges = store.static("edges", lambda: salt_rows(plain, "src", hot, salts), key=["src", "_salt"])

    def initial() -> dict[str, DataFrame]:
        active = program.initially_active if program.initially_active is not None else F.lit(True)
        state = graph.vertices.select("id", *[e.alias(n) for n, e in program.initial.items()], active.alias("_active"))
        return {"state": with_hot_flag(state, hot, "src")}

    def step(r: int, frames: dict[str, DataFrame], figures: dict) -> dict[str, DataFrame]:
        state = frames["state"]
        senders = state.where("_active").select(F.col("id").alias("src"), *[F.col(n).alias(f"src_{n}") for n in names], flagged_salts(salts))
        rows = edges.join(senders, ["src", "_salt"], "inner")
        if program.send_if is not None:
            rows = rows.where(program.send_if)
        sent = rows.select(F.col("dst").alias("id"), program.message.alias("msg")).where(F.col("msg").isNotNull())
        merged = sent.groupBy("id").agg(program.merge(F.col("msg")).alias("msg"))
        joined = state.drop("_active").join(merged, "id", "left")
        received = F.col("msg").isNotNull()
        updated = {n: F.when(received, program.apply[n]).otherwise(F.col(n)) if n in program.apply else F.col(n) for n in names}
        if program.activate == "changed":
            changed = F.lit(False)
            for n in program.apply:
                changed = changed | ~updated[n].eqNullSafe(F.col(n))
            active = received & changed
        else:
            active = received
        return {"state": joined.select("id", *[updated[n].alias(n) for n in names], active.alias("_active"), "_hot")}

    observe = {"state": [F.count(F.when(F.col("_active"), F.lit(1))).alias("active")]}
    result = run_rounds(store, initial, step, lambda r, f: f["active"] == 0, max_rounds, observe, on_limit=on_limit)
    result.frames["state"] = result.frames["state"].drop("_active", "_hot")
    return result


def propagate_either_way(
    graph: Graph, program: EdgeProgram, max_rounds: int | None = None, state_dir: str | None = None, name: str = "propagate-either-way"
) -> RoundResult:
    """Run ``program`` until no edge sends a message; the result frame ``state`` has id and the state columns."""
    store = RoundStore.open(
        graph.vertices.sparkSession,
        name,
        state_dir,
        keys={"state": "id"},
        inputs={"vertices": graph.vertices, "edges": graph.edges},
        settings=program.describe(),
    )
    edges = store.static("edges", lambda: graph.edges)
    hot = {role: store.static(f"hot_{role}", lambda role=role: hot_keys(edges, role)) for role in ("src", "dst")}
    messages = {role: m for role, m in (("src", program.to_src), ("dst", program.to_dst)) if m is not None}

    def initial() -> dict[str, DataFrame]:
        values = [e.alias(n) for n, e in program.initial.items()]
        return {"state": graph.vertices.select("id", *values, F.lit(True).alias("_received"))}

    def step(r: int, frames: dict[str, DataFrame], figures: dict) -> dict[str, DataFrame]:
        state = frames["state"].drop("_received")
        rows = edges
        for role in hot:
            end = state.select(F.col("id").alias(role), *[F.col(n).alias(f"{role}_{n}") for n in program.initial])
            rows = salted_join(rows, end, role, hot=hot[role])
        either = F.array(*[F.struct(F.col(role).alias("id"), m.alias("msg")) for role, m in messages.items()])
        sent = rows.select(F.explode(either).alias("m")).select("m.*").where(F.col("msg").isNotNull())
        joined = state.join(sent.groupBy("id").agg(program.merge(F.col("msg")).alias("msg")), "id", "left")
        received = F.col("msg").isNotNull()
        updated = [F.when(received, program.apply[n]).otherwise(F.col(n)).alias(n) if n in program.apply else F.col(n) for n in program.initial]
        return {"state": joined.select("id", *updated, received.alias("_received"))}

    observe = {"state": [F.count(F.when(F.col("_received"), F.lit(1))).alias("received")]}
    result = run_rounds(store, initial, step, lambda r, f: f["received"] == 0, max_rounds, observe)
    result.frames["state"] = result.frames["state"].drop("_received")
    return result
