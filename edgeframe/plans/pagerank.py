"""PageRank in three forms.

All forms use rank(v) = 0.15 + 0.85 * sum over edges u->v of rank(u)/outdeg(u),
with parallel edges and self-loops counted in outdeg, no redistribution of
rank reaching a vertex without outgoing edges, and no normalisation.

Vertices are kept in blocks (``plans/blocks.py``): a round sends what each vertex gives to an
edge once to every block that has such an edge, and the edges are read in place.  Ranks are
written after every round, packed as well.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.graph import Graph
from edgeframe.plans.blocks import MESSAGE, OWN, Blocks, messages, numbers, packed, received
from edgeframe.plans.rounds import RoundResult, RoundStore, run_rounds

RESET = 0.15
DAMPING = 0.85

#: ``ranks`` holds the ranks of a block, then what each vertex passes on in the next round.
_STATE = "block int, ranks binary, change double, senders bigint"


def _iterate(
    graph: Graph,
    initial_rank: float,
    passes_on: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    finished: Callable[[int, dict], bool],
    max_rounds: int | None,
    store: RoundStore,
    on_limit: str,
) -> RoundResult:
    """Rounds of ``passes_on``: from the ranks and the sums received to new ranks and what goes on to the edges."""
    ends = store.static("ends", lambda: graph.edges.select("src", "dst"))
    degrees = ends.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out"))
    blocks = Blocks.of(store, graph.vertices.select("id").join(degrees, "id", "left").fillna(0, "out"), ends)

    def begin(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ranks = np.full(len(numbers(row, "ids", "i8")), float(initial_rank))
                yield from packed([(row["block"], np.concatenate([ranks, ranks]), 0.0, len(ranks))], _STATE).to_batches()

    def send(block: dict, state: pa.Table) -> pa.Table:
        held = numbers(state.to_pylist()[0], "ranks", "f8")
        ranks, given = np.split(held, 2)
        shares = given / np.maximum(numbers(block, "out", "i8"), 1)
        return packed([(block["block"], OWN, ranks), *messages(block, shares)], MESSAGE)

    def receive(block: dict, arrived: pa.Table) -> pa.Table:
        kept, view = received(arrived, "f8")
        ranks, counts = np.frombuffer(kept, "f8"), numbers(block, "counts", "i8")
        vertex = np.repeat(np.arange(len(ranks)), counts)
        sums = np.bincount(vertex, weights=view[numbers(block, "refs", "i4")], minlength=len(ranks))
        new, given = passes_on(ranks, sums)
        change = float(np.abs(new - ranks).max(initial=0.0))
        return packed([(block["block"], np.concatenate([new, given]), change, int(np.count_nonzero(given)))], _STATE)

    def initial() -> dict[str, DataFrame]:
        return {"ranks": blocks.rows.select("block", "ids").mapInArrow(begin, _STATE)}

    def step(r: int, frames: dict[str, DataFrame], figures: dict) -> dict[str, DataFrame]:
        sent = blocks.meet(["out", "readers", "sizes", "sends"], frames["ranks"], send, MESSAGE)
        return {"ranks": blocks.meet(["counts", "refs"], sent, receive, _STATE)}

    def by_id(block: dict, state: pa.Table) -> pa.Table:
        return pa.table({"id": numbers(block, "ids", "i8"), "rank": np.split(numbers(state.to_pylist()[0], "ranks", "f8"), 2)[0]})

    observe = {"ranks": [F.max("change").alias("max_change"), F.coalesce(F.sum("senders"), F.lit(0)).alias("senders")]}
    result = run_rounds(store, initial, step, finished, max_rounds, observe, on_limit=on_limit)
    ranks = blocks.meet(["ids"], result.frames["ranks"], by_id, "id bigint, rank double")
    return RoundResult({"ranks": ranks}, result.rounds, result.figures)


def _store(graph: Graph, name: str, state_dir: str | None, **settings) -> RoundStore:
    inputs = {"vertices": graph.vertices, "edges": graph.edges}
    return RoundStore.open(graph.vertices.sparkSession, name, state_dir, inputs=inputs, settings=settings)


def _whole_rank(ranks: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    new = RESET + DAMPING * sums
    return new, new


def pagerank_fixed(
    graph: Graph, rounds: int = 5, initial_rank: float = RESET, state_dir: str | None = None
) -> RoundResult:
    """``rounds`` synchronous rounds from ``initial_rank`` everywhere; frame ``ranks`` (id, rank)."""
    store = _store(graph, "pagerank-fixed", state_dir, initial=initial_rank, tol=None)
    if (store.last_completed() or {"round": 0})["round"] > rounds:
        raise ValueError(f"{store.root} already holds more than {rounds} rounds")
    return _iterate(graph, initial_rank, _whole_rank, lambda r, f: r >= rounds, rounds, store, "return")


def pagerank_to_convergence(
    graph: Graph, tol: float = 0.001, state_dir: str | None = None, max_rounds: int | None = None
) -> RoundResult:
    """Repeat the fixed update until no rank changes by ``tol`` or more in a round.

    ``RoundResult.rounds`` is the number of rounds run.
    """
    store = _store(graph, "pagerank-converge", state_dir, initial=RESET, tol=tol)
    return _iterate(graph, RESET, _whole_rank, lambda r, f: r >= 1 and (f["max_change"] or 0.0) < tol, max_rounds, store, "raise")


def pagerank_tolerance(
    graph: Graph, tol: float = 0.001, state_dir: str | None = None, max_rounds: int | None = None
) -> RoundResult:
    """Delta PageRank: only vertices that just received rank and whose change exceeds ``tol`` forward it.

    Starts with rank = delta = 0.15; a receiver sets delta = 0.85 * its
    messages and adds delta to its rank.  Stops when no vertex sends.
    """

    def forwarded(ranks: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        delta = DAMPING * sums  # 0 for those that received nothing, so they don't send
        return ranks + delta, np.where(delta > tol, delta, 0.0)

    store = _store(graph, "pagerank-tolerance", state_dir, tol=tol)
    first = RESET > tol  # else nobody ever sends
    result = _iterate(graph, RESET, forwarded, lambda r, f: not first or f["senders"] == 0, max_rounds, store, "raise")
    return RoundResult({"state": result.frames["ranks"]}, result.rounds, result.figures)
