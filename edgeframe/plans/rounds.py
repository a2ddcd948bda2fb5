"""Durable, resumable state for iterative graph jobs.

An iterative job runs one Spark job per round.  After each round its state
tables are written as Parquet under the job's state folder, which by default
lies in the shared checkpoint folder the session names
(``spark.checkpoint.dir``).  Writing does three things at once: it cuts the
lineage, so plans and size estimates stay small however many rounds run; it
survives lost executors; and it lets a stopped job resume.

The figures a loop needs to decide whether to go on (active vertices, the
largest change) are observed while the state is written, so they cost no
extra pass.  A round counts as completed once its marker file exists in the
folder's ``_progress`` folder, written after the state; the marker holds the
round's figures.  A re-run with the same state folder reads the last marker
and continues after that round, giving the same result.

A frame given a key (the vertex state, keyed by ``id``) is written bucketed
by that key into as many buckets as the session has shuffle partitions, and
registered as an external table over its folder.  The next round joins it
with messages aggregated by the same key; Spark then reads the state bucket
by bucket and shuffles only the messages, instead of reshuffling every
vertex's state each round.  The files stay plain Parquet: a resumed run
registers the table again from the folder.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from edgeframe.session import checkpoint_root, shuffle_partitions


class RoundLimitReached(RuntimeError):
    """An algorithm that promises convergence used up its round limit."""


@dataclass
class RoundResult:
    frames: dict[str, DataFrame]
    rounds: int
    figures: dict


class _FileSystem:
    """The few file operations the store needs, on whatever file system holds the folder."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(root).getFileSystem(conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._path(path), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def names(self, folder: str) -> list[str]:
        p = self._path(folder)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)


@dataclass
class RoundStore:
    spark: SparkSession
    root: str
    keep_all: bool = False
    keys: dict[str, str] = field(default_factory=dict)
    _written: list[int] = field(default_factory=list)

    def __post_init__(self):
        self._files = _FileSystem(self.spark, self.root)
        self._tag = hashlib.sha1(self.root.encode("utf-8")).hexdigest()[:16]
        layout = f"{self.root}/_layout.json"
        if self._files.exists(layout):
            self.buckets = json.loads(self._files.read_text(layout))["buckets"]
        else:
            self.buckets = shuffle_partitions(self.spark)
            self._files.write_text(layout, json.dumps({"buckets": self.buckets}))

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        name: str,
        state_dir: str | None = None,
        keep_all: bool = False,
        keys: dict[str, str] | None = None,
        inputs: dict[str, DataFrame] | None = None,
        settings: dict | None = None,
    ) -> "RoundStore":
        """The store at ``state_dir``, or a new folder for ``name`` in the checkpoint folder.

        ``keys`` maps frame names to the column they are bucketed by.  A folder
        that the caller names may hold an earlier run; it is resumed only if that
        run had the same name, ``settings`` and rows in ``inputs``.
        """
        root = state_dir.rstrip("/") if state_dir else f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
        store = cls(spark, root, keep_all, dict(keys or {}))
        if state_dir:
            store._claim({"name": name, "settings": settings or {}, "inputs": {k: _digest(v) for k, v in (inputs or {}).items()}})
        return store

    def _claim(self, purpose: dict) -> None:
        path, text = f"{self.root}/_purpose.json", json.dumps(purpose, sort_keys=True)
        if not self._files.exists(path):
            self._files.write_text(path, text)
        elif self._files.read_text(path) != text:
            raise ValueError(f"{self.root} holds the state of another computation: {self._files.read_text(path)}, not {text}")

    def _path(self, round_no: int, name: str) -> str:
        return f"{self.root}/round={round_no:06d}/{name}"

    def _table(self, round_no: int, name: str) -> str:
        return f"edgeframe_round_{self._tag}_{round_no:06d}_{name}".replace("-", "_")

    def _write(self, round_no: int, name: str, df: DataFrame) -> None:
        path = self._path(round_no, name)
        key = self.keys.get(name)
        if key is None:
            df.write.mode("overwrite").parquet(path)
            return
        table = self._table(round_no, name)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        if round_no == 0:
            # Later rounds come out of a join on the key, one bucket per task;
            # the first must be placed so, or every task writes every bucket.
            df = df.repartition(self.buckets, key)
        df.write.mode("overwrite").format("parquet").bucketBy(self.buckets, key).option("path", path).saveAsTable(table)

    def _read(self, round_no: int, name: str, schema=None) -> DataFrame:
        path = self._path(round_no, name)
        key = self.keys.get(name)
        if key is None:
            reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
            return reader.parquet(path)
        return self._register(self._table(round_no, name), path, [key], self.buckets)

    def _drop(self, round_no: int) -> None:
        for name in self.keys:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._table(round_no, name)}")
        self._files.remove(f"{self.root}/round={round_no:06d}")

    def read(self, round_no: int, names: list[str], schemas: dict | None = None) -> dict[str, DataFrame]:
        """Frames of a round; known schemas spare reading the Parquet footers."""
        schemas = schemas or {}
        return {n: self._read(round_no, n, schemas.get(n)) for n in names}

    def paths(self, upto: int, name: str) -> list[str]:
        return [self._path(r, name) for r in range(upto + 1)]

    def last_completed(self) -> dict | None:
        """The marker of the last completed round: round, frame names and figures."""
        markers = sorted(n for n in self._files.names(f"{self.root}/_progress") if n.startswith("round-"))
        if not markers:
            return None
        return json.loads(self._files.read_text(f"{self.root}/_progress/{markers[-1]}"))

    def static(self, name: str, make: Callable[[], DataFrame], key: list[str] | None = None, buckets: int | None = None) -> DataFrame:
        """A table written once before round 0 and read by every round (for example the edges).

        With ``key`` it is bucketed by those columns, so joins on them read it in
        place, round after round, and shuffle only the other side.  ``buckets`` is their
        number where it isn't the store's; a resumed run must give the same.
        """
        buckets = buckets or self.buckets
        path = f"{self.root}/static/{name}"
        if key is None:
            if not self._files.exists(f"{path}/_SUCCESS"):
                make().write.mode("overwrite").parquet(path)
            return self.spark.read.parquet(path)
        table = f"edgeframe_static_{self._tag}_{name}".replace("-", "_")
        if not self._files.exists(f"{path}/_SUCCESS"):
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            placed = make().repartition(buckets, *key)  # one file per bucket, not per task and bucket
            placed.write.mode("overwrite").format("parquet").bucketBy(buckets, *key).option(
                "path", path
            ).saveAsTable(table)
        return self._register(table, path, key, buckets)

    def _register(self, table: str, path: str, key: list[str], buckets: int) -> DataFrame:
        """The bucketed table over ``path``, registered again if this session does not know it."""
        if not self.spark.catalog.tableExists(table):
            schema = self.spark.read.parquet(path).schema
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            by = ", ".join(f"`{k}`" for k in key)
            self.spark.sql(
                f"CREATE TABLE {table} ({cols}) USING parquet "
                f"CLUSTERED BY ({by}) INTO {buckets} BUCKETS LOCATION '{path}'"
            )
        return self.spark.table(table)

    def intermediate(self, round_no: int, name: str, df: DataFrame) -> DataFrame:
        """Write a frame that a round reads several times, and read it back.

        It lives in the round's folder, so it is removed with the round, and a
        round redone after a stop overwrites it.
        """
        path = self._path(round_no, f"_{name}")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save(
        self,
        round_no: int,
        frames: dict[str, DataFrame],
        observe: dict[str, list[Column]] | None = None,
        measure: Callable[[int, dict[str, DataFrame]], dict] | None = None,
    ) -> tuple[dict[str, DataFrame], dict]:
        """Write a round's frames, observing ``observe`` aggregates while writing, then mark the round done.

        ``measure`` may add figures computed from the round's number and written frames.
        """
        figures: dict = {}
        for name, df in frames.items():
            exprs = (observe or {}).get(name)
            observation = None
            if exprs:
                observation = Observation(f"{name}_{round_no}_{uuid.uuid4().hex[:8]}")
                df = df.observe(observation, *exprs)
            self._write(round_no, name, df)
            if observation is not None:
                figures.update({k: _plain(v) for k, v in observation.get.items()})
        written = self.read(round_no, list(frames), {n: df.schema for n, df in frames.items()})
        if measure is not None:
            figures.update(measure(round_no, written))
        marker = {"round": round_no, "names": list(frames), "figures": figures}
        self._files.write_text(f"{self.root}/_progress/round-{round_no:06d}.json", json.dumps(marker))
        self._written.append(round_no)
        if not self.keep_all:
            for r in [r for r in self._written if r < round_no - 1]:
                self._drop(r)
                self._written.remove(r)
        return written, figures


def _digest(frame: DataFrame) -> str:
    """The number of rows and a sum of their hashes, which does not depend on their order."""
    row = F.xxhash64(*[F.col(c) for c in frame.columns]).cast("decimal(20,0)")
    n, total = frame.agg(F.count(F.lit(1)), F.sum(row)).first()
    return f"{n}:{total or 0}"


def _plain(value):
    if value is None or isinstance(value, (bool, int, float, str)):
        return value
    return float(value)


def run_rounds(
    store: RoundStore,
    initial: Callable[[], dict[str, DataFrame]],
    step: Callable[[int, dict[str, DataFrame], dict], dict[str, DataFrame]],
    finished: Callable[[int, dict], bool],
    max_rounds: int | None,
    observe: dict[str, list[Column]] | None = None,
    measure: Callable[[int, dict[str, DataFrame]], dict] | None = None,
    on_limit: str = "raise",
) -> RoundResult:
    """Round 0 is ``initial()``; round r is ``step(r, frames of r-1, figures of r-1)``.

    Stops once ``finished(r, figures)`` holds.  ``on_limit`` says what happens
    when ``max_rounds`` rounds ran without finishing: ``raise`` or ``return``;
    without ``max_rounds`` there is no limit.
    """
    last = store.last_completed()
    if last is None:
        frames, figures = store.save(0, initial(), observe, measure)
        r = 0
    else:
        r = last["round"]
        frames = store.read(r, last["names"])
        figures = last["figures"]
    while not finished(r, figures):
        if max_rounds is not None and r >= max_rounds:
            if on_limit == "raise":
                raise RoundLimitReached(f"no convergence after {r} rounds; state kept in {store.root}")
            break
        r += 1
        frames, figures = store.save(r, step(r, frames, figures), observe, measure)
    return RoundResult(frames, r, figures)
