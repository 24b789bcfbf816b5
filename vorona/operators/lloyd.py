"""K-means by Lloyd's algorithm: one distributed aggregation per epoch.

Only the coordinates are cached, once, packed into blocks of near points: each task
splits its own rows at medians, so nothing is shuffled, and a block keeps its bounding
box, sum and scatter.  Every epoch ships the current centroids to the tasks.  Where
the box shows that one centroid is nearer than all others to every point of a block,
the block's sum counts for it and no distance is computed; the points of the other
blocks find their centroid through :mod:`vorona.operators.nearest`.  The bounds are
exact, so labels are those of a plain loop over all distances.

Per run, each task returns the member counts, coordinate sums, squared-distance sums
and changed labels of its clusters as one small array, and there is at most one task
per core, so what the driver adds up depends on the cluster and on K, not on the points.  Several runs (configurations, values of K) share a pass.

Rules:

* the label of a point in epoch t comes from the centroids after t - 1
  updates, so after T epochs ``label_centroids`` lags ``centroids`` by one;
* an empty cluster keeps its centroid (``keep``), moves to the origin
  (``origin``) or leaves the contest for good, keeping its index (``drop``);
* with ``tol`` set, a run stops after the first epoch whose largest squared
  centroid move is at most ``tol``;
* ``max_iters = 0`` gives no assignment: every label is -1.
"""

from __future__ import annotations

import base64
import pickle
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vorona.operators.assign import assign
from vorona.operators.nearest import CentroidIndex
from vorona.sinks.commits import CommitLog

# The NumPy kernels below run in Python workers.  Shipping this module by
# value means executors need only NumPy and PyArrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EMPTY_RULES = ("keep", "origin", "drop")

# Bytes of coordinates in a block, and points that a task sorts into blocks at once.
BLOCK_BYTES = 6144
SORTED_POINTS = 1 << 17
# Points whose distances a task computes at once, however many a batch of blocks brings.
MEASURED_POINTS = 1 << 15
# Blocks below which another task costs more than it saves.
BLOCKS_PER_TASK = 100
# Centroids up to this size travel with each task, larger ones as a broadcast.
PROPERTY_BYTES = 1 << 16
# Up to this many centroids, labels of plain columns are column expressions.
EXPRESSION_MAX = 32


@dataclass
class Layout:
    """Where the coordinates of a point are: D columns or one array column."""

    columns: list[str] | None = None
    vector: str | None = None
    dim: int = 0

    @staticmethod
    def of_columns(cols: Sequence[str]) -> "Layout":
        return Layout(columns=list(cols), dim=len(cols))

    @staticmethod
    def of_vector(col: str, dim: int) -> "Layout":
        return Layout(vector=col, dim=dim)

    def input_columns(self) -> list[str]:
        return [self.vector] if self.vector else list(self.columns)

    def matrix(self, batch: pa.RecordBatch, offset: int = 0) -> np.ndarray:
        """n x D float64 matrix of the batch's coordinates."""
        if self.vector:
            arr = batch.column(offset)
            values = arr.flatten().to_numpy(zero_copy_only=False)
            return values.astype(np.float64, copy=False).reshape(len(arr), self.dim)
        cols = [batch.column(offset + i).to_numpy(zero_copy_only=False)
                for i in range(self.dim)]
        return np.column_stack(cols).astype(np.float64, copy=False)


@dataclass
class RunSpec:
    """One K-means configuration: a start, an epoch budget and an empty rule."""

    name: str
    init: np.ndarray
    max_iters: int
    empty: str = "keep"
    tol: float | None = None

    def __post_init__(self):
        self.init = np.asarray(self.init, dtype=np.float64)
        if self.init.ndim != 2 or len(self.init) == 0:
            raise ValueError(f"run {self.name}: need a non-empty K x D start")
        if self.empty not in EMPTY_RULES:
            raise ValueError(f"run {self.name}: empty rule {self.empty!r}")
        if self.max_iters < 0:
            raise ValueError(f"run {self.name}: max_iters < 0")


@dataclass
class EpochStat:
    epoch: int
    max_move: float
    inertia: float
    changed: int


@dataclass
class FitResult:
    """State of a run after its last epoch."""

    name: str
    centroids: np.ndarray
    active: np.ndarray
    label_centroids: np.ndarray | None
    label_active: np.ndarray | None
    epochs: int
    counts: np.ndarray
    trace: list[EpochStat] = field(default_factory=list)
    done: bool = False
    spec: RunSpec | None = None

    @property
    def k(self) -> int:
        return len(self.centroids)

    @property
    def dropped(self) -> np.ndarray:
        return ~self.active

    def centroid_rows(self) -> list[tuple]:
        """(cluster, centroid values or None when dropped, members) per cluster."""
        out = []
        for j in range(self.k):
            vals = None if not self.active[j] else [float(v) for v in self.centroids[j]]
            out.append((j, vals, int(self.counts[j])))
        return out


def _start(spec: RunSpec) -> FitResult:
    k = len(spec.init)
    return FitResult(name=spec.name, centroids=spec.init.copy(),
                     active=np.ones(k, dtype=bool), label_centroids=None,
                     label_active=None, epochs=0, counts=np.zeros(k, dtype=np.int64),
                     done=spec.max_iters == 0, spec=spec)


def _near_first(X: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows in which blocks of at most ``size`` are close together, and the block sizes."""
    parts, done = [np.arange(len(X))], []
    while parts:
        rows = parts.pop()
        if len(rows) <= size:
            done.append(rows)
            continue
        P = X[rows]
        dim = int((P.max(axis=0) - P.min(axis=0)).argmax())
        half = -(-len(rows) // size) // 2 * size
        split = np.argpartition(P[:, dim], half)
        parts += [rows[split[half:]], rows[split[:half]]]
    return np.concatenate(done), np.array([len(rows) for rows in done])


BLOCK_SCHEMA = "n int, box binary, points binary"
STATS_SCHEMA = "run int, stats binary"


def _pack_kernel(layout: Layout):
    """mapInArrow function: rows into blocks of near points.

    ``box`` holds the scatter around the mean, the sum, and the lowest and highest
    value per dimension.
    """
    size = max(1, BLOCK_BYTES // (8 * layout.dim))

    def packed(X: np.ndarray) -> pa.RecordBatch:
        order, n = _near_first(X, size)
        X = np.ascontiguousarray(X[order])
        starts = np.cumsum(n) - n
        sums = np.add.reduceat(X, starts)
        scatter = np.add.reduceat(((X - np.repeat(sums / n[:, None], n, axis=0)) ** 2).sum(axis=1), starts)
        boxes = np.column_stack([scatter, sums, np.minimum.reduceat(X, starts), np.maximum.reduceat(X, starts)])
        return pa.RecordBatch.from_arrays(
            [pa.array(n, pa.int32()), pa.array([row.tobytes() for row in boxes], pa.binary()),
             pa.array([X[a:a + k].tobytes() for a, k in zip(starts, n)], pa.binary())], ["n", "box", "points"])

    def kernel(batches):
        held, count = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(layout.matrix(batch))
                count += batch.num_rows
            if count >= SORTED_POINTS:
                yield packed(np.concatenate(held))
                held, count = [], 0
        if count:
            yield packed(np.concatenate(held))

    return kernel


def _floats(column: pa.Array, width: int) -> np.ndarray:
    """All values of a binary column of doubles as rows of ``width``."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)
    first, last = offsets[column.offset], offsets[column.offset + len(column)]
    return np.frombuffer(data, np.float64, (last - first) // 8, first).reshape(-1, width)


def block_points(batch: pa.RecordBatch, dim: int) -> np.ndarray:
    """The coordinates of all points in a batch of blocks."""
    return _floats(batch.column(2), dim) if batch.num_rows else np.empty((0, dim))


def few_blocks(batches: Iterable[pa.RecordBatch], dim: int) -> Iterator[pa.RecordBatch]:
    """Batches of blocks in slices, without a copy, of at most ``MEASURED_POINTS`` points or one block."""
    step = max(1, MEASURED_POINTS // max(1, BLOCK_BYTES // (8 * dim)))
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def block_owners(low: np.ndarray, high: np.ndarray, C: np.ndarray, active: np.ndarray) -> np.ndarray:
    """The centroid that is nearest to every place of each box, -1 where several may be.

    A centroid is out when even the nearest place of the box is farther from it than
    the farthest place is from another centroid.
    """
    live = np.flatnonzero(active)
    owners = np.full(len(low), -1)
    step = max(1, (1 << 20) // len(live))
    for a in range(0, len(low), step):
        lo, hi = low[a:a + step], high[a:a + step]
        least, most = np.zeros((len(lo), len(live))), np.zeros((len(lo), len(live)))
        for i in range(C.shape[1]):
            below, above = lo[:, i:i + 1] - C[None, live, i], C[None, live, i] - hi[:, i:i + 1]
            gap = np.maximum(np.maximum(below, above), 0.0)
            reach = np.maximum(np.abs(below), np.abs(above))
            least += gap * gap
            most += reach * reach
        possible = least <= most.min(axis=1, keepdims=True)
        alone = possible.sum(axis=1) == 1
        owners[a:a + step][alone] = live[possible[alone].argmax(axis=1)]
    return owners


def _stats_kernel(layout: Layout, payload: list[tuple]):
    """mapInArrow function over blocks: per-task partial sums for every run in ``payload``.

    ``payload`` holds (run index, centroids, active mask, previous centroids
    or None, previous mask).  With previous centroids, ``changed`` counts
    members whose label differs from the previous assignment; without, every
    member counts as changed.  The last value of ``stats`` is the number of
    distances computed.
    """
    dim = layout.dim

    def kernel(batches):
        totals = {r: np.zeros((len(C), dim + 3)) for r, C, *_ in payload}
        computed = dict.fromkeys(totals, 0)
        indexes = {r: (CentroidIndex(C, act), None if P is None else CentroidIndex(P, pact)) for r, C, act, P, pact in payload}
        for batch in few_blocks(batches, dim):
            n = batch.column(0).to_numpy()
            boxes, X = _floats(batch.column(1), 1 + 3 * dim), block_points(batch, dim)
            scatter, sums, low, high = np.split(boxes, [1, 1 + dim, 1 + 2 * dim], axis=1)
            for r, C, act, P, pact in payload:
                K, total = len(C), totals[r]
                owner = block_owners(low, high, C, act)
                before = None if P is None else block_owners(low, high, P, pact)
                computed[r] += 2 * len(n) * (int(act.sum()) + (0 if P is None else int(pact.sum())))
                whole = owner >= 0 if P is None else (owner >= 0) & (before >= 0)
                own, m = owner[whole], n[whole]
                away = sums[whole] / m[:, None] - C[own]
                moved = m if P is None else m * (own != before[whole])
                rows = X if not whole.any() else X[np.repeat(~whole, n)]
                label, least = indexes[r][0].nearest(rows)
                last = None if P is None else indexes[r][1].nearest(rows)[0]
                for at, weights in ((own, [m, scatter[whole, 0] + m * (away * away).sum(axis=1), moved, *sums[whole].T]),
                                    (label, [None, least, None if last is None else label != last, *rows.T])):
                    for i, w in enumerate(weights):
                        total[:, i] += np.bincount(at, weights=w, minlength=K)
        for r, total in totals.items():
            computed[r] += sum(index.distances for index in indexes[r] if index)
            stats = np.append(total.ravel(), computed[r])
            yield pa.RecordBatch.from_arrays([pa.array([r], pa.int32()), pa.array([stats.tobytes()], pa.binary())], ["run", "stats"])

    return kernel


# Prefix of the job-local property that carries an epoch's centroids to the tasks.
PAYLOAD_PROPERTY = "vorona.lloyd.payload"


def _payload_kernel(layout: Layout, key: str):
    """Like :func:`_stats_kernel`, the payload read from a job-local property."""

    def kernel(batches):
        from pyspark import TaskContext

        payload = pickle.loads(base64.b64decode(TaskContext.get().getLocalProperty(key)))
        yield from _stats_kernel(layout, payload)(batches)

    return kernel


def _broadcast_kernel(layout: Layout, payload):
    """Like :func:`_stats_kernel`, the payload read from a broadcast variable."""

    def kernel(batches):
        yield from _stats_kernel(layout, payload.value)(batches)

    return kernel


class LloydFitter:
    """Runs one or more K-means configurations over the same points.

    ``points`` must already be clean (all coordinates present and finite).
    Their coordinates are cached until :meth:`close`; the ``keep`` columns (a
    key, usually) are read again from the source by :meth:`labels`.
    ``distances`` counts the distances computed by all passes so far.
    """

    def __init__(self, points: DataFrame, layout: Layout, keep: Sequence[str] = ("id",)):
        self.layout = layout
        self.keep = list(keep)
        self.points = points.select(*self.keep, *[c for c in layout.input_columns() if c not in self.keep])
        self.blocks = (self.points.select(*layout.input_columns()).mapInArrow(_pack_kernel(layout), BLOCK_SCHEMA)
                       .persist(StorageLevel.MEMORY_AND_DISK))
        sizes = self.blocks.agg(F.sum("n"), F.count("*")).first()
        self.n = sizes[0] or 0
        cores = points.sparkSession.sparkContext.defaultParallelism
        parts = self.blocks.rdd.getNumPartitions()
        filled = max(1, self.n * layout.dim * 8 // (BLOCK_BYTES * BLOCKS_PER_TASK))
        if parts < min(cores, filled):      # too few splits to keep the cores busy: deal the blocks out
            dealt = self.blocks.repartition(min(cores, filled)).persist(StorageLevel.MEMORY_AND_DISK)
            dealt.count()
            self.blocks.unpersist()
            self.blocks = dealt
        self.distances = 0
        # one wave: between two tasks a Python worker pauses longer than many blocks take
        self._tasks = self.blocks.coalesce(min(filled, cores))
        self._payload_key = f"{PAYLOAD_PROPERTY}.{uuid.uuid4().hex[:12]}"
        self._epoch_job = self._tasks.mapInArrow(_payload_kernel(layout, self._payload_key), STATS_SCHEMA)

    def close(self):
        self.blocks.unpersist()

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        self.close()

    # -- one pass -----------------------------------------------------------
    def _run(self, payload: list[tuple]) -> list:
        sc = self.blocks.sparkSession.sparkContext
        text = base64.b64encode(pickle.dumps(payload)).decode("ascii")
        if len(text) > PROPERTY_BYTES:
            shared = sc.broadcast(payload)      # K x D numbers per run
            try:
                return self._tasks.mapInArrow(_broadcast_kernel(self.layout, shared), STATS_SCHEMA).collect()
            finally:
                shared.unpersist()
        # planned once per fit: an epoch costs one job and no new plan
        sc.setLocalProperty(self._payload_key, text)
        try:
            return self._epoch_job.collect()
        finally:
            sc.setLocalProperty(self._payload_key, None)

    def cluster_stats(self, payload: list[tuple]) -> dict[int, np.ndarray]:
        """Run index -> K x (D + 3) array [n, sse, changed, sums...]."""
        out = {r: np.zeros((len(C), self.layout.dim + 3)) for r, C, *_ in payload}
        for run, stats in self._run(payload):
            values = np.frombuffer(stats, np.float64)
            out[run] += values[:-1].reshape(out[run].shape)
            self.distances += int(values[-1])
        return out

    # -- the loop -------------------------------------------------------------
    def fit(self, runs: Sequence[RunSpec], track_changes: bool = False,
            store: "FitStore | None" = None, stop_after: int | None = None
            ) -> dict[str, FitResult]:
        """Fit every run; returns name -> result.

        With ``store`` every epoch's state is saved, and a fit starts from the
        last saved epoch when there is one.  ``stop_after`` ends the fit after
        that many epochs in total, as an interrupted job would.
        """
        names = [r.name for r in runs]
        if len(set(names)) != len(names):
            raise ValueError("run names must be unique")
        for spec in runs:
            if spec.init.shape[1] != self.layout.dim:
                raise ValueError(f"run {spec.name}: start has {spec.init.shape[1]} "
                                 f"dimensions, points have {self.layout.dim}")
        states = [_start(spec) for spec in runs]
        if store is not None:
            saved = store.load_latest()
            for s in states:
                if s.name in saved:
                    saved[s.name].spec = s.spec
            states = [saved.get(s.name, s) for s in states]
        while True:
            live = [i for i, s in enumerate(states) if not s.done
                    and (stop_after is None or s.epochs < stop_after)]
            if not live:
                break
            payload = []
            for i in live:
                s = states[i]
                prev = s.label_centroids if track_changes else None
                payload.append((i, s.centroids, s.active, prev,
                                s.label_active if prev is not None else None))
            stats = self.cluster_stats(payload)
            for i in live:
                _update(states[i], stats[i])
            if store is not None:
                store.save([states[i] for i in live])
        return {s.name: s for s in states}

    # -- passes after the fit ---------------------------------------------------
    def evaluate(self, centroid_sets: Sequence[tuple[np.ndarray, np.ndarray]]
                 ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Members and squared-distance sums per cluster under given centroids."""
        payload = [(i, C, act, None, None) for i, (C, act) in enumerate(centroid_sets)]
        stats = self.cluster_stats(payload)
        return [(np.rint(stats[i][:, 0]).astype(np.int64), stats[i][:, 1])
                for i in range(len(centroid_sets))]

    def labels(self, centroid_sets: Sequence[tuple[np.ndarray | None, np.ndarray | None]],
               with_distance: bool = False, with_features: bool = False) -> DataFrame:
        """The ``keep`` columns plus ``c{i}`` (and ``d{i}``) per centroid set.

        A set given as ``(None, None)`` labels every point -1 (no assignment).
        ``with_features`` also carries the coordinate columns, after ``keep``.
        """
        sets = list(centroid_sets)
        layout = self.layout
        if layout.columns and all(C is None or len(C) <= EXPRESSION_MAX for C, _ in sets):
            return self._label_columns(sets, with_distance, with_features)
        carried = self.keep + [c for c in layout.input_columns() if with_features and c not in self.keep]
        fields = [self.points.schema[c] for c in carried]
        extra = []
        for i in range(len(sets)):
            fields.append(T.StructField(f"c{i}", T.IntegerType()))
            extra.append((f"c{i}", pa.int32()))
            if with_distance:
                fields.append(T.StructField(f"d{i}", T.DoubleType()))
                extra.append((f"d{i}", pa.float64()))
        schema = T.StructType(fields)

        def kernel(batches):
            indexes = [None if C is None else CentroidIndex(C, act) for C, act in sets]
            for batch in batches:
                if batch.num_rows == 0:
                    continue
                X = layout.matrix(batch.select(layout.input_columns()))
                arrays = [batch.column(c) for c in carried]
                names = [batch.schema.field(c) for c in carried]
                for C, index in zip((C for C, _ in sets), indexes):
                    if C is None:
                        arrays.append(pa.array(np.full(len(X), -1, dtype=np.int32)))
                        if with_distance:
                            arrays.append(pa.nulls(len(X), pa.float64()))
                        continue
                    lab, m = index.nearest(X)
                    arrays.append(pa.array(lab.astype(np.int32)))
                    if with_distance:
                        arrays.append(pa.array(m))
                out_schema = pa.schema(names + [pa.field(n, t) for n, t in extra])
                yield pa.RecordBatch.from_arrays(arrays, schema=out_schema)

        return self.points.mapInArrow(kernel, schema)

    def _label_columns(self, sets: list[tuple], with_distance: bool, with_features: bool) -> DataFrame:
        """:meth:`labels` as column expressions."""
        out, names = self.points, []
        for i, (C, active) in enumerate(sets):
            names += [f"c{i}", f"d{i}"] if with_distance else [f"c{i}"]
            if C is None:
                out = out.withColumns({f"c{i}": F.lit(-1), f"d{i}": F.lit(None).cast("double")})
            else:
                out = assign(out, self.layout.columns, C, active, label=f"c{i}", distance=f"d{i}" if with_distance else None)
        return out.select(*self.keep, *[c for c in self.layout.columns if with_features and c not in self.keep], *names)


def _update(s: FitResult, block: np.ndarray) -> None:
    """Apply one epoch's statistics to a run's state."""
    spec = s.spec
    dim = s.centroids.shape[1]
    n = np.rint(block[:, 0]).astype(np.int64)
    sums = block[:, 3:3 + dim]
    old, old_active = s.centroids, s.active
    new = old.copy()
    has = n > 0
    new[has] = sums[has] / n[has, None]
    empty = (~has) & old_active
    new_active = old_active.copy()
    if spec.empty == "origin":
        new[empty] = 0.0
    elif spec.empty == "drop":
        new[empty] = np.nan
        new_active = old_active & ~empty
    moved = new_active & old_active
    moves = ((new - old) ** 2).sum(axis=1)
    max_move = float(moves[moved].max()) if moved.any() else 0.0
    s.label_centroids, s.label_active = old, old_active
    s.centroids, s.active = new, new_active
    s.counts = n
    s.epochs += 1
    s.trace.append(EpochStat(s.epochs, max_move, float(block[:, 1].sum()),
                             int(np.rint(block[:, 2].sum()))))
    if s.epochs >= spec.max_iters or (spec.tol is not None and max_move <= spec.tol):
        s.done = True


class FitStore:
    """Saved fit states, one small recorded write per epoch, for resuming.

    Each write holds one row per run and cluster with the centroids, the
    centroids of the last assignment, the masks, the member counts and that
    epoch's trace values.  Writes are only added through a
    :class:`~vorona.sinks.commits.CommitLog`, never rewritten, so a crash
    while saving leaves the earlier epochs intact and is itself ignored.
    """

    SCHEMA = T.StructType([
        T.StructField("run", T.StringType()), T.StructField("epoch", T.IntegerType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("centroid", T.ArrayType(T.DoubleType())),
        T.StructField("active", T.BooleanType()),
        T.StructField("label_centroid", T.ArrayType(T.DoubleType())),
        T.StructField("label_active", T.BooleanType()),
        T.StructField("n", T.LongType()), T.StructField("done", T.BooleanType()),
        T.StructField("max_move", T.DoubleType()), T.StructField("inertia", T.DoubleType()),
        T.StructField("changed", T.LongType()),
    ])

    def __init__(self, spark, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def save(self, states: Sequence[FitResult]) -> None:
        rows = []
        for s in states:
            last = s.trace[-1]
            for j in range(s.k):
                lc = None if s.label_centroids is None else [float(v) for v in s.label_centroids[j]]
                rows.append((s.name, s.epochs, j, [float(v) for v in s.centroids[j]],
                             bool(s.active[j]), lc,
                             None if s.label_active is None else bool(s.label_active[j]),
                             int(s.counts[j]), bool(s.done), last.max_move, last.inertia,
                             last.changed))
        epoch = max(s.epochs for s in states)
        self._log().write(self.spark.createDataFrame(rows, self.SCHEMA).coalesce(1),
                          f"epoch-{epoch:06d}")

    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.path)

    def load_latest(self) -> dict[str, FitResult]:
        """Latest saved state per run (empty when nothing was saved)."""
        rows = self._log().read(self.SCHEMA).collect()   # K rows per run and epoch
        by_run: dict[str, dict[int, list]] = {}
        for r in rows:
            by_run.setdefault(r["run"], {}).setdefault(r["epoch"], []).append(r)
        out = {}
        for run, epochs in by_run.items():
            last = max(epochs)
            cur = sorted(epochs[last], key=lambda r: r["cluster"])
            k = len(cur)
            centroids = np.array([[np.nan if v is None else v for v in r["centroid"]]
                                  for r in cur])
            label = None
            if cur[0]["label_centroid"] is not None:
                label = np.array([[np.nan if v is None else v for v in r["label_centroid"]]
                                  for r in cur])
            trace = [EpochStat(e, ep[0]["max_move"], ep[0]["inertia"], ep[0]["changed"])
                     for e, ep in sorted(epochs.items())]
            out[run] = FitResult(
                name=run, centroids=centroids,
                active=np.array([r["active"] for r in cur]),
                label_centroids=label,
                label_active=None if label is None else np.array([r["label_active"] for r in cur]),
                epochs=last, counts=np.array([r["n"] for r in cur], dtype=np.int64),
                trace=trace, done=bool(cur[0]["done"]))
            assert len(out[run].centroids) == k
        return out
