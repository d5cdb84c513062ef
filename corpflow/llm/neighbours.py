"""Approximate nearest neighbours from balanced posting lists.

Vectors are kept in lists around centroids. The centroids come from splitting
a bounded sample again and again until no part is too large, so the lists are
of similar length. A vector near a border goes to several lists. A graph over
the centroids, held in memory by every task, finds the lists next to a vector
without comparing it with all of them.

How many lists a query has to read depends on the vectors: few if they form
clusters, a good part of all if they don't. So a few of the queries are
compared with every vector first, and the lists that hold their true
neighbours tell how far all queries read.

Every vector is in some list, and queries meet the lists in Spark, list by
list. Lists that many vectors or many queries share are handled in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corpflow.llm.sampling import about
from corpflow.llm.staging import staged

SAMPLE = 20_000
LIST_SIZE = 400
MOST_LISTS = 16_384
LINKS = 16
BEAM = 48
COPIES = 4
COPY_WITHIN = 1.12
APART = 0.25
READ_WITHIN = 1.35
LEAST_READ = 40
PROBES = 256
RECALL = 0.95
BLOCK = 20_000


@dataclass
class Centroids:
    """The lists' centres, and for each the nearest others."""

    points: np.ndarray
    links: np.ndarray

    def nearest(self, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``most`` lists near each vector and their distances, nearest first; -1 where there are no more.

        All vectors walk the graph at once. Each step visits the neighbours of
        the best centroid not yet left, until the best ones, ``BEAM`` or twice
        ``most``, are all done. Where that would visit nearly all centroids,
        they are compared directly.
        """
        if most * LINKS >= len(self.points):
            return self.ranked(vectors, most)
        beam = max(BEAM, 2 * most)
        rows, count = np.arange(len(vectors)), len(self.points)
        seen = np.zeros((len(vectors), count), bool)
        entries = np.unique(np.linspace(0, count - 1, min(count, LINKS)).astype(int))
        ids = np.tile(entries, (len(vectors), 1))
        far = self._distances(vectors, ids)
        done = np.zeros(ids.shape, bool)
        seen[:, entries] = True
        while True:
            open_far = np.where(done, np.inf, far)
            best = open_far.argmin(axis=1)
            going = np.isfinite(open_far[rows, best])
            if not going.any():
                break
            done[rows, best] = True
            near = self.links[ids[rows, best]]
            new = ~seen[rows[:, None], near] & going[:, None]
            seen[rows[:, None], near] |= going[:, None]
            step = np.where(new, self._distances(vectors, near), np.inf)
            ids, far = np.hstack([ids, near]), np.hstack([far, step])
            done = np.hstack([done, ~new])
            order = np.argsort(far, axis=1, kind="stable")[:, :beam]
            ids, far, done = (np.take_along_axis(x, order, 1) for x in (ids, far, done))
        return np.where(np.isfinite(far), ids, -1)[:, :most], far[:, :most]

    def ranked(self, vectors: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The same by comparison with all centroids; without ``most``, all lists."""
        squares = (vectors ** 2).sum(axis=1)[:, None] + (self.points ** 2).sum(axis=1) - 2 * vectors @ self.points.T
        far = np.sqrt(np.maximum(squares, 0))
        order = np.argsort(far, axis=1, kind="stable")[:, :most]
        return order, np.take_along_axis(far, order, 1)

    def _distances(self, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.points[ids] - vectors[:, None]) ** 2).sum(axis=2))


def _split(points: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Part numbers from a few rounds of k-means."""
    centres = points[rng.choice(len(points), parts, replace=False)]
    for _ in range(8):
        own = ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        centres = np.array([points[own == k].mean(axis=0) if (own == k).any() else centres[k] for k in range(parts)])
    return own


def fit_centroids(sample: np.ndarray, lists: int) -> Centroids:
    """About ``lists`` centroids with a similar share of the sample each."""
    rng, most = np.random.default_rng(0), max(1, -(-len(sample) * 4 // (3 * lists)))
    waiting, centres = [sample], []
    while waiting:
        points = waiting.pop()
        own = _split(points, min(8, -(-len(points) // most)), rng) if len(points) > most else np.zeros(len(points))
        if len(np.unique(own)) > 1:
            waiting += [points[own == k] for k in np.unique(own)]
        elif len(points):
            centres.append(points.mean(axis=0))
    points = np.array(centres).reshape(len(centres), -1).astype(np.float32)
    links = []
    for k in range(0, len(points), 1024):
        gaps = (points ** 2).sum(axis=1) - 2 * points[k:k + 1024] @ points.T
        links.append(np.argsort(gaps, axis=1)[:, :LINKS + 1])
    return Centroids(points, np.concatenate(links) if links else np.zeros((0, 1), int))


def usable(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a finite vector of ``width`` that isn't all zero, and these vectors."""
    vectors = vectors.cast(pa.large_list(pa.float64()))
    right = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False).to_numpy(zero_copy_only=False))
    values = vectors.take(pa.array(right)).flatten().to_numpy(zero_copy_only=False).reshape(len(right), width)
    good = np.isfinite(values).all(axis=1) & (values != 0).any(axis=1)
    return right[good], values[good]


@dataclass
class Reach:
    """How far queries read: up to ``most`` lists that are at most ``beyond`` farther away than the nearest.

    Lists within ``READ_WITHIN`` times the nearest distance are near enough in any case.
    A query reads on until its lists hold ``least`` vectors; ``sizes`` has the number in each.
    """

    most: int
    beyond: float
    least: int
    sizes: np.ndarray

    def __call__(self, centroids: Centroids, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lists, far = centroids.nearest(vectors, self.most)
        row, column = np.nonzero((lists >= 0) & (far <= np.maximum(READ_WITHIN * far[:, :1], far[:, :1] + self.beyond)))
        taken = lists[row, column]
        short = np.flatnonzero(np.bincount(row, self.sizes[taken], len(vectors)) < self.least)
        if len(short):
            every, _ = centroids.ranked(vectors[short])
            before = np.cumsum(self.sizes[every], axis=1) - self.sizes[every]
            more, column = np.nonzero(before < self.least)
            pairs = np.unique(np.stack([np.append(row, short[more]), np.append(taken, every[more, column])]), axis=1)
            row, taken = pairs
        return row, taken


def _homes(centroids: Centroids, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists that keep each vector: the nearest, and others about as near unless they lie close to one already taken."""
    lists, far = centroids.nearest(vectors, 3 * COPIES)
    taken = (lists >= 0) & (far <= COPY_WITHIN * far[:, :1] + 1e-12)
    for k in range(1, lists.shape[1]):
        between = np.sqrt(((centroids.points[lists[:, :k]] - centroids.points[lists[:, k]][:, None]) ** 2).sum(axis=2))
        taken[:, k] &= ~(taken[:, :k] & (between < APART * far[:, k:k + 1])).any(axis=1)
    taken &= np.cumsum(taken, axis=1) <= COPIES
    row, column = np.nonzero(taken)
    return row, lists[row, column]


def _listed(shared, choose: callable, kind: type) -> callable:
    """Rows (id, vector, lists) with the lists that ``choose`` gives each vector."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids: Centroids = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                which, vectors = usable(part.column("vector"), centroids.points.shape[1])
                if not len(which):
                    continue
                row, lists = choose(centroids, vectors.astype(np.float32))
                order = np.argsort(row, kind="stable")
                ends = np.searchsorted(row[order], np.arange(len(which) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id").take(pa.array(which)),
                    "vector": pa.array([v.tobytes() for v in vectors.astype(kind)], pa.binary()),
                    "lists": pa.ListArray.from_arrays(pa.array(ends), pa.array(lists[order], pa.int32()))})
    return assign


def _exact(shared, count: int) -> callable:
    """The ``count`` nearest rows of a few queries within each task, by all distances."""
    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asking, wanted = shared.value
        ids, far = np.zeros((len(asking), 0), np.int64), np.zeros((len(asking), 0))
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                which, vectors = usable(part.column("vector"), wanted.shape[1])
                own = part.column("id").to_numpy(zero_copy_only=False)[which]
                gaps = np.where(own == asking[:, None], np.inf, (vectors ** 2).sum(axis=1) - 2 * wanted @ vectors.T)
                ids, far = np.hstack([ids, np.broadcast_to(own, gaps.shape)]), np.hstack([far, gaps])
                order = np.argsort(far, axis=1, kind="stable")[:, :count]
                ids, far = np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)
        row, column = np.nonzero(np.isfinite(far))
        yield pa.RecordBatch.from_pydict({"probe": pa.array(row, pa.int32()), "id": pa.array(ids[row, column], pa.int64()),
                                          "far": pa.array(far[row, column], pa.float64())})
    return exact


def _reach(known: DataFrame, wanted: DataFrame, postings: DataFrame, centroids: Centroids, count: int) -> Reach:
    """How far queries must read to find ``RECALL`` of their true neighbours, measured on about ``PROBES`` of them."""
    sizes = np.zeros(len(centroids.points), np.int64)
    for row in postings.select(F.explode("lists").alias("list"), "id").distinct().groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    probes = about(wanted, PROBES, "id").select("id", F.col("vector").cast("array<double>").alias("vector")).toArrow()
    which, vectors = usable(probes["vector"].combine_chunks(), centroids.points.shape[1])
    shared = known.sparkSession.sparkContext.broadcast((probes["id"].to_numpy()[which], vectors))
    near = known.mapInArrow(_exact(shared, count), "probe int, id long, far double")
    near = near.withColumn("place", F.row_number().over(Window.partitionBy("probe").orderBy("far", "id")))
    near = F.broadcast(near.where(F.col("place") <= count).select("probe", "id"))  # at most ``count`` rows a probe
    held = postings.join(near, "id").select("probe", "id", F.explode("lists").alias("list")).distinct().toPandas()
    least = COPIES * (count + 1)  # a vector is in so many lists at most, and the query itself may be among them
    if held.empty:
        return Reach(len(sizes), np.inf, least, sizes)
    order, far = centroids.ranked(vectors.astype(np.float32))
    place = np.argsort(order, axis=1)[held["probe"], held["list"]]
    held["place"], held["beyond"] = place, far[held["probe"], place] - far[held["probe"], 0]
    needed = held.groupby(["probe", "id"])[["place", "beyond"]].min()
    most, beyond = needed.quantile((1 + RECALL) / 2, interpolation="higher")  # either limit may cost half of what may be missed
    return Reach(max(LEAST_READ, int(most) + 1), float(beyond) + 1e-6, least, sizes)


def _closest(count: int, kind: type) -> callable:
    def closest(queries: pa.Table, rows: pa.Table) -> pa.Table:
        """The ``count`` nearest rows of each query within one block of a list."""
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(rows):
            ids = rows["id"].to_numpy()
            wanted, points = (np.frombuffer(b"".join(t["vector"].to_pylist()), kind).reshape(len(t), -1).astype(np.float64)
                              for t in (queries, rows))
            norms = (points ** 2).sum(axis=1)
            for query, vector in zip(queries["id"].to_pylist(), wanted, strict=True):
                rough = np.where(ids == query, np.inf, norms - 2 * points @ vector)
                limit = np.partition(rough, min(count, len(rough)) - 1)[min(count, len(rough)) - 1]
                near = np.flatnonzero((rough <= limit + 1e-9 * (1 + norms.max())) & (ids != query))
                score = np.sqrt(((points[near] - vector) ** 2).sum(axis=1))
                order = np.lexsort((ids[near], score))[:count]
                out["query_id"] += [query] * len(order)
                out["vec_id"] += ids[near[order]].tolist()
                out["score"] += score[order].tolist()
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()),
                         "score": pa.array(out["score"], pa.float64())})
    return closest


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` nearest ``vectors`` found for each of ``queries``; both have ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    Euclidean distance in double precision; ties go to the smaller ``vec_id``.
    A query never finds its own id. Rows that share an id count as one, at the
    smallest distance. Vectors that are null, zero, of another length than
    most or that hold null or non-finite numbers take no part, nor do null ids.
    """
    spark = vectors.sparkSession
    known, wanted = (t.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")).where(
        "id IS NOT NULL AND vector IS NOT NULL") for t in (vectors, queries))
    sample = about(known, SAMPLE, "id").select(F.col("vector").cast("array<double>")).toArrow().column(0).combine_chunks()
    sizes = pc.list_value_length(sample).to_numpy(zero_copy_only=False)
    width = int(np.bincount(sizes).argmax()) if len(sizes) else 1
    _, points = usable(sample, width)
    lists = int(np.clip(known.count() / LIST_SIZE, 1, min(MOST_LISTS, max(1, len(points) // 8))))
    centroids = fit_centroids(points if len(points) else np.ones((1, width)), lists)
    shared, form = spark.sparkContext.broadcast(centroids), "id long, vector binary, lists array<int>"
    single = all(t.schema["vector"].dataType.simpleString() == "array<float>" for t in (known, wanted))
    kind = np.float32 if single else np.float64
    postings = staged(known.mapInArrow(_listed(shared, _homes, kind), form))
    reach = _reach(known, wanted, postings, centroids, count)
    asked = staged(wanted.mapInArrow(_listed(shared, reach, kind), form))
    postings, asked = (t.select(F.explode("lists").alias("list"), "id", "vector") for t in (postings, asked))
    sides = []
    for name, table, block in (("rows", postings, BLOCK), ("queries", asked, BLOCK // 10)):
        sides.append(table.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias(f"{name}_blocks")))
    blocks = F.broadcast(staged(sides[0].join(sides[1], "list")))  # one row for each list, at most MOST_LISTS
    own = F.pmod(F.xxhash64("id"), F.col("own_blocks")).cast("int")
    met = []
    for table, mine, other in ((asked, "queries", "rows"), (postings, "rows", "queries")):
        sized = table.join(blocks, "list").withColumn("own_blocks", F.col(f"{mine}_blocks"))
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))
        sized = sized.withColumn(f"{mine}_block", own).withColumn(f"{other}_block", every)
        block = ["list", "queries_block", "rows_block"]
        met.append(sized.select(*block, "id", "vector").groupBy(*block))
    found = met[0].cogroup(met[1]).applyInArrow(_closest(count, kind), "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` for every one whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
