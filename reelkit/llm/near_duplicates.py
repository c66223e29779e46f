"""Near-duplicate documents: MinHash bands propose groups, full shingle sets decide.

1. Each text becomes its set of distinct word shingles, a signature of universal-hash minima
   and one key per band of the signature.  Documents with equal sets collapse to one class.
2. Within each band bucket, documents gather around leaders by signature distance.  A leader
   takes documents within ``TIGHT``; everything within ``LOOSE`` joins its family too.
   ``LOOSE`` exceeds ``TIGHT`` by more than the distance of two linked documents, and the
   distance is a metric, so linked documents always share a family.  No pairs are listed.
3. Each family's full sets are compared in blocks by a matrix product over the shingles that
   occur twice or more, and every confirmed component leaves one link per member.
4. Large-star and small-star steps turn links into components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.components import connected_components
from reelkit.llm.groups import binaries, borders, releasing, use_text_batches, whole_groups
from reelkit.llm.rolling import batches_of_texts, mix, shingles, words
from reelkit.session import ensure_checkpoint_dir, work_dir

#: Rows per band; bands follow from the threshold so that a link at it is missed with MISS at most.
ROWS, MISS = 5, 1e-6
#: Share of differing minima up to which a document belongs to a leader.
TIGHT = 0.2
#: Documents of a family compared at once.
BLOCK = 256


def _bands(similarity: float) -> int:
    return max(1, int(np.ceil(np.log(MISS) / np.log1p(-min(similarity**ROWS, 1 - 1e-9)))))


def _sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    out: list[np.ndarray] = []
    for start, end in batches_of_texts(texts):
        hashes, owner, _, _ = words(texts[start:end])
        value, owner, _ = shingles(hashes, owner, size, end - start)
        cuts = np.searchsorted(owner, np.arange(end - start + 1))
        out += [np.unique(value[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    return out


def _signature(values: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Minima of ``factor * x + shift`` modulo 2**32 over the set."""
    x = (values >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(x), 2048):
        low = np.minimum(low, (factors[:, None] * x[None, start : start + 2048] + shifts[:, None]).min(axis=1))
    return low


def sketches(docs: DataFrame, id_col: str, text_col: str, size: int, similarity: float) -> DataFrame:
    """Per document: ``id``, ``n_shingles``, two sums naming its set, band keys and the signature."""
    bands = _bands(similarity)
    random = np.random.default_rng(7)
    factors = random.integers(0, 1 << 31, bands * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 1 << 32, bands * ROWS, dtype=np.uint32)
    weights = random.integers(1, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)

    @releasing
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _sets(binaries(batch.column(1)), size)
            signs = [_signature(s, factors, shifts) if len(s) else None for s in sets]
            numbers = np.arange(1, bands + 1, dtype=np.uint64)
            keys = [None if s is None else mix((s.reshape(bands, ROWS).astype(np.uint64) * weights).sum(axis=1) + mix(numbers)).view(np.int64) for s in signs]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                    pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                    pa.array(keys, pa.list_(pa.int64())),
                    pa.array([None if s is None else s.tobytes() for s in signs], pa.binary()),
                ],
                ["id", "n_shingles", "set_a", "set_b", "bands", "signature"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary")


def _families(buckets: DataFrame, loose: float) -> DataFrame:
    """Links (a, b) that join the documents of each band bucket into families around leaders."""

    @releasing
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, leaders, ids, root = None, np.zeros((0, 0), np.uint32), [], []
        for batch in batches:
            found: list[tuple[int, int]] = []
            signs = binaries(batch.column(2))
            for key, doc, sign in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), signs):
                own = np.frombuffer(sign, np.uint32)
                if key != bucket:
                    bucket, leaders, ids, root = key, np.zeros((8, len(own)), np.uint32), [], []
                n = len(ids)
                away = (leaders[:n] != own).mean(axis=1)
                near = np.flatnonzero(away <= loose)
                for family in {root[i] for i in near}:
                    found.append((doc, ids[family]))
                if len(near):
                    to = min(root[i] for i in near)
                    merged = {root[i] for i in near}
                    if len(merged) > 1:
                        root = [to if r in merged else r for r in root]
                if not n or away.min() > TIGHT:
                    if n == len(leaders):
                        leaders = np.concatenate([leaders, np.zeros_like(leaders)])
                    leaders[n] = own
                    ids.append(doc)
                    root.append(to if len(near) else n)
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return buckets.mapInArrow(run, "a long, b long")


def _linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """One link per member of each component that full set comparison finds within a block."""
    sizes = np.array([len(s) for s in sets])
    if len(ids) == 2:
        both = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))]] * 2)
        shared = both + both.T
        shared[1, 0] = shared[0, 1] = both[0, 1]
    else:
        values, where = np.unique(np.concatenate(sets), return_inverse=True)
        counts = np.bincount(where, minlength=len(values))
        column = np.cumsum(counts > 1) - 1
        use = counts[where] > 1
        row, where = np.repeat(np.arange(len(sets)), sizes)[use], column[where[use]]
        shared = np.zeros((len(sets), len(sets)), np.int64)
        order = np.argsort(where, kind="stable")
        row, where = row[order], where[order]
        for start in range(0, int(where[-1]) + 1 if len(where) else 0, 8192):
            a, b = np.searchsorted(where, [start, start + 8192])
            part = np.zeros((len(sets), 8192), np.float32)
            part[row[a:b], where[a:b] - start] = 1
            shared += (part @ part.T).astype(np.int64)
    near = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    out, left = [], np.ones(len(ids), bool)
    for i in range(len(ids)):
        if left[i]:
            group = np.zeros(len(ids), bool)
            edge = group.copy()
            edge[i] = True
            while edge.any():
                group |= edge
                edge = near[edge].any(axis=0) & ~group
            left &= ~group
            out += [(int(ids[j]), int(ids[i])) for j in np.flatnonzero(group) if j != i]
    return out


def _confirmed(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links confirmed on full sets, from (family, one, other, id, text) rows of block pairs."""

    @releasing
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["family", "one", "other"]):
            found: list[tuple[int, int]] = []
            keys = [table.column(k).to_numpy() for k in ("family", "one", "other")]
            ids, texts = table.column("id").to_numpy(), table.column("shingles")
            cuts = borders(*keys)
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b - a > 1:
                    found += _linked(ids[a:b], [np.frombuffer(t, np.uint64) for t in texts[a:b].to_pylist()], percent)
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    @releasing
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [s.tobytes() for s in _sets(binaries(batch.column(3)), size)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(made, pa.binary())], ["id", "family", "blocks", "shingles"])

    rows = members.select("id", "family", "blocks", "text").mapInArrow(sets, "id long, family long, blocks long, shingles binary")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    pairs = rows.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = pairs.select("family", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("other"), "id", "shingles")
    keys = ["family", "one", "other"]
    return pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns ``doc_id, n_shingles, component_id, kept``: the size of the document's set of
    distinct ``size``-word shingles, the smallest id reachable over links, and whether that is
    the document itself.  Texts that are null or hold no word have an empty set and stay alone.
    Rows without an id are left out; rows repeating an id are returned as often as they come.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    use_text_batches(spark)
    path = work_dir(spark, "near_duplicates")
    sketches(docs.where(F.col(id_col).isNotNull()), id_col, text_col, size, percent / 100).write.parquet(path)
    sketched = spark.read.parquet(path)
    classes = sketched.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("id")).checkpoint()

    keyed = sketched.join(classes.select("id"), "id", "left_semi").select("id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    buckets = keyed.join(shared, "band", "left_semi").join(sketched.select("id", "signature"), "id")
    buckets = buckets.select("band", "id", "signature").repartition("band").sortWithinPartitions("band", "id")
    minima = ROWS * _bands(percent / 100)
    apart = 1 - percent / 100
    loose = TIGHT + apart + 5 * float(np.sqrt(apart * (1 - apart) / minima))
    families = connected_components(_families(buckets, loose))
    families = families.unionByName(families.select(F.col("component").alias("node"), "component").distinct())
    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = families.join(blocks, "component").select(F.col("node").alias("id"), F.col("component").alias("family"), "blocks")

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    links = connected_components(_confirmed(members.join(texts, "id"), size, percent))
    named = classes.join(links, classes["id"] == links["node"], "left")
    named = named.select("set_a", "set_b", "n_shingles", F.coalesce("component", "id").alias("component_id")).checkpoint()
    alone = F.coalesce("component_id", "id")
    return sketched.join(named, ["set_a", "set_b", "n_shingles"], "left").select(
        F.col("id").alias("doc_id"), "n_shingles", alone.alias("component_id"), (alone == F.col("id")).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped at 85 % shared three-word shingles; one of each group is kept."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), size=3, percent=85)
