"""Near-duplicate documents: an exact Jaccard join of word shingle sets over a prefix tree.

Every document becomes the set of its distinct five-word shingles. Only shingles that at least
two different sets hold can add to an overlap, so:

1. shingles are counted by hash range; a set of which less than the threshold's share is held
   by others can have no partner and leaves;
2. the remaining sets are ordered from rare to common shingles. Two similar sets share one of
   their first few, which splits the sets into clusters no link can cross;
3. each cluster's ordered sets form a prefix tree. Walking it keeps the overlap of the path with
   every other set, so sets with a common beginning share that work, and a branch is left when
   the shingles still to come cannot reach the threshold for anyone.

Shingles that many documents of one block share (licence lines, menus) never meet in one task:
they are known to be shared, sort last, and travel with the set that holds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.batches import map_texts
from ledgerlake.llm.components import connected_components, written
from ledgerlake.llm.shingles import shingle_set, word_numbers
from ledgerlake.sources.tables import parquet_scan, table_path

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
CHUNK_CHARS = 4_000_000
# A shingle in one of 64 sets of a block, and in 32 at least, counts as common everywhere.
COMMON_SHARE, COMMON_LEAST = 64, 32
# The broadcast list of common shingles holds the most frequent ones up to this many (8 MB);
# others take the ordinary way, with the same result.
COMMON_LIMIT = 1_000_000
COMMON_RANK = 2**31 - 1
# Shingles that one hash range holds, about; more text makes more ranges, not larger ones.
RANGE_SHINGLES = 4_000_000
# Sets of one cluster that meet in one task; larger clusters are joined block by block.
BLOCK_SETS = 4096


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Row slices of bounded text size with their shingle sets."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        at = 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and (end == at or size + len(texts[end] or "") <= CHUNK_CHARS):
                size += len(texts[end] or "")
                end += 1
            sets = [shingle_set(w, SHINGLE_WORDS) for w in word_numbers(texts[at:end])]
            yield batch.slice(at, end - at), sets
            at = end


def _set_id(shingles: np.ndarray) -> int:
    """One number for a whole set; equal sets share it. Null for the empty set."""
    weights = shingles * np.uint64(0xD6E8FEB86659FD93) ^ (shingles >> np.uint64(32))
    total = int((weights * (weights | np.uint64(1))).sum(dtype=np.uint64)) ^ len(shingles)
    return int(np.array([total], dtype=np.uint64).view(np.int64)[0])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document, and one per shingle that is common in its block."""
    for batch, sets in _chunks(batches):
        ids = [_set_id(s) if len(s) else None for s in sets]
        distinct = list({i: s for i, s in zip(ids, sets, strict=True) if i is not None}.values())
        keys, counts = np.unique(np.concatenate(distinct), return_counts=True) if distinct else (np.zeros(0, np.uint64),) * 2
        often = counts >= max(COMMON_LEAST, len(distinct) // COMMON_SHARE)
        keys, counts = keys[often], counts[often]
        none = pa.nulls(len(keys), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([batch.column("doc_id").cast(pa.int64()), none]),
                pa.concat_arrays([pa.array(ids, pa.int64()), none]),
                pa.concat_arrays([pa.array([len(s) for s in sets], pa.int64()), none]),
                pa.concat_arrays([pa.nulls(len(sets), pa.int64()), pa.array(keys.view(np.int64))]),
                pa.concat_arrays([pa.nulls(len(sets), pa.int64()), pa.array(counts.astype(np.int64))]),
            ],
            names=["doc_id", "set_id", "n_shingles", "common", "hits"],
        )


def _by_range(ranges: int, common: np.ndarray):
    """Packs shingles by hash range: per block and range one row of shingles and their sets."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, sets in _chunks(batches):
            fresh = {}
            for s in sets:
                if len(s) and (i := _set_id(s)) not in seen:
                    seen.add(i)
                    fresh[i] = s
            if not fresh:
                continue
            ids = np.fromiter(fresh, np.int64, len(fresh))
            keys = np.concatenate(list(fresh.values()))
            owner = np.repeat(ids, [len(s) for s in fresh.values()])
            known = np.zeros(len(keys), dtype=bool)
            if len(common):
                known = common[np.minimum(np.searchsorted(common, keys), len(common) - 1)] == keys
            spread = np.where(known, owner.view(np.uint64), keys) >> np.uint64(32)
            part = ((spread * np.uint64(ranges)) >> np.uint64(32)).astype(np.int64) * 2 + known
            order = np.argsort(part, kind="stable")
            parts, starts = np.unique(part[order], return_index=True)
            rows = [[], [], [], []]
            for p, held in zip(parts, np.split(order, starts[1:]), strict=True):
                owners, runs = _runs(owner[held])
                for column, value in zip(rows, (int(p), keys[held].tobytes(), owners.tobytes(), runs.astype(np.int32).tobytes()), strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[0], pa.int64()), *(pa.array(r, pa.binary()) for r in rows[1:])],
                names=["part", "keys", "owners", "runs"],
            )

    return pack


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    return values[starts], np.diff(np.r_[starts, len(values)])


def _shared(table: pa.Table) -> pa.Table:
    """Of one hash range: every shingle that several sets hold, with each holder and their number."""
    unpack = lambda name, kind: np.concatenate([np.frombuffer(x, dtype=kind) for x in table.column(name).to_pylist()])
    keys = unpack("keys", np.int64)
    owner = np.repeat(unpack("owners", np.int64), unpack("runs", np.int32))
    order = np.lexsort((owner, keys))
    keys, owner = keys[order], owner[order]
    once = np.r_[True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])]
    keys, owner = keys[once], owner[once]
    _, runs = _runs(keys)
    holders = np.repeat(runs, runs)
    if table.column("part")[0].as_py() % 2:
        holders = np.full(len(keys), COMMON_RANK)
    several = holders > 1
    return pa.table(
        {
            "set_id": pa.array(owner[several]),
            "holders": pa.array(holders[several].astype(np.int32)),
            "shingle": pa.array(keys[several]),
        }
    )


def least_overlap(n: int) -> int:
    """The fewest shingles a set of ``n`` must share with any partner."""
    return -(-n * THRESHOLD_PERCENT // 100)


def similar(overlap: np.ndarray, n: np.ndarray, m: int) -> np.ndarray:
    return 100 * overlap >= THRESHOLD_PERCENT * (n + m - overlap)


def prefix_tree_groups(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """For each set, the position of the first set it is linked with, directly or through others.

    ``sets`` hold their shared shingles as numbers in one order, common ones first, so that the
    sorted sets are the leaves of a prefix tree; ``sizes`` count all their shingles.
    """
    holders: dict[int, np.ndarray] = {}
    flat = np.concatenate(sets)
    who = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(flat, kind="stable")
    keys, starts = np.unique(flat[order], return_index=True)
    holders = dict(zip(keys.tolist(), np.split(who[order], starts[1:]), strict=True))

    group = np.arange(len(sets))
    leaves = sorted(range(len(sets)), key=lambda i: sets[i].tolist())
    shared = [0] + [_common_start(sets[x], sets[y]) for x, y in zip(leaves, leaves[1:], strict=False)] + [0]
    path: list[tuple[int, np.ndarray]] = [(0, np.zeros(len(sets), dtype=np.int32))]
    for k, leaf in enumerate(leaves):
        while path[-1][0] > shared[k]:
            path.pop()
        at, overlap = path[-1]
        mine, size = sets[leaf], int(sizes[leaf])
        for stop in sorted({shared[k], shared[k + 1], len(mine)}):
            if stop <= at:
                continue
            hits = np.concatenate([holders[e] for e in mine[at:stop].tolist()])
            overlap = overlap + np.bincount(hits, minlength=len(sets)).astype(np.int32)
            at = stop
            if at <= shared[k + 1]:
                path.append((at, overlap))
            open_ = similar(overlap + (len(mine) - at), sizes, size) & (group != group[leaf])
            if not open_.any() and at >= shared[k + 1]:
                break
        else:
            linked = np.unique(group[similar(overlap, sizes, size)])
            if len(linked) > 1:
                group[np.isin(group, linked)] = linked[0]
    return group


def _common_start(x: np.ndarray, y: np.ndarray) -> int:
    n = min(len(x), len(y))
    differ = np.flatnonzero(x[:n] != y[:n])
    return int(differ[0]) if len(differ) else n


def _join_block(table: pa.Table) -> pa.Table:
    """Links of one cluster's sets, as each linked set with the first set of its group."""
    ids = table.column("set_id").to_numpy()
    held = table.column("shingles").combine_chunks()
    flat, bounds = held.values.to_numpy(zero_copy_only=False), held.offsets.to_numpy()
    flat, bounds = flat[bounds[0] : bounds[-1]], bounds - bounds[0]
    keys, place, counts = np.unique(flat, return_inverse=True, return_counts=True)
    rank = np.empty(len(keys), dtype=np.int64)
    rank[np.lexsort((keys, -counts))] = np.arange(len(keys))
    ranked = rank[place]
    sets = [np.sort(ranked[s:e]) for s, e in zip(bounds[:-1], bounds[1:], strict=True)]
    group = prefix_tree_groups(sets, table.column("n_shingles").to_numpy())
    moved = group != np.arange(len(ids))
    return pa.table({"a": pa.array(ids[moved]), "b": pa.array(ids[group[moved]])})


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, one row per document.

    Two documents are linked when the Jaccard similarity of their shingle sets is 0.8 or more;
    ``component_id`` is the smallest id reachable over links. A null or blank text has no
    shingles and no links; documents with fewer than five words have one shingle; equal sets are
    always linked. Rows with a null or repeated id stay, each with its own text's component
    (null where all its members' ids are null). Other columns are ignored.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    described = written(
        map_texts(docs, _describe, "doc_id long, set_id long, n_shingles long, common long, hits long"), "shingle-sets"
    )
    members = described.filter("n_shingles is not null").select("doc_id", "set_id", "n_shingles")
    often = described.filter("common is not null").groupBy("common").agg(F.sum("hits").alias("hits"))
    often = often.orderBy(F.desc("hits"), "common").limit(COMMON_LIMIT).toPandas()["common"]
    common = np.sort(often.to_numpy(dtype=np.int64).view(np.uint64))

    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    ranges = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // RANGE_SHINGLES))
    shared = (
        map_texts(docs.select("text"), _by_range(ranges, common), "part long, keys binary, owners binary, runs binary")
        .groupBy("part")
        .applyInArrow(_shared, "set_id long, holders int, shingle long")
    )
    sizes = members.filter("set_id is not null").groupBy("set_id").agg(F.max("n_shingles").alias("n_shingles"))
    held = shared.groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("held"))
    allowed = F.expr(f"n_shingles - ceil(n_shingles * {THRESHOLD_PERCENT} / 100)")
    sets = written(
        held.join(sizes, "set_id")
        .withColumn("first", F.expr("size(held) - n_shingles + 1") + allowed)
        .filter("first > 0")
        .select("set_id", "n_shingles", "first", F.col("held.shingle").alias("shingles")),
        "candidate-sets",
    )

    starts = sets.select("set_id", F.explode(F.slice("shingles", F.lit(1), F.col("first").cast("int"))).alias("shingle"))
    least = starts.groupBy("shingle").agg(F.min("set_id").alias("b"), F.max("set_id").alias("top")).filter("b <> top")
    near = starts.join(written(least.select("shingle", "b"), "shingle-heads"), "shingle")
    clusters = written(connected_components(near.select(F.col("set_id").alias("a"), "b")), "clusters")

    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    placed = sets.join(clusters, sets.set_id == clusters.node).join(blocks, "component")
    placed = placed.withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = (
        placed.withColumn("i", F.least("own", "other"))
        .withColumn("j", F.greatest("own", "other"))
        .select("component", "i", "j", "set_id", "n_shingles", "shingles")
        .groupBy("component", "i", "j")
        .applyInArrow(_join_block, "a long, b long")
    )
    groups = connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("group_id"))

    per_set = members.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    per_set = per_set.filter("set_id is not null").join(groups, "set_id", "left")
    per_set = written(per_set.withColumn("group_id", F.coalesce("group_id", "set_id")), "set-groups")
    firsts = written(per_set.groupBy("group_id").agg(F.min("first_id").alias("component_id")), "group-heads")
    named = written(per_set.join(firsts, "group_id").select("set_id", "component_id"), "set-components")
    return members.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def keep_one_of_each(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The same columns, with only the document of the smallest id from each near-duplicate group.

    Documents without an id or without words stay; rows that share an id come or go together.
    """
    found = near_duplicates(documents, id_column, text_column)
    extra = written(found.filter("doc_id <> component_id").select(F.col("doc_id").alias(id_column)).distinct(), "extra-copies")
    return documents.join(extra, id_column, "left_anti").select(*documents.columns)


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(parquet_scan(spark, table_path(source_dir, "documents")))
