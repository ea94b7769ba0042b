"""From shared bands to classes: pivots, exact checks and distributed union-find.

The best connected id of every bucket is its pivot (the one with the most company over all its buckets: the
original rather than one of its copies), and the other members are compared with it alone. That settles
nearly all members. But a text may resemble a copy and not the original. So in buckets that still hold several
connected groups, every member meets every member of another group by their sketches. Those that may be alike to one
go on with their texts and are compared exactly, until no two groups with a link between them are left. Pairs exist only
inside a task; what moves between tasks are members and the links that join groups, never more links than members.
Large buckets are cut into blocks, and each pair of blocks is a piece of work of its own, so no task holds a whole bucket.

The sketch holds two bits for each of ``REGISTERS`` MinHash registers. Members of such buckets mostly share a
passage but are not alike, so only pairs whose sketches allow the wanted similarity go on to their texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations_with_replacement
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.hashing import mix, slices


def bucket_rows(ids: np.ndarray, bands: np.ndarray) -> pa.RecordBatch:
    """Rows ``hash, id`` for the band hashes (``ids x bands``) of some items."""
    columns = [pa.array(bands.ravel().view(np.int64)), pa.array(np.repeat(ids, bands.shape[1]))]
    return pa.RecordBatch.from_arrays(columns, ["hash", "id"])


def shared_buckets(rows: DataFrame) -> DataFrame:
    """``hash, id, company`` of all buckets with at least two different ids, from rows ``hash, id``.

    ``company`` is the number of rows of the bucket.
    """
    same = Window.partitionBy("hash")
    return (
        rows.withColumns({"_low": F.min("id").over(same), "_high": F.max("id").over(same), "company": F.count("*").over(same)})
        .where("_low < _high")
        .select("hash", "id", "company")
        .distinct()
    )


#: Members of a bucket in one block.
BLOCK = 2000
#: Members of a cell whose pairs with as many others are held at once.
PART = 500
#: Characters of texts whose features a task keeps, as members of a large bucket meet again and again.
KEPT_CHARS = 1 << 22
REGISTERS = 256
_PARTS = [f"_s{i}" for i in range(REGISTERS // 32)]


def _sketched(signatures: Callable[[list[str]], np.ndarray]):
    """Arrow function: (id, text) to id and the lowest two bits of each scrambled register, 32 to a number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shifts = np.arange(0, 64, 2, dtype=np.uint64)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for a, b in slices(texts):
                bits = (mix(signatures(texts[a:b])) & np.uint64(3)).reshape(b - a, len(_PARTS), 32)
                parts = np.bitwise_or.reduce(bits << shifts, axis=2).view(np.int64)
                columns = [pa.array(np.ascontiguousarray(part)) for part in parts.T]
                yield pa.RecordBatch.from_arrays([batch["id"].slice(a, b - a), *columns], ["id", *_PARTS])

    return run


def most_unequal(threshold: float) -> int:
    """The number of unequal registers in two sketches up to which their texts may have a similarity of ``threshold``.

    Unequal registers agree in two bits by chance once in four times. The limit is 4 standard deviations
    above what a pair of just that similarity has on average, which about one such pair in 10,000 exceeds.
    """
    share = 0.75 * (1 - threshold)
    return int(REGISTERS * share + 4 * (REGISTERS * share * (1 - share)) ** 0.5)


def _close_pairs(keys: np.ndarray, sketch: np.ndarray, limit: int, closest: bool) -> np.ndarray:
    """Pairs of ids in one cell and different groups whose sketches differ in up to ``limit`` registers, and in how many.

    ``keys`` has the rows of ``_CELL`` and ``_MEMBER`` and is in order of cells. With ``closest``, each
    member comes first in one pair at most, that with its closest partner in the cell.
    """
    (_, row, column), (block, ids, group) = keys[:3], keys[3:]
    new = np.flatnonzero(np.r_[True, (keys[:3, 1:] != keys[:3, :-1]).any(axis=0)])
    sizes = np.diff(np.append(new, len(ids)))
    ends = np.repeat(new + sizes, sizes)
    best = np.full(len(ids), np.iinfo(np.int64).max)
    pairs = [np.empty((3, 0), np.int64)]
    left = np.arange(len(ids))
    for step in range(1, int(sizes.max(initial=0))):
        left = left[left + step < ends[left]]
        # Members of one block meet in the cell of that block alone.
        meet = (group[left] != group[left + step]) & ((block[left] != block[left + step]) | (row[left] == column[left]))
        near = left[meet]
        x = sketch[:, near] ^ sketch[:, near + step]
        unequal = np.bitwise_count((x | x >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(axis=0, dtype=np.int64)
        near, unequal = near[unequal <= limit], unequal[unequal <= limit]
        if closest:
            best[near] = np.minimum(best[near], unequal << 32 | near + step)
            best[near + step] = np.minimum(best[near + step], unequal << 32 | near)
        else:
            pairs.append(np.stack([ids[near], ids[near + step], unequal]))
    if closest:
        found = np.flatnonzero(best < np.iinfo(np.int64).max)
        pairs.append(np.stack([ids[found], ids[best[found] & 0xFFFFFFFF], best[found] >> 32]))
    return np.hstack(pairs)


_CELL, _MEMBER = ["hash", "row", "column"], ["block", "id", "group"]


def _whole_cells(batches: Iterator[pa.RecordBatch], cell: list[str]) -> Iterator[pa.Table]:
    """The rows, which come in order of ``cell``, in tables that end where a cell ends."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = np.stack([table[c].to_numpy() for c in cell])
        changes = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))
        until = int(changes[-1]) + 1 if len(changes) else 0
        if until:
            yield table.slice(0, until)
        rest = table.slice(until)
    if rest is not None and len(rest):
        yield rest


def _sketches_in(table: pa.Table) -> np.ndarray:
    return np.stack([table[c].to_numpy() for c in _PARTS]).view(np.uint64)


def _near_members(limit: int):
    """Arrow function: members with their sketches, in order of cells, to those that may be alike to another group.

    What is left of a cell is named by its members, so equal remainders of several buckets are one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches, _CELL):
            keys = np.stack([table[c].to_numpy() for c in _CELL + _MEMBER])
            ids, keys[4] = keys[4].copy(), np.arange(len(table))
            near = _close_pairs(keys, _sketches_in(table), limit, closest=True)[0]
            if len(near):
                cells = keys[:3, near]
                firsts = np.flatnonzero(np.r_[True, (cells[:, 1:] != cells[:, :-1]).any(axis=0)])
                names = np.add.reduceat(mix(ids[near].view(np.uint64)), firsts).view(np.int64)
                columns = [np.repeat(names, np.diff(np.append(firsts, len(near)))), ids[near], keys[5, near]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["cell", "id", "group"])

    return run


def _in_cells(members: DataFrame) -> DataFrame:
    """``hash, id, group`` of the buckets with several groups, once for each cell: a pair of blocks of a bucket."""
    sizes = members.groupBy("hash").agg(F.min("group").alias("_low"), F.max("group").alias("_high"), F.count("*").alias("_n"))
    blocks = sizes.where("_low < _high").select("hash", F.ceil(F.col("_n") / BLOCK).alias("_blocks"))
    placed = members.join(blocks, "hash").withColumn("block", F.pmod(F.xxhash64("id"), F.col("_blocks")))
    placed = placed.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)))
    return placed.select("hash", F.least("block", "_other").alias("row"), F.greatest("block", "_other").alias("column"), *_MEMBER)


def _kept(features: Callable[[str], Any]) -> Callable[[str], Any]:
    """``features`` that remembers its results for the first ``KEPT_CHARS`` characters and for the latest texts."""
    recent = lru_cache(maxsize=64)(features)
    kept: dict[str, Any] = {}
    room = KEPT_CHARS

    def of(text: str) -> Any:
        nonlocal room
        found = kept.get(text)
        if found is None:
            found = recent(text)
            if len(text) <= room:
                kept[text] = found
                room -= len(text)
        return found

    return of


def _checked(features: Callable[[str], Any], similarity: Callable[[Any, Any], float], threshold: float):
    """Arrow function: pairs with their texts to the pairs that are alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = lru_cache(maxsize=64)(features)
        for batch in batches:
            pairs = zip(batch["text"].to_pylist(), batch["pivot_text"].to_pylist())
            alike = [bool(similarity(of(a), of(b)) >= threshold) for a, b in pairs]
            yield batch.select(["id", "pivot"]).filter(pa.array(alike, pa.bool_()))

    return run


def _joined_groups(features: Callable[[str], Any], similarity: Callable[[Any, Any], float], threshold: float):
    """Arrow function: members with sketches and texts, in order of cells, to the links that join their groups.

    All pairs between different groups are compared, the closest ones first. Groups that are joined already need
    no further link, so there are fewer links than members, however many pairs are alike.
    """
    limit = most_unequal(threshold)

    def links_in(table: pa.Table) -> Iterator[tuple[int, int]]:
        cell, ids, group = (table[c].to_numpy() for c in ("cell", "id", "group"))
        sketch, texts, of = _sketches_in(table), table["text"].to_pylist(), _kept(features)
        firsts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        sizes = np.diff(np.append(firsts, len(cell)))
        block = (np.arange(len(cell)) - np.repeat(firsts, sizes)) // PART
        last = np.repeat((sizes - 1) // PART, sizes)
        joined: dict[int, int] = {}

        def top(g: int) -> int:
            while g in joined:
                g = joined[g]
            return g

        for row, column in combinations_with_replacement(range(int(last.max()) + 1), 2):
            at = np.flatnonzero(((block == row) | (block == column)) & (last >= column))
            now, place = np.unique(group[at], return_inverse=True)
            now = np.array([top(g) for g in now.tolist()])[place]
            keys = np.stack([cell[at], np.full(len(at), row), np.full(len(at), column), block[at], at, now])
            pairs = _close_pairs(keys, sketch[:, at], limit, closest=False)
            for a, b in pairs[:2, np.argsort(pairs[2], kind="stable")].T.tolist():
                x, y = top(int(group[a])), top(int(group[b]))
                if x != y and similarity(of(texts[a]), of(texts[b])) >= threshold:
                    joined[max(x, y)] = min(x, y)
                    yield int(ids[a]), int(ids[b])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches, ["cell"]):
            links = np.array(list(links_in(table)), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["id", "pivot"])

    return run


def linked_classes(
    members: DataFrame,
    texts: DataFrame,
    signatures: Callable[[list[str]], np.ndarray],
    features: Callable[[str], Any],
    similarity: Callable[[Any, Any], float],
    threshold: float,
) -> DataFrame:
    """``id, root`` for all ids linked to another: the smallest id each is connected to.

    Links are between members of a bucket (``hash, id, company``) whose texts' ``features`` have at least the
    ``similarity`` ``threshold``; ``signatures`` gives ``REGISTERS`` MinHash registers of each text. ``texts`` has
    ``id, text``; both tables should be stored, as every round reads them.
    """
    pivot_texts = texts.select(F.col("id").alias("pivot"), F.col("text").alias("pivot_text"))

    rank = F.sum("company").over(Window.partitionBy("id"))
    members = members.select("hash", "id", rank.alias("rank")).checkpoint()
    best = members.groupBy("hash").agg(F.min(F.struct(-F.col("rank"), "id")).alias("_best"))
    met = members.join(best.select("hash", F.col("_best.id").alias("pivot")), "hash").where("id != pivot").checkpoint()
    pairs = met.select("id", "pivot").distinct().join(texts, "id").join(pivot_texts, "pivot")
    pairs = pairs.select("id", "text", "pivot", "pivot_text")
    links = pairs.mapInArrow(_checked(features, similarity, threshold), "id bigint, pivot bigint").checkpoint()
    unsettled = met.join(links, ["id", "pivot"], "left_anti").select("hash").distinct()
    members = members.join(unsettled, "hash", "left_semi").select("hash", "id").checkpoint()
    sketches = texts.join(members.select("id").distinct(), "id").select("id", "text")
    sketches = sketches.mapInArrow(_sketched(signatures), ", ".join(f"{c} bigint" for c in ["id", *_PARTS])).checkpoint()
    # Members of one pivot are one group. That need not find all that is connected: the rest only meets once more.
    groups = links.groupBy("id").agg(F.min("pivot").alias("group"))
    grouped = members.join(groups, "id", "left").select("hash", "id", F.coalesce("group", "id").alias("group")).checkpoint()
    cells = _in_cells(grouped).join(sketches, "id").repartition(*_CELL).sortWithinPartitions(*_CELL)
    cells = cells.select(*_CELL, *_MEMBER, *_PARTS)
    near = cells.mapInArrow(_near_members(most_unequal(threshold)), "cell bigint, id bigint, group bigint")
    near = near.distinct().checkpoint()
    cells = near.join(sketches, "id").join(texts, "id").repartition("cell").sortWithinPartitions("cell")
    cells = cells.select("cell", "id", "group", "text", *_PARTS)
    further = cells.mapInArrow(_joined_groups(features, similarity, threshold), "id bigint, pivot bigint")
    return components(links.unionByName(further))


def components(links: DataFrame) -> DataFrame:
    """``id, root`` for all ids in ``links`` (``id, pivot``): the smallest id each is connected to.

    Alternates two steps until nothing changes: every id hands its larger neighbours, then its
    smaller ones, to the smallest id it knows. Only smallest ids are gathered, never neighbour lists.
    """
    edges = links.select(F.greatest("id", "pivot").alias("id"), F.least("id", "pivot").alias("pivot")).where("id > pivot")
    edges = edges.distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("pivot").alias("id"), F.col("id").alias("pivot"))).repartition("id")
        least = both.groupBy("id").agg(F.min("pivot").alias("_low")).select("id", F.least("id", "_low").alias("root"))
        larger = both.join(least, "id").where("pivot > id").select(F.col("pivot").alias("id"), F.col("root").alias("pivot"))
        larger = larger.repartition("id").distinct()
        least = larger.groupBy("id").agg(F.min("pivot").alias("root"))
        smaller = larger.join(least, "id").where("pivot > root").select(F.col("pivot").alias("id"), F.col("root").alias("pivot"))
        edges = smaller.unionByName(least.withColumnRenamed("root", "pivot")).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "pivot").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.groupBy("id").agg(F.min("pivot").alias("root"))
    tops = edges.select(F.col("pivot").alias("id")).distinct().join(roots, "id", "left_anti")
    return roots.unionByName(tops.withColumn("root", F.col("id")))
