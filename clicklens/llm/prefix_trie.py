"""Trie of the openings that conversations share, by truncation peeling."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.components import save
from clicklens.session import job_folder, parallelism

#: Bytes of a turn in a path: MD5 of role and text, then the text's length.
TURN = 24
NONE = np.iinfo(np.int64).max
SUMS = ["n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens"]
LEAST = ["conv_id", "end_id"]
NODES = ("path binary, above binary, opened boolean, depth long, parent_conv_id long, "
         + ", ".join(f"{name} long" for name in LEAST + SUMS))


def path_of(turns: str | Column) -> Column:
    """A conversation (array of ``role`` and ``text``) as bytes, so that one conversation
    opens like another exactly if its path starts with the other's."""
    def code(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        return F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)),
                        F.lpad(F.hex(F.length(text)), 16, "0"))

    return F.unhex(F.array_join(F.transform(turns, code), ""))


class Paths:
    """Some paths in rising order: ``turns`` of all, and ``first`` and ``length`` of each."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary())
        places = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = column.buffers()[2]
        data = np.frombuffer(data, np.uint8)[places[0]:places[-1]] if data else np.zeros(0, np.uint8)
        self.bytes = data.tobytes()
        self.turns = data.view(">u8").reshape(-1, TURN // 8)
        self.first = (places[:-1] - places[0]) // TURN
        self.length = np.diff(places) // TURN

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of turns that the paths ``a[i]`` and ``b[i]`` have in common."""
        shared = np.minimum(self.length[a], self.length[b])
        pair = np.repeat(np.arange(len(a)), shared)
        turn = np.arange(len(pair)) - np.repeat(np.cumsum(shared) - shared, shared)
        other = np.flatnonzero((self.turns[self.first[a][pair] + turn]
                                != self.turns[self.first[b][pair] + turn]).any(axis=1))
        other = other[np.diff(pair[other], prepend=-1) > 0]
        shared[pair[other]] = turn[other]
        return shared

    def cut(self, rows: np.ndarray, depth: int) -> list[bytes]:
        return [self.bytes[a * TURN:(a + depth) * TURN] for a in self.first[rows].tolist()]


def peel(paths: Paths, least: np.ndarray, sums: np.ndarray, whole: bool) -> Iterator[dict]:
    """Nodes over conversations and half-built nodes in the order of their paths.

    From the greatest depth up, the nodes that survive are merged with what ends at this
    depth, and their last turn is taken off. Unless these are the ``whole`` of the paths, the
    nodes on the first and on the last one may go on in another task: they stay open, and
    what was found below them is handed on with them.
    """
    last = len(paths.length) - 1
    near = paths.common(np.arange(last), np.arange(1, last + 1))
    head = paths.common(np.zeros(last + 1, np.int64), np.arange(last + 1))
    by_length = np.argsort(paths.length, kind="stable")
    bounds = np.searchsorted(paths.length[by_length], np.arange(paths.length.max() + 2))
    row, up_least, up_sums, child = np.zeros(0, np.int64), least[:0], sums[:0], None
    for depth in range(paths.length.max(), -1, -1):
        own = by_length[bounds[depth]:bounds[depth + 1]]
        row = np.concatenate([own, row])
        if not len(row):
            continue
        order = np.argsort(row, kind="stable")
        breaks = np.flatnonzero(near < depth)
        group = np.searchsorted(breaks, row[order])
        new = np.flatnonzero(np.diff(group, prepend=-1))
        low = np.minimum.reduceat(np.concatenate([least[own], up_least])[order], new)
        total = np.add.reduceat(np.concatenate([sums[own], up_sums])[order], new)
        first = row[order][new]
        opened = np.full(len(new), not whole) & ((head[first] >= depth) | (group[new] == len(breaks)))
        if child is not None:  # the nodes one turn deeper now learn their parent
            place = np.empty(len(row), np.int64)
            place[order] = np.repeat(np.arange(len(new)), np.diff(new, append=len(row)))
            parent = place[len(own):]
            above = np.full(len(new), None, object)
            above[opened] = paths.cut(first[opened], depth)
            yield child | {"parent_conv_id": np.where(opened[parent], NONE, low[parent, 0]),
                           "above": above[parent]}
        if opened.any():
            yield {"path": paths.cut(first[opened], depth), "opened": True, "depth": depth,
                   "least": low[opened], "sums": total[opened]}
        row, low, total = first[~opened], low[~opened], total[~opened]
        size = paths.turns[paths.first[row] + depth - 1, 2].astype(np.int64) if depth else 0
        total[:, 3] += total[:, 2] == 0
        total[:, 4] += (total[:, 0] - 1) * size
        child = {"path": paths.cut(row, depth), "opened": False, "depth": depth,
                 "least": low, "sums": total} if len(row) else None
        up_least, up_sums = low.copy(), total.copy()
        up_least[:, 1], up_sums[:, 1], up_sums[:, 2] = NONE, 0, 1
    if child is not None:
        yield child


def _peel_task(whole: bool, keep_paths: bool):
    """``peel`` for ``mapInArrow``; paths of closed nodes are only kept if asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        least, sums = (np.stack([table[c].fill_null(NONE).to_numpy() for c in names], axis=1)
                       for names in (LEAST, SUMS))
        for found in peel(Paths(table["path"].chunk(0)), least, sums, whole):
            n = len(found["least"])
            parent = found.get("parent_conv_id", np.full(n, NONE))
            columns = {
                "path": pa.array(found["path"] if found["opened"] or keep_paths else [None] * n, pa.binary()),
                "above": pa.array(found.get("above", [None] * n), pa.binary()),
                "opened": pa.array(np.full(n, found["opened"])),
                "depth": pa.array(np.full(n, found["depth"], np.int64)),
                "parent_conv_id": pa.array(parent, mask=parent == NONE)}
            for k, name in enumerate(LEAST):
                columns[name] = pa.array(found["least"][:, k], mask=found["least"][:, k] == NONE)
            for k, name in enumerate(SUMS):
                columns[name] = pa.array(found["sums"][:, k])
            yield pa.RecordBatch.from_pydict(columns)

    return run


def prefix_trie(conversations: DataFrame, key: str = "conv_id", turns: str = "turns",
                most_turns: int = 1 << 20) -> tuple[DataFrame, DataFrame]:
    """The trie of all openings of conversations, and which conversations end at its nodes.

    ``conversations`` has an integer ``key`` and its ``turns``, an ordered array of ``role``
    and ``text``. A node is a distinct sequence of first turns; conversations that start with
    it are its members. The first table has a row per node: ``conv_id``, its smallest member
    (turn ``depth`` of which is the node's own), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_tokens``, summed over the nodes below and itself:
    the code points of the last turn for each member but one, which a shared prefix saves.
    ``end_id`` is the smallest of the ``n_ends`` members that end at the node; the second
    table has ``end_id`` and ``key`` of every conversation.

    Equal conversations are counted first, so copies cost no more than one. Paths are then
    dealt out in their order, about ``most_turns`` turns to a task, and each task peels its
    own. Only nodes on the paths at the edges of a task stay open; they are peeled again,
    until a single task holds all that are left.

    A null role or text is empty, null turns are no turns, and a conversation without turns
    ends at the root. Rows without a key are left out; rows that share one count as often as
    they come. An empty table has no nodes, and other columns are ignored.
    """
    spark = conversations.sparkSession
    folder = job_folder(spark, "prefix-trie")
    none = F.array().cast("array<struct<role:string,text:string>>")
    paths = save(conversations.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv_id"), path_of(F.coalesce(F.col(turns), none)).alias("path")),
        folder, "paths")
    zero = F.lit(0).cast("long")
    rows = save(paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
                .select("path", "conv_id", F.col("conv_id").alias("end_id"), "n_convs",
                        F.col("n_convs").alias("n_ends"), *(zero.alias(c) for c in SUMS[2:])),
                folder, "endings")
    ends = paths.join(rows.where("n_convs > 1").select("path", "end_id"), "path", "left").select(
        F.coalesce("end_id", "conv_id").alias("end_id"), F.col("conv_id").alias(key))

    closed, tasks = [], None
    while tasks != 1:
        held = rows.agg(F.sum(F.octet_length("path") / TURN + 1)).first()[0] or 0
        wanted = max(held // most_turns, min(held // (1 << 12), parallelism(spark))) + 1
        tasks = int(wanted if tasks is None else min(held // most_turns + 1, tasks // 2))
        peeled = save(rows.repartitionByRange(tasks, "path").sortWithinPartitions("path")
                      .mapInArrow(_peel_task(tasks == 1, bool(closed)), NODES), folder, f"peeled-{len(closed)}")
        closed.append(peeled.where("NOT opened"))
        rows = peeled.where("opened").select("path", *LEAST, *SUMS)
    nodes = closed[0]
    if len(closed) > 1:
        for more in closed[1:]:
            nodes = nodes.unionByName(more)
        # Nodes below one that was still open have its path in place of its conversation.
        late = closed[1]
        for more in closed[2:]:
            late = late.unionByName(more)
        late = late.select(F.col("path").alias("above"), F.col("conv_id").alias("found"))
        nodes = nodes.where("above IS NULL").unionByName(
            nodes.where("above IS NOT NULL").join(late, "above")
            .withColumn("parent_conv_id", F.col("found")).select(nodes.columns))
    return nodes.select("conv_id", "depth", "parent_conv_id", *SUMS[:1], *SUMS[2:], "end_id", "n_ends"), ends


def id_list_digests(members: DataFrame, group: str, key: str) -> DataFrame:
    """``group`` and ``ids_sha256``: the SHA-256 of its distinct decimal keys in rising order,
    joined by commas.

    A group of any size is put together from runs of at most 65,536 keys, and the task that
    digests it holds one run at a time.
    """
    ids = F.transform(F.array_sort(F.collect_set(key)), lambda i: i.cast("string"))
    runs = (members.groupBy(group, F.shiftright(key, 16).alias("run"))
            .agg(F.array_join(ids, ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done: list[tuple[int, str]] = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is None or name != now:
                    if state is not None:
                        done.append((now, state.hexdigest()))
                    now, state = name, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield _digests(done, group)
        if state is not None:
            yield _digests([(now, state.hexdigest())], group)

    return (runs.repartition(group).sortWithinPartitions(group, "run").select(group, "ids")
            .mapInArrow(digest, f"{group} long, ids_sha256 string"))


def _digests(rows: list[tuple[int, str]], group: str) -> pa.RecordBatch:
    names, digests = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(digests, pa.string())],
                                      names=[group, "ids_sha256"])


def shared_prefixes(conversations: DataFrame) -> DataFrame:
    """Every node of the trie of ``conversations`` (``conv_id``, ``turns``) with a digest of
    the ids that end there."""
    nodes, ends = prefix_trie(conversations)
    return (nodes.join(id_list_digests(ends, "end_id", "conv_id"), "end_id", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ids_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
