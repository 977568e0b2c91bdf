"""A trie of all prefixes that conversations share.

Every distinct sequence of a conversation's first turns is a node. Conversations
are told apart by a running 128-bit digest of their turns, so a prefix of any depth
is one pair of numbers.

Tasks insert conversations, batch by batch, into a z-fast trie: chains of nodes
with one continuation are kept as one compacted node, which is filed under a single
depth of its chain, the one divisible by the highest power of two. The place where a
conversation leaves the trie is then found in a number of look-ups that grows with
the logarithm of its length. Afterwards the chains are expanded and the nodes of all
batches are added up.

Rows are dealt by conversation and turn, so one conversation may span many tasks;
a task that starts in its middle inserts the rest below the digest reached so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.ranking import position_in_order
from quire.operators.spread import join_spread
from quire.session import ship_package, work_dir

WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "a", "b"]
# Turns of one conversation, and ids under one node, that are handled as one row's company.
BLOCK = 1 << 12
_MADE = "depth long, a long, b long, above_a long, above_b long, words long, total long, n_convs long, conv_id long"


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the highest power of two."""
    return high & -1 << (low ^ high).bit_length() - 1


class ZFastTrie:
    """Compacted trie of paths; a path is a list of digests, one for each depth from its top on.

    ``top`` is the depth of the node that all paths hang from. Node ``i`` covers the
    depths (``above[i]``, ``below[i]``] of the path ``path[i]``; its parent is ``parent[i]``.
    """

    def __init__(self, top: int = 0):
        self.top = top
        self.path, self.above, self.below, self.parent = [[]], [top], [top], [-1]
        self.ends, self.least = [0], [None]
        self.handles, self.firsts = {}, {}

    def _at(self, node: int, depth: int):
        return self.path[node][depth - self.top - 1]

    def _file(self, node: int) -> None:
        self.handles[self._at(node, fattest(self.above[node], self.below[node]))] = node
        self.firsts[self._at(node, self.above[node] + 1)] = node

    def _add(self, path: list, above: int, below: int, parent: int) -> int:
        for values, value in zip((self.path, self.above, self.below, self.parent, self.ends, self.least), (path, above, below, parent, 0, None)):
            values.append(value)
        self._file(len(self.path) - 1)
        return len(self.path) - 1

    def exit(self, path: list) -> int:
        """The node in which ``path`` ends or leaves the trie."""
        node, low, high = 0, self.top, self.top + len(path)
        while low < high:
            middle = fattest(low, high)
            found = self.handles.get(path[middle - self.top - 1])
            if found is None:
                high = middle - 1
            else:
                node, low = found, self.below[found]
        last = self.below[node]
        if last - self.top < len(path) and (last == self.top or path[last - self.top - 1] == self._at(node, last)):
            return self.firsts.get(path[last - self.top], node)
        return node

    def insert(self, path: list, conv: int) -> None:
        """Add one conversation's path; ``conv`` is its id."""
        node, end = self.exit(path), self.top + len(path)
        low, high = self.above[node], min(self.below[node], end)
        while low < high:  # how far the path agrees with the node's own
            middle = (low + high + 1) // 2
            if path[middle - self.top - 1] == self._at(node, middle):
                low = middle
            else:
                high = middle - 1
        if low < self.below[node]:
            upper = self._add(self.path[node], self.above[node], low, self.parent[node])
            self.above[node], self.parent[node] = low, upper
            self._file(node)
            # The new upper part now holds the first depth, and one of both the old handle.
            self._file(upper)
            node = upper
        if low < end:
            node = self._add(path, low, end, node)
        self.ends[node] += 1
        self.least[node] = conv if self.least[node] is None else min(conv, self.least[node])

    def totals(self) -> None:
        """Turn the figures of each node's own ends into those of all paths through it."""
        for node in sorted(range(1, len(self.path)), key=self.above.__getitem__, reverse=True):
            parent = self.parent[node]
            self.ends[parent] += self.ends[node]
            known = [x for x in (self.least[parent], self.least[node]) if x is not None]
            self.least[parent] = min(known)


def _nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """All nodes on the paths in ``rows``, with how many conversations of the batch pass through each."""
    conv, depth, above_a, above_b = (rows[c].to_numpy() for c in ("conv_id", "depth", "above_a", "above_b"))
    digests = list(zip(rows["a"].tolist(), rows["b"].tolist()))
    starts = np.flatnonzero(np.r_[True, (conv[1:] != conv[:-1]) | (depth[1:] != depth[:-1] + 1)])
    tries, row_of = {}, {}
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(rows)]):
        top = int(depth[start])  # the trie counts the root's row as the first
        key = (top, above_a[start], above_b[start])
        path = digests[start:end]
        row_of[id(path)] = start
        tries.setdefault(key, ZFastTrie(top)).insert(path, int(conv[start]))
    at, convs, least = [], [], []
    for trie in tries.values():
        trie.totals()
        for node in range(1, len(trie.path)):
            first = row_of[id(trie.path[node])] + trie.above[node] - trie.top
            chain = trie.below[node] - trie.above[node]
            at.append(np.arange(first, first + chain))
            convs.append(np.full(chain, trie.ends[node]))
            least.append(np.full(chain, trie.least[node]))
    made = rows.iloc[np.concatenate(at)][["depth", "a", "b", "above_a", "above_b", "words", "total"]]
    return made.assign(n_convs=np.concatenate(convs), conv_id=np.concatenate(least))


def _running(ranged: DataFrame, order: list[str], sums: dict[str, Column]) -> DataFrame:
    """Running aggregates per conversation over rows dealt by (conv_id, order); ``ranged`` has the range in ``range``."""
    before = Window.partitionBy("range", "conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    combine = {k: F.bit_xor if k in ("a", "b") else F.sum for k in sums}
    local = ranged.select("*", *[combine[k](v).over(before).alias(k) for k, v in sums.items()])
    parts = ranged.groupBy("conv_id", "range").agg(*[combine[k](v).alias(f"own_{k}") for k, v in sums.items()])
    carried = parts.select("conv_id", "range", *[combine[k](f"own_{k}").over(earlier).alias(f"past_{k}") for k in sums])
    join = {k: (lambda x, y: x.bitwiseXOR(y)) if k in ("a", "b") else (lambda x, y: x + y) for k in sums}
    return local.join(carried, ["conv_id", "range"]).select(
        *ranged.columns, *[join[k](F.col(k), F.coalesce(f"past_{k}", F.lit(0))).alias(k) for k in sums]
    )


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """The turns of each conversation in order, as digests: ``conv_id``, ``place`` (from 1), ``x``, ``y``, ``words``.

    Turns go by ``turn`` (null first), equal ones by role and text. A null role or
    text counts as empty; rows without a ``conv_id`` are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        role.alias("role"),
        F.substring(text, 1, 32).alias("opening"),
        F.xxhash64(F.lit(1), role, text).alias("x"),
        F.xxhash64(F.lit(2), text, role).alias("y"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    order = [F.col("turn").asc_nulls_first(), *map(F.col, ("role", "opening", "x", "y"))]
    return position_in_order(turns, order, by=["conv_id"], name="place").select("conv_id", "place", "x", "y", "words")


def with_shared_openings(turns: DataFrame, opener: Column, length: Column, longest: int) -> DataFrame:
    """Replace the first ``length`` turns of each conversation by those of conversation ``opener``.

    Both are expressions on ``conv_id``, ``length`` at most ``longest``. All of a
    shorter opener's turns are taken, none of an absent one. Returns the rows in
    order of (``conv_id``, ``part``, ``place``), with one empty row of part 0 for
    each conversation, so that those left without turns stay.
    """
    convs = turns.filter("place = 1").select("conv_id", opener.alias("opener"), length.alias("length"))
    heads = turns.filter(F.col("place") <= longest).withColumnRenamed("conv_id", "opener")
    taken = convs.join(heads, "opener").filter("place <= length")
    return (
        turns.filter(F.col("place") > length)
        .select("conv_id", F.lit(2).alias("part"), "place", "x", "y", "words")
        .unionByName(taken.select("conv_id", F.lit(1).alias("part"), "place", "x", "y", "words"))
        .unionByName(convs.select("conv_id", *[F.lit(0).alias(c) for c in ("part", "place", "x", "y", "words")]))
    )


def paths(turns: DataFrame) -> DataFrame:
    """Each turn's node: its ``depth``, the digest of all turns up to it (``a``, ``b``) and of those above it
    (``above_a``, ``above_b``; zeros for the root, whose own digest is zeros too).

    ``turns`` comes from ``with_shared_openings``. ``words`` are the turn's own,
    ``total`` those of all turns up to it. Written to the work folder once.
    """
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["part", "place"]
    ranged = turns.repartitionByRange(n, "conv_id", *order).withColumn("range", F.spark_partition_id()).checkpoint()
    placed = _running(ranged, order, {"depth": F.lit(1), "total": F.col("words")}).withColumn("depth", F.col("depth") - 1)
    own = [F.when(F.col("depth") > 0, F.xxhash64("depth", c)).otherwise(0) for c in ("x", "y")]
    found = _running(placed.withColumns({"own_x": own[0], "own_y": own[1]}), order, {"a": F.col("own_x"), "b": F.col("own_y")})
    above = [F.col(c).bitwiseXOR(F.col(o)).alias(f"above_{c}") for c, o in (("a", "own_x"), ("b", "own_y"))]
    return found.select("range", "conv_id", *NODE, *above, "words", "total").checkpoint()


def nodes(rows: DataFrame) -> DataFrame:
    """The trie of all ``paths``: one row per node with ``n_convs`` and the smallest ``conv_id`` through it."""
    ship_package(rows.sparkSession)

    def insert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield _nodes(batch)

    dealt = rows.repartition("conv_id", F.floor(F.col("depth") / BLOCK)).sortWithinPartitions("conv_id", "depth")
    made = dealt.select("conv_id", *NODE, "above_a", "above_b", "words", "total").mapInPandas(insert, _MADE)
    first = [F.first(c).alias(c) for c in ("above_a", "above_b", "words", "total")]
    return made.groupBy(*NODE).agg(*first, F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end in each node, ascending, in decimal, comma-joined.

    The ids are joined in blocks of neighbouring numbers; a digest has to read them
    in order, so one task then takes the blocks of a node one after the other.
    """
    ship_package(ends.sparkSession)
    blocks = ends.groupBy(*NODE, F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids")
    )

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for depth, a, b, ids in zip(*[batch[c].tolist() for c in (*NODE, "ids")]):
                if (depth, a, b) == node:
                    state.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (depth, a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"])

    dealt = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids")
    return dealt.mapInPandas(digest, "depth long, a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """Describe every node of the trie of conversations that ``with_shared_openings`` returns.

    One row per node, the root included: ``depth``, ``conv_id`` (the smallest id
    that passes through), ``parent_conv_id`` (the same of the node above; null for
    the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes at or below
    it), ``saved_tokens`` (words that storing shared turns once saves, at or below
    it) and ``ends_sha256``. No conversations give no nodes.

    A node belongs to the smallest id through it, and the nodes of one id form a
    chain that reaches down to its last turn. What a conversation shares is therefore
    all above its chain, and sums over subtrees become sums over the conversations
    through a node.
    """
    work_dir(turns.sparkSession)
    rows = paths(turns)
    trie = nodes(rows).checkpoint()
    above = F.struct(*[F.col(c) for c in ("above_a", "above_b")])
    chains = trie.groupBy("conv_id").agg(
        F.min("depth").alias("first"),
        F.min_by(above, "depth").alias("above"),
        F.min_by(F.col("total") - F.col("words"), "depth").alias("shared"),
    )
    tops = chains.filter("first > 0").select(
        F.col("conv_id").alias("top_id"), (F.col("first") - 1).alias("depth"), F.col("above.above_a").alias("a"), F.col("above.above_b").alias("b")
    )
    branches = tops.groupBy(*NODE).agg(F.count(F.lit(1)).alias("branches"))
    parents = join_spread(tops, trie.select(*NODE, "conv_id"), NODE, F.col("top_id")).select("top_id", F.col("conv_id").alias("parent"))

    ends = rows.groupBy("conv_id").agg(F.max_by(F.struct("depth", "a", "b", "total"), "depth").alias("last"))
    ends = ends.select("conv_id", "last.*")
    convs = (
        ends.join(chains.select("conv_id", "first", "shared"), "conv_id", "left")
        .join(branches, NODE, "left")
        .join(parents.withColumnRenamed("top_id", "conv_id"), "conv_id", "left")
        .select(
            "conv_id",
            F.coalesce("first", F.col("depth") + 1).alias("first"),
            F.coalesce("shared", "total").alias("shared"),
            F.col("depth").alias("last"),
            (F.col("first").isNotNull() & F.col("branches").isNull()).cast("long").alias("leaf"),
            "parent",
        )
    )
    # A long conversation meets its own row once for every block of its turns.
    block = F.floor(F.col("depth") / BLOCK)
    convs = convs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("last") / BLOCK))))
    own = F.col("depth") >= F.col("first")
    sums = (
        rows.withColumn("block", block)
        .join(convs, ["conv_id", "block"])
        .groupBy(*NODE)
        .agg(
            F.sum("leaf").alias("n_leaves"),
            F.sum(F.when(own, 0).otherwise(F.col("shared") - F.col("total") + F.col("words"))).alias("saved_tokens"),
            F.max(F.when(own & (F.col("depth") > F.col("first")), F.col("conv_id")).when(own, F.col("parent"))).alias("parent_conv_id"),
            F.max((own & (F.col("depth") < F.col("last"))).cast("long")).alias("goes_on"),
        )
    )
    return (
        trie.select(*NODE, "conv_id", "n_convs")
        .join(sums, NODE)
        .join(branches, NODE, "left")
        .join(end_digests(ends.select("conv_id", *NODE)), NODE, "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            (F.coalesce("branches", F.lit(0)) + F.col("goes_on")).alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
