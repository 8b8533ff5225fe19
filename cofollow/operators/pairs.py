"""Co-follower pairs and their counts: the quadratic heart of who-to-follow.

Two users score one point for every account they both follow, so scoring is a
self-join of the edge table on the followed account. An account with ``d``
followers yields ``d(d - 1)`` ordered pairs. The join input for such a hub is
small but its output is not, and Spark's skew handling looks only at input
sizes; :func:`cofollower_pairs` therefore splits hubs itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.workdir import settled

# Followers per join task above which an account's pairs are spread over
# several tasks. A hub with d followers is cut into ceil(d / HUB_BLOCK)
# blocks per side, so each task pairs at most about HUB_BLOCK x HUB_BLOCK rows.
HUB_BLOCK = 512

_SALT_SEED = 17

# Pairs that one task counts at a time, so that their counts stay in memory.
TASK_PAIRS = 2_000_000

# Pairs that a task looks at together, unless a single user has more.
CHUNK = 500_000


def with_blocks(edges: DataFrame, hub_block: int = HUB_BLOCK) -> DataFrame:
    """Followers per account with the account's degree and a block number.

    Returns ``(member_id, via_id, d, s, block)`` where ``d`` is the number of
    followers of ``via_id``, ``s = ceil(d / hub_block)`` its block count and
    ``block = h(member_id) mod s`` a hash spread of the follower. Other columns of ``edges`` stay.
    """
    followers = edges.withColumnsRenamed({"follower_id": "member_id", "followee_id": "via_id"})
    degree = followers.groupBy("via_id").agg(F.count(F.lit(1)).alias("d"))
    return (
        followers.join(degree, "via_id", "inner")
        .withColumn("s", F.ceil(F.col("d") / F.lit(hub_block)).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("member_id", F.lit(_SALT_SEED)), F.col("s")).cast("int"))
    )


def cofollower_pairs(
    edges: DataFrame, hub_block: int | None = HUB_BLOCK, users: DataFrame | None = None
) -> DataFrame:
    """Every ordered pair of distinct users following the same account, once per account.

    Returns ``(user_id, candidate_id, via_id)``. ``edges`` must be distinct.
    ``users`` (a ``user_id`` column) restricts the pairs to those users, for
    refreshing only the users a change affects.

    With ``hub_block`` set, an account with ``d`` followers is cut into
    ``s = ceil(d / hub_block)`` blocks on each side of the join: a follower
    ``u`` goes to block ``h(u) mod s`` on the left and to every block on the
    right, and the other way round, so the pair ``(u, v)`` meets in exactly one
    task ``(via, h(u) mod s, h(v) mod s)``. Ordinary accounts have ``s = 1``
    and are joined as they are. ``hub_block=None`` plans the plain self-join.
    """
    followers = edges.select(F.col("follower_id").alias("member_id"), F.col("followee_id").alias("via_id"))
    if hub_block is None:
        n = pair_join_partitions(edges)
        left = _only(followers.select(F.col("member_id").alias("user_id"), "via_id"), users).repartition(n, "via_id")
        right = followers.select(F.col("member_id").alias("candidate_id"), "via_id").repartition(n, "via_id")
        return left.join(right, "via_id", "inner").where(F.col("user_id") != F.col("candidate_id")).select(
            "user_id", "candidate_id", "via_id"
        )

    blocked = with_blocks(edges, hub_block)
    every_block = F.explode(F.sequence(F.lit(0), F.col("s") - 1))
    left = _only(
        blocked.select(
            F.col("member_id").alias("user_id"),
            "via_id",
            F.col("block").alias("left_block"),
            every_block.alias("right_block"),
        ),
        users,
    )
    right = blocked.select(
        F.col("member_id").alias("candidate_id"),
        "via_id",
        every_block.alias("left_block"),
        F.col("block").alias("right_block"),
    )
    n = pair_join_partitions(edges)
    keys = ["via_id", "left_block", "right_block"]
    return (
        left.repartition(n, *keys)
        .join(right.repartition(n, *keys), keys, "inner")
        .where(F.col("user_id") != F.col("candidate_id"))
        .select("user_id", "candidate_id", "via_id")
    )


def pair_join_partitions(edges: DataFrame) -> int:
    """Partitions of the pair join: the session's shuffle partition count.

    The join's input is the small edge table and its output the large pair
    set, so adaptive execution, which sizes partitions by input, would merge
    the input into a few partitions and leave the pair work to a few tasks.
    A fixed count keeps the pair generation spread over the cluster.
    """
    return int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _only(left: DataFrame, users: DataFrame | None) -> DataFrame:
    return left if users is None else left.join(users.select("user_id"), "user_id", "left_semi")


def common_counts(pairs: DataFrame) -> DataFrame:
    """Shared followed accounts per ordered pair: ``(user_id, candidate_id, n_common)``.

    Spark aggregates partially inside each join task before the shuffle.
    """
    return pairs.groupBy("user_id", "candidate_id").agg(F.count(F.lit(1)).alias("n_common"))


def member_lists(edges: DataFrame, sets: DataFrame | None = None) -> DataFrame:
    """Followers per account as lists of about ``HUB_BLOCK``: ``(via_id, block, vias, members)``.

    ``sets`` (``member_id, vias``) names further accounts that some members follow. Members of a
    list have these in common, so that what two lists share is compared once for all their pairs.
    """
    blocked = with_blocks(edges).where("d > 1")
    if sets is None:
        blocked = blocked.withColumn("vias", F.lit(None).cast("array<bigint>"))
    else:
        blocked = blocked.join(sets.select("member_id", "vias"), "member_id", "left")
    return blocked.groupBy("via_id", "block", "vias").agg(F.sort_array(F.collect_list("member_id")).alias("members"))


def meetings(users: DataFrame, candidates: DataFrame, n: float | int = 1) -> DataFrame:
    """Every list of ``users`` with every list of ``candidates`` of the same account.

    Returns ``(users, candidates, n, extra)``: each pair between the lists shares this account, which counts
    ``n``, and ``extra`` accounts of those that both lists name.
    """
    left = users.select("via_id", F.col("vias").alias("own"), F.col("members").alias("users"))
    right = candidates.select("via_id", F.col("vias").alias("theirs"), F.col("members").alias("candidates"))
    extra = F.when(F.col("own").isNull() | F.col("theirs").isNull(), 0).otherwise(F.size(F.array_intersect("own", "theirs")))
    return left.join(right, "via_id").select("users", "candidates", F.lit(n).alias("n"), extra.alias("extra"))


def large_users(met: DataFrame, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """Users with more than ``task_pairs`` pairs in :func:`meetings`, and the tasks they need: ``(user_id, parts)``."""
    each = met.select(F.explode("users").alias("user_id"), F.size("candidates").cast("long").alias("size"))
    work = each.groupBy("user_id").agg(F.ceil(F.sum("size") / F.lit(task_pairs)).cast("int").alias("parts"))
    return settled(work.where("parts > 1"), "large_users")


def _by_user(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``(user_id, part)`` in tables of about :data:`CHUNK` candidates that split no user's part."""
    held, last = [], None
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch.column("candidates")).to_numpy(zero_copy_only=False))
        cuts = np.searchsorted(ends, np.arange(CHUNK, ends[-1], CHUNK), "right") if len(ends) else []
        for start, end in zip((0, *cuts), (*cuts, len(ends))):
            if start == end:
                continue
            piece = batch.slice(start, end - start)
            own = _owners(piece)
            new = np.flatnonzero((own[1:] != own[:-1]).any(axis=1)) + 1
            if held and (own[0] != last).any():
                new = np.append(0, new)
            if len(new):
                if held or new[-1]:
                    yield pa.Table.from_batches([*held, piece.slice(0, new[-1])])
                held, piece = [], piece.slice(new[-1])
            held.append(piece)
            last = own[-1]
    if held:
        yield pa.Table.from_batches(held)


def _owners(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """``(user_id, part)`` of each row, -1 for no part."""
    return np.stack([pc.fill_null(rows.column(c), -1).to_numpy().astype(np.int64) for c in ("user_id", "part")], axis=1)


def _count(rows: pa.Table, k: int | None) -> pa.Table:
    """Scores and places of all candidates in ``rows``, which are sorted by ``(user_id, part)``."""
    own = _owners(rows)
    group = np.cumsum(np.append(0, (own[1:] != own[:-1]).any(axis=1)))
    lists, n = rows.column("candidates"), rows.column("n")
    row = np.repeat(np.arange(len(rows)), pc.list_value_length(lists).to_numpy())
    candidate = pc.list_flatten(lists).to_numpy()
    other = candidate != own[row, 0]
    row, candidate = row[other], candidate[other]
    order = np.lexsort((candidate, group[row]))
    row, candidate = row[order], candidate[order]
    first = np.flatnonzero(np.append(True, (candidate[1:] != candidate[:-1]) | (group[row[1:]] != group[row[:-1]]))[: len(row)])
    sums = lambda how, values: how.reduceat(values[row], first) if len(first) else values[:0]
    score = sums(np.add, pc.fill_null(n, 0).to_numpy()) + sums(np.maximum, pc.fill_null(rows.column("extra"), 0).to_numpy())
    marked = sums(np.logical_or, n.is_null().to_numpy())
    found = np.flatnonzero(~marked.astype(bool) & (score > 0))
    row, candidate, score = row[first[found]], candidate[first[found]], score[found]
    order = np.lexsort((candidate, -score, group[row]))
    row, candidate, score = row[order], candidate[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(group[row], group[row]) + 1
    table = pa.table({"user_id": own[row, 0], "candidate_id": candidate, "n_common": score})
    table = table.append_column("part", rows.column("part").take(pa.array(row))).append_column("place", pa.array(place, pa.int32()))
    return table if k is None else table.filter(pa.array(place <= k))


def _counting(k: int | None, score: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    fields = {"user_id": pa.int64(), "candidate_id": pa.int64(), "n_common": score, "part": pa.int32(), "place": pa.int32()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_user(batches):
            yield from _count(rows, k).cast(pa.schema(fields)).to_batches(max_chunksize=100_000)

    return count


def spread(ids: np.ndarray, n: np.ndarray | int, seed: np.ndarray | int = 0) -> np.ndarray:
    """A number from 0 to ``n - 1`` for each id, mixed so that ids with a pattern spread evenly."""
    x = ids.astype(np.uint64) + (np.atleast_1d(seed).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) % np.asarray(n).astype(np.uint64)).astype(np.int32)


def _pieces(sizes: np.ndarray) -> Iterator[slice]:
    """Ranges of rows that hold about :data:`CHUNK` candidates each, at least one row."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + CHUNK, "right")))
        yield slice(start, end)
        start = end


def _dealing(n: int, large: dict[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deal :func:`meetings` to ``n`` tasks by user: a task gets a list of candidates once for all its users.

    The candidates of ``large`` users (with their number of parts) are dealt, too.
    """
    known = np.array(sorted(large), np.int64)
    parts = np.array([large[u] for u in known.tolist()], np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("candidates")
            sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            user = batch.column("users").flatten().to_numpy()
            row = np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column("users")).to_numpy(zero_copy_only=False))
            whole = ~np.isin(user, known)

            def rows(task: np.ndarray, part: pa.Array, users: pa.Array, candidates: pa.Array, row: np.ndarray) -> pa.RecordBatch:
                columns = [pa.array(task, pa.int32()), part, users, candidates, *(batch.column(c).take(pa.array(row)) for c in ("n", "extra"))]
                return pa.RecordBatch.from_arrays(columns, ["task", "part", "users", "candidates", "n", "extra"])

            at, one = row[whole], user[whole]
            task = spread(one, n)
            order = np.lexsort((task, at))
            at, one, task = at[order], one[order], task[order]
            first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (task[1:] != task[:-1]))[: len(at)])
            ends = np.append(first, len(at))
            for piece in _pieces(sizes[at[first]]):
                own, start = first[piece], ends[piece.start]
                offsets = pa.array(ends[piece.start : piece.stop + 1] - start, pa.int32())
                users = pa.ListArray.from_arrays(offsets, pa.array(one[start : ends[piece.stop]]))
                yield rows(task[own], pa.nulls(len(own), pa.int32()), users, lists.take(pa.array(at[own])), at[own])

            at, one = row[~whole], user[~whole]
            for piece in _pieces(sizes[at]):
                place = np.repeat(np.arange(piece.start, piece.stop), sizes[at[piece]])
                candidate = lists.take(pa.array(at[piece])).flatten().to_numpy()
                part = spread(candidate, parts[np.searchsorted(known, one[place])], 1)
                order = np.lexsort((part, place))
                place, candidate, part = place[order], candidate[order], part[order]
                first = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (part[1:] != part[:-1]))[: len(place)])
                owner = one[place[first]]
                users = pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1), pa.int32()), pa.array(owner))
                candidates = pa.ListArray.from_arrays(pa.array(np.append(first, len(place)), pa.int32()), pa.array(candidate))
                yield rows(spread(owner, n, part[first]), pa.array(part[first], pa.int32()), users, candidates, at[place[first]])

    return deal


def _per_user(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows dealt to one task, one for each user and list, sorted by ``(user_id, part)``."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    held.clear()
    dealt = table.to_batches()[0] if len(table) else None
    if dealt is None:
        return
    user = dealt.column("users").flatten().to_numpy()
    row = np.repeat(np.arange(len(dealt)), pc.list_value_length(dealt.column("users")).to_numpy(zero_copy_only=False))
    order = np.lexsort((pc.fill_null(dealt.column("part"), -1).to_numpy(zero_copy_only=False)[row], user))
    user, row = user[order], row[order]
    columns = ["part", "candidates", "n", "extra"]
    for piece in _pieces(pc.list_value_length(dealt.column("candidates")).to_numpy(zero_copy_only=False)[row]):
        taken = dealt.select(columns).take(pa.array(row[piece]))
        yield pa.RecordBatch.from_arrays([pa.array(user[piece]), *taken.columns], ["user_id", *columns])


def count_meetings(
    met: DataFrame,
    followed: DataFrame | None = None,
    users: DataFrame | None = None,
    task_pairs: int = TASK_PAIRS,
    k: int | None = None,
) -> DataFrame:
    """Scores of all pairs in :func:`meetings`: ``(user_id, candidate_id, n_common, part, place)``.

    Tasks count all candidates of the users dealt to them. A task gets each list of candidates once, however
    many of its users follow the account, so what a hub adds to the one shuffle grows with its followers
    and the number of tasks, not with its pairs. Pairs in ``followed`` (an edge table) are left out on
    the way. :func:`large_users` are dealt over several tasks by candidate; ``part`` is null for everyone
    else. ``users`` (a ``user_id`` column) restricts the scores to those users.

    ``place`` ranks the candidates of a ``(user_id, part)``, highest score first, then lowest id; with ``k``
    set, only the first ``k`` are returned. ``met`` is read several times and should be stored.
    """
    pairs = met.agg(F.sum(F.size("users").cast("long") * F.size("candidates"))).first()[0] or 0
    n = max(pair_join_partitions(met), -(-pairs // task_pairs))
    # Lists of a hub lie together; their pairs should not.
    each = met.repartition(n).select("users", "candidates", "n", "extra")
    if users is not None:
        each = _only(each.withColumn("user_id", F.explode("users")), users).withColumn("users", F.array("user_id")).drop("user_id")
    if followed is not None:
        marks = followed.select(F.col("follower_id").alias("user_id"), F.array("followee_id").alias("candidates"))
        marks = _only(marks, users).select(F.array("user_id").alias("users"), "candidates")
        each = each.unionByName(marks, allowMissingColumns=True)
    # There are at most `pairs / task_pairs` large users.
    large = {r["user_id"]: r["parts"] for r in large_users(met, task_pairs).collect()}
    types = {c: each.schema[c].dataType.simpleString() for c in ("n", "extra")}
    dealt = f"task int, part int, users array<long>, candidates array<long>, n {types['n']}, extra {types['extra']}"
    rows = each.mapInArrow(_dealing(n, large), dealt).repartitionById(n, "task")
    estimated = met.schema["n"].dataType.typeName() == "double"
    score, kind = (pa.float64(), "double") if estimated else (pa.int64(), "long")
    counting = _counting(k, score)
    return rows.mapInArrow(lambda batches: counting(_per_user(batches)), f"user_id long, candidate_id long, n_common {kind}, part int, place int")


def shared_followees(edges: DataFrame) -> DataFrame:
    """The :func:`meetings` of all users who follow the same accounts, stored."""
    lists = settled(member_lists(edges), "member_lists")
    return settled(meetings(lists, lists), "meetings")


def exclude_followed(scores: DataFrame, followed: DataFrame) -> DataFrame:
    """Drop every scored pair ``(u, v)`` where ``u`` already follows ``v``.

    ``followed`` is an edge table. The test is one-way: ``v`` following ``u``
    keeps ``v`` eligible. The anti join shares the ``(user_id, candidate_id)``
    partitioning of the count, so it adds no shuffle of the scores.
    """
    marks = followed.select(F.col("follower_id").alias("user_id"), F.col("followee_id").alias("candidate_id"))
    return scores.join(marks, ["user_id", "candidate_id"], "left_anti")


def pair_fanout(edges: DataFrame) -> DataFrame:
    """Per followed account, its follower count ``d`` and the ``d(d - 1)`` pairs it adds to scoring."""
    return (
        edges.groupBy(F.col("followee_id").alias("via_id"))
        .agg(F.count(F.lit(1)).alias("n_followers"))
        .withColumn("n_pairs", F.col("n_followers") * (F.col("n_followers") - 1))
    )
