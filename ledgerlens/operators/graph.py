"""The payment graph: addresses as vertices, transfers as weighted edges.

Edges are ``(src, dst, relationship)``: one per transfer between two known
addresses, weighted by satoshis, repeated rows, parallel edges and
self-loops kept.  Vertices are ``(id)``: every endpoint once.

Degrees and subgraphs are single aggregates or filters.  The iterative
algorithms (PageRank, connected components, breadth-first hop distance)
run as a loop of DataFrame joins and aggregates; the driver only sees one
or two scalars per round to decide whether to stop, and every round's state
is checkpointed to the session's shared checkpoint folder so the lineage
stays short and a lost executor costs at most one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import CASINO_PREFIXES, LARGE_EDGE_SATOSHIS, ensure_checkpoint_dir, shared_dir
from ledgerlens.functions.predicates import has_prefix
from ledgerlens.operators.filters import known_endpoints
from ledgerlens.operators.joins import Outgoing, fingerprint, hot_by_count, hot_key_join, hot_keys
from ledgerlens.operators.stats import ranked


def graph_edges(t: DataFrame) -> DataFrame:
    """One edge per transfer between known addresses: ``(src, dst, relationship)``."""
    return known_endpoints(t).select(F.col("pay_address").alias("src"),
                                     F.col("receipt_address").alias("dst"),
                                     F.col("satoshis").alias("relationship"))


def endpoints(e: DataFrame) -> DataFrame:
    """Every endpoint occurrence of every edge: ``(id)``, not deduplicated."""
    return e.select(F.explode(F.array("src", "dst")).alias("id"))


def graph_vertices(e: DataFrame) -> DataFrame:
    """Distinct endpoints of the edges: ``(id)``; dual-role addresses appear once."""
    return endpoints(e).distinct()


def in_degrees(e: DataFrame) -> DataFrame:
    """Incoming edges per destination: ``(id, inDegree)``; parallel edges and loops count."""
    return e.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("inDegree"))


def out_degrees(e: DataFrame) -> DataFrame:
    """Outgoing edges per source: ``(id, outDegree)``."""
    return e.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("outDegree"))


def vertex_count(v: DataFrame) -> DataFrame:
    """Number of vertices: ``(count)``."""
    return v.agg(F.count(F.lit(1)).alias("count"))


def filter_edges(e: DataFrame, min_satoshis: int = LARGE_EDGE_SATOSHIS) -> DataFrame:
    """Edges worth at least ``min_satoshis`` (NULL never qualifies)."""
    return e.where(F.col("relationship") >= F.lit(min_satoshis))


def drop_isolated_vertices(v: DataFrame, e: DataFrame) -> DataFrame:
    """Vertices that touch at least one edge of ``e``: a semi join on the endpoints."""
    return v.join(graph_vertices(e), "id", "left_semi")


def degrees(e: DataFrame) -> DataFrame:
    """Incoming and outgoing edges of every vertex: ``(id, inDegree, outDegree)``.

    One aggregation over both endpoints of each edge (one shuffle, no join).
    """
    ends = e.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit(False).alias("incoming")),
        F.struct(F.col("dst").alias("id"), F.lit(True).alias("incoming")))))
    return ends.groupBy("id").agg(F.count_if("incoming").alias("inDegree"),
                                  F.count_if(~F.col("incoming")).alias("outDegree"))


def paying_and_receiving(d: DataFrame) -> DataFrame:
    """The rows of ``degrees`` with edges both ways."""
    return d.where((F.col("inDegree") > 0) & (F.col("outDegree") > 0))


def degree_profile(e: DataFrame) -> DataFrame:
    """Addresses that both pay and receive: ``(id, inDegree, outDegree)``."""
    return paying_and_receiving(degrees(e))


def top_degree(d: DataFrame, column: str, n: int = 20) -> DataFrame:
    """The ``n`` vertices with the largest ``column`` above 0: ``(rank, id, column)``."""
    return ranked(d.where(F.col(column) > 0).select("id", column),
                  [F.col(column).desc(), F.col("id").asc_nulls_last()], n)


def top_in_degree(e: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` addresses with most incoming edges: ``(rank, id, inDegree)``."""
    return top_degree(in_degrees(e), "inDegree", n)


def top_out_degree(e: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` addresses with most outgoing edges: ``(rank, id, outDegree)``."""
    return top_degree(out_degrees(e), "outDegree", n)


def top_edges(e: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` heaviest single edges: ``(rank, src, dst, relationship)``.

    Parallel edges are not summed; ties break on src, then dst.
    """
    order = [F.col("relationship").desc_nulls_last(), F.col("src").asc_nulls_last(),
             F.col("dst").asc_nulls_last()]
    return ranked(e.select("src", "dst", "relationship"), order, n)


def collapsed_edges(e: DataFrame) -> DataFrame:
    """Parallel edges merged: ``(src, dst, transfers, total_satoshis)`` per ordered pair."""
    return e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("transfers"),
                                       F.sum("relationship").alias("total_satoshis"))


def reciprocal_pairs(e: DataFrame) -> DataFrame:
    """Pairs of different addresses with edges both ways: ``(a, b, a_to_b, b_to_a)``.

    ``a`` sorts before ``b``.  One aggregate keyed by the unordered pair
    counts both directions at once; no self-join of the edge table.
    """
    lo, hi = F.least("src", "dst"), F.greatest("src", "dst")
    pairs = (e.where(F.col("src") != F.col("dst"))
             .select(lo.alias("a"), hi.alias("b"), (F.col("src") == lo).alias("_forward")))
    counted = pairs.groupBy("a", "b").agg(F.count_if("_forward").alias("a_to_b"),
                                          F.count_if(~F.col("_forward")).alias("b_to_a"))
    return counted.where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))


def pool_payout_destinations(t: DataFrame, pools: DataFrame) -> DataFrame:
    """Transfers and satoshis from each pool to each other receiver.

    The semi join with the pool set comes first, so only the pools' own
    transfers are aggregated; a payer of a large share of the transfers is
    matched through a broadcast rather than in one task.
    """
    paid = (t.where(F.col("receipt_address").isNotNull() & F.col("pay_address").isNotNull()
                    & (F.col("pay_address") != F.col("receipt_address")))
            .select(F.col("pay_address").alias("pool"), F.col("receipt_address").alias("receiver"), "satoshis"))
    return (hot_key_join(paid, pools.select(F.col(pools.columns[0]).alias("pool")), "pool", "left_semi")
            .groupBy("pool", "receiver")
            .agg(F.count(F.lit(1)).alias("transfers"), F.sum("satoshis").alias("sum_satoshis")))


# Iterative algorithms.

def _keyed(v: DataFrame) -> tuple[DataFrame, int]:
    """Vertices with ``key``, a 64-bit hash of ``id`` that no two share, and the seed of that hash."""
    for seed in count():
        keyed = v.select("id", F.xxhash64("id", F.lit(seed)).alias("key"))
        if keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty():
            return keyed, seed


def pagerank(e: DataFrame, v: DataFrame | None = None, damping: float = 0.85, tol: float = 5e-5) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all vertices.

    Ranks sum to 1 and satisfy ``r(v) = (1-d)/N + d * (sum over edges u->v of
    r(u)/out(u) + sum over dangling u of r(u)/N)``; parallel edges and loops
    each count.

    Teleport and dangling mass reach every vertex alike, so ranks are
    proportional to the solution of ``y(v) = 1 + d * (sum over edges u->v of
    y(u)/out(u))``.  All sources start from one value, chosen so that their
    first changes cancel out, and loops are solved for beforehand.  After that
    a round only sends on changes above ``tol``.  As no ``y`` is below 1, a
    rank's relative error is at most what its payers held back, a few ``tol``.

    Rounds know vertices by a 64-bit key, and shuffle one number per link that
    carries a change.  The links stay where their source is; those of a source
    with a large share of them stay spread.  Each round's changes are written
    to the shared folder and added up at the end.  Returns ``(id, rank)``.
    """
    spark = e.sparkSession
    ensure_checkpoint_dir(spark)
    path = shared_dir(spark, "pagerank")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    vertices, seed = _keyed(kept(graph_vertices(e) if v is None else v.select("id").distinct(), "vertices"))
    n = vertices.count()
    if n == 0:
        return vertices.select("id", F.lit(None).cast("double").alias("rank"))
    # Parallel edges collapse into one weighted link.
    pairs = kept(e.select(*(F.xxhash64(end, F.lit(seed)).alias(end) for end in ("src", "dst")))
                 .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")), "pairs")
    loop = F.col("src") == F.col("dst")
    sources = kept(pairs.groupBy("src").agg(F.sum("n").alias("out"), F.count(F.lit(1)).alias("links"),
                                            F.sum(F.when(loop, F.col("n")).otherwise(0)).alias("own")), "sources")
    # What a source passes on already holds what its loop returns to it.
    links = Outgoing(hot_key_join(pairs.where(~loop), sources, "src", hot=hot_by_count(sources, "src", "links")).select(
        "src", "dst", (damping * F.col("n") / (F.col("out") - damping * F.col("own"))).alias("weight")))
    inflow = kept(links.all().groupBy(F.col("dst").alias("src")).agg(F.sum("weight").alias("inflow")), "inflow")
    first = sources.select("src").join(inflow, "src", "left").select("src", F.coalesce("inflow", F.lit(0.0)).alias("inflow"))
    payers, received = first.agg(F.count(F.lit(1)), F.sum("inflow")).first()
    start = payers / (payers - received) if payers else 1.0
    changes = first.select("src", (1 - start + start * F.col("inflow")).alias("change"))
    sums = inflow.select("src", (start * F.col("inflow")).alias("change"))
    for round_no in count(1):
        large = changes.where(F.abs("change") > tol)
        if large.isEmpty():
            break
        changes = kept(links.follow(large).groupBy(F.col("dst").alias("src"))
                       .agg(F.sum(F.col("weight") * F.col("change")).alias("change")), f"round-{round_no}")
        sums = sums.unionByName(changes)
    links.close()
    loops = sources.where("own > 0").select("src", (F.col("out") / (F.col("out") - damping * F.col("own"))).alias("loop"))
    values = kept(sums.groupBy("src").agg(F.sum("change").alias("sum")).join(loops, "src", "full").select(
        F.col("src").alias("key"),
        ((1 + F.coalesce("sum", F.lit(0.0))) * F.coalesce("loop", F.lit(1.0))).alias("value")), "values")
    total = n + values.agg(F.coalesce(F.sum(F.col("value") - 1), F.lit(0.0))).first()[0]
    return vertices.join(values, "key", "left").select("id", (F.coalesce("value", F.lit(1.0)) / total).alias("rank"))


def _undirected_pairs(e: DataFrame) -> DataFrame:
    """Each undirected non-loop edge once, as (hi, lo) with hi > lo."""
    return (e.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
            .distinct())


def _min_lower(pairs: DataFrame) -> DataFrame:
    """For each node, the smallest and the number of its lower neighbours: ``(hi, m, lower)``."""
    return pairs.groupBy("hi").agg(F.min("lo").alias("m"), F.count(F.lit(1)).alias("lower"))


def _large_star(pairs: DataFrame) -> DataFrame:
    # Each node u links its larger neighbours to m(u) = min(u, lower neighbours).
    # A hub is the low end of many pairs; it is joined through a broadcast.
    m = _min_lower(pairs).select(F.col("hi").alias("lo"), "m")
    return (hot_key_join(pairs, m, "lo", "left")
            .select("hi", F.coalesce(F.col("m"), F.col("lo")).alias("lo")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    # Each node u links itself and its smaller neighbours to the smallest of them.
    m = _min_lower(pairs)
    linked = hot_key_join(pairs, m, "hi", hot=hot_by_count(m, "hi", "lower"))
    neighbours = linked.where(F.col("lo") != F.col("m")).select(
        F.col("lo").alias("hi"), F.col("m").alias("lo"))
    itself = m.select("hi", F.col("m").alias("lo"))
    return neighbours.unionByName(itself).distinct()


def _numbered(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``pairs`` between numbers instead of ids, and the table ``(id, number)``."""
    names = (pairs.select(F.explode(F.array("hi", "lo")).alias("id")).distinct()
             .withColumn("number", F.monotonically_increasing_id()).checkpoint(eager=True))
    for end in ("lo", "hi"):
        pairs = (hot_key_join(pairs, names.select(F.col("id").alias(end), F.col("number").alias(f"{end}_number")), end)
                 .drop(end))
    return pairs.select(F.greatest("hi_number", "lo_number").alias("hi"),
                        F.least("hi_number", "lo_number").alias("lo")).checkpoint(eager=True), names


def connected_components(e: DataFrame, v: DataFrame | None = None) -> DataFrame:
    """Connected components of the undirected graph: ``(id, component, size)``.

    ``component`` is the smallest id of the component in binary text order.
    ``v`` has every vertex once, those without edges too.
    Uses the alternating large-star / small-star algorithm (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014), which needs
    O(log^2 n) rounds of joins and aggregates; it stops when the edge set is
    a forest of stars centred on each component's minimum.  The rounds work on
    numbers, a quarter of the size of address texts.
    """
    spark = e.sparkSession
    ensure_checkpoint_dir(spark)
    if v is None:
        v = graph_vertices(e)
    pairs, names = _numbered(_undirected_pairs(e).checkpoint(eager=True))
    while True:
        pairs = _small_star(_large_star(pairs)).checkpoint(eager=True)
        ends = pairs.select(F.inline(F.array(
            F.struct(F.col("hi").alias("node"), F.lit(True).alias("is_hi")),
            F.struct(F.col("lo").alias("node"), F.lit(False).alias("is_hi")))))
        roles = ends.groupBy("node").agg(F.count_if("is_hi").alias("h"),
                                         F.count_if(~F.col("is_hi")).alias("l"))
        not_star = roles.where((F.col("h") > 1) | ((F.col("h") >= 1) & (F.col("l") >= 1)))
        if not not_star.limit(1).collect():
            break
    member = names.join(pairs.withColumnRenamed("hi", "number"), "number", "left").select(
        "id", F.coalesce("lo", "number").alias("number")).checkpoint(eager=True)
    named = member.groupBy("number").agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("size"))
    # A giant component is a hot key of this join; its row is broadcast.
    found = hot_key_join(member, named, "number", hot=hot_by_count(named, "number", "size")).select("id", "component", "size")
    return v.select("id").join(found, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"), F.coalesce("size", F.lit(1)).alias("size"))


def label_communities(e: DataFrame, rounds: int = 10) -> DataFrame:
    """Communities by label propagation on the undirected graph: ``(id, community)``.

    Every vertex starts with its own id.  In each round all vertices take the
    label that most edges to other vertices vote for, counted before the
    round; parallel edges vote each, a vertex gives its own label one vote,
    and ties go to the smallest label.

    Edges are merged into weighted links once.  A round is one join and two
    aggregates that shrink the votes before they are shuffled.
    """
    ensure_checkpoint_dir(e.sparkSession)
    between = e.where(F.col("src") != F.col("dst"))
    links = (between.select("src", "dst").unionByName(between.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("votes")))
    own = graph_vertices(e).select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(1).cast("long").alias("votes"))
    links = links.unionByName(own).checkpoint(eager=True)
    hot = hot_keys(links, "src").checkpoint(eager=True)
    labels = own.select("src", F.col("dst").alias("label"))
    for _ in range(rounds):
        votes = (hot_key_join(links, labels, "src", hot=hot).groupBy("dst", "label")
                 .agg(F.sum("votes").alias("votes")))
        labels = (votes.groupBy(F.col("dst").alias("src"))
                  .agg(F.min(F.struct(-F.col("votes"), F.col("label"))).alias("best"))
                  .select("src", F.col("best.label").alias("label")).checkpoint(eager=True))
    return labels.select(F.col("src").alias("id"), F.col("label").alias("community"))


def hop_distance(e: DataFrame, sources: DataFrame) -> DataFrame:
    """Fewest forward edges from any source to each reachable vertex: ``(id, hops)``.

    Breadth-first search as a loop of joins: the frontier joins the
    deduplicated edge list, vertices already reached are removed with an
    anti join, and the search stops when the frontier is empty.  The links are
    dealt out by source once and hold fingerprints; the ids return at the end.
    """
    spark = e.sparkSession
    ensure_checkpoint_dir(spark)
    links = Outgoing(e.where(F.col("src") != F.col("dst"))
                     .select(fingerprint("src").alias("src"), fingerprint("dst").alias("dst")).distinct())
    starts = sources.select(F.col(sources.columns[0]).alias("id")).distinct()
    frontier = starts.select(fingerprint("id").alias("key")).checkpoint(eager=True)
    reached = frontier.select("key", F.lit(0).alias("hops"))
    for hop in count(1):
        step = (links.follow(frontier.select(F.col("key").alias("src")))
                .select(F.col("dst").alias("key")).distinct()
                .join(reached.select("key"), "key", "left_anti")
                .checkpoint(eager=True))
        if step.isEmpty():
            break
        # Every hop is written once; ``reached`` reads them all.
        reached = reached.unionByName(step.select("key", F.lit(hop).alias("hops")))
        frontier = step
    links.close()
    ids = e.select(F.col("dst").alias("id")).unionByName(starts).distinct()
    return ids.withColumn("key", fingerprint("id")).join(reached, "key").select("id", "hops")


def casino_hop_distance(e: DataFrame, prefixes: tuple[str, ...] = CASINO_PREFIXES) -> DataFrame:
    """Hops downstream of the nearest casino address: ``(id, hops)``; casinos have 0."""
    sources = graph_vertices(e).where(has_prefix("id", prefixes))
    return hop_distance(e, sources)
