"""Payment graph queries: edges, vertices, degrees, subgraphs and graph algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import addresses, circles, similarity
from ledgerlens.operators import graph as g
from ledgerlens.sources.ledger import CANONICAL_SQL, read_transfers


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.graph_edges(read_transfers(spark, tables_dir))


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One weighted edge per transfer between two known addresses."""
    return _edges(spark, tables_dir)


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every endpoint of an edge, once."""
    return g.graph_vertices(_edges(spark, tables_dir))


def endpoint_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct payers followed by distinct receivers, not merged."""
    return addresses.endpoint_ids(_edges(spark, tables_dir))


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming edges per address."""
    return g.in_degrees(_edges(spark, tables_dir))


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outgoing edges per address."""
    return g.out_degrees(_edges(spark, tables_dir))


def vertex_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct addresses in the graph."""
    return g.vertex_count(g.graph_vertices(_edges(spark, tables_dir)))


def top_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 addresses receiving the most edges."""
    return g.top_in_degree(_edges(spark, tables_dir), 20)


def top_out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 addresses making the most edges."""
    return g.top_out_degree(_edges(spark, tables_dir), 20)


def top_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 heaviest single edges."""
    return g.top_edges(_edges(spark, tables_dir), 20)


def filter_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges worth at least 1 BTC."""
    return g.filter_edges(_edges(spark, tables_dir))


def drop_isolated_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graph vertices that touch an edge of at least 1 BTC."""
    e = _edges(spark, tables_dir)
    return g.drop_isolated_vertices(g.graph_vertices(e), g.filter_edges(e))


def large_value_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices of the 1 BTC subgraph.

    Every vertex touching a 1 BTC edge is an endpoint of that edge, so the
    subgraph's vertex set is the distinct endpoints of its edges; no semi
    join with the full vertex table is needed.
    """
    return g.graph_vertices(g.filter_edges(_edges(spark, tables_dir)))


def degree_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that both pay and receive, with in- and out-degree."""
    return g.degree_profile(_edges(spark, tables_dir))


def collapsed_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers and total satoshis per ordered address pair."""
    return g.collapsed_edges(_edges(spark, tables_dir))


def reciprocal_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of addresses that paid each other in both directions."""
    return g.reciprocal_pairs(_edges(spark, tables_dir))


def address_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every address of the payment graph."""
    return g.pagerank(_edges(spark, tables_dir))


def payment_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the 1 BTC subgraph."""
    large = g.filter_edges(_edges(spark, tables_dir))
    return g.connected_components(large, g.graph_vertices(large))


def payment_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of addresses that deal mostly with each other, among edges of at least 1 BTC."""
    return g.label_communities(g.filter_edges(_edges(spark, tables_dir)))


def casino_hop_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment hops from the nearest casino address."""
    return g.casino_hop_distance(_edges(spark, tables_dir))


def circular_flow_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of addresses among which payments of at least 1 BTC can travel in a circle."""
    return circles.circular_groups(g.filter_edges(_edges(spark, tables_dir)))


def similar_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of addresses that pay largely the same receivers."""
    return similarity.similar_payers(_edges(spark, tables_dir).where("src <> 'NaN' and dst <> 'NaN'"))


EDGES_SQL = f"""{CANONICAL_SQL},
edges AS (
  SELECT pay_address AS src, receipt_address AS dst, satoshis AS relationship FROM canonical
  WHERE pay_address IS NOT NULL AND pay_address <> 'null'
    AND receipt_address IS NOT NULL AND receipt_address <> 'null')"""

GRAPH_EDGES_SQL = f"""WITH {EDGES_SQL} SELECT src, dst, relationship FROM edges"""

GRAPH_VERTICES_SQL = f"""WITH {EDGES_SQL}
SELECT src AS id FROM edges UNION SELECT dst FROM edges"""

ENDPOINT_IDS_SQL = f"""WITH {EDGES_SQL}
SELECT DISTINCT src AS id FROM edges UNION ALL SELECT DISTINCT dst FROM edges"""

IN_DEGREES_SQL = f"""WITH {EDGES_SQL}
SELECT dst AS id, CAST(count(*) AS BIGINT) AS inDegree FROM edges GROUP BY dst"""

OUT_DEGREES_SQL = f"""WITH {EDGES_SQL}
SELECT src AS id, CAST(count(*) AS BIGINT) AS outDegree FROM edges GROUP BY src"""

VERTEX_COUNT_SQL = f"""WITH {EDGES_SQL}
SELECT CAST(count(*) AS BIGINT) AS count FROM (SELECT src FROM edges UNION SELECT dst FROM edges)"""

TOP_IN_DEGREE_SQL = f"""WITH {EDGES_SQL}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, dst) AS INTEGER) AS rank,
       dst AS id, CAST(count(*) AS BIGINT) AS inDegree
FROM edges GROUP BY dst ORDER BY rank LIMIT 20"""

TOP_OUT_DEGREE_SQL = f"""WITH {EDGES_SQL}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, src) AS INTEGER) AS rank,
       src AS id, CAST(count(*) AS BIGINT) AS outDegree
FROM edges GROUP BY src ORDER BY rank LIMIT 20"""

TOP_EDGES_SQL = f"""WITH {EDGES_SQL}
SELECT CAST(row_number() OVER (ORDER BY relationship DESC NULLS LAST, src, dst) AS INTEGER) AS rank,
       src, dst, relationship
FROM edges ORDER BY rank LIMIT 20"""

FILTER_EDGES_SQL = f"""WITH {EDGES_SQL}
SELECT src, dst, relationship FROM edges WHERE relationship >= 100000000"""

LARGE_VALUE_VERTICES_SQL = f"""WITH {EDGES_SQL},
large AS (SELECT * FROM edges WHERE relationship >= 100000000)
SELECT src AS id FROM large UNION SELECT dst FROM large"""

DROP_ISOLATED_VERTICES_SQL = LARGE_VALUE_VERTICES_SQL

DEGREE_PROFILE_SQL = f"""WITH {EDGES_SQL},
ind AS (SELECT dst AS id, count(*) AS n FROM edges GROUP BY dst),
outd AS (SELECT src AS id, count(*) AS n FROM edges GROUP BY src)
SELECT ind.id, CAST(ind.n AS BIGINT) AS inDegree, CAST(outd.n AS BIGINT) AS outDegree
FROM ind JOIN outd ON ind.id = outd.id"""

COLLAPSED_EDGES_SQL = f"""WITH {EDGES_SQL}
SELECT src, dst, CAST(count(*) AS BIGINT) AS transfers,
       CAST(sum(relationship) AS BIGINT) AS total_satoshis
FROM edges GROUP BY src, dst"""

RECIPROCAL_PAIRS_SQL = f"""WITH {EDGES_SQL},
pairs AS (SELECT src, dst, count(*) AS n FROM edges WHERE src <> dst GROUP BY src, dst)
SELECT f.src AS a, f.dst AS b, CAST(f.n AS BIGINT) AS a_to_b, CAST(r.n AS BIGINT) AS b_to_a
FROM pairs f JOIN pairs r ON f.src = r.dst AND f.dst = r.src
WHERE f.src < f.dst"""

SIMILAR_PAYERS_SQL = f"""WITH {EDGES_SQL},
links AS (SELECT DISTINCT src, dst FROM edges WHERE src <> 'NaN' AND dst <> 'NaN'),
sizes AS (SELECT src, count(*) AS n FROM links GROUP BY src HAVING count(*) >= 3),
pairs AS (SELECT x.src AS a, y.src AS b, count(*) AS shared FROM links x JOIN links y ON x.dst = y.dst AND x.src < y.src
          GROUP BY 1, 2)
SELECT a, b, CAST(shared AS BIGINT) AS shared, shared / (p.n + q.n - shared) AS similarity
FROM pairs JOIN sizes p ON p.src = a JOIN sizes q ON q.src = b WHERE 2 * shared >= p.n + q.n - shared"""
