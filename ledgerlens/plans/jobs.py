"""End-to-end batch jobs that write their tables and return their main result.

Each job reads the export once: its per-address or per-day aggregate is
written to the output folder first, and every report is computed from
that written table instead of re-reading the export.  The output folder
defaults to a new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import PUBLISHED_RULES, RuleSet, shared_dir
from ledgerlens.functions.parsing import parse_date
from ledgerlens.operators import classify, daily
from ledgerlens.operators import graph as g
from ledgerlens.plans.files import run_ingest
from ledgerlens.sources.ledger import RAW_DAY, canonical_transfers, read_ledger, read_table


def run_address_labels(spark: SparkSession, raw: DataFrame, out_dir: str,
                       rules: RuleSet = PUBLISHED_RULES) -> dict[str, DataFrame]:
    """``label_transfers`` for raw export rows."""
    return label_transfers(spark, canonical_transfers(raw), out_dir, rules)


def label_transfers(spark: SparkSession, t: DataFrame, out_dir: str,
                    rules: RuleSet = PUBLISHED_RULES) -> dict[str, DataFrame]:
    """Label every address and report activity statistics.

    Writes under ``out_dir``:

    * ``address_activity`` - per address (the missing one included): rule
      counters, payments, receipts and paid amounts, from one aggregation;
    * ``labels`` - ``(address, class)`` for every non-missing address;
    * ``class_counts`` - addresses per class, all classes present;
    * ``activity_stats`` - mean rows per payer and per receiver, mean amount
      and the exact distinct address count (the missing address counted).

    Returns the written tables as DataFrames keyed by those names.
    """
    features = classify.address_features(t, rules, keep_blank=True, activity=True)
    features.write.mode("errorifexists").parquet(f"{out_dir}/address_activity")
    activity = spark.read.parquet(f"{out_dir}/address_activity")

    labels = activity.where(F.col("address").isNotNull()).select(
        "address", classify.class_expression(rules).alias("class"))
    labels.write.mode("errorifexists").parquet(f"{out_dir}/labels")
    written = spark.read.parquet(f"{out_dir}/labels")

    classes = tuple(dict.fromkeys(r.cls for r in rules.rules))
    classify.class_counts(written, classes).write.mode("errorifexists").parquet(
        f"{out_dir}/class_counts")

    stats = activity.agg(
        (F.sum("payments") / F.count_if(F.col("payments") > 0)).alias("avg_payer_count"),
        (F.sum("receipts") / F.count_if(F.col("receipts") > 0)).alias("avg_receiver_count"),
        (F.sum("paid_sum").cast("double") / F.sum("paid_amounts")).alias("avg_amount"),
        F.count(F.lit(1)).alias("address_count"))
    stats.write.mode("errorifexists").parquet(f"{out_dir}/activity_stats")
    return {name: spark.read.parquet(f"{out_dir}/{name}")
            for name in ("address_activity", "labels", "class_counts", "activity_stats")}


def address_labels_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label every address of the export by the published rules; returns the label table."""
    target = out_dir or shared_dir(spark, "address-labels")
    return run_address_labels(spark, read_ledger(spark, tables_dir), target)["labels"]


def run_daily_volume(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """The daily volume report, with rows whose day does not parse quarantined.

    Writes ``report`` (date, count, max_satoshis, Sum_BTC, ordered by date)
    and ``quarantine`` (the raw rows whose day does not parse) under
    ``out_dir``; returns both.
    """
    rows = raw.where(~F.col(RAW_DAY).eqNullSafe("DTime"))
    rows.where(parse_date(RAW_DAY).isNull()).write.mode("errorifexists").parquet(
        f"{out_dir}/quarantine")
    report = daily.daily_report(canonical_transfers(raw))
    report.coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/report")
    return {"report": spark.read.parquet(f"{out_dir}/report"),
            "quarantine": spark.read.parquet(f"{out_dir}/quarantine")}


def daily_volume_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows and BTC volume per day, 31 July 2018 left out: ``(date, count, Sum_BTC)``."""
    target = out_dir or shared_dir(spark, "daily-volume")
    report = run_daily_volume(spark, read_ledger(spark, tables_dir), target)["report"]
    return report.select("date", "count", "Sum_BTC").orderBy("date")


def run_payment_graph(spark: SparkSession, raw: DataFrame, out_dir: str,
                      top: int = 20) -> dict[str, DataFrame]:
    """``graph_transfers`` for raw export rows."""
    return graph_transfers(spark, canonical_transfers(raw), out_dir, top)


def graph_transfers(spark: SparkSession, t: DataFrame, out_dir: str, top: int = 20) -> dict[str, DataFrame]:
    """Build the payment graph, write it, and write its reports.

    Writes ``edges``, ``degrees`` and ``vertices``; ``vertex_count``; ``top_in_degree``,
    ``top_out_degree`` and ``top_edges``; ``large_edges`` and
    ``large_vertices`` (the subgraph of edges of at least 1 BTC without
    isolated vertices); and ``degree_profile`` (addresses that both pay and
    receive).  All edges are aggregated once, into ``degrees``; the reports on
    vertices read that table.
    """
    g.graph_edges(t).write.mode("errorifexists").parquet(f"{out_dir}/edges")
    e = spark.read.parquet(f"{out_dir}/edges")
    g.degrees(e).write.mode("errorifexists").parquet(f"{out_dir}/degrees")
    d = spark.read.parquet(f"{out_dir}/degrees")
    d.select("id").write.mode("errorifexists").parquet(f"{out_dir}/vertices")
    v = spark.read.parquet(f"{out_dir}/vertices")
    outputs = {
        "vertex_count": g.vertex_count(v),
        "top_in_degree": g.top_degree(d, "inDegree", top),
        "top_out_degree": g.top_degree(d, "outDegree", top),
        "top_edges": g.top_edges(e, top),
        "large_edges": g.filter_edges(e),
        "degree_profile": g.paying_and_receiving(d),
    }
    for name, df in outputs.items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    large = spark.read.parquet(f"{out_dir}/large_edges")
    g.drop_isolated_vertices(v, large).write.mode("errorifexists").parquet(
        f"{out_dir}/large_vertices")
    names = ("edges", "degrees", "vertices", "large_vertices", *outputs)
    return {name: spark.read.parquet(f"{out_dir}/{name}") for name in names}


def payment_graph_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the payment graph and its reports; returns the degree profile."""
    target = out_dir or shared_dir(spark, "payment-graph")
    return run_payment_graph(spark, read_ledger(spark, tables_dir), target)["degree_profile"]


def run_export_analysis(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """All published analyses of a set of export files, from one parse of their lines.

    Malformed lines are quarantined.  Lines whose day is no date are left out
    of the daily report only; labels and graph ignore days.  Writes the parsed
    lines, the label tables (``labels``), the daily ``report`` and the graph's
    tables (``graph``) under ``out_dir``.
    """
    parsed = run_ingest(spark, lines, out_dir)
    labels = label_transfers(spark, parsed["counted"], f"{out_dir}/labels")
    daily.daily_report(parsed["transfers"]).coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/report")
    graph = graph_transfers(spark, parsed["counted"], f"{out_dir}/graph")
    return {"quarantine": parsed["quarantine"], "labels": labels["labels"],
            "report": spark.read.parquet(f"{out_dir}/report"), "vertices": graph["vertices"], "edges": graph["edges"]}


def export_files_analysis_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labels, daily report and payment graph of a set of export files; returns the label table."""
    target = out_dir or shared_dir(spark, "export-analysis")
    return run_export_analysis(spark, read_table(spark, tables_dir, "export_lines"), target)["labels"]


def class_changes_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many addresses changed class, appeared or vanished between the ledger and later export files.

    Writes both label tables; returns ``(old_class, new_class, addresses)``.
    """
    target = out_dir or shared_dir(spark, "class-changes")
    old = label_transfers(spark, canonical_transfers(read_ledger(spark, tables_dir)), f"{target}/old")["labels"]
    later = run_ingest(spark, read_table(spark, tables_dir, "export_lines"), f"{target}/new")
    new = label_transfers(spark, later["counted"], f"{target}/new/labels")["labels"]
    return classify.class_changes(old, new)
