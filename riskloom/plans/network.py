"""Graph analytics jobs for the network of accounts, devices and counterparties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
)

from riskloom.decisions.cases import SUBSTANTIATED, alert_priority, case_states
from riskloom.decisions.fusion import HIGH
from riskloom.functions.numeric import count_where, ratio_or_zero
from riskloom.graph import neighbours
from riskloom.graph.communities import TOLERANCE, cohesion, detect_communities
from riskloom.graph.components import group_linked_accounts
from riskloom.graph.features import (
    find_account_components,
    compute_graph_features,
    with_graph_features,
)
from riskloom.graph.flows import find_pass_through_transfers, extract_transfers
from riskloom.graph.links import (
    ACCOUNT,
    NODE_KEYS,
    get_account_fraud_status,
    accounts_to_nodes,
    get_account_device_pairs,
    build_entity_links,
    explode_payment_entities,
    index_graph,
    build_typed_edges,
)
from riskloom.graph.pagerank import compute_converged_pagerank
from riskloom.operators.joins import lookup
from riskloom.operators.sampling import uniform_sample
from riskloom.runtime import materialize, materialize_measured, resolve_output_folder
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.files import write_csv, write_parquet
from riskloom.sources.tables import Tables


def account_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's degree, PageRank, and neighbour and community fraud ratios."""
    payments = Tables(spark, data_dir).raw("payments")
    return with_graph_features(
        get_account_fraud_status(payments).select("account_id"),
        compute_graph_features(payments),
    )


def entity_pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for every account, device and counterparty, each accurate to within 0.05%."""
    return compute_converged_pagerank(
        materialize(build_entity_links(Tables(spark, data_dir).raw("payments")))
    )


def entity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every node to its connected component, with that component's size and fraud ratio."""
    payments = Tables(spark, data_dir).raw("payments")
    links = materialize(build_entity_links(payments))
    accounts = materialize(
        find_account_components(links, get_account_fraud_status(payments))
    )
    representative_accounts = links.groupBy(*NODE_KEYS).agg(
        F.min("account_id").alias("account_id")
    )
    entities = representative_accounts.join(accounts, "account_id").select(
        *NODE_KEYS, "component_id"
    )
    nodes = entities.unionByName(accounts_to_nodes(accounts), allowMissingColumns=True)
    component_stats = nodes.groupBy("component_id").agg(
        count("*").alias("n_nodes"),
        count("is_fraud").alias("n_accounts"),
        F.sum("is_fraud").alias("n_fraud_accounts"),
        avg("is_fraud").alias("community_fraud_ratio"),
    )
    return lookup(nodes, component_stats, ["component_id"]).select(
        *NODE_KEYS, *component_stats.columns
    )


def shared_entity_fraud_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of linked accounts with confirmed fraud for each device and counterparty."""
    payments = Tables(spark, data_dir).raw("payments")
    return neighbours.compute_entity_fraud_ratio(
        build_entity_links(payments), get_account_fraud_status(payments)
    )


def linked_account_fraud_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each account, compute the fraud ratio among the other accounts that share its devices."""
    payments = Tables(spark, data_dir).raw("payments")
    linked_counts = neighbours.linked_accounts(
        get_account_device_pairs(payments), get_account_fraud_status(payments)
    )
    return linked_counts.withColumn(
        "linked_fraud_ratio", ratio_or_zero("n_linked_fraud", "n_linked")
    )


def approx_linked_account_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many accounts and fraud accounts share a device or counterparty with each account."""
    payments = Tables(spark, data_dir).raw("payments")
    return neighbours.estimate_neighbour_counts(
        explode_payment_entities(payments).distinct(),
        get_account_fraud_status(payments),
    )


def approx_entity_fanout(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct account count for each device and counterparty, per quarter and overall.

    One HyperLogLog sketch is stored per entity and quarter; the overall estimate comes from their union.
    """
    payment_entities = explode_payment_entities(
        Tables(spark, data_dir).raw("payments"), "event_time"
    )
    sketches = payment_entities.groupBy(
        col("node_type").alias("entity_type"),
        col("node_id").alias("entity_id"),
        expr("concat(year(event_time), '-Q', quarter(event_time)) AS time_span"),
    ).agg(hll_sketch_agg("account_id", neighbours.SKETCH_PRECISION).alias("accounts"))
    quarterly_sketches = write_parquet(
        sketches, f"{resolve_output_folder(spark, output_dir)}/fanout_sketches"
    )
    overall_sketches = quarterly_sketches.groupBy("entity_type", "entity_id").agg(
        lit("all").alias("time_span"), hll_union_agg("accounts").alias("accounts")
    )
    estimate = hll_sketch_estimate("accounts").alias("accounts_estimate")
    return quarterly_sketches.unionByName(overall_sketches).select(
        "entity_type", "entity_id", "time_span", estimate
    )


def alert_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the devices of accounts with a high-priority alert, and all accounts using those devices."""
    tables = Tables(spark, data_dir)
    payments = tables.payments("device_id", "label_fraud")
    high_alerts = tables.payment_alerts("model_score").filter(
        alert_priority(col("model_score")) == HIGH
    )
    alert_counts = (
        payments.join(high_alerts.groupBy("transaction_id").count(), "transaction_id")
        .groupBy("account_id")
        .agg(F.sum("count").alias("n_high_alerts"))
    )
    pairs = (
        payments.filter("device_id IS NOT NULL")
        .groupBy("device_id", "account_id")
        .agg(
            count("*").alias("n_payments"),
            count_where("label_fraud = 1").alias("n_fraud_payments"),
            F.max("event_time").alias("last_used"),
        )
    )
    enriched_pairs = materialize(
        lookup(pairs, alert_counts, ["account_id"]).fillna(0, ["n_high_alerts"])
    )
    alerted_devices = (
        enriched_pairs.filter("n_high_alerts > 0")
        .groupBy("device_id")
        .agg(count("*").alias("n_alerted_accounts"))
    )
    return lookup(enriched_pairs, alerted_devices, ["device_id"], "inner")


def device_sharing_rings(
    spark: SparkSession, data_dir: str, *, min_size: int = 3
) -> DataFrame:
    """Find rings of accounts linked by shared devices or browser fingerprints, with fraud and case counts."""
    tables = Tables(spark, data_dir)
    payments = tables.raw("payments")
    logins = tables.raw("login_events").filter("success_flag = 1")
    devices = payments.select("account_id", "device_id").union(
        logins.select("account_id", "device_id")
    )
    # Both link types use the composite key (device_id, fingerprint); only device links have an empty fingerprint.
    device_links = devices.withColumn("fingerprint", lit(""))
    fingerprint_links = logins.filter("browser_fingerprint != ''").selectExpr(
        "account_id", "0L AS device_id", "browser_fingerprint AS fingerprint"
    )
    links = device_links.unionByName(fingerprint_links).dropna().distinct()
    members = group_linked_accounts(
        links, ["device_id", "fingerprint"]
    ).withColumnRenamed("group_id", "ring_id")

    case_counts = (
        tables.raw("investigations")
        .join(members, "account_id")
        .groupBy("ring_id")
        .agg(count_distinct("case_id").alias("ring_cases"))
    )
    rings = (
        members.join(get_account_fraud_status(payments), "account_id", "left")
        .groupBy("ring_id")
        .agg(
            count("*").alias("ring_size"),
            count_where("is_fraud = 1").alias("ring_fraud_accounts"),
        )
        .filter(col("ring_size") >= min_size)
        .join(case_counts, "ring_id", "left")
        .fillna(0, ["ring_cases"])
    )
    return lookup(members, rings, ["ring_id"], "inner").select(
        "account_id", *rings.columns
    )


def network_community_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    resolution: float = 1.0,
    tolerance: float = TOLERANCE,
    min_fraud_lift: float = 2.0,
) -> DataFrame:
    """Detect communities in the weighted graph and flag those with an elevated fraud rate.

    Returns one row per account or device; a counterparty is represented by the payee account. Edge
    weights are log-scaled usage counts, so a single high-volume edge does not dominate. `cohesion` is
    the share of a community's edge weight that is internal. Iteration stops when the modularity gain
    falls below `tolerance`.
    `fraud_lift` is the fraud rate of a community's labelled payments divided by the overall rate. A
    community is `fraud_rich` if its lift is at least `min_fraud_lift` and it has multiple fraud accounts.
    """
    tables = Tables(spark, data_dir)
    nodes, edges = index_graph(materialize(_load_typed_edges(tables)))
    edges = materialize(edges.withColumn("weight", expr("1 + floor(log2(weight))")))
    membership = materialize(detect_communities(edges, resolution, tolerance))
    members = nodes.join(membership, "node")

    label_counts = (
        tables.payments("label_fraud")
        .groupBy("account_id")
        .agg(
            count("label_fraud").alias("labelled"),
            count_where("label_fraud = 1").alias("fraud"),
        )
    )
    communities, overall_metrics = materialize_measured(
        members.join(accounts_to_nodes(label_counts), list(NODE_KEYS), "left")
        .groupBy("community")
        .agg(
            F.min("node").alias("community_id"),
            count("*").alias("n_nodes"),
            count_where(f"node_type = '{ACCOUNT}'").alias("n_accounts"),
            count_where("fraud > 0").alias("n_fraud_accounts"),
            F.sum("fraud").alias("fraud"),
            F.sum("labelled").alias("labelled"),
        )
        .join(cohesion(edges, membership), "community"),
        fraud_rate=expr("try_divide(sum(fraud), sum(labelled))"),
    )
    return (
        members.join(communities, "community")
        .withColumn("fraud_rate", try_divide("fraud", "labelled"))
        .withColumn(
            "fraud_lift", try_divide("fraud_rate", lit(overall_metrics["fraud_rate"]))
        )
        .selectExpr(
            *NODE_KEYS,
            "community_id",
            "n_nodes",
            "n_accounts",
            "n_fraud_accounts",
            "cohesion",
            "fraud_rate",
            "fraud_lift",
            f"n_fraud_accounts > 1 AND fraud_lift >= {min_fraud_lift} AS fraud_rich",
        )
    )


def hops_to_confirmed_fraud(
    spark: SparkSession, data_dir: str, *, max_hops: int = 6
) -> DataFrame:
    """Compute the hop distance over shared devices to the nearest account with a substantiated case."""
    tables = Tables(spark, data_dir)
    payments = tables.raw("payments")
    accounts = get_account_fraud_status(payments).select("account_id")
    confirmed_cases = case_states(tables.raw("investigations")).filter(
        col("review_outcome") == SUBSTANTIATED
    )
    source_accounts = confirmed_cases.select("account_id").dropna().distinct()
    distances = neighbours.compute_hop_distances(
        source_accounts, get_account_device_pairs(payments), max_hops
    )
    return accounts.join(distances, "account_id", "left").select(
        "account_id", "hops", "nearest_source_id"
    )


def mule_pass_through(
    spark: SparkSession, data_dir: str, *, min_percent: int = 80
) -> DataFrame:
    """Find potential money mules: accounts that forward most of a received amount within a day."""
    transfers = materialize(
        extract_transfers(
            Tables(spark, data_dir).payments("amount", "counterparty_account_id")
        )
    )
    pass_throughs = find_pass_through_transfers(transfers, min_percent).withColumn(
        "passed", lit(True)
    )
    return (
        transfers.join(pass_throughs, "transaction_id", "left")
        .groupBy(col("payee").alias("account_id"))
        .agg(
            expr("count(*) AS n_received"),
            expr("count(passed) AS n_passed_on"),
            expr("sum(IF(passed, cents, 0)) / 100 AS amount_passed_on"),
            expr("count(DISTINCT IF(passed, payer, NULL)) AS n_senders"),
        )
        .filter("n_passed_on > 0")
        .withColumn("pass_through_rate", expr("n_passed_on / n_received"))
    )


def _load_typed_edges(tables: Tables) -> DataFrame:
    payments = tables.distinct(
        "payments", "account_id", "device_id", "counterparty_account_id"
    )
    return build_typed_edges(
        payments, tables.distinct("login_events", "account_id", "device_id")
    )


def link_edge_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the typed, weighted edges from accounts to devices and counterparties as CSV."""
    return write_csv(
        _load_typed_edges(Tables(spark, data_dir)),
        f"{resolve_output_folder(spark, output_dir)}/edges",
    )


def link_edge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute edge counts, endpoint counts and maximum degrees, per edge type and overall."""
    tables = Tables(spark, data_dir)
    degrees = (
        build_typed_edges(tables.raw("payments"), tables.raw("login_events"))
        .selectExpr(
            "edge_type",
            "stack(2, true, src_entity_id, false, dst_entity_id) AS (is_source, id)",
        )
        .withColumn("edge_type", explode(array("edge_type", lit("all"))))
        .groupBy("edge_type", "is_source", "id")
        .agg(count("*").alias("degree"))
    )
    return degrees.groupBy("edge_type").agg(
        expr("sum(IF(is_source, degree, 0)) AS n_edges"),
        expr("count_if(is_source) AS n_sources"),
        expr("count_if(NOT is_source) AS n_destinations"),
        expr("max(IF(is_source, degree, 0)) AS max_out_degree"),
        expr("max(IF(is_source, 0, degree)) AS max_in_degree"),
    )


def counterparty_edge_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 5000,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Draw a reproducible uniform sample of account-to-counterparty edges for graph visualisation."""
    edges = (
        Tables(spark, data_dir)
        .raw("payments")
        .select("account_id", "counterparty_account_id")
        .dropna()
        .distinct()
    )
    n_edges = edges.count()
    return uniform_sample(edges, size, n_edges, settings.seed).withColumn(
        "n_edges", lit(n_edges).cast("bigint")
    )
