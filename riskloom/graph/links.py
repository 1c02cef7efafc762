"""Entity graph links and account fraud status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from riskloom.functions.numeric import flag
from riskloom.operators.ordering import DistributedOrdering
from riskloom.runtime import materialize

ACCOUNT = "account"
DEVICE = "device"
COUNTERPARTY = "counterparty"
NODE_KEYS = ("node_type", "node_id")
# Node join key. A sort-merge join is only fast on its first sort column, and `node_type` has low cardinality.
NODE_KEYS_ID_FIRST = ("node_id", "node_type")
LINK_INPUTS = ("account_id", "device_id", "counterparty_account_id", "label_fraud")


def explode_payment_entities(payments: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each payment into one row per device or counterparty node, dropping null account and node ids."""
    stack_expr = (
        f"stack(2, '{DEVICE}', device_id, '{COUNTERPARTY}', counterparty_account_id)"
    )
    entities = payments.selectExpr(
        "account_id", *extra_columns, f"{stack_expr} AS (node_type, node_id)"
    )
    return entities.dropna(subset=["account_id", "node_id"])


def build_entity_links(payments: DataFrame) -> DataFrame:
    """Return the distinct links from accounts to device and counterparty nodes.

    Payments with a null in any of `LINK_INPUTS` are dropped. Counterparty 7 and account 7 are different
    nodes, so the graph is bipartite: accounts on one side, entities on the other.
    """
    return explode_payment_entities(
        payments.dropna(subset=list(LINK_INPUTS))
    ).distinct()


def get_account_device_pairs(payments: DataFrame) -> DataFrame:
    """Return the distinct (`account_id`, `device_id`) pairs, regardless of payment labels."""
    return payments.select("account_id", "device_id").dropna().distinct()


def get_account_fraud_status(payments: DataFrame) -> DataFrame:
    """Return each paying account, with `is_fraud` set to 1 if any of its payments is confirmed fraud."""
    account_payments = payments.filter("account_id IS NOT NULL")
    return account_payments.groupBy("account_id").agg(
        F.max(flag("label_fraud = 1")).alias("is_fraud")
    )


def accounts_to_nodes(accounts: DataFrame) -> DataFrame:
    """Re-key rows from `account_id` to (`node_type`, `node_id`)."""
    return accounts.withColumnRenamed("account_id", "node_id").withColumn(
        "node_type", lit(ACCOUNT)
    )


def build_typed_edges(payments: DataFrame, logins: DataFrame) -> DataFrame:
    """Build directed edges from accounts for each `edge_type`, weighted by source row count."""
    payment_edges = payments.selectExpr(
        "account_id",
        f"""stack(2,
            'account_to_device', '{DEVICE}', device_id,
            'transaction_to_counterparty', '{ACCOUNT}', counterparty_account_id
        ) AS (edge_type, dst_entity_type, dst_entity_id)""",
    )
    login_edges = logins.selectExpr(
        "account_id",
        "'login_to_device' AS edge_type",
        f"'{DEVICE}' AS dst_entity_type",
        "device_id AS dst_entity_id",
    )
    return (
        payment_edges.unionByName(login_edges)
        .dropna()
        .groupBy("account_id", "dst_entity_type", "dst_entity_id", "edge_type")
        .agg(count("*").alias("weight"))
        .selectExpr(
            f"'{ACCOUNT}' AS src_entity_type",
            "account_id AS src_entity_id",
            "dst_entity_type",
            "dst_entity_id",
            "edge_type",
            "weight",
        )
    )


def index_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Index the output of `build_typed_edges` as nodes with an integer `node` id and `src`, `dst`, `weight` edges."""
    endpoints = "stack(2, src_entity_type, src_entity_id, dst_entity_type, dst_entity_id) AS (node_type, node_id)"
    nodes = materialize(
        DistributedOrdering(
            edges.selectExpr(endpoints).distinct(), [], NODE_KEYS
        ).numbered("node")
    )
    for endpoint in ("src", "dst"):
        join_keys = [f"{endpoint}_entity_type", f"{endpoint}_entity_id"]
        edges = edges.join(nodes.toDF(*join_keys, endpoint), join_keys)
    return nodes, edges.select("src", "dst", "weight")
