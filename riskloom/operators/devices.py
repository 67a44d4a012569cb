"""Graph analysis of customers linked by shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import all_not_null
from riskloom.functions.numeric import mean
from riskloom.operators.components import connected_components
from riskloom.operators.frames import as_lookup
from riskloom.sources.scratch import materialize

# Devices with more customers than this are treated as public terminals and excluded.
MAX_DEVICE_CUSTOMERS = 20
PROPAGATION_ITERATIONS = 10
# Truncate lineage after this many iterations to keep query plans small and recovery fast.
CHECKPOINT_INTERVAL = 5


def find_shared_devices(
    transactions: DataFrame, max_customers: int = MAX_DEVICE_CUSTOMERS
) -> DataFrame:
    """Return each non-public device used by multiple customers, with its ``customers`` array.

    Devices are filtered by count before ``collect_list``, so no array exceeds ``max_customers``.
    """
    device_customers = (
        transactions.filter(all_not_null("customer_id") & (F.col("device_info") != ""))
        .select("device_info", "customer_id")
        .distinct()
    )
    shared_devices = (
        device_customers.groupBy("device_info")
        .count()
        .filter(F.col("count").between(2, max_customers))
    )
    return (
        device_customers.join(
            as_lookup(shared_devices.select("device_info")), "device_info"
        )
        .groupBy("device_info")
        .agg(F.collect_list("customer_id").alias("customers"))
    )


def find_device_groups(
    transactions: DataFrame, max_customers: int = MAX_DEVICE_CUSTOMERS
) -> DataFrame:
    """Assign each linked customer to a connected component of the shared-device graph."""
    # A star graph per device yields the same components as an edge between every customer pair.
    star_edges = find_shared_devices(transactions, max_customers).select(
        F.array_min("customers").alias("a"), F.explode("customers").alias("b")
    )
    components = connected_components(star_edges.filter(F.col("a") != F.col("b")))
    members = components.withColumnRenamed("node", "customer_id")
    victims = transactions.filter(F.col("fraud_flag") == 1).select(
        "customer_id", "fraud_flag"
    )
    group_stats = (
        members.join(victims.distinct(), "customer_id", "left")
        .groupBy("component")
        .agg(
            F.min("customer_id").alias("group_id"),
            F.count("*").alias("group_size"),
            F.count("fraud_flag").alias("group_victims"),
        )
    )
    return members.join(as_lookup(group_stats), "component").drop("component")


def propagate_risk(
    transactions: DataFrame,
    steps: int = PROPAGATION_ITERATIONS,
    max_customers: int = MAX_DEVICE_CUSTOMERS,
) -> DataFrame:
    """Compute each customer's own fraud rate and a ``risk`` score propagated over shared devices.

    Each iteration sets a linked customer's risk to the average of their own rate and their
    neighbours' mean risk. Customers with no neighbours are excluded from the iterations.
    """
    own_rates = materialize(
        transactions.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(F.coalesce(mean("fraud_flag"), F.lit(0.0)).alias("own_rate"))
    )
    # An explicit edge list is needed to deduplicate neighbours that share multiple devices.
    # Each device-customer pair adds fewer than max_customers edges.
    edges = materialize(
        find_shared_devices(transactions, max_customers)
        .select("customers", F.explode("customers").alias("customer_id"))
        .select("customer_id", F.explode("customers").alias("neighbour"))
        .filter(F.col("customer_id") != F.col("neighbour"))
        .distinct()
        .join(own_rates, "customer_id")
    )
    neighbour_count = F.count("*").alias("neighbour_count")
    updated_risk = ((F.col("own_rate") + F.avg("risk")) / 2).alias("risk")
    nodes = edges.groupBy("customer_id", "own_rate").agg(neighbour_count)
    nodes = nodes.withColumn("risk", F.col("own_rate"))
    for step in range(steps):
        if step and step % CHECKPOINT_INTERVAL == 0:
            nodes = materialize(nodes)
        neighbour_risks = nodes.select(F.col("customer_id").alias("neighbour"), "risk")
        messages = edges.join(as_lookup(neighbour_risks), "neighbour")
        nodes = messages.groupBy("customer_id", "own_rate").agg(
            neighbour_count, updated_risk
        )
    return own_rates.join(nodes.drop("own_rate"), "customer_id", "left").select(
        "customer_id",
        "own_rate",
        F.coalesce("neighbour_count", F.lit(0)).alias("neighbour_count"),
        F.coalesce("risk", "own_rate").alias("risk"),
    )
