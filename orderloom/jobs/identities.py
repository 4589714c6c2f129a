"""Identity resolution: determine which orders belong to the same customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import normalise_email
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup_join
from orderloom.rules import CUSTOMER_KEY, ORDER_KEY
from orderloom.sources.workspace import materialize


def unify_customers(orders: DataFrame) -> DataFrame:
    """Group orders that are transitively linked by a shared phone number or email address.

    Each order gets its group's smallest order key as ``group_id``, plus the group's order and phone
    counts. To avoid pairing orders, each email links its phone numbers to the smallest of them, and
    connected components runs only on that much smaller graph of phone numbers.
    """
    contact_keys = ["phone", "email"]
    order_contacts = orders.select(
        ORDER_KEY, CUSTOMER_KEY, normalise_email(F.col("email"))
    )
    order_contacts = order_contacts.toDF(ORDER_KEY, *contact_keys)
    contacts = (
        order_contacts.dropna(how="all", subset=contact_keys)
        .groupBy(*contact_keys)
        .agg(F.min(ORDER_KEY).alias("first_order"), F.count("*").alias("n_orders"))
    )
    anchors = (
        order_contacts.dropna(subset=contact_keys)
        .groupBy("email")
        .agg(F.min("phone").alias("anchor"))
    )
    contacts = materialize(lookup_join(contacts, anchors, ["email"]), "contacts")
    components = connected_components(contacts.select("phone", "anchor"))

    # An email that never appears with a phone number forms its own group.
    group_keys = {
        "by_phone": F.coalesce("component", "node"),
        "by_email": F.when(F.col("node").isNull(), F.col("email")),
    }
    nodes = contacts.withColumn("node", F.coalesce("phone", "anchor"))
    members = lookup_join(nodes, components, ["node"]).withColumns(group_keys)
    groups = members.groupBy(*group_keys).agg(
        F.min("first_order").alias("group_id"),
        F.sum("n_orders").alias("group_orders"),
        F.count_distinct("phone").alias("group_phones"),
    )
    # An order with no phone number or email also forms its own group.
    return lookup_join(
        order_contacts, lookup_join(members, groups, [*group_keys]), contact_keys
    ).select(
        ORDER_KEY,
        F.coalesce("group_id", ORDER_KEY).alias("group_id"),
        F.coalesce("group_orders", F.lit(1)).alias("group_orders"),
        F.coalesce("group_phones", F.lit(0)).alias("group_phones"),
    )
