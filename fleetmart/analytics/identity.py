"""Identity resolution: cluster customer ids that belong to the same person."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from fleetmart.operators.graphs import connected_components
from fleetmart.operators.joins import skew_join
from fleetmart.sources.scratch import stage

# A contact shared by more ids than this is treated as a placeholder, e.g. a front desk number.
MAX_IDS_PER_CONTACT = 10

MIN_PHONE_DIGITS = 7


def identity_clusters(
    customer_dim: DataFrame,
    customer_feed: DataFrame,
    max_ids: int = MAX_IDS_PER_CONTACT,
) -> DataFrame:
    """Cluster ids by shared email or phone, returning each with its cluster's lowest id and size.

    Emails are trimmed and lowercased, and phones are normalized to digits. Each id is linked only
    to the lowest id sharing the contact, which yields the same components as linking all pairs.
    """
    columns = ("customer_id", "email", "phone")
    customers = customer_dim.select(*columns).union(customer_feed.select(*columns))
    customers = customers.filter(isnotnull("customer_id"))
    email = lower(trim("email"))
    digits = regexp_replace("phone", "[^0-9]+", "")
    contacts = array(
        when(col("email").contains("@"), email),
        when(length(digits) >= MIN_PHONE_DIGITS, digits),
    )
    id_contacts = stage(
        customers.select("customer_id", explode(contacts).alias("contact"))
        .dropna()
        .distinct()
    )
    shared = (
        id_contacts.groupBy("contact").count().filter(col("count").between(2, max_ids))
    )
    edges = skew_join(id_contacts, shared, "contact", "left_semi").select(
        col("customer_id").alias("source"),
        F.min("customer_id").over(Window.partitionBy("contact")).alias("target"),
    )
    clusters = connected_components(edges).withColumnRenamed("node", "customer_id")
    return (
        customers.select("customer_id")
        .distinct()
        .join(clusters, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("component", "customer_id").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )
