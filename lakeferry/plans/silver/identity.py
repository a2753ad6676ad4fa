"""Identity resolution: find the CRM ids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    length,
    lower,
    regexp_replace,
    trim,
    when,
)

from lakeferry.operators.components import connected_components
from lakeferry.operators.reuse import materialize
from lakeferry.shop import CUSTOMERS
from lakeferry.sources.tables import read_table

MIN_PHONE_DIGITS = 7


def build_contact_edges(crm: DataFrame) -> DataFrame:
    """Build an edge from each id to the minimum id sharing its email or phone number, avoiding all-pairs edges."""
    email = lower(trim("email"))
    phone = regexp_replace("contact_number", "[^0-9]", "")
    valid_contacts = array(
        when(email.contains("@"), email), when(length(phone) >= MIN_PHONE_DIGITS, phone)
    )
    contacts = materialize(
        crm.select("customer_id", explode(valid_contacts).alias("contact"))
        .dropna()
        .distinct()
    )
    contact_stats = contacts.groupBy("contact").agg(
        F.min("customer_id").alias("a"), count("*").alias("ids")
    )
    return contacts.join(
        materialize(contact_stats.filter("ids > 1")), "contact"
    ).selectExpr("a", "customer_id AS b")


def build_identity_clusters(crm: DataFrame) -> DataFrame:
    """Label each id with the minimum id and size of its connected component in the shared-contact graph."""
    components = connected_components(build_contact_edges(crm)).withColumnRenamed(
        "node", "customer_id"
    )
    clusters = components.groupBy("component").agg(
        F.min("customer_id").alias("least_id"), count("*").alias("ids")
    )
    ids = crm.select("customer_id").dropna().distinct()
    return ids.join(
        components.join(materialize(clusters), "component"), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "coalesce(least_id, customer_id) AS cluster_id",
        "coalesce(ids, 1) AS cluster_size",
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster CRM ids by person across all exports."""
    return build_identity_clusters(read_table(spark, data_dir, CUSTOMERS.entity))
