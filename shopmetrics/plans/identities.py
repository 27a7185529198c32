"""Customers who are one person under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.operators.clean import email_invalid, with_clean_email
from shopmetrics.operators.components import smallest_linked
from shopmetrics.plans.dq import count_rows
from shopmetrics.plans.warehouse import Warehouse
from shopmetrics.sources.tables import kept, new_version_name, read_table, write_version

SALTS = 64


def customer_addresses(w: Warehouse) -> DataFrame:
    """customer_id, address: every usable address a customer is known by, once.

    Addresses come from the customer and from all mail sent to them; missing
    and placeholder addresses are left out. That test follows a write: tested in
    the same step, the long cleaning expression would be repeated for each placeholder.
    """
    own = w.customers.select("customer_id", "email")
    mailed = with_clean_email(w.email_events.select("customer_id", F.col("email").alias("_as_sent")).distinct(), "_as_sent")
    mailed = mailed.join(own.select("customer_id"), "customer_id", "left_semi").select("customer_id", "email")
    known = kept(own.union(mailed).select("customer_id", F.col("email").alias("address")).distinct(), "addresses")
    return known.where(~email_invalid(F.col("address")) & (F.col("address") != ""))


def shared_address_links(addresses: DataFrame) -> DataFrame:
    """a, b: links that join all customers of an address, one or two per customer.

    The customers of an address are dealt into a fixed number of hands; each
    points to the smallest of its hand, and that one to the smallest of the
    address. So an address that very many share never lands in one task.
    """
    dealt = addresses.withColumn("hand", F.pmod(F.xxhash64("customer_id"), F.lit(SALTS)))
    hands = kept(dealt.groupBy("address", "hand").agg(F.min("customer_id").alias("first"), count_rows().alias("n")), "hands")
    whole = hands.groupBy("address").agg(F.min("first").alias("smallest"))
    inside = dealt.join(hands.where("n > 1"), ["address", "hand"]).select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    across = hands.join(whole, "address").select("first", "smallest")
    return inside.union(across).where("a != b")


def merge_customer_identities(w: Warehouse, out_dir: str) -> DataFrame:
    """Give customers who share an address, also through others, one person_id: the smallest of their ids.

    Writes the mapping of every customer to ``out_dir/person_ids`` and returns
    it with the number of customers and of distinct addresses of each person.
    """
    addresses = customer_addresses(w)
    linked = smallest_linked(shared_address_links(addresses)).select(F.col("node").alias("customer_id"), F.col("smallest").alias("person_id"))
    version = new_version_name()
    mapping = w.customers.select("customer_id").join(linked, "customer_id", "left")
    write_version(mapping.select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id")), f"{out_dir}/person_ids", version)
    people = read_table(addresses.sparkSession, f"{out_dir}/person_ids", version)

    # An address belongs to one person, that of any of its customers.
    owners = addresses.groupBy("address").agg(F.min("customer_id").alias("customer_id"))
    n_addresses = owners.join(people, "customer_id").groupBy("person_id").agg(count_rows().alias("person_addresses"))
    sizes = people.groupBy("person_id").agg(count_rows().alias("person_customers")).join(n_addresses, "person_id", "left")
    return people.join(sizes, "person_id").select(
        "customer_id", "person_id", "person_customers", F.coalesce("person_addresses", F.lit(0).cast("bigint")).alias("person_addresses"))
