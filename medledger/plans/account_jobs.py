"""Jobs over the admin accounts, login attempts and signups of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medledger.operators import accounts as A
from medledger.operators.changes import high_water
from medledger.plans.common import run_version, store
from medledger.session import cut_lineage
from medledger.sources import read_batch, read_table
from medledger.sources.inventory import last_ids, publish


def hash_passwords(spark: SparkSession, folder: str) -> DataFrame:
    """The signup batch with each password replaced by its SHA-256 hex digest."""
    return A.hash_passwords(read_batch(spark, folder, "signups").distinct())


def verify_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """For each distinct login attempt, whether it matches an account."""
    return A.verify_credentials(read_table(spark, folder, "admins"), read_batch(spark, folder, "login_attempts"))


def failed_logins_by_username(spark: SparkSession, folder: str) -> DataFrame:
    """Failed attempts and the last failure per attempted username, for lock-out review."""
    return A.failed_logins_by_username(read_table(spark, folder, "admins"),
                                       read_batch(spark, folder, "login_attempts"))


def signup_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome of every signup: created, or refused with the rule it broke."""
    out = A.signup_outcomes(read_table(spark, folder, "admins"), read_batch(spark, folder, "signups"))
    return out.select("seq", "outcome", "rule", "admin_id")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Signups whose username is taken by an account or repeats an earlier valid signup."""
    return A.check_unique(read_table(spark, folder, "admins"), read_batch(spark, folder, "signups"))


def add_admins(spark: SparkSession, folder: str, out_root: str | None = None, run_id: str | None = None,
               batch_folder: str | None = None) -> DataFrame:
    """Creates accounts from the signups; publishes the grown admins table and the outcomes.

    Returns the new account rows as published (digests only). The signups lie in
    `batch_folder`, by default beside the inventory.
    """
    admins = read_table(spark, folder, "admins")
    last = last_ids(spark, folder).get("admins") or high_water(admins, "admin_id")
    new, outcomes = A.add_admins(admins, read_batch(spark, batch_folder or folder, "signups"), last)
    new = cut_lineage(new, "new-admins")
    s = store(spark, "accounts", out_root)
    paths = publish(s, run_version("add_admins", run_id), folder, {
        "admins": admins.unionByName(new),
        "new_admins": new,
        "signup_outcomes": outcomes,
    }, {"admins": max(last, high_water(new, "admin_id"))})
    return spark.read.parquet(paths["new_admins"])
