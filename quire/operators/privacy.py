"""What the site holds about a person, found by e-mail address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import ascii_lower, strip_ws
from quire.operators.posts import distinct_posts

# The kinds of rows in a record, and the column that names such a row.
ROW_KEYS = {"users": "id", "profiles": "id", "posts": "id", "comments": "id", "submissions": "seq"}


def address(c: Column | str) -> Column:
    """The stored e-mail as one address: outer white space and the case of A-Z don't matter; null if there is none."""
    return F.nullif(ascii_lower(strip_ws(c)), F.lit(""))


def personal_records(
    users: DataFrame, profiles: DataFrame, posts: DataFrame, comments: DataFrame, submissions: DataFrame
) -> DataFrame:
    """One record per address with all rows that belong to it in full: ``email`` and an array per kind of row.

    Accounts, comments and comment forms carry the address; profiles and posts
    belong to it through the account. The rows of one address form one record,
    as the person receives it, so they must fit into a task together.
    """
    accounts = users.select(F.col("id").alias("__user"), address("email").alias("email")).where(F.col("email").isNotNull()).distinct()

    def own(df: DataFrame, kind: str) -> DataFrame:
        return df.select(address("email").alias("email"), F.struct(*df.columns).alias(kind))

    def through_account(df: DataFrame, kind: str, owner: str) -> DataFrame:
        rows = df.select(F.col(owner).alias("__user"), F.struct(*df.columns).alias(kind))
        return rows.join(accounts, "__user").select("email", kind)

    found = own(users, "users")
    for part in (
        through_account(profiles, "profiles", "user_id"),
        through_account(distinct_posts(posts), "posts", "author_id"),
        own(comments, "comments"),
        own(submissions, "submissions"),
    ):
        found = found.unionByName(part, allowMissingColumns=True)
    return found.where(F.col("email").isNotNull()).groupBy("email").agg(*[F.collect_list(k).alias(k) for k in ROW_KEYS])


def record_ids(records: DataFrame) -> DataFrame:
    """The ids of the rows in each record, ascending and without repeats."""
    ids = lambda kind, key: F.array_sort(F.array_distinct(F.col(f"{kind}.{key}")))
    names = {"users": "user_ids", "profiles": "profile_ids", "posts": "post_ids", "comments": "comment_ids", "submissions": "submission_seqs"}
    return records.select("email", *[ids(kind, ROW_KEYS[kind]).alias(name) for kind, name in names.items()])
