"""The directed graph of mentions and reposts between accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions import tokens
from postloom.functions.values import ascii_lower
from postloom.graphs.communities import find_communities
from postloom.graphs.pagerank import pagerank
from postloom.schemas import POST_KEY


def mention_links(raw: DataFrame) -> DataFrame:
    """Build edges from each author (``source``) to the other accounts they mention (``target``).

    Names are lowercased. ``weight`` is the number of the author's posts that mention the account.
    """
    mentioned = F.explode(tokens.extract_mentions(F.col("mess"))).alias("target")
    return (
        raw.select(*POST_KEY, "name", mentioned)
        .withColumns(
            {"source": ascii_lower(F.col("name")), "target": F.lower("target")}
        )
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count_distinct(*POST_KEY).alias("weight"))
    )


def author_rank(raw: DataFrame) -> DataFrame:
    """Return each linked account's weighted PageRank ``score``, in-degree and out-degree."""
    return pagerank(mention_links(raw)).withColumnRenamed("node", "account")


def author_communities(raw: DataFrame) -> DataFrame:
    """Return each linked account's ``community``, its size and the share of edge weight in it."""
    return find_communities(mention_links(raw)).withColumnRenamed("node", "account")
