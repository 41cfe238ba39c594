"""Determine which advice requests can be served, and at which risk class."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.joins import skew_join, drop_null_keys
from foliomill.distributed.ordered import with_row_number
from foliomill.functions.numbers import zero_if_null
from foliomill.functions.rules import is_buy, is_valid_request

SERVED = "served"

# A shortlist is one client's candidates in one risk class. Each request is served from one.
SHORTLIST_KEY = ["client_id", "risk_class"]

TRIAGE_COLUMNS = [
    "request_id",
    "client_id",
    "risk_class",
    "status",
    "matching_rows",
    "buy_rows",
]
SERVED_COLUMNS = [
    "request_id",
    *SHORTLIST_KEY,
    "amount",
    "horizon_months",
    "submitted_at",
    "profile_rows",
    "buy_rows",
]

# The request form lists this code after the risk classes found in the candidates.
EXTRA_RISK_CHOICE = 0


def get_first_profiles(profiles: DataFrame) -> DataFrame:
    """Return each client's first ``risk_profile``, its ``seq`` and the profile row count."""
    return (
        drop_null_keys(profiles, "client_id")
        .groupBy("client_id")
        .agg(
            F.min_by("risk_profile", "seq").alias("risk_profile"),
            F.min("seq").alias("profile_seq"),
            F.count("*").alias("profile_rows"),
        )
    )


def count_shortlist_candidates(candidates: DataFrame) -> DataFrame:
    """Count the candidate rows and buy rows per shortlist."""
    return candidates.groupBy(*SHORTLIST_KEY).agg(
        F.count("*").alias("matching_rows"), F.count_if(is_buy()).alias("buy_rows")
    )


def resolve_risk(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Fill in a request's null ``risk_class`` from the client's stored profile."""
    enriched = skew_join(requests, get_first_profiles(profiles), "client_id", "left")
    return enriched.withColumn("risk_class", F.coalesce("risk_class", "risk_profile"))


def _summarize_clients(profiles: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each client's first profile, ``profile_rows`` and map of shortlist ``sizes``."""
    sizes = count_shortlist_candidates(candidates)
    entry = F.struct("risk_class", F.struct("matching_rows", "buy_rows"))
    combined = profiles.select("client_id", "seq", "risk_profile").unionByName(
        sizes, True
    )
    return combined.groupBy("client_id").agg(
        F.min_by("risk_profile", "seq").alias("risk_profile"),
        F.count("seq").alias("profile_rows"),
        (F.count("matching_rows") > 0).alias("has_candidates"),
        F.map_from_entries(
            F.collect_list(F.when(F.isnotnull("risk_class"), entry))
        ).alias("sizes"),
    )


def triage(
    requests: DataFrame, profiles: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Assign each request a ``status``: 'served', or the first reason it cannot be served."""
    risk_class = F.coalesce("risk_class", "risk_profile")
    shortlist = F.try_element_at("sizes", risk_class)
    status = (
        F.when(~is_valid_request(), "invalid_request")
        .when(zero_if_null("profile_rows") == 0, "unknown_client")
        .when(~F.col("has_candidates"), "no_candidates")
        .when(shortlist.isNull(), "no_match_for_risk")
        .otherwise(SERVED)
    )
    counts = {
        name: zero_if_null(shortlist[name]) for name in ("matching_rows", "buy_rows")
    }
    enriched = skew_join(
        requests, _summarize_clients(profiles, candidates), "client_id", "left"
    )
    return enriched.withColumns(
        {"risk_class": risk_class, "status": status, **counts}
    ).drop("sizes")


def get_served_requests(
    requests: DataFrame, profiles: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Run ``triage`` and return the served requests."""
    return filter_served(triage(requests, profiles, candidates))


def filter_served(triaged: DataFrame) -> DataFrame:
    """Keep the served requests of a triage result, with the schema of ``get_served_requests``."""
    return triaged.where(F.col("status") == SERVED).select(*SERVED_COLUMNS)


def filter_unserved(triaged: DataFrame) -> DataFrame:
    """Keep the unserved requests of a triage result, with their status as ``reason``."""
    unserved = triaged.where(F.col("status") != SERVED)
    return unserved.select("request_id", "client_id", F.col("status").alias("reason"))


def join_candidates(served: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each served request to the candidate rows of its shortlist."""
    return skew_join(served, candidates, SHORTLIST_KEY)


def join_buy_candidates(served: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each served request to the ``candidate_seq`` and ``ticker`` of its buy candidates."""
    buys = candidates.where(is_buy()).withColumnRenamed("seq", "candidate_seq")
    return join_candidates(
        served, buys.select(*SHORTLIST_KEY, "candidate_seq", "ticker")
    )


def get_requested_buys(
    requests: DataFrame, profiles: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the buys of all served requests, with their ``ticker`` and submission time."""
    buys = join_buy_candidates(
        get_served_requests(requests, profiles, candidates), candidates
    )
    return buys.select("request_id", "candidate_seq", "ticker", "submitted_at")


def list_clients(profiles: DataFrame) -> DataFrame:
    """List the distinct client IDs, numbered from 0 in code point order."""
    clients = drop_null_keys(profiles, "client_id").select("client_id").distinct()
    numbered = with_row_number(clients, [], ["client_id"], "list_position")
    return numbered.select("list_position", "client_id")


def list_risk_profiles(candidates: DataFrame) -> DataFrame:
    """List candidate risk classes in ascending order, then the extra choice, numbered from 0."""
    classes = drop_null_keys(candidates, "risk_class").select(
        "risk_class", F.lit(False).alias("extra")
    )
    extra = candidates.sparkSession.range(1).select(
        F.lit(EXTRA_RISK_CHOICE), F.lit(True)
    )
    choices = with_row_number(
        classes.distinct().union(extra), [], ["extra", "risk_class"], "position"
    )
    return choices.select(
        F.col("position").cast("int").alias("list_position"), "risk_class"
    )
