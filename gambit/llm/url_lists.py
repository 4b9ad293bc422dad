"""URL filter lists that change over time, applied as they were when a page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _host_and_path(url: Column) -> Column:
    """A URL without scheme, user, port, query and fragment; its host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//", "")
    bare = F.regexp_replace(F.regexp_replace(bare, r"[?#].*$", ""), r"^[^/@]*@", "")
    host = F.regexp_replace(F.lower(F.substring_index(bare, "/", 1)), r"(?::\d*)?\.?$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(bare, "/.*$", 0), "/+$", ""))


def list_intervals(entries: DataFrame) -> DataFrame:
    """When each list entry was in force: ``(list_name, target, valid_from, valid_to)``.

    ``entries`` has ``list_name``, ``target`` (a domain, or a URL with a path, which stands for all
    below it), ``listed`` (true when added, false when taken off) and ``changed_at``. An entry holds from
    its addition until the next removal; ``valid_to`` is null while it is in force. Of changes
    at one moment the addition counts. Entries without a target or time are left out.
    """
    cleaned = (
        entries.where("target IS NOT NULL AND changed_at IS NOT NULL")
        .groupBy("list_name", _host_and_path(F.col("target")).alias("target"), "changed_at")
        .agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed"))
    )
    order = Window.partitionBy("list_name", "target").orderBy("changed_at")
    turns = cleaned.withColumn("before", F.lag("listed", 1, False).over(order)).where("listed <> before")
    ends = turns.withColumn("valid_to", F.lead("changed_at").over(order))
    return ends.where("listed").select("list_name", "target", F.col("changed_at").alias("valid_from"), "valid_to")


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with ``lists``, the names of the lists that held their URL when it was fetched.

    ``captures`` needs ``url`` and ``fetched_at``. A domain entry also covers its subdomains, and
    an entry with a path all URLs below it. A URL is looked up by each of its domains and
    paths, an equi-join in which an entry's interval must hold the fetch time; repeated URL and
    time pairs are looked up once. ``lists`` is empty if no list held the URL, and for null
    URLs and times. An input column named ``lists`` is replaced.
    """
    asked = captures.where("url IS NOT NULL AND fetched_at IS NOT NULL").select("url", "fetched_at").distinct()
    parts = asked.withColumn("_parts", F.split(_host_and_path(F.col("url")), "/")).withColumn(
        "_labels", F.split(F.element_at("_parts", 1), r"\.")
    )
    keys = parts.select(
        "url", "fetched_at",
        F.explode(F.expr("""
            concat(
                transform(sequence(1, size(_labels)), i -> array_join(slice(_labels, i, size(_labels)), '.')),
                transform(filter(sequence(1, size(_parts)), i -> i > 1), i -> array_join(slice(_parts, 1, i), '/')))""")).alias("target"),
    )
    found = (
        keys.join(list_intervals(entries), "target")
        .where("valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)")
        .groupBy("url", "fetched_at")
        .agg(F.sort_array(F.collect_set("list_name")).alias("lists"))
    )
    joined = captures.drop("lists").join(found, ["url", "fetched_at"], "left")
    return joined.withColumn("lists", F.coalesce("lists", F.array().cast("array<string>"))).select(
        *(c for c in captures.columns if c != "lists"), "lists"
    )
