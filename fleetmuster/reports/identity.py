"""Entity resolution for device records that cannot be matched by serial alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from fleetmuster.functions.text import (
    normalize_merge_key,
    null_if,
    normalize_hostname,
    normalize_serial,
)
from fleetmuster.model import PLACEHOLDER_DIRECTORY_ID, INTUNE, SCCM, Feed
from fleetmuster.operators.graphs import (
    UNION_FIND_MAX_EDGES,
    connected_components,
    build_star_edges,
)
from fleetmuster.operators.joins import lookup_join
from fleetmuster.operators.typos import find_one_edit_pairs
from fleetmuster.sources.exports import Exports, keyed_records, records
from fleetmuster.sources.scratch import ScratchSpace


def hostname_fallback_match(exports: Exports) -> DataFrame:
    """Look up a serial in the other feed by hostname for each row with a blank or placeholder serial.

    A serial is recovered only if the other feed has exactly one distinct serial for that hostname.
    """
    hosts = records(exports).select(
        "feed",
        "ingest_seq",
        normalize_hostname("device_name").alias("short_name"),
        normalize_serial("raw_serial").alias("serial"),
    )

    def agg_serials(feed: str) -> Column:
        serial = when(col("feed") == feed, col("serial"))
        return struct(
            count(serial).alias("serials"), F.min(serial).alias("serial")
        ).alias(feed)

    missing_serial = col("serial").isNull()
    candidates = (
        hosts.groupBy("short_name", "feed", "serial")
        .count()
        .groupBy("short_name")
        .agg(
            agg_serials(INTUNE.name),
            agg_serials(SCCM.name),
            F.sum(when(missing_serial, col("count"))).alias("count"),
        )
        .filter(col("short_name").isNotNull() & (col("count") > 0))
    )
    other_feed = when(col("feed") == INTUNE.name, col(SCCM.name)).otherwise(
        col(INTUNE.name)
    )
    return lookup_join(
        hosts.filter(missing_serial).drop("serial"),
        candidates,
        "short_name",
        counts=candidates,
    ).select(
        "feed",
        "ingest_seq",
        "short_name",
        coalesce(other_feed["serials"], lit(0)).alias("candidate_count"),
        when(other_feed["serials"] == 1, other_feed["serial"]).alias(
            "recovered_serial"
        ),
    )


def near_serial_matches(exports: Exports) -> DataFrame:
    """Find likely typos by pairing Intune-only and SCCM-only serials with an edit distance of 1.

    `same_name` indicates whether the two serials also share a hostname.
    """
    keyed = keyed_records(exports)
    is_intune = col("feed") == INTUNE.name
    presence_flags = [
        F.max(is_intune).alias("in_intune"),
        F.max(~is_intune).alias("in_sccm"),
    ]
    serials = keyed.groupBy("serial_number").agg(*presence_flags)
    pairs = find_one_edit_pairs(
        serials.filter("in_intune AND NOT in_sccm").select(
            col("serial_number").alias("intune_serial")
        ),
        serials.filter("in_sccm AND NOT in_intune").select(
            col("serial_number").alias("sccm_serial")
        ),
    )
    # Pairs per serial are bounded by its length and the alphabet, whereas a placeholder's hostnames are unbounded.
    pairs_by_serial = ScratchSpace(keyed.sparkSession, "near-serials").keep(
        pairs.withColumn(
            "serial_number", explode(array("intune_serial", "sccm_serial"))
        )
        .groupBy("serial_number")
        .agg(collect_list(struct(*pairs.columns)).alias("pairs"))
    )
    hosts = keyed.select(
        "serial_number", "feed", normalize_merge_key("device_name").alias("name")
    ).distinct()
    return (
        lookup_join(hosts, pairs_by_serial, "serial_number", "inner")
        .select(inline("pairs"), "feed", "name")
        .groupBy(*pairs.columns, "name")
        .agg(*presence_flags)
        .groupBy(*pairs.columns)
        .agg(expr("max(in_intune AND in_sccm AND name IS NOT NULL)").alias("same_name"))
    )


def identity_clusters(
    exports: Exports, finishing_edges: int = UNION_FIND_MAX_EDGES
) -> DataFrame:
    """Cluster records linked transitively by shared IDs, and return each with its cluster's first record and size.

    Records are first grouped by their highest-priority ID (`anchor`). Most devices have a single anchor whose other
    IDs appear nowhere else, so only actual conflicts become graph edges.
    """
    spark = exports[INTUNE.name].sparkSession
    record_ids = _with_identifiers(exports)
    record_key = struct("feed", "ingest_seq")
    aggs = [F.min("first").alias("first"), F.sum("count").alias("count")]
    with ScratchSpace(spark, "identity-graph") as scratch:
        id_groups = scratch.keep(
            record_ids.groupBy("anchor", "feed", "enrolment", "directory")
            .agg(F.min("ingest_seq").alias("ingest_seq"), count("*").alias("count"))
            .withColumn("first", record_key)
        ).filter(col("anchor").isNotNull())
        id_links = id_groups.select(
            "anchor", explode(array("enrolment", "directory")).alias("id")
        ).dropna()
        components = connected_components(
            build_star_edges(id_links, "anchor", "id"), scratch, finishing_edges
        )
        anchors = ScratchSpace(spark, "clusters").keep(
            id_groups.groupBy("anchor")
            .agg(*aggs)
            .join(components.withColumnRenamed("node", "anchor"), "anchor", "left")
        )
    # An anchor outside every connected component forms its own cluster.
    component_stats = (
        anchors.dropna(subset=["component"])
        .groupBy("component")
        .agg(struct(*aggs).alias("cluster"))
    )
    clusters = lookup_join(anchors, component_stats, "component").select(
        "anchor", coalesce("cluster", struct("first", "count")).alias("cluster")
    )
    first_record = coalesce("cluster.first", record_key)
    return lookup_join(
        record_ids.select("anchor", "feed", "ingest_seq"),
        clusters,
        "anchor",
        counts=anchors,
    ).select(
        "feed",
        "ingest_seq",
        first_record["feed"].alias("cluster_feed"),
        first_record["ingest_seq"].alias("cluster_seq"),
        coalesce("cluster.count", lit(1)).alias("cluster_records"),
    )


def _with_identifiers(exports: Exports) -> DataFrame:
    """Return each record's valid IDs and its `anchor`: the first non-null of serial, enrolment ID and directory ID.

    Each ID is suffixed with its type so that IDs of different types cannot collide.
    """

    def select_identifiers(feed: Feed, directory_id: Column) -> DataFrame:
        serial = concat(normalize_serial("serial_number"), lit(":serial"))
        enrolment = concat(
            normalize_merge_key(col(feed.enrolment).cast("string")),
            lit(f":{feed.name}"),
        )
        directory = concat(directory_id, lit(":directory"))
        return exports[feed.name].select(
            lit(feed.name).alias("feed"),
            "ingest_seq",
            coalesce(serial, enrolment, directory).alias("anchor"),
            enrolment.alias("enrolment"),
            directory.alias("directory"),
        )

    directory_id = null_if(
        normalize_merge_key("azure_ad_device_id"), PLACEHOLDER_DIRECTORY_ID
    )
    return select_identifiers(INTUNE, directory_id).union(
        select_identifiers(SCCM, lit(None).cast("string"))
    )
