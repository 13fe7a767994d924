"""Entity resolution for records with a blank, placeholder or mistyped serial number.

Standard reconciliation drops records with a blank serial, merges all devices that share a placeholder, and treats a
mistyped serial as a second device. This job assigns those records their device's serial in five steps:

1. Aggregate each feed's records into *units*, one per enrolment and usable serial. Load the *unkeyed* units (those
   without a serial) of previous runs from the warehouse, along with their assigned serials.
2. Correct serials that are one edit away from a serial in the other feed, if the model confirms the match.
3. Compare unkeyed units with candidates blocked on enrolment, name or user, and cluster them into devices where the
   match is likely and clearly better than the match with any other device.
4. Assign each cluster its best-matching serial, falling back to its previous serial and then to a synthetic one.
5. Reconcile the units into the dimension using those serials. A device whose real serial is now known is renamed
   first, so that it keeps its row and key, and its synthetic serial is stored as an alias.

Units with different serials are never linked transitively through an unkeyed unit. The tables of units, names,
blocking keys and matches grow with the fleet, so they use shuffle joins and never pass through the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    inline_outer,
    least,
    levenshtein,
    lit,
    max_by,
    md5,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    upper,
    when,
    xxhash64,
)

from fleetmuster.functions.text import is_blank, normalize_merge_key, normalize_serial
from fleetmuster.learning import record_match
from fleetmuster.learning.logistic import LogisticModel
from fleetmuster.mappings import DEVICE_MAPPING
from fleetmuster.model import FEEDS, INTUNE, SCCM, Feed
from fleetmuster.operators.graphs import connected_components
from fleetmuster.operators.joins import lookup_join, force_shuffle_join
from fleetmuster.operators.typos import find_one_edit_pairs
from fleetmuster.operators.unify import recency_struct, union_all
from fleetmuster.plans.reconcile import reconcile, rename_devices
from fleetmuster.plans.warehouse import Warehouse
from fleetmuster.session import fits_one_task, run_concurrently
from fleetmuster.sources.exports import Exports
from fleetmuster.sources.scratch import ScratchSpace
from fleetmuster.sources.table import Table

SYNTHETIC_SERIAL_PREFIX = "UNKEYED-"
MIN_SCORE = 0.8

_UNIT_KEY = ("enrolment", "own_serial", "feed")
_STATE_COLUMNS = (*_UNIT_KEY, "first_seen", "traits")
# A unit's assigned serial, and its synthetic serial if it ever had one.
_ASSIGNMENT_COLUMNS = ("serial_number", "alias")
# Devices the model cannot distinguish tie. Detecting a tie takes three: the unit's own, a match and a competitor.
_MAX_TIED_CANDIDATES = 3


def resolve_unkeyed(
    warehouse: Warehouse,
    exports: Exports,
    model: LogisticModel,
    run_time: datetime,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Resolve the serials in `exports`, reconcile them into the dimension, and write a report of affected records.

    `model` must be trained by `record_match`. In the report, `problem` is blank, filler or mistyped, `serial_number`
    is the resolved serial, and `made_up` flags synthetic serials. `device_key` is null if the device was
    quarantined, and `match_score` is null if nothing matched.
    """
    is_large_input = not all(map(fits_one_task, exports.values()))
    with ScratchSpace(warehouse.spark, "unkeyed", tidy=is_large_input) as scratch:
        incoming_units_df = union_all(
            _aggregate_units(feed, exports[feed.name]) for feed in FEEDS
        )
        units_df = scratch.keep(
            _merge_previous_state(incoming_units_df, warehouse.units)
        )
        single_feed_df = scratch.keep(
            _find_single_feed_serials(units_df, warehouse.dimension.read())
        )
        corrections_df, blocking_keys_df = run_concurrently(
            warehouse.spark,
            lambda: scratch.keep(
                _find_serial_corrections(single_feed_df, model, min_score)
            ),
            lambda: scratch.keep(
                _build_blocking_keys(
                    units_df, _build_name_index(units_df, scratch), single_feed_df
                )
            ),
        )
        edges_df = _build_match_edges(
            blocking_keys_df,
            _build_match_profiles(units_df, corrections_df),
            model,
            min_score,
            scratch,
        )
        clusters_df = _cluster_units(units_df, scratch.keep(edges_df), scratch)
        resolved_df = scratch.keep(
            _with_resolved_serials(units_df, clusters_df, corrections_df)
        )
        scratch.next_step()
        aliases_df = warehouse.report("serial_aliases").replace(
            _build_serial_aliases(resolved_df)
        )
        rename_devices(warehouse, aliases_df)
        warehouse.units.replace(
            resolved_df.filter("own_serial = ''").select(
                "unit", *_STATE_COLUMNS, *_ASSIGNMENT_COLUMNS
            )
        )
        exported_df = resolved_df.filter(col("count") > 0)
        resolved_exports = {
            feed.name: exported_df.filter(col("feed") == feed.name).select(
                "serial_number", f"{feed.name}.*"
            )
            for feed in FEEDS
        }
        scratch.next_step()
        dimension_df = reconcile(warehouse, resolved_exports, run_time).dimension
        scratch.next_step()
        return warehouse.report("resolved_records").replace(
            _get_affected_records(exports, resolved_df, dimension_df)
        )


def _with_unit_key(feed: Feed, df: DataFrame) -> DataFrame:
    """Add the `_UNIT_KEY` columns. A missing enrolment ID falls back to name and owner, then to `ingest_seq`."""
    fallback_id = coalesce(
        normalize_merge_key(concat_ws(" ", "device_name", feed.owner)),
        col("ingest_seq").cast("string"),
    )
    enrolment = coalesce(
        normalize_merge_key(col(feed.enrolment).cast("string")),
        concat(lit("no id: "), fallback_id),
    )
    own_serial = coalesce(normalize_serial("serial_number"), lit(""))
    return df.withColumns(
        {"enrolment": enrolment, "own_serial": own_serial, "feed": lit(feed.name)}
    )


def _aggregate_units(feed: Feed, df: DataFrame) -> DataFrame:
    """Return one row per unit, with its latest `traits` and its top-ranked record in a column named after the feed.

    The top-ranked record across units is also top-ranked within its own unit, so reconciliation needs no others.
    """
    sort_keys = DEVICE_MAPPING.sources[feed.name].order
    record = struct(
        *[key.column for key in sort_keys], *DEVICE_MAPPING.supplied_by(feed.name)
    )
    return (
        _with_unit_key(feed, df)
        .groupBy(*_UNIT_KEY)
        .agg(
            count("*").alias("count"),
            F.min("export_date").alias("first_seen"),
            max_by(record, recency_struct(sort_keys)).alias(feed.name),
            max_by(
                record_match.build_device_description(feed),
                struct("export_date", "ingest_seq"),
            ).alias("traits"),
        )
        .withColumn("unit", upper(md5(to_json(array(*_UNIT_KEY)))))
        .withColumn("traits", record_match.normalize_attributes(col("traits")))
    )


def _merge_previous_state(units_df: DataFrame, state_table: Table) -> DataFrame:
    """Add each unit's previous serial assignment as `before`. Units found only in `state_table` get a `count` of 0."""
    empty_state_df = units_df.limit(0).withColumns(
        dict.fromkeys(_ASSIGNMENT_COLUMNS, col("own_serial"))
    )
    previous_df = (
        state_table.read() if state_table.current() else empty_state_df
    ).select("unit", struct("*").alias("before"))
    return units_df.join(previous_df, "unit", "full").withColumns(
        {
            **{name: coalesce(name, f"before.{name}") for name in _STATE_COLUMNS},
            "count": coalesce("count", lit(0)),
            "before": struct(*[f"before.{name}" for name in _ASSIGNMENT_COLUMNS]),
        }
    )


def _find_single_feed_serials(
    units_df: DataFrame, dimension_df: DataFrame
) -> DataFrame:
    """Return serials found in only one feed, each with its newest unit. `stored` flags those in the dimension."""
    existing_serials_df = dimension_df.select(
        col("serial_number").alias("own_serial"), lit(True).alias("stored")
    )
    return (
        units_df.filter("own_serial <> ''")
        .groupBy("own_serial")
        .agg(
            F.max(struct("first_seen", "unit", "feed", "traits")).alias("newest"),
            (F.min("feed") == F.max("feed")).alias("one_sided"),
        )
        .filter("one_sided")
        .join(force_shuffle_join(existing_serials_df), "own_serial", "left")
        .select("own_serial", "newest.*", col("stored").isNotNull().alias("stored"))
    )


def _score_pairs(pairs_df: DataFrame, model: LogisticModel) -> DataFrame:
    return record_match.with_comparison_features(pairs_df, "traits", "partner_traits")[
        0
    ].withColumn("score", model.probability())


def _find_serial_corrections(
    single_feed_df: DataFrame, model: LogisticModel, min_score: float
) -> DataFrame:
    """Map each mistyped `serial_number` to a `correction` struct of the match score and the canonical serial.

    The spelling already in the dimension is canonical. If both or neither are there, the preferred feed's is used.
    """
    intune_df, sccm_df = (
        single_feed_df.filter(col("feed") == feed.name).select(
            col("own_serial").alias(feed.name),
            col("stored").alias(f"{feed.name}_stored"),
            "traits",
        )
        for feed in (INTUNE, SCCM)
    )
    pairs_df = (
        find_one_edit_pairs(intune_df.select(INTUNE.name), sccm_df.select(SCCM.name))
        .join(force_shuffle_join(intune_df), INTUNE.name)
        .join(
            force_shuffle_join(sccm_df.withColumnRenamed("traits", "partner_traits")),
            SCCM.name,
        )
    )
    prefer_sccm = col("sccm_stored") & ~col("intune_stored")
    mistyped_serial = when(prefer_sccm, col(INTUNE.name)).otherwise(col(SCCM.name))
    canonical_serial = when(prefer_sccm, col(SCCM.name)).otherwise(col(INTUNE.name))
    return (
        _score_pairs(pairs_df, model)
        .groupBy(mistyped_serial.alias("serial_number"))
        .agg(
            F.max(struct("score", canonical_serial.alias("serial"))).alias("correction")
        )
        .filter(col("correction.score") >= min_score)
    )


def _build_name_index(units_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each `name` (sorted tokens) with its `rarest` token and the hashes of the names it contains (`within`).

    Every name contains itself. A superset of a name must include its rarest token, so only those names are checked.
    """
    names_df = units_df.select(sort_array("traits.words").alias("name")).distinct()
    tokens_df = names_df.select("name", explode("name").alias("word"))
    token_counts_df = scratch.keep(tokens_df.groupBy("word").count())
    rarest_tokens_df = scratch.keep(
        lookup_join(
            tokens_df,
            token_counts_df,
            "word",
            counts=token_counts_df,
            may_broadcast=False,
        )
        .groupBy(col("name").alias("part"))
        .agg(F.min(struct("count", "word"))["word"].alias("word"))
    )
    return (
        tokens_df.join(force_shuffle_join(rarest_tokens_df), "word")
        .filter(size(array_except("part", "name")) == 0)
        .groupBy("name")
        .agg(
            max_by("word", size("part")).alias("rarest"),
            collect_list(xxhash64("part")).alias("within"),
        )
    )


def _build_blocking_keys(
    units_df: DataFrame, name_index_df: DataFrame, single_feed_df: DataFrame
) -> DataFrame:
    """Build the blocking keys that each unit is indexed under (`holds`) and probes for candidates with (`seeks`).

    Units are blocked on enrolment ID, name containment, a name's rarest token, and a user combined with a contained
    name or any token. User alone is a key only for units whose serial is absent or missing from the other feed.
    `look` hashes the model inputs that the keys do not cover. `guise` is a deduplication key: a hash of the serial if
    there is one, otherwise of the name and users if they are distinctive, otherwise of the enrolment ID.
    """
    name = col("name")
    users = col("traits.accounts")
    has_serial = col("own_serial") != ""
    own_hashes = array_compact(array(when(size(name) > 0, xxhash64(name))))
    subset_hashes = coalesce("within", array())
    proper_subset_hashes = array_except(subset_hashes, own_hashes)

    def hash_with_prefix(prefix: str, values: Column) -> Column:
        return transform(
            array_compact(values), lambda value: xxhash64(lit(prefix), value)
        )

    def combine_with_users(keys: Column) -> Column:
        return flatten(
            transform(
                keys, lambda key: transform(users, lambda user: xxhash64(key, user))
            )
        )

    def build_keys(full_names: Column, partial_names: Column, tokens: Column) -> Column:
        name_keys = concat(
            hash_with_prefix("whole", full_names),
            hash_with_prefix("part", partial_names),
        )
        return concat(
            hash_with_prefix("enrolment", array("enrolment")),
            name_keys,
            hash_with_prefix("word", tokens),
            combine_with_users(concat(name_keys, hash_with_prefix("word", name))),
            hash_with_prefix(
                "user", when(~has_serial | col("unaccounted"), users).otherwise(array())
            ),
        )

    is_distinctive = _name_has_digit(col("traits")) | (
        (size(name) > 0) & (size(users) > 0)
    )
    dedup_key = when(has_serial, xxhash64("own_serial")).when(
        is_distinctive, xxhash64(name, sort_array(users))
    )
    named_units_df = units_df.select(
        "unit", *_STATE_COLUMNS, sort_array("traits.words").alias("name")
    )
    return (
        lookup_join(named_units_df, name_index_df, "name", may_broadcast=False)
        .join(
            force_shuffle_join(
                single_feed_df.select("unit", lit(True).alias("unaccounted"))
            ),
            "unit",
            "left",
        )
        .select(
            "unit",
            "feed",
            has_serial.alias("keyed"),
            record_match.hash_match_attributes(col("traits")).alias("look"),
            dedup_key.otherwise(xxhash64("enrolment")).alias("guise"),
            build_keys(own_hashes, proper_subset_hashes, name).alias("holds"),
            build_keys(subset_hashes, own_hashes, array("rarest")).alias("seeks"),
        )
    )


def _name_has_digit(attributes: Column) -> Column:
    return array_join(attributes["words"], " ").rlike("[0-9]")


def _select_block_representatives(blocking_keys_df: DataFrame) -> DataFrame:
    """Select one candidate (`partner`) per deduplication key in each block (`clue`), capping tied candidates.

    The work on a skewed block then scales with units times distinct attribute hashes, rather than quadratically.
    """
    partition_cols = ["clue", "feed", "look", "keyed"]
    return (
        blocking_keys_df.withColumn("clue", explode("holds"))
        .groupBy(*partition_cols, "guise")
        .agg(F.max(xxhash64("unit")).alias("partner"))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(*partition_cols).orderBy("guise")),
        )
        .filter(col("place") <= _MAX_TIED_CANDIDATES)
        .select("clue", "partner")
    )


def _build_match_profiles(units_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Return each unit's join key (`handle`) and a struct (`one`) of its match fields and corrected `serial`."""
    source_df = units_df.selectExpr(
        "unit", "feed", "enrolment", "own_serial AS serial_number", "count", "traits"
    )
    corrected_df = lookup_join(source_df, corrections_df, "serial_number")
    serial = coalesce("correction.serial", "serial_number").alias("serial")
    profile = struct("unit", "feed", "enrolment", serial, "count", "traits")
    return corrected_df.select(xxhash64("unit").alias("handle"), profile.alias("one"))


def _with_pair_features(
    pairs_df: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Add the model's features to pairs of unit profiles, and flag duplicates within a feed as `same_machine`."""
    left, right = col(left_col), col(right_col)
    same_feed = left["feed"] == right["feed"]
    names_have_digits = _name_has_digit(left["traits"]) & _name_has_digit(
        right["traits"]
    )
    # An enrolment ID moves with a swapped disk, so it is conclusive only if neither name nor user conflicts.
    same_enrolment = (
        same_feed
        & (left["enrolment"] == right["enrolment"])
        & expr("NOT (other_name OR other_user)")
    )
    # Devices of the same user look alike, so two enrolments in one feed match only if their names also match.
    same_token_count = size(left["traits"]["words"]) == size(right["traits"]["words"])
    names_match = col("same_name") & (same_token_count | ~col("named_after_user"))
    # Device names get reused, so the OS builds must not conflict when only one side has a user.
    has_no_users = (
        size(concat(left["traits"]["accounts"], right["traits"]["accounts"])) == 0
    )
    name_is_sufficient = names_have_digits & (
        has_no_users | expr("NOT (other_user OR other_build)")
    )
    attributes_match = same_feed & names_match & (col("same_user") | name_is_sufficient)
    edit_distance = levenshtein(
        *[regexp_replace(side["serial"], r"(?U)\s", "") for side in (left, right)]
    )
    either_unkeyed = (left["serial"] == "") | (right["serial"] == "")
    serials_match = (edit_distance == 0) | (
        (edit_distance == 1) & attributes_match & expr("same_user AND NOT other_build")
    )
    return _with_optimizer_barrier(
        pairs_df,
        record_match.build_comparison_features(left["traits"], right["traits"]),
    ).withColumns(
        {
            "same_enrolment": same_enrolment,
            "same_machine": same_enrolment
            | when(either_unkeyed, attributes_match).otherwise(serials_match),
        }
    )


def _with_optimizer_barrier(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add `columns` through a generator so that Catalyst cannot inline their expressions into downstream predicates.

    Each inlined copy would be planned and compiled on the driver, and re-evaluated for every row.
    """
    packed = array(struct(*[column.alias(name) for name, column in columns.items()]))
    return df.withColumn("_packed", packed).select(*df.columns, inline_outer("_packed"))


def _score_candidates(
    probe_df: DataFrame,
    representatives_df: DataFrame,
    profiles_df: DataFrame,
    model: LogisticModel,
) -> DataFrame:
    """Pair each unit in `probe_df` (`one`) with the candidates in its blocks (`other`) and add the match `score`."""
    pairs_df = (
        probe_df.select(
            xxhash64("unit").alias("handle"), explode("seeks").alias("clue")
        )
        .join(force_shuffle_join(representatives_df), "clue")
        .filter("partner <> handle")
        .select("handle", "partner")
        # Repartition on the join key so that deduplication and the next join share one shuffle.
        .repartition("handle")
        .distinct()
        .join(force_shuffle_join(profiles_df), "handle")
        .join(force_shuffle_join(profiles_df.toDF("partner", "other")), "partner")
    )
    return (
        _with_pair_features(pairs_df, "one", "other")
        .select(
            "one",
            "other",
            "same_enrolment",
            "same_machine",
            model.probability().alias("score"),
        )
        .filter("same_machine OR one.feed <> other.feed")
        .select(
            "one",
            "other",
            when(col("same_enrolment"), 1.0).otherwise(col("score")).alias("score"),
        )
    )


def _build_match_edges(
    blocking_keys_df: DataFrame,
    profiles_df: DataFrame,
    model: LogisticModel,
    min_score: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Build an edge from each unkeyed `unit` to each matching `partner`, with `score` and `partner_serial`.

    A unit has one best keyed and one best unkeyed match per feed. A match between either side and a different device
    competes with it, unless it scores lower and the OS build distinguishes the devices. The edge score is the lower of
    the model score and the match's share of the odds against its strongest competitor, so a tie scores 0.5.
    """
    representatives_df = scratch.keep(_select_block_representatives(blocking_keys_df))
    # Spark retains the latest step's shuffle files, so run this cheap step between the two shuffle-heavy ones.
    profiles_df = scratch.keep(profiles_df)

    def find_matches(probe_df: DataFrame) -> DataFrame:
        scored_df = _score_candidates(probe_df, representatives_df, profiles_df, model)
        # Do not materialize pairs that score too low to become an edge or to lower another edge's score.
        return scratch.keep(scored_df.filter(col("score") >= min(min_score, 0.5)))

    unkeyed_matches_df = find_matches(blocking_keys_df.filter("NOT keyed"))
    best_matches_df = scratch.keep(
        unkeyed_matches_df.filter(col("score") >= min_score)
        .groupBy("one.unit", "other.feed", col("other.serial") == "")
        .agg(
            F.max(
                struct(col("score").alias("best"), col("other").alias("chosen"), "one")
            ).alias("match")
        )
        .select("unit", col("match.chosen.unit").alias("partner"), "match.*")
    )
    partners_df = force_shuffle_join(best_matches_df.selectExpr("partner AS unit"))
    all_matches_df = unkeyed_matches_df.union(
        find_matches(blocking_keys_df.filter("keyed").join(partners_df, "unit", "semi"))
    )
    common_exprs = [
        "unit",
        "partner",
        "best",
        "other",
        "score",
        "one.traits.build = chosen.traits.build AS builds_agree",
    ]
    unit_candidates_df = (
        best_matches_df.join(
            force_shuffle_join(
                unkeyed_matches_df.selectExpr("one.unit", "other", "score")
            ),
            "unit",
        )
        .filter("other.feed = chosen.feed")
        .selectExpr(
            *common_exprs,
            "chosen AS own",
            "(other.serial = '') = (chosen.serial = '') AS offered",
        )
    )
    partner_candidates_df = (
        best_matches_df.join(
            force_shuffle_join(
                all_matches_df.selectExpr("one.unit AS partner", "other", "score")
            ),
            "partner",
        )
        .filter("other.feed = one.feed")
        .selectExpr(*common_exprs, "one AS own", "false AS offered")
    )
    same_device = col("same_machine")
    competing_score = when(
        ~same_device
        & ~expr("(builds_agree AND other_build AND score < best) <=> true"),
        col("score"),
    )
    linked_unit = when(
        same_device & col("offered") & (col("score") >= min_score),
        col("other").dropFields("traits"),
    )
    odds_share = expr(
        "try_divide(best * (1 - rival), best * (1 - rival) + rival * (1 - best))"
    )
    return (
        _with_pair_features(
            unit_candidates_df.union(partner_candidates_df), "own", "other"
        )
        .groupBy("unit", "partner", "best")
        .agg(
            F.max(competing_score).alias("rival"),
            collect_list(linked_unit).alias("linked"),
        )
        .select(
            "unit",
            least("best", F.round(odds_share, 9)).alias("score"),
            explode("linked").alias("link"),
        )
        .filter(col("score") >= min_score)
        .selectExpr(
            "unit",
            "score",
            "link.unit AS partner",
            "link.serial AS partner_serial",
            "link.count AS records",
        )
    )


def _cluster_units(
    units_df: DataFrame, edges_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each unkeyed `unit` with the `machine_serial` of its connected component and its best match `score`."""
    unkeyed_edges_df = edges_df.filter("partner_serial = ''").select("unit", "partner")
    components_df = connected_components(unkeyed_edges_df.toDF("a", "b"), scratch)
    # Break ties between two spellings of a device's serial in favour of the one with more records.
    serial_candidate = when(
        col("partner_serial") != "", struct("score", "records", "partner_serial")
    )
    best_candidates_df = edges_df.groupBy("unit").agg(
        F.max(serial_candidate).alias("offer"), F.max("score").alias("score")
    )
    members_df = scratch.keep(
        units_df.filter("own_serial = ''")
        .join(force_shuffle_join(components_df.toDF("unit", "machine")), "unit", "left")
        .join(force_shuffle_join(best_candidates_df), "unit", "left")
        .select(
            "unit",
            "first_seen",
            coalesce("machine", "unit").alias("machine"),
            "offer",
            "score",
            "before",
        )
    )
    synthetic_serial = concat(
        lit(SYNTHETIC_SERIAL_PREFIX), F.min(struct("first_seen", "unit"))["unit"]
    )
    previous_serial = col("before.serial_number")
    previous_real_serial = F.min(
        when(~previous_serial.startswith(SYNTHETIC_SERIAL_PREFIX), previous_serial)
    )
    serial = coalesce(
        F.max("offer")["partner_serial"],
        previous_real_serial,
        F.min(previous_serial),
        synthetic_serial,
    )
    cluster_serials_df = members_df.groupBy("machine").agg(
        serial.alias("machine_serial")
    )
    assigned_df = lookup_join(
        members_df, cluster_serials_df, "machine", may_broadcast=False
    )
    return scratch.keep(assigned_df.select("unit", "machine_serial", "score"))


def _with_resolved_serials(
    units_df: DataFrame, clusters_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Add each unit's resolved `serial_number`, the supporting `match_score` and any synthetic serial (`alias`)."""
    unkeyed_df = units_df.filter("own_serial = ''").join(
        force_shuffle_join(clusters_df), "unit", "left"
    )
    assigned_df = unkeyed_df.unionByName(
        units_df.filter("own_serial <> ''"), allowMissingColumns=True
    )
    assigned_df = assigned_df.withColumn(
        "serial_number", coalesce("machine_serial", "own_serial")
    )
    synthetic_serial = when(
        col("machine_serial").startswith(SYNTHETIC_SERIAL_PREFIX), col("machine_serial")
    )
    return lookup_join(assigned_df, corrections_df, "serial_number").select(
        "unit",
        *_STATE_COLUMNS,
        "count",
        *[feed.name for feed in FEEDS],
        coalesce("correction.serial", "serial_number").alias("serial_number"),
        coalesce("before.alias", synthetic_serial).alias("alias"),
        coalesce("score", "correction.score").alias("match_score"),
    )


def _build_serial_aliases(resolved_df: DataFrame) -> DataFrame:
    """Map each superseded synthetic serial (`alias`) to the `serial_number` that replaced it."""
    return (
        resolved_df.filter("alias <> serial_number")
        .groupBy("alias")
        .agg(F.min("serial_number").alias("serial_number"))
    )


def _get_affected_records(
    exports: Exports, resolved_df: DataFrame, dimension_df: DataFrame
) -> DataFrame:
    changed_df = resolved_df.filter("serial_number <> own_serial").select(
        *_UNIT_KEY, "serial_number", "match_score"
    )
    devices_df = lookup_join(
        changed_df,
        dimension_df.select("serial_number", "device_key"),
        "serial_number",
        may_broadcast=False,
    )
    records_df = union_all(
        _with_unit_key(feed, exports[feed.name]).selectExpr(
            *_UNIT_KEY, "ingest_seq", "serial_number AS raw_serial"
        )
        for feed in FEEDS
    )
    problem = (
        when(is_blank("raw_serial"), "blank")
        .when(col("own_serial") == "", "filler")
        .otherwise("mistyped")
    )
    return lookup_join(
        records_df,
        devices_df,
        _UNIT_KEY,
        "inner",
        counts=resolved_df,
        may_broadcast=False,
    ).select(
        "feed",
        "ingest_seq",
        "raw_serial",
        problem.alias("problem"),
        "serial_number",
        col("serial_number").startswith(SYNTHETIC_SERIAL_PREFIX).alias("made_up"),
        "match_score",
        "device_key",
    )
