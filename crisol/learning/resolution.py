"""Entity resolution: cluster golden records into products using the trained matcher.

Records are deduplicated by profile before blocking. Each profile gets a blocking key for each of
its identifiers and attribute combinations, and for each word, bigram and full name. Small blocks
are compared pairwise. Oversized blocks are sub-blocked on additional attributes until they are
small enough. Blocking does not depend on record ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisol.fields import CODE, RECORD_ID
from crisol.functions.values import fingerprint
from crisol.learning import matching
from crisol.operators.extracts import union_all
from crisol.operators.identity import assign_clusters
from crisol.operators.skew import lookup, shuffle_join
from crisol.sources.workspace import CheckpointResult, checkpoint, checkpoint_with_stats

SMALL_BLOCK_SIZE = 12

# Profiles share a block if all fields in one of these tuples are non-null and equal.
BLOCKING_FIELDS = (
    (CODE,),
    ("codean13",),
    ("codcuc",),
    ("codproducto", "descripcioncuc"),
    ("codproducto", "codsubtipo"),
    ("codlinea", "largo", "ancho", "alto"),
)

# Fields used to split oversized blocks, applied in this order.
SUB_BLOCKING_FIELDS = (
    ("codsubtipo", "codlinea"),
    ("descripcioncuc", "colortono"),
    ("codproducto", "largo", "ancho", "alto"),
)


def generate_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Generate candidate pairs (``id_a``, ``id_b``) of distinct profiles by blocking.

    If a block is still oversized after sub-blocking on words, its profiles differ mostly in their
    identifiers. Each is paired with a single representative, which connects the block if the
    matcher accepts such differences.
    """
    sub_keys = [
        F.xxhash64(*map(matching.field_of, fields)) for fields in SUB_BLOCKING_FIELDS
    ]
    sub_keys.append(F.xxhash64("profile.words"))
    # A profile belongs to a dozen blocks or more, so shuffle only a numeric surrogate key.
    indexed = checkpoint(
        profiles.select(
            RECORD_ID,
            F.monotonically_increasing_id().alias("one"),
            _blocks().alias("blocks"),
            F.array(*sub_keys).alias("splits"),
            F.xxhash64("profile").alias("rank"),
        )
    )
    members = indexed.select("one", F.explode("blocks").alias("block"))
    pair_dfs = []
    is_oversized = f"n > {SMALL_BLOCK_SIZE}"
    for level in range(len(sub_keys) + 1):
        block_sizes = members.groupBy("block").agg(F.count("*").alias("n"))
        with_sizes = checkpoint_with_stats(
            lookup(
                members,
                block_sizes.filter("n > 1"),
                ["block"],
                "inner",
                spread_by=["one"],
            ),
            count_where=is_oversized,
        )
        oversized = with_sizes.rows.filter(is_oversized).select("block", "one")
        small = with_sizes.rows.filter(f"NOT {is_oversized}").select("block", "one")
        pair_dfs.append(shuffle_join(small, small.toDF("block", "other"), ["block"]))
        if not with_sizes.n_counted:
            break
        if level < len(sub_keys):
            level_keys = indexed.select("one", F.get("splits", level).alias("split"))
            sub_block = F.xxhash64("block", "split").alias("block")
            members = checkpoint(
                shuffle_join(oversized, level_keys, ["one"]).select("one", sub_block)
            )
        else:
            ranked = shuffle_join(oversized, indexed, ["one"])
            representatives = ranked.groupBy("block").agg(
                F.min_by("one", "rank").alias("other")
            )
            pair_dfs.append(
                lookup(
                    oversized, representatives, ["block"], "inner", spread_by=["one"]
                )
            )
    candidates = (
        union_all(pair_dfs)
        .selectExpr("least(one, other) AS one", "greatest(one, other) AS other")
        .filter("one <> other")
        .distinct()
    )
    for side, other_side in (("one", "other"), ("other", "one")):
        ids = indexed.selectExpr(f"one AS {side}", f"{RECORD_ID} AS {side}_id")
        candidates = lookup(
            checkpoint(candidates), ids, [side], "inner", spread_by=[other_side]
        )
    ordered_ids = (
        "least(one_id, other_id) AS id_a",
        "greatest(one_id, other_id) AS id_b",
    )
    return candidates.selectExpr(*ordered_ids).filter("id_a <> id_b")


def resolve_entities(
    records: DataFrame, profiles: CheckpointResult, model_path: str
) -> DataFrame:
    """Assign each record a ``cluster_id`` from the connected components of predicted matches.

    A record with no name and no other blocking key cannot be matched and remains a singleton.
    """
    matchable = profiles.rows.filter(F.size(_blocks()) > 0)
    deduped = checkpoint(
        matchable.groupBy("profile").agg(F.min(RECORD_ID).alias("id_a"))
    )
    digest = F.unhex(fingerprint(F.col("profile"))).alias("digest")
    digests = matchable.select(RECORD_ID, digest)
    representatives = deduped.select("id_a", digest)
    duplicates = lookup(
        digests, representatives, ["digest"], "inner", spread_by=[RECORD_ID]
    )
    pairs = generate_candidate_pairs(
        deduped.withColumnRenamed("id_a", RECORD_ID)
    ).unionByName(
        duplicates.selectExpr("id_a", f"{RECORD_ID} AS id_b").filter("id_a <> id_b")
    )
    candidates = checkpoint(pairs.withColumn("pair", F.xxhash64("id_a", "id_b")))
    scored = matching.score(
        matching.compute_pair_features(candidates, profiles, "pair"), model_path
    )
    return assign_clusters(
        records, scored.filter("predicted").selectExpr("id_a AS a", "id_b AS b")
    )


def clusters_to_duplicates(clusters: DataFrame) -> DataFrame:
    """Return the multi-record clusters in the schema that consolidation expects."""
    return clusters.filter("n_records > 1").selectExpr(
        RECORD_ID, "cluster_id AS survivor_id", "n_records"
    )


def _blocks() -> Column:
    """Return the hashed blocking keys of a profile."""

    def hash_fields(index: int, fields: tuple[str, ...]) -> Column:
        values = [matching.field_of(field) for field in fields]
        return F.when(F.concat(*values).isNotNull(), F.xxhash64(F.lit(index), *values))

    def hash_name_parts(words: Column) -> Column:
        bigrams = F.transform(words, lambda word, i: F.array(word, F.get(words, i + 1)))
        without_sizes = F.filter(words, lambda word: ~word.rlike(r"\d"))
        parts = F.filter(
            F.array_append(bigrams, without_sizes), lambda part: F.size(part) > 0
        )
        return F.transform(parts, lambda part: F.xxhash64(F.sort_array(part)))

    blocking_keys = F.concat(
        F.array(*(hash_fields(*entry) for entry in enumerate(BLOCKING_FIELDS))),
        F.transform("profile.words", lambda word: F.xxhash64(word)),
        F.flatten(F.transform("profile.names", hash_name_parts)),
    )
    return F.array_distinct(F.array_compact(blocking_keys))
