"""Exact similarity joins. Signature-based blocking generates candidate pairs with no false negatives."""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedeps.operators.skew import join_skewed, tiled_join, tiled_self_join
from lakedeps.scratch import materialize

MAX_EDIT_DISTANCE = 2

_NUM_SEGMENTS = 5

# Hot signature threshold: a signature with more names than this on both sides is refined before names are compared.
_CROWD = 32

# Sets up to this size use pairs of rare items as signatures; larger sets use single items.
_MAX_PAIR_SIGNATURE_SET_SIZE = 100

# Floating-point tolerance that keeps a product such as 0.8 * 15 from being rounded up to 13.
_EPSILON = 1e-9


def edit_distance_join(queries: DataFrame, names: DataFrame) -> DataFrame:
    """Return ``query``, ``name`` and ``distance`` for all pairs within a Levenshtein distance of two.

    Both inputs have one column of distinct strings. Two edits affect at most two of a name's five
    segments, so the name and the query share a signature built from the other three. Lake names have
    many common substrings, which makes some signatures hot. For those, the two omitted segments must also
    match after deleting up to two characters from each side, which only holds for near-identical names.
    """
    delta_range = range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
    length_deltas = [
        (a, b)
        for a, b in product(delta_range, delta_range)
        if abs(a) + abs(b) <= MAX_EDIT_DISTANCE
    ]
    query_signatures = _segment_signatures(
        queries.toDF("text"), length_deltas
    ).withColumn("is_query", F.lit(True))
    name_signatures = _segment_signatures(names.toDF("text"), [(0, 0)]).withColumn(
        "is_query", F.lit(False)
    )
    signatures = query_signatures.union(name_signatures)
    smaller_side = F.expr(
        "least(count_if(is_query), count_if(NOT is_query)) AS smaller_side"
    )
    shared_signatures = (
        signatures.groupBy("signature").agg(smaller_side).filter("smaller_side > 0")
    )
    variants = F.when(
        F.col("smaller_side") > _CROWD, _deletion_hashes("gaps")
    ).otherwise(F.array(F.lit(0)))
    refined = join_skewed(signatures, shared_signatures, "signature").withColumn(
        "variant", F.explode(variants)
    )
    blocking_keys = materialize(
        refined.select("is_query", "text", "signature", "variant")
    )
    candidates = join_skewed(
        blocking_keys.filter("is_query").selectExpr(
            "signature", "variant", "text AS query"
        ),
        blocking_keys.filter("NOT is_query").selectExpr(
            "signature", "variant", "text AS name"
        ),
        ["signature", "variant"],
    )
    distances = candidates.select(
        "query",
        "name",
        F.levenshtein("query", "name", MAX_EDIT_DISTANCE).alias("distance"),
    )
    return distances.filter("distance >= 0").distinct()


def _segment_signatures(
    texts: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Return one signature per text, pair of omitted segments ``i`` and ``j``, and candidate change in their lengths."""
    layouts_sql = ", ".join(
        f"({i}, {j}, {a}, {b})"
        for i, j in combinations(range(_NUM_SEGMENTS), 2)
        for a, b in length_deltas
    )
    with_layouts = texts.selectExpr("text", "length(text) AS size").selectExpr(
        "*", f"inline(array({layouts_sql})) AS (i, j, i_growth, j_growth)"
    )
    original_length = "(size - i_growth - j_growth)"
    segment_bounds = with_layouts.selectExpr(
        "*",
        f"i * {original_length} DIV {_NUM_SEGMENTS} AS i_start",
        f"(i + 1) * {original_length} DIV {_NUM_SEGMENTS} + i_growth AS i_end",
        f"j * {original_length} DIV {_NUM_SEGMENTS} + i_growth AS j_start",
        f"(j + 1) * {original_length} DIV {_NUM_SEGMENTS} + i_growth + j_growth AS j_end",
    ).filter(f"{original_length} >= 0 AND i_start <= i_end AND j_start <= j_end")
    retained_segments = "left(text, i_start), substr(text, i_end + 1, j_start - i_end), substr(text, j_end + 1)"
    return segment_bounds.selectExpr(
        "text",
        f"xxhash64({original_length}, i, j, {retained_segments}) AS signature",
        "substr(text, i_start + 1, i_end - i_start) || substr(text, j_start + 1, j_end - j_start) AS gaps",
    )


def _deletion_hashes(text: str) -> Column:
    """Hash every variant of ``text`` with up to two characters deleted. Positions past the end delete nothing."""
    return F.expr(f"""
        array_distinct(flatten(transform(sequence(1, length({text}) + 1), a ->
            transform(sequence(a + 1, length({text}) + 2), b ->
                xxhash64(left({text}, a - 1) || substr({text}, a + 1, b - a - 1) || substr({text}, b + 1))))))
    """)


def jaccard_self_join(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``first``, ``second`` and ``jaccard`` for all id pairs with a Jaccard similarity of at least ``threshold``.

    ``sets`` has an ``id`` and its distinct ``items``. Identical sets are deduplicated before comparison.
    Candidates come from prefix filtering: with items sorted by ascending frequency, two similar sets share two
    items in their prefixes. Only sets sharing such a pair are compared, so very common items generate no candidates.
    """
    hashed_sets = materialize(
        sets.withColumn(
            "set_id", F.unhex(F.sha2(F.to_json(F.sort_array("items")), 256))
        )
    )
    ids = hashed_sets.select("set_id", "id")
    distinct_sets = materialize(
        hashed_sets.select("set_id", "items").dropDuplicates(["set_id"])
    )

    pairs = _candidate_pairs(
        materialize(_prefix_signatures(distinct_sets, threshold)), threshold
    )
    for side in ("one", "other"):
        pairs = join_skewed(
            pairs, distinct_sets.toDF(f"{side}_set", side), f"{side}_set"
        )
    jaccard = F.expr(
        "size(array_intersect(one, other)) / size(array_union(one, other))"
    )
    similar_pairs = pairs.select(
        "one_set", "other_set", jaccard.alias("jaccard")
    ).filter(F.col("jaccard") >= threshold)
    for side in ("one", "other"):
        similar_pairs = join_skewed(
            similar_pairs, ids.toDF(f"{side}_set", side), f"{side}_set"
        )

    identical_pairs = tiled_self_join(ids, "set_id", "id").selectExpr(
        "first", "second", "1D AS jaccard"
    )
    return identical_pairs.union(
        similar_pairs.selectExpr("least(one, other)", "greatest(one, other)", "jaccard")
    )


def _prefix_signatures(distinct_sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix signatures.

    ``most`` is an upper bound on the overlap with any set whose first shared items are those of the signature.
    """
    items = distinct_sets.selectExpr(
        "set_id", "size(items) AS size", "explode(items) AS item"
    )
    shared_items = join_skewed(
        items, items.groupBy("item").count().filter("count > 1"), "item"
    )
    items_by_frequency = "sort_array(collect_list(struct(count, item))).item AS shared"
    sorted_sets = shared_items.groupBy("set_id", "size").agg(F.expr(items_by_frequency))

    min_overlap = f"CAST(ceil(size * {threshold!r}D - {_EPSILON}) AS INT)"
    eligible_sets = sorted_sets.selectExpr(
        "*", f"{min_overlap} AS needed", f"size(shared) - {min_overlap} AS spare"
    ).filter("spare >= 0")
    item_signatures = "transform(slice(shared, 1, spare + 1), (a, i) -> struct(xxhash64(a), size(shared) - i))"
    pair_signatures = """flatten(transform(slice(shared, 1, spare + 2), (b, j) ->
        transform(slice(shared, 1, j), a -> struct(xxhash64(a, b), size(shared) - j + 1))))"""
    return eligible_sets.selectExpr(
        "set_id",
        "size",
        f"""inline(concat(
            IF(size > {_MAX_PAIR_SIGNATURE_SET_SIZE} OR needed < 2, {item_signatures}, array()),
            IF(needed <= {_MAX_PAIR_SIGNATURE_SET_SIZE}, {pair_signatures}, array()))) AS (signature, most)""",
    )


def _candidate_pairs(signatures: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs of sets that share a signature and whose overlap upper bound can meet the threshold.

    The bound is checked per class of equal ``size`` and ``most`` before any sets are paired. Tables created
    from one template, each with too many unique columns, are therefore never paired, however many there are.
    """
    classes = (
        signatures.groupBy("signature", "size", "most")
        .count()
        .toDF("signature", "its_size", "its_most", "sets")
    )
    can_meet_threshold = f"least(most, its_most) / (size + its_size - least(most, its_most)) >= {threshold!r}D"
    is_canonical_order = "(its_size, its_most) < (size, most) OR (its_size = size AND its_most = most AND sets > 1)"
    probes = (
        join_skewed(signatures, classes, "signature")
        .filter(can_meet_threshold)
        .filter(is_canonical_order)
    )
    pairs = tiled_join(
        materialize(
            probes.selectExpr(
                "xxhash64(signature, its_size, its_most) AS class", "set_id AS one"
            )
        ),
        signatures.selectExpr(
            "xxhash64(signature, size, most) AS class", "set_id AS other"
        ),
        "class",
    )
    non_self_pairs = pairs.filter("one != other")
    return non_self_pairs.selectExpr(
        "least(one, other) AS one_set", "greatest(one, other) AS other_set"
    ).distinct()
