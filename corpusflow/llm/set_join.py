"""Cluster texts with an exact set similarity join using grouped prefix filtering.

If two sets are similar, their *prefixes* of rarest tokens overlap. Sets with the same size and
prefix form a *group*, which is filtered once for all its members (Bouros, Ge and Mamoulis, 2012).

Finding connected components needs only a small subset of the similar pairs. Each set is therefore
first compared with a few *pivots*, which connects large clusters of near duplicates in linear time.
The join then considers only pairs from different components, and checks all that could be similar.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    log2,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from corpusflow.llm.frames import join_on_integer_key, text_key
from corpusflow.operators.graphs import connected_components
from corpusflow.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

# The prefilter extends each prefix by this fraction of the set and requires corresponding overlap.
_PREFILTER_MARGIN = Fraction(1, 10)
_NUM_PIVOTS = 3
# Resample pivots while the join would produce more than this many candidates per set and token.
_MIN_CANDIDATES_FOR_PIVOTS = 16


@dataclass(frozen=True)
class Jaccard:
    """A Jaccard similarity threshold, evaluated with integer arithmetic."""

    threshold: float

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of tokens a set must share with any similar set."""
        return _ceil_fraction(size, self._ratio)

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets with the given sizes and overlap meet the threshold."""
        return overlap >= _ceil_fraction(
            size + other_size, self._ratio / (1 + self._ratio)
        )

    def length_partition(self, size: Column) -> Column:
        """Return a set's size bucket. Similar sets fall in the same or adjacent buckets."""
        return floor(log(size) / math.log(1.01 / self.threshold))


def cluster_similar_texts(
    texts: DataFrame, tokens: Column, similarity: Jaccard
) -> DataFrame:
    """Cluster the distinct texts in a DataFrame of ``doc_id`` and non-null ``text``.

    ``tokens`` must compute the token set of ``text`` as ascending 64-bit hashes. Returns a
    materialized DataFrame with one row per distinct text: its ``key``, its set ``size``, and
    ``component_id``, the minimum ``doc_id`` in its connected component of similar sets.
    ``component_key`` is the key of that document's text.
    """
    size = col("size")
    min_overlap = similarity.least_overlap(size)
    probe = F.slice(
        "tokens", 1, size - min_overlap + _ceil_fraction(size, _PREFILTER_MARGIN)
    )
    texts = texts.withColumn("key", text_key(col("text")))
    distinct_texts = materialize(
        texts.withColumn("tokens", tokens)
        .withColumn("size", F.size("tokens").cast("long"))
        .select("key", "doc_id", "size", probe.alias("probe"))
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            *(first(c).alias(c) for c in ("size", "probe")),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    candidates = materialize(_prefilter_candidates(distinct_texts, similarity))
    contents = texts.groupBy("key").agg(first("text").alias("text"))
    token_sets = materialize(
        contents.join(candidates, "key").select("id", tokens.alias("tokens"))
    )
    sets = materialize(_build_prefixes(token_sets, similarity))
    drop_materialized(candidates, token_sets)

    members = _find_components(sets, similarity)
    labelled = distinct_texts.join(members, "id", "left").select(
        "key", "size", "doc_id", coalesce("component", "id").alias("component")
    )
    first_doc = F.min(struct(isnull("doc_id"), "doc_id", "key")).alias("first")
    result = materialize(
        join_on_integer_key(
            labelled, labelled.groupBy("component").agg(first_doc), "component"
        ).select(
            "key",
            "size",
            col("first.doc_id").alias("component_id"),
            col("first.key").alias("component_key"),
        )
    )
    drop_materialized(distinct_texts, sets, members)
    return result


def _ceil_fraction(count: Column, ratio: Fraction) -> Column:
    """Compute ``ceil(count * ratio)`` with integer arithmetic."""
    scaled = count.cast("long") * ratio.numerator + ratio.denominator - 1
    return call_function("div", scaled, lit(ratio.denominator))


def _prefilter_candidates(distinct_texts: DataFrame, similarity: Jaccard) -> DataFrame:
    """Return the texts that could have a match, based on a ``probe`` of their lowest hashes.

    Extending prefixes by n tokens guarantees that similar sets share n more prefix tokens (Wang, Li
    and Feng, 2012). Most texts fail this check, so their remaining tokens are never shuffled.
    """
    token_counts = (
        distinct_texts.select("id", explode("probe").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("texts"), F.min("id").alias("id"))
    )
    singleton_counts = (
        token_counts.filter("texts = 1")
        .groupBy("id")
        .agg(F.count("*").alias("private"))
    )
    required_overlap = _ceil_fraction(
        similarity.least_overlap(col("size")), _PREFILTER_MARGIN
    )
    return (
        distinct_texts.filter("size > 0")
        .select("key", "id", (F.size("probe") - required_overlap).alias("spare"))
        .join(singleton_counts, "id", "left")
        .filter("private IS NULL OR private <= spare")
        .select("key", "id")
    )


def _build_prefixes(token_sets: DataFrame, similarity: Jaccard) -> DataFrame:
    """Compute each set's ``size``, ``shared`` tokens, ``prefix`` and ``group``.

    Tokens unique to one set would sort first and never match, so they are dropped, along with sets
    whose prefix contains only such tokens. The remaining tokens encode their log frequency in the
    high bits, so an ascending sort puts the rarest first.
    """
    size = F.size("tokens").alias("size")
    postings = token_sets.select("id", size, "tokens").withColumn(
        "token", explode("tokens")
    )
    frequencies = postings.groupBy("token").count().filter("count > 1")
    ranked_token = shiftleft(floor(log2("count")), 57) + shiftrightunsigned("token", 7)
    prefix_length = F.size("shared") - similarity.least_overlap(col("size")) + 1
    return (
        join_on_integer_key(postings, frequencies, "token")
        .select("id", "size", ranked_token.alias("token"))
        # Each task sees only a few tokens per set, so map-side aggregation would save nothing.
        .repartition("id")
        .groupBy("id", "size")
        .agg(collect_list("token").alias("shared"))
        .filter(prefix_length > 0)
        .withColumn("shared", sort_array("shared"))
        .withColumn("prefix", F.slice("shared", 1, prefix_length))
        .withColumn("group", xxhash64("size", "prefix"))
    )


def _find_components(sets: DataFrame, similarity: Jaccard) -> DataFrame:
    """Return a materialized mapping from set ``id`` to connected ``component``."""
    members = materialize(sets.select("id", "group", col("id").alias("component")))
    index = _build_prefix_index(sets.withColumn("component", col("id")), similarity)
    intermediates, prev_pair_count = [], math.inf
    while True:
        members = _merge(
            members, _pivot_pairs(index, members, len(intermediates)), sets, similarity
        )
        index = _build_prefix_index(sets.join(members.drop("group"), "id"), similarity)
        index, metrics = materialize_with_metrics(
            _cross_class_postings(index, similarity),
            postings=F.sum("members"),
            partners=F.sum(when(col("outsider"), 1.0 * col("members") * col("listed"))),
        )
        intermediates.append(index)
        if not metrics["postings"]:
            break
        if (
            not _MIN_CANDIDATES_FOR_PIVOTS * metrics["postings"]
            < metrics["partners"]
            < prev_pair_count / 2
        ):
            members = _merge(
                members, _candidates(index, members, similarity), sets, similarity
            )
            break
        prev_pair_count = metrics["partners"]
    drop_materialized(*intermediates)
    return members


def _cell_key() -> Column:
    """Return the key of a *cell*: the members of a group that are in the same component."""
    return xxhash64("group", "component").alias("cell")


def _build_prefix_index(sets: DataFrame, similarity: Jaccard) -> DataFrame:
    """Build an inverted index with one row per cell and prefix ``token``.

    ``onward`` is the number of tokens in the set at or after that token.
    """
    cells = sets.groupBy(_cell_key(), "component", "size", "prefix").agg(
        F.count("*").alias("members"), F.min("id").alias("id")
    )
    num_shared = F.size("prefix") + similarity.least_overlap(col("size")) - 1
    # The original text in a cluster of near duplicates has the fewest rare tokens.
    typicality = shiftright(col("prefix")[0], 57) + num_shared / col("size")
    return (
        cells.withColumns({"onward": num_shared, "typical": typicality})
        .select("*", posexplode("prefix").alias("position", "token"))
        .withColumn("onward", col("onward") - col("position"))
        .drop("prefix", "position")
    )


def _pivot_pairs(index: DataFrame, members: DataFrame, seed: int) -> DataFrame:
    """Pair every set with the most typical and a few random sets that share a prefix token."""
    scores = [xxhash64("id", lit(seed), lit(n)) for n in range(_NUM_PIVOTS)]
    scores[0] = (col("typical") * 2**16).cast("long") * 2**32 + shiftright(
        scores[0], 33
    )
    col_names = [(f"draw{n}", f"pivot{n}") for n in range(_NUM_PIVOTS)]
    scored, aggs = index, []
    for (score_col, pivot_col), score in zip(col_names, scores):
        scored = scored.withColumns({score_col: score, pivot_col: col("id")})
        aggs += [
            F.max(score_col).alias(score_col),
            max_by(pivot_col, score_col).alias(pivot_col),
        ]
    token_pivots = scored.groupBy("token").agg(*aggs)
    cell_pivots = (
        join_on_integer_key(index["cell", "token"], token_pivots, "token")
        .groupBy("cell")
        .agg(*aggs)
    )
    return join_on_integer_key(
        members.select("id", _cell_key()), cell_pivots, "cell"
    ).select(
        col("id").alias("a"),
        explode(array(*(pivot_col for _, pivot_col in col_names))).alias("b"),
    )


def _cross_class_postings(index: DataFrame, similarity: Jaccard) -> DataFrame:
    """Return postings for tokens that occur in multiple components.

    ``outsider`` flags postings outside the token's largest component. In a similar pair, the first
    common token appears ``early`` in the smaller set, in roughly the first half of its prefix.
    Other postings therefore only need to join with early ones; ``listed`` counts the sets each
    posting joins with. This prunes texts that largely share a template but are not similar.
    """
    index = index.withColumn(
        "early", similarity.reached(*map(col, ("onward", "size", "size")))
    )
    early_members = F.sum(col("early").cast("long") * col("members")).alias(
        "early_members"
    )
    token_stats = (
        index.groupBy("token", "component")
        .agg(F.sum("members").alias("members"), early_members)
        .groupBy("token")
        .agg(
            F.count("*").alias("classes"),
            F.sum("members").alias("listed"),
            F.sum("early_members").alias("early_members"),
            F.max(struct("members", "component"))["component"].alias("largest"),
        )
    )
    fanout = when(col("early"), col("listed")).otherwise(col("early_members"))
    return (
        join_on_integer_key(
            index, token_stats.filter("classes > 1 AND early_members > 0"), "token"
        )
        .withColumns({"outsider": col("component") != col("largest"), "listed": fanout})
        .drop("classes", "largest", "early_members")
    )


def _candidates(index: DataFrame, members: DataFrame, similarity: Jaccard) -> DataFrame:
    """Return all cross-component pairs whose groups pass the length and position filters."""
    index = index.withColumn("lengths", similarity.length_partition(col("size")))
    adjacent_buckets = explode(sequence(col("lengths") - 1, col("lengths") + 1))
    probes = index.filter("outsider").withColumn("lengths", adjacent_buckets)
    early_join_key = explode(array_distinct(array(lit(True), ~col("early"))))
    may_match = similarity.reached(
        least("a.onward", "b.onward"), col("a.size"), col("b.size")
    )
    pairs = (
        probes.alias("a")
        .join(
            index.withColumn("early", early_join_key).alias("b"),
            ["token", "lengths", "early"],
        )
        .filter(
            may_match & (~col("b.outsider") | (col("a.component") < col("b.component")))
        )
        .select(col("a.cell").alias("a"), col("b.cell").alias("b"))
        .distinct()
    )
    for side in "ab":
        expanded = join_on_integer_key(
            pairs, members.select(_cell_key().alias(side), "id"), side
        )
        pairs = expanded.drop(side).withColumnRenamed("id", side)
    return pairs


def _merge(
    members: DataFrame, pairs: DataFrame, sets: DataFrame, similarity: Jaccard
) -> DataFrame:
    """Verify pairs ``(a, b)``, merge the components of matches, and materialize the members."""
    ordered_pair = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    pairs = pairs.filter("a != b").select(*ordered_pair).distinct()
    details = sets.join(members, "id").select("id", "component", "size", "shared")
    for side in "ab":
        side_details = details.toDF(
            side, f"{side}_component", f"{side}_size", f"{side}_shared"
        )
        pairs = join_on_integer_key(pairs, side_details, side)
    overlap = F.size(array_intersect("a_shared", "b_shared"))
    edges = (
        pairs.filter("a_component != b_component")
        .filter(similarity.reached(overlap, col("a_size"), col("b_size")))
        .select(col("a_component").alias("a"), col("b_component").alias("b"))
    )
    labels = connected_components(edges).toDF("component", "merged")
    merged = materialize(
        join_on_integer_key(members, labels, "component", "left").select(
            "id", "group", coalesce("merged", "component").alias("component")
        )
    )
    drop_materialized(members)
    return merged
