"""Cluster near-duplicate documents using an LSH forest and exact verification.

1. Documents with identical shingle sets are linked to the lowest ID, which then represents them.
2. The forest generates a few candidate neighbours per document. Pairs verified on the full shingle
   sets form connected components, so the number of comparisons is linear in the cluster size.
3. Where a forest root still spans several components, exact prefix filtering finds every pair that
   could link them. There are therefore no false negatives among documents that share a root.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    isnull,
    min_by,
    row_number,
    size,
    struct,
)

from repotally.llm import lsh_forest, shingles
from repotally.llm.columns import select_id_and_text
from repotally.llm.shingles import SimilarityConfig
from repotally.llm.staging import join_ids, staged_job
from repotally.operators.components import connected_components, renamed
from repotally.operators.joins import skew_safe_join
from repotally.workspace import materialise, materialise_with_metrics


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    with_left_text = skew_safe_join(pairs, texts.toDF("a", "text"), ["a"])
    with_both_texts = skew_safe_join(
        with_left_text, texts.toDF("b", "other_text"), ["b"]
    )
    filter_similar = partial(shingles.keep_similar, similarity=similarity)
    return with_both_texts.mapInArrow(filter_similar, "a bigint, b bigint")


def _find_components(edges: DataFrame) -> DataFrame:
    edges, metrics = materialise_with_metrics(edges.filter("a <> b").distinct())
    return connected_components(edges, metrics["rows"])


def _assign_components(df: DataFrame, components: DataFrame) -> DataFrame:
    return renamed(df.withColumn("component", col("doc_id")), "component", components)


def _find_unresolved_docs(forest: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(doc_id, component)`` for documents that share a root with another component."""
    members = _assign_components(forest.select("root", "doc_id"), components)
    roots = members.groupBy("root").agg(
        (F.min("component") < F.max("component")).alias("is_mixed")
    )
    return (
        skew_safe_join(members, roots.filter("is_mixed"), ["root"], "left_semi")
        .drop("root")
        .distinct()
    )


def _prefix_filter_candidates(
    unresolved_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a superset of the similar pairs ``(a, b)`` among ``(doc_id, component, text)`` rows.

    Uses positional prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008). With shingles sorted by
    ascending frequency, the overlap of two sets cannot exceed either suffix starting at their first
    common shingle, so ``reach`` is an upper bound on the other set's size. Shingles are first joined
    at component level, which skips pairs within a component and prunes out-of-bound components early.
    """
    min_percent = similarity.min_percent
    shingle_sets = unresolved_docs.select("doc_id", "component", "text").mapInArrow(
        partial(shingles.list_shingles, similarity=similarity),
        "doc_id bigint, component bigint, shingles array<bigint>",
    )
    postings = materialise(shingle_sets.withColumn("size", size("shingles"))).select(
        "doc_id", "component", "size", explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("uses"),
        (F.min("component") < F.max("component")).alias("crosses"),
    )
    frequency_window = Window.partitionBy("doc_id", "size").orderBy(
        desc("uses"), "shingle"
    )
    prefixes = materialise(
        skew_safe_join(postings, shingle_stats.filter("crosses"), ["shingle"])
        .withColumn("remaining", row_number().over(frequency_window).cast("bigint"))
        .filter(f"100 * remaining >= {min_percent}L * size")
        .withColumn(
            "reach", expr(f"remaining * {100 + min_percent} div {min_percent} - size")
        )
        .select("shingle", "component", "doc_id", "size", "reach")
    )
    index_prefixes = prefixes.filter("reach >= size").toDF(
        "shingle", "other", "b", "b_size", "b_reach"
    )
    component_bounds = index_prefixes.groupBy("shingle", "other").agg(
        F.min("b_size").alias("b_size"), F.max("b_reach").alias("b_reach")
    )
    candidate_filter = (
        "component <> other AND b_size <= least(size, reach) AND size <= b_reach"
    )
    probe_prefixes = (
        skew_safe_join(prefixes, component_bounds, ["shingle"])
        .filter(candidate_filter)
        .drop("b_size", "b_reach")
    )
    pairs = skew_safe_join(probe_prefixes, index_prefixes, ["shingle", "other"]).filter(
        candidate_filter
    )
    return pairs.selectExpr(
        "least(doc_id, b) AS a", "greatest(doc_id, b) AS b"
    ).distinct()


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per ``(doc_id, text)`` row.

    Words are ASCII-lowercased before comparison. ``component_id`` is the minimum ID in the connected
    component, and the document with that ID is marked ``kept``. Text shorter than a shingle counts
    as one shingle; null or blank text has none and never matches. Rows that share an ID are treated
    as one document with the edges of all its texts. A row with a null ID never matches: it has no
    component and is kept. Other columns are ignored.
    """
    texts = select_id_and_text(docs)
    with staged_job(docs.sparkSession) as materialise_output:
        sketches = materialise(
            texts.mapInArrow(
                partial(shingles.sketch, similarity=similarity),
                "doc_id bigint, n_shingles bigint, digest binary,"
                " roots array<bigint>, paths array<bigint>",
            )
        )
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        distinct_sets = materialise(
            valid_sketches.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("copies"),
                *[first(col_name).alias(col_name) for col_name in ("roots", "paths")],
            )
        )
        exact_edges = skew_safe_join(
            valid_sketches.selectExpr("doc_id AS a", "digest"),
            distinct_sets.filter("copies > 1").selectExpr("digest", "doc_id AS b"),
            ["digest"],
        ).drop("digest")

        forest = lsh_forest.build_forest(distinct_sets, similarity.region_size)
        centrality = materialise(lsh_forest.rank_by_centrality(forest))
        texts = materialise(join_ids(texts, centrality, "left_semi").distinct())
        neighbour_edges = _verify_pairs(
            lsh_forest.nearest_pairs(forest, centrality), texts, similarity
        )
        components = _find_components(exact_edges.union(neighbour_edges))

        unresolved_docs = _find_unresolved_docs(forest, components).join(
            texts, "doc_id"
        )
        cross_edges = _verify_pairs(
            _prefix_filter_candidates(unresolved_docs, similarity), texts, similarity
        )
        merged_components = _find_components(
            renamed(renamed(cross_edges, "a", components), "b", components)
        )

        assignments = (
            renamed(components, "component", merged_components)
            .unionByName(merged_components)
            .distinct()
        )
        assignments = assignments.withColumnRenamed("node", "doc_id")
        min_ids = assignments.groupBy("component").agg(F.min("doc_id").alias("least"))
        component_id = coalesce("least", "doc_id")
        return materialise_output(
            skew_safe_join(
                sketches,
                skew_safe_join(assignments, min_ids, ["component"]),
                ["doc_id"],
                "left",
            ).select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster from :func:`near_duplicate_groups`, preserving all columns.

    If several rows share the cluster's minimum ID, ties are broken by ascending text, nulls last.
    """
    rows_per_id = (
        near_duplicate_groups(docs, similarity).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = materialise(
        rows_per_id.filter("doc_id IS NOT NULL AND (NOT kept OR count > 1)")
    )
    first_row = min_by(struct("*"), struct(isnull("text"), "text"))
    tied_docs = join_ids(docs, duplicate_ids.filter("kept"), "left_semi")
    return join_ids(docs, duplicate_ids, "left_anti").union(
        tied_docs.groupBy("doc_id").agg(first_row.alias("row")).select("row.*")
    )
