"""Exact Jaccard self-join on word n-grams, and near-duplicate removal built on it.

Overlaps are computed by ``fragment_overlaps``. Three steps reduce its input without losing any links:

1. Documents with identical n-gram sets are collapsed into one weighted set.
2. A set is pruned if it has too many private (unshared) n-grams to reach the similarity threshold.
3. Private n-grams are dropped. Sets of the same size that are then identical, such as one page with different
   timestamps, are equivalent: they have the same overlap with every other set and are merged into one node.

The remaining nodes of a near-duplicate group are compared in tiles distributed across all tasks. Exact link
counts take time quadratic in the group's distinct nodes. Deduplication only needs connected components, so it
skips pairs that are already connected.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from daybook.llm.corpus import (
    to_keyed_rows,
    to_keyed_texts,
    prefilter_by_bitmap,
    read_corpus_table,
    deduplicate_by_doc_key,
)
from daybook.llm.fragment_overlaps import is_similar
from daybook.llm.ngram_sets import (
    count_private_ngrams,
    build_ngram_sets,
    fingerprint_sets,
)
from daybook.llm.tiling import find_node_components, find_components_with_link_counts
from daybook.operators.skew import salted_join
from daybook.runtime import materialize

FINGERPRINT_COLUMNS = ["high", "low", "size"]
# The fraction of n-grams the prefilter checks, as a multiple of the maximum private fraction of a linked set.
PREFILTER_MARGIN = 2.0
RANK_HASH_BITS = 57


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their ``n``-word shingle sets are at least ``min_pct`` percent similar.

    ``sets_per_block`` controls the size of each unit of work and does not affect the result.
    """

    n: int = 5
    min_pct: int = 80
    sets_per_block: int = 256

    def __post_init__(self):
        if (
            self.n < 1
            or not 0 < self.min_pct <= 100
            or not 0 < self.sets_per_block <= 2048
        ):
            raise ValueError(f"{self} is out of range")


def find_similar_documents(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, its set size (``n_shingles``), the smallest id in its connected component
    (``component_id``) and the number of other rows it is linked to (``n_links``).

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``n`` words has one
    shingle. A null or blank text has no shingles or links and forms its own component. Duplicate rows link
    to each other. Rows with a null id are included, and a component containing only such rows has a null id.
    Shingles are compared by 57-bit hashes, and texts are never truncated.
    """
    members, sets = _group_sets(docs, config, find_components_with_link_counts)
    similar_in_node = when(col("mutual"), col("weight")).otherwise(col("copies"))
    sets = sets.withColumn("n_links", similar_in_node - 1 + coalesce("links", lit(0)))
    groups = sets.groupBy("group").agg(
        F.min("doc.id").alias("least_id"), count("*").alias("sets")
    )
    labelled_sets = salted_join(sets, groups, ["group"], counted_in="sets")
    set_results = labelled_sets.select(
        *FINGERPRINT_COLUMNS, "copies", "least_id", "n_links"
    )
    is_blank = col("size") == 0
    return salted_join(
        members, set_results, FINGERPRINT_COLUMNS, counted_in="copies"
    ).select(
        col("doc.id").alias("doc_id"),
        col("size").alias("n_shingles"),
        when(is_blank, col("doc.id")).otherwise(col("least_id")).alias("component_id"),
        when(is_blank, 0).otherwise(col("n_links")).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row for the first document of each component. Blank texts are not considered near-duplicates."""
    members, sets = _group_sets(docs, config, find_node_components)
    representatives = sets.groupBy("group").agg(F.min("doc").alias("doc")).select("doc")
    retained_keys = representatives.unionByName(
        members.filter("size = 0").select("doc")
    )
    return (
        deduplicate_by_doc_key(to_keyed_rows(docs))
        .join(retained_keys, "doc", "left_semi")
        .select("row.*")
    )


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 90% Jaccard similarity on three-word shingles."""
    return find_similar_documents(
        read_corpus_table(spark, data_dir), SimilarityConfig(n=3, min_pct=90)
    )


def _group_sets(
    docs: DataFrame,
    config: SimilarityConfig,
    join_fn: Callable[[DataFrame, int, int], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each distinct set's first ``doc``, ``group`` and ``join_fn`` output."""
    texts = to_keyed_texts(docs)
    members = materialize(fingerprint_sets(texts, config.n), "set_members")
    distinct = members.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("doc").alias("doc"), count("*").alias("copies")
    )
    sets = materialize(
        distinct.withColumn("set", monotonically_increasing_id()), "sets"
    )

    candidates = materialize(
        _filter_candidate_sets(texts, sets, config), "hopeful_sets"
    )
    ngram_sets = build_ngram_sets(
        deduplicate_by_doc_key(prefilter_by_bitmap(texts, candidates)).join(
            candidates, "doc"
        ),
        config.n,
    )
    ranked_sets = materialize(_rank_shared_ngrams(ngram_sets, config), "trimmed_sets")
    set_classes = ranked_sets.select("set", "kind", "mutual")
    class_nodes = materialize(
        set_classes.join(sets, "set")
        .groupBy("kind")
        .agg(
            F.min("set").alias("node"),
            F.sum("copies").alias("weight"),
            count("*").alias("twins"),
        ),
        "twins",
    )
    nodes = ranked_sets.withColumnRenamed("set", "node").join(
        class_nodes.select("node", "weight"), "node"
    )
    nodes = materialize(nodes.select("node", "size", "weight", "ranks"), "nodes")

    components = join_fn(nodes, config.min_pct, config.sets_per_block)
    linked = salted_join(
        set_classes,
        class_nodes.join(components, "node", "left"),
        ["kind"],
        counted_in="twins",
    )
    group = coalesce("component", when(col("mutual"), col("node")), "set")
    return members, sets.join(linked, "set", "left").withColumn("group", group)


def _filter_candidate_sets(
    texts: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``set`` and ``doc`` of sets with few enough private n-grams to reach the threshold."""
    max_private_pct = 100 - config.min_pct
    sample_fraction = min(PREFILTER_MARGIN * max(max_private_pct, 1) / 100, 1.0)
    total_ngrams = sets.agg(F.sum("size")).first()[0] or 0
    with_counts = sets.join(
        count_private_ngrams(texts, config.n, sample_fraction, total_ngrams),
        "high",
        "left",
    )
    # Counts are keyed by half of the fingerprint, so ignore them when two sets collide on that half.
    is_unique_key = count("*").over(Window.partitionBy("high")) == 1
    private_count = coalesce(when(is_unique_key, col("private")), lit(0))
    flagged = with_counts.withColumn(
        "hopeful", 100 * private_count <= max_private_pct * col("size")
    )
    return flagged.filter("hopeful AND size > 0").select("set", "doc")


def _rank_shared_ngrams(ngram_sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each set's shared n-grams as sorted ``ranks``, dropping sets with too few to reach the threshold.

    The global ordering puts rare n-grams first. Equivalent sets have the same ``kind``, and ``mutual``
    indicates whether they link to each other.
    """
    postings = materialize(ngram_sets, "set_contents").select(
        "set", "size", explode("grams").alias("gram")
    )
    frequencies = (
        postings.groupBy("gram").agg(count("*").alias("holders")).filter("holders > 1")
    )
    rank = shiftleft(floor(log2("holders")), RANK_HASH_BITS) + pmod(
        "gram", 1 << RANK_HASH_BITS
    )
    shared_count = F.size("ranks")
    size = col("size")
    return (
        salted_join(postings, frequencies, ["gram"], counted_in="holders")
        .groupBy("set", "size")
        .agg(sort_array(collect_list(rank)).alias("ranks"))
        .filter(100 * shared_count.cast("long") >= config.min_pct * size)
        .withColumn(
            "kind",
            struct(size, xxhash64("ranks").alias("high"), F.hash("ranks").alias("low")),
        )
        .withColumn(
            "mutual", is_similar(shared_count.cast("long"), size, size, config.min_pct)
        )
    )
