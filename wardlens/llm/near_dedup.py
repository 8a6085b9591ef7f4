"""Near-duplicate clustering with an LSH forest.

Identical texts collapse to one node. The forest generates candidate pairs, which are verified on
their full shingle sets and merged into connected components. Most pairs in a crowded region are
skipped, which is safe if the region ends up as a single component. Nodes in the remaining crowded
regions go through an exact prefix filter, so that no edge between components is missed.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.columns import get_unused_column_name
from wardlens.llm import prefix_filter
from wardlens.llm.batches import slice_by_bytes
from wardlens.llm.corpus import deduplicate_by_key, spread, text_key, text_or_empty
from wardlens.llm.lsh_forest import MinHasher, find_candidate_neighbours
from wardlens.llm.shingles import JaccardRule
from wardlens.operators.components import connected_components
from wardlens.operators.joins import KeySet, look_up, salted_join
from wardlens.operators.skew import rows_per_task
from wardlens.scratch import stage_to_parquet

# Candidates to verify per node in crowded regions before falling back to the exact prefix filter.
FIRST_TRIES = 2


def find_near_duplicates(
    docs: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and is null only if every
    id in the component is null. A text with no words forms a singleton component. Duplicate rows
    all get the same result; ``drop_near_duplicates`` keeps only one of them.
    """
    sketches, clusters = _cluster_documents(docs, rule)
    component_id = F.coalesce("first_id", "doc_id")
    return look_up(sketches.drop("signature"), clusters, ["node"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Return the row with the smallest id in each component, unchanged."""
    _, clusters = _cluster_documents(docs, rule)
    node_col, component_col, min_id_col = (
        get_unused_column_name(docs, name) for name in clusters.columns
    )
    clusters = clusters.toDF(node_col, component_col, min_id_col)
    joined = look_up(
        docs.withColumn(node_col, text_key()), clusters, [node_col], "left"
    ).drop(node_col)
    singletons = joined.where(F.col(component_col).isNull()).drop(
        component_col, min_id_col
    )
    representatives = joined.where(
        f"{component_col} IS NOT NULL AND doc_id <=> {min_id_col}"
    ).drop(min_id_col)
    return singletons.union(deduplicate_by_key(representatives, component_col))


def _cluster_documents(
    docs: DataFrame, rule: JaccardRule
) -> tuple[DataFrame, DataFrame]:
    """Return row sketches, and ``component`` and ``first_id`` for each ``node`` with duplicates."""
    rows = spread(docs.select(F.col("doc_id").cast("long"), "text"))
    text_bytes = text_or_empty().cast("binary")
    rows = rows.select("doc_id", text_key().alias("node"), text_bytes.alias("text"))
    schema = "doc_id long, node binary, n_shingles long, signature binary"
    sketches = stage_to_parquet(
        rows.mapInArrow(partial(_compute_sketches, rule), schema)
    )
    non_empty = sketches.where("n_shingles > 0")
    components = _find_node_components(rows, non_empty.drop("doc_id").distinct(), rule)

    nodes = non_empty.groupBy("node").agg(
        F.expr("min(doc_id) doc_id"), F.expr("count(*) copies")
    )
    members = nodes.join(components, "node", "left").where(
        "copies > 1 OR component IS NOT NULL"
    )
    members = stage_to_parquet(
        members.withColumn("component", F.coalesce("component", "node"))
    )
    min_ids = stage_to_parquet(
        members.groupBy("component").agg(F.min("doc_id").alias("first_id"))
    )
    return sketches, stage_to_parquet(
        look_up(members.select("node", "component"), min_ids, ["component"])
    )


def _find_node_components(
    rows: DataFrame, signed: DataFrame, rule: JaccardRule
) -> DataFrame:
    candidates = stage_to_parquet(find_candidate_neighbours(signed, rule))
    nodes = candidates.select(
        F.explode(F.array_compact(F.array("node", "other"))).alias("node")
    )
    texts = KeySet(stage_to_parquet(nodes.distinct()), ["node"]).members(
        rows.drop("doc_id")
    )
    texts = stage_to_parquet(texts.distinct())
    edges = _confirmed(
        _select_initial_candidates(candidates.where("other IS NOT NULL")), texts, rule
    )
    components = _find_connected_components(edges)

    crowded_nodes = _with_component(
        candidates.where("other IS NULL").select("region", "node"), components
    )
    regions = crowded_nodes.groupBy("region").agg(
        F.expr("min(component) < max(component) AS is_divided")
    )
    unresolved_nodes = KeySet(
        stage_to_parquet(regions.where("is_divided")), ["region"]
    ).members(crowded_nodes)
    texts = stage_to_parquet(texts.join(unresolved_nodes, "node", "left_semi"))
    if texts.isEmpty():
        return components

    schema = "node binary, size long, shingle long"
    shingles = texts.mapInArrow(partial(_explode_shingles, rule), schema)
    postings = stage_to_parquet(
        prefix_filter.build_prefix_postings(shingles, rule.percent)
    )
    # Verify the likeliest pairs first, so most unmatched nodes avoid scanning a whole component.
    for generate_pairs in (prefix_filter.likeliest_pairs, prefix_filter.possible_pairs):
        pairs = generate_pairs(
            stage_to_parquet(_with_component(postings, components)), rule.percent
        )
        new_edges = _confirmed(pairs, texts, rule)
        if not new_edges.isEmpty():
            components = _find_connected_components(new_edges.union(components))
    return components


def _select_initial_candidates(candidates: DataFrame) -> DataFrame:
    """Select all pairs from uncrowded regions and each node's top-ranked pairs from the rest."""
    symmetric_pairs = candidates.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)", "depth", "crowded"
    )
    pairs = symmetric_pairs.repartition("node").groupBy("node", "other")
    pairs = pairs.agg(
        F.sum("depth").alias("closeness"), F.bool_or("crowded").alias("crowded")
    )
    rank_window = Window.partitionBy("node").orderBy(F.desc("closeness"), "other")
    ranked = pairs.withColumn("place", F.row_number().over(rank_window))
    selected = ranked.where(f"NOT crowded OR place <= {FIRST_TRIES}")
    return selected.selectExpr(
        "least(node, other) node", "greatest(node, other) other"
    ).distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold.

    Both joins are salted because either key can be skewed, e.g. by a large cluster's centre.
    """
    with_text = salted_join(stage_to_parquet(pairs), texts, ["node"])
    with_both_texts = salted_join(
        with_text, texts.toDF("other", "other_text"), ["other"]
    )
    return stage_to_parquet(
        with_both_texts.mapInArrow(
            partial(_verify_candidate_pairs, rule), "node binary, other binary"
        )
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` to its ``component``, merging within each partition first."""
    n_partitions = edges.count() // rows_per_task(edges.sparkSession) + 1
    star_edges = stage_to_parquet(
        edges.repartition(n_partitions).mapInArrow(
            _find_local_components, "node binary, other binary"
        )
    )
    return (
        star_edges.toDF("node", "component")
        if n_partitions == 1
        else stage_to_parquet(connected_components(star_edges))
    )


def _compute_sketches(
    rule: JaccardRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = MinHasher(rule)
    for docs in (
        batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
    ):
        shingle_sets = list(map(rule.shingles, docs["text"].to_pylist()))
        sketch = {
            "n_shingles": list(map(len, shingle_sets)),
            "signature": list(map(hasher, shingle_sets)),
        }
        yield pa.record_batch(
            {"doc_id": docs["doc_id"], "node": docs["node"], **sketch}
        )


def _explode_shingles(
    rule: JaccardRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
    ):
        shingle_sets = list(map(rule.shingles, docs["text"].to_pylist()))
        sizes = np.array(list(map(len, shingle_sets)))
        row_indices = np.repeat(np.arange(len(docs)), sizes)
        shingles = np.concatenate(shingle_sets).view(np.int64)
        yield pa.record_batch(
            {
                "node": docs["node"].take(row_indices),
                "size": sizes[row_indices],
                "shingle": shingles,
            }
        )


def _verify_candidate_pairs(
    rule: JaccardRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_shingles = lru_cache(maxsize=4)(rule.shingles)
    for pairs in batches:
        is_match = [
            rule.links(get_shingles(text.as_py()), get_shingles(other_text.as_py()))
            for text, other_text in zip(pairs["text"], pairs["other_text"])
        ]
        yield pairs.select(["node", "other"]).filter(pa.array(is_match, pa.bool_()))


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node in its partition-local component, using union-find."""
    parents = {}

    def find_root(node: bytes) -> bytes:
        while parents.setdefault(node, node) != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edges in batches:
        for edge in zip(edges["node"].to_pylist(), edges["other"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
    nodes = list(parents)
    columns = pa.array(nodes, pa.binary()), pa.array(
        list(map(find_root, nodes)), pa.binary()
    )
    yield pa.record_batch(list(columns), ["node", "other"])
