"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Candidates come from prefix filtering. With shingles ordered from rare to common, two similar texts
must share a shingle in both prefixes. For each prefix shingle, a text is therefore assigned to the
group of that posting list's leader. Most texts overlap too little to enter any group. Groups are
split into tiles of bounded size, and a T-occurrence search within each tile finds the pairs that
meet the overlap threshold.

Texts are identified by a 128-bit hash and shingles by a 64-bit hash.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepress.llm.components import connected_components
from tidepress.llm.divide_skip import find_similar_sets
from tidepress.llm.frames import (
    fingerprint,
    materialize_with_metrics,
    pack_row,
    unpack_row,
)
from tidepress.llm.shingles import find_shared_shingles, shingle_count, shingle_hashes
from tidepress.operators.joins import Lookup
from tidepress.session import materialize

_TEXT_KEY_COLUMNS = ("key", "check")
_SHINGLES_PER_CHUNK = 1 << 19


class JaccardJoin:
    """Match documents whose `width`-word shingle sets have at least `percent`% Jaccard similarity.

    Words are split on ASCII whitespace, with A-Z lowercased. A text of fewer than `width` words is
    one shingle, and long texts are not truncated. A null or wordless text matches nothing, not even
    its exact duplicates. Every row is a document, even if its `doc_id` is null or duplicated; null
    ids sort last. Empty input gives empty results.

    Groups of more than `texts_per_chunk` texts are searched in chunks of about that size.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 75,
        texts_per_chunk: int = 128,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "The width must be positive and the percentage from 1 to 100."
            )
        self._percent = percent
        key, check = fingerprint(F.col("text"))
        self._docs = pack_row(
            docs, doc_id=F.col("doc_id"), text=F.col("text"), key=key, check=check
        )
        shingle_counts = self._docs.select(
            "doc_id", *_TEXT_KEY_COLUMNS, shingle_count("text", width).alias("size")
        )
        self._rows, row_metrics = materialize_with_metrics(
            shingle_counts, postings=F.sum("size")
        )
        self._texts = materialize(
            self._rows.filter("size > 0")
            .groupBy(*_TEXT_KEY_COLUMNS, "size")
            .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        )
        shared_shingles = find_shared_shingles(
            self._docs.select("key", "text"), width, row_metrics["postings"]
        )
        self._members, group_metrics = materialize_with_metrics(
            self._grouped(shared_shingles, texts_per_chunk), most=F.max("pieces")
        )
        self._has_pieces = group_metrics["most"] > 1
        candidates = self._texts.join(self._members, "key", "left_semi").select(
            *_TEXT_KEY_COLUMNS, "first_id"
        )
        # Fetch each text from its first document only, so exact duplicates don't skew the join key.
        self._sets = materialize(
            Lookup(
                candidates.withColumn("holder", F.xxhash64("first_id")),
                *_TEXT_KEY_COLUMNS,
                "holder",
            )
            .fetch(
                self._docs.select(
                    *_TEXT_KEY_COLUMNS, F.xxhash64("doc_id").alias("holder"), "text"
                )
            )
            .dropDuplicates(list(_TEXT_KEY_COLUMNS))
            .select(
                *_TEXT_KEY_COLUMNS,
                "first_id",
                shingle_hashes("text", width).alias("shingles"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` (the component's lowest id) per document."""
        return (
            self._firsts()
            .join(self._rows)
            .select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("first_id", "doc_id").alias("component_id"),
            )
        )

    def deduplicated(self) -> DataFrame:
        """Return the document with the lowest id in each component, with all its columns."""
        annotated = self._firsts().join(self._docs)
        is_representative = F.expr("key = first_key AND doc_id <=> first_id")
        representatives = annotated.filter(is_representative).dropDuplicates(
            list(_TEXT_KEY_COLUMNS)
        )
        return unpack_row(annotated.filter(F.isnull("first_key"))).union(
            unpack_row(representatives)
        )

    def membership(self) -> DataFrame:
        """Map each `doc_id` with shingles to its `representative`, the lowest id with the same text."""
        representatives = Lookup(
            self._texts.select(*_TEXT_KEY_COLUMNS, "first_id"), *_TEXT_KEY_COLUMNS
        )
        return representatives.join(self._rows, "inner").selectExpr(
            "doc_id", "first_id AS representative"
        )

    def links(self) -> DataFrame:
        """Return all edges between representatives: `doc_id`, a greater `other_id` and `overlap`.

        Unlike the components, this output is quadratic in the size of a near-duplicate cluster.
        """
        chunked = self._members.withColumn("piece", _chunk_id(F.col("pieces")))
        tiles = _assign_tiles(chunked, F.col("pieces")).filter(
            "pieces = 1 OR tile[0] != tile[1]"
        )
        edges = self._search(
            tiles, self._sets.withColumn("component", F.lit(None))
        ).distinct()
        for endpoint in "ab":
            ids = self._sets.selectExpr(
                f"node AS {endpoint}", f"first_id AS id_{endpoint}"
            )
            edges = edges.join(ids, endpoint)
        ordered_ids = F.least("id_a", "id_b").alias("doc_id"), F.greatest(
            "id_a", "id_b"
        ).alias("other_id")
        return edges.select(*ordered_ids, "overlap")

    def _grouped(self, shared_shingles: DataFrame, texts_per_chunk: int) -> DataFrame:
        """Assign texts (`key`) to groups (`leader`), with each group's chunk count (`pieces`) and `hub`.

        `reach` counts a text's shingles from a given posting list onward. If that is the first list
        it shares with another text, `reach` is an upper bound on their overlap.
        """
        percent = self._percent
        max_overlap = F.col("reach")
        size = F.col("size")

        def can_meet_threshold(other_size: Column) -> Column:
            return max_overlap * (100 + percent) >= percent * (size + other_size)

        suffix_window = Window.partitionBy("key").orderBy(
            F.desc("length"), F.desc("leader")
        )
        prefixes = materialize(
            shared_shingles.repartition("key")
            .groupBy("key", "length", "leader")
            .agg(F.sum("weight").alias("weight"))
            .withColumn("reach", F.sum("weight").over(suffix_window))
            .groupBy("key", "leader")
            .agg(F.max("reach").alias("reach"))
            .join(self._texts.select("key", "size"), "key")
            .filter(100 * max_overlap >= percent * size)
        )
        chunks_needed = F.greatest(
            F.count("*") / texts_per_chunk, F.sum(size) / _SHINGLES_PER_CHUNK
        )
        groups = prefixes.groupBy("leader").agg(
            F.count("*").alias("texts"),
            F.ceil(chunks_needed).cast("int").alias("pieces"),
            F.min(F.when(can_meet_threshold(size), size)).alias("smallest"),
            F.max_by("key", max_overlap / size).alias("hub"),
        )
        candidate_groups = groups.filter((F.col("texts") > 1) & F.isnotnull("smallest"))
        members = Lookup(candidate_groups, "leader").join(prefixes, "inner")
        candidates = members.filter(can_meet_threshold(F.col("smallest")))
        return candidates.select("leader", "key", "pieces", "hub")

    def _firsts(self) -> Lookup:
        """Map each text with a near or exact duplicate to its component's `first_id` and `first_key`."""
        linked = self._sets.select("node", *_TEXT_KEY_COLUMNS, "first_id").join(
            self._connected(), "node"
        )
        min_member = F.min(F.struct(F.isnull("first_id"), "first_id", "key")).alias(
            "least"
        )
        annotated = Lookup(
            linked.groupBy("component").agg(min_member), "component"
        ).join(linked)
        texts = self._texts.join(
            annotated.select(*_TEXT_KEY_COLUMNS, "least"),
            list(_TEXT_KEY_COLUMNS),
            "left",
        )
        representatives = texts.filter(
            (F.col("copies") > 1) | F.isnotnull("least")
        ).select(
            *_TEXT_KEY_COLUMNS,
            F.coalesce("least.first_id", "first_id").alias("first_id"),
            F.coalesce("least.key", "key").alias("first_key"),
        )
        return Lookup(representatives, *_TEXT_KEY_COLUMNS)

    def _connected(self) -> DataFrame:
        """Find the component of each linked node without enumerating every edge in a cluster.

        Each chunk is first searched together with its group's hub, which connects most of a
        cluster. Only texts outside a group's largest component are then compared with other chunks.
        """
        num_chunks = F.col("pieces")
        hub_tiles = F.when(F.expr("key = hub"), F.sequence(F.lit(0), num_chunks - 1))
        tiles = self._members.withColumn(
            "tile", F.explode(hub_tiles.otherwise(F.array(_chunk_id(num_chunks))))
        )
        edges = self._search(tiles, self._sets.withColumn("component", F.col("node")))
        components = connected_components(edges)
        if not self._has_pieces:
            return components

        sets = Lookup(components, "node").join(self._sets)
        sets = sets.withColumn("component", F.coalesce("component", "node"))
        large_group_members = materialize(
            self._members.filter(num_chunks > 1).join(sets["key", "component"], "key")
        )
        group_stats = (
            large_group_members.groupBy("leader", "component")
            .count()
            .groupBy("leader")
            .agg(
                F.max_by("component", "count").alias("largest"),
                (1 - F.max("count") / F.sum("count")).alias("stray_share"),
            )
        )
        unresolved_groups = Lookup(group_stats.filter("stray_share > 0"), "leader")
        if unresolved_groups.rows.isEmpty():
            return components
        is_unmerged = F.col("component") != F.col("largest")
        num_unmerged_chunks = F.ceil(num_chunks * F.col("stray_share")).cast("int")
        chunk_id = F.when(is_unmerged, _chunk_id(num_unmerged_chunks)).otherwise(
            num_unmerged_chunks + _chunk_id(num_chunks)
        )
        chunked = unresolved_groups.join(large_group_members, "inner").withColumn(
            "piece", chunk_id
        )
        tiles = _assign_tiles(
            chunked, num_unmerged_chunks + F.when(is_unmerged, num_chunks).otherwise(0)
        )
        new_edges = self._search(tiles.filter("tile[0] != tile[1]"), sets).select(
            "a", "b"
        )
        return connected_components(new_edges.union(components))

    def _search(self, tiles: DataFrame, sets: DataFrame) -> DataFrame:
        """Find edges `(a, b, overlap)` per tile; if `component` is set, only those that merge components."""
        percent = self._percent

        def search_tile(tile: pa.Table) -> pa.Table:
            sizes = pc.list_value_length(tile["shingles"]).to_numpy()
            tile = tile.take(order := np.lexsort((tile["node"].to_numpy(), sizes)))
            component_ids = (
                None
                if tile["component"].null_count
                else tile["component"].to_numpy().copy()
            )
            shingles = pc.list_flatten(tile["shingles"]).to_numpy()
            matches = list(
                find_similar_sets(
                    shingles, sizes[order].tolist(), percent, component_ids
                )
            )
            a, b, overlap = np.array(matches, np.int64).reshape(-1, 3).T
            nodes = tile["node"].to_numpy()
            return pa.table({"a": nodes[a], "b": nodes[b], "overlap": overlap})

        return (
            tiles.select("leader", "tile", "key")
            .join(sets, "key")
            .select(
                "leader", "tile", "node", F.col("component").cast("bigint"), "shingles"
            )
            .groupBy("leader", "tile")
            .applyInArrow(search_tile, "a bigint, b bigint, overlap bigint")
        )


def _chunk_id(num_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("leader", "key"), num_chunks).cast("int")


def _assign_tiles(members: DataFrame, num_chunks: Column) -> DataFrame:
    """Replicate each member to every `tile` pairing its chunk (`piece`) with one below `num_chunks`."""
    chunk_pairs = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_chunks - 1))
    )
    return chunk_pairs.withColumn("tile", F.sort_array(F.array("piece", "other")))
