"""Exact Jaccard self-join on word shingles, as a blocked sparse product of the incidence matrix and its transpose.

For a threshold t, set-size bounds prune the product before it is computed:

1. Overlap filtering: a row with n shingles must share t*n of them with other rows. Row blocks request their columns'
   document frequencies from the column blocks. Most rows are pruned here, and the rest keep only their shared columns.
2. Deduplication: rows with the same size and remaining columns, such as exact duplicates or instances of one template,
   collapse into one *equivalence class*.
3. Prefix and positional filtering: the first common column of two matching rows must be among the n - t*n + 1 rarest
   of each, with enough columns from there on for an overlap of t / (1 + t) times their combined size. Similar classes
   are blocked together, and a class is only compared with the blocks for which both conditions can hold.

Each remaining tile of the product is a bounded unit of work. It accumulates overlap counts, discards pairs below the
threshold, and emits one row per class rather than per pair. Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cupel.llm import incidence
from cupel.llm.batches import prepare_workers
from cupel.llm.corpus import (
    filter_duplicates,
    estimate_num_partitions,
    text_key,
    text_or_empty,
)
from cupel.llm.incidence import SimilarityTile
from cupel.operators.graphs import connected_components
from cupel.operators.joins import lookup_join
from cupel.sources.scratch import MaterializedResult, materialize, store

# Per-row overhead added to the text size, so that row blocks of very small documents are also bounded.
_BYTES_PER_ROW = 64
# A column is skewed if its classes fill more than this many blocks; beyond that, two passes are cheaper than one.
_SKEW_FACTOR = 4


class JaccardJoin:
    """Self-join that links documents whose ``width``-word shingle sets have a similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and matching is case-insensitive for ASCII only. A document with fewer than
    ``width`` words yields one shingle; a document without words matches nothing. A task holds about ``block_bytes`` of
    text, or two blocks of classes, each limited to about ``block_side`` rows and ``block_side`` squared entries.
    Neither setting affects the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        *,
        block_bytes: int = 8 * 1024 * 1024,
        block_side: int = 1024,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        prepare_workers(docs.sparkSession)
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self._block_side = block_side
        self._rows = _build_reduced_rows(docs, width, self.threshold, block_bytes)
        self._classes = self._in_blocks(_build_equivalence_classes(self._rows))

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``text_key``, ``n_shingles``, ``component_id``, ``group_size`` and ``kept`` per document.

        ``component_id`` is the smallest id in the connected component. One row with that id is ``kept`` per component.
        """
        labelled = self._classes.frame.join(self._components(), "node", "left")
        matched = labelled.filter(F.isnotnull("component") | self._twins_link())
        classes = materialize(
            matched.selectExpr(
                "twins", "first", "members", "coalesce(component, node) AS component"
            )
        )
        component_stats = classes.groupBy("component").agg(
            F.min("first").alias("first"), F.sum("members").alias("group_size")
        )
        duplicate_groups = lookup_join(
            classes.select("twins", "component"), component_stats, ["component"]
        ).drop("component")
        is_unique = F.isnull("group_size")
        return lookup_join(self._rows, duplicate_groups, ["twins"]).select(
            "doc_id",
            "text_key",
            F.col("size").alias("n_shingles"),
            F.when(is_unique, F.col("doc_id"))
            .otherwise(F.col("first.doc_id"))
            .alias("component_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (is_unique | (F.col("row") == F.col("first.row"))).alias("kept"),
        )

    def link_counts(self) -> DataFrame:
        """Count matches (``n_links``) per ``doc_id``. Like :meth:`pairs`, this computes every tile of a large group."""
        links = (
            self._links(self._all_tiles())
            .groupBy("node")
            .agg(F.sum("links").alias("links"))
        )
        n_links = F.coalesce("links", F.lit(0)) + F.when(
            self._twins_link(), F.col("members") - 1
        ).otherwise(0)
        counts = self._classes.frame.join(links, "node", "left").select(
            "twins", n_links.alias("n_links")
        )
        return lookup_join(self._rows, counts, ["twins"]).selectExpr(
            "doc_id", "coalesce(n_links, 0) AS n_links"
        )

    def members(self) -> DataFrame:
        """Map each ``doc_id`` to its ``class``, for use with :meth:`pairs`. Class ids are specific to this instance."""
        classes = lookup_join(
            self._rows, self._classes.frame.select("twins", "node"), ["twins"]
        )
        return classes.select("doc_id", F.coalesce("node", "row").alias("class"))

    def pairs(self) -> DataFrame:
        """Return each matching ``left_class`` and ``right_class`` with the ``similarity`` shared by all their members.

        A class is paired with itself if it has multiple members that match each other.
        """
        threshold = self.threshold
        inter_class = self._all_tiles().applyInArrow(
            lambda rows: SimilarityTile.multiply(rows, threshold).pairs(),
            incidence.PAIRS,
        )
        intra_class = self._classes.frame.filter(self._twins_link())
        return inter_class.union(
            intra_class.selectExpr("node", "node", "shared / (2 * size - shared)")
        )

    def _components(self) -> DataFrame:
        """Return the connected ``component`` of each ``node`` that matches another.

        A very large group of near-duplicates spans many blocks, which would all be compared pairwise. For such a skewed
        column, the first pass only compares classes with its largest block, which connects most of them. A second pass
        runs the skipped comparisons, except within the column's largest component, where more edges have no effect.
        """
        prefixes = self._shared_prefixes(self._classes)
        skewed_columns = store(
            _aggregate_column_weights(prefixes, "block").filter(
                F.col("weight") > _SKEW_FACTOR * self._block_side**2
            )
        )
        prefixes_with_skew = lookup_join(
            prefixes.drop("weight"), skewed_columns, ["column"]
        )
        first_pass_links = materialize(
            self._links(
                self._tiles(
                    self._classes,
                    prefixes_with_skew,
                    F.col("block") != F.col("heaviest"),
                )
            )
        )
        if not skewed_columns.rows:
            return _merge_tile_components(first_pass_links)

        skewed_nodes = (
            lookup_join(prefixes, skewed_columns, ["column"], "left_semi")
            .select("node")
            .distinct()
        )
        labelled = self._classes.frame.join(skewed_nodes, "node").join(
            _merge_tile_components(first_pass_links), "node", "left"
        )
        labelled = materialize(
            labelled.withColumn("component", F.coalesce("component", "node"))
        )
        # Give large components dedicated blocks, so that the few remaining classes are concentrated in few blocks.
        component_weights = labelled.groupBy("component").agg(
            F.sum("weight").alias("large")
        )
        flagged_classes = lookup_join(
            labelled,
            component_weights.filter(F.col("large") > self._block_side**2),
            ["component"],
        )
        blocking_key = F.xxhash64(
            "anchor", F.when(F.isnotnull("large"), F.col("component"))
        )
        classes = self._in_blocks(flagged_classes.withColumn("anchor", blocking_key))

        skewed_prefixes = lookup_join(
            self._shared_prefixes(classes, "component"),
            skewed_columns,
            ["column"],
            "left_semi",
        )
        skewed_prefixes = lookup_join(
            skewed_prefixes,
            _aggregate_column_weights(skewed_prefixes, "component").drop("weight"),
            ["column"],
        )
        second_pass_links = self._links(
            self._tiles(
                classes, skewed_prefixes, F.col("component") == F.col("heaviest")
            )
        )
        return _merge_tile_components(
            first_pass_links.union(materialize(second_pass_links))
        )

    def _in_blocks(self, classes: DataFrame) -> MaterializedResult:
        """Assign each class a ``block`` by ``anchor``, salting anchors whose total ``weight`` exceeds one block."""
        weighted = classes.withColumn("weight", F.col("shared") + self._block_side)
        num_salts = F.ceil(F.sum("weight") / self._block_side**2).alias("ways")
        shared_anchors = (
            weighted.groupBy("anchor")
            .agg(num_salts, F.count("*").alias("count"))
            .filter("count > 1")
            .drop("count")
        )
        block = F.xxhash64("anchor", F.pmod(F.xxhash64("twins"), "ways"))
        joined = lookup_join(weighted, shared_anchors, ["anchor"])
        return store(
            joined.withColumns(
                {"block": block, "has_company": F.isnotnull("ways")}
            ).drop("ways")
        )

    def _matrix(self, classes: MaterializedResult) -> DataFrame:
        node_columns = self._rows.filter("anchor IS NOT NULL").select(
            F.col("row").alias("node"), "columns"
        )
        return lookup_join(node_columns, classes, ["node"], "inner")

    def _shared_prefixes(
        self, classes: MaterializedResult, *extra_cols: str
    ) -> DataFrame:
        """Return each ``column`` that could be the first one a class shares with a matching class in another block.

        ``rest`` is the number of the class's remaining columns, including this one.
        """
        min_overlap = F.expr(
            f"(size * {self.threshold.numerator} - 1) DIV {self.threshold.denominator} + 1"
        )
        exploded_prefix = F.posexplode(
            F.slice("columns", 1, (F.col("shared") - min_overlap + 1).cast("int"))
        )
        entries = self._matrix(classes).select(
            "*", exploded_prefix.alias("place", "column")
        )
        prefixes = entries.selectExpr(
            "column",
            "node",
            "block",
            "size",
            "weight",
            "shared - place AS rest",
            *extra_cols,
        )
        column_stats = prefixes.groupBy("column").agg(
            F.expr("min(block) <> max(block)"), F.min("size")
        )
        cross_block_columns = (
            column_stats.toDF("column", "spans", "least").filter("spans").drop("spans")
        )
        shared_prefixes = lookup_join(
            prefixes, cross_block_columns, ["column"], "inner"
        )
        return materialize(
            shared_prefixes.filter(
                self._suffices(F.col("rest"), F.col("size") + F.col("least"))
            ).drop("least")
        )

    def _all_tiles(self) -> GroupedData:
        return self._tiles(
            self._classes, self._shared_prefixes(self._classes), F.lit(False)
        )

    def _tiles(
        self, classes: MaterializedResult, prefixes: DataFrame, is_passive: Column
    ) -> GroupedData:
        """Group candidate classes by ``low_block`` and ``high_block``. Two ``is_passive`` entries are never joined."""
        entries = prefixes.withColumn("passive", F.coalesce(is_passive, F.lit(False)))
        compatible_flags = F.explode(
            F.when(F.col("passive"), F.lit([False])).otherwise(F.lit([False, True]))
        )
        block_bounds = (
            entries.withColumn("passive", compatible_flags)
            .groupBy("column", "passive", F.col("block").alias("other"))
            .agg(F.min("size").alias("least"), F.max("rest").alias("most"))
        )
        can_match = self._suffices(
            F.least("rest", "most"), F.col("size") + F.col("least")
        )
        inter_block = (
            lookup_join(entries, block_bounds, ["column", "passive"], "inner")
            .filter(can_match)
            .filter("block <> other")
        )
        intra_block = classes.frame.filter("has_company").select("node", "block")
        candidates = inter_block.select("node", "other").distinct().union(intra_block)

        tile_keys = [
            F.least("block", "other").alias("low_block"),
            F.greatest("block", "other").alias("high_block"),
        ]
        tile_rows = lookup_join(self._matrix(classes), candidates, ["node"], "inner")
        return tile_rows.select(
            *tile_keys, "block", "node", "members", "size", "columns"
        ).groupBy("low_block", "high_block")

    def _links(self, tiles: GroupedData) -> DataFrame:
        threshold = self.threshold
        return tiles.applyInArrow(
            lambda rows: SimilarityTile.multiply(rows, threshold).links(),
            incidence.LINKS,
        )

    def _twins_link(self) -> Column:
        return (F.col("members") > 1) & self._suffices(
            F.col("shared"), 2 * F.col("size")
        )

    def _suffices(self, overlap: Column, combined_size: Column) -> Column:
        return (
            overlap * self.threshold.denominator
            >= (combined_size - overlap) * self.threshold.numerator
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each :class:`JaccardJoin` group."""
    return filter_duplicates(
        docs, JaccardJoin(docs, width, threshold).groups().filter("group_size > 1")
    )


def _build_reduced_rows(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Apply :func:`incidence.reduce_rows` to all documents and add a unique ``row`` id.

    A row block requests each column once, so a shingle costs one entry per block however many documents contain it.
    Texts are smaller than their shingles, so they are shuffled once and shingled twice.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    total_bytes = texts.agg(
        F.sum(F.octet_length("text").cast("bigint") + _BYTES_PER_ROW)
    ).first()[0]
    num_blocks = estimate_num_partitions(
        docs.sparkSession, total_bytes or 0, block_bytes
    )
    row_block = F.pmod(
        F.xxhash64("doc_id", "text", F.spark_partition_id()), F.lit(num_blocks)
    ).cast("int")
    partitioned = texts.withColumn("row_block", row_block).repartitionById(
        num_blocks, "row_block"
    )

    requests = partitioned.groupBy("row_block").applyInArrow(
        lambda block: incidence.request_frequencies(block, width, num_blocks),
        incidence.REQUESTS,
    )
    grouped_requests = requests.repartitionById(num_blocks, "column_block").groupBy(
        "column_block"
    )
    responses = grouped_requests.applyInArrow(
        lambda table: incidence.answer_frequencies(table), incidence.ANSWERS
    )
    grouped_responses = responses.repartitionById(num_blocks, "row_block").groupBy(
        "row_block"
    )
    cogrouped = (
        partitioned.withColumn("text_key", text_key())
        .groupBy("row_block")
        .cogroup(grouped_responses)
    )
    rows = cogrouped.applyInArrow(
        lambda block, ranks: incidence.reduce_rows(block, ranks, width, threshold),
        incidence.ROWS,
    )
    return materialize(rows.withColumn("row", F.monotonically_increasing_id()))


def _build_equivalence_classes(reduced_rows: DataFrame) -> DataFrame:
    """Return one row per ``twins`` signature, with the ``node`` that stores its columns and its ``first`` member."""
    return materialize(
        reduced_rows.filter("twins IS NOT NULL")
        .groupBy("twins", "size", "shared")
        .agg(
            F.count("*").alias("members"),
            F.max("anchor").alias("anchor"),
            F.min(F.when(F.isnotnull("anchor"), F.col("row"))).alias("node"),
            F.min(
                F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key", "row")
            ).alias("first"),
        )
    )


def _aggregate_column_weights(prefixes: DataFrame, group_col: str) -> DataFrame:
    """Return the total ``weight`` per ``column`` and, as ``heaviest``, the ``group_col`` value that contributes most."""
    group_weights = prefixes.groupBy("column", group_col).agg(
        F.sum("weight").alias("weight")
    )
    heaviest = F.max(F.struct("weight", group_col))[group_col].alias("heaviest")
    return group_weights.groupBy("column").agg(
        F.sum("weight").alias("weight"), heaviest
    )


def _merge_tile_components(tile_links: DataFrame) -> DataFrame:
    """Merge per-tile components globally. Tiles already connect most nodes, so only the graph of roots is processed."""
    min_roots = store(tile_links.groupBy("node").agg(F.min("root").alias("leader")))
    components = connected_components(
        lookup_join(tile_links, min_roots, ["node"]), "leader", "root"
    )
    labelled = lookup_join(
        min_roots.frame, components.withColumnRenamed("node", "leader"), ["leader"]
    )
    return labelled.selectExpr("node", "coalesce(component, leader) AS component")
