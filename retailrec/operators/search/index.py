"""An inverted index for exact top-k search, regardless of key skew.

The items of each key are packed into posting lists. Each block of queries receives one copy of the
lists for its keys, and a task accumulates the dot products. Hot-key lists are first pruned to the
possible matches, and a query that needs too many products is split across tasks. The sizes below
affect only performance, not results.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from retailrec.operators.joins import join_dimension
from retailrec.operators.ranking import top_k
from retailrec.operators.search import blocks, parcels, tally
from retailrec.operators.search.cells import PAGE_SIZE
from retailrec.operators.search.crowd import HotKeyIndex
from retailrec.operators.sieve import KeyBloomFilter
from retailrec.runtime import stage, get_task_count

cloudpickle.register_pickle_by_value(blocks)
cloudpickle.register_pickle_by_value(parcels)
cloudpickle.register_pickle_by_value(tally)

CROWD_SIZE = 1_000
PROFILE_LENGTH = 128
QUERY_SIZE = 1_000_000

# Products per block, which bounds a task's memory. Each query cell counts as several products.
BLOCK_SIZE = 32_000_000
PRODUCTS_PER_CELL = 12

# Target number of item, profile and query cells per task when building posting lists.
SHARD_SIZE = 1_000_000

# A split query's items are shuffled individually, which costs more, so its parts are smaller than
# the query size limit by this factor.
PARTS_PER_QUERY_SIZE = 20

_CELL_FIELDS = ("id", "value", "scale")


class Index:
    """An inverted index of items with fixed match criteria.

    Args:
        items: Stored cells with positive values. An optional ``width`` is passed on to the matches.
        k: Number of matches per query. ``None`` returns all matches, except that interchangeable
            items have a single representative, which is enough to determine connectivity.
        min_score: The minimum score of a match, in billionths.
        min_shared: The minimum number of shared keys; above 1, all values must be 1.
        self_search: Whether the queries are items, which must not match themselves. Queries may
            contain an ``EXCLUSION_MARKER`` only if this is false.
        crowd_size: The item count (``height``) above which a key is hot.
        profile_length: The maximum number of hot-key cells in an item's profile.
        query_size: The number of products above which a query is split across tasks.
    """

    def __init__(
        self,
        items: DataFrame,
        k: int | None,
        *,
        min_score: int = 1,
        min_shared: int = 1,
        self_search: bool = True,
        crowd_size: int = CROWD_SIZE,
        profile_length: int = PROFILE_LENGTH,
        query_size: int = QUERY_SIZE,
    ) -> None:
        items = _with_long_values(items)
        max_frequency = items.agg(F.max("height")).first()[0]
        self._items, self._query_size = items, query_size
        self._rules = tally.MatchScorer(k, min_score, min_shared, self_search)
        has_hot_keys = (max_frequency or 0) > crowd_size
        self._crowd = (
            HotKeyIndex(items, self._rules, crowd_size, profile_length)
            if has_hot_keys
            else None
        )
        self._fields = [*_CELL_FIELDS, *(["profile"] if has_hot_keys else [])]
        self._fields += ["width"] if "width" in items.columns else []

    def search(self, queries: DataFrame) -> DataFrame:
        """Return matches for stored query cells: ``query``, ``item``, ``dot`` and ``billionths``.

        If ``k`` is set, matches include a ``rank``, with ties broken by lowest ID. Otherwise they
        include the product of both scales as ``scale``.
        """
        queries = _with_long_values(queries)
        probes, entries = self._rewritten(queries)
        cost, num_requests, part_counts = self._workload(probes)
        is_unsplit = isnull("parts")
        is_split = isnotnull("parts")
        queries, probes = (
            _with_part_counts(cells, part_counts) for cells in (queries, probes)
        )
        unsplit = (cells.filter(is_unsplit) for cells in (queries, probes))
        matches = self._in_blocks(*unsplit, entries, cost, num_requests)
        if part_counts is not None:
            probes = stage(probes.filter(is_split))
            entries = KeyBloomFilter(probes, "key").caught(entries)
            messages = self._messages(queries.filter(is_split), probes, entries)
            matches = matches.unionByName(
                self._in_parts(messages), allowMissingColumns=True
            )
        matches = matches.drop("rank" if self._rules.k is None else "scale")
        return matches if "width" in self._fields else matches.drop("width")

    def messages(self, queries: DataFrame) -> DataFrame:
        """Join query cells to the posting lists they scan, whose lengths determine search cost."""
        queries = _with_long_values(queries)
        probes, entries = self._rewritten(queries)
        *_, part_counts = self._workload(probes)
        queries, probes = (
            _with_part_counts(cells, part_counts) for cells in (queries, probes)
        )
        return self._messages(queries, probes, entries)

    def _rewritten(self, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
        return self._crowd.rewrite(queries) if self._crowd else (queries, self._items)

    def _in_blocks(
        self,
        queries: DataFrame,
        probes: DataFrame,
        entries: DataFrame,
        cost: int,
        asks: int,
    ) -> DataFrame:
        """Return ranked matches for unsplit queries, each of which is assigned to one block."""
        cores = queries.sparkSession.sparkContext.defaultParallelism
        num_blocks = cores * (cost // (BLOCK_SIZE * cores) + 1)
        block = pmod(F.hash("id"), lit(num_blocks))
        key_columns = ["key", lit(0).cast("long").alias("page")]
        if self._crowd:
            key_columns = ["key.key", "key.page"]
            entries = entries.filter("key.copy = 0")
        entries = entries.select(*key_columns, *self._fields)
        num_cells = entries.agg(
            F.sum(size("profile") + 1 if self._crowd else lit(1))
        ).first()[0]
        num_shards = cores * (((num_cells or 0) + asks) // (SHARD_SIZE * cores) + 1)
        key_hash = xxhash64("key", col("page").cast("long"))
        shard = pmod(key_hash, lit(num_shards)).alias("task")

        mapper = blocks.BlockMapper(self._rules, tuple(self._fields))
        schema = parcels.PAYLOAD_SCHEMA
        cells = probes.select(block.alias("task"), *key_columns, *_CELL_FIELDS)
        requests = cells.select(shard, "key", "page", block.alias("block"))
        entry_payloads = entries.select(shard, "*").mapInArrow(
            mapper.deal_entries, schema
        )
        sharded = entry_payloads.union(requests.mapInArrow(mapper.deal_asks, schema))
        postings = sharded.repartitionById(num_shards, "task").mapInArrow(
            mapper.send_lists, schema
        )
        if self._crowd:
            hot_cells = queries.filter(self._crowd.is_crowded)
            cells = cells.union(
                hot_cells.select(block, "key", lit(blocks.OWN_CELL), *_CELL_FIELDS)
            )
        payloads = (
            cells.mapInArrow(mapper.deal_cells, schema)
            .union(postings)
            .repartitionById(num_blocks, "task")
        )
        return payloads.mapInArrow(mapper.search, f"{tally.MATCH_SCHEMA}, rank long")

    def _in_parts(self, messages: DataFrame) -> DataFrame:
        """Return matches for split queries by merging the top matches of each part."""
        grouped = (
            messages.drop("key")
            .repartition("id", "part")
            .sortWithinPartitions("id", "part")
        )
        matches = grouped.mapInArrow(self._rules, tally.MATCH_SCHEMA)
        if self._rules.k is None:
            return matches
        return top_k(matches, ["query"], [desc("billionths"), "item"], self._rules.k)

    def _messages(
        self, queries: DataFrame, probes: DataFrame, entries: DataFrame
    ) -> DataFrame:
        routed = self._route(probes.join(self._pack(entries), "key"))
        if not self._crowd:
            return routed
        hot_cells = queries.filter(self._crowd.is_crowded).select(
            *_CELL_FIELDS,
            explode(sequence(lit(0), coalesce("parts", lit(1)) - 1)).alias("part"),
            col("key").alias("crowded_key"),
            *(array().alias(f"{field}s") for field in self._fields),
        )
        routed = routed.withColumn("crowded_key", lit(tally.NO_KEY))
        return routed.unionByName(hot_cells, allowMissingColumns=True)

    def _pack(self, entries: DataFrame) -> DataFrame:
        """Pack each key's entries into parallel arrays, with up to about ``PAGE_SIZE`` per row."""
        bucket = pmod(F.hash("id"), ceil(col("height") / PAGE_SIZE))
        grouped = entries.repartition(
            get_task_count(entries.sparkSession), "key"
        ).groupBy("key", bucket)
        packed = grouped.agg(collect_list(struct(*self._fields)).alias("entries"))
        arrays = (col("entries")[field].alias(f"{field}s") for field in self._fields)
        return packed.select("key", *arrays)

    def _workload(self, probes: DataFrame) -> tuple[int, int, DataFrame | None]:
        """Return the cost and cell count of unsplit queries, and ``parts`` for any split ones."""
        query_stats = probes.groupBy("id").agg(
            F.sum("height").alias("products"), count("*").alias("cells")
        )
        is_large = col("products") > self._query_size
        cost = when(~is_large, col("products") + col("cells") * PRODUCTS_PER_CELL)
        num_cells = when(~is_large, col("cells"))
        total_cost, num_requests, num_large = query_stats.agg(
            F.sum(cost), F.sum(num_cells), count_if(is_large)
        ).first()
        parts = ceil(col("products") / self._query_size * PARTS_PER_QUERY_SIZE).alias(
            "parts"
        )
        part_counts = (
            stage(query_stats.filter(is_large).select("id", parts))
            if num_large
            else None
        )
        return total_cost or 0, num_requests or 0, part_counts

    def _route(self, messages: DataFrame) -> DataFrame:
        """Assign each message a ``part``, exploding those of split queries to one row per item."""
        is_split = isnotnull("parts")
        positions = sequence(lit(1), when(is_split, size("ids")).otherwise(1))
        part = pmod(F.hash(element_at("ids", col("at"))), "parts")
        slices = (
            when(is_split, F.slice(name, col("at"), 1)).otherwise(col(name)).alias(name)
            for name in (f"{field}s" for field in self._fields)
        )
        return messages.withColumn("at", explode(positions)).select(
            "key", *_CELL_FIELDS, coalesce(part, lit(0)).alias("part"), *slices
        )


def _with_long_values(cells: DataFrame) -> DataFrame:
    return cells.withColumns(
        {name: col(name).cast("long") for name in ("key", "value")}
    )


def _with_part_counts(cells: DataFrame, part_counts: DataFrame | None) -> DataFrame:
    """Add the number of ``parts`` each cell's query is split into; null for unsplit queries."""
    if part_counts is None:
        return cells.withColumn("parts", lit(None).cast("long"))
    return join_dimension(cells, part_counts, "id", "left")
