"""Skew handling for hot keys, whose posting lists are too long to send to every query.

For an article that a third of the customers buy, the cost would be quadratic in the number of
customers. Any number of *hot* keys can be handled in three steps without losing a match:

1. Each item stores a *profile* of its hot-key cells. For an item found through any other key, the
   profile supplies the rest of the dot product.
2. A single hot key already gives a query ``k`` matches, which set a score threshold (``floor``).
3. By the Cauchy-Schwarz inequality, an item that shares only hot keys can reach the threshold
   only if much of its norm lies in them (the prefix bound of Anastasiu and Karypis, 2014).
   Hot-key lists are sorted by that prefix norm, and a query scans only as far as the bound allows.

A *wide* item, such as an account that buys everything, would have too long a profile. Its hot-key
cells go in separate posting lists instead, which every query with the key reads.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    length,
    lit,
    nth_value,
    pmod,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from retailrec.functions.numbers import BILLION
from retailrec.operators.joins import fits_in_broadcast, join_dimension
from retailrec.operators.ranking import rank_in_many_groups, top_k
from retailrec.operators.search.cells import CELL_COLUMNS, PAGE_SIZE
from retailrec.operators.search.tally import MatchScorer
from retailrec.operators.sieve import KeyBloomFilter
from retailrec.runtime import stage

# Empty rather than null: Spark converts nested null arrays to Arrow in quadratic time.
EMPTY_PROFILE = "CAST(array() AS ARRAY<STRUCT<key: LONG, value: LONG>>)"

# Page group (``chapter``) number reserved for a key's wide items.
WIDE = 0


class HotKeyIndex:
    """An index of hot keys. All per-key state is stored in DataFrames and accessed through joins.

    Args:
        items: The cells of all items.
        rules: The match criteria.
        size: The item count (``height``) above which a key is hot, and how many queries may share
            one replica of a page.
        profile_length: The number of hot-key cells above which an item is wide.
    """

    def __init__(
        self, items: DataFrame, rules: MatchScorer, size: int, profile_length: int
    ) -> None:
        self._rules, self._size = rules, size
        self.is_crowded = col("height") > size
        profile = sort_array(collect_list(struct("key", "value"))).alias("profile")
        profiles = items.filter(self.is_crowded).groupBy("id", "scale").agg(profile)
        profiles = stage(profiles.filter(F.size("profile") <= profile_length))
        cells = _with_profiles(items, profiles.drop("scale"))
        cells = cells.withColumn("profile", coalesce("profile", expr(EMPTY_PROFILE)))
        self._cells = stage(cells, "zstd")
        hot_cells = self._cells.filter(self.is_crowded)
        is_wide = F.size("profile") == 0
        self._listed = stage(
            self._with_reach(self._needed(hot_cells.filter(~is_wide), profiles))
        )
        self._pages = stage(_paginate(self._listed, hot_cells.filter(is_wide)))

    def rewrite(self, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return query and item cells with a separate join key for each page of a hot-key list.

        Frequently requested pages are replicated under salted keys, so no resulting key is hot.
        """
        requests = stage(self._chapters_to_read(queries))
        demand = requests.groupBy("chapter").agg(count("*").alias("readers"))
        demand = stage(demand.withColumn("copies", ceil(col("readers") / self._size)))
        probes = join_dimension(requests, demand, "chapter", counts="readers")
        probes = probes.withColumn("copy", pmod(F.hash("id"), "copies"))
        probes = probes.withColumn("page", explode(sequence("first", "last")))
        salts = explode(sequence(lit(0), col("copies") - 1))
        replicas = join_dimension(self._pages, demand, "chapter").withColumn(
            "copy", salts
        )
        return self._rekeyed(queries, probes), self._rekeyed(self._cells, replicas)

    def _rekeyed(self, cells: DataFrame, paged: DataFrame) -> DataFrame:
        """Union the non-hot cells, as page 0, with the paged cells under a composite join key."""
        regular = cells.filter(~self.is_crowded).withColumns(
            {"page": lit(0), "copy": lit(0)}
        )
        combined = regular.union(
            paged.withColumn("height", lit(PAGE_SIZE)).select(regular.columns)
        )
        return combined.withColumn("key", struct("key", "page", "copy")).select(
            cells.columns
        )

    def _needed(self, cells: DataFrame, profiles: DataFrame) -> DataFrame:
        """Keep only the lowest IDs per profile and scale, since such items are interchangeable.

        If queries may have exclusions, the number they need is unknown, so all items are kept.
        """
        if not self._rules.skip_self:
            return cells
        representatives = top_k(
            profiles, ["scale", "profile"], ["id"], (self._rules.k or 0) + 1
        )
        return cells.join(representatives, "id", "left_semi")

    def _with_reach(self, cells: DataFrame) -> DataFrame:
        """Add prefix norms and keep the hot cells that can be a match's least frequent shared key.

        Normalised by the scale, ``weight`` is the cell's value, and ``reach`` is the norm of the
        cell and the vector's cells with more frequent keys. Such a match scores at most
        reach x reach. Vectors with the same key signature (``ladder``) share the cell's key and
        as many other keys as a match requires.
        """
        by_frequency = Window.partitionBy("id").orderBy(desc("height"), "key")
        prefix = by_frequency.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        first_keys = (
            nth_value("key", n).over(prefix) for n in range(1, self._rules.min_dot)
        )
        prefix_stats = {
            "place": row_number().over(by_frequency),
            "weight": col("value") / sqrt("scale"),
            "reach": sqrt(F.sum(F.pow("value", 2)).over(prefix) / col("scale")),
            "ladder": array(*first_keys, "key"),
        }
        ordered = cells.filter(col("value") > 0).withColumns(prefix_stats)
        return ordered.filter(col("place") >= self._rules.min_dot)

    def _chapters_to_read(self, queries: DataFrame) -> DataFrame:
        """Join each hot query cell to the page groups (``first`` to ``last``) it must scan."""
        page_groups = self._pages.groupBy("key", "chapter").agg(
            F.max("reach").alias("best"),
            F.min("page").alias("first"),
            F.max("page").alias("last"),
        )
        page_groups = stage(page_groups)
        is_wide = col("chapter.number") == WIDE
        cells = queries.filter(self.is_crowded)
        bounded = self._with_floor(stage(self._with_reach(cells)), queries)
        # A slightly lower score may round to the same number of billionths and win the tie.
        is_candidate = (
            col("reach") * col("best") >= col("floor") * (1 - 1e-12) - 2 / BILLION
        )
        columns = [*CELL_COLUMNS, "chapter", "first", "last"]
        requests = join_dimension(bounded, page_groups.filter(~is_wide), "key").filter(
            is_candidate
        )
        wide_requests = join_dimension(cells, page_groups.filter(is_wide), "key")
        return requests.select(columns).union(wide_requests.select(columns))

    def _with_floor(self, cells: DataFrame, queries: DataFrame) -> DataFrame:
        """Add ``floor``, a lower bound on each query's match scores, to its hot-key cells."""
        min_score = lit(self._rules.min_score / BILLION)
        k = self._rules.k
        if k is None:
            return cells.withColumn("floor", min_score)
        exclusions = (
            queries.filter("value < 0")
            .groupBy("id")
            .agg(F.sum("height").alias("vetoed"))
        )
        max_excluded = coalesce("vetoed", lit(int(self._rules.skip_self)))
        cells = cells.join(exclusions, "id", "left").withColumn(
            "rung", _select_threshold_level(max_excluded)
        )
        cells = join_dimension(cells, self._rungs(), "rung", "left")
        bound = F.max(col("weight") * col("least") * self._rules.min_dot)
        return cells.withColumn(
            "floor", greatest(min_score, bound.over(Window.partitionBy("id")))
        )

    def _rungs(self) -> DataFrame:
        """Return each key signature's minimum weight among its top ``k`` + 0, 1, 3, 7... items."""
        cells = self._listed.select("ladder", "id", "weight")
        ranked = rank_in_many_groups(cells, "ladder", [desc("weight"), "id"])
        num_extra = col("rank") - self._rules.k
        levels = ranked.filter(
            (num_extra >= 0) & (num_extra.bitwiseAND(num_extra + 1) == 0)
        )
        return stage(
            levels.select(
                _select_threshold_level(num_extra).alias("rung"),
                col("weight").alias("least"),
            )
        )


def _with_profiles(items: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each item's ``profile`` to its cells, avoiding a shuffle for items without one."""
    if fits_in_broadcast(profiles):
        return join_dimension(items, profiles, "id", "left")
    flagged = KeyBloomFilter(profiles, "id").mark(items, "_caught")
    joined = join_dimension(flagged.filter("_caught"), profiles, "id", "left")
    return joined.unionByName(
        flagged.filter("NOT _caught"), allowMissingColumns=True
    ).drop("_caught")


def _select_threshold_level(num_extra: Column) -> Column:
    """Return the key signature's first level with at least ``num_extra`` items beyond ``k``."""
    level = when(num_extra > 0, length(F.bin(num_extra))).otherwise(0)
    return struct("ladder", level.alias("number"))


def _paginate(profiled_cells: DataFrame, wide_cells: DataFrame) -> DataFrame:
    """Paginate hot-key lists by descending prefix norm, in page groups that double in length.

    A profiled cell only generates candidate pairs; its value is already in the profile.
    Wide items keep their values, on pages with negative numbers.
    """
    columns = [*wide_cells.columns, "reach"]
    cells = profiled_cells.withColumn("value", lit(0)).select(columns)
    cells = cells.union(wide_cells.withColumn("reach", lit(math.inf)))
    is_wide = col("reach") == math.inf
    keyed_cells = cells.withColumn("shelf", struct("key", is_wide.alias("wide")))
    page_number = ceil(col("rank") / PAGE_SIZE)
    page_group = (
        when(is_wide, WIDE).otherwise(length(F.bin(page_number))).alias("number")
    )
    return rank_in_many_groups(keyed_cells, "shelf", [desc("reach"), "id"]).select(
        *columns,
        when(is_wide, -page_number).otherwise(page_number).alias("page"),
        struct("key", page_group).alias("chapter"),
    )
