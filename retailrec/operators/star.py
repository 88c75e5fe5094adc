"""A cleaned star schema view over the three raw tables; writes no output tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, lit, trunc

from retailrec.operators import cleaning
from retailrec.operators.joins import (
    KeySkewEstimator,
    fits_in_broadcast,
    join_dimension,
    join_dimensions,
    join_by_surrogate_key,
    build_surrogate_key,
)
from retailrec.operators.sieve import KeyBloomFilter
from retailrec.operators.splitting import Holdout, get_trading_days
from retailrec.runtime import run_concurrently, stage
from retailrec.settings import HOLDOUT_WEEKS

# Extra lookback added to the initial scan for the latest trading days.
CALENDAR_MARGIN_DAYS = 14


class MasterData:
    """The customer and article dimensions used to validate and enrich purchases."""

    def __init__(self, raw_customers: DataFrame, raw_articles: DataFrame) -> None:
        self.raw_customers = raw_customers
        self.raw_articles = raw_articles

    @cached_property
    def customers(self) -> DataFrame:
        """All customers, cleaned. The first access computes the median age."""
        return cleaning.clean_customers(self.raw_customers)

    @cached_property
    def articles(self) -> DataFrame:
        """All articles, cleaned."""
        return cleaning.clean_articles(self.raw_articles)

    @cached_property
    def short_id(self) -> Column:
        """The surrogate key of a known customer, which is much cheaper to shuffle than the ID."""
        return build_surrogate_key(self.raw_customers, "customer_id")

    def occurring_in(self, purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the cleaned customers and articles referenced by ``purchases``."""
        return (
            cleaning.filter_referenced_dimension(
                self.customers, purchases, "customer_id"
            ),
            cleaning.filter_referenced_dimension(
                self.articles, purchases, "article_id"
            ),
        )


class StarSchema:
    """The purchases fact table and its dimensions.

    A purchase is valid if its price is above 0 and its customer and article are known. Identical
    rows represent separate units and are never deduplicated.
    """

    def __init__(self, master: MasterData, raw_purchases: DataFrame) -> None:
        self.master = master
        self.purchases = cleaning.pad_article_ids(raw_purchases)
        self._census = KeySkewEstimator(self.purchases)
        self._known: dict[tuple[str, ...], DataFrame] = {}
        self._checking = Lock()

    def sales(self, *attributes: str) -> DataFrame:
        """Return valid purchases with the requested customer and article attributes.

        One join per dimension both validates the key and fetches the attributes. If none come from
        a large dimension, only the few purchases with possibly invalid keys are shuffled, once.
        """
        purchases = cleaning.filter_above_price(self.purchases)
        dimensions = self._dimensions(attributes)
        large_dim_keys = tuple(
            key for key, df in dimensions.items() if not fits_in_broadcast(df)
        )
        if not large_dim_keys or any(
            dimensions[key].columns != [key] for key in large_dim_keys
        ):
            return self._join(purchases, attributes, "inner")
        key_tables = {key: dimensions.pop(key) for key in large_dim_keys}
        with self._checking:
            if large_dim_keys not in self._known:
                self._known[large_dim_keys] = _join_known_keys(purchases, key_tables)
        return join_dimensions(self._known[large_dim_keys], dimensions).select(
            *purchases.columns, *attributes
        )

    def short_sales(self, *attributes: str) -> DataFrame:
        """Like ``sales``, but with ``customer_id`` replaced by its surrogate key."""
        surrogate_key = self.master.short_id
        if not attributes:
            return self.sales().withColumn("customer_id", surrogate_key)
        # Fetch the surrogate key with the customer so the long ID is pruned after the first join.
        purchases = cleaning.filter_above_price(self.purchases)
        dimensions = self._dimensions(attributes)
        dimensions["customer_id"] = dimensions["customer_id"].withColumn(
            "_short", surrogate_key
        )
        joined = join_dimensions(purchases, dimensions, census=self._census)
        joined = joined.withColumn("customer_id", col("_short"))
        return joined.select(*purchases.columns, *attributes)

    def units(self, *columns: str) -> DataFrame:
        """Return the requested columns of valid purchases, with a ``units`` count per row.

        ``month`` is the first day of a purchase's month. If the articles require a shuffle join,
        the purchases are pre-aggregated by article to avoid shuffling them again.
        """
        purchases = with_month(cleaning.filter_above_price(self.purchases))
        dimensions = self._dimensions(
            [name for name in columns if name not in purchases.columns]
        )
        if fits_in_broadcast(dimensions["article_id"]):
            joined = join_dimensions(purchases, dimensions, census=self._census)
            return joined.select(*columns, lit(1).alias("units"))
        articles = dimensions.pop("article_id")
        matched_purchases = join_dimensions(purchases, dimensions, census=self._census)
        return count_units_by_attributes(matched_purchases, articles, columns)

    def sales_among(self, raw_purchases: DataFrame, *attributes: str) -> DataFrame:
        """Like ``sales``, but for other purchases with similar key skew, such as a stream."""
        priced = cleaning.filter_above_price(cleaning.pad_article_ids(raw_purchases))
        return self._join(priced, attributes, "inner")

    def sales_to(self, customers: DataFrame) -> DataFrame:
        """Return the valid purchases of ``customers``, filtering and validating in one join."""
        selected_customers = cleaning.filter_referenced_dimension(
            self.master.raw_customers, customers, "customer_id"
        )
        star = StarSchema(
            MasterData(selected_customers, self.master.raw_articles), self.purchases
        )
        return star.sales_among(self.purchases)

    def enriched(self, *attributes: str) -> DataFrame:
        """Left join the attributes onto all purchases, valid or not; unknown keys yield nulls.

        If both dimensions are large, only purchases with a possibly invalid customer key carry
        their long ID through the two shuffles.
        """
        purchases = self.purchases
        dimensions = self._dimensions(attributes)
        key = "customer_id"
        if any(map(fits_in_broadcast, dimensions.values())):
            return self._join(purchases, attributes, "left")
        bloom_filter = _build_invalid_key_filter(
            purchases, key, dimensions[key].select(key)
        )
        valid_df = (
            bloom_filter.mark(purchases, "_doubtful")
            .filter("NOT _doubtful")
            .drop("_doubtful")
        )
        valid_df = join_by_surrogate_key(valid_df, dimensions, key, "left")
        flagged_df = join_dimensions(
            stage(bloom_filter.caught(purchases)), dimensions, "left"
        )
        return valid_df.unionByName(flagged_df).select(*purchases.columns, *attributes)

    def last_day(self) -> date | None:
        """Return the date of the latest valid purchase."""
        return max(self._last_trading_days(0), default=None)

    def holdout(self, weeks: int = HOLDOUT_WEEKS) -> Holdout:
        """Return the split that holds out the last ``weeks`` of valid purchases."""
        return self.holdouts(1, weeks)[0]

    def holdouts(self, folds: int, weeks: int = HOLDOUT_WEEKS) -> list[Holdout]:
        """Return consecutive holdout splits, most recent first."""
        days = self._last_trading_days(7 * weeks * folds)
        return [Holdout.of(days, weeks, fold) for fold in range(1, folds + 1)]

    def _last_trading_days(self, lookback_days: int) -> list[date]:
        """Return the latest dates with a valid purchase, covering at least ``lookback_days``.

        Only recent history is cleaned; if it is too sparse, fall back to the full history.
        """
        sales = self.sales_among(self.purchases)
        start = self.purchases.agg(
            date_sub(F.max("t_dat"), lookback_days + CALENDAR_MARGIN_DAYS)
        )
        days = get_trading_days(sales.filter(col("t_dat") >= start.scalar()))
        if days and days[-1] - days[0] >= timedelta(days=lookback_days):
            return days
        return get_trading_days(sales)

    def _join(
        self, purchases: DataFrame, attributes: tuple[str, ...], how: str
    ) -> DataFrame:
        joined = join_dimensions(
            purchases, self._dimensions(attributes), how, self._census
        )
        return joined.select(*purchases.columns, *attributes)

    def _dimensions(self, attributes: Sequence[str]) -> dict[str, DataFrame]:
        master = self.master
        customer_cols = [
            name for name in attributes if name in master.raw_customers.columns
        ]
        article_cols = [name for name in attributes if name not in customer_cols]
        customers = master.customers if customer_cols else master.raw_customers
        articles = (
            master.articles
            if article_cols
            else cleaning.pad_article_ids(master.raw_articles)
        )
        return {
            "customer_id": customers.select("customer_id", *customer_cols),
            "article_id": articles.select("article_id", *article_cols),
        }


def _join_known_keys(
    purchases: DataFrame, key_tables: dict[str, DataFrame]
) -> DataFrame:
    """Inner join to key-only tables; rows known to match each exactly once bypass the join."""
    builders = (
        partial(_build_invalid_key_filter, purchases, key, df)
        for key, df in key_tables.items()
    )
    marked = purchases.withColumn("_doubtful", lit(False))
    for bloom_filter in run_concurrently(purchases.sparkSession, *builders):
        marked = bloom_filter.mark(marked, "_caught")
        marked = marked.withColumn("_doubtful", col("_doubtful") | col("_caught"))
    flagged_df = stage(marked.filter("_doubtful").drop("_doubtful", "_caught"))
    valid_df = marked.filter("NOT _doubtful").drop("_doubtful", "_caught")
    return valid_df.unionByName(stage(join_dimensions(flagged_df, key_tables)))


def _build_invalid_key_filter(
    purchases: DataFrame, key: str, listed: DataFrame
) -> KeyBloomFilter:
    """Build a Bloom filter of keys that are null, missing from ``listed`` or duplicated in it."""
    keys = (
        listed.dropna()
        .withColumn("listed", lit(1))
        .union(purchases.select(key, lit(0)))
    )
    key_counts = keys.groupBy(key).agg(F.sum("listed").alias("listed"))
    return KeyBloomFilter(key_counts.filter(col("listed") != 1), key)


def with_article(
    raw_purchases: DataFrame, articles: DataFrame, *attributes: str
) -> DataFrame:
    """Left join cleaned article attributes onto all purchases, without validating customers."""
    purchases = cleaning.pad_article_ids(raw_purchases)
    joined = join_dimension(
        purchases, articles.select("article_id", *attributes), "article_id", "left"
    )
    return joined.select(*purchases.columns, *attributes)


def with_month(purchases: DataFrame) -> DataFrame:
    """Add ``month``, the first day of each purchase's month."""
    return purchases.withColumn("month", trunc("t_dat", "month"))


def count_units_by_attributes(
    purchases: DataFrame, articles: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count ``units`` by article and requested purchase columns, then join article attributes."""
    purchase_cols = [name for name in columns if name in purchases.columns]
    counts = purchases.groupBy("article_id", *purchase_cols).agg(
        count("*").alias("units")
    )
    return counts.join(articles, "article_id").select(*columns, "units")
