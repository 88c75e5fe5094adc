"""A train/test split of the raw tables and each model's recommendations for that split."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame

from retailrec.operators import campaigns, collaborative, features, popularity
from retailrec.operators.cleaning import filter_referenced_dimension, with_generation
from retailrec.operators.popularity import SalesWindow
from retailrec.operators.search.matrix import SparseMatrix
from retailrec.operators.splitting import Holdout
from retailrec.operators.star import StarSchema
from retailrec.plans import stages, tables
from retailrec.runtime import run_concurrently, materialize, stage
from retailrec.settings import Settings
from retailrec.sources.warehouse import Warehouse


class ExperimentContext:
    """A train/test split of the star schema. Shared model inputs are computed lazily and cached."""

    def __init__(
        self,
        star: StarSchema,
        settings: Settings | None = None,
        holdout: Holdout | None = None,
    ) -> None:
        self.star = star
        self.settings = settings or Settings()
        self.holdout = holdout or star.holdout(self.settings.holdout_weeks)
        self.k = self.settings.list_length

    @classmethod
    def on_whole_history(
        cls, star: StarSchema, settings: Settings | None = None
    ) -> ExperimentContext:
        """Create a context for publishing: train on the full history, with an empty test set."""
        last_day = star.last_day()
        return cls(star, settings, Holdout(last_day, last_day, last_day))

    @cached_property
    def train(self) -> DataFrame:
        """The cleaned purchases used for training."""
        return self.holdout.train(self.star.sales())

    @cached_property
    def recent(self) -> DataFrame:
        """The trailing window of the training set used to compute popularity."""
        return self.holdout.recent(self.star.sales(), self.settings.window_days)

    @cached_property
    def test(self) -> DataFrame:
        """The cleaned purchases held out for evaluation."""
        return self.holdout.test(self.star.sales())

    @cached_property
    def targets(self) -> DataFrame:
        """The test customers with their ``age_group``."""
        test = with_generation(self.holdout.test(self.star.sales("age")))
        return materialize(test.select("customer_id", "age_group").distinct())

    @cached_property
    def interactions(self) -> DataFrame:
        """The interaction counts of active customers in the training set."""
        return stage(
            features.interactions(self.train, self.settings.min_purchases), "zstd"
        )

    @cached_property
    def matrix(self) -> SparseMatrix:
        """The sparse interaction matrix for nearest-neighbour search."""
        return self._matrices()[0]

    def prepare_matrices_with(self, *earlier_experiments: ExperimentContext) -> None:
        """Build ``matrix`` for this split and earlier splits in one pass over the training set."""
        matrices = self._matrices(
            *(experiment.holdout for experiment in earlier_experiments)
        )
        for experiment, matrix in zip(
            (self, *earlier_experiments), matrices, strict=True
        ):
            experiment.matrix = matrix

    def _matrices(self, *earlier_holdouts: Holdout) -> list[SparseMatrix]:
        train_filters = {
            f"earlier_{i}": holdout.in_train()
            for i, holdout in enumerate(earlier_holdouts)
        }
        master_data = self.star.master
        train = self.train.withColumn("customer_id", master_data.short_id)
        counts = stage(features.count_purchases(train, **train_filters), "zstd")
        id_mapping = master_data.raw_customers.select(
            master_data.short_id.alias("short_id"), "customer_id"
        )
        count_columns = ["interaction_count", *train_filters]
        return collaborative.build_customer_matrices(
            counts, count_columns, self.settings.min_purchases, id_mapping
        )

    @cached_property
    def stored_test(self) -> DataFrame:
        """The customer and article IDs of ``test``, materialised for reuse."""
        return stage(self.test.select("customer_id", "article_id"))

    def matrix_and_test(self) -> tuple[SparseMatrix, DataFrame]:
        """Compute the two collaborative filtering inputs concurrently and return them."""
        run_concurrently(
            self.test.sparkSession, lambda: self.matrix, lambda: self.stored_test
        )
        return self.matrix, self.stored_test

    def store_split(self, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
        """Write the train/test split; return the cleaned customers and articles it references."""
        stages.write_split(self.star.sales(), self.holdout, warehouse)
        purchases = (
            warehouse.read(tables.TRAIN)
            .drop("year_month")
            .union(warehouse.read(tables.TEST))
        )
        return self.star.master.occurring_in(purchases)

    def store_popularity_features(self, warehouse: Warehouse) -> None:
        """Write the test set and only the features the popularity model needs for its customers."""
        star, holdout = self.star, self.holdout
        warehouse.write(tables.TEST, self.test)
        test = warehouse.read(tables.TEST)
        targets = filter_referenced_dimension(
            star.master.customers, test, "customer_id"
        )
        target_history = holdout.train(star.sales_to(test))
        sold_articles = filter_referenced_dimension(
            star.master.articles, star.sales(), "article_id"
        )
        recent_sales = with_generation(
            holdout.recent(star.sales("age"), self.settings.window_days)
        )
        builders = (
            partial(
                features.customer_features, targets, target_history, holdout.train_end
            ),
            partial(features.article_features, sold_articles, recent_sales),
            partial(features.generation_popularity, recent_sales),
        )
        warehouse.build_all(
            dict(zip(tables.POPULARITY_FEATURES, builders, strict=True))
        )

    def store_hybrid(self, warehouse: Warehouse) -> None:
        """Write the collaborative, popularity and hybrid recommendations for test customers."""
        warehouse.build_all(
            {
                tables.COLLABORATIVE_LISTS: self.collaborative,
                tables.POPULAR_LISTS: self.popular,
            }
        )
        stages.recommend_hybrid(warehouse, self.settings)

    def segment_lists(self) -> DataFrame:
        """Return the top-k popular articles per generation and globally."""
        window = SalesWindow.before(self.holdout, self.settings.window_days)
        return popularity.segment_lists(get_product_sales(self.star), window, self.k)

    def popular(self) -> DataFrame:
        """Return popularity-based recommendations for each test customer."""
        return popularity.recommend(self.targets, self.segment_lists())

    def collaborative(self) -> DataFrame:
        """Return collaborative filtering recommendations for each test customer."""
        return collaborative.recommend(
            *self.matrix_and_test(), self.settings.neighbours, self.k
        )

    def campaign_aware(self) -> DataFrame:
        """Return campaign-aware recommendations for each test customer."""
        sales = with_generation(
            self.star.short_sales("age", *campaigns.ATTRIBUTE_COLUMNS)
        )
        short_id = self.star.master.short_id
        return campaigns.recommend(
            sales, self.targets, self.holdout.train_end, self.k, short_id
        )


def get_product_sales(star: StarSchema) -> DataFrame:
    """Return cleaned purchases with the generation and product name for the popularity model."""
    return with_generation(star.sales("age", "prod_name"))
