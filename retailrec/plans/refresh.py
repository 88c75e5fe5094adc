"""Nightly job that ingests batches and republishes customer features and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, broadcast, coalesce, size

from retailrec.errors import MissingTableError
from retailrec.operators import features, popularity
from retailrec.operators.joins import fits_in_broadcast
from retailrec.operators.lists import articles_of_line
from retailrec.operators.star import MasterData, StarSchema
from retailrec.plans.incremental import PurchaseHistory
from retailrec.plans.trial import ExperimentContext
from retailrec.runtime import stage
from retailrec.settings import Settings
from retailrec.sources import schemas
from retailrec.sources.versioned import VersionedTable
from retailrec.sources.warehouse import Table

ACTIVITY = Table(
    "buyer_activity",
    schemas.schema(
        customer_id=schemas.STRING,
        total_purchases=schemas.LONG,
        unique_articles=schemas.LONG,
        avg_price=schemas.DOUBLE,
        preferred_channel=schemas.BYTE,
        purchase_frequency=schemas.DOUBLE,
        last_date=schemas.DATE,
    ),
)
PROFILES = Table(
    "customer_profiles",
    schemas.schema(
        schemas.CUSTOMER_FEATURES,
        predictions=schemas.STRING,
        first_predictions=schemas.STRING,
    ),
)


class NightlyRefresh:
    """Maintains the purchase history and its derived features and popularity recommendations.

    Three tables share version numbers: the history, buyer activity and published profiles. A
    profile stores features and recommendations in one row, so readers always see both from the
    same version. If a refresh fails at any point, readers keep the last committed version and
    the next refresh catches up.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings | None = None
    ) -> None:
        self.settings = settings or Settings()
        self.history = PurchaseHistory(spark, folder)
        self.activity = VersionedTable(spark, folder, ACTIVITY)
        self.profiles = VersionedTable(spark, folder, PROFILES)

    def start(self, star: StarSchema) -> None:
        """Load the cleaned history and publish profiles. An initialised store is only verified."""
        self.history.load(star.sales())
        if self.profiles.latest_version() is None:
            self._publish(star.master)

    def refresh(self, master_data: MasterData, raw_batches: DataFrame) -> None:
        """Clean the batches, append their new rows and republish all profiles."""
        self._require_started()
        self.history.append(StarSchema(master_data, raw_batches).sales())
        self._publish(master_data)

    def published(self) -> DataFrame:
        """Return all profiles; ``new_articles`` counts articles not in the initial predictions."""
        self._require_started()
        new_articles = array_except(
            *map(articles_of_line, ("predictions", "first_predictions"))
        )
        profiles = self.profiles.read().withColumn(
            "new_articles", size(new_articles).cast("long")
        )
        return profiles.drop("age", "age_group", "first_predictions")

    def _require_started(self) -> None:
        if self.profiles.latest_version() is None:
            raise MissingTableError(
                f"No first run has published in {self.profiles.folder}"
            )

    def _publish(self, master_data: MasterData) -> None:
        version = self.history.table.latest_version()
        purchases = self.history.table.read().select(schemas.PURCHASES.names)
        self.activity.replace(self._current_activity(purchases), version)

        experiment = ExperimentContext.on_whole_history(
            StarSchema(master_data, purchases), self.settings
        )
        as_of_date = experiment.holdout.train_end
        profiles = features.with_activity(
            master_data.customers, self.activity.read(), as_of_date
        )
        profiles = popularity.with_predictions(profiles, experiment.segment_lists())
        previous_profiles = self.profiles.read().select(
            "customer_id", "first_predictions"
        )
        profiles = profiles.join(previous_profiles, "customer_id", "left")
        first_predictions = coalesce("first_predictions", "predictions")
        self.profiles.replace(
            profiles.withColumn("first_predictions", first_predictions), version
        )

    def _current_activity(self, purchases: DataFrame) -> DataFrame:
        """Return activity for all buyers, recomputing only those with new purchases.

        Falls back to a full recompute if their IDs are too large to broadcast: filtering would
        then shuffle the full history, which costs more than aggregating it for all buyers.
        """
        last_version = self.activity.latest_version()
        if last_version is None:
            return features.compute_customer_activity(purchases)
        affected_ids = stage(
            self.history.table.changes_since(last_version + 1)
            .select("customer_id")
            .distinct()
        )
        if not fits_in_broadcast(affected_ids):
            return features.compute_customer_activity(purchases)
        affected_purchases = purchases.join(
            broadcast(affected_ids), "customer_id", "left_semi"
        )
        unchanged = self.activity.read().join(
            broadcast(affected_ids), "customer_id", "left_anti"
        )
        return (
            features.compute_customer_activity(affected_purchases)
            .select(unchanged.columns)
            .union(unchanged)
        )
