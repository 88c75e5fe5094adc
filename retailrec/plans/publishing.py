"""Jobs that publish recommendations to downstream serving systems."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from retailrec.errors import MissingTableError
from retailrec.operators import popularity, serving
from retailrec.operators.cleaning import with_generation
from retailrec.operators.lists import articles_of_line, from_arrays, union_model_lists
from retailrec.operators.star import StarSchema
from retailrec.plans import tables
from retailrec.plans.trial import ExperimentContext
from retailrec.runtime import materialize
from retailrec.settings import Settings
from retailrec.sources import filesystem, schemas
from retailrec.sources.versioned import VersionedTable
from retailrec.sources.warehouse import Table, Warehouse, create_overwrite_writer

log = logging.getLogger(__name__)

PREDICTIONS = Table(
    "predictions",
    schemas.schema(customer_id=schemas.STRING, predictions=schemas.STRING),
)


def get_predictions_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the predictions table. Readers see the latest committed version."""
    return VersionedTable(spark, folder, PREDICTIONS)


def publish_predictions(
    star: StarSchema, table: VersionedTable, settings: Settings
) -> None:
    """Publish one row of popularity-based predictions per customer, trained on the full history."""
    segment_lists = ExperimentContext.on_whole_history(star, settings).segment_lists()
    predictions = popularity.with_predictions(
        with_generation(star.master.customers), segment_lists
    )
    table.replace(predictions, table.next_version())


def reload_predictions(table: VersionedTable) -> DataFrame:
    """Read the published predictions as ranked lists. Empty predictions produce no rows."""
    if table.latest_version() is None:
        raise MissingTableError(f"No predictions have been published in {table.folder}")
    return from_arrays(
        table.read().withColumn("article_ids", articles_of_line("predictions"))
    )


def serve_lookup_requests(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Serve every request from the stored hybrid lists. The article catalogue is optional."""
    lists = warehouse.read(tables.HYBRID_LISTS)
    articles = warehouse.read_optional(tables.ARTICLES)
    if articles is None:
        log.warning(
            "No catalogue is stored in %s; answering without details", warehouse.folder
        )
    return serving.lookup_recommendations_with_misses(
        requests, serving.with_item_details(lists, articles)
    )


def get_customer_documents(
    warehouse: Warehouse, customer_ids: Sequence[str]
) -> DataFrame:
    """Return a completed run's hybrid lists as JSON for a few customers, skipping unknown IDs."""
    lists = warehouse.read(tables.HYBRID_LISTS).filter(
        col("customer_id").isin(*customer_ids)
    )
    documents = serving.build_documents(
        union_model_lists({"hybrid": lists}), warehouse.read(tables.ARTICLES)
    )
    return documents.select("customer_id", "document")


def export_documents(lists: DataFrame, articles: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``<folder>/documents`` with JSON Lines partitioned by model; return the rows."""
    documents = materialize(serving.build_documents(lists, articles))
    json_lines = documents.select("model_name", "document")
    path = filesystem.validate_overwrite_path(lists.sparkSession, f"{folder}/documents")
    create_overwrite_writer(json_lines, ("model_name",)).text(path)
    return documents
