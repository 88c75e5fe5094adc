"""Resumable end-to-end recommendation pipeline, from raw files to the model comparison."""

from __future__ import annotations

import json
import logging
import re
import time
import uuid
from collections.abc import Callable
from dataclasses import asdict
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from retailrec.errors import DataError, RunError
from retailrec.plans import loading, stages
from retailrec.runtime import run_concurrently
from retailrec.settings import Settings
from retailrec.sources import filesystem
from retailrec.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Stages in execution order. Stages within a step are independent and can run concurrently.
STEPS = (
    ("clean",),
    ("split",),
    ("features",),
    ("popular", "collaborative"),
    ("hybrid",),
    ("evaluate",),
)
STAGE_NAMES = tuple(name for step in STEPS for name in step)
FINISHED, UNFINISHED = "finished", "unfinished"
RETRY_DELAY_SECONDS = 30.0


class RecommendationRun:
    """A single pipeline run, isolated in ``<output_dir>/<run_id>``.

    Omitting ``run_id`` starts a new run that reuses no tables. Passing the ID of an interrupted
    run resumes it, provided the input folder and settings are unchanged. A stage is marked
    finished only after all its tables are written, and rerunning it invalidates downstream
    stages, so no stage reads partial or stale output.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        settings: Settings | None = None,
        run_id: str | None = None,
        retry_delay: float = RETRY_DELAY_SECONDS,
    ) -> None:
        self.run_id = (
            run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.run_id):
            raise ValueError(
                f"A run ID must be a plain folder name, not {self.run_id!r}"
            )
        self.spark = spark
        self.input_dir = input_dir
        self.retry_delay = retry_delay
        self.settings = settings or Settings()
        self.warehouse = Warehouse(
            spark, f"{output_dir}/{self.run_id}", self.settings.table_format
        )
        self.stages: dict[str, Callable[[Warehouse, Settings], object]] = {
            "clean": partial(loading.load_clean_star, input_dir),
            "split": stages.split,
            "features": stages.build_features,
            "popular": stages.recommend_popular,
            "collaborative": stages.recommend_collaborative,
            "hybrid": stages.recommend_hybrid,
            "evaluate": stages.evaluate,
        }

    def complete(self) -> DataFrame:
        """Run all pending stages and return the model comparison."""
        self._begin()
        for step in STEPS:
            pending = [name for name in step if not self.is_finished(name)]
            run_concurrently(
                self.spark, *(partial(self._execute, name) for name in pending)
            )
        return self.warehouse.read(
            stages.get_metrics_table(k=self.settings.list_length)
        )

    def run_stage(self, name: str) -> None:
        """Run or rerun a single stage. All upstream stages must be finished."""
        if name not in STAGE_NAMES:
            raise ValueError(f"Unknown stage {name!r}; the stages are {STAGE_NAMES}")
        step_index = next(i for i, step in enumerate(STEPS) if name in step)
        pending = [
            stage
            for step in STEPS[:step_index]
            for stage in step
            if not self.is_finished(stage)
        ]
        if pending:
            raise RunError(
                f"Stage '{name}' of run {self.run_id} needs {pending} to be finished"
            )
        self._begin()
        for downstream_stage in [
            stage for step in STEPS[:step_index:-1] for stage in step
        ]:
            self._mark(downstream_stage, UNFINISHED)
        self._mark(name, UNFINISHED)
        self._execute(name)

    def is_finished(self, name: str) -> bool:
        """Return whether the stage's output is complete and up to date with upstream stages."""
        return filesystem.read_text(self.spark, self._state_file(name)) == FINISHED

    def _begin(self) -> None:
        """Validate a new run's inputs before any write, or verify a resumed run's configuration."""
        config = {
            "input": filesystem.qualify_path(self.spark, self.input_dir),
            **asdict(self.settings),
        }
        saved_config = filesystem.read_text(self.spark, self._state_file("setup.json"))
        if not saved_config:
            loading.read_validated_inputs(self.spark, self.input_dir)
            filesystem.write_text(
                self.spark, self._state_file("setup.json"), json.dumps(config)
            )
        elif json.loads(saved_config) != config:
            raise RunError(
                f"Run {self.run_id} began with {saved_config}; use a new run to change that"
            )
        log.info("Run %s works in %s", self.run_id, self.warehouse.folder)

    def _execute(self, name: str) -> None:
        start_time = time.monotonic()
        stage = partial(self.stages[name], self.warehouse, self.settings)
        try:
            stage()
        except DataError:
            raise
        except Exception:
            log.exception(
                "Stage '%s' failed; trying once more in %s s", name, self.retry_delay
            )
            time.sleep(self.retry_delay)
            stage()
        self._mark(name, FINISHED)
        log.info("Stage '%s' finished in %.1f s", name, time.monotonic() - start_time)

    def _mark(self, name: str, state: str) -> None:
        filesystem.write_text(self.spark, self._state_file(name), state)

    def _state_file(self, name: str) -> str:
        return f"{self.warehouse.folder}/_state/{name}"
