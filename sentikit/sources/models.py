"""Saving, publishing and loading fitted pipelines.

Jobs that score load the published model of a folder.  A new model is first
saved beside the others, then one appended row makes it the published one, so
readers see the old model or the new one and a failed save changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from sentikit.sources.published import published
from sentikit.sources.published import switch as switch_model


def save_model(model: PipelineModel, path: str) -> str:
    """Save ``model`` at ``path``, replacing any earlier model there."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline; a missing path raises FileNotFoundError naming it."""
    try:
        return PipelineModel.load(path)
    except Exception as err:
        text = str(err)
        if "does not exist" in text or "FileNotFound" in text or "PATH_NOT_FOUND" in text:
            raise FileNotFoundError(f"no saved model at {path}") from err
        raise


def publish_model(spark: SparkSession, folder: str, model: PipelineModel) -> int:
    """Save ``model`` as a new version under ``folder``, then switch to it; earlier versions stay."""
    return switch_model(spark, folder, save_model(model, f"{folder}/versions/{uuid.uuid4().hex}"))


def load_published(spark: SparkSession, folder: str) -> PipelineModel:
    """The published model of ``folder``; FileNotFoundError names the folder if there is none."""
    path = published(spark, folder)[1]
    if path is None:
        raise FileNotFoundError(f"no published model in {folder}")
    return load_model(path)
