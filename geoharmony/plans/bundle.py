"""Publishing the versioned map bundle."""

from __future__ import annotations

import uuid
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from geoharmony.functions.codes import INSTITUTION_TYPES, NA_MEANINGS
from geoharmony.plans.config import RunConfig
from geoharmony.plans.feedback import feedback_deciles
from geoharmony.plans.labels import DICTIONARY, label_variables, render_labels, variable_info
from geoharmony.plans.points import schools_point
from geoharmony.plans.unified import merge_feedback, schools_unified
from geoharmony.session import checkpoint_dir, materialize
from geoharmony.sources.bundle import write_bundle


def default_bundle_root(spark: SparkSession) -> str:
    """Shared folder for bundles: under the checkpoint folder, else under the SQL warehouse."""
    try:
        base = checkpoint_dir(spark)
    except RuntimeError:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/geoharmony_bundles"


def dictionaries_frame(spark: SparkSession, variables: tuple[str, ...]) -> DataFrame:
    """Display names, descriptions, notes and code meanings as one long table."""
    rows = []
    for i, v in enumerate(variables, 1):
        display, desc, notes = DICTIONARY[v]
        rows += [("display_names", i, v, display), ("display_desc", i, v, desc), ("notes", i, v, notes)]
    rows += [("na_codes", i, k, v) for i, (k, v) in enumerate(NA_MEANINGS.items(), 1)]
    rows += [("institution_types", i, k, v) for i, (k, v) in enumerate(INSTITUTION_TYPES.items(), 1)]
    return spark.createDataFrame(rows, "dictionary string, ordinal int, key string, value string")


def publish_bundle(
    spark: SparkSession,
    data_dir: str,
    out_root: str | None = None,
    config: RunConfig = RunConfig(),
) -> DataFrame:
    """Build and publish the map bundle for ``config.version``.

    The unified table is checkpointed once and feeds the located schools,
    the labels and the dictionary. Without ``out_root`` the bundle goes to a
    new folder under ``default_bundle_root``. Returns the list of
    published members read back from storage.
    """
    if out_root is None:
        out_root = f"{default_bundle_root(spark)}/{uuid.uuid4().hex}"
    unified = schools_unified(spark, data_dir, config.postcode_patches)
    if config.show_feedback:
        unified = merge_feedback(unified, feedback_deciles(spark, data_dir, config.feedback_year))
    unified = materialize(unified)
    variables = label_variables(config.show_feedback)
    tables = {
        "schools_point": schools_point(spark, data_dir, cell=config.cell_degrees, unified=unified),
        "labels": render_labels(unified, variables, config.escape_html),
        "variable_info": variable_info(spark, data_dir, config.show_feedback, config.feedback_year, schools=unified),
        "dictionaries": dictionaries_frame(spark, ("urn", "schname", *variables)),
    }
    manifest = {
        "config": {k: v for k, v in asdict(config).items() if k != "attribution"},
        "attribution": config.attribution,
        "show_feedback": config.show_feedback,
    }
    return write_bundle(spark, out_root, config.version, tables, manifest)
