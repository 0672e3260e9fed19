"""Saving and loading models.

A model directory has two slots, each with one Parquet table per artifact. A new model is written
once, to the inactive slot, then committed with a manifest that identifies its files, so a partial
or mixed model is never loaded. The previous model's slot is cleared after the commit.
"""

import hashlib
import posixpath
from dataclasses import replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

from reelkin.functions.hashing import DEFAULT_FEATURE_COUNT
from reelkin.operators.vectors import ROWS_SCHEMA, Vectors
from reelkin.recommender.features import Idf, term_frequencies
from reelkin.recommender.matrix import CELLS_SCHEMA, WatchedMatrix
from reelkin.recommender.model import Model
from reelkin.session import run_concurrently
from reelkin.sources.parquet import read_parquet, store_parquet
from reelkin.sources.slots import Slots

ARTIFACT_SCHEMAS = {
    "matrix": CELLS_SCHEMA,
    "hashing": "feature_count int",
    "idf": "bucket int, doc_freq bigint, idf double",
    "features": "user_id bigint, bucket int, tf bigint, weight double",
}
CHANGES_SCHEMA = "user_digest string, changed_at timestamp, change_id bigint"

_SCHEMAS = ARTIFACT_SCHEMAS | {
    "user_vectors": ROWS_SCHEMA,
    "movie_profiles": ROWS_SCHEMA,
    "changes": CHANGES_SCHEMA,
}


class ModelError(RuntimeError):
    """Raised when a saved model is missing, incomplete, corrupt or inconsistent."""


def save_model(model: Model, folder: str, for_scoring: bool = True) -> Model:
    """Save a model, replacing any existing model in ``folder``, and return the saved copy.

    The save is atomic: an interrupted job leaves either the old or the new model loadable, and a
    completed job leaves no data from the old one. With ``for_scoring``, the unit vectors and movie
    profiles are also saved so that scoring jobs do not have to recompute them.
    """
    slots = _open_slots(model.spark, folder)
    return _write_remaining_and_commit(
        replace(model, matrix=_write_matrix(model, slots)), slots, for_scoring
    )


def fit_and_save(
    cells: DataFrame,
    folder: str,
    feature_count: int = DEFAULT_FEATURE_COUNT,
    for_scoring: bool = True,
    tf: DataFrame | None = None,
    **history,
) -> Model:
    """Fit a model on matrix cells and save it like :func:`save_model`, with no intermediate copy.

    Term frequencies are computed from the cells unless ``tf`` is given. ``history`` sets the
    model's ``batches`` and ``changes``.
    """
    slots = _open_slots(cells.sparkSession, folder)
    cells = _write_artifact(slots, "matrix", cells)
    tf = term_frequencies(cells, feature_count) if tf is None else tf
    matrix, idf = run_concurrently(
        slots.spark,
        lambda: WatchedMatrix.over(cells),
        lambda: Idf.fit(tf, feature_count),
    )
    return _write_remaining_and_commit(
        Model(matrix, idf, idf.weigh(tf), **history), slots, for_scoring
    )


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load all artifacts with their schemas. Raise :class:`ModelError` naming any invalid one."""
    slots = Slots.of(spark, folder)
    manifest = slots.manifest()
    if manifest is None:
        raise ModelError(f"no finished model in {folder}: its manifest is missing")
    tables = {
        name: _load_artifact(slots, name, entry)
        for name, entry in manifest["artifacts"].items()
    }
    hashing_config = first_row("hashing", tables["hashing"])
    if (
        hashing_config is None
        or hashing_config.feature_count != manifest["feature_count"]
    ):
        raise ModelError(f"artifact 'hashing' in {folder} has the wrong feature count")
    return _build_model(manifest, tables)


def load_for_update(spark: SparkSession, folder: str) -> Model:
    """Load a model and clean up any files left by an interrupted save."""
    model = load_model(spark, folder)
    _open_slots(spark, folder)
    return model


def first_row(artifact: str, frame: DataFrame) -> Row | None:
    """Return the first row, raising a :class:`ModelError` naming the artifact if the read fails."""
    try:
        return frame.first()
    except (PySparkException, Py4JJavaError) as error:
        raise ModelError(f"artifact '{artifact}' is unreadable") from error


def read_artifact(spark: SparkSession, name: str, path: str, schema: str) -> DataFrame:
    """Read an artifact's table, raising a :class:`ModelError` naming it if it is missing."""
    try:
        return read_parquet(spark, path, schema)
    except FileNotFoundError as error:
        raise ModelError(f"artifact '{name}' is missing from {path}") from error


def _open_slots(spark: SparkSession, folder: str) -> Slots:
    slots = Slots.of(spark, folder)
    slots.empty_spare()
    return slots


def _write_artifact(slots: Slots, name: str, frame: DataFrame) -> DataFrame:
    return store_parquet(frame, f"{slots.spare}/{name}", _SCHEMAS[name])


def _write_matrix(model: Model, slots: Slots) -> WatchedMatrix:
    return replace(
        model.matrix, cells=_write_artifact(slots, "matrix", model.matrix.cells)
    )


def _write_vectors(model: Model, slots: Slots) -> dict[str, Vectors]:
    user_vectors = model.idf.unit_vectors(
        model.features, path=f"{slots.spare}/user_vectors"
    )
    prepared_model = replace(model, prepared={"user_vectors": user_vectors})
    profiles = prepared_model.profiles_from(
        model.matrix.cells, f"{slots.spare}/movie_profiles"
    )
    return {"user_vectors": user_vectors, "movie_profiles": profiles}


def _write_remaining_and_commit(model: Model, slots: Slots, for_scoring: bool) -> Model:
    """Write the remaining artifacts and commit. The matrix must already be in the inactive slot."""
    artifact_dfs = {
        "hashing": model.spark.sql("SELECT ? AS feature_count", [model.feature_count]),
        "idf": model.idf.buckets,
        "features": model.features,
        **({} if model.changes is None else {"changes": model.changes}),
    }
    vectors, *saved_dfs = run_concurrently(
        model.spark,
        lambda: _write_vectors(model, slots) if for_scoring else {},
        *[
            partial(_write_artifact, slots, name, frame)
            for name, frame in artifact_dfs.items()
        ],
    )
    tables = {"matrix": model.matrix.cells, **dict(zip(artifact_dfs, saved_dfs))}
    tables |= {name: saved_vectors.rows for name, saved_vectors in vectors.items()}
    manifest = {
        "version": model.version,
        "batches": model.batches,
        "feature_count": model.feature_count,
        "user_count": model.matrix.user_count,
        "movie_count": model.matrix.movie_count,
        "used_buckets": model.idf.used_buckets,
        "vectors": {
            name: saved_vectors.sizes for name, saved_vectors in vectors.items()
        },
        "artifacts": {
            name: {"location": name, "files": _fingerprint(table)}
            for name, table in tables.items()
        },
    }
    slots.commit(manifest)
    return _build_model(manifest, tables)


def _build_model(manifest: dict, tables: dict[str, DataFrame]) -> Model:
    user_count = manifest["user_count"]
    return Model(
        WatchedMatrix(tables["matrix"], user_count, manifest["movie_count"]),
        Idf(
            manifest["feature_count"],
            user_count,
            manifest["used_buckets"],
            tables["idf"],
        ),
        tables["features"],
        manifest["version"],
        tuple(manifest["batches"]),
        tables.get("changes"),
        {
            name: Vectors(tables[name], **sizes)
            for name, sizes in manifest["vectors"].items()
        },
    )


def _load_artifact(slots: Slots, name: str, manifest_entry: dict) -> DataFrame:
    path = f"{slots.live}/{manifest_entry['location']}"
    table = read_artifact(slots.spark, name, path, _SCHEMAS[name])
    if _fingerprint(table) != manifest_entry["files"]:
        raise ModelError(
            f"artifact '{name}' at {path} is incomplete or from another model"
        )
    return table


def _fingerprint(table: DataFrame) -> str:
    """Hash a table's file names, which Spark makes unique to the job that wrote them."""
    file_names = sorted(map(posixpath.basename, table.inputFiles()))
    return hashlib.sha256("\n".join(file_names).encode()).hexdigest()
