"""Save and load a model together with its preprocessing and train/test split."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from gatelag.operators.classifiers import DelayModel
from gatelag.operators.encoding import Encoder
from gatelag.operators.forest import Forest, ForestSettings, read_nodes
from gatelag.operators.logistic import LogisticSettings
from gatelag.operators.sampling import TrainTestSplit
from gatelag.sources import storage

_MANIFEST = "model.json"
_CLASSIFIER = "classifier"
_SETTINGS_BY_KEY = {cls.key: cls for cls in (LogisticSettings, ForestSettings)}


@dataclass(frozen=True)
class SavedModel:
    """A model and its train/test split, so downstream jobs can identify the held-out rows."""

    model: DelayModel
    split: TrainTestSplit

    def for_scoring(self) -> "SavedModel":
        """Return a copy with any forest node table emptied; scoring only uses the packed trees."""
        classifier = self.model.classifier
        if isinstance(classifier, Forest):
            classifier = replace(classifier, table=classifier.table.limit(0))
        return replace(self, model=replace(self.model, classifier=classifier))


def save_model(spark: SparkSession, saved_model: SavedModel, location: str) -> None:
    """Save a model, overwriting any existing model at `location`.

    The manifest is cleared first and written last, so an interrupted save never pairs one model's
    preprocessing with another's classifier.
    """
    model = saved_model.model
    manifest_path = storage.join(location, _MANIFEST)
    storage.write_json(spark, manifest_path, {})
    model.classifier.save(spark, storage.join(location, _CLASSIFIER))
    storage.write_json(
        spark,
        manifest_path,
        {
            "model_key": model.settings.key,
            "settings": asdict(model.settings),
            "target": model.target,
            "classes": model.classes,
            "split": asdict(saved_model.split),
            "encoder": asdict(model.encoder),
        },
    )


def has_model(spark: SparkSession, location: str) -> bool:
    """Return whether a fully saved model exists at `location`."""
    return bool(storage.read_json(spark, storage.join(location, _MANIFEST)))


def load_model(spark: SparkSession, location: str) -> SavedModel:
    """Load a model written by `save_model`."""
    manifest = _read_manifest(spark, location)
    settings = _SETTINGS_BY_KEY[manifest["model_key"]](**manifest["settings"])
    model = DelayModel(
        settings=settings,
        target=manifest["target"],
        classes=manifest["classes"],
        encoder=Encoder(**manifest["encoder"]),
        classifier=settings.load(spark, storage.join(location, _CLASSIFIER)),
    )
    return SavedModel(model, TrainTestSplit(**manifest["split"]))


def read_forest(spark: SparkSession, location: str) -> tuple[DataFrame, Encoder]:
    """Read a saved forest's node table and encoder without collecting the nodes to the driver."""
    manifest = _read_manifest(spark, location)
    if manifest["model_key"] != ForestSettings.key:
        raise ValueError(f"The saved model is not a forest: {location}")
    return read_nodes(spark, storage.join(location, _CLASSIFIER)), Encoder(
        **manifest["encoder"]
    )


def _read_manifest(spark: SparkSession, location: str) -> dict:
    manifest = storage.read_json(spark, storage.join(location, _MANIFEST))
    if not manifest:
        raise FileNotFoundError(f"The saved model is missing: {location}")
    return manifest
