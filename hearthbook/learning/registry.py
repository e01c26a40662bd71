"""A file-based registry of trained models, versioned in registration order."""

import hashlib
import json
import uuid
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timezone
from typing import Any, NamedTuple

from hearthbook.config import Config
from hearthbook.errors import NotFoundError
from hearthbook.learning.classifier import Classifier
from hearthbook.learning.models import get_model_type
from hearthbook.sources.files import Location, VersionLog


class ModelMetadata(NamedTuple):
    """Metadata for a registered model. `artifact_id` is the SHA-256 of the JSON string `params`."""

    version: int
    model_name: str
    params: str
    artifact_id: str
    location: str
    dataset_id: str | None
    settings: dict[str, Any]

    @property
    def config(self) -> Config:
        """The configuration of the training run. Scoring uses it to derive the same features."""
        return Config.from_mapping(self.settings)


@dataclass(frozen=True)
class ModelRegistry:
    """Stores models in `<location>/<artifact id>/<uuid>/`, so retraining never overwrites a model in use."""

    location: Location

    def register(
        self, model: Classifier, config: Config, dataset_id: str | None = None
    ) -> ModelMetadata:
        """Save and register a model. It becomes the latest version only once it is fully written."""
        params_json = json.dumps(asdict(model.params), sort_keys=True)
        artifact_id = hashlib.sha256(params_json.encode()).hexdigest()
        model_dir = self.location / artifact_id / uuid.uuid4().hex
        model.save(model_dir)
        metadata = ModelMetadata(
            version=self.next_version(),
            model_name=f"{datetime.now(timezone.utc):%Y%m%d%H%M}-{model.params.kind}",
            params=params_json,
            artifact_id=artifact_id,
            location=model_dir.path,
            dataset_id=dataset_id,
            settings=replace(config, model=model.params).to_mapping(),
        )
        VersionLog(self.location).publish(metadata.version, metadata._asdict())
        return metadata

    def next_version(self) -> int:
        return VersionLog(self.location).latest_number() + 1

    def is_empty(self) -> bool:
        return self.next_version() == 1

    def registrations(self) -> list[ModelMetadata]:
        log = VersionLog(self.location)
        return [
            ModelMetadata(**log.read(index + 1)) for index in range(log.latest_number())
        ]

    def latest(self) -> ModelMetadata:
        log = VersionLog(self.location)
        if not (version := log.latest_number()):
            raise NotFoundError(
                f"no model is registered in {self.location.path}; train one first"
            )
        return ModelMetadata(**log.read(version))

    def load(self, location: str | None = None) -> Classifier:
        """Load the model stored at `location`, defaulting to the latest version."""
        model_dir = Location(self.location.spark, location or self.latest().location)
        if not (model_dir / "model.json").exists():
            raise NotFoundError(f"no model is stored at {model_dir.path}")
        return get_model_type(
            (model_dir / "model.json").read_json()["params"]["kind"]
        ).load(model_dir)
