"""Settings for a scoring run, with overrides from a config file or the command line."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Any

from inkgrade.models.specs import EMBEDDING_TRAINING, FEATURE_TRAINING, TrainingConfig
from inkgrade.operators.embeddings import MAX_TOKENS
from inkgrade.operators.hashed_grams import GRAM_LENGTHS, HASHED_WIDTH
from inkgrade.operators.transformer import BATCH_SIZE
from inkgrade.sources.schemas import EMBEDDING_WIDTH
from inkgrade.sources.tables import table_path


@dataclass(frozen=True)
class StageFlags:
    """Flags that enable pipeline stages, declared in execution order."""

    preprocess: bool = True
    train: bool = True
    load: bool = False
    save: bool = True
    predict: bool = True

    @classmethod
    def only(cls, *names: str) -> StageFlags:
        return cls(
            **{stage.name: False for stage in fields(cls)} | dict.fromkeys(names, True)
        )

    @property
    def flagged(self) -> list[str]:
        return [name for name, enabled in vars(self).items() if enabled]


@dataclass(frozen=True)
class ListFiles:
    """Paths to text files of quoted strings; each one, if set, overrides that list's source."""

    stopword: str = ""
    connective: str = ""
    two_word: str = ""
    three_word: str = ""
    phrasal_verb: str = ""


@dataclass(frozen=True)
class InputPaths:
    """Path overrides for inputs that are not at their default location in the data directory."""

    graded_essays: str = ""
    new_essays: str = ""
    phrase_lists: str = ""
    spelling_words: str = ""
    tag_lexicon: str = ""
    encoder_vocab: str = ""
    tag_pairs: str = ""
    default_lists: bool = False
    list_files: ListFiles = field(default_factory=ListFiles)


@dataclass(frozen=True)
class EncoderSettings:
    """Settings for the essay encoder.

    Uses the transformer in ``model_dir`` if set, otherwise ``encoder_vocab``, whose vectors have
    ``width`` dimensions. The ``hashed`` encoder needs neither: it hashes token n-grams of the
    sizes in ``gram_lengths`` into ``hashed_width`` dimensions.

    With more than one shard, encoding of graded essays can be resumed after an interruption.
    """

    model_dir: str = ""
    max_len: int = MAX_TOKENS
    batch_size: int = BATCH_SIZE
    width: int = EMBEDDING_WIDTH
    shards: int = 1
    hashed: bool = False
    hashed_width: int = HASHED_WIDTH
    gram_lengths: tuple[int, ...] = GRAM_LENGTHS

    def __post_init__(self) -> None:
        if self.hashed and self.model_dir:
            raise ValueError("choose either the hashed encoder or a model_dir")


@dataclass(frozen=True)
class Settings:
    """Top-level run configuration. Outputs are written under ``<work_dir>/<handler>``.

    The feature models use the columns in ``feature_list``, or all features if it is empty.
    """

    data_dir: str
    work_dir: str
    handler: str = "features"
    feature_list: tuple[str, ...] = ()
    stages: StageFlags = field(default_factory=StageFlags)
    inputs: InputPaths = field(default_factory=InputPaths)
    encoding: EncoderSettings = field(default_factory=EncoderSettings)
    features: TrainingConfig = field(default_factory=lambda: FEATURE_TRAINING)
    embeddings: TrainingConfig = field(default_factory=lambda: EMBEDDING_TRAINING)

    def __post_init__(self) -> None:
        if self.handler not in ("features", "embeddings"):
            raise ValueError(
                f"unknown handler {self.handler!r}; use 'features' or 'embeddings'"
            )

    def input_path(self, name: str) -> str:
        return getattr(self.inputs, name) or table_path(self.data_dir, name)

    def output_path(self, name: str) -> str:
        return f"{self.work_dir.rstrip('/')}/{self.handler}/{name}"

    def merged(self, overrides: dict) -> Settings:
        """Return a copy with a nested mapping of overrides applied, such as a parsed TOML file."""
        return _merged(self, overrides, "")

    def overridden(self, assignments: Iterable[str]) -> Settings:
        """A copy with assignments like ``stages.load=true`` or ``features.models.syntax.c=2``."""
        settings = self
        for assignment in assignments:
            path, separator, override = assignment.partition("=")
            if not separator:
                raise ValueError(f"expected name=value, not {assignment!r}")
            for name in reversed(path.split(".")):
                override = {name: override}
            settings = settings.merged(override)
        return settings


def _merged(current: Any, override: Any, path: str) -> Any:
    if not is_dataclass(current) and not isinstance(current, dict):
        return _coerce_value(current, override, path)
    if not isinstance(override, dict):
        raise ValueError(f"{path} is a group of settings, not a single one")
    current_values = current if isinstance(current, dict) else vars(current)
    updates = {}
    for name, value in override.items():
        child_path = f"{path}.{name}".lstrip(".")
        if name not in current_values:
            raise ValueError(
                f"unknown setting {child_path}; expected one of {', '.join(current_values)}"
            )
        updates[name] = _merged(current_values[name], value, child_path)
    return (
        current | updates if isinstance(current, dict) else replace(current, **updates)
    )


def _coerce_value(current: Any, value: Any, path: str) -> Any:
    """Coerce ``value`` to the type of ``current``, parsing strings as JSON for non-string types."""
    if isinstance(value, str) and not isinstance(current, str):
        try:
            value = json.loads(value.lower() if isinstance(current, bool) else value)
        except json.JSONDecodeError as error:
            raise ValueError(f"cannot read {value!r} as a value of {path}") from error
    if (
        isinstance(current, tuple)
        and isinstance(value, list)
        and (value or not current)
    ):
        return tuple(
            _coerce_value(current[0] if current else "", item, path) for item in value
        )
    if type(current) is float and type(value) is int:
        return float(value)
    if type(value) is not type(current):
        raise ValueError(f"{path} takes a value like {current!r}, not {value!r}")
    return value
