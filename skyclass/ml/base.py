"""Base classes for ML stages, providing keyword params and persistence of non-param state."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from typing import Any, ClassVar

from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import SparkSession


def param(name: str, doc: str, type_converter: Callable[[Any], Any]) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that are fully defined by their params. Must be listed first among a subclass's bases."""

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **kwargs: Any) -> None:
        super().__init__()
        self._setDefault(**self.defaults)
        self.setParams(**kwargs)

    def setParams(self, **kwargs: Any) -> Stage:
        if unknown_params := sorted(name for name in kwargs if not self.hasParam(name)):
            raise TypeError(
                f"{type(self).__name__} has no parameter {', '.join(unknown_params)}"
            )
        return self._set(**kwargs)


class StatefulStage(Stage):
    """A stage with additional ``state``, such as fitted statistics, that is persisted in its own subdirectory."""

    def __init__(self, state: Any = None, **kwargs: Any) -> None:
        super().__init__(**kwargs)
        self.state = state

    def save_state(self, spark: SparkSession, path: str) -> None:
        self.state.save(spark, path)

    @abstractmethod
    def load_state(self, spark: SparkSession, path: str) -> Any:
        """Load the state written by ``save_state``. Called after the params have been loaded."""

    def write(self) -> DefaultParamsWriter:
        return _StateWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StateReader(cls)


class _StateWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_state(self.sparkSession, f"{path}/state")


class _StateReader(DefaultParamsReader):
    def load(self, path: str) -> StatefulStage:
        stage = super().load(path)
        stage.state = stage.load_state(self.sparkSession, f"{path}/state")
        return stage
