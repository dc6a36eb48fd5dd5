"""Plugin registries for the transforms and models that flows reference by name."""

from __future__ import annotations

import runpy
from collections.abc import Callable, Iterable, Mapping
from typing import Generic, TypeVar

from scoreloom.models.base import ModelFactory
from scoreloom.models.pmml import PmmlModel
from scoreloom.models.regression import exponential, linear, logistic, regression
from scoreloom.models.remote import (
    HttpTransport,
    Transport,
    model_server_scorer,
    remote_model,
    rest_scorer,
)
from scoreloom.models.trained import TrainedClassifier
from scoreloom.operators.transforms import ListSummary, Transform, identity

T = TypeVar("T")


class Registry(Generic[T]):
    """A registry of plugins of one kind, keyed by name. Attempts to override a built-in name have no effect."""

    def __init__(self, kind: str, built_in: Mapping[str, T]):
        self._kind = kind
        self._built_in = dict(built_in)
        self._registered: dict[str, T] = {}

    def register(self, name: str, item: T) -> None:
        """Register `item` under `name`."""
        self._registered[name] = item

    def get(self, name: str) -> T:
        """Return the plugin registered under `name`, or raise ValueError if there is none."""
        available = self._registered | self._built_in
        if name not in available:
            raise ValueError(
                f"Unknown {self._kind} {name!r}; the known ones are {sorted(available)}"
            )
        return available[name]


class Plugins:
    """Built-in and user-defined transforms and models. Remote models send their requests through `transport`."""

    def __init__(self, transport: Callable[[], Transport] = HttpTransport):
        self.transforms: Registry[Transform] = Registry(
            "transform", {"Identity": identity}
        )
        self.summaries: Registry[ListSummary] = Registry("list summary", {})
        self.models: Registry[ModelFactory] = Registry(
            "model",
            {
                "Linear regression": regression(linear),
                "Logistic regression": regression(logistic),
                "Log-linear regression": regression(exponential),
                "PMML": PmmlModel.from_parameters,
                "Spark ML classifier": TrainedClassifier.from_parameters,
                "HTTP REST Model": remote_model(rest_scorer, transport),
                "Openscoring REST Model": remote_model(model_server_scorer, transport),
            },
        )

    def load(self, path: str) -> None:
        """Run a Python file and call its `register(plugins)`. Its definitions are serialized to the executors."""
        runpy.run_path(path)["register"](self)

    @classmethod
    def from_files(cls, paths: Iterable[str]) -> Plugins:
        """Load the built-in plugins plus those in the given files. Later files override earlier ones."""
        plugins = cls()
        for path in paths:
            plugins.load(path)
        return plugins
