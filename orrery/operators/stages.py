"""Spark ML stages the scoring model needs beyond Spark's own.

Both are plain DataFrame projections, so they run inside whole-stage codegen
and work unchanged on streaming frames. They save and load with the rest of
a ``PipelineModel`` through the default params writer and reader.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from ..operators.prepare import fill_with
from ..operators.profile import mean_values


class InputGuard(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Fails fast when input lacks a required column or has another type.

    Records (name, type) pairs; ``transform`` checks the frame's schema and
    returns it unchanged, so a model never silently reads shifted or retyped
    columns.
    """

    columns = Param(Params._dummy(), "columns", "JSON list of [name, type] pairs",
                    typeConverter=TypeConverters.toString)

    def __init__(self, columns: str = "[]"):
        super().__init__()
        self._set(columns=columns)

    @classmethod
    def of(cls, df: DataFrame, names: list[str]) -> "InputGuard":
        return cls(json.dumps([[n, df.schema[n].dataType.simpleString()] for n in names]))

    def required(self) -> list[tuple[str, str]]:
        return [tuple(p) for p in json.loads(self.getOrDefault(self.columns))]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        types = {f.name: f.dataType.simpleString() for f in dataset.schema.fields}
        problems = []
        for name, kind in self.required():
            if name not in types:
                problems.append(f"missing column {name}")
            elif types[name] != kind:
                problems.append(f"column {name} is {types[name]}, expected {kind}")
        if problems:
            raise ValueError("input does not match the model: " + "; ".join(problems))
        return dataset


class MeanFill(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the mean of each column over values that are neither NULL nor NaN.

    A column without any value falls back to ``fallback``.
    """

    inputCols = Param(Params._dummy(), "inputCols", "columns to fill",
                      typeConverter=TypeConverters.toListString)
    fallback = Param(Params._dummy(), "fallback", "fill for a column without values",
                     typeConverter=TypeConverters.toFloat)

    def __init__(self, inputCols: list[str] | None = None, fallback: float = 0.0):
        super().__init__()
        self._set(inputCols=inputCols or [], fallback=fallback)

    def _fit(self, dataset: DataFrame) -> "MeanFillModel":
        cols = self.getOrDefault(self.inputCols)
        means = mean_values(dataset, cols)
        fallback = self.getOrDefault(self.fallback)
        fills = {c: (m if m is not None else fallback) for c, m in means.items()}
        return MeanFillModel(json.dumps(fills))


class MeanFillModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces NULL and NaN with fitted values; integer columns truncate them."""

    fills = Param(Params._dummy(), "fills", "JSON object column -> fill value",
                  typeConverter=TypeConverters.toString)

    def __init__(self, fills: str = "{}"):
        super().__init__()
        self._set(fills=fills)

    def values(self) -> dict[str, float]:
        return json.loads(self.getOrDefault(self.fills))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fill_with(dataset, self.values())
