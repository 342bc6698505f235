"""Shared utilities for Spark ML stages: keyword params, persistence and parallel fitting."""

from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
)
from pyspark.sql import DataFrame, SparkSession

from almoner.functions.lookups import quoted_col
from almoner.session import map_concurrently, materialize


class NamedParam(Param):
    """A ``Param`` that takes its name from the attribute it is assigned to. Values must be JSON-serialisable."""

    def __init__(self, doc: str, default: object = None):
        super().__init__(Params._dummy(), "", doc)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class ParamsMixin(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Mixin for an ``Estimator`` or ``Transformer`` whose params are set by keyword and read as ``stage["name"]``."""

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(**{param.name: param.default for param in self.params})
        self._set(**params)

    def __getitem__(self, name: str):
        return self.getOrDefault(name)


def load_model(spark: SparkSession, path: str) -> Transformer:
    """Load a saved model from ``path``, whether it is a single stage or a pipeline."""
    return DefaultParamsReader.loadParamsInstance(path, spark)


class ParallelPipeline(Estimator):
    """A pipeline whose stages are fitted concurrently and then applied in order.

    No stage may depend on another's output for fitting. The input is read once, and only the ``columns``
    needed for fitting are materialized.
    """

    def __init__(
        self, columns: Sequence[str], stages: Sequence[Estimator | Transformer]
    ):
        super().__init__()
        self.columns, self.stages = columns, stages

    def _fit(self, df: DataFrame) -> PipelineModel:
        train_df = materialize(df.select(*map(quoted_col, self.columns)))

        def fit_stage(stage: Estimator | Transformer) -> Transformer:
            return stage.fit(train_df) if isinstance(stage, Estimator) else stage

        return PipelineModel(map_concurrently(df.sparkSession, fit_stage, self.stages))
