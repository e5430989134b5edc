"""A Spark ML estimator that imputes missing values with exact medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from equisift.functions.numbers import finite_or_null
from equisift.toolkit.ranking import medians


class ExactMedianImputer(
    Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Replaces nulls, NaNs and infinities with the median of a column's finite values, or zero.

    MLlib's `Imputer` uses approximate medians, which depend on partitioning, and fails on a column
    with no valid values. The fitted stage is a plain `SQLTransformer` with the medians inlined as
    literals, so any Spark application can load a pipeline that contains it.
    """

    keyCol = Param(
        Params._dummy(), "keyCol", "tells the rows apart", TypeConverters.toString
    )

    @keyword_only
    def __init__(
        self,
        *,
        inputCols: Sequence[str] = (),
        outputCols: Sequence[str] = (),
        keyCol: str = "",
    ) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        input_cols = self.getInputCols()
        key_col = self.getOrDefault(self.keyCol)
        finite_df = dataset.select(
            key_col, *[finite_or_null(name).alias(name) for name in input_cols]
        )
        median_row = medians(finite_df, [], input_cols, row_key=key_col).first()
        impute_exprs = [
            f"if(abs(`{name}`) < double('inf'), `{name}`, double('{median_row[name] or 0.0!r}'))"
            f" AS `{output_col}`"
            for name, output_col in zip(input_cols, self.getOutputCols(), strict=True)
        ]
        return SQLTransformer(
            statement=f"SELECT *, {', '.join(impute_exprs)} FROM __THIS__"
        )
