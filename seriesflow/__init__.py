"""seriesflow: grouped time-series features, model inputs, cross-validation,
batch scoring and ensembling as Spark DataFrame jobs.

A *series* is the set of rows sharing a key (one breath of breathing-support readings),
ordered by time and then by row id. Every operator is a function from
DataFrame to DataFrame; long series are split into bounded chunks so that no
single series is processed whole in one task.
"""

from seriesflow.spec import SeriesSpec, Layout, BREATH

__all__ = ["SeriesSpec", "Layout", "BREATH"]
