"""Column roles and layout settings shared by all operators."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SeriesSpec:
    """Names the columns that define a series.

    key:    series key; rows sharing it form one series.
    time:   position in time within the series.
    row_id: unique row id; breaks ties in time and identifies repeated rows.
    """

    key: str = "breath_id"
    time: str = "time_step"
    row_id: str = "id"


BREATH = SeriesSpec()


@dataclass(frozen=True)
class Layout:
    """How long series are cut up for distributed window work.

    chunk_rows: a series with more rows than this is *long*; its rows are cut
        into chunks of exactly this many consecutive rows, each processed in
        its own window partition. Short series stay whole (one chunk).
    slice_rows: target rows per time slice when numbering the rows of a long
        series; slices are numbered in parallel and offset by a prefix sum.
    halo_rows: rows copied across each chunk border so that lags, leads and
        trailing frames up to this reach see their true neighbours.
    max_long_series: at most this many long series are broadcast as a lookup;
        beyond it the lookup is joined by shuffle instead.
    scan_block: block size of the two-level prefix scan over chunk summaries.
    direct_quantile_rows: groups up to this size take exact percentiles with
        Spark's in-memory `percentile`; larger groups use distributed selection.
    """

    chunk_rows: int = 1024
    slice_rows: int = 1 << 20
    halo_rows: int = 10
    max_long_series: int = 100_000
    scan_block: int = 1024
    direct_quantile_rows: int = 1 << 20

    @classmethod
    def from_session(cls, spark) -> "Layout":
        """Layout with any field overridden by a session setting
        `seriesflow.layout.<field>` (for example `seriesflow.layout.chunk_rows`)."""
        values = {}
        for name in cls.__dataclass_fields__:
            v = spark.conf.get(f"seriesflow.layout.{name}", None)
            if v:
                values[name] = int(v)
        return cls(**values)

    def __post_init__(self) -> None:
        if self.chunk_rows <= self.halo_rows:
            raise ValueError("chunk_rows must exceed halo_rows")
        if self.slice_rows < 1 or self.scan_block < 2:
            raise ValueError("slice_rows must be positive and scan_block at least 2")
