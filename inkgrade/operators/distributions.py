"""Summary tables for histograms, density curves, letter-value plots and scatter plots.

Columns are first unpivoted and aggregated to value counts, so later steps scale with distinct
values rather than essays. Only tables with one row per column are explicitly broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from inkgrade.frames import aggregate, extend, select, create_summary_df
from inkgrade.functions import numbers
from inkgrade.functions.sql import Sql, literal_array

_BUCKETS_PER_LOG = 1024


def _unpivot(df: DataFrame, columns: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot to one row per finite ``value``, with its zero-based column index in ``col``."""
    unpivoted = df.selectExpr(
        *id_cols, f"posexplode({numbers.to_double_array(columns)}) AS (col, value)"
    )
    return unpivoted.filter(numbers.is_finite("value"))


def _value_counts(df: DataFrame, columns: Sequence[str], *id_cols: str) -> DataFrame:
    return aggregate(
        _unpivot(df, columns, *id_cols), "col", "value", *id_cols, n="count(*)"
    )


def _with_column_stats(counts: DataFrame, **agg_exprs: Sql) -> DataFrame:
    return counts.join(aggregate(counts, "col", **agg_exprs).hint("broadcast"), "col")


def _with_column_names(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Replace the column index ``col`` with the column name, aliased as ``label_col``."""
    other_cols = (name for name in df.columns if name != "col")
    return df.selectExpr(f"{literal_array(columns)}[col] AS {label_col}", *other_cols)


def histograms(
    df: DataFrame, columns: Sequence[str], bins: int, label_col: str
) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins."""
    counts = _with_column_stats(
        _value_counts(df, columns), low="min(value)", high="max(value)"
    )
    binned = extend(counts, bin=numbers.equal_width_bin("value", "low", "high", bins))
    bin_counts = aggregate(binned, "col", "low", "high", "bin", n="sum(n)")
    counts_by_bin = "map_from_entries(collect_list((bin, n)))"
    per_column = aggregate(bin_counts, "col", "low", "high", sizes=counts_by_bin)
    all_bins = select(
        extend(per_column, bin=f"explode(sequence(0, {bins - 1}))"),
        "col",
        "bin",
        lower_edge=f"low + bin * (high - low) / {bins}",
        upper_edge=f"low + (bin + 1) * (high - low) / {bins}",
        n="coalesce(sizes[bin], 0)",
    )
    return _with_column_names(all_bins, columns, label_col)


def densities(
    df: DataFrame, columns: Sequence[str], n_points: int, label_col: str
) -> DataFrame:
    """Compute Gaussian kernel density estimates with Scott's rule, skipping constant columns."""
    counts = _with_column_stats(
        _value_counts(df, columns),
        low="min(value)",
        high="max(value)",
        total="sum(n)",
        mean="sum(n * value) / sum(n)",
    ).filter("low < high")
    stddev = "sqrt(sum(n * pow(value - mean, 2)) / (sum(n) - 1))"
    counts = _with_column_stats(counts, bandwidth=f"{stddev} * pow(sum(n), -0.2D)")
    grid = extend(counts, point=f"explode(sequence(0, {n_points - 1}))")
    grid = extend(grid, x=f"low + point * (high - low) / {n_points - 1}")
    kernel = "exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))"
    curves = aggregate(
        grid, "col", "point", "x", "bandwidth", density=f"sum(n / total * {kernel})"
    )
    return _with_column_names(curves, columns, label_col)


def exact_quantiles(counts: DataFrame, group_col: str, probabilities: Sql) -> DataFrame:
    """Compute interpolated quantiles per group from distinct ``value`` rows with counts ``n``.

    To avoid sorting entire groups, values are assigned to narrow log-scale buckets. Cumulative
    bucket sizes identify the buckets containing the target ranks, and only those are sorted.
    ``probabilities`` may reference the group's ``total``.
    """
    # Wrapping the join key in a struct makes the join null-safe for the null group.
    bucket = f"struct({group_col}, floor(sign(value) * log1p(abs(value)) * {_BUCKETS_PER_LOG}) AS b)"
    counts = select(counts, "value", "n", bucket=bucket)
    group_window = f"PARTITION BY bucket.{group_col}"
    buckets = extend(
        aggregate(counts, "bucket", size="sum(n)"),
        total=f"sum(size) OVER ({group_window})",
        before=f"sum(size) OVER ({group_window} ORDER BY bucket.b) - size",
    )
    target_ranks = extend(
        extend(buckets, p=f"explode({probabilities})"), rank="(total - 1) * p - before"
    )
    candidates = counts.join(target_ranks.filter("rank > -1 AND rank < size"), "bucket")
    ranked = extend(
        candidates, stop="sum(n) OVER (PARTITION BY bucket, p ORDER BY value)"
    )
    # A value spans ranks stop - n to stop - 1. Its interpolation weight falls linearly to zero
    # over one rank on either side.
    weight = "greatest(0D, least(1D, rank - (stop - n) + 1, stop - rank))"
    ranked = extend(ranked, **{group_col: f"bucket.{group_col}"})
    return aggregate(ranked, group_col, "total", "p", q=f"sum({weight} * value)")


def letter_values(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Compute letter values (median, quartiles, eighths, ...) to a depth set by the sample size."""
    depths = "sequence(1, greatest(1, length(bin(total)) - 3))"
    tail_probs = (
        f"flatten(transform({depths}, d -> array(pow(0.5D, d), 1 - pow(0.5D, d))))"
    )
    quantiles = exact_quantiles(
        _value_counts(df, columns), "col", f"array_distinct({tail_probs})"
    )
    quantiles = extend(quantiles, depth="int(rint(-log2(least(p, 1 - p))))", n="total")
    bounds = aggregate(
        quantiles,
        "col",
        "depth",
        "n",
        lower_value="min_by(q, p)",
        upper_value="max_by(q, p)",
    )
    return _with_column_names(bounds, columns, label_col)


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    relative_error: float,
    label_col: str,
) -> DataFrame:
    """Estimate quantiles per column with mergeable sketches, within ``relative_error`` in rank."""
    probs_array = literal_array(probabilities)
    sketch = f"percentile_approx(value, {probs_array}, {int(2 / relative_error)})"
    quantiles = aggregate(_unpivot(df, columns), "col", n="count(*)", found=sketch)
    quantiles = quantiles.selectExpr(
        "col", "n", f"inline(arrays_zip({probs_array}, found)) AS (p, quantile)"
    )
    return _with_column_names(quantiles, columns, label_col)


def scatter_bins(
    df: DataFrame, columns: Sequence[str], y: Sql, bins: int, label_col: str
) -> DataFrame:
    """Bin each column against ``y`` in 2D and return the count and means of each non-empty bin."""
    points = select(df, *columns, y=y).filter(numbers.is_finite("y"))
    counts = _with_column_stats(
        _value_counts(points, columns, "y"),
        x_low="min(value)",
        x_high="max(value)",
        y_low="min(y)",
        y_high="max(y)",
    )
    binned = extend(
        counts,
        x_bin=numbers.equal_width_bin("value", "x_low", "x_high", bins),
        y_bin=numbers.equal_width_bin("y", "y_low", "y_high", bins),
    )
    means = {"mean_x": "sum(n * value) / sum(n)", "mean_y": "sum(n * y) / sum(n)"}
    return _with_column_names(
        aggregate(binned, "col", "x_bin", "y_bin", n="sum(n)", **means),
        columns,
        label_col,
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return row, essay and missing counts, range, mean and standard deviation for each column.

    Duplicate essays count towards ``n_rows`` only.
    """
    first_values = f"first({numbers.to_double_array(columns)})"
    essays = aggregate(df, "text_id", copies="count(*)", cells=first_values)
    # A zero-count placeholder row ensures every column is reported even if the table is empty.
    placeholder_rows = [(0, [None] * len(columns))]
    placeholder_df = create_summary_df(
        df.sparkSession, placeholder_rows, "copies bigint, cells array<double>"
    )
    essays = essays.drop("text_id").union(placeholder_df)
    values = essays.selectExpr("copies", "posexplode(cells) AS (col, cell)")
    profile = aggregate(
        extend(values, column_no="col + 1", value=numbers.finite_or("cell")),
        "col",
        "column_no",
        n_rows="sum(copies)",
        n_essays="count_if(copies > 0)",
        n_missing="count_if(copies > 0 AND value IS NULL)",
        min_value="min(value)",
        max_value="max(value)",
        mean_value="avg(value)",
        std_value="if(min(value) = max(value), 0D, stddev_pop(value))",
    )
    return _with_column_names(profile, columns, "column_name")
