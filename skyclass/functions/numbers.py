"""SQL expressions for numeric checks, aggregates, rounding and scaling."""

from __future__ import annotations

ROUND_DIGITS = 10

# Sums and squares of values below this threshold cannot overflow.
LARGE_VALUE_THRESHOLD = 1e100
_LARGE_VALUE_THRESHOLD_SQL = f"{LARGE_VALUE_THRESHOLD!r}D"
# Scaling by a power of two is exact. This factor keeps the square of any large double in range.
_DOWNSCALE_FACTOR_SQL = f"{2.0**-600!r}D"


def is_finite(value: str) -> str:
    """Check for a finite value: false for +/-infinity and NaN (which Spark sorts above infinity), null for null."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def finite_or_null(value: str) -> str:
    """Cast the value to double, replacing non-finite values with null."""
    return f"CASE WHEN {is_finite(f'double({value})')} THEN double({value}) END"


def normalize_negative_zero(value: str) -> str:
    """Convert -0.0 to 0.0, for hashes and state keys that use bitwise comparison."""
    return f"({value} + 0D)"


def stable_mean(value: str, overflow_safe: bool = True) -> str:
    """Aggregate doubles into a numerically stable mean, even for many large values with low variance.

    A naive sum loses low-order digits as it grows, which can shift the mean by many standard deviations.
    The high-order bits, which sum exactly, are therefore summed separately from the residuals. With ``overflow_safe``,
    large values are downscaled first; without it, all magnitudes must be below ``LARGE_VALUE_THRESHOLD``.
    """
    high_bits = f"if(abs({value}) < 1e38, double(float({value})), 0D)"
    residual = (
        f"if(abs({value}) < {_LARGE_VALUE_THRESHOLD_SQL}, {value} - {high_bits}, 0D)"
    )
    base_mean = f"(sum({high_bits}) + sum({residual})) / nullif(count({value}), 0)"
    return (
        f"({base_mean} + avg({_downscale(value, _LARGE_VALUE_THRESHOLD_SQL)}) / {_DOWNSCALE_FACTOR_SQL})"
        if overflow_safe
        else f"({base_mean})"
    )


def sample_stddev(value: str, overflow_safe: bool = True) -> str:
    """Aggregate doubles into a sample standard deviation. ``overflow_safe`` handles values whose squares overflow."""
    if not overflow_safe:
        return f"stddev_samp({value})"
    # When any value reaches the threshold, those below its square root are negligible and treated as 0.
    rescaled_stddev = f"stddev_samp({_downscale(value, f'sqrt({_LARGE_VALUE_THRESHOLD_SQL})')}) / {_DOWNSCALE_FACTOR_SQL}"
    return f"if(max(abs({value})) < {_LARGE_VALUE_THRESHOLD_SQL}, stddev_samp({value}), {rescaled_stddev})"


def _downscale(value: str, min_magnitude: str) -> str:
    return f"if(abs({value}) < {min_magnitude}, 0D, {value} * {_DOWNSCALE_FACTOR_SQL})"


def round_half_even(value: str, digits: int | None = ROUND_DIGITS) -> str:
    """Round half to even. ``digits=None`` disables rounding."""
    return value if digits is None else f"bround({value}, {digits:d})"


def round_half_even_column(column: str) -> str:
    """Round a double column with a fast path that is bit-identical to ``round_half_even``.

    Only large values and near ties fall back to slow decimal arithmetic.
    """
    scale = f"1e{ROUND_DIGITS}D"
    nearest_int = f"rint({column} * {scale})"
    use_fast_path = (
        f"abs({column}) < 100 AND abs({column} * {scale} - {nearest_int}) < 0.499D"
    )
    return f"if({use_fast_path}, {normalize_negative_zero(f'{nearest_int} / {scale}')}, {round_half_even(column)})"


def min_max_scale_expr(value: str, low: str, high: str, clip: bool = False) -> str:
    """Scale ``[low, high]`` to ``[0, 1]``. A zero-width range yields 0.5, and a non-finite value yields null."""
    factor = f"if({high} - {low} < double('inf'), 1D, 0.5D)"  # Halve very wide ranges to avoid overflow
    scaled = f"(double({value}) * {factor} - {low} * {factor}) / ({high} * {factor} - {low} * {factor})"
    if clip:
        scaled = f"least(greatest({scaled}, 0D), 1D)"
    is_valid = f"{is_finite(f'double({value})')} AND {low} IS NOT NULL"
    return f"CASE WHEN {is_valid} THEN CASE WHEN {low} = {high} THEN 0.5D ELSE {scaled} END END"
