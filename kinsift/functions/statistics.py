"""SQL expressions for log-factorials and log binomial coefficients, which Spark doesn't provide."""

from __future__ import annotations

# The largest number whose factorial fits in 64 bits.
_MAX_EXACT_FACTORIAL = 20


def log_factorial(n: str) -> str:
    """Compute ``ln(n!)`` exactly for small ``n``, else by Stirling's series to double precision."""
    x = f"double({n})"
    series = f"1 / (12 * {x}) - 1 / (360 * pow({x}, 3)) + 1 / (1260 * pow({x}, 5))"
    stirling = f"{x} * ln({x}) - {x} + ln(2 * pi() * {x}) / 2 + {series} - 1 / (1680 * pow({x}, 7))"
    return f"if({n} <= {_MAX_EXACT_FACTORIAL}, ln(factorial(int({n}))), {stirling})"


def log_choose(n: str, k: str) -> str:
    return (
        f"({log_factorial(n)} - {log_factorial(k)} - {log_factorial(f'({n}) - ({k})')})"
    )
