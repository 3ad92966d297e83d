"""SQL text fragments (DuckDB dialect) used to write the reference SQL.

They restate the exact-money rules of :mod:`tillroll.functions.exprs` in SQL:
cents as BIGINT, sums over cents, and half-away-from-zero rounding of an
exact integer ratio.
"""

CENTS = "CAST(round(weekly_sales * 100) AS BIGINT)"


def money(cents_sum: str) -> str:
    return f"(CAST({cents_sum} AS DOUBLE) / 100)"


def mean(cents_sum: str, n: str) -> str:
    return f"(CAST({cents_sum} AS DOUBLE) / CAST(({n}) * 100 AS DOUBLE))"


def round_ratio(num: str, den: str) -> str:
    """Integer num / den rounded half away from zero; NULL when den is 0."""
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) // (2 * abs({den}))) END)"
    )
