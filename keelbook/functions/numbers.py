"""Numeric expressions. Rounding is half away from zero, and overflow returns null."""

MONEY_TYPE = "decimal(14,4)"
MONEY_TOTAL_TYPE = "decimal(38,4)"
LOAN_TOTAL_TYPE = "decimal(38,8)"


def money_sql(amount: str) -> str:
    """Cast an exact amount to `MONEY_TYPE`, rounding once to four decimal places."""
    return f"try_cast({amount} AS {MONEY_TYPE})"


def finite_sql(number: str) -> str:
    """Return the double if it is finite, otherwise null."""
    return f"CASE WHEN abs({number}) < double('Infinity') THEN {number} END"


def round_double_sql(number: str, scale: int) -> str:
    """Round a double to a decimal. Casting to scale 6 first removes floating-point error (2.4999999999 becomes 2.5)."""
    return f"round(try_cast({number} AS decimal(38,6)), {scale})"


def percent_text_sql(percent: str) -> str:
    """Format a double with up to two decimal places and a percent sign: `25%`, `0.5%`, `133.33%`."""
    rounded_text = f"CAST({round_double_sql(percent, 2)} AS string)"
    return (
        f"concat(trim(TRAILING '.' FROM trim(TRAILING '0' FROM {rounded_text})), '%')"
    )
