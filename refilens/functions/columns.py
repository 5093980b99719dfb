"""Column expressions of the refinance model.

Each function takes and returns ``pyspark.sql.Column`` objects built from
native Spark functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from refilens.functions.rules import DEFAULT_RULES, FLAG_COLUMNS, Band, Rules

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL: Spark orders NaN above every number, which would pass ``>`` tests."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


# A decimal number with an optional exponent; Spark's own cast would also take '1d' or 'NaN'.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_number(c: ColumnOrName) -> Column:
    """Numeric coercion: unparseable text (``abc``, ``NA``, ``1d``) and NaN become NULL."""
    text = strip_blank(_col(c).cast("string"))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def rate_spread(current: ColumnOrName = "current_interest_rate",
                offer: ColumnOrName = "market_rate_offer") -> Column:
    """Unrounded double difference of the borrower's rate and the market offer; may be negative."""
    return _col(current) - _col(offer)


def marketing_category(spread: ColumnOrName = "rate_spread", rules: Rules = DEFAULT_RULES) -> Column:
    """Tier by strict lower bounds; anything else, NULL included, is the fallback tier."""
    spread = _col(spread)
    (bound, label), *rest = rules.tiers
    expr = F.when(spread > F.lit(bound), F.lit(label))
    for bound, label in rest:
        expr = expr.when(spread > F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(rules.fallback_tier))


def is_eligible(ltv: ColumnOrName = "ltv_ratio", spread: ColumnOrName = "rate_spread",
                rules: Rules = DEFAULT_RULES) -> Column:
    """Both bounds inclusive, compared on raw doubles; NULL fails (never NULL itself)."""
    cond = (_col(ltv) <= F.lit(rules.max_ltv)) & (_col(spread) >= F.lit(rules.min_spread))
    return F.coalesce(cond, F.lit(False))


def full_name(first: ColumnOrName = "first_name", last: ColumnOrName = "last_name") -> Column:
    """First and last name joined by one space; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def split_name(name: ColumnOrName) -> tuple[Column, Column]:
    """Split at the first U+0020: (text before it, text after it or '')."""
    parts = F.split(_col(name), " ", 2)
    first = F.get(parts, 0)
    rest = F.when(_col(name).isNotNull(), F.coalesce(F.get(parts, 1), F.lit("")))
    return first, rest


def strip_blank(c: ColumnOrName) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def to_flag(c: ColumnOrName, rules: Rules = DEFAULT_RULES) -> Column:
    """True iff the trimmed, lower-cased text is one of the true words; never NULL."""
    return F.coalesce(F.lower(strip_blank(_col(c))).isin(*rules.true_words), F.lit(False))


def engagement_score(*flags: ColumnOrName) -> Column:
    """Number of true boolean flags (0-4 for the four channels)."""
    flags = flags or FLAG_COLUMNS
    total = F.lit(0)
    for f in flags:
        total = total + F.coalesce(_col(f), F.lit(False)).cast("int")
    return total.cast("int")


def savings_over(c: ColumnOrName = "monthly_savings_est", months: int = 12) -> Column:
    """Savings over a number of months (12 gives the annual figure)."""
    return _col(c) * F.lit(float(months))


def _bounded_band(c: Column, bands: tuple[Band, ...], bounded: bool) -> Column:
    lower = 0.0
    expr = None
    for i, band in enumerate(bands):
        last = i == len(bands) - 1
        if bounded:
            cond = (c > F.lit(lower)) & (c <= F.lit(band.upper))
        elif last:
            cond = c.isNotNull()
        else:
            cond = c <= F.lit(band.upper)
        expr = F.when(cond, F.lit(band.label)) if expr is None else expr.when(cond, F.lit(band.label))
        lower = band.upper
    return expr


def ltv_band(c: ColumnOrName = "ltv_ratio", bounded: bool = True, rules: Rules = DEFAULT_RULES) -> Column:
    """Right-closed LTV band. Bounded: only (0, 100] gets a band; open: everything above 80 is '>80%'."""
    return _bounded_band(_col(c), rules.ltv_bands, bounded)


def spread_band(c: ColumnOrName = "rate_spread", bounded: bool = True, rules: Rules = DEFAULT_RULES) -> Column:
    """Right-closed spread band. Bounded: only (0, 10] gets a band."""
    return _bounded_band(_col(c), rules.spread_bands, bounded)


def _relabel(bands: tuple[Band, ...], labels: tuple[str, ...]) -> tuple[Band, ...]:
    return tuple(Band(b.upper, label) for b, label in zip(bands, labels, strict=True))


def ltv_risk(c: ColumnOrName = "ltv_ratio", rules: Rules = DEFAULT_RULES) -> Column:
    """Open-ended LTV risk label over the LTV band edges; NULL input gives NULL."""
    return _bounded_band(_col(c), _relabel(rules.ltv_bands, rules.ltv_risk_labels), bounded=False)


def spread_strength(c: ColumnOrName = "rate_spread", rules: Rules = DEFAULT_RULES) -> Column:
    """Open-ended spread strength label over the spread band edges; NULL input gives NULL."""
    return _bounded_band(_col(c), _relabel(rules.spread_bands, rules.spread_strength_labels), bounded=False)


def round2(c: ColumnOrName) -> Column:
    """Two decimals, exact halves to even: rint(x * 100) / 100 (so 1.125 gives 1.12)."""
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)


def size_weight(c: ColumnOrName = "monthly_savings_est", rules: Rules = DEFAULT_RULES) -> Column:
    """Scatter marker size: savings / 30 clamped to [4, 20]; NULL stays NULL."""
    x = _col(c) / F.lit(rules.size_divisor)
    return F.when(x.isNotNull(), F.greatest(F.lit(rules.size_min), F.least(F.lit(rules.size_max), x)))


def ltv_from_balance(balance: ColumnOrName = "remaining_balance",
                     value: ColumnOrName = "current_home_value") -> Column:
    """100 x balance / home value; NULL when either is NULL or the value is 0."""
    return F.try_divide(F.lit(100.0) * _col(balance), F.when(_col(value) != 0, _col(value)))


def email_key(c: ColumnOrName = "email") -> Column:
    """Match key: e-mail trimmed and lower-cased; NULL when missing or empty."""
    k = F.lower(strip_blank(_col(c)))
    return F.when(k != "", k)


def phone_key(c: ColumnOrName = "phone") -> Column:
    """Match key: the digits of the phone, a leading country code 1 dropped from 11 digits."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    national = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(national != "", national)


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def sha256_hex(c: ColumnOrName) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text; NULL stays NULL."""
    return F.sha2(_col(c).cast("string"), 256)
