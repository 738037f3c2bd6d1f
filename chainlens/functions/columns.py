"""Column expressions for hex words, wei amounts and chain timestamps.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. None throws on malformed input under ANSI mode: range and
format checks use regular expressions and the ``try_`` functions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainlens.schemas import ETH, WEI

WORD_DIGITS = 64  # hex digits in one 32-byte ABI word
TWO_64 = 1 << 64
MAX_WEI_EXCLUSIVE = 10**38  # decimal(38,0) holds amounts below this bound
# Unix seconds of the first and last second that a date of four-digit year can name
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wei_to_eth(wei) -> Column:
    """Exact wei / 10^18 as decimal(38,18): the decimal point is shifted in text."""
    return F.concat(_c(wei).cast("string"), F.lit("E-18")).cast(ETH)


def eth_to_wei(eth) -> Column:
    """Exact wei of an amount of ether, a decimal(38,18) from 0: whole ether and the rest are scaled apart to keep all digits."""
    whole, unit = F.floor(_c(eth)).cast("decimal(20,0)"), F.lit(Decimal(10**18)).cast("decimal(19,0)")
    rest = (_c(eth) % F.lit(Decimal(1))).cast("decimal(18,18)")
    return (whole * unit + (rest * unit).cast("decimal(19,0)")).cast(WEI)


def data_word(data, i: int) -> Column:
    """Hex digits of the i-th 32-byte word of an ABI ``data`` string with ``0x``."""
    return F.substring(_c(data), 3 + WORD_DIGITS * i, WORD_DIGITS)


def is_hex_data(data, min_words: int) -> Column:
    """``0x`` followed only by hex digits, at least ``min_words`` whole words of them."""
    return F.coalesce(
        _c(data).rlike(f"^0x[0-9a-fA-F]{{{WORD_DIGITS * min_words},}}\\z"), F.lit(False)
    )


def word_to_int(word) -> Column:
    """A hex word already known to be below 2^31, as an int."""
    return F.conv(F.substring(_c(word), WORD_DIGITS - 7, 8), 16, 10).try_cast("int")


def _limb(word, k: int) -> Column:
    """The k-th 64-bit limb (k = 0 is the most significant) as decimal(20,0)."""
    return F.conv(F.substring(_c(word), 1 + 16 * k, 16), 16, 10).cast("decimal(20,0)")


def hex_below_wei_limit(word) -> Column:
    """True when a word of 64 hex digits is below 10^38, the decimal(38,0) range."""
    # Hex digits of one case sort as their numbers do.
    return F.lower(_c(word)) < F.lit(f"{MAX_WEI_EXCLUSIVE:0{WORD_DIGITS}x}")


def word_to_wei(word) -> Column:
    """A hex word below 10^38 as decimal(38,0), combined from two 64-bit limbs."""
    hi, lo = _limb(word, 2), _limb(word, 3)
    shifted = F.try_multiply(hi, F.lit(Decimal(TWO_64)).cast("decimal(20,0)"))
    return F.try_add(shifted, lo).cast(WEI)


def word_to_long(word) -> Column:
    """A hex word as a bigint, null when it exceeds the bigint range."""
    low = F.conv(F.substring(_c(word), WORD_DIGITS - 15, 16), 16, 10).try_cast("bigint")
    return F.when(_c(word).startswith("0" * (WORD_DIGITS - 16)), low)


def quantity_id_below_2_31(topic) -> Column:
    """True when a ``0x`` hex quantity (any number of digits) is below 2^31."""
    return F.coalesce(_c(topic).rlike(r"^0[xX]0*([1-7][0-9a-fA-F]{7}|[1-9a-fA-F][0-9a-fA-F]{0,6})\z"), F.lit(False))


def quantity_to_int(topic) -> Column:
    """A ``0x`` hex quantity known to be below 2^31, as an int."""
    digits = F.substring(F.substring(_c(topic), 3, 1 << 30), -8, 8)
    return F.coalesce(F.conv(digits, 16, 10).try_cast("int"), F.lit(0))


def topic_to_address(topic) -> Column:
    """``0x`` plus the last 40 hex digits of an indexed address topic, lower case."""
    return F.concat(F.lit("0x"), F.lower(F.substring(_c(topic), -40, 40)))


def from_epoch(seconds) -> Column:
    """Unix seconds as a UTC timestamp without zone, null outside the years 1 to 9999."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(_c(seconds).between(*_EPOCH_RANGE), F.timestamp_add("SECOND", _c(seconds), epoch))


def hour_ntz(ts) -> Column:
    """Truncate a timestamp_ntz to the hour, keeping timestamp_ntz (session zone is UTC)."""
    return F.date_trunc("hour", _c(ts)).cast("timestamp_ntz")


def minute_ntz(ts) -> Column:
    return F.date_trunc("minute", _c(ts)).cast("timestamp_ntz")


def epoch_seconds(ts) -> Column:
    """A timestamp_ntz as fractional Unix seconds (double), microseconds kept."""
    return F.unix_micros(_c(ts).cast("timestamp")) / F.lit(1_000_000.0)


def to_ntz(epoch) -> Column:
    """Fractional Unix seconds back to a timestamp_ntz (microsecond precision)."""
    return F.timestamp_micros(F.round(_c(epoch) * F.lit(1_000_000.0)).cast("bigint")).cast(
        "timestamp_ntz"
    )



def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds (double), from whole microseconds so no precision is lost."""
    return (F.unix_micros(_c(later).cast("timestamp")) - F.unix_micros(_c(earlier).cast("timestamp"))) / F.lit(
        1_000_000.0
    )
