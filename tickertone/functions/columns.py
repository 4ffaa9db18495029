"""Scalar column expressions: award coins, day keys, engagement and the squash."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def award_coins(awards="all_awardings") -> Column:
    """Coin value of a post's awards: sum of coin_price * count; 0 for an empty or null list."""
    total = F.aggregate(
        _col(awards),
        F.lit(0).cast("bigint"),
        lambda acc, a: acc + F.coalesce(a["coin_price"] * a["count"], F.lit(0).cast("bigint")),
    )
    return F.coalesce(total, F.lit(0).cast("bigint"))


def epoch_to_day(epoch_seconds="created") -> Column:
    """UTC calendar day of an epoch-seconds column, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(epoch_seconds) / SECONDS_PER_DAY).cast("int"))


def day_text(day) -> Column:
    """A day as ``YYYY-MM-DD`` text."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def bar_day(date_text="date") -> Column:
    """Day of a bar: the date in the first ten characters of its text; null when unreadable."""
    return F.try_to_date(F.substring(_col(date_text), 1, 10), "yyyy-MM-dd")


def parse_day(date_text="date") -> Column:
    """Calendar day written in ISO date or date-time text; null (never an error) when any part of the text is invalid.

    The day is taken from the text itself, so no time zone shifts it.
    """
    return F.when(F.try_to_timestamp(_col(date_text)).isNotNull(), bar_day(date_text))


def json_value(value="value") -> Column:
    """The one JSON value that a message's bytes hold, as a variant.

    Null for broken JSON, an object that repeats a name, invalid UTF-8, and text before or after the value.
    """
    text = _col(value).cast("string")
    held = F.when(F.is_valid_utf8(text), F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    return F.when(F.try_variant_get(held, "$[1]", "variant").isNull(), F.try_variant_get(held, "$[0]", "variant"))


def json_kind(variant) -> Column:
    """Kind of a variant's JSON value, such as ``OBJECT<...>``, ``ARRAY<...>`` or ``STRING``."""
    return F.schema_of_variant(variant)


def engagement_historical(score="score", coins="sum_coin", comments="num_comments") -> Column:
    """Training-time engagement: 0.4*score + 0.3*award coins + 0.3*comments."""
    return (F.lit(0.4) * _col(score).cast("double")
            + F.lit(0.3) * _col(coins).cast("double")
            + F.lit(0.3) * _col(comments).cast("double"))


def engagement_live(ups="ups", coins="sum_coin", score="score") -> Column:
    """Serving-time engagement: 0.4*ups + 0.3*award count + 0.3*score; missing parts count as 0."""
    def z(c):
        return F.coalesce(_col(c).cast("double"), F.lit(0.0))
    return F.lit(0.4) * z(ups) + F.lit(0.3) * z(coins) + F.lit(0.3) * z(score)


def signed_historical(engagement, label) -> Column:
    """Negative posts negate their engagement; positive and neutral keep it."""
    e, lab = _col(engagement), _col(label)
    return F.when(lab == "negative", -e).otherwise(e)


def signed_live(engagement, label) -> Column:
    """Negative posts negate their engagement, neutral ones count 0, others keep it."""
    e, lab = _col(engagement), _col(label)
    return F.when(lab == "negative", -e).when(lab == "neutral", F.lit(0.0)).otherwise(e)


def squash(x) -> Column:
    """2 / (1 + exp(-x)) - 1, written as tanh(x / 2): the same function without overflow."""
    return F.tanh(_col(x) / 2.0)
