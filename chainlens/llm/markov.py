"""Log-likelihood ratios of two smoothed character models, computed by DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: How many characters' worth of the next shorter context's prediction is mixed into each context.
BACKOFF_WEIGHT = 5.0


def grams(text: Column, size: int) -> Column:
    """All runs of ``size`` characters of a text, overlapping ones too."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=({'.' * size}))"), F.lit(1))


def fit_ratio(samples: DataFrame, alphabet: str, size: int, doubt: float = 0.0) -> DataFrame:
    """The log ratio of two variable-order Markov models for every possible gram.

    ``samples`` has a gram of ``size`` characters of ``alphabet`` and a boolean ``positive`` on each
    row. Each model predicts a gram's last character from all characters before it; where a context
    is rare, the prediction leans on that of shorter contexts, down to a uniform one. ``doubt`` is a
    share of characters that the other samples' model leaves to chance in every context, which bounds
    what a single gram unlike these samples can say for the positive side. Returns gram
    and ratio, positive where the positive samples' model is likelier. It always has
    len(alphabet) ** size rows, so its size is known whatever the samples hold.
    """
    n = len(alphabet)
    number = F.col("id")
    letters = [F.substring(F.lit(alphabet), (F.floor(number / n**i) % n + 1).cast("int"), F.lit(1)) for i in reversed(range(size))]
    seen = samples.groupBy("gram").agg(*[F.count_if(F.col("positive") == side).alias(f"seen_{side}") for side in (True, False)])
    table = samples.sparkSession.range(n**size).select(F.concat(*letters).alias("gram")).join(seen, "gram", "left")
    ratio = F.lit(0.0)
    for side, sign in ((True, 1), (False, -1)):
        count, likelihood = F.coalesce(F.col(f"seen_{side}"), F.lit(0)), F.lit(1.0 / n)
        for order in range(size):
            context = F.substring("gram", size - order, order)
            both = F.substring("gram", size - order, order + 1)
            here = F.sum(count).over(W.partitionBy(both))
            likelihood = (here + BACKOFF_WEIGHT * likelihood) / (F.sum(count).over(W.partitionBy(context)) + BACKOFF_WEIGHT)
        if not side:
            likelihood = (1 - doubt) * likelihood + doubt / n
        ratio = ratio + sign * F.log(likelihood)
    return table.select("gram", ratio.alias("ratio"))
