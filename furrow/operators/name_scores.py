"""How much a name looks like an organisation's: naive Bayes over the words of labelled names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENDING_CHARS = 3


def name_features(name: Column, ignored: tuple[str, ...]) -> Column:
    """What a name is judged by: its words, the first and last of them, their endings, and how many there are.

    ``ignored`` words are left out first: those that decided the label would
    teach nothing about names without them.
    """
    words = F.filter(F.split(name, " "), lambda w: ~w.isin(*ignored) & (w != ""))

    def features(w: Column) -> Column:
        first, last = F.coalesce(F.get(w, F.lit(0)), F.lit("")), F.coalesce(F.get(w, F.size(w) - 1), F.lit(""))
        initials = F.size(F.filter(w, lambda x: F.length(x) == 1))
        return F.concat(
            F.array(
                F.concat(F.lit("first "), first),
                F.concat(F.lit("last "), last),
                F.concat(F.lit("first ends "), F.right(first, F.lit(ENDING_CHARS))),
                F.concat(F.lit("last ends "), F.right(last, F.lit(ENDING_CHARS))),
                F.concat_ws(" ", F.lit("size"), F.least(F.size(w), F.lit(6)), F.least(initials, F.lit(2))),
            ),
            F.transform(F.array_distinct(w), lambda x: F.concat(F.lit("word "), x)),
        )

    return F.transform(F.array(words), features)[0]


def organisation_scores(names: DataFrame, name: str, organisation: str, ignored: tuple[str, ...]) -> DataFrame:
    """``name`` and ``score`` from 0 to 1 for every row whose ``organisation`` is false.

    ``names`` has one row per name; ``organisation`` is true or false for the
    names to learn from. A feature's weight is the logarithm of how much more
    often organisations have it; the weights are averaged, so that long names
    don't get extreme scores. Without organisations every name scores alike.
    """
    features = names.select(name, organisation, F.explode(name_features(F.col(name), ignored)).alias("feature"))
    totals = names.agg(F.count_if(organisation).alias("n_yes"), F.count_if(~F.col(organisation)).alias("n_no"))
    seen = features.groupBy("feature").agg(F.count_if(organisation).alias("yes"), F.count_if(~F.col(organisation)).alias("no"))
    weight = F.log((F.col("yes") + 0.5) / (F.col("n_yes") + 1)) - F.log((F.col("no") + 0.5) / (F.col("n_no") + 1))
    # Stored, so that the join can split a feature that a large share of the names has.
    weights = seen.join(F.broadcast(totals)).select("feature", weight.alias("weight")).checkpoint()
    judged = features.filter(~F.col(organisation)).join(weights, "feature")
    return judged.groupBy(name).agg((1 / (1 + F.exp(-F.round(F.avg("weight"), 9)))).alias("score"))
